"""Near-duplicate texts by SimHash fingerprints and a vantage-point tree.

Texts whose 64-bit fingerprints differ in few bits are linked. To find all such
pairs, fingerprints are split again and again by their distance from a vantage
point. By the triangle inequality a near pair can only be parted close to the
boundary, so fingerprints near it also visit the other side. The top of the
tree deals fingerprints out to tasks, and each task splits its share further.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.joins import small_side
from shopflow.llm.components import component_roots
from shopflow.llm.wordhash import WHITE_SPACE, Words, words_of
from shopflow.session import numbered, written
from shopflow.sources.tables import table_path

SHINGLE = 3              # words
MAX_BITS = 3
SEED = 42
SAMPLE = 200_000         # distinct fingerprints at most from which the tree's top is built
LEAF = 8_192             # fingerprints of a leaf, where the sample allows
LEAF_SAMPLE = 256        # of them in the sample
BLOCK = 1 << 20          # pairs compared at once
LIST_ROWS = 1_000_000    # numbers of rows to drop that every task may receive


def fingerprints(words: Words, shingle: int = SHINGLE) -> np.ndarray:
    """SimHash of each text: the bits set in over half of its shingles' hashes."""
    # Words one blank apart, so that each shingle is one stretch of bytes.
    n, first = len(words.hash), words.first_word()
    size = words.end - words.start
    data = np.full(int(size.sum()) + n, 0x20, dtype=np.uint8)
    start = np.cumsum(size + 1) - size - 1
    inside = np.ones(len(data), dtype=bool)
    inside[start + size] = False
    gaps = np.zeros(len(words.data) + 1, dtype=np.int8)
    gaps[words.start] += 1
    np.subtract.at(gaps, words.end, 1)
    data[inside] = words.data[np.cumsum(gaps[:-1]).astype(bool)]
    text, end = data.tobytes(), start + size

    count = np.diff(first)
    shingles = np.where(count, np.maximum(count - shingle + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(shingles)])
    at = np.arange(bounds[-1]) - np.repeat(bounds[:-1], shingles) + np.repeat(first[:-1], shingles)
    last = np.minimum(at + shingle, np.repeat(first[1:], shingles)) - 1
    digest = xxhash.xxh64_intdigest
    h = np.fromiter((digest(text[s:e], SEED) for s, e in zip(start[at].tolist(), end[last].tolist())),
                    dtype=np.uint64, count=len(at))
    out = np.zeros(len(count), dtype=np.uint64)
    some = np.flatnonzero(shingles)
    if len(some):
        bits = np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, bounds[:-1][some], axis=0, dtype=np.int64)
        out[some] = np.packbits(2 * ones > shingles[some, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out


def text_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int = SHINGLE) -> DataFrame:
    """(id, fingerprint) of every text, lower-cased; a text without words has fingerprint zero."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches):
        for batch in batches:
            for words in words_of(batch["text"], WHITE_SPACE, lower=True):
                prints = fingerprints(words, shingle).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"][words.first_row:words.first_row + words.n_rows], pa.array(prints)],
                    names=["id", "fingerprint"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def _split(prints: np.ndarray) -> tuple[np.uint64, int] | None:
    """A vantage point and the distance that halves the fingerprints best; None if all are equal."""
    best = None
    for vantage in prints[:: max(1, len(prints) // 8)][:8]:
        near = np.bincount(np.bitwise_count(prints ^ vantage), minlength=65).cumsum()
        radius = int(np.abs(near[:-1] - len(prints) / 2).argmin())
        off = abs(near[radius] - len(prints) / 2)
        if 0 < near[radius] < len(prints) and (best is None or off < best[0]):
            best = off, vantage, radius
    return best and (best[1], best[2])


def build_tree(prints: np.ndarray, leaves: int) -> list[tuple[int, int, int, int]]:
    """Inner nodes as (vantage point, radius, near child, far child); child ~i is leaf i."""
    nodes, n_leaves = [], 0

    def grow(part: np.ndarray, share: float) -> int:
        nonlocal n_leaves
        split = _split(part) if share > 1 and len(part) > 1 else None
        if split is None:
            n_leaves += 1
            return -n_leaves
        at, near = len(nodes), np.bitwise_count(part ^ split[0]) <= split[1]
        nodes.append(())
        left = grow(part[near], share / 2)
        nodes[at] = int(split[0]), split[1], left, grow(part[~near], share / 2)
        return at

    grow(prints, leaves)
    return nodes


def deal_out(prints: np.ndarray, nodes: list, max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Leaves of each fingerprint: its home, and later leaves that may hold near ones.

    Returns leaf, index of the fingerprint, and whether it is at home there. Of
    two near fingerprints with different homes, one visits the other's home.
    """
    found = []

    def walk(child: int, who: np.ndarray, home: np.ndarray) -> None:
        if not len(who):
            return
        if child < 0:
            found.append((np.full(len(who), ~child), who, home))
            return
        vantage, radius, near, far = nodes[child]
        away = np.bitwise_count(prints[who] ^ np.uint64(vantage)).astype(np.int64)
        inner = away <= radius
        # Leaves are numbered from near to far: only those at home nearer need to visit farther ones.
        left = inner | (~home & (away <= radius + max_bits))
        right = ~inner | (away > radius - max_bits)
        walk(near, who[left], (home & inner)[left])
        walk(far, who[right], (home & ~inner)[right])

    walk(0 if nodes else -1, np.arange(len(prints)), np.ones(len(prints), dtype=bool))
    leaf, who, home = (np.concatenate(x) if found else np.zeros(0, np.int64) for x in (zip(*found) if found else ((), (), ())))
    return leaf, who, home


def forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of n nodes can reach over links a-b."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        open_links = root[a] != root[b]
        a, b = a[open_links], b[open_links]
    return root


def near_links(prints: np.ndarray, home: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints within max_bits of one at home, at most one per fingerprint."""
    links = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]

    def search(mine: np.ndarray, all_: np.ndarray) -> None:
        if not len(mine) or not len(all_):
            return
        split = _split(prints[mine]) if len(mine) * len(all_) > BLOCK and len(mine) > 64 else None
        if split is None:
            for part in np.array_split(mine, max(1, len(mine) * len(all_) // (4 * BLOCK))):
                i, j = np.nonzero(np.bitwise_count(prints[part][:, None] ^ prints[all_]) <= max_bits)
                here, where = np.unique(np.concatenate([part[i], all_[j]]), return_inverse=True)
                root = forest(len(here), where[:len(i)], where[len(i):])
                links.append((here[root != np.arange(len(here))], here[root[root != np.arange(len(here))]]))
            return
        vantage, radius = split
        away, other = (np.bitwise_count(prints[x] ^ vantage).astype(np.int64) for x in (mine, all_))
        search(mine[away <= radius], all_[other <= radius + max_bits])
        search(mine[away > radius], all_[other > radius - max_bits])

    search(np.flatnonzero(home), np.arange(len(prints)))
    a, b = (np.concatenate(x) for x in zip(*links))
    root = forest(len(prints), a, b)
    linked = np.flatnonzero(root != np.arange(len(prints)))
    return linked, root[linked]


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within max_bits of each other.

    The tree's top is built from about LEAF_SAMPLE fingerprints a leaf, and about
    SAMPLE at most, chosen by hash; all fingerprints are dealt out and compared.
    """
    total = prints.count()
    every = max(1, LEAF // LEAF_SAMPLE, math.ceil(total / SAMPLE))
    sample = prints.filter(F.pmod(F.xxhash64("fingerprint"), F.lit(every)) == 0).toPandas()["fingerprint"]
    nodes = build_tree(np.sort(sample.to_numpy(np.int64).view(np.uint64)), math.ceil(total / LEAF))

    def deal(batches):
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            leaf, who, home = deal_out(values, nodes, max_bits)
            yield pa.RecordBatch.from_arrays(
                [pa.array(leaf), pa.array(values[who].view(np.int64)), pa.array(home)], names=["leaf", "fingerprint", "home"])

    def link(part: pd.DataFrame) -> pd.DataFrame:
        values = part["fingerprint"].to_numpy()
        a, b = near_links(values.view(np.uint64), part["home"].to_numpy(), max_bits)
        return pd.DataFrame({"a": values[a], "b": values[b]})

    return prints.mapInArrow(deal, "leaf long, fingerprint long, home boolean").groupBy("leaf").applyInPandas(
        link, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Group texts whose fingerprints are linked by steps of at most max_bits bits.

    Returns one row per text: id, fingerprint (16 hex digits) and component_id,
    the smallest id in its group. Equal fingerprints are compared once, however
    many texts share them.

    Null, empty and blank texts have fingerprint zero and are linked like any
    other. A null id gets a group but never names one unless all ids in it are
    null. Repeated rows stay, and an empty table gives an empty result.
    """
    texts = written(text_fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    groups = written(texts.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct_fingerprints")
    roots = component_roots(near_pairs(groups.select("fingerprint"), max_bits)).withColumnRenamed("a", "fingerprint")
    groups = groups.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    firsts = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return texts.join(groups.join(firsts, "root").select("fingerprint", "component_id"), "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first_of_group(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest id stays.

    Among equal ids the first row stays. A document without an id stays only
    if no other of its group has one.
    """
    rows = numbered(docs, "numbered_documents")
    order = F.struct(F.col("row.doc_id").isNull().alias("no_id"), F.col("row.doc_id").alias("doc_id"), "n")
    extra = near_duplicates(rows.select(order.alias("place"), "row.text"), "place").filter("place.n != component_id.n")
    # A list of bounded size reaches the texts where they are; only a longer one moves them.
    return rows.join(small_side(written(extra.select("place.n"), "near_copies"), LIST_ROWS), "n", "left_anti").select("row.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
