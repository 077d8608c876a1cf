"""Benchmark passages in training texts, found by winnowing.

Of every few neighbouring k-word hashes the smallest is kept as a fingerprint,
in texts and benchmark items alike. Any shared run of ``window`` words then has
a fingerprint in common, and only places where one matches are compared in
full. The benchmark is small beside the corpus: it goes to the tasks in blocks
of bounded size, and the corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shopflow.llm.wordhash import (PUNCTUATION, Words, join_hashes, local_minima, window_hashes,
                                   within_text, words_of)
from shopflow.session import written
from shopflow.sources.tables import table_path

WINDOW = 10                   # shared words that count as contamination; even
BLOCK_CHARS = 16_000_000      # benchmark text that one pass over the corpus looks for
FOUND = "n long, id string, n_words long, hit_words array<int>, items array<string>"


class Phrases(NamedTuple):
    """Distinct hashes of runs of one length, and the items that hold each."""

    hashes: np.ndarray        # sorted
    first: np.ndarray         # of each hash in item
    item: np.ndarray


class Block(NamedTuple):
    """Part of the benchmark, ready to be looked up."""

    names: list[str | None]
    prints: np.ndarray        # sorted fingerprints of the long items
    phrases: dict[int, Phrases]


def _phrases(hashes: list[np.ndarray], items: list[np.ndarray]) -> Phrases:
    h, item = np.concatenate(hashes), np.concatenate(items)
    order = np.argsort(h, kind="stable")
    unique, first = np.unique(h[order], return_index=True)
    return Phrases(unique, np.append(first, len(h)), item[order])


def index_block(items: list[tuple[str | None, str | None]], window: int = WINDOW) -> Block:
    """Fingerprints and phrases of the items: all runs of ``window`` words, or a shorter item whole."""
    prints, runs = [np.zeros(0, np.uint64)], {}
    for words in words_of(pa.array([text for _, text in items], pa.string()), PUNCTUATION, lower=True):
        first = words.first_word()
        prints.append(_fingerprints(words, window)[1])
        long_run = window_hashes(words.hash, window)
        starts = np.flatnonzero(within_text(words.row, window))
        runs.setdefault(window, []).append((long_run[starts], words.row[starts]))
        for i in np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < window)):
            whole = words.hash[first[i]:first[i + 1]]
            runs.setdefault(len(whole), []).append(
                (window_hashes(whole, len(whole)), np.array([words.first_row + i])))
    return Block([name for name, _ in items], np.unique(np.concatenate(prints)),
                 {n: _phrases(*zip(*found)) for n, found in runs.items()})


def _fingerprints(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All half-window hashes, the kept ones, and where those start."""
    grams = window_hashes(words.hash, window // 2)
    kept = local_minima(grams, window - window // 2 + 1)
    return grams, grams[kept], kept


def _member(sorted_values: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur in the sorted array, and where."""
    at = np.searchsorted(sorted_values, values)
    there = at < len(sorted_values)
    there[there] = sorted_values[at[there]] == values[there]
    return there, at


def find_phrases(words: Words, block: Block, window: int = WINDOW) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Places where phrases of the block stand: their length, starts, and items (as index pairs)."""
    for n, phrases in block.phrases.items():
        if n == window:
            grams, prints, at = _fingerprints(words, n)
            hits = at[_member(block.prints, prints)[0]]
            # Every long run that holds the matching fingerprint may be the shared one.
            starts = np.unique(hits[:, None] - np.arange(n - n // 2 + 1))
            starts = starts[(starts >= 0) & (starts + n <= len(words.hash))]
            starts = starts[words.row[starts] == words.row[starts + n - 1]]
            hashes = join_hashes(grams[starts], grams[starts + n // 2])
        else:
            starts = np.flatnonzero(within_text(words.row, n))
            hashes = window_hashes(words.hash, n)[starts]
        there, at = _member(phrases.hashes, hashes)
        yield n, starts[there], at[there]


def _scan(batch: pa.RecordBatch, block: Block, window: int) -> Iterator[pa.RecordBatch]:
    for words in words_of(batch["text"], PUNCTUATION, lower=True):
        hit = np.zeros(len(words.hash) + 1, dtype=np.int64)
        pairs = [np.zeros((0, 2), dtype=np.int64)]
        for n, starts, at in find_phrases(words, block, window):
            np.add.at(hit, starts, 1)
            np.add.at(hit, starts + n, -1)
            phrases = block.phrases[n]
            count = phrases.first[at + 1] - phrases.first[at]
            within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            pairs.append(np.unique(np.stack([np.repeat(words.row[starts], count),
                                             phrases.item[np.repeat(phrases.first[at], count) + within]], axis=1), axis=0))
        first = words.first_word()
        hits = np.flatnonzero(np.cumsum(hit[:-1]))
        item = np.unique(np.concatenate(pairs), axis=0)
        rows = slice(words.first_row, words.first_row + words.n_rows)
        numbers = np.arange(rows.start, rows.stop + 1)
        names = pa.array([block.names[i] for i in item[:, 1]], pa.string())
        yield pa.RecordBatch.from_arrays([
            batch["n"][rows], batch["id"][rows], pa.array(np.diff(first)),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(words.row[hits], numbers).astype(np.int32)),
                                     pa.array((hits - first[words.row[hits] - words.first_row]).astype(np.int32))),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(item[:, 0], numbers).astype(np.int32)), names),
        ], names=["n", "id", "n_words", "hit_words", "items"])


def _blocks(benchmark: DataFrame, window: int) -> Iterator[Block]:
    """The benchmark in blocks of bounded text, at least one."""
    items, size, any_yet = [], 0, False
    for name, text in benchmark.toLocalIterator():
        items.append((name, text))
        size += len(text or "")
        if size >= BLOCK_CHARS:
            yield index_block(items, window)
            items, size, any_yet = [], 0, True
    if items or not any_yet:
        yield index_block(items, window)


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Find every run of ``window`` words that a text shares with a benchmark item.

    Words are lower-cased runs of letters and digits. An item with fewer words
    counts as one run. Returns one row per text: id, n_words, hit_words (the
    positions of words inside any shared run) and items (the benchmark ids that
    the runs come from, as text, each once).

    Null and empty texts have no words and no hits, null or empty items match
    nothing, a null item id marks words but names no item. Repeated rows are
    kept, and empty tables are fine on either side.
    """
    spark = docs.sparkSession
    rows = docs.select(F.monotonically_increasing_id().alias("n"), F.col(id_col).alias("id"),
                       F.col(text_col).alias("text"))
    # Plain tuples: a broadcast is unpickled where this package may not be installed.
    blocks = [spark.sparkContext.broadcast((b.names, b.prints, {n: tuple(p) for n, p in b.phrases.items()}))
              for b in _blocks(
        benchmark.select(F.col(item_col).cast("string"), F.col(item_text_col)), window)]
    if len(blocks) > 1:
        rows = written(rows, "numbered_texts")     # several passes must agree on n
    schema = StructType([StructField("id", rows.schema["id"].dataType) if f.name == "id" else f
                         for f in StructType.fromDDL(FOUND)])

    def scan(block):
        def run(batches):
            names, prints, phrases = block.value
            items = Block(names, prints, {n: Phrases(*p) for n, p in phrases.items()})
            for batch in batches:
                yield from _scan(batch, items, window)
        return rows.mapInArrow(run, schema)

    found = scan(blocks[0])
    for block in blocks[1:]:
        found = found.unionByName(scan(block))
    if len(blocks) > 1:
        found = found.groupBy("n").agg(
            F.first("id").alias("id"), F.first("n_words").alias("n_words"),
            F.array_distinct(F.flatten(F.collect_list("hit_words"))).alias("hit_words"),
            F.flatten(F.collect_list("items")).alias("items"))
    return found.select(F.col("id").alias(id_col), "n_words", "hit_words",
                        F.array_distinct(F.filter("items", lambda i: i.isNotNull())).alias("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark, unchanged.

    Each row is judged by its own text, also where ids are null or repeated.
    """
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), "text")
    return find_contamination(rows, benchmark, "row").filter(F.size("hit_words") == 0).select("row.*")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and benchmark items that each document shares with the benchmark."""
    docs, benchmark = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "benchmark"))
    found = find_contamination(docs, benchmark)
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"))
