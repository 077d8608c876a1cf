"""Compression of vectors to short codes, one codebook entry for each part of a vector.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in its codebook. Distances are found in a trie: the distinct
parts of a block are sorted, so that parts which begin alike stand together,
and the distances to all entries, summed over the dimensions so far, are
computed once for each common beginning. At a leaf the sums are complete: the
smallest one names the entry, and the leaf counts for all vectors that hold it.

Blocks are worked on where Spark reads them, so vectors are never shuffled. What
a task sends on is at most one row of sums for each codebook entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.joins import small_side
from shopflow.session import written
from shopflow.sources.tables import table_path

SCALE = 256
LARGEST = 1 << 24          # larger components count as this, so that squared distances fit 64 bits
BLOCK_VALUES = 1 << 21     # vector components in one trie
LEVEL_NODES = 1 << 13      # subtries with at most so many leaves are walked a whole level at a time


class Codebooks(NamedTuple):
    """Entries of each part's codebook: one array (entries, dimensions) for each part."""

    entries: list[np.ndarray]

    def digest(self) -> str:
        """SHA-256 of all components in order, as decimal integers between commas."""
        return hashlib.sha256(",".join(str(x) for e in self.entries for x in e.ravel()).encode()).hexdigest()

    def restore(self, code: str) -> np.ndarray:
        """The vector that a code stands for."""
        return np.concatenate([e[int(code[2 * i:2 * i + 2], 16)] for i, e in enumerate(self.entries)]) / SCALE


def usable(vector: Column) -> Column:
    """True for a vector that is not null and has finite components only."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """Equally long vectors as rows of integers: floor(256 x)."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(flat * SCALE), -LARGEST, LARGEST).astype(np.int64).reshape(len(vectors), -1)


def cut(vectors: np.ndarray, parts: int) -> list[np.ndarray]:
    """The parts of all vectors, equally long if the length allows."""
    return np.array_split(vectors, parts, axis=1)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry and squared distance of each part; ``parts`` are distinct and sorted.

    The trie is walked depth first. A node is a run of parts with a common
    beginning and carries the distances summed over that beginning.
    """
    n, depths = parts.shape
    differs = np.ones((n, depths), dtype=bool)          # from the part before, in this dimension or an earlier one
    differs[1:] = np.logical_or.accumulate(parts[1:] != parts[:-1], axis=1)
    best, distance = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    nodes = [(0, n, 0, np.zeros((1, len(entries)), dtype=np.int64))] if n else []
    while nodes:
        low, high, depth, sums = nodes.pop()
        small = high - low <= LEVEL_NODES or depth == depths - 1
        parent = np.zeros(high - low, dtype=np.int64)
        for d in range(depth, depths if small else depth + 1):
            first = differs[low:high, d].copy()
            first[0] = True
            starts = np.flatnonzero(first)
            sums = sums[parent[starts]] + (parts[low + starts, d, None] - entries[:, d]) ** 2
            parent = np.cumsum(first) - 1
        if small:
            best[low:high], distance[low:high] = sums.argmin(axis=1), sums.min(axis=1)
        else:
            ends = np.append(starts[1:], high - low)
            nodes += [(low + s, low + e, depth + 1, sums[i:i + 1]) for i, (s, e) in enumerate(zip(starts, ends))]
    return best, distance


def distinct(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct rows, how often each occurs, and for each row its place among them."""
    if not parts.shape[1]:          # shorter vectors than parts leave some parts empty
        return parts[:1], np.array([len(parts)]), np.zeros(len(parts), dtype=np.int64)
    order = np.lexsort(parts.T[::-1])
    ranked = parts[order]
    first = np.ones(len(parts), dtype=bool)
    first[1:] = (ranked[1:] != ranked[:-1]).any(axis=1)
    starts = np.flatnonzero(first)
    place = np.empty(len(parts), dtype=np.int64)
    place[order] = np.cumsum(first) - 1
    return ranked[starts], np.diff(np.append(starts, len(parts))), place


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            rows = max(1, BLOCK_VALUES * len(batch) // max(1, len(batch["vector"].flatten())))
            yield from (batch.slice(i, rows) for i in range(0, len(batch), rows))


def _better(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Codebooks whose entries are the floored means of the parts nearest to them; unused ones stay."""
    dims = max(e.shape[1] for e in books.entries)

    def run(batches):
        totals = [np.zeros((len(e), e.shape[1] + 1), dtype=np.int64) for e in books.entries]
        for block in _blocks(batches):
            for total, entries, parts in zip(totals, books.entries, cut(whole_numbers(block["vector"]), len(totals))):
                leaves, weight, _ = distinct(parts)
                entry, _ = nearest(leaves, entries)
                np.add.at(total, entry, np.column_stack([leaves * weight[:, None], weight]))
        for part, total in enumerate(totals):
            used = np.flatnonzero(total[:, -1])
            if len(used):
                yield pa.RecordBatch.from_pylist([
                    {"part": part, "entry": int(e), "count": int(total[e, -1])}
                    | {f"s{d}": int(total[e, d]) if d < total.shape[1] - 1 else 0 for d in range(dims)} for e in used])

    sums = [f"s{d}" for d in range(dims)]
    schema = "part long, entry long, count long, " + ", ".join(f"{s} long" for s in sums)
    found = vectors.select("vector").mapInArrow(run, schema).groupBy("part", "entry").agg(
        *[F.sum(c).alias(c) for c in ["count", *sums]])
    entries = [e.copy() for e in books.entries]
    for row in found.collect():                 # at most one row for each codebook entry
        book = entries[row["part"]]
        book[row["entry"]] = [row[s] // row["count"] for s in sums[:book.shape[1]]]
    return Codebooks(entries)


def learn_codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 16,
                    entries: int = 64, rounds: int = 2) -> Codebooks | None:
    """Codebooks learned from all usable vectors; None if there is none.

    They begin with the parts of the vectors with the smallest ids (null ids
    last, equal ids by vector; fewer entries if there are fewer vectors). Vectors
    whose length is not that of the first one are not used.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(usable(F.col("vector")))
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    first = [r["vector"] for r in first if len(r["vector"]) == len(first[0]["vector"])]
    if not first or not first[0]:
        return None
    books = Codebooks([part.copy() for part in cut(whole_numbers(pa.array(first)), parts)])
    rows = rows.where(F.size("vector") == len(first[0]))
    for _ in range(rounds):
        books = _better(rows, books)
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks, vector_col: str = "embedding") -> DataFrame:
    """Usable vectors of the codebooks' length as codes: all other columns, code and error.

    ``code`` has two hex digits for each part, ``error`` is the squared distance
    between the vector and what its code stands for, in units of 1/256. Repeated
    rows stay; other columns may hold nulls.
    """
    length = sum(e.shape[1] for e in books.entries)
    good = vectors.where(usable(F.col(vector_col)) & (F.size(vector_col) == length))
    others = [c for c in vectors.columns if c != vector_col]
    rows = good.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), F.col(vector_col).alias("vector"))
    names = np.array([f"{i:02x}" for i in range(256)], dtype=object)

    def run(batches):
        for block in _blocks(batches):
            code, error = np.full(len(block), "", dtype=object), np.zeros(len(block), dtype=np.int64)
            for entries, parts in zip(books.entries, cut(whole_numbers(block["vector"]), len(books.entries))):
                leaves, _, place = distinct(parts)
                entry, distance = nearest(leaves, entries)
                code, error = code + names[entry][place], error + distance[place]
            yield pa.RecordBatch.from_arrays([block["row"], pa.array(code, pa.string()), pa.array(error)],
                                             names=["row", "code", "error"])

    schema = rows.select("row").schema.add("code", "string").add("error", "long")
    return rows.mapInArrow(run, schema)


def compress_embeddings(spark: SparkSession, tables_dir: str, parts: int = 16, entries: int = 64,
                        rounds: int = 2) -> DataFrame:
    """The ``embeddings`` table as codes, with each vector's error and the summed error of its label.

    Vectors that are null or have null, infinite or NaN components are left out,
    as are those whose length is not that of the first one. An empty table gives
    an empty result.
    """
    table = spark.read.parquet(table_path(tables_dir, "embeddings")).select("vec_id", "embedding", "label")
    books = learn_codebooks(table, parts=parts, entries=entries, rounds=rounds)
    if books is None:
        return table.where(F.lit(False)).select(
            "vec_id", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"),
            F.lit(0).cast("long").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    codes = written(encode_vectors(table, books).select("row.vec_id", "row.label", "code", "error"), "vector_codes")
    labels = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    return codes.join(small_side(labels), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
