"""Exact ranked search of texts for many queries at once, with two trees.

Each text is a vector with one coordinate for each query term: the share that
the term would add to a score, before the term's weight. Texts form a hierarchy
and so do the queries, and every node holds the largest value of each coordinate
below it. The product of two nodes is then a bound on all scores between their
leaves. A pair of nodes is dropped when its bound is below the weakest of the
scores that its queries have in k-th place, and else split into pairs of
children; at the leaves the product is the score itself.

Queries are taken in blocks of bounded size, which is all that the driver holds
and tasks receive. Texts stay where Spark reads them; a task sends on its k best
for each query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.wordhash import PUNCTUATION, words_of
from shopflow.session import numbered, written
from shopflow.sources.tables import table_path

BLOCK_QUERIES = 500
BLOCK_TERMS = 10_000           # distinct terms of a block's queries, each query's own counted; a longer query is a block
CELLS = 4_000_000              # coordinates of texts held at once
QUERY_FAN, TEXT_FAN = 6, 12    # children of a node
LEVELS = 4                     # of both trees, leaves included; the roots have as many children as needed
FIRST_TEXTS = 4_000            # texts scored beforehand, so that every task begins with good k-th scores


class Block(NamedTuple):
    """Queries as rows of terms, with the terms' hashes in ascending order."""

    query: np.ndarray           # number of each query
    terms: np.ndarray           # uint64
    at: tuple[np.ndarray, np.ndarray]       # query index and term index of each query's terms


def query_terms(queries: DataFrame, text_col: str) -> DataFrame:
    """Distinct term hashes of each numbered query that has a term."""
    rows = queries.select("n", F.col(f"row.{text_col}").cast("string").alias("text"))

    def run(batches):
        for batch in batches:
            for words in words_of(batch["text"], PUNCTUATION, lower=True):
                ends = words.first_word()
                for i, (a, b) in enumerate(zip(ends, ends[1:])):
                    if b > a:
                        terms = np.unique(words.hash[a:b]).view(np.int64)
                        yield pa.RecordBatch.from_arrays(
                            [batch["n"].slice(words.first_row + i, 1), pa.array([terms])], names=["n", "terms"])

    return rows.mapInArrow(run, "n long, terms array<long>")


def query_blocks(terms: DataFrame) -> Iterator[Block]:
    """The queries in blocks of bounded size, one after the other."""
    count, total = terms.where(F.size("terms") <= BLOCK_TERMS).agg(F.count(F.lit(1)), F.sum(F.size("terms"))).first()
    blocks = max(1, -(-count // BLOCK_QUERIES), -(-(total or 0) // BLOCK_TERMS))
    own = F.when(F.size("terms") > BLOCK_TERMS, -1 - F.col("n")).otherwise(F.pmod(F.xxhash64("n"), F.lit(blocks)))
    placed = terms.withColumn("block", own)
    for (block,) in placed.select("block").distinct().orderBy("block").collect():
        rows = placed.where(F.col("block") == block).orderBy("n").collect()
        lists = [np.array(r["terms"], dtype=np.int64).view(np.uint64) for r in rows]
        known, place = np.unique(np.concatenate(lists), return_inverse=True)
        yield Block(np.array([r["n"] for r in rows]), known,
                    (np.repeat(np.arange(len(rows)), [len(x) for x in lists]), place))


def text_terms(docs: DataFrame, terms: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """Each text's id, its number of terms, and which of ``terms`` it holds how often."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    width = len(terms)

    def run(batches):
        for batch in batches:
            for words in words_of(batch["text"], PUNCTUATION, lower=True):
                place = np.minimum(np.searchsorted(terms, words.hash), width - 1)
                hit = terms[place] == words.hash
                row = words.row - words.first_row
                cell, times = np.unique(row[hit] * width + place[hit], return_counts=True)
                ends = np.searchsorted(cell, np.arange(words.n_rows + 1) * width).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(words.first_row, words.n_rows), pa.array(np.bincount(row, minlength=words.n_rows)),
                     pa.ListArray.from_arrays(ends, pa.array((cell % width).astype(np.int32))),
                     pa.ListArray.from_arrays(ends, pa.array(times))], names=["id", "n", "terms", "times"])

    return rows.mapInArrow(run, "id long, n long, terms array<int>, times array<long>")


def texts_with(texts: DataFrame, width: int) -> np.ndarray:
    """How many texts hold each term: one row for each term from each task, added up."""
    def run(batches):
        held = np.zeros(width, dtype=np.int64)
        for batch in batches:
            held += np.bincount(batch["terms"].flatten().to_numpy(), minlength=width)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], names=["term", "texts"])

    out = np.zeros(width, dtype=np.int64)
    found = texts.select("terms").mapInArrow(run, "term long, texts long").groupBy("term").agg(F.sum("texts").alias("texts"))
    for term, held in found.collect():
        out[term] = held
    return out


class Search:
    """The queries' tree, and the k best texts of each query so far."""

    def __init__(self, block: Block, weights: np.ndarray, k: int, texts: int, words: int):
        self.k, self.n_texts, self.n_words = k, texts, words
        # Queries with the same rarest term stand together.
        heaviest = np.zeros(len(block.query), dtype=np.int64)
        np.maximum.at(heaviest, block.at[0], weights[block.at[1]] * len(weights) + block.at[1])
        order = np.argsort(heaviest, kind="stable")
        self.query = block.query[order]
        rank = np.argsort(order)[block.at[0]]
        self.weights = weights
        leaf = np.zeros((len(order), len(weights)), dtype=np.float32)       # weights are whole and far below 2^24
        leaf[rank, block.at[1]] = weights[block.at[1]]
        self.levels = _hierarchy(leaf, QUERY_FAN)
        self.used = [[np.flatnonzero(node) for node in level] for level in self.levels]
        self.score = np.zeros((len(order), k), dtype=np.int64)
        self.id = np.full((len(order), k), -1, dtype=np.int64)
        self.known = np.zeros((len(order), k), dtype=bool)
        self.least = np.ones(len(order), dtype=np.int64)        # a text below this is not among the best

    def shares(self, n: np.ndarray, row: np.ndarray, times: np.ndarray) -> np.ndarray:
        """What each term adds to its text's score, before its weight."""
        # In Python's integers, as the product of a long text and a large corpus leaves 64 bits.
        lengths, place = np.unique(n, return_inverse=True)
        m = np.array([10 + 90 * int(x) * self.n_texts // self.n_words for x in lengths], dtype=np.int64)[place]
        return 1_000_000_000 * times // (1000 * times + 8 * m[row])

    def add(self, batch: pa.RecordBatch) -> None:
        """Search the texts of a batch."""
        width = len(self.weights)
        rows = max(TEXT_FAN, CELLS // width)
        for i in range(0, len(batch), rows):
            part = batch.slice(i, rows)
            size = np.diff(part["terms"].offsets.to_numpy())
            row = np.repeat(np.arange(len(part)), size)
            term, times = part["terms"].flatten().to_numpy(), part["times"].flatten().to_numpy()
            if not len(term):
                continue
            share = self.shares(part["n"].to_numpy(), row, times)
            # Texts with the same rarest term stand together, so that nodes hold few terms.
            heaviest = np.zeros(len(part), dtype=np.int64)
            np.maximum.at(heaviest, row, self.weights[term] * width + term)
            order = np.argsort(heaviest, kind="stable")
            leaf = np.zeros((len(part), width), dtype=np.float32)           # shares are whole and below 2^20
            leaf[np.argsort(order)[row], term] = share
            ids = part["id"].take(pa.array(order))
            self._texts = _hierarchy(leaf, TEXT_FAN)
            self._ids = ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False)
            self._descend(0, np.arange(len(self.levels[0])), np.arange(len(self._texts[0])))

    def _descend(self, level: int, queries: np.ndarray, texts: np.ndarray) -> None:
        """Compare nodes of one level, and the children of those pairs that may hold one of the best."""
        last = level == LEVELS - 1
        for q in queries:
            used = self.used[level][q]
            # Exact in doubles: whole numbers, in sum far below 2^53.
            bound = self._texts[level][np.ix_(texts, used)].astype(np.float64) @ self.levels[level][q, used].astype(np.float64)
            if last:
                good = bound >= self.least[q]
                self._keep(q, bound[good].astype(np.int64), texts[good])
                continue
            low, high = q * QUERY_FAN, min((q + 1) * QUERY_FAN, len(self.levels[level + 1]))
            span = QUERY_FAN ** (LEVELS - 1 - level)
            alive = texts[bound >= self.least[q * span:(q + 1) * span].min()]
            if len(alive):
                below = (alive[:, None] * TEXT_FAN + np.arange(TEXT_FAN)).ravel()
                self._descend(level + 1, np.arange(low, high), below[below < len(self._texts[level + 1])])

    def _keep(self, q: int, score: np.ndarray, text: np.ndarray) -> None:
        if not len(score):
            return
        score = np.concatenate([self.score[q], score])
        ids = np.concatenate([self.id[q], self._ids[0][text]])
        known = np.concatenate([self.known[q], self._ids[1][text]])
        best = np.lexsort([ids, ~known, -score])[:self.k]
        self.score[q], self.id[q], self.known[q] = score[best], ids[best], known[best]
        self.least[q] = max(self.least[q], score[best][-1])

    def best(self) -> pa.RecordBatch:
        """query, id and score of all that was kept."""
        q, place = np.nonzero(self.score)
        ids = pa.array(self.id[q, place], mask=~self.known[q, place])
        return pa.RecordBatch.from_arrays([pa.array(self.query[q]), ids, pa.array(self.score[q, place])],
                                          names=["query", "id", "score"])


def _hierarchy(leaf: np.ndarray, fan: int) -> list[np.ndarray]:
    """LEVELS arrays of nodes, leaves last; a node has the maxima of its ``fan`` children."""
    levels = [leaf]
    for _ in range(LEVELS - 1):
        levels.insert(0, np.maximum.reduceat(levels[0], np.arange(0, len(levels[0]), fan), axis=0))
    return levels


def search_texts(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                 query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The k texts with the highest scores for each query: query id, rank, text id and score.

    Terms are lower-cased runs of letters and digits. Scores are those of BM25
    in whole numbers; only scores above 0 count, and equal ones go by ascending
    id, null ids last. Null texts have no terms, and a query without terms has no
    rows. Repeated rows of texts or queries are ranked each. An empty table on
    either side gives an empty result.
    """
    spark = docs.sparkSession
    asked = numbered(queries, "search_queries")
    best = []
    for block in query_blocks(written(query_terms(asked, query_text), "search_terms")):
        texts = written(text_terms(docs, block.terms, id_col, text_col), "search_texts")
        n_texts, n_words = texts.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
        if not n_texts:
            break
        weights = np.array([math.floor(1000 * math.log((2 * n_texts + 2) / (2 * int(held) + 1)))
                            for held in texts_with(texts, len(block.terms))], dtype=np.int64)

        def search(rows: DataFrame, least: np.ndarray | None) -> DataFrame:
            def run(batches):
                found = Search(block, weights, k, n_texts, n_words)
                if least is not None:
                    found.least = least
                for batch in batches:
                    found.add(batch)
                yield found.best()

            return rows.mapInArrow(run, "query long, id long, score long")

        # The k-th score among some texts is no higher than that among all, so no text is lost by starting from it.
        share = min(1.0, FIRST_TEXTS / n_texts)
        some = search(texts.where((F.size("terms") > 0) & (F.rand(7) < share)), None)
        some = some.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"))))
        kth = {r["query"]: r["score"] for r in some.where(F.col("place") == k).collect()}       # one row a query at most
        order = Search(block, weights, k, n_texts, n_words).query
        best.append(written(search(texts, np.array([kth.get(int(q), 1) for q in order], dtype=np.int64)), "search_best"))
    schema = "query long, id long, score long"
    found = spark.createDataFrame([], schema)
    for part in best:
        found = found.unionByName(part)
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.col("id").asc_nulls_last()))
    found = found.withColumn("rank", place).where(F.col("rank") <= k)
    names = asked.select(F.col("n").alias("query"), F.col(f"row.{query_id}").alias("query_id"))
    return found.join(names, "query").select(F.col("query_id").alias(query_id), "rank", F.col("id").alias(id_col), "score")


def search_documents(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k documents that answer each benchmark item best."""
    return search_texts(spark.read.parquet(table_path(tables_dir, "documents")),
                        spark.read.parquet(table_path(tables_dir, "benchmark")), k)
