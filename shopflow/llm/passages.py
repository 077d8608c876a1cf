"""Removal of passages that an earlier text already holds.

Windows are tried at a short length first, and only those that recur in other
texts are extended to twice that length, until none is left or the wanted length
is reached. Most text drops out at the first level. Below the wanted length it is
enough to look at one window in every stretch, chosen by its hash and so the same
wherever the text recurs. Whole copies of a text are recognised by a 128-bit hash.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.wordhash import WHITE_SPACE, Words, local_minima, sliding, window_hashes, within_text, words_of
from shopflow.session import written
from shopflow.sources.tables import table_path

WINDOW = 50
SHORTEST = 12             # words of the shortest windows tried, at least
FILTER_BITS = 1 << 25     # 4 MB however large the corpus


def likely_in(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose key is not among ``keys``, before they are shuffled for a join.

    The keys set bits in a map of fixed size, which is broadcast. Rows that
    share a bit by chance stay, so a join must still follow.
    """
    def place(column: str) -> Column:
        return F.pmod(F.col(column), F.lit(FILTER_BITS))

    bits = keys.groupBy(F.bitmap_bucket_number(place(key)).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place(key))).alias("_bits"))
    at = F.bitmap_bit_position(place(key))
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (at % 8).cast("int")) == 1
    return rows.join(F.broadcast(bits), F.bitmap_bucket_number(place(key)) == F.col("_bucket")).filter(
        is_set).select(*rows.columns)


def _joined_digest(words: Words, keep: np.ndarray) -> list[str]:
    """SHA-256 of each text's kept words, joined by one blank."""
    data, first = words.data.tobytes(), words.first_word()
    start, end = words.start.tolist(), words.end.tolist()
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        picked = range(a, b) if keep[a:b].all() else (np.flatnonzero(keep[a:b]) + a).tolist()
        out.append(hashlib.sha256(b" ".join([data[start[i]:end[i]] for i in picked])).hexdigest())
    return out


def window_lengths(window: int) -> list[int]:
    """The lengths to try, each about twice the one before, up to ``window``."""
    lengths = [window]
    while len(lengths) < 2 or lengths[0] >= 2 * SHORTEST:
        lengths.insert(0, max(1, lengths[0] // 2))
    return lengths


def text_hash(text: Column, number: int) -> Column:
    """One of the two 64-bit hashes that together tell texts apart."""
    return F.xxhash64(F.lit(number), text)


def _windows(batch: pa.RecordBatch, window: int, length: int, shorter: int | None):
    """Windows of ``length`` words, at least one in each full window that may recur.

    After the first level, a full window may recur if the smallest ``shorter``
    window in it does; ``starts`` holds where those that recur begin.
    """
    for words in words_of(batch["text"], WHITE_SPACE):
        if len(words.hash) < window:
            continue
        first, alive = words.first_word(), within_text(words.row, window)
        if shorter:
            known = window_hashes(words.hash, shorter)
            recurring = [batch["starts"][words.first_row + i].values.to_numpy() + first[i] for i in range(words.n_rows)]
            alive &= np.isin(sliding(np.minimum, known, window - shorter + 1), known[np.concatenate(recurring)])
        hashes = window_hashes(words.hash, length)
        at = local_minima(hashes, window - length + 1, alive)
        row = words.row[at]
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes[at].view(np.int64)), *(pa.array(batch[c].to_numpy()[row]) for c in ("id", "key", "check")),
             pa.array((at - first[row - words.first_row]).astype(np.int32))], names=["hash", "id", "key", "check", "start"])


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Remove all words inside any run of ``window`` words that starts in a text with a smaller id.

    Returns one row per text: id, n_words, n_removed and kept_sha256, the
    SHA-256 of the kept words joined by one blank. Windows are judged on the
    input, not on what is left of earlier texts.

    Null and empty texts have no words. A null id counts as the smallest.
    Texts with equal ids never shorten each other. An empty table gives an
    empty result.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-1 << 63)).alias("id"),
                       F.col(id_col).alias("given"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumns({"key": text_hash(F.col("text"), 0), "check": text_hash(F.col("text"), 1)})
    text = ["key", "check"]

    def over(frame: DataFrame, step, schema: str, *args) -> DataFrame:
        def run(batches):
            for batch in batches:
                yield from step(batch, *args)
        return frame.mapInArrow(run, schema)

    def whole(batch: pa.RecordBatch):
        for words in words_of(batch["text"], WHITE_SPACE):
            part = slice(words.first_row, words.first_row + words.n_rows)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c][part] for c in ("id", "given", *text)), pa.array(np.diff(words.first_word())),
                 pa.array(_joined_digest(words, np.ones(len(words.hash), dtype=bool)))],
                names=["id", "given", *text, "n_words", "sha"])

    def shortened(batch: pa.RecordBatch):
        for words in words_of(batch["text"], WHITE_SPACE):
            first, gone = words.first_word(), np.zeros(len(words.hash) + 1, dtype=np.int64)
            for i in range(words.n_rows):
                starts = np.unique(batch["starts"][words.first_row + i].values.to_numpy()) + first[i]
                gone[starts] += 1
                gone[starts + window] -= 1
            keep = np.cumsum(gone[:-1]) == 0
            removed = np.concatenate([[0], np.cumsum(~keep)])[first]
            part = slice(words.first_row, words.first_row + words.n_rows)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c][part] for c in text), pa.array(np.diff(removed)), pa.array(_joined_digest(words, keep))],
                names=[*text, "n_removed", "cut_sha"])

    given = docs.schema[id_col].dataType.simpleString()
    texts = written(over(rows, whole, f"id long, given {given}, key long, check long, n_words long, sha string"), "texts")
    first = texts.filter(F.col("n_words") >= window).groupBy(*text).agg(F.min("id").alias("first_id"))

    def texts_with(starts: DataFrame) -> DataFrame:
        """Each text once, beside its window starts."""
        wanted = written(starts.join(first, text).withColumnsRenamed({"key": "of", "check": "of_check"}), "window_starts")
        some = likely_in(rows.select("id", *text, "text"), wanted.select(F.col("of").alias("key")), "key")
        return some.join(wanted, (F.col("key") == F.col("of")) & (F.col("check") == F.col("of_check"))
                         & (F.col("id") == F.col("first_id"))).select("id", *text, "text", "starts").dropDuplicates(text)

    def starts_of(windows: DataFrame) -> DataFrame:
        return windows.groupBy(*text).agg(F.collect_set("start").alias("starts"))

    def windows(candidates: DataFrame, length: int, shorter: int | None) -> DataFrame:
        return written(over(candidates, _windows, "hash long, id long, key long, check long, start int",
                            window, length, shorter), f"windows_of_{length}")

    *levels, last = window_lengths(window)
    candidates, shorter = rows.select("id", *text, "text"), None
    for length in levels:
        short = windows(candidates, length, shorter)
        recurring = short.groupBy("hash").agg(
            F.min("key").alias("low"), F.max("key").alias("high"), F.min("check").alias("low_check"),
            F.max("check").alias("high_check")).filter("low < high OR low_check < high_check")
        candidates, shorter = texts_with(starts_of(short.join(recurring.select("hash"), "hash"))), length

    full = windows(candidates, last, shorter)
    earliest = full.groupBy("hash").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high")
    repeated = starts_of(full.join(earliest, "hash").filter(F.col("id") > F.col("low")))
    cut = over(texts_with(repeated), shortened, "key long, check long, n_removed long, cut_sha string")

    # A later copy of a text goes whole, if it has any window; a first one loses what was cut.
    all_ = texts.join(first, text, "left").join(cut, text, "left")
    is_copy = F.coalesce(F.col("id") > F.col("first_id"), F.lit(False))
    return all_.select(
        F.col("given").alias(id_col), "n_words",
        F.when(is_copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(is_copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("cut_sha", "sha")).alias("kept_sha256"))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one holds."""
    return remove_repeated(spark.read.parquet(table_path(tables_dir, "documents")))
