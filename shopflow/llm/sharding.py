"""Shards of near-equal size by histogram sort.

Texts are put in order of a sort key and cut into shards of equal bytes. The
cuts are found without sorting: a job counts the exact bytes between candidate
key boundaries, the driver keeps the boundaries near a wanted cut and asks for
finer ones only where none is near enough. Once all cuts are known, every row
goes to its place in a single exchange.
"""

from __future__ import annotations

import itertools
import math
import os
from bisect import bisect_right
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.session import written
from shopflow.sources.tables import table_path

ROW_BYTES = 8            # what a row costs beside its text
MAX_BINS = 65_536        # bins that one counting round may return to the driver
FIRST_DIGITS = 3         # key digits that the lookup table covers


class Bin(NamedTuple):
    """Exact size of all rows whose key starts with ``prefix``."""

    prefix: str
    size: int
    rows: int
    low: str
    high: str


class Cuts(NamedTuple):
    keys: list[str]      # a row belongs to the part numbered by how many of these are <= its key
    rows: list[int]      # rows below each key


def sort_key(text: Column, row_id: Column) -> Column:
    """32 hex digits: hash of the text, then the id. Equal texts are neighbours."""
    ordered_id = F.coalesce(row_id.cast("long"), F.lit(-1 << 63)).bitwiseXOR(F.lit(-1 << 63))
    return F.concat(*(F.lpad(F.hex(c), 16, "0") for c in (F.xxhash64(text), ordered_id)))


def text_size(text: Column) -> Column:
    """UTF-8 bytes of the text (none for null) plus the fixed cost of a row."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def count_bins(keys: DataFrame, digits: int, within: list[str] | None = None) -> list[Bin]:
    """Count rows and bytes by the first digits of the key, optionally only under some prefixes."""
    if within is not None:
        keys = keys.filter(F.substring("key", 1, len(within[0])).isin(within))
    counted = keys.groupBy(F.substring("key", 1, digits).alias("prefix")).agg(
        F.sum("size"), F.count("*"), F.min("key"), F.max("key"))
    return [Bin(*row) for row in counted.collect()]


def find_cuts(keys: DataFrame, parts: int, slack: float) -> Cuts:
    """Keys that cut the rows into ``parts`` of equal bytes, each within ``slack`` bytes.

    A cut misses by more only if the key at that place cannot be split, that
    is by at most half of one row, or of rows equal in text and id.
    """
    bins = sorted(count_bins(keys, FIRST_DIGITS))
    total = sum(b.size for b in bins)
    wanted = [total * i / parts for i in range(1, parts)]
    while True:
        below = list(itertools.accumulate((b.size for b in bins), initial=0))
        open_bins = {}
        for target in wanted:
            i = min(bisect_right(below, target) - 1, len(bins) - 1)
            if i >= 0 and bins[i].low != bins[i].high and min(
                    target - below[i], below[i + 1] - target) > slack:
                open_bins[bins[i].prefix] = bins[i]
        if not open_bins:
            break
        # All keys of a bin may share further digits: start the finer probes behind those.
        shared = min(len(os.path.commonprefix([b.low, b.high])) for b in open_bins.values())
        digits = shared + max(1, int(math.log(MAX_BINS / len(open_bins), 16)))
        finer = count_bins(keys, digits, list(open_bins))
        bins = sorted([b for b in bins if b.prefix not in open_bins] + finer)
    rows = list(itertools.accumulate((b.rows for b in bins), initial=0))
    cuts = Cuts([], [])
    for target in wanted:
        i = min(bisect_right(below, target), len(bins)) if bins else 0
        if i and target - below[i - 1] <= below[i] - target:
            i -= 1
        cuts.keys.append(bins[i].prefix if i < len(bins) else "G")     # "G" follows all hex digits
        cuts.rows.append(rows[i])
    return cuts


def _lookup(spark: SparkSession, cuts: Cuts) -> DataFrame:
    """For each start of a key: the cuts before it, and the cuts that share it."""
    rows = []
    for digits in itertools.product("0123456789ABCDEF", repeat=FIRST_DIGITS):
        start = "".join(digits)
        rows.append((start, bisect_right(cuts.keys, start), [k for k in cuts.keys[
            bisect_right(cuts.keys, start):bisect_right(cuts.keys, start + "G")]]))
    return spark.createDataFrame(rows, "start string, before int, inner array<string>")


def shard_by_bytes(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                   tolerance: float = 0.001, parts: int | None = None) -> DataFrame:
    """Put every text into one of ``shards`` shards of near-equal bytes.

    Returns id, text, size (UTF-8 bytes plus 8), shard and slot, the row's
    place in its shard, gapless from 0. Equal texts are neighbours and share a
    shard unless a cut must fall among them. Shard sizes differ by at most
    ``tolerance`` of a shard or one row. Each shard is spread over several of
    the ``parts`` tasks (default: the session's shuffle partitions), so neither
    a large shard nor a text with very many copies lands in one task.

    Null texts count as empty and are kept, null ids sort first, and repeated
    rows each get a slot. An empty table gives an empty result; with fewer rows
    than shards some shards stay empty.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.withColumns({"size": text_size(F.col("text")), "key": sort_key(F.col("text"), F.col("id"))})
    keys = written(rows.select("key", "size"), "shard_keys")
    per_shard = math.ceil((parts or int(spark.conf.get("spark.sql.shuffle.partitions"))) / shards)
    parts = shards * per_shard
    total = keys.agg(F.sum("size")).first()[0] or 0
    cuts = find_cuts(keys, parts, tolerance * total / shards)

    firsts = [0, *cuts.rows]
    places = spark.createDataFrame(
        [(p, p // per_shard, firsts[p] - firsts[p - p % per_shard]) for p in range(parts)],
        "part int, shard int, first_slot long")
    lookup = F.broadcast(_lookup(spark, cuts))      # 4096 rows
    placed = rows.join(lookup, F.substring("key", 1, FIRST_DIGITS) == F.col("start")).withColumn(
        "part", F.col("before") + F.size(F.filter("inner", lambda cut: cut <= F.col("key"))))
    placed = placed.select("id", "text", "size", "key", "part").repartitionById(parts, "part")
    in_part = F.row_number().over(Window.partitionBy("part").orderBy("key")) - 1
    return placed.withColumn("in_part", in_part).join(F.broadcast(places), "part").select(
        F.col("id").alias(id_col), F.col("text").alias(text_col), "size", "shard",
        (F.col("first_slot") + F.col("in_part")).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, with a checksum of each text."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return shard_by_bytes(docs, shards).select(
        "doc_id", "size", F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
