"""Result sinks: key-value hashes and sets, relational tables, upsert folders, text topics.

Stream sinks run inside ``foreachBatch``, which may replay a batch after a
failure, so every write here is idempotent: hash entries carry absolute
values, set additions are naturally idempotent, and folder writes replace
the folder of their own batch.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

KV_BATCH = 500
BATCHES_PER_SPAN = 100

# Hash and set names used by the serving store.
CITY_TOTALS_HASH = "date:area:city:ads"
USER_COUNTS_HASH = "date:user:advert:clickcount"
BLACKLIST_SET = "blackList"
TOP_ADS_HASH_PREFIX = "top3_ads_per_day:"


def _day_text(col: str = "day"):
    return F.date_format(F.col(col), "yyyy-MM-dd")


def city_totals_entries(totals: DataFrame) -> DataFrame:
    """(hash_key, field, value) entries of click totals per day, area, city and ad."""
    return totals.select(
        F.lit(CITY_TOTALS_HASH).alias("hash_key"),
        F.concat_ws(":", _day_text(), "area", "city", "ad_id").alias("field"),
        F.col("clicks").cast("string").alias("value"))


def user_counts_entries(counts: DataFrame) -> DataFrame:
    """(hash_key, field, value) entries of admitted clicks per day, user and ad."""
    return counts.select(
        F.lit(USER_COUNTS_HASH).alias("hash_key"),
        F.concat_ws(":", _day_text(), "user_id", "ad_id").alias("field"),
        F.col("clicks").cast("string").alias("value"))


def blacklist_members(bans: DataFrame) -> DataFrame:
    """(set_key, member) entries of the ban set."""
    return bans.select(F.lit(BLACKLIST_SET).alias("set_key"), F.col("user_id").alias("member"))


def top_ads_entries(ranked: DataFrame) -> DataFrame:
    """One compact JSON leaderboard per (day, area), ads in rank order.

    The ranked rows of a group (at most n per group) are gathered, sorted
    by rank and rendered as an ordered JSON object ``{"ad": clicks, ...}``.
    """
    boards = ranked.groupBy("day", "area").agg(
        F.sort_array(F.collect_list(F.struct("rank", "ad_id", "clicks"))).alias("board"))
    return boards.select(
        F.concat(F.lit(TOP_ADS_HASH_PREFIX), _day_text()).alias("hash_key"),
        F.col("area").alias("field"),
        F.to_json(F.map_from_entries(F.transform(
            "board", lambda e: F.struct(e.getField("ad_id"), e.getField("clicks"))))).alias("value"))


# --- key-value stores -------------------------------------------------------

class KeyValueWriter:
    """Minimal interface of a hash/set store client used by the publishers."""

    def hset_many(self, entries: list[tuple[str, str, str]]) -> None:
        raise NotImplementedError

    def sadd_many(self, members: list[tuple[str, str]]) -> None:
        raise NotImplementedError

    def close(self) -> None:
        pass


class RedisWriter(KeyValueWriter):
    """Writes through a Redis client with one pipeline per batch of entries."""

    def __init__(self, host: str, port: int = 6379, **kwargs):
        import redis  # imported where used: the client is optional

        self._client = redis.Redis(host=host, port=port, **kwargs)

    def hset_many(self, entries):
        pipe = self._client.pipeline(transaction=False)
        for key, field, value in entries:
            pipe.hset(key, field, value)
        pipe.execute()

    def sadd_many(self, members):
        pipe = self._client.pipeline(transaction=False)
        for key, member in members:
            pipe.sadd(key, member)
        pipe.execute()

    def close(self):
        self._client.close()


class EntryFolder(NamedTuple):
    """Key-value entries as files in a shared folder, written and read by Spark.

    A version (the batch id of a stream) replaces itself when written again.
    """

    path: str
    version: int = 0

    def write(self, entries: DataFrame, kind: str) -> None:
        entries.toDF("key", "field", "value").write.mode("overwrite").parquet(
            f"{self.path}/kind={kind}/version={self.version}")


def read_entries(spark: SparkSession, path: str) -> DataFrame:
    """Current (key, field, value) content of an entry folder: the newest version of each entry."""
    raw = spark.read.schema("key string, field string, value string, kind string, version long").parquet(path)
    return (raw.groupBy("key", "field").agg(F.max_by("value", "version").alias("value")))


WriterFactory = Callable[[], KeyValueWriter] | EntryFolder


def _in_batches(rows: Iterable, size: int) -> Iterator[list]:
    batch = []
    for row in rows:
        batch.append(tuple(row))
        if len(batch) >= size:
            yield batch
            batch = []
    if batch:
        yield batch


def publish_hash(entries: DataFrame, writer_factory: WriterFactory, batch: int = KV_BATCH) -> None:
    """Upsert (hash_key, field, value) entries, one client and batched writes per partition."""
    if isinstance(writer_factory, EntryFolder):
        writer_factory.write(entries.select("hash_key", "field", "value"), "hash")
        return

    def write_partition(rows):
        writer = writer_factory()
        try:
            for chunk in _in_batches(rows, batch):
                writer.hset_many(chunk)
        finally:
            writer.close()

    entries.select("hash_key", "field", "value").foreachPartition(write_partition)


def publish_set(members: DataFrame, writer_factory: WriterFactory, batch: int = KV_BATCH) -> None:
    """Add (set_key, member) entries, one client and batched writes per partition."""
    if isinstance(writer_factory, EntryFolder):
        writer_factory.write(members.select("set_key", "member", F.lit(None).cast("string")), "set")
        return

    def write_partition(rows):
        writer = writer_factory()
        try:
            for chunk in _in_batches(rows, batch):
                writer.sadd_many(chunk)
        finally:
            writer.close()

    members.select("set_key", "member").foreachPartition(write_partition)


# --- relational tables --------------------------------------------------------

def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch: int = 1000) -> None:
    """Append rows to a relational table through JDBC, in batched statements."""
    (df.write.mode("append").option("batchsize", str(batch))
     .jdbc(url, table, properties=properties or {}))


# --- upsert folders -------------------------------------------------------------

def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder; a replay replaces that folder."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def upsert_batch(df: DataFrame, path: str, batch_id: int, keys: list[str], span: int = BATCHES_PER_SPAN) -> None:
    """Write one micro-batch's current values, which replace older ones with equal keys.

    Batches are kept in spans of ``span``. The first batch of a span also takes
    over all values of the span before, so readers need the newest span alone
    and older ones may be removed at any time. A replay replaces its own folder.
    """
    number = batch_id // span
    if number and batch_id % span == 0:
        before = read_latest(df.sparkSession, path, keys, before=batch_id, span=span)
        df = df.unionByName(before.join(df.select(*keys), keys, "left_anti"))
    write_batch(df, f"{path}/span={number}", batch_id)


def read_latest(spark: SparkSession, path: str, keys: list[str], before: int | None = None,
                span: int = BATCHES_PER_SPAN) -> DataFrame:
    """Current rows of an upsert folder: for each key the row of the newest batch.

    With ``before``, the rows as they were when that batch began.
    """
    number = _newest_span(spark, path, span) if before is None else (before - 1) // span
    rows = spark.read.parquet(f"{path}/span={number}")
    if before is not None:
        rows = rows.where(F.col("batch") < before)
    newest = Window.partitionBy(*keys).orderBy(F.desc("batch"))
    return rows.withColumn("_r", F.row_number().over(newest)).where("_r = 1").drop("_r", "batch")


def _newest_span(spark: SparkSession, path: str, span: int) -> int:
    """The newest span whose first batch, which holds all earlier values, is complete."""
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    store = new_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    spans = [int(s.getPath().getName().removeprefix("span=")) for s in store.listStatus(new_path(path))]
    return max(n for n in spans if store.exists(new_path(f"{path}/span={n}/batch={n * span}/_SUCCESS")))


# --- text topics ----------------------------------------------------------------

def publish_lines(lines: DataFrame, sink: str = "text", path: str | None = None,
                  **options: str) -> None:
    """Publish ``line`` values as keyless string records.

    ``sink="kafka"`` writes to a topic (options: kafka.bootstrap.servers,
    topic); ``sink="text"`` writes text files under ``path``.
    """
    if sink == "kafka":
        lines.select(F.col("line").alias("value")).write.format("kafka").options(**options).save()
    else:
        lines.select("line").write.mode("overwrite").text(path)


# Ship this module's partition writers with the task by value, so Python
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# The published entries stated in DuckDB SQL, checked by the tests.
def _kv_sql():
    from shopflow.operators.ads import with_blacklist
    from shopflow.operators.clicks import with_clicks

    city = with_clicks("""
SELECT 'date:area:city:ads' AS hash_key,
       strftime(day, '%Y-%m-%d') || ':' || area || ':' || city || ':' || ad_id AS field,
       CAST(count(*) AS VARCHAR) AS value
FROM clicks GROUP BY day, area, city, ad_id
""")
    users = with_blacklist("""
SELECT 'date:user:advert:clickcount' AS hash_key,
       strftime(day, '%Y-%m-%d') || ':' || user_id || ':' || ad_id AS field,
       CAST(count(*) AS VARCHAR) AS value
FROM admitted GROUP BY day, user_id, ad_id
""")
    members = with_blacklist("SELECT 'blackList' AS set_key, user_id AS member FROM triggers")
    top = with_clicks("""
, ranked AS (
  SELECT day, area, ad_id, count(*) AS clicks,
         row_number() OVER (PARTITION BY day, area ORDER BY count(*) DESC, ad_id COLLATE "C") AS rank
  FROM clicks GROUP BY day, area, ad_id
)
SELECT 'top3_ads_per_day:' || strftime(day, '%Y-%m-%d') AS hash_key, area AS field,
       '{' || string_agg('"' || ad_id || '":' || CAST(clicks AS VARCHAR), ',' ORDER BY rank) || '}' AS value
FROM ranked WHERE rank <= 3 GROUP BY day, area
""")
    return city, users, members, top


KV_CITY_AD_TOTALS_SQL, KV_USER_AD_COUNTS_SQL, KV_BLACKLIST_SQL, KV_TOP_ADS_JSON_SQL = _kv_sql()
