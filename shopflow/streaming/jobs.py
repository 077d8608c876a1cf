"""Streaming jobs: each starts a query with one checkpoint and idempotent sinks.

Every job takes a stream of raw records, a checkpoint folder and an output
folder, and returns the started ``StreamingQuery``. Results are upserted per
micro-batch (absolute values), so a replayed batch or a restart from the
checkpoint leaves published values unchanged; ``read_latest`` reads the
current values back. Optional key-value writers publish the same values to
a serving store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shopflow.functions.parsing import instant_day
from shopflow.operators import ads as AD
from shopflow.operators import categories as C
from shopflow.operators.actions import normalize_actions
from shopflow.operators.clicks import RECORD_KEY, click_record_rejects, parse_click_records
from shopflow.plans import sinks
from shopflow.streaming import state as S

DEFAULT_TRIGGER = {"processingTime": "5 seconds"}
CITY_KEYS = ["day", "area", "city", "ad_id"]
BOARD_KEYS = ["day", "area"]


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_clicks(records: DataFrame) -> DataFrame:
    """Typed clicks of a record stream, each (partition, offset) counted once.

    A replay is recognised however late it comes, from the ranges of offsets
    read so far.
    """
    return parse_click_records(S.new_records(records), deduplicate=False)


def _start(df: DataFrame, handler, checkpoint: str, trigger: dict | None,
           mode: str = "update", name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(handler)
    return start_query(writer.queryName(name) if name else writer, df, checkpoint, trigger)


def start_query(writer: DataStreamWriter, df: DataFrame, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Start a query with the state store that its operators need; the session keeps its own setting."""
    conf = df.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start()
    finally:
        conf.set(STATE_STORE, before)


def _publish_city_totals(totals: DataFrame, checkpoint: str, out: str, trigger: dict | None, writer,
                         publish: bool = True) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        if not publish:
            batch.write.format("noop").mode("overwrite").save()
            return
        batch = batch.persist()
        sinks.upsert_batch(batch, out, batch_id, CITY_KEYS)
        if writer is not None:
            sinks.publish_hash(sinks.city_totals_entries(batch), writer(batch_id))
        batch.unpersist()

    return _start(totals, handle, checkpoint, trigger)


def city_ad_totals(records: DataFrame, checkpoint: str, out: str, trigger: dict | None = None,
                   writer=None, publish: bool = True) -> StreamingQuery:
    """Running clicks per (day, area, city, ad); changed totals upserted each batch.

    With ``publish=False``, for the time that the results cannot be reached,
    totals are kept in the query's state only; ``unpublished_totals`` lists
    them later.
    """
    return _publish_city_totals(AD.city_ad_totals(stream_clicks(records)), checkpoint, out, trigger, writer, publish)


def clean_city_ad_totals(records: DataFrame, checkpoint: str, out: str, threshold: int = 100,
                         trigger: dict | None = None, writer=None) -> StreamingQuery:
    """Running clicks per (day, area, city, ad) without those of users banned by then.

    Clicks are admitted in the order in which the broker received them; those
    counted before a ban stay counted, so a published total never falls.
    """
    order = ("received_at", *RECORD_KEY)
    clicks = S.admitted(stream_clicks(records).select("user_id", *CITY_KEYS, *order), threshold, order)
    return _publish_city_totals(AD.city_ad_totals(clicks), checkpoint, out, trigger, writer)


def saved_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """City totals as the stopped query saved them in its state, which is only read."""
    operators = spark.read.format("state-metadata").load(checkpoint)
    (totals,) = operators.where("operatorName = 'stateStoreSave'").select("operatorId").distinct().first()
    state = spark.read.format("statestore").option("operatorId", totals).load(checkpoint)
    return state.select("key.*", F.col("value.count").alias("clicks"))


def unpublished_totals(spark: SparkSession, checkpoint: str, out: str) -> DataFrame:
    """City totals whose published value is not the saved one, after the query has stopped.

    ``published`` is null for totals that were never published.
    """
    saved = saved_totals(spark, checkpoint).withColumnRenamed("clicks", "saved")
    published = sinks.read_latest(spark, out, CITY_KEYS).withColumnRenamed("clicks", "published")
    both = saved.join(published, CITY_KEYS, "left")
    return both.where(~F.col("saved").eqNullSafe(F.col("published")))


def late_totals(records: DataFrame, checkpoint: str, out: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Clicks per event day, and how many of them arrived on a later UTC day."""
    clicks = stream_clicks(records)
    late = instant_day(F.col("received_at")) > F.col("day")
    totals = clicks.groupBy("day").agg(F.count(F.lit(1)).alias("clicks"),
                                       F.count_if(late).alias("late_clicks"))
    return _start(totals, lambda b, i: sinks.upsert_batch(b, out, i, ["day"]), checkpoint, trigger)


def ad_click_trend(records: DataFrame, checkpoint: str, out: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Clicks of each ad in the hour before every ten-minute mark, late clicks included."""
    trend = stream_clicks(records).groupBy(F.window("ts", "1 hour", "10 minutes").alias("w"), "ad_id").agg(
        F.count(F.lit(1)).alias("clicks")).select(F.col("w.end").alias("window_end"), "ad_id", "clicks")
    return _start(trend, lambda b, i: sinks.upsert_batch(b, out, i, ["window_end", "ad_id"]), checkpoint, trigger)


def watermarked_city_totals(records: DataFrame, checkpoint: str, out: str, lateness: str = "1 day",
                            trigger: dict | None = None) -> StreamingQuery:
    """City totals with bounded lateness: state of days behind the watermark is dropped.

    Groups by a one-day event-time window (aligned to UTC midnight) so the
    state store can evict closed days; de-duplication is bounded by the
    same watermark.
    """
    clicks = parse_click_records(records, deduplicate=False).withWatermark("ts", lateness)
    clicks = clicks.dropDuplicatesWithinWatermark(list(RECORD_KEY))
    totals = (clicks.groupBy(F.window("ts", "1 day"), "area", "city", "ad_id")
              .agg(F.count(F.lit(1)).alias("clicks"))
              .select(instant_day(F.col("window.start")).alias("day"), "area", "city", "ad_id",
                      "clicks"))
    return _start(totals, lambda b, i: sinks.upsert_batch(b, out, i, CITY_KEYS), checkpoint, trigger)


def area_top_ads(records: DataFrame, checkpoint: str, out: str, n: int = 3,
                 trigger: dict | None = None, writer=None) -> StreamingQuery:
    """Live top-n ads per (day, area), re-ranked after every batch that changes them."""
    def handle(boards: DataFrame, batch_id: int) -> None:
        boards = boards.persist()
        sinks.upsert_batch(boards, out, batch_id, BOARD_KEYS)
        if writer is not None:
            sinks.publish_hash(sinks.top_ads_entries(explode_boards(boards)), writer(batch_id))
        boards.unpersist()

    return _start(S.leaderboards(stream_clicks(records), n), handle, checkpoint, trigger, mode="append")


def explode_boards(boards: DataFrame) -> DataFrame:
    """Leaderboard rows (day, area, board) as ranked rows (day, area, ad_id, clicks, rank)."""
    return boards.select("day", "area", F.posexplode("board").alias("pos", "e")).select(
        "day", "area", F.col("e.ad_id").alias("ad_id"), F.col("e.clicks").alias("clicks"),
        (F.col("pos") + 1).cast("int").alias("rank"))


def click_blacklist(records: DataFrame, checkpoint: str, out: str, threshold: int = 100,
                    trigger: dict | None = None, writer=None) -> StreamingQuery:
    """Live blacklist: admitted counts per (day, user, ad), and bans.

    ``out`` receives two upsert folders: ``counts`` (absolute admitted
    counts) and ``bans`` (the triggering click of each banned user).
    """
    clicks = stream_clicks(records).select("user_id", "day", "ad_id", "ts", *RECORD_KEY)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        counts = batch.groupBy("day", "user_id", "ad_id").agg(F.max("admitted").alias("clicks"))
        bans = batch.where("bans").select("user_id", "day", "ad_id", *RECORD_KEY)
        sinks.upsert_batch(counts, f"{out}/counts", batch_id, ["day", "user_id", "ad_id"])
        sinks.upsert_batch(bans, f"{out}/bans", batch_id, ["user_id"])
        if writer is not None:
            sinks.publish_hash(sinks.user_counts_entries(counts), writer(batch_id))
            sinks.publish_set(sinks.blacklist_members(bans), writer(batch_id))
        batch.unpersist()

    return _start(S.admitted(clicks, threshold, AD.CLICK_ORDER), handle, checkpoint, trigger, mode="append")


def ingest_records(records: DataFrame, checkpoint: str, out: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Append valid clicks to ``out/clicks`` and rejects to ``out/rejects``.

    A record key seen before (in an earlier batch or before a restart) is
    not written again; a replayed batch replaces its own folders.
    """
    unique = S.new_records(records)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        sinks.write_batch(parse_click_records(batch, deduplicate=False), f"{out}/clicks", batch_id)
        sinks.write_batch(click_record_rejects(batch, deduplicate=False), f"{out}/rejects", batch_id)
        batch.unpersist()

    return _start(unique, handle, checkpoint, trigger, mode="append")


def category_stats(actions: DataFrame, checkpoint: str, out: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Live click, order and payment counts per category; repeated action_ids count once."""
    unique = actions.dropDuplicates(["action_id"])
    stats = C.category_stats(normalize_actions(unique, deduplicate=False))
    return _start(stats, lambda b, i: sinks.upsert_batch(b, out, i, ["category_id"]), checkpoint, trigger)


def publish_click_lines(records: DataFrame, checkpoint: str, sink: str = "text",
                        path: str | None = None, trigger: dict | None = None,
                        **options: str) -> StreamingQuery:
    """Re-publish parsed clicks as five-field keyless records, continuously.

    ``sink="kafka"`` writes to a topic (options: kafka.bootstrap.servers,
    topic); ``sink="text"`` appends text files under ``path``.
    """
    from shopflow.operators.clicks import render_click_lines

    lines = render_click_lines(stream_clicks(records)).select(F.col("line").alias("value"))
    writer = lines.writeStream.outputMode("append")
    if sink == "kafka":
        writer = writer.format("kafka").options(**options)
    else:
        writer = writer.format("text").option("path", path)
    return start_query(writer, lines, checkpoint, trigger)
