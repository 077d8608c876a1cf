"""Streaming jobs run to the end of their input, returning the published result.

Each reads the exported topic records (or actions) under ``tables_dir`` as
a file stream, processes everything available, and reads the upserted
result back. Checkpoints and outputs live in a fresh folder under the
session's shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.plans import params as P
from shopflow.plans.sinks import EntryFolder, read_latest
from shopflow.session import scratch_path
from shopflow.sources.tables import read_table, table_path
from shopflow.streaming import jobs as SJ
from shopflow.streaming.sources import read_action_stream, read_click_stream

RUN_TO_END = {"availableNow": True}


def _files_of(tables_dir: str, name: str) -> str:
    """A table's path as a pattern: a stream takes a plain path for a folder, but a table may be a single file."""
    return table_path(tables_dir, f"{{{name}}}")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_click_stream(spark, "files", path=_files_of(tables_dir, "ad_click_records"))


def _run(start, spark: SparkSession, name: str) -> str:
    base = scratch_path(spark, name)
    start(f"{base}/checkpoint", f"{base}/out").awaitTermination()
    return f"{base}/out"


def _store(spark: SparkSession, name: str):
    """Writer factories of a fresh folder-backed key-value store, versioned by batch id."""
    path = scratch_path(spark, name)
    return lambda batch_id: EntryFolder(path, batch_id)


def stream_city_ad_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running city totals; changed totals are also upserted into a key-value hash."""
    writer = _store(spark, "stream_city_ad_totals_kv")
    out = _run(lambda c, o: SJ.city_ad_totals(_records(spark, tables_dir), c, o, RUN_TO_END,
                                              writer),
               spark, "stream_city_ad_totals")
    return read_latest(spark, out, ["day", "area", "city", "ad_id"])


def stream_restart_totals(spark: SparkSession, tables_dir: str, restarts: int = 2) -> DataFrame:
    """City totals through stops in mid-stream and restarts from the same checkpoint.

    The topic's records are read in offset order, a file a batch. Every run but
    the last is stopped after its first finished batch.
    """
    base, writer = scratch_path(spark, "stream_restart_totals"), _store(spark, "stream_restart_totals_kv")
    read_table(spark, tables_dir, "ad_click_records").repartitionByRange(
        2 * restarts + 2, "kafka_partition", "kafka_offset").write.parquet(f"{base}/records")

    def start(trigger: dict) -> StreamingQuery:
        records = read_click_stream(spark, "files", path=f"{base}/records", files_per_batch=1)
        return SJ.city_ad_totals(records, f"{base}/checkpoint", f"{base}/out", trigger, writer)

    for _ in range(restarts):
        query = start({"processingTime": "0 seconds"})
        while not query.recentProgress and not query.awaitTermination(0.2):
            pass
        query.stop()
    start(RUN_TO_END).awaitTermination()
    return read_latest(spark, f"{base}/out", SJ.CITY_KEYS)


def stream_clean_city_ad_totals(spark: SparkSession, tables_dir: str,
                                threshold: int = P.BAN_THRESHOLD) -> DataFrame:
    """City totals of the clicks that the live blacklist admits, in the order of the stream."""
    writer = _store(spark, "stream_clean_city_ad_totals_kv")
    out = _run(lambda c, o: SJ.clean_city_ad_totals(_records(spark, tables_dir), c, o, threshold, RUN_TO_END, writer),
               spark, "stream_clean_city_ad_totals")
    return read_latest(spark, out, SJ.CITY_KEYS)


def published_totals_audit(spark: SparkSession, tables_dir: str, outage: str = "7 days") -> DataFrame:
    """City totals to publish again after an outage of the results at the end of the stream.

    Records received in the last ``outage`` before the newest one are counted by
    the stream, but their totals reach no results. Saved totals come from the
    stopped stream's own state.
    """
    base = scratch_path(spark, "published_totals_audit")
    records = read_table(spark, tables_dir, "ad_click_records")
    newest = records.agg(F.max("received_at")).first()[0]
    late = F.coalesce(F.col("received_at") > F.lit(newest) - F.expr(f"INTERVAL {outage}"), F.lit(False))
    for publish, part in ((True, records.where(~late)), (False, records.where(late))):
        part.write.mode("append").parquet(f"{base}/records")
        SJ.city_ad_totals(read_click_stream(spark, "files", path=f"{base}/records"), f"{base}/checkpoint",
                          f"{base}/out", RUN_TO_END, publish=publish).awaitTermination()
    return SJ.unpublished_totals(spark, f"{base}/checkpoint", f"{base}/out")


def stream_ad_click_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks of each ad in the hour before every ten-minute mark, from a stream."""
    out = _run(lambda c, o: SJ.ad_click_trend(_records(spark, tables_dir), c, o, RUN_TO_END),
               spark, "stream_ad_click_trend")
    return read_latest(spark, out, ["window_end", "ad_id"])


def stream_late_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per event day and how many arrived on a later day, from a stream."""
    out = _run(lambda c, o: SJ.late_totals(_records(spark, tables_dir), c, o, RUN_TO_END),
               spark, "stream_late_totals")
    return read_latest(spark, out, ["day"]).select("day", "clicks", "late_clicks")


def city_ad_totals_watermarked(spark: SparkSession, tables_dir: str,
                               lateness: str = "1 day") -> DataFrame:
    """City totals from a stream with bounded lateness."""
    out = _run(lambda c, o: SJ.watermarked_city_totals(_records(spark, tables_dir), c, o,
                                                       lateness, RUN_TO_END),
               spark, "city_ad_totals_watermarked")
    return read_latest(spark, out, ["day", "area", "city", "ad_id"])


def stream_area_top3_ads(spark: SparkSession, tables_dir: str, n: int = P.TOP_ADS) -> DataFrame:
    """Live leaderboards; each batch also republishes the changed JSON boards."""
    writer = _store(spark, "stream_area_top3_ads_kv")
    out = _run(lambda c, o: SJ.area_top_ads(_records(spark, tables_dir), c, o, n, RUN_TO_END,
                                            writer),
               spark, "stream_area_top3_ads")
    return SJ.explode_boards(read_latest(spark, out, ["day", "area"]))


def stream_click_blacklist(spark: SparkSession, tables_dir: str,
                           threshold: int = P.BAN_THRESHOLD) -> DataFrame:
    """Users banned by the live blacklist by the end of the stream."""
    writer = _store(spark, "stream_click_blacklist_kv")
    out = _run(lambda c, o: SJ.click_blacklist(_records(spark, tables_dir), c, o, threshold,
                                               RUN_TO_END, writer),
               spark, "stream_click_blacklist")
    return read_latest(spark, f"{out}/bans", ["user_id"]).select("user_id")


def ingest_click_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clicks table written by continuous ingestion."""
    out = _run(lambda c, o: SJ.ingest_records(_records(spark, tables_dir), c, o, RUN_TO_END),
               spark, "ingest_click_records")
    return spark.read.parquet(f"{out}/clicks").drop("batch")


def stream_category_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category counts kept live over a stream of actions."""
    actions = read_action_stream(spark, _files_of(tables_dir, "visit_actions"))
    out = _run(lambda c, o: SJ.category_stats(actions, c, o, RUN_TO_END),
               spark, "stream_category_stats")
    return read_latest(spark, out, ["category_id"])
