"""Streams equal their batch counterparts across micro-batches, restarts and replays."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopflow.operators import actions as A
from shopflow.operators import ads as AD
from shopflow.operators import clicks as CK
from shopflow.plans import sinks
from shopflow.plans import stream_jobs as J
from shopflow.plans.sinks import read_latest
from shopflow.sources.tables import read_table
from shopflow.streaming import jobs as SJ
from shopflow.streaming.sources import read_click_stream
from tests.compare import assert_same, duck

RUN = {"availableNow": True}
PARTS = 4


def _slices(table_path, order, parts=PARTS):
    table = pq.read_table(table_path).sort_by([(c, "ascending") for c in order])
    step = -(-table.num_rows // parts)
    return [table.slice(i * step, step) for i in range(parts)]


def _write(slices, out_dir, first=0):
    """Write slices as numbered files in stream order, oldest file first."""
    os.makedirs(out_dir, exist_ok=True)
    for i, piece in enumerate(slices, start=first):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(piece, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


def _split(table_path, out_dir, order, parts=PARTS):
    _write(_slices(table_path, order, parts), out_dir)


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture
def record_files(tables, scratch):
    src = f"{scratch}/records"
    _split(f"{tables}/ad_click_records.parquet", src, ["kafka_partition", "kafka_offset"])
    return src


def _stream(spark, src):
    return read_click_stream(spark, "files", path=src, files_per_batch=1)


def _batch_clicks(spark, tables):
    return CK.parse_click_records(read_table(spark, tables, "ad_click_records"))


def test_city_totals_across_batches_and_restart(spark, tables, scratch):
    src = f"{scratch}/records"
    pieces = _slices(f"{tables}/ad_click_records.parquet", ["kafka_partition", "kafka_offset"])
    # Run over the first two files, then add the rest and restart from the checkpoint.
    _write(pieces[:2], src)
    ckpt, out, store = f"{scratch}/ckpt", f"{scratch}/out", f"{scratch}/kv"
    def writer(batch_id):
        return sinks.EntryFolder(store, batch_id)
    SJ.city_ad_totals(_stream(spark, src), ckpt, out, RUN, writer).awaitTermination()
    first = {tuple(r[:4]): r.clicks for r in read_latest(spark, out, ["day", "area", "city", "ad_id"]).collect()}
    _write(pieces[2:], src, first=2)
    SJ.city_ad_totals(_stream(spark, src), ckpt, out, RUN, writer).awaitTermination()
    final = read_latest(spark, out, ["day", "area", "city", "ad_id"])
    expected = AD.city_ad_totals(_batch_clicks(spark, tables))
    assert_same(final.collect(), expected.select(*final.columns).collect(), "restart totals")
    after = {tuple(r[:4]): r.clicks for r in final.collect()}
    assert all(after[k] >= v for k, v in first.items())
    published = sinks.read_entries(spark, store)
    assert_same(published.select("key", "field", "value").collect(),
                sinks.city_totals_entries(expected).collect(), "published totals")


def test_leaderboard_stream(spark, tables, record_files, scratch):
    SJ.area_top_ads(_stream(spark, record_files), f"{scratch}/c", f"{scratch}/o", 3,
                    RUN).awaitTermination()
    got = SJ.explode_boards(read_latest(spark, f"{scratch}/o", ["day", "area"]))
    want = AD.top_area_ads(AD.area_ad_totals(AD.city_ad_totals(_batch_clicks(spark, tables))), 3)
    assert_same(got.collect(), want.select(*got.columns).collect(), "leaderboard")


@pytest.mark.parametrize("threshold", [2, 3])
def test_blacklist_stream(spark, tables, record_files, scratch, threshold):
    SJ.click_blacklist(_stream(spark, record_files), f"{scratch}/c", f"{scratch}/o", threshold,
                       RUN).awaitTermination()
    bans = {r.user_id for r in read_latest(spark, f"{scratch}/o/bans", ["user_id"]).collect()}
    clicks = _batch_clicks(spark, tables)
    assert bans == {r.user_id for r in AD.blacklist_triggers(clicks, threshold).collect()}
    counts = read_latest(spark, f"{scratch}/o/counts", ["day", "user_id", "ad_id"])
    assert counts.where(F.col("clicks") > threshold).count() == 0
    never = counts.where(~F.col("user_id").isin(list(bans)))
    batch = AD.user_ad_counts(AD.admitted_clicks(clicks, threshold)).where(
        ~F.col("user_id").isin(list(bans)))
    assert_same(never.select("day", "user_id", "ad_id", "clicks").collect(),
                batch.select("day", "user_id", "ad_id", "clicks").collect(), "unbanned counts")


def test_ingest_is_exactly_once(spark, tables, record_files, scratch):
    SJ.ingest_records(_stream(spark, record_files), f"{scratch}/c", f"{scratch}/o",
                      RUN).awaitTermination()
    # A second run over the same input resumes from the checkpoint and writes nothing new.
    SJ.ingest_records(_stream(spark, record_files), f"{scratch}/c", f"{scratch}/o",
                      RUN).awaitTermination()
    got = spark.read.parquet(f"{scratch}/o/clicks").drop("batch")
    want = _batch_clicks(spark, tables)
    assert_same(got.collect(), want.select(*got.columns).collect(), "ingested clicks")
    rejects = spark.read.parquet(f"{scratch}/o/rejects").drop("batch")
    want_rejects = CK.click_record_rejects(read_table(spark, tables, "ad_click_records"))
    assert_same(rejects.collect(), want_rejects.select(*rejects.columns).collect(), "rejects")


def test_late_and_watermarked_totals(spark, tables, record_files, scratch):
    SJ.late_totals(_stream(spark, record_files), f"{scratch}/c1", f"{scratch}/o1",
                   RUN).awaitTermination()
    late = read_latest(spark, f"{scratch}/o1", ["day"])
    by_day = AD.city_ad_totals(_batch_clicks(spark, tables)).groupBy("day").agg(
        F.sum("clicks").alias("clicks"))
    assert_same(late.select("day", "clicks").collect(), by_day.collect(), "late totals")
    SJ.watermarked_city_totals(_stream(spark, record_files), f"{scratch}/c2", f"{scratch}/o2",
                               "1 day", RUN).awaitTermination()
    bounded = {tuple(r[:4]): r.clicks for r in
               read_latest(spark, f"{scratch}/o2", ["day", "area", "city", "ad_id"]).collect()}
    exact = {tuple(r[:4]): r.clicks for r in
             AD.city_ad_totals(_batch_clicks(spark, tables)).collect()}
    assert set(bounded) <= set(exact)
    assert all(0 < v <= exact[k] for k, v in bounded.items())


@pytest.mark.parametrize("stream_job, batch_job", [
    ("stream_city_ad_totals", "city_ad_totals"),
    ("stream_area_top3_ads", "area_top3_ads"),
    ("ingest_click_records", "click_records_parsed"),
    ("stream_category_stats", "category_stats"),
])
def test_registered_streams_on_odd_tables(spark, data_root, stream_job, batch_job):
    from shopflow.plans import actions_jobs, clicks_jobs, stream_jobs

    batch_module = actions_jobs if batch_job == "category_stats" else clicks_jobs
    tables = f"{data_root}/odd"
    got = getattr(stream_jobs, stream_job)(spark, tables)
    want = getattr(batch_module, batch_job)(spark, tables).select(*got.columns)
    assert_same(got.collect(), want.collect(), stream_job)


def test_registered_blacklist_on_odd_tables(spark, data_root):
    from shopflow.plans import clicks_jobs, stream_jobs

    tables = f"{data_root}/odd"
    got = {r.user_id for r in stream_jobs.stream_click_blacklist(spark, tables, threshold=3).collect()}
    want = {r.user_id for r in clicks_jobs.click_blacklist(spark, tables, threshold=3).collect()}
    assert got == want and got


def test_stream_publishes_click_lines(spark, tables, record_files, scratch):
    SJ.publish_click_lines(_stream(spark, record_files), f"{scratch}/c", "text",
                           f"{scratch}/lines", RUN).awaitTermination()
    lines = spark.read.text(f"{scratch}/lines").withColumnRenamed("value", "line")
    again = CK.parse_click_log(lines).withColumnRenamed("province", "area")
    cols = ["ts", "area", "city", "user_id", "ad_id"]
    want = _batch_clicks(spark, tables).select(*cols)
    assert_same(again.select(*cols).collect(), want.collect(), "published lines")


@pytest.mark.parametrize("job, sql", [
    (J.city_ad_totals_watermarked, AD.CITY_AD_TOTALS_SQL),
    (J.ingest_click_records, CK.CLICK_RECORDS_PARSED_SQL),
    (J.stream_ad_click_trend, AD.STREAM_AD_CLICK_TREND_SQL),
    (J.stream_area_top3_ads, AD.AREA_TOP3_ADS_SQL),
    (J.stream_city_ad_totals, AD.CITY_AD_TOTALS_SQL),
    (J.stream_clean_city_ad_totals, None),
    (J.stream_click_blacklist, AD.STREAM_CLICK_BLACKLIST_SQL),
    (J.stream_late_totals, AD.STREAM_LATE_TOTALS_SQL),
])
def test_tables_stored_as_folders(spark, tables, scratch, job, sql):
    """A table may be one file or a folder of part files; a stream reads both."""
    for name, order in (("ad_click_records", ["kafka_partition", "kafka_offset"]), ("visit_actions", ["action_id"])):
        _split(f"{tables}/{name}.parquet", f"{scratch}/{name}.parquet", order)
    want = duck(tables).execute(sql).fetchall() if sql else job(spark, tables).collect()
    assert_same(job(spark, scratch).collect(), want, job.__name__)
