"""Searches across slices, result spans, restarts and counts of dropped actions."""

from pyspark.sql import Observation

from shopflow.operators.outcomes import search_outcomes
from shopflow.plans import actions_jobs, clicks_jobs, stream_jobs
from shopflow.plans.sinks import read_latest, upsert_batch
from shopflow.operators import ads
from tests.compare import assert_same, duck


def test_searches_in_small_slices(spark, data_root):
    actions = actions_jobs.typed_actions(spark, f"{data_root}/sf0.001", (
        *actions_jobs.CATEGORY_COLUMNS, "session_id", "page_id", "search_keyword"))
    assert_same(search_outcomes(actions, max_rows=3).collect(), search_outcomes(actions).collect(), "slices")


def test_upserts_over_spans(spark, scratch):
    for batch in range(6):
        rows = spark.createDataFrame([(batch % 4, batch), (9, batch)], "k int, v int")
        upsert_batch(rows, f"{scratch}/out", batch, ["k"], span=2)
    # A repeated batch changes nothing.
    upsert_batch(rows, f"{scratch}/out", 5, ["k"], span=2)
    got = {r.k: r.v for r in read_latest(spark, f"{scratch}/out", ["k"], span=2).collect()}
    assert got == {0: 4, 1: 5, 2: 2, 3: 3, 9: 5}


def test_restarts_lose_nothing(spark, data_root):
    tables = f"{data_root}/sf0.001"
    got = stream_jobs.stream_restart_totals(spark, tables)
    assert_same(got.collect(), clicks_jobs.city_ad_totals(spark, tables).select(*got.columns).collect(), "restarts")


def test_click_trend(spark, data_root):
    tables = f"{data_root}/sf0.001"
    got = stream_jobs.stream_ad_click_trend(spark, tables).collect()
    assert_same(got, duck(tables).execute(ads.STREAM_AD_CLICK_TREND_SQL).fetchall(), "trend")


def test_dropped_actions_are_counted(spark, data_root):
    tables, dropped = f"{data_root}/sf0.001", Observation()
    actions_jobs.category_top10(spark, tables, dropped=dropped).collect()
    assert dropped.get["dropped"] == actions_jobs.actions_rejected(spark, tables).count() > 0
