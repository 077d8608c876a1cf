"""Physical plans: no Python UDF or Cartesian product in batch plans, per-group limits in place."""

import pytest

from shopflow.plans import actions_jobs as AJ
from shopflow.plans import clicks_jobs as CJ
from shopflow.plans import misc_jobs as MJ
from shopflow.plans import outcome_jobs as OJ


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("job", [AJ.category_top10, AJ.category_top_sessions,
                                 CJ.click_blacklist, CJ.area_top3_ads,
                                 CJ.user_ad_counts])
def test_no_python_or_cartesian(spark, tables, job):
    plan = _plan(job(spark, tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_top_k_nodes(spark, tables):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "TakeOrderedAndProject" in _plan(AJ.category_top10(spark, tables))
        assert "WindowGroupLimit" in _plan(CJ.area_top3_ads(spark, tables))
        assert "WindowGroupLimit" in _plan(AJ.category_top_sessions(spark, tables))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_scan_prunes_columns(spark, tables):
    plan = _plan(CJ.city_ad_totals(spark, tables))
    assert "ReadSchema: struct<kafka_partition:int,kafka_offset:bigint,value:string>" in plan


@pytest.mark.parametrize("job", [AJ.category_top_sessions, CJ.user_ad_counts, MJ.orphan_references,
                                 ])
def test_facts_are_scanned_once(spark, tables, job):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(job(spark, tables))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert sum("action_id#" in s or "kafka_offset#" in s for s in scans) == 1


def test_audience_cube_spreads_no_actions(spark, tables):
    assert "Expand" not in _plan(MJ.audience_cube(spark, tables))


def test_recommendations_pair_no_user_with_every_product(spark, tables):
    plan = _plan(MJ.product_recommendations(spark, tables))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_searches_send_no_action_by_keyword(spark, tables):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "hashpartitioning(search_keyword" not in _plan(OJ.search_outcomes(spark, tables))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
