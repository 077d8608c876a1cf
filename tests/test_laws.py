"""Laws the queries promise, checked on the tables with nulls, repeats and repeated keys."""

import pytest
from pyspark.sql import functions as F

from shopflow.operators import actions as A
from shopflow.operators import ads as AD
from shopflow.operators import clicks as CK
from shopflow.operators import paths as PT
from shopflow.operators import text as TX
from shopflow.sources.tables import read_table
from tests.compare import bag


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def raw(spark, odd):
    return read_table(spark, odd, "visit_actions")


@pytest.fixture(scope="module")
def records(spark, odd):
    return read_table(spark, odd, "ad_click_records")


def test_typed_and_rejected_partition_the_actions(raw):
    typed = {r.action_id for r in A.normalize_actions(raw).select("action_id").collect()}
    rejected = {r.action_id for r in A.rejected_actions(raw).collect()}
    assert not typed & rejected
    assert typed | rejected == {r.action_id for r in raw.select("action_id").distinct().collect()}


def test_parsed_and_rejected_partition_the_records(records):
    key = ["kafka_partition", "kafka_offset"]
    parsed = {tuple(r) for r in CK.parse_click_records(records).select(*key).collect()}
    rejected = {tuple(r) for r in CK.click_record_rejects(records).select(*key).collect()}
    assert not parsed & rejected
    assert parsed | rejected == {tuple(r) for r in records.select(*key).distinct().collect()}


def test_hops_are_actions_minus_sessions(raw):
    actions = A.normalize_actions(raw)
    hops = PT.page_transitions(actions).agg(F.sum("transitions")).first()[0]
    assert hops == actions.count() - actions.select("session_id").distinct().count()
    paths = PT.session_paths(actions).agg(F.sum("n_actions")).first()[0]
    assert paths == actions.count()


def test_rates_and_funnel_bounds(raw):
    actions = A.normalize_actions(raw)
    rows = PT.page_conversion(actions, [1, 2, 3, 4, 5, 6, 7]).collect()
    assert rows and all(0 <= r.rate_pct <= 100 and r.transitions <= r.visits for r in rows)
    steps = [r.sessions for r in sorted(PT.funnel_completion(actions, [1, 2, 3, 4]).collect())]
    assert steps == sorted(steps, reverse=True)


def test_area_totals_sum_city_totals(records):
    city = AD.city_ad_totals(CK.parse_click_records(records))
    area = AD.area_ad_totals(city)
    by = ["day", "area"]
    assert bag(city.groupBy(*by).agg(F.sum("clicks")).collect()) == \
        bag(area.groupBy(*by).agg(F.sum("clicks")).collect())
    shares = AD.area_city_share(city).groupBy(*by).agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 for r in shares)


@pytest.mark.parametrize("threshold", [2, 3, 5])
def test_admitted_counts_never_exceed_threshold(records, threshold):
    clicks = CK.parse_click_records(records)
    counts = AD.user_ad_counts(AD.admitted_clicks(clicks, threshold))
    assert counts.where(F.col("clicks") > threshold).count() == 0
    banned = [r.user_id for r in AD.blacklist_triggers(clicks, threshold).collect()]
    free = AD.city_ad_totals(clicks.where(~F.col("user_id").isin(banned))).collect()
    clean = AD.city_ad_totals(AD.admitted_clicks(clicks, threshold).where(
        ~F.col("user_id").isin(banned))).collect()
    assert bag(free) == bag(clean)


def test_word_count_sums_to_tokens(spark, odd):
    docs = read_table(spark, odd, "documents")
    counted = TX.word_count(docs).agg(F.sum("count")).first()[0]
    tokens = docs.select(F.explode(F.split("text", " ")).alias("w")).where("w <> ''").count()
    assert counted == tokens
