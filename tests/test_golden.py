"""Hand-worked cases pinning edge semantics, on small rows built here."""

import datetime as dt

from pyspark.sql import Row

from shopflow.operators import actions as A
from shopflow.operators import ads as AD
from shopflow.operators import clicks as CK
from shopflow.operators import paths as PT
from shopflow.plans import sinks
from shopflow.schemas import AD_CLICK_RECORDS, RAW_VISIT_ACTIONS


def _action(action_id, session, page, time, click=-1, orders=None, pays=None, date="2018-11-01"):
    return (action_id, date, 1, session, page, time, None, click, -1 if click == -1 else 1,
            orders, None, pays, None, 1)


CASE_A = [
    _action(1, "s1", 1, "2018-11-01 00:00:00", click=1),
    _action(2, "s1", 2, "2018-11-01 00:00:05", click=2),
    _action(3, "s1", 3, "2018-11-01 00:00:05", orders="1,2"),
    _action(4, "s1", 1, "2018-11-01 00:00:09", pays="2"),
    _action(5, "s2", 1, "2018-11-26 11:00:00", click=1),
    _action(6, "s2", 9, "2018-11-26 11:00:01"),
    _action(7, "s2", 2, "2018-11-26 11:00:02", click=2, orders="3"),
    _action(8, "s3", 1, "2018-11-26 12:00:00", orders="3,3,", pays="1"),
    _action(9, "s3", 2, "2018-11-26 12:00:01", click=10),
    _action(10, "s4", 2, "2018-11-26 13:00:00", click=9),
    _action(11, "s5", 1, "2018-12-28 00:00:00", click=1),
]


def _case_a(spark):
    raw = spark.createDataFrame(CASE_A, RAW_VISIT_ACTIONS)
    return A.filter_period(A.normalize_actions(raw), "2018-11-01", "2018-12-28")


def test_page_conversion(spark):
    rows = PT.page_conversion(_case_a(spark), [1, 2, 3, 4]).collect()
    assert sorted(tuple(r) for r in rows) == [(1, 2, 2, 4, 50), (2, 3, 1, 4, 25)]


def test_conversion_truncates(spark):
    # 29 hops 1->2 out of 100 visits of page 1 gives 28 after floating-point division.
    rows = []
    for i in range(100):
        rows.append(_action(2 * i, f"s{i}", 1, "2020-01-01 00:00:00"))
        rows.append(_action(2 * i + 1, f"s{i}", 2 if i < 29 else 5, "2020-01-01 00:00:01"))
    actions = A.normalize_actions(spark.createDataFrame(rows, RAW_VISIT_ACTIONS))
    (row,) = PT.page_conversion(actions, [1, 2]).collect()
    assert (row.transitions, row.visits, row.rate_pct) == (29, 100, 28)


def test_hops_cross_slices(spark):
    # One session spanning three hour slices, with an empty hour in between.
    rows = [_action(1, "s", 1, "2020-01-01 00:59:59"), _action(2, "s", 2, "2020-01-01 01:00:00"),
            _action(3, "s", 3, "2020-01-01 03:10:00"), _action(4, "s", 4, "2020-01-01 03:10:00")]
    actions = A.normalize_actions(spark.createDataFrame(rows, RAW_VISIT_ACTIONS))
    hops = sorted((r.from_page, r.to_page) for r in PT.page_hops(actions).collect())
    assert hops == [(1, 2), (2, 3), (3, 4)]
    (path,) = PT.session_paths(actions).collect()
    assert path.pages == [1, 2, 3, 4]


def test_time_and_list_parsing(spark):
    rows = [
        _action(1, "s", 1, " 2020-01-01 00:00:00 ", orders="5, 6,x,,5,"),
        _action(2, "s", 1, "2020-01-01T00:00:00"),
        _action(3, "s", 1, "2020-02-30 00:00:00"),
        _action(4, "s", 1, "2020-01-01 23:59:60"),
        _action(5, "s", 1, None),
        _action(6, "s", 1, "   "),
        _action(7, "s", 1, "2020-01-01 00:00:00.123", pays=""),
        _action(1, "s", 1, " 2020-01-01 00:00:00 ", orders="5, 6,x,,5,"),
    ]
    raw = spark.createDataFrame(rows, RAW_VISIT_ACTIONS)
    (ok,) = A.normalize_actions(raw).collect()
    assert ok.action_time == dt.datetime(2020, 1, 1) and ok.order_category_ids == [5, 6, 5]
    rejected = {r.action_id: r.reason for r in A.rejected_actions(raw).collect()}
    assert rejected == {2: "malformed", 3: "malformed", 4: "malformed", 5: "missing",
                        6: "missing", 7: "malformed"}


CASE_B = [
    (1, "1543190401000 N a 1 1"), (2, "1543190402000 N b 1 1"), (3, "1543190403000 N a 1 2"),
    (4, "1543190404000 N a 1 1"), (5, "1543190405000 N a 1 2"), (6, "1543190406000 N b 2 3"),
    (7, "1543190407000 N b 2 3"), (8, "1543190408000 N a 2 4"), (9, "1543276801000 S c 2 3"),
    (10, "1543276802000 S c 1 1"),
]


def _case_b(spark):
    received = dt.datetime(2018, 11, 28, tzinfo=dt.timezone.utc)
    records = spark.createDataFrame([(0, seq, received, line) for seq, line in CASE_B],
                                    AD_CLICK_RECORDS)
    return CK.parse_click_records(records)


def test_blacklist_case(spark):
    clicks = _case_b(spark)
    bans = [(r.user_id, r.kafka_offset) for r in AD.blacklist_triggers(clicks, 3).collect()]
    assert bans == [("1", 4)]
    admitted = sorted(r.kafka_offset for r in AD.admitted_clicks(clicks, 3).collect())
    assert admitted == [1, 2, 3, 4, 6, 7, 8, 9]
    counts = sorted((r.day.day, r.user_id, r.ad_id, r.clicks)
                    for r in AD.user_ad_counts(AD.admitted_clicks(clicks, 3)).collect())
    assert counts == [(26, "1", "1", 3), (26, "1", "2", 1), (26, "2", "3", 2), (26, "2", "4", 1),
                      (27, "2", "3", 1)]


def test_city_totals_and_leaderboard(spark):
    totals = AD.city_ad_totals(_case_b(spark))
    got = sorted((r.day.day, r.area, r.city, r.ad_id, r.clicks) for r in totals.collect())
    assert got == [(26, "N", "a", "1", 2), (26, "N", "a", "2", 2), (26, "N", "a", "4", 1),
                   (26, "N", "b", "1", 1), (26, "N", "b", "3", 2), (27, "S", "c", "1", 1),
                   (27, "S", "c", "3", 1)]
    ranked = AD.top_area_ads(AD.area_ad_totals(totals), 3)
    boards = sorted((r.hash_key, r.field, r.value)
                    for r in sinks.top_ads_entries(ranked).collect())
    assert boards == [("top3_ads_per_day:2018-11-26", "N", '{"1":3,"2":2,"3":2}'),
                      ("top3_ads_per_day:2018-11-27", "S", '{"1":1,"3":1}')]


def test_click_value_rejects(spark):
    # Values made up for the test: each breaks the line format in one way.
    values = [None, "  ", "1 N a 1", "x N a 1 1", "1  a 1 1", "1 N a u 1", "1 N a 1 1 extra\r",
              "1 N Port Lumen 1 1"]
    records = spark.createDataFrame(
        [(0, i, dt.datetime(2020, 1, 1), v) for i, v in enumerate(values)], AD_CLICK_RECORDS)
    reasons = {r.kafka_offset: r.reason for r in CK.click_record_rejects(records).collect()}
    assert reasons == {0: "null", 1: "empty", 2: "short", 3: "bad_time", 4: "bad_field",
                       5: "bad_field", 7: "bad_field"}
    (ok,) = CK.parse_click_records(records).collect()
    assert (ok.kafka_offset, ok.area, ok.city, ok.user_id, ok.ad_id) == (6, "N", "a", "1", "1")
    (line,) = CK.render_click_lines(CK.parse_click_records(records)).collect()
    assert line.line == "1 N a 1 1"


def test_log_reasons(spark):
    lines = spark.createDataFrame([Row(line=v) for v in [
        "# header", "", "1 P c 2 3", "1 P c 2 3", "1 P c"]])
    assert sorted(r.reason for r in CK.click_log_rejects(lines).collect()) == [
        "comment", "empty", "short"]
    assert CK.parse_click_log(lines).count() == 2


def test_click_times_and_ids_out_of_range_are_rejected(spark):
    rows = [(0, i, None, v) for i, v in enumerate([
        "1772409600000 East Haven 5 7", "1772409600000000000 East Haven 5 7",
        "1772409600000 East Haven 5\r 7", "9999999999999999999999 East Haven 5 7"])]      # made-up records
    records = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, received_at timestamp, value string")
    assert [r.kafka_offset for r in CK.parse_click_records(records).collect()] == [0]
    assert {r.kafka_offset: r.reason for r in CK.click_record_rejects(records).collect()} == {
        1: "bad_time", 2: "bad_field", 3: "bad_time"}


def _session(rows):
    """Made-up actions of one session: (action_id, second, page, category clicked, categories paid)."""
    start = dt.datetime(2026, 3, 2)
    return [(i, start + dt.timedelta(seconds=sec), "s", 1, page, click, None, pay, None) for i, sec, page, click, pay in rows]


ACTION = ("action_id long, action_time timestamp_ntz, session_id string, user_id long, page_id long, "
          "click_category_id long, order_category_ids array<long>, pay_category_ids array<long>, search_keyword string")


def test_payment_leaves_features_unchanged(spark):
    from shopflow.operators.learn import SESSION_FEATURES, session_features

    before = [(1, 0, 3, 5, None), (2, 40, 4, 6, None)]
    paid = before + [(3, 90, 9, None, [5]), (4, 500, 8, 7, None)]
    plain, payer = (session_features(spark.createDataFrame(_session(rows), ACTION)).first() for rows in (before, paid))
    assert [plain[f] for f in SESSION_FEATURES] == [payer[f] for f in SESSION_FEATURES]
    assert (plain.label, payer.label) == (0.0, 1.0)


def test_large_session_is_cut_by_rows(spark):
    # 50,000 made-up actions of one session within the hour, 8,000 of them in one second.
    from pyspark.sql import functions as F

    n, bound = 50_000, 2_000
    actions = spark.range(n).select(
        F.col("id").alias("action_id"), F.lit("s").alias("session_id"), (F.col("id") * 7 % 50).alias("page_id"),
        (F.lit("2026-03-02 10:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=F.when(
            F.col("id") < 8_000, 0).otherwise(F.floor(F.col("id") / 20)))).alias("action_time"))
    sizes = [r["count"] for r in PT.sliced(actions, cuts=PT.session_cuts(actions, bound)).groupBy("session_id", "slice").count().collect()]
    assert sum(sizes) == n and max(sizes) <= 2 * bound
    pages = [i * 7 % 50 for i in range(n)]
    assert PT.session_paths(actions, max_rows=bound).first().pages == pages
    hops = {r.action_id: r.to_page for r in PT.page_hops(actions, max_rows=bound).collect()}
    assert hops == dict(enumerate(pages[1:]))
    assert [r.sessions for r in PT.funnel_completion(actions, [0, 7, 14], max_rows=bound).collect()] == [1, 1, 1]


def test_unconverged_page_scores_are_an_error(spark):
    import pytest
    from shopflow.operators.graph import weighted_pagerank

    edges = spark.createDataFrame([(1, 2, 1), (2, 3, 1), (3, 1, 5), (3, 2, 1)], "src long, dst long, weight long")
    with pytest.raises(RuntimeError):
        weighted_pagerank(edges, max_iter=2)


def test_larger_tables_have_more_tasks_not_larger_ones(spark, monkeypatch):
    from pyspark.sql import functions as F

    monkeypatch.setattr(PT, "TASK_ROWS", 500, raising=False)
    actions = spark.range(20_000).select(
        F.col("id").alias("action_id"), F.concat(F.lit("s"), F.col("id") % 4_000).alias("session_id"),
        F.lit("2026-03-01 10:00:00").cast("timestamp_ntz").alias("action_time"), (F.col("id") % 7).alias("page_id"))
    keyed = PT.sliced(actions, cuts=PT.session_cuts(actions))
    sizes = [r["count"] for r in keyed.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) < 1_000
    for none in (actions.where("false"), actions.where("action_id < 0")):
        assert PT.session_cuts(none) == (0, None) and PT.page_hops(none).isEmpty()
