"""What streams remember, driven through real queries and directly."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopflow.operators import ads as AD
from shopflow.operators.clicks import parse_click_records
from shopflow.plans import clicks_jobs, stream_jobs
from shopflow.plans.sinks import read_latest
from shopflow.schemas import AD_CLICK_RECORDS
from shopflow.streaming import jobs as SJ
from shopflow.streaming import state as S
from shopflow.streaming.sources import read_click_stream
from tests.compare import assert_same

RUN = {"availableNow": True}
START = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)


def _record(offset, user=1, ad=1, partition=0, city="Rom"):
    """A made-up click record, received a second after the one before it."""
    at = START + dt.timedelta(seconds=offset)
    return partition, offset, at, f"{int(at.timestamp() * 1000)} Nord {city} {user} {ad}"


def _feed(spark, folder, rows):
    spark.createDataFrame(rows, AD_CLICK_RECORDS).write.mode("append").parquet(folder)


def test_ranges_against_a_plain_set():
    rng = np.random.default_rng(0)
    ranges, seen = np.zeros((0, 2), dtype=np.int64), set()
    for _ in range(50):
        offsets = np.unique(rng.integers(0, 300, 20))
        inside = S.within(offsets, ranges)
        assert inside.tolist() == [int(o) in seen for o in offsets]
        if not inside.all():
            ranges = S.extended(ranges, offsets[~inside])
        seen |= set(offsets.tolist())
        assert sorted(seen) == [o for first, last in ranges for o in range(first, last + 1)]
        assert (ranges[1:, 0] > ranges[:-1, 1] + 1).all()


def test_replays_and_gaps_count_once_and_state_stays_small(spark, scratch):
    src, ckpt, out = f"{scratch}/in", f"{scratch}/c", f"{scratch}/o"
    ordered, gap = list(range(400)), [o for o in range(400, 900) if o not in (500, 501, 700)]
    for offsets in (ordered, ordered[100:] + gap, [500, 10, 899, 899]):
        _feed(spark, src, [_record(o) for o in offsets])
        SJ.city_ad_totals(read_click_stream(spark, "files", path=src), ckpt, out, RUN).awaitTermination()
    assert [r.clicks for r in read_latest(spark, out, SJ.CITY_KEYS).collect()] == [898]
    operators = spark.read.format("state-metadata").load(ckpt)
    (op,) = operators.where("operatorName LIKE 'transformWithState%'").select("operatorId").distinct().first()
    kept = (spark.read.format("statestore").option("operatorId", op).option("stateVarName", "ranges")
            .option("flattenCollectionTypes", "true").load(ckpt))
    ranges = sorted(tuple(r[0]) for r in kept.select("list_element").collect())
    assert ranges == [(0, 500), (502, 699), (701, 899)]


def test_a_ban_writes_and_keeps_little(spark, scratch):
    src, ckpt, out = f"{scratch}/in", f"{scratch}/c", f"{scratch}/o"
    for offsets in (range(0, 4), range(4, 7), range(7, 9)):
        # User 1 clicks one ad all the time, user 2 changes ads.
        _feed(spark, src, [_record(o, 1, 1) for o in offsets] + [_record(o, 2, o % 3, 1) for o in offsets])
        SJ.click_blacklist(read_click_stream(spark, "files", path=src), ckpt, out, 5, RUN).awaitTermination()
    assert [(r.user_id, r.kafka_offset) for r in read_latest(spark, f"{out}/bans", ["user_id"]).collect()] == [("1", 4)]
    counts = read_latest(spark, f"{out}/counts", ["day", "user_id", "ad_id"])
    assert sorted((r.user_id, r.ad_id, r.clicks) for r in counts.collect()) == [
        ("1", "1", 5), ("2", "0", 3), ("2", "1", 3), ("2", "2", 3)]
    written = spark.read.parquet(f"{out}/counts/span=0").where("batch = 2")
    assert sorted(r.ad_id for r in written.collect()) == ["1", "2"]         # only what the last batch changed


def test_clicks_of_a_week_are_one_entry_and_late_ones_count(spark, scratch):
    src, ckpt, out = f"{scratch}/in", f"{scratch}/c", f"{scratch}/o"
    day = 86_400
    # Made-up clicks of user 1 on ads 1 and 2, a day or weeks apart; the last batch brings late ones of the first day.
    for clicks in ([(0, 1), (1, 2), (day, 1)], [(21 * day, 1), (21 * day + 1, 2)], [(2, 1), (3, 2), (4, 1)]):
        _feed(spark, src, [_record(at, ad=ad) for at, ad in clicks])
        SJ.click_blacklist(read_click_stream(spark, "files", path=src), ckpt, out, 4, RUN).awaitTermination()
    counts = read_latest(spark, f"{out}/counts", ["day", "user_id", "ad_id"]).orderBy("day", "ad_id").collect()
    assert [((r.day - START.date()).days, r.ad_id, r.clicks) for r in counts] == [
        (0, "1", 3), (0, "2", 2), (1, "1", 1), (21, "1", 1), (21, "2", 1)]
    operators = spark.read.format("state-metadata").load(ckpt).where("operatorName LIKE 'transformWithState%'")
    admission = operators.agg(F.min("operatorId")).first()[0]
    kept = spark.read.format("statestore").option("operatorId", admission).option("stateVarName", "counts").load(ckpt)
    assert kept.count() == 2


@pytest.fixture
def in_event_order(spark, data_root):
    """Made-up arrival: the records of sf0.001 received in the order of their event times."""
    records = spark.read.parquet(f"{data_root}/sf0.001/ad_click_records.parquet")
    clicks = parse_click_records(records)
    return records.drop("received_at").dropDuplicates(["kafka_partition", "kafka_offset"]).join(
        clicks.select("kafka_partition", "kafka_offset", F.col("ts").alias("received_at")),
        ["kafka_partition", "kafka_offset"]).select("kafka_partition", "kafka_offset", "received_at", "value")


def test_clean_totals_equal_the_batch_job_in_event_order(spark, data_root, in_event_order, scratch):
    for part in ("received_at <= '2026-03-16'", "received_at > '2026-03-16'"):
        in_event_order.where(part).write.mode("append").parquet(f"{scratch}/in")
        SJ.clean_city_ad_totals(read_click_stream(spark, "files", path=f"{scratch}/in"), f"{scratch}/c", f"{scratch}/o",
                                3, RUN).awaitTermination()
    got = read_latest(spark, f"{scratch}/o", SJ.CITY_KEYS)
    want = clicks_jobs.clean_city_ad_totals(spark, f"{data_root}/sf0.001", threshold=3)
    assert_same(got.collect(), want.select(*got.columns).collect(), "clean totals")
    assert want.agg(F.sum("clicks")).first()[0] < in_event_order.count()


def test_clean_totals_send_only_what_they_need(spark, scratch, monkeypatch):
    sent, admitted = [], S.admitted
    monkeypatch.setattr(S, "admitted", lambda clicks, *args: sent.extend(clicks.columns) or admitted(clicks, *args))
    _feed(spark, f"{scratch}/in", [_record(0)])
    SJ.clean_city_ad_totals(read_click_stream(spark, "files", path=f"{scratch}/in"), f"{scratch}/c", f"{scratch}/o", 3,
                            RUN).awaitTermination()
    assert sorted(sent) == sorted(["user_id", *SJ.CITY_KEYS, "received_at", "kafka_partition", "kafka_offset"])
    assert [r.clicks for r in read_latest(spark, f"{scratch}/o", SJ.CITY_KEYS).collect()] == [1]


def _admitted(records, threshold):
    """City totals of admitted clicks by a plain loop over the stream."""
    totals, counts, banned = {}, {}, set()
    for r in records:
        if r.user_id in banned:
            continue
        key = r.user_id, r.day, r.ad_id
        counts[key] = counts.get(key, 0) + 1
        totals[r.day, r.area, r.city, r.ad_id] = totals.get((r.day, r.area, r.city, r.ad_id), 0) + 1
        if counts[key] == threshold:
            banned.add(r.user_id)
    return totals


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_clean_totals_follow_the_order_of_the_stream(spark, data_root, tables):
    got = stream_jobs.stream_clean_city_ad_totals(spark, f"{data_root}/{tables}", threshold=3)
    clicks = clicks_jobs.click_records_parsed(spark, f"{data_root}/{tables}").orderBy(
        "received_at", "kafka_partition", "kafka_offset").collect()
    assert {(r.day, r.area, r.city, r.ad_id): r.clicks for r in got.collect()} == _admitted(clicks, 3)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_audit_lists_what_the_outage_withheld(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    got = {tuple(r)[:4]: tuple(r)[4:] for r in stream_jobs.published_totals_audit(spark, folder).select(
        "day", "area", "city", "ad_id", "saved", "published").collect()}
    records = spark.read.parquet(f"{folder}/ad_click_records.parquet")
    cut = records.agg(F.max("received_at")).first()[0] - dt.timedelta(days=7)
    def totals(df):
        rows = AD.city_ad_totals(parse_click_records(df)).collect()
        return {(r.day, r.area, r.city, r.ad_id): r.clicks for r in rows}
    every, before = totals(records), totals(records.where(F.col("received_at") <= F.lit(cut)))
    assert got == {k: (n, before.get(k)) for k, n in every.items() if n != before.get(k)} and got


def test_audit_is_empty_once_published_and_the_stream_goes_on(spark, scratch):
    src, ckpt, out = f"{scratch}/in", f"{scratch}/c", f"{scratch}/o"
    def run(offsets, publish):
        _feed(spark, src, [_record(o, city=f"C{o % 2}") for o in offsets])
        SJ.city_ad_totals(read_click_stream(spark, "files", path=src), ckpt, out, RUN, publish=publish).awaitTermination()
        return {r.city: (r.saved, r.published) for r in SJ.unpublished_totals(spark, ckpt, out).collect()}
    assert run(range(4), True) == {}
    assert run([4, 6], False) == {"C0": (4, 2)}
    assert run([5, 8], True) == {}
