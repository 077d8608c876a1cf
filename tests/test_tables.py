"""Written tables and published entries are unchanged by reruns and replays."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from shopflow.operators import ads as AD
from shopflow.operators import clicks as CK
from shopflow.operators.clicks import recovered_click_records
from shopflow.plans import sinks
from shopflow.schemas import AD_CLICK_RECORDS
from shopflow.sources.tables import read_table, replace_live
from tests.compare import assert_same


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return read_table(spark, f"{data_root}/odd", "visit_actions")


def test_kv_replay_leaves_store_unchanged(spark, data_root, scratch):
    records = read_table(spark, f"{data_root}/odd", "ad_click_records")
    entries = sinks.city_totals_entries(AD.city_ad_totals(CK.parse_click_records(records)))
    sinks.publish_hash(entries, sinks.EntryFolder(scratch, 1))
    once = sinks.read_entries(spark, scratch).collect()
    sinks.publish_hash(entries, sinks.EntryFolder(scratch, 1))
    assert_same(sinks.read_entries(spark, scratch).collect(), once, "replayed store")
    assert_same(once, entries.collect(), "store content")


def test_readers_see_old_rows_or_new_ones(spark, scratch):
    name = f"live_{os.path.basename(scratch).replace('-', '_')}"
    old, new = spark.range(5), spark.range(9)
    replace_live(old, name, scratch)
    reader = spark.table(name)
    replace_live(new, name, scratch)
    assert (reader.count(), spark.table(name).count()) == (5, 9)
    broken = spark.range(3).select(F.raise_error(F.lit("made-up failure")).cast("long").alias("id"))
    with pytest.raises(PySparkException, match="made-up failure"):
        replace_live(broken, name, scratch)
    assert spark.table(name).count() == 9
    replace_live(new.limit(0), name, scratch)
    assert spark.table(name).count() == 0


def test_recovered_clicks_by_hand(spark):
    # Made-up records: a blank in the name, doubled blanks, an unknown city, a missing field, a valid one.
    values = ["1772421532746 East Port Lumen 81 36", " 1772421532746  North  Ams  7 8 extra", "1772421532746 North Nowhere 1 2",
              "1772421532746 North Ams 1", "1772421532746 North Ams 1 2", "x North  Ams 1 2", None]
    records = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(values)], AD_CLICK_RECORDS)
    cities = spark.createDataFrame([(2, "Port Lumen", "East"), (1, "Ams", "North"), (3, "Ams", "North")],
                                   "city_id long, city_name string, area string")
    got = recovered_click_records(records, cities).orderBy("kafka_offset").collect()
    assert [(r.kafka_offset, r.area, r.city, r.user_id, r.ad_id) for r in got] == [
        (0, "East", "Port Lumen", "81", "36"), (1, "North", "Ams", "7", "8")]
    assert recovered_click_records(records, cities.limit(0)).collect() == []
