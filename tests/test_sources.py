"""Readers and writers round-trip: text logs, catalog tables, rendered click lines."""

import os

import pyarrow.parquet as pq

from shopflow.operators import actions as A
from shopflow.operators import ads as AD
from shopflow.operators import clicks as CK
from shopflow.plans import sinks
from shopflow.sources.click_log import read_click_log
from shopflow.sources.tables import read_named, read_table, register_tables, replace_table
from tests.compare import assert_same, bag


def test_text_log_reads_like_the_export(spark, data_root, scratch):
    lines = pq.read_table(f"{data_root}/odd/ad_click_log.parquet").column("line").to_pylist()
    path = os.path.join(scratch, "clicks.log")
    with open(path, "w", encoding="utf-8", newline="\n") as out:
        for line in lines:
            out.write(line.rstrip("\r") + "\n")
    text = CK.parse_click_log(read_click_log(spark, path))
    export = CK.parse_click_log(read_click_log(spark, f"{data_root}/odd/ad_click_log.parquet",
                                               fmt="parquet"))
    assert_same(text.collect(), export.collect(), "text log")
    ranking = AD.area_ad_ranking(text)
    assert ranking.groupBy().sum("clicks").first()[0] == text.count()


def test_catalog_table_round_trip(spark, data_root, scratch):
    register_tables(spark, f"{data_root}/sf0.001", ["visit_actions"])
    typed = A.normalize_actions(read_named(spark, "visit_actions"))
    replace_table(typed, "typed_actions_check", ["action_date"], f"{scratch}/typed")
    replace_table(typed, "typed_actions_check", ["action_date"], f"{scratch}/typed")
    back = read_named(spark, "typed_actions_check").select(*A.ACTION_COLUMNS)
    assert_same(back.collect(), typed.collect(), "catalog table")


def test_published_lines_parse_back(spark, data_root, scratch):
    records = read_table(spark, f"{data_root}/odd", "ad_click_records")
    clicks = CK.parse_click_records(records)
    sinks.publish_lines(CK.render_click_lines(clicks), "text", f"{scratch}/lines")
    lines = spark.read.text(f"{scratch}/lines").withColumnRenamed("value", "line")
    again = CK.parse_click_log(lines).withColumnRenamed("province", "area")
    cols = ["ts", "area", "city", "user_id", "ad_id"]
    assert bag(again.select(*cols).collect()) == bag(clicks.select(*cols).collect())


def test_command_line_runs_a_job(spark, data_root, scratch):
    from shopflow.__main__ import main

    main(["plans.actions_jobs:category_stats", f"{data_root}/sf0.001", f"{scratch}/stats"])
    written = spark.read.parquet(f"{scratch}/stats")
    from shopflow.plans import actions_jobs
    assert bag(written.collect()) == bag(actions_jobs.category_stats(spark, f"{data_root}/sf0.001").collect())
