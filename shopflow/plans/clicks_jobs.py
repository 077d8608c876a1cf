"""Jobs over ad-click records, the click log and the ban list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import ads as AD
from shopflow.operators import clicks as CK
from shopflow.plans import params as P
from shopflow.sources.click_log import read_click_log
from shopflow.plans.sinks import publish_lines
from shopflow.session import scratch_path
from shopflow.sources.tables import read_table, table_path


def clicks(spark: SparkSession, tables_dir: str, with_received: bool = False) -> DataFrame:
    """Parsed clicks; the broker time is kept only when asked for."""
    return CK.parse_click_records(read_table(spark, tables_dir, "ad_click_records"),
                                  with_received=with_received)


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported click log as one ``line`` column."""
    return read_click_log(spark, table_path(tables_dir, "ad_click_log"), fmt="parquet")


def click_records_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed clicks of the topic records, broker time included."""
    return clicks(spark, tables_dir, with_received=True)


def click_records_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records whose value does not parse, with the reason."""
    return CK.click_record_rejects(read_table(spark, tables_dir, "ad_click_records"))


def recovered_click_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records whose blanks alone were at fault, as typed clicks."""
    return CK.recovered_click_records(read_table(spark, tables_dir, "ad_click_records"),
                                      read_table(spark, tables_dir, "city_info"))


def click_log_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed clicks of the valid log lines."""
    return CK.parse_click_log(log_lines(spark, tables_dir))


def click_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines that do not parse, with the reason."""
    return CK.click_log_rejects(log_lines(spark, tables_dir))


def click_lines_render(spark: SparkSession, tables_dir: str, sink: str = "text",
                       path: str | None = None, **options: str) -> DataFrame:
    """Render clicks as five-field lines and publish them as keyless records.

    Lines go to a topic (``sink="kafka"`` with its options) or to a text
    folder (by default a fresh one under the checkpoint root). Returns the
    rendered lines with their record keys.
    """
    lines = CK.render_click_lines(clicks(spark, tables_dir))
    publish_lines(lines, sink, path or scratch_path(spark, "click_lines"), **options)
    return lines


def clicks_not_blacklisted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks of users not on the exported ban list."""
    banned = read_table(spark, tables_dir, "ad_blacklist")
    return AD.exclude_blacklisted(clicks(spark, tables_dir), banned).select(
        "kafka_partition", "kafka_offset", "user_id", "ad_id", "day")


def city_ad_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per day, area, city and ad."""
    return AD.city_ad_totals(clicks(spark, tables_dir))


def area_ad_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per day, area and ad, summed over cities."""
    return AD.area_ad_totals(AD.city_ad_totals(clicks(spark, tables_dir)))


def area_top3_ads(spark: SparkSession, tables_dir: str, n: int = P.TOP_ADS) -> DataFrame:
    """The top ads of each day and area."""
    return AD.top_area_ads(AD.area_ad_totals(AD.city_ad_totals(clicks(spark, tables_dir))), n)


def area_ad_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ad ranked within its province by all-time clicks in the log."""
    return AD.area_ad_ranking(CK.parse_click_log(log_lines(spark, tables_dir)))


def daily_ad_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and distinct clicking users per day and ad."""
    return AD.daily_ad_clicks(clicks(spark, tables_dir))


def hourly_click_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per area and UTC hour of day."""
    return AD.hourly_click_profile(clicks(spark, tables_dir))


def area_city_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's share of its area's clicks per day."""
    return AD.area_city_share(AD.city_ad_totals(clicks(spark, tables_dir)))


def approx_heavy_hitter_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ads with at least one percent of all clicks."""
    return AD.heavy_hitter_ads(clicks(spark, tables_dir))


def click_blacklist(spark: SparkSession, tables_dir: str,
                    threshold: int = P.BAN_THRESHOLD) -> DataFrame:
    """Users banned for too many clicks on one ad in a day, with the triggering click."""
    return AD.blacklist_triggers(clicks(spark, tables_dir), threshold).select(
        "user_id", "day", "ad_id", "kafka_partition", "kafka_offset")


def admitted_clicks(spark: SparkSession, tables_dir: str,
                    threshold: int = P.BAN_THRESHOLD) -> DataFrame:
    """Clicks that pass the blacklist."""
    return AD.admitted_clicks(clicks(spark, tables_dir), threshold).select(
        "kafka_partition", "kafka_offset", "ts", "day", "user_id", "ad_id")


def user_ad_counts(spark: SparkSession, tables_dir: str,
                   threshold: int = P.BAN_THRESHOLD) -> DataFrame:
    """Admitted clicks per day, user and ad."""
    return AD.user_ad_counts(AD.admitted_clicks(clicks(spark, tables_dir), threshold))


def clean_city_ad_totals(spark: SparkSession, tables_dir: str,
                         threshold: int = P.BAN_THRESHOLD) -> DataFrame:
    """City totals of admitted clicks only."""
    return AD.city_ad_totals(AD.admitted_clicks(clicks(spark, tables_dir), threshold))
