"""Ad-click totals, rankings and the click blacklist.

Totals are keyed by the UTC day of the event time, however late a record
arrived. Rankings keep the first n per group with ``row_number`` so ties are
cut deterministically (by ad_id as text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.joins import small_side
from shopflow.functions.parsing import strip_ws
from shopflow.operators.categories import top_n_per_group
from shopflow.operators.clicks import LOG_SQL_PREFIX, with_clicks
from shopflow.session import written

CLICK_ORDER = ("ts", "kafka_partition", "kafka_offset")
RANKED_ROWS = 1_000_000      # ads of a province that one task ranks


def _count(name: str = "clicks"):
    return F.count(F.lit(1)).alias(name)


def city_ad_totals(clicks: DataFrame) -> DataFrame:
    """Clicks per (day, area, city, ad_id)."""
    return clicks.groupBy("day", "area", "city", "ad_id").agg(_count())


def area_ad_totals(city_totals: DataFrame) -> DataFrame:
    """City totals summed over cities: clicks per (day, area, ad_id)."""
    return city_totals.groupBy("day", "area", "ad_id").agg(F.sum("clicks").alias("clicks"))


def top_area_ads(area_totals: DataFrame, n: int = 3) -> DataFrame:
    """First n ads of each (day, area) by clicks, then ad_id as text."""
    ranked = top_n_per_group(area_totals, ["day", "area"], [F.desc("clicks"), F.asc("ad_id")], n)
    return ranked.select("day", "area", "ad_id", "clicks", "rank")


def area_ad_ranking(log_clicks: DataFrame, max_rows: int = RANKED_ROWS) -> DataFrame:
    """Every ad ranked within its province by all-time clicks (no limit).

    Where a province has over ``max_rows`` ads, the ads are dealt to tasks by
    their place in the ranking. Each task numbers its own, and a small table
    tells how many of a province's ads went to the tasks before it.
    """
    order = [F.desc("clicks"), F.asc("ad_id")]
    counts = written(log_clicks.groupBy("province", "ad_id").agg(_count()), "province_ads")
    sizes = counts.groupBy("province").agg(_count("n"))
    if sizes.where(F.col("n") > max_rows).isEmpty():
        rank = F.row_number().over(Window.partitionBy("province").orderBy(*order))
        return counts.select("province", "ad_id", "clicks", rank.alias("rank"))
    dealt = written(counts.repartitionByRange("province", *order).withColumn("part", F.spark_partition_id()),
                    "province_ads_in_order")
    earlier = Window.partitionBy("province").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy("province", "part").agg(_count("n")).select(
        "province", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("province", "part").orderBy(*order))
    return dealt.withColumn("own", own).join(small_side(before), ["province", "part"]).select(
        "province", "ad_id", "clicks", (F.col("own") + F.col("before")).cast("int").alias("rank"))


def daily_ad_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks and distinct clicking users per (day, ad_id)."""
    return clicks.groupBy("day", "ad_id").agg(_count(), F.count_distinct("user_id").alias("users"))


def hourly_click_profile(clicks: DataFrame) -> DataFrame:
    """Clicks per (area, UTC hour of day) over all days."""
    hour = F.pmod(F.floor(F.unix_millis("ts") / F.lit(3_600_000)), F.lit(24)).cast("int")
    return clicks.groupBy("area", hour.alias("hour")).agg(_count())


def area_city_share(city_totals: DataFrame) -> DataFrame:
    """Each city's share of its area's clicks on a day."""
    per_city = city_totals.groupBy("day", "area", "city").agg(F.sum("clicks").alias("clicks"))
    area_total = F.sum("clicks").over(Window.partitionBy("day", "area"))
    return per_city.select("day", "area", "city", "clicks",
                           (F.col("clicks") / area_total).cast("double").alias("share"))


def heavy_hitter_ads(clicks: DataFrame, share: float = 0.01) -> DataFrame:
    """Ads with at least ``share`` of all clicks, with their click counts.

    Counting per ad is a partial (map-side) aggregate, and the total is a
    scalar subquery, so neither the clicks nor the per-ad counts meet in
    one task. The counts are exact, which is within any estimate's error.
    """
    total = clicks.select(F.count(F.lit(1))).scalar()
    counts = clicks.groupBy("ad_id").agg(_count("n"))
    return counts.where(F.col("n") >= F.lit(share) * total).select(
        "ad_id", F.col("n").cast("double").alias("est_clicks"))


def ban_set(blacklist: DataFrame) -> DataFrame:
    """Distinct banned user ids, surrounding white space removed."""
    return blacklist.select(strip_ws(F.col("user_id")).alias("user_id")).distinct()


def exclude_blacklisted(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Drop clicks by users on a fixed ban list (anti join on the id text).

    The ban list grows with the user base; adaptive execution broadcasts it
    only when its measured size is under the threshold, else it shuffles.
    """
    return clicks.join(ban_set(blacklist), "user_id", "left_anti")


def blacklist_triggers(clicks: DataFrame, threshold: int = 100) -> DataFrame:
    """Each banned user's triggering click.

    While a user is not banned every click is admitted, so a user's admitted
    count on (day, ad) at a click equals the click's position in that group.
    The first click, in (ts, partition, offset) order, whose position equals
    the threshold bans the user. The filter on the position plans as a
    per-group limit, so only the threshold-th row of each group survives
    the window; the per-user minimum is a small aggregate.
    """
    w = Window.partitionBy("day", "user_id", "ad_id").orderBy(*CLICK_ORDER)
    at_threshold = (
        clicks.select("user_id", "day", "ad_id", *CLICK_ORDER,
                      F.row_number().over(w).alias("n"))
        .where(F.col("n") == threshold)
    )
    first = F.min(F.struct(*CLICK_ORDER, "day", "ad_id"))
    return at_threshold.groupBy("user_id").agg(first.alias("t")).select(
        "user_id", F.col("t.day").alias("day"), F.col("t.ad_id").alias("ad_id"),
        F.col("t.kafka_partition").alias("kafka_partition"),
        F.col("t.kafka_offset").alias("kafka_offset"), F.col("t.ts").alias("trigger_ts"),
    )


def admitted_clicks(clicks: DataFrame, threshold: int = 100,
                    triggers: DataFrame | None = None) -> DataFrame:
    """Clicks passing the blacklist: all of a never-banned user's clicks, and a
    banned user's clicks up to and including the triggering one.

    Clicks without a user are left out first. Both uses of the clicks then
    plan alike and share one scan and one de-duplication.
    """
    clicks = clicks.where(F.col("user_id").isNotNull())
    if triggers is None:
        triggers = blacklist_triggers(clicks, threshold)
    cut = triggers.select("user_id", F.struct(
        F.col("trigger_ts").alias("ts"), "kafka_partition", "kafka_offset").alias("cut"))
    joined = clicks.join(cut, "user_id", "left")
    own = F.struct(*[F.col(c) for c in CLICK_ORDER])
    return joined.where(F.col("cut").isNull() | (own <= F.col("cut"))).drop("cut")


def user_ad_counts(admitted: DataFrame) -> DataFrame:
    """Admitted clicks per (day, user_id, ad_id)."""
    return admitted.groupBy("day", "user_id", "ad_id").agg(_count())


# The same results stated in DuckDB SQL, checked by the tests.
CITY_AD_TOTALS_SQL = with_clicks(
    "SELECT day, area, city, ad_id, count(*) AS clicks FROM clicks GROUP BY ALL")

AREA_AD_TOTALS_SQL = with_clicks(
    "SELECT day, area, ad_id, count(*) AS clicks FROM clicks GROUP BY ALL")

AREA_TOP3_ADS_SQL = with_clicks("""
SELECT day, area, ad_id, clicks, rank FROM (
  SELECT day, area, ad_id, count(*) AS clicks,
         CAST(row_number() OVER (PARTITION BY day, area ORDER BY count(*) DESC, ad_id COLLATE "C")
              AS INTEGER) AS rank
  FROM clicks GROUP BY day, area, ad_id) WHERE rank <= 3
""")

DAILY_AD_CLICKS_SQL = with_clicks(
    "SELECT day, ad_id, count(*) AS clicks, count(DISTINCT user_id) AS users FROM clicks GROUP BY ALL")

HOURLY_CLICK_PROFILE_SQL = with_clicks(
    "SELECT area, CAST(hour(timezone('UTC', ts)) AS INTEGER) AS hour, count(*) AS clicks FROM clicks GROUP BY ALL")

AREA_CITY_SHARE_SQL = with_clicks("""
SELECT day, area, city, count(*) AS clicks,
       count(*) / sum(count(*)) OVER (PARTITION BY day, area) AS share
FROM clicks GROUP BY day, area, city
""")

CLICKS_NOT_BLACKLISTED_SQL = with_clicks("""
SELECT kafka_partition, kafka_offset, user_id, ad_id, day FROM clicks
WHERE user_id NOT IN (SELECT regexp_replace(user_id, '^\\s+|\\s+$', '', 'g') FROM ad_blacklist)
""")

_BLACKLIST_SQL = """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day, user_id, ad_id ORDER BY ts, kafka_partition, kafka_offset) AS n
  FROM clicks
), triggers AS (
  SELECT user_id, arg_min(struct_pack(day := day, ad_id := ad_id, kafka_partition := kafka_partition,
                                      kafka_offset := kafka_offset, ts := ts),
                          (ts, kafka_partition, kafka_offset)) AS t
  FROM ranked WHERE n = {threshold} GROUP BY user_id
), admitted AS (
  SELECT c.* FROM clicks c LEFT JOIN triggers g USING (user_id)
  WHERE g.user_id IS NULL OR (c.ts, c.kafka_partition, c.kafka_offset) <= (g.t.ts, g.t.kafka_partition, g.t.kafka_offset)
)"""


def with_blacklist(sql: str, threshold: int = 100) -> str:
    """Prefix a DuckDB query with ``triggers`` and ``admitted`` clicks."""
    return with_clicks(_BLACKLIST_SQL.format(threshold=threshold) + "\n" + sql)


CLICK_BLACKLIST_SQL = with_blacklist(
    "SELECT user_id, t.day AS day, t.ad_id AS ad_id, t.kafka_partition AS kafka_partition, "
    "t.kafka_offset AS kafka_offset FROM triggers")

ADMITTED_CLICKS_SQL = with_blacklist(
    "SELECT kafka_partition, kafka_offset, ts, day, user_id, ad_id FROM admitted")

USER_AD_COUNTS_SQL = with_blacklist(
    "SELECT day, user_id, ad_id, count(*) AS clicks FROM admitted GROUP BY ALL")

CLEAN_CITY_AD_TOTALS_SQL = with_blacklist(
    "SELECT day, area, city, ad_id, count(*) AS clicks FROM admitted GROUP BY ALL")

APPROX_HEAVY_HITTER_ADS_SQL = with_clicks("""
SELECT ad_id, CAST(count(*) AS DOUBLE) AS est_clicks FROM clicks GROUP BY ad_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM clicks)
""")

AREA_AD_RANKING_SQL = LOG_SQL_PREFIX + """
SELECT province, ad_id, count(*) AS clicks,
       CAST(row_number() OVER (PARTITION BY province ORDER BY count(*) DESC, ad_id COLLATE "C") AS INTEGER) AS rank
FROM (SELECT fs[2] AS province, fs[5] AS ad_id FROM c WHERE reason IS NULL) GROUP BY province, ad_id
"""

STREAM_LATE_TOTALS_SQL = with_clicks("""
SELECT day, count(*) AS clicks, count_if(CAST(timezone('UTC', received_at) AS DATE) > day) AS late_clicks
FROM clicks GROUP BY day
""")

STREAM_CLICK_BLACKLIST_SQL = with_blacklist("SELECT user_id FROM triggers")

STREAM_AD_CLICK_TREND_SQL = with_clicks("""
SELECT time_bucket(INTERVAL 10 MINUTES, ts) + i * INTERVAL 10 MINUTES AS window_end, ad_id, count(*) AS clicks
FROM clicks, range(1, 7) AS r(i) GROUP BY ALL
""")

PUBLISHED_TOTALS_AUDIT_SQL = with_clicks("""
SELECT day, area, city, ad_id, count(*) AS saved, nullif(count_if(received_at <= cut), 0) AS published
FROM clicks, (SELECT max(received_at) - INTERVAL 7 DAYS AS cut FROM ad_click_records)
GROUP BY day, area, city, ad_id HAVING count_if(received_at <= cut) < count(*)
""")
