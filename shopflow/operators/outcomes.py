"""What actions lead to: unpaid orders, products bought together, searches that fail, crawlers, ad payments.

A few accounts make a large share of all actions. So actions are first reduced
to counts or latest times, and what must be ordered in time is ordered in
bounded stretches, with one short row per stretch to carry on from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.joins import small_side
from shopflow.functions.text import normalize_keyword
from shopflow.operators.actions import with_actions
from shopflow.operators.clicks import CLICKS_CTE
from shopflow.operators.paths import ORDER_KEY, SLICE_ROWS, second_of, session_cuts, sliced
from shopflow.operators.text import NORMALIZED_KEYWORD_SQL
from shopflow.session import written

HOUR = 3600


def _count(name: str) -> Column:
    return F.count(F.lit(1)).alias(name)


def unpaid_orders(actions: DataFrame) -> DataFrame:
    """Ordered products that their user did not pay for in the same or a later action.

    Only a user's last payment of a product matters, so orders meet one row per
    user and product.
    """
    def products(column: str) -> DataFrame:
        return actions.select("user_id", "action_time", "action_id", "session_id",
                              F.explode(F.array_distinct(column)).alias("product_id"))

    paid = products("pay_product_ids").groupBy("user_id", "product_id").agg(
        F.max(F.struct(*ORDER_KEY)).alias("last_paid"))
    orders = products("order_product_ids").join(paid, ["user_id", "product_id"], "left")
    return orders.where(F.col("last_paid").isNull() | (F.col("last_paid") < F.struct(*ORDER_KEY))).select(
        "action_id", "product_id", "user_id", "session_id", F.col("action_time").alias("ordered_at"))


def products_ordered_together(actions: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance (lift)."""
    orders = actions.select(F.array_distinct("order_product_ids").alias("ids")).where(F.size("ids") > 0)
    total = orders.select(_count("n")).scalar()
    pairs = F.flatten(F.transform("ids", lambda a: F.transform(
        F.filter("ids", lambda b: b > a), lambda b: F.struct(a.alias("product_a"), b.alias("product_b")))))
    both = orders.select(F.inline(pairs)).groupBy("product_a", "product_b").agg(_count("orders_both"))
    single = orders.select(F.explode("ids").alias("id")).groupBy("id").agg(_count("n"))
    joined = both.join(single.toDF("product_a", "orders_a"), "product_a").join(
        single.toDF("product_b", "orders_b"), "product_b")
    return joined.select(
        "product_a", "product_b", "orders_both", "orders_a", "orders_b",
        (F.col("orders_both").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b")))
        .alias("lift"))


def site_crawlers(actions: DataFrame, threshold: int = 60, seconds: int = 60) -> DataFrame:
    """Users with at least ``threshold`` actions within some ``seconds`` seconds.

    Actions are counted per user and second. Each hour is then searched on its
    own, together with the first seconds of the next.
    """
    known = actions.where(F.col("user_id").isNotNull())
    per_second = known.groupBy("user_id", "action_time").agg(_count("n")).withColumn(
        "second", second_of(F.col("action_time")))
    hour = F.floor(F.col("second") / HOUR)
    reached = F.array_distinct(F.array(hour, F.floor((F.col("second") - (seconds - 1)) / HOUR)))
    window = Window.partitionBy("user_id", "hour").orderBy("second").rangeBetween(0, seconds - 1)
    peaks = (per_second.select("*", F.explode(reached).alias("hour"))
             .select("user_id", "action_time", "hour", "second", F.sum("n").over(window).alias("peak_actions"))
             .where((hour == F.col("hour")) & (F.col("peak_actions") >= threshold))
             .groupBy("user_id").agg(F.max("peak_actions").alias("peak_actions"),
                                     F.min_by("action_time", F.struct(-F.col("peak_actions"), "second"))
                                     .alias("peak_start")))
    users = known.groupBy("user_id", "session_id").agg(_count("n")).groupBy("user_id").agg(
        F.sum("n").alias("actions"), F.count("session_id").alias("sessions"))
    total = actions.select(_count("n")).scalar()
    return peaks.join(users, "user_id").select("user_id", "peak_actions", "peak_start", "actions", "sessions",
                                               (F.col("actions") / total).alias("share"))


def search_outcomes(actions: DataFrame, max_rows: int = SLICE_ROWS) -> DataFrame:
    """Per keyword: its searches, and those followed by a click, order or payment before the next search.

    Sessions are cut into slices. What stands before the first search of a
    slice belongs to the last search of the slices before it. Actions without
    a session are left out.
    """
    raw = actions.select("search_keyword").where(F.col("search_keyword").isNotNull()).distinct()
    words = written(raw.select("search_keyword", normalize_keyword("search_keyword").alias("keyword")).where(
        "keyword != ''"), "search_keywords")
    click, order, pay = (F.col(c).isNotNull() for c in ("click_category_id", "order_category_ids", "pay_category_ids"))
    kinds = {"clicked": click, "ordered": ~click & order, "paid": ~click & ~order & pay}
    # Most actions have no keyword: a shuffle by keyword would send them all to one task.
    rows = actions.join(small_side(words), "search_keyword", "left").select(
        "session_id", *ORDER_KEY, "page_id", "keyword",
        *((F.col("keyword").isNull() & kind).alias(name) for name, kind in kinds.items()))

    in_slice = Window.partitionBy("session_id", "slice").orderBy(*ORDER_KEY)
    found = [F.max("keyword").alias("keyword"), *(F.bool_or(k).alias(k) for k in kinds)]
    parts = (sliced(rows, ("keyword", *kinds), cuts=session_cuts(rows, max_rows))
             .withColumn("search", F.count("keyword").over(in_slice))
             .groupBy("session_id", "slice", "search").agg(*found))
    last = parts.groupBy("session_id", "slice").agg(F.max("search").alias("last"))
    before = Window.partitionBy("session_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    owners = last.select("session_id", "slice", F.last(F.when(F.col("last") > 0, F.struct("slice", "last")), True)
                         .over(before).alias("owner"))
    heads = parts.where("search = 0").join(owners, ["session_id", "slice"]).where("owner IS NOT NULL").select(
        "session_id", "owner.slice", F.col("owner.last").alias("search"), "keyword", *kinds)
    searches = parts.where("search > 0").unionByName(heads).groupBy("session_id", "slice", "search").agg(*found)
    return searches.groupBy("keyword").agg(_count("searches"), *(F.count_if(k).alias(k) for k in kinds))


def ad_payment_attribution(clicks: DataFrame, actions: DataFrame) -> DataFrame:
    """Per ad: its clicks, and the payments whose user clicked it last beforehand.

    Clicks and payments of a user are matched hour by hour; the last click of
    the hours before stands in where an hour has none yet.
    """
    pays = actions.where(F.col("click_category_id").isNull() & F.col("order_category_ids").isNull()
                         & F.col("pay_category_ids").isNotNull() & F.col("user_id").isNotNull())
    paid = pays.groupBy("user_id", (second_of(F.col("action_time")) * 1000).alias("ms")).agg(_count("payments"))
    last_click = F.max(F.struct("kafka_partition", "kafka_offset", "ad_id"))
    seen = clicks.groupBy(F.col("user_id").try_cast("bigint").alias("user_id"), F.unix_millis("ts").alias("ms")).agg(
        last_click["ad_id"].alias("ad_id")).where(F.col("user_id").isNotNull())
    events = seen.withColumn("payments", F.lit(None).cast("bigint")).unionByName(
        paid.withColumn("ad_id", F.lit(None).cast("string"))).withColumn("hour", F.floor(F.col("ms") / (HOUR * 1000)))

    # Of a click and a payment at one moment the click comes first.
    order = Window.partitionBy("user_id", "hour").orderBy("ms", F.col("payments").isNotNull())
    own = events.withColumn("own_ad", F.last("ad_id", True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    hours = events.groupBy("user_id", "hour").agg(
        F.max_by("ad_id", F.when(F.col("ad_id").isNotNull(), F.col("ms"))).alias("last_ad"))
    before = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = hours.select("user_id", "hour", F.last("last_ad", True).over(before).alias("earlier_ad"))
    credited = (own.where("payments IS NOT NULL").join(earlier, ["user_id", "hour"])
                .groupBy(F.coalesce("own_ad", "earlier_ad").alias("ad_id"), "user_id").agg(F.sum("payments").alias("n"))
                .groupBy("ad_id").agg(F.sum("n").alias("payments"), _count("paying_users")))
    return clicks.groupBy("ad_id").agg(_count("clicks")).join(credited, "ad_id", "left").select(
        "ad_id", "clicks", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("payments", "paying_users")))


# The same results stated in DuckDB SQL, checked by the tests.
UNPAID_ORDERS_SQL = with_actions("""
, o AS (SELECT action_id, user_id, session_id, action_time, unnest(list_distinct(order_product_ids)) AS product_id
        FROM actions)
, p AS (SELECT action_id, user_id, action_time, unnest(list_distinct(pay_product_ids)) AS product_id FROM actions)
SELECT action_id, product_id, user_id, session_id, action_time AS ordered_at FROM o
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.user_id = o.user_id AND p.product_id = o.product_id
                  AND (p.action_time > o.action_time OR (p.action_time = o.action_time AND p.action_id >= o.action_id)))
""")

PRODUCTS_ORDERED_TOGETHER_SQL = with_actions("""
, o AS (SELECT action_id, unnest(list_distinct(order_product_ids)) AS id FROM actions)
, s AS (SELECT id, count(*) AS n FROM o GROUP BY id)
, b AS (SELECT x.id AS a, y.id AS b, count(*) AS n FROM o x JOIN o y ON x.action_id = y.action_id AND x.id < y.id
        GROUP BY ALL)
SELECT b.a AS product_a, b.b AS product_b, b.n AS orders_both, sa.n AS orders_a, sb.n AS orders_b,
       b.n::DOUBLE * (SELECT count(DISTINCT action_id) FROM o) / (sa.n::DOUBLE * sb.n) AS lift
FROM b JOIN s sa ON sa.id = b.a JOIN s sb ON sb.id = b.b
""")

SITE_CRAWLERS_SQL = with_actions("""
, w AS (SELECT user_id, action_time, count(*) OVER (PARTITION BY user_id ORDER BY action_time
          RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECONDS FOLLOWING) AS n FROM actions)
, p AS (SELECT user_id, max(n) AS peak_actions, arg_min(action_time, (-n, action_time)) AS peak_start FROM w GROUP BY user_id HAVING max(n) >= 60)
SELECT p.user_id, peak_actions, peak_start,
       count(*) AS actions, count(DISTINCT session_id) AS sessions, count(*) / (SELECT count(*) FROM actions) AS share
FROM p JOIN actions a ON a.user_id = p.user_id GROUP BY ALL
""")

SEARCH_OUTCOMES_SQL = with_actions(f"""
, k AS (SELECT *, nullif({NORMALIZED_KEYWORD_SQL}, '') AS keyword FROM actions)
, g AS (SELECT *, count(keyword) OVER (PARTITION BY session_id ORDER BY action_time, action_id) AS search FROM k)
, s AS (SELECT max(keyword) AS keyword,
               bool_or(keyword IS NULL AND click_category_id IS NOT NULL) AS clicked,
               bool_or(keyword IS NULL AND click_category_id IS NULL AND order_category_ids IS NOT NULL) AS ordered,
               bool_or(keyword IS NULL AND click_category_id IS NULL AND order_category_ids IS NULL
                       AND pay_category_ids IS NOT NULL) AS paid
        FROM g WHERE search > 0 GROUP BY session_id, search)
SELECT keyword, count(*) AS searches, count_if(clicked) AS clicked, count_if(ordered) AS ordered,
       count_if(paid) AS paid FROM s GROUP BY keyword
""")

AD_PAYMENT_ATTRIBUTION_SQL = with_actions(f"""
, {CLICKS_CTE}
, pays AS (SELECT action_id, user_id, action_time FROM actions WHERE click_category_id IS NULL
           AND order_category_ids IS NULL AND pay_category_ids IS NOT NULL)
, credited AS (
  SELECT p.action_id, p.user_id, arg_max(c.ad_id, (c.ts, c.kafka_partition, c.kafka_offset)) AS ad_id
  FROM pays p JOIN clicks c ON TRY_CAST(c.user_id AS BIGINT) = p.user_id AND timezone('UTC', c.ts) <= p.action_time
  GROUP BY ALL)
SELECT k.ad_id, k.clicks, count(c.action_id) AS payments, count(DISTINCT c.user_id) AS paying_users
FROM (SELECT ad_id, count(*) AS clicks FROM clicks GROUP BY ad_id) k LEFT JOIN credited c ON c.ad_id = k.ad_id
GROUP BY ALL
""")
