"""User, product and city dimensions joined to the fact tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.joins import small_side
from shopflow.functions.parsing import DIGITS, strip_ws
from shopflow.operators.actions import with_actions
from shopflow.operators.clicks import RECORDS_SQL_PREFIX

PROFILE_COLUMNS = ("username", "name", "age", "professional", "gender")


def _agreed(col: str) -> tuple[Column, Column]:
    """The column's value if all non-null values agree, and a disagreement flag."""
    differ = F.min(col) != F.max(col)
    return F.when(~differ, F.min(col)).alias(col), F.coalesce(differ, F.lit(False))


def current_user_profiles(users: DataFrame) -> DataFrame:
    """One profile per user_id from a repeated export with no row order.

    A value is kept when every non-null value of the user agrees (min equals
    max); any disagreement nulls that value and sets ``conflict``.
    """
    values, flags = zip(*[_agreed(c) for c in PROFILE_COLUMNS])
    conflict = flags[0]
    for f in flags[1:]:
        conflict = conflict | f
    return users.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"), *values, conflict.alias("conflict"))


def product_names(products: DataFrame) -> DataFrame:
    """Products with exactly one distinct non-null name."""
    return (
        products.where(F.col("product_name").isNotNull())
        .groupBy("product_id")
        .agg(F.min("product_name").alias("product_name"),
             F.max("product_name").alias("_other"))
        .where(F.col("product_name") == F.col("_other"))
        .drop("_other")
    )


def enrich_actions(actions: DataFrame, cities: DataFrame, products: DataFrame) -> DataFrame:
    """Attach city name, area and clicked product name to every action.

    The city list is broadcast once its row count is checked to be small.
    The product table grows with the catalogue, so its join is left to
    adaptive execution (broadcast only under the measured size threshold).
    """
    city = small_side(cities.select("city_id", "city_name", "area").dropDuplicates(["city_id"]))
    names = product_names(products).withColumnRenamed("product_id", "click_product_id")
    return (
        actions.select("action_id", "city_id", "click_product_id")
        .join(city, "city_id", "left")
        .join(names, "click_product_id", "left")
        .select("action_id", "city_id", "city_name", "area", "click_product_id", "product_name")
    )


def orphan_references(actions: DataFrame, users: DataFrame, products: DataFrame,
                      cities: DataFrame) -> DataFrame:
    """Id values in actions unknown to the user, product or city tables.

    All three references are counted in one pass over the actions, so the
    anti join sees one row per distinct id rather than one per action.
    """
    tables = {"user_id": users.select("user_id"), "click_product_id": products.select("product_id"),
              "city_id": cities.select("city_id")}
    refs = F.array(*[F.struct(F.lit(ref).alias("ref"), F.col(ref).alias("value")) for ref in tables])
    counts = (actions.select(F.inline(refs)).where(F.col("value").isNotNull())
              .groupBy("ref", "value").agg(F.count(F.lit(1)).alias("actions")))
    known = reduce(DataFrame.union, [ids.toDF("value").select(F.lit(ref).alias("ref"), "value")
                                     for ref, ids in tables.items()])
    return counts.join(known, ["ref", "value"], "left_anti").select("ref", "value", "actions")


def blacklist_user_activity(blacklist: DataFrame, users: DataFrame, clicks: DataFrame,
                            actions: DataFrame) -> DataFrame:
    """For each listed user id: known in user_info, ad clicks and site actions.

    Both activity counts are aggregated per user before joining, so the
    joins touch one row per user, never the click or action rows.
    """
    listed = blacklist.select(strip_ws(F.col("user_id")).alias("user_id")).distinct()
    numeric = F.when(F.col("user_id").rlike(DIGITS), F.col("user_id").try_cast("bigint"))
    listed = listed.select("user_id", numeric.alias("uid"))
    known = users.select(F.col("user_id").alias("uid")).distinct().select("uid", F.lit(True).alias("known"))
    ad_clicks = clicks.groupBy("user_id").agg(F.count(F.lit(1)).alias("ad_clicks"))
    site = actions.groupBy(F.col("user_id").alias("uid")).agg(F.count(F.lit(1)).alias("site_actions"))
    return (
        listed.join(known, "uid", "left").join(ad_clicks, "user_id", "left").join(site, "uid", "left")
        .select("user_id", F.coalesce("known", F.lit(False)).alias("known"),
                F.coalesce("ad_clicks", F.lit(0)).cast("bigint").alias("ad_clicks"),
                F.coalesce("site_actions", F.lit(0)).cast("bigint").alias("site_actions"))
    )


# The same results stated in DuckDB SQL, checked by the tests.
def _profile_sql() -> str:
    values = ",\n       ".join(
        f"CASE WHEN min({c}) = max({c}) THEN min({c}) END AS {c}" for c in PROFILE_COLUMNS)
    conflict = " OR ".join(f"coalesce(min({c}) <> max({c}), false)" for c in PROFILE_COLUMNS)
    return (f"SELECT user_id, count(*) AS n_rows,\n       {values},\n       {conflict} AS conflict\n"
            "FROM user_info GROUP BY user_id")


CURRENT_USER_PROFILES_SQL = _profile_sql()

ACTIONS_ENRICHED_SQL = with_actions("""
, names AS (SELECT product_id, min(product_name) AS product_name FROM product_info
            WHERE product_name IS NOT NULL GROUP BY product_id HAVING count(DISTINCT product_name) = 1)
SELECT a.action_id, a.city_id, c.city_name, c.area, a.click_product_id, n.product_name
FROM actions a LEFT JOIN city_info c ON c.city_id = a.city_id
LEFT JOIN names n ON n.product_id = a.click_product_id
""")

ORPHAN_REFERENCES_SQL = with_actions("""
SELECT 'user_id' AS ref, user_id AS value, count(*) AS actions FROM actions
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_info WHERE user_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'click_product_id', click_product_id, count(*) FROM actions
WHERE click_product_id IS NOT NULL
  AND click_product_id NOT IN (SELECT product_id FROM product_info WHERE product_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'city_id', city_id, count(*) FROM actions
WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM city_info) GROUP BY 2
""")

BLACKLIST_USER_ACTIVITY_SQL = with_actions(", " + RECORDS_SQL_PREFIX.removeprefix("WITH ") + """
, listed AS (SELECT DISTINCT regexp_replace(user_id, '^\\s+|\\s+$', '', 'g') AS user_id FROM ad_blacklist)
SELECT l.user_id,
       coalesce(regexp_full_match(l.user_id, '[0-9]+')
         AND TRY_CAST(l.user_id AS BIGINT) IN (SELECT user_id FROM user_info WHERE user_id IS NOT NULL),
         false) AS known,
       (SELECT count(*) FROM clicks k WHERE k.user_id = l.user_id) AS ad_clicks,
       CASE WHEN regexp_full_match(l.user_id, '[0-9]+')
            THEN (SELECT count(*) FROM actions a WHERE a.user_id = TRY_CAST(l.user_id AS BIGINT))
            ELSE 0 END AS site_actions
FROM listed l
""")
