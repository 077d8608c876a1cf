"""Reports on audiences and customers: activity by user attributes, and value scores of paying users."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.joins import small_side
from shopflow.functions.parsing import strip_ws
from shopflow.operators.actions import with_actions
from shopflow.operators.users import CURRENT_USER_PROFILES_SQL, current_user_profiles
from shopflow.session import written

ATTRIBUTES = ("area", "age_group", "gender", "professional")
SCORES = 5


def _kinds() -> dict[str, Column]:
    """An action's kind: the first that applies."""
    click, order = F.col("click_category_id").isNotNull(), F.col("order_category_ids").isNotNull()
    return {"clicks": click, "orders": ~click & order, "pays": ~click & ~order & F.col("pay_category_ids").isNotNull()}


def _spread(groups: DataFrame, counts: list[str]) -> DataFrame:
    """Add up ``counts`` for all sixteen choices of attributes.

    ``groups`` holds a set of attribute values in each row. A row counts once
    in every group that it belongs to.
    """
    def chosen(names: tuple[str, ...]) -> Column:
        return F.array_distinct(F.transform("groups", lambda g: F.struct(
            F.lit(",".join(names)).alias("grouped_by"),
            *((g[a] if a in names else F.lit(None).cast(groups.schema["groups"].dataType.elementType[a].dataType)).alias(a)
              for a in ATTRIBUTES))))

    choices = [names for n in range(len(ATTRIBUTES) + 1) for names in combinations(ATTRIBUTES, n)]
    return groups.select(*counts, F.inline(F.concat(*map(chosen, choices)))).groupBy("grouped_by", *ATTRIBUTES).agg(
        *(F.sum(c).alias(c) for c in counts))


def audience_cube(actions: DataFrame, users: DataFrame, cities: DataFrame) -> DataFrame:
    """Activity for every combination of area, age group, gender and profession, with all subtotals.

    ``grouped_by`` names the attributes of a row; the others are null. Unknown
    users, cities and values are a group of their own. Sessions (and users)
    with the same set of attribute values are counted together first, so what
    is spread over the sixteen groupings is one row for each such set.
    """
    kinds = _kinds()
    sums = ["actions", *kinds]
    visits = actions.groupBy("session_id", "user_id", "city_id").agg(
        F.count(F.lit(1)).alias("actions"), *(F.count_if(k).alias(name) for name, k in kinds.items()))
    profiles = current_user_profiles(users).select(
        F.col("user_id").alias("of_user"), (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_group"),
        *(F.nullif(F.lower(strip_ws(F.col(c))), F.lit("")).alias(c) for c in ("gender", "professional")))
    areas = small_side(cities.select(F.col("city_id").alias("of_city"), "area"))
    known = written(visits.join(profiles, F.col("user_id") == F.col("of_user"), "left")
                    .join(areas, F.col("city_id") == F.col("of_city"), "left")
                    .select("session_id", "user_id", F.struct(*ATTRIBUTES).alias("group"), *sums), "visits")

    def distinct(of: str, name: str) -> DataFrame:
        sets = known.where(F.col(of).isNotNull()).groupBy(of).agg(F.sort_array(F.collect_set("group")).alias("groups"))
        return _spread(sets.groupBy("groups").agg(F.count(F.lit(1)).alias(name)), [name])

    totals = _spread(known.groupBy("group").agg(*(F.sum(c).alias(c) for c in sums)).withColumn(
        "groups", F.array("group")), sums)
    parts = [totals, distinct("user_id", "users"), distinct("session_id", "sessions")]
    counts = ["actions", "users", "sessions", *kinds]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("grouped_by", *ATTRIBUTES).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts))


def _scored(customers: DataFrame, value: str, score: str, bucket: Column) -> DataFrame:
    """Add 1 + the whole part of 5 b / n: n customers in all, b of them with a lower value.

    Values are counted, and the counts added up within buckets and then over
    the buckets, which follow each other like the values.
    """
    counts = customers.groupBy(F.col(value).alias("of_value"), bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    up_to = (Window.unboundedPreceding, -1)
    buckets = counts.groupBy("bucket").agg(F.sum("n").alias("size")).select(
        "bucket", F.coalesce(F.sum("size").over(Window.orderBy("bucket").rowsBetween(*up_to)), F.lit(0)).alias("before"),
        F.sum("size").over(Window.partitionBy()).alias("all"))
    inside = F.coalesce(F.sum("n").over(Window.partitionBy("bucket").orderBy("of_value").rowsBetween(*up_to)), F.lit(0))
    places = counts.withColumn("inside", inside).join(buckets, "bucket").select(
        "of_value", (1 + F.floor(SCORES * (F.col("before") + F.col("inside")) / F.col("all"))).cast("int").alias(score))
    return customers.join(places, F.col(value) == F.col("of_value")).drop("of_value")


def customer_value_scores(actions: DataFrame) -> DataFrame:
    """Paying users scored from 1 to 5 by how recently, how often and how broadly they buy."""
    paid = actions.where(_kinds()["pays"])
    customers = paid.groupBy("user_id").agg(F.max("action_time").alias("last_paid"), F.count(F.lit(1)).alias("payments"))
    bought = paid.select("user_id", F.explode("pay_product_ids").alias("product")).distinct().groupBy("user_id").agg(
        F.count(F.lit(1)).alias("products"))
    customers = customers.join(bought, "user_id", "left").withColumn("products", F.coalesce("products", F.lit(0)))
    for value, score, bucket in (("last_paid", "recency", F.to_date("last_paid")),
                                 ("payments", "frequency", F.floor(F.col("payments") / 1000)),
                                 ("products", "breadth", F.floor(F.col("products") / 1000))):
        customers = _scored(customers, value, score, bucket)
    return customers.select("user_id", "last_paid", "payments", "products", "recency", "frequency", "breadth")


# The same results stated in DuckDB SQL, checked by the tests.
AUDIENCE_CUBE_SQL = with_actions(f"""
, profiles AS ({CURRENT_USER_PROFILES_SQL}), known AS (
  SELECT c.area, CAST(floor(p.age / 10) * 10 AS INTEGER) AS age_group,
         nullif(lower(regexp_replace(p.gender, '^\\s+|\\s+$', '', 'g')), '') AS gender,
         nullif(lower(regexp_replace(p.professional, '^\\s+|\\s+$', '', 'g')), '') AS professional, a.*
  FROM actions a LEFT JOIN profiles p USING (user_id) LEFT JOIN city_info c ON c.city_id = a.city_id
)
SELECT concat_ws(',', CASE WHEN grouping(area) = 0 THEN 'area' END, CASE WHEN grouping(age_group) = 0 THEN 'age_group' END,
                 CASE WHEN grouping(gender) = 0 THEN 'gender' END,
                 CASE WHEN grouping(professional) = 0 THEN 'professional' END) AS grouped_by,
       area, age_group, gender, professional, count(*) AS actions, count(DISTINCT user_id) AS users,
       count(DISTINCT session_id) AS sessions, count(click_category_id) AS clicks,
       count_if(click_category_id IS NULL AND order_category_ids IS NOT NULL) AS orders,
       count_if(click_category_id IS NULL AND order_category_ids IS NULL AND pay_category_ids IS NOT NULL) AS pays
FROM known GROUP BY CUBE (area, age_group, gender, professional) HAVING count(*) > 0
""")

CUSTOMER_VALUE_SCORES_SQL = with_actions("""
, paid AS (SELECT * FROM actions WHERE click_category_id IS NULL AND order_category_ids IS NULL AND pay_category_ids IS NOT NULL)
, customers AS (
  SELECT user_id, max(action_time) AS last_paid, count(*) AS payments,
         CAST(len(list_distinct(flatten(list(coalesce(pay_product_ids, []))))) AS BIGINT) AS products
  FROM paid GROUP BY user_id
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_paid) - 1) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY payments) - 1) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY products) - 1) // count(*) OVER () AS INTEGER) AS breadth
FROM customers
""")
