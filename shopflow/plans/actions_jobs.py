"""Jobs over the site-action tables: validation, filters, categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from shopflow.operators import actions as A
from shopflow.operators import categories as C
from shopflow.plans import params as P
from shopflow.sources.tables import read_named, read_table, register_tables


def raw_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw action table under ``tables_dir``, with its declared schema."""
    return read_table(spark, tables_dir, "visit_actions")


# Typed columns the category reports need.
CATEGORY_COLUMNS = ("click_category_id", "order_category_ids", "pay_category_ids")

# Typed columns that decide an action's kind, for session and user profiles.
KIND_COLUMNS = (*CATEGORY_COLUMNS, "search_keyword")


def typed_actions(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    """Typed actions; ``columns`` names the typed columns the caller needs."""
    return A.normalize_actions(raw_actions(spark, tables_dir), columns=columns)


def actions_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed action rows, one per action_id with a valid time."""
    return typed_actions(spark, tables_dir, A.ACTION_COLUMNS)


def actions_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw actions whose action_time cannot be parsed, with the reason."""
    return A.rejected_actions(raw_actions(spark, tables_dir))


def actions_in_period(spark: SparkSession, tables_dir: str, start: str | None = "2026-03-05",
                      end: str | None = "2026-03-26") -> DataFrame:
    """Actions inside the half-open period [start, end)."""
    return A.filter_period(typed_actions(spark, tables_dir, ("session_id", "page_id")),
                           start, end).select(
        "action_id", "action_time", "session_id", "page_id")


def dedup_visit_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw actions with repeated copies removed, all columns unchanged."""
    return A.dedup_actions(raw_actions(spark, tables_dir))


def actions_by_segment(spark: SparkSession, tables_dir: str, min_age: int | None = P.SEGMENT_MIN_AGE,
                       max_age: int | None = P.SEGMENT_MAX_AGE, professions=None,
                       gender: str | None = None) -> DataFrame:
    """Actions of users in a demographic segment."""
    users = read_table(spark, tables_dir, "user_info")
    return A.filter_segment(typed_actions(spark, tables_dir, ("user_id",)), users, min_age, max_age,
                            professions, gender).select("action_id", "user_id")


def actions_by_city(spark: SparkSession, tables_dir: str, city_ids=(1, 2, 24)) -> DataFrame:
    """Actions in the given cities."""
    return A.filter_cities(typed_actions(spark, tables_dir, ("city_id",)), city_ids).select("action_id", "city_id")


def actions_by_keyword(spark: SparkSession, tables_dir: str,
                       keywords=("laptop", "café beans")) -> DataFrame:
    """Actions searching exactly one of the given keywords."""
    return A.filter_keywords(typed_actions(spark, tables_dir, ("search_keyword",)), keywords).select(
        "action_id", "search_keyword")


def actions_by_category(spark: SparkSession, tables_dir: str, category_ids=(3, 7)) -> DataFrame:
    """Actions touching one of the given categories by click, order or payment."""
    return A.filter_categories(typed_actions(spark, tables_dir, CATEGORY_COLUMNS), category_ids).select("action_id")


def load_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actions per (load date, action date), exposing late-loaded rows."""
    return A.load_lag(typed_actions(spark, tables_dir, ("load_date",)))


def category_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per category event of every action (click, order or payment)."""
    return C.category_events(typed_actions(spark, tables_dir, CATEGORY_COLUMNS))


def category_stats(spark: SparkSession, tables_dir: str, start: str | None = None,
                   end: str | None = None) -> DataFrame:
    """Click, order and payment counts of every category, optionally within a period."""
    actions = A.filter_period(typed_actions(spark, tables_dir, CATEGORY_COLUMNS), start, end)
    return C.category_stats(actions)


def category_top10(spark: SparkSession, tables_dir: str, start: str | None = None,
                   end: str | None = None, n: int = P.TOP_CATEGORIES,
                   task_id: str | None = None, dropped: Observation | None = None) -> DataFrame:
    """The n most popular categories of one run, stamped with the run id.

    Actions whose time cannot be read are dropped and counted in the same
    pass: once the result is computed, ``dropped.get["dropped"]`` is their number.

    The raw table is exposed in the catalog and read by name, as a
    scheduled run would read the warehouse table.
    """
    register_tables(spark, tables_dir, ["visit_actions"])
    actions = A.filter_period(A.normalize_actions(read_named(spark, "visit_actions"),
                                                  columns=CATEGORY_COLUMNS,
                                                  dropped=dropped or Observation()), start, end)
    return C.with_task_id(C.top_categories(actions, n), task_id)


def category_top_sessions(spark: SparkSession, tables_dir: str, start: str | None = None,
                          end: str | None = None, categories: int = P.TOP_CATEGORIES,
                          n: int = P.TOP_SESSIONS) -> DataFrame:
    """For each top category, the sessions that clicked it most."""
    actions = A.filter_period(typed_actions(spark, tables_dir, (*CATEGORY_COLUMNS, "session_id")),
                              start, end)
    return C.top_category_sessions(actions, C.top_categories(actions, categories), n)


def category_top10_by_segment(spark: SparkSession, tables_dir: str,
                              n: int = P.TOP_CATEGORIES) -> DataFrame:
    """The top categories among actions of the default demographic segment."""
    users = read_table(spark, tables_dir, "user_info")
    actions = A.filter_segment(typed_actions(spark, tables_dir, (*CATEGORY_COLUMNS, "user_id")), users,
                               P.SEGMENT_MIN_AGE, P.SEGMENT_MAX_AGE)
    return C.top_categories(actions, n)


def category_top10_by_area(spark: SparkSession, tables_dir: str,
                           n: int = P.TOP_CATEGORIES) -> DataFrame:
    """The top categories within each sales area."""
    cities = read_table(spark, tables_dir, "city_info")
    actions = C.actions_with_area(typed_actions(spark, tables_dir, (*CATEGORY_COLUMNS, "city_id")),
                                  cities)
    return C.top_categories_by(actions, "area", n)


def daily_category_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click, order and payment counts per category and action date."""
    return C.category_stats(typed_actions(spark, tables_dir, CATEGORY_COLUMNS),
                            by=("action_date",)).select(
        "action_date", "category_id", *C.STAT_ORDER)


def top_products_per_category(spark: SparkSession, tables_dir: str,
                              n: int = P.TOP_PRODUCTS) -> DataFrame:
    """The most clicked products of each clicked category."""
    return C.top_products_per_category(
        typed_actions(spark, tables_dir, ("click_category_id", "click_product_id")), n)


def category_conversion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per click and payments per order of every category."""
    return C.category_conversion_rates(typed_actions(spark, tables_dir, CATEGORY_COLUMNS))
