"""Jobs over dimensions, sketches, text and the page graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import approx as AP
from shopflow.operators import customers as CU
from shopflow.operators import graph as G
from shopflow.operators import paths as PT
from shopflow.operators import text as TX
from shopflow.operators import users as U
from shopflow.plans.actions_jobs import CATEGORY_COLUMNS, raw_actions, typed_actions
from shopflow.plans.clicks_jobs import clicks
from shopflow.plans.paths_jobs import SESSION_COLUMNS
from shopflow.operators import actions as A
from shopflow.sources.tables import read_table


def current_user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per user from the repeated export, with a conflict flag."""
    return U.current_user_profiles(read_table(spark, tables_dir, "user_info"))


def actions_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every action with its city, area and clicked product name."""
    return U.enrich_actions(typed_actions(spark, tables_dir, ("city_id", "click_product_id")),
                            read_table(spark, tables_dir, "city_info"),
                            read_table(spark, tables_dir, "product_info"))


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids used by actions that the dimension tables do not know."""
    return U.orphan_references(typed_actions(spark, tables_dir,
                                             ("user_id", "click_product_id", "city_id")),
                               read_table(spark, tables_dir, "user_info"),
                               read_table(spark, tables_dir, "product_info"),
                               read_table(spark, tables_dir, "city_info"))


def blacklist_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each listed user: known or not, ad clicks and site actions."""
    return U.blacklist_user_activity(read_table(spark, tables_dir, "ad_blacklist"),
                                     read_table(spark, tables_dir, "user_info"),
                                     clicks(spark, tables_dir),
                                     typed_actions(spark, tables_dir, ("user_id",)))


def approx_distinct_users_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users per clicked category."""
    return AP.approx_distinct_users_per_category(
        typed_actions(spark, tables_dir, ("click_category_id", "user_id")))


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct active users per action date."""
    return AP.approx_daily_active_users(typed_actions(spark, tables_dir, ("user_id",)))


def approx_distinct_sessions_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct sessions per page."""
    return AP.approx_distinct_sessions_per_page(
        typed_actions(spark, tables_dir, ("page_id", "session_id")))


def approx_session_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of session length and duration."""
    sessions = PT.session_summary(typed_actions(spark, tables_dir, SESSION_COLUMNS))
    return AP.approx_quantiles(sessions, ("n_actions", "duration_s"))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token frequencies of the document texts, most frequent first."""
    return TX.word_count(read_table(spark, tables_dir, "documents"), "text")


def search_keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches and searchers per normalized keyword."""
    return TX.search_keyword_counts(typed_actions(spark, tables_dir, ("search_keyword", "user_id")))


def page_rank_site_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of pages over the graph of page-to-page hops."""
    actions = A.normalize_actions(raw_actions(spark, tables_dir), deduplicate=False)
    edges = PT.page_transitions(actions, dedup=True).select(
        F.col("from_page").alias("src"), F.col("to_page").alias("dst"),
        F.col("transitions").cast("double").alias("weight"))
    return G.weighted_pagerank(edges)


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top products per user from an implicit-feedback factor model."""
    from shopflow.operators.learn import recommend_products
    feedback_columns = ("user_id", "click_category_id", "click_product_id",
                        "order_product_ids", "pay_product_ids")
    return recommend_products(typed_actions(spark, tables_dir, feedback_columns),
                              read_table(spark, tables_dir, "product_info"))


def session_pay_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay propensity of open sessions, learned from closed ones."""
    from shopflow.operators.learn import pay_propensity
    return pay_propensity(typed_actions(spark, tables_dir, (*SESSION_COLUMNS, "page_id")))


def audience_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site activity by area, age group, gender and profession, with all subtotals."""
    return CU.audience_cube(typed_actions(spark, tables_dir, (*CATEGORY_COLUMNS, "session_id", "user_id", "city_id")),
                            read_table(spark, tables_dir, "user_info"), read_table(spark, tables_dir, "city_info"))


def customer_value_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paying users scored by how recently, how often and how broadly they buy."""
    return CU.customer_value_scores(typed_actions(spark, tables_dir, (*CATEGORY_COLUMNS, "user_id", "pay_product_ids")))
