"""Jobs on what actions lead to: orders, payments, searches and automated visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import outcomes as O
from shopflow.plans.actions_jobs import CATEGORY_COLUMNS, typed_actions
from shopflow.plans.clicks_jobs import clicks


def unpaid_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered products never paid for afterwards, for payment reminders."""
    return O.unpaid_orders(typed_actions(
        spark, tables_dir, ("user_id", "session_id", "order_product_ids", "pay_product_ids")))


def products_ordered_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products in the same orders with their lift, for bundles."""
    return O.products_ordered_together(typed_actions(spark, tables_dir, ("order_product_ids",)))


def site_crawlers(spark: SparkSession, tables_dir: str, threshold: int = 60) -> DataFrame:
    """Accounts that act faster than people can."""
    return O.site_crawlers(typed_actions(spark, tables_dir, ("user_id", "session_id")), threshold)


def search_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches per keyword, and how many led to a click, an order or a payment."""
    return O.search_outcomes(typed_actions(
        spark, tables_dir, (*CATEGORY_COLUMNS, "session_id", "page_id", "search_keyword")))


def ad_payment_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments credited to the ad that their user clicked last before."""
    return O.ad_payment_attribution(clicks(spark, tables_dir),
                                    typed_actions(spark, tables_dir, (*CATEGORY_COLUMNS, "user_id")))
