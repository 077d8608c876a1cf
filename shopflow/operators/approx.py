"""Approximate distinct counts and quantiles from mergeable sketches.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna summary
behind ``percentile_approx`` are partial aggregates: every task builds a
small sketch and only sketches cross the shuffle, so memory does not grow
with the number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches; about 1% keeps
# estimates well inside a 5% error bound.
DISTINCT_RSD = 0.01

# Rank accuracy of the quantile summary: relative rank error of 1/accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, key: str, counted: str, name: str,
                    rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct count of ``counted`` per ``key``, as a double named ``name``."""
    return df.groupBy(key).agg(
        F.approx_count_distinct(counted, rsd).cast("double").alias(name))


def approx_distinct_users_per_category(actions: DataFrame) -> DataFrame:
    """Approximate distinct users clicking each category."""
    clicks = actions.where(F.col("click_category_id").isNotNull()).select(
        F.col("click_category_id").alias("category_id"), "user_id")
    return approx_distinct(clicks, "category_id", "user_id", "users")


def approx_daily_active_users(actions: DataFrame) -> DataFrame:
    """Approximate distinct active users per action date."""
    return approx_distinct(actions, "action_date", "user_id", "users")


def approx_distinct_sessions_per_page(actions: DataFrame) -> DataFrame:
    """Approximate distinct sessions visiting each page."""
    return approx_distinct(actions, "page_id", "session_id", "sessions")


def approx_quantiles(df: DataFrame, metrics: tuple[str, ...],
                     probs: tuple[float, ...] = (0.5, 0.9, 0.99),
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per metric with its approximate quantiles (p50, p90, p99 by default)."""
    aggs = [F.percentile_approx(m, list(probs), accuracy).alias(m) for m in metrics]
    names = [f"p{round(p * 100)}" for p in probs]
    rows = F.array(*[
        F.struct(F.lit(m).alias("metric"),
                 *[F.col(m)[i].cast("double").alias(n) for i, n in enumerate(names)])
        for m in metrics
    ])
    return df.agg(*aggs).select(F.inline(rows))
