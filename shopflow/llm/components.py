"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import written


def _to_smallest(links: DataFrame, keep_self: bool) -> DataFrame:
    """Point every neighbour of a node at the smallest value among the node and its neighbours.

    The smallest neighbour is found by aggregation and joined back, so a node
    with very many neighbours is never gathered in one task.
    """
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    joined = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    if keep_self:
        joined = joined.unionByName(smallest.select("a", F.col("low").alias("b")))
    return joined.filter("a != b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """For links (a, b) between values, the smallest value that each can reach.

    Returns (a, root) for every value that is not itself the smallest of its
    component. Links alternate between pointing larger neighbours and smaller
    neighbours at the smallest one, which turns each component into a star in
    few rounds. Nulls and self-links count for nothing.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    links = written(links, "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select("a", F.col("b").alias("root"))
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both, keep_self=False).filter("a > b")
        links = written(_to_smallest(larger, keep_self=True).filter("a > b"), "links")
