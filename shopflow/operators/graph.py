"""Weighted PageRank over the page-to-page hop graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import checkpoint_root

KEY = ["virtual", "node"]


def _checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint to the shared folder; persisting first stops the write from recomputing."""
    df = df.persist()
    saved = df.checkpoint(eager=True)
    df.unpersist()
    return saved


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12,
                      max_iter: int = 400, checkpoint_every: int = 10) -> DataFrame:
    """Scores r solving r(v) = (1-d)/N + d * (sum_a r(a) w(a,v)/W(a) + D/N).

    ``edges`` holds (src, dst, weight). N counts nodes in any edge, W(a) is
    a's total outgoing weight and D the score on nodes without outgoing
    edges. Power iteration on an equivalent graph with one virtual node:
    every dangling node links to it with weight d, and it links to every
    real node with weight 1/N, undamped. At the fixed point the virtual
    node holds d*D and passes d*D/N to each node, so real scores solve the
    equation above and sum to 1. Each step is then a join of the links with
    the current scores and a sum by destination, with no global scalar, so
    steps chain lazily; every ``checkpoint_every`` steps the scores are
    checkpointed to the shared checkpoint folder (cutting the lineage) and
    the largest change since the last checkpoint decides whether to stop.
    """
    checkpoint_root(edges.sparkSession)
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    real = (edges.select(F.col("src").alias("node"))
            .union(edges.select(F.col("dst").alias("node"))).distinct()
            .join(out_weight.select(F.col("src").alias("node"), F.lit(False).alias("dangling")),
                  "node", "left")
            .select(F.lit(False).alias("virtual"), "node",
                    F.coalesce("dangling", F.lit(True)).alias("dangling")))
    real = _checkpointed(real)
    n = real.count()
    if n == 0:
        return real.select(F.col("node").alias("page_id"), F.lit(0.0).alias("score"))

    def src_dst(src_virtual, src, dst_virtual, dst, coef):
        return F.struct(src_virtual.alias("src_virtual"), src.alias("src"),
                        dst_virtual.alias("dst_virtual"), dst.alias("dst"), coef.alias("coef"))

    virtual_node = F.lit(0).cast("bigint")
    along_edges = edges.join(out_weight, "src").select(src_dst(
        F.lit(False), F.col("src"), F.lit(False), F.col("dst"),
        F.lit(damping) * F.col("weight") / F.col("out_w")).alias("l"))
    into_virtual = real.where("dangling").select(src_dst(
        F.lit(False), F.col("node"), F.lit(True), virtual_node, F.lit(damping)).alias("l"))
    out_of_virtual = real.select(src_dst(
        F.lit(True), virtual_node, F.lit(False), F.col("node"), F.lit(1.0 / n)).alias("l"))
    links = _checkpointed(along_edges.union(into_virtual).union(out_of_virtual).select("l.*"))
    nodes = _checkpointed(
        real.select("virtual", "node", F.lit((1 - damping) / n).alias("base"))
        .union(real.limit(1).select(F.lit(True).alias("virtual"), virtual_node.alias("node"),
                                    F.lit(0.0).alias("base"))))

    ranks = nodes.select(*KEY, F.when(F.col("virtual"), 0.0).otherwise(1.0 / n).alias("r"))
    ranks = _checkpointed(ranks)
    previous = ranks
    for i in range(1, max_iter + 1):
        passed = links.join(ranks.select(F.col("virtual").alias("src_virtual"),
                                         F.col("node").alias("src"), "r"),
                            ["src_virtual", "src"]).select(
            F.col("dst_virtual").alias("virtual"), F.col("dst").alias("node"),
            (F.col("r") * F.col("coef")).alias("c"))
        # The teleport share joins the sum as one more term per node, so a step
        # is a single join and a single aggregate.
        ranks = (nodes.select(*KEY, F.col("base").alias("c")).union(passed)
                 .groupBy(*KEY).agg(F.sum("c").alias("r")))
        if i % checkpoint_every == 0 or i == max_iter:
            ranks = _checkpointed(ranks)
            delta = (ranks.join(previous.withColumnRenamed("r", "r0"), KEY)
                     .agg(F.max(F.abs(F.col("r") - F.col("r0")))).first()[0])
            previous = ranks
            if delta is not None and delta < tol:
                break
    else:
        raise RuntimeError(f"page scores still changed by {delta} after {max_iter} steps")
    return ranks.where(~F.col("virtual")).select(F.col("node").alias("page_id"),
                                                 F.col("r").alias("score"))
