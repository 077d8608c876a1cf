"""Learned models over site actions: product recommendations and pay propensity.

Both train with Spark ML on distributed data: ALS factorises the
user-product feedback matrix in blocks, and logistic regression fits with
distributed gradient steps over session features.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.session import written

# Implicit-feedback strength of each action kind on a product.
FEEDBACK_WEIGHTS = {"click": 1.0, "order": 3.0, "pay": 5.0}

SESSION_FEATURES = ("n_actions", "n_clicks", "n_orders", "n_searches", "n_pages",
                    "n_categories", "duration_s")


def product_feedback(actions: DataFrame) -> DataFrame:
    """Implicit feedback per (user_id, product_id): weighted clicks, orders and payments.

    An action counts by its first kind, as for categories: a click on its
    product, else each ordered product, else each paid product.
    """
    click = F.col("click_category_id").isNotNull() & F.col("click_product_id").isNotNull()
    order = F.col("click_category_id").isNull() & F.col("order_product_ids").isNotNull()
    pay = (F.col("click_category_id").isNull() & F.col("order_product_ids").isNull()
           & F.col("pay_product_ids").isNotNull())
    items = (F.when(click, F.array("click_product_id"))
             .when(order, F.col("order_product_ids"))
             .when(pay, F.col("pay_product_ids")))
    weight = (F.when(click, FEEDBACK_WEIGHTS["click"]).when(order, FEEDBACK_WEIGHTS["order"])
              .when(pay, FEEDBACK_WEIGHTS["pay"]))
    return (actions.select("user_id", F.explode(items).alias("product_id"), weight.alias("w"))
            .groupBy("user_id", "product_id").agg(F.sum("w").alias("strength")))


# Buckets used to number ids densely; the offsets table has one row per bucket.
INDEX_BUCKETS = 1024


def dense_index(ids: DataFrame, col: str, name: str, buckets: int = INDEX_BUCKETS) -> DataFrame:
    """Map distinct ids to dense 0-based ints (ALS needs int ids), inside the JVM.

    Ids are spread over hash buckets and numbered within each bucket; each
    bucket's offset is the running total of the bucket sizes before it,
    computed over a table of ``buckets`` rows (a bounded size, so it is
    broadcast back). No id passes through Python or the driver.
    """
    distinct = (ids.select(col).where(F.col(col).isNotNull()).distinct()
                .withColumn("_b", F.pmod(F.xxhash64(col), F.lit(buckets))))
    numbered = distinct.withColumn(
        "_n", F.row_number().over(Window.partitionBy("_b").orderBy(col)) - 1)
    sizes = distinct.groupBy("_b").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_b", (F.sum("_size").over(Window.orderBy("_b")) - F.col("_size")).alias("_offset"))
    return numbered.join(F.broadcast(offsets), "_b").select(
        col, (F.col("_offset") + F.col("_n")).cast("int").alias(name))


# Products with the longest factors that every task holds, and how many of them users meet at a time.
LEADING_PRODUCTS = 65_536
PRODUCTS_AT_ONCE = 1024


def best_products(model: ALSModel, k: int, leading: int = LEADING_PRODUCTS,
                  at_once: int = PRODUCTS_AT_ONCE) -> DataFrame:
    """The ``k`` products with the highest scores for each user: u, i, score and rank.

    No score exceeds the product of both factors' lengths. Users therefore meet
    products by descending length and stop when no product left can be among
    their best, mostly after the first few hundred. Only users who would need
    more than the ``leading`` products are scored against all products.
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    longest = (model.itemFactors.select("id", "features", length.alias("length"))
               .orderBy(F.desc("length"), "id").limit(leading + 1).toPandas())
    complete = len(longest) <= leading
    # The margin covers the rounding of scores.
    bounds = np.append(longest["length"].to_numpy() * (1 + 1e-5), 0.0)
    longest = longest.head(leading)
    shared = model.itemFactors.sparkSession.sparkContext.broadcast(
        (longest["id"].to_numpy(), np.array(longest["features"].tolist(), "float32"), bounds))

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, products, bounds = shared.value
        for users in batches:
            factors = np.array(users["features"].tolist(), "float32")
            lengths = np.linalg.norm(factors, axis=1)
            scores = np.full((len(users), k), -np.inf, "float32")
            found = np.zeros((len(users), k), "int64")
            looking = np.arange(len(users))
            for start in range(0, len(ids), at_once):
                block = products[start:start + at_once]
                known = np.hstack([scores[looking], factors[looking] @ block.T])
                places = np.hstack([found[looking], np.broadcast_to(
                    np.arange(start, start + len(block)), (len(looking), len(block)))])
                top = np.argpartition(-known, k - 1, axis=1)[:, :k]
                scores[looking] = np.take_along_axis(known, top, axis=1)
                found[looking] = np.take_along_axis(places, top, axis=1)
                left = bounds[start + len(block)] * lengths[looking]
                looking = looking[scores[looking].min(axis=1) < left]
                if not len(looking):
                    break
            # Summed one factor after the other, a score does not depend on which users are scored together.
            exact = np.zeros_like(scores)
            for f in range(factors.shape[1]):
                exact += factors[:, f, None] * products[found, f]
            scores = np.where(np.isfinite(scores), exact, scores)
            order = np.argsort(-scores, axis=1, kind="stable")
            scores, found = (np.take_along_axis(x, order, axis=1) for x in (scores, found))
            settled = np.ones(len(users), bool)
            settled[looking] = complete
            yield pd.DataFrame({
                "u": users["id"], "settled": settled,
                "products": [list(ids[f[np.isfinite(s)]]) for f, s in zip(found, scores)],
                "scores": [list(s[np.isfinite(s)]) for s in scores]})

    scored = written(model.userFactors.mapInPandas(
        best, "u int, settled boolean, products array<int>, scores array<float>"), "best_products")
    ranked = scored.where("settled").select("u", F.posexplode(F.arrays_zip("products", "scores")).alias("pos", "r"))
    ranked = ranked.select("u", F.col("r.products").alias("i"), F.col("r.scores").alias("score"), "pos")
    if not complete:
        others = model.recommendForUserSubset(scored.where("not settled").select("u"), k)
        ranked = ranked.union(others.select("u", F.posexplode("recommendations").alias("pos", "r")).select(
            "u", "r.i", "r.rating", "pos"))
    return ranked.select("u", "i", F.col("score").cast("double").alias("score"),
                         (F.col("pos") + 1).cast("int").alias("rank"))


def recommend_products(actions: DataFrame, products: DataFrame | None = None, k: int = 5,
                       rank: int = 16, max_iter: int = 10, reg: float = 0.05,
                       alpha: float = 10.0, seed: int = 7) -> DataFrame:
    """Top-k products per user from an implicit-feedback ALS model.

    Returns user_id, product_id, score, rank and, when ``products`` is
    given, the product's name (when the catalogue holds exactly one).
    """
    feedback = written(product_feedback(actions), "product_feedback")
    users = dense_index(feedback, "user_id", "u")
    items = dense_index(feedback, "product_id", "i")
    train = written(feedback.join(users, "user_id").join(items, "product_id"), "feedback_by_index")
    model = ALS(userCol="u", itemCol="i", ratingCol="strength", implicitPrefs=True, rank=rank,
                maxIter=max_iter, regParam=reg, alpha=alpha, seed=seed,
                coldStartStrategy="drop").fit(train)
    recs = (best_products(model, k).join(users, "u").join(items, "i")
            .select("user_id", "product_id", "score", "rank"))
    if products is not None:
        from shopflow.operators.users import product_names
        recs = recs.join(product_names(products), "product_id", "left").select(
            "user_id", "product_id", "product_name", "score", "rank")
    return recs


def session_features(actions: DataFrame) -> DataFrame:
    """Per-session features, the pay label and the last time, written once as models read them many times.

    Features describe only what a session did before its first payment, so a
    model cannot learn from the payment itself or from what followed it.
    """
    click = F.col("click_category_id").isNotNull()
    order = ~click & F.col("order_category_ids").isNotNull()
    pay = ~click & F.col("order_category_ids").isNull() & F.col("pay_category_ids").isNotNull()
    search = ~click & ~order & ~pay & F.col("search_keyword").isNotNull()
    at = F.struct("action_time", "action_id")
    sessions = actions.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"), F.max("action_time").alias("last_time"),
        F.max(pay).cast("double").alias("label"), F.min(F.when(pay, at)).alias("paid_at"))
    before = actions.join(sessions.select("session_id", "paid_at"), "session_id").where(
        F.col("paid_at").isNull() | (at < F.col("paid_at")))
    counts = before.groupBy("session_id").agg(
        F.count(F.lit(1)).cast("double").alias("n_actions"),
        F.count_if(click).cast("double").alias("n_clicks"),
        F.count_if(order).cast("double").alias("n_orders"),
        F.count_if(search).cast("double").alias("n_searches"),
        F.count_distinct("page_id").cast("double").alias("n_pages"),
        F.count_distinct(F.when(click, F.col("click_category_id"))).cast("double").alias("n_categories"),
        F.timestamp_diff("SECOND", F.min("action_time"), F.max("action_time")).cast("double").alias("duration_s"))
    features = sessions.drop("paid_at").join(counts, "session_id", "left").na.fill(0.0, list(SESSION_FEATURES))
    return written(features, "session_features")


def fit_pay_model(sessions: DataFrame, reg: float = 0.01, max_iter: int = 100):
    """Logistic regression of the pay label on session features."""
    assembler = VectorAssembler(inputCols=list(SESSION_FEATURES), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                            maxIter=max_iter)
    return Pipeline(stages=[assembler, lr]).fit(sessions)


def pay_propensity(actions: DataFrame, open_hours: float = 2.0) -> DataFrame:
    """Chance that each open, not yet paying session ends in a payment.

    Sessions whose last action is within ``open_hours`` of the newest action
    are open; all others are closed and form the training set.
    """
    sessions = session_features(actions)
    newest = sessions.agg(F.max("last_time")).first()[0]
    if newest is None:
        return sessions.select("session_id", "user_id", *[F.col(c).cast("bigint").alias(c) for c in SESSION_FEATURES],
                               F.lit(0.0).alias("pay_propensity"))
    cutoff = newest - timedelta(hours=open_hours)
    is_open = F.col("last_time") >= F.lit(cutoff.isoformat()).cast("timestamp_ntz")
    model = fit_pay_model(sessions.where(~is_open))
    scored = model.transform(sessions.where(is_open & (F.col("label") == 0)))
    return scored.select(
        "session_id", "user_id", *[F.col(c).cast("bigint").alias(c) for c in SESSION_FEATURES],
        vector_to_array("probability")[1].alias("pay_propensity"))
