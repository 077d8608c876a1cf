"""Sketch estimates within their error bounds; PageRank and models against brute force."""

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from shopflow.operators import actions as A
from shopflow.operators import approx as AP
from shopflow.operators import graph as G
from shopflow.operators import learn as L
from shopflow.operators import paths as PT
from shopflow.sources.tables import read_table


@pytest.fixture(scope="module")
def actions(spark, data_root):
    return A.normalize_actions(read_table(spark, f"{data_root}/odd", "visit_actions")).cache()


def _within(est, exact, key, col, rel=0.05):
    e = {r[key]: r[col] for r in est.collect()}
    x = {r[key]: r[col] for r in exact.collect()}
    assert set(e) == set(x)
    for k, v in x.items():
        assert abs(e[k] - v) <= rel * v, (k, e[k], v)


def test_distinct_estimates(actions):
    _within(AP.approx_daily_active_users(actions),
            actions.groupBy("action_date").agg(F.count_distinct("user_id").alias("users")),
            "action_date", "users")
    _within(AP.approx_distinct_sessions_per_page(actions),
            actions.groupBy("page_id").agg(F.count_distinct("session_id").alias("sessions")),
            "page_id", "sessions")
    clicks = actions.where(F.col("click_category_id").isNotNull())
    _within(AP.approx_distinct_users_per_category(actions),
            clicks.groupBy(F.col("click_category_id").alias("category_id"))
            .agg(F.count_distinct("user_id").alias("users")), "category_id", "users")


def test_quantiles_by_rank(actions):
    sessions = PT.session_summary(actions)
    result = {r.metric: r for r in AP.approx_quantiles(sessions, ("n_actions", "duration_s")).collect()}
    for metric in ("n_actions", "duration_s"):
        values = np.sort(np.array([r[0] for r in sessions.select(metric).collect()], dtype=float))
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = result[metric][col]
            assert np.mean(values <= v) >= q - 0.01
            assert np.mean(values < v) <= q + 0.01


def test_pagerank_matches_dense_solve(spark, actions):
    edges = PT.page_transitions(actions).select(
        F.col("from_page").alias("src"), F.col("to_page").alias("dst"),
        F.col("transitions").cast("double").alias("weight"))
    got = {r.page_id: r.score for r in G.weighted_pagerank(edges).collect()}
    rows = edges.collect()
    nodes = sorted({r.src for r in rows} | {r.dst for r in rows})
    idx = {p: i for i, p in enumerate(nodes)}
    n, d = len(nodes), 0.85
    m = np.zeros((n, n))
    for r in rows:
        m[idx[r.dst], idx[r.src]] += r.weight
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    # r = (1-d)/N + d (M r + sum(r[dangling]) / N), solved directly.
    system = np.eye(n) - d * (m + np.outer(np.ones(n), dangling) / n)
    exact = np.linalg.solve(system, np.full(n, (1 - d) / n))
    assert abs(sum(got.values()) - 1) < 1e-9
    for p, i in idx.items():
        assert abs(got[p] - exact[i]) < 1e-9


def test_pagerank_with_dangling_node(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 2.0), (2, 1, 1.0)], "src long, dst long, weight double")
    got = {r.page_id: r.score for r in G.weighted_pagerank(edges).collect()}
    assert abs(sum(got.values()) - 1) < 1e-9 and set(got) == {1, 2, 3}


def test_recommendations_beat_popularity_free_baseline(spark, actions):
    feedback = L.product_feedback(actions)
    users = feedback.select("user_id").distinct().count()
    recs = L.recommend_products(actions, k=5)
    assert recs.groupBy("user_id").count().where("count > 5").count() == 0
    assert recs.select("user_id").distinct().count() == users
    # Recommended products hit a user's own feedback more often than a random pick would.
    hits = recs.join(feedback, ["user_id", "product_id"]).count() / recs.count()
    products = feedback.select("product_id").distinct().count()
    per_user = feedback.count() / users
    assert hits > per_user / products


def test_best_products_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    pairs = {(int(u), int(i)) for u, i in zip(rng.integers(300, size=3000), rng.exponential(25, 3000))}
    feedback = spark.createDataFrame([(u, i, 1.0 + (u + i) % 5) for u, i in pairs], "u int, i int, strength double")
    model = ALS(userCol="u", itemCol="i", ratingCol="strength", implicitPrefs=True, rank=4, maxIter=3,
                numUserBlocks=2, numItemBlocks=2, seed=7).fit(feedback)
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    products = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    spark_scores = {(r.u, s.i): s.rating for r in model.recommendForAllUsers(5).collect() for s in r.recommendations}
    for leading in (3, 40, 1000):
        got = {}
        for r in L.best_products(model, 5, leading=leading, at_once=16).orderBy("u", "rank").collect():
            got.setdefault(r.u, {})[r.i] = r.score
            assert r.rank == len(got[r.u])
            assert abs(r.score - users[r.u] @ products[r.i]) < 1e-5
            assert r.score == spark_scores.get((r.u, r.i), r.score)
        assert set(got) == set(users)
        for u, best in got.items():
            exact = sorted((users[u] @ v for v in products.values()), reverse=True)[:5]
            assert np.allclose(list(best.values()), exact, atol=1e-5)


def test_pay_model_held_out(spark, actions):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    sessions = L.session_features(actions)
    train, test = sessions.randomSplit([0.8, 0.2], seed=11)
    model = L.fit_pay_model(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    assert auc > 0.55
    scored = L.pay_propensity(actions)
    assert scored.where((F.col("pay_propensity") < 0) | (F.col("pay_propensity") > 1)).count() == 0


def test_dense_index_is_a_bijection(spark):
    ids = spark.range(0, 50_000, 7).select((F.col("id") * 1_000_003).alias("user_id"))
    index = L.dense_index(ids, "user_id", "u", buckets=37)
    rows = index.collect()
    assert len(rows) == ids.count()
    assert sorted(r.u for r in rows) == list(range(len(rows)))
    assert len({r.user_id for r in rows}) == len(rows)
