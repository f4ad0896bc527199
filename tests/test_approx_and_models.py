"""Approximate counts stay within their error bounds; models reach their quality bar."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from growthkit.operators import approx, models
from growthkit.operators.retention import rolling_active_users
from growthkit.sources import load_tables


def _within(est, exact):
    if exact < 100:
        return est == exact
    return abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_approx_daily_active_users(spark, request, dataset):
    s = load_tables(spark, request.getfixturevalue(dataset)).user_sessions
    est = approx.approx_daily_active_users(s)
    exact = (s.filter(F.col("session_type") == "active")
             .groupBy("product", F.col("session_date").alias("activity_date"))
             .agg(F.countDistinct("user_id").alias("exact")))
    rows = est.join(exact, ["product", "activity_date"], "full").collect()
    assert rows and all(r.approx_users is not None and r.exact is not None for r in rows)
    assert all(_within(r.approx_users, r.exact) for r in rows)


def test_approx_rolling_active_users(spark, sf001):
    s = load_tables(spark, sf001).user_sessions
    est = approx.approx_rolling_active_users(s)
    exact = rolling_active_users(s)
    rows = est.join(exact, ["product", "activity_date"], "full").collect()
    assert all(r.approx_users is not None and r.rolling_active_users is not None for r in rows)
    assert all(_within(r.approx_users, r.rolling_active_users) for r in rows)


@pytest.mark.parametrize("share", [0.01, 0.002])
def test_heavy_users_bounds(spark, odd, share):
    log = load_tables(spark, odd).event_log
    n = log.count()
    exact = {r.user_id: r["count"] for r in log.groupBy("user_id").count().collect()}
    got = {r.user_id: r.approx_events for r in approx.approx_heavy_users(log.repartition(5), share).collect()}
    must = {u for u, c in exact.items() if c >= share * n}
    assert must <= set(got)
    assert all(exact[u] >= share / 2 * n for u in got)
    assert all(abs(got[u] - exact[u]) <= 0.01 * n for u in got)


def test_power_user_model_quality(spark, sf001):
    t = load_tables(spark, sf001)
    scored = models.power_user_model(t.users(), t.user_sessions)
    assert scored.count() == t.users().count()
    label = t.users().select("user_id", (F.col("segment") == "power_user").cast("double").alias("label"))
    hold = scored.join(label, "user_id").filter("in_holdout")
    assert hold.count() > 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(hold)
    assert auc >= 0.80
    assert scored.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_holdout_is_a_stable_hash(spark):
    df = spark.createDataFrame([("u_0000000001",), ("u_0000000002",)], ["user_id"])
    import hashlib
    want = [int(hashlib.md5(f"holdout:{u}".encode()).hexdigest()[:8], 16) % 5 == 0 for u in
            ("u_0000000001", "u_0000000002")]
    assert [r[0] for r in df.select(models.in_holdout()).collect()] == want


def test_clusters_cover_every_user(spark, sf001):
    t = load_tables(spark, sf001)
    c = models.behavior_segment_clusters(t.users(), t.user_sessions)
    assert c.count() == t.users().count()
    assert {r.cluster for r in c.select("cluster").distinct().collect()} == {0, 1, 2}
