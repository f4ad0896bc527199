"""A/B test statistics: pooled two-proportion z-test, secondary metrics and
guardrails, sample size and detectable effect, and weighted arm assignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthkit.functions.exprs import count_true, hash_unit, pct, ratio, round_half
from growthkit.operators.rollups import session_user_summary, subscription_user_summary

SIGNIFICANT = "SIGNIFICANT ✓"
NOT_SIGNIFICANT = "NOT SIGNIFICANT ✗"


def z_statistic(nc: Column, pc: Column, nt: Column, pt: Column) -> Column:
    """Pooled two-proportion z from arm sizes and (already rounded) rates.

    Null when an arm is empty or the pooled rate is 0 or 1.
    """
    pooled = F.try_divide(pc * nc + pt * nt, (nc + nt).cast("double"))
    se = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.try_divide(F.lit(1.0), nc.cast("double"))
                                                  + F.try_divide(F.lit(1.0), nt.cast("double"))))
    return F.try_divide(pt - pc, F.when(se > 0, se))


def significance(z: Column, critical: float) -> Column:
    return F.when(F.abs(z) > critical, F.lit(SIGNIFICANT)).otherwise(F.lit(NOT_SIGNIFICANT))


def _arm_counts(users: DataFrame, metric: str) -> DataFrame:
    return users.groupBy("ab_variant").agg(F.count(F.lit(1)).alias("n"), count_true(metric).alias("x"))


def ab_z_test(users: DataFrame, metric: str = "activated") -> DataFrame:
    """One row: pooled two-proportion z-test of ``metric`` between control and treatment.

    Each arm's rate is rounded to 4 decimals before the test. A missing arm
    gives nulls and 'NOT SIGNIFICANT ✗' labels.
    """
    arms = _arm_counts(users, metric).filter(F.col("ab_variant").isin("control", "treatment"))
    one = arms.agg(
        F.max(F.when(F.col("ab_variant") == "control", F.col("n"))).alias("nc"),
        F.max(F.when(F.col("ab_variant") == "control", F.col("x"))).alias("xc"),
        F.max(F.when(F.col("ab_variant") == "treatment", F.col("n"))).alias("nt"),
        F.max(F.when(F.col("ab_variant") == "treatment", F.col("x"))).alias("xt"))
    return _z_columns(one).select(
        F.col("nc").alias("n_control"), F.col("nt").alias("n_treatment"),
        "control_activation_pct", "treatment_activation_pct", "absolute_lift_pp", "relative_lift_pct",
        "z_score", "significance_at_95pct", "significance_at_99pct")


def _z_columns(df: DataFrame) -> DataFrame:
    pc = round_half(ratio("xc", "nc"), 4)
    pt = round_half(ratio("xt", "nt"), 4)
    z = z_statistic(F.col("nc"), F.col("pc"), F.col("nt"), F.col("pt"))
    return (df.withColumn("pc", pc).withColumn("pt", pt).withColumn("z", z)
            .withColumn("control_activation_pct", round_half(F.col("pc") * 100.0, 2))
            .withColumn("treatment_activation_pct", round_half(F.col("pt") * 100.0, 2))
            .withColumn("absolute_lift_pp", round_half((F.col("pt") - F.col("pc")) * 100.0, 2))
            .withColumn("relative_lift_pct",
                        round_half(F.try_divide((F.col("pt") - F.col("pc")) * 100.0, F.col("pc")), 2))
            .withColumn("z_score", round_half("z", 3))
            .withColumn("significance_at_95pct", significance(F.col("z"), 1.96))
            .withColumn("significance_at_99pct", significance(F.col("z"), 2.576)))


def cumulative_ab_z_by_day(users: DataFrame, metric: str = "activated") -> DataFrame:
    """The z-test recomputed for every signup date over all users signed up by then."""
    daily = users.groupBy("signup_date").agg(
        count_true(F.col("ab_variant") == "control").alias("dnc"),
        count_true((F.col("ab_variant") == "control") & F.col(metric)).alias("dxc"),
        count_true(F.col("ab_variant") == "treatment").alias("dnt"),
        count_true((F.col("ab_variant") == "treatment") & F.col(metric)).alias("dxt"))
    # One row per signup date: a single ordered window over a small table.
    run = Window.orderBy("signup_date").rowsBetween(Window.unboundedPreceding, 0)
    cum = daily.select("signup_date", *[F.sum(f"d{c}").over(run).cast("bigint").alias(c)
                                        for c in ("nc", "xc", "nt", "xt")])
    out = _z_columns(cum)
    return out.select("signup_date", F.col("nc").alias("n_control"), F.col("nt").alias("n_treatment"),
                      "control_activation_pct", "treatment_activation_pct", "z_score",
                      F.coalesce(F.abs("z") > 1.96, F.lit(False)).alias("significant_95")
                      ).orderBy("signup_date")


def ab_sample_size(users: DataFrame, factor: float = 2.8, metric: str = "activated") -> DataFrame:
    """Per arm: size, conversions, rate and the minimum detectable effect.

    The effect is ``factor * sqrt(p (1 - p) / n) * 100`` with the unrounded rate;
    for two equal arms pass ``factor = 2.8 * sqrt(2)``.
    """
    arms = _arm_counts(users, metric)
    p = ratio("x", "n")
    return arms.select(
        "ab_variant", F.col("n").alias("sample_size"), F.col("x").alias("conversions"),
        pct("x", "n", 2).alias("conversion_rate_pct"),
        round_half(F.lit(factor) * F.sqrt(F.try_divide(p * (F.lit(1.0) - p), F.col("n").cast("double")))
                   * 100.0, 2).alias("min_detectable_effect_pp")).orderBy("ab_variant")


def _user_grain(users: DataFrame, sessions: DataFrame, subscriptions: DataFrame,
                summary: DataFrame | None = None) -> DataFrame:
    summary = session_user_summary(sessions) if summary is None else summary
    s = summary.select("user_id", "sessions", "duration_seconds", "messages")
    p = subscription_user_summary(subscriptions).select("user_id", "subscriptions")
    return (users.select("user_id", "ab_variant", "d7_retained", "d30_retained")
            .join(s, "user_id", "left").join(p, "user_id", "left")
            .fillna(0, ["sessions", "duration_seconds", "messages", "subscriptions"]))


def ab_secondary_metrics(users: DataFrame, sessions: DataFrame, subscriptions: DataFrame,
                         summary: DataFrame | None = None) -> DataFrame:
    """Session depth, retention and paid conversion per arm, row-weighted.

    The rates are those of users joined to all their active sessions and all
    their subscriptions, divided by distinct users, so a user weighs
    max(1, sessions) x max(1, subscriptions) and rates can exceed 100. The
    weights are computed per user; no row product is materialised. ``summary``
    may pass a precomputed per-user session summary.
    """
    u = _user_grain(users, sessions, subscriptions, summary)
    ws = F.greatest(F.col("sessions"), F.lit(1))
    wp = F.greatest(F.col("subscriptions"), F.lit(1))
    rows = ws * wp
    agg = u.groupBy("ab_variant").agg(
        F.count(F.lit(1)).alias("total_users"),
        F.sum(F.col("duration_seconds") * wp).alias("dur_rows"),
        F.sum(F.col("messages") * wp).alias("msg_rows"),
        F.sum(F.col("sessions") * wp).alias("session_rows"),
        F.sum(F.when(F.col("d7_retained"), rows).otherwise(0)).alias("d7_rows"),
        F.sum(F.when(F.col("d30_retained"), rows).otherwise(0)).alias("d30_rows"),
        F.sum(F.col("subscriptions") * ws).alias("sub_rows"))
    return agg.select(
        "ab_variant", "total_users",
        round_half(F.try_divide(F.col("dur_rows").cast("double"), F.col("session_rows")) / 60.0, 1)
        .alias("avg_session_minutes"),
        round_half(ratio("msg_rows", "session_rows"), 1).alias("avg_messages_per_session"),
        pct("d7_rows", "total_users", 1).alias("d7_retention_pct"),
        pct("d30_rows", "total_users", 1).alias("d30_retention_pct"),
        pct("sub_rows", "total_users", 2).alias("pro_conversion_pct")).orderBy("ab_variant")


def ab_guardrails(users: DataFrame, sessions: DataFrame, subscriptions: DataFrame,
                  summary: DataFrame | None = None) -> DataFrame:
    """Secondary metrics per arm with each user and each session counted once.

    ``summary`` may pass a precomputed per-user session summary.
    """
    u = _user_grain(users, sessions, subscriptions, summary)
    agg = u.groupBy("ab_variant").agg(
        F.count(F.lit(1)).alias("total_users"),
        F.sum("duration_seconds").alias("dur"), F.sum("messages").alias("msg"),
        F.sum("sessions").alias("n_sessions"),
        count_true("d7_retained").alias("d7"), count_true("d30_retained").alias("d30"),
        count_true(F.col("subscriptions") > 0).alias("payers"))
    return agg.select(
        "ab_variant", "total_users",
        round_half(F.try_divide(F.col("dur").cast("double"), F.col("n_sessions")) / 60.0, 1)
        .alias("avg_session_minutes"),
        round_half(ratio("msg", "n_sessions"), 1).alias("avg_messages_per_session"),
        pct("d7", "total_users", 1).alias("d7_retention_pct"),
        pct("d30", "total_users", 1).alias("d30_retention_pct"),
        pct("payers", "total_users", 2).alias("pro_conversion_pct")).orderBy("ab_variant")


def experiment_readout(users: DataFrame, sessions: DataFrame, subscriptions: DataFrame,
                       factor: float = 2.8) -> DataFrame:
    """One decision row per arm: size, activation, detectable effect, guardrails
    and the shared significance result of the activation z-test."""
    size = ab_sample_size(users, factor).select(
        "ab_variant", F.col("sample_size").alias("total_users"), F.col("conversions").alias("activated"),
        F.col("conversion_rate_pct").alias("activation_rate_pct"), "min_detectable_effect_pp")
    guard = ab_guardrails(users, sessions, subscriptions).select(
        "ab_variant", "avg_session_minutes", "d7_retention_pct", "pro_conversion_pct")
    arms = size.join(guard, "ab_variant", "left")
    # The z-test inputs are spread to every arm row by a window over the few arm rows.
    whole = Window.partitionBy()
    ctrl, treat = F.col("ab_variant") == "control", F.col("ab_variant") == "treatment"
    z_in = (arms.withColumn("nc", F.max(F.when(ctrl, F.col("total_users"))).over(whole))
            .withColumn("xc", F.max(F.when(ctrl, F.col("activated"))).over(whole))
            .withColumn("nt", F.max(F.when(treat, F.col("total_users"))).over(whole))
            .withColumn("xt", F.max(F.when(treat, F.col("activated"))).over(whole)))
    return (_z_columns(z_in).select(
        "ab_variant", "total_users", "activated", "activation_rate_pct", "min_detectable_effect_pp",
        "avg_session_minutes", "d7_retention_pct", "pro_conversion_pct", "z_score", "significance_at_95pct")
        .orderBy("ab_variant"))


def category_bounds(weights: DataFrame, dimension: str) -> DataFrame:
    """One row: the dimension's categories in position order with their cumulative weight, and the total."""
    listed = (weights.filter(F.col("dimension") == dimension).select("position", "value", "weight").distinct()
              .agg(F.sort_array(F.collect_list(F.struct("position", "value", "weight"))).alias("listed")))
    none = F.struct(F.lit(0.0).alias("total"), F.array().cast("array<struct<value:string,upto:double,weight:double>>").alias("bounds"))
    running = F.aggregate("listed", none, lambda seen, c: F.struct(
        (seen["total"] + c["weight"]).alias("total"),
        F.concat(seen["bounds"], F.array(F.struct(c["value"].alias("value"), (seen["total"] + c["weight"]).alias("upto"),
                                                  c["weight"].alias("weight")))).alias("bounds")))
    return listed.select(running.alias("categories"))


def assign_weighted(keys: DataFrame, weights: DataFrame, dimension: str = "ab_variant", salt: str = "ab",
                    key: str = "user_id") -> DataFrame:
    """Assign each key to a weighted category by a salted hash.

    ``weights`` has (dimension, position, value, weight); the rows of
    ``dimension`` are taken in position order and normalised by their sum. With
    u in [0, 1) from :func:`hash_unit`, a key gets the first value whose
    cumulative share exceeds u, so zero-weight values are never chosen. The
    bounds come in as a scalar subquery, so nothing is collected and no join is
    needed; the result is independent of row order and partitioning.
    """
    ids = (keys.select(key).distinct().withColumn("_u", hash_unit(salt, key))
           .withColumn("_categories", category_bounds(weights, dimension).scalar()))
    total = F.col("_categories.total")
    fits = F.filter("_categories.bounds", lambda c: (c["weight"] > 0) & (F.col("_u") < F.try_divide(c["upto"], total)))
    choice = F.get(fits, F.lit(0))["value"]
    return ids.select(key, choice.alias("assigned_value"))
