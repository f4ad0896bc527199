"""Headline KPIs, geography, the dashboard datasets and the data profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthkit.functions.exprs import count_true, month_start, pct, ratio, round_half, week_start_sunday
from growthkit.operators.rollups import subscription_user_summary
from growthkit.sources.canonical import active_sessions


def geo_engagement(users: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Activation, retention and conversion per country with two ranks.

    Rates count user rows after joining each user to all its subscriptions, so
    a user with two subscriptions counts twice in each numerator. Countries are
    grouped exactly as stored. The join is done at user grain: each user
    carries its subscription count as a weight.
    """
    p = subscription_user_summary(subscriptions).select("user_id", "subscriptions")
    u = users.select("user_id", "country", "activated", "d7_retained", "d30_retained").join(p, "user_id", "left")
    w = F.greatest(F.coalesce("subscriptions", F.lit(0)), F.lit(1))
    agg = u.groupBy("country").agg(
        F.count(F.lit(1)).alias("total_users"),
        F.sum(F.when(F.col("activated"), w).otherwise(0)).alias("_act"),
        F.sum(F.when(F.col("d7_retained"), w).otherwise(0)).alias("_d7"),
        F.sum(F.when(F.col("d30_retained"), w).otherwise(0)).alias("_d30"),
        F.coalesce(F.sum("subscriptions"), F.lit(0)).alias("_subs"))
    # One row per country: the ranking windows run over a small table.
    by_volume = Window.orderBy(F.col("total_users").desc())
    by_d7 = Window.orderBy(F.col("_d7_share").desc())
    return (agg.withColumn("_d7_share", ratio("_d7", "total_users"))
            .select("country", "total_users",
                    pct("_act", "total_users", 1).alias("activation_pct"),
                    pct("_d7", "total_users", 1).alias("d7_retention_pct"),
                    pct("_d30", "total_users", 1).alias("d30_retention_pct"),
                    pct("_subs", "total_users", 2).alias("conversion_pct"),
                    F.rank().over(by_volume).cast("int").alias("rank_by_volume"),
                    F.rank().over(by_d7).cast("int").alias("rank_by_retention"))
            .orderBy(F.col("total_users").desc(), F.col("country").asc_nulls_last()))


def executive_kpis(users: DataFrame, sessions: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """One headline KPI row per product of ``users``; each table grouped by its own product."""
    u = users.groupBy("product").agg(
        F.count(F.lit(1)).alias("total_users"), count_true("activated").alias("_act"),
        count_true("d7_retained").alias("_d7"), count_true("d30_retained").alias("_d30"),
        count_true(F.col("segment") == "power_user").alias("_pow"))
    s = active_sessions(sessions, "product", "duration_seconds", "message_count").groupBy("product").agg(
        round_half(ratio(F.sum("duration_seconds"), 60 * F.count("duration_seconds")), 1).alias("avg_session_mins"),
        round_half(F.avg("message_count"), 1).alias("avg_msgs_per_session"))
    p = subscriptions.groupBy("product").agg(
        F.countDistinct("user_id").alias("_payers"), F.sum("revenue_usd").alias("_mrr"))
    j = u.join(s, "product", "left").join(p, "product", "left")
    return (j.select("product", "total_users",
                     pct("_act", "total_users", 1).alias("activation_pct"),
                     pct("_d7", "total_users", 1).alias("d7_retention_pct"),
                     pct("_d30", "total_users", 1).alias("d30_retention_pct"),
                     pct("_pow", "total_users", 1).alias("power_user_pct"),
                     "avg_session_mins", "avg_msgs_per_session",
                     F.coalesce(pct("_payers", "total_users", 2), F.lit(0.0)).alias("conversion_pct"),
                     F.coalesce("_mrr", F.lit(0)).cast("bigint").alias("mrr_usd"))
            .orderBy(F.col("d7_retention_pct").desc_nulls_last(), "product"))


def kpi_scorecards(users: DataFrame) -> DataFrame:
    """One row: all users and the activated, D7 and D30 retained counts."""
    return users.agg(F.count(F.lit(1)).alias("total_users"), count_true("activated").alias("activated_users"),
                     count_true("d7_retained").alias("d7_retained_users"),
                     count_true("d30_retained").alias("d30_retained_users"))


def users_by_product(users: DataFrame) -> DataFrame:
    """Users per product."""
    return users.groupBy("product").agg(F.countDistinct("user_id").alias("users")).orderBy("product")


def flag_rates_by_product(users: DataFrame) -> DataFrame:
    """Share of each product's users with each flag, as fractions to 3 decimals."""
    return (users.groupBy("product").agg(
        round_half(ratio(count_true("activated"), F.count(F.lit(1))), 3).alias("activation_rate"),
        round_half(ratio(count_true("d7_retained"), F.count(F.lit(1))), 3).alias("d7_rate"),
        round_half(ratio(count_true("d30_retained"), F.count(F.lit(1))), 3).alias("d30_rate"))
        .orderBy("product"))


def signups_over_time(users: DataFrame, grain: str = "day") -> DataFrame:
    """Signups per product and day, Sunday-started week or month."""
    buckets = {"day": F.col("signup_date"), "week": week_start_sunday("signup_date"),
               "month": month_start("signup_date")}
    if grain not in buckets:
        raise ValueError(f"grain must be one of {sorted(buckets)}")
    return (users.groupBy("product", buckets[grain].alias("period_start"))
            .agg(F.count(F.lit(1)).alias("signups")).orderBy("product", "period_start"))


def retention_by_segment(users: DataFrame) -> DataFrame:
    """D7 retention share per segment."""
    agg = users.groupBy("segment").agg(F.count(F.lit(1)).alias("users"),
                                       count_true("d7_retained").alias("d7_retained_users"))
    return agg.withColumn("d7_retention_pct", pct("d7_retained_users", "users", 1)).orderBy("segment")


def users_by_country(users: DataFrame) -> DataFrame:
    """Users per country exactly as stored (null is one group)."""
    return (users.groupBy("country").agg(F.countDistinct("user_id").alias("users"))
            .orderBy(F.col("users").desc(), F.col("country").asc_nulls_last()))


def active_sessions_by_product(sessions: DataFrame) -> DataFrame:
    """Active sessions (once per session_id) per product."""
    return (sessions.filter(F.col("session_type") == "active").groupBy("product")
            .agg(F.countDistinct("session_id").alias("active_sessions")).orderBy("product"))


def activation_by_variant(users: DataFrame) -> DataFrame:
    """Mean activation flag per arm, to 3 decimals."""
    return (users.groupBy("ab_variant")
            .agg(round_half(ratio(count_true("activated"), F.count(F.lit(1))), 3).alias("activation_rate"))
            .orderBy("ab_variant"))


def top_event_types(event_log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent event names (events once per event_id), ties by name."""
    counts = event_log.groupBy("event_name").agg(F.countDistinct("event_id").alias("events"))
    top = counts.orderBy(F.col("events").desc(), F.col("event_name").asc()).limit(k)
    w = Window.orderBy(F.col("events").desc(), F.col("event_name").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "event_name", "events").orderBy("rank")


def subscriptions_by_product(subscriptions: DataFrame) -> DataFrame:
    """Subscriptions (newest versions) per product."""
    return subscriptions.groupBy("product").agg(F.count(F.lit(1)).alias("subscriptions")).orderBy("product")


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored rows of each named table, repeats included."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
