"""Retention and activity over time: N-day windows, weekly cohorts, churn
classes, daily and rolling active users, and event-based return curves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthkit.functions.exprs import count_true, pct, ratio, round_half, week_start_sunday
from growthkit.operators.rollups import active_user_days, session_user_summary

# Inclusive day-offset windows after the first active session.
RETENTION_WINDOWS = (("d1", 1, 2), ("d3", 2, 4), ("d7", 6, 8), ("d14", 13, 15), ("d21", 20, 22), ("d30", 28, 31))


def n_day_retention(users: DataFrame, sessions: DataFrame,
                    windows: tuple[tuple[str, int, int], ...] = RETENTION_WINDOWS) -> DataFrame:
    """Share of activated users returning in each day window after day 0.

    Day 0 is the user's first active session date. Every activated user is in
    the denominator, with or without sessions. Windows may overlap.
    """
    days = active_user_days(sessions)
    day0 = F.min("session_date").over(Window.partitionBy("user_id"))
    offsets = days.withColumn("offset", F.datediff("session_date", day0))
    flags = offsets.groupBy("user_id").agg(
        *[F.max(F.col("offset").between(lo, hi).cast("int")).alias(f"r_{name}") for name, lo, hi in windows])
    cohort = users.filter(F.col("activated")).select("user_id", "product").join(flags, "user_id", "left")
    agg = cohort.groupBy("product").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        *[count_true(F.col(f"r_{name}") == 1).alias(f"returned_{name}") for name, _, _ in windows])
    return (agg.select("product", "cohort_size",
                       *[f"returned_{n}" for n, _, _ in windows],
                       *[pct(f"returned_{n}", "cohort_size", 1).alias(f"{n}_retention_pct") for n, _, _ in windows])
            .orderBy(F.col("d7_retention_pct").desc_nulls_last(), "product"))


def _cohort_weeks(users: DataFrame, sessions: DataFrame, max_week: int) -> DataFrame:
    cohort = (users.filter(F.col("activated"))
              .select("user_id", "product", week_start_sunday("signup_date").alias("cohort_week")))
    weeks = (sessions.filter(F.col("session_type") == "active")
             .select("user_id", week_start_sunday("session_date").alias("week")).distinct())
    joined = weeks.join(cohort, "user_id")
    joined = joined.withColumn("weeks_since_signup",
                               (F.datediff("week", "cohort_week") / F.lit(7)).cast("bigint"))
    return cohort, joined.filter(F.col("weeks_since_signup").between(0, max_week))


def weekly_cohort_activity(users: DataFrame, sessions: DataFrame, max_week: int = 12) -> DataFrame:
    """Active users per signup week, product and week offset.

    The cohort size is counted inside each offset cell, so it equals the active
    users and the share is always 100; :func:`cohort_retention` divides by the
    whole cohort instead.
    """
    _, active = _cohort_weeks(users, sessions, max_week)
    cells = active.groupBy("cohort_week", "product", "weeks_since_signup").agg(
        F.count(F.lit(1)).alias("active_users"))
    return (cells.select("cohort_week", "product", "weeks_since_signup",
                         F.col("active_users").alias("cohort_size"), "active_users",
                         pct("active_users", "active_users", 1).alias("retention_pct"))
            .orderBy("product", "cohort_week", "weeks_since_signup"))


def cohort_retention(users: DataFrame, sessions: DataFrame, max_week: int = 12) -> DataFrame:
    """Weekly signup-cohort retention with the whole cohort as denominator."""
    cohort, active = _cohort_weeks(users, sessions, max_week)
    sizes = cohort.groupBy("cohort_week", "product").agg(F.count(F.lit(1)).alias("cohort_size"))
    cells = active.groupBy("cohort_week", "product", "weeks_since_signup").agg(
        F.count(F.lit(1)).alias("active_users"))
    return (cells.join(sizes, ["cohort_week", "product"])
            .select("cohort_week", "product", "weeks_since_signup", "cohort_size", "active_users",
                    pct("active_users", "cohort_size", 1).alias("retention_pct"))
            .orderBy("product", "cohort_week", "weeks_since_signup"))


def churn_status(users: DataFrame, sessions: DataFrame, as_of: dt.date | str = "2026-04-30",
                 at_risk: int = 14, churned: int = 30, summary: DataFrame | None = None) -> DataFrame:
    """Classify every user by days idle at ``as_of`` and profile each class.

    Users without an active session are 'never_activated' whatever their
    activated flag says. ``summary`` may pass a precomputed
    :func:`session_user_summary` of ``sessions`` to share it between analyses.
    """
    summary = session_user_summary(sessions) if summary is None else summary
    per_user = summary.select("user_id", "last_active_date", "active_days")
    idle = F.datediff(F.lit(as_of).cast("date"), F.col("last_active_date"))
    status = (F.when(F.col("last_active_date").isNull(), "never_activated")
              .when(idle >= churned, "churned")
              .when(idle >= at_risk, "at_risk")
              .otherwise("active"))
    classified = (users.select("user_id", "product", "segment").join(per_user, "user_id", "left")
                  .select("product", "segment", status.alias("churn_status"),
                          "active_days", idle.alias("idle")))
    grouped = classified.groupBy("product", "segment", "churn_status").agg(
        F.count(F.lit(1)).alias("user_count"),
        round_half(F.avg("active_days"), 1).alias("avg_active_days"),
        round_half(F.avg("idle"), 1).alias("avg_days_since_last_session"))
    product_total = F.sum("user_count").over(Window.partitionBy("product"))
    return (grouped.withColumn("pct_of_product_users", pct("user_count", product_total, 1))
            .orderBy("product", "churn_status", F.col("user_count").desc()))


def daily_active_users(sessions: DataFrame) -> DataFrame:
    """Distinct active users per session product and date."""
    return (active_user_days(sessions, by_product=True)
            .groupBy("product", F.col("session_date").alias("activity_date"))
            .agg(F.count(F.lit(1)).alias("dau")))


def dau_mau(sessions: DataFrame, rows: int = 28) -> DataFrame:
    """DAU with a trailing sum over the last ``rows`` active dates and the ratio.

    The trailing sum counts user-days over active dates, not distinct users
    over calendar days; :func:`rolling_active_users` gives the latter.
    """
    w = Window.partitionBy("product").orderBy("activity_date").rowsBetween(-(rows - 1), 0)
    return (daily_active_users(sessions)
            .withColumn("mau_28d", F.sum("dau").over(w).cast("bigint"))
            .withColumn("dau_mau_ratio", round_half(ratio("dau", "mau_28d"), 3))
            .orderBy("product", "activity_date"))


def date_spine(active_days: DataFrame, keys: list[str], date_col: str = "session_date") -> DataFrame:
    """Every calendar date from each key's first to last date (one row per date)."""
    bounds = active_days.groupBy(*keys).agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    return bounds.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias("activity_date"))


def rolling_active_users(sessions: DataFrame, days: int = 28) -> DataFrame:
    """Distinct active users per product over the trailing ``days`` calendar days.

    Each active user-day d covers the dates [d, min(d + days, next active day)).
    A +1 at the start and a -1 at the end of every cover, summed per date and
    accumulated along a full date spine, gives the exact distinct count without
    expanding user-days into windows.
    """
    ud = active_user_days(sessions, by_product=True)
    nxt = F.lead("session_date").over(Window.partitionBy("product", "user_id").orderBy("session_date"))
    covers = ud.select("product", F.col("session_date").alias("start"),
                       F.least(F.date_add("session_date", days), F.coalesce(nxt, F.date_add("session_date", days)))
                       .alias("stop"))
    deltas = (covers.select("product", F.col("start").alias("activity_date"), F.lit(1).alias("d"))
              .unionByName(covers.select("product", F.col("stop").alias("activity_date"), F.lit(-1).alias("d")))
              .groupBy("product", "activity_date").agg(F.sum("d").alias("delta")))
    spine = date_spine(ud, ["product"])
    run = Window.partitionBy("product").orderBy("activity_date").rowsBetween(Window.unboundedPreceding, 0)
    return (spine.join(deltas, ["product", "activity_date"], "left")
            .withColumn("rolling_active_users", F.sum(F.coalesce("delta", F.lit(0))).over(run).cast("bigint"))
            .select("product", "activity_date", "rolling_active_users")
            .orderBy("product", "activity_date"))


def retention_curve(event_log: DataFrame, born: str = "account_created",
                    returned: str = "session_started") -> DataFrame:
    """Share of users returning in each seven-day period after their first ``born`` event.

    Returned events are reduced to distinct (product, user, date) before they
    meet the per-user birth dates, so no user's raw events reach one task.
    """
    birth = (event_log.filter(F.col("event_name") == born)
             .groupBy("product", "user_id").agg(F.to_date(F.min("event_timestamp")).alias("d0")))
    back = (event_log.filter(F.col("event_name") == returned)
            .select("product", "user_id", F.to_date("event_timestamp").alias("d")).distinct())
    periods = (back.join(birth, ["product", "user_id"])
               .filter(F.col("d") >= F.col("d0"))
               .select("product", "user_id", F.floor(F.datediff("d", "d0") / F.lit(7)).cast("int").alias("period"))
               .distinct())
    cohorts = birth.groupBy("product").agg(F.count(F.lit(1)).alias("cohort_users"))
    cells = periods.groupBy("product", "period").agg(F.count(F.lit(1)).alias("users_returned"))
    return (cells.join(cohorts, "product")
            .select("product", "period", "cohort_users", "users_returned",
                    pct("users_returned", "cohort_users", 1).alias("return_pct"))
            .orderBy("product", "period"))


def stickiness(sessions: DataFrame, days: int = 28) -> DataFrame:
    """Daily active users over distinct users of the trailing ``days`` days, per product and date.

    Every date of a product's span appears (idle days have dau 0); the share
    is 100 * dau / rolling users, the ratio that :func:`dau_mau` approximates
    with a sum of daily counts.
    """
    rolling = rolling_active_users(sessions, days)
    daily = daily_active_users(sessions)
    return (rolling.join(daily, ["product", "activity_date"], "left")
            .select("product", "activity_date", F.coalesce("dau", F.lit(0)).cast("bigint").alias("dau"),
                    F.col("rolling_active_users").alias("rolling_users"),
                    pct(F.coalesce("dau", F.lit(0)), "rolling_active_users", 1).alias("stickiness_pct"))
            .orderBy("product", "activity_date"))
