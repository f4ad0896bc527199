"""Approximate counts for dashboards over large logs.

Distinct users use mergeable HLL sketches: one small sketch per (product, day)
built with map-side combining, unioned over a 28-day frame for rolling
counts, so no task ever holds more than a window of sketches. Heavy users are
found with a frequent-items sketch of bounded size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthkit.operators.retention import date_spine

# 2**14 registers: relative standard error about 0.8%; small sets are counted exactly.
LG_CONFIG_K = 14


def _daily_sketches(sessions: DataFrame, lg_k: int) -> DataFrame:
    return (sessions.filter(F.col("session_type") == "active")
            .groupBy("product", F.col("session_date").alias("activity_date"))
            .agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch")))


def approx_daily_active_users(sessions: DataFrame, lg_k: int = LG_CONFIG_K) -> DataFrame:
    """Estimated distinct active users per product and day."""
    return (_daily_sketches(sessions, lg_k)
            .select("product", "activity_date",
                    F.round(F.hll_sketch_estimate("sketch"), 0).cast("double").alias("approx_users"))
            .orderBy("product", "activity_date"))


def approx_rolling_active_users(sessions: DataFrame, days: int = 28, lg_k: int = LG_CONFIG_K) -> DataFrame:
    """Estimated distinct users over the trailing ``days`` calendar days, on a full date spine."""
    daily = _daily_sketches(sessions, lg_k)
    spine = date_spine(daily, ["product"], "activity_date")
    frame = (Window.partitionBy("product").orderBy(F.unix_date("activity_date"))
             .rangeBetween(-(days - 1), 0))
    rolled = spine.join(daily, ["product", "activity_date"], "left").withColumn(
        "u", F.hll_union_agg("sketch", True).over(frame))
    return (rolled.select("product", "activity_date",
                          F.coalesce(F.round(F.hll_sketch_estimate("u"), 0), F.lit(0.0)).cast("double")
                          .alias("approx_users"))
            .orderBy("product", "activity_date"))


def approx_heavy_users(event_log: DataFrame, share: float = 0.01) -> DataFrame:
    """Users holding at least ``share`` of all rows, with estimated row counts.

    Guarantees: every user with at least ``share`` of the rows is reported, no
    user below ``share / 2`` is, and each estimate is within 1% of all rows.
    The frequent-items sketch tracks enough users for an error below a quarter
    of the smaller of these bounds, so its size depends on ``share`` alone.
    """
    tolerance = min(0.01, share / 2) / 4
    tracked, most = math.ceil(3.5 / tolerance), math.ceil(2 / share)
    found = event_log.agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(user_id, {most}, {tracked})").alias("top"))
    return (found.select("n", F.inline("top"))
            .filter(F.col("item").isNotNull() & (F.col("count") >= F.lit(share - tolerance) * F.col("n")))
            .select(F.col("item").alias("user_id"), F.col("count").cast("double").alias("approx_events"))
            .orderBy(F.col("approx_events").desc(), "user_id"))
