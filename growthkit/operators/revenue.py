"""Upgrades, recurring revenue, lifetime value and live revenue.

``subscriptions`` is the newest version per subscription_id
(:func:`growthkit.sources.canonical.latest_subscriptions`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthkit.functions.exprs import count_true, pct, ratio, round_half

UPGRADE_WINDOWS = ("0-3 days", "4-7 days", "8-14 days", "15+ days")


def upgrade_timing(users: DataFrame, subscriptions: DataFrame, edges: tuple[int, int, int] = (3, 7, 14)) -> DataFrame:
    """Upgrades from the free plan and their revenue by days from signup to upgrade.

    Negative days fall in the first window; unknown days in the last.
    """
    a, b, c = edges
    labels = (f"0-{a} days", f"{a + 1}-{b} days", f"{b + 1}-{c} days", f"{c + 1}+ days")
    subs = subscriptions.filter(F.col("from_plan") == "free").select(
        "user_id", "product", "change_date", "revenue_usd")
    joined = subs.join(users.select("user_id", "signup_date"), "user_id")
    days = F.datediff("change_date", "signup_date")
    window = (F.when(days <= a, labels[0]).when(days <= b, labels[1]).when(days <= c, labels[2])
              .otherwise(labels[3]))
    order = (F.when(F.col("upgrade_window") == labels[0], 1).when(F.col("upgrade_window") == labels[1], 2)
             .when(F.col("upgrade_window") == labels[2], 3).otherwise(4))
    agg = (joined.select("product", window.alias("upgrade_window"), days.alias("days"), "revenue_usd")
           .groupBy("product", "upgrade_window")
           .agg(F.count(F.lit(1)).alias("upgrades"),
                round_half(F.avg("days"), 1).alias("avg_days_to_upgrade"),
                round_half(F.avg("revenue_usd"), 2).alias("avg_revenue_usd"),
                F.sum("revenue_usd").cast("bigint").alias("total_revenue_usd")))
    return agg.orderBy("product", order)


def mrr_impact(users: DataFrame, subscriptions: DataFrame, lift: float = 0.015) -> DataFrame:
    """MRR, ARPU, subscription churn and the what-if MRR gain of a conversion lift.

    MRR sums every subscription, cancelled ones included; :func:`active_mrr`
    gives live revenue. The default lift 0.015 is a 5-point D7 gain times 0.3.
    The gain uses the rounded ARPU.
    """
    rev = subscriptions.groupBy("product").agg(
        F.countDistinct("user_id").alias("paying_subscribers"),
        F.sum("revenue_usd").cast("bigint").alias("mrr_usd"),
        F.avg("revenue_usd").alias("arpu"),
        pct(count_true(F.col("churn_date").isNotNull()), F.count(F.lit(1)), 1).alias("subscription_churn_pct"))
    ret = users.groupBy("product").agg(
        F.count(F.lit(1)).alias("total_users"),
        count_true("activated").alias("_act"),
        count_true(F.col("activated") & F.col("d7_retained")).alias("_d7"))
    ret = ret.filter(F.col("_act") > 0).withColumn("current_d7_ret_pct", pct("_d7", "_act", 1))
    j = ret.join(rev, "product")
    arpu_usd = round_half("arpu", 2)
    gain = round_half(F.col("total_users") * (ratio("paying_subscribers", "total_users") + F.lit(lift))
                      * arpu_usd - F.col("mrr_usd"), 0)
    return (j.select("product", "total_users", "paying_subscribers",
                     pct("paying_subscribers", "total_users", 2).alias("conversion_rate_pct"),
                     "mrr_usd", arpu_usd.alias("arpu_usd"), "subscription_churn_pct", "current_d7_ret_pct",
                     gain.alias("incremental_mrr_from_5pp_d7_lift"))
            .orderBy(F.col("mrr_usd").desc_nulls_last(), "product"))


def lifetime_value(users: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """ARPU divided by the cancelled share, per product and segment.

    The "monthly" churn is the share of subscriptions ever cancelled. Groups
    with no cancellation are left out.
    """
    j = subscriptions.select("user_id", "revenue_usd", "churn_date").join(
        users.select("user_id", "product", "segment"), "user_id")
    agg = j.groupBy("product", "segment").agg(
        F.countDistinct("user_id").alias("subscribers"),
        F.avg("revenue_usd").alias("arpu"),
        ratio(count_true(F.col("churn_date").isNotNull()), F.count(F.lit(1))).alias("churn"))
    return (agg.filter(F.col("churn") > 0)
            .select("product", "segment", "subscribers", round_half("arpu", 2).alias("arpu_usd"),
                    round_half(F.col("churn") * 100.0, 1).alias("monthly_churn_pct"),
                    round_half(F.try_divide(F.col("arpu"), F.col("churn")), 0).alias("estimated_ltv_usd"))
            .orderBy(F.col("estimated_ltv_usd").desc_nulls_last(), "product", "segment"))


def active_mrr(subscriptions: DataFrame, as_of: dt.date | str = "2026-04-30") -> DataFrame:
    """Revenue per product from subscriptions started by, and not cancelled by, ``as_of``."""
    d = F.lit(as_of).cast("date")
    live = subscriptions.filter((F.col("change_date") <= d)
                                & (F.col("churn_date").isNull() | (F.col("churn_date") > d)))
    return (live.groupBy("product")
            .agg(F.count(F.lit(1)).alias("live_subscriptions"),
                 F.coalesce(F.sum(F.coalesce("revenue_usd", F.lit(0))), F.lit(0)).cast("bigint").alias("mrr_usd"))
            .orderBy("product"))


def revenue_cohorts(users: DataFrame, subscriptions: DataFrame, as_of: dt.date | str = "2026-04-30") -> DataFrame:
    """Month-end recurring revenue per signup-month cohort and months since signup.

    A subscription (newest version, joined to its account) counts in month M
    when it is live at M's last day, or at ``as_of`` in the month of ``as_of``:
    started by then and not cancelled by then, as in :func:`active_mrr`. Each
    subscription expands to at most the months between its start and
    ``as_of``. Cohort sizes count all accounts of the signup month and product.
    """
    end = F.lit(as_of).cast("date")
    cohort = users.select("user_id", "product", F.trunc("signup_date", "month").alias("cohort_month"))
    subs = subscriptions.select("user_id", "change_date", "churn_date", "revenue_usd").filter(F.col("change_date") <= end).join(cohort, "user_id")
    months = subs.withColumn("month", F.explode(F.sequence(F.trunc("change_date", "month"), F.trunc(F.greatest("change_date", end), "month"),
                                                           F.expr("INTERVAL 1 MONTH"))))
    snapshot = F.least(F.last_day("month"), end)
    live = months.filter((F.col("change_date") <= snapshot)
                         & (F.col("churn_date").isNull() | (F.col("churn_date") > snapshot)))
    cells = (live.groupBy("cohort_month", "product",
                          F.months_between("month", "cohort_month").cast("bigint").alias("months_since_signup"))
             .agg(F.count(F.lit(1)).alias("live_subscriptions"),
                  F.coalesce(F.sum(F.coalesce("revenue_usd", F.lit(0))), F.lit(0)).cast("bigint").alias("mrr_usd")))
    sizes = cohort.groupBy("cohort_month", "product").agg(F.count(F.lit(1)).alias("cohort_users"))
    return (cells.join(sizes, ["cohort_month", "product"])
            .select("cohort_month", "product", "months_since_signup", "cohort_users", "live_subscriptions",
                    "mrr_usd", round_half(ratio("mrr_usd", "cohort_users"), 2).alias("mrr_per_cohort_user"))
            .orderBy("product", "cohort_month", "months_since_signup"))
