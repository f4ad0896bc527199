"""What moves retention, revenue and experiments: early habits, churn over time,
usage around upgrades, monthly revenue movements and effects by subgroup."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthkit.functions.exprs import count_true
from growthkit.functions.tasks import portable
from growthkit.operators.rollups import active_user_days
from growthkit.sources.canonical import active_sessions

SIGNALS = ("active_days", "sessions", "messages", "feature_sessions", "features")
SUBGROUPS = ("product", "segment", "plan_type", "country", "platform", "signup_source")


def user_outcomes(users: DataFrame, sessions: DataFrame, event_log: DataFrame,
                  as_of: dt.date | str = "2026-04-30") -> DataFrame:
    """Activation, day-7 and day-30 retention of each user, worked out from logged activity.

    A user is activated by a message at most 24 hours after signing up, and returns by
    an active session on day 6 to 8, or 28 to 31, after the first active date. A
    return is unknown (null) while its days aren't over at ``as_of``.
    """
    def first(name):
        return F.min(F.when(F.col("event_name") == name, F.col("event_timestamp")))

    logged = (event_log.filter(F.col("event_name").isin("account_created", "message_sent")).groupBy("user_id")
              .agg(first("account_created").alias("created_at"), first("message_sent").alias("message_at")))
    day0 = F.min("session_date").over(Window.partitionBy("user_id"))
    days = active_user_days(sessions).withColumns({"first_active_date": day0, "day": F.datediff("session_date", day0)})
    came_back = days.groupBy("user_id").agg(
        F.min("first_active_date").alias("first_active_date"),
        F.max(F.col("day").between(6, 8)).alias("on7"), F.max(F.col("day").between(28, 31)).alias("on30"))

    def returned(seen, last_day):
        still_open = F.date_add("first_active_date", last_day) > F.lit(as_of).cast("date")
        return F.when(F.col(seen), True).when(still_open, F.lit(None)).otherwise(False)

    signed_up = F.coalesce("created_at", F.col("signup_date").cast("timestamp_ntz"))
    in_time = F.col("message_at") <= F.col("signed_up_at") + F.expr("INTERVAL 24 HOURS")
    return (users.select("user_id", "signup_date").join(logged, "user_id", "left").join(came_back, "user_id", "left")
            .withColumn("signed_up_at", signed_up)
            .withColumn("activated", F.coalesce(in_time, F.lit(False)))
            .withColumn("d7_retained", F.col("activated") & returned("on7", 8))
            .withColumn("d30_retained", F.col("d7_retained") & returned("on30", 31))
            .select("user_id", "signed_up_at", "first_active_date", "activated", "d7_retained", "d30_retained"))


def habit_signals(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """How well each amount of first-week behaviour separates users retained at day 30 from others.

    One row per product, signal and threshold that some user reaches exactly,
    with the phi coefficient between reaching it and being retained.
    """
    feature = F.when(F.col("features_used") != "", F.col("features_used"))
    daily = (active_sessions(sessions, "user_id", "session_date", "message_count", "features_used")
             .groupBy("user_id", "session_date")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("message_count").alias("m"), F.count(feature).alias("f"),
                  F.collect_set(feature).alias("names")))
    u = users.select("user_id", "product", "signup_date", "d30_retained")
    week = (daily.join(u.select("user_id", "signup_date"), "user_id")
            .filter(F.datediff("session_date", "signup_date").between(0, 6)).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("active_days"), F.sum("n").alias("sessions"), F.sum("m").alias("messages"),
                 F.sum("f").alias("feature_sessions"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("names")))).alias("features")))
    values = F.inline(F.array(*[F.struct(F.lit(s).alias("signal"), F.coalesce(s, F.lit(0)).cast("bigint").alias("threshold"))
                                for s in SIGNALS]))
    counts = (u.join(week, "user_id", "left").select("product", "d30_retained", values)
              .groupBy("product", "signal", "threshold")
              .agg(F.count(F.lit(1)).alias("n"), count_true("d30_retained").alias("r")))
    group = Window.partitionBy("product", "signal")
    reaching = group.orderBy(F.col("threshold").desc())
    a, reach = F.col("retained_reaching").cast("double"), F.col("users_reaching").cast("double")
    c, below = F.col("retained_below").cast("double"), F.col("users_below").cast("double")
    root = F.sqrt(reach * below * (a + c) * (reach + below - a - c))
    return (counts.withColumns({"users_reaching": F.sum("n").over(reaching), "retained_reaching": F.sum("r").over(reaching),
                                "users": F.sum("n").over(group), "retained": F.sum("r").over(group)})
            .filter(F.col("threshold") >= 1)
            .withColumns({"users_below": F.col("users") - F.col("users_reaching"),
                          "retained_below": F.col("retained") - F.col("retained_reaching")})
            .select("product", "signal", "threshold", "users_reaching", "retained_reaching", "users_below",
                    "retained_below", F.try_divide(a * (below - c) - (reach - a) * c, root).alias("phi")))


def churn_survival(users: DataFrame, sessions: DataFrame, as_of: dt.date | str = "2026-04-30",
                   churned: int = 30) -> DataFrame:
    """Kaplan-Meier survival of each product's segments by days from signup to the last active date.

    Users idle for ``churned`` days at ``as_of`` have churned; the others count as at
    risk up to their last active date.
    """
    last = (sessions.filter(F.col("session_type") == "active").groupBy("user_id")
            .agg(F.max("session_date").alias("last_active_date")))
    gone = F.datediff(F.lit(as_of).cast("date"), "last_active_date") >= churned
    day = F.greatest(F.datediff("last_active_date", "signup_date"), F.lit(0)).cast("bigint")
    lifetimes = (users.select("user_id", "product", "segment", "signup_date").join(last, "user_id")
                 .groupBy("product", "segment", day.alias("day"))
                 .agg(F.count(F.lit(1)).alias("n"), count_true(gone).alias("churned")))
    group = Window.partitionBy("product", "segment")
    stayed = F.lit(1.0) - F.col("churned") / F.col("at_risk")
    return (lifetimes.withColumn("at_risk", F.sum("n").over(group.orderBy(F.col("day").desc())))
            .withColumn("survival", F.product(stayed).over(group.orderBy("day")))
            .filter(F.col("churned") > 0).select("product", "segment", "day", "at_risk", "churned", "survival"))


def usage_around_upgrade(users: DataFrame, sessions: DataFrame, subscriptions: DataFrame,
                         as_of: dt.date | str = "2026-04-30", weeks: tuple[int, int] = (-4, 8)) -> DataFrame:
    """Weekly use before and after users leave the free plan, for early and late upgraders.

    Week 0 begins on the upgrade date. A user counts in the weeks that lie wholly
    between signup and ``as_of``, with or without sessions.
    """
    upgrades = (subscriptions.filter(F.col("from_plan") == "free").groupBy("user_id")
                .agg(F.min("change_date").alias("upgraded")).join(users.select("user_id", "signup_date"), "user_id"))
    days = F.datediff("upgraded", "signup_date")
    label = (F.when(days <= 3, "0-3 days").when(days <= 7, "4-7 days").when(days <= 14, "8-14 days").otherwise("15+ days"))
    begin = F.date_add("upgraded", F.col("week") * 7)
    observed = (upgrades.select("*", label.alias("upgrade_window"), F.explode(F.sequence(*map(F.lit, weeks))).alias("week"))
                .filter((begin >= F.col("signup_date")) & (F.date_add(begin, 6) <= F.lit(as_of).cast("date"))))
    daily = (active_sessions(sessions, "user_id", "session_date", "message_count").groupBy("user_id", "session_date")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("message_count").alias("m")))
    week = F.floor(F.datediff("session_date", "upgraded") / 7).cast("int")
    used = (daily.join(upgrades.select("user_id", "upgraded"), "user_id").groupBy("user_id", week.alias("week"))
            .agg(F.sum("n").alias("n"), F.sum("m").alias("m")))
    per_user = lambda total: F.coalesce(F.sum(total), F.lit(0)) / F.count(F.lit(1))
    return (observed.join(used, ["user_id", "week"], "left").groupBy("upgrade_window", "week")
            .agg(F.count(F.lit(1)).alias("users"), F.count("n").alias("active_users"),
                 per_user("n").alias("avg_sessions"), per_user("m").alias("avg_messages")))


def mrr_movements(subscriptions: DataFrame, as_of: dt.date | str = "2026-04-30") -> DataFrame:
    """Each month's change in recurring revenue per product, by what users did.

    A month closes on its last day, the month of ``as_of`` on ``as_of``. Users are compared
    between closes: new, returning, expanding, contracting or churned.
    """
    end = F.lit(as_of).cast("date")
    started = subscriptions.filter(F.col("change_date") <= end)
    months = lambda start, stop: F.explode(F.sequence(F.trunc(start, "month"), F.trunc(stop, "month"), F.expr("INTERVAL 1 MONTH")))
    close = F.least(F.last_day("month"), end)
    stop = F.greatest("change_date", F.least(F.coalesce("churn_date", end), end))
    revenue = (started.filter(F.col("revenue_usd") > 0)
               .select("product", "user_id", "change_date", "churn_date", "revenue_usd", months("change_date", stop).alias("month"))
               .filter((F.col("change_date") <= close) & (F.col("churn_date").isNull() | (F.col("churn_date") > close)))
               .groupBy("product", "user_id", "month").agg(F.sum("revenue_usd").alias("now")))
    own = Window.partitionBy("product", "user_id").orderBy("month")
    seen = revenue.withColumns({"last": F.lag("month").over(own), "following": F.lead("month").over(own),
                                "before": F.lag("now").over(own)})
    after = F.add_months("month", 1)
    lasting = F.col("last") == F.add_months("month", -1)
    none = F.lit(0).cast("bigint")
    pick = lambda when, amount: F.coalesce(F.when(when, amount), none)
    change = F.col("now") - F.col("before")
    moves = seen.select("product", F.inline(F.array(
        F.struct("month", pick(F.col("last").isNull(), F.col("now")).alias("new_mrr"),
                 pick(~lasting, F.col("now")).alias("returning_mrr"),
                 pick(lasting & (change > 0), change).alias("expansion_mrr"),
                 pick(lasting & (change < 0), -change).alias("contraction_mrr"), none.alias("churned_mrr"),
                 F.col("now").alias("closing_mrr"), F.lit(1).cast("bigint").alias("subscribers")),
        F.struct(after.alias("month"), *[none.alias(c) for c in ("new_mrr", "returning_mrr", "expansion_mrr", "contraction_mrr")],
                 pick(F.col("following").isNull() | (F.col("following") != after), F.col("now")).alias("churned_mrr"),
                 none.alias("closing_mrr"), none.alias("subscribers")))))
    amounts = moves.columns[2:]
    totals = moves.groupBy("product", "month").agg(*[F.sum(c).alias(c) for c in amounts])
    spine = started.groupBy("product").agg(F.min("change_date").alias("first")).select("product", months("first", end).alias("month"))
    opening = F.coalesce(F.lag("closing_mrr").over(Window.partitionBy("product").orderBy("month")), none)
    return (spine.join(totals, ["product", "month"], "left").fillna(0, amounts).withColumn("opening_mrr", opening)
            .select("product", "month", "opening_mrr", *amounts))


def experiment_subgroup_effects(users: DataFrame) -> DataFrame:
    """Activation lift of the treatment in each subgroup, with p-values corrected for their number.

    Null is a value of its own; countries are compared trimmed and in upper case. The
    correction is Benjamini-Hochberg's over all subgroups that have a p-value.
    """
    value = lambda c: F.upper(F.trim(c)) if c == "country" else F.col(c)
    groups = F.inline(F.array(*[F.struct(F.lit(c).alias("dimension"), value(c).alias("value")) for c in SUBGROUPS]))
    arm = lambda name: F.col("ab_variant") == name
    counts = (users.filter(F.col("ab_variant").isin("control", "treatment")).select("ab_variant", "activated", groups)
              .groupBy("dimension", "value")
              .agg(count_true(arm("control")).alias("n_control"), count_true(arm("treatment")).alias("n_treatment"),
                   count_true(arm("control") & F.col("activated")).alias("xc"),
                   count_true(arm("treatment") & F.col("activated")).alias("xt")))
    lift = F.try_divide("xt", "n_treatment") - F.try_divide("xc", "n_control")
    pooled = (F.col("xc") + F.col("xt")) / (F.col("n_control") + F.col("n_treatment"))
    error = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), "n_control") + F.try_divide(F.lit(1.0), "n_treatment")))
    portable(experiment_subgroup_effects)

    @F.pandas_udf("double")
    def two_sided(z: pd.Series) -> pd.Series:
        return z.map(lambda x: math.erfc(abs(x) / math.sqrt(2)), na_action="ignore")

    # One row per subgroup: the windows run over a small table.
    tested = counts.withColumns({"lift_pp": 100 * lift, "z_score": F.try_divide(lift, error)})
    tested = tested.withColumn("p_value", two_sided("z_score"))
    upto, known = Window.orderBy("p_value"), F.col("p_value").isNotNull()
    ranked = tested.withColumns({"r": F.count("p_value").over(upto), "m": F.count("p_value").over(Window.partitionBy())})
    least = F.min(F.col("m") * F.col("p_value") / F.col("r")).over(Window.orderBy(F.col("p_value").desc()))
    return (ranked.withColumn("p_adjusted", F.when(known, F.least(least, F.lit(1.0))))
            .select("dimension", "value", "n_control", "n_treatment", "lift_pp", "z_score", "p_value", "p_adjusted",
                    F.coalesce(F.col("p_adjusted") < 0.05, F.lit(False)).alias("significant")))
