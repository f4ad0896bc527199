"""Onboarding funnels, time to activation and ordered event funnels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthkit.functions.exprs import count_true, minutes_between, pct, round_half
from growthkit.functions.properties import property_value
from growthkit.operators.rollups import onboarding_step_flags


def _flags(users: DataFrame, event_log: DataFrame) -> DataFrame:
    flags = onboarding_step_flags(event_log)
    return users.join(flags, "user_id", "left")


def onboarding_funnel(users: DataFrame, event_log: DataFrame, by: str = "product") -> DataFrame:
    """Users at five onboarding steps per ``by`` with step and overall conversion.

    Steps are independent tests rather than a nested sequence, so a step rate
    can exceed 100: signup, profile setup step, first message step, the
    d7_retained flag, and power-user segment or d30_retained.
    """
    u = _flags(users, event_log)
    agg = u.groupBy(by).agg(
        F.count(F.lit(1)).alias("step_1_signups"),
        count_true("reached_profile_setup").alias("step_2_profile_setup"),
        count_true("sent_first_message").alias("step_3_first_message"),
        count_true("d7_retained").alias("step_4_returned"),
        count_true((F.col("segment") == "power_user") | F.col("d30_retained")).alias("step_5_activated"))
    return (agg.select(
        by, "step_1_signups", "step_2_profile_setup", "step_3_first_message", "step_4_returned",
        "step_5_activated",
        pct("step_2_profile_setup", "step_1_signups").alias("step1_to_2_pct"),
        pct("step_3_first_message", "step_2_profile_setup").alias("step2_to_3_pct"),
        pct("step_4_returned", "step_3_first_message").alias("step3_to_4_pct"),
        pct("step_5_activated", "step_4_returned").alias("step4_to_5_pct"),
        pct("step_5_activated", "step_1_signups").alias("overall_conversion_pct"))
        .orderBy(F.col("overall_conversion_pct").desc_nulls_last(), by))


def variant_funnel(users: DataFrame, event_log: DataFrame) -> DataFrame:
    """Onboarding funnel per experiment arm with the two activation rates."""
    u = _flags(users, event_log)
    agg = u.groupBy("ab_variant").agg(
        F.count(F.lit(1)).alias("total_users"),
        count_true("reached_profile_setup").alias("reached_profile_setup"),
        count_true("sent_first_message").alias("sent_first_message"),
        count_true("activated").alias("activated"))
    return (agg.select("ab_variant", "total_users", "reached_profile_setup", "sent_first_message", "activated",
                       pct("sent_first_message", "total_users", 2).alias("activation_rate_pct"),
                       pct("activated", "total_users", 2).alias("full_activation_pct"))
            .orderBy("ab_variant"))


def time_to_activate(users: DataFrame, event_log: DataFrame, exact: bool = False,
                     accuracy: int = 10_000) -> DataFrame:
    """Minutes from midnight of the signup date to the first message step.

    Activated users with at least one event of any kind, per product and arm:
    mean, median and 75th percentile of the minutes and counts within bands.
    Percentiles are approximate (rank error about 1/``accuracy``) unless
    ``exact``, which gives discrete percentiles: the smallest value with at
    least that share of values at or below it.
    """
    is_first = ((F.col("event_name") == "onboarding_step_completed")
                & (property_value("properties", "step_name") == "first_message"))
    per_user = event_log.groupBy("user_id").agg(
        F.min(F.when(is_first, F.col("event_timestamp"))).alias("first_message_at"))
    cohort = users.filter(F.col("activated")).select("user_id", "product", "ab_variant", "signup_date")
    joined = cohort.join(per_user, "user_id").withColumn(
        "minutes", minutes_between(F.col("signup_date").cast("timestamp_ntz"), F.col("first_message_at")))
    if exact:
        median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY minutes)")
        p75 = F.expr("percentile_disc(0.75) WITHIN GROUP (ORDER BY minutes)")
    else:
        median = F.percentile_approx("minutes", 0.5, accuracy)
        p75 = F.percentile_approx("minutes", 0.75, accuracy)
    agg = joined.groupBy("product", "ab_variant").agg(
        F.count(F.lit(1)).alias("activated_users"),
        round_half(F.avg("minutes"), 1).alias("avg_minutes"),
        round_half(median, 1).alias("median_minutes"),
        round_half(p75, 1).alias("p75_minutes"),
        count_true(F.col("minutes") <= 5).alias("activated_within_5min"),
        count_true(F.col("minutes") <= 10).alias("activated_within_10min"),
        count_true(F.col("minutes") > 30).alias("activated_after_30min"))
    return agg.orderBy("product", "ab_variant")


DEFAULT_FUNNEL = ("account_created", "session_started", "feature_used")


def _minute(time: str) -> F.Column:
    """Whole minutes since 1970, a number that grows with time whatever the session time zone."""
    return F.timestamp_diff("MINUTE", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(time))


def event_funnel(event_log: DataFrame, steps: Sequence[str] = DEFAULT_FUNNEL, by: str = "product") -> DataFrame:
    """Users per ``by`` who complete ``steps`` in time order.

    Step 1 is reached at the earliest event of step 1; step k at the earliest
    event of step k at or after the time step k-1 was reached (equal times count
    as in order). Every (``by``, step) appears, with 0 users if none.

    The log is read once for any number of steps. A user's minute becomes a list that says, for each
    number of steps done before, how many are done after it. Following these lists
    from minute to minute gives the user's steps. So a user with a huge share of all
    events is spread over minutes, and brings one short list for each.
    """
    if not steps:
        raise ValueError("steps must not be empty")
    # Events outside the funnel only show which groups exist; without user and time they shrink to one row each.
    own = F.filter(F.array(*[F.when(F.col("event_name") == name, F.lit(k)) for k, name in enumerate(steps, start=1)]), lambda k: k.isNotNull())
    within = lambda c: F.when(F.size("own") > 0, c)
    ev = event_log.select(by, "user_id", "event_timestamp", own.alias("own")).select(
        by, within(F.col("user_id")).alias("user_id"), within(_minute("event_timestamp")).alias("minute"),
        within(F.struct("event_timestamp", "own")).alias("event"))
    # A repeated name stands for several steps, in order, at one time; so do equal times.
    in_order = lambda events: F.array_sort(F.flatten(F.transform(events, lambda e: F.transform(
        e["own"], lambda k: F.struct(e["event_timestamp"].alias("at"), k.alias("step"))))))
    after = lambda done: F.aggregate("events", done, lambda at, e: F.when(e["step"] == at + 1, e["step"]).otherwise(at))
    minutes = (ev.groupBy(by, "user_id", "minute").agg(F.collect_set("event").alias("events"))
               .withColumn("events", in_order(F.col("events")))
               .select(by, "user_id", F.struct("minute", F.transform(F.array(*map(F.lit, range(len(steps)))), after).alias("after")).alias("step")))
    done = F.aggregate(F.array_sort("minutes"), F.lit(0), lambda at, m: F.coalesce(F.get(m["after"], at), at))
    reached = minutes.groupBy(by, "user_id").agg(F.collect_list("step").alias("minutes")).select(by, done.alias("done"))
    counts = reached.groupBy(by).agg(F.array(*[count_true(F.col("done") >= k) for k in range(1, len(steps) + 1)]).alias("users"))
    names = F.array(*[F.lit(s) for s in steps])
    return (counts.select(by, F.posexplode("users").alias("place", "users"))
            .select(by, (F.col("place") + 1).alias("step_number"), F.get(names, F.col("place")).alias("step_name"), "users")
            .orderBy(by, "step_number"))
