"""Feature adoption, feature retention, segment profiles and feature events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthkit.functions.exprs import count_true, has_feature, pct, ratio, round_half
from growthkit.functions.properties import property_value
from growthkit.operators.rollups import FEATURES, session_user_summary
from growthkit.sources.canonical import active_sessions

SHORT_NAMES = {"code_generation": "code_gen", "image_input": "image_input", "memory": "memory",
               "plugins": "plugins", "file_upload": "file_upload"}


def _short(feature: str) -> str:
    return SHORT_NAMES.get(feature, feature)


def _per_product_user(sessions: DataFrame, features: Sequence[str]) -> DataFrame:
    """Distinct active sessions reduced to (product, user) with per-feature session counts."""
    return (active_sessions(sessions, "product", "user_id", "features_used").groupBy("product", "user_id")
            .agg(*[count_true(F.col("features_used") == f).alias(f"f_{i}") for i, f in enumerate(features)],
                 count_true(has_feature("features_used")).alias("any")))


def feature_adoption(sessions: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Feature-use session counts per product over active sessions.

    One ``uses_<feature>`` column per name in ``features`` (code_generation is
    shortened to code_gen), then sessions with any feature. The adoption share
    divides sessions with a feature by active users and can exceed 100;
    :func:`feature_user_adoption` gives the per-user share.
    """
    pu = _per_product_user(sessions, features)
    agg = pu.groupBy("product").agg(
        F.count(F.lit(1)).alias("active_users"),
        *[F.sum(f"f_{i}").cast("bigint").alias(f"uses_{_short(f)}") for i, f in enumerate(features)],
        F.sum("any").cast("bigint").alias("uses_any_feature"))
    return (agg.withColumn("feature_adoption_pct", pct("uses_any_feature", "active_users", 1))
            .orderBy(F.col("feature_adoption_pct").desc_nulls_last(), "product"))


def feature_user_adoption(sessions: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Share of active users per product who used each feature at least once."""
    pu = _per_product_user(sessions, features)
    names = [_short(f) for f in features] + ["any_feature"]
    agg = pu.groupBy("product").agg(
        F.count(F.lit(1)).alias("active_users"),
        *[count_true(F.col(f"f_{i}") > 0).alias(f"{_short(f)}_users") for i, f in enumerate(features)],
        count_true(F.col("any") > 0).alias("any_feature_users"))
    return (agg.select("product", "active_users", *[f"{n}_users" for n in names],
                       *[pct(f"{n}_users", "active_users", 1).alias(f"{n}_pct") for n in names])
            .orderBy("product"))


def feature_retention(users: DataFrame, sessions: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """D7 and D30 retention of users who ever used a feature versus those who never did.

    ``summary`` may pass a precomputed :func:`session_user_summary` of ``sessions``.
    """
    summary = session_user_summary(sessions) if summary is None else summary
    s = summary.select("user_id", "uses_any", "uses_code_generation", "uses_memory")
    u = users.select("user_id", "product", "d7_retained", "d30_retained").join(s, "user_id")

    def share(flag, group):
        return pct(count_true(group & F.col(flag)), count_true(group), 1)

    anyf, nof = F.col("uses_any"), ~F.col("uses_any")
    agg = u.groupBy("product").agg(
        share("d7_retained", anyf).alias("d7_ret_with_any_feature"),
        share("d7_retained", nof).alias("d7_ret_without_feature"),
        share("d30_retained", anyf).alias("d30_ret_with_any_feature"),
        share("d30_retained", nof).alias("d30_ret_without_feature"),
        share("d30_retained", F.col("uses_code_generation")).alias("d30_ret_code_gen_users"),
        share("d30_retained", F.col("uses_memory")).alias("d30_ret_memory_users"))
    return agg.orderBy(F.col("d30_ret_with_any_feature").desc_nulls_last(), "product")


def feature_effect_adjusted(users: DataFrame, sessions: DataFrame, features: Sequence[str] = FEATURES, days: int = 7) -> DataFrame:
    """Whether early adopters of each feature stay more often than similar users who don't use it.

    Adopters are users with an active session that uses the feature in their first ``days`` days; 'any'
    stands for any feature. A plain comparison of retention favours features that busy users
    find first. So each adopter is also compared with the non-adopters of the same
    product, segment, plan, platform and number of early sessions. ``adjusted_difference_pp`` is the mean of
    that over all adopters with such counterparts (``matched_adopters``), in percentage points of ``d30_retained``.

    Only counts for each stratum are compared, so no user is joined with another.
    """
    age = F.datediff("session_date", "signup_date")
    early = (active_sessions(sessions, "user_id", "session_date", "features_used")
             .join(users.select("user_id", "signup_date"), "user_id").filter((age >= 0) & (age < days)))
    names = [*features, "any"]
    uses = [F.col("features_used") == f for f in features] + [has_feature("features_used")]
    per_user = early.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("early_sessions"),
        F.array(*[F.coalesce(F.bool_or(u), F.lit(False)) for u in uses]).alias("adopted"))
    alike = ["product", "segment", "plan_type", "platform", "early_sessions"]
    retained = F.coalesce(F.col("d30_retained"), F.lit(False))
    joined = users.select("user_id", "product", "segment", "plan_type", "platform", retained.alias("stayed")).join(per_user, "user_id")
    sums = [count_true(F.get("adopted", F.lit(n)) == who) for n in range(len(names)) for who in (True, False)]
    stays = [count_true(F.col("stayed") & (F.get("adopted", F.lit(n)) == who)) for n in range(len(names)) for who in (True, False)]
    groups = [F.struct(F.lit(name).alias("feature"), *[F.get(c, F.lit(2 * n + at)).alias(f"{c}_{who}")
                       for c in ("users", "stayed") for at, who in enumerate(("with", "without"))]) for n, name in enumerate(names)]
    strata = (joined.groupBy(*alike).agg(F.array(*sums).alias("users"), F.array(*stays).alias("stayed"))
              .select(F.inline(F.array(*groups))))
    matched = F.when(F.col("users_without") > 0, F.col("users_with")).otherwise(0)
    gain = F.when(F.col("users_without") > 0, F.col("stayed_with") - F.col("users_with") * ratio("stayed_without", "users_without"))
    total = strata.groupBy("feature").agg(
        *[F.sum(c).alias(c) for c in ("users_with", "users_without", "stayed_with", "stayed_without")],
        F.sum(matched).alias("matched"), F.sum(gain).alias("gain"))
    return total.select(
        "feature", F.col("users_with").alias("adopters"), F.col("matched").cast("bigint").alias("matched_adopters"),
        (100 * (ratio("stayed_with", "users_with") - ratio("stayed_without", "users_without"))).alias("raw_difference_pp"),
        (100 * ratio("gain", "matched")).alias("adjusted_difference_pp")).orderBy("feature")


def segment_profile(users: DataFrame, sessions: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Unweighted means of per-user behaviour by product and segment.

    ``summary`` may pass a precomputed :func:`session_user_summary` of ``sessions``.
    """
    s = session_user_summary(sessions) if summary is None else summary
    # Decimals add up to the same sum in any order, so that ties round alike on any partitioning.
    exact = lambda total: F.try_divide(F.col(total).cast("decimal(20,0)"), F.col("sessions").cast("decimal(10,0)"))
    per_user = s.select(
        "user_id",
        F.col("sessions").cast("double").alias("n"),
        F.col("messages").cast("double").alias("total_messages"),
        exact("messages").alias("msgs_per_session"), exact("duration_seconds").alias("session_seconds"),
        F.col("active_days").cast("double").alias("active_days"),
        F.col("feature_sessions").cast("double").alias("feature_sessions"))
    u = users.select("user_id", "product", "segment", "d7_retained", "d30_retained").join(per_user, "user_id")
    agg = u.groupBy("product", "segment").agg(
        F.count(F.lit(1)).alias("user_count"),
        round_half(F.avg("n"), 1).alias("avg_sessions"),
        round_half(F.avg("total_messages"), 1).alias("avg_total_messages"),
        round_half(F.avg("msgs_per_session"), 1).alias("avg_msgs_per_session"),
        round_half(F.avg("session_seconds") / 60, 1).alias("avg_session_minutes"),
        round_half(F.avg("active_days"), 1).alias("avg_active_days"),
        round_half(F.avg("feature_sessions"), 1).alias("avg_feature_sessions"),
        count_true("d7_retained").alias("_d7"), count_true("d30_retained").alias("_d30"))
    return (agg.withColumn("d7_retention_pct", pct("_d7", "user_count", 1))
            .withColumn("d30_retention_pct", pct("_d30", "user_count", 1)).drop("_d7", "_d30")
            .orderBy("product", F.col("avg_total_messages").desc_nulls_last(), "segment"))


def feature_breakdown(event_log: DataFrame) -> DataFrame:
    """feature_used events (once per event_id) and distinct users per feature name and product."""
    ev = (event_log.filter(F.col("event_name") == "feature_used")
          .select("product", "user_id", "event_id",
                  property_value("properties", "feature_name").alias("feature_name")))
    per_user = ev.groupBy("product", "feature_name", "user_id").agg(F.countDistinct("event_id").alias("n"))
    return (per_user.groupBy("product", "feature_name")
            .agg(F.sum("n").cast("bigint").alias("events"), F.count(F.lit(1)).alias("users"))
            .orderBy("product", "feature_name"))


def feature_adoption_by_variant(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Share of each arm's active users who used each feature at least once.

    Active users are accounts with at least one active session; sessions are
    reduced per user before they meet the accounts.
    """
    s = session_user_summary(sessions)
    u = users.select("user_id", "ab_variant").join(s, "user_id")
    names = [SHORT_NAMES[f] for f in FEATURES] + ["any_feature"]
    flags = {SHORT_NAMES[f]: F.col(f"uses_{f}") for f in FEATURES}
    flags["any_feature"] = F.col("uses_any")
    agg = u.groupBy("ab_variant").agg(
        F.count(F.lit(1)).alias("active_users"),
        *[count_true(flags[n]).alias(f"{n}_users") for n in names])
    return (agg.select("ab_variant", "active_users", *[f"{n}_users" for n in names],
                       *[pct(f"{n}_users", "active_users", 1).alias(f"{n}_pct") for n in names])
            .orderBy("ab_variant"))


def _discrete_percentiles(counts: DataFrame, keys: list[str], value: str, shares: dict[str, float]) -> DataFrame:
    """Exact discrete percentiles from (keys, value, n) counts.

    For each share p the result is the smallest value whose cumulative count
    reaches p of the group's total. Work per group is bounded by its number of
    distinct values, not its rows.
    """
    order = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    cum = counts.withColumn("_cum", F.sum("n").over(order)).withColumn("_tot", F.sum("n").over(whole))
    return cum.groupBy(*keys).agg(
        *[F.min(F.when(F.col("_cum") >= F.lit(p) * F.col("_tot"), F.col(value))).alias(name)
          for name, p in shares.items()])


def session_length_distribution(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Exact percentiles of active-session minutes and messages per product and segment.

    Sessions (once per session_id) are first counted per user and distinct
    duration or message count, so a user with a huge number of sessions adds
    at most one row per distinct value; the user's segment is joined onto those
    counts and the percentiles come from cumulative counts.
    """
    act = active_sessions(sessions, "product", "user_id", "duration_seconds", "message_count")
    seg = users.select("user_id", "segment")
    keys = ["product", "segment"]
    dur = (act.groupBy("product", "user_id", "duration_seconds").agg(F.count(F.lit(1)).alias("n"))
           .join(seg, "user_id").groupBy(*keys, "duration_seconds").agg(F.sum("n").alias("n")))
    msg = (act.groupBy("product", "user_id", "message_count").agg(F.count(F.lit(1)).alias("n"))
           .join(seg, "user_id").groupBy(*keys, "message_count").agg(F.sum("n").alias("n")))
    minutes = _discrete_percentiles(dur, keys, "duration_seconds",
                                    {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9})
    sizes = dur.groupBy(*keys).agg(F.sum("n").cast("bigint").alias("sessions"))
    messages = _discrete_percentiles(msg, keys, "message_count", {"messages_p50": 0.5, "messages_p90": 0.9})
    out = sizes.join(minutes, keys).join(messages, keys)
    return (out.select(*keys, "sessions",
                       *[round_half(F.col(p) / 60.0, 1).alias(f"minutes_{p}") for p in ("p25", "p50", "p75", "p90")],
                       F.col("messages_p50").cast("bigint"), F.col("messages_p90").cast("bigint"))
            .orderBy(*keys))
