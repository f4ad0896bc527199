"""Per-user and per-user-day summaries shared by the analyses.

Fact tables are reduced to at most one row per user (or per user and day)
with map-side-combined aggregation before they meet ``users``. A user with a
huge share of the facts then contributes one partial row per map task instead
of all of its rows to a single join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthkit.functions.exprs import count_true, has_feature
from growthkit.functions.properties import property_value
from growthkit.sources.canonical import active_sessions

FEATURES = ("code_generation", "image_input", "memory", "plugins", "file_upload")


def active_user_days(sessions: DataFrame, by_product: bool = False) -> DataFrame:
    """Distinct (user_id, session_date) pairs with an active session."""
    keys = ["product", "user_id"] if by_product else ["user_id"]
    return (sessions.filter(F.col("session_type") == "active")
            .select(*keys, F.col("session_date")).distinct())


def session_user_summary(sessions: DataFrame) -> DataFrame:
    """Per user over distinct active sessions.

    Columns: user_id, sessions, duration_seconds, messages, feature_sessions,
    active_days, first_active_date, last_active_date, and one ``uses_<feature>``
    flag per known feature plus ``uses_any``. Sessions are first reduced per
    user and day, so distinct days need no separate distinct aggregate.
    """
    daily = (active_sessions(sessions, "user_id", "session_date", "duration_seconds", "message_count", "features_used")
             .groupBy("user_id", "session_date")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.sum("duration_seconds").alias("dur"),
                  F.sum("message_count").alias("msg"),
                  count_true(has_feature("features_used")).alias("feat"),
                  *[F.max((F.col("features_used") == f).cast("int")).alias(f"f_{f}") for f in FEATURES]))
    return (daily.groupBy("user_id")
            .agg(F.sum("n").cast("bigint").alias("sessions"),
                 F.sum("dur").cast("bigint").alias("duration_seconds"),
                 F.sum("msg").cast("bigint").alias("messages"),
                 F.sum("feat").cast("bigint").alias("feature_sessions"),
                 F.count(F.lit(1)).alias("active_days"),
                 F.min("session_date").alias("first_active_date"),
                 F.max("session_date").alias("last_active_date"),
                 *[(F.max(f"f_{f}") == 1).alias(f"uses_{f}") for f in FEATURES])
            .withColumn("uses_any", F.col("feature_sessions") > 0))


def onboarding_step_flags(event_log: DataFrame) -> DataFrame:
    """Per user: reached_profile_setup and sent_first_message.

    Only onboarding_step_completed events are read (the filter reaches the scan);
    step names compare exactly, in either quote style of the property text.
    """
    steps = (event_log.filter(F.col("event_name") == "onboarding_step_completed")
             .select("user_id", property_value("properties", "step_name").alias("step")))
    return (steps.groupBy("user_id")
            .agg(F.coalesce(F.max((F.col("step") == "profile_setup").cast("int")), F.lit(0)).cast("boolean")
                 .alias("reached_profile_setup"),
                 F.coalesce(F.max((F.col("step") == "first_message").cast("int")), F.lit(0)).cast("boolean")
                 .alias("sent_first_message")))


def subscription_user_summary(subscriptions: DataFrame) -> DataFrame:
    """Per user over the newest subscription versions: count and revenue."""
    return (subscriptions.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("subscriptions"),
                 F.coalesce(F.sum("revenue_usd"), F.lit(0)).cast("bigint").alias("revenue_usd")))


def event_user_summary(events: DataFrame) -> DataFrame:
    """Per user: distinct events and the earliest first_message onboarding step."""
    is_first = ((F.col("event_name") == "onboarding_step_completed")
                & (property_value("properties", "step_name") == "first_message"))
    return (events.groupBy("user_id")
            .agg(F.countDistinct("event_id").alias("events"),
                 F.min(F.when(is_first, F.col("event_timestamp"))).alias("first_message_at")))


def user_activity_rollup(users: DataFrame, sessions: DataFrame, event_log: DataFrame,
                         subscriptions: DataFrame) -> DataFrame:
    """One reusable row per user summarising sessions, events and subscriptions.

    ``users`` once per user_id, ``sessions`` raw or distinct, ``event_log`` raw
    (events are counted once per event_id), ``subscriptions`` the newest
    version per subscription_id. Users without activity get zeros and nulls.
    """
    s = session_user_summary(sessions)
    e = event_user_summary(event_log)
    p = subscription_user_summary(subscriptions)
    out = (users.select("user_id").join(s, "user_id", "left").join(e, "user_id", "left")
           .join(p, "user_id", "left"))
    return out.select(
        "user_id",
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("active_sessions"),
        "first_active_date", "last_active_date",
        F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"),
        F.coalesce(F.col("messages"), F.lit(0)).cast("bigint").alias("total_messages"),
        F.coalesce("feature_sessions", F.lit(0)).cast("bigint").alias("feature_sessions"),
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        F.coalesce("subscriptions", F.lit(0)).cast("bigint").alias("subscriptions"),
        F.coalesce(p["revenue_usd"], F.lit(0)).cast("bigint").alias("revenue_usd"),
        "first_message_at",
    )
