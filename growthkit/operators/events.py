"""Deriving an event log from onboarding milestones and sessions.

Each input row is expanded in place by a generator (``inline``), so the work
is a single pass with no per-user grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthkit.functions.exprs import has_feature
from growthkit.sources.canonical import active_sessions

_EVENT = "struct<event_name:string,event_timestamp:timestamp_ntz,properties:string>"


def _event(name: str, ts, props) -> F.Column:
    return F.struct(F.lit(name).alias("event_name"), ts.alias("event_timestamp"),
                    F.to_json(props).alias("properties"))


def lifecycle_events(users: DataFrame, onboarding_marks: DataFrame) -> DataFrame:
    """account_created, the two onboarding steps and the first message_sent per user.

    A null milestone gives no event; null property values are left out of the
    JSON text (numbers stay JSON numbers).
    """
    u = onboarding_marks.join(users.select("user_id", "product", "signup_source", "plan_type", "country",
                                           "platform", "ab_variant"), "user_id")
    events = F.array(
        _event("account_created", F.col("signup_at"),
               F.struct("signup_source", "plan_type", "country", "platform", "ab_variant")),
        _event("onboarding_step_completed", F.col("profile_setup_at"),
               F.struct(F.lit("profile_setup").alias("step_name"), F.lit(1).alias("step_number"), "ab_variant")),
        _event("onboarding_step_completed", F.col("first_message_at"),
               F.struct(F.lit("first_message").alias("step_name"), F.lit(2).alias("step_number"), "ab_variant")),
        _event("message_sent", F.col("first_message_at"),
               F.struct(F.lit(1).alias("turn_number"), "ab_variant")))
    present = F.filter(events, lambda e: e["event_timestamp"].isNotNull())
    return u.select("user_id", "product", F.inline(present))


def session_events(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Expand each distinct active session into started, message, feature and ended events.

    Messages i = 1..message_count fall at start + 30 (i - 1) s and carry the
    session's feature on turn 2 ('' otherwise); the feature event falls at
    start + 60 s when a feature is set; the session ends at start + duration.
    The user's platform comes from ``users``. One user may own a large share of all
    sessions; adaptive execution can split these over tasks.
    """
    s = active_sessions(sessions).join(users.select("user_id", "platform"), "user_id", "left")
    start = F.col("session_start")
    turns = F.sequence(F.lit(1), F.greatest(F.col("message_count"), F.lit(1)).cast("int"))
    messages = F.transform(turns, lambda i: _event(
        "message_sent", F.timestamp_add("SECOND", (i - 1) * 30, start),
        F.struct(i.alias("turn_number"),
                 F.when(i == 2, F.col("features_used")).otherwise(F.lit("")).alias("feature_used"))))
    messages = F.when(F.col("message_count") > 0, messages).otherwise(F.array().cast(f"array<{_EVENT}>"))
    started = _event("session_started", start, F.struct("days_since_signup", "platform"))
    feature = _event("feature_used", F.timestamp_add("SECOND", F.lit(60), start),
                     F.struct(F.col("features_used").alias("feature_name")))
    ended = _event("session_ended", F.timestamp_add("SECOND", F.col("duration_seconds"), start),
                   F.struct("duration_seconds", F.col("message_count").alias("messages_in_session")))
    fixed = F.when(has_feature("features_used"), F.array(started, feature, ended)).otherwise(F.array(started, ended))
    return s.select("session_id", "user_id", "product", F.inline(F.concat(fixed, messages)))


def event_log(*parts: DataFrame) -> DataFrame:
    """Union event sets and give each event a stable id from its natural key.

    The id is 'e_' + the md5 of (user_id, session_id, event_name,
    event_timestamp), identical on every run and partitioning.
    """
    cols = ["user_id", "product", "event_name", "event_timestamp", "session_id", "properties"]
    out = None
    for p in parts:
        if "session_id" not in p.columns:
            p = p.withColumn("session_id", F.lit(None).cast("string"))
        p = p.select(*cols)
        out = p if out is None else out.unionByName(p)
    key = F.concat_ws("|", F.col("user_id"), F.coalesce("session_id", F.lit("")), F.col("event_name"),
                      F.date_format("event_timestamp", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    return out.select(F.concat(F.lit("e_"), F.md5(key)).alias("event_id"), "user_id", "product", "event_name",
                      "event_timestamp", "session_id", "properties")


def build_event_log(users: DataFrame, onboarding_marks: DataFrame, sessions: DataFrame) -> DataFrame:
    """The canonical event log: lifecycle events plus per-session events."""
    return event_log(lifecycle_events(users, onboarding_marks), session_events(sessions, users))
