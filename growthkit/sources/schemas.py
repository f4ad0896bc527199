"""Declared schemas of the input tables and of the clean tables built from them."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _TS, _L, _B = T.StringType(), T.DateType(), T.TimestampNTZType(), T.LongType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ACCOUNTS = _schema(
    ("user_id", _S), ("product", _S), ("signup_date", _D), ("plan_type", _S), ("country", _S),
    ("platform", _S), ("signup_source", _S), ("ab_variant", _S), ("segment", _S),
    ("activated", _B), ("d7_retained", _B), ("d30_retained", _B),
)

ONBOARDING_MARKS = _schema(
    ("user_id", _S), ("signup_at", _TS), ("profile_setup_at", _TS), ("first_message_at", _TS),
)

USER_SESSIONS = _schema(
    ("session_id", _S), ("user_id", _S), ("product", _S), ("session_date", _D),
    ("session_start", _TS), ("duration_seconds", _L), ("message_count", _L),
    ("features_used", _S), ("session_type", _S), ("days_since_signup", _L),
)

EVENT_LOG = _schema(
    ("event_id", _S), ("user_id", _S), ("product", _S), ("event_name", _S),
    ("event_timestamp", _TS), ("session_id", _S), ("properties", _S), ("received_at", _TS),
)

PLAN_CHANGES = _schema(
    ("subscription_id", _S), ("user_id", _S), ("product", _S), ("from_plan", _S), ("to_plan", _S),
    ("change_date", _D), ("revenue_usd", _L), ("churn_date", _D), ("updated_at", _TS),
)

EXPORT_ROWS = _schema(
    ("insert_id", _S), ("user_id", _S), ("event_type", _S), ("time", _S), ("product", _S),
    ("ab_variant", _S), ("segment", _S), ("country", _S), ("plan_type", _S),
    ("feature_name", _S), ("step_name", _S), ("turn_number", _S), ("note", _S),
)

CATEGORY_WEIGHTS = _schema(
    ("dimension", _S), ("position", T.IntegerType()), ("value", _S), ("weight", T.DoubleType()),
)

# The clean tables: users and sessions keep the input columns; events carry the
# parsed property map; subscriptions drop the version timestamp when exported.
USERS = ACCOUNTS
SESSIONS = USER_SESSIONS
EVENTS = _schema(
    ("event_id", _S), ("user_id", _S), ("product", _S), ("event_name", _S),
    ("event_timestamp", _TS), ("session_id", _S),
    ("properties", T.MapType(_S, _S)), ("received_at", _TS),
)
SUBSCRIPTIONS = PLAN_CHANGES

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "accounts": ACCOUNTS,
    "onboarding_marks": ONBOARDING_MARKS,
    "user_sessions": USER_SESSIONS,
    "event_log": EVENT_LOG,
    "plan_changes": PLAN_CHANGES,
    "export_rows": EXPORT_ROWS,
    "category_weights": CATEGORY_WEIGHTS,
}
