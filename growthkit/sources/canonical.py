"""One row per natural key.

Input tables may hold exact repeats (accounts, sessions), re-delivered events and
several versions of a subscription. These views remove them the way every
analysis expects. Rows equal in the natural key are promised to be copies, so a
plain ``distinct`` (a hash aggregate with map-side combining) is exact and cheaper
than a sort-based ``dropDuplicates``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def users(accounts: DataFrame, *columns: str) -> DataFrame:
    """Accounts once per user_id, hash-partitioned by user_id.

    With ``columns``, only user_id and these are read and shuffled. A ``distinct``
    needs all its columns, so the planner can't leave any out by itself.

    Copies share their user_id, so hashing on user_id alone already clusters
    them for the distinct; the result keeps that partitioning and joins with
    per-user summaries on user_id need no further shuffle of the accounts.
    Accounts hold one row per user, so no key is hot here.
    """
    return _with_key(accounts, "user_id", columns).repartition("user_id").distinct()


def _with_key(rows: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    return rows.select(key, *[c for c in columns if c != key]) if columns else rows


def distinct_sessions(user_sessions: DataFrame) -> DataFrame:
    """Sessions once per session_id."""
    return user_sessions.distinct()


def active_sessions(user_sessions: DataFrame, *columns: str) -> DataFrame:
    """Distinct sessions of type 'active', with session_id and ``columns`` (default: all)."""
    return _with_key(user_sessions.filter(F.col("session_type") == "active"), "session_id", columns).distinct()


def unique_events(event_log: DataFrame) -> DataFrame:
    """Events once per event_id, keeping the copy that arrived first.

    The rank filter is planned as a per-group limit that also runs before the
    shuffle, so re-delivered copies are dropped map-side where possible.
    """
    w = Window.partitionBy("event_id").orderBy(F.col("received_at").asc_nulls_last())
    return (event_log.withColumn("_arrival", F.row_number().over(w))
            .filter(F.col("_arrival") == 1).drop("_arrival"))


def latest_subscriptions(plan_changes: DataFrame) -> DataFrame:
    """The newest version of each subscription by updated_at."""
    w = Window.partitionBy("subscription_id").orderBy(F.col("updated_at").desc_nulls_last())
    return (plan_changes.withColumn("_version", F.row_number().over(w))
            .filter(F.col("_version") == 1).drop("_version"))
