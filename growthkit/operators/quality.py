"""Data checks: rule violations per table, session/event reconciliation and
arrival delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthkit.functions.exprs import count_true, seconds_between
from growthkit.functions.properties import parse_properties


def _rules(table: str, facts: DataFrame, **rules) -> DataFrame:
    """One (table_name, rule, violations) row per named count expression, from one aggregate."""
    row = facts.agg(*[expr.alias(name) for name, expr in rules.items()])
    stack = ", ".join(f"'{name}', `{name}`" for name in rules)
    return row.select(F.lit(table).alias("table_name"),
                      F.expr(f"stack({len(rules)}, {stack}) AS (rule, violations)"))


def _sum_where(cond: Column, n: Column | str = "n") -> Column:
    """How many rows counted in ``n`` meet ``cond``."""
    return F.coalesce(F.sum(F.when(cond, F.col(n) if isinstance(n, str) else n)), F.lit(0)).cast("bigint")


def data_quality_report(accounts: DataFrame, user_sessions: DataFrame, event_log: DataFrame,
                        plan_changes: DataFrame) -> DataFrame:
    """Rule violations per input table, counted over rows as stored.

    Each table is scanned once for all of its rules, and the accounts once more for
    the users that the other tables may refer to. Repeats are counted by groups of
    equal rows, which are merged before the shuffle.
    """
    counted = lambda rows: rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))
    any_row, beyond_first = F.lit(True), F.col("n") - 1
    known = accounts.select("user_id").distinct().withColumn("known", F.lit(True))
    unknown = F.col("known").isNull()
    per_user = counted(user_sessions).groupBy("user_id").agg(
        F.sum("n").alias("n"), _sum_where(any_row, beyond_first).alias("repeated"), _sum_where(F.col("features_used") == "").alias("empty"))
    events = event_log.select("event_id", "user_id", "session_id", parse_properties("properties").isNull().alias("unreadable"))
    versions = (plan_changes.groupBy("subscription_id", "updated_at").agg(
                    F.count(F.lit(1)).alias("n"), count_true(F.col("churn_date") < F.col("change_date")).alias("early"),
                    count_true(F.col("revenue_usd").isNull()).alias("no_revenue"))
                .withColumn("dated", F.when(F.col("subscription_id").isNotNull() & F.col("updated_at").isNotNull(), F.col("n")).otherwise(0))
                .groupBy("subscription_id").agg(F.sum("dated").alias("dated"), F.max_by("dated", "updated_at").alias("newest"),
                                                F.sum("early").alias("early"), F.sum("no_revenue").alias("no_revenue")))
    parts = [
        _rules("accounts", counted(accounts),
               repeated_rows=_sum_where(any_row, beyond_first),
               null_country=_sum_where(F.col("country").isNull()),
               broken_flag_chain=_sum_where((F.col("d30_retained") & ~F.col("d7_retained"))
                                            | (F.col("d7_retained") & ~F.col("activated")))),
        _rules("user_sessions", per_user.join(known, "user_id", "left"),
               repeated_rows=_sum_where(any_row, "repeated"),
               unknown_user=_sum_where(unknown),
               empty_feature=_sum_where(any_row, "empty")),
        _rules("event_log", events.join(known, "user_id", "left"),
               repeated_event_id=(F.count(F.lit(1)) - F.countDistinct("event_id")).cast("bigint"),
               empty_session_id=count_true(F.col("session_id") == ""),
               unreadable_properties=count_true("unreadable"),
               unknown_user=count_true(unknown)),
        _rules("plan_changes", versions,
               superseded_versions=_sum_where(any_row, F.col("dated") - F.coalesce("newest", F.lit(0))),
               churn_before_change=_sum_where(any_row, "early"),
               null_revenue=_sum_where(any_row, "no_revenue")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def session_event_reconciliation(user_sessions: DataFrame, event_log: DataFrame) -> DataFrame:
    """Per active session: logged versus expected messages and start/end events.

    Events whose session_id is not an active session are summed into one extra
    row with a null session_id. Events are counted once per event_id.
    """
    sessions = (user_sessions.filter(F.col("session_type") == "active")
                .select("session_id", F.col("message_count").alias("expected_messages")).distinct())
    # Copies of an event share its session and name, so distinct rows are distinct events.
    ev = (event_log.filter(F.col("session_id").isNotNull() & (F.col("session_id") != ""))
          .select("session_id", "event_id", "event_name").distinct())
    per = ev.groupBy("session_id").agg(
        count_true(F.col("event_name") == "message_sent").alias("msgs"),
        F.max((F.col("event_name") == "session_started").cast("int")).alias("start"),
        F.max((F.col("event_name") == "session_ended").cast("int")).alias("end"),
        F.count(F.lit(1)).alias("all_events"))
    matched = sessions.join(per, "session_id", "left").select(
        "session_id", "expected_messages",
        F.coalesce("msgs", F.lit(0)).cast("bigint").alias("logged_messages"),
        F.coalesce(F.col("start") == 1, F.lit(False)).alias("has_start"),
        F.coalesce(F.col("end") == 1, F.lit(False)).alias("has_end"))
    matched = matched.withColumn("matches", (F.col("logged_messages") == F.col("expected_messages"))
                                 & F.col("has_start") & F.col("has_end"))
    orphans = (per.join(sessions.select("session_id"), "session_id", "left_anti")
               .agg(F.sum("all_events").cast("bigint").alias("logged_messages"))
               .filter(F.col("logged_messages").isNotNull())
               .select(F.lit(None).cast("string").alias("session_id"),
                       F.lit(None).cast("bigint").alias("expected_messages"), "logged_messages",
                       F.lit(None).cast("boolean").alias("has_start"), F.lit(None).cast("boolean").alias("has_end"),
                       F.lit(None).cast("boolean").alias("matches")))
    return matched.unionByName(orphans)


def late_arrival_report(event_log: DataFrame) -> DataFrame:
    """Events per event date by arrival delay band, using each event's first arrival."""
    first = event_log.groupBy("event_id").agg(
        F.min("received_at").alias("received_at"),
        F.min_by("event_timestamp", "received_at").alias("event_timestamp"))
    delay = seconds_between("event_timestamp", "received_at")
    micros = F.timestamp_diff("MICROSECOND", F.col("event_timestamp"), F.col("received_at"))
    band = (F.when(micros < 60_000_000, "on_time").when(micros < 3_600_000_000, "minutes")
            .when(micros < 86_400_000_000, "hours").otherwise("days"))
    return (first.select(F.to_date("event_timestamp").alias("event_date"), band.alias("band"),
                         delay.alias("delay"))
            .groupBy("event_date", "band")
            .agg(F.count(F.lit(1)).alias("events"), F.max("delay").cast("bigint").alias("max_delay_seconds"))
            .orderBy("event_date", "band"))
