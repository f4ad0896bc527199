"""Load, validate and publish the clean tables.

Each loader reads a raw table with its declared schema, drops exact repeats,
sends invalid rows to a quarantine table with a reason, and publishes one row
per natural key. Validation is a column expression, so it runs in the scan's
code-generated stage; keys with conflicting valid versions are found with one
shuffle on the key.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthkit.functions.exprs import is_blank
from growthkit.functions.properties import JSON_OPTIONS, parse_properties
from growthkit.plans.storage import current_folder, job_root, new_snapshot_path, point_to, read_latest, write_snapshot
from growthkit.sources import load_tables, read_csv_table, write_csv_table
from growthkit.sources.schemas import ACCOUNTS, EVENTS, PLAN_CHANGES, USER_SESSIONS

CONFLICT = "conflicting_versions"


@dataclass
class Loaded:
    """A checked table: ``rows`` holds each kept row once, with the ``reason`` why it is invalid or null.

    Properties that couldn't be read stay as text in ``unreadable``.
    """

    rows: DataFrame

    @property
    def clean(self) -> DataFrame:
        return self.rows.filter(F.col("reason").isNull()).drop("reason", "unreadable")

    @property
    def quarantine(self) -> DataFrame:
        invalid = self.rows.filter(F.col("reason").isNotNull())
        return invalid.drop("properties").withColumnRenamed("unreadable", "properties") if "unreadable" in invalid.columns else invalid


def _first_reason(*rules: tuple[Column, str]) -> Column:
    out = None
    for cond, reason in rules:
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out.otherwise(F.lit(None).cast("string"))


def _split(rows: DataFrame, reason: Column, key: str) -> Loaded:
    """Tag distinct rows that are invalid, or valid but differing under one key.

    Invalid rows take no part in the count of versions and are spread by their
    content, since many of them may lack the key.
    """
    tagged = rows.distinct().withColumn("reason", reason)
    apart = F.when(F.col("reason").isNotNull(), F.xxhash64(*rows.columns))
    versions = F.count(F.lit(1)).over(Window.partitionBy(key, apart))
    conflict = F.when(F.col("_versions") > 1, F.lit(CONFLICT))
    return Loaded(tagged.withColumn("_versions", versions)
                  .withColumn("reason", F.coalesce("reason", conflict)).drop("_versions"))


def validate_accounts(accounts: DataFrame) -> Loaded:
    """Accounts once per user_id; invalid and conflicting rows quarantined.

    Invalid: blank user_id, null signup_date or flag, d30 without d7, d7
    without activation. Values are kept exactly as stored.
    """
    reason = _first_reason(
        (is_blank("user_id"), "missing_user_id"),
        (F.col("signup_date").isNull(), "missing_signup_date"),
        (F.col("activated").isNull() | F.col("d7_retained").isNull() | F.col("d30_retained").isNull(), "missing_flag"),
        (F.col("d30_retained") & ~F.col("d7_retained"), "d30_without_d7"),
        (F.col("d7_retained") & ~F.col("activated"), "d7_without_activation"))
    return _split(accounts.select(*ACCOUNTS.fieldNames()), reason, "user_id")


def validate_sessions(user_sessions: DataFrame) -> Loaded:
    """Sessions once per session_id; blank features_used becomes null.

    Invalid: blank session_id or user_id, null start, a session_date that is
    not the start's date, an unknown session_type, null or negative duration or
    message count. Sessions of users absent from accounts are kept.
    """
    s = user_sessions.select(*USER_SESSIONS.fieldNames()).withColumn(
        "features_used", F.when(is_blank("features_used"), F.lit(None).cast("string")).otherwise(F.col("features_used")))
    reason = _first_reason(
        (is_blank("session_id"), "missing_session_id"),
        (is_blank("user_id"), "missing_user_id"),
        (F.col("session_start").isNull(), "missing_session_start"),
        (F.col("session_date").isNull() | (F.col("session_date") != F.to_date("session_start")), "session_date_mismatch"),
        (~F.coalesce(F.col("session_type").isin("active", "bounce"), F.lit(False)), "unknown_session_type"),
        (F.col("duration_seconds").isNull() | (F.col("duration_seconds") < 0), "bad_duration"),
        (F.col("message_count").isNull() | (F.col("message_count") < 0), "bad_message_count"))
    return _split(s, reason, "session_id")


def _nested(text: Column) -> Column:
    """True when some property value is an object or an array (not a flat bag).

    The variant parse runs only for text holding a bracket after its opening
    brace, which flat bags rarely do.
    """
    as_variant = F.from_json(text, "map<string,variant>", JSON_OPTIONS)
    nested = F.exists(F.map_values(as_variant), lambda v: F.schema_of_variant(v).rlike("^(OBJECT|ARRAY)"))
    inner = F.substring(text, 2, 1 << 30)
    return F.when((F.instr(inner, "{") > 0) | (F.instr(inner, "[") > 0), nested).otherwise(F.lit(False))


def validate_events(event_log: DataFrame) -> Loaded:
    """Events once per event_id (earliest arrival) with the property map parsed.

    Invalid: null id, user, name or time, or properties that are not a
    readable flat object. session_id '' becomes null. The property text is
    parsed once per row.
    """
    e = (event_log.withColumn("session_id", F.when(F.col("session_id") == "", F.lit(None).cast("string"))
                              .otherwise(F.col("session_id")))
         .withColumn("_props", parse_properties("properties")))
    reason = _first_reason(
        (F.col("event_id").isNull(), "missing_event_id"),
        (F.col("user_id").isNull(), "missing_user_id"),
        (F.col("event_name").isNull(), "missing_event_name"),
        (F.col("event_timestamp").isNull(), "missing_event_timestamp"),
        (F.col("_props").isNull() | F.coalesce(_nested(F.col("properties")), F.lit(False)), "unreadable_properties"))
    # Valid events are copies if their id is equal, invalid ones only if everything is.
    invalid = F.col("reason").isNotNull()
    others = [c for c in event_log.columns if c != "properties"]
    copies = Window.partitionBy("event_id", F.when(invalid, F.struct(*others, "unreadable")))
    first = copies.orderBy(F.col("received_at").asc_nulls_last())
    # Each row goes on with its properties either parsed or as text, not with both.
    rows = e.withColumn("reason", reason).select(
        *others, F.when(~invalid, F.col("_props")).alias("properties"), F.when(invalid, F.col("properties")).alias("unreadable"), "reason")
    return Loaded(rows.withColumn("_arrival", F.row_number().over(first)).filter(F.col("_arrival") == 1)
                  .select(*EVENTS.fieldNames(), "unreadable", "reason"))


def merge_versions(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Newest version per subscription_id over ``current`` and ``updates``.

    The result holds every subscription's newest version, valid or not, so
    merging is idempotent and independent of order and batching.
    """
    cols = PLAN_CHANGES.fieldNames()
    rows = updates.select(*cols) if current is None else current.select(*cols).unionByName(updates.select(*cols))
    w = Window.partitionBy("subscription_id").orderBy(F.col("updated_at").desc_nulls_last(), *[F.col(c) for c in cols])
    return rows.distinct().withColumn("_v", F.row_number().over(w)).filter(F.col("_v") == 1).drop("_v")


def validate_subscriptions(versions: DataFrame) -> Loaded:
    """Split the newest versions into valid subscriptions and quarantined ones."""
    reason = _first_reason(
        (F.col("user_id").isNull(), "missing_user_id"),
        (F.col("change_date").isNull(), "missing_change_date"),
        (F.col("revenue_usd").isNull() | (F.col("revenue_usd") < 0), "bad_revenue"),
        (F.col("churn_date") < F.col("change_date"), "churn_before_change"))
    return Loaded(versions.withColumn("reason", reason))


def _publish(spark: SparkSession, loaded: Loaded, root: str) -> DataFrame:
    """Write clean and quarantined rows in one pass, as partitions of one table, and return the clean ones."""
    rows = loaded.rows.withColumn("valid", F.col("reason").isNull())
    path = write_snapshot(rows, f"{root}/checked", partition_by=["valid"])
    return Loaded(spark.read.schema(rows.schema).parquet(path).filter("valid").drop("valid")).clean


def load_accounts(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Validate accounts under ``location`` and publish the clean users table at ``target``."""
    root = target or job_root(spark, "users", location)
    return _publish(spark, validate_accounts(load_tables(spark, location).accounts), root)


def load_sessions(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Validate sessions under ``location`` and publish the clean sessions table at ``target``."""
    root = target or job_root(spark, "sessions", location)
    return _publish(spark, validate_sessions(load_tables(spark, location).user_sessions), root)


def load_event_log(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Validate the event log under ``location`` and publish the clean events table at ``target``."""
    root = target or job_root(spark, "events", location)
    return _publish(spark, validate_events(load_tables(spark, location).event_log), root)


def merge_plan_changes(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Upsert the plan changes under ``location`` into the subscription versions at ``target``.

    The versions table keeps the newest version of every subscription; the
    published clean table is its valid part, the quarantine the rest.
    """
    root = target or job_root(spark, "subscriptions", location)
    current = read_latest(spark, f"{root}/versions", PLAN_CHANGES)
    versions = merge_versions(current, load_tables(spark, location).plan_changes)
    write_snapshot(versions, f"{root}/versions")
    merged = validate_subscriptions(read_latest(spark, f"{root}/versions", PLAN_CHANGES))
    return _publish(spark, merged, root)


CSV_TABLES = {
    "users": ACCOUNTS.fieldNames(),
    "sessions": USER_SESSIONS.fieldNames(),
    "events": [c for c in EVENTS.fieldNames()],
    "subscriptions": [c for c in PLAN_CHANGES.fieldNames() if c != "updated_at"],
}


def _csv_export(spark: SparkSession, location: str, root: str, folder: str, name: str) -> DataFrame:
    loader = {"users": load_accounts, "sessions": load_sessions, "events": load_event_log,
              "subscriptions": merge_plan_changes}[name]
    df = loader(spark, location, f"{root}/tables/{name}")
    if name == "events":
        df = df.withColumn("properties", F.to_json("properties"))
    path = f"{folder}/{name}"
    write_csv_table(df, path, CSV_TABLES[name])
    back = read_csv_table(spark, path, schema=None).agg(F.count(F.lit(1)).alias("rows"))
    return back.select(F.lit(name).alias("table_name"), F.col("rows").cast("bigint"))


def write_csv_tables(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Write the four clean tables as headed CSV folders and count the data lines written.

    Each run writes new folders under ``<target>/csv``. When all four are complete, the file
    ``<target>/csv/CURRENT`` names them, so that readers change from one run to the next for all tables at once
    and nothing is deleted. ``csv_folder`` tells where a table is.

    The four tables are independent, so their jobs are submitted side by side.
    """
    root = target or job_root(spark, "csv", location)
    folder = new_snapshot_path(f"{root}/csv")
    with ThreadPoolExecutor(max_workers=len(CSV_TABLES)) as pool:
        parts = list(pool.map(lambda name: _csv_export(spark, location, root, folder, name), CSV_TABLES))
    point_to(spark, f"{root}/csv", folder)
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.unionByName(part)
    return counts


def csv_folder(spark: SparkSession, target: str, name: str) -> str:
    """The folder with the current CSV files of one table that ``write_csv_tables`` wrote to ``target``."""
    current = current_folder(spark, f"{target}/csv")
    if current is None:
        raise FileNotFoundError(f"no CSV tables were written to {target}")
    return f"{current}/{name}"
