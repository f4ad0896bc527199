"""Jobs that refresh many results at once, the upload pipeline, and the
incremental daily activity table."""

from __future__ import annotations

import time as _time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthkit.operators import experiments, export, features, funnels, reporting, retention, revenue
from growthkit.plans.loaders import load_accounts, load_event_log, load_sessions, merge_plan_changes
from growthkit.operators.rollups import session_user_summary
from growthkit.plans.storage import job_root, write_snapshot
from growthkit.session import work_dir
from growthkit.sources import load_tables
from growthkit.sources.canonical import distinct_sessions, users as dedupe_users
from growthkit.streaming.sinks import path_exists


def write_all(results: dict[str, DataFrame], root: str, parallel: int = 4) -> dict[str, str]:
    """Write independent results as snapshots, submitting up to ``parallel`` Spark jobs at once.

    Small result jobs leave most cores idle; running several side by side
    fills them. Returns the snapshot folder of each result.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {name: pool.submit(write_snapshot, df, f"{root}/{name}") for name, df in results.items()}
        return {name: f.result() for name, f in futures.items()}


def _summary(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    """One row per written result: its name, row count and folder."""
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("result"), "rows", F.lit(path).alias("path"))
             for name, path in written.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clean_tables(spark: SparkSession, location: str, root: str) -> dict[str, DataFrame]:
    """Validate and publish the four clean tables once, then read them back.

    Reading the published tables cuts the lineage, so the analyses below do
    not repeat the validation work.
    """
    steps = {"users": load_accounts, "sessions": load_sessions, "events": load_event_log,
             "subscriptions": merge_plan_changes}
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = {name: pool.submit(fn, spark, location, f"{root}/{name}") for name, fn in steps.items()}
        tables = {name: f.result() for name, f in futures.items()}
    tables["events"] = tables["events"].withColumn("properties", F.to_json("properties"))
    return tables


def analysis_suite(users: DataFrame, sessions: DataFrame, events: DataFrame, subscriptions: DataFrame,
                   as_of: str = "2026-04-30") -> dict[str, DataFrame]:
    """The eighteen analyses over clean tables, by name.

    The per-user session summary that five of them need is computed once and
    checkpointed into the shared folder, so the sessions are scanned and
    reduced once for all of them.
    """
    work_dir(sessions.sparkSession)
    summary = session_user_summary(sessions).checkpoint(eager=True)
    return {
        "onboarding_funnel": funnels.onboarding_funnel(users, events),
        "variant_funnel": funnels.variant_funnel(users, events),
        "time_to_activate": funnels.time_to_activate(users, events),
        "n_day_retention": retention.n_day_retention(users, sessions),
        "weekly_cohort_activity": retention.weekly_cohort_activity(users, sessions),
        "churn_status": retention.churn_status(users, sessions, as_of=as_of, summary=summary),
        "dau_mau": retention.dau_mau(sessions),
        "ab_z_test": experiments.ab_z_test(users),
        "ab_secondary_metrics": experiments.ab_secondary_metrics(users, sessions, subscriptions, summary=summary),
        "ab_sample_size": experiments.ab_sample_size(users),
        "feature_adoption": features.feature_adoption(sessions),
        "feature_retention": features.feature_retention(users, sessions, summary=summary),
        "segment_profile": features.segment_profile(users, sessions, summary=summary),
        "upgrade_timing": revenue.upgrade_timing(users, subscriptions),
        "mrr_impact": revenue.mrr_impact(users, subscriptions),
        "lifetime_value": revenue.lifetime_value(users, subscriptions),
        "geo_engagement": reporting.geo_engagement(users, subscriptions),
        "executive_kpis": reporting.executive_kpis(users, sessions, subscriptions),
    }


def analysis_suite_refresh(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Publish the clean tables, run the eighteen analyses over them and write one table each.

    Returns one row per analysis with its row count and folder.
    """
    root = root or job_root(spark, "analysis_suite", location)
    t = clean_tables(spark, location, f"{root}/tables")
    results = analysis_suite(t["users"], t["sessions"], t["events"], t["subscriptions"])
    return _summary(spark, write_all(results, f"{root}/results"))


def dashboard_datasets(users: DataFrame, event_log: DataFrame) -> dict[str, DataFrame]:
    """The datasets behind the nine dashboard charts."""
    return {
        "kpi_scorecards": reporting.kpi_scorecards(users),
        "users_by_product": reporting.users_by_product(users),
        "flag_rates_by_product": reporting.flag_rates_by_product(users),
        "signups_over_time": reporting.signups_over_time(users),
        "retention_by_segment": reporting.retention_by_segment(users),
        "users_by_country": reporting.users_by_country(users),
        "event_funnel": funnels.event_funnel(event_log),
        "retention_curve": retention.retention_curve(event_log),
        "feature_breakdown": features.feature_breakdown(event_log),
    }


def dashboard_refresh(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Write the nine dashboard datasets; return one row per dataset with its row count."""
    root = root or job_root(spark, "dashboard", location)
    t = load_tables(spark, location)
    data = dashboard_datasets(t.users(), t.event_log)
    return _summary(spark, write_all(data, root))


def export_events_upload(spark: SparkSession, location: str, sender: export.Sender = export.accept_all,
                         token: str | None = None, fallback_time: int = 1777593600, size: int = 2000,
                         pause: float = 0.2, root: str | None = None) -> DataFrame:
    """Read the flat export file, build payloads, send them in batches and record a ledger.

    The batches are written first, so the delivery stage reads a fixed input
    and the ledger is written once per run.
    """
    root = root or job_root(spark, "export_upload", location)
    rows = load_tables(spark, location).export_rows
    batches = export.batch_payloads(export.event_payloads(rows, fallback_time, token), size)
    written = write_snapshot(batches, f"{root}/batches")
    ledger = export.deliver_batches(spark.read.parquet(written), sender, pause)
    path = write_snapshot(ledger.withColumn("run_at", F.current_timestamp()), f"{root}/ledger")
    return spark.read.parquet(path).select("batches", "sent_events", "failed_events")


# Incremental daily activity ------------------------------------------------------------------------

def daily_activity(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per (product, date): signups, active users, active and bounce sessions, messages."""
    s = sessions.select("product", "user_id", F.col("session_date").alias("activity_date"), "session_type",
                        "message_count")
    per_user = s.groupBy("product", "activity_date", "user_id").agg(
        F.sum((F.col("session_type") == "active").cast("int")).alias("a"),
        F.sum((F.col("session_type") == "bounce").cast("int")).alias("b"),
        F.sum(F.when(F.col("session_type") == "active", F.col("message_count")).otherwise(0)).alias("m"))
    act = per_user.groupBy("product", "activity_date").agg(
        F.sum((F.col("a") > 0).cast("int")).cast("bigint").alias("active_users"),
        F.sum("a").cast("bigint").alias("active_sessions"), F.sum("b").cast("bigint").alias("bounce_sessions"),
        F.sum("m").cast("bigint").alias("messages"))
    sig = users.groupBy("product", F.col("signup_date").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("signups"))
    return (act.join(sig, ["product", "activity_date"], "full")
            .select("product", "activity_date", F.coalesce("signups", F.lit(0)).cast("bigint").alias("signups"),
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("active_users", "active_sessions", "bounce_sessions", "messages")]))


def _fingerprints(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per date, an order-independent digest of the input rows dated that day."""
    u = users.select(F.col("signup_date").alias("activity_date"), F.xxhash64(*users.columns).alias("h"))
    s = sessions.select(F.col("session_date").alias("activity_date"), F.xxhash64(*sessions.columns).alias("h"))
    return (u.unionByName(s).groupBy("activity_date")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("h").cast("decimal(38,0)")).alias("digest")))


def _newest(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows that the last refresh to record each key wrote for it."""
    latest = Window.partitionBy(*keys).orderBy(F.col("refresh_id").desc())
    return rows.withColumn("_r", F.rank().over(latest)).filter("_r = 1").drop("_r")


def _stored_files(spark: SparkSession, location: str) -> DataFrame:
    """``(source, file, version)`` for the files behind both input tables, from their metadata: no content is read."""
    def listed(table: str) -> DataFrame:
        version = F.concat_ws("-", F.unix_micros("_metadata.file_modification_time"), "_metadata.file_size")
        return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{location.rstrip('/')}/{table}.parquet")
                .select(F.lit(table).alias("source"), F.col("_metadata.file_path").alias("file"), version.alias("version")))
    return listed("accounts").unionByName(listed("user_sessions"))


def _in_files(rows: DataFrame, files: list[str] | None) -> DataFrame:
    """The rows stored in ``files`` (None: in any). Other files are left out before the scan."""
    return rows if files is None else rows.filter(F.col("_metadata.file_path").isin(files))


def _changed_files(spark: SparkSession, location: str, known: DataFrame | None) -> DataFrame:
    """``(source, file, version, activity_date)`` for files that are new, changed or gone since ``known`` was recorded.

    A file has one row for each date in it. One that is gone has a null version and no date.
    """
    files = _stored_files(spark, location)
    if known is None:
        new, gone = files, files.limit(0)
    else:
        before = known.select("source", "file", "version").distinct()
        new = files.join(before, ["source", "file", "version"], "left_anti")
        gone = before.filter("version is not null").join(files, ["source", "file"], "left_anti").withColumn("version", F.lit(None).cast("string"))
    paths = None if known is None else [r.file for r in new.select("file").collect()]
    t = load_tables(spark, location)
    dates = [_in_files(rows, paths).select(F.col("_metadata.file_path").alias("file"), F.col(day).alias("activity_date")).distinct()
             for rows, day in ((t.accounts, "signup_date"), (t.user_sessions, "session_date"))]
    return (new.join(dates[0].unionByName(dates[1]), "file", "left").select("source", "file", "version", "activity_date")
            .unionByName(gone.withColumn("activity_date", F.lit(None).cast("date"))))


def incremental_daily_activity(spark: SparkSession, location: str, root: str | None = None,
                               refresh_id: int | None = None) -> DataFrame:
    """Refresh the daily activity table for dates whose inputs are new or changed.

    The modification times and sizes of the input files tell which of them
    changed. Only the files that share a date with a changed one are read, and of their
    dates only those whose rows differ from the last time are computed again.

    Each refresh writes the rows of the dates it processed, then their input
    digests and then the dates in the changed files, all tagged with its refresh id; a
    date whose inputs all disappeared is recorded with an empty digest. The table
    keeps, for each date, the rows of the newest refresh that recorded that date; a
    refresh that stopped halfway is simply redone next time.
    """
    root = root or job_root(spark, "daily_activity", location)
    rid = F.lit(refresh_id if refresh_id is not None else _time.time_ns() // 1000).cast("bigint")
    done_path, rows_path, files_path = f"{root}/digests", f"{root}/rows", f"{root}/files"
    known = _newest(spark.read.parquet(files_path), "source", "file") if path_exists(spark, files_path) else None
    changed = _changed_files(spark, location, known).withColumn("refresh_id", rid).persist()
    if known is not None and changed.isEmpty():
        return read_daily_activity(spark, root)
    t, touched, files = load_tables(spark, location), None, None
    if known is not None:
        replaced = known.join(changed.select("source", "file").distinct(), ["source", "file"], "left_semi")
        touched = [r[0] for r in changed.select("activity_date").union(replaced.select("activity_date")).distinct().collect()]
        current = known.join(changed.select("source", "file").distinct(), ["source", "file"], "left_anti").unionByName(changed)
        files = [r[0] for r in current.filter(F.col("version").isNotNull() & F.col("activity_date").isin(touched)).select("file").distinct().collect()]
    on_touched = lambda rows, day: rows if touched is None else rows.filter(F.col(day).isin(touched))
    users = dedupe_users(on_touched(_in_files(t.accounts, files), "signup_date"))
    sessions = distinct_sessions(on_touched(_in_files(t.user_sessions, files), "session_date"))
    todo = digests = _fingerprints(users, sessions)
    if path_exists(spark, done_path):
        seen = on_touched(_newest(spark.read.parquet(done_path), "activity_date"), "activity_date").select("activity_date", "n", "digest")
        # Dates whose input rows all disappeared get an empty digest, which drops their rows.
        gone = (seen.filter(F.col("n") > 0).join(digests.select("activity_date"), "activity_date", "left_anti")
                .select("activity_date", F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("decimal(38,0)").alias("digest")))
        todo = digests.join(seen, ["activity_date", "n", "digest"], "left_anti").unionByName(gone)
    todo = todo.withColumn("refresh_id", rid).persist()
    try:
        dates = todo.select("activity_date")
        rows = daily_activity(users.join(dates, users["signup_date"] == dates["activity_date"], "left_semi"),
                              sessions.join(dates, sessions["session_date"] == dates["activity_date"], "left_semi"))
        rows.withColumn("refresh_id", rid).write.mode("append").parquet(rows_path)
        todo.write.mode("append").parquet(done_path)
        changed.write.mode("append").parquet(files_path)
    finally:
        todo.unpersist()
        changed.unpersist()
    return read_daily_activity(spark, root)


def read_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """The daily activity table: per date, the rows of its newest recorded refresh."""
    current = _newest(spark.read.parquet(f"{root}/digests"), "activity_date").select("activity_date", "refresh_id")
    return (spark.read.parquet(f"{root}/rows").join(current, ["activity_date", "refresh_id"])
            .select("product", "activity_date", "signups", "active_users", "active_sessions", "bounce_sessions",
                    "messages"))
