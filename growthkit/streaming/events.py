"""Streaming jobs over the event log.

The source is the event_log table read as a file stream in arrival order:
a folder of parquet files (new files are new arrivals), or a single stored
file. Every job keeps its progress and state in a checkpoint folder, so a stop
and restart continues where it left off and gives the same final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from growthkit.plans.loaders import validate_events
from growthkit.plans.storage import job_root
from growthkit.sources.schemas import EVENT_LOG, EVENTS
from growthkit.streaming.sinks import changelog_writer, file_version, is_directory, path_exists, read_changelog

ONBOARDING_STEPS = ("profile_setup", "first_message")
FILES_PER_BATCH = 100  # bounds a micro-batch; all files are processed all the same
BYTES_PER_BATCH = "10000000000"  # the same for streams over tables with many small files
# The clean events table as written by the ingest job: partitioned by event date.
INGESTED = T.StructType(EVENTS.fields + [T.StructField("event_date", T.DateType(), True)])
# Events that belong to a session, once each, as the session rollup reads them.
SESSION_EVENTS = T.StructType([EVENT_LOG[c] for c in ("event_id", "user_id", "event_name", "event_timestamp", "session_id")]
                              + [T.StructField("event_date", T.DateType(), True)])
# Quarantined rows: the raw row, the reason and the micro-batch that saw it.
QUARANTINED = T.StructType(EVENT_LOG.fields + [T.StructField("reason", T.StringType(), True),
                                               T.StructField("batch_id", T.LongType(), True)])


def event_stream(spark: SparkSession, location: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """The event log under ``location`` as a stream, oldest files first."""
    path = f"{location.rstrip('/')}/event_log.parquet"
    reader = spark.readStream.schema(EVENT_LOG).option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", "event_log.parquet").parquet(location)


def _log_root(spark: SparkSession, job: str, location: str) -> str:
    """The folder of a job's tables and progress for the event log under ``location``.

    A folder of arriving files keeps one. A single stored file gets one for each
    version: the stream knows files by path and would skip a newer file in its place.
    """
    version = file_version(spark, f"{location.rstrip('/')}/event_log.parquet")
    return job_root(spark, job, f"{location.rstrip('/')}/{version}" if version else location)


def _start(df: DataFrame, name: str, checkpoint: str, foreach, once: bool, mode: str = "update") -> StreamingQuery:
    writer = df.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(foreach)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def _run(query: StreamingQuery, once: bool) -> None:
    if once:
        query.awaitTermination()


# Ingest ---------------------------------------------------------------------------------------

def _append_unseen(spark: SparkSession, path: str, schema: T.StructType, events: DataFrame) -> None:
    """Append the events that the table at ``path``, partitioned by event date, doesn't hold yet.

    Copies of an event share its time, so of the stored ids only those of the dates
    that occur in ``events`` are read, however far apart these are. A replayed
    batch finds its own earlier output and adds nothing.
    """
    events = events.withColumn("event_date", F.coalesce(F.to_date("event_timestamp"), F.lit("1970-01-01").cast("date")))
    if path_exists(spark, path):
        dates = [r.event_date for r in events.select("event_date").distinct().collect()]
        seen = spark.read.schema(schema).parquet(path).filter(F.col("event_date").isin(dates)).select("event_date", "event_id")
        events = events.join(seen, ["event_date", "event_id"], "left_anti")
    # Rebalancing writes few files per date and splits a date that holds much of the batch.
    events.select(*schema.fieldNames()).hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(path)


def _ingest_batch(spark: SparkSession, clean_path: str, quarantine_path: str):
    """Append a batch's new events (first arrival per event_id) and its unreadable rows.

    Re-delivered copies are found within the batch by a rank on received_at and
    across batches by their ids in the clean table.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch is bounded by the trigger; caching its checked rows lets the clean
        # and quarantine outputs share one read and one parse.
        batch = batch.repartition(spark.sparkContext.defaultParallelism)
        checked = validate_events(batch)
        rows = checked.rows.persist()
        try:
            _append_unseen(spark, clean_path, INGESTED, checked.clean)
            bad = checked.quarantine.select(*EVENT_LOG.fieldNames(), "reason",
                                            F.lit(batch_id).cast("bigint").alias("batch_id"))
            if path_exists(spark, quarantine_path):
                done = (spark.read.schema(QUARANTINED).parquet(quarantine_path)
                        .filter(F.col("batch_id") == batch_id).select("batch_id"))
                bad = bad.join(done.limit(1), "batch_id", "left_anti")
            bad.write.mode("append").partitionBy("batch_id").parquet(quarantine_path)
        finally:
            rows.unpersist()
    return handle


def streaming_event_ingest(spark: SparkSession, location: str, root: str | None = None,
                           max_files_per_trigger: int = FILES_PER_BATCH, once: bool = True) -> DataFrame:
    """Ingest the event log stream into an append-only clean table and a quarantine.

    Returns the clean table: one row per event_id with its earliest
    received_at, session_id '' as null and the property map parsed.
    """
    root = root or _log_root(spark, "streaming_event_ingest", location)
    clean, quarantine = f"{root}/events", f"{root}/quarantine"
    q = _start(event_stream(spark, location, max_files_per_trigger), "event_ingest", f"{root}/checkpoint",
               _ingest_batch(spark, clean, quarantine), once, mode="append")
    _run(q, once)
    return spark.read.schema(INGESTED).parquet(clean).drop("event_date")


# Aggregates -------------------------------------------------------------------------------------

def streaming_daily_active_users(spark: SparkSession, location: str, root: str | None = None,
                                 max_files_per_trigger: int = FILES_PER_BATCH, once: bool = True) -> DataFrame:
    """Distinct users per product and event date, updated as (late) events arrive.

    Each (product, date, user) is kept once in the streaming state, then
    counted per (product, date); updated counts go to a changelog table. Every
    late row counts, so the state holds every user-day.
    """
    root = root or _log_root(spark, "streaming_daily_active_users", location)
    ev = event_stream(spark, location, max_files_per_trigger)
    days = ev.select("product", F.to_date("event_timestamp").alias("activity_date"), "user_id")
    days = (days.dropDuplicates(["product", "activity_date", "user_id"])
            .groupBy("product", "activity_date").agg(F.count(F.lit(1)).alias("dau")))
    q = _start(days, "daily_active_users", f"{root}/checkpoint", changelog_writer(f"{root}/changes"), once)
    _run(q, once)
    return read_changelog(spark, f"{root}/changes", ["product", "activity_date"]).select(
        "product", "activity_date", F.col("dau").cast("bigint"))


def streaming_onboarding_funnel(spark: SparkSession, location: str, root: str | None = None,
                                max_files_per_trigger: int = FILES_PER_BATCH, once: bool = True) -> DataFrame:
    """Distinct users per product, arm and onboarding step, kept up to date from the stream."""
    root = root or _log_root(spark, "streaming_onboarding_funnel", location)
    ev = event_stream(spark, location, max_files_per_trigger)
    fields = F.from_json("properties", "step_name STRING, ab_variant STRING",
                         {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})
    step = (F.when(F.col("event_name") == "account_created", F.lit("account_created"))
            .when((F.col("event_name") == "onboarding_step_completed")
                  & fields["step_name"].isin(*ONBOARDING_STEPS), fields["step_name"]))
    steps = (ev.filter(F.col("event_name").isin("account_created", "onboarding_step_completed"))
             .select("product", fields["ab_variant"].alias("ab_variant"), step.alias("step"), "user_id")
             .filter(F.col("step").isNotNull())
             .dropDuplicates(["product", "ab_variant", "step", "user_id"])
             .groupBy("product", "ab_variant", "step").agg(F.count(F.lit(1)).alias("users")))
    q = _start(steps, "onboarding_funnel", f"{root}/checkpoint", changelog_writer(f"{root}/changes"), once)
    _run(q, once)
    return read_changelog(spark, f"{root}/changes", ["product", "ab_variant", "step"]).select(
        "product", "ab_variant", "step", F.col("users").cast("bigint"))


def streaming_session_rollup(spark: SparkSession, location: str, root: str | None = None,
                             max_files_per_trigger: int = FILES_PER_BATCH, once: bool = True) -> DataFrame:
    """Session summaries rebuilt from the event stream, closed when the end event arrives.

    One stream writes each event with a session once to a table of its own, however
    late a copy arrives. A second one reads that table and sums it per session, so
    its state holds sessions and no event ids. Each continues from its own checkpoint.
    """
    root = root or _log_root(spark, "streaming_session_rollup", location)
    table, changes = f"{root}/session_events", f"{root}/changes"

    def keep_once(batch: DataFrame, batch_id: int) -> None:
        _append_unseen(spark, table, SESSION_EVENTS, batch.dropDuplicates(["event_id"]))

    if not path_exists(spark, table):  # a stream needs its folder to exist
        spark.createDataFrame([], SESSION_EVENTS).write.partitionBy("event_date").parquet(table)
    ev = (event_stream(spark, location, max_files_per_trigger).filter(F.col("session_id").isNotNull() & (F.col("session_id") != ""))
          .select(*SESSION_EVENTS.fieldNames()[:-1]))
    _run(_start(ev, "session_events", f"{root}/events_checkpoint", keep_once, once, mode="append"), once)

    # The table has files for every date, so its batches are bounded by size and not by number.
    stored = spark.readStream.schema(SESSION_EVENTS).option("maxBytesPerTrigger", BYTES_PER_BATCH).parquet(table)
    name = F.col("event_name")
    agg = stored.groupBy("session_id").agg(
        F.min(F.struct("event_timestamp", "user_id")).alias("_first"),
        F.min(F.when(name == "session_started", F.col("event_timestamp"))).alias("started_at"),
        F.max(F.when(name == "session_ended", F.col("event_timestamp"))).alias("ended_at"),
        F.sum(F.when(name == "message_sent", 1).otherwise(0)).cast("bigint").alias("messages"),
        F.sum(F.when(name == "feature_used", 1).otherwise(0)).cast("bigint").alias("feature_events"),
        F.max((name == "session_ended").cast("int")).alias("_closed"))
    _run(_start(agg, "session_rollup", f"{root}/checkpoint", changelog_writer(changes), once), once)
    if not path_exists(spark, changes):  # no event with a session yet
        changelog_writer(changes)(spark.createDataFrame([], agg.schema), -1)
    rows = read_changelog(spark, changes, ["session_id"])
    return rows.select("session_id", F.col("_first")["user_id"].alias("user_id"), "started_at", "ended_at",
                       "messages", "feature_events", (F.col("_closed") == 1).alias("closed"))
