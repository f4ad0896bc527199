"""Sending each day's new events to a collector, with a lasting record of what was sent."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthkit.functions.properties import once, parse_properties
from growthkit.functions.tasks import portable
from growthkit.operators.export import RESERVED_KEYS, Sender, accept_all
from growthkit.plans.storage import job_root, new_snapshot_path, snapshots, write_snapshot
from growthkit.sources import load_tables
from growthkit.sources.canonical import unique_events

BATCHES = "upload_date date, batch_key string, retry_of string, event_ids array<string>, batch string"
OUTCOMES = "batch_key string, sent boolean"


def event_payload(token: str | None = None) -> Column:
    """An event of the log as the JSON that a collector takes.

    The event's properties are added as text to the user, the time in seconds, the event id (by
    which the collector knows repeats) and the token, none of which they replace.
    """
    epoch = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("event_timestamp"))
    name = F.to_json(F.struct(F.coalesce("event_name", F.lit("")).alias("event")))
    fixed = F.to_json(F.struct(F.col("user_id").alias("distinct_id"), epoch.alias("time"), F.col("event_id").alias("$insert_id"),
                               F.lit(token).cast("string").alias("token")))
    own = F.map_filter(parse_properties("properties"), lambda k, v: ~k.isin(*RESERVED_KEYS) & v.isNotNull())
    open_end = lambda json: F.left(json, F.length(json) - 1)
    more = once(own, lambda own: F.when(F.size(own) > 0, F.concat(F.lit(","), F.substring(F.to_json(own), 2, 1 << 30))).otherwise("}"))
    return F.concat(open_end(name), F.lit(',"properties":'), open_end(fixed), more, F.lit("}"))


def _record(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """All recorded ``batches``, or the ``outcomes`` so far, also those of a run that was stopped."""
    folders = snapshots(spark, f"{root}/{kind}", finished=kind == "batches")
    schema = BATCHES if kind == "batches" else OUTCOMES
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _record_new_events(event_log: DataFrame, root: str, token: str | None, size: int) -> None:
    """Put the events that arrived since the last recorded date into batches of at most ``size`` for each date."""
    spark = event_log.sparkSession
    recorded = _record(spark, root, "batches")
    last = recorded.agg(F.max("upload_date")).head()[0]
    later = event_log if last is None else event_log.filter(F.col("received_at") >= F.date_add(F.lit(last), 1).cast("timestamp_ntz"))
    known = recorded.filter("retry_of is null").select(F.explode("event_ids").alias("event_id"))
    new = unique_events(later).join(known, "event_id", "left_anti").select(F.to_date("received_at").alias("upload_date"), "event_id", event_payload(token).alias("payload"))
    new = spark.read.schema(new.schema).parquet(write_snapshot(new, f"{root}/new-events"))
    # Each date's events go to as many slots as it fills batches, so that no task sees a whole day.
    slots = new.groupBy("upload_date").agg(F.ceil(F.count(F.lit(1)) / size).alias("slots"))
    slotted = new.join(slots, "upload_date").withColumn("slot", F.pmod(F.xxhash64("event_id"), F.col("slots")))
    place = F.row_number().over(Window.partitionBy("upload_date", "slot").orderBy("event_id")) - 1
    batches = (slotted.withColumn("part", F.floor(place / size)).groupBy("upload_date", "slot", "part")
               .agg(F.sort_array(F.collect_list(F.struct("event_id", "payload"))).alias("events")))
    write_snapshot(batches.select(
        "upload_date", F.concat_ws("-", "upload_date", "slot", "part").alias("batch_key"), F.lit(None).cast("string").alias("retry_of"),
        F.col("events.event_id").alias("event_ids"),
        F.concat(F.lit("["), F.array_join("events.payload", ","), F.lit("]")).alias("batch")), f"{root}/batches")


def _send_open_batches(spark: SparkSession, root: str, sender: Sender, tasks: int) -> None:
    """Send the recorded batches without an outcome, each task recording its outcomes as soon as it ends."""
    waiting = _record(spark, root, "batches").join(_record(spark, root, "outcomes").select("batch_key"), "batch_key", "left_anti")
    count = waiting.count()
    if not count:
        return

    def send(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            sent = []
            for batch in part["batch"]:
                try:
                    sent.append(sender(batch) == 200)
                except Exception:
                    sent.append(False)
            yield pd.DataFrame({"batch_key": part["batch_key"], "sent": sent})

    portable(sender, upload_new_events)
    # This way of committing makes a finished task's file count at once, whatever becomes of the others.
    (waiting.select("batch_key", "batch").repartition(min(count, tasks), "batch_key").mapInPandas(send, OUTCOMES)
     .write.option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(new_snapshot_path(f"{root}/outcomes")))


def _record_retries(spark: SparkSession, root: str) -> bool:
    """Record failed batches again for the date after theirs, if that was reached and they weren't yet; tell if any were."""
    batches, failed = _record(spark, root, "batches"), _record(spark, root, "outcomes").filter("not sent").select("batch_key")
    following = F.lead("upload_date").over(Window.orderBy("upload_date"))
    dates = batches.select("upload_date").distinct().withColumn("next", following).filter("next is not null")
    again = (batches.join(failed, "batch_key").join(batches.select(F.col("retry_of").alias("batch_key")), "batch_key", "left_anti").join(dates, "upload_date")
             .select(F.col("next").alias("upload_date"), F.concat_ws("/", F.coalesce(F.substring_index("batch_key", "/", 1), "batch_key"), "next").alias("batch_key"),
                     F.col("batch_key").alias("retry_of"), "event_ids", "batch"))
    if again.isEmpty():
        return False
    write_snapshot(again, f"{root}/batches")
    return True


def upload_new_events(event_log: DataFrame, root: str, sender: Sender = accept_all, token: str | None = None,
                      size: int = 2000, tasks: int = 1000) -> DataFrame:
    """Send all events of ``event_log`` that weren't sent yet, and return what was sent for each date of arrival.

    An event belongs to the date of its first arrival. Each date is a run of its own: it sends the date's new
    events and those that failed in the run before, in batches of at most ``size``. ``sender`` gets a batch as
    text and returns 200 if it took all events; another status or an error fails them all. Call this
    once a day is complete; several days are caught up in one call.

    ``root`` keeps a record of each batch before it is sent and of its outcome after that. A call after a stopped one first sends
    what has no outcome. Only batches of tasks that were cut off can reach the collector twice, and it
    knows them by their event ids; with as many ``tasks`` as batches, that is one batch a core.
    """
    spark = event_log.sparkSession
    _send_open_batches(spark, root, sender, tasks)
    _record_new_events(event_log, root, token, size)
    _send_open_batches(spark, root, sender, tasks)
    while _record_retries(spark, root):
        _send_open_batches(spark, root, sender, tasks)
    return upload_ledger(spark, root)


def upload_ledger(spark: SparkSession, root: str) -> DataFrame:
    """For each date: its new events, and the events that its run sent or failed to send."""
    batches = _record(spark, root, "batches").select("upload_date", "batch_key", "retry_of", F.size("event_ids").alias("n"))
    total = lambda when, name: F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0)).cast("bigint").alias(name)
    return (batches.join(_record(spark, root, "outcomes"), "batch_key", "left").groupBy("upload_date")
            .agg(total(F.col("retry_of").isNull(), "new_events"), total(F.col("sent"), "sent_events"), total(~F.col("sent"), "failed_events"))
            .orderBy("upload_date"))


def daily_event_upload(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Send the new events of the log under ``location`` in a dry run; a later call sends only what is new since."""
    return upload_new_events(load_tables(spark, location).event_log, root or job_root(spark, "event-upload", location))
