"""Preparing events for a collector: the flat export table, quota trimming,
collector payloads, upload batches and delivery with a ledger."""

from __future__ import annotations

import time as _time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthkit.functions.exprs import hash_unit, stripped
from growthkit.functions.properties import parse_properties
from growthkit.functions.tasks import portable
from growthkit.sources.canonical import unique_events

RESERVED_KEYS = ("distinct_id", "time", "$insert_id", "token")
CORE_COLUMNS = ("insert_id", "user_id", "event_type", "time")


def flatten_events(event_log: DataFrame, users: DataFrame) -> DataFrame:
    """One row per event (first arrival) with user dimensions and parsed properties.

    Dimensions come from ``users`` (null for unknown users). One account may own a
    large share of all events; the result isn't regrouped, so adaptive execution
    can split that account's rows over tasks.
    """
    ev = unique_events(event_log)
    dims = users.select("user_id", "ab_variant", "segment", "country", "plan_type")
    j = ev.join(dims, "user_id", "left")
    return j.select(F.col("event_id").alias("insert_id"), "user_id", F.col("event_name").alias("event_type"),
                    F.col("event_timestamp").alias("time"), "product", "ab_variant", "segment", "country",
                    "plan_type", parse_properties("properties").alias("properties"))


def trim_events(event_log: DataFrame, fraction: float, names: Sequence[str] | None = None,
                salt: str = "trim") -> DataFrame:
    """Keep chosen event names of a stable, hash-chosen fraction of whole users.

    A user is kept when hash_unit(salt, user_id) < fraction, so a larger
    fraction only adds users. Events are once per event_id (first arrival).
    """
    ev = event_log.filter(hash_unit(salt, "user_id") < F.lit(float(fraction)))
    if names is not None:
        ev = ev.filter(F.col("event_name").isin(list(names)))
    return unique_events(ev)


def parse_export_time(text) -> F.Column:
    """Epoch seconds of 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-ddTHH:mm:ssZ' read as UTC; else null.

    Only valid calendar times in exactly those shapes are accepted. The text is
    parsed with an explicit +0000 offset, so the session time zone does not
    matter.
    """
    t = F.col(text) if isinstance(text, str) else text
    plain = t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    iso = t.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$")
    wall = F.when(plain, t).when(iso, F.concat(F.substring(t, 1, 10), F.lit(" "), F.substring(t, 12, 8)))
    parsed = F.try_to_timestamp(F.concat(wall, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
    return F.unix_seconds(parsed)


def event_payloads(export_rows: DataFrame, fallback_time: int, token: str | None = None) -> DataFrame:
    """One collector payload per export row.

    ``time`` falls back to ``fallback_time`` when it is not a valid time in one
    of the two accepted shapes. Every column outside the four core columns is
    added as text unless it is null or its trimmed text is '' or 'nan'; the
    kept value is not trimmed. A column named like a reserved key is rejected.
    """
    extras = [c for c in export_rows.columns if c not in CORE_COLUMNS]
    clash = [c for c in extras if c in RESERVED_KEYS]
    if clash:
        raise ValueError(f"columns {clash} would overwrite reserved payload keys")
    epoch = F.coalesce(parse_export_time("time"), F.lit(int(fallback_time)).cast("bigint"))
    rows = export_rows.select(*CORE_COLUMNS, *extras, epoch.alias("_epoch"))

    def keep(c: str) -> F.Column:
        v = F.col(c).cast("string")
        return F.when(v.isNotNull() & ~stripped(v).isin("", "nan"), v).alias(c)

    props = F.struct(F.col("user_id").cast("string").alias("distinct_id"), F.col("_epoch").alias("time"),
                     F.col("insert_id").alias("$insert_id"),
                     F.lit(token).cast("string").alias("token"), *[keep(c) for c in extras])
    payload = F.to_json(F.struct(F.col("event_type").alias("event"), props.alias("properties")))
    return rows.select(F.col("event_type").alias("event"), F.col("user_id").alias("distinct_id"),
                       F.col("_epoch").alias("time"), "insert_id", payload.alias("payload"))


def batch_payloads(payloads: DataFrame, size: int = 2000, rows: int | None = None) -> DataFrame:
    """Group payloads into JSON arrays of at most ``size``.

    With N payloads (``rows``, counted when not given), rows go to
    ceil(N / size) hash buckets of the payload and each bucket is cut into runs
    of ``size`` in a fixed order. So there are at most about 2 ceil(N / size)
    batches, every payload (repeats included) is in exactly one of them, no
    global sort is needed, and a re-run gives the same batches.
    """
    n = payloads.count() if rows is None else rows
    buckets = max(1, -(-n // size))
    # Repeats are counted first and then numbered, so that those of one payload spread over the buckets.
    step, last = 10_000, F.col("_copies") - 1
    numbered = (payloads.groupBy("insert_id", "payload").agg(F.count(F.lit(1)).alias("_copies"))
                .withColumn("_from", F.explode(F.sequence(F.lit(0).cast("bigint"), last, F.lit(step).cast("bigint"))))
                .withColumn("_copy", F.explode(F.sequence("_from", F.least(F.col("_from") + step - 1, last)))))
    rows_df = numbered.select("insert_id", "payload", "_copy", F.pmod(
        F.xxhash64("insert_id", "payload", "_copy"), F.lit(buckets)).alias("_bucket"))
    w = Window.partitionBy("_bucket").orderBy("insert_id", "payload", "_copy")
    chunks = rows_df.withColumn("_chunk", F.floor((F.row_number().over(w) - 1) / F.lit(size)).cast("bigint"))
    batches = chunks.groupBy("_bucket", "_chunk").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.concat(F.lit("["), F.array_join(F.sort_array(F.collect_list("payload")), ","), F.lit("]")).alias("batch"))
    return batches.select((F.col("_bucket") * F.lit(1_000_000) + F.col("_chunk")).alias("batch_id"),
                          "n_events", "batch")


Sender = Callable[[str], int]


def accept_all(batch: str) -> int:
    """A sender that accepts every batch without sending it anywhere (a dry run)."""
    return 200


def deliver_batches(batches: DataFrame, sender: Sender, pause: float = 0.2) -> DataFrame:
    """Hand each batch to ``sender`` once, without retry, and return a one-row ledger.

    ``sender(batch_json)`` returns a status; 200 counts the batch's events as
    sent, any other status or an exception as failed, and delivery continues.
    Tasks pause ``pause`` seconds between calls, so the partition count caps
    the request rate. Spark may re-run a lost task, so delivery is at least
    once; the payloads' insert ids let the collector drop repeats.
    """
    def send(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = True
        for part in parts:
            ok = []
            for text in part["batch"]:
                if not first and pause > 0:
                    _time.sleep(pause)
                first = False
                try:
                    ok.append(sender(text) == 200)
                except Exception:
                    ok.append(False)
            yield pd.DataFrame({"n_events": part["n_events"].astype("int64"), "ok": ok})

    portable(sender, deliver_batches)
    results = batches.select("batch", "n_events").mapInPandas(send, "n_events long, ok boolean")
    return results.agg(
        F.count(F.lit(1)).alias("batches"),
        F.coalesce(F.sum(F.when(F.col("ok"), F.col("n_events"))), F.lit(0)).cast("bigint").alias("sent_events"),
        F.coalesce(F.sum(F.when(~F.col("ok"), F.col("n_events"))), F.lit(0)).cast("bigint").alias("failed_events"))
