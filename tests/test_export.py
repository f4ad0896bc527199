"""Export chain: flat events, trimming, payloads, batches and delivery."""

from __future__ import annotations

import ast
import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from growthkit.operators import export
from growthkit.sources import load_tables

FALLBACK = 1_700_000_000


def _props(text):
    try:
        return json.loads(text)
    except ValueError:
        return ast.literal_eval(text)


def test_flatten_events_matches_brute_force(spark, odd):
    t = load_tables(spark, odd)
    got = export.flatten_events(t.event_log, t.users())
    ev = t.event_log.toPandas().sort_values("received_at").drop_duplicates("event_id")
    users = t.accounts.toPandas().drop_duplicates("user_id").set_index("user_id")
    rows = {r.insert_id: r for r in got.collect()}
    assert len(rows) == got.count() == len(ev)
    for e in ev.itertuples():
        r = rows[e.event_id]
        assert (r.user_id, r.event_type, r.time, r.product) == (e.user_id, e.event_name, e.event_timestamp, e.product)
        want = users.segment.get(e.user_id)
        assert r.segment == (None if want is None or (isinstance(want, float) and math.isnan(want)) else want)
        assert r.properties == {k: ("" if v == "" else str(v)) for k, v in _props(e.properties).items()}


def test_trim_keeps_whole_users_and_grows_with_fraction(spark, odd):
    log = load_tables(spark, odd).event_log
    small = export.trim_events(log, 0.1, names=["message_sent", "session_started"])
    large = export.trim_events(log, 0.3, names=["message_sent", "session_started"])
    assert small.join(large, "event_id", "left_anti").count() == 0
    kept = small.select("user_id").distinct()
    full = (log.join(kept, "user_id").filter(F.col("event_name").isin("message_sent", "session_started"))
            .select("event_id").distinct().count())
    assert small.count() == full == small.select("event_id").distinct().count()


# Made-up export rows for the test, covering every time shape and blank marker.
ROWS = [
    ("x1", "u_1", "message_sent", "2026-01-02 03:04:05", "Lumen", "control", " a ", "nan", None, "nan", "", "2.0", None),
    ("x2", "u_2", "session_ended", "2026-01-02T03:04:05Z", "Quill", "nan", " ", "US", "pro", "memory", "s", "nan", "z"),
    ("x3", "u_3", "feature_used", "1774981548", "Orbit", None, "power_user", "GB", "free", "nan", "", "nan", None),
    ("x4", "u_4", "message_sent", "", "Sable", "treatment", None, None, None, "nan", "", "nan", None),
    ("x5", "u_5", "message_sent", "2026-02-30 10:00:00", "Sable", "treatment", None, None, None, "nan", "", "nan", None),
    ("x5", "u_5", "message_sent", "2026-02-30 10:00:00", "Sable", "treatment", None, None, None, "nan", "", "nan", None),
    ("x6", "u_6", "message_sent", "yesterday", "Sable", "NaN", None, None, None, "nan", "", "nan", None),
]


@pytest.fixture()
def export_rows(spark):
    from growthkit.sources.schemas import EXPORT_ROWS
    return spark.createDataFrame(ROWS, EXPORT_ROWS)


def test_payload_rules(export_rows):
    got = export.event_payloads(export_rows, FALLBACK, token="tkn").collect()
    assert len(got) == len(ROWS)
    by_id = {r.insert_id: json.loads(r.payload) for r in got}
    p1 = by_id["x1"]
    assert p1["event"] == "message_sent"
    assert p1["properties"]["time"] == int(dt.datetime(2026, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc).timestamp())
    assert p1["properties"]["segment"] == " a " and "country" not in p1["properties"]
    assert p1["properties"]["turn_number"] == "2.0" and "feature_name" not in p1["properties"]
    assert p1["properties"]["$insert_id"] == "x1" and p1["properties"]["token"] == "tkn"
    assert by_id["x2"]["properties"]["time"] == p1["properties"]["time"]
    assert "ab_variant" not in by_id["x2"]["properties"] and "segment" not in by_id["x2"]["properties"]
    assert by_id["x6"]["properties"]["ab_variant"] == "NaN"
    for k in ("x3", "x4", "x5", "x6"):
        assert by_id[k]["properties"]["time"] == FALLBACK


def test_reserved_column_is_rejected(export_rows):
    with pytest.raises(ValueError):
        export.event_payloads(export_rows.withColumnRenamed("note", "token"), FALLBACK)


def test_batches_cover_every_payload_once(spark, sf001):
    rows = load_tables(spark, sf001).export_rows
    payloads = export.event_payloads(rows, FALLBACK)
    n = payloads.count()
    batches = export.batch_payloads(payloads, size=500)
    got = batches.collect()
    assert len(got) <= 2 * math.ceil(n / 500)
    assert all(1 <= b.n_events <= 500 for b in got) and len({b.batch_id for b in got}) == len(got)
    flat = sorted(p for b in got for p in (json.dumps(x, sort_keys=True) for x in json.loads(b.batch)))
    want = sorted(json.dumps(json.loads(r.payload), sort_keys=True) for r in payloads.collect())
    assert flat == want
    again = export.batch_payloads(payloads, size=500).collect()
    assert sorted((b.batch_id, b.batch) for b in again) == sorted((b.batch_id, b.batch) for b in got)


def test_delivery_ledger_with_failures(spark, sf001):
    rows = load_tables(spark, sf001).export_rows
    batches = export.batch_payloads(export.event_payloads(rows, FALLBACK), size=300)
    sizes = {b.batch: b.n_events for b in batches.collect()}

    def flaky(batch: str) -> int:
        first = json.loads(batch)[0]["properties"]["$insert_id"]
        if first.endswith("7"):
            raise ConnectionError("made-up network failure for the test")
        return 500 if first.endswith(("1", "3")) else 200

    ledger = export.deliver_batches(batches, flaky, pause=0.0).collect()[0]
    failed = sum(n for b, n in sizes.items()
                 if json.loads(b)[0]["properties"]["$insert_id"].endswith(("7", "1", "3")))
    assert ledger.batches == len(sizes)
    assert ledger.sent_events + ledger.failed_events == rows.count()
    assert ledger.failed_events == failed


def test_payload_times_ignore_the_session_time_zone(spark, export_rows):
    utc = {r.insert_id: r.time for r in export.event_payloads(export_rows, FALLBACK).collect()}
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        local = {r.insert_id: r.time for r in export.event_payloads(export_rows, FALLBACK).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert local == utc
    assert utc["x1"] == int(dt.datetime(2026, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc).timestamp())
