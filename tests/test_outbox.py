"""The daily upload: nothing repeated, nothing lost, whatever fails or stops.

Senders write what they were given to files, as a collector would; their failures are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from growthkit.plans import outbox
from growthkit.sources import load_tables
from growthkit.sources.schemas import EVENT_LOG


def collector(folder: str, fails=lambda ids: False):
    os.makedirs(folder, exist_ok=True)

    def send(batch: str) -> int:
        ids = [e["properties"]["$insert_id"] for e in json.loads(batch)]
        if fails(ids):
            return 500
        with open(f"{folder}/{uuid.uuid4().hex}", "w") as out:
            json.dump(json.loads(batch), out)
        return 200
    return send


def received(folder: str) -> list[dict]:
    return [e for name in glob.glob(f"{folder}/*") for e in json.load(open(name))]


def events(spark, *rows):
    """Made-up rows (event id, day of arrival, properties)."""
    at = lambda day: dt.datetime(2026, 1, day, 9, 30)
    return spark.createDataFrame([(i, "u_1", "Lumen", 'said "hi"', at(1), None, p, at(day)) for i, day, p in rows], EVENT_LOG)


def test_each_event_of_a_log_is_sent_once(spark, scratch_dir, odd):
    log = load_tables(spark, odd).event_log
    first = outbox.upload_new_events(log, f"{scratch_dir}/box", collector(f"{scratch_dir}/in"), size=500).collect()
    ids = Counter(e["properties"]["$insert_id"] for e in received(f"{scratch_dir}/in"))
    wanted = {r.event_id: r.day for r in log.groupBy("event_id").agg(F.to_date(F.min("received_at")).alias("day")).collect()}
    assert set(ids) == set(wanted) and set(ids.values()) == {1}
    per_day = Counter(wanted.values())
    assert [tuple(r) for r in first] == [(day, n, n, 0) for day, n in sorted(per_day.items())]
    again = outbox.upload_new_events(log, f"{scratch_dir}/box", collector(f"{scratch_dir}/again"), size=500).collect()
    assert again == first and received(f"{scratch_dir}/again") == []


def test_payloads_hold_the_event_and_its_properties(spark, scratch_dir):
    log = events(spark, ("e1", 1, "{'a': 'it is', 'n': 2, 'time': 'no'}"), ("e2", 1, "{}"), ("e3", 1, "broken"))
    outbox.upload_new_events(log, f"{scratch_dir}/box", collector(f"{scratch_dir}/in"), token="made-up")
    got = {e["properties"]["$insert_id"]: e for e in received(f"{scratch_dir}/in")}
    fixed = {"distinct_id": "u_1", "time": int(dt.datetime(2026, 1, 1, 9, 30, tzinfo=dt.timezone.utc).timestamp()), "token": "made-up"}
    assert got["e1"] == {"event": 'said "hi"', "properties": {**fixed, "$insert_id": "e1", "a": "it is", "n": "2"}}
    assert all(got[i]["properties"] == {**fixed, "$insert_id": i} for i in ("e2", "e3"))


def test_failed_events_go_again_with_the_next_date(spark, scratch_dir):
    log = events(spark, ("e1", 1, "{}"), ("e2", 1, "{}"), ("e3", 2, "{}"), ("e1", 3, "{}"), ("e4", 3, "{}"))
    box, day = f"{scratch_dir}/box", lambda n: dt.date(2026, 1, n)
    upto = lambda n: log.filter(F.dayofmonth("received_at") <= n)
    down = collector(f"{scratch_dir}/in", lambda ids: "e1" in ids)
    up = collector(f"{scratch_dir}/in")
    assert list(map(tuple, outbox.upload_new_events(upto(1), box, down).collect())) == [(day(1), 2, 0, 2)]
    assert list(map(tuple, outbox.upload_new_events(upto(1), box, up).collect())) == [(day(1), 2, 0, 2)]
    assert list(map(tuple, outbox.upload_new_events(upto(2), box, down).collect())) == [(day(1), 2, 0, 2), (day(2), 1, 1, 2)]
    last = [(day(1), 2, 0, 2), (day(2), 1, 1, 2), (day(3), 1, 3, 0)]
    assert list(map(tuple, outbox.upload_new_events(log, box, up).collect())) == last
    assert sorted(e["properties"]["$insert_id"] for e in received(f"{scratch_dir}/in")) == ["e1", "e2", "e3", "e4"]
    # Catching up on all days at once gives the same runs, with failures going from one to the next.
    at_once = outbox.upload_new_events(log, f"{scratch_dir}/other", down).collect()
    assert list(map(tuple, at_once)) == [(day(1), 2, 0, 2), (day(2), 1, 1, 2), (day(3), 1, 1, 2)]


def test_a_stopped_upload_goes_on_where_it_ended(spark, scratch_dir):
    log = events(spark, *[(f"e{n}", 1 + n % 9, "{}") for n in range(60)])
    took, box = f"{scratch_dir}/in", f"{scratch_dir}/box"
    take = collector(took)

    def dying(batch: str) -> int:
        if len(os.listdir(took)) >= 5:
            raise SystemExit("the machine goes down")
        return take(batch)

    with pytest.raises(Exception):
        outbox.upload_new_events(log, box, dying, size=4)
    before = len(os.listdir(took))
    assert 5 <= before < 15
    ledger = outbox.upload_new_events(log, box, take, size=4).collect()
    assert sum(r.sent_events for r in ledger) == sum(r.new_events for r in ledger) == 60 and sum(r.failed_events for r in ledger) == 0
    ids = Counter(e["properties"]["$insert_id"] for e in received(took))
    assert len(ids) == 60
    # Only batches under way when it stopped, one for each of the four cores, may come twice.
    assert sum(n - 1 for n in ids.values()) <= 4 * 4


def test_properties_are_parsed_once_for_a_payload(spark, sf001):
    rows = load_tables(spark, sf001).event_log.select(outbox.event_payload().alias("payload"))
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
