"""Refreshes and streams read only the stored files that what is new can touch."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from growthkit.plans import suites
from growthkit.streaming import events as streams


def _rows(df):
    return sorted(map(str, df.collect()))


def _spoil(path: str) -> None:
    """Replace a file's content with made-up bytes that no reader accepts; its time and size stay."""
    before = os.stat(path)
    with open(path, "wb") as f:
        f.write(b"x" * before.st_size)
    os.utime(path, ns=(before.st_atime_ns, before.st_mtime_ns))


def test_a_new_day_reads_only_its_own_files(spark, scratch_dir, sf001):
    src, root = f"{scratch_dir}/src", f"{scratch_dir}/root"
    for name, day in (("accounts", "signup_date"), ("user_sessions", "session_date")):
        os.makedirs(f"{src}/{name}.parquet")
        table = pq.read_table(f"{sf001}/{name}.parquet")
        for n in range(1, 5):
            pq.write_table(table.filter(pc.equal(table[day], dt.date(2026, 1, n))), f"{scratch_dir}/{name}-{n}.parquet")
        for n in (1, 2, 3):
            os.link(f"{scratch_dir}/{name}-{n}.parquet", f"{src}/{name}.parquet/{n}.parquet")
    suites.incremental_daily_activity(spark, src, root, refresh_id=1)
    for name in ("accounts", "user_sessions"):
        os.link(f"{scratch_dir}/{name}-4.parquet", f"{src}/{name}.parquet/4.parquet")
    full = _rows(suites.incremental_daily_activity(spark, src, f"{scratch_dir}/full", refresh_id=1))
    for name in ("accounts", "user_sessions"):
        for n in (1, 2, 3):
            _spoil(f"{src}/{name}.parquet/{n}.parquet")
    assert _rows(suites.incremental_daily_activity(spark, src, root, refresh_id=2)) == full
    assert _rows(suites.incremental_daily_activity(spark, src, root, refresh_id=3)) == full
    assert spark.read.parquet(f"{root}/rows").select("refresh_id").distinct().count() == 2


@pytest.mark.parametrize("job, table", [("streaming_event_ingest", "events"), ("streaming_session_rollup", "session_events")])
def test_a_very_late_event_reads_only_its_own_date(spark, scratch_dir, sf001, job, table):
    run, src, root = getattr(streams, job), f"{scratch_dir}/src", f"{scratch_dir}/root"
    log = pq.read_table(f"{sf001}/event_log.parquet")
    log = log.filter(pc.and_(pc.is_valid(log["session_id"]), pc.not_equal(log["session_id"], "")))
    days = [dt.date(2026, 1, n) for n in (5, 15, 25)]
    parts = [log.filter(pc.equal(pc.cast(log["event_timestamp"], "date32"), d)) for d in days]
    os.makedirs(f"{src}/event_log.parquet")
    for n, part in enumerate(parts):
        pq.write_table(part, f"{src}/event_log.parquet/{n}.parquet")
    run(spark, src, root)
    stored = lambda: sorted(glob.glob(f"{root}/{table}/**/*.parquet", recursive=True))
    before = stored()
    for path in before:
        if f"event_date={days[1]}" in path:
            _spoil(path)
    # Copies of the first and the last day arrive: the day between isn't read, and nothing is stored twice.
    pq.write_table(parts[0].slice(0, 1), f"{src}/event_log.parquet/3.parquet")
    pq.write_table(parts[2], f"{src}/event_log.parquet/4.parquet")
    run(spark, src, root)
    added = [pq.read_metadata(path).num_rows for path in stored() if path not in before]
    assert parts[1].num_rows > 0 and sum(added) == 0
