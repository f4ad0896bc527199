"""Streaming jobs: a stop and restart gives the same final tables as the batch jobs."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from growthkit.plans.loaders import validate_events
from growthkit.plans.storage import job_root
from growthkit.streaming import events as streams


def _write_parts(source: str, table, parts: list[int]) -> None:
    folder = os.path.join(source, "event_log.parquet")
    os.makedirs(folder, exist_ok=True)
    for i in parts:
        pq.write_table(table[i], os.path.join(folder, f"part-{i:03d}.parquet"))


@pytest.fixture(scope="module")
def arrival_parts(odd):
    """The odd event log cut into four files in arrival order."""
    t = pq.read_table(os.path.join(odd, "event_log.parquet")).sort_by("received_at")
    n = t.num_rows
    return [t.slice(i * n // 4, (i + 1) * n // 4 - i * n // 4) for i in range(4)]


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("job", ["streaming_event_ingest", "streaming_daily_active_users",
                                 "streaming_onboarding_funnel", "streaming_session_rollup"])
def test_restart_gives_same_result_as_one_run(spark, scratch_dir, arrival_parts, job):
    fn = getattr(streams, job)
    once_src, once_root = f"{scratch_dir}/once-src", f"{scratch_dir}/once"
    _write_parts(once_src, arrival_parts, [0, 1, 2, 3])
    whole = _sorted(fn(spark, once_src, root=once_root))

    src, root = f"{scratch_dir}/src", f"{scratch_dir}/restarted"
    _write_parts(src, arrival_parts, [0, 1])
    fn(spark, src, root=root, max_files_per_trigger=1)
    _write_parts(src, arrival_parts, [2, 3])
    resumed = _sorted(fn(spark, src, root=root, max_files_per_trigger=1))
    assert resumed == whole


def test_ingest_equals_batch_load(spark, scratch_dir, odd):
    got = streams.streaming_event_ingest(spark, odd, root=f"{scratch_dir}/ingest")
    want = validate_events(spark.read.parquet(f"{odd}/event_log.parquet")).clean
    assert got.count() == got.select("event_id").distinct().count()
    cols = ["event_id", "received_at", "session_id", "event_timestamp"]
    assert _sorted(got.select(*cols)) == _sorted(want.select(*cols))


def test_daily_active_users_equals_batch(spark, scratch_dir, odd):
    got = streams.streaming_daily_active_users(spark, odd, root=f"{scratch_dir}/dau")
    e = spark.read.parquet(f"{odd}/event_log.parquet")
    want = e.groupBy("product", F.to_date("event_timestamp").alias("activity_date")).agg(
        F.countDistinct("user_id").alias("dau"))
    assert _sorted(got) == _sorted(want)


def test_onboarding_funnel_equals_batch(spark, scratch_dir, odd):
    got = streams.streaming_onboarding_funnel(spark, odd, root=f"{scratch_dir}/funnel")
    pdf = spark.read.parquet(f"{odd}/event_log.parquet").toPandas()
    import ast
    import json

    def parse(text):
        try:
            return json.loads(text)
        except ValueError:
            return ast.literal_eval(text)

    rows = set()
    for r in pdf.itertuples():
        props = parse(r.properties)
        if r.event_name == "account_created":
            step = "account_created"
        elif r.event_name == "onboarding_step_completed" and props.get("step_name") in ("profile_setup", "first_message"):
            step = props["step_name"]
        else:
            continue
        rows.add((r.product, props.get("ab_variant"), step, r.user_id))
    counts = {}
    for product, arm, step, _ in rows:
        counts[(product, arm, step)] = counts.get((product, arm, step), 0) + 1
    assert {(r.product, r.ab_variant, r.step): r.users for r in got.collect()} == counts


def test_session_rollup_equals_brute_force(spark, scratch_dir, odd):
    got = {r.session_id: r for r in streams.streaming_session_rollup(spark, odd, root=f"{scratch_dir}/s").collect()}
    pdf = spark.read.parquet(f"{odd}/event_log.parquet").toPandas()
    pdf = pdf[pdf.session_id.notna() & (pdf.session_id != "")].drop_duplicates("event_id")
    assert set(got) == set(pdf.session_id)
    for sid, g in pdf.groupby("session_id"):
        r = got[sid]
        first = g.sort_values(["event_timestamp", "user_id"]).iloc[0]
        assert r.user_id == first.user_id
        assert r.messages == (g.event_name == "message_sent").sum()
        assert r.feature_events == (g.event_name == "feature_used").sum()
        assert r.closed == (g.event_name == "session_ended").any()
        starts = g[g.event_name == "session_started"].event_timestamp
        assert (r.started_at is None and starts.empty) or r.started_at == starts.min()


def test_compaction_keeps_the_table(spark, scratch_dir, arrival_parts):
    from growthkit.streaming.sinks import compact_changelog, read_changelog
    src, root = f"{scratch_dir}/src", f"{scratch_dir}/dau"
    _write_parts(src, arrival_parts, [0, 1])
    streams.streaming_daily_active_users(spark, src, root=root, max_files_per_trigger=1)
    compact_changelog(spark, f"{root}/changes", ["product", "activity_date"])
    _write_parts(src, arrival_parts, [2, 3])
    after = _sorted(streams.streaming_daily_active_users(spark, src, root=root, max_files_per_trigger=1))
    whole_src = f"{scratch_dir}/whole"
    _write_parts(whole_src, arrival_parts, [0, 1, 2, 3])
    assert after == _sorted(streams.streaming_daily_active_users(spark, whole_src, root=f"{scratch_dir}/w"))
    compact_changelog(spark, f"{root}/changes", ["product", "activity_date"])
    assert _sorted(read_changelog(spark, f"{root}/changes", ["product", "activity_date"])
                   .select("product", "activity_date", "dau")) == after


@pytest.mark.parametrize("job", ["streaming_event_ingest", "streaming_session_rollup"])
def test_a_later_run_continues_from_the_earlier_one(spark, scratch_dir, arrival_parts, job):
    fn, src, whole = getattr(streams, job), f"{scratch_dir}/src", f"{scratch_dir}/whole"
    _write_parts(src, arrival_parts, [0, 1])
    fn(spark, src)
    _write_parts(src, arrival_parts, [2, 3])
    _write_parts(whole, arrival_parts, [0, 1, 2, 3])
    assert _sorted(fn(spark, src)) == _sorted(fn(spark, whole))
    progress = job_root(spark, job, src)
    assert len([f for f in os.listdir(f"{progress}/checkpoint/commits") if f.isdigit()]) == 2


@pytest.mark.parametrize("job", ["streaming_event_ingest", "streaming_daily_active_users",
                                 "streaming_onboarding_funnel", "streaming_session_rollup"])
def test_a_replaced_file_is_read_whole(spark, scratch_dir, arrival_parts, job):
    fn, src = getattr(streams, job), f"{scratch_dir}/single"
    os.makedirs(src)
    pq.write_table(arrival_parts[0], f"{src}/event_log.parquet")
    fn(spark, src)
    pq.write_table(arrival_parts[1], f"{src}/.newer")
    os.replace(f"{src}/.newer", f"{src}/event_log.parquet")
    assert _sorted(fn(spark, src)) == _sorted(fn(spark, src, root=f"{scratch_dir}/anew"))
