"""Paths that only matter at scale give the same answers: joins with a hot
key, approximate percentiles, incremental refreshes, and plan shapes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from growthkit.operators import experiments, funnels
from growthkit.operators import sql_statements
from growthkit.plans import jobs, suites
from growthkit.sources import load_tables
from tests.compare import TABLES, assert_same_rows


def test_event_funnel_matches_sql_when_one_user_owns_half_of_the_events(spark, odd, scratch_dir):
    log = load_tables(spark, odd).event_log
    half = log.withColumn("user_id", F.when(F.crc32("event_id") % 2 == 0, "u_0000000000").otherwise(F.col("user_id")))
    half.toPandas().to_parquet(f"{scratch_dir}/event_log.parquet")
    for name in TABLES:
        if name != "event_log":
            os.symlink(os.path.join(odd, f"{name}.parquet"), f"{scratch_dir}/{name}.parquet")
    assert_same_rows(funnels.event_funnel(half), scratch_dir, sql_statements()["event_funnel"])


def test_event_funnel_reads_the_log_once_for_any_number_of_steps(spark, odd):
    steps = ["account_created", "session_started", "message_sent", "message_sent", "feature_used"]
    plan = funnels.event_funnel(load_tables(spark, odd).event_log, steps)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_approximate_percentiles_are_close(spark, sf001):
    t = load_tables(spark, sf001)
    approx = {(r.product, r.ab_variant): r for r in funnels.time_to_activate(t.users(), t.event_log).collect()}
    exact = {(r.product, r.ab_variant): r for r in
             funnels.time_to_activate(t.users(), t.event_log, exact=True).collect()}
    assert approx.keys() == exact.keys()
    for k, a in approx.items():
        e = exact[k]
        assert (a.activated_users, a.avg_minutes, a.activated_within_5min) == \
            (e.activated_users, e.avg_minutes, e.activated_within_5min)
        assert a.median_minutes == e.median_minutes and a.p75_minutes == e.p75_minutes


def test_incremental_refresh_equals_full_run(spark, scratch_dir, odd, sf001):
    root = f"{scratch_dir}/daily"
    suites.incremental_daily_activity(spark, sf001, root, refresh_id=1)
    once = suites.incremental_daily_activity(spark, odd, root, refresh_id=2)
    again = suites.incremental_daily_activity(spark, odd, root, refresh_id=3)
    full = suites.incremental_daily_activity(spark, odd, f"{scratch_dir}/full", refresh_id=1)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, full.collect()))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, full.collect()))
    changed = spark.read.parquet(f"{root}/digests").filter(F.col("refresh_id") == 3).count()
    assert changed == 0


def test_assign_weighted_respects_weights(spark, sf001):
    t = load_tables(spark, sf001)
    w = spark.createDataFrame([("arm", 1, "a", 2.0), ("arm", 2, "zero", 0.0), ("arm", 3, "b", 6.0)],
                              "dimension string, position int, value string, weight double")
    got = experiments.assign_weighted(t.accounts, w, dimension="arm", salt="s")
    counts = {r.assigned_value: r["count"] for r in got.groupBy("assigned_value").count().collect()}
    assert "zero" not in counts and None not in counts
    n = sum(counts.values())
    assert n == t.accounts.select("user_id").distinct().count()
    assert abs(counts["a"] / n - 0.25) < 0.06
    again = experiments.assign_weighted(t.accounts.repartition(3), w, dimension="arm", salt="s")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, again.collect()))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
              and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__)
WRITERS = {"deliver_batches", "build_event_log"}
ERROR_FUNCTION = {"experiment_subgroup_effects"}  # Spark has none, so one small pandas function runs on the final rows
MODELS = {"power_user_model", "d30_retention_model", "behavior_segment_clusters"}


@pytest.mark.parametrize("name", [n for n in JOBS if n not in MODELS | ERROR_FUNCTION])
def test_plans_have_no_cartesian_product_or_row_python(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plan has {bad}"
    assert "MapInPandas" not in plan


@pytest.mark.parametrize("name", [n for n in JOBS if n not in MODELS | WRITERS])
def test_plans_have_no_expand(spark, sf001, name):
    assert "Expand" not in _plan(getattr(jobs, name)(spark, sf001))


def test_event_name_filter_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.onboarding_funnel(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "event_name" in line]
    assert scans and all("EqualTo(event_name,onboarding_step_completed)" in line.split("PushedFilters:")[1]
                         for line in scans)


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.dau_mau(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<user_id:string,product:string,session_date:date,session_type:string>" in scan


@pytest.mark.parametrize("name, columns", [
    ("ab_guardrails", {"session_id", "user_id", "session_date", "duration_seconds", "message_count", "features_used", "session_type"}),
    ("feature_adoption", {"session_id", "user_id", "product", "features_used", "session_type"}),
    ("kpi_scorecards", {"user_id", "activated", "d7_retained", "d30_retained"})])
def test_distinct_rows_hold_only_needed_columns(spark, sf001, name, columns):
    scans = [line for line in _plan(getattr(jobs, name)(spark, sf001)).splitlines() if "FileScan parquet" in line]
    scan = next(line for line in scans if "session_id" in line or name == "kpi_scorecards")
    assert {c.split("#")[0] for c in scan.split("parquet [")[1].split("]")[0].split(",")} <= columns


def test_suite_results_equal_the_single_analyses(spark, sf001):
    t = load_tables(spark, sf001)
    users, sessions, events, subs = t.users(), t.user_sessions, t.event_log, t.subscriptions()
    suite = suites.analysis_suite(users, sessions, events, subs)
    assert len(suite) == 18
    for name in ("churn_status", "feature_retention", "segment_profile", "ab_secondary_metrics", "n_day_retention"):
        direct = getattr(jobs, name)(spark, sf001)
        assert sorted(map(tuple, suite[name].collect())) == sorted(map(tuple, direct.collect())), name


def test_first_arrival_dedup_limits_each_group_before_the_shuffle(spark, sf001):
    from growthkit.sources.canonical import latest_subscriptions, unique_events
    t = load_tables(spark, sf001)
    for df in (unique_events(t.event_log), latest_subscriptions(t.plan_changes)):
        lines = [line for line in _plan(df).splitlines() if "WindowGroupLimit" in line or "Exchange" in line]
        kinds = ["partial" if "Partial" in line else "final" if "Final" in line else "exchange" for line in lines]
        assert kinds[-2:] == ["exchange", "partial"], lines


def test_incremental_refresh_drops_a_date_whose_rows_vanished(spark, scratch_dir, odd):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    src = f"{scratch_dir}/src"
    os.makedirs(src)
    tables = {name: pq.read_table(f"{odd}/{name}.parquet").to_pandas() for name in ("accounts", "user_sessions")}
    for name, pdf in tables.items():
        pq.write_table(pa.Table.from_pandas(pdf, preserve_index=False), f"{src}/{name}.parquet")
    root = f"{scratch_dir}/daily"
    first = suites.incremental_daily_activity(spark, src, root, refresh_id=1)
    day = first.orderBy("activity_date").first().activity_date
    kept = {"accounts": tables["accounts"][tables["accounts"].signup_date != day],
            "user_sessions": tables["user_sessions"][tables["user_sessions"].session_date != day]}
    for name, pdf in kept.items():
        pq.write_table(pa.Table.from_pandas(pdf, preserve_index=False), f"{src}/{name}.parquet")
    after = suites.incremental_daily_activity(spark, src, root, refresh_id=2)
    full = suites.incremental_daily_activity(spark, src, f"{scratch_dir}/full", refresh_id=1)
    assert day not in {r.activity_date for r in after.collect()}
    assert sorted(map(tuple, after.collect())) == sorted(map(tuple, full.collect()))
