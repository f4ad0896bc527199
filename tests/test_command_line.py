"""The command-line runner finds the jobs and writes a job's result."""

from __future__ import annotations

from growthkit.__main__ import available_jobs, main


def test_lists_the_jobs():
    names = available_jobs()
    assert {"n_day_retention", "load_accounts", "analysis_suite_refresh", "streaming_event_ingest"} <= set(names)


def test_runs_a_job_and_writes_it(spark, scratch_dir, sf001):
    out = f"{scratch_dir}/retention"
    assert main(["n_day_retention", sf001, "--out", out]) == 0
    written = spark.read.parquet(out)
    from growthkit.plans import jobs
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, jobs.n_day_retention(spark, sf001).collect()))
