"""Refresh and upload jobs: what they write is what the operators return."""

from __future__ import annotations

import json

from growthkit.operators import export
from growthkit.plans import jobs, suites
from growthkit.sources import load_tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def test_dashboard_refresh_writes_every_dataset(spark, scratch_dir, sf001):
    summary = {r.result: r for r in suites.dashboard_refresh(spark, sf001, scratch_dir).collect()}
    assert set(summary) == {"kpi_scorecards", "users_by_product", "flag_rates_by_product", "signups_over_time",
                            "retention_by_segment", "users_by_country", "event_funnel", "retention_curve",
                            "feature_breakdown"}
    for name in ("event_funnel", "users_by_country", "kpi_scorecards"):
        written = spark.read.parquet(summary[name].path)
        assert summary[name].rows == written.count()
        assert _rows(written) == _rows(getattr(jobs, name)(spark, sf001))


def test_analysis_suite_refresh_writes_eighteen_tables(spark, scratch_dir, sf001):
    summary = {r.result: r for r in suites.analysis_suite_refresh(spark, sf001, scratch_dir).collect()}
    assert len(summary) == 18
    assert all(r.rows == spark.read.parquet(r.path).count() for r in summary.values())
    # The clean tables change nothing for analyses that read only accounts.
    assert _rows(spark.read.parquet(summary["ab_z_test"].path)) == _rows(jobs.ab_z_test(spark, sf001))


def test_export_upload_ledger(spark, scratch_dir, sf001):
    def refuse_large(batch: str) -> int:
        # A made-up collector for the test: it refuses batches of more than 1,000 events.
        return 413 if len(json.loads(batch)) > 1000 else 200

    ledger = suites.export_events_upload(spark, sf001, sender=refuse_large, size=1500, pause=0.0,
                                         root=scratch_dir).collect()[0]
    rows = load_tables(spark, sf001).export_rows
    batches = export.batch_payloads(export.event_payloads(rows, 1777593600), 1500).collect()
    refused = sum(b.n_events for b in batches if b.n_events > 1000)
    assert (ledger.batches, ledger.sent_events + ledger.failed_events) == (len(batches), rows.count())
    assert ledger.failed_events == refused
