"""Every analysis that has a DuckDB statement returns the same rows as it."""

from __future__ import annotations

import pytest

from growthkit import operators, plans
from growthkit.plans import jobs, suites
from growthkit.operators import reporting
from growthkit.sources import load_tables
from tests.compare import assert_same_rows

STATEMENTS = operators.sql_statements()
JOB_STATEMENTS = plans.sql_statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_matches_sql(spark, request, dataset, name):
    location = request.getfixturevalue(dataset)
    assert_same_rows(getattr(jobs, name)(spark, location), location, STATEMENTS[name])


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_incremental_activity_matches_a_full_recompute(spark, request, scratch_dir, dataset):
    location = request.getfixturevalue(dataset)
    got = suites.incremental_daily_activity(spark, location, scratch_dir)
    assert_same_rows(got, location, JOB_STATEMENTS["incremental_daily_activity"])


@pytest.mark.parametrize("grain", ["day", "week", "month"])
def test_signups_over_any_grain_sum_to_users(spark, sf001, grain):
    users = load_tables(spark, sf001).users()
    got = reporting.signups_over_time(users, grain)
    totals = {r.product: r["sum(signups)"] for r in got.groupBy("product").sum("signups").collect()}
    assert totals == {r.product: r["count"] for r in users.groupBy("product").count().collect()}
    if grain == "week":
        assert all(r.period_start.weekday() == 6 for r in got.collect())
    if grain == "month":
        assert all(r.period_start.day == 1 for r in got.collect())
