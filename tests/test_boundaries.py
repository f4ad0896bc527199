"""Hand-computed cases at the edges of each definition, on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest

from growthkit.operators import experiments, funnels, retention, revenue
from growthkit.sources.schemas import ACCOUNTS, EVENT_LOG, PLAN_CHANGES, USER_SESSIONS

D0 = dt.date(2026, 1, 4)  # a Sunday


def _user(uid, product="Lumen", signup=D0, activated=True, d7=False, d30=False, arm="control", seg="casual_explorer"):
    return (uid, product, signup, "free", "US", "web", "direct", arm, seg, activated, d7, d30)


def _session(sid, uid, day, kind="active", product="Lumen", messages=2, duration=120, feature=None):
    start = dt.datetime.combine(day, dt.time(10, 0))
    return (sid, uid, product, day, start, duration, messages, feature, kind, 0)


def _days(n):
    return D0 + dt.timedelta(days=n)


def test_retention_windows_overlap_and_use_first_active_day(spark):
    users = spark.createDataFrame([_user("a"), _user("b"), _user("c"), _user("d", activated=False)], ACCOUNTS)
    sessions = spark.createDataFrame([
        _session("s1", "a", _days(3)), _session("s2", "a", _days(5)),     # day 0 = day 3; offset 2
        _session("s3", "b", _days(0), kind="bounce"), _session("s4", "b", _days(10)),
        _session("s5", "b", _days(41)),                                  # offset 31, the last d30 day
        _session("s6", "b", _days(41)),                                  # same day twice
        _session("s7", "x", _days(1)), _session("s8", "x", _days(2)),     # unknown user
    ], USER_SESSIONS)
    r = retention.n_day_retention(users, sessions).collect()[0]
    assert r.cohort_size == 3                       # c has no session but counts; d is not activated
    assert (r.returned_d1, r.returned_d3, r.returned_d30) == (1, 1, 1)
    assert r.d1_retention_pct == 33.3 and r.d7_retention_pct == 0.0


def test_churn_thresholds(spark):
    as_of = dt.date(2026, 4, 30)
    users = spark.createDataFrame([_user(u) for u in "abcde"], ACCOUNTS)
    s = spark.createDataFrame([
        _session("s1", "a", as_of - dt.timedelta(days=13)), _session("s2", "b", as_of - dt.timedelta(days=14)),
        _session("s3", "c", as_of - dt.timedelta(days=29)), _session("s4", "d", as_of - dt.timedelta(days=30)),
        _session("s5", "e", as_of - dt.timedelta(days=30), kind="bounce")], USER_SESSIONS)
    got = {r.churn_status: r.user_count for r in retention.churn_status(users, s, as_of).collect()}
    assert got == {"active": 1, "at_risk": 2, "churned": 1, "never_activated": 1}


def test_weeks_start_on_sunday(spark):
    users = spark.createDataFrame([_user("a", signup=_days(6)), _user("b", signup=_days(7))], ACCOUNTS)  # Sat, Sun
    s = spark.createDataFrame([_session("s1", "a", _days(7)), _session("s2", "b", _days(13))], USER_SESSIONS)
    got = {(r.cohort_week, r.weeks_since_signup) for r in retention.cohort_retention(users, s).collect()}
    assert got == {(D0, 1), (_days(7), 0)}


def test_upgrade_buckets_include_negative_and_unknown_days(spark):
    users = spark.createDataFrame([_user(u) for u in "abcde"], ACCOUNTS)
    ts = dt.datetime(2026, 3, 1)
    subs = spark.createDataFrame([
        ("s1", "a", "Lumen", "free", "pro", _days(-2), 20, None, ts), ("s2", "b", "Lumen", "free", "pro", _days(3), 20, None, ts),
        ("s3", "c", "Lumen", "free", "team", _days(4), 35, None, ts), ("s4", "d", "Lumen", "free", "pro", _days(15), None, None, ts),
        ("s5", "e", "Lumen", "pro", "team", _days(8), 35, None, ts)], PLAN_CHANGES)
    got = {r.upgrade_window: (r.upgrades, r.total_revenue_usd) for r in revenue.upgrade_timing(users, subs).collect()}
    assert got == {"0-3 days": (2, 40), "4-7 days": (1, 35), "15+ days": (1, None)}


def test_z_test_with_a_missing_arm(spark):
    users = spark.createDataFrame([_user("a"), _user("b", activated=False)], ACCOUNTS)
    r = experiments.ab_z_test(users).collect()[0]
    assert r.n_treatment is None and r.z_score is None
    assert r.significance_at_95pct == experiments.NOT_SIGNIFICANT == r.significance_at_99pct
    assert r.control_activation_pct == 50.0


@pytest.mark.parametrize("pc,pt,expected", [((300, 700), (330, 670), "NOT"), ((300, 700), (400, 600), "SIG")])
def test_z_test_label(spark, pc, pt, expected):
    rows = ([_user(f"c{i}", activated=i < pc[0]) for i in range(sum(pc))]
            + [_user(f"t{i}", activated=i < pt[0], arm="treatment") for i in range(sum(pt))])
    r = experiments.ab_z_test(spark.createDataFrame(rows, ACCOUNTS)).collect()[0]
    assert r.significance_at_95pct.startswith(expected)


def test_event_funnel_counts_equal_times_as_in_order(spark):
    t = dt.datetime(2026, 1, 5, 9, 0, 0)
    later = t + dt.timedelta(minutes=5)
    ev = spark.createDataFrame([
        ("e1", "a", "Lumen", "account_created", t, None, "{}", t),
        ("e2", "a", "Lumen", "session_started", t, "s", "{}", t),          # same time counts
        ("e3", "a", "Lumen", "feature_used", t, "s", "{}", t),
        ("e4", "b", "Lumen", "session_started", t, "s", "{}", t),          # before its signup event
        ("e5", "b", "Lumen", "account_created", later, None, "{}", later),
        ("e6", "c", "Quill", "feature_used", t, "s", "{}", t),
    ], EVENT_LOG)
    got = {(r.product, r.step_number): r.users for r in funnels.event_funnel(ev).collect()}
    assert got == {("Lumen", 1): 2, ("Lumen", 2): 1, ("Lumen", 3): 1, ("Quill", 1): 0, ("Quill", 2): 0, ("Quill", 3): 0}


def test_rolling_users_match_a_direct_count(spark):
    sessions = spark.createDataFrame(
        [_session(f"s{i}", u, _days(d)) for i, (u, d) in enumerate(
            [("a", 0), ("a", 5), ("b", 2), ("a", 40), ("c", 27), ("c", 28), ("b", 60)])], USER_SESSIONS)
    got = {r.activity_date: r.rolling_active_users for r in retention.rolling_active_users(sessions).collect()}
    active = [("a", 0), ("a", 5), ("b", 2), ("a", 40), ("c", 27), ("c", 28), ("b", 60)]
    for day in range(0, 61):
        want = len({u for u, d in active if day - 27 <= d <= day})
        assert got[_days(day)] == want, day
