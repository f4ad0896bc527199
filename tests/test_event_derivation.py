"""Derived events: lifecycle and session expansion against a brute force."""

from __future__ import annotations

import datetime as dt
import json

from growthkit.operators import events
from growthkit.sources import load_tables


def _brute_session_events(sessions, users):
    platform = users.drop_duplicates("user_id").set_index("user_id").platform
    out = []
    for s in sessions.drop_duplicates("session_id").itertuples():
        if s.session_type != "active":
            continue
        start = s.session_start
        plat = platform.get(s.user_id)
        plat = None if plat is None or plat != plat else plat
        out.append((s.session_id, "session_started", start,
                    {k: v for k, v in {"days_since_signup": s.days_since_signup, "platform": plat}.items()
                     if v is not None}))
        for i in range(1, s.message_count + 1):
            fu = (s.features_used if s.features_used == s.features_used else None) if i == 2 else ""
            props = {"turn_number": i}
            if fu is not None:
                props["feature_used"] = fu
            out.append((s.session_id, "message_sent", start + dt.timedelta(seconds=30 * (i - 1)), props))
        if s.features_used == s.features_used and s.features_used:
            out.append((s.session_id, "feature_used", start + dt.timedelta(seconds=60),
                        {"feature_name": s.features_used}))
        out.append((s.session_id, "session_ended", start + dt.timedelta(seconds=int(s.duration_seconds)),
                    {"duration_seconds": s.duration_seconds, "messages_in_session": s.message_count}))
    return out


def _key(rows):
    return sorted((a, b, c, json.dumps(d, sort_keys=True)) for a, b, c, d in rows)


def test_session_events(spark, odd):
    t = load_tables(spark, odd)
    got = events.session_events(t.user_sessions, t.users()).collect()
    want = _brute_session_events(t.user_sessions.toPandas(), t.accounts.toPandas())
    have = [(r.session_id, r.event_name, r.event_timestamp, json.loads(r.properties)) for r in got]
    assert _key(have) == _key(want)


def test_lifecycle_events(spark, odd):
    t = load_tables(spark, odd)
    got = events.lifecycle_events(t.users(), t.onboarding_marks).collect()
    users = t.accounts.toPandas().drop_duplicates("user_id").set_index("user_id")
    want = []
    for m in t.onboarding_marks.toPandas().itertuples():
        if m.user_id not in users.index:
            continue
        u = users.loc[m.user_id]

        def clean(d):
            return {k: v for k, v in d.items() if v is not None and v == v}
        want.append((m.user_id, "account_created", m.signup_at, clean(
            {"signup_source": u.signup_source, "plan_type": u.plan_type, "country": u.country,
             "platform": u.platform, "ab_variant": u.ab_variant})))
        if m.profile_setup_at == m.profile_setup_at and m.profile_setup_at is not None:
            want.append((m.user_id, "onboarding_step_completed", m.profile_setup_at,
                         clean({"step_name": "profile_setup", "step_number": 1, "ab_variant": u.ab_variant})))
        if m.first_message_at == m.first_message_at and m.first_message_at is not None:
            want.append((m.user_id, "onboarding_step_completed", m.first_message_at,
                         clean({"step_name": "first_message", "step_number": 2, "ab_variant": u.ab_variant})))
            want.append((m.user_id, "message_sent", m.first_message_at,
                         clean({"turn_number": 1, "ab_variant": u.ab_variant})))
    have = [(r.user_id, r.event_name, r.event_timestamp, json.loads(r.properties)) for r in got]
    assert _key(have) == _key(want)


def test_event_log_ids_are_unique_and_stable(spark, odd):
    t = load_tables(spark, odd)
    first = events.build_event_log(t.users(), t.onboarding_marks, t.user_sessions)
    again = events.build_event_log(t.users(), t.onboarding_marks, t.user_sessions.repartition(7))
    assert first.count() == first.select("event_id").distinct().count()
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
