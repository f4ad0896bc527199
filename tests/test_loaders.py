"""Loaders: validation, quarantine, one row per key, reruns and merge laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthkit.functions.properties import parse_properties
from growthkit.plans import loaders, storage
from growthkit.sources import read_csv_table
from growthkit.sources.schemas import ACCOUNTS, EVENT_LOG, PLAN_CHANGES, USER_SESSIONS


def _accounts(spark, rows):
    return spark.createDataFrame(rows, ACCOUNTS)


def test_accounts_rules_and_conflicts(spark):
    # Made-up accounts for the test, each broken in one way.
    d = dt.date(2026, 1, 5)
    base = ("u_1", "Lumen", d, "free", " us", None, None, "control", "casual_explorer", True, True, False)
    rows = [
        base, base,                                                              # exact repeat collapses
        ("u_2", "Lumen", d, "free", "US", "web", "direct", "control", "power_user", False, True, False),  # d7 w/o act
        ("u_3", "Quill", d, "pro", "US", "web", "direct", "treatment", "power_user", True, False, True),  # d30 w/o d7
        ("u_4", "Quill", d, "pro", "US", "web", "direct", "treatment", "power_user", True, True, True),
        ("u_4", "Orbit", d, "pro", "US", "web", "direct", "treatment", "power_user", True, True, True),   # conflict
        ("  ", "Orbit", d, "pro", "US", "web", "direct", "treatment", "power_user", True, True, True),    # blank id
        ("u_5", "Orbit", None, "pro", "US", "web", "direct", "treatment", "power_user", True, True, True),  # no date
        ("u_6", "Orbit", d, "pro", "US", "web", "direct", "treatment", "power_user", None, True, True),   # null flag
    ]
    out = loaders.validate_accounts(_accounts(spark, rows))
    clean = out.clean.collect()
    assert [r.user_id for r in clean] == ["u_1"]
    assert clean[0].country == " us" and clean[0].platform is None  # kept exactly as stored
    reasons = {(r.user_id, r.reason) for r in out.quarantine.collect()}
    assert reasons == {("u_2", "d7_without_activation"), ("u_3", "d30_without_d7"), ("u_4", "conflicting_versions"),
                       ("  ", "missing_user_id"), ("u_5", "missing_signup_date"), ("u_6", "missing_flag")}


def test_sessions_normalise_and_validate(spark):
    ts = dt.datetime(2026, 1, 5, 10, 0, 0)
    good = ("s_1", "u_1", "Lumen", ts.date(), ts, 60, 2, "  ", "active", 3)
    rows = [good, ("s_1", "u_1", "Lumen", ts.date(), ts, 60, 2, "", "active", 3),  # same after normalising
            ("s_2", "u_9", "Lumen", ts.date(), ts, 60, 2, "memory", "active", 3),  # unknown user is kept
            ("s_3", "u_1", "Lumen", dt.date(2026, 1, 6), ts, 60, 2, None, "active", 3),
            ("s_4", "u_1", "Lumen", ts.date(), ts, -1, 2, None, "active", 3),
            ("s_5", "u_1", "Lumen", ts.date(), ts, 60, 2, None, "other", 3)]
    out = loaders.validate_sessions(spark.createDataFrame(rows, USER_SESSIONS))
    clean = {r.session_id: r for r in out.clean.collect()}
    assert set(clean) == {"s_1", "s_2"} and clean["s_1"].features_used is None
    assert {(r.session_id, r.reason) for r in out.quarantine.collect()} == {
        ("s_3", "session_date_mismatch"), ("s_4", "bad_duration"), ("s_5", "unknown_session_type")}


def test_events_parse_dedupe_and_quarantine(spark):
    # Made-up events for the test, including deliberately unreadable property text.
    t0 = dt.datetime(2026, 1, 5, 10, 0, 0)
    later = t0 + dt.timedelta(hours=2)
    rows = [("e_1", "u_1", "Lumen", "message_sent", t0, "", "{'turn_number': 2, 'feature_used': ''}", later),
            ("e_1", "u_1", "Lumen", "message_sent", t0, "", "{'turn_number': 2, 'feature_used': ''}", t0),
            ("e_2", "u_1", "Lumen", "message_sent", t0, "s_1", '{"turn_number": 2, "feature_used": ""}', t0),
            ("e_3", "u_1", "Lumen", "message_sent", t0, "s_1", "{'a': {'nested': 1}}", t0),
            ("e_4", "u_1", "Lumen", "message_sent", t0, "s_1", "{'a': True}", t0),
            ("e_5", None, "Lumen", "message_sent", t0, "s_1", "{}", t0)]
    out = loaders.validate_events(spark.createDataFrame(rows, EVENT_LOG))
    clean = {r.event_id: r for r in out.clean.collect()}
    assert set(clean) == {"e_1", "e_2"}
    assert clean["e_1"].received_at == t0 and clean["e_1"].session_id is None
    assert clean["e_1"].properties == clean["e_2"].properties == {"turn_number": "2", "feature_used": ""}
    assert {(r.event_id, r.reason) for r in out.quarantine.collect()} == {
        ("e_3", "unreadable_properties"), ("e_4", "unreadable_properties"), ("e_5", "missing_user_id")}


def _versions(spark):
    d, ts = dt.date(2026, 1, 5), dt.datetime(2026, 1, 5)
    day = dt.timedelta(days=1)
    return spark.createDataFrame([
        ("sub_1", "u_1", "Lumen", "free", "pro", d, 20, None, ts),
        ("sub_1", "u_1", "Lumen", "free", "pro", d, 20, d + 40 * day, ts + 40 * day),   # cancellation wins
        ("sub_2", "u_2", "Lumen", "free", "team", d, 35, None, ts),
        ("sub_2", "u_2", "Lumen", "free", "team", d, 35, None, ts),                      # exact repeat
        ("sub_3", "u_3", "Quill", "free", "pro", d, None, None, ts),                      # null revenue
        ("sub_4", "u_4", "Quill", "free", "pro", d, 20, None, ts),
        ("sub_4", "u_4", "Quill", "free", "pro", d, 20, d - day, ts + day),               # newest is invalid
    ], PLAN_CHANGES)


def test_merge_newest_wins_and_is_order_free(spark):
    rows = _versions(spark)
    whole = loaders.merge_versions(None, rows)
    parts = rows.randomSplit([0.5, 0.5], seed=3)
    step = loaders.merge_versions(loaders.merge_versions(None, parts[1]), parts[0])
    again = loaders.merge_versions(whole, rows)
    key = sorted(tuple(r) for r in whole.collect())
    assert key == sorted(tuple(r) for r in step.collect()) == sorted(tuple(r) for r in again.collect())
    out = loaders.validate_subscriptions(whole)
    clean = {r.subscription_id: r for r in out.clean.collect()}
    assert set(clean) == {"sub_1", "sub_2"} and clean["sub_1"].churn_date is not None
    assert {(r.subscription_id, r.reason) for r in out.quarantine.collect()} == {
        ("sub_3", "bad_revenue"), ("sub_4", "churn_before_change")}


def test_loaders_publish_and_rerun(spark, scratch_dir, odd):
    raw = spark.read.parquet(f"{odd}/accounts.parquet")
    first = loaders.load_accounts(spark, odd, f"{scratch_dir}/users")
    second = loaders.load_accounts(spark, odd, f"{scratch_dir}/users")
    assert first.count() == first.select("user_id").distinct().count()
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
    quarantined = loaders.validate_accounts(raw).quarantine.select("user_id")
    covered = first.select("user_id").union(quarantined).distinct().count()
    assert covered == raw.select("user_id").distinct().count()


def test_merge_plan_changes_job_is_idempotent(spark, scratch_dir, sf001):
    target = f"{scratch_dir}/subs"
    first = sorted(map(tuple, loaders.merge_plan_changes(spark, sf001, target).collect()))
    second = sorted(map(tuple, loaders.merge_plan_changes(spark, sf001, target).collect()))
    assert first == second
    assert len(first) == len({r[0] for r in first})


def test_csv_round_trip(spark, scratch_dir, sf001):
    counts = {r.table_name: r.rows for r in loaders.write_csv_tables(spark, sf001, scratch_dir).collect()}
    users = loaders.load_accounts(spark, sf001, f"{scratch_dir}/check-users")
    assert counts["users"] == users.count()
    back = read_csv_table(spark, loaders.csv_folder(spark, scratch_dir, "users"), "accounts")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, users.collect()))
    no_version = T.StructType([f for f in PLAN_CHANGES.fields if f.name != "updated_at"])
    subs = read_csv_table(spark, loaders.csv_folder(spark, scratch_dir, "subscriptions"), schema=no_version)
    assert subs.count() == counts["subscriptions"]


def test_csv_round_trip_of_sessions_and_events(spark, scratch_dir, odd):
    from pyspark.sql import functions as F

    from growthkit.sources.schemas import USER_SESSIONS

    loaders.write_csv_tables(spark, odd, scratch_dir)
    sessions = loaders.load_sessions(spark, odd, f"{scratch_dir}/check-sessions")
    back = read_csv_table(spark, loaders.csv_folder(spark, scratch_dir, "sessions"), schema=USER_SESSIONS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, sessions.collect()), key=str)
    events = loaders.load_event_log(spark, odd, f"{scratch_dir}/check-events")
    schema = T.StructType([f if f.name != "properties" else T.StructField("properties", T.StringType())
                           for f in events.schema.fields])
    back_events = read_csv_table(spark, loaders.csv_folder(spark, scratch_dir, "events"), schema=schema)

    def whole_seconds(df):
        return df.select("event_id", F.date_trunc("second", "event_timestamp").alias("t"),
                         F.date_trunc("second", "received_at").alias("r"))
    assert sorted(map(tuple, whole_seconds(back_events).collect())) == \
        sorted(map(tuple, whole_seconds(events).collect()))
    parsed = back_events.select("event_id", F.from_json("properties", "map<string,string>").alias("p"))
    want = {r.event_id: r.properties for r in events.select("event_id", "properties").collect()}
    assert all(want[r.event_id] == r.p for r in parsed.collect())


def test_csv_tables_are_replaced_by_a_second_run(spark, scratch_dir, odd, sf001):
    """Readers see the new tables only, all at once, and the files of the first run stay."""
    part = f"{scratch_dir}/part"
    for name in ("accounts", "user_sessions", "event_log", "plan_changes"):
        spark.read.parquet(f"{odd}/{name}.parquet").filter("user_id < 'u_0000000300'").write.parquet(f"{part}/{name}.parquet")
    first = {r.table_name: r.rows for r in loaders.write_csv_tables(spark, part, scratch_dir).collect()}
    before = loaders.csv_folder(spark, scratch_dir, "users")
    second = {r.table_name: r.rows for r in loaders.write_csv_tables(spark, sf001, scratch_dir).collect()}
    after = loaders.csv_folder(spark, scratch_dir, "users")
    assert first["users"] < second["users"] and before != after
    assert read_csv_table(spark, after, "accounts").count() == second["users"]
    assert read_csv_table(spark, before, "accounts").count() == first["users"]


def test_a_file_that_names_no_snapshot_stays_as_it_is(spark, scratch_dir):
    with open(f"{scratch_dir}/CURRENT", "w") as out:
        out.write("notes of someone else")
    with pytest.raises(FileExistsError):
        storage.point_to(spark, scratch_dir, f"{scratch_dir}/snapshot=1")
    with open(f"{scratch_dir}/CURRENT") as kept:
        assert kept.read() == "notes of someone else"


def test_properties_are_parsed_once_for_a_checked_event(spark):
    rows = spark.range(1).select(F.concat(F.lit("{'a': "), "id", F.lit("}")).alias("text")).select(parse_properties("text").alias("bag"))
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_json(") <= 1
    assert rows.head().bag == {"a": "0"}


def test_written_csv_files_are_counted_by_many_tasks(spark, sf001, scratch_dir):
    counts = {r.table_name: r.rows for r in loaders.write_csv_tables(spark, sf001, scratch_dir).collect()}
    folder, before = loaders.csv_folder(spark, scratch_dir, "events"), spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
        events = read_csv_table(spark, folder)
        assert events.rdd.getNumPartitions() > len(events.inputFiles()) and events.count() == counts["events"]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
