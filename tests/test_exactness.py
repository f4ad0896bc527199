"""Values at the edges of rounding, white space, number text and CSV quoting. All rows are made up for the tests."""

from __future__ import annotations

import csv
import glob

from pyspark.sql import functions as F

from growthkit.functions.exprs import is_blank
from growthkit.functions.properties import parse_properties
from growthkit.operators import features, reporting, revenue
from growthkit.sources import load_tables
from growthkit.sources.tables import read_csv_table, write_csv_table


def test_means_round_ties_away_from_zero_on_any_partitioning(spark, sf001):
    t = load_tables(spark, sf001)
    some = t.users().filter("product = 'Lumen' and segment = 'power_user'").orderBy("user_id").limit(36).cache()
    session = t.user_sessions.filter("session_type = 'active'").limit(1)
    sessions = (some.select("user_id").crossJoin(session.drop("user_id")).withColumn("duration_seconds", F.lit(63).cast("long"))
                .withColumn("session_id", F.concat(F.lit("s_"), "user_id")).withColumn("product", F.lit("Lumen")).cache())
    for parts in (1, 5, 7):
        spread = sessions.repartition(parts)
        assert {r.avg_session_minutes for r in features.segment_profile(some, spread).collect()} == {1.1}
        assert [r.avg_session_mins for r in reporting.executive_kpis(some, spread, t.subscriptions()).collect()] == [1.1]


def test_properties_keep_numbers_as_written_and_reject_trailing_text(spark):
    long = "it's 5: " * 2000
    bags = ["{'a': 1.50, 'b': 1e3, 'c': -7}", "{'a': 1} junk", '{"a": "x 12, y: 3", "b": "' + long + '"}', "{'a': true, 'b': ''}", "{}", "{'a': {'b': 1}}x", None]
    rows = spark.createDataFrame(list(enumerate(bags)), "n int, text string").select("n", parse_properties("text").alias("p"))
    got = {r.n: r.p for r in rows.collect()}
    assert got == {0: {"a": "1.50", "b": "1e3", "c": "-7"}, 1: None, 2: {"a": "x 12, y: 3", "b": long}, 3: {"a": "true", "b": ""}, 4: {}, 5: None, 6: None}


def test_every_kind_of_white_space_is_blank(spark):
    rows = spark.createDataFrame([("\t",), ("\n ",), ("",), (None,), (" a\n",)], "x string")
    assert [r[0] for r in rows.select(is_blank("x")).collect()] == [True, True, True, True, False]


def test_csv_is_read_by_other_readers(spark, scratch_dir):
    rows = [("1", 'say "hi", then\nleave'), ("2", "{'a': \"b\"}"), ("3", "plain")]
    write_csv_table(spark.createDataFrame(rows, "id string, note string").coalesce(1), f"{scratch_dir}/t")
    with open(glob.glob(f"{scratch_dir}/t/part-*.csv")[0], newline="") as lines:
        assert [tuple(r) for r in csv.reader(lines)] == [("id", "note"), *rows]
    assert sorted(map(tuple, read_csv_table(spark, f"{scratch_dir}/t").collect())) == rows


def test_revenue_cohorts_leave_out_subscriptions_that_start_later(spark, sf001):
    t = load_tables(spark, sf001)
    later = t.subscriptions().withColumn("change_date", F.lit("2026-07-03").cast("date"))
    assert revenue.revenue_cohorts(t.users(), later).count() == 0
