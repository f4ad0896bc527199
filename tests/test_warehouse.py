"""CSV files loaded into catalogue tables: exact text, replacement by a second load, and the column profile."""

from __future__ import annotations

import csv

import pytest

from growthkit.plans import warehouse
from growthkit.sources import load_tables, read_csv_table
from growthkit.sources.schemas import PLAN_CHANGES

# Made-up rows for the test, with everything that a CSV field can hold.
TEXTS = ['plain', ' padded ', 'a "quoted" word', 'comma, and\nline break', 'two\r\nlines', 'back\\slash', '"', 'Élan 𝔘', 'nan', '\\"', '']


def write_file(path: str, texts: list[str], quoting=csv.QUOTE_MINIMAL) -> str:
    with open(path, "w", newline="") as out:
        lines = csv.writer(out, quoting=quoting, lineterminator="\n")
        lines.writerow(PLAN_CHANGES.fieldNames())
        lines.writerows([f"sub_{n}", text, "Lumen", "free", "pro", "2026-01-05", 20, "", "2026-01-05 10:00:00.000123"] for n, text in enumerate(texts))
    return path


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_loaded_text_is_exact_and_a_second_load_replaces_it(spark, scratch_dir, quoting):
    load = lambda texts, name: warehouse.load_csv_files(
        spark, {"plan_changes": write_file(f"{scratch_dir}/{name}.csv", texts, quoting)}, f"{scratch_dir}/loaded", "loaded_files")
    load(TEXTS, "first")
    rows = load_tables(spark, "loaded_files", fmt="table").plan_changes.orderBy("subscription_id").collect()
    assert {r.subscription_id: r.user_id for r in rows} == {f"sub_{n}": text or None for n, text in enumerate(TEXTS)}
    assert {(str(r.updated_at), r.revenue_usd, r.churn_date) for r in rows} == {("2026-01-05 10:00:00.000123", 20, None)}
    profile = {r.column_name: r[2:] for r in warehouse.profile_tables(load(TEXTS + TEXTS[:2], "second")).collect()}
    assert profile["user_id"] == (13, 12, 10, sum(map(len, TEXTS + TEXTS[:2])))
    assert profile["churn_date"] == (13, 0, 0, None) and profile["revenue_usd"] == (13, 13, 1, None)
    assert spark.table("loaded_files.plan_changes").count() == 13


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_many_tasks_read_one_file_with_line_breaks_in_fields(spark, scratch_dir, line_end):
    # Made-up texts for the test; the longest spans several of the stretches that tasks read.
    texts = [f"{text}{n}" for n in range(60) for text in TEXTS] + ['first "line",\n' * 300, "\n,\n" * 500, 'a"b']
    with open(f"{scratch_dir}/notes.csv", "w", newline="") as out:
        csv.writer(out, lineterminator=line_end).writerows([("id", "note"), *enumerate(texts)])
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for name in before:
            spark.conf.set(name, "1000")
        notes = read_csv_table(spark, f"{scratch_dir}/notes.csv")
        assert notes.rdd.getNumPartitions() > 10
        assert {int(r.id): r.note for r in notes.collect()} == dict(enumerate(texts)) and notes.count() == len(texts)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_an_empty_file_gives_an_empty_table(spark, scratch_dir):
    tables = warehouse.load_csv_files(spark, {"plan_changes": write_file(f"{scratch_dir}/none.csv", [])}, scratch_dir, "loaded_files")
    assert {r[2:] for r in warehouse.profile_tables(tables).collect()} == {(0, 0, 0, 0), (0, 0, 0, None)}


def test_a_failed_load_and_tables_of_others_change_nothing(spark, scratch_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS kept_tables")
    spark.range(3).write.mode("overwrite").saveAsTable("kept_tables.plan_changes")
    file = write_file(f"{scratch_dir}/one.csv", TEXTS)
    with pytest.raises(ValueError):
        warehouse.load_csv_files(spark, {"plan_changes": file}, scratch_dir, "kept_tables")
    assert spark.table("kept_tables.plan_changes").count() == 3
    warehouse.load_csv_files(spark, {"plan_changes": file}, scratch_dir, "loaded_files")
    with pytest.raises(Exception):
        warehouse.load_csv_files(spark, {"plan_changes": write_file(f"{scratch_dir}/two.csv", []), "accounts": f"{scratch_dir}/missing.csv"}, scratch_dir, "loaded_files")
    assert spark.table("loaded_files.plan_changes").count() == len(TEXTS)
