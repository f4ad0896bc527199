"""Boilerplate removal leaves ordinary language and code alone."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from growthkit.llm import line_dedup

LICENCE = "Permission is hereby granted to copy this page free of charge"


def own(n: int) -> str:
    """A made-up line that no other page has."""
    rng = random.Random(n)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(8))


def test_code_line_ends_and_short_sentences_stay_and_licences_go(spark):
    shared = ["And.", "How are you?", "}", "else:", "    return None", "\r", "", "import os"]
    text = lambda n: "\n".join([own(n), *shared, f"\t{LICENCE}\r", own(1000 + n)])
    rows = [(n, text(n), f"site{n % 8}") for n in range(1, 25)] + [(100 + n, own(2000 + n), f"other{n}") for n in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.remove_boilerplate(docs).collect()}
    for n in range(1, 25):
        assert got[n] == (text(n).replace(f"\t{LICENCE}\r\n", ""), 1)


def test_lines_without_spaces_between_words_count_as_long(spark):
    line = "本网站所有内容未经许可不得转载"
    docs = spark.createDataFrame([(n, f"{line}\n{own(n)}", f"site{n}") for n in range(2, 8)], "doc_id long, text string, source string")
    assert {r.removed_lines for r in line_dedup.remove_boilerplate(docs).collect()} == {1}


def test_line_keys_count_words_of_all_scripts_and_are_worked_out_once(spark):
    lines = ["", "else:", "a b c d", "one two", "one two three four five", "one two three four five six", "漢字漢字", "ab漢字漢字", "漢字" * 6, "漢ab cd"]
    rows = spark.createDataFrame([(n, line) for n, line in enumerate(lines)], "n int, line string")
    words = F.regexp_count("line", F.lit(line_dedup.WORD))
    kind = F.when(words > 1, (words < line_dedup.LONG).cast("int"))
    assert rows.filter(~kind.eqNullSafe(F.abs(line_dedup._line_key(F.col("line")) % 2))).isEmpty()
    texts = rows.select(F.col("line").alias("text"), F.lit("a").alias("source"))
    plan = line_dedup.remove_boilerplate(texts)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("xxhash64(") == 1
