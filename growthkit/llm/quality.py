"""Text quality by weak supervision: simple rules vote and their accuracies are estimated."""

from __future__ import annotations

from math import exp, log
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthkit.llm.storing import stored

SPACE = "[ \\t-\\r]+"
SYMBOLS = "#*$%&|<>"


def _paired(runs: str, step: int) -> Column:
    """Each hash combined with the one ``step`` places on."""
    return F.transform(runs, lambda run, at: F.xxhash64(run, F.get(runs, at + step)))


def text_measures(docs: DataFrame, window: int = 8) -> DataFrame:
    """Counts that rules can vote on, for every row of ``docs(doc_id, text)``.

    Words are runs without ASCII white space. ``word_chars`` counts the characters
    in them, ``n_symbols`` those of ``#*$%&|<>``, ``n_dup_lines`` the lines with a
    word that equal an earlier line, ``n_repeat_words`` the words inside runs of
    ``window`` words that occur twice or more, ``n_upper`` the capitals A-Z and
    ``n_letters`` the letters of all scripts. A null text has no words.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike("[^ \\t-\\r]"))
    words = F.filter(F.split("text", SPACE, -1), lambda word: word != "")
    cut = texts.select("doc_id", F.regexp_replace("text", f"[^A-Z{SYMBOLS}]+", "").alias("marks"),
                       F.length(F.regexp_replace("text", "[^\\p{L}\\p{M}]+", "")).alias("n_letters"), lines.alias("lines"), words.alias("words"))
    counted = cut.select(
        "doc_id", "n_letters", F.length(F.translate("marks", ascii_uppercase, "")).alias("n_symbols"),
        F.length(F.translate("marks", SYMBOLS, "")).alias("n_upper"), F.length(F.array_join("words", "")).alias("word_chars"),
        F.size("words").alias("n_words"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("runs"))
    size = 1
    while size < window:  # the hash of a longer run comes from those of two shorter ones, which may overlap
        step = min(size, window - size)
        counted, size = counted.withColumn("runs", _paired("runs", step)), size + step
    runs = counted.withColumn("runs", F.slice("runs", F.lit(1), F.greatest(F.col("n_words") - window + 1, F.lit(0))))
    # Only texts that repeat a run need their runs sorted, to find where equal ones are.
    placed = F.array_sort(F.transform("runs", lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
    repeated = runs.withColumn("placed", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), placed)).drop("runs")
    same = lambda at, run: F.coalesce(F.get("placed", at)["run"] == run, F.lit(False))
    twice = F.filter("placed", lambda p, i: same(i - 1, p["run"]) | same(i + 1, p["run"]))
    starts = repeated.withColumn("starts", F.array_sort(F.transform(twice, lambda p: p["at"]))).drop("placed")
    covered = F.aggregate("starts", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda seen, at: F.struct(
        (seen["n"] + at + window - F.greatest(at, seen["end"])).alias("n"), (at + window).alias("end")), lambda seen: seen["n"])
    return starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0))).drop("starts")


def _vote(good: Column, bad: Column) -> Column:
    """1 for good, 0 for bad, null to abstain."""
    return F.when(bad, 0).when(good, 1)


def rule_votes() -> dict[str, Column]:
    """The rules, each of which votes or abstains on a text's measures."""
    words, share = F.col("n_words"), lambda name, of: F.try_divide(name, of)
    return {
        "length": _vote(words >= 50, words < 10),
        "symbols": _vote(share("n_symbols", "n_words") <= 0.02, share("n_symbols", "n_words") > 0.3),
        "letters": _vote(share("n_letters", "word_chars") >= 0.9, share("n_letters", "word_chars") < 0.8),
        "capitals": _vote(share("n_upper", "word_chars") <= 0.1, share("n_upper", "word_chars") > 0.4),
        "word_length": _vote(share("word_chars", "n_words").between(3, 9), ~share("word_chars", "n_words").between(2, 15)),
        "line_repeats": _vote(F.col("n_dup_lines") == 0, share("n_dup_lines", "n_lines") > 0.5),
        "word_repeats": _vote(share("n_repeat_words", "n_words") <= 0.05, share("n_repeat_words", "n_words") > 0.3),
    }


def _estimate(patterns: list[tuple[tuple, int]], prior: float = 100.0, rounds: int = 100) -> tuple[float, list[list[list[float]]]]:
    """Expectation-maximisation over vote patterns and how many texts have them.

    Returns the share of good texts and, for each rule, the chance of a bad, good
    and missing vote given a bad and given a good text. A rule is trusted if its bad
    votes coincide with those of others; one whose bad votes stand alone gets outvoted. At the
    start a bad vote says more than a good one, which counts as ``prior`` texts, however many there are.
    """
    start = [[0.25, 0.7, 0.05], [0.002, 0.948, 0.05]]
    rules = len(patterns[0][0]) if patterns else 0
    good, chances = 0.8, [start] * rules
    for _ in range(rounds):
        sums = [[[prior * share * x for x in row] for share, row in zip((0.2, 0.8), start)] for _ in range(rules)]
        total = [prior * 0.2, prior * 0.8]
        for votes, n in patterns:
            odds = log(good / (1 - good)) + sum(log(c[1][v] / c[0][v]) for c, v in zip(chances, votes))
            belief = 1 / (1 + exp(-max(-50, min(50, odds))))
            for kind, weight in ((0, n * (1 - belief)), (1, n * belief)):
                total[kind] += weight
                for rule, vote in enumerate(votes):
                    sums[rule][kind][vote] += weight
        good = total[1] / sum(total)
        chances = [[[x / sum(row) for x in row] for row in rule] for rule in sums]
    return good, chances


def judge_quality(measures: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Add ``quality``, the probability that a text is good given all votes, to ``measures``.

    No label is used. How the rules agree over all texts shows how far each can be
    trusted. Three votes a rule bound the number of patterns, whatever the number
    of texts. Texts on which all rules abstain get the share of good texts.
    """
    rules = rules or rule_votes()
    votes = F.array(*[F.coalesce(vote.cast("int"), F.lit(2)) for vote in rules.values()])
    patterns = measures.groupBy(votes.alias("votes")).agg(F.count("*").alias("n")).collect()
    good, chances = _estimate([(tuple(r["votes"]), r["n"]) for r in patterns])
    odds = F.lit(log(good / (1 - good)))
    for vote, (bad_text, good_text) in zip(rules.values(), chances):
        weight = [log(g / b) for b, g in zip(bad_text, good_text)]
        odds = odds + F.when(vote == 0, weight[0]).when(vote == 1, weight[1]).otherwise(weight[2])
    return measures.withColumn("quality", 1 / (1 + F.exp(-odds)))


def measured_quality(docs: DataFrame) -> DataFrame:
    """Measures and ``quality`` for every row of ``docs(doc_id, text)``; an empty table gives an empty result."""
    return judge_quality(stored(text_measures(docs), "text-measures"))
