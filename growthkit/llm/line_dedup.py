"""Removing boilerplate lines that several sites or many documents share."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthkit.llm.components import connected_components
from growthkit.llm.storing import stored

BANDS = 12
EDGE = 16  # characters
LONG = 6  # words
# Two letters or more; of scripts without spaces, every two characters count as a word.
WORD = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]{2}|\p{L}{2,}"


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _bare(line: Column) -> Column:
    return F.trim(line, F.lit(" \t\r\f"))


def _line_key(line: Column) -> Column:
    """A hash of a line without the white space around it, odd if it has fewer than ``LONG`` words.

    Null for lines of less than two words: blank ones, brackets, ``else:`` and the like.
    """
    # Looks no further than the words it needs; each is taken as found first, without trying other ways to cut it.
    has_words = lambda n: line.rlike(rf"(?s)\A(?>.*?(?:{WORD})){{{n}}}")
    return F.when(has_words(2), F.xxhash64(_bare(line)).bitwiseAND(F.lit(-2)).bitwiseOR((~has_words(LONG)).cast("long")))


def _line_sets(docs: DataFrame) -> DataFrame:
    """``(text_key, site, lines, heads, tails)``: the lines of every distinct text, with one of its sites.

    ``lines`` has their distinct keys; ``heads`` and ``tails`` have hashes of how each line starts and ends.
    """
    full = F.filter(F.transform(_lines(F.col("text")), _bare), lambda line: line != "")
    edge = lambda at: F.transform("full", lambda line: F.hash(F.substring(line, at, EDGE)))
    # The lines are a column of their own, so that they are cut out once for all three uses.
    rows = docs.select(F.md5("text").alias("text_key"), F.coalesce("source", F.lit("")).alias("site"), full.alias("full")).select(
                       "text_key", "site", F.array_distinct(F.array_compact(F.transform("full", _line_key))).alias("lines"), edge(1).alias("heads"), edge(-EDGE).alias("tails"))
    parts = [F.first(c).alias(c) for c in ("lines", "heads", "tails")]
    # Filtered after grouping: before it, the filter would work out the keys a second time.
    return stored(rows.groupBy("text_key").agg(
        F.min_by("site", F.xxhash64("site", "text_key")).alias("site"), *parts).filter(F.size("lines") > 0), "line-sets")


def _lacks(text: str, other: str) -> Column:
    """Whether a line of ``text`` neither starts nor ends like one of ``other``."""
    missing = F.struct(*[F.array_except(F.col(text + c), F.col(other + c)).alias(c) for c in ("heads", "tails")])
    # As an element of an array, what is missing is worked out once and not for every line.
    return F.exists(F.array(missing), lambda m: F.exists(F.arrays_zip(F.col(text + "heads").alias("heads"), F.col(text + "tails").alias("tails")), lambda line: (
        F.array_contains(m["heads"], line["heads"]) & F.array_contains(m["tails"], line["tails"]))))


def _edited_copies(texts: DataFrame) -> DataFrame:
    """``(node, component)`` for texts that are copies of others but for edits within lines.

    Texts meet where two min-hashes of their lines agree, in any of ``BANDS`` pairs.
    Each is compared with the first text it meets there, not with all others.
    """
    least = lambda seed: F.array_min(F.transform("lines", lambda line: F.xxhash64(line, F.lit(seed))))
    bands = F.array(*[F.xxhash64(F.lit(b), least(2 * b), least(2 * b + 1)) for b in range(BANDS)])
    met = stored(texts.select("text_key", "heads", "tails", F.explode(bands).alias("band")), "line-bands")
    first = met.groupBy("band").agg(F.min(F.struct("text_key", "heads", "tails")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    alike = ~_lacks("", "first.") & ~_lacks("first.", "")
    return connected_components(met.join(first, "band").filter((F.col("text_key") != F.col("first.text_key")) & alike)
                                .select(F.col("text_key").alias("high"), F.col("first.text_key").alias("low")).distinct())


def _widespread(texts: DataFrame, min_sites: int, min_docs: int, short_share: float, precision: int) -> DataFrame:
    lines = texts.select("text_key", "site", F.explode("lines").alias("line_key"))
    sketches = lines.groupBy("line_key").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", precision)).alias("sites"), F.count("*").alias("docs"))
    doubt = max(1.0, 4 * 1.04 / sqrt(1 << precision) * min_sites)
    likely = stored(sketches.filter((F.col("sites") >= min_sites - doubt) | (F.col("docs") >= min_docs)).select("line_key"), "line-sites")
    held = stored(lines.join(likely, "line_key", "left_semi"), "likely-lines")
    # Only texts that mostly consist of such lines can be copies that make them look widespread.
    mostly = held.groupBy("text_key").agg(F.count("*").alias("n"))
    copies = _edited_copies(texts.join(mostly, "text_key").filter(2 * F.col("n") >= F.size("lines")))
    first = copies.join(texts.select(F.col("text_key").alias("component"), F.col("site").alias("first_site")), "component")
    short, all_sites = F.col("line_key") % 2 != 0, texts.agg(F.count_distinct("site")).head()[0]
    wide = F.when(short, F.col("sites") >= max(min_sites, short_share * all_sites)).otherwise((F.col("sites") >= min_sites) | (F.col("docs") >= min_docs))
    return (held.join(first, F.col("text_key") == F.col("node"), "left")
            .select("line_key", F.coalesce("first_site", "site").alias("site"), F.coalesce("component", "text_key").alias("doc")).distinct()
            .groupBy("line_key", "site").agg(F.count("*").alias("docs"))
            .groupBy("line_key").agg(F.count("*").alias("sites"), F.sum("docs").alias("docs"))
            .filter(wide))


def widespread_lines(docs: DataFrame, min_sites: int = 3, min_docs: int = 10, short_share: float = 0.5, precision: int = 12) -> DataFrame:
    """``(line_key, sites, docs)`` for the lines that ``min_sites`` sites or ``min_docs`` documents have.

    ``docs(text, source)`` names each document's site in ``source``; documents
    without one count as one site. Copies count as one document of one site, also
    if words in some lines were edited, so that a page doesn't become boilerplate by
    being copied. Every line gets a HyperLogLog sketch of its sites, which
    merges task by task; lines whose estimate may reach the limit get an exact count.

    Short sentences recur by chance, so a line of fewer than ``LONG`` words must be on at
    least ``short_share`` of all sites, and lines of less than two words never count.
    """
    return _widespread(_line_sets(docs), min_sites, min_docs, short_share, precision)


def remove_boilerplate(docs: DataFrame, min_sites: int = 3, min_docs: int = 10, short_share: float = 0.5, precision: int = 12) -> DataFrame:
    """``docs`` with the lines that ``min_sites`` sites or ``min_docs`` documents share taken out of ``text``.

    Both are counted as in ``widespread_lines``. ``removed_lines`` is added, or
    replaced if there is such a column, and says how many went. All other columns
    stay. A text of nothing but such lines becomes empty. Null and empty texts stay
    as they are; repeated rows are treated alike.
    """
    texts = _line_sets(docs.select("text", "source"))
    boilerplate = stored(_widespread(texts, min_sites, min_docs, short_share, precision), "boilerplate")
    held = (texts.select(F.col("text_key").alias("key"), F.explode("lines").alias("line_key")).join(boilerplate, "line_key")
            .groupBy("key").agg(F.collect_set("line_key").alias("found")))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.md5("text").alias("text_key")).join(held, F.col("text_key") == F.col("key"), "left")
    lines = _lines(F.col("row.text"))
    changed = F.col("found").isNotNull()
    rows = rows.withColumn("rest", F.when(changed, F.filter(lines, lambda line: ~F.coalesce(F.array_contains(F.col("found"), _line_key(line)), F.lit(False)))))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("text", "removed_lines")]
    text = F.when(changed, F.array_join("rest", "\n")).otherwise(F.col("row.text")).alias("text")
    removed = F.when(changed, F.size(lines) - F.size("rest")).otherwise(0).alias("removed_lines")
    return rows.select(*kept, text, removed).select(*[c for c in docs.columns if c != "removed_lines"], "removed_lines")
