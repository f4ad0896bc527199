"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_CHARS, PARTS = 20_000, 10


def _excerpt(text: Column) -> Column:
    """The text, or ``PARTS`` parts from all over it, one to a line, if it has more than ``MAX_CHARS`` characters."""
    size = MAX_CHARS // PARTS
    starts = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda n: (n * (F.length(text) - size) / (PARTS - 1)).cast("int") + 1)
    return F.when(F.length(text) <= MAX_CHARS, text).otherwise(F.array_join(F.transform(starts, lambda at: F.substring(text, at, F.lit(size))), "\n"))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> list[tuple[str, object]]:
    """At most ``rows`` pairs (text, label), as many of each label where there are enough.

    ``docs(doc_id, text)`` gives the texts and ``labels(doc_id, label)`` their
    labels; null labels and texts are left out. Of texts of more than ``MAX_CHARS``
    characters evenly spaced parts are taken, which bounds the memory that the fit
    needs. The rows are chosen by a hash of their id, so that a rerun chooses the same ones.
    """
    known = labels.filter("label is not null").select("doc_id", "label", F.xxhash64("doc_id").alias("turn"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if not counts:
        return []
    each = max(1, rows // len(counts))
    share = F.lit(0.0)
    for label, count in counts.items():
        share = F.when(F.col("label") == F.lit(label), min(1.0, 2.0 * each / count + 50.0 / count)).otherwise(share)
    # The hash threshold keeps the ranked rows few at any scale; the rank makes the bound exact.
    drawn = known.filter(F.pmod("turn", F.lit(1 << 30)) < share * (1 << 30))
    order = Window.partitionBy("label").orderBy("turn", "doc_id")
    chosen = drawn.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= each)
    texts = (docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "label", "turn")), "doc_id")
             .filter("text is not null").select("turn", "doc_id", _excerpt(F.col("text")).alias("text"), "label").orderBy("turn", "doc_id").select("text", "label"))
    return [(r["text"], r["label"]) for r in texts.collect()]
