"""Mixing the documents of several sources to target weights that change during training."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_of_words(text: Column | str) -> Column:
    """How many runs of characters other than white space a text has; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _name(source: Column | str) -> Column:
    """A source's name as a key that joins: '' stands for null, others begin with '='."""
    return F.coalesce(F.concat(F.lit("="), F.col(source) if isinstance(source, str) else source), F.lit(""))


def _curves(schedule: DataFrame) -> DataFrame:
    """Integrate each source's weight over progress: the whole area, and the lines that make up the curve."""
    points = Window.partitionBy("name").orderBy("progress", "weight")
    lines = (schedule.select(_name("source").alias("name"), F.col("progress").cast("double"), F.col("weight").cast("double"))
             .withColumns({"until": F.lead("progress").over(points), "then": F.lead("weight").over(points)})
             .filter("until > progress")
             .withColumn("area", (F.col("weight") + F.col("then")) / 2 * (F.col("until") - F.col("progress")))
             .withColumn("upto", F.sum("area").over(points.rowsBetween(Window.unboundedPreceding, 0))))
    return lines.groupBy("name").agg(
        F.max("upto").alias("area"),
        F.sort_array(F.collect_list(F.struct("progress", "until", (F.col("upto") - F.col("area")).alias("before"), "weight", "then"))).alias("curve"))


def _targets(sizes: DataFrame, curves: DataFrame, share: float, most: float) -> DataFrame:
    """Share out the words by weight, with no source above ``most`` times its size.

    With the sources in the order in which they reach their limits, the level of the
    words for each unit of weight rises as long as sources are at their limit and
    falls after that. So the highest level is the one that holds for all others.
    """
    limit, weight = F.col("source_size") * F.lit(float(most)), F.coalesce("area", F.lit(0.0))
    known = sizes.join(curves, "name", "left").withColumns({"limit": limit, "area": weight})
    order = Window.orderBy(F.try_divide("limit", "area").asc_nulls_last(), "name")
    before, onwards = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    whole = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    level = F.try_divide(whole - F.coalesce(F.sum("limit").over(before), F.lit(0.0)), F.sum("area").over(onwards))
    reached = F.max("level").over(Window.partitionBy())
    return (known.withColumn("level", level)
            .withColumn("target", F.coalesce(F.least("limit", reached * F.col("area")), F.lit(0.0)))
            .select("name", "source_size", "target", "area", "curve"))


def _progress(part: Column) -> Column:
    """The progress at which a source has met ``part`` (0 to 1) of its demand, on the line where that happens."""
    asked = part * F.col("area")
    line = F.element_at(F.filter("curve", lambda x: x["before"] <= asked), -1)

    def solve(x: Column) -> Column:
        rest, slope = asked - x["before"], (x["then"] - x["weight"]) / (x["until"] - x["progress"])
        root = F.sqrt(F.greatest(F.lit(0.0), x["weight"] * x["weight"] + 2 * rest * slope))
        return F.least(x["until"], x["progress"] + F.coalesce(F.try_divide(2 * rest, x["weight"] + root), F.lit(0.0)))

    return F.get(F.transform(F.array(line), solve), F.lit(0))


def mix_sources(docs: DataFrame, schedule: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Choose how often and when each document is trained on, and sort the documents by that.

    ``docs`` has the columns source and size (in words) and any others, such as doc_id.
    ``schedule(source, progress, weight)`` gives points of each source's weight while training
    proceeds from 0 to 1; between two points it changes in a straight line. The area
    below that line is the source's weight in the whole mix, which has ``share`` times the
    words of all documents. A source gives ``most`` times its own words at most, and
    the others share the rest by weight.

    A source's documents stand in the order of a hash, again from the first after the
    last. Each is placed where the source's demand, summed up over its schedule, reaches
    the words before it. The last document taken is cut so that the words add up to the target.

    Added columns, which replace any of these names: source_size, target, taken (words,
    repeats counted), uses (position and words of each use) and position (of the first
    use). Rows are sorted by position, those that aren't taken last. A null source is a source; a null or
    negative size counts as 0; a source without points isn't taken. Repeated rows are documents of their own.
    """
    size = F.greatest(F.coalesce(F.col("size").cast("long"), F.lit(0)), F.lit(0))
    row = F.struct(*[F.col(c) for c in docs.columns])
    # The square root keeps both the number of slots and the rows in one of them small at any scale.
    slots = max(1, math.isqrt(docs.count()))
    rows = (docs.select(_name("source").alias("name"), size.alias("words"), row.alias("row"))
            .withColumn("draw", F.xxhash64("row")).withColumn("slot", F.pmod("draw", F.lit(slots))))
    sums = rows.groupBy("name", "slot").agg(F.sum("words").alias("held"))
    earlier = Window.partitionBy("name").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    plan = (sums.withColumn("offset", F.coalesce(F.sum("held").over(earlier), F.lit(0)))
            .join(_targets(sums.groupBy("name").agg(F.sum("held").alias("source_size")), _curves(schedule), share, most), "name"))
    within = Window.partitionBy("name", "slot").orderBy("draw", "words").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("start", F.coalesce(F.sum("words").over(within), F.lit(0))).join(plan, ["name", "slot"])

    def use(again: Column) -> Column:
        start = F.col("offset") + F.col("start") + again * F.col("source_size")
        left = F.greatest(F.lit(0).cast("long"), F.least(F.col("words"), F.floor("target") - start))
        return F.struct(F.when(left > 0, _progress(F.try_divide(start.cast("double"), "target"))).alias("position"), left.alias("words"))

    passes = F.array(*[F.lit(n) for n in range(max(1, math.ceil(most)))])
    uses = F.filter(F.transform(passes, use), lambda u: u["words"] > 0)
    added = ("source_size", "target", "taken", "uses", "position")
    return (placed.withColumn("uses", uses)
            .withColumn("taken", F.aggregate("uses", F.lit(0).cast("long"), lambda total, u: total + u["words"]))
            .withColumn("position", F.get("uses", F.lit(0))["position"])
            .orderBy(F.col("position").asc_nulls_last(), "draw")
            .select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in added], *added))
