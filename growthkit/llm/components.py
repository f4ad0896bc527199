"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthkit.llm.storing import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest node around it."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("root"))
    return (both.join(least, "node").filter("other > node and other != root")
            .select(F.col("other").alias("high"), F.col("root").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("root"))
    rest = links.join(least, "high").filter("low != root").select("low", "root")
    return rest.union(least).toDF("high", "low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links(high, low)``, where ``high > low``.

    Returns ``(node, component)`` for the linked nodes other than the smallest
    of each component, which is the component's name. Large-star and small-star
    steps alternate until nothing changes; the number of steps grows with the
    logarithm of the graph's size, and no step gathers a component in one task.
    """
    links = stored(links, "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if tuple(state) == before or not state[0]:
            return links.toDF("node", "component")
        before = tuple(state)
        links = stored(_small_star(_large_star(links)), "links")
