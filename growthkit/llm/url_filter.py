"""Judging URLs by rules and by what the rules say about similar paths."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthkit.llm.storing import stored

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, group), F.lit(""))


def _best_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule (verdict, host, path) that fits, null if none does."""
    listed = F.array(*[F.struct(F.lit(len(h + p)).alias("length"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"),
                                F.lit(h).alias("host"), F.lit(p).alias("path")) for v, h, p in rules])
    fits = lambda r: ((host == r["host"]) | F.endswith(host, F.concat(F.lit("."), r["host"]))) & F.startswith(path, r["path"])
    return F.array_max(F.filter(listed, fits))


def _generalise(templates: DataFrame, levels: int, min_urls: int) -> DataFrame:
    """Turn a segment into a wildcard where few URLs of the host have it in that place, unless a rule spells it out."""
    for level in range(1, levels + 1):
        node = F.slice("template", 1, level + 1)
        known = (templates.filter(F.size("template") > level).groupBy(F.col("host").alias("known_host"), node.alias("node"))
                 .agg(F.sum("urls").alias("n"), F.max("spelled").alias("named"))
                 .filter((F.col("n") >= min_urls) | (F.col("named") >= level)).select("known_host", "node"))
        rare = F.col("known_host").isNull()
        widened = F.transform("template", lambda s, i: F.when(rare & (i == level), "*").otherwise(s))
        templates = (templates.join(known, (F.col("host") == F.col("known_host")) & (node == F.col("node")), "left")
                     .withColumn("template", widened).drop("known_host", "node"))
    return templates


def _rejected(templates: DataFrame, prior_share: float, prior_weight: float, undecided: float, similar: float) -> DataFrame:
    """``(host, node)`` for the branches of the hosts' trees that mostly hold blocked URLs."""
    above = lambda depth: F.slice("template", F.lit(1), depth)
    nodes = F.transform(F.sequence(F.lit(2), F.size("template")), above)
    weight = F.col("labels") + undecided * (F.col("urls") - F.col("labels"))
    branches = (templates.filter(F.size("template") > 1).select("host", F.explode(nodes).alias("node"), "blocked", weight.alias("weight"))
                .groupBy("host", "node").agg(F.sum("blocked").alias("blocked"), F.sum("weight").alias("weight")).filter("blocked > 0")
                .withColumn("parent", F.slice("node", F.lit(1), F.size("node") - 1)))
    siblings = branches.groupBy("host", "parent").agg(F.sum("blocked").alias("all_blocked"), F.sum("weight").alias("all_weight"))
    share = F.col("all_blocked") / F.col("all_weight")
    alike = F.abs(F.col("blocked") - share * F.col("weight")) <= similar * F.sqrt(share * (1 - share) * F.col("weight"))
    pick = lambda name: F.when(alike, F.col(f"all_{name}")).otherwise(F.col(name))
    purity = (pick("blocked") + prior_share * prior_weight) / (pick("weight") + prior_weight)
    return branches.join(siblings, ["host", "parent"]).filter(purity > 0.5).select("host", "node")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], levels: int = 3, min_urls: int = 3, prior_share: float = 0.1,
               prior_weight: float = 5.0, undecided: float = 0.5, similar: float = 1.64) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages(page_id, url)``.

    A rule (``allow`` or ``block``, host, path) fits its host and all subdomains if
    the path starts with the rule's; the longest fitting one decides. Other URLs are
    judged by the tree of path templates of their host, ``levels`` segments deep and
    without regard to case. Segments with digits, very long ones and those that fewer
    than ``min_urls`` URLs have in that place are wildcards; those that a rule spells
    out never are, so a blocked section says nothing about its neighbours.

    The URLs that a rule decides are the labels. A branch, with all below it, is
    blocked if the share of blocked URLs in it, smoothed towards ``prior_share`` by
    ``prior_weight`` URLs, is over a half; a URL without a label counts as ``undecided``
    of one that is allowed. Neighbouring branches with blocked URLs are judged together if
    their shares don't differ significantly (a z-score up to ``similar``). Home pages and
    hosts without blocked URLs are allowed.

    Null URLs and those without ``://`` have an empty host and path and are allowed. Repeated rows stay.
    """
    host = F.translate(_part(F.col("url"), 1), ascii_uppercase, ascii_lowercase)
    split = pages.select("page_id", host.alias("host"), _part(F.col("url"), 2).alias("path"))
    best = _best_rule(F.col("host"), F.col("path"), rules) if rules else F.lit(None).cast("struct<rule:string,verdict:string,path:string>")
    variable = lambda s: s.rlike("[0-9]") | (F.length(s) > 32)
    segments = F.slice(F.split(F.lower(F.regexp_replace("path", "/+$", "")), "/", -1), 1, levels + 1)
    shape = F.transform(segments, lambda s: F.when(variable(s), "*").otherwise(s))
    spelled = F.length("best.path") - F.length(F.replace("best.path", F.lit("/"))) - 1
    judged = stored(split.withColumn("best", best).select(
        "page_id", "host", "path", shape.alias("shape"), "best.rule", F.col("best.verdict").alias("ruled"), spelled.alias("spelled")), "judged-urls")
    shapes = judged.groupBy("host", "shape").agg(
        F.count("*").alias("urls"), F.count("ruled").alias("labels"), F.count_if(F.col("ruled") == "block").alias("blocked"), F.max("spelled").alias("spelled"))
    templates = stored(_generalise(shapes.withColumn("template", F.col("shape")), levels, min_urls), "url-templates")
    rejected = _rejected(templates, prior_share, prior_weight, undecided, similar)
    bad = (templates.join(rejected.withColumnRenamed("node", "template"), ["host", "template"], "left_semi")
           .select("host", "shape", F.lit("block").alias("learnt")))
    return judged.join(bad, ["host", "shape"], "left").select("page_id", "host", "path", "rule", F.coalesce("ruled", "learnt", F.lit("allow")).alias("verdict"))
