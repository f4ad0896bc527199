"""From raw documents to tokens for training a language model.

``STAGES`` lists the steps. Each takes (spark, docs, location), where ``docs`` is
what the step before kept and ``location`` the folder with the other tables. All
but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.llm import byte_bpe, decontamination, jobs, line_dedup, simhash, toxicity
from growthkit.llm.storing import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not; null and empty texts stay."""
    labels = spark.read.parquet(f"{location}/labels.parquet").filter(~jobs.held_out())
    model = toxicity.fit_toxicity_model(docs, labels)
    return docs.filter(toxicity.toxicity_score(F.col("text"), model) < 0.5)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Take the lines out of the texts that three sources or ten documents share; every document stays."""
    return line_dedup.remove_boilerplate(docs).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest id.

    Rows are told apart by a key of their own, so of rows that repeat an id, or have
    none, one stays too, and an id with two different texts keeps both.
    """
    rows = stored(docs.withColumn("row_key", F.monotonically_increasing_id()), "keyed-rows")
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")  # rows without an id come last
    groups = simhash.near_duplicates(rows.select(key.alias("doc_id"), "text"), shingle_words=3, max_distance=2)
    copies = groups.filter("doc_id != component_id").select("doc_id.row_key")
    return rows.join(copies, "row_key", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Leave out documents of which benchmark passages make up a twentieth or more.

    The verdict depends on the text alone, so it is looked up by the text's digest.
    """
    benchmark = spark.read.parquet(f"{location}/benchmark.parquet")
    overlap = decontamination.benchmark_overlap(docs.select(F.md5("text").alias("doc_id"), "text"), benchmark)
    bad = overlap.filter(decontamination.is_contaminated()).select(F.col("doc_id").alias("bad_text")).distinct()
    return docs.join(bad, F.md5("text") == F.col("bad_text"), "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Add the token ``ids`` and their number, with ``text`` as decoded from them."""
    encoded = byte_bpe.encode(docs, jobs.default_ranks(), decoded="decoded")
    return encoded.select(*[F.col("decoded").cast("string").alias("text") if c == "text" else c for c in docs.columns],
                          "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to ``<location>/documents.parquet``, each writing its result for the next."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, location), name.replace(" ", "-"))
    return docs
