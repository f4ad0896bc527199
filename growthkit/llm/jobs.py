"""Jobs over the tables in a folder: one function of (spark, location) for each operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthkit.llm import (byte_bpe, collocations, decontamination, language, line_dedup, mixing, quality, secrets, simhash,
                           toxicity, url_filter)

RANKS = "byte_bpe_multi_50k.tiktoken"
URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def default_ranks() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def _hex_of_list(items):
    return F.sha2(F.array_join(items, ","), 256)


def held_out() -> Column:
    """Every fifth document by a checksum of its id; models don't learn from these."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def contaminated_documents(spark: SparkSession, location: str) -> DataFrame:
    """Which benchmark items each document repeats, and whether they make up a twentieth of its words."""
    found = decontamination.benchmark_overlap(_table(spark, location, "documents"), _table(spark, location, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        _hex_of_list("items").alias("items_sha256"),
                        decontamination.is_contaminated().alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """The group of near copies that each document belongs to, by SimHash fingerprints at most 2 bits apart."""
    return (simhash.near_duplicates(_table(spark, location, "documents"), shingle_words=3, max_distance=2)
            .withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))))


def tokenized_documents(spark: SparkSession, location: str, ranks_path: str | None = None) -> DataFrame:
    """Each document's number of tokens, with digests of its token ids and of the text decoded from them.

    The ranks come from ``ranks_path``, by default the multilingual file in the folder TOKENIZER_DIR.
    """
    path = ranks_path or default_ranks()
    tokens = byte_bpe.encode(_table(spark, location, "documents").select("doc_id", "text"), path, decoded="decoded")
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         _hex_of_list(F.col("ids").cast("array<string>")).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of each document, learned from the stored languages of those that aren't held out."""
    docs = _table(spark, location, "documents")
    model = language.fit_language_model(docs.select("doc_id", "text", "lang").filter(~held_out()))
    return language.identify_language(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels of those that aren't held out."""
    docs = _table(spark, location, "documents")
    model = toxicity.fit_toxicity_model(docs, _table(spark, location, "labels").filter(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def documents_without_boilerplate(spark: SparkSession, location: str) -> DataFrame:
    """Each document's text without the lines that three sources or ten documents share, and how many lines went."""
    docs = _table(spark, location, "documents").select("doc_id", "source", "text")
    return line_dedup.remove_boilerplate(docs).select("doc_id", "removed_lines", "text")


def judged_urls(spark: SparkSession, location: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by which rule, or by its host's path templates."""
    return url_filter.judge_urls(_table(spark, location, "pages"), URL_RULES)


def quality_documents(spark: SparkSession, location: str) -> DataFrame:
    """Which documents to keep: long enough, not repeating themselves, and good by the rules' weighted votes."""
    measured = quality.measured_quality(_table(spark, location, "documents"))
    counts = [F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.select("doc_id", *counts, failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")


def document_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens: counts by pattern and all spans as text."""
    docs = _table(spark, location, "documents")
    found = secrets.find_secrets(docs, secrets.fit_secret_tagger(docs))
    base = F.filter("spans", lambda s: s["kind"] != secrets.LEARNT)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def mixed_documents(spark: SparkSession, location: str) -> DataFrame:
    """How often, how much and when each document is trained on, in a mix of one and a half times all words.

    The sources, in order, weigh 5, 2 and 1, repeating. Those that weigh 5 fade during training and
    those that weigh 1 come in, each by half.
    """
    docs = _table(spark, location, "documents").select("doc_id", "source", mixing.number_of_words("text").alias("size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) % 3
    point = lambda progress, *weights: F.struct(F.lit(progress).alias("progress"), F.element_at(F.array(*map(F.lit, weights)), F.col("place") + 1).alias("weight"))
    schedule = (docs.select("source").distinct().withColumn("place", place)
                .select("source", F.inline(F.array(point(0.0, 0.5, 7.5, 2.0), point(1.0, 1.5, 2.5, 2.0)))))
    return mixing.mix_sources(docs, schedule).select("doc_id", "size", "source_size", "target", "taken", "position", "uses")


def common_phrases(spark: SparkSession, location: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together most beyond chance."""
    return collocations.find_collocations(_table(spark, location, "documents").select("lang", "text"))
