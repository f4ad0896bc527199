"""Intermediate results that are read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from growthkit.plans.storage import job_root, write_snapshot


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return it as read from there.

    This cuts the lineage, survives lost executors and gives the planner the
    table's true size, so that it only broadcasts what is small.
    """
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(write_snapshot(df, job_root(spark, f"text-{name}")))
