"""Restart-safe sinks for streaming results.

Aggregates are written as a changelog: every micro-batch appends the rows it
updated, tagged with its batch id, and the table is the newest row per key. A
batch replayed after a failure appends identical rows under the same id, so
reading stays exact and nothing is ever deleted. Compaction into a snapshot is
a separate batch job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthkit.plans.storage import read_latest, write_snapshot


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function appending the batch's rows under its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)
    return write


def _newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def _changes_with_compaction(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Changelog rows still needed: the newest compacted snapshot plus later batches."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    changes = reader.parquet(path)
    snapshot = read_latest(spark, f"{path}_compacted")
    if snapshot is None:
        return changes
    upto = snapshot.agg(F.max("batch_id")).collect()[0][0]
    if upto is None:
        return changes
    return snapshot.unionByName(changes.filter(F.col("batch_id") > F.lit(upto)))


def read_changelog(spark: SparkSession, path: str, keys: list[str], schema=None) -> DataFrame:
    """The newest row per key of a changelog written by :func:`changelog_writer`.

    When the changelog has been compacted, only the compacted snapshot and the
    batches after it are read.
    """
    return _newest(_changes_with_compaction(spark, path, schema), keys).drop("batch_id")


def compact_changelog(spark: SparkSession, path: str, keys: list[str], schema=None) -> str:
    """Fold a changelog into a snapshot of its newest row per key (with its batch id).

    The snapshot sits beside the changelog and is published as a new folder;
    readers then skip every batch it covers. Safe to run while the stream
    writes: batches committed later are read from the changelog as before.
    """
    rows = _newest(_changes_with_compaction(spark, path, schema), keys)
    return write_snapshot(rows, f"{path}_compacted")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def file_version(spark: SparkSession, path: str) -> str | None:
    """The modification time and length of a file, None for a folder or a missing path."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    status = fs.getFileStatus(p) if fs.exists(p) else None
    return None if status is None or status.isDirectory() else f"{status.getModificationTime()}-{status.getLen()}"
