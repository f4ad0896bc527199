"""Spark session settings the library is tuned for, and the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that matter for the plans this library builds: adaptive execution
# re-plans joins and coalesces partitions from runtime sizes, skew-join splitting
# guards against hot users, zoneless timestamps are read in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "growthkit", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings (existing values win)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables, checkpoints and streaming state.

    Taken from ``spark.checkpoint.dir``; when that is unset, a local session uses
    the SQL warehouse folder, and a cluster, whose machines may not share that folder, is an error. The folder is also registered as the
    context's checkpoint folder if none is set yet, so ``checkpoint()`` works.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not path and not sc.getCheckpointDir() and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    if not path:
        path = sc.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/growthkit-work"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")
