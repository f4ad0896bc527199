"""Publishing job outputs as snapshot folders.

A table lives under a root folder; every run writes a new
``snapshot=<time>-<id>`` folder and readers take the newest one that finished
(Spark's ``_SUCCESS`` marker). A re-run therefore replaces the table's content
without deleting anything, a failed run never exposes partial output, and old
snapshots stay available until an operator removes them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from growthkit.session import work_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_snapshot_path(root: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/snapshot={stamp}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, root: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new snapshot of the table at ``root``; return its folder."""
    path = new_snapshot_path(root)
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def snapshots(spark: SparkSession, root: str, finished: bool = True) -> list[str]:
    """The snapshot folders under ``root``, oldest first; with ``finished``, only those written to the end."""
    p, fs = _fs(spark, root)
    found = []
    for status in fs.listStatus(p) if fs.exists(p) else []:
        if status.isDirectory() and status.getPath().getName().startswith("snapshot="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if not finished or fs.exists(marker):
                found.append(status.getPath().toString())
    return sorted(found)


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """The newest finished snapshot folder under ``root``, or None."""
    return max(snapshots(spark, root), default=None)


def point_to(spark: SparkSession, root: str, folder: str) -> None:
    """Name ``folder``, a snapshot below ``root``, in the small file ``<root>/CURRENT``, from which readers take it.

    Replacing the file's one line publishes everything in the folder at once. A file of that name
    with other content isn't touched.
    """
    current_folder(spark, root)
    p, fs = _fs(spark, f"{root.rstrip('/')}/CURRENT")
    out = fs.create(p, True)
    try:
        out.write(bytearray(folder.rstrip("/").rsplit("/", 1)[1].encode() + b"\n"))
    finally:
        out.close()


def current_folder(spark: SparkSession, root: str) -> str | None:
    """The folder that ``<root>/CURRENT`` names, or None if there is no such file."""
    p, fs = _fs(spark, f"{root.rstrip('/')}/CURRENT")
    if not fs.exists(p):
        return None
    name = spark.read.text(p.toString()).head()
    if name is None or not name[0].startswith("snapshot="):
        raise FileExistsError(f"{p.toString()} doesn't name a snapshot")
    return f"{root.rstrip('/')}/{name[0]}"


def read_latest(spark: SparkSession, root: str, schema=None, fmt: str = "parquet") -> DataFrame | None:
    """Read the newest finished snapshot of the table at ``root`` (None if there is none)."""
    path = latest_snapshot(spark, root)
    if path is None:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def job_root(spark: SparkSession, job: str, location: str | None = None) -> str:
    """A folder for one job's tables inside the shared work folder.

    It is the same for every run of a job over ``location``, so a later run finds
    the tables and checkpoints of the earlier ones; without ``location`` it is new for each call.
    """
    run = f"run-{uuid.uuid4().hex[:12]}" if location is None else hashlib.sha256(location.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/growthkit/{job}/{run}"
