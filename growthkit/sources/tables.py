"""Readers and writers for the input tables.

Tables are read with their declared schema, so no file is opened for schema
inference and every reader sees the same types whatever the storage layout.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthkit.sources.csv_records import csv_records, lines_are_records, text_lines
from growthkit.sources.schemas import INPUT_SCHEMAS


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` stored at ``{location}/{name}.{fmt}`` with its declared schema.

    With ``fmt`` "table", ``location`` is a catalogue schema that holds the table.
    """
    schema = INPUT_SCHEMAS[name]
    if fmt == "table":
        return spark.table(f"{location}.{name}").select(*schema.fieldNames())
    path = f"{location.rstrip('/')}/{name}.{fmt}"
    if fmt == "csv":
        return read_csv_table(spark, path, name)
    return spark.read.schema(schema).format(fmt).load(path)


def read_csv_table(spark: SparkSession, path: str, table: str | None = None,
                   schema: T.StructType | None = None) -> DataFrame:
    """Read a headed CSV file or folder.

    With a known ``table`` name (or an explicit schema) the declared types are
    applied; otherwise every column is read as text, as a loosely typed export
    file gives it. Empty fields read as null. Quotes within a value are doubled, and
    a value may hold line breaks. Large files are read by many tasks; the call itself
    looks through the lines to see where they can be cut.
    """
    options = {"header": "true", "mode": "PERMISSIVE", "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]"}
    reader = spark.read.options(**options)
    if schema is None and table is not None:
        schema = INPUT_SCHEMAS[table]
    if schema is not None:
        reader = reader.schema(schema)
    whole_files, lines = reader.csv(path), text_lines(spark, path)
    if lines_are_records(lines):
        return reader.schema(whole_files.schema).option("multiLine", "false").csv(path)
    records = csv_records(lines)
    if records is None:
        return whole_files
    columns = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in whole_files.schema)
    return records.select(F.from_csv("record", columns, {**options, "lineSep": "\n"}).alias("row")).select("row.*")


def write_csv_table(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Write ``df`` as a headed CSV folder holding only ``columns`` (default: all).

    Dates are written as yyyy-MM-dd and timestamps as yyyy-MM-dd HH:mm:ss; null is
    an empty field; surrounding spaces in values are kept. The folder must not exist yet: each run writes a new folder.
    """
    out = df.select(*columns) if columns else df
    (out.write.mode("errorifexists")
        .option("header", "true")
        .option("escape", '"')
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .csv(path))


@dataclass
class Tables:
    """The input tables of one data set, read lazily on first use."""

    spark: SparkSession
    location: str
    fmt: str = "parquet"
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in INPUT_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.location, name, self.fmt)
        return self._cache[name]

    # Canonical views: one row per natural key, as every analysis expects.
    def users(self, *columns: str) -> DataFrame:
        from growthkit.sources.canonical import users
        return users(self.accounts, *columns)

    def sessions(self) -> DataFrame:
        from growthkit.sources.canonical import distinct_sessions
        return distinct_sessions(self.user_sessions)

    def events(self) -> DataFrame:
        from growthkit.sources.canonical import unique_events
        return unique_events(self.event_log)

    def subscriptions(self) -> DataFrame:
        from growthkit.sources.canonical import latest_subscriptions
        return latest_subscriptions(self.plan_changes)


def load_tables(spark: SparkSession, location: str, fmt: str = "parquet") -> Tables:
    """Resolve the named tables of one data set: files under ``location``, or with ``fmt`` "table" its catalogue tables."""
    return Tables(spark, location, fmt)
