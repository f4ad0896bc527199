"""Loading CSV files into lasting tables that queries find by name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.plans.storage import latest_snapshot, write_snapshot
from growthkit.sources import read_csv_table
from growthkit.sources.schemas import INPUT_SCHEMAS


def register_tables(spark: SparkSession, root: str, names: Iterable[str], database: str = "default") -> None:
    """Let the catalogue tables ``database.<name>`` read the newest data that was loaded to ``root``.

    An existing table changes to the new files in one step, so a query sees the old rows or the new
    ones. The tables are external: the files of earlier loads stay until an operator removes
    them. A managed table or view of the same name isn't ours to replace and is an error. Where the catalogue
    itself doesn't outlast a session, call this again at the start of the next.
    """
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE `{database}`")
    for name in names:
        table, folder, schema = f"`{database}`.`{name}`", latest_snapshot(spark, f"{root}/{name}"), INPUT_SCHEMAS[name]
        if folder is None:
            raise FileNotFoundError(f"nothing was loaded to {root}/{name}")
        if spark.catalog.tableExists(table):
            if spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(f"{table} exists and isn't an external table")
            if spark.table(table).schema == schema:
                quoted = folder.replace("\\", "\\\\").replace("'", "\\'")
                spark.sql(f"ALTER TABLE {table} SET LOCATION '{quoted}'")
                spark.catalog.refreshTable(table)
                continue
            spark.sql(f"DROP TABLE {table}")  # only the name; an external table's files stay
        spark.catalog.createTable(table, path=folder, source="parquet", schema=schema)


def load_csv_files(spark: SparkSession, files: Mapping[str, str], root: str, database: str = "default") -> dict[str, DataFrame]:
    """Load headed CSV files into catalogue tables and return these by name.

    ``files`` maps a table's name to its file, or to a folder of files, which are read side by side. Quotes in
    fields are doubled, and quoted fields may hold line breaks. Empty fields become null; all
    other text stays as it is. All files are loaded before the first table changes, so a
    failed load leaves every table as it was. Loading again replaces the rows.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(files))) as pool:
        list(pool.map(lambda name: write_snapshot(read_csv_table(spark, files[name], name), f"{root}/{name}"), files))
    register_tables(spark, root, files, database)
    return {name: spark.table(f"`{database}`.`{name}`") for name in files}


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """For each column of ``table``: rows, non-null and distinct values, and characters of text.

    Equal values are counted within each task first, and one shuffle then serves all columns. Columns
    of other types than text have null characters.
    """
    columns = F.array(*[F.struct(F.lit(n).alias("place"), F.col(f"`{f.name}`").cast("string").alias("value")) for n, f in enumerate(table.schema)])
    values = table.select(F.inline(columns)).groupBy("place", "value").agg(F.count(F.lit(1)).alias("n"))
    filled = F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)
    is_text = [f.dataType.typeName() == "string" for f in table.schema]
    text = F.get(F.array(*map(F.lit, is_text)), F.col("place"))
    counted = values.groupBy("place").agg(F.sum("n").alias("rows"), F.sum(filled).alias("filled"), F.count("value").alias("distinct_values"),
                                          F.coalesce(F.sum(F.length("value") * F.col("n")), F.lit(0)).alias("characters"))
    known = table.sparkSession.createDataFrame([(n, f.name) for n, f in enumerate(table.schema)], "place int, column_name string")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return known.join(counted, "place", "left").select(
        F.lit(name).alias("table_name"), "column_name", zero("rows"), zero("filled"), zero("distinct_values"),
        F.when(text, F.coalesce("characters", F.lit(0))).cast("bigint").alias("characters"))


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The column profiles of several tables in one."""
    parts = [column_profile(table, name) for name, table in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
