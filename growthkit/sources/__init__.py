"""Table schemas, readers and writers, and the canonical one-row-per-key views."""

from growthkit.sources.tables import Tables, load_tables, read_csv_table, read_table, write_csv_table

__all__ = ["Tables", "load_tables", "read_csv_table", "read_table", "write_csv_table"]
