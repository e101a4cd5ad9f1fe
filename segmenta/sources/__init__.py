"""Input schemas, table readers and the day-partitioned table store."""

from segmenta.sources.tables import SourceTables, read_csv_table, read_jdbc, read_with_schema

__all__ = ["SourceTables", "read_csv_table", "read_jdbc", "read_with_schema"]
