"""Writing small input tables for tests: every input exists, most of them empty."""

from __future__ import annotations

from pyspark.sql import SparkSession

from segmenta.sources.schemas import INPUTS
from segmenta.sources.tables import SourceTables


def write_inputs(spark: SparkSession, folder: str, rows: dict[str, list[tuple]]) -> SourceTables:
    """Write each input table as ``<folder>/<name>.parquet`` and return readers for them."""
    for name, schema in INPUTS.items():
        df = spark.createDataFrame(rows.get(name, []), schema)
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return SourceTables(spark, folder)
