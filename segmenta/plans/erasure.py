"""Erase devices from every table that knows them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.functions.joins import broadcast_if, is_small


def erase_devices(tables: dict[str, tuple[DataFrame, str]], ids: DataFrame, folder: str) -> DataFrame:
    """Write each table anew below ``folder``, without the rows of some devices.

    ``tables`` gives each table with its id column; ``ids`` has one column of device ids. The given
    tables are only read, and all other rows stay as they are, also repeated ones and those without
    an id. Returns source, rows_erased, rows_left and devices_erased, one row per table.
    """
    gone = ids.toDF("_gone").where("_gone is not null").distinct().checkpoint()
    gone = broadcast_if(gone, is_small(gone))
    spark, report = ids.sparkSession, []
    for name, (table, column) in tables.items():
        is_gone = table[column] == F.col("_gone")
        table.join(gone, is_gone, "left_anti").write.parquet(f"{folder}/{name}")
        # Counted per device first, so that a device with very many rows is no burden.
        per_device = table.join(gone, is_gone, "left_semi").groupBy(column).agg(F.count("*").alias("rows"))
        erased, devices = per_device.agg(F.coalesce(F.sum("rows"), F.lit(0)), F.count("*")).first()
        report.append((name, erased, spark.read.parquet(f"{folder}/{name}").count(), devices))
    return spark.createDataFrame(report, "source string, rows_erased long, rows_left long, devices_erased long")
