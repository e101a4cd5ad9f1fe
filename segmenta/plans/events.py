"""Clean event table: one row per event, numeric price, quarantine of bad prices.

The clean table and the quarantine are partitioned by the event's arrival day
(the ``day`` column is never changed for late rows). A batch load replaces the
day partitions it writes (dynamic partition overwrite), so reloading the same
files leaves one copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from segmenta.operators.purchases import clean_events, quarantine
from segmenta.sources import fs
from segmenta.sources.schemas import CLEAN_EVENTS
from segmenta.sources.warehouse import Warehouse


def ingest_events(spark: SparkSession, raw: DataFrame, warehouse: Warehouse,
                  first: str | None = None, last: str | None = None) -> DataFrame:
    """Load raw events (read with the declared schema) into the clean table.

    ``first`` and ``last`` limit the load to some arrival days. The clean rows are computed and
    written once; the quarantine is then read back from the days just written. Both tables are
    rebalanced by day, so the number of files follows the size of a day, not the number of tasks.
    A loaded day without bad prices replaces its quarantine with an empty one.
    """
    if first:
        raw = raw.where(F.col("day") >= first)
    if last:
        raw = raw.where(F.col("day") <= last)
    clean = clean_events(raw).select(*[f.name for f in CLEAN_EVENTS.fields])
    (clean.hint("rebalance", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(warehouse.table_path("events")))
    # Day values of the load: one per partition day, a short list.
    days = [r.day for r in raw.select("day").distinct().collect()]
    written = read_clean_events(spark, warehouse).where(F.col("day").isin(days))
    bad = quarantine(written)
    (bad.hint("rebalance", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(warehouse.table_path("quarantine")))
    filled = {r.day for r in bad.select("day").distinct().collect()}
    for day in sorted(set(days) - filled):
        path = f"{warehouse.table_path('quarantine')}/day={day}"
        if fs.exists(spark, path):
            bad.limit(0).drop("day").write.mode("overwrite").parquet(path)
    return read_clean_events(spark, warehouse)


def read_clean_events(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    return (spark.read.schema(CLEAN_EVENTS).parquet(warehouse.table_path("events"))
            .select(*[f.name for f in CLEAN_EVENTS.fields]))


def read_quarantine(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    schema = StructType(CLEAN_EVENTS.fields + [StructField("reason", StringType(), True)])
    return spark.read.schema(schema).parquet(warehouse.table_path("quarantine"))
