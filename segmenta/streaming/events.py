"""Streaming event jobs: clean ingest, high-value buyers, repeat buyers, daily totals.

The stream only appends: every micro-batch adds its own files to an event log partitioned by
``day``, through Spark's file sink. The sink lists each batch's files in its own commit log, so a
batch that stopped half-way or is replayed after a restart leaves nothing twice, and stored rows
are never rewritten. Copies of an event, within a batch or days apart, are resolved when the log is
read, by the same operators that the batch jobs use; the two can't drift apart.

Late events are never dropped: no watermark is declared, and rows count for their partition day
however late they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.functions.prices import price_value
from segmenta.operators.purchases import (
    HIGH_VALUE_HIGH, HIGH_VALUE_LOW, REPEAT_MIN, clean_events, distinct_events,
    purchase_daily_summary, quarantine, valid_purchases,
)
from segmenta.sources import fs
from segmenta.sources.schemas import CLEAN_EVENTS, RETARGETING_EVENTS


def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Retargeting event files under ``path`` as a stream, with the declared schema.

    ``path`` is a folder of event files (partitioned by day or not); a path to a
    single file streams that file through its folder and a file-name filter.
    """
    reader = spark.readStream.schema(RETARGETING_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not fs.is_dir(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


class EventLog:
    """All events received so far, below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root}/events"
        self.checkpoint = f"{root}/_checkpoint"

    def receive(self, source: str, max_files_per_trigger: int | None = None,
                available_now: bool = True):
        """Append what has arrived since the last run; returns the streaming query.

        With ``available_now`` the call returns when everything there is has been read;
        otherwise the query keeps running.
        """
        writer = (event_stream(self.spark, source, max_files_per_trigger).writeStream
                  .format("parquet").partitionBy("day").option("path", self.path)
                  .option("checkpointLocation", self.checkpoint))
        if not available_now:
            return writer.start()
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query

    def rows(self, first: str | None = None, last: str | None = None) -> DataFrame:
        """Raw rows of the partition days ``first`` to ``last`` (all by default), copies included.

        A copy may arrive under a later day; limit the days only where that can't matter.
        """
        if not fs.exists(self.spark, f"{self.path}/_spark_metadata"):
            return self.spark.createDataFrame([], RETARGETING_EVENTS)
        rows = self.spark.read.schema(RETARGETING_EVENTS).parquet(self.path)
        if first:
            rows = rows.where(F.col("day") >= first)
        if last:
            rows = rows.where(F.col("day") <= last)
        return rows.select(*[f.name for f in RETARGETING_EVENTS.fields])


def clean_table(events: DataFrame) -> DataFrame:
    """The clean event table: one row per event with its numeric price."""
    return clean_events(events).select(*[f.name for f in CLEAN_EVENTS.fields])


def bad_prices(events: DataFrame) -> DataFrame:
    """The quarantine that belongs to ``clean_table``."""
    return quarantine(clean_table(events))


def high_value_by_day(events: DataFrame, low: float = HIGH_VALUE_LOW,
                      high: float = HIGH_VALUE_HIGH) -> DataFrame:
    """Per (day, device): distinct high-value purchase events and the greatest price."""
    rows = distinct_events(valid_purchases(events)).withColumn("price", price_value("price"))
    return (rows.where((F.col("price") > low) & (F.col("price") < high))
            .groupBy("day", F.col("deviceid").alias("scode"))
            .agg(F.count(F.lit(1)).alias("events"), F.max("price").alias("max_price")))


def repeat_buyers_by_day(events: DataFrame, min_count: int = REPEAT_MIN) -> DataFrame:
    """Devices with at least ``min_count`` distinct purchase events on a day."""
    return (distinct_events(valid_purchases(events))
            .groupBy("day", F.col("deviceid").alias("scode"))
            .agg(F.count(F.lit(1)).alias("repeat_count"))
            .where(F.col("repeat_count") >= min_count))


def purchase_summary(events: DataFrame) -> DataFrame:
    """Daily purchases, buyers, revenue and priced events per platform."""
    return purchase_daily_summary(events)
