"""What every device bought on every day, kept up to date in the state of a stream.

A micro-batch reads new events only. Which events were seen before, and the counts of each device
and day, are in Spark's state store, so the cost of a batch follows what has arrived, not the history.
State is spread over all partitions by event and then by device; rows of one device are added up
inside each task first, so a device with a large share of all events is no burden.

The number of state partitions is ``spark.sql.shuffle.partitions`` at the first start. For long
histories keep state outside the heap: set ``spark.sql.streaming.stateStore.providerClass`` to
``org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.functions.prices import price_value
from segmenta.operators.purchases import HIGH_VALUE_HIGH, HIGH_VALUE_LOW, REPEAT_MIN, valid_purchases
from segmenta.sources import fs
from segmenta.streaming.events import event_stream

COUNTS = "day string, scode string, purchases bigint, high_value bigint, max_price double"


class BuyerCounts:
    """Purchases per day and device below one folder.

    An event counts once for each day under which it was delivered, however often and however late.
    Each batch appends the new counts of the devices that it changed. Counts only ever grow, so the
    greatest one is the current one, and a batch that is written twice changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, low: float = HIGH_VALUE_LOW, high: float = HIGH_VALUE_HIGH):
        self.spark = spark
        self.low, self.high = low, high
        self.path = f"{root}/counts"
        self.checkpoint = f"{root}/_checkpoint"

    def receive(self, source: str, max_files_per_trigger: int | None = None, available_now: bool = True):
        """Count what has arrived since the last run; returns the streaming query.

        With ``available_now`` the call returns when everything there is has been read;
        otherwise the query keeps running.
        """
        path = self.path

        def keep(batch: DataFrame, number: int) -> None:
            batch.write.mode("append").parquet(path)

        events = (valid_purchases(event_stream(self.spark, source, max_files_per_trigger))
                  .select("event_id", "day", F.col("deviceid").alias("scode"), price_value("price").alias("price"))
                  .dropDuplicates(["event_id", "day"]))
        high = (F.col("price") > self.low) & (F.col("price") < self.high)
        counts = events.groupBy("day", "scode").agg(
            F.count(F.lit(1)).alias("purchases"), F.count_if(high).alias("high_value"),
            F.max(F.when(high, F.col("price"))).alias("max_price"))
        writer = counts.writeStream.outputMode("update").option("checkpointLocation", self.checkpoint).foreachBatch(keep)
        if not available_now:
            return writer.start()
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query

    def rows(self) -> DataFrame:
        """The current counts: ``(day, scode, purchases, high_value, max_price)``."""
        if not fs.exists(self.spark, self.path):
            return self.spark.createDataFrame([], COUNTS)
        return (self.spark.read.schema(COUNTS).parquet(self.path).groupBy("day", "scode")
                .agg(*[F.max(c).alias(c) for c in ("purchases", "high_value", "max_price")]))

    def repeat_buyers(self, min_count: int = REPEAT_MIN) -> DataFrame:
        """Devices with at least ``min_count`` purchases on a day."""
        return self.rows().where(F.col("purchases") >= min_count).select("day", "scode", F.col("purchases").alias("repeat_count"))

    def high_value_buyers(self) -> DataFrame:
        """Devices with a high-value purchase on a day, how many, and the greatest price."""
        return self.rows().where("high_value > 0").select("day", "scode", F.col("high_value").alias("events"), "max_price")
