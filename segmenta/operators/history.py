"""From which day to which day each device held each segment.

Spans that have ended never change, so they are written once, under the day on which they ended.
Only open spans are compared with the profiles of a new day.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.functions.days import check_day, day_col, shift
from segmenta.sources.warehouse import Warehouse

OPEN, CLOSED = "open_spans", "closed_spans"


def add_day(store: Warehouse, profiles: DataFrame, day: str) -> None:
    """Add the profiles of ``day`` to the stored history.

    Days are added in ascending order. A day without profiles, or one that was left out, ends all
    spans. Adding the newest day again replaces it; older ones can't change and are left alone.
    """
    stored = store.days(OPEN)
    if stored and check_day(day) < stored[-1]:
        if day not in stored:
            raise ValueError(f"{day} lies before {stored[-1]}, the newest day of the history")
        return
    before = max((d for d in stored if d < day), default=None)
    spans = store.read_day(OPEN, before or "")  # empty on the first day
    followed = follow_spans(spans, profiles, day, unbroken=before == shift(day, -1)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Open spans go last: their day shows that both tables are complete.
        if before is not None:
            store.write_day(followed.where("ended").withColumnRenamed("old_day", "first_day"), CLOSED, before)
        store.write_day(followed.where("new_day is not null").withColumnRenamed("new_day", "first_day"), OPEN, day)
    finally:
        followed.unpersist()


def follow_spans(spans: DataFrame, profiles: DataFrame, day: str, unbroken: bool = True) -> DataFrame:
    """What becomes of open ``spans`` with the profiles of ``day``, in one shuffle of both.

    One row per device and segment: ``old_day``, when an open span began; ``ended``, whether it ends
    before ``day``; and ``new_day``, when the span began that is open on ``day``, NULL if none is.
    unbroken: whether the spans were open on the day before; if not, all of them end
    """
    held = profiles.select("scode", F.explode("segment_list").alias("segment"), F.lit(None).cast("string").alias("old_day"), F.lit(True).alias("held"))
    open_before = spans.select("scode", "segment", F.col("first_day").alias("old_day"), F.lit(False).alias("held"))
    both = open_before.unionByName(held).groupBy("scode", "segment").agg(F.max("old_day").alias("old_day"), F.max("held").alias("held"))
    goes_on = F.col("held") & F.lit(unbroken)
    began = F.when(goes_on, F.coalesce("old_day", F.lit(day))).when(F.col("held"), F.lit(day))
    return both.select("scode", "segment", "old_day", (F.col("old_day").isNotNull() & ~goes_on).alias("ended"), began.alias("new_day"))


def profile_history(store: Warehouse) -> DataFrame:
    """The whole history: scode, segment, first_day, last_day, days and is_open, one row per span."""
    newest = max(store.days(OPEN), default="")
    ended = store.read(CLOSED).where(F.col("day") < newest).withColumn("is_open", F.lit(False))
    still = store.read(OPEN).where(F.col("day") == newest).withColumn("is_open", F.lit(True))
    spans = ended.unionByName(still).withColumnRenamed("day", "last_day")
    days = F.datediff(day_col("last_day"), day_col("first_day")) + 1
    return spans.select("scode", "segment", "first_day", "last_day", days.alias("days"), "is_open")
