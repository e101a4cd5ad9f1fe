"""Purchase audiences and event reports over the retargeting event table.

Filters compare the partition column ``day`` with literals, so a day-partitioned
table reads only the days asked for. Aggregations on the device are
partial-aggregated before the shuffle, so a device holding a large share of
all events costs one pre-reduced row per task, not its raw rows. Copies of an
event are removed with an aggregate on ``event_id`` (map-side combined) rather
than a window, for the same reason.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmenta.functions.days import check_day, day_col, shift
from segmenta.functions.ids import platform_id_type
from segmenta.functions.prices import is_bad_price, price_value

PURCHASE = "purchase"
SENTINEL_DEVICE = "-"
HIGH_VALUE_LOW = 10_000_000
HIGH_VALUE_HIGH = 90_000_000
REPEAT_MIN = 3


def valid_purchases(events: DataFrame) -> DataFrame:
    """Purchase rows with a real device and a known platform (not NULL, not ``null``)."""
    return events.where((F.col("event_name") == PURCHASE)
                        & (F.col("deviceid") != SENTINEL_DEVICE)
                        & F.col("platform").isNotNull() & (F.col("platform") != "null"))


def high_value_buyers(events: DataFrame, day: str, low: float = HIGH_VALUE_LOW,
                      high: float = HIGH_VALUE_HIGH) -> DataFrame:
    """Purchase rows of ``day`` with ``low < price < high``; one row per event row."""
    rows = valid_purchases(events.where(F.col("day") == check_day(day)))
    priced = rows.select(F.col("deviceid").alias("scode"), price_value("price").alias("price"),
                         "platform")
    return priced.where((F.col("price") > low) & (F.col("price") < high))


def high_value_preview(events: DataFrame, day: str, low: float = HIGH_VALUE_LOW,
                       high: float = HIGH_VALUE_HIGH) -> DataFrame:
    """High-value purchases with the id type of their platform, most expensive first."""
    return (high_value_buyers(events, day, low, high)
            .select("scode", platform_id_type("platform").alias("id_type"), "price")
            .orderBy(F.col("price").desc()))


def _repeat(rows: DataFrame, min_count: int) -> DataFrame:
    return (valid_purchases(rows).groupBy(F.col("deviceid").alias("scode"))
            .agg(F.count(F.lit(1)).alias("repeat_count"))
            .where(F.col("repeat_count") >= min_count))


def repeat_buyers(events: DataFrame, day: str, min_count: int = REPEAT_MIN) -> DataFrame:
    """Devices with at least ``min_count`` purchase rows on ``day`` (copies count)."""
    return _repeat(events.where(F.col("day") == check_day(day)), min_count)


def repeat_buyers_lookback(events: DataFrame, day: str, days: int = 7,
                           min_count: int = REPEAT_MIN) -> DataFrame:
    """Devices with at least ``min_count`` purchase rows over the ``days`` days ending on ``day``."""
    first = shift(check_day(day), -(days - 1))
    return _repeat(events.where((F.col("day") >= first) & (F.col("day") <= day)), min_count)


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: of copies under several days, that of the first day."""
    rest = [c for c in events.columns if c != "event_id"]
    first = events.groupBy("event_id").agg(F.min_by(F.struct(*rest), "day").alias("e"))
    return first.select(*[F.col(c) if c == "event_id" else F.col(f"e.{c}").alias(c)
                          for c in events.columns])


def purchase_daily_summary(events: DataFrame) -> DataFrame:
    """Purchases, buyers, revenue and priced events per day and platform."""
    rows = distinct_events(events.where((F.col("event_name") == PURCHASE)
                                        & (F.col("deviceid") != SENTINEL_DEVICE)))
    return summarize_purchases(rows)


def summarize_purchases(rows: DataFrame) -> DataFrame:
    priced = rows.select("day", "platform", "deviceid", price_value("price").alias("value"))
    return priced.groupBy("day", "platform").agg(
        F.count(F.lit(1)).alias("purchases"), F.count_distinct("deviceid").alias("buyers"),
        F.sum("value").alias("revenue"), F.count("value").alias("priced"))


def heavy_devices(events: DataFrame, day: str, factor: float = 100.0) -> DataFrame:
    """Devices with more than ``factor`` times the mean events per device on ``day``."""
    rows = events.where((F.col("day") == check_day(day)) & (F.col("deviceid") != SENTINEL_DEVICE))
    per_device = rows.groupBy(F.col("deviceid").alias("scode")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum((F.col("event_name") == PURCHASE).cast("long")).alias("purchases"))
    totals = per_device.agg(F.sum("events").alias("rows"), F.count(F.lit(1)).alias("devices")).first()
    if not totals.devices:
        return per_device.limit(0)
    mean = totals.rows / totals.devices
    return per_device.where(F.col("events") > F.lit(factor * mean))


def late_events_report(events: DataFrame) -> DataFrame:
    """Distinct events per partition day and lag (partition day minus event date), lag not 0."""
    lag = F.datediff(day_col("day"), F.to_date("event_time")).alias("lag_days")
    return (distinct_events(events.select("event_id", "day", "event_time"))
            .select("day", lag).where(F.col("lag_days") != 0)
            .groupBy("day", "lag_days").agg(F.count(F.lit(1)).alias("events")))


def clean_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id`` with ``price_value`` added.

    The latest ``event_time`` wins, then the first day under which it was delivered.

    ``max_by`` over a struct is a partial aggregate, so a large group of copies is
    reduced inside each task before the shuffle.
    """
    cols = ["deviceid", "platform", "event_name", "price", "event_time", "day"]
    latest = (events.groupBy("event_id")
              .agg(F.max_by(F.struct(*cols), F.struct("event_time", -F.col("day").cast("int"))).alias("e"))
              .select("event_id", *[F.col(f"e.{c}").alias(c) for c in cols]))
    return latest.withColumn("price_value", price_value("price"))


def quarantine(clean: DataFrame) -> DataFrame:
    """Rows whose price is present but not a number, with a reason."""
    return clean.where(is_bad_price("price")).withColumn("reason", F.lit("bad_price"))


# ---- visits -----------------------------------------------------------------------------

VISIT_COUNTS = {"views": "view_item", "carts": "add_to_cart", "purchases": PURCHASE}


def _numbered(rows: DataFrame, keys: list[str], gap: timedelta) -> DataFrame:
    """Number the visits of each key: a new one begins more than ``gap`` after the row before."""
    order = Window.partitionBy(*keys).orderBy("start_time", "end_time")
    late = F.col("start_time") > F.lag("end_time").over(order) + F.lit(gap)
    return (rows.withColumn("late", F.coalesce(late, F.lit(False)).cast("int"))
            .withColumn("visit", F.sum("late").over(order)).drop("late"))


def _visits(rows: DataFrame, keys: list[str], gap: timedelta) -> DataFrame:
    sums = ["events", *VISIT_COUNTS, "revenue"]
    return _numbered(rows, keys, gap).groupBy(*keys, "visit").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), *[F.sum(c).alias(c) for c in sums]).drop("visit")


def shopping_visits(events: DataFrame, gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """The visits of each device and what they led to: views, carts, purchases and revenue.

    A visit ends when the next event is more than ``gap`` away; days don't matter. Visits are cut
    within each hour first and then joined over hours, so that a device with a large share of all
    events is spread over tasks by hour.
    """
    named: dict[str, Column] = {name: (F.col("event_name") == event).cast("long") for name, event in VISIT_COUNTS.items()}
    rows = (events.where((F.col("deviceid") != SENTINEL_DEVICE) & F.col("platform").isNotNull() & (F.col("platform") != "null"))
            .select("event_id", "deviceid", "event_name", "price", "event_time").dropDuplicates(["event_id"]))
    revenue = F.when(F.col("event_name") == PURCHASE, F.coalesce(price_value("price"), F.lit(0.0))).otherwise(0.0)
    single = rows.select(F.col("deviceid").alias("scode"), F.date_format("event_time", "yyyyMMddHH").alias("hour"),
                         F.col("event_time").alias("start_time"), F.col("event_time").alias("end_time"), F.lit(1).cast("long").alias("events"),
                         *[c.alias(name) for name, c in named.items()], revenue.alias("revenue"))
    return _visits(_visits(single, ["scode", "hour"], gap).drop("hour"), ["scode"], gap)
