"""Day keys: ``yyyyMMdd`` text, compared as text, shifted in Python.

Run days are job arguments, so day arithmetic happens once on the driver and the
result reaches the plan as a literal, which lets Spark prune day partitions.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DAY = re.compile(r"^\d{8}$")


def check_day(day: str) -> str:
    """Validate a ``yyyyMMdd`` day and return it unchanged."""
    if not isinstance(day, str) or not _DAY.match(day):
        raise ValueError(f"day must be yyyyMMdd text, got {day!r}")
    _dt.datetime.strptime(day, "%Y%m%d")
    return day


def to_date(day: str) -> _dt.date:
    return _dt.datetime.strptime(check_day(day), "%Y%m%d").date()


def from_date(value: _dt.date) -> str:
    return value.strftime("%Y%m%d")


def shift(day: str, days: int) -> str:
    """``day`` moved by ``days`` calendar days (negative goes back)."""
    return from_date(to_date(day) + _dt.timedelta(days=days))


def day_range(first: str, last: str) -> list[str]:
    """Every day from ``first`` to ``last`` inclusive, ascending."""
    start, end = to_date(first), to_date(last)
    return [from_date(start + _dt.timedelta(days=i)) for i in range((end - start).days + 1)]


def days_between(later: str, earlier: str) -> int:
    return (to_date(later) - to_date(earlier)).days


def day_col(c: str | Column = "day") -> Column:
    """A ``yyyyMMdd`` text column as a date."""
    col = F.col(c) if isinstance(c, str) else c
    return F.to_date(col, "yyyyMMdd")


def on_day(df: DataFrame, day: str) -> DataFrame:
    """Rows of one day partition."""
    return df.where(F.col("day") == F.lit(check_day(day)))


def latest_day(df: DataFrame, as_of: str | None = None) -> str | None:
    """Greatest ``day`` of the table that is not after ``as_of`` (None when there is none).

    One small aggregate over the day column only; on a day-partitioned table it
    reads partition values and footers, not rows.
    """
    days = df.select("day")
    if as_of is not None:
        days = days.where(F.col("day") <= F.lit(check_day(as_of)))
    return days.agg(F.max("day")).first()[0]


def latest_days(tables: dict[str, DataFrame], as_of: str) -> dict[str, str | None]:
    """``latest_day`` of several tables, found with one job."""
    check_day(as_of)
    parts = [df.select("day").where(F.col("day") <= as_of).agg(F.max("day").alias("d"))
             .select(F.lit(name).alias("name"), "d") for name, df in tables.items()]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    found = {r.name: r.d for r in stacked.collect()}
    return {name: found.get(name) for name in tables}


def latest_snapshot(df: DataFrame, as_of: str | None = None,
                    snapshot_day: str | None | bool = False) -> DataFrame:
    """Rows of the newest snapshot not after ``as_of`` (one day for the whole table).

    ``snapshot_day`` passes a day already looked up (None meaning there is none).
    """
    newest = latest_day(df, as_of) if snapshot_day is False else snapshot_day
    if newest is None:
        return df.limit(0)
    return on_day(df, newest)
