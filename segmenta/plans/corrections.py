"""Bring stored results up to date when a source day arrives late."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.functions.days import check_day, day_range, shift
from segmenta.operators.profiles import SNAPSHOT_TABLES
from segmenta.plans.daily import DailyPipeline

REPORT = "scode string, day string, change string, segment_list array<string>"


def _reads(pipe: DailyPipeline, table: str, late_day: str, day: str) -> bool:
    """Whether the profiles of ``day`` take rows of ``late_day`` straight from a source."""
    if table == "user_activity":
        return late_day == shift(day, -1)
    return table in SNAPSHOT_TABLES and pipe.sources.newest_days([table], day)[table] == late_day


def _correct(pipe: DailyPipeline, table: str, day: str, rows: DataFrame) -> DataFrame | None:
    """Replace a stored day if its rows have changed; returns the rows before, or None."""
    columns = [c for c in rows.columns if c != "day"]
    rows, stored = rows.checkpoint(), pipe.warehouse.read_day(table, day).checkpoint()
    signed = rows.select(*columns, F.lit(1).alias("n")).unionByName(stored.select(*columns, F.lit(-1).alias("n")))
    if signed.groupBy(*columns).agg(F.sum("n").alias("n")).where("n != 0").isEmpty():
        return None
    pipe.warehouse.write_day(rows, table, day)
    return stored


def apply_late_source(pipe: DailyPipeline, table: str, late_day: str, first: str, last: str) -> DataFrame:
    """Correct the stored days ``first`` to ``last`` after rows of ``late_day`` arrived in a source table.

    Days go in ascending order. A day's members and profiles are worked out again only if they read
    the late rows or something that was corrected before, and written only if they differ. Stored
    queries may read any day, so all that name the table run again.

    Returns one row per profile that changed: scode, day, change (``new``, ``gone`` or ``changed``)
    and the segment_list it has now. Profiles of days before ``first`` aren't looked at.
    """
    check_day(late_day)
    named = any(re.search(rf"\b{table}\b", query, re.IGNORECASE) for _, query in pipe.active_queries())
    corrected, changes = set(), []
    for day in day_range(first, last):
        entries = table == "category_info" and _correct(pipe, "dictionary", day, pipe.new_dictionary(day, custom_entries=True)) is not None
        members = (named or shift(day, -2) in corrected) and _correct(pipe, "members", shift(day, -1), pipe.new_members(day)) is not None
        if not (entries or members or _reads(pipe, table, late_day, day)):
            continue
        before = _correct(pipe, "profiles", day, pipe.new_profiles(day))
        if before is not None:
            corrected.add(day)
            now = pipe.warehouse.read_day("profiles", day).select("scode", "segment_list")
            both = now.join(before.select("scode", F.col("segment_list").alias("before")), "scode", "full")
            change = F.when(F.col("before").isNull(), "new").when(F.col("segment_list").isNull(), "gone").otherwise("changed")
            changes.append(both.where(~F.col("before").eqNullSafe(F.col("segment_list"))).select("scode", F.lit(day).alias("day"), change.alias("change"), "segment_list"))
    return reduce(DataFrame.unionByName, changes) if changes else pipe.spark.createDataFrame([], REPORT)
