"""Lookup tables: broadcast within bounds of rows and bytes only, and freed after use."""

from __future__ import annotations

from pyspark.sql import functions as F

from segmenta.functions.joins import is_small, released_lookups, sized_broadcast


def _broadcasts(spark, lookup) -> bool:
    joined = spark.range(10).withColumn("code", F.col("id").cast("string")).join(lookup, "code")
    return "ResolvedHint (strategy=broadcast)" in joined._jdf.queryExecution().analyzed().toString()


def test_rows_and_bytes_are_bounded(spark):
    codes = spark.range(100).select(F.col("id").cast("string").alias("code"), F.repeat(F.lit("é"), 500).alias("name"), F.lit(None).cast("array<string>").alias("a.b"))
    with released_lookups():
        assert _broadcasts(spark, sized_broadcast(codes))
        assert not _broadcasts(spark, sized_broadcast(codes, max_rows=99))
        assert not _broadcasts(spark, sized_broadcast(codes, max_bytes=100_000))  # 100 names of 1000 bytes, and their codes
    assert is_small(codes, max_bytes=101_000) and not is_small(codes, max_bytes=100_000) and not is_small(codes, max_rows=99)
    assert is_small(codes.where("false"), max_rows=0, max_bytes=0)


def test_lookups_are_freed(spark):
    codes, other = (spark.range(n).select(F.col("id").cast("string").alias("code")) for n in (7, 8))
    held = sized_broadcast(other)
    with released_lookups():
        sized_broadcast(codes)
        assert codes.is_cached
    assert not codes.is_cached and other.is_cached
    other.unpersist()
    assert held.count() == 8
