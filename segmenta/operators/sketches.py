"""Approximate counts for fast sizing: distinct devices and size quantiles.

Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``), which
are partial aggregates: each task ships one small sketch per key instead of
device ids, so a key with a third of all devices costs the same as any other.
Sketches of different keys can be merged later (``hll_union``), which sizes a
union of audiences without touching device ids again. Quantiles use Spark's
``percentile_approx`` (a mergeable quantile summary).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.operators.purchases import valid_purchases

# log2 of the number of HLL buckets: 2^14 buckets give about 0.8% standard error,
# so 95% of estimates fall within 2% of the exact count.
HLL_LG_K = 14
# 2^17 buckets give about 0.3%, so that of hundreds of days none is off by 2%.
DAILY_LG_K = 17
# Rank accuracy of the quantile summary: error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000
PROFILE_SIZE_QUANTILES = [0.25, 0.5, 0.75, 0.9, 0.99]


def distinct_sketches(df: DataFrame, key: str, value: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """One HLL sketch of the distinct ``value`` per ``key`` (column ``sketch``)."""
    return df.groupBy(key).agg(F.hll_sketch_agg(F.col(value), lg_k).alias("sketch"))


def estimate(sketches: DataFrame, key: str, name: str) -> DataFrame:
    return sketches.select(key, F.hll_sketch_estimate("sketch").cast("long").alias(name))


def approx_segment_reach(profiles: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated devices per segment over all id types."""
    held = profiles.select("scode", F.explode("segment_list").alias("segment"))
    return estimate(distinct_sketches(held, "segment", "scode", lg_k), "segment", "devices_est")


def approx_audience_sizes(members: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct devices per audience."""
    rows = members.where(F.col("scode").isNotNull())
    return estimate(distinct_sketches(rows, "custom_segment", "scode", lg_k), "custom_segment",
                    "devices_est")


def approx_union_size(sketches: DataFrame, codes: list[str]) -> int:
    """Estimated distinct devices in the union of the given audiences.

    ``sketches`` is ``distinct_sketches(members, "custom_segment", "scode")``; the
    union merges the audiences' sketches, never their device ids.
    """
    merged = (sketches.where(F.col("custom_segment").isin(list(codes)))
              .agg(F.hll_union_agg("sketch", True).alias("u")))
    value = merged.select(F.hll_sketch_estimate("u")).first()[0]
    return int(value or 0)


def approx_profile_size_quantiles(profiles: DataFrame, quantiles=None,
                                  accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of profile size per id type, one row per quantile."""
    qs = list(quantiles or PROFILE_SIZE_QUANTILES)
    sizes = profiles.select("scode_type", F.size("segment_list").alias("size"))
    per_type = sizes.groupBy("scode_type").agg(
        F.percentile_approx("size", qs, accuracy).alias("est"))
    return per_type.select(
        "scode_type",
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                              F.col("est").alias("size_est"))))\
        .select("scode_type", F.col("q").cast("double"), F.col("size_est").cast("int"))


def approx_daily_buyers(events: DataFrame, lg_k: int = DAILY_LG_K) -> DataFrame:
    """Estimated distinct purchasing devices per partition day."""
    rows = valid_purchases(events).select("day", "deviceid")
    return estimate(distinct_sketches(rows, "day", "deviceid", lg_k), "day", "buyers_est")


# ---- campaigns --------------------------------------------------------------------------

# 2^15 hashes are kept of an audience, at most 256 kB; the error is about 0.55% of all devices
# that take part.
THETA_LG_K = 15


def audience_summaries(members: DataFrame) -> DataFrame:
    """A sketch of the devices of each audience, ``(custom_segment, devices)``.

    Theta sketches can be united and taken from each other, so that campaigns are sized without
    reading device ids again.
    """
    return (members.where(F.col("scode").isNotNull()).groupBy("custom_segment")
            .agg(F.theta_sketch_agg("scode", THETA_LG_K).alias("devices")))


def estimate_campaign_reach(summaries: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Estimated devices that each campaign reaches, ``(campaign, devices_est)``.

    ``campaigns`` has campaign and the arrays included and excluded: a device is reached if it is in
    an included audience and in no excluded one. Audiences without a summary are empty.
    """
    sides = {"included": F.explode("included"), "excluded": F.explode("excluded")}
    named = [campaigns.select("campaign", codes.alias("custom_segment"), F.lit(side).alias("side")) for side, codes in sides.items()]
    united = (named[0].unionByName(named[1]).distinct().join(summaries, "custom_segment")
              .groupBy("campaign", "side").agg(F.theta_union_agg("devices", THETA_LG_K).alias("devices")))
    both = (campaigns.select("campaign").distinct()
            .join(united.where("side = 'included'").select("campaign", F.col("devices").alias("wanted")), "campaign", "left")
            .join(united.where("side = 'excluded'").select("campaign", F.col("devices").alias("unwanted")), "campaign", "left"))
    reached = F.when(F.col("unwanted").isNull(), F.col("wanted")).otherwise(F.theta_difference("wanted", "unwanted"))
    return both.select("campaign", F.coalesce(F.theta_sketch_estimate(reached), F.lit(0)).cast("long").alias("devices_est"))
