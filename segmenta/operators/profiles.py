"""Profiles: six code sources merged into one segment list per device.

Every source yields long-form ``(scode, segment)`` pairs. The profile build stays
in long form until the very end: it filters ids and codes row by row, keeps only
exposed codes with a broadcast semi-join (size checked), and groups by device
once. That is a single shuffle on ``scode`` for the whole job, where a
per-source grouping would shuffle four times. Snapshot sources read only their
newest day not after the run day, found with a one-column aggregate, so the
main scans prune to one day partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.functions.days import check_day, latest_snapshot, on_day, shift
from segmenta.functions.ids import classify_ids, is_excluded_id
from segmenta.functions.joins import broadcast_if, is_small, sized_broadcast
from segmenta.operators.dictionary import (
    CARRIER_TABLE, CATEGORY_TABLE, exposed_codes, exposed_lookup,
)

SOURCES = ("activity", "persona", "location", "prediction", "carrier", "custom")

# Location values that carry no region.
UNKNOWN_REGION = "0"


def _pairs(df: DataFrame) -> DataFrame:
    return df.select(F.col("scode").cast("string"), F.col("segment").cast("string"))


def _empty_map() -> F.Column:
    return F.create_map().cast("map<int,int>")


def activity_keys(activity: DataFrame, day: str) -> DataFrame:
    """``(scode, key)`` for every category and brand map key of the activity of ``day``.

    Both maps are unnested in one pass over the day partition.
    """
    rows = on_day(activity, day)
    keys = F.concat(F.map_keys(F.coalesce("cate_map_coupang", _empty_map())),
                    F.map_keys(F.coalesce("brand_map", _empty_map())))
    exploded = rows.select(F.col("deviceid").alias("scode"), F.explode(keys).alias("key"))
    return exploded.select("scode", F.col("key").cast("string").alias("key"))


def _lookup(df: DataFrame, small: bool | None) -> DataFrame:
    return sized_broadcast(df) if small is None else broadcast_if(df, small)


def activity_segments(activity: DataFrame, dictionary: DataFrame, run_day: str,
                      lookup_table: str = CATEGORY_TABLE, distinct: bool = True,
                      small: bool | None = None) -> DataFrame:
    """Activity of D-1 translated through exposed entries of the category table.

    ``small`` tells that the dictionary was already found small enough to broadcast.
    """
    keys = activity_keys(activity, shift(check_day(run_day), -1))
    lookup = _lookup(exposed_lookup(dictionary, lookup_table), small)
    out = _pairs(keys.join(lookup, "key"))
    return out.distinct() if distinct else out


def persona_segments(persona: DataFrame, run_day: str, distinct: bool = True,
                     snapshot_day: str | None | bool = False) -> DataFrame:
    """Persona codes of the newest snapshot; a NULL array drops the whole row."""
    snap = latest_snapshot(persona, run_day, snapshot_day)
    codes = F.explode(F.concat("ic_segment_list", "apc_segment_list"))
    out = _pairs(snap.select("scode", codes.alias("segment")).where(F.col("segment").isNotNull()))
    return out.distinct() if distinct else out


def location_segments(locations: DataFrame, run_day: str, distinct: bool = True,
                      snapshot_day: str | None | bool = False) -> DataFrame:
    """``h`` + home and ``w`` + work region codes of the newest snapshot."""
    snap = latest_snapshot(locations, run_day, snapshot_day)

    def code(prefix: str, c: str) -> F.Column:
        v = F.col(c)
        return F.when(v.isNotNull() & (v != UNKNOWN_REGION), F.concat(F.lit(prefix), v))

    codes = F.explode(F.array(code("h", "home_address"), code("w", "work_address")))
    out = _pairs(snap.select("scode", codes.alias("segment")).where(F.col("segment").isNotNull()))
    return out.distinct() if distinct else out


def predicted_segments(predictions: DataFrame, run_day: str, distinct: bool = True,
                       snapshot_day: str | None | bool = False) -> DataFrame:
    """Predicted target codes of the newest snapshot."""
    snap = latest_snapshot(predictions, run_day, snapshot_day)
    out = _pairs(snap.select("scode", F.explode("target_segments").alias("segment"))
                 .where(F.col("segment").isNotNull()))
    return out.distinct() if distinct else out


def carrier_values(carriers: DataFrame, run_day: str,
                   snapshot_day: str | None | bool = False) -> DataFrame:
    snap = latest_snapshot(carriers, run_day, snapshot_day)
    return snap.select("scode", F.col("pred_carrier").cast("string").alias("key"))


def carrier_segments(carriers: DataFrame, dictionary: DataFrame, run_day: str,
                     distinct: bool = True, snapshot_day: str | None | bool = False,
                     small: bool | None = None) -> DataFrame:
    """Predicted carrier of the newest snapshot translated to its dictionary code."""
    lookup = _lookup(exposed_lookup(dictionary, CARRIER_TABLE), small)
    out = _pairs(carrier_values(carriers, run_day, snapshot_day).join(lookup, "key"))
    return out.distinct() if distinct else out


def custom_segments(members: DataFrame, distinct: bool = True) -> DataFrame:
    """Custom audience codes per device from a members table (rows of one day)."""
    out = _pairs(members.where(F.col("scode").isNotNull())
                 .select("scode", F.col("custom_segment").alias("segment")))
    return out.distinct() if distinct else out


SNAPSHOT_TABLES = ("persona_count", "geo_locations", "predict_segments", "prediction_carrier")


def snapshot_days(sources, run_day: str) -> dict[str, str | None]:
    """Newest day not after ``run_day`` of each snapshot source."""
    return sources.newest_days(SNAPSHOT_TABLES, run_day)


def source_pairs(sources, dictionary: DataFrame, members: DataFrame, run_day: str,
                 distinct: bool = False, small: bool | None = None) -> dict[str, DataFrame]:
    """The pairs of all six sources for run day ``run_day``, by source name.

    Snapshot days are looked up together and the dictionary is size-checked once.
    """
    days = snapshot_days(sources, check_day(run_day))
    small = is_small(dictionary) if small is None else small
    return {
        "activity": activity_segments(sources.user_activity, dictionary, run_day,
                                      distinct=distinct, small=small),
        "persona": persona_segments(sources.persona_count, run_day, distinct=distinct,
                                    snapshot_day=days["persona_count"]),
        "location": location_segments(sources.geo_locations, run_day, distinct=distinct,
                                      snapshot_day=days["geo_locations"]),
        "prediction": predicted_segments(sources.predict_segments, run_day, distinct=distinct,
                                         snapshot_day=days["predict_segments"]),
        "carrier": carrier_segments(sources.prediction_carrier, dictionary, run_day,
                                    distinct=distinct, snapshot_day=days["prediction_carrier"],
                                    small=small),
        "custom": custom_segments(members, distinct=distinct),
    }


def stack(frames) -> DataFrame:
    frames = list(frames)
    return reduce(lambda a, b: a.unionByName(b), frames)


def clean_pairs(pairs: DataFrame) -> DataFrame:
    """Drop pairs with a NULL or ``CID`` id, or a NULL or empty code."""
    return pairs.where(~is_excluded_id("scode") & F.col("segment").isNotNull()
                       & (F.col("segment") != ""))


def merge_segments(pair_frames) -> DataFrame:
    """One sorted distinct code list per device, before the dictionary whitelist."""
    pairs = clean_pairs(stack(pair_frames))
    return pairs.groupBy("scode").agg(F.sort_array(F.collect_set("segment")).alias("segment_list"))


def restrict_to_dictionary(pairs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Keep pairs whose code is exposed in the dictionary (a broadcast semi-join)."""
    return pairs.join(sized_broadcast(exposed_codes(dictionary)), "segment", "left_semi") \
        .select("scode", "segment")


def profile_pairs(pairs: DataFrame, dictionary: DataFrame, id_mode: str = "default",
                  small: bool | None = None) -> DataFrame:
    """The pairs that profiles hold: ``(segment, scode, scode_type)`` of valid ids and exposed codes."""
    typed = (clean_pairs(pairs)
             .withColumn("scode_type", classify_ids("scode", id_mode))
             .where(F.col("scode_type").isin("idfa", "adid")))
    return typed.join(_lookup(exposed_codes(dictionary), small), "segment", "left_semi")


def build_profiles_from_pairs(pairs: DataFrame, dictionary: DataFrame, run_day: str,
                              id_mode: str = "default", small: bool | None = None) -> DataFrame:
    """Profiles of ``run_day`` from raw source pairs.

    Ids are classified and filtered before the shuffle; exposed codes are kept by
    a broadcast semi-join; devices are grouped once.
    """
    kept = profile_pairs(pairs, dictionary, id_mode, small)
    return (kept.groupBy("scode", "scode_type")
            .agg(F.sort_array(F.collect_set("segment")).alias("segment_list"))
            .select("scode", "segment_list", F.lit(run_day).alias("day"), "scode_type"))


def build_profiles(sources, dictionary: DataFrame, members: DataFrame, run_day: str,
                   id_mode: str = "default") -> DataFrame:
    """The flagship profile build for ``run_day``.

    ``members`` are the custom audience members of D-1. Returns
    ``(scode, segment_list, day, scode_type)``.
    """
    small = is_small(dictionary)
    pairs = stack(source_pairs(sources, dictionary, members, check_day(run_day),
                               small=small).values())
    return build_profiles_from_pairs(pairs, dictionary, run_day, id_mode, small)


def explode_profiles(profiles: DataFrame) -> DataFrame:
    """Long form ``(scode, scode_type, day, segment)`` of profile rows."""
    return profiles.select("scode", "scode_type", "day", F.explode("segment_list").alias("segment"))


def segment_counts_by_source(pair_frames: dict[str, DataFrame]) -> DataFrame:
    """Distinct codes per device and source, before merging."""
    tagged = stack(df.select("scode", F.lit(name).alias("source"), "segment")
                   for name, df in pair_frames.items())
    return (tagged.where(F.col("segment").isNotNull())
            .groupBy("scode", "source").agg(F.count_distinct("segment").alias("segments")))


def raw_source_codes(sources, members: DataFrame, run_day: str) -> DataFrame:
    """Untranslated ``(source, namespace, scode, code)`` of every source.

    Activity keys are looked up by ``old_code`` under the category table, carrier
    values under the carrier table; all other codes are dictionary codes.
    """
    days = snapshot_days(sources, check_day(run_day))
    activity = activity_keys(sources.user_activity, shift(run_day, -1)).select(
        F.lit("activity").alias("source"), F.lit(CATEGORY_TABLE).alias("namespace"),
        "scode", F.col("key").alias("code"))
    carrier = carrier_values(sources.prediction_carrier, run_day,
                             days["prediction_carrier"]).select(
        F.lit("carrier").alias("source"), F.lit(CARRIER_TABLE).alias("namespace"),
        "scode", F.col("key").alias("code"))
    coded = {
        "persona": persona_segments(sources.persona_count, run_day, distinct=False,
                                    snapshot_day=days["persona_count"]),
        "location": location_segments(sources.geo_locations, run_day, distinct=False,
                                      snapshot_day=days["geo_locations"]),
        "prediction": predicted_segments(sources.predict_segments, run_day, distinct=False,
                                         snapshot_day=days["predict_segments"]),
        "custom": custom_segments(members, distinct=False),
    }
    others = [df.select(F.lit(name).alias("source"), F.lit("").alias("namespace"), "scode",
                        F.col("segment").alias("code")) for name, df in coded.items()]
    return stack([activity, carrier, *others]).where(F.col("code").isNotNull())


def unknown_code_rates(sources, dictionary: DataFrame, members: DataFrame,
                       run_day: str) -> DataFrame:
    """Share of each source's distinct device-code pairs the exposed dictionary lacks."""
    exposed = dictionary.where(F.col("exposure") == "yes")
    known = (exposed.where(F.col("table_name").isin(CATEGORY_TABLE, CARRIER_TABLE))
             .select(F.col("table_name").alias("namespace"), F.col("old_code").alias("code"))
             .unionByName(exposed.select(F.lit("").alias("namespace"),
                                         F.col("new_code").alias("code")))
             .distinct().withColumn("known", F.lit(1)))
    pairs = raw_source_codes(sources, members, run_day).distinct()
    marked = pairs.join(sized_broadcast(known), ["namespace", "code"], "left")
    return (marked.groupBy("source")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.sum(F.when(F.col("known").isNull(), 1).otherwise(0)).cast("long").alias("unknown"))
            .withColumn("share", F.col("unknown") / F.col("pairs")))
