"""Segment dictionary: five code systems mapped into one namespace.

Each ``*_entries`` function returns ``(old_code, new_code, segment, table_name,
description, exposure)``. ``build_dictionary`` stacks them for a run day. Code
tables are small, but nothing here collects them: every step is a DataFrame
expression, so the dictionary is one union of five scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.functions.days import check_day, latest_day, on_day
from segmenta.functions.joins import sized_broadcast
from segmenta.functions.text import (
    after_last, ascii_lower, before_first, family_of_name, without_spaces,
)
from segmenta.sources.schemas import DICTIONARY_COLUMNS

CATEGORY_TABLE = "rt_category_info_coupang"
TARGET_TABLE = "target_segment"
REGION_TABLE = "admin_code"
CARRIER_TABLE = "prediction_carrier"
CUSTOM_TABLE = "custom"

# Families of propensity segments that are kept out of profiles (RFM scores and
# consumer propensity), compared ignoring case.
HIDDEN_FAMILIES = ("RFM", "소비자성향")
# Target types whose segments are exposed as they are.
EXPOSED_TYPES = ("APCv2", "IC")
# Demographic types exposed only in their "New" versions.
NEW_DEMO_TYPES = ("DEMO_GENDER", "DEMO_AGE")

# Legend appended to every region description.
REGION_LEGEND = " (prefix h = Home address, prefix w = work address)"
# Home and work prefixes of region codes.
REGION_PREFIXES = ("h", "w")

# Carrier codes, their dictionary codes and names, and the shared description
# (the text says "112233 arbitrary prefix").
CARRIER_CODES = [(0, "1122330", "SKT"), (1, "1122331", "KT"),
                 (2, "1122332", "LGU"), (3, "1122333", "ETC")]
CARRIER_DESCRIPTION = "112233 임의 접두사"

# Prefix of level-4 category codes, and of every level in the per-level variant.
CATEGORY_PREFIX = "304"
CATEGORY_LEVEL_PREFIX = "30"

# Family names of test segments left out of the family list.
TEST_FAMILIES = ("test", "테스트")


def _entries(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).cast("string").alias(c) for c in DICTIONARY_COLUMNS])


def _lower_in(c, values) -> F.Column:
    return ascii_lower(c).isin([v.lower() for v in values])


def target_entries(targets: DataFrame, hidden_families=HIDDEN_FAMILIES,
                   exposed_types=EXPOSED_TYPES, new_demo_types=NEW_DEMO_TYPES) -> DataFrame:
    """Hidden propensity entries and exposed interest/category/new-demographic entries.

    A row matching both selections yields two entries; one scan, no union.
    """
    hidden = _lower_in(family_of_name("name"), hidden_families)
    exposed = (_lower_in("target_type", exposed_types)
               | (_lower_in("target_type", new_demo_types)
                  & F.coalesce(ascii_lower("name").contains("new"), F.lit(False))))
    code = F.col("tsegment_cd").cast("string")
    return _entries(
        targets
        .select(code.alias("code"), "description",
                F.explode(F.array_compact(F.array(F.when(hidden, F.lit("no")),
                                                  F.when(exposed, F.lit("yes"))))).alias("exposure"))
        .select(F.col("code").alias("old_code"), F.col("code").alias("new_code"),
                F.col("description").alias("segment"), F.lit(TARGET_TABLE).alias("table_name"),
                F.lit("").alias("description"), "exposure"))


def category_entries(categories: DataFrame, snapshot_day: str | None = None,
                     overrides: DataFrame | None = None) -> DataFrame:
    """One exposed entry per level-4 category row of a taxonomy snapshot.

    ``overrides`` (``lv4_code``, ``segment``) replaces names by code.
    """
    day = snapshot_day or latest_day(categories)
    rows = on_day(categories, day) if day else categories.limit(0)
    segment = F.col("lv4_name")
    if overrides is not None:
        fixes = overrides.select(F.col("lv4_code").alias("_fix_code"),
                                 F.col("segment").alias("_fix_segment"))
        rows = rows.join(sized_broadcast(fixes), rows.lv4_code == fixes._fix_code, "left")
        segment = F.coalesce(F.col("_fix_segment"), segment)
    path = F.concat(F.col("lv1_name"), F.lit(">"), F.col("lv2_name"), F.lit(">"),
                    F.col("lv3_name"), F.lit(">"), F.col("lv4_name"))
    return _entries(rows.select(
        F.col("lv4_code").alias("old_code"),
        F.concat(F.lit(CATEGORY_PREFIX), F.col("lv4_code")).alias("new_code"),
        segment.alias("segment"), F.lit(CATEGORY_TABLE).alias("table_name"),
        path.alias("description"), F.lit("yes").alias("exposure")))


def _present(c: str) -> F.Column:
    return F.when(~F.col(c).isin("-", ""), F.col(c))


def region_entries(regions: DataFrame) -> DataFrame:
    """Home and work entries per region, named by the deepest present level."""
    r1, r2, r3 = _present("r1"), _present("r2"), _present("r3")
    path = F.concat_ws(">", F.coalesce(r1, F.lit("")), F.coalesce(r2, F.lit("")),
                       F.coalesce(r3, F.lit("")))
    prefixed = regions.select(
        "*", F.explode(F.array(*[F.lit(p) for p in REGION_PREFIXES])).alias("prefix"))
    return _entries(prefixed.select(
        F.col("admin_code").alias("old_code"),
        F.concat(F.col("prefix"), F.col("admin_code")).alias("new_code"),
        F.coalesce(r3, r2, r1).alias("segment"),
        F.lit(REGION_TABLE).alias("table_name"),
        F.concat(F.regexp_replace(path, ">+$", ""), F.lit(REGION_LEGEND)).alias("description"),
        F.lit("yes").alias("exposure")))


def carrier_entries(spark: SparkSession) -> DataFrame:
    """The four carrier entries (a fixed literal relation)."""
    rows = [(str(code), new, name, CARRIER_TABLE, CARRIER_DESCRIPTION, "yes")
            for code, new, name in CARRIER_CODES]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in DICTIONARY_COLUMNS))


def brand_entries(brands: DataFrame) -> DataFrame:
    """Ready-made brand entries without the index column; rows without a code dropped."""
    return _entries(brands.where(F.col("new_code").isNotNull()))


def custom_entries(rule_codes: DataFrame) -> DataFrame:
    """One exposed entry per custom audience code (``custom_segment`` column)."""
    code = F.col("custom_segment")
    return _entries(rule_codes.select(code).distinct().select(
        code.alias("old_code"), code.alias("new_code"), code.alias("segment"),
        F.lit(CUSTOM_TABLE).alias("table_name"), F.lit("").alias("description"),
        F.lit("yes").alias("exposure")))


def build_dictionary(spark: SparkSession, targets: DataFrame, categories: DataFrame,
                     regions: DataFrame, brands: DataFrame, day: str,
                     category_day: str | None = None, extra: list[DataFrame] | None = None,
                     overrides: DataFrame | None = None) -> DataFrame:
    """The dictionary of run day ``day``: all entry sources stacked, stamped with the day.

    The category snapshot defaults to the newest one not after ``day``. Repeats are
    kept (see ``dictionary_conflicts``); entries without a ``new_code`` are dropped.
    """
    check_day(day)
    cday = category_day or latest_day(categories, day)
    parts = [target_entries(targets),
             category_entries(categories, cday, overrides) if cday else None,
             region_entries(regions), carrier_entries(spark), brand_entries(brands)]
    parts = [p for p in parts if p is not None] + list(extra or [])
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    return (_entries(stacked).where(F.col("new_code").isNotNull())
            .withColumn("day", F.lit(day)))


def exposed_codes(dictionary: DataFrame) -> DataFrame:
    """Distinct codes exposed by a dictionary (``new_code`` of any ``yes`` entry)."""
    return (dictionary.where(F.col("exposure") == "yes")
            .select(F.col("new_code").alias("segment")).distinct())


def exposed_lookup(dictionary: DataFrame, table_name: str) -> DataFrame:
    """``old_code -> new_code`` of exposed entries of one source table, distinct."""
    return (dictionary.where((F.col("exposure") == "yes") & (F.col("table_name") == table_name))
            .select(F.col("old_code").alias("key"), F.col("new_code").alias("segment"))
            .distinct())


def dictionary_conflicts(dictionary: DataFrame) -> DataFrame:
    """Codes held by more than one entry, with entry and table counts."""
    return (dictionary.groupBy("new_code")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count_distinct("table_name").alias("tables"),
                 F.max(F.coalesce(F.col("exposure") == "yes", F.lit(False))).alias("exposed"))
            .where(F.col("entries") > 1))


def category_level_entries(categories: DataFrame, snapshot_day: str | None = None) -> DataFrame:
    """One entry per level code of the taxonomy: ``30`` + level + code."""
    day = snapshot_day or latest_day(categories)
    rows = on_day(categories, day) if day else categories.limit(0)
    levels = F.array(*[F.struct(F.lit(level).alias("level"), F.col(f"lv{level}_code").alias("code"),
                                F.col(f"lv{level}_name").alias("name")) for level in range(1, 5)])
    candidates = rows.select(F.inline(levels)).where(F.col("code").isNotNull())
    return (candidates
            .groupBy(F.concat(F.lit(CATEGORY_LEVEL_PREFIX), F.col("level").cast("string"),
                              F.col("code")).alias("new_code"))
            .agg(F.min("code").alias("old_code"), F.min("level").alias("level"),
                 F.min("name").alias("segment"))
            .select("new_code", "old_code", F.col("level").cast("int").alias("level"), "segment",
                    F.lit(CATEGORY_TABLE).alias("table_name"), F.lit("yes").alias("exposure")))


def parse_segment_names(targets: DataFrame, families=HIDDEN_FAMILIES) -> DataFrame:
    """Family keyword, leaf and keyword parts of propensity segment names."""
    rows = targets.where(_lower_in(family_of_name("name"), families))
    depth1 = before_first(without_spaces("name"), ">")
    depth2 = F.trim(F.replace(after_last("name", " > "), F.lit("-"), F.lit("")))
    return (rows.select("tsegment_cd", depth1.alias("depth1"), depth2.alias("depth2"))
            .withColumn("keyword", after_last("depth1", "_")))


def segment_families(targets: DataFrame, test_families=TEST_FAMILIES) -> DataFrame:
    """Distinct family names, compared ignoring case, test families left out."""
    family = without_spaces(before_first(before_first("name", ">"), "_"))
    return (targets.select(family.alias("family"))
            .where(F.col("family").isNotNull() & ~_lower_in("family", test_families))
            .groupBy(F.lower("family").alias("family_key"))
            .agg(F.min("family").alias("family")))


def dictionary_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Entries added, removed or changed between two dictionaries, per (table, code).

    Both sides are reduced to sets of entries and compared in one aggregation,
    so NULL fields compare equal, as in a set.
    """
    cols = ["table_name", "old_code", "new_code", "segment", "description", "exposure"]
    tagged = (before.select(*cols, F.lit(1).alias("in_a"), F.lit(0).alias("in_b"))
              .unionByName(after.select(*cols, F.lit(0).alias("in_a"), F.lit(1).alias("in_b"))))
    entries = tagged.groupBy(*cols).agg(F.max("in_a").alias("in_a"), F.max("in_b").alias("in_b"))
    per_code = entries.groupBy("table_name", "new_code").agg(
        F.max("in_a").alias("any_a"), F.max("in_b").alias("any_b"),
        F.max((F.col("in_a") != F.col("in_b")).cast("int")).alias("differs"))
    change = (F.when(F.col("any_a") == 0, F.lit("added"))
              .when(F.col("any_b") == 0, F.lit("removed"))
              .when(F.col("differs") == 1, F.lit("changed")))
    return (per_code.select("table_name", "new_code", change.alias("change"))
            .where(F.col("change").isNotNull()))
