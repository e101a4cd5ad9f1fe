"""Custom audiences: keyword search, list rules and stored SQL rules.

List rules are evaluated all at once: rule codes and profile codes are both
unnested, equi-joined on the code (the rule side is small and broadcast after a
size check) and counted per device and rule. One profile scan serves any number
of rules, and no array-overlap theta join or nested-loop join is planned.

Stored SQL rules are trusted text. Each is bound to its day and run in a child
session that sees the input tables under their own names; only the rule text
travels through the driver, never device rows.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.functions.days import check_day, shift
from segmenta.functions.ids import classify_ids
from segmenta.functions.joins import sized_broadcast
from segmenta.functions.text import all_of, any_of, contains_literal
from segmenta.operators.dictionary import exposed_codes
from segmenta.operators.shared_scans import scan_together

ACTIVE = "use"
VALID_SIGNS = ("and", "or")
VALID_STATS = ("use", "stop")
DAY_PLACEHOLDER = "{day}"
# Text that a cast takes for a number though it is none.
NO_NUMBER = r"(?i)^\s*[+-]?([0-9.]+(e[+-]?[0-9]+)?[df]|0x.*|nan|inf|infinity)\s*$"


# ---- rule tables ---------------------------------------------------------

def active_rules(rules: DataFrame) -> DataFrame:
    """Rules whose status is exactly ``use``, from every day, rows unchanged."""
    return rules.where(F.col("stat") == ACTIVE)


def search_segments(dictionary: DataFrame, words: list[str], way: str = "or") -> DataFrame:
    """Codes whose description or segment contains the words (literal, case-sensitive).

    ``way`` ``or`` needs any word, ``and`` every word. One row: the sorted distinct
    codes, ``[]`` when nothing matches. Exposure is ignored.
    """
    if way not in VALID_SIGNS:
        raise ValueError(f"way must be 'and' or 'or', got {way!r}")
    hits = [contains_literal("description", w) | contains_literal("segment", w) for w in words]
    cond = any_of(hits) if way == "or" else all_of(hits)
    return (dictionary.where(cond)
            .agg(F.sort_array(F.collect_set("new_code")).alias("segment_list")))


def list_rule_row(spark: SparkSession, segment_list: DataFrame, code: str, words: list[str],
                  sign: str, day: str, stat: str = ACTIVE) -> DataFrame:
    """The stored row of a keyword rule; the codes come from ``search_segments``."""
    if sign not in VALID_SIGNS:
        raise ValueError(f"sign must be exactly 'and' or 'or', got {sign!r}")
    check_day(day)
    return segment_list.select(
        F.lit(code).alias("custom_segment"), F.lit(stat).alias("stat"),
        F.array(*[F.lit(w) for w in words]).cast("array<string>").alias("word_list"),
        F.col("segment_list"), F.lit(sign).alias("segment_sign"), F.lit(day).alias("day"))


# A quoted string, or a day placeholder outside of one.
_TOKEN = re.compile(r"""'(?:[^'\\]|\\.|'')*'|"(?:[^"\\]|\\.|"")*"|\{day\}|%s(?!\w)""", re.DOTALL)


def normalize_query(query: str) -> str:
    """Rewrite every day placeholder (``{day}`` or ``%s``, alone or in quotes) as ``'{day}'``.

    Longer strings, such as ``'%shoe%'`` or ``'{day}000000'``, stay as they are.
    """
    return _TOKEN.sub(lambda m: f"'{DAY_PLACEHOLDER}'" if m[0].strip("'\"") in (DAY_PLACEHOLDER, "%s")
                      else m[0], query)


def bind_day(query: str, day: str) -> str:
    """The rule text with its day placeholder replaced by a checked ``yyyyMMdd`` day."""
    return query.replace(DAY_PLACEHOLDER, check_day(day))


# ---- list rules --------------------------------------------------------------

def _rule_codes(rules: DataFrame, sign_rule: str = "exact") -> DataFrame:
    """``(rule_id, custom_segment, needed, code)``: one row per distinct rule code.

    ``needed`` is the number of distinct codes when the sign is exactly ``and``,
    otherwise 1. Empty or NULL lists give no rows, so they match nobody.
    """
    codes = F.array_distinct(F.filter("segment_list", lambda x: x.isNotNull()))
    if sign_rule == "any":
        needed = F.lit(1)
    else:
        needed = F.when(F.col("segment_sign") == "and", F.size("codes")).otherwise(F.lit(1))
    return (rules.select(F.monotonically_increasing_id().alias("rule_id"), "custom_segment",
                         codes.alias("codes"), "segment_sign")
            .where(F.size("codes") > 0)
            .select("rule_id", "custom_segment", needed.alias("needed"),
                    F.explode("codes").alias("code")))


def list_rule_codes(rules: DataFrame) -> DataFrame:
    """Broadcast-ready codes of the active list rules (size-checked and persisted).

    Rules apply from every day, so a daily pipeline computes this once.
    """
    return sized_broadcast(_rule_codes(active_rules(rules), "exact"))


def _match(profiles: DataFrame, rules: DataFrame, sign_rule: str,
           codes: DataFrame | None = None) -> DataFrame:
    rule_codes = codes if codes is not None else sized_broadcast(_rule_codes(rules, sign_rule))
    held = profiles.select("scode", "scode_type", F.explode("segment_list").alias("code"))
    hits = held.join(rule_codes, "code")
    counted = (hits.groupBy("scode", "scode_type", "rule_id", "custom_segment", "needed")
               .agg(F.count(F.lit(1)).alias("held")))
    return (counted.where(F.col("held") >= F.col("needed"))
            .select("scode", "custom_segment", "scode_type").distinct())


def match_list_rules(profiles: DataFrame, rules: DataFrame, run_day: str,
                     codes: DataFrame | None = None) -> DataFrame:
    """Members of day D-1 from the D-2 profiles and the active list rules.

    ``codes`` passes ``list_rule_codes(rules)`` computed earlier.
    """
    label = shift(check_day(run_day), -1)
    return (_match(profiles, active_rules(rules), "exact", codes)
            .select("scode", "custom_segment", F.lit(label).alias("day"), "scode_type"))


def match_any(profiles: DataFrame, rules: DataFrame) -> DataFrame:
    """Device and rule pairs sharing any code; signs ignored, profile day kept."""
    rule_codes = sized_broadcast(_rule_codes(active_rules(rules), "any")
                                 .select("custom_segment", "code").distinct())
    held = profiles.select("scode", "scode_type", "day", F.explode("segment_list").alias("code"))
    return (held.join(rule_codes, "code")
            .select("scode", "custom_segment", "day", "scode_type").distinct())


def validate_list_rules(rules: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One row per rule row and problem; repeated rule rows give repeated reports."""
    rows = rules.select(F.monotonically_increasing_id().alias("row_id"), "*")
    lst = F.col("segment_list")
    flags = rows.select(
        "row_id", "custom_segment", "day",
        F.explode(F.array_compact(F.array(
            F.when(~F.coalesce(F.col("segment_sign").isin(*VALID_SIGNS), F.lit(False)),
                   F.lit("bad_sign")),
            F.when(~F.coalesce(F.col("stat").isin(*VALID_STATS), F.lit(False)), F.lit("bad_stat")),
            F.when(lst.isNull() | (F.size(lst) == 0), F.lit("empty_list")),
            F.when(F.size(lst) != F.size(F.array_distinct(lst)), F.lit("repeated_code")),
        ))).alias("problem")).select("custom_segment", "day", "problem",
                                     F.lit(None).cast("string").alias("detail"))
    codes = rows.select("row_id", "custom_segment", "day",
                        F.explode(F.array_distinct(F.filter(lst, lambda x: x.isNotNull())))
                        .alias("segment"))
    unknown = (codes.join(sized_broadcast(exposed_codes(dictionary)), "segment", "left_anti")
               .select("custom_segment", "day", F.lit("unknown_code").alias("problem"),
                       F.col("segment").alias("detail")))
    return flags.unionByName(unknown)


# ---- stored SQL rules ----------------------------------------------------------

def rule_session(spark: SparkSession, sources) -> SparkSession:
    """A child session in which stored rules run.

    It shares the cluster and cache but has its own temporary views (the input
    tables under their own names) and runs with Spark's non-ANSI casts, the
    lenient dialect the rules were written for: a price such as ``N/A`` casts to
    NULL and drops out of a comparison instead of failing the whole job.
    """
    child = spark.newSession()
    child.conf.set("spark.sql.ansi.enabled", "false")
    for key in ("spark.sql.session.timeZone", "spark.sql.shuffle.partitions"):
        value = spark.conf.get(key, None)
        if value is not None:
            child.conf.set(key, value)
    tables = sources.in_session(child)
    tables.register_views()
    # A cast reads 12d, NaN and Infinity as numbers; stored queries must not.
    events = tables.retargeting_events
    price = F.when(~F.col("price").rlike(NO_NUMBER), F.col("price"))
    events.withColumn("price", price).createOrReplaceTempView("retargeting_events")
    return child


def active_query_rules(query_rules: DataFrame) -> list[tuple[str, str]]:
    """Distinct ``(custom_segment, query)`` of active stored rules (rule text only)."""
    rows = (active_rules(query_rules).select("custom_segment", "query").distinct()
            .orderBy("custom_segment", "query").collect())
    return [(r.custom_segment, r.query) for r in rows]


def run_query_rules(spark: SparkSession, sources, query_rules: DataFrame,
                    run_day: str, session: SparkSession | None = None,
                    queries: list[tuple[str, str]] | None = None) -> DataFrame:
    """Members of day D-1 from every active stored query bound to day D-2.

    A query stored under several codes runs once, and queries that only filter the same table share
    one scan of it. Returns distinct ``(scode, custom_segment, day, scode_type)``; the type may be NULL.
    ``queries`` passes ``active_query_rules(query_rules)`` read earlier.
    """
    check_day(run_day)
    data_day, label = shift(run_day, -2), shift(run_day, -1)
    session = session or rule_session(spark, sources)
    stored = queries if queries is not None else active_query_rules(query_rules)
    numbers = {query: str(i) for i, query in enumerate(dict.fromkeys(query for _, query in stored))}
    parts, alone = scan_together(session, [(number, bind_day(query, data_day)) for query, number in numbers.items()])
    parts += [session.sql(query).select(F.col("scode").cast("string").alias("scode"),
                                        F.lit(number).alias("custom_segment"))
              for number, query in alone]
    if not parts:
        return session.createDataFrame([], "scode string, custom_segment string, day string, "
                                           "scode_type string")
    found = reduce(lambda a, b: a.unionByName(b), parts).withColumnRenamed("custom_segment", "number").distinct()
    codes = session.createDataFrame([(numbers[query], code) for code, query in stored], "number string, custom_segment string")
    members = found.join(F.broadcast(codes), "number").select(
        "scode", "custom_segment", F.lit(label).alias("day"), classify_ids("scode").alias("scode_type"))
    # Only a code with several queries can find a device twice.
    return members if len({code for code, _ in stored}) == len(set(stored)) == len(stored) else members.distinct()


def check_query(session: SparkSession, query: str, day: str) -> str | None:
    """Problem of a stored query bound to ``day``: ``fails``, ``no_scode``, ``empty`` or None."""
    try:
        df = session.sql(bind_day(query, day))
    except Exception:
        return "fails"
    if "scode" not in df.columns:
        return "no_scode"
    try:
        # Run the whole query: an error in any row means the rule fails.
        rows = df.select("scode").count()
    except Exception:
        return "fails"
    return "empty" if rows == 0 else None


def validate_query_rules(spark: SparkSession, sources, query_rules: DataFrame,
                         run_day: str) -> DataFrame:
    """Stored query rows whose query fails for D-2, lacks ``scode`` or returns nothing."""
    session = rule_session(spark, sources)
    data_day = shift(check_day(run_day), -2)
    rows = query_rules.select("custom_segment", "day", "query").collect()
    checked: dict[str, str | None] = {}
    report = []
    for r in rows:
        if r.query not in checked:
            checked[r.query] = check_query(session, r.query, data_day)
        if checked[r.query]:
            report.append((r.custom_segment, r.day, checked[r.query]))
    return spark.createDataFrame(report, "custom_segment string, day string, problem string")


# ---- member tables ------------------------------------------------------------

def union_members(*frames: DataFrame) -> DataFrame:
    cols = ["scode", "custom_segment", "day", "scode_type"]
    return reduce(lambda a, b: a.unionByName(b), [f.select(*cols) for f in frames]).distinct()


def merge_audiences(members: DataFrame) -> DataFrame:
    """Each device's sorted distinct audience codes per (scode, day, scode_type)."""
    return (members.dropna(subset=["scode", "scode_type", "day"])
            .groupBy("scode", "day", "scode_type")
            .agg(F.sort_array(F.collect_set("custom_segment")).alias("segment_list"))
            .select("scode", "segment_list", "scode_type", "day"))


def audience_sizes(members: DataFrame) -> DataFrame:
    """Rows, distinct devices and devices per id type of each audience.

    Counted in two levels (device, then audience) so a distinct count never keeps
    a whole audience in one task.
    """
    per_device = members.groupBy("custom_segment", "scode").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max((F.col("scode_type") == "idfa").cast("int")).alias("idfa"),
        F.max((F.col("scode_type") == "adid").cast("int")).alias("adid"))
    return per_device.groupBy("custom_segment").agg(
        F.sum("rows").cast("long").alias("member_rows"),
        F.count("scode").alias("devices"),
        F.sum(F.when(F.col("scode").isNotNull(), F.coalesce("idfa", F.lit(0))).otherwise(0))
        .cast("long").alias("idfa_devices"),
        F.sum(F.when(F.col("scode").isNotNull(), F.coalesce("adid", F.lit(0))).otherwise(0))
        .cast("long").alias("adid_devices"))


def stored_rule_catalog(list_rules: DataFrame, query_rules: DataFrame) -> DataFrame:
    """Newest state of every audience code in both rule tables."""
    rows = (list_rules.select("custom_segment", F.lit("list").alias("kind"), "stat", "day")
            .unionByName(query_rules.select("custom_segment", F.lit("query").alias("kind"),
                                            "stat", "day")))
    per_day = rows.groupBy("custom_segment", "kind", "day").agg(
        F.min("stat").alias("stat"), F.count(F.lit(1)).alias("rows"),
        F.max(F.coalesce(F.col("stat") == ACTIVE, F.lit(False))).alias("active"))
    return per_day.groupBy("custom_segment", "kind").agg(
        F.max("day").alias("latest_day"),
        F.max_by("stat", "day").alias("latest_stat"),
        F.max("active").alias("active"),
        F.sum("rows").cast("long").alias("rows"))
