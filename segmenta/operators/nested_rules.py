"""Audience rules that nest ``and``, ``or`` and ``not`` over search words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmenta.functions.joins import sized_broadcast
from segmenta.functions.text import all_of, any_of, contains_literal

#: A search word, or ("and", rule, ...), ("or", rule, ...) or ("not", rule).
Rule = str | tuple


def rule_words(rule: Rule) -> set[str]:
    """All search words of a rule."""
    return {rule} if isinstance(rule, str) else set().union(*map(rule_words, rule[1:]))


def _holds(rule: Rule) -> Column:
    """Whether a rule is true for the column ``words``, the words found in a profile."""
    if isinstance(rule, str):
        return F.array_contains("words", rule)
    way, *parts = rule
    if way == "not" and len(parts) == 1:
        return ~_holds(parts[0])
    if way in ("and", "or") and parts:
        return (all_of if way == "and" else any_of)([_holds(part) for part in parts])
    raise ValueError(f"not a rule: {rule!r}")


def match_nested_rules(profiles: DataFrame, dictionary: DataFrame, rules: dict[str, Rule]) -> DataFrame:
    """``(rule, scode, scode_type)`` for every profile of one day and every rule that is true for it.

    A word is true for profiles that hold a code whose description or segment contains it. All rules
    share one pass: codes find their words in a small lookup, and each profile is put together again
    within its task before it is shuffled.
    """
    holds = {name: _holds(rule) for name, rule in rules.items()}
    if not rules:
        return profiles.select(F.lit("").alias("rule"), "scode", "scode_type").limit(0)
    words = sorted(set().union(*map(rule_words, rules.values())))
    hits = [F.when(contains_literal("description", w) | contains_literal("segment", w), F.lit(w)) for w in words]
    lookup = dictionary.select(F.col("new_code").alias("code"), F.explode(F.array_compact(F.array(*hits))).alias("word")).distinct()
    codes = profiles.select("scode", "scode_type", F.explode_outer("segment_list").alias("code"))
    found = codes.join(sized_broadcast(lookup), "code", "left").groupBy("scode", "scode_type").agg(F.collect_set("word").alias("words"))
    true = F.array_compact(F.array(*[F.when(condition, F.lit(name)) for name, condition in holds.items()]))
    return found.select(F.explode(true).alias("rule"), "scode", "scode_type")
