"""Text helpers for segment names and search."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(c) -> Column:
    """Lower-case Latin letters only, leaving every other character as it is."""
    return F.translate(_col(c), _UPPER, _LOWER)


def without_spaces(c) -> Column:
    """The text with every space character (U+0020) removed."""
    return F.replace(_col(c), F.lit(" "), F.lit(""))


def before_first(c, sep: str) -> Column:
    """Text before the first ``sep`` (the whole text when ``sep`` is absent)."""
    return F.substring_index(_col(c), sep, 1)


def after_last(c, sep: str) -> Column:
    """Text after the last ``sep`` (the whole text when ``sep`` is absent)."""
    return F.substring_index(_col(c), sep, -1)


def family_of_name(c) -> Column:
    """Segment family: the name without spaces, cut before its first ``_``."""
    return before_first(without_spaces(c), "_")


def contains_literal(c, word: str) -> Column:
    """Literal, case-sensitive substring test that is false (not NULL) on NULL."""
    return F.coalesce(F.contains(_col(c), F.lit(word)), F.lit(False))


def any_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def all_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions, F.lit(True))
