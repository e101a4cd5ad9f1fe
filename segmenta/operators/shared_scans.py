"""Stored queries that only filter one table, answered together by one scan of that table."""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# select [distinct] <column> [as scode] from <table> where <condition>
_FILTER = re.compile(r"\s*select\s+(?:distinct\s+)?(?:(\w+)\s+as\s+)?scode\s+from\s+(\w+)\s+where\b(.+)", re.IGNORECASE | re.DOTALL)
_TEXT = re.compile(r"""'(?:[^'\\]|\\.|'')*'|"(?:[^"\\]|\\.|"")*\"""", re.DOTALL)
# Anything that may make a query more than a filter; such a query runs by itself.
_MORE = re.compile(r"\b(select|group|having|order|sort|cluster|distribute|limit|offset|union|intersect|except|minus"
                   r"|join|lateral|window|over|qualify)\b|--|/\*|;|\|>|`", re.IGNORECASE)


def as_filter(query: str) -> tuple[str, str, str] | None:
    """``(table, id column, condition)`` of a query that only filters a table, else None."""
    found = _FILTER.fullmatch(query)
    if not found or _MORE.search(_TEXT.sub("''", found[3])):
        return None
    return found[2].lower(), found[1] or "scode", found[3].strip()


def _scan(session: SparkSession, table: str, filters: list[tuple[str, str, str]]) -> DataFrame:
    """``(scode, custom_segment)`` for ``(code, id column, condition)`` filters of one table.

    A row is kept if any condition holds. Spark takes out what all of them ask for, such as the
    day, and hands it to the scan.
    """
    hits = ", ".join(f"case when ({condition}) then named_struct('scode', cast({column} as string), 'rule', {i}) end"
                     for i, (_, column, condition) in enumerate(filters, 1))
    anyone = " or ".join(f"({condition})" for _, _, condition in filters)
    found = session.sql(f"select inline(array_compact(array({hits}))) from {table} where {anyone}")
    codes = F.array(*[F.lit(code) for code, _, _ in filters])
    return found.select("scode", F.element_at(codes, F.col("rule")).alias("custom_segment"))


def scan_together(session: SparkSession, queries: list[tuple[str, str]]) -> tuple[list[DataFrame], list[tuple[str, str]]]:
    """One frame for each table that several queries only filter, and the queries left to run alone.

    queries: ``(custom_segment, query)`` with the day filled in
    """
    tables, alone = defaultdict(list), []
    for code, query in queries:
        simple = as_filter(query)
        if simple:
            tables[simple[0]].append((code, query, *simple[1:]))
        else:
            alone.append((code, query))
    frames = []
    for table, filters in tables.items():
        try:
            if len(filters) > 1:
                frames.append(_scan(session, table, [(code, column, condition) for code, _, column, condition in filters]))
                continue
        except AnalysisException:
            pass  # One of them is faulty; run by itself, it says which.
        alone += [(code, query) for code, query, _, _ in filters]
    return frames, alone
