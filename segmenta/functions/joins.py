"""Joins against small lookup tables with a checked size.

A lookup side (dictionary entries, rule codes) is broadcast only after its rows and
the bytes of their values are measured and found under a bound; above it the join
stays a shuffle join and adaptive execution decides at run time. The measured side is
persisted so the measurement and the join share one computation; ``released_lookups``
frees it once the results are written.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a lookup table, and bytes of its values as text, that may be shipped to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 64 * 2**20

_persisted: ContextVar[list[DataFrame] | None] = ContextVar("persisted lookups", default=None)


@contextmanager
def released_lookups() -> Iterator[None]:
    """Free, at the end, the lookup tables that size checks inside this block persisted.

    Results must be written inside it; a table that is read again later is computed again.
    """
    token = _persisted.set([])
    try:
        yield
    finally:
        for lookup in _persisted.get():
            lookup.unpersist()
        _persisted.reset(token)


def _is_within(df: DataFrame, max_rows: int, max_bytes: int) -> bool:
    size = sum((F.coalesce(F.octet_length(F.col(f"`{name}`").cast("string")), F.lit(0)) for name in df.columns), F.lit(0))
    rows, total = df.agg(F.count("*"), F.coalesce(F.sum(size), F.lit(0))).first()
    return rows <= max_rows and total <= max_bytes


def sized_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows and ``max_bytes`` bytes, else ``df`` unchanged."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    held = _persisted.get()
    if held is not None:
        held.append(kept)
    return F.broadcast(kept) if _is_within(kept, max_rows, max_bytes) else kept


def is_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """Whether ``df`` is within both bounds (reads at most ``max_rows + 1`` rows)."""
    return _is_within(df.limit(max_rows + 1), max_rows, max_bytes)


def broadcast_if(df: DataFrame, small: bool) -> DataFrame:
    """``broadcast(df)`` when a size check already showed it (or a superset) is small."""
    return F.broadcast(df) if small else df
