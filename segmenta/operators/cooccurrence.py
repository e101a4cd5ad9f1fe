"""Pair statistics over sets: segments held together, audiences sharing devices.

Counting how often two items occur in the same set naively emits every pair of
every set as a row and shuffles them. Here each task counts the pairs of its own
sets in memory (numpy, vectorised) and emits one ``(a, b, n)`` row per distinct
pair it saw, so what crosses the shuffle is bounded by distinct pairs per task,
a map-side combine like Spark's partial aggregation. Items first get integer
ids (following item order) from a size-checked, broadcast table of the items that
can reach the support threshold (an item in fewer than ``min_support`` sets is in no pair
with that support), so only those items take part.
"""

from __future__ import annotations

import sys
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.functions.joins import broadcast_if, is_small

# The per-task counter runs in Python workers; ship this module's code with the
# task so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Pairs generated per in-memory block inside a task.
_BLOCK_PAIRS = 4_000_000


def _count_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count the pairs (a < b) of the id sets of one task, block by block.

    A pair may come out once for each block; only one block is held at a time.
    """
    pending_a: list[np.ndarray] = []
    pending_b: list[np.ndarray] = []
    pending = 0

    def counted() -> pd.DataFrame:
        nonlocal pending
        pairs = np.stack([np.concatenate(pending_a), np.concatenate(pending_b)], axis=1)
        uniq, counts = np.unique(pairs, axis=0, return_counts=True)
        pending_a.clear()
        pending_b.clear()
        pending = 0
        return pd.DataFrame({"a": uniq[:, 0], "b": uniq[:, 1], "n": counts})

    for batch in batches:
        for ids in batch["ids"]:
            arr = np.unique(np.asarray(ids, dtype=np.int64))
            k = arr.size
            if k < 2:
                continue
            if k * (k - 1) // 2 <= _BLOCK_PAIRS:
                i, j = np.triu_indices(k, 1)
                pending_a.append(arr[i])
                pending_b.append(arr[j])
                pending += i.size
            else:
                # A very large set: its pairs are produced one row block at a time.
                for start in range(k - 1):
                    rest = arr[start + 1:]
                    pending_a.append(np.full(rest.size, arr[start], dtype=np.int64))
                    pending_b.append(rest)
                    pending += rest.size
                    if pending >= _BLOCK_PAIRS:
                        yield counted()
            if pending >= _BLOCK_PAIRS:
                yield counted()
    if pending:
        yield counted()


def item_pair_counts(sets: DataFrame, set_col: str, item_col: str,
                     min_support: int = 1) -> tuple[DataFrame, DataFrame, bool]:
    """Support of items and of item pairs over sets given in long form.

    ``sets`` has one row per (set, item), distinct. Returns ``(items, pairs)``:
    ``items(item, support)`` for items with support >= ``min_support`` and
    ``pairs(item_a, item_b, support)`` with ``item_a < item_b`` (code-point order)
    and support >= ``min_support``, and whether the item table is small enough to
    broadcast. ``sets`` is read twice, so pass it materialized (checkpointed).
    """
    support = (sets.groupBy(item_col).agg(F.count(F.lit(1)).alias("support"))
               .where(F.col("support") >= min_support))
    # Ids increase with the item order (a distributed sort); checkpointed so they
    # stay fixed if a task is recomputed.
    numbered = (support.orderBy(item_col)
                .withColumn("item_id", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    small = is_small(numbered)
    ids = broadcast_if(numbered.select(item_col, "item_id"), small)
    grouped = (sets.join(ids, item_col).groupBy(set_col)
               .agg(F.collect_list("item_id").alias("ids")))
    partial = grouped.select("ids").mapInPandas(_count_partition, "a long, b long, n long")
    pairs = (partial.groupBy("a", "b").agg(F.sum("n").alias("support"))
             .where(F.col("support") >= min_support))
    left = numbered.select(F.col("item_id").alias("a"), F.col(item_col).alias("item_a"))
    right = numbered.select(F.col("item_id").alias("b"), F.col(item_col).alias("item_b"))
    named = (pairs.join(broadcast_if(left, small), "a").join(broadcast_if(right, small), "b")
             .select("item_a", "item_b", F.col("support").cast("long").alias("support")))
    return numbered.select(item_col, "support"), named, small


def segment_cooccurrence(profiles: DataFrame, min_devices: int = 50) -> DataFrame:
    """Segment pairs held together by at least ``min_devices`` profiles, with lift."""
    held = (profiles.select("scode", F.explode("segment_list").alias("segment"))
            .checkpoint(eager=True))
    # Every profile holds at least one code, so its devices are the profiles.
    total = held.select("scode").distinct().count()
    items, pairs, small = item_pair_counts(held, "scode", "segment", min_devices)
    a = items.select(F.col("segment").alias("segment_a"), F.col("support").alias("n_a"))
    b = items.select(F.col("segment").alias("segment_b"), F.col("support").alias("n_b"))
    return (pairs.withColumnRenamed("item_a", "segment_a").withColumnRenamed("item_b", "segment_b")
            .withColumnRenamed("support", "devices")
            .join(broadcast_if(a, small), "segment_a").join(broadcast_if(b, small), "segment_b")
            .select("segment_a", "segment_b", "devices",
                    (F.col("devices") * F.lit(total) / (F.col("n_a") * F.col("n_b"))).alias("lift")))


def audience_overlap(members: DataFrame) -> DataFrame:
    """Shared devices and Jaccard similarity of every pair of audiences sharing a device."""
    sets = (members.select("scode", "custom_segment").where(F.col("scode").isNotNull())
            .distinct().checkpoint(eager=True))
    items, pairs, small = item_pair_counts(sets, "scode", "custom_segment", 1)
    a = items.select(F.col("custom_segment").alias("segment_a"), F.col("support").alias("n_a"))
    b = items.select(F.col("custom_segment").alias("segment_b"), F.col("support").alias("n_b"))
    return (pairs.withColumnRenamed("item_a", "segment_a").withColumnRenamed("item_b", "segment_b")
            .withColumnRenamed("support", "shared")
            .join(broadcast_if(a, small), "segment_a").join(broadcast_if(b, small), "segment_b")
            .select("segment_a", "segment_b", "shared",
                    (F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared")))
                    .alias("jaccard")))
