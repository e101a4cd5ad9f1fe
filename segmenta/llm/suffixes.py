"""Substring deduplication by bytes, without a suffix array.

A suffix array would sort every byte position of the corpus. Here no position is sorted or ranked:
only winnowed ones, one in about a hundred, are looked at, and they are grouped by 64-bit codes of
the bytes that follow, over growing lengths from half the threshold. A position leaves when its
code is unique or when all bytes around it are settled; the last codes cover whole windows of the
threshold length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.llm.codes import SYMBOLS, Texts, texts
from segmenta.llm.repeats import Rule, covered, repeated_windows


def _bytes(part: Texts):
    return part.data, part.offsets


def _codes(data: np.ndarray) -> np.ndarray:
    return SYMBOLS[data]


def _lengths(threshold: int) -> tuple[int, ...]:
    """Half the threshold, then an eighth short of it, then all of it."""
    return tuple(sorted({max(1, threshold // 2), max(1, threshold - threshold // 8), threshold}))


def _keep(threshold: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts(batch["text"]):
                sizes = np.diff(part.offsets)
                gone = covered(batch["repeats"].slice(part.first, len(part)), part.offsets, threshold)
                sums = np.concatenate([[0], np.cumsum(gone)])
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                firsts = part.offsets[:-1][sizes > 0]
                begins[firsts] = gone[firsts]
                spans = np.concatenate([[0], np.cumsum(begins)])
                removed = np.diff(sums[part.offsets])
                places = (part.offsets - sums[part.offsets]).astype(np.int64)
                kept = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(part), [None, pa.py_buffer(places), pa.py_buffer(part.data[~gone])])
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(part.first, len(part)), pa.array(sizes), pa.array(removed),
                     pa.array(np.diff(spans[part.offsets])), kept.cast(pa.binary())],
                    ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return keep


def remove_repeated_bytes(docs: DataFrame, threshold: int = 400, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without any byte that lies in a repeated string of `threshold` bytes.

    Texts are UTF-8 bytes, strings never cross documents, and every occurrence is removed, the
    first one too, also when all are in one document. Strings are judged on the texts as they came.

    Returns id, n_bytes, n_removed, n_spans (maximal removed runs) and kept (the remaining bytes;
    a cut may fall inside a character). A null text is empty. Repeated rows repeat each other.
    Other columns of `docs` are ignored.
    """
    rows = docs.select(F.xxhash64(id, text).alias("row"), F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    rule = Rule(_bytes, 1, _codes, threshold, _lengths(threshold), earlier=False)
    found = repeated_windows(rows.select("row", F.coalesce("id", F.lit(0)).alias("id"), "text"), rule, "suffixes")
    joined = rows.join(found, "row", "left").select("id", "text", "repeats")
    out = joined.mapInArrow(_keep(threshold), "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.withColumnRenamed("id", id)


def suffix_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strings of 400 bytes that occur more than once, removed from the documents table."""
    kept = remove_repeated_bytes(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
