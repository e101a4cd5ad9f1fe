"""Substring deduplication by words: seed and extend.

Every stretch of 50 words that an earlier document has already is removed from the later ones.
Seeds are winnowed anchors: of all half-length grams in a window, the one with the least code.
Documents meet on equal seeds, each seed is extended both ways over all windows that chose it, and
windows at the edges of a match are settled one by one, so exactly the maximal repeats remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.llm.codes import WHITE, texts, word_table, words
from segmenta.llm.repeats import LAST, Rule, covered, repeated_windows

TABLE = word_table(WHITE, lower=False)


def _word_codes(part):
    found = words(part, TABLE)
    return found.codes, found.offsets


def _itself(codes: np.ndarray) -> np.ndarray:
    return codes


def _keep(window: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts(batch["text"]):
                repeats = batch["repeats"].slice(part.first, len(part))
                touched = repeats.is_valid().to_numpy(zero_copy_only=False)
                kept, total, removed = [], [], []
                offsets = words(part, TABLE).offsets if touched.any() else None
                gone = covered(repeats, offsets, window) if touched.any() else None
                data = part.data.tobytes()
                for i in range(len(part)):
                    own = data[part.offsets[i] : part.offsets[i + 1]].split()
                    total.append(len(own))
                    if touched[i]:
                        own = list(compress(own, ~gone[offsets[i] : offsets[i + 1]]))
                    removed.append(total[-1] - len(own))
                    kept.append(b" ".join(own))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(part.first, len(part)), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                    ["id", "n_words", "n_removed", "kept_text"])

    return keep


def remove_repeated_passages(docs: DataFrame, window: int = 50, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without the passages that an earlier document has.

    A word goes if any `window` words around it also start, in the same order, in a document with
    a smaller id. Windows are judged on the texts as they came in. Words are runs of anything but
    white space and are compared as they are.

    Returns id, n_words, n_removed, kept_text (kept words joined by one space). A null text has no
    words. A null id counts as the largest. Rows with equal ids never remove each other's words.
    Other columns of `docs` are ignored.
    """
    rows = docs.select(F.xxhash64(id, text).alias("row"), F.col(id).cast("long").alias("key"), F.col(text).alias("text"))
    rule = Rule(_word_codes, 8, _itself, window, (max(1, window // 2), window) if window > 1 else (1,), earlier=True)
    found = repeated_windows(rows.select("row", F.coalesce("key", F.lit(LAST)).alias("id"), "text"), rule, "passages")
    joined = rows.join(found, "row", "left").select(F.col("key").alias("id"), "text", "repeats")
    out = joined.mapInArrow(_keep(window), "id long, n_words long, n_removed long, kept_text string")
    return out.withColumnRenamed("id", id)


def passage_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of 50 words that repeat an earlier document, removed from the documents table."""
    kept = remove_repeated_passages(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
