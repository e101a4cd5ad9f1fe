"""How the filters of a corpus act together, in every order they could run in.

Which filters a document fails doesn't depend on their order, so documents are first counted by part
and mask, a number whose bits say which filters fail and which marks the document has. Each mask
stands for one wide integer with a 64-bit field for every outcome of every step of every order. The
integers of a part, times their documents, are added up and taken apart again: one sum answers all
orders, and no field can run over into the next with fewer than 2**63 documents.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.llm.repeats import LAST

FIELD = 8  # bytes


def _layout(filters: int) -> list[tuple[tuple[int, ...], int, int]]:
    """(order, step, filter) of each step of each order."""
    return [(order, step, order[step]) for order in permutations(range(filters)) for step in range(filters)]


@cache
def wide_counter(mask: int, filters: int, marks: int) -> int:
    """One document's integer.

    Its fields, from the lowest: removed at each step, then the same for each mark it has, then
    failures of each filter, failures of that filter alone, and the document itself.
    """
    fails = [i for i in range(filters) if mask >> i & 1]
    removed = [step[2] in fails and not any(f in fails for f in step[0][: step[1]]) for step in _layout(filters)]
    fields = list(removed)
    for mark in range(marks):
        fields += removed if mask >> filters + mark & 1 else [False] * len(removed)
    fields += [i in fails for i in range(filters)] + [fails == [i] for i in range(filters)] + [True]
    return sum(1 << 8 * FIELD * at for at, one in enumerate(fields) if one)


def _unpacked(total: int, names: list[str], marks: list[str]) -> dict[str, np.ndarray | list]:
    """The columns of one part, a row for each step of each order."""
    n, steps = len(names), _layout(len(names))
    size = len(steps) * (1 + len(marks)) + 2 * n + 1
    fields = np.frombuffer(total.to_bytes(FIELD * size, "little"), "<i8")
    removed, *lost = fields[: size - 2 * n - 1].reshape(1 + len(marks), -1)
    failing, alone, every = fields[-2 * n - 1 : -n - 1], fields[-n - 1 : -1], fields[-1]
    of = np.array([step[2] for step in steps])
    before = np.array([removed[i - step[1] : i].sum() for i, step in enumerate(steps)])
    shares = np.array([removed[of == i].sum() for i in range(n)])
    return {"filter_order": ["".join(names[i] for i in order) for order, _, _ in steps], "step": [step + 1 for _, step, _ in steps],
            "kept": every - before - removed, "removed": removed, "redundant": failing[of] - removed, "unique_fails": alone[of],
            **{f"{mark}_lost": column for mark, column in zip(marks, lost, strict=True)}, "shapley": shares[of]}


def _part_rows(names: list[str], marks: list[str]) -> Callable[[pa.Table], pa.Table]:
    def rows(masks: pa.Table) -> pa.Table:
        counts = zip(masks["mask"].to_pylist(), masks["documents"].to_pylist(), strict=True)
        found = _unpacked(sum(wide_counter(mask, len(names), len(marks)) * n for mask, n in counts), names, marks)
        part = pa.array([masks["part"][0].as_py()] * len(found["step"]), pa.string())
        kinds = {"filter_order": pa.string(), "step": pa.int32()}
        return pa.table({"part": part} | {name: pa.array(column, kinds.get(name, pa.int64())) for name, column in found.items()})

    return rows


def filter_interactions(rows: DataFrame, filters: list[str], marks: list[str] = (), part: str = "part", documents: str | None = None) -> DataFrame:
    """What every filter removes at every step of every order, for each part of a corpus.

    rows: a boolean column for each of `filters` (true: fails) and `marks`, and the column `part`;
          `documents` names a column that says how many documents a row stands for
    filters: one-letter names, at most six, since all orders are listed

    Returns part, filter_order, step (from 1) and, for the filter of that step: kept (documents left
    after it), removed, redundant (failing it, but removed earlier), unique_fails (failing nothing
    else), one column `<mark>_lost` for each mark, and shapley (removed by it, over all orders).
    Nulls count as false, and a null part as the empty string. Without rows the result is empty.
    """
    if not 0 < len(filters) <= 6:
        raise ValueError("between one and six filters can be compared")
    bits = [F.when(F.col(f"`{c}`"), 1 << i).otherwise(0) for i, c in enumerate([*filters, *marks])]
    masks = rows.select(F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"), reduce(Column.__add__, bits).alias("mask"),
                        (F.col(f"`{documents}`") if documents else F.lit(1)).alias("documents"))
    counted = masks.groupBy("part", "mask").agg(F.sum("documents").alias("documents"))
    lost = "".join(f", {mark}_lost long" for mark in marks)
    schema = f"part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long{lost}, shapley long"
    return counted.groupBy("part").applyInArrow(_part_rows(list(filters), list(marks)), schema)


def mark_repeats(rows: DataFrame, digest: str, id: str, name: str) -> DataFrame:
    """Count equal rows and mark those whose `digest` a row with a smaller `id` has.

    Returns the columns of `rows` but for `id`, `name` (boolean) and documents. Copies are counted
    before they meet, so a text with very many copies takes one row for each task.
    """
    same = [c for c in rows.columns if c != id]
    # Rows with equal ids are all first or all later.
    each = rows.groupBy(*rows.columns).agg(F.count("*").alias("n"))
    groups = each.groupBy(*same).agg(F.sum("n").alias("n"), F.min(F.struct(id, "n")).alias("least"))
    first = groups.groupBy(digest).agg(F.min(f"least.{id}").alias("first"))
    fresh = F.when(F.col(f"least.{id}") == F.col("first"), F.col("least.n")).otherwise(0)
    split = F.array(F.struct(F.lit(False).alias(name), fresh.alias("documents")), F.struct(F.lit(True).alias(name), (F.col("n") - fresh).alias("documents")))
    return groups.join(first, digest).select(*same, F.inline(split)).where("documents > 0")


def text_failures(text: Column) -> dict[str, Column]:
    """Four filters on a text: A under 50 words, B under 65 % distinct words, C over 5 % capitals A-Z, D any of `#$%&*|`."""
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    return {"A": F.size(words) < 50, "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text), "D": text.rlike(r"[#$%&*|]")}


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`filter_interactions` of the filters of `text_failures` and E, a text that a smaller doc_id has already.

    docs: doc_id, text, source (the part); labels: doc_id, quality and toxic, of which a 1 marks the
    document as good or toxic, also if other rows for the same document say otherwise. Null texts are
    empty, and a null doc_id is larger than all others. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"),
                       F.unhex(F.sha2(text, 256)).alias("digest"), *[fails.alias(name) for name, fails in text_failures(text).items()])
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = rows.join(known, "doc_id", "left").fillna(False, ["good", "toxic"]).fillna(LAST, ["doc_id"])
    return filter_interactions(mark_repeats(marked, "digest", "doc_id", "E"), list("ABCDE"), ["good", "toxic"], documents="documents")


def audited_filters(spark: SparkSession, source_dir: str) -> DataFrame:
    """How five filters act together on the documents table, by source."""
    return audit_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/labels.parquet"))
