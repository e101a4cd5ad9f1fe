"""Find every window of a fixed length that occurs more than once in a corpus.

A window is a fixed number of consecutive symbols (bytes or words) of one text. Comparing all
windows with each other would shuffle one row for each symbol of the corpus. Instead, neighbouring
windows that share the same least gram (a shorter stretch, compared by its code) form one *span*,
and each round sorts spans by that gram:

- a gram that occurs once settles all its windows: none is repeated;
- a span whose whole text occurs again settles all its windows: all are repeated;
- what is left, the spans around the edges of a repeat, goes to the next round with a longer gram.

In the last round the gram is the window itself, so the answer is exact up to collisions of
64-bit codes. Equal spans are counted before they are shuffled, so a group of many copies costs
one row for each task and span.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.llm.codes import SEGMENT, Sums, Texts, mix, owners, sliding_min, texts
from segmenta.llm.scratch import saved, small_batches

#: Low bits of a packed gram code that hold its place, so that ties go to the rightmost one.
PLACES = np.uint64(2 * SEGMENT - 1)
LAST = 2**63 - 1
SPANS = "seed long, span long, row long, id long, start long, count long, open boolean"
PIECES = "seed long, row long, id long, start long, open boolean, data binary"


@dataclass(frozen=True)
class Rule:
    """What counts as a repeat.

    symbols: turns texts into symbols and the index of each text's first symbol
    width: bytes of a symbol, 1 or 8
    codes: turns stored symbols into 64-bit codes
    window: symbols in a window
    grams: growing gram lengths, the last one equal to the window
    earlier: a window is repeated if a text with a smaller id has it; otherwise, if it starts anywhere else
    """

    symbols: Callable[[Texts], tuple[np.ndarray, np.ndarray]]
    width: int
    codes: Callable[[np.ndarray], np.ndarray]
    window: int
    grams: tuple[int, ...]
    earlier: bool


def runs(codes: np.ndarray, offsets: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Spans of some texts: text index, first window, number of windows, gram code, span code."""
    owner, found = owners(offsets), []
    for at in range(0, len(codes) - window + 1, SEGMENT):
        end = at + SEGMENT + window - 1
        sums, own = Sums(codes[at:end]), owner[at:end]
        grams = sums.windows(gram)
        packed = (grams & ~PLACES) | (PLACES - np.arange(len(grams), dtype=np.uint64))
        least = sliding_min(packed, window - gram + 1)
        whole = own[: len(least)] == own[window - 1 :]
        new = whole.copy()
        new[1:] &= (least[1:] != least[:-1]) | ~whole[:-1]
        first = np.flatnonzero(new)
        if not len(first):
            continue
        breaks = np.flatnonzero(np.append(new | ~whole, True))
        last = breaks[np.searchsorted(breaks, first, side="right")]
        code = grams[(PLACES - (least[first] & PLACES)).astype(np.int64)]
        found.append((own[first], first + at, last - first, code, sums.between(first, last + window - 1)))
    if not found:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _span_batch(seed, span, row, ids, start, count, opened) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(seed.view(np.int64)), pa.array(span.view(np.int64)), pa.array(row), pa.array(ids),
         pa.array(start), pa.array(count), pa.array(opened)],
        ["seed", "span", "row", "id", "start", "count", "open"])


def _spans_of_texts(rule: Rule, gram: int):
    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, ids = batch["row"].to_numpy(), batch["id"].to_numpy()
            for part in texts(batch["text"]):
                symbols, offsets = rule.symbols(part)
                own, start, count, seed, span = runs(rule.codes(symbols), offsets, rule.window, gram)
                at = own + part.first
                yield _span_batch(seed, span, row[at], ids[at], start - offsets[own], count, np.ones(len(own), bool))

    return spans


def _spans_of_pieces(rule: Rule, gram: int):
    kind = np.dtype(f"u{rule.width}")

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds, row, ids, begin = (batch[c].to_numpy() for c in ("seed", "row", "id", "start"))
            opened = batch["open"].to_numpy(zero_copy_only=False)
            for part in texts(batch["data"], SEGMENT * kind.itemsize):
                offsets = part.offsets // kind.itemsize
                own, start, count, code, span = runs(rule.codes(np.frombuffer(part.data, kind)), offsets, rule.window, gram)
                at = own + part.first
                seed = mix(seeds[at].view(np.uint64) + code)
                yield _span_batch(seed, span, row[at], ids[at], start - offsets[own] + begin[at], count, opened[at])

    return spans


def _cut(rule: Rule):
    """The symbols of open spans, cut from their texts."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, ids, spans = batch["row"].to_numpy(), batch["id"].to_numpy(), batch["spans"]
            for part in texts(batch["text"]):
                symbols, offsets = rule.symbols(part)
                some = spans.slice(part.first, len(part))
                flat, own = some.flatten(), np.repeat(np.arange(len(part)), some.value_lengths().to_numpy())
                start, count = flat.field("start").to_numpy(), flat.field("count").to_numpy()
                low = start + offsets[own]
                data = [symbols[a:b].tobytes() for a, b in zip(low, low + count + rule.window - 1, strict=True)]
                at = own + part.first
                yield pa.RecordBatch.from_arrays(
                    [flat.field("seed"), pa.array(row[at]), pa.array(ids[at]), pa.array(start), flat.field("open"), pa.array(data, pa.binary())],
                    ["seed", "row", "id", "start", "open", "data"])

    return pieces


def repeated_windows(rows: DataFrame, rule: Rule, name: str) -> DataFrame:
    """Repeated windows of each text, as runs of window starts.

    rows: row (long, equal only for equal rows), id (long), text
    returns: row, repeats (array of start, count), one row for each text that has any
    """
    small_batches(rows.sparkSession)
    pieces, found = None, []
    for gram in rule.grams:
        if pieces is None:
            spans = rows.mapInArrow(_spans_of_texts(rule, gram), SPANS)
        else:
            spans = pieces.mapInArrow(_spans_of_pieces(rule, gram), SPANS)
        if gram < rule.window:
            often = F.min("id") < F.max("id") if rule.earlier else F.count("*") > 1
            # Written first, so that Spark can split the hot seeds of both joins below.
            common = saved(spans.groupBy("seed").agg(often.alias("often")).where("often").select("seed"), f"{name}-seeds")
            spans = saved(spans.join(common, "seed", "left_semi"), f"{name}-spans")
        equal = spans.groupBy("seed", "span").agg(
            F.min("id").alias("first"), F.count("*").alias("copies"), F.min(F.struct("row", "start")).alias("one"))
        if gram < rule.window:
            equal = saved(equal, f"{name}-equal")
        ranked = spans.join(equal, ["seed", "span"])
        repeated = F.col("first") < F.col("id") if rule.earlier else F.col("copies") > 1
        hits = ranked.where(repeated & F.col("open")).select("row", "start", "count")
        if gram == rule.window:
            found.append(hits)
            break
        found.append(hits)
        several = saved(equal.groupBy("seed").agg(F.count("*").alias("spans")).where("spans > 1").select("seed"), f"{name}-open")
        left = ranked.join(several, "seed", "left_semi")
        if rule.earlier:
            left = left.where("id = first")
        else:
            left = left.where("one.row = row and one.start = start").withColumn("open", F.col("open") & (F.col("copies") == 1))
        if pieces is None:
            lists = left.groupBy("row").agg(F.collect_set(F.struct("start", "count", "seed", "open")).alias("spans"))
            pieces = rows.join(lists, "row").mapInArrow(_cut(rule), PIECES)
        else:
            held = pieces.select("row", F.col("start").alias("from"), "data")
            size = rule.width
            inside = (F.col("start") >= F.col("from")) & ((F.col("start") + F.col("count") + rule.window - 1 - F.col("from")) * size <= F.length("data"))
            cut = F.expr(f"substring(data, cast((start - from) * {size} + 1 as int), cast((count + {rule.window - 1}) * {size} as int))")
            pieces = left.dropDuplicates(["row", "start"]).join(held, "row").where(inside).select("seed", "row", "id", "start", "open", cut.alias("data"))
        pieces = saved(pieces, f"{name}-pieces")
    hits = found[0]
    for more in found[1:]:
        hits = hits.unionByName(more)
    return hits.groupBy("row").agg(F.collect_set(F.struct("start", "count")).alias("repeats"))


def covered(repeats: pa.ListArray, offsets: np.ndarray, window: int) -> np.ndarray:
    """Which symbols lie in a repeated window; `repeats` has a list, or null, for each text."""
    marks = np.zeros(offsets[-1] + 1, np.int64)
    flat, own = repeats.flatten(), np.repeat(np.arange(len(repeats)), repeats.value_lengths().fill_null(0).to_numpy())
    if len(flat):
        start = flat.field("start").to_numpy() + offsets[own]
        np.add.at(marks, start, 1)
        np.add.at(marks, start + flat.field("count").to_numpy() + window - 1, -1)
    return np.cumsum(marks[:-1]) > 0
