"""Benchmark decontamination with a generalised suffix automaton.

The automaton holds every word sequence of the normalised test items. Training texts stream
through it, which gives at each word the longest run of words, ending there, that some item has.
Runs that reach an item's limit are benchmark text: `window` words, or the given share of a short
item. Only stretches of words that all occur in the benchmark are streamed; anything else breaks
every match anyway.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.llm.codes import texts, word_table, words
from segmenta.llm.scratch import frugal, saved

#: ASCII characters outside digits and letters separate words; letters A-Z are lower-cased.
SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
TABLE = word_table(SEPARATORS, lower=True)
#: Benchmark words in one automaton, about 100 MB in a worker; a longer benchmark takes more passes.
BLOCK_WORDS = 200_000
SPANS = "array<struct<start:int,count:int>>"


class Automaton:
    """Suffix automaton of several word sequences, with the items that own each limit-long run."""

    def __init__(self, items: Iterable[tuple[int, list[int]]], window: int, coverage: float):
        self.next, self.link, self.length = [{}], [-1], [0]
        limits = []
        for item, sequence in items:
            if sequence:
                limits.append((item, sequence, min(window, max(1, math.ceil(coverage * len(sequence))))))
                self._add(sequence)
        self.lengths = sorted({limit for _, _, limit in limits}, reverse=True)
        self.owners = defaultdict(set)
        for item, sequence, limit in limits:
            for _, state in self._ends(sequence, limit):
                self.owners[limit, state].add(item)

    def _state(self, length: int, link: int, moves: dict) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _add(self, sequence: list[int]) -> None:
        last = 0
        for word in sequence:
            known = self.next[last].get(word)
            if known is not None and self.length[known] == self.length[last] + 1:
                last = known
                continue
            state = None if known is not None else self._state(self.length[last] + 1, 0, {})
            at = last
            while state is not None and at >= 0 and word not in self.next[at]:
                self.next[at][word] = state
                at = self.link[at]
            if at >= 0:
                target = self.next[at][word]
                if self.length[target] != self.length[at] + 1:
                    copy = self._state(self.length[at] + 1, self.link[target], dict(self.next[target]))
                    self.link[target] = copy
                    while at >= 0 and self.next[at].get(word) == target:
                        self.next[at][word] = copy
                        at = self.link[at]
                    target = copy
                if state is None:
                    state = target
                else:
                    self.link[state] = target
            last = state

    def _ends(self, sequence: Iterable[int], limit: int) -> Iterator[tuple[int, int]]:
        """(end, state) of every run of `limit` words that the automaton holds."""
        state = matched = 0
        for place, word in enumerate(sequence):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            while state and self.length[self.link[state]] >= limit:
                state = self.link[state]
                matched = self.length[state]
            if matched >= limit:
                yield place + 1, state

    def matches(self, sequence: list[int]) -> Iterator[tuple[int, int, set[int]]]:
        """(start, count, items) of every run that is as long as the limit of an item holding it."""
        for limit in self.lengths:
            if limit <= len(sequence):
                for end, state in self._ends(sequence, limit):
                    if owners := self.owners.get((limit, state)):
                        yield end - limit, limit, owners


_built: dict[int, tuple] = {}


def _automaton(key: int, items: list[tuple[int, str]], window: int, coverage: float) -> tuple[np.ndarray, Automaton]:
    """The benchmark's word codes and automaton, built once in each Python worker."""
    if key not in _built:
        _built.clear()
        column = pa.array([text for _, text in items], pa.string())
        codes = [found.codes[a:b] for part in texts(column) for found in [words(part, TABLE)]
                 for a, b in zip(found.offsets[:-1], found.offsets[1:], strict=True)]
        known = np.unique(np.concatenate([*codes, np.zeros(0, np.uint64)]))
        sequences = [np.searchsorted(known, own).tolist() for own in codes]
        _built[key] = known, Automaton(zip([i for i, _ in items], sequences, strict=True), window, coverage)
    return _built[key]


def _stretches(codes: np.ndarray, offsets: np.ndarray, known: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Runs of at least `least` known words inside one text, and each word's place in `known`."""
    places = np.minimum(np.searchsorted(known, codes), len(known) - 1)
    inside = known[places] == codes
    before = np.concatenate([[False], inside[:-1]])
    before[offsets[offsets < len(codes)]] = False
    after = np.concatenate([inside[1:], [False]])
    after[offsets[offsets > 0] - 1] = False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    long = end - start >= least
    return start[long], end[long], places


def _pass(key: int, items: list[tuple[int, str]], window: int, coverage: float):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, automaton = _automaton(key, items, window, coverage)
        for batch in batches:
            totals, all_spans, all_items = [], batch["spans"].to_pylist(), batch["items"].to_pylist()
            for part in texts(batch["text"]):
                found = words(part, TABLE)
                totals.append(np.diff(found.offsets))
                if not (len(known) and len(found.codes)):
                    continue
                starts, ends, places = _stretches(found.codes, found.offsets, known, automaton.lengths[-1])
                rows = np.searchsorted(found.offsets, starts, side="right") - 1
                for row, start, end in zip(rows.tolist(), starts.tolist(), ends.tolist(), strict=True):
                    hit, at = np.zeros(end - start + 2, bool), part.first + row
                    owners = set()
                    for first, count, some in automaton.matches(places[start:end].tolist()):
                        hit[first + 1 : first + 1 + count] = True
                        owners |= some
                    if owners:
                        edges = np.flatnonzero(hit[1:] != hit[:-1]).reshape(-1, 2)
                        begin = int(start - found.offsets[row])
                        all_spans[at] = all_spans[at] + [{"start": begin + int(a), "count": int(b - a)} for a, b in edges]
                        all_items[at] = all_items[at] + list(owners)
            columns = {name: batch[name] for name in batch.schema.names}
            columns["n_words"] = pa.array(np.concatenate([*totals, np.zeros(0, np.int64)]))
            columns["spans"] = pa.array(all_spans, batch.schema.field("spans").type)
            columns["items"] = pa.array(all_items, batch.schema.field("items").type)
            yield pa.RecordBatch.from_pydict(columns)

    return scan


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in benchmark.select(F.col(item).cast("long"), text).toLocalIterator():
        if row[1] is None or row[0] is None:
            continue
        block.append((row[0], row[1]))
        size += len(row[1].split())
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    yield block


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, coverage: float = 1.0,
                      text: str = "text", item: str = "item_id") -> DataFrame:
    """Where each document holds benchmark text.

    A run of words counts when an item holds it and it has `window` words, or the share `coverage`
    of the item's words if that is less.

    Returns doc (all columns of `docs` as a struct), text, n_words, spans (start, count, in words;
    they may overlap between passes) and items (ids of the items found, each once). Null texts have
    no words; items without an id or a text are left out.
    """
    frame = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(text).alias("text"),
                        F.lit(0).cast("long").alias("n_words"), F.array().cast(SPANS).alias("spans"),
                        F.array().cast("array<bigint>").alias("items"))
    schema = frame.schema
    for number, block in enumerate(_blocks(benchmark, item, text)):
        if number:
            frame = saved(frame, "decontamination")
        frame = frame.mapInArrow(frugal(_pass(hash((window, coverage, *block)), block, window, coverage)), schema)
    return frame.withColumn("items", F.array_distinct("items"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, clean = batch["spans"], batch["text"].to_pylist()
        for part in texts(batch["text"]):
            if not spans.slice(part.first, len(part)).flatten():
                continue
            found = words(part, TABLE)
            for i in range(len(part)):
                if own := spans[part.first + i].as_py():
                    data, low = part.data[part.offsets[i] : part.offsets[i + 1]], found.offsets[i]
                    keep = np.ones(len(data), bool)
                    for span in own:
                        first, last = low + span["start"], low + span["start"] + span["count"] - 1
                        keep[found.starts[first] - part.offsets[i] : found.ends[last] - part.offsets[i]] = False
                    clean[part.first + i] = data[keep].tobytes().decode()
        yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(clean, pa.string())], ["doc", "text"])


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10, coverage: float = 1.0,
                          text: str = "text", item: str = "item_id") -> DataFrame:
    """The documents, all columns kept, without the runs of words that `benchmark_matches` finds.

    Documents without benchmark text come back unchanged.
    """
    found = benchmark_matches(docs, benchmark, window, coverage, text, item)
    schema = found.select("doc", "text").schema
    cut = found.select("doc", "text", "spans").mapInArrow(frugal(_cut), schema)
    return cut.select(*[F.col("text").alias(c) if c == text else F.col(f"doc.`{c}`") for c in docs.columns])


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of the documents table that lie in 10-word runs (or whole short items) of the benchmark."""
    found = benchmark_matches(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"),
                              spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    # Spans of different passes may overlap, so words are counted once each.
    hit = F.size(F.array_distinct(F.flatten(F.transform(
        "spans", lambda s: F.sequence(s["start"], s["start"] + s["count"] - 1)))))
    n_hit = F.when(F.size("spans") == 0, 0).otherwise(hit).cast("long")
    return found.select("doc.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
