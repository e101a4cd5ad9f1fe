"""Group spelling variants: which words of a corpus differ by one letter, and from which word they stem.

Words stand in a trie whose levels are not letters but counts: how often a word has the letters of
the first group, of the second, and so on. One inserted letter raises one count by one, and one
replaced letter raises one and lowers another, so a search goes down the trie depth first with a
surplus and a deficit of one to spend. What it finds has nearly the same letters, in whatever order;
the words themselves are compared last.

The first levels of the trie are rows that Spark shuffles: words go to the node of their first
counts, and searches to every node they can reach within their budget. The levels below a node are
built and searched in one task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.llm.codes import Sums, mix
from segmenta.llm.scratch import saved, small_batches

RUN = re.compile("[A-Za-zÀ-ÿ]+")
#: Frequent letters have a level each; the others share what is left, by code point.
SINGLE = "etaonirshdlu"
LEVELS = 16
LEVEL = len(SINGLE) + np.arange(256) % (LEVELS - len(SINGLE))
LEVEL[[ord(c) for c in SINGLE]] = np.arange(len(SINGLE))
#: Distinct words a task counts before it hands them on.
HELD = 500_000


def _count(shortest: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                # Bytes fold the letters A-Z only.
                found.update(w for w in RUN.findall((text.as_py() or "").encode().lower().decode()) if len(w) >= shortest)
                if len(found) > HELD:
                    yield counted()
                    found.clear()
        yield counted()

    return count


def count_words(docs: DataFrame, shortest: int = 5, least: int = 3, text: str = "text") -> DataFrame:
    """word and n for words of at least `shortest` letters that occur `least` times or more.

    Words are runs of the letters A-Z, a-z and À-ÿ; only A-Z is folded. Null texts have no words.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(_count(shortest), "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


class Letters:
    """Words as arrays of code points, with their letter counts by level."""

    def __init__(self, words: list[str]):
        self.points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        self.sizes = np.array([len(w) for w in words], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def counts(self) -> np.ndarray:
        """One row for each word; a count stops at 255."""
        cells = np.repeat(np.arange(len(self.sizes)), self.sizes) * LEVELS + LEVEL[self.points & 255]
        return np.minimum(np.bincount(cells, minlength=LEVELS * len(self.sizes)), 255).reshape(-1, LEVELS).astype(np.int64)

    def halves(self, shorter: int) -> list[np.ndarray]:
        """Codes of what stands before and after the middle, the middle letter left out if `shorter` is 1."""
        sums, ends = Sums(mix(self.points.astype(np.uint64) + np.uint64(1))), self.starts + self.sizes
        middle = self.starts + np.maximum(self.sizes - shorter, 0) // 2
        return [sums.between(self.starts, middle), ~sums.between(np.minimum(middle + shorter, ends), ends)]


def _steps(spent: int) -> tuple[tuple[int, int], ...]:
    """(change of a count, budget spent after it). The surplus goes first, so that each pair is found from one side."""
    return (((0, 0), (1, 1)), ((0, 1), (-1, 2)), ((0, 2),))[spent]


class Trie:
    """The levels below one node: `counts` has a row for each word."""

    def __init__(self, counts: np.ndarray):
        order = np.lexsort(counts.T[::-1]) if counts.shape[1] else np.arange(len(counts))
        node, self.children = np.zeros(len(counts), np.int64), []
        for level in range(counts.shape[1]):
            keys = node[order] * 256 + counts[order, level]
            new = np.append(True, keys[1:] != keys[:-1])
            self.children.append(keys[new])
            node[order] = np.cumsum(new) - 1
        self.leaves = node

    def search(self, counts: np.ndarray, spent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index of the searching word, leaf) for every leaf within the budget that is left."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]

        def descend(level: int, who: np.ndarray, node: np.ndarray, used: int) -> None:
            if level == len(self.children):
                found.append((who, node))
                return
            keys = self.children[level]
            for change, after in _steps(used):
                wanted = node * 256 + counts[who, level] + change
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                hit = keys[at] == wanted
                if hit.any():
                    descend(level + 1, who[hit], at[hit], after)

        for used in range(3):
            who = np.flatnonzero(spent == used)
            if len(who):
                descend(0, who, np.zeros(len(who), np.int64), used)
        who, leaf = zip(*found, strict=True)
        return np.concatenate(who), np.concatenate(leaf)


def one_edit(word: str, other: str) -> bool:
    """Whether `other` is `word` with one letter replaced or inserted."""
    if word == other or not 0 <= len(other) - len(word) <= 1:
        return False
    at = next((i for i, (a, b) in enumerate(zip(word, other, strict=False)) if a != b), len(word))
    return word[at + (len(word) == len(other)) :] == other[at + 1 :]


def _candidates(words: Letters, trie: Trie, seekers: Letters, who: np.ndarray, leaf: np.ndarray) -> set[tuple[int, int]]:
    """(searching word, word in its leaf) that agree before or after the middle, as all words one edit apart do.

    Leaves can hold many words with the same letters, so they are looked up by halves, not gone through.
    """
    pairs = set()
    for shorter in (0, 1):
        for own, sought in zip(words.halves(shorter), seekers.halves(0), strict=True):
            keys = mix(own + trie.leaves.astype(np.uint64))
            order = np.argsort(keys)
            keys, wanted = keys[order], mix(sought[who] + leaf.astype(np.uint64))
            first = np.searchsorted(keys, wanted)
            many = np.searchsorted(keys, wanted, side="right") - first
            within = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            found = order[np.repeat(first, many) + within]
            apart = words.sizes[found] - np.repeat(seekers.sizes[who], many)
            fits = apart == shorter
            pairs.update(zip(np.repeat(who, many)[fits].tolist(), found[fits].tolist(), strict=True))
    return pairs


def _search_node(depth: int):
    def search(rows: pa.Table) -> pa.Table:
        spent, names, n = (rows[c].to_numpy() for c in ("spent", "word", "n"))
        stored, seeking = np.flatnonzero(spent < 0), np.flatnonzero(spent >= 0)
        out = []
        if len(stored) and len(seeking):
            words, seekers = Letters(names[stored]), Letters(names[seeking])
            trie = Trie(words.counts()[:, depth:])
            who, leaf = trie.search(seekers.counts()[:, depth:], spent[seeking])
            for i, j in _candidates(words, trie, seekers, who, leaf):
                a, b = seeking[i], stored[j]
                # Words with equal counts find each other from both sides.
                if one_edit(names[a], names[b]):
                    out += [(names[a], names[b], n[b]), (names[b], names[a], n[a])]
        columns = zip(*out, strict=True) if out else ((), (), ())
        return pa.table([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)], ["word", "near", "near_n"])

    return search


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Letters(batch["word"].to_pylist()).counts().astype(np.uint8)
        yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], pa.array([row.tobytes() for row in counts], pa.binary())], ["word", "n", "path"])


def _seek(depth: int):
    """Send each word to every node at `depth` that the budget allows."""
    moves = [((), 0)] + [((i,), 1) for i in range(depth)] + [(pair, 2) for pair in combinations(range(depth), 2)]

    def seek(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            top = np.array([np.frombuffer(p, np.uint8)[:depth] for p in batch["path"].to_pylist()], np.int64).reshape(-1, depth)
            for changed, spent in moves:
                node = top.copy()
                for level, change in zip(changed, (1, -1), strict=False):
                    node[:, level] += change
                fits = pa.array(((node >= 0) & (node < 256)).all(1))
                nodes = pa.array([row.tobytes() for row in node.astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays([nodes, batch["word"], batch["n"], pa.array(np.full(len(node), spent, np.int32))],
                                                 ["node", "word", "n", "spent"]).filter(fits)

    return seek


def near_words(words: DataFrame, most: int = 20_000) -> DataFrame:
    """word, near and near_n for every two words that differ by one inserted, deleted or replaced letter, both ways.

    words: word and n, each word once, without nulls
    most: words below one node; the trie is cut as deep as this takes, or at its leaves
    """
    stored = saved(words.mapInArrow(_paths, "word string, n long, path binary"), "spelling-words")
    for depth in range(4, LEVELS + 1, 2):
        node = F.substring("path", 1, depth)
        largest = stored.groupBy(node).count().agg(F.max("count")).first()[0]
        if (largest or 0) <= most:
            break
    seeking = stored.mapInArrow(_seek(depth), "node binary, word string, n long, spent int")
    # A node without words has nothing to find.
    seeking = seeking.join(stored.select(node.alias("node")).distinct(), "node", "left_semi")
    rows = stored.select(node.alias("node"), "word", "n", F.lit(-1).alias("spent")).unionByName(seeking)
    return rows.groupBy("node").applyInArrow(_search_node(depth), "word string, near string, near_n long").distinct()


def spelling_forms(words: DataFrame, ratio: int = 2) -> DataFrame:
    """The word each word is a variant of, and the root of its chain of variants.

    words: word and n, each word once, without nulls; other columns are ignored

    Returns word, n, n_near (words one edit away), form (the most frequent of these, the smallest of
    equals, if it is at least `ratio` times as frequent; else null), form_n, and root, where
    following forms ends: the word itself if it has none. No words give no rows.
    """
    if ratio < 2:
        raise ValueError("forms must be at least twice as frequent, or two words could be forms of each other")
    words = saved(words.select("word", "n"), "spelling-counts")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    joined = words.join(near, "word", "left")
    has_form = -F.col("best.col1") >= ratio * F.col("n")
    found = saved(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("best.near")).alias("form"),
                                F.when(has_form, -F.col("best.col1")).alias("form_n")), "spelling-forms")
    # Every round doubles the steps taken; frequencies at least double with each step, so few are needed.
    roots, open_ones = found.where("form is not null").select("word", F.col("form").alias("root")), True
    while open_ones:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        open_ones = not roots.where("moved").isEmpty()
        roots = roots.drop("moved")
    return found.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
