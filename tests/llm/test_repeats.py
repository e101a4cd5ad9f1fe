"""Removed passages and byte strings against brute force."""

from __future__ import annotations

from collections import Counter

import pytest

from segmenta.llm.passages import remove_repeated_passages
from segmenta.llm.suffixes import remove_repeated_bytes

SCHEMA = "doc_id long, text string"


def _passages(rows, window):
    least = {}
    keys = [(2**63 - 1 if i is None else i, i, (t or "").encode().split()) for i, t in rows]
    for key, _, words in keys:
        for p in range(len(words) - window + 1):
            w = tuple(words[p : p + window])
            least[w] = min(key, least.get(w, key))
    for key, i, words in keys:
        gone = set()
        for p in range(len(words) - window + 1):
            if least[tuple(words[p : p + window])] < key:
                gone.update(range(p, p + window))
        yield i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()


def _bytes(rows, threshold):
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(d[p : p + threshold] for _, d in data for p in range(len(d) - threshold + 1))
    for i, d in data:
        gone = [False] * (len(d) + 1)
        for p in range(len(d) - threshold + 1):
            if seen[d[p : p + threshold]] > 1:
                gone[p : p + threshold] = [True] * threshold
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        yield i, len(d), sum(gone), spans, bytes(b for k, b in enumerate(d) if not gone[k])


@pytest.mark.parametrize("window", [1, 7, 50])
def test_passages_match_brute_force(spark, texts, window):
    out = remove_repeated_passages(spark.createDataFrame(texts, SCHEMA).repartition(5), window).collect()
    assert Counter(map(tuple, out)) == Counter(_passages(texts, window))


@pytest.mark.parametrize("threshold", [9, 60, 400])
def test_byte_strings_match_brute_force(spark, texts, threshold):
    out = remove_repeated_bytes(spark.createDataFrame(texts, SCHEMA).repartition(5), threshold).collect()
    got = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in out)
    assert got == Counter(_bytes(texts, threshold))


def test_empty_tables_and_extra_columns(spark, texts):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_passages(empty).count() == remove_repeated_bytes(empty).count() == 0
    more = spark.createDataFrame([(1, "a b", 3, 4)], "doc_id long, text string, row int, start int")
    assert remove_repeated_passages(more).first().kept_text == "a b"


def test_copies_of_one_text_leave_one(spark):
    text = " ".join(f"w{i}" for i in range(70))
    out = remove_repeated_passages(spark.createDataFrame([(i, text) for i in range(40)], SCHEMA)).collect()
    assert {r.doc_id: r.n_removed for r in out} == {i: 70 if i else 0 for i in range(40)}
