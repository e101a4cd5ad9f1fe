"""Fingerprints follow the texts: equal for copies, alike after edits, unlike otherwise."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from segmenta.llm import fingerprints
from segmenta.llm.fingerprints import DIGITS, EMPTY, fingerprint, fingerprint_texts, likeness, similar_documents

DOCS = "doc_id long, text string"


def _prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijé") for _ in range(rng.randint(2, 9))) for _ in range(n))


def test_fingerprints_do_not_depend_on_neighbours():
    rows = [_prose(i, n) for i, n in enumerate((1, 3, 9, 40, 500, 3000))] + ["", None, "a", "é" * 500_000]
    together = fingerprint_texts(pa.array(rows, pa.string())).to_pylist()
    assert together == [fingerprint_texts(pa.array([t], pa.string()))[0].as_py() for t in rows]
    assert together[6] == together[7] and len(set(together)) == len(rows) - 1


def test_likeness_follows_edits(spark):
    rng, rows = random.Random(4), []
    for i in range(40):
        words = _prose(i, 300).split()
        few, half = list(words), words[:150] + _prose(i + 1000, 150).split()
        for _ in range(4):
            few[rng.randrange(300)] = "new"
        few.insert(0, "before")
        rows.append((" ".join(words), " ".join(few), " ".join(half), _prose(i + 2000, 300)))
    frame = spark.createDataFrame(rows, "own string, few string, half string, far string")
    prints = frame.select(*[fingerprint(c).alias(c) for c in frame.columns])
    for r in prints.select(*[likeness("own", c).alias(c) for c in frame.columns]).collect():
        assert r.own == 1 and r.few > 0.6 and 0.1 < r.half < r.few and r.far < 0.1


def test_similar_documents_are_found(spark):
    words = _prose(1, 400).split()
    near = " ".join(words[:200] + ["changed"] + words[201:])
    rows = [(1, " ".join(words)), (2, near), (3, " ".join(words)), (4, _prose(2, 400)), (5, None), (None, near), (3, " ".join(words))]
    found = similar_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert {(r.doc_id, r.other) for r in found} == {(2, 1), (3, 1)}
    assert similar_documents(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("members", [fingerprints.MEMBERS, 20])
def test_every_document_with_an_earlier_like_one_is_found(spark, monkeypatch, members):
    """Documents put together from shared sections, against comparing all pairs."""
    monkeypatch.setattr(fingerprints, "MEMBERS", members)
    rng, sections = random.Random(6), [[_prose(10 * i + j, 60) for j in range(3)] for i in range(8)]
    rows = [(i, " ".join(rng.choice(s) for s in sections)) for i in range(250)]
    rows += [(300 + i, rows[i * 5][1]) for i in range(20)]
    prints = [[p[k : k + DIGITS] for k in range(0, len(p), DIGITS)] for p in fingerprint_texts(pa.array([t for _, t in rows])).to_pylist()]

    def like(a: list[str], b: list[str]) -> float:
        return sum(x == y != EMPTY for x, y in zip(a, b, strict=True)) / sum(x != EMPTY or y != EMPTY for x, y in zip(a, b, strict=True))

    def meet(a: list[str], b: list[str]) -> bool:
        return any(a[k : k + 4] == b[k : k + 4] != [EMPTY] * 4 for k in range(0, len(a), 4))

    expected = {rows[i][0] for i in range(len(rows)) if any(like(prints[i], prints[j]) >= 0.75 and meet(prints[i], prints[j]) for j in range(i))}
    places = {id: i for i, (id, _) in enumerate(rows)}
    found = similar_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(r.doc_id for r in found) == sorted(expected)
    assert all(r.other < r.doc_id and r.likeness == like(prints[places[r.doc_id]], prints[places[r.other]]) >= 0.75 for r in found)
