"""Benchmark matches against a direct search for every window."""

from __future__ import annotations

import re

from segmenta.llm import decontamination
from segmenta.llm.decontamination import benchmark_matches, remove_benchmark_text

ITEMS = "item_id long, text string"


def _words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _expected(docs, items, window):
    windows = {}
    for item, text in items:
        w = _words(text)
        n = min(window, len(w))
        for p in range(len(w) - n + 1) if n else ():
            windows.setdefault(tuple(w[p : p + n]), set()).add(item)
    for i, text in docs:
        w, hit, found = _words(text), set(), set()
        for n in {len(k) for k in windows}:
            for p in range(len(w) - n + 1):
                if own := windows.get(tuple(w[p : p + n])):
                    found |= own
                    hit.update(range(p, p + n))
        yield i, len(w), tuple(sorted(hit)), tuple(sorted(found))


def _got(frame):
    for r in frame.collect():
        hit = {w for s in r.spans for w in range(s["start"], s["start"] + s["count"])}
        yield r.doc.doc_id, r.n_words, tuple(sorted(hit)), tuple(sorted(r["items"]))


def _items(texts):
    long = [t for _, t in texts if t and len(t.split()) > 60]
    parts = [" ".join(t.split()[a : a + n]) for t, a, n in zip(long, (3, 9, 0, 20, 30, 5), (40, 12, 25, 9, 3, 11))]
    return [*enumerate(parts, 1), (50, "NA, na!"), (51, None), (52, "..."), (53, parts[0]), (54, "never seen words here")]


def test_matches_equal_a_direct_search(spark, texts, monkeypatch):
    docs = texts + [(200, "Ab." + _items(texts)[0][1].upper().replace(" ", "--"))]
    items, frame = _items(texts), spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    bench = spark.createDataFrame(items, ITEMS)
    for window in (10, 4):
        expected = sorted(_expected(docs, items, window), key=str)
        assert sorted(_got(benchmark_matches(frame, bench, window)), key=str) == expected
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 30)  # several passes
    assert sorted(_got(benchmark_matches(frame, bench, 4)), key=str) == expected


def test_removal_keeps_clean_documents_and_columns(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"Before it: {item.title()}, and after.", 5), (2, "one two three", 6), (3, None, 7)], "doc_id long, text string, spans int")
    out = {r.doc_id: r for r in remove_benchmark_text(docs, spark.createDataFrame([(1, item)], ITEMS)).collect()}
    assert out[1].text == "Before it: , and after." and out[1].spans == 5
    assert out[2].text == "one two three" and out[3].text is None


def test_empty_tables(spark):
    docs, bench = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], ITEMS)
    assert benchmark_matches(docs, bench).count() == 0
    assert benchmark_matches(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), bench).first().n_words == 2
