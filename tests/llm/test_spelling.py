"""Spelling variants against comparing all words with each other."""

from __future__ import annotations

import random

import pytest

from segmenta.llm.spelling import count_words, near_words, one_edit, spelling_forms


def _edits(word: str, letters: str) -> set[str]:
    at = range(len(word) + 1)
    return ({word[:i] + c + word[i:] for i in at for c in letters} | {word[:i] + word[i + 1 :] for i in at}
            | {word[:i] + c + word[i + 1 :] for i in at[:-1] for c in letters}) - {word}


@pytest.fixture(scope="module")
def words() -> dict[str, int]:
    """Made-up words with few letters, so that many are near each other, anagrams or both; some very long."""
    rng, found = random.Random(13), {}
    for _ in range(1500):
        word = "".join(rng.choice("anoteéz") for _ in range(rng.choice([1, 5, 6, 7, 9])))
        found[word] = rng.choice([3, 4, 6, 8, 16, 50])
    found |= {"e" * 300: 9, "e" * 301: 4, "e" * 150 + "a" + "e" * 149: 3, "ab" * 40: 5, "ba" * 40: 5, "ω" * 5: 3, "ω" * 4 + "a": 7, "": 3}
    return found


def _expected(words: dict[str, int]) -> dict[str, tuple]:
    letters, out = "".join({c for w in words for c in w}), {}
    for word, n in words.items():
        near = [o for o in (_edits(word, letters) if len(word) < 100 else words) if o in words and o != word and (one_edit(word, o) or one_edit(o, word))]
        best = min(near, key=lambda o: (-words[o], o), default=None)
        form = best if best is not None and words[best] >= 2 * n else None
        out[word] = n, len(near), form, words.get(form)
    root = {}
    for word in words:
        end = word
        while out[end][2] is not None:
            end = out[end][2]
        root[word] = end
    return {w: (*row, root[w]) for w, row in out.items()}


def test_one_edit():
    words = ["", "a", "b", "ab", "ba", "aab", "abab", "baba", "bbab"]
    for word in words:
        longer = {o for o in _edits(word, "ab") if len(o) >= len(word)}
        assert {o for o in words if one_edit(word, o)} == longer & set(words)


def test_forms_and_roots(spark, words):
    found = spelling_forms(spark.createDataFrame(list(words.items()), "word string, n long").withColumn("near", spark.range(1).selectExpr("'own'").scalar()))
    assert {r.word: tuple(r)[1:] for r in found.collect()} == _expected(words)


@pytest.mark.parametrize("most", [1, 50, 10_000])
def test_depth_of_the_cut_changes_nothing(spark, words, most):
    some = dict(list(words.items())[:300] + list(words.items())[-8:])
    found = near_words(spark.createDataFrame(list(some.items()), "word string, n long"), most).collect()
    assert len(found) == sum(row[1] for row in _expected(some).values())
    assert {(r.word, r.near) for r in found} == {(a, b) for a in some for b in some if one_edit(a, b) or one_edit(b, a)}


def test_no_words(spark):
    assert spelling_forms(spark.createDataFrame([], "word string, n long")).count() == 0


def test_ratio_is_checked(spark):
    with pytest.raises(ValueError, match="twice"):
        spelling_forms(spark.createDataFrame([], "word string, n long"), ratio=1)


def test_words_of_texts(spark):
    texts = ["Straße, STRASSE strasse", "straße2straße Éclair éclair", None, "", "hello" * 50_000, "Éclair's eclairs-ECLAIRS eclairs"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    found = {r.word: r.n for r in count_words(docs, least=1).collect()}
    assert found == {"straße": 3, "strasse": 2, "Éclair": 2, "éclair": 1, "eclairs": 3, "hello" * 50_000: 1}
    assert {r.word for r in count_words(docs).collect()} == {"straße", "eclairs"}
