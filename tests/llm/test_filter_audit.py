"""Filter interactions against filters that are really run one after another."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest

from segmenta.llm.filter_audit import audit_documents, filter_interactions

DOCS = "doc_id long, text string, source string, quality string"
LABELS = "doc_id long, quality int, toxic int"


def _fails(rows: list[tuple]) -> list[set[str]]:
    found = []
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        key = 2**63 if i is None else i
        found.append({name for name, bad in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text or "")) > 5 * len(text or ""), "D": bool(re.search(r"[#$%&*|]", text or "")),
            "E": any((other or "") == (text or "") and (2**63 if j is None else j) < key for j, other, *_ in rows)}.items() if bad})
    return found


def _run_filters(rows: list[tuple], good: set, toxic: set) -> dict[tuple, tuple]:
    fails, out = _fails(rows), {}
    for part in {r[2] or "" for r in rows}:
        own = [k for k, r in enumerate(rows) if (r[2] or "") == part]
        shapley, steps = dict.fromkeys("ABCDE", 0), {}
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [k for k in left if name in fails[k]]
                left = [k for k in left if name not in fails[k]]
                shapley[name] += len(gone)
                steps["".join(order), step, name] = (
                    len(left), len(gone), sum(name in fails[k] for k in own) - len(gone), sum(fails[k] == {name} for k in own),
                    sum(rows[k][0] in good for k in gone), sum(rows[k][0] in toxic for k in gone))
        out |= {(part, order, step): (*counts, shapley[name]) for (order, step, name), counts in steps.items()}
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts that fail every mix of filters, with copies across sources, nulls and repeated ids."""
    rng = random.Random(3)
    texts = [None, "", "\t\n ", "AB cd"]
    for _ in range(30):
        pool = ["w" * n + rng.choice(["", "é", "A", "BIG", "#"] if rng.random() < 0.3 else ["", "é"]) for n in range(1, rng.choice([8, 70, 90]))]
        texts.append(rng.choice([" ", "\n", "\v "]).join(rng.choices(pool, k=rng.choice([10, 49, 50, 80])) if len(pool) < 60 else pool))
    found = [(i, rng.choice(texts), rng.choice(["s1", "s1", "s2", None, ""]), "own column") for i in range(120)]
    return found + [found[3], (7, found[9][1], "s2", None), (None, found[5][1], "s1", None)]


def test_same_as_running_the_filters(spark, rows):
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 120, 3)] + [(0, 1, None), (None, 1, 1), (999, 1, 1)]
    found = audit_documents(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    good, toxic = {i for i, q, _ in labels if q and i is not None}, {i for i, _, t in labels if t and i is not None}
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == _run_filters(rows, good, toxic)
    assert len(found) == 3 * 600


def test_large_counts_stay_in_their_fields(spark):
    rows = spark.createDataFrame([("p", True, True, 2**61), ("p", False, True, 2**61 - 1), ("p", None, None, 5)], "part string, A boolean, B boolean, n long")
    found = {(r.filter_order, r.step): r for r in filter_interactions(rows, ["A", "B"], documents="n").collect()}
    assert found["AB", 1].removed == 2**61 and found["AB", 2].removed == 2**61 - 1 and found["AB", 2].kept == 5
    assert found["BA", 1].removed == 2**62 - 1 and found["BA", 2].redundant == 2**61 and found["BA", 1].unique_fails == 2**61 - 1
    assert found["BA", 2].shapley == 2**61


def test_no_documents(spark):
    assert audit_documents(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0


def test_number_of_filters_is_checked(spark):
    with pytest.raises(ValueError, match="between one and six"):
        filter_interactions(spark.range(1), [])
