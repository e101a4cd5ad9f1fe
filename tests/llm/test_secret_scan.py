"""Credentials, all made up for the tests, are told from look-alikes and masked."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from segmenta.llm.secret_scan import find_candidates, redact_secrets, scan_secrets, train_forest

DOCS = "doc_id long, text string"


def _made_up(n: int, seed: int) -> list[tuple[int, str, int | None]]:
    """Documents with one made-up string each: (id, text, 1 for a credential, 0 for a look-alike)."""
    rng, rows = random.Random(seed), []

    def some(letters: str, k: int) -> str:
        return "".join(rng.choice(letters) for _ in range(k - 1)) + "7"

    for i in range(n):
        kind = i % 5
        found = [f'token = "{some("0123456789abcdef", 40)}"', f"AKIA{some('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', 16)}",
                 some("0123456789", 16), f"see commit {some('0123456789abcdef', 40)}", f"password={some('0123456789abcdef', 18)}"][kind]
        rows.append((i, f"plain words of the text and {found} then more words é", int(kind in (0, 1, 4))))
    return rows


def test_held_out_findings_are_judged_right(spark):
    train, test = _made_up(200, 1), _made_up(100, 2)
    frame = spark.createDataFrame(train, DOCS + ", label int")
    labelled = find_candidates(frame).join(frame.select(F.col("doc_id").alias("id"), "label"), "id")
    found = scan_secrets(spark.createDataFrame(test, DOCS + ", label int"), labelled).collect()
    truth = {i: bool(label) for i, _, label in test}
    assert len(found) == len(test)
    assert sum(r.is_secret == truth[r.id] for r in found) >= 97


def test_secrets_are_masked_and_all_rows_kept(spark):
    rows = [(i, t) for i, t, _ in _made_up(50, 3)] + [(90, None), (91, ""), (92, "é " * 20_000), (None, "no secret"), (1, "again")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("row", F.lit(5)).withColumn("probability", F.lit("own"))
    out = redact_secrets(docs)
    assert out.columns == docs.columns
    kept = {(r.doc_id, "again" in (r.text or "")): r.text for r in out.collect()}
    assert len(kept) == len(rows) and kept[90, False] is None and kept[92, False] == "é " * 20_000
    assert kept[0, False] == 'plain words of the text and token = "[secret]" then more words é'
    assert kept[2, False] == rows[2][1] and kept[3, False] == rows[3][1]


def test_credentials_of_any_form_are_masked(spark):
    """Made-up values: short, with punctuation, without digits, in an address, before another setting."""
    forms = ['password = "{}" here', "db_password={} here", 'api_key: "{}"', "secret=a{} here", "see postgres://app:{}@db/x", "Server=x;Password={};User=me",
             "password: str = '{}'"]
    values = ["Summer2024!", "Tr0ub4dor&3", "qWeRtYuIoPaSdFgHjKlZxCvB", "a8f3.k29d.x71m.q55z", "s3cr3tPw9", "ab,c9", "correct horse 1"]
    rows = [(100 + i, form.format(value)) for i, (form, value) in enumerate(zip(forms, values, strict=True))]
    plain = [(200, "password = None"), (201, "max_tokens=4096"), (202, "token = read_token(path)"), (203, "at 10:30 see http://localhost:8080/a@b")]
    teach = [(300 + i, text.format(i)) for i in range(40) for text in ("password = None", "max_tokens={}", "token = read_token(path{})")]
    docs = spark.createDataFrame(rows + plain + teach + [(i, t) for i, t, _ in _made_up(100, 4)], DOCS)
    found = {r.doc_id: r.text for r in redact_secrets(docs).where("doc_id between 100 and 299").collect()}
    assert [found[100 + i].replace("str = '[secret]'", "str = '{}'").replace("[secret]", "{}") for i in range(len(forms))] == [f.replace("=a{}", "={}") for f in forms]
    assert [found[i] for i, _ in plain] == [t for _, t in plain]


def test_no_findings(spark):
    docs = spark.createDataFrame([(1, "nothing here")], DOCS)
    assert scan_secrets(docs).count() == 0 and scan_secrets(docs.limit(0)).count() == 0
    assert train_forest(find_candidates(docs), "own") is None
    assert redact_secrets(docs).first().text == "nothing here"
