"""Nested rules, suggestions for misspelt words, visits and campaign estimates against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from shared import data_dir

from segmenta.operators.nested_rules import match_nested_rules
from segmenta.operators.purchases import shopping_visits
from segmenta.operators.rules import search_segments
from segmenta.operators.sketches import audience_summaries, estimate_campaign_reach
from segmenta.operators.suggestions import substring_distance, suggest_segments
from segmenta.sources.schemas import DICTIONARY, PROFILES, RETARGETING_EVENTS
from segmenta.sources.tables import SourceTables

ENTRIES = [("k1", "Quanta shoes", "a>b"), ("k2", "dune", None), ("k2", "Quant", "dunes"), ("k3", None, "Sola 100%"), ("k4", None, None), ("k5", "", "quanta")]


@pytest.fixture(scope="module")
def dictionary(spark):
    rows = [(None, code, segment, "t", description, "no", "20240315") for code, segment, description in ENTRIES]
    return spark.createDataFrame(rows, DICTIONARY)


# ---- nested rules --------------------------------------------------------------------------

WORDS = ["Quanta", "dune", "Sola", "%", "missing"]


def _tree(rng: random.Random, depth: int):
    if depth == 0 or rng.random() < 0.2:
        return rng.choice(WORDS)
    way = rng.choice(["and", "or", "not"])
    return (way, *[_tree(rng, depth - 1) for _ in range(1 if way == "not" else rng.randint(1, 3))])


def _true(rule, codes: list[str]) -> bool:
    if isinstance(rule, str):
        return any(rule in (text or "") for code, *texts in ENTRIES if code in codes for text in texts)
    way, *parts = rule
    found = [_true(part, codes) for part in parts]
    return not found[0] if way == "not" else all(found) if way == "and" else any(found)


def test_random_rule_trees(spark, dictionary):
    rng = random.Random(8)
    profiles = {f"d{i}": rng.sample(["k1", "k2", "k3", "k4", "k5", "unknown"], rng.randint(0, 4)) for i in range(40)}
    df = spark.createDataFrame([(scode, codes, "20240315", "adid") for scode, codes in profiles.items()], PROFILES)
    rules = {f"r{i}": _tree(rng, 4) for i in range(60)}
    rules |= {f"not {name}": ("not", rule) for name, rule in rules.items()}
    found = match_nested_rules(df, dictionary, rules).collect()
    assert sorted((r.rule, r.scode) for r in found) == sorted((name, scode) for name, rule in rules.items() for scode, codes in profiles.items() if _true(rule, codes))
    assert match_nested_rules(df, dictionary, {}).isEmpty()


@pytest.mark.parametrize("rule", [("xor", "a", "b"), ("not", "a", "b"), ("and",)])
def test_malformed_rules(spark, dictionary, rule):
    with pytest.raises(ValueError, match="not a rule"):
        match_nested_rules(spark.createDataFrame([], PROFILES), dictionary, {"r": rule})


# ---- suggestions ---------------------------------------------------------------------------

def _edits(word: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in "abc "} | {a + c + b for a, b in cuts for c in "abc "}


def test_substring_distance():
    rng = random.Random(2)
    for _ in range(60):
        word, text = ("".join(rng.choice("abc ") for _ in range(rng.randint(0, n))) for n in (4, 7))
        reached, distance = {word}, 0
        while not any(w in text for w in reached):
            reached, distance = set().union(*map(_edits, reached)), distance + 1
        assert substring_distance(word, text) == distance


@pytest.mark.parametrize("limit", [0, 1, 2, 7])
def test_suggestions(dictionary, limit):
    words = ["Quenta", "Dunne", "dune", "Sola", "Sola"]
    expected = defaultdict(set)
    for code, *texts in ENTRIES:
        for word in words:
            expected[word, code] |= {substring_distance(word, text) for text in texts if text is not None}
    found = suggest_segments(dictionary, words, limit).collect()
    assert {(r.word, r.new_code): r.distance for r in found} == {k: min(v) for k, v in expected.items() if v and min(v) <= limit}
    assert len(found) == len({(r.word, r.new_code) for r in found})
    exact = search_segments(dictionary, ["dune"], "or").first().segment_list
    assert sorted(r.new_code for r in found if r.word == "dune" and r.distance == 0) == exact


# ---- visits --------------------------------------------------------------------------------

def _visits(rows: list[tuple]) -> list[tuple]:
    devices = defaultdict(dict)
    for event, device, platform, name, price, at, _ in rows:
        if device != "-" and platform not in (None, "null"):
            devices[device][event] = (at, name, price)
    found = []
    for device, events in devices.items():
        last = None
        for at, name, price in sorted(events.values(), key=lambda e: e[0]):
            if last is None or at - last > dt.timedelta(minutes=30):
                found.append([device, at, at, 0, 0, 0, 0, 0.0])
            last, visit = at, found[-1]
            visit[2], visit[3] = at, visit[3] + 1
            for i, kind in enumerate(["view_item", "add_to_cart", "purchase"], 4):
                visit[i] += name == kind
            if name == "purchase":
                visit[7] += {" 25000": 25000.0, "1.5E3": 1500.0}.get(price, 0.0)
    return sorted(map(tuple, found))


def test_visits(spark):
    """Made-up events: gaps of exactly half an hour, copies, equal times, visits over hours and midnight."""
    rng, start = random.Random(6), dt.datetime(2024, 3, 1, 22, 50)
    rows = []
    for device in ("a", "b", "-", "A"):
        at = start
        for _ in range(80):
            at += rng.choice([dt.timedelta(0), dt.timedelta(minutes=11), dt.timedelta(minutes=30), dt.timedelta(minutes=30, microseconds=1), dt.timedelta(hours=3)])
            rows.append((len(rows), device, rng.choice(["ios", "ios", "ios", "null", None]), rng.choice(["view_item", "add_to_cart", "purchase", "Purchase"]),
                         rng.choice([" 25000", "1.5E3", "12d", "N/A", None]), at, "20240301"))
    rows += rows[::7]
    found = shopping_visits(spark.createDataFrame(rows, RETARGETING_EVENTS))
    assert sorted(tuple(r) for r in found.collect()) == _visits(rows)


def test_visits_hold_all_events(spark):
    events = SourceTables(spark, data_dir("sf0.001")).retargeting_events
    counted = events.where("deviceid != '-' and platform is not null and platform != 'null'").select("event_id").distinct().count()
    assert shopping_visits(events).agg(F.sum("events")).first()[0] == counted


# ---- campaigns -----------------------------------------------------------------------------

def test_campaign_estimates(spark):
    """Audiences of many made-up devices: multiples of two, three and five, and a small one."""
    ids, sizes = spark.range(300_000), {"two": 2, "three": 3, "five": 5, "few": 50_000}
    members = ids.select(F.explode(F.array_compact(F.array(*[F.when(F.col("id") % n == 0, name) for name, n in sizes.items()]))).alias("custom_segment"), F.col("id").cast("string").alias("scode"))
    members = members.union(members.where("custom_segment = 'few'")).union(spark.createDataFrame([("few", None), ("empty", None)], "custom_segment string, scode string"))
    campaigns = [("a", ["two", "three"], ["five"]), ("b", ["two"], []), ("c", ["few"], ["missing"]), ("d", ["empty"], ["two"]), ("e", [], ["two"]), ("f", ["few", "few"], ["two"])]
    found = estimate_campaign_reach(audience_summaries(members), spark.createDataFrame(campaigns, "campaign string, included array<string>, excluded array<string>"))
    found = {r.campaign: r.devices_est for r in found.collect()}
    exact = {name: sum(any(i % sizes.get(c, 10**9) == 0 for c in yes if c in sizes) and not any(i % sizes[c] == 0 for c in no if c in sizes) for i in range(300_000)) for name, yes, no in campaigns}
    assert found.keys() == exact.keys() and all(found[c] == exact[c] for c in "cdef")
    assert all(abs(found[c] - exact[c]) < 0.02 * 220_000 for c in "ab")
