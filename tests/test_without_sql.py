"""Jobs without reference SQL: brute force, round trips, tolerances, held-out accuracy."""

from __future__ import annotations

import csv
import glob
import itertools
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from segmenta.functions.days import shift
from segmenta.operators import cooccurrence, modeling, rules, sketches
from segmenta.plans import jobs
from segmenta.plans.daily import DailyModel, DailyPipeline
from segmenta.plans.rulebook import RuleBook
from segmenta.session import scratch_path
from segmenta.sources.tables import SourceTables
from segmenta.sources.warehouse import Warehouse

from shared import data_dir

MID = "sf0.01"


@pytest.fixture(scope="module")
def model(spark):
    return DailyModel(spark, SourceTables(spark, data_dir(MID)))


@pytest.fixture(scope="module")
def profiles(model):
    return {r.scode: (set(r.segment_list), r.scode_type)
            for r in model.profiles(jobs.RUN_DAY).collect()}


@pytest.fixture(scope="module")
def members(model):
    return [(r.scode, r.custom_segment, r.scode_type) for r in model.members(jobs.RUN_DAY).collect()]


def test_list_rules_by_brute_force(model):
    profile_rows = model.profiles("20240313").collect()
    rule_rows = [r for r in model.sources.list_rules.collect() if r.stat == "use"]
    want = set()
    for p in profile_rows:
        held = set(p.segment_list)
        for r in rule_rows:
            codes = {c for c in (r.segment_list or []) if c is not None}
            if not codes:
                continue
            needed = len(codes) if r.segment_sign == "and" else 1
            if len(held & codes) >= needed:
                want.add((p.scode, r.custom_segment, p.scode_type))
    got = {(r.scode, r.custom_segment, r.scode_type) for r in rules.match_list_rules(
        model.profiles("20240313"), model.sources.list_rules, jobs.RUN_DAY).collect()}
    assert got == want and want


def test_audience_overlap_by_brute_force(model, members):
    sets = defaultdict(set)
    for scode, code, _ in members:
        if scode is not None:
            sets[code].add(scode)
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared:
            want[(a, b)] = (shared, shared / len(sets[a] | sets[b]))
    got = {(r.segment_a, r.segment_b): (r.shared, r.jaccard)
           for r in cooccurrence.audience_overlap(model.members(jobs.RUN_DAY)).collect()}
    assert got.keys() == want.keys()
    for key, (shared, jac) in want.items():
        assert got[key][0] == shared and math.isclose(got[key][1], jac)


def test_segment_cooccurrence_by_brute_force(model, profiles):
    min_devices = 20
    holders = Counter()
    pairs = Counter()
    for held, _ in profiles.values():
        holders.update(held)
        pairs.update(itertools.combinations(sorted(held), 2))
    n = len(profiles)
    want = {k: (v, v * n / (holders[k[0]] * holders[k[1]])) for k, v in pairs.items()
            if v >= min_devices}
    got = {(r.segment_a, r.segment_b): (r.devices, r.lift) for r in
           cooccurrence.segment_cooccurrence(model.profiles(jobs.RUN_DAY), min_devices).collect()}
    assert got.keys() == want.keys() and want
    for key, (devices, lift) in want.items():
        assert got[key][0] == devices and math.isclose(got[key][1], lift)


def test_reports_by_brute_force(model, profiles, members):
    reach = Counter((s, t) for held, t in profiles.values() for s in held)
    got = {(r.segment, r.scode_type): r.devices
           for r in jobs.segment_reach(model.spark, data_dir(MID)).collect()}
    assert got == dict(reach)
    sizes = Counter((t, len(held)) for held, t in profiles.values())
    got = {(r.scode_type, r.size): r.devices
           for r in jobs.profile_size_distribution(model.spark, data_dir(MID)).collect()}
    assert got == dict(sizes)
    per = defaultdict(list)
    for scode, code, t in members:
        per[code].append((scode, t))
    want = {code: (len(rows), len({s for s, _ in rows if s is not None}),
                   len({s for s, t in rows if t == "idfa" and s is not None}),
                   len({s for s, t in rows if t == "adid" and s is not None}))
            for code, rows in per.items()}
    got = {r.custom_segment: (r.member_rows, r.devices, r.idfa_devices, r.adid_devices)
           for r in rules.audience_sizes(model.members(jobs.RUN_DAY)).collect()}
    assert got == want


def test_profile_changes_by_brute_force(model):
    day = jobs.RUN_DAY
    old = {(r.scode, s) for r in model.profiles(shift(day, -1)).collect() for s in r.segment_list}
    new = {(r.scode, s) for r in model.profiles(day).collect() for s in r.segment_list}
    want = {(a, b, "gained") for a, b in new - old} | {(a, b, "lost") for a, b in old - new}
    got = {(r.scode, r.segment, r.change) for r in jobs.profile_changes(model.spark,
                                                                        data_dir(MID)).collect()}
    assert got == want


def test_sketches_are_close_to_exact(model, profiles, members):
    exact = Counter(s for held, _ in profiles.values() for s in held)
    for r in sketches.approx_segment_reach(model.profiles(jobs.RUN_DAY)).collect():
        true = exact[r.segment]
        assert abs(r.devices_est - true) <= max(0.05 * true, 20)
    assert {r.segment for r in sketches.approx_segment_reach(
        model.profiles(jobs.RUN_DAY)).collect()} == set(exact)
    sizes = defaultdict(list)
    for held, t in profiles.values():
        sizes[t].append(len(held))
    for r in sketches.approx_profile_size_quantiles(model.profiles(jobs.RUN_DAY)).collect():
        values = sorted(sizes[r.scode_type])
        below = sum(v < r.size_est for v in values)
        at_most = sum(v <= r.size_est for v in values)
        target = r.q * len(values)
        assert below - 0.01 * len(values) <= target <= at_most + 0.01 * len(values)


def test_export_round_trip(spark):
    pipe = DailyPipeline(spark, SourceTables(spark, data_dir("sf0.001")),
                         Warehouse(spark, scratch_path(spark, "export-test")))
    pipe.build_dictionary(jobs.RUN_DAY)
    out = pipe.export_dictionary(jobs.RUN_DAY, scratch_path(spark, "export-csv"))
    files = glob.glob(out.replace("file:", "") if out.startswith("file:") else out)
    with open(files[0], encoding="utf-8", newline="") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["old_code", "new_code", "segment", "table_name", "description", "exposure"]
    stored = pipe.warehouse.read_day("dictionary", jobs.RUN_DAY).collect()
    want = Counter(tuple("" if v is None else v for v in r[:6]) for r in stored)
    assert Counter(tuple(r) for r in rows[1:]) == want


def test_rule_registration_round_trip(spark):
    source = SourceTables(spark, data_dir("sf0.001"))
    book = RuleBook.seeded(spark, source, Warehouse(spark, scratch_path(spark, "rules-test")))
    dictionary = DailyModel(spark, source).dictionary(jobs.RUN_DAY)
    first = book.register_list_rule(dictionary, "c9001", ["Nova", "Zeta"], "or", "or", jobs.RUN_DAY)
    found = rules.search_segments(dictionary, ["Nova", "Zeta"], "or").first().segment_list
    row = first.collect()
    assert len(row) == 1 and row[0].segment_list == found and row[0].word_list == ["Nova", "Zeta"]
    before = book.warehouse.read("list_rules").count()
    book.register_list_rule(dictionary, "c9001", ["Nova"], "and", "and", jobs.RUN_DAY)
    assert book.warehouse.read("list_rules").count() == before
    with pytest.raises(ValueError):
        book.register_list_rule(dictionary, "c9002", ["Nova"], "or", "AND", jobs.RUN_DAY)
    stored = book.register_query_rule(
        "q9001", "select deviceid as scode from retargeting_events where day = %s", jobs.RUN_DAY)
    assert stored.first().query.endswith("day = '{day}'")
    with pytest.raises(ValueError):
        book.register_query_rule("q9002", "select deviceid from retargeting_events", jobs.RUN_DAY)
    with pytest.raises(ValueError):
        book.register_query_rule("q9003", "select scode from no_such_table", jobs.RUN_DAY)


def test_lookalike_recovers_held_out_members(model, members):
    code = Counter(c for _, c, _ in members).most_common(1)[0][0]
    audience = model.members(jobs.RUN_DAY).where(F.col("custom_segment") == code)
    seeds, held_out = audience.randomSplit([0.6, 0.4], seed=7)
    held = {r.scode for r in held_out.collect()} - {r.scode for r in seeds.collect()}
    # Members of D-1 were matched on the profiles of D-2.
    described = model.profiles(shift(jobs.RUN_DAY, -2))
    out = modeling.lookalike_audience(described, seeds, code, expansion=1.0)
    chosen = {r.scode for r in out.where(F.col("origin") == "lookalike").collect()}
    others = {r.scode for r in described.collect()} - {r.scode for r in seeds.collect()}
    held &= others
    recall = len(chosen & held) / max(len(held), 1)
    base = len(chosen) / max(len(others), 1)
    assert held and recall > 2 * base


def test_target_prediction_beats_popularity(spark, model):
    s = model.sources
    day = "20240313"
    codes = modeling.persona_codes(s.persona_count, day).checkpoint(eager=True)
    targets = modeling.stored_targets(s.predict_segments, day).checkpoint(eager=True)
    train_ids, test_ids = targets.select("scode").distinct().randomSplit([0.7, 0.3], seed=11)
    train_ids, test_ids = train_ids.checkpoint(eager=True), test_ids.checkpoint(eager=True)
    rates = modeling.train_target_rates(codes.join(train_ids, "scode"),
                                        targets.join(train_ids, "scode"))
    predicted = modeling.predict_from_rates(rates, codes, test_ids, top_k=3)
    truth = {(r.scode, r.target) for r in targets.join(test_ids, "scode").collect()}
    guessed = {(r.scode, r.segment) for r in predicted.collect()}
    labelled = {scode for scode, _ in truth}
    assert {scode for scode, _ in guessed} == labelled
    hits = len(guessed & truth)
    popular = [t for t, _ in Counter(r.target for r in targets.join(train_ids, "scode")
                                     .collect()).most_common(3)]
    base_hits = len({(d, t) for d in labelled for t in popular} & truth)
    # Guessing three codes uniformly among all target codes.
    codes_seen = {t for _, t in truth}
    chance = len(truth) * 3 / max(len(codes_seen), 1)
    assert labelled and hits >= base_hits and hits > 2 * chance


def test_target_prediction_learns_from_activity(spark):
    """Made-up devices: those active in category 7 or brand 8 are predicted a rare target of their own."""
    day, activity, predictions = "20240313", [], []
    for i in range(400):
        kind = i % 10
        maps = ({7: 1}, None) if kind == 0 else ({}, {8: 1}) if kind == 1 else ({8: 1}, {7: 1})
        activity.append((f"d{i}", *maps, day))
        if i < 300:
            predictions.append((f"d{i}", [{0: 70, 1: 80}.get(kind, 1 + i % 3)], day))
    out = modeling.predict_target_segments(
        spark.createDataFrame(activity, "deviceid string, cate_map_coupang map<int,int>, "
                                        "brand_map map<int,int>, day string"),
        spark.createDataFrame([], "scode string, ic_segment_list array<int>, "
                                  "apc_segment_list array<int>, day string"),
        spark.createDataFrame(predictions, "scode string, target_segments array<int>, day string"),
        day)
    first = {r.scode: r.segment for r in out.where("rank = 1").collect()}
    assert len(first) == 400
    for i in range(300, 400):
        want = {0: {"70"}, 1: {"80"}}.get(i % 10, {"1", "2", "3"})
        assert first[f"d{i}"] in want


def test_buyer_segment_profile_by_brute_force(spark, model, profiles):
    events = model.sources.retargeting_events
    from segmenta.operators import purchases as pur

    buyers = {r.scode for r in pur.high_value_buyers(events, shift(jobs.RUN_DAY, -1)).collect()}
    profiled = [held for scode, (held, _) in profiles.items() if scode in buyers]
    holders = Counter(s for held, _ in profiles.values() for s in held)
    per = Counter(s for held in profiled for s in held)
    want = {s: (n, n / len(profiled), holders[s] / len(profiles)) for s, n in per.items()}
    got = {r.segment: (r.buyers, r.share, r.base_share)
           for r in jobs.buyer_segment_profile(spark, data_dir(MID)).collect()}
    assert got.keys() == want.keys() and want
    for s, (n, share, base) in want.items():
        assert got[s][0] == n and math.isclose(got[s][1], share) and math.isclose(got[s][2], base)


def test_audience_churn_by_brute_force(spark, model):
    def sets(run_day):
        out = defaultdict(set)
        for r in model.members(run_day).collect():
            if r.scode is not None:
                out[r.custom_segment].add(r.scode)
        return out

    old, new = sets(shift(jobs.RUN_DAY, -1)), sets(jobs.RUN_DAY)
    want = {c: (len(new[c] - old[c]), len(old[c] - new[c]), len(old[c] & new[c]))
            for c in set(old) | set(new)}
    got = {r.custom_segment: (r.entered, r.left, r.stayed)
           for r in jobs.audience_churn(spark, data_dir(MID)).collect()}
    assert got == want


def _source_pairs(model, day):
    from segmenta.operators import profiles as prof

    pairs = prof.source_pairs(model.sources, model.dictionary(day), model.members(day), day,
                              distinct=True)
    return {name: {(r.scode, r.segment) for r in df.collect()} for name, df in pairs.items()}


def test_source_reports_by_brute_force(spark, model):
    day = jobs.RUN_DAY
    pairs = _source_pairs(model, day)
    custom = {(s, c) for s, c, _ in
              [(r.scode, r.custom_segment, r.scode_type) for r in model.members(day).collect()]
              if s is not None}
    assert pairs["custom"] == custom
    counts = Counter((s, name) for name, ps in pairs.items() for s, _ in ps)
    got = {(r.scode, r.source): r.segments for r in jobs.segment_counts_by_source(
        spark, data_dir(MID)).collect()}
    assert got == dict(counts)
    exposed = {r.new_code for r in model.dictionary(day).collect() if r.exposure == "yes"}
    union = {p for ps in pairs.values() for p in ps
             if p[0] is not None and not p[0].startswith("CID") and p[1]}
    got = {(r.scode, r.segment) for r in jobs.restrict_to_dictionary(spark, data_dir(MID)).collect()}
    assert got == {p for p in union if p[1] in exposed}
    merged = defaultdict(set)
    for s, c in union:
        merged[s].add(c)
    got = {r.scode: r.segment_list for r in jobs.merge_segments(spark, data_dir(MID)).collect()}
    assert got == {s: sorted(c) for s, c in merged.items()}


def test_member_lists_by_brute_force(spark, model):
    rows = [r for r in model.members(jobs.RUN_DAY).collect()
            if r.scode is not None and r.scode_type is not None]
    want = defaultdict(set)
    for r in rows:
        want[(r.scode, r.scode_type, r.day)].add(r.custom_segment)
    got = {(r.scode, r.scode_type, r.day): r.segment_list
           for r in jobs.build_member_lists(spark, data_dir(MID)).collect()}
    assert got == {k: sorted(v) for k, v in want.items()}


def test_daily_buyers_and_audience_sketches_are_close(spark, model, duck_sf001):
    exact = dict(duck_sf001.sql(
        "SELECT day, count(DISTINCT deviceid) FROM retargeting_events WHERE event_name = 'purchase' "
        "AND deviceid <> '-' AND platform IS NOT NULL AND platform <> 'null' GROUP BY day").fetchall())
    got = {r.day: r.buyers_est for r in jobs.approx_daily_buyers(spark, data_dir(MID)).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= max(0.02 * n, 1)
    sets = defaultdict(set)
    for r in model.members(jobs.RUN_DAY).collect():
        if r.scode is not None:
            sets[r.custom_segment].add(r.scode)
    got = {r.custom_segment: r.devices_est
           for r in sketches.approx_audience_sizes(model.members(jobs.RUN_DAY)).collect()}
    assert got.keys() == sets.keys()
    for code, members_of in sets.items():
        assert abs(got[code] - len(members_of)) <= max(0.02 * len(members_of), 1)
    codes = sorted(sets)[:2]
    union = sketches.approx_union_size(sketches.distinct_sketches(
        model.members(jobs.RUN_DAY).where(F.col("scode").isNotNull()), "custom_segment", "scode"),
        codes)
    true = len(sets[codes[0]] | sets[codes[1]])
    assert abs(union - true) <= max(0.02 * true, 1)


def test_unknown_code_rates_by_brute_force(spark, model, duck_sf001):
    from segmenta.operators import reference_sql

    day, prev = jobs.RUN_DAY, shift(jobs.RUN_DAY, -1)
    raw = duck_sf001.sql(f"""
        SELECT 'activity' AS source, deviceid AS scode, CAST(unnest(map_keys(cate_map_coupang)) AS VARCHAR) AS code
          FROM user_activity WHERE day = '{prev}' AND cate_map_coupang IS NOT NULL
        UNION SELECT 'activity', deviceid, CAST(unnest(map_keys(brand_map)) AS VARCHAR)
          FROM user_activity WHERE day = '{prev}' AND brand_map IS NOT NULL
        UNION SELECT 'persona', scode, segment FROM ({reference_sql("persona_segments", day=day)}) p
        UNION SELECT 'location', scode, segment FROM ({reference_sql("location_segments", day=day)}) l
        UNION SELECT 'prediction', scode, segment FROM ({reference_sql("predicted_segments", day=day)}) t
        UNION SELECT 'carrier', scode, CAST(pred_carrier AS VARCHAR) FROM prediction_carrier
          WHERE day = (SELECT max(day) FROM prediction_carrier WHERE day <= '{day}')
            AND pred_carrier IS NOT NULL
    """).fetchall()
    pairs = {(s, scode, code) for s, scode, code in raw if code is not None}
    pairs |= {("custom", r.scode, r.custom_segment) for r in model.members(day).collect()
              if r.custom_segment is not None}
    entries = [r for r in model.dictionary(day).collect() if r.exposure == "yes"]
    by_table = defaultdict(set)
    for r in entries:
        by_table[r.table_name].add(r.old_code)
    codes = {r.new_code for r in entries}

    def known(source, code):
        if source == "activity":
            return code in by_table["rt_category_info_coupang"]
        if source == "carrier":
            return code in by_table["prediction_carrier"]
        return code in codes

    want = {}
    for source in {p[0] for p in pairs}:
        mine = [p for p in pairs if p[0] == source]
        unknown = sum(not known(source, p[2]) for p in mine)
        want[source] = (len(mine), unknown)
    got = {r.source: (r.pairs, r.unknown) for r in jobs.unknown_code_rates(spark, data_dir(MID)).collect()}
    assert got == want


def test_ingest_quarantines_bad_prices(spark, duck_sf001):
    from segmenta.plans.events import ingest_events, read_quarantine

    store = Warehouse(spark, scratch_path(spark, "ingest-test"))
    clean = ingest_events(spark, SourceTables(spark, data_dir(MID)).retargeting_events, store)
    bad = read_quarantine(spark, store)
    want = {r.event_id for r in clean.where(F.col("price").isNotNull()
                                            & F.col("price_value").isNull()).collect()}
    assert {r.event_id for r in bad.collect()} == want and want
    assert {r.reason for r in bad.collect()} == {"bad_price"}
    assert clean.count() == clean.select("event_id").distinct().count()
