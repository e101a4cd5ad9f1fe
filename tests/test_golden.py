"""Hand-worked cases: id classification, regions, the profile build, list rules, purchases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from segmenta.functions.ids import classify_ids, platform_id_type
from segmenta.functions.prices import price_value
from segmenta.operators import dictionary as dic
from segmenta.operators import profiles as prof
from segmenta.operators import purchases as pur
from segmenta.operators import rules
from segmenta.sources.schemas import MEMBERS

from tables import write_inputs

# Device ids made up for these tests; they only have the shapes of real ones.
IDFA_ID = "ABCDEF0123456789ABCDEF0123456789"
ADID_ID = "aaaaaaaa-0000-4000-8000-000000000001"
DIGITS_ID = "1" * 32
CID_ID = "CID" + "A" * 29
OTHER_ADID = "eeeeeeee-0000-4000-8000-000000000002"

ID_CASES = [
    # id, default, cased, charset
    (IDFA_ID, "idfa", "idfa", "idfa"),
    (ADID_ID, "adid", "adid", "adid"),
    ("1" * 32, None, None, "idfa"),
    ("1" * 36, None, None, "adid"),
    ("00000000-0000-0000-0000-000000000000", "adid", None, "adid"),
    ("AAAAAAAA-0000-4000-8000-000000000001", None, None, ""),
    ("A" * 31 + "_", "idfa", "idfa", ""),
    ("a" * 35 + ",", None, None, ""),
    ("a" * 32, None, None, ""),
    (" " + IDFA_ID[1:], "idfa", "idfa", ""),
    ("1" * 31 + "\n", "idfa", None, ""),
]


def test_id_classification_modes(spark):
    df = spark.createDataFrame([(c[0],) for c in ID_CASES], "scode string")
    got = {r.scode: (r.d, r.c, r.s) for r in df.select(
        "scode", classify_ids("scode").alias("d"), classify_ids("scode", "cased").alias("c"),
        classify_ids("scode", "charset").alias("s")).collect()}
    for scode, default, cased, charset in ID_CASES:
        assert got[scode] == (default, cased, charset), scode


def test_platform_id_type(spark):
    rows = [("iOS",), ("IPADOS",), ("Android",), (" iOS",), ("null",), (None,), ("web",)]
    got = [r.t for r in spark.createDataFrame(rows, "p string")
           .select(platform_id_type("p").alias("t")).collect()]
    assert got == ["idfa", "idfa", "adid", None, None, None, None]


def test_price_text(spark):
    rows = [("39900.0",), ("1.5E7",), (" 25000",), ("12,900",), ("N/A",), ("",), (None,),
            ("-5",), ("NaN",), ("Infinity",), ("1e",), (".5",), ("7.",)]
    got = [r.v for r in spark.createDataFrame(rows, "p string").select(
        price_value("p").alias("v")).collect()]
    assert got == [39900.0, 1.5e7, 25000.0, None, None, None, None, -5.0, None, None, None, 0.5, 7.0]


def test_region_paths(spark):
    rows = [("1", "A", "B", "C"), ("2", "A", "B", "-"), ("3", "A", "-", "-"), ("4", "A", "-", "C"),
            ("5", "A", "B-1", ""), ("6", "A", "", "C")]
    out = dic.region_entries(spark.createDataFrame(rows, "admin_code string, r1 string, r2 string, "
                                                          "r3 string")).collect()
    legend = dic.REGION_LEGEND
    by_code = {r.new_code: (r.segment, r.description) for r in out}
    assert len(out) == 12
    assert by_code["h1"] == ("C", "A>B>C" + legend)
    assert by_code["w2"] == ("B", "A>B" + legend)
    assert by_code["h3"] == ("A", "A" + legend)
    assert by_code["h4"] == ("C", "A>>C" + legend)
    assert by_code["w5"] == ("B-1", "A>B-1" + legend)
    assert by_code["h6"] == ("C", "A>>C" + legend)


DAY = "20240110"
D1 = "20240109"
D2 = "20240108"


@pytest.fixture(scope="module")
def profile_inputs(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    rows = {
        "target_segments": [(101, "IC_kw > a", "seg 101", "IC"), (102, "IC_kw > b", "seg 102", "IC"),
                            (900, "RFM_kw > c", "seg 900", "OTHER")],
        "category_info": [("l1", "l2", "l3", "leaf77", "1", "2", "3", "77", D2)],
        "admin_codes": [("1111", "A", "B", "C")],
        "brand_codes": [(0, "5001", "b5001", "brand", "rt_category_info_coupang", None, "yes")],
        "persona_count": [(ADID_ID, [101], [900], D1), (IDFA_ID, [102], None, D1),
                          (CID_ID, [101], [], D1), (DIGITS_ID, [101], [], D1),
                          (OTHER_ADID, [900], [], D1), (ADID_ID, [102], [], D2)],
        "geo_locations": [(ADID_ID, "1111", "0", D1), (IDFA_ID, "0", "1111", D1)],
        "user_activity": [(ADID_ID, {77: 1, 78: 1}, {5001: 2}, D1)],
        "predict_segments": [(ADID_ID, [101], D1)],
        "prediction_carrier": [(IDFA_ID, 1, D1), (ADID_ID, 9, D1)],
    }
    return write_inputs(spark, folder, rows)


def _dictionary(spark, s, extra=None):
    return dic.build_dictionary(spark, s.target_segments, s.category_info, s.admin_codes,
                                s.brand_codes, DAY, extra=extra)


def test_profile_build(spark, profile_inputs):
    s = profile_inputs
    members = spark.createDataFrame([(ADID_ID, "c0001", D1, "adid")], MEMBERS)
    out = prof.build_profiles(s, _dictionary(spark, s), members, DAY).collect()
    got = {r.scode: (r.segment_list, r.scode_type, r.day) for r in out}
    assert got == {ADID_ID: (["101", "30477", "b5001", "h1111"], "adid", DAY),
                   IDFA_ID: (["1122331", "w1111"], "idfa", DAY)}


def test_custom_codes_reach_profiles_once_in_the_dictionary(spark, profile_inputs):
    s = profile_inputs
    members = spark.createDataFrame([(ADID_ID, "c0001", D1, "adid")], MEMBERS)
    codes = spark.createDataFrame([("c0001",)], "custom_segment string")
    dictionary = _dictionary(spark, s, extra=[dic.custom_entries(codes)])
    out = {r.scode: r.segment_list for r in prof.build_profiles(s, dictionary, members, DAY).collect()}
    assert out[ADID_ID] == ["101", "30477", "b5001", "c0001", "h1111"]


def test_merge_keeps_unexposed_codes_and_drops_excluded_ids(spark, profile_inputs):
    s = profile_inputs
    members = spark.createDataFrame([], MEMBERS)
    pairs = prof.source_pairs(s, _dictionary(spark, s), members, DAY, distinct=True)
    merged = {r.scode: r.segment_list for r in prof.merge_segments(pairs.values()).collect()}
    assert CID_ID not in merged
    assert merged[ADID_ID] == ["101", "30477", "900", "b5001", "h1111"]
    assert merged[DIGITS_ID] == ["101"]
    assert merged[OTHER_ADID] == ["900"]


RULES = [
    ("r_or", "or", ["101", "w1111"], {ADID_ID, IDFA_ID}),
    ("r_and", "and", ["101", "h1111"], {ADID_ID}),
    ("r_and_none", "and", ["101", "w1111"], set()),
    ("r_upper", "AND", ["101", "w1111"], {ADID_ID, IDFA_ID}),
    ("r_repeat", "and", ["101", "101"], {ADID_ID}),
    ("r_empty", "and", [], set()),
    ("r_null", "or", None, set()),
    ("r_null_sign", None, ["h1111"], {ADID_ID}),
]


def test_list_rules(spark):
    profiles = spark.createDataFrame(
        [(ADID_ID, ["101", "30477", "b5001", "h1111"], D2, "adid"),
         (IDFA_ID, ["1122331", "w1111"], D2, "idfa")],
        "scode string, segment_list array<string>, day string, scode_type string")
    rule_rows = [(code, "use", [], codes, sign, D2) for code, sign, codes, _ in RULES]
    rule_rows.append(("r_stopped", "stop", [], ["101"], "or", D2))
    rule_df = spark.createDataFrame(rule_rows, "custom_segment string, stat string, word_list "
                                               "array<string>, segment_list array<string>, "
                                               "segment_sign string, day string")
    got = rules.match_list_rules(profiles, rule_df, DAY).collect()
    by_rule: dict[str, set] = {}
    for r in got:
        assert r.day == D1
        by_rule.setdefault(r.custom_segment, set()).add(r.scode)
    for code, _, _, expected in RULES:
        assert by_rule.get(code, set()) == expected, code
    assert "r_stopped" not in by_rule
    anyone = {(r.scode, r.custom_segment) for r in rules.match_any(profiles, rule_df).collect()}
    as_or = {(r.scode, r.custom_segment) for r in rules.match_list_rules(
        profiles, rule_df.withColumn("segment_sign", F.lit("or")), DAY).collect()}
    assert anyone == as_or


def test_search_is_literal_and_case_sensitive(spark):
    d = spark.createDataFrame(
        [("1", "a", "Nova 1", "t", None, "yes"), ("2", "b", None, "t", "the zeta", "no"),
         ("3", "c", "50%_off", "t", "", "yes"), ("4", "d", "Zeta", "t", "Nova", "no")],
        "old_code string, new_code string, segment string, table_name string, "
        "description string, exposure string")
    def one(words, way):
        return rules.search_segments(d, words, way).first().segment_list

    assert one(["Nova", "Zeta"], "or") == ["a", "d"]
    assert one(["Nova", "Zeta"], "and") == ["d"]
    assert one(["%_"], "or") == ["c"]
    assert one(["absent"], "or") == []


def test_query_placeholders():
    assert rules.normalize_query("day = '{day}'") == "day = '{day}'"
    assert rules.normalize_query("day = '%s'") == "day = '{day}'"
    assert rules.normalize_query("day = %s and d2 = {day}") == "day = '{day}' and d2 = '{day}'"
    assert rules.bind_day("day = '{day}'", "20240301") == "day = '20240301'"
    with pytest.raises(ValueError):
        rules.bind_day("x", "2024-03-01")


def test_purchase_band_and_repeats(spark):
    t = dt.datetime(2024, 3, 15, 10, 0)
    rows = [  # made-up events for this test
        (1, "dev-a", "iOS", "purchase", "10000000", t, "20240315"),
        (2, "dev-a", "iOS", "purchase", "90000000", t, "20240315"),
        (3, "dev-a", "iOS", "purchase", "10000001", t, "20240315"),
        (4, "-", "iOS", "purchase", "20000000", t, "20240315"),
        (5, "dev-b", "null", "purchase", "20000000", t, "20240315"),
        (6, "dev-b", None, "purchase", "20000000", t, "20240315"),
        (7, "dev-c", "Android", "purchase", " 1.5E7", t, "20240315"),
        (8, "dev-c", "Android", "Purchase", "20000000", t, "20240315"),
        (9, "dev-d", "web", "purchase", "1", t, "20240315"),
        (10, "dev-d", "web", "purchase", "1", t, "20240315"),
        (11, "dev-d", "web", "view_item", "1", t, "20240315"),
        (12, "dev-e", "web", "purchase", "1", t, "20240315"),
        (12, "dev-e", "web", "purchase", "1", t, "20240315"),
        (13, "dev-e", "web", "purchase", "1", t, "20240315"),
    ]
    events = spark.createDataFrame(rows, "event_id long, deviceid string, platform string, "
                                         "event_name string, price string, event_time timestamp_ntz, "
                                         "day string")
    hv = sorted((r.scode, r.price) for r in pur.high_value_buyers(events, "20240315").collect())
    assert hv == [("dev-a", 10000001.0), ("dev-c", 1.5e7)]
    rep = {r.scode: r.repeat_count for r in pur.repeat_buyers(events, "20240315").collect()}
    assert rep == {"dev-a": 3, "dev-e": 3}


def test_query_rule_validation(spark, tmp_path):
    t = dt.datetime(2024, 3, 13, 10, 0)
    rows = {  # made-up events and rules for this test
        "retargeting_events": [(1, IDFA_ID, "iOS", "purchase", "N/A", t, "20240313"),
                               (2, ADID_ID, "Android", "purchase", "20000000", t, "20240313")],
        "query_rules": [
            ("q1", "use", "select deviceid as scode from retargeting_events where day = '{day}' "
                          "and cast(price as double) > 10000000", "20240301"),
            ("q2", "use", "select deviceid from retargeting_events where day = '{day}'", "20240301"),
            ("q3", "stop", "select deviceid as scode from retargeting_events where day = '19990101'",
             "20240301"),
            ("q4", "use", "select scode from missing_table", "20240301"),
        ],
    }
    source = write_inputs(spark, str(tmp_path), rows)
    got = {(r.custom_segment, r.problem) for r in
           rules.validate_query_rules(spark, source, source.query_rules, "20240315").collect()}
    assert got == {("q2", "no_scode"), ("q3", "empty"), ("q4", "fails")}
    members = rules.run_query_rules(spark, source, source.query_rules.where("custom_segment = 'q1'"),
                                    "20240315").collect()
    assert [(r.scode, r.custom_segment, r.day, r.scode_type) for r in members] == \
        [(ADID_ID, "q1", "20240314", "adid")]
