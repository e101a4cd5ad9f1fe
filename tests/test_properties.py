"""Property tests: the id rules against a direct statement of them, on random odd ids."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from segmenta.functions.ids import classify_ids

ALLOWED = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-")


def digits_only(s: str) -> bool:
    return bool(s) and all(c in "0123456789" for c in s)


def expected(s: str) -> tuple:
    default = ("idfa" if len(s) == 32 and s == s.upper() and not digits_only(s) else
               "adid" if len(s) == 36 and s == s.lower() and not digits_only(s) and "," not in s
               else None)
    cased = ("idfa" if len(s) == 32 and s == s.upper() and s != s.lower() else
             "adid" if len(s) == 36 and s == s.lower() and s != s.upper() and "," not in s
             else None)
    charset = ("idfa" if len(s) == 32 and s == s.upper() and set(s) <= ALLOWED else
               "adid" if len(s) == 36 and s == s.lower() and set(s) <= ALLOWED else "")
    return default, cased, charset


# Random ids, made up for the test, near the two id lengths and with odd characters.
ids = st.one_of(st.text(alphabet="AF09-,_ 가\n", min_size=30, max_size=38),
                st.text(alphabet="af09-,_ 가\n", min_size=30, max_size=38),
                st.text(alphabet="AF09-", min_size=32, max_size=32),
                st.text(alphabet="af09-", min_size=36, max_size=36),
                st.text(alphabet="aAfF09-,_ 가\n", min_size=30, max_size=38))


@settings(max_examples=4, deadline=None)
@given(st.lists(ids, min_size=50, max_size=200, unique=True))
def test_id_rules_match_their_statement(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "scode string")
    got = {r.scode: (r.d, r.c, r.s) for r in df.select(
        "scode", classify_ids("scode").alias("d"), classify_ids("scode", "cased").alias("c"),
        classify_ids("scode", "charset").alias("s")).collect()}
    for v in values:
        assert got[v] == expected(v), repr(v)


PRICE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def expected_price(s):
    import re

    if s is None:
        return None
    t = s.strip(" \t\n\r\f\v")
    return float(t) if re.fullmatch(PRICE, t) else None


# Random price text, made up for the test: numbers with signs, exponents, commas and blanks.
prices = st.one_of(st.none(), st.text(alphabet="0123456789.eE+-, \tN/A", max_size=12),
                   st.from_regex(r"\A[ ]?[+-]?[0-9]{1,8}(\.[0-9]{0,3})?([eE][+-]?[0-9])?[ ]?\Z"))


@settings(max_examples=4, deadline=None)
@given(st.lists(prices, min_size=50, max_size=200))
def test_price_rule_matches_its_statement(spark, values):
    from segmenta.functions.prices import price_value

    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, p string")
    got = {r.i: r.v for r in rows.select("i", price_value("p").alias("v")).collect()}
    for i, v in enumerate(values):
        assert got[i] == expected_price(v), repr(v)


codes = st.sampled_from(["101", "102", "h1", "w1", "b7", "3041"])
# Random profiles and rules, made up for the test.
profile_rows = st.lists(st.tuples(st.sampled_from(["d1", "d2", "d3", "d4"]),
                                  st.sets(codes, min_size=1, max_size=4)),
                        min_size=1, max_size=4, unique_by=lambda t: t[0])
rule_rows = st.lists(st.tuples(st.sampled_from(["c1", "c2", "c3"]),
                               st.sampled_from(["use", "use", "stop", "USE", None]),
                               st.one_of(st.none(), st.lists(st.one_of(codes, st.none()), max_size=4)),
                               st.sampled_from(["and", "or", "AND", " and", None])),
                     min_size=1, max_size=6)


@settings(max_examples=5, deadline=None)
@given(profile_rows, rule_rows)
def test_list_rules_match_brute_force(spark, profiles, rule_list):
    from segmenta.operators.rules import match_list_rules

    prof = spark.createDataFrame([(d, sorted(c), "20240313", "adid") for d, c in profiles],
                                 "scode string, segment_list array<string>, day string, "
                                 "scode_type string")
    rules_df = spark.createDataFrame([(c, s, [], lst, sign, "20240301")
                                      for c, s, lst, sign in rule_list],
                                     "custom_segment string, stat string, word_list array<string>, "
                                     "segment_list array<string>, segment_sign string, day string")
    want = set()
    for code, stat, lst, sign in rule_list:
        wanted = {x for x in (lst or []) if x is not None}
        if stat != "use" or not wanted:
            continue
        needed = len(wanted) if sign == "and" else 1
        want |= {(d, code) for d, held in profiles if len(held & wanted) >= needed}
    got = {(r.scode, r.custom_segment) for r in match_list_rules(prof, rules_df, "20240315").collect()}
    assert got == want
