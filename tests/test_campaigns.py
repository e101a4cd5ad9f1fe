"""Campaign operators against reference SQL and hand-worked rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from segmenta.operators import campaigns, reference_sql
from segmenta.plans import jobs

from shared import assert_same_rows, data_dir, duck

PROFILE = "scode string, scode_type string, day string, segment_list array<string>"
CASES = {
    "rfm_scores": (jobs.rfm_scores, {"day": "20240321"}),
    "check_snapshots": (jobs.check_snapshots, {"day": "20240319"}),
    "abandoned_carts": (jobs.stream_abandoned_carts, {}),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    job, params = CASES[name]
    assert_same_rows(job(spark, data_dir(scale)), duck(data_dir(scale)), reference_sql(name, **params))


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [("a", "idfa", ["1", "2"]), ("b", "adid", ["1"]), ("c", "adid", ["2", "3"]), ("d", "adid", ["3"])]
    return spark.createDataFrame([(s, t, "20240101", codes) for s, t, codes in rows], PROFILE)


def test_reach_plan_adds_the_most_new_devices(profiles):
    # All three reach two devices; the smaller code goes first, and then 3 adds more than 2.
    assert [tuple(r) for r in campaigns.reach_plan(profiles).collect()] == [(1, "1", 2, 2), (2, "3", 2, 4)]
    assert campaigns.reach_plan(profiles.limit(0)).count() == 0


def test_preview_counts_the_rule_and_each_word(spark, profiles):
    dictionary = spark.createDataFrame([("1", "red shoe", "x"), ("2", "red hat", "y")],
                                       "new_code string, description string, segment string")
    preview = lambda *a: {r.word: tuple(r)[1:] for r in campaigns.preview_list_rule(profiles, dictionary, *a).collect()}
    assert preview(["shoe", "hat"]) == {None: (2, 3, 1, 2), "shoe": (1, 2, 1, 1), "hat": (1, 2, 1, 1)}
    assert preview(["red"], "and") == {None: (2, 1, 1, 0), "red": (2, 3, 1, 2)}
    assert preview(["none"]) == {None: (0, 0, 0, 0), "none": (0, 0, 0, 0)}


def test_conversion_of_audiences(spark):
    members = spark.createDataFrame([("s1", "a"), ("s1", "b"), ("s1", "b"), ("s2", "c")],
                                    "custom_segment string, scode string")
    rows = [(1, "a", "iOS", "purchase", " 10.5", "20240101"), (1, "a", "iOS", "purchase", " 10.5", "20240102"),
            (2, "a", "iOS", "purchase", "N/A", "20240107"), (3, "b", "iOS", "view_item", None, "20240103"),
            (4, "b", "iOS", "purchase", "5", "20240108"), (5, "c", "null", "purchase", "5", "20240101")]
    events = (spark.createDataFrame(rows, "event_id long, deviceid string, platform string, event_name string, price string, day string")
              .withColumn("event_time", F.lit(None).cast("timestamp_ntz")))
    found = {r.custom_segment: tuple(r)[1:] for r in campaigns.audience_conversion(members, events, "20240101").collect()}
    assert found["s1"] == (2, 1, 0, 1, 2, 10.5, 0.5, pytest.approx(1.5))
    assert found["s2"] == (1, 0, 0, 0, 0, 0.0, 0.0, 0.0)
    unsold = campaigns.audience_conversion(members, events, "20250101").collect()
    assert {r.lift for r in unsold} == {None}
