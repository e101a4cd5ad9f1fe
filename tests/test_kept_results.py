"""Results that are kept and brought up to date: catalog tables, corrections, history, erasure."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest
from shared import data_dir, normalize, spark_rows

from segmenta.functions.days import day_range, shift
from segmenta.operators import history
from segmenta.plans import jobs
from segmenta.plans.corrections import apply_late_source
from segmenta.plans.daily import DailyPipeline
from segmenta.plans.erasure import erase_devices
from segmenta.sources.catalog_store import CatalogStore, catalog_sources
from segmenta.sources.schemas import INPUTS, PROFILES
from segmenta.sources.tables import SourceTables
from segmenta.sources.warehouse import Warehouse

FIRST, LAST = "20240313", "20240316"


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """A store with all days, built from the full sources."""
    store = Warehouse(spark, str(tmp_path_factory.mktemp("full")))
    DailyPipeline(spark, SourceTables(spark, data_dir("sf0.001")), store).backfill(FIRST, LAST)
    return store


def _all_rows(store) -> dict[str, Counter]:
    return {table: spark_rows(df, df.columns) for table in ("dictionary", "members", "profiles") for df in [store.read(table)]}


# ---- catalog tables ------------------------------------------------------------------------

def test_days_from_catalog_equal_days_from_files(spark, stored):
    found = jobs.run_days_from_catalog(spark, data_dir("sf0.001"), FIRST, LAST)
    assert found.columns == PROFILES.names
    assert spark_rows(found, found.columns) == _all_rows(stored)["profiles"] and found.count() > 0


def test_other_relations_corrections_and_reruns(spark, tmp_path):
    """Names don't matter, target segments may come from elsewhere, and a rerun leaves one copy."""
    files, names = SourceTables(spark, data_dir("sf0.001")), {}
    for name in INPUTS.keys() - {"target_segments"}:
        names[name] = f"any_{uuid.uuid4().hex}"
        files.table(name).createOrReplaceTempView(names[name])
    code = files.category_info.where("day = '20240311'").first().lv4_code
    fixes = spark.createDataFrame([(code, "corrected name")], "lv4_code string, segment string")
    database = f"results_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}'")
    store = CatalogStore(spark, database)
    pipe = DailyPipeline(spark, catalog_sources(spark, names, {"target_segments": files.target_segments.repartition(2)}), store, category_names=fixes)
    pipe.run_day(FIRST)
    once = _all_rows(store)
    assert store.is_done(FIRST) and not store.is_done(LAST) and store.days("profiles") == [FIRST]
    assert {r.segment for r in spark.table(f"{database}.dictionary").where(f"new_code = '304{code}'").collect()} == {"corrected name"}
    pipe.run_day(FIRST)
    assert _all_rows(store) == once


def test_every_source_must_be_bound(spark):
    with pytest.raises(ValueError, match="user_activity"):
        catalog_sources(spark, {name: name for name in INPUTS if name != "user_activity"})


# ---- late sources --------------------------------------------------------------------------

@pytest.mark.parametrize("table, late", [("persona_count", "20240314"), ("user_activity", "20240313"), ("retargeting_events", "20240312"), ("category_info", "20240311")])
def test_late_rows_lead_to_the_same_store(spark, stored, tmp_path, table, late):
    sources = SourceTables(spark, data_dir("sf0.001"))
    store = Warehouse(spark, str(tmp_path))
    DailyPipeline(spark, sources.with_table(table, sources.table(table).where(f"day != '{late}'")), store).backfill(FIRST, LAST)
    before = {(r.scode, r.day): sorted(r.segment_list) for r in store.read("profiles").collect()}
    pipe = DailyPipeline(spark, sources, store)
    changes = {(r.scode, r.day): (r.change, r.segment_list) for r in apply_late_source(pipe, table, late, FIRST, LAST).collect()}
    after = {(r.scode, r.day): sorted(r.segment_list) for r in store.read("profiles").collect()}
    assert _all_rows(store) == _all_rows(stored)
    expected = {k: ("new" if k not in before else "gone" if k not in after else "changed", after.get(k)) for k in before.keys() | after.keys() if before.get(k) != after.get(k)}
    assert changes == expected and (table != "persona_count" or expected)
    assert apply_late_source(pipe, table, late, FIRST, LAST).isEmpty()


# ---- history -------------------------------------------------------------------------------

def _profiles(spark, held: dict[str, list[str]], day: str):
    return spark.createDataFrame([(scode, codes, day, "adid") for scode, codes in held.items()], PROFILES)


def test_a_day_of_history_takes_one_shuffle(spark, tmp_path):
    spans = spark.createDataFrame([("d", "a", "20240301"), ("d", "b", "20240302")], "scode string, segment string, first_day string")
    found = history.follow_spans(spans, _profiles(spark, {"d": ["b", "c"]}, "20240303"), "20240303")
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert {tuple(row)[1:] for row in found.collect()} == {("a", "20240301", True, None), ("b", "20240302", False, "20240302"), ("c", None, False, "20240303")}


def test_history_spans(spark, tmp_path):
    """Made-up profiles over a month's end, with a device that pauses, a day without profiles and one left out."""
    days = {"20240228": {"a": ["1", "2"], "b": ["1"]}, "20240229": {"a": ["2", "2"], "c": []}, "20240301": {"a": ["1", "2"], "b": ["1"]},
            "20240302": {}, "20240303": {"a": ["1"]}, "20240305": {"a": ["1"], "b": ["9"]}}
    store, held = Warehouse(spark, str(tmp_path)), set()
    for day, profiles in days.items():
        history.add_day(store, _profiles(spark, profiles, day), day)
        held |= {(scode, code, day) for scode, codes in profiles.items() for code in codes}
        rows = history.profile_history(store).collect()
        written_out = [(r.scode, r.segment, d) for r in rows for d in day_range(r.first_day, r.last_day)]
        assert len(written_out) == len(set(written_out)) and set(written_out) == held
        assert all((r.scode, r.segment, shift(r.last_day, 1)) not in held for r in rows)
        assert all(r.days == len(day_range(r.first_day, r.last_day)) and r.is_open == (r.last_day == day) for r in rows)
    whole = spark_rows(history.profile_history(store), ["scode", "segment", "first_day", "last_day"])
    for day in ("20240305", "20240229"):
        history.add_day(store, _profiles(spark, days[day], day), day)
        assert spark_rows(history.profile_history(store), ["scode", "segment", "first_day", "last_day"]) == whole
    with pytest.raises(ValueError, match="newest day"):
        history.add_day(store, _profiles(spark, {}, "20240304"), "20240304")


# ---- erasure -------------------------------------------------------------------------------

def test_erased_devices_are_gone(spark, tmp_path):
    tables = {"one": [("a", 1), ("a", 1), ("A", 2), (None, 3), ("b", None)], "two": [("c", 1)], "none": []}
    frames = {name: (spark.createDataFrame(rows, "id string, x int"), "id") for name, rows in tables.items()}
    ids = spark.createDataFrame([("a",), ("b",), ("b",), (None,), ("z",)], "scode string")
    found = {tuple(r) for r in erase_devices(frames, ids, f"{tmp_path}/first").collect()}
    assert found == {("one", 3, 2, 2), ("two", 0, 1, 0), ("none", 0, 0, 0)}
    written = {name: (spark.read.parquet(f"{tmp_path}/first/{name}"), "id") for name in tables}
    assert {tuple(map(normalize, r)) for r in written["one"][0].collect()} == {("A", 2), (None, 3)}
    assert {r.rows_erased for r in erase_devices(written, ids, f"{tmp_path}/second").collect()} == {0}
