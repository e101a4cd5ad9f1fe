"""Rules, files and events that real use brings: foreign layouts, quotes, percent signs, reloads.

All rows are made up for the tests.
"""

from __future__ import annotations

import csv

import pytest
from pyspark.sql import functions as F

from segmenta.operators import rules
from segmenta.operators.sketches import approx_daily_buyers
from segmenta.plans.daily import DailyPipeline
from segmenta.plans.events import ingest_events
from segmenta.plans.rulebook import RuleBook
from segmenta.sources import SourceTables
from segmenta.sources.schemas import DICTIONARY, LIST_RULES, RETARGETING_EVENTS
from segmenta.sources.tables import read_csv_table
from segmenta.sources.warehouse import Warehouse
from shared import data_dir


def _registered(spark, store, code):
    dictionary = spark.createDataFrame([("yes", "shoes", "c1")], "exposure string, segment string, new_code string")
    for field in DICTIONARY.fields:
        if field.name not in dictionary.columns:
            dictionary = dictionary.withColumn(field.name, F.lit(None).cast(field.dataType))
    book = RuleBook(spark, SourceTables(spark, data_dir("sf0.001")), store)
    return book.register_list_rule(dictionary, code, ["shoes"], "or", "or", "20240310")


def test_registration_keeps_rules_of_a_partitioned_table(spark, tmp_path, monkeypatch):
    rows = [("a", "use", ["w"], ["1"], "or", "20240310"), ("b", "use", ["w"], ["2"], "and", "20240310"),
            ("c", "use", ["w"], ["3"], "or", "20240309")]
    store = Warehouse(spark, str(tmp_path))
    spark.createDataFrame(rows, LIST_RULES).write.partitionBy("day").parquet(store.table_path("list_rules"))
    _registered(spark, store, "b")
    _registered(spark, store, "d")
    stored = {(r.custom_segment, r.day) for r in store.read("list_rules").collect()}
    assert stored == {("a", "20240310"), ("b", "20240310"), ("d", "20240310"), ("c", "20240309")}
    # A run that stops between the two renames loses nothing.
    from segmenta.sources import fs
    real, calls = fs.rename, []

    def once(session, source, target):
        calls.append(target)
        if len(calls) == 2:
            raise OSError("stopped")
        real(session, source, target)

    monkeypatch.setattr(fs, "rename", once)
    with pytest.raises(OSError, match="stopped"):
        _registered(spark, store, "e")
    monkeypatch.setattr(fs, "rename", real)
    _registered(spark, store, "f")
    assert {r.custom_segment for r in store.read_day("list_rules", "20240310").collect()} == {"a", "b", "d", "f"}


def test_only_whole_day_placeholders_are_rewritten():
    query = "select scode from t where name like '%shoe%' and at > '{day}000000' and day = %s and d = \"%s\" and e = {day}"
    assert rules.normalize_query(query) == (
        "select scode from t where name like '%shoe%' and at > '{day}000000' and day = '{day}' and d = '{day}' and e = '{day}'")
    assert rules.bind_day("like '%sale' and at > '{day}000000'", "20240313") == "like '%sale' and at > '20240313000000'"
    assert rules.normalize_query("x %size and 'it''s %s'") == "x %size and 'it''s %s'"


def test_csv_files_with_quotes_commas_and_line_breaks(spark, tmp_path):
    names = ['TV 55" wide, new', 'a\nb', '"all"', "plain", " padded "]
    store = Warehouse(spark, str(tmp_path / "store"))
    rows = spark.createDataFrame([(n, f"k{i}") for i, n in enumerate(names)], "segment string, new_code string")
    for field in DICTIONARY.fields:
        if field.name not in rows.columns:
            rows = rows.withColumn(field.name, F.lit("x").cast(field.dataType))
    store.write_day(rows, "dictionary", "20240310")
    pipe = DailyPipeline(spark, SourceTables(spark, data_dir("sf0.001")), store)
    path = pipe.export_dictionary("20240310", str(tmp_path / "out")).removeprefix("file:")
    with open(path, encoding="utf-8", newline="") as file:
        found = list(csv.DictReader(file))
    assert sorted(r["segment"] for r in found) == sorted(names)
    with open(tmp_path / "in.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows([["name", "n"], *([n, i] for i, n in enumerate(names))])
    schema = spark.createDataFrame([], "name string, n int").schema
    assert [r.name for r in read_csv_table(spark, str(tmp_path / "in.csv"), schema).orderBy("n").collect()] == names


def test_corrected_reload_empties_the_quarantine(spark, tmp_path):
    store = Warehouse(spark, str(tmp_path))
    raw = SourceTables(spark, data_dir("sf0.001")).retargeting_events
    ingest_events(spark, raw, store)
    quarantine = store.table_path("quarantine")
    days = {r.day for r in spark.read.parquet(quarantine).select("day").distinct().collect()}
    assert days
    day = max(days, key=str)
    fixed = raw.where(F.col("day") == str(day)).withColumn("price", F.lit("5")).select(*[f.name for f in RETARGETING_EVENTS.fields])
    ingest_events(spark, fixed, store, first=str(day), last=str(day))
    left = {r.day for r in spark.read.parquet(quarantine).select("day").distinct().collect()}
    assert left == days - {day}


def test_every_day_of_buyers_is_estimated_within_two_percent(spark):
    events = spark.range(40 * 100_000).select(
        (F.lit(20240301) + F.col("id") % 40).cast("string").alias("day"), F.col("id").cast("string").alias("deviceid"),
        F.lit("purchase").alias("event_name"), F.lit("ios").alias("platform"))
    assert all(abs(r.buyers_est - 100_000) <= 2_000 for r in approx_daily_buyers(events).collect())


def test_stored_queries_read_only_numbers_as_numbers(spark, tmp_path):
    """A price is a number when its trimmed text is one; anything else is NULL and stops no query."""
    prices = {"a": " 25000", "b": "1.5E4", "c": "12d", "d": "NaN", "e": "Infinity", "f": "N/A", "g": "12,900", "h": "", "i": None, "j": "-3f", "k": "39900.0\t", "l": "0x1p9"}
    events = spark.createDataFrame([(i, device, "ios", "purchase", price, None, "20240313") for i, (device, price) in enumerate(prices.items())], RETARGETING_EVENTS)
    sources = SourceTables(spark, data_dir("sf0.001")).with_table("retargeting_events", events)
    query = "select deviceid as scode from retargeting_events where day = '{day}' and cast(price as double)"
    stored = spark.createDataFrame([("q1", "use", f"{query} is not null", "1"), ("q2", "use", f"{query} > 20000", "1"), ("q3", "use", "select deviceid as scode from retargeting_events where price = 'N/A'", "1")],
                                   "custom_segment string, stat string, query string, day string")
    found = {(r.custom_segment, r.scode) for r in rules.run_query_rules(spark, sources, stored, "20240315").collect()}
    assert found == {("q1", "a"), ("q1", "b"), ("q1", "k"), ("q2", "a"), ("q2", "k"), ("q3", "f")}
    assert rules.validate_query_rules(spark, sources, stored, "20240315").count() == 0


def test_a_query_stored_under_several_codes_runs_once(spark):
    sources = SourceTables(spark, data_dir("sf0.001"))
    query = "select deviceid as scode from retargeting_events where day = '{day}' group by deviceid having count(*) >= "
    queries = [("q1", query + "2"), ("q2", query + "2"), ("q3", query + "2"), ("q1", query + "1")]
    members = rules.run_query_rules(spark, sources, None, "20240315", queries=queries)
    assert members._jdf.queryExecution().executedPlan().toString().count("FileScan") == 2
    counts = sources.retargeting_events.where("day = '20240313'").groupBy("deviceid").count().collect()
    twice = {r.deviceid for r in counts if r["count"] >= 2}
    expected = {(code, device) for code in ("q2", "q3") for device in twice} | {("q1", r.deviceid) for r in counts}
    found = [(r.custom_segment, r.scode) for r in members.collect()]
    assert twice and set(found) == expected and len(found) == len(expected)
