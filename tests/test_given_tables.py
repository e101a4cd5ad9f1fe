"""Daily jobs over tables given as DataFrames instead of files."""

from __future__ import annotations

from pyspark.sql import functions as F

from segmenta.operators import rules
from segmenta.plans.daily import DailyPipeline
from segmenta.sources import SourceTables
from segmenta.sources.schemas import DEVICE_SOURCES, INPUTS
from segmenta.sources.warehouse import Warehouse
from shared import data_dir


def test_a_day_runs_alike_on_catalog_tables_and_files(spark, tmp_path):
    files = SourceTables(spark, data_dir("sf0.001"))
    for name in INPUTS:
        files.table(name).write.mode("overwrite").saveAsTable(f"given_{name}")
    catalog = SourceTables(spark, str(tmp_path / "none"), overrides={n: spark.table(f"given_{n}") for n in INPUTS})
    found = []
    for name, sources in (("files", files), ("catalog", catalog)):
        pipe = DailyPipeline(spark, sources, Warehouse(spark, str(tmp_path / name)))
        profiles = pipe.run_day("20240315").select("scode", "scode_type", F.sort_array("segment_list"))
        members = pipe.warehouse.read_day("members", "20240314").select("custom_segment", "scode")
        found.append((sorted(map(tuple, profiles.collect()), key=repr), sorted(map(tuple, members.collect()), key=repr)))
    assert found[0] == found[1]
    assert found[0][0] and found[0][1]


def test_stored_queries_read_given_tables(spark):
    events = SourceTables(spark, data_dir("sf0.001")).retargeting_events
    sources = SourceTables(spark, data_dir("sf0.001"), overrides={"retargeting_events": events.limit(0)})
    session = rules.rule_session(spark, sources)
    assert session.sql("select * from retargeting_events").isEmpty()
    assert not session.sql("select * from user_activity").isEmpty()


def test_category_names_reach_the_daily_dictionary(spark, tmp_path):
    sources = SourceTables(spark, data_dir("sf0.001"))
    code = sources.category_info.where("day = '20240311' and lv4_code is not null").agg(F.min("lv4_code")).first()[0]
    names = spark.createDataFrame([(code, "a better name")], "lv4_code string, segment string")
    built = DailyPipeline(spark, sources, Warehouse(spark, str(tmp_path)), category_names=names).build_dictionary("20240315")
    assert {r.old_code for r in built.where("segment = 'a better name'").collect()} == {code}


def test_a_range_of_days_reads_each_day_from_its_own_files(spark, tmp_path, monkeypatch):
    files = SourceTables(spark, data_dir("sf0.001"))
    pipe = DailyPipeline(spark, files, Warehouse(spark, str(tmp_path / "days")))
    read = []
    monkeypatch.setattr(pipe, "run_day", lambda day: read.append((day, pipe.sources)))
    pipe.backfill("20240313", "20240315")
    assert pipe.sources is files and [day for day, _ in read] == ["20240313", "20240314", "20240315"]
    for name in DEVICE_SOURCES:
        split, whole = read[0][1].table(name), files.table(name)
        assert split.schema == whole.schema
        # Maps can't be compared, their text can.
        text = [F.col(c).cast("string") for c in whole.columns]
        assert split.select(*text).exceptAll(whole.select(*text)).isEmpty() and split.count() == whole.count()
        day = files.newest_days([name], "20240315")[name]
        assert read[0][1].newest_days([name], "20240315") == {name: day}
        plan = split.where(F.col("day") == day)._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(day" in plan
