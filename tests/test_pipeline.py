"""Daily jobs: reruns, resumable backfills, the two-day feedback loop, plans and streams."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from segmenta.functions.days import shift
from segmenta.operators import purchases as pur
from segmenta.operators import rules
from segmenta.plans import jobs
from segmenta.plans.daily import DailyModel, DailyPipeline
from segmenta.sources.tables import SourceTables
from segmenta.sources.warehouse import Warehouse
from segmenta.streaming import events as st

from shared import data_dir, normalize

SMALL = "sf0.001"


def _rows(df):
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr)


def _pipeline(spark, folder=None):
    root = folder or tempfile.mkdtemp(prefix="segmenta-wh-")
    return DailyPipeline(spark, SourceTables(spark, data_dir(SMALL)), Warehouse(spark, root))


def test_run_day_rerun_leaves_one_copy(spark):
    pipe = _pipeline(spark)
    day = "20240310"
    first = _rows(pipe.run_day(day))
    dictionary = pipe.warehouse.read_day("dictionary", day).count()
    members = pipe.warehouse.read_day("members", shift(day, -1)).count()
    second = _rows(pipe.run_day(day))
    assert first == second and first
    assert pipe.warehouse.read_day("dictionary", day).count() == dictionary
    assert pipe.warehouse.read_day("members", shift(day, -1)).count() == members
    codes = {r.new_code for r in pipe.warehouse.read_day("dictionary", day)
             .where(F.col("table_name") == "custom").collect()}
    assert codes and all(c[0] in "cq" for c in codes)


def test_backfill_feedback_and_resume(spark):
    days = ["20240309", "20240310", "20240311", "20240312"]
    pipe = _pipeline(spark)
    full = _rows(pipe.backfill(days[0], days[-1]))
    members = {d: pipe.warehouse.read_day("members", shift(d, -1)) for d in days}
    list_codes = {r.custom_segment for r in SourceTables(spark, data_dir(SMALL)).list_rules.collect()}
    # List rules read profiles of D-2, which exist only from the third day on.
    for day in days[:2]:
        assert members[day].where(F.col("custom_segment").isin(*list_codes)).count() == 0
    assert members[days[2]].where(F.col("custom_segment").isin(*list_codes)).count() > 0

    # A run stopped during day 3 resumes there and ends with the same tables.
    pipe.warehouse.mark_started(days[2])
    resumed = _rows(pipe.backfill(days[0], days[-1]))
    assert resumed == full


def test_model_matches_written_jobs(spark):
    source = SourceTables(spark, data_dir(SMALL))
    model = DailyModel(spark, source)
    day = jobs.RUN_DAY
    written = jobs.build_profiles(spark, data_dir(SMALL), day)
    assert _rows(written) == _rows(model.profiles(day))
    members = jobs.build_custom_members(spark, data_dir(SMALL), day)
    assert _rows(members) == _rows(model.members(day))


def test_and_members_are_within_or_members(spark):
    model = DailyModel(spark, SourceTables(spark, data_dir("sf0.01")))
    profiles = model.profiles("20240313")
    rule_rows = model.sources.list_rules
    as_and = rules.match_list_rules(profiles, rule_rows.withColumn("segment_sign", F.lit("and")),
                                    "20240315")
    as_or = rules.match_list_rules(profiles, rule_rows.withColumn("segment_sign", F.lit("or")),
                                   "20240315")
    assert as_and.exceptAll(as_or).count() == 0


def test_profiles_hold_only_exposed_codes(spark):
    model = DailyModel(spark, SourceTables(spark, data_dir("sf0.01")))
    day = jobs.RUN_DAY
    codes = model.profiles(day).select(F.explode("segment_list").alias("c")).distinct()
    exposed = model.dictionary(day).where(F.col("exposure") == "yes").select(F.col("new_code").alias("c"))
    assert codes.join(exposed, "c", "left_anti").count() == 0
    sizes = model.profiles(day).select(F.size("segment_list").alias("n"))
    assert sizes.where("n = 0").count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    model = DailyModel(spark, SourceTables(spark, data_dir("sf0.01")))
    before = _rows(model.profiles(jobs.RUN_DAY))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = _rows(DailyModel(spark, SourceTables(spark, data_dir("sf0.01"))).profiles(jobs.RUN_DAY))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == again


BAD_NODES = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_and_rule_plans(spark):
    model = DailyModel(spark, SourceTables(spark, data_dir("sf0.01")))
    for df in (model.profiles(jobs.RUN_DAY),
               rules.match_list_rules(model.profiles("20240313"), model.sources.list_rules,
                                      jobs.RUN_DAY)):
        plan = _plan(df)
        for node in BAD_NODES:
            assert node not in plan, node


def test_day_filters_reach_the_scan(spark):
    events = SourceTables(spark, data_dir("sf0.01")).retargeting_events
    plan = _plan(pur.high_value_buyers(events, "20240315"))
    assert "PushedFilters" in plan and "EqualTo(day,20240315)" in plan
    assert "ReadSchema: struct<deviceid:string,platform:string,event_name:string,price:string,day:string>" in plan


def test_stream_restarts_without_loss(spark, tmp_path):
    source = SourceTables(spark, data_dir(SMALL)).retargeting_events
    incoming, log = tmp_path / "incoming", st.EventLog(spark, str(tmp_path / "log"))
    assert log.rows().count() == 0
    # The stream first sees the first days only, then restarts after much more has arrived, some
    # of it delivered before, under the same day and under the next one.
    source.where("day <= '20240303'").repartition(3).write.parquet(str(incoming / "part1"))
    log.receive(str(incoming / "*"), max_files_per_trigger=2)
    again = source.where("day = '20240303'")
    later = source.where("day > '20240303'").unionByName(again).unionByName(
        again.withColumn("day", F.lit("20240304")))
    later.repartition(5).write.parquet(str(incoming / "part2"))
    log.receive(str(incoming / "*"), max_files_per_trigger=2)
    st.EventLog(spark, str(tmp_path / "log")).receive(str(incoming / "*"))  # nothing new
    got = log.rows()
    assert got.count() == source.count() + 2 * again.count()
    assert _rows(st.clean_table(got)) == _rows(st.clean_table(source))
    assert _rows(st.bad_prices(got)) == _rows(st.bad_prices(source))
    for result in (st.high_value_by_day, st.repeat_buyers_by_day, st.purchase_summary):
        assert _rows(result(got)) == _rows(result(source))


def test_stream_batch_stopped_before_its_commit(spark, tmp_path):
    source = SourceTables(spark, data_dir(SMALL)).retargeting_events.where("day <= '20240302'")
    source.repartition(2).write.parquet(str(tmp_path / "incoming"))
    log = st.EventLog(spark, str(tmp_path / "log"))
    log.receive(str(tmp_path / "incoming"))
    # A stop after the files were written and before the batch was noted as done.
    for name in ("commits/0", "commits/.0.crc"):
        (tmp_path / "log" / "_checkpoint" / name).unlink(missing_ok=True)
    log.receive(str(tmp_path / "incoming"))
    assert _rows(log.rows()) == _rows(source)


def test_day_partitioned_inputs_prune_and_match(spark, tmp_path):
    flat = SourceTables(spark, data_dir(SMALL))
    folder = tmp_path / "partitioned"
    for name in ("retargeting_events", "persona_count", "user_activity", "predict_segments",
                 "geo_locations", "prediction_carrier", "category_info", "list_rules",
                 "query_rules"):
        flat.table(name).write.partitionBy("day").parquet(str(folder / name))
    for name in ("target_segments", "admin_codes", "brand_codes"):
        flat.table(name).write.parquet(str(folder / f"{name}.parquet"))
    split = SourceTables(spark, str(folder))
    events = split.retargeting_events
    plan = _plan(pur.high_value_buyers(events, "20240315"))
    assert "PartitionFilters: [isnotnull(day" in plan and "(day#" in plan
    assert _rows(pur.high_value_buyers(events, "20240315")) == \
        _rows(pur.high_value_buyers(flat.retargeting_events, "20240315"))
    day = jobs.RUN_DAY
    assert _rows(DailyModel(spark, split).profiles(day)) == _rows(DailyModel(spark, flat).profiles(day))
    assert _rows(DailyModel(spark, split).members(day)) == _rows(DailyModel(spark, flat).members(day))


def test_skewed_keys_are_reduced_before_the_shuffle(spark):
    # One event id or device may hold a large share of rows: each plan must combine
    # rows per key inside tasks before exchanging them.
    events = SourceTables(spark, data_dir("sf0.01")).retargeting_events
    for df, partial in ((pur.clean_events(events), "partial_max_by"),
                        (pur.repeat_buyers(events, "20240315"), "partial_count"),
                        (pur.purchase_daily_summary(events), "partial_min_by"),
                        (pur.heavy_devices(events, "20240315"), "partial_count")):
        plan = _plan(df)
        assert partial in plan, partial
        assert plan.index(partial) > plan.index("Exchange hashpartitioning")


def test_backfill_equals_the_recursive_model(spark):
    # Both follow the two-day loop: written day by day, or derived recursively.
    source = SourceTables(spark, data_dir(SMALL))
    model = DailyModel(spark, source, custom_entries=True)
    first = model.first_day
    last = shift(first, 5)
    pipe = _pipeline(spark)
    written = pipe.backfill(first, last).where(F.col("day") == last)
    assert _rows(written) == _rows(model.profiles(last))
    assert _rows(pipe.warehouse.read_day("members", shift(last, -1))) == _rows(model.members(last))
