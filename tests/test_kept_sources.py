"""Profiles from bucketed snapshot sources: equal to a full build, and shuffling only what is new."""

from __future__ import annotations

import uuid

import pytest
from shared import data_dir, spark_rows

from segmenta.functions.days import shift
from segmenta.operators import profiles as prof
from segmenta.plans.daily import DailyPipeline
from segmenta.plans.kept_sources import SNAPSHOTS, KeptSources
from segmenta.sources.schemas import INPUTS, PROFILES
from segmenta.sources.tables import SourceTables
from segmenta.sources.warehouse import Warehouse

FIRST, LAST = "20240313", "20240315"


@pytest.fixture
def kept(spark, tmp_path):
    database = f"kept_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/db'")
    return KeptSources(spark, database, str(tmp_path / "files"), buckets=4)


def _tables(kept) -> set[str]:
    # Temporary views of the session are listed with the tables of every database.
    return {table.name for table in kept.spark.catalog.listTables(kept.database) if not table.isTemporary}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_days_equal_full_builds(spark, kept, tmp_path, scale):
    sources = SourceTables(spark, data_dir(scale))
    full = DailyPipeline(spark, sources, Warehouse(spark, str(tmp_path / "full"))).backfill(FIRST, LAST)
    some = DailyPipeline(spark, sources, Warehouse(spark, str(tmp_path / "some")), kept_sources=kept).backfill(FIRST, LAST)
    assert some.columns == full.columns
    assert spark_rows(some, some.columns) == spark_rows(full, full.columns) and full.count() > 0


def _build(kept, tmp_path, changes, day=LAST):
    """Profiles of a day with some sources replaced, and the full build of the same rows."""
    files = SourceTables(kept.spark, data_dir("sf0.01"))
    sources = SourceTables(kept.spark, "", overrides={name: files.table(name) for name in INPUTS} | changes(files))
    pipe = DailyPipeline(kept.spark, sources, Warehouse(kept.spark, str(tmp_path / uuid.uuid4().hex)))
    dictionary = pipe.build_dictionary(day)
    members = pipe.warehouse.read_day("members", shift(day, -1))
    return kept.profiles(sources, dictionary, members, day), prof.build_profiles(sources, dictionary, members, day)


def test_only_new_rows_are_shuffled(kept, tmp_path):
    built, _ = _build(kept, tmp_path, lambda files: {})
    plan = _plan(built)
    assert plan.count("Bucketed: true") == len(SNAPSHOTS)
    # One shuffle groups the fresh pairs, one spreads their lists over the buckets.
    assert plan.count("Exchange hashpartitioning(scode") == 2


def test_unchanged_sources_are_not_written_again(kept, tmp_path):
    _build(kept, tmp_path, lambda files: {})
    before = _tables(kept)
    assert len(before) == len(SNAPSHOTS)
    _build(kept, tmp_path, lambda files: {"persona_count": files.persona_count.repartition(3)})
    assert _tables(kept) == before


def test_a_corrected_snapshot_is_seen(kept, tmp_path):
    _build(kept, tmp_path, lambda files: {})
    before = _tables(kept)
    built, full = _build(kept, tmp_path, lambda files: {"geo_locations": files.geo_locations.where("pmod(hash(scode), 5) > 0")})
    new = _tables(kept) - before
    assert len(new) == 1 and new.pop().startswith("location_")
    assert spark_rows(built, built.columns) == spark_rows(full, full.columns)


def test_empty_sources(kept, tmp_path):
    built, full = _build(kept, tmp_path, lambda files: {name: files.table(name).where("false") for name in
                                                        ("user_activity", "persona_count", "geo_locations", "predict_segments", "prediction_carrier")})
    assert built.columns == PROFILES.names and built.count() == full.count() == 0
