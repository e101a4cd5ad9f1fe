"""Shared fixtures: one local Spark session, DuckDB views over the test tables."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession
from shared import data_dir, duck

from segmenta.session import ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (SparkSession.builder.master("local[*]").appName("segmenta-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="segmenta-tables-"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="segmenta-tests-"))
    else:
        ensure_checkpoint_dir(session)
    return session


@pytest.fixture(scope="session")
def duck_sf001():
    return duck(data_dir("sf0.01"))
