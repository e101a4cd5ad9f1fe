"""Catalog tables: create if absent, replace one day, publish partitions, CSV brand entries."""

from __future__ import annotations

from pyspark.sql import functions as F

from segmenta.operators.dictionary import brand_entries
from segmenta.sources import catalog
from segmenta.sources.schemas import MEMBERS
from segmenta.sources.tables import SourceTables

from shared import data_dir


def test_insert_day_replaces_one_day(spark, tmp_path):
    name = f"segmenta_test_members_{tmp_path.name.replace('-', '_')}"
    catalog.ensure_table(spark, name, MEMBERS, ["day", "scode_type"], str(tmp_path / "members"))
    catalog.ensure_table(spark, name, MEMBERS, ["day", "scode_type"], str(tmp_path / "members"))
    rows = [("a", "c1", "20240301", "idfa"), ("b", "c1", "20240301", "adid"),
            ("c", "c2", "20240302", None)]
    df = spark.createDataFrame(rows, MEMBERS)
    catalog.insert_day(spark, df.where("day = '20240301'"), name, "20240301")
    catalog.insert_day(spark, df.where("day = '20240302'"), name, "20240302")
    catalog.insert_day(spark, df.where("day = '20240301'"), name, "20240301")
    assert spark.table(name).count() == 3
    # A rerun that no longer produces the adid rows removes them from that day only.
    catalog.insert_day(spark, df.where("scode_type = 'idfa'"), name, "20240301")
    got = sorted((r.scode, r.day, r.scode_type) for r in spark.table(name).collect())
    assert got == [("a", "20240301", "idfa"), ("c", "20240302", None)]
    catalog.register_partitions(spark, name, "day=20240303/scode_type=idfa")
    catalog.register_partitions(spark, name)
    assert catalog.read_table(spark, f"select count(*) as n from {name}").first().n == 2
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_brand_entries_from_csv(spark, tmp_path):
    brands = SourceTables(spark, data_dir("sf0.001")).brand_codes
    folder = str(tmp_path / "brands")
    brands.coalesce(1).write.option("header", True).csv(folder)
    back = brand_entries(catalog.brand_codes_from_csv(spark, folder))
    want = brand_entries(brands)
    assert sorted(map(tuple, back.fillna("").collect())) == sorted(map(tuple, want.fillna("").collect()))
    assert back.where(F.col("new_code").isNull()).count() == 0


def test_store_published_as_catalog_tables(spark, tmp_path):
    from segmenta.plans.daily import DailyPipeline
    from segmenta.sources.warehouse import Warehouse

    pipe = DailyPipeline(spark, SourceTables(spark, data_dir("sf0.001")),
                         Warehouse(spark, str(tmp_path / "store")))
    profiles = pipe.run_day("20240310")
    prefix = f"segmenta_test_{tmp_path.name.replace('-', '_')}_"
    names = pipe.warehouse.publish(prefix)
    assert set(names) == {prefix + t for t in ("dictionary", "members", "profiles")}
    got = spark.sql(f"SELECT count(*) AS n FROM {prefix}profiles WHERE day = '20240310'").first().n
    assert got == profiles.count() and got > 0
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
