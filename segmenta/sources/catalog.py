"""Catalog tables: declaring, filling and publishing day-partitioned tables.

For deployments that keep the outputs as catalog tables rather than bare
folders. ``ensure_table`` declares a partitioned table over a location if it is
absent; ``insert_day`` replaces one day (static ``day`` partition, dynamic
sub-partitions, so a rerun leaves one copy and stale sub-partitions of that day
disappear); ``register_partitions`` makes files written straight to the location
visible to the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from segmenta.functions.days import check_day
from segmenta.sources.schemas import BRAND_CODES
from segmenta.sources.tables import read_csv_table


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def read_table(spark: SparkSession, name_or_query: str) -> DataFrame:
    """A catalog table by name, or the rows of a SQL query."""
    text = name_or_query.strip()
    if " " in text:
        return spark.sql(text)
    return spark.table(text)


def partition_days(spark: SparkSession, name: str) -> list[str]:
    """Days of a table partitioned by ``day``, from the catalog alone."""
    parts = spark.sql(f"SHOW PARTITIONS {_quote(name)}").select(F.regexp_extract("partition", r"(?:^|/)day=(\d{8})(?:/|$)", 1).alias("day"))
    return sorted(row.day for row in parts.where("day != ''").distinct().collect())


def ensure_table(spark: SparkSession, name: str, schema: StructType, partitions: list[str],
                 location: str | None = None, fmt: str = "parquet") -> None:
    """Create a partitioned table if it does not exist (partition columns last)."""
    data = [f for f in schema.fields if f.name not in partitions]
    parts = [next(f for f in schema.fields if f.name == p) for p in partitions]
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data + parts)
    sql = f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({cols}) USING {fmt}"
    if partitions:
        sql += " PARTITIONED BY (" + ", ".join(f"`{p}`" for p in partitions) + ")"
    if location:
        sql += f" LOCATION '{location}'"
    spark.sql(sql)


def insert_day(spark: SparkSession, df: DataFrame, name: str, day: str) -> None:
    """Replace partition ``day`` of a catalog table with the rows of ``df``.

    Columns are matched to the table by name; sub-partition values come from the rows.
    """
    check_day(day)
    table_cols = [c for c in spark.table(name).columns if c != "day"]
    view = f"segmenta_insert_{abs(hash((name, day)))}"
    df.select(*table_cols).createOrReplaceTempView(view)
    dynamic = [c for c in spark.table(name).columns if c in _partition_columns(spark, name)
               and c != "day"]
    spec = ", ".join([f"day = '{day}'"] + [f"`{c}`" for c in dynamic])
    data_cols = [c for c in table_cols if c not in dynamic] + dynamic
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", None)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {_quote(name)} PARTITION ({spec}) "
                  f"SELECT {', '.join(f'`{c}`' for c in data_cols)} FROM {view}")
    finally:
        if previous is not None:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
        else:
            spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
        spark.catalog.dropTempView(view)


def _partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def register_partitions(spark: SparkSession, name: str, spec: dict | str | None = None) -> None:
    """Make written partitions visible: one ``spec`` (dict or ``k=v/k=v``), or all of them."""
    if spec is None:
        spark.catalog.recoverPartitions(name)
        return
    if isinstance(spec, str):
        spec = dict(part.split("=", 1) for part in spec.split("/"))
    values = ", ".join(f"`{k}` = '{v}'" for k, v in spec.items())
    spark.sql(f"ALTER TABLE {_quote(name)} ADD IF NOT EXISTS PARTITION ({values})")


def brand_codes_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Ready-made brand entries kept as a CSV whose first column is a row index."""
    return read_csv_table(spark, path, BRAND_CODES)
