"""The daily results as catalog tables, for teams that read and write tables by name."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.functions.days import check_day
from segmenta.sources.catalog import ensure_table, insert_day, partition_days
from segmenta.sources.schemas import DICTIONARY, INPUTS, MEMBER_LISTS, MEMBERS, PROFILES
from segmenta.sources.tables import SourceTables

TABLES = {"dictionary": DICTIONARY, "members": MEMBERS, "member_lists": MEMBER_LISTS, "profiles": PROFILES}


class CatalogStore:
    """Day-partitioned catalog tables in one database, used by ``DailyPipeline`` like a ``Warehouse``.

    Every write replaces one ``day`` partition. Which days are done is kept in a property of the
    profiles table, so that a range of days can be resumed.
    """

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database
        for table, schema in TABLES.items():
            ensure_table(spark, self.name(table), schema, ["day"])

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def days(self, table: str) -> list[str]:
        return partition_days(self.spark, self.name(table))

    def has_day(self, table: str, day: str) -> bool:
        return day in self.days(table)

    def write_day(self, df: DataFrame, table: str, day: str) -> None:
        insert_day(self.spark, df, self.name(table), day)

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table)).select(*TABLES[table].names)

    def read_day(self, table: str, day: str) -> DataFrame:
        return self.read(table).where(F.col("day") == check_day(day))

    def _mark(self, day: str, state: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name('profiles')} SET TBLPROPERTIES ('segmenta.run.{check_day(day)}' = '{state}')")

    def mark_started(self, day: str) -> None:
        self._mark(day, "started")

    def mark_done(self, day: str) -> None:
        self._mark(day, "done")

    def is_done(self, day: str) -> bool:
        found = self.spark.sql(f"SHOW TBLPROPERTIES {self.name('profiles')}").where(F.col("key") == f"segmenta.run.{day}")
        return [row.value for row in found.collect()] == ["done"]


def catalog_sources(spark: SparkSession, names: dict[str, str], others: dict[str, DataFrame] | None = None) -> SourceTables:
    """Every source bound to a catalog table. Days of tables partitioned by ``day`` come from the catalog.

    names: source name to table name
    others: sources given as rows instead, such as the rows of a database query
    """
    others = others or {}
    missing = INPUTS.keys() - names.keys() - others.keys()
    if missing:
        raise ValueError(f"no table given for {', '.join(sorted(missing))}")
    tables = {name: spark.table(table) for name, table in names.items()} | others
    listings = {name: partial(partition_days, spark, table) for name, table in names.items() if name not in others
                and any(column.isPartition and column.name == "day" for column in spark.catalog.listColumns(table))}
    return SourceTables(spark, "", listings=listings,
                        overrides={name: df.select(*INPUTS[name].names) for name, df in tables.items()})
