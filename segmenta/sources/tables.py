"""Readers for the raw input tables.

``SourceTables`` binds a folder of tables to the declared schemas. A table may be
one Parquet file (``name.parquet``) or a folder, optionally partitioned by
``day`` (``name/day=20240301/...``); with a folder, filters on ``day`` prune
whole partitions. Any table may instead be a DataFrame, such as a catalog table
or the rows of a database query. Readers are lazy: nothing is scanned until a job runs.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from segmenta.functions.days import check_day, latest_days
from segmenta.sources import fs
from segmenta.sources.schemas import INPUTS, OPTIONAL_INPUTS


class SourceTables:
    """The raw inputs of one deployment, read with declared schemas.

    ``overrides`` gives tables as DataFrames by name, for example
    ``{"persona_count": spark.table("dmp.persona")}``; ``root`` holds the others.
    ``listings`` gives, for such tables, functions that list their day partitions.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 overrides: dict[str, DataFrame] | None = None,
                 listings: dict[str, Callable[[], list[str]]] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self._given: dict[str, DataFrame] = dict(overrides or {})
        self._cache: dict[str, DataFrame] = dict(self._given)
        self._listings = dict(listings or {})

    def path(self, name: str) -> str:
        single = f"{self.root}/{name}.{self.fmt}"
        if fs.exists(self.spark, single):
            return single
        return f"{self.root}/{name}"

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            schema = (INPUTS | OPTIONAL_INPUTS)[name]
            self._cache[name] = read_with_schema(self.spark, self.path(name), schema, self.fmt)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUTS:
            return self.table(name)
        raise AttributeError(name)

    def days(self, name: str) -> list[str] | None:
        """Days of a table partitioned by day, in order, from the list of its partitions.

        No data file is opened, so a delivered day counts even if its files hold no rows. None for
        a table without such a list.
        """
        if name in self._given:
            return sorted(self._listings[name]()) if name in self._listings else None
        path = self.path(name)
        found = [n.removeprefix("day=") for n in fs.list_names(self.spark, path) if re.fullmatch(r"day=\d{8}", n)]
        return sorted(found) or None

    def _delivered(self, name: str, day: str) -> bool:
        """Whether a listed day has files; folders may be left empty."""
        if name in self._given:
            return True
        return any(not n.startswith(("_", ".")) for n in fs.list_names(self.spark, f"{self.path(name)}/day={day}"))

    def newest_days(self, names: Iterable[str], as_of: str) -> dict[str, str | None]:
        """The greatest day not after ``as_of`` of each table, None where there is none.

        Tables without a list of day partitions are read for it, all with one job.
        """
        found, unlisted = {}, []
        for name in names:
            days = self.days(name)
            if days is None:
                unlisted.append(name)
            else:
                found[name] = next((d for d in reversed(days) if d <= check_day(as_of) and self._delivered(name, d)), None)
        return found | (latest_days({name: self.table(name) for name in unlisted}, as_of) if unlisted else {})

    def with_table(self, name: str, df: DataFrame) -> "SourceTables":
        """A copy with one table replaced (used for what-if runs and tests)."""
        listings = {other: days for other, days in self._listings.items() if other != name}
        return SourceTables(self.spark, self.root, self.fmt, self._given | {name: df}, listings)

    def split_by_day(self, folder: str, names: Iterable[str]) -> "SourceTables":
        """A copy that reads the named tables from ``folder``, written there partitioned by ``day``.

        Jobs that run for many days then read each day's rows instead of all rows every day. Tables
        that have day partitions already are read where they are. The copy doesn't see later changes.
        """
        given, listings = dict(self._given), dict(self._listings)
        for name in names:
            if self.days(name) is None:
                path = f"{folder}/{name}"
                self.table(name).write.partitionBy("day").parquet(path)
                days = [unquote(n.removeprefix("day=")) for n in fs.list_names(self.spark, path)
                        if n.startswith("day=") and n != "day=__HIVE_DEFAULT_PARTITION__"]
                given[name] = read_with_schema(self.spark, path, (INPUTS | OPTIONAL_INPUTS)[name])
                listings[name] = partial(sorted, days)
        return SourceTables(self.spark, self.root, self.fmt, given, listings)

    def in_session(self, session: SparkSession) -> "SourceTables":
        """The same tables read through another session of the same application.

        Given DataFrames get there as global temporary views, which all sessions share.
        """
        shared, moved = self.spark.conf.get("spark.sql.globalTempDatabase"), {}
        for name, df in self._given.items():
            view = f"{name}_{uuid.uuid4().hex}"
            df.createGlobalTempView(view)
            moved[name] = session.table(f"{shared}.{view}")
        return SourceTables(session, self.root, self.fmt, moved, self._listings)

    def register_views(self, names=None) -> None:
        """Expose the tables under their own names to SQL in this session."""
        for name in names or INPUTS:
            self.table(name).createOrReplaceTempView(name)


def read_with_schema(spark: SparkSession, path: str, schema: StructType,
                     fmt: str = "parquet") -> DataFrame:
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        df = reader.parquet(path)
    elif fmt == "orc":
        df = reader.orc(path)
    else:
        df = reader.format(fmt).load(path)
    # Keep the declared column order whatever the file layout.
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_csv_table(spark: SparkSession, path: str, schema: StructType,
                   header: bool = True) -> DataFrame:
    """Read a CSV file with a declared schema (multi-line safe, doubled quotes, UTF-8)."""
    return (spark.read.schema(schema).option("header", header).option("multiLine", True)
            .option("escape", '"')
            .option("encoding", "UTF-8").csv(path))


def read_jdbc(spark: SparkSession, url: str, query: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read the rows of a query from a relational database.

    The filter travels inside ``query`` so the database applies it; with a numeric
    ``partition_column`` the read is split over ``num_partitions`` connections.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("dbtable", f"({query}) q")
                  .option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", num_partitions))
    else:
        reader = reader.option("query", query)
    return reader.load()
