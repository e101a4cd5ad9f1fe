"""A folder of day-partitioned output tables.

Layout: ``<root>/<table>/day=<yyyyMMdd>/[scode_type=<type>/]part-*``. Every write
replaces one whole day folder (a static overwrite, so sub-partitions a rerun no
longer produces disappear too) and Spark's ``_SUCCESS`` marker tells a complete
day from a half-written one. Rerunning a day therefore leaves exactly one copy,
and a failed job leaves other days untouched.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from segmenta.sources import catalog, fs
from segmenta.sources.schemas import DICTIONARY, LIST_RULES, MEMBER_LISTS, MEMBERS, PROFILES, \
    QUERY_RULES, CLEAN_EVENTS, SPANS, AUDIENCE_SUMMARIES

TABLES = {
    "dictionary": (DICTIONARY, None),
    "members": (MEMBERS, "scode_type"),
    "profiles": (PROFILES, "scode_type"),
    "member_lists": (MEMBER_LISTS, None),
    "list_rules": (LIST_RULES, None),
    "query_rules": (QUERY_RULES, None),
    "events": (CLEAN_EVENTS, None),
    "open_spans": (SPANS, None),
    "closed_spans": (SPANS, None),
    "audience_summaries": (AUDIENCE_SUMMARIES, None),
}

# Their days are swapped in whole by ``swap_day``, or come from a ``partitionBy("day")`` write,
# which leaves no marker in the day folders; a folder that exists is complete.
SWAPPED = ("list_rules", "query_rules")


class Warehouse:
    """Day-partitioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def day_path(self, table: str, day: str) -> str:
        return f"{self.table_path(table)}/day={day}"

    def schema(self, table: str) -> StructType:
        return TABLES[table][0]

    def write_day(self, df: DataFrame, table: str, day: str) -> None:
        """Replace the whole ``day`` partition of ``table`` with the rows of ``df``."""
        schema, sub = TABLES[table]
        cols = [f.name for f in schema.fields if f.name != "day"]
        writer = (df.select(*cols).write.mode("overwrite").format(self.fmt)
                  .option("partitionOverwriteMode", "static"))
        if sub:
            writer = writer.partitionBy(sub)
        writer.save(self.day_path(table, day))

    def swap_day(self, df: DataFrame, table: str, day: str) -> None:
        """Replace a day of a small table without ever deleting the old one.

        The new rows are written aside and renamed into place; the old folder stays under a
        hidden name, from which ``restore_day`` brings it back if a run stopped in between.
        """
        path, tag = self.day_path(table, day), f"{time.time_ns():020}"
        new = f"{self.table_path(table)}/_new-{day}-{tag}"
        cols = [f.name for f in self.schema(table).fields if f.name != "day"]
        df.select(*cols).write.format(self.fmt).save(new)
        if fs.exists(self.spark, path):
            fs.rename(self.spark, path, f"{self.table_path(table)}/_old-{day}-{tag}")
        fs.rename(self.spark, new, path)

    def restore_day(self, table: str, day: str) -> None:
        """Undo a ``swap_day`` that stopped after it had moved the old day away."""
        if not fs.exists(self.spark, self.day_path(table, day)):
            old = [n for n in fs.list_names(self.spark, self.table_path(table))
                   if n.startswith(f"_old-{day}-")]
            if old:
                fs.rename(self.spark, f"{self.table_path(table)}/{max(old)}", self.day_path(table, day))

    def has_day(self, table: str, day: str) -> bool:
        path = self.day_path(table, day)
        return fs.exists(self.spark, path if table in SWAPPED else f"{path}/_SUCCESS")

    def days(self, table: str) -> list[str]:
        names = fs.list_names(self.spark, self.table_path(table))
        return sorted(n.split("=", 1)[1] for n in names if n.startswith("day=")
                      and self.has_day(table, n.split("=", 1)[1]))

    def read_day(self, table: str, day: str) -> DataFrame:
        """Rows of one complete day (empty, with the schema, when the day is missing)."""
        schema = self.schema(table)
        if not self.has_day(table, day):
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).format(self.fmt)
                .option("basePath", self.table_path(table)).load(self.day_path(table, day))
                .select(*[f.name for f in schema.fields]))

    def read(self, table: str) -> DataFrame:
        """All complete days of a table."""
        days = self.days(table)
        schema = self.schema(table)
        if not days:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).format(self.fmt)
                .option("basePath", self.table_path(table))
                .load([self.day_path(table, d) for d in days])
                .select(*[f.name for f in schema.fields]))

    def publish(self, prefix: str = "") -> list[str]:
        """Declare every table of the store in the catalog and make its days visible.

        Tables are external (their location is this store), named ``prefix + table``.
        Returns the table names.
        """
        names = []
        for table, (schema, sub) in TABLES.items():
            if not fs.exists(self.spark, self.table_path(table)):
                continue
            name = f"{prefix}{table}"
            parts = ["day"] + ([sub] if sub else [])
            catalog.ensure_table(self.spark, name, schema, parts, self.table_path(table), self.fmt)
            catalog.register_partitions(self.spark, name)
            names.append(name)
        return names

    # ---- run markers for resumable backfills -------------------------------
    # A day is done when its "done" marker is newer than its "started" marker;
    # markers are overwritten, never deleted.
    def _marker(self, day: str, state: str) -> str:
        return f"{self.root}/_runs/{day}.{state}"

    def mark_started(self, day: str) -> None:
        fs.touch(self.spark, self._marker(day, "started"))

    def mark_done(self, day: str) -> None:
        fs.touch(self.spark, self._marker(day, "done"))

    def is_done(self, day: str) -> bool:
        done = fs.mtime(self.spark, self._marker(day, "done"))
        started = fs.mtime(self.spark, self._marker(day, "started"))
        return done is not None and (started is None or done >= started)
