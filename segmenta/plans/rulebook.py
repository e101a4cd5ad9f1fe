"""Stored audience rules: registering list rules and query rules.

Rule tables are day-partitioned; registering rule K on day D rewrites only
partition D: its other rows are kept, any earlier row of K on D is replaced, and
other days are untouched. The new content is written beside the old and swapped
in, so a failed write loses no rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.functions.days import check_day
from segmenta.operators import rules
from segmenta.sources.tables import SourceTables
from segmenta.sources.warehouse import Warehouse


class RuleBook:
    """The two rule tables kept in a ``Warehouse``."""

    def __init__(self, spark: SparkSession, sources: SourceTables, warehouse: Warehouse):
        self.spark = spark
        self.sources = sources
        self.warehouse = warehouse

    @classmethod
    def seeded(cls, spark: SparkSession, sources: SourceTables, warehouse: Warehouse) -> "RuleBook":
        """A rule book whose tables start as copies of the input rule tables."""
        for table in ("list_rules", "query_rules"):
            (sources.table(table).write.mode("errorifexists").partitionBy("day")
             .parquet(warehouse.table_path(table)))
        return cls(spark, sources, warehouse)

    def _store(self, table: str, row: DataFrame, code: str, day: str) -> DataFrame:
        self.warehouse.restore_day(table, day)
        kept = self.warehouse.read_day(table, day).where(F.col("custom_segment") != code)
        self.warehouse.swap_day(kept.unionByName(row.select(*kept.columns)), table, day)
        return (self.warehouse.read_day(table, day)
                .where((F.col("custom_segment") == code)))

    def register_list_rule(self, dictionary: DataFrame, code: str, words: list[str],
                           way: str, sign: str, day: str) -> DataFrame:
        """Search the dictionary for ``words`` and store the rule row; returns it."""
        if sign not in rules.VALID_SIGNS:
            raise ValueError(f"sign must be exactly 'and' or 'or', got {sign!r}")
        found = rules.search_segments(dictionary, words, way)
        row = rules.list_rule_row(self.spark, found, code, words, sign, check_day(day))
        return self._store("list_rules", row, code, day)

    def register_query_rule(self, code: str, query: str, day: str) -> DataFrame:
        """Check a stored query for ``day`` and store it with normalised placeholders."""
        text = rules.normalize_query(query)
        session = rules.rule_session(self.spark, self.sources)
        problem = rules.check_query(session, text, check_day(day))
        if problem in ("fails", "no_scode"):
            raise ValueError(f"query rule {code!r} rejected: {problem}")
        row = self.spark.createDataFrame([(code, rules.ACTIVE, text, day)],
                                         "custom_segment string, stat string, query string, "
                                         "day string")
        return self._store("query_rules", row, code, day)
