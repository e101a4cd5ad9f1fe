"""Profiles from snapshot sources that are kept grouped by device, in bucketed tables.

Most codes of a profile come from snapshots that stay the same for days. Grouping them by device
again every day shuffles the largest sources for nothing. Here the codes of each snapshot are kept
in a catalog table bucketed by device id. Spark knows how such tables are spread, so a day's build
shuffles only activity, custom members and new snapshots, and groups all sources where they lie.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.functions.joins import is_small
from segmenta.operators import profiles as prof

#: Sources that come as snapshots; the others are new every day.
SNAPSHOTS = ("persona", "location", "prediction", "carrier")
DEVICE = ("scode", "scode_type")


class KeptSources:
    """Snapshot sources in tables of one database, each written once for every different content.

    A table's name ends in a digest of the pairs it holds: valid ids with exposed codes. New rows, a
    corrected snapshot and a dictionary that exposes other codes all change the digest, so a table is
    never out of date. Tables no longer needed are left to the owner of the database.

    folder: where the tables' files go, each table in a folder of its own
    buckets: number of buckets, equal for all tables of a database; allow 100 to 200 MB for each
    """

    def __init__(self, spark: SparkSession, database: str, folder: str, buckets: int = 200):
        self.spark = spark
        self.database = database
        self.folder = folder.rstrip("/")
        self.buckets = buckets

    def _by_device(self, pairs: DataFrame) -> DataFrame:
        # Grouped before rows are spread over buckets, so a device with very many rows is one row by then.
        lists = pairs.groupBy(*DEVICE).agg(F.collect_set("segment").alias("segments"))
        return lists.repartition(self.buckets, "scode")

    def _names(self, sources: dict[str, DataFrame]) -> dict[str, str]:
        """Table name of each source, by what it holds: one pass over all of them, without a shuffle of rows."""
        tagged = prof.stack(pairs.select(F.lit(name).alias("source"), F.xxhash64("scode", "segment").cast("decimal(20,0)").alias("code"))
                            for name, pairs in sources.items())
        found = tagged.groupBy("source").agg(F.sha2(F.concat_ws(" ", F.count("*"), F.sum("code")), 256).alias("digest")).collect()
        digests = {row.source: row.digest[:24] for row in found}
        return {name: f"{self.database}.{name}_{digests.get(name, 'empty')}_{self.buckets}" for name in sources}

    def _kept(self, name: str, pairs: DataFrame) -> DataFrame:
        if not self.spark.catalog.tableExists(name):
            # A folder of its own, so that what a stopped run left behind is in nobody's way.
            (self._by_device(pairs).write.mode("ignore").format("parquet").option("path", f"{self.folder}/{uuid.uuid4().hex}")
             .bucketBy(self.buckets, "scode").sortBy("scode").saveAsTable(name))
        return self.spark.table(name)

    def profiles(self, sources, dictionary: DataFrame, members: DataFrame, day: str, id_mode: str = "default") -> DataFrame:
        """Profiles of ``day``, equal to those of ``operators.profiles.build_profiles``."""
        small = is_small(dictionary)
        pairs = {name: prof.profile_pairs(found, dictionary, id_mode, small)
                 for name, found in prof.source_pairs(sources, dictionary, members, day, small=small).items()}
        names = self._names({name: pairs[name] for name in SNAPSHOTS})
        kept = [self._kept(table, pairs[name]) for name, table in names.items()]
        fresh = self._by_device(prof.stack(found for name, found in pairs.items() if name not in SNAPSHOTS))
        merged = F.sort_array(F.array_distinct(F.flatten(F.collect_list("segments"))))
        return (prof.stack([*kept, fresh]).groupBy(*DEVICE).agg(merged.alias("segment_list"))
                .select("scode", "segment_list", F.lit(day).alias("day"), "scode_type"))
