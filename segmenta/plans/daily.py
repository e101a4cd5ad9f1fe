"""The three daily jobs: dictionary, custom audience members, profiles.

Profiles feed back into audiences with a two-day lag: members of D-1 come from
profiles of D-2, and profiles of D include members of D-1. Two drivers of that
loop live here:

``DailyModel``     computes any day's dictionary, members and profiles as
                   DataFrames straight from the inputs, following the loop back
                   only as far as it can change the result.
``DailyPipeline``  the production jobs: each reads what earlier jobs wrote to a
                   ``Warehouse`` and replaces one day partition, so a day can be
                   rerun and a backfill can resume after a stop.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.functions.days import check_day, day_range, shift
from segmenta.functions.joins import released_lookups, sized_broadcast
from segmenta.operators import dictionary as dic
from segmenta.operators import profiles as prof
from segmenta.operators import rules
from segmenta.plans.kept_sources import KeptSources
from segmenta.session import scratch_path
from segmenta.sources import fs
from segmenta.sources.catalog_store import CatalogStore
from segmenta.sources.schemas import DEVICE_SOURCES, MEMBERS, PROFILES
from segmenta.sources.tables import SourceTables
from segmenta.sources.warehouse import Warehouse

#: From this many days on, splitting device tables by day once is cheaper than reading them whole every day.
DAYS_WORTH_A_COPY = 3


def rule_codes(sources: SourceTables) -> DataFrame:
    """Distinct codes of active rules in both rule tables (``custom_segment``)."""
    return (rules.active_rules(sources.list_rules).select("custom_segment")
            .unionByName(rules.active_rules(sources.query_rules).select("custom_segment"))
            .distinct())


def first_source_day(sources: SourceTables) -> str | None:
    """Earliest day of any daily source; no profile exists before it."""
    listed = {name: sources.days(name) for name in DEVICE_SOURCES}
    found = [days[0] for days in listed.values() if days]
    read = [sources.table(name).select(F.min("day").alias("d")) for name, days in listed.items() if days is None]
    if read:
        found.append(reduce(lambda a, b: a.unionByName(b), read).agg(F.min("d")).first()[0])
    return min((day for day in found if day), default=None)


def newest_category_day(sources: SourceTables, day: str) -> str | None:
    """The taxonomy snapshot that the dictionary of ``day`` is built from."""
    return sources.newest_days(["category_info"], day)["category_info"]


class DailyModel:
    """Dictionary, members and profiles of any day, computed from the inputs.

    ``custom_entries`` adds one exposed dictionary entry per active rule code, as
    the daily run does, so audiences reach profiles. Without it the dictionary
    is exactly what the dictionary job builds and rule codes pass the whitelist
    only if some code table holds them.

    The loop is followed lazily: profiles of D need members of D-1 only when some
    active rule code is exposed on D (a check over a few hundred codes), and
    members of D-1 need profiles of D-2. Profiles used one level down are
    checkpointed to the shared checkpoint folder to keep plans short.
    """

    def __init__(self, spark: SparkSession, sources: SourceTables, custom_entries: bool = False,
                 id_mode: str = "default", category_day: str | None = None):
        self.spark = spark
        self.sources = sources
        self.custom_entries = custom_entries
        self.id_mode = id_mode
        self.category_day = category_day
        self._dictionaries: dict[str, DataFrame] = {}
        self._profiles: dict[str, DataFrame] = {}
        self._members: dict[str, DataFrame] = {}
        self._first_day: str | None = None
        self._first_day_known = False
        self._rule_session: SparkSession | None = None

    # ---- inputs shared by all days ----------------------------------------
    @property
    def first_day(self) -> str | None:
        if not self._first_day_known:
            self._first_day = first_source_day(self.sources)
            self._first_day_known = True
        return self._first_day

    @property
    def rule_session(self) -> SparkSession:
        if self._rule_session is None:
            self._rule_session = rules.rule_session(self.spark, self.sources)
        return self._rule_session

    # ---- the three tables ----------------------------------------------------
    def dictionary(self, day: str) -> DataFrame:
        """The dictionary of ``day`` (persisted: it is read by several joins)."""
        check_day(day)
        if day not in self._dictionaries:
            s = self.sources
            extra = [dic.custom_entries(rule_codes(s))] if self.custom_entries else None
            built = dic.build_dictionary(self.spark, s.target_segments, s.category_info,
                                         s.admin_codes, s.brand_codes, day,
                                         category_day=self.category_day or newest_category_day(s, day), extra=extra)
            self._dictionaries[day] = built.persist(StorageLevel.MEMORY_AND_DISK)
        return self._dictionaries[day]

    def members(self, run_day: str) -> DataFrame:
        """Members of ``run_day - 1``: list rules over profiles of D-2, plus query rules."""
        check_day(run_day)
        if run_day not in self._members:
            profiles = self._profiles_for_rules(shift(run_day, -2))
            listed = rules.match_list_rules(profiles, self.sources.list_rules, run_day)
            queried = rules.run_query_rules(self.spark, self.sources, self.sources.query_rules,
                                            run_day, session=self.rule_session)
            self._members[run_day] = rules.union_members(listed, queried)
        return self._members[run_day]

    def profiles(self, day: str) -> DataFrame:
        """Profiles of ``day``, as the profile job builds them."""
        check_day(day)
        if day not in self._profiles:
            dictionary = self.dictionary(day)
            members = self.members_for_profiles(day)
            self._profiles[day] = prof.build_profiles(self.sources, dictionary, members, day,
                                                      self.id_mode)
        return self._profiles[day]

    # ---- the loop ----------------------------------------------------------------
    def exposed_rule_codes(self, dictionary: DataFrame) -> DataFrame:
        """Active rule codes that the dictionary exposes (a few hundred rows at most)."""
        # Both sides are small; adaptive execution picks the join from their real sizes.
        return rule_codes(self.sources).join(
            dic.exposed_codes(dictionary).withColumnRenamed("segment", "custom_segment"),
            "custom_segment", "left_semi")

    def members_for_profiles(self, day: str) -> DataFrame:
        """Members of D-1, or none when no active rule code is exposed on ``day``.

        Members only contribute rule codes, and the whitelist keeps exposed codes
        only, so when no rule code is exposed the result cannot depend on them.
        """
        exposed = self.exposed_rule_codes(self.dictionary(day))
        if exposed.isEmpty():
            return self.spark.createDataFrame([], MEMBERS)
        members = self.members(day)
        return members.join(sized_broadcast(exposed), "custom_segment", "left_semi")

    def _profiles_for_rules(self, day: str) -> DataFrame:
        # The loop ends before the first source day: no profile exists there.
        if self.first_day is None or day < self.first_day:
            return self.spark.createDataFrame([], PROFILES)
        profiles = self.profiles(day)
        if day in self._members:
            # These profiles followed the loop themselves: cut the lineage before reuse.
            profiles = profiles.checkpoint(eager=True)
            self._profiles[day] = profiles
        return profiles


class DailyPipeline:
    """The daily jobs over a ``Warehouse`` or ``CatalogStore``; each replaces one day partition.

    ``category_names`` (``lv4_code``, ``segment``) replaces category names in every dictionary.
    With ``kept_sources``, profiles are built from snapshot sources kept in bucketed tables.
    """

    def __init__(self, spark: SparkSession, sources: SourceTables, warehouse: Warehouse | CatalogStore,
                 id_mode: str = "default", category_names: DataFrame | None = None,
                 kept_sources: KeptSources | None = None):
        self.spark = spark
        self.sources = sources
        self.warehouse = warehouse
        self.kept_sources = kept_sources
        self.id_mode = id_mode
        self.category_names = category_names
        self._rule_session: SparkSession | None = None
        self._rules = None
        self._custom: DataFrame | None = None

    @property
    def rule_session(self) -> SparkSession:
        if self._rule_session is None:
            self._rule_session = rules.rule_session(self.spark, self.sources)
        return self._rule_session

    # Rules apply from every day of the rule tables, so what is derived from them
    # is computed once per pipeline and reused for every day it runs.
    def _rule_inputs(self):
        if self._rules is None:
            self._rules = (rules.list_rule_codes(self.sources.list_rules),
                           rules.active_query_rules(self.sources.query_rules))
        return self._rules

    def custom_entries(self) -> DataFrame:
        """Exposed dictionary entries of the active rule codes (persisted once)."""
        if self._custom is None:
            self._custom = dic.custom_entries(rule_codes(self.sources)).persist(
                StorageLevel.MEMORY_AND_DISK)
        return self._custom

    def build_dictionary(self, day: str, custom_entries: bool = False,
                         category_day: str | None = None) -> DataFrame:
        """Write the dictionary of ``day`` and return it as stored."""
        self.warehouse.write_day(self.new_dictionary(day, custom_entries, category_day), "dictionary", day)
        return self.warehouse.read_day("dictionary", day)

    def new_dictionary(self, day: str, custom_entries: bool = False,
                       category_day: str | None = None) -> DataFrame:
        """The dictionary of ``day``, not written yet."""
        s = self.sources
        extra = [self.custom_entries()] if custom_entries else None
        return dic.build_dictionary(self.spark, s.target_segments, s.category_info, s.admin_codes,
                                    s.brand_codes, day, extra=extra,
                                    category_day=category_day or newest_category_day(s, day),
                                    overrides=self.category_names)

    def build_custom_members(self, run_day: str) -> DataFrame:
        """Write the members of D-1 from stored profiles of D-2 and the active rules."""
        label = shift(check_day(run_day), -1)
        self.warehouse.write_day(self.new_members(run_day), "members", label)
        return self.warehouse.read_day("members", label)

    def active_queries(self) -> list[tuple[str, str]]:
        """Code and text of the active stored queries."""
        return self._rule_inputs()[1]

    def new_members(self, run_day: str) -> DataFrame:
        """The members of D-1, not written yet."""
        profiles = self.warehouse.read_day("profiles", shift(run_day, -2))
        listed = rules.match_list_rules(profiles, self.sources.list_rules, run_day,
                                        codes=self._rule_inputs()[0])
        queried = rules.run_query_rules(self.spark, self.sources, self.sources.query_rules,
                                        run_day, session=self.rule_session,
                                        queries=self.active_queries())
        return rules.union_members(listed, queried)

    def build_profiles(self, day: str) -> DataFrame:
        """Write the profiles of ``day`` from the stored dictionary of D and members of D-1."""
        check_day(day)
        if not self.warehouse.has_day("dictionary", day):
            self.build_dictionary(day)
        self.warehouse.write_day(self.new_profiles(day), "profiles", day)
        return self.warehouse.read_day("profiles", day)

    def new_profiles(self, day: str) -> DataFrame:
        """The profiles of ``day``, not written yet."""
        dictionary = self.warehouse.read_day("dictionary", day)
        members = self.warehouse.read_day("members", shift(day, -1))
        if self.kept_sources is not None:
            return self.kept_sources.profiles(self.sources, dictionary, members, day, self.id_mode)
        return prof.build_profiles(self.sources, dictionary, members, day, self.id_mode)

    def build_member_lists(self, run_day: str) -> DataFrame:
        """Write each device's audience codes of D-1 as one list (Parquet, day D-1)."""
        label = shift(check_day(run_day), -1)
        members = self.warehouse.read_day("members", label)
        self.warehouse.write_day(rules.merge_audiences(members), "member_lists", label)
        return self.warehouse.read_day("member_lists", label)

    def run_day(self, day: str) -> DataFrame:
        """Dictionary (with rule codes), members of D-1, then profiles of D, in order."""
        check_day(day)
        self._rule_inputs()  # kept for all days, so not among the lookups freed with this one
        self.warehouse.mark_started(day)
        with released_lookups():
            self.build_dictionary(day, custom_entries=True)
            self.build_custom_members(day)
            result = self.build_profiles(day)
        self.warehouse.mark_done(day)
        return result

    def backfill(self, first: str, last: str) -> DataFrame:
        """Run every day from ``first`` to ``last`` ascending, resuming after a stop.

        Days already done are skipped up to the first one that is not; from there
        on every day is rerun, since later days read what earlier days wrote.
        """
        days = day_range(check_day(first), check_day(last))
        start = next((i for i, d in enumerate(days) if not self.warehouse.is_done(d)), len(days))
        with self._sources_by_day(len(days) - start):
            for day in days[start:]:
                self.run_day(day)
        return self.profiles_between(first, last)

    @contextmanager
    def _sources_by_day(self, days: int) -> Iterator[None]:
        """Read device tables from a copy partitioned by day while ``days`` days run, if that pays."""
        before = self.sources, self._rule_session
        if days >= DAYS_WORTH_A_COPY:
            self.sources = self.sources.split_by_day(scratch_path(self.spark, "by-day"), DEVICE_SOURCES)
            self._rule_session = None
        try:
            yield
        finally:
            # Days that run later must see rows that arrive later.
            self.sources, self._rule_session = before

    def profiles_between(self, first: str, last: str) -> DataFrame:
        stored = self.warehouse.read("profiles")
        return stored.where((F.col("day") >= first) & (F.col("day") <= last))

    def export_dictionary(self, day: str, path: str) -> str:
        """Write the stored dictionary of ``day`` as one UTF-8 CSV file with a header.

        ``path`` must not exist yet. NULL becomes an empty field. Returns the path
        of the CSV file.
        """
        rows = self.warehouse.read_day("dictionary", day).select(*dic.DICTIONARY_COLUMNS)
        # The CSV writer trims values by default; names keep their spaces.
        (rows.coalesce(1).write.mode("errorifexists").option("header", True)
         .option("encoding", "UTF-8").option("escape", '"').option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(path))
        return fs.files_with_suffix(self.spark, path, ".csv")[0]
