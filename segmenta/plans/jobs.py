"""Ready-to-run jobs over a folder of input tables.

Each function takes ``(spark, source_dir)`` and returns the job's result as a
DataFrame; jobs that write tables do so under a fresh folder in the shared
checkpoint folder (``spark.checkpoint.dir``) and return what they wrote. Run
days default to the example days below; pass others as keyword arguments.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.functions.days import day_range, shift
from segmenta.functions.ids import classify_ids, platform_id_type
from segmenta.operators import campaigns
from segmenta.operators import dictionary as dic
from segmenta.operators import profiles as prof
from segmenta.operators import purchases as pur
from segmenta.operators import reports as rep
from segmenta.operators import rules
from segmenta.plans.daily import DailyModel, DailyPipeline
from segmenta.session import scratch_path
from segmenta.sources.schemas import DEVICE_SOURCES, INPUTS
from segmenta.sources.tables import SourceTables
from segmenta.sources.warehouse import Warehouse

# Example days: the daily run day, the event day of purchase reports, the
# profile day of audience matching, the activity day and taxonomy snapshot of
# the activity reports, and the example backfill range.
RUN_DAY = "20240315"
EVENT_DAY = "20240315"
PROFILE_DAY = "20240313"
ACTIVITY_DAY = "20240314"
SNAPSHOT_DAY = "20240311"
BACKFILL_FIRST, BACKFILL_LAST = "20240303", "20240321"
DIFF_FROM, DIFF_TO = "20240305", "20240315"

# Example keyword rule and stored query rule.
EXAMPLE_RULE_CODE = "c9001"
EXAMPLE_WORDS = ["Nova", "Zeta"]
EXAMPLE_WAY = "or"
EXAMPLE_NESTED = {
    "n1": ("and", ("or", "Quanta", "dune"), ("not", "Sola")),
    "n2": ("not", ("or", "Quanta", "dune", "Sola")),
    "n3": ("or", ("and", "Quanta", ("not", ("or", "Dune", "Sola"))), ("and", "onyx", "dune")),
}
EXAMPLE_QUERY_CODE = "q9001"
EXAMPLE_QUERY = ("select distinct deviceid as scode from retargeting_events "
                 "where event_name = 'purchase' and day = '%s'")


def _sources(spark: SparkSession, source_dir: str) -> SourceTables:
    return SourceTables(spark, source_dir)


def _model(spark, source_dir, **kw) -> DailyModel:
    return DailyModel(spark, _sources(spark, source_dir), **kw)


def _pipeline(spark, source_dir, purpose: str) -> DailyPipeline:
    return DailyPipeline(spark, _sources(spark, source_dir),
                         Warehouse(spark, scratch_path(spark, purpose)))


def _device_ids(s: SourceTables) -> DataFrame:
    frames = [s.table(name).select(F.col(col).alias("scode")) for name, col in DEVICE_SOURCES.items()]
    return prof.stack(frames).distinct()


# ---- dictionary ------------------------------------------------------------------

def target_entries(spark, source_dir):
    """Dictionary entries of the target segment codes (propensity families hidden)."""
    return dic.target_entries(_sources(spark, source_dir).target_segments)


def category_entries(spark, source_dir, snapshot_day=SNAPSHOT_DAY):
    """Dictionary entries of the level-4 categories of one taxonomy snapshot."""
    return dic.category_entries(_sources(spark, source_dir).category_info, snapshot_day)


def region_entries(spark, source_dir):
    """Home and work dictionary entries of every region."""
    return dic.region_entries(_sources(spark, source_dir).admin_codes)


def brand_entries(spark, source_dir):
    """Ready-made brand dictionary entries."""
    return dic.brand_entries(_sources(spark, source_dir).brand_codes)


def carrier_entries(spark, source_dir):
    """The four carrier dictionary entries."""
    return dic.carrier_entries(spark)


def build_dictionary(spark, source_dir, day=RUN_DAY):
    """Dictionary job: write the unified dictionary of ``day`` and return it."""
    return _pipeline(spark, source_dir, "dictionary").build_dictionary(day)


def dictionary_conflicts(spark, source_dir, day=RUN_DAY):
    """Codes held by more than one dictionary entry of ``day``."""
    return dic.dictionary_conflicts(_model(spark, source_dir).dictionary(day))


def category_level_entries(spark, source_dir, snapshot_day=SNAPSHOT_DAY):
    """Dictionary entries for every level of the taxonomy snapshot."""
    return dic.category_level_entries(_sources(spark, source_dir).category_info, snapshot_day)


def parse_segment_names(spark, source_dir):
    """Family, leaf and keyword parts of propensity segment names."""
    return dic.parse_segment_names(_sources(spark, source_dir).target_segments)


def segment_families(spark, source_dir):
    """Distinct segment families, test families left out."""
    return dic.segment_families(_sources(spark, source_dir).target_segments)


def dictionary_diff(spark, source_dir, before=DIFF_FROM, after=DIFF_TO):
    """Entries added, removed or changed between the dictionaries of two days."""
    model = _model(spark, source_dir)
    return dic.dictionary_diff(model.dictionary(before), model.dictionary(after))


def export_dictionary(spark, source_dir, day=RUN_DAY):
    """Write the dictionary of ``day`` as one CSV file; returns its rows."""
    pipe = _pipeline(spark, source_dir, "export")
    pipe.build_dictionary(day)
    pipe.export_dictionary(day, scratch_path(spark, "dictionary-csv"))
    return pipe.warehouse.read_day("dictionary", day).select(*dic.DICTIONARY_COLUMNS)


# ---- ids -------------------------------------------------------------------------

def classify_ids_default(spark, source_dir):
    """Every device id with its type by the daily jobs' rule."""
    return _device_ids(_sources(spark, source_dir)).select(
        "scode", classify_ids("scode", "default").alias("scode_type"))


def classify_ids_cased(spark, source_dir):
    """Every device id with its type by the rule that needs a cased letter."""
    return _device_ids(_sources(spark, source_dir)).select(
        "scode", classify_ids("scode", "cased").alias("scode_type"))


def classify_ids_charset(spark, source_dir):
    """Every device id with its type by the character-set rule."""
    return _device_ids(_sources(spark, source_dir)).select(
        "scode", classify_ids("scode", "charset").alias("scode_type"))


def platform_id_types(spark, source_dir):
    """Every event platform value with the id type it implies."""
    events = _sources(spark, source_dir).retargeting_events
    return events.select("platform").distinct().select(
        "platform", platform_id_type("platform").alias("id_type"))


def id_quality_report(spark, source_dir):
    """Ids and rows per id class in each daily source table."""
    s = _sources(spark, source_dir)
    return rep.id_quality_report({name: (s.table(name), col) for name, col in DEVICE_SOURCES.items()})


# ---- profile sources ---------------------------------------------------------------

def activity_segments(spark, source_dir, day=RUN_DAY):
    """Exposed codes of each device's activity on D-1."""
    model = _model(spark, source_dir)
    return prof.activity_segments(model.sources.user_activity, model.dictionary(day), day)


def persona_segments(spark, source_dir, day=RUN_DAY):
    """Persona codes per device from the newest snapshot."""
    return prof.persona_segments(_sources(spark, source_dir).persona_count, day)


def location_segments(spark, source_dir, day=RUN_DAY):
    """Home and work region codes per device from the newest snapshot."""
    return prof.location_segments(_sources(spark, source_dir).geo_locations, day)


def predicted_segments(spark, source_dir, day=RUN_DAY):
    """Predicted target codes per device from the newest snapshot."""
    return prof.predicted_segments(_sources(spark, source_dir).predict_segments, day)


def carrier_segments(spark, source_dir, day=RUN_DAY):
    """Carrier code per device from the newest snapshot."""
    model = _model(spark, source_dir)
    return prof.carrier_segments(model.sources.prediction_carrier, model.dictionary(day), day)


def custom_segments(spark, source_dir, day=RUN_DAY):
    """Custom audience codes per device from the members of D-1."""
    return prof.custom_segments(_model(spark, source_dir).members(day))


def _all_pairs(model: DailyModel, day: str) -> dict[str, DataFrame]:
    """Pairs of every source; repeated ones go when the pairs are grouped."""
    return prof.source_pairs(model.sources, model.dictionary(day), model.members(day), day,
                             distinct=False)


def merge_segments(spark, source_dir, day=RUN_DAY):
    """All six sources merged into one code list per device, before the whitelist."""
    model = _model(spark, source_dir)
    return prof.merge_segments(_all_pairs(model, day).values())


def restrict_to_dictionary(spark, source_dir, day=RUN_DAY):
    """Device-code pairs whose code the dictionary of ``day`` exposes."""
    model = _model(spark, source_dir)
    pairs = prof.clean_pairs(prof.stack(_all_pairs(model, day).values()))
    return prof.restrict_to_dictionary(pairs, model.dictionary(day)).distinct()


def segment_counts_by_source(spark, source_dir, day=RUN_DAY):
    """Distinct codes per device and source."""
    model = _model(spark, source_dir)
    return prof.segment_counts_by_source(_all_pairs(model, day))


def unknown_code_rates(spark, source_dir, day=RUN_DAY):
    """Share of each source's device-code pairs the exposed dictionary lacks."""
    model = _model(spark, source_dir)
    return prof.unknown_code_rates(model.sources, model.dictionary(day), model.members(day), day)


def latest_snapshots(spark, source_dir, day=RUN_DAY):
    """Snapshot day, rows and age of each daily source for a run on ``day``."""
    s = _sources(spark, source_dir)
    names = ["user_activity", "persona_count", "geo_locations", "predict_segments",
             "prediction_carrier", "category_info"]
    return rep.latest_snapshots(spark, {n: s.table(n) for n in names}, day)


# ---- daily jobs --------------------------------------------------------------------

def build_profiles(spark, source_dir, day=RUN_DAY):
    """Profile job of ``day``: writes the members of D-1 it reads, then the profiles."""
    pipe = _pipeline(spark, source_dir, "profiles")
    model = DailyModel(spark, pipe.sources)
    # Members whose codes the dictionary hides can't reach a profile.
    pipe.warehouse.write_day(model.members_for_profiles(day), "members", shift(day, -1))
    return pipe.build_profiles(day)


def build_custom_members(spark, source_dir, day=RUN_DAY):
    """Members job of ``day``: writes the profiles of D-2 it reads, then the members."""
    pipe = _pipeline(spark, source_dir, "members")
    model = DailyModel(spark, pipe.sources)
    pipe.warehouse.write_day(model.profiles(shift(day, -2)), "profiles", shift(day, -2))
    return pipe.build_custom_members(day)


def build_member_lists(spark, source_dir, day=RUN_DAY):
    """Member-list job: each device's audience codes of D-1 as one list."""
    pipe = _pipeline(spark, source_dir, "member-lists")
    model = DailyModel(spark, pipe.sources)
    pipe.warehouse.write_day(model.members(day), "members", shift(day, -1))
    return pipe.build_member_lists(day)


def run_day(spark, source_dir, day=RUN_DAY):
    """The three daily jobs for ``day`` on a store that holds the profiles of D-2.

    The profiles of D-2 are written first, as the profile job builds them, so
    list rules have the profiles they read; then dictionary, members and
    profiles of ``day`` run in order.
    """
    pipe = _pipeline(spark, source_dir, "run-day")
    model = DailyModel(spark, pipe.sources)
    pipe.warehouse.write_day(model.profiles(shift(day, -2)), "profiles", shift(day, -2))
    return pipe.run_day(day)


def backfill_days(spark, source_dir, first=BACKFILL_FIRST, last=BACKFILL_LAST):
    """Run every day of a range in order, resuming after a stop; returns the profiles."""
    return _pipeline(spark, source_dir, "backfill").backfill(first, last)


def run_days_from_catalog(spark, source_dir, first="20240313", last="20240315", tables=None):
    """Run a range of days on catalog tables, the results kept as catalog tables too.

    ``tables`` maps source names to catalog tables; by default the files of ``source_dir`` are
    declared as tables of a new database, which also takes the results.
    """
    from segmenta.sources.catalog_store import CatalogStore, catalog_sources

    database = f"segmenta_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch_path(spark, 'catalog')}'")
    if tables is None:
        files = _sources(spark, source_dir)
        tables = {name: f"{database}.source_{name}" for name in INPUTS}
        for name, table in tables.items():
            spark.catalog.createTable(table, files.path(name), source=files.fmt)
    pipe = DailyPipeline(spark, catalog_sources(spark, tables), CatalogStore(spark, database))
    return pipe.backfill(first, last)


def refresh_profiles(spark, source_dir, day=RUN_DAY, buckets=16):
    """Run D-1 and D with snapshot sources kept in bucketed tables; the profiles of D.

    Only sources that have changed since D-1 are grouped by device again.
    """
    from segmenta.plans.kept_sources import KeptSources

    database, folder = f"segmenta_{uuid.uuid4().hex[:12]}", scratch_path(spark, "kept")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{folder}'")
    pipe = _pipeline(spark, source_dir, "refresh")
    pipe.kept_sources = KeptSources(spark, database, folder, buckets)
    pipe.backfill(shift(day, -1), day)
    return pipe.warehouse.read_day("profiles", day)


def profile_history(spark, source_dir, first="20240309", last="20240315"):
    """From which day to which day each device held each segment, over a range of days."""
    from segmenta.operators import history

    pipe = _pipeline(spark, source_dir, "history")
    pipe.backfill(first, last)
    for day in day_range(first, last):
        history.add_day(pipe.warehouse, pipe.warehouse.read_day("profiles", day), day)
    return history.profile_history(pipe.warehouse)


def erase_devices(spark, source_dir, day=RUN_DAY, ids=None):
    """Write all tables without the devices in ``ids``: by default those that confirmed no list of segments."""
    from segmenta.plans.erasure import erase_devices as erase

    s = _sources(spark, source_dir)
    confirmed = s.table("confirmed_segments")
    tables = {name: (s.table(name), column) for name, column in DEVICE_SOURCES.items()}
    tables |= {"confirmed_segments": (confirmed, "scode"), "members": (build_custom_members(spark, source_dir, day), "scode"),
               "profiles": (build_profiles(spark, source_dir, day), "scode")}
    ids = confirmed.where("target_segments is null").select("scode") if ids is None else ids
    return erase(tables, ids, scratch_path(spark, "erased"))


# ---- rules -------------------------------------------------------------------------

def active_rules(spark, source_dir):
    """Stored list rules in use, from every day."""
    return rules.active_rules(_sources(spark, source_dir).list_rules)


def search_segments(spark, source_dir, words=None, way=EXAMPLE_WAY, day=RUN_DAY):
    """Dictionary codes whose description or name contains the words."""
    model = _model(spark, source_dir)
    return rules.search_segments(model.dictionary(day), words or EXAMPLE_WORDS, way)


def match_list_rules(spark, source_dir, day=RUN_DAY):
    """Members of D-1 from the profiles of D-2 and the active list rules."""
    model = _model(spark, source_dir)
    return rules.match_list_rules(model.profiles(shift(day, -2)), model.sources.list_rules, day)


def match_nested_rules(spark, source_dir, day=RUN_DAY, nested=None):
    """Profiles for which rules with nested and, or and not are true."""
    from segmenta.operators.nested_rules import match_nested_rules as match

    model = _model(spark, source_dir)
    return match(model.profiles(day), model.dictionary(day), nested or EXAMPLE_NESTED)


def suggest_segments(spark, source_dir, words=None, limit=1, day=RUN_DAY):
    """Dictionary codes for misspelt search words."""
    from segmenta.operators.suggestions import suggest_segments as suggest

    return suggest(_model(spark, source_dir).dictionary(day), words or ["Quenta", "Dunne"], limit)


def match_any(spark, source_dir, profile_day=PROFILE_DAY):
    """Device and rule pairs sharing any code, signs ignored."""
    model = _model(spark, source_dir)
    return rules.match_any(model.profiles(profile_day), model.sources.list_rules)


def run_query_rules(spark, source_dir, day=RUN_DAY):
    """Members of D-1 from the active stored queries bound to D-2."""
    s = _sources(spark, source_dir)
    return rules.run_query_rules(spark, s, s.query_rules, day)


def merge_audiences(spark, source_dir, day=RUN_DAY):
    """Each device's audience codes of D-1 collected into one list."""
    return rules.merge_audiences(_model(spark, source_dir).members(day))


def audience_sizes(spark, source_dir, day=RUN_DAY):
    """Rows, devices and devices per id type of each audience of D-1."""
    return rules.audience_sizes(_model(spark, source_dir).members(day))


def validate_list_rules(spark, source_dir, day=RUN_DAY):
    """Stored list rules that cannot work as intended, with the problem."""
    model = _model(spark, source_dir)
    return rules.validate_list_rules(model.sources.list_rules, model.dictionary(day))


def validate_query_rules(spark, source_dir, day=RUN_DAY):
    """Stored query rules that fail, lack ``scode`` or return nothing."""
    s = _sources(spark, source_dir)
    return rules.validate_query_rules(spark, s, s.query_rules, day)


def stored_rule_catalog(spark, source_dir):
    """Newest state of every audience code across both rule tables."""
    s = _sources(spark, source_dir)
    return rules.stored_rule_catalog(s.list_rules, s.query_rules)


def register_list_rule(spark, source_dir, code=EXAMPLE_RULE_CODE, words=None, way=EXAMPLE_WAY,
                       sign=None, day=RUN_DAY):
    """Store a keyword rule in a copy of the rule table; returns the stored row."""
    from segmenta.plans.rulebook import RuleBook

    s = _sources(spark, source_dir)
    book = RuleBook.seeded(spark, s, Warehouse(spark, scratch_path(spark, "rules")))
    model = DailyModel(spark, s)
    return book.register_list_rule(model.dictionary(day), code, words or EXAMPLE_WORDS, way,
                                   sign or way, day)


def register_query_rule(spark, source_dir, code=EXAMPLE_QUERY_CODE, query=EXAMPLE_QUERY,
                        day=RUN_DAY):
    """Check and store a query rule in a copy of the rule table; returns the row."""
    from segmenta.plans.rulebook import RuleBook

    s = _sources(spark, source_dir)
    book = RuleBook.seeded(spark, s, Warehouse(spark, scratch_path(spark, "rules")))
    return book.register_query_rule(code, query, day)


# ---- purchases and events -------------------------------------------------------------

def high_value_buyers(spark, source_dir, day=EVENT_DAY):
    """Purchases of ``day`` priced strictly between ten and ninety million."""
    return pur.high_value_buyers(_sources(spark, source_dir).retargeting_events, day) \
        .select("scode", "price")


def high_value_preview(spark, source_dir, day=EVENT_DAY):
    """High-value purchases with the platform's id type, most expensive first."""
    return pur.high_value_preview(_sources(spark, source_dir).retargeting_events, day)


def repeat_buyers(spark, source_dir, day=EVENT_DAY):
    """Devices with at least three valid purchase rows on ``day``."""
    return pur.repeat_buyers(_sources(spark, source_dir).retargeting_events, day)


def repeat_buyers_lookback(spark, source_dir, day=EVENT_DAY):
    """Devices with at least three valid purchase rows in the week to ``day``."""
    return pur.repeat_buyers_lookback(_sources(spark, source_dir).retargeting_events, day)


def purchase_daily_summary(spark, source_dir):
    """Purchases, buyers, revenue and priced events per day and platform."""
    return pur.purchase_daily_summary(_sources(spark, source_dir).retargeting_events)


def shopping_visits(spark, source_dir):
    """The visits of each device, with views, carts, purchases and revenue."""
    return pur.shopping_visits(_sources(spark, source_dir).retargeting_events)


def heavy_devices(spark, source_dir, day=EVENT_DAY, factor=100.0):
    """Devices with far more events than the mean on ``day``."""
    return pur.heavy_devices(_sources(spark, source_dir).retargeting_events, day, factor)


def late_events_report(spark, source_dir):
    """Events per partition day and lag behind their event time."""
    return pur.late_events_report(_sources(spark, source_dir).retargeting_events)


def ingest_retargeting_events(spark, source_dir):
    """Load the events into a clean day-partitioned table with a quarantine."""
    from segmenta.plans.events import ingest_events

    s = _sources(spark, source_dir)
    return ingest_events(spark, s.retargeting_events, Warehouse(spark, scratch_path(spark, "events")))


# ---- reports over profiles and members ---------------------------------------------------

def segment_reach(spark, source_dir, day=RUN_DAY):
    """Profiles holding each segment on ``day``, by id type."""
    model = _model(spark, source_dir)
    return rep.segment_reach(model.profiles(day), model.dictionary(day))


def reach_by_source_table(spark, source_dir, day=RUN_DAY):
    """Devices and device-code pairs per dictionary source table."""
    model = _model(spark, source_dir)
    return rep.reach_by_source_table(model.profiles(day), model.dictionary(day))


def profile_size_distribution(spark, source_dir, day=RUN_DAY):
    """Profiles of each size on ``day``, by id type."""
    return rep.profile_size_distribution(_model(spark, source_dir).profiles(day))


def profile_changes(spark, source_dir, day=RUN_DAY):
    """Segments each device gained or lost from D-1 to D."""
    model = _model(spark, source_dir)
    return rep.profile_changes(model.profiles(shift(day, -1)), model.profiles(day))


def audience_churn(spark, source_dir, day=RUN_DAY):
    """Devices entering, leaving and staying in each audience between two days."""
    model = _model(spark, source_dir)
    return rep.audience_churn(model.members(shift(day, -1)), model.members(day))


def category_affinity(spark, source_dir, day=ACTIVITY_DAY, snapshot_day=SNAPSHOT_DAY):
    """Devices and activity per taxonomy code at every level."""
    s = _sources(spark, source_dir)
    return rep.category_affinity(s.user_activity, s.category_info, day, snapshot_day)


def brand_reach(spark, source_dir, day=ACTIVITY_DAY):
    """Devices and summed values per brand key on ``day``."""
    s = _sources(spark, source_dir)
    return rep.brand_reach(s.user_activity, s.brand_codes, day)


def buyer_segment_profile(spark, source_dir, day=RUN_DAY):
    """Segments of high-value buyers against all profiles."""
    model = _model(spark, source_dir)
    buyers = pur.high_value_buyers(model.sources.retargeting_events, shift(day, -1))
    return rep.buyer_segment_profile(model.profiles(day), buyers)


# ---- campaigns ------------------------------------------------------------------------------

def rfm_scores(spark, source_dir, day="20240321"):
    """Recency, frequency and spending scores of every buyer up to ``day``."""
    return campaigns.rfm_scores(_sources(spark, source_dir).retargeting_events, day)


def audience_conversion(spark, source_dir, day=RUN_DAY):
    """What each audience built on ``day`` views, puts in carts and buys in the week after."""
    model = _model(spark, source_dir)
    return campaigns.audience_conversion(model.members(day), model.sources.retargeting_events, day)


def reach_plan(spark, source_dir, day=RUN_DAY, most=20):
    """The segments that together reach the most profiles of ``day``, one after another."""
    return campaigns.reach_plan(_model(spark, source_dir).profiles(day), most)


def preview_list_rule(spark, source_dir, words=None, way=EXAMPLE_WAY, sign=None, day=RUN_DAY):
    """Codes and devices that a keyword rule and each of its words would reach."""
    model = _model(spark, source_dir)
    return campaigns.preview_list_rule(model.profiles(day), model.dictionary(day),
                                       words or EXAMPLE_WORDS, way, sign)


def check_snapshots(spark, source_dir, day="20240319", share=0.5):
    """Source days up to ``day`` that look as if they are still being written."""
    s = _sources(spark, source_dir)
    snapshots = {name: (s.table(name), col) for name, col in DEVICE_SOURCES.items()
                 if name != "retargeting_events"}
    return campaigns.check_snapshots(snapshots, day, share)


# ---- pairs, sketches and models ---------------------------------------------------------

def segment_cooccurrence(spark, source_dir, day=RUN_DAY, min_devices=50):
    """Segment pairs held together by many profiles, with lift."""
    from segmenta.operators.cooccurrence import segment_cooccurrence as cooccurrence

    return cooccurrence(_model(spark, source_dir).profiles(day), min_devices)


def audience_overlap(spark, source_dir, day=RUN_DAY):
    """Shared devices and Jaccard similarity of overlapping audiences."""
    from segmenta.operators.cooccurrence import audience_overlap as overlap

    return overlap(_model(spark, source_dir).members(day))


def approx_segment_reach(spark, source_dir, day=RUN_DAY):
    """Estimated devices per segment (HyperLogLog)."""
    from segmenta.operators import sketches

    return sketches.approx_segment_reach(_model(spark, source_dir).profiles(day))


def approx_audience_sizes(spark, source_dir, day=RUN_DAY):
    """Estimated devices per audience (HyperLogLog)."""
    from segmenta.operators import sketches

    return sketches.approx_audience_sizes(_model(spark, source_dir).members(day))


def approx_profile_size_quantiles(spark, source_dir, day=RUN_DAY):
    """Approximate profile size quantiles per id type."""
    from segmenta.operators import sketches

    return sketches.approx_profile_size_quantiles(_model(spark, source_dir).profiles(day))


def approx_daily_buyers(spark, source_dir):
    """Estimated purchasing devices per day (HyperLogLog)."""
    from segmenta.operators import sketches

    return sketches.approx_daily_buyers(_sources(spark, source_dir).retargeting_events)


def estimate_campaign_reach(spark, source_dir, day=RUN_DAY, campaigns=None):
    """Estimated devices of each campaign, from the stored summaries of the audiences of D-1.

    By default every audience has a campaign, which leaves out all others that stored queries define.
    """
    from segmenta.operators import sketches

    pipe = _pipeline(spark, source_dir, "campaigns")
    label = shift(day, -1)
    pipe.warehouse.write_day(sketches.audience_summaries(_model(spark, source_dir).members(day)), "audience_summaries", label)
    summaries = pipe.warehouse.read_day("audience_summaries", label)
    if campaigns is None:
        # Audience codes are as few as the stored rules.
        codes = [r.custom_segment for r in summaries.select("custom_segment").collect()]
        rows = [(c, [c], [q for q in codes if q.startswith("q") and q != c]) for c in codes]
        campaigns = spark.createDataFrame(rows, "campaign string, included array<string>, excluded array<string>")
    return sketches.estimate_campaign_reach(summaries, campaigns)


def lookalike_audience(spark, source_dir, day=RUN_DAY, audience=None, expansion=1.0):
    """Expand an audience of D-1 (default: the largest) over the profiles of D-2.

    Members of D-1 were matched on the profiles of D-2, so those are the profiles
    that describe them.
    """
    from segmenta.operators.modeling import lookalike_audience as lookalike

    model = _model(spark, source_dir)
    members = model.members(day)
    if audience is None:
        sizes = rules.audience_sizes(members).orderBy(F.col("devices").desc(), "custom_segment")
        top = sizes.select("custom_segment").first()
        if top is None:
            return spark.createDataFrame([], "custom_segment string, scode string, scode_type "
                                             "string, score double, origin string")
        audience = top[0]
    return lookalike(model.profiles(shift(day, -2)), members, audience, expansion)


def predict_target_segments(spark, source_dir, day=RUN_DAY, top_k=3):
    """Most likely target codes per device from persona codes and activity."""
    from segmenta.operators.modeling import predict_target_segments as predict

    s = _sources(spark, source_dir)
    return predict(s.user_activity, s.persona_count, s.predict_segments, day, top_k)


# ---- streaming ---------------------------------------------------------------------------

def _received(spark, source_dir, purpose) -> DataFrame:
    """Stream the event table into a fresh log; returns the logged rows."""
    from segmenta.streaming.events import EventLog

    log = EventLog(spark, scratch_path(spark, purpose))
    log.receive(_sources(spark, source_dir).path("retargeting_events"))
    return log.rows()


def stream_events_ingest(spark, source_dir):
    """Stream the events; returns the clean table."""
    from segmenta.streaming import events as st

    return st.clean_table(_received(spark, source_dir, "stream-ingest"))


def _counted(spark, source_dir, purpose):
    """Stream the event table into fresh counts of buyers; returns the counts."""
    from segmenta.streaming.buyers import BuyerCounts

    counts = BuyerCounts(spark, scratch_path(spark, purpose))
    counts.receive(_sources(spark, source_dir).path("retargeting_events"))
    return counts


def stream_high_value_buyers(spark, source_dir):
    """Stream the events; returns high-value buyers per day, from counts in stream state."""
    return _counted(spark, source_dir, "stream-high-value").high_value_buyers()


def stream_repeat_buyers(spark, source_dir):
    """Stream the events; returns devices with three or more purchases on a day, from counts in stream state."""
    return _counted(spark, source_dir, "stream-repeat").repeat_buyers()


def stream_purchase_summary(spark, source_dir):
    """Stream the events; returns daily purchase totals per platform."""
    from segmenta.streaming import events as st

    return st.purchase_summary(_received(spark, source_dir, "stream-summary"))


def stream_abandoned_carts(spark, source_dir):
    """Stream the events; returns carts that no purchase followed within a day."""
    return campaigns.abandoned_carts(_received(spark, source_dir, "stream-carts"))
