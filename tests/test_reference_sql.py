"""Each job against its reference SQL (DuckDB) over the sf0.01 tables."""

from __future__ import annotations

import pytest

from segmenta.functions.days import shift
from segmenta.operators import reference_sql
from segmenta.plans import jobs

from shared import assert_same_rows, data_dir, duck

RUN, EVENT, ACTIVITY, SNAP = jobs.RUN_DAY, jobs.EVENT_DAY, jobs.ACTIVITY_DAY, jobs.SNAPSHOT_DAY

CASES = {
    "target_entries": (jobs.target_entries, "target_entries", {}),
    "category_entries": (jobs.category_entries, "category_entries", {"snapshot_day": SNAP}),
    "region_entries": (jobs.region_entries, "region_entries", {}),
    "brand_entries": (jobs.brand_entries, "brand_entries", {}),
    "build_dictionary": (jobs.build_dictionary, "build_dictionary", {"day": RUN}),
    "dictionary_conflicts": (jobs.dictionary_conflicts, "dictionary_conflicts", {"day": RUN}),
    "category_level_entries": (jobs.category_level_entries, "category_level_entries",
                               {"snapshot_day": SNAP}),
    "parse_segment_names": (jobs.parse_segment_names, "parse_segment_names", {}),
    "segment_families": (jobs.segment_families, "segment_families", {}),
    "dictionary_diff": (jobs.dictionary_diff, "dictionary_diff",
                        {"before": jobs.DIFF_FROM, "after": jobs.DIFF_TO}),
    "export_dictionary": (jobs.export_dictionary, "export_dictionary", {"day": RUN}),
    "search_segments": (jobs.search_segments, "search_segments", {"day": RUN}),
    "classify_ids": (jobs.classify_ids_default, "classify_ids", {}),
    "classify_ids_cased": (jobs.classify_ids_cased, "classify_ids_cased", {}),
    "classify_ids_charset": (jobs.classify_ids_charset, "classify_ids_charset", {}),
    "platform_id_type": (jobs.platform_id_types, "platform_id_type", {}),
    "id_quality_report": (jobs.id_quality_report, "id_quality_report", {}),
    "activity_segments": (jobs.activity_segments, "activity_segments",
                          {"day": RUN, "prev_day": shift(RUN, -1)}),
    "persona_segments": (jobs.persona_segments, "persona_segments", {"day": RUN}),
    "location_segments": (jobs.location_segments, "location_segments", {"day": RUN}),
    "predicted_segments": (jobs.predicted_segments, "predicted_segments", {"day": RUN}),
    "carrier_segments": (jobs.carrier_segments, "carrier_segments", {"day": RUN}),
    "latest_snapshots": (jobs.latest_snapshots, "latest_snapshots", {"day": RUN}),
    "active_rules": (jobs.active_rules, "active_rules", {}),
    "validate_list_rules": (jobs.validate_list_rules, "validate_list_rules", {"day": RUN}),
    "stored_rule_catalog": (jobs.stored_rule_catalog, "stored_rule_catalog", {}),
    "high_value_buyers": (jobs.high_value_buyers, "high_value_buyers", {"day": EVENT}),
    "repeat_buyers": (jobs.repeat_buyers, "repeat_buyers", {"day": EVENT}),
    "repeat_buyers_lookback": (jobs.repeat_buyers_lookback, "repeat_buyers_lookback",
                               {"day": EVENT, "first_day": shift(EVENT, -6)}),
    "purchase_daily_summary": (jobs.purchase_daily_summary, "purchase_daily_summary", {}),
    "heavy_devices": (jobs.heavy_devices, "heavy_devices", {"day": EVENT}),
    "late_events_report": (jobs.late_events_report, "late_events_report", {}),
    "ingest_retargeting_events": (jobs.ingest_retargeting_events, "ingest_retargeting_events", {}),
    "category_affinity": (jobs.category_affinity, "category_affinity",
                          {"day": ACTIVITY, "snapshot_day": SNAP}),
    "brand_reach": (jobs.brand_reach, "brand_reach", {"day": ACTIVITY}),
    "stream_events_ingest": (jobs.stream_events_ingest, "ingest_retargeting_events", {}),
    "stream_high_value_buyers": (jobs.stream_high_value_buyers, "stream_high_value_buyers", {}),
    "stream_repeat_buyers": (jobs.stream_repeat_buyers, "stream_repeat_buyers", {}),
    "stream_purchase_summary": (jobs.stream_purchase_summary, "purchase_daily_summary", {}),
}


@pytest.fixture(scope="module")
def duck_odd():
    return duck(data_dir("odd"))


def _profiles_without_custom_sql(day: str) -> str:
    # Valid only when no active rule code is exposed, which the test checks first.
    parts = [reference_sql("activity_segments", day=day, prev_day=shift(day, -1)),
             reference_sql("persona_segments", day=day),
             reference_sql("location_segments", day=day),
             reference_sql("predicted_segments", day=day),
             reference_sql("carrier_segments", day=day)]
    pairs = " UNION ".join(f"SELECT scode, segment FROM ({p}) s{i}" for i, p in enumerate(parts))
    classify = reference_sql("classify_ids").replace(
        reference_sql("device_ids"), "SELECT DISTINCT scode FROM kept")
    return f"""
        WITH pairs AS ({pairs}),
        exposed AS (SELECT DISTINCT new_code FROM ({reference_sql("dictionary", day=day)}) d
                    WHERE exposure = 'yes'),
        kept AS (SELECT * FROM pairs WHERE scode IS NOT NULL AND NOT starts_with(scode, 'CID')
                 AND segment IS NOT NULL AND segment <> ''
                 AND segment IN (SELECT new_code FROM exposed)),
        typed AS ({classify})
        SELECT kept.scode, list_sort(list(DISTINCT kept.segment)) AS segment_list,
               '{day}' AS day, typed.scode_type
        FROM kept JOIN typed USING (scode)
        WHERE typed.scode_type IN ('idfa', 'adid')
        GROUP BY kept.scode, typed.scode_type
    """


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profiles_match_composed_sql(spark, scale):
    from segmenta.plans.daily import DailyModel
    from segmenta.sources.tables import SourceTables

    model = DailyModel(spark, SourceTables(spark, data_dir(scale)))
    assert model.exposed_rule_codes(model.dictionary(RUN)).isEmpty()
    assert_same_rows(model.profiles(RUN), duck(data_dir(scale)), _profiles_without_custom_sql(RUN))
