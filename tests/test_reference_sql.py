"""Each job with a reference SQL statement returns the same rows as DuckDB running it."""

import pytest

from burrow.plans import extract, extract_sql, gold, gold_sql, reports, reports_sql
from tests.compare import assert_same, duck

JOBS = {
    "gold_borough_summary": (gold.gold_borough_summary, gold_sql.BOROUGH_SUMMARY_SQL),
    "gold_monthly_trends": (gold.gold_monthly_trends, gold_sql.MONTHLY_TRENDS_SQL),
    "gold_zipcode_hotspots": (gold.gold_zipcode_hotspots, gold_sql.ZIPCODE_HOTSPOTS_SQL),
    "classify_results": (reports.classify_results, reports_sql.CLASSIFY_RESULTS_SQL),
    "class_counts_by_key": (reports.class_counts_by_key, reports_sql.CLASS_COUNTS_BY_NTA_SQL),
    "borough_value_audit": (reports.borough_value_audit, reports_sql.BOROUGH_VALUE_AUDIT_SQL),
    "zip_borough_conflicts": (reports.zip_borough_conflicts, reports_sql.ZIP_BOROUGH_CONFLICTS_SQL),
    "silver_null_profile": (reports.silver_null_profile, reports_sql.SILVER_NULL_PROFILE_SQL),
    "read_silver_typed": (reports.read_silver_typed, reports_sql.READ_SILVER_TYPED_SQL),
    "process_files_once": (reports.process_files_once, reports_sql.PROCESS_FILES_ONCE_SQL),
    "incremental_extract": (extract.incremental_extract, extract_sql.INCREMENTAL_EXTRACT_SQL),
    "keyset_page": (extract.keyset_page, extract_sql.KEYSET_PAGE_SQL),
    "assign_batches": (extract.assign_batches, extract_sql.ASSIGN_BATCHES_SQL),
    "high_water_mark": (extract.high_water_mark, extract_sql.HIGH_WATER_MARK_SQL),
    "lookback_extract": (extract.lookback_extract, extract_sql.LOOKBACK_EXTRACT_SQL),
    "read_cursor": (extract.read_cursor, extract_sql.READ_CURSOR_SQL),
    "events_incremental_extract": (extract.events_incremental_extract, extract_sql.EVENTS_INCREMENTAL_EXTRACT_SQL),
    "events_assign_batches": (extract.events_assign_batches, extract_sql.EVENTS_ASSIGN_BATCHES_SQL),
    "strip_strings": (extract.strip_strings, extract_sql.STRIP_STRINGS_SQL),
    "clean_zip": (extract.clean_zip, extract_sql.CLEAN_ZIP_SQL),
    "clean_coordinates": (extract.clean_coordinates, extract_sql.CLEAN_COORDINATES_SQL),
    "quality_report": (gold.quality_report, gold_sql.QUALITY_REPORT_SQL),
    "enforce_constraints": (gold.enforce_constraints, gold_sql.ENFORCE_CONSTRAINTS_SQL),
    "gold_change_report": (gold.gold_change_report, gold_sql.GOLD_CHANGE_REPORT_SQL),
    "upsert_borough_summary": (gold.upsert_borough_summary, gold_sql.UPSERT_BOROUGH_SUMMARY_SQL),
    "upsert_monthly_trends": (gold.upsert_monthly_trends, gold_sql.UPSERT_MONTHLY_TRENDS_SQL),
    "upsert_zipcode_hotspots": (gold.upsert_zipcode_hotspots, gold_sql.UPSERT_ZIPCODE_HOTSPOTS_SQL),
    "gold_upsert_refresh": (gold.gold_upsert_refresh, gold_sql.GOLD_UPSERT_REFRESH_SQL),
    "gold_full_rebuild_and_test": (gold.gold_full_rebuild_and_test, gold_sql.GOLD_FULL_REBUILD_AND_TEST_SQL),
    "borough_month_yoy": (reports.borough_month_yoy, reports_sql.BOROUGH_MONTH_YOY_SQL),
    "parse_timestamps": (extract.parse_timestamps, extract_sql.PARSE_TIMESTAMPS_SQL),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, data_dir, name):
    job, sql = JOBS[name]
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_monthly_trend_order(spark, data_dir):
    rows = gold.gold_monthly_trends(spark, data_dir).collect()
    keys = [(r["year"] is None, r["year"] or 0, r["month"] is None, r["month"] or 0, r["borough"]) for r in rows]
    ordered = sorted(keys, key=lambda k: (not k[0], -k[1], not k[2], -k[3], k[4].encode("utf-8")))
    assert keys == ordered
