"""Plan shape of the read-only jobs: JVM-only expressions and pruned scans."""

import re

import pytest

from burrow.plans import extract, gold, models, reports, silver

READ_ONLY = {
    "classify_results": reports.classify_results,
    "class_counts_by_key": reports.class_counts_by_key,
    "borough_value_audit": reports.borough_value_audit,
    "zip_borough_conflicts": reports.zip_borough_conflicts,
    "approx_distinct_zips_by_borough": reports.approx_distinct_zips_by_borough,
    "hotspot_score_quantiles": reports.hotspot_score_quantiles,
    "silver_null_profile": reports.silver_null_profile,
    "scan_json_batches": reports.scan_json_batches,
    "landed_field_inventory": reports.landed_field_inventory,
    "bronze_partition_inventory": reports.bronze_partition_inventory,
    "enforce_constraints": gold.enforce_constraints,
    "gold_change_report": gold.gold_change_report,
    "quality_report": gold.quality_report,
    "incremental_extract": extract.incremental_extract,
    "keyset_page": extract.keyset_page,
    "lookback_extract": extract.lookback_extract,
    "late_rows_report": extract.late_rows_report,
    "cursor_history_audit": extract.cursor_history_audit,
    "clean_coordinates": extract.clean_coordinates,
    "parse_timestamps": extract.parse_timestamps,
    "validate_records": silver.validate_records,
    "clean_records": silver.clean_records,
    "failure_rate_forecast": models.failure_rate_forecast,
    "borough_month_yoy": reports.borough_month_yoy,
    "approval_delay_by_borough": reports.approval_delay_by_borough,
}

# An exchange onto one partition is allowed only after a partial aggregate (one row per
# task) or over a bounded table: the first page of the cursor (at most 1,000 rows).
BOUNDED_SINGLE_PARTITION = {"keyset_page"}


def unbounded_single_partition(plan: str) -> list[str]:
    lines = plan.split("\n")
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            if "partial_" not in child and "keys=[]" not in child:
                bad.append(child.strip())
    return bad


@pytest.mark.parametrize("name", sorted(READ_ONLY))
def test_no_python_and_no_unbounded_single_partition(spark, small_dir, name):
    plan = READ_ONLY[name](spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", plan)
    if name not in BOUNDED_SINGLE_PARTITION:
        assert unbounded_single_partition(plan) == []


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = reports.borough_value_audit(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<borough:string>" in plan
    plan = extract.lookback_extract(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(src_created_at" in plan
