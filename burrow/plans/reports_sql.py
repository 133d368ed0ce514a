"""What several reports return, as SQL (DuckDB dialect) over the stored tables."""

from __future__ import annotations

from burrow.functions.outcomes import BOROUGHS, FAILED_LABELS, MONITORING_LABELS, PASSED_LABELS, TREATED_LABELS
from burrow.plans.gold_sql import CLASS_COUNTS, MONTHLY_TRENDS_SQL, in_list

CLASSIFY_RESULTS_SQL = f"""
SELECT socrata_id,
  CASE WHEN result IN {in_list(PASSED_LABELS)} THEN 'passed' WHEN result IN {in_list(FAILED_LABELS)} THEN 'failed'
       WHEN result IN {in_list(TREATED_LABELS)} THEN 'treated' WHEN result IN {in_list(MONITORING_LABELS)} THEN 'monitoring'
  END AS result_class
FROM inspections
"""

CLASS_COUNTS_BY_NTA_SQL = f"""
SELECT nta, total_inspections AS total, passed, failed, treated, monitoring
FROM (SELECT nta, {CLASS_COUNTS} FROM inspections GROUP BY nta)
"""

BOROUGH_VALUE_AUDIT_SQL = f"""
SELECT borough, count(*) AS rows FROM inspections
WHERE borough IS NOT NULL AND borough NOT IN {in_list(BOROUGHS)} GROUP BY borough
"""

ZIP_BOROUGH_CONFLICTS_SQL = """
SELECT zip_code, list_sort(list(DISTINCT borough)) AS boroughs, count(*) AS rows
FROM inspections WHERE zip_code IS NOT NULL AND borough IS NOT NULL
GROUP BY zip_code HAVING count(DISTINCT borough) >= 2
"""

_SILVER_COLUMNS = ["id", "socrata_id", "inspection_type", "borough", "zip_code", "inspection_date", "result",
                   "approved_date", "latitude", "longitude", "nta", "community_board", "created_at", "updated_at"]

SILVER_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) AS total_rows FROM inspections"
    for c in _SILVER_COLUMNS)

READ_SILVER_TYPED_SQL = f"SELECT {', '.join(_SILVER_COLUMNS)} FROM inspections"

PROCESS_FILES_ONCE_SQL = """
SELECT file_path, landed_at FROM landed_files
WHERE file_path NOT IN (SELECT file_path FROM processed_files)
"""

BOROUGH_MONTH_YOY_SQL = f"""
WITH m AS ({MONTHLY_TRENDS_SQL.replace('ORDER BY year DESC NULLS FIRST, month DESC NULLS FIRST, borough', '')}),
p AS (SELECT borough, year, month, total_inspections, failed * 100.0 / total_inspections AS fail_pct,
             lag(year) OVER (PARTITION BY borough, month ORDER BY year) AS py,
             lag(failed * 100.0 / total_inspections) OVER (PARTITION BY borough, month ORDER BY year) AS pp
      FROM m WHERE year IS NOT NULL)
SELECT borough, year, month, total_inspections, fail_pct,
       CASE WHEN py = year - 1 THEN pp END AS fail_pct_year_before,
       CASE WHEN py = year - 1 THEN fail_pct - pp END AS change_pct_points
FROM p
"""
