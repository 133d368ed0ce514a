"""What the gold jobs return, as SQL (DuckDB dialect) over the stored tables.

Rates are rounded half away from zero in whole numbers: round(100 n / d, 2) =
floor((20000 n + d) / (2 d)) / 100.
"""

from __future__ import annotations

from burrow.functions.outcomes import BOROUGHS, FAILED_LABELS, MONITORING_LABELS, PASSED_LABELS, TREATED_LABELS


def in_list(labels: list[str]) -> str:
    return "(" + ", ".join("'" + x.replace("'", "''") + "'" for x in labels) + ")"


def _rate(n: str, d: str = "total_inspections") -> str:
    return f"CAST(((20000 * {n} + {d}) // (2 * {d})) / 100.0 AS DECIMAL(5,2))"


CLASS_COUNTS = f"""count(*) AS total_inspections,
    count(*) FILTER (WHERE result IN {in_list(PASSED_LABELS)}) AS passed,
    count(*) FILTER (WHERE result IN {in_list(FAILED_LABELS)}) AS failed,
    count(*) FILTER (WHERE result IN {in_list(TREATED_LABELS)}) AS treated,
    count(*) FILTER (WHERE result IN {in_list(MONITORING_LABELS)}) AS monitoring"""

_OUTCOMES = f"""total_inspections, passed, {_rate('passed')} AS pass_rate, failed, {_rate('failed')} AS fail_rate,
  treated, {_rate('treated')} AS treated_rate, monitoring, {_rate('monitoring')} AS monitoring_rate"""

BOROUGH_SUMMARY_SQL = f"""
WITH g AS (
  SELECT borough, {CLASS_COUNTS}, max(inspection_date) AS last_inspection_date
  FROM inspections WHERE borough IS NOT NULL GROUP BY borough)
SELECT borough, {_OUTCOMES}, last_inspection_date FROM g
"""

MONTHLY_TRENDS_SQL = f"""
WITH g AS (
  SELECT CAST(year(inspection_date) AS INTEGER) AS year, CAST(month(inspection_date) AS INTEGER) AS month,
         borough, {CLASS_COUNTS}
  FROM inspections WHERE borough IS NOT NULL GROUP BY ALL)
SELECT year, month, borough, {_OUTCOMES} FROM g
ORDER BY year DESC NULLS FIRST, month DESC NULLS FIRST, borough
"""

ZIPCODE_HOTSPOTS_SQL = f"""
WITH g AS (
  SELECT zip_code, borough, count(*) AS total_inspections,
    count(*) FILTER (WHERE result IN {in_list(FAILED_LABELS)}) AS failed,
    count(*) FILTER (WHERE result IN {in_list(TREATED_LABELS)}) AS treated
  FROM inspections WHERE zip_code IS NOT NULL AND borough IS NOT NULL GROUP BY ALL)
SELECT zip_code, borough, total_inspections, failed, {_rate('failed')} AS fail_rate,
       treated, {_rate('treated')} AS treated_rate, {_rate('(treated + 2 * failed)')} AS infestation_score
FROM g
"""

QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'gold_borough_prior' AS table_name, '{c}' AS column_name, 'not_null' AS check_name, "
     f"count(*) FILTER (WHERE {c} IS NULL) AS failures FROM gold_borough_prior"
     for c in ["borough", "total_inspections", "passed", "pass_rate", "failed", "fail_rate", "treated",
               "treated_rate", "monitoring", "monitoring_rate", "last_inspection_date"]]
    + ["SELECT 'gold_borough_prior', 'borough', 'unique', count(*) FROM "
       "(SELECT borough FROM gold_borough_prior WHERE borough IS NOT NULL GROUP BY borough HAVING count(*) > 1)"]
    + [f"SELECT 'gold_monthly_prior', '{c}', 'not_null', count(*) FILTER (WHERE {c} IS NULL) FROM gold_monthly_prior"
       for c in ["inspection_year", "inspection_month", "borough", "total_inspections", "passed", "pass_rate",
                 "failed", "fail_rate", "treated", "treated_rate", "monitoring", "monitoring_rate"]]
    + [f"SELECT 'gold_hotspots_prior', '{c}', 'not_null', count(*) FILTER (WHERE {c} IS NULL) FROM gold_hotspots_prior"
       for c in ["zip_code", "borough", "total_inspections", "failed", "fail_rate", "treated", "treated_rate",
                 "infestation_score"]]
    + [f"SELECT 'gold_hotspots_prior', 'borough', 'accepted_values', count(DISTINCT borough) FROM gold_hotspots_prior "
       f"WHERE borough IS NOT NULL AND borough NOT IN {in_list(BOROUGHS)}"])

QUALITY_REPORT_SQL = f"SELECT *, failures = 0 AS passed FROM ({QUALITY_REPORT_SQL})"

ENFORCE_CONSTRAINTS_SQL = f"""
WITH m AS ({MONTHLY_TRENDS_SQL.replace('ORDER BY year DESC NULLS FIRST, month DESC NULLS FIRST, borough', '')})
SELECT year, month, borough, 'null_key' AS violation, total_inspections FROM m
WHERE year IS NULL OR month IS NULL OR borough IS NULL
UNION ALL
SELECT year, month, borough, 'duplicate_key', total_inspections FROM m
WHERE year IS NOT NULL AND month IS NOT NULL AND borough IS NOT NULL
  AND (year, month, borough) IN (SELECT (year, month, borough) FROM m GROUP BY ALL HAVING count(*) > 1)
"""

GOLD_CHANGE_REPORT_SQL = f"""
WITH n AS ({ZIPCODE_HOTSPOTS_SQL})
SELECT coalesce(o.zip_code, n.zip_code) AS zip_code, coalesce(o.borough, n.borough) AS borough,
  CASE WHEN o.zip_code IS NULL THEN 'new' WHEN n.zip_code IS NULL THEN 'vanished'
       WHEN o.total_inspections = n.total_inspections AND o.failed = n.failed AND o.treated = n.treated THEN 'same'
       ELSE 'changed' END AS status,
  o.infestation_score AS old_score, n.infestation_score AS new_score
FROM gold_hotspots_prior o FULL OUTER JOIN n ON o.zip_code = n.zip_code AND o.borough = n.borough
"""

_RUN_TS = "TIMESTAMP '2027-01-10 00:00:00'"


def _upsert_sql(prior: str, new_sql: str, keys: list[str], measures: list[str]) -> str:
    on = " AND ".join(f"p.{k} = n.{k}" for k in keys)
    key_cols = ", ".join(f"coalesce(p.{k}, n.{k}) AS {k}" for k in keys)
    meas = ", ".join(f"CASE WHEN n.{keys[0]} IS NOT NULL THEN n.{m} ELSE p.{m} END AS {m}" for m in measures)
    order = ", ".join(f"n.{k}" for k in keys)
    return f"""
WITH n AS ({new_sql}),
j AS (SELECT p.id AS pid, p.refreshed_at AS p_ref, {key_cols}, {meas},
             n.{keys[0]} IS NOT NULL AS in_new,
             CASE WHEN p.id IS NULL THEN row_number() OVER (PARTITION BY p.id IS NULL ORDER BY {order}) END AS k
      FROM {prior} p FULL OUTER JOIN n ON {on})
SELECT coalesce(pid, (SELECT max(id) FROM {prior}) + k) AS id, {', '.join(keys)}, {', '.join(measures)},
       CASE WHEN in_new THEN {_RUN_TS} ELSE p_ref END AS refreshed_at
FROM j
"""


_B_MEASURES = ["total_inspections", "passed", "pass_rate", "failed", "fail_rate", "treated", "treated_rate",
               "monitoring", "monitoring_rate"]

_MONTHLY_NEW = (MONTHLY_TRENDS_SQL.replace("ORDER BY year DESC NULLS FIRST, month DESC NULLS FIRST, borough", "")
                .replace("SELECT year, month, borough,", "SELECT year AS inspection_year, month AS inspection_month, borough,"))

_MONTHLY_NEW = f"SELECT * FROM ({_MONTHLY_NEW}) WHERE inspection_year IS NOT NULL AND inspection_month IS NOT NULL"

UPSERT_BOROUGH_SUMMARY_SQL = _upsert_sql("gold_borough_prior", BOROUGH_SUMMARY_SQL, ["borough"],
                                         _B_MEASURES + ["last_inspection_date"])

UPSERT_MONTHLY_TRENDS_SQL = _upsert_sql("gold_monthly_prior", _MONTHLY_NEW,
                                        ["inspection_year", "inspection_month", "borough"], _B_MEASURES)

UPSERT_ZIPCODE_HOTSPOTS_SQL = _upsert_sql("gold_hotspots_prior", ZIPCODE_HOTSPOTS_SQL, ["zip_code", "borough"],
                                          ["total_inspections", "failed", "fail_rate", "treated", "treated_rate",
                                           "infestation_score"])


def _report_sql(name: str, prior: str, new_sql: str, keys: list[str], aside: str = "0") -> str:
    on = " AND ".join(f"p.{k} = n.{k}" for k in keys)
    return f"""
SELECT '{name}' AS table_name,
  count(*) FILTER (WHERE p.{keys[0]} IS NULL) AS inserted,
  count(*) FILTER (WHERE p.{keys[0]} IS NOT NULL AND n.{keys[0]} IS NOT NULL) AS updated,
  count(*) FILTER (WHERE n.{keys[0]} IS NULL) AS kept,
  count(*) AS rows_after, ({aside}) AS set_aside
FROM {prior} p FULL OUTER JOIN ({new_sql}) n ON {on}
"""


GOLD_UPSERT_REFRESH_SQL = "\nUNION ALL\n".join([
    _report_sql("borough_rodent_summary", "gold_borough_prior", BOROUGH_SUMMARY_SQL, ["borough"]),
    _report_sql("monthly_inspection_trends", "gold_monthly_prior", _MONTHLY_NEW,
                ["inspection_year", "inspection_month", "borough"],
                "SELECT count(*) FROM (SELECT DISTINCT borough FROM inspections "
                "WHERE borough IS NOT NULL AND inspection_date IS NULL)"),
    _report_sql("zipcode_hotspots", "gold_hotspots_prior", ZIPCODE_HOTSPOTS_SQL, ["zip_code", "borough"]),
])

_MONTHLY_UNORDERED = MONTHLY_TRENDS_SQL.replace("ORDER BY year DESC NULLS FIRST, month DESC NULLS FIRST, borough", "")

GOLD_FULL_REBUILD_AND_TEST_SQL = (
    QUALITY_REPORT_SQL
    .replace("gold_borough_prior", "borough_rodent_summary").replace("gold_monthly_prior", "monthly_inspection_trends")
    .replace("gold_hotspots_prior", "zipcode_hotspots")
    .replace("'inspection_year'", "'year'").replace("'inspection_month'", "'month'")
    .replace("inspection_year IS NULL", "year IS NULL").replace("inspection_month IS NULL", "month IS NULL"))

GOLD_FULL_REBUILD_AND_TEST_SQL = f"""
WITH borough_rodent_summary AS ({BOROUGH_SUMMARY_SQL}),
monthly_inspection_trends AS ({_MONTHLY_UNORDERED}),
zipcode_hotspots AS ({ZIPCODE_HOTSPOTS_SQL})
{GOLD_FULL_REBUILD_AND_TEST_SQL}
"""
