"""What the extract and feed-cleaning jobs return, as SQL (DuckDB dialect) over the stored tables."""

from __future__ import annotations

_CURSOR = """cur1 AS (
  SELECT coalesce((SELECT last_created_at FROM ingest_cursor WHERE pipeline = 'inspection_feed'
                   ORDER BY updated_at DESC, last_created_at DESC, last_id DESC NULLS LAST LIMIT 1),
                  TIMESTAMP '1970-01-01 00:00:00') AS t,
         (SELECT last_id FROM ingest_cursor WHERE pipeline = 'inspection_feed'
          ORDER BY updated_at DESC, last_created_at DESC, last_id DESC NULLS LAST LIMIT 1) AS i)"""

_AFTER = "(f.src_created_at > c.t OR (c.i IS NOT NULL AND f.src_created_at = c.t AND f.src_id > c.i))"

INCREMENTAL_EXTRACT_SQL = f"""
WITH {_CURSOR}
SELECT f.src_id, f.src_created_at, f.src_updated_at FROM feed_rows f, cur1 c WHERE {_AFTER}
"""

KEYSET_PAGE_SQL = f"""
WITH {_CURSOR}
SELECT CAST(row_number() OVER (ORDER BY f.src_created_at, f.src_id) AS INTEGER) AS position, f.src_id, f.src_created_at
FROM feed_rows f, cur1 c WHERE {_AFTER}
ORDER BY f.src_created_at, f.src_id LIMIT 1000
"""

ASSIGN_BATCHES_SQL = f"""
WITH {_CURSOR},
r AS (SELECT f.src_id, f.src_created_at, row_number() OVER (ORDER BY f.src_created_at, f.src_id) AS row_rank
      FROM feed_rows f, cur1 c WHERE {_AFTER})
SELECT src_id, src_created_at, row_rank, (row_rank - 1) // 1000 + 1 AS batch_no FROM r
"""

HIGH_WATER_MARK_SQL = f"""
WITH {_CURSOR},
b AS (SELECT f.src_id, f.src_created_at FROM feed_rows f, cur1 c WHERE {_AFTER}),
top AS (SELECT src_created_at, src_id FROM b ORDER BY src_created_at DESC, src_id DESC LIMIT 1)
SELECT 'inspection_feed' AS pipeline,
  coalesce((SELECT src_created_at FROM top), (SELECT t FROM cur1)) AS last_created_at,
  CASE WHEN (SELECT count(*) FROM top) > 0 THEN (SELECT src_id FROM top) ELSE (SELECT i FROM cur1) END AS last_id,
  (SELECT count(*) FROM b) AS rows_after_cursor, 'COMPLETE' AS status
"""

LOOKBACK_EXTRACT_SQL = f"""
WITH {_CURSOR}
SELECT f.src_id, f.src_created_at, f.src_updated_at, {_AFTER} AS after_cursor
FROM feed_rows f, cur1 c WHERE f.src_created_at >= c.t - INTERVAL 3 DAY
"""

READ_CURSOR_SQL = """
WITH p AS (SELECT DISTINCT pipeline FROM ingest_cursor UNION SELECT 'inspection_feed'),
r AS (SELECT *, row_number() OVER (PARTITION BY pipeline
        ORDER BY updated_at DESC, last_created_at DESC, last_id DESC NULLS LAST) AS rn FROM ingest_cursor)
SELECT p.pipeline, coalesce(r.last_created_at, TIMESTAMP '1970-01-01 00:00:00') AS last_created_at, r.last_id,
       coalesce(r.status, 'HISTORICAL_RUNNING') AS status, r.updated_at
FROM p LEFT JOIN r ON r.pipeline = p.pipeline AND r.rn = 1
"""

EVENTS_INCREMENTAL_EXTRACT_SQL = """
SELECT event_id, ts, user_id, event_type FROM events
WHERE ts > TIMESTAMP '2024-01-16 00:00:00' OR (ts = TIMESTAMP '2024-01-16 00:00:00' AND event_id > 0)
"""

EVENTS_ASSIGN_BATCHES_SQL = """
WITH r AS (
  SELECT event_id, ts, row_number() OVER (ORDER BY ts, event_id) AS rk FROM events
  WHERE ts > TIMESTAMP '2024-01-16 00:00:00' OR (ts = TIMESTAMP '2024-01-16 00:00:00' AND event_id > 0)),
b AS (SELECT (rk - 1) // 1000 + 1 AS batch_no, * FROM r)
SELECT batch_no, count(*) AS row_count,
  arg_min(ts, rk) AS first_ts, arg_min(event_id, rk) AS first_event_id,
  arg_max(ts, rk) AS last_ts, arg_max(event_id, rk) AS last_event_id
FROM b GROUP BY batch_no
"""

# White-space characters stripped from text ends (the same set as the Spark cleaning).
_WS = r"[ \t\n\r\x0B\x0C\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


STRIP_STRINGS_SQL = f"""
SELECT src_id, {_strip('inspection_type')} AS inspection_type, {_strip('borough')} AS borough,
       {_strip('result')} AS result FROM feed_rows
"""

CLEAN_ZIP_SQL = f"""
SELECT src_id, CASE WHEN {_strip('zip_code')} <> '0' THEN {_strip('zip_code')} END AS zip_code FROM feed_rows
"""

CLEAN_COORDINATES_SQL = f"""
WITH p AS (SELECT src_id,
  CASE WHEN regexp_full_match({_strip('latitude')}, '[+-]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))')
       THEN TRY_CAST({_strip('latitude')} AS DOUBLE) END AS lat,
  CASE WHEN regexp_full_match({_strip('longitude')}, '[+-]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))')
       THEN TRY_CAST({_strip('longitude')} AS DOUBLE) END AS lon
  FROM feed_rows)
SELECT src_id, CASE WHEN NOT abs(lat) < 1e-10 THEN lat END AS latitude,
       CASE WHEN NOT abs(lon) < 1e-10 THEN lon END AS longitude FROM p
"""

# ISO date or date-time with optional fraction and zone: (date)(time)(zone).
_ISO = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[Tt ]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?)([Zz]|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$"


def _iso_parts(c: str) -> str:
    return (f"regexp_extract({c}, '{_ISO}', 1) AS {c}_d, regexp_extract({c}, '{_ISO}', 2) AS {c}_t, "
            f"regexp_extract({c}, '{_ISO}', 3) AS {c}_z, regexp_full_match({c}, '{_ISO}') AS {c}_ok")


def _iso_value(c: str) -> str:
    digits = f"regexp_replace({c}_z, '[^0-9]', '', 'g')"
    offset = (f"CASE WHEN {c}_z IN ('', 'Z', 'z') THEN 0 ELSE (CASE WHEN left({c}_z, 1) = '-' THEN -1 ELSE 1 END) * "
              f"(CAST(substr({digits}, 1, 2) AS INTEGER) * 60 + coalesce(TRY_CAST(nullif(substr({digits}, 3, 2), '') AS INTEGER), 0)) END")
    local = f"TRY_CAST({c}_d || ' ' || CASE WHEN {c}_t = '' THEN '00:00' ELSE {c}_t END AS TIMESTAMP)"
    return f"CASE WHEN {c}_ok THEN {local} - to_minutes({offset}) END"


PARSE_TIMESTAMPS_SQL = f"""
WITH p AS (SELECT src_id, inspection_date, approved_date, {_iso_parts('inspection_date')}, {_iso_parts('approved_date')}
           FROM feed_rows),
v AS (SELECT src_id, inspection_date AS i_text, approved_date AS a_text,
             {_iso_value('inspection_date')} AS i, {_iso_value('approved_date')} AS a FROM p)
SELECT src_id, i AS inspection_date, a AS approved_date,
       (i_text IS NULL OR i IS NOT NULL) AND (a_text IS NULL OR a IS NOT NULL) AS dates_valid
FROM v
"""
