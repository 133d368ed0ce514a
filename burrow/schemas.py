"""Declared schemas of every table the library reads or writes; types are never inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, TS, L, I, D = StringType(), TimestampNTZType(), LongType(), IntegerType(), DoubleType()
RATE = DecimalType(5, 2)


def _struct(*cols: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


# The cleaned (silver) table: one row per source id, newest version wins.
INSPECTIONS = _struct(
    ("id", L), ("socrata_id", S), ("inspection_type", S), ("borough", S), ("zip_code", S),
    ("inspection_date", TS), ("result", S), ("approved_date", TS), ("latitude", D),
    ("longitude", D), ("nta", S), ("community_board", S), ("created_at", TS), ("updated_at", TS),
)
SILVER_FIELDS = [f.name for f in INSPECTIONS.fields if f.name != "id"]

# Where each inspection took place; a lot is named by all of boro_code, block and lot.
INSPECTION_LOTS = _struct(("socrata_id", S), ("boro_code", S), ("block", S), ("lot", S),
                          ("house_number", S))

# Source text fields of the remote feed, in source order.
FEED_TEXT_FIELDS = [
    "inspection_type", "job_ticket_or_work_order_id", "job_progress", "bbl", "boro_code", "block",
    "lot", "house_number", "street_name", "zip_code", "latitude", "longitude", "borough",
    "inspection_date", "result", "approved_date", "community_board", "council_district",
    "census_tract", "bin", "nta",
]
FEED_ROWS = _struct(("src_id", S), ("src_created_at", TS), ("src_updated_at", TS),
                    *[(c, S) for c in FEED_TEXT_FIELDS])

LANDED_FILES = _struct(("file_path", S), ("landed_at", TS), ("body", S))
PROCESSED_FILES = _struct(("file_path", S), ("processed_at", TS), ("run_id", L))
INGEST_CURSOR = _struct(("pipeline", S), ("last_created_at", TS), ("last_id", S), ("status", S),
                        ("updated_at", TS))

OUTCOMES = [
    ("total_inspections", L), ("passed", L), ("pass_rate", RATE), ("failed", L), ("fail_rate", RATE),
    ("treated", L), ("treated_rate", RATE), ("monitoring", L), ("monitoring_rate", RATE),
]
BOROUGH_SUMMARY = _struct(("borough", S), *OUTCOMES, ("last_inspection_date", TS))
MONTHLY_TRENDS = _struct(("year", I), ("month", I), ("borough", S), *OUTCOMES)
HOTSPOTS = _struct(
    ("zip_code", S), ("borough", S), ("total_inspections", L), ("failed", L), ("fail_rate", RATE),
    ("treated", L), ("treated_rate", RATE), ("infestation_score", RATE),
)

# Stored (upserted) gold tables carry a surrogate id and a refresh stamp.
GOLD_BOROUGH_STORED = _struct(("id", L), *[(f.name, f.dataType) for f in BOROUGH_SUMMARY.fields],
                              ("refreshed_at", TS))
GOLD_MONTHLY_STORED = _struct(
    ("id", L), ("inspection_year", I), ("inspection_month", I), ("borough", S), *OUTCOMES,
    ("refreshed_at", TS),
)
GOLD_HOTSPOTS_STORED = _struct(("id", L), *[(f.name, f.dataType) for f in HOTSPOTS.fields],
                               ("refreshed_at", TS))

REJECTS = _struct(("pos", I), ("_error_type", S), ("error_fields", ArrayType(S)), ("_error", S), ("raw", S),
                  ("source_file", S))

EVENTS = _struct(("event_id", L), ("ts", TS), ("user_id", L), ("event_type", S), ("value", D),
                 ("props", S))
ORDERS = _struct(("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S), ("o_totalprice", D),
                 ("o_orderdate", TS), ("o_orderpriority", S))

TABLES = {
    "inspections": INSPECTIONS,
    "inspection_lots": INSPECTION_LOTS,
    "feed_rows": FEED_ROWS,
    "landed_files": LANDED_FILES,
    "processed_files": PROCESSED_FILES,
    "ingest_cursor": INGEST_CURSOR,
    "gold_borough_prior": GOLD_BOROUGH_STORED,
    "gold_monthly_prior": GOLD_MONTHLY_STORED,
    "gold_hotspots_prior": GOLD_HOTSPOTS_STORED,
    "events": EVENTS,
    "orders": ORDERS,
}

BOOL = BooleanType()


def conform(df, schema: StructType):
    """``df`` with exactly the declared columns, order and types (``DataFrame.to``).

    Columns are matched by name and cast where the cast is safe; a missing column or an
    unsafe cast fails the write instead of silently changing the table.
    """
    return df.to(schema)
