"""Extractor jobs over the remote feed: cursor, keyset filter, pages, batches, lookback."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burrow.functions.numbers import clean_coordinate_text
from burrow.functions.text import clean_zip_text, strip_ws
from burrow.functions.times import parse_iso_text
from burrow.operators import cursor_ops as C
from burrow.operators.joins import rows_without_keys
from burrow.sources.landed import record_id, scan_elements
from burrow.sources.tables import read_table

FEED_TS, FEED_KEY = "src_created_at", "src_id"
LOOKBACK_DAYS = 3
EVENTS_CURSOR = C.Cursor("events", dt.datetime(2024, 1, 16), 0)


def _feed_cursor(spark: SparkSession, data_dir: str) -> tuple[DataFrame, C.Cursor]:
    return read_table(spark, data_dir, "feed_rows"), C.read_cursor(read_table(spark, data_dir, "ingest_cursor"))


def read_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cursor and status of every pipeline, with the 1970 default when never run."""
    return C.current_cursors(read_table(spark, data_dir, "ingest_cursor"))


def incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows strictly after the stored ``(created_at, id)`` cursor."""
    feed, cur = _feed_cursor(spark, data_dir)
    return C.rows_after(feed, cur, FEED_TS, FEED_KEY).select("src_id", "src_created_at", "src_updated_at")


def keyset_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next page: the first 1,000 feed rows after the cursor, in cursor order."""
    feed, cur = _feed_cursor(spark, data_dir)
    return C.keyset_page(feed.select(FEED_KEY, FEED_TS), cur, FEED_TS, FEED_KEY).select(
        "position", "src_id", "src_created_at")


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole backlog after the cursor cut into consecutive pages of 1,000."""
    feed, cur = _feed_cursor(spark, data_dir)
    rows = C.rows_after(feed.select(FEED_KEY, FEED_TS), cur, FEED_TS, FEED_KEY)
    return C.assign_batches(rows, FEED_TS, FEED_KEY).select("src_id", "src_created_at", "row_rank", "batch_no")


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cursor a full extract run saves: last row in cursor order, status COMPLETE."""
    feed, cur = _feed_cursor(spark, data_dir)
    return C.high_water_mark(feed.select(FEED_KEY, FEED_TS), cur, FEED_TS, FEED_KEY)


def lookback_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows created within 3 days before the cursor time or later, flagged if after it."""
    feed, cur = _feed_cursor(spark, data_dir)
    return C.lookback_rows(feed, cur, FEED_TS, FEED_KEY, LOOKBACK_DAYS).select(
        "src_id", "src_created_at", "src_updated_at", "after_cursor")


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows at or before the cursor, inside the lookback window, never landed or loaded.

    The candidates (one lookback window of the feed) are few; the record ids of every landed
    body and the silver keys are each streamed once against them.
    """
    feed, cur = _feed_cursor(spark, data_dir)
    window = C.lookback_rows(feed.select("src_id", "src_created_at", "src_updated_at"), cur,
                             FEED_TS, FEED_KEY, LOOKBACK_DAYS).where(~F.col("after_cursor"))
    landed_ids = (scan_elements(read_table(spark, data_dir, "landed_files"), keep_malformed=False)
                  .where(F.col("element_type") == "object")
                  .select(record_id(F.col("element")).alias("src_id")).where(F.col("src_id").isNotNull()))
    silver_ids = read_table(spark, data_dir, "inspections").select(F.col("socrata_id").alias("src_id"))
    # the window is small; landed ids and silver keys are streamed against its keys
    late = rows_without_keys(window, landed_ids, "src_id")
    late = rows_without_keys(late, silver_ids, "src_id")
    return late.select("src_id", "src_created_at", "src_updated_at")


def cursor_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cursor write: moved forward, stood still or went backwards; status changes."""
    return C.cursor_movements(read_table(spark, data_dir, "ingest_cursor"))


def events_incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cursor extract on a second source: events after ``(ts, event_id)``."""
    ev = read_table(spark, data_dir, "events")
    return C.rows_after(ev, EVENTS_CURSOR, "ts", "event_id").select("event_id", "ts", "user_id", "event_type")


def events_assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events after the cursor paged into batches of 1,000 with each batch's bounds."""
    ev = read_table(spark, data_dir, "events").select("event_id", "ts")
    rows = C.rows_after(ev, EVENTS_CURSOR, "ts", "event_id")
    b = C.batch_bounds(C.assign_batches(rows, "ts", "event_id"), "ts", "event_id")
    return b.select("batch_no", "row_count", F.col("first_ts"), F.col("first_key").alias("first_event_id"),
                    F.col("last_ts"), F.col("last_key").alias("last_event_id"))


def strip_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source text fields with outer white space (ASCII and Unicode) removed."""
    feed = read_table(spark, data_dir, "feed_rows")
    return feed.select("src_id", *[strip_ws(F.col(c)).alias(c) for c in ("inspection_type", "borough", "result")])


def clean_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source zip codes stripped, with the placeholder '0' turned into null."""
    feed = read_table(spark, data_dir, "feed_rows")
    return feed.select("src_id", clean_zip_text(F.col("zip_code")).alias("zip_code"))


def clean_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source coordinates parsed, placeholders and unreadable text nulled, per axis."""
    feed = read_table(spark, data_dir, "feed_rows")
    return feed.select("src_id", clean_coordinate_text(F.col("latitude")).alias("latitude"),
                       clean_coordinate_text(F.col("longitude")).alias("longitude"))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source inspection and approval dates parsed; bad text makes the record invalid."""
    feed = read_table(spark, data_dir, "feed_rows")
    i, a = F.col("inspection_date"), F.col("approved_date")
    pi, pa = parse_iso_text(i), parse_iso_text(a)
    valid = (i.isNull() | pi.isNotNull()) & (a.isNull() | pa.isNotNull())
    return feed.select("src_id", pi.alias("inspection_date"), pa.alias("approved_date"),
                       valid.alias("dates_valid"))
