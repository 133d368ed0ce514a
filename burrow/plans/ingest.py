"""Extract jobs: land feed rows past the stored cursor as bronze JSON batches.

One Spark job replaces the original page-by-page loop: the backlog after the cursor is
filtered at the scan, numbered in cursor order with the distributed ranking, cut into pages
of ``page_size`` and written as one JSON array object per page under the date partition of
the page's last row.  The new cursor (last row of the last page) is appended to the cursor
log only after every write has succeeded, so a failure anywhere leaves the old cursor and a
re-run rewrites the same objects (same names), never duplicating rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burrow.functions.times import parse_iso_text
from burrow.operators import cursor_ops as C
from burrow.schemas import INGEST_CURSOR
from burrow.session import work_dir
from burrow.sources import bronze
from burrow.sources.landed import record_id, scan_elements
from burrow.sources.store import TableStore
from burrow.sources.tables import read_table, table_path

TS, KEY = "src_created_at", "src_id"
CURSOR_TABLE = "ingest_cursor"
RUN_TS = dt.datetime(2027, 1, 10)
BOUNDS_COLUMNS = ["batch_no", "row_count", "first_created_at", "first_id", "last_created_at", "last_id",
                  "year", "month", "day"]


class StoppedRun(RuntimeError):
    """Raised by a run told to stop after writing some batches, before saving the cursor."""


def _cursor_row(spark: SparkSession, cur: C.Cursor, run_ts: dt.datetime) -> DataFrame:
    return spark.createDataFrame([(cur.pipeline, cur.created_at, cur.key, cur.status, run_ts)], INGEST_CURSOR)


def run_extract(spark: SparkSession, feed: DataFrame, store: TableStore, bronze_root: str,
                pipeline: str = C.DEFAULT_PIPELINE, page_size: int = C.PAGE_SIZE, lookback_days: int = 0,
                run_tag: str | None = None, run_ts: dt.datetime = RUN_TS,
                stop_after_batch: int | None = None, since: C.Cursor | None = None) -> DataFrame:
    """Land the backlog after the stored cursor; returns the per-batch bounds.

    With ``lookback_days > 0`` every row created since ``T - lookback_days`` is re-read,
    and the batch names carry ``run_tag`` so earlier objects are never overwritten.  It
    defaults to the number of cursor writes so far, which differs for every finished run.
    ``since`` replaces the stored cursor as the place to read from.  The saved cursor is the
    greater of the old cursor and the last row read (never backwards).
    """
    log = store.read(CURSOR_TABLE, INGEST_CURSOR)
    cur = C.read_cursor(log, pipeline)
    if lookback_days > 0 and run_tag is None:
        run_tag = f"run{log.count()}"
    if lookback_days > 0:
        rows = C.lookback_rows(feed, cur, TS, KEY, lookback_days).drop("after_cursor")
    else:
        rows = C.rows_after(feed, since or cur, TS, KEY)
    batched = C.assign_batches(rows, TS, KEY, page_size)
    bounds = C.batch_bounds(batched, TS, KEY).checkpoint(eager=True)
    bodies = bronze.batch_bodies(batched, bounds, bronze.feed_record(), run_tag)
    if stop_after_batch is not None:
        bronze.write_batches(bodies.where(F.col("batch_no") <= stop_after_batch), bronze_root)
        raise StoppedRun(f"stopped after batch {stop_after_batch}, before saving the cursor")
    bronze.write_batches(bodies, bronze_root)

    last = bounds.agg(F.max(F.struct("last_ts", "last_key")).alias("m")).first()["m"]
    new_pos = (cur.created_at, cur.key)
    if last is not None:
        cand = (last["last_ts"], last["last_key"])
        older = cand[0] < cur.created_at or (cand[0] == cur.created_at and (cur.key is not None and cand[1] <= cur.key))
        new_pos = new_pos if older else cand
    # a full run ends on an empty page: the backlog is exhausted
    new_cur = C.Cursor(pipeline, new_pos[0], new_pos[1], C.COMPLETE)
    store.publish({CURSOR_TABLE: log.unionByName(_cursor_row(spark, new_cur, run_ts))})
    return bounds.select(
        F.col("batch_no").cast("int"), "row_count", F.col("first_ts").alias("first_created_at"),
        F.col("first_key").alias("first_id"), F.col("last_ts").alias("last_created_at"),
        F.col("last_key").alias("last_id"), "year", "month", "day").orderBy("batch_no")


def seeded_extract_store(spark: SparkSession, data_dir: str, label: str) -> TableStore:
    store = TableStore(spark, work_dir(spark, label))
    store.commit({CURSOR_TABLE: table_path(data_dir, CURSOR_TABLE)})
    return store


def ingest_feed_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily extract: feed rows after the cursor landed as JSON batches of 1,000."""
    store = seeded_extract_store(spark, data_dir, "ingest")
    return run_extract(spark, read_table(spark, data_dir, "feed_rows"), store, f"{store.root}/bronze")


def ingest_with_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily extract re-reading the 3 days before the cursor; the cursor never moves back."""
    store = seeded_extract_store(spark, data_dir, "ingest-lookback")
    return run_extract(spark, read_table(spark, data_dir, "feed_rows"), store, f"{store.root}/bronze",
                       lookback_days=3)


def landed_copies(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Per source id: its landed records across all batch objects, with its created time."""
    el = scan_elements(bronze.read_batches(spark, bronze_root), keep_malformed=False)
    from burrow.functions import jsonv
    recs = el.select(record_id(F.col("element")).alias("src_id"),
                     parse_iso_text(jsonv.as_string(jsonv.field(F.col("element"), ":created_at"))).alias("src_created_at"))
    return recs.groupBy("src_id").agg(F.max("src_created_at").alias("src_created_at"),
                                      F.count(F.lit(1)).alias("copies"))


def ingest_restart_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """An extract stopped after its second batch write, before the cursor save, then re-run:
    bronze holds every row after the cursor exactly once."""
    store = seeded_extract_store(spark, data_dir, "ingest-restart")
    feed = read_table(spark, data_dir, "feed_rows")
    root = f"{store.root}/bronze"
    try:
        run_extract(spark, feed, store, root, stop_after_batch=2)
    except StoppedRun:
        pass
    run_extract(spark, feed, store, root)
    return landed_copies(spark, root)
