"""Rare input that must neither be lost nor stop a job.  All values are made up for the tests."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from burrow.functions import numbers, times
from burrow.operators import cursor_ops as C
from burrow.plans import ingest
from burrow.sources import bronze
from burrow.sources.landed import scan_json_batches
from burrow.sources.tables import read_table
from burrow.streaming import jobs


def test_incomplete_arrays_are_malformed(spark):
    good = ['[{"a":1}]', "[]", " [1,2] ", '["]"]']
    bad = ['[{"a":1}] x', '[{"a":1}][2]', '[1],[2]', '{"a":1}', "[1", "", "1"]
    rows = [(f"f{i}", b) for i, b in enumerate(good + bad)]
    got = {r.file_path for r in scan_json_batches(spark.createDataFrame(rows, "file_path string, body string"))
           .where("element_type = 'malformed'").collect()}
    assert got == {f"f{i}" for i in range(len(good), len(rows))}


@pytest.mark.parametrize("text,expected", [
    ("2026-02-20", dt.datetime(2026, 2, 20)), ("2026-02-20\n", None),
    ("2026-02-20T10:00:00.1234567", dt.datetime(2026, 2, 20, 10, 0, 0, 123456)),
    ("2026-02-20T10:00:00+99:00", None), ("2026-02-20T10:00:00-01:30", dt.datetime(2026, 2, 20, 11, 30))])
def test_time_text(spark, text, expected):
    frame = spark.createDataFrame([(text,)], "t string")
    assert frame.select(times.parse_iso_text(F.col("t"))).first()[0] == expected


def test_epoch_out_of_range_is_null(spark):
    frame = spark.createDataFrame([(1e28,), (float("nan"),), (1.5,)], "n double")
    got = [r[0] for r in frame.select(times.from_epoch_seconds(F.col("n"))).collect()]
    assert got == [None, None, dt.datetime(1970, 1, 1, 0, 0, 1, 500000)]


def test_time_text_ignores_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = F.lit("2026-03-08 02:30:00.12").cast("timestamp_ntz")
        row = spark.range(1).select(times.iso_z_text(ts), times.compact_z_text(ts)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == ("2026-03-08T02:30:00.120Z", "20260308T023000.120Z")


def test_signed_nan(spark):
    frame = spark.createDataFrame([("-nan",), ("+NaN",), ("nan",)], "c string")
    assert all(math.isnan(r[0]) for r in frame.select(numbers.clean_coordinate_text(F.col("c"))).collect())


def test_empty_bronze_reads_as_no_rows(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    assert bronze.read_batches(spark, str(tmp_path)).count() == 0


def _expected(feed, cursor):
    return sorted(r.src_id for r in C.rows_after(feed, cursor, ingest.TS, ingest.KEY).select("src_id").collect())


def test_stream_lands_rows_in_any_order_once(spark, small_dir):
    store = ingest.seeded_extract_store(spark, small_dir, "test-stream")
    cursor = C.read_cursor(store.read(ingest.CURSOR_TABLE), C.DEFAULT_PIPELINE)
    feed = read_table(spark, small_dir, "feed_rows")
    inbox, root = f"{store.root}/inbox", f"{store.root}/bronze"
    for part in range(3):  # each part arrives after a restart, newest and oldest rows mixed
        (feed.where(F.pmod(F.xxhash64("src_id"), F.lit(3)) == part).coalesce(1)
         .write.mode("append").parquet(inbox))
        jobs.run_feed_stream(jobs.feed_stream(spark, inbox), store, root, f"{store.root}/checkpoint")
    landed = ingest.landed_copies(spark, root).collect()
    assert sorted(r.src_id for r in landed) == _expected(feed, cursor)
    assert {r.copies for r in landed} == {1}


def test_lookback_runs_keep_each_others_objects(spark, small_dir):
    store = ingest.seeded_extract_store(spark, small_dir, "test-lookback")
    feed, root, at = read_table(spark, small_dir, "feed_rows"), f"{store.root}/bronze", []
    counts = []
    for _ in range(2):
        ingest.run_extract(spark, feed, store, root, lookback_days=3)
        cur = C.read_cursor(store.read(ingest.CURSOR_TABLE), C.DEFAULT_PIPELINE)
        at.append((cur.created_at, cur.key))
        counts.append(bronze.read_batches(spark, root).count())
    assert counts[1] > counts[0] and at[1] >= at[0]
