"""Loads, extracts and plans over the stored tables: replays, restarts and plan shape."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from burrow.operators import gold
from burrow.operators.validate import CLEAN_COLUMNS
from burrow.plans import extract, ingest, silver
from burrow.schemas import INSPECTIONS
from burrow.sources.tables import read_table


@pytest.fixture(scope="module")
def sf(data_root):
    import os
    return os.path.join(data_root, "sf0.001")


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_load_is_idempotent_and_matches_fold(spark, sf):
    store = silver.seeded_store(spark, sf, "test-load")
    landed = read_table(spark, sf, "landed_files")
    first = silver.run_load(store, landed, 1, dt.datetime(2027, 1, 10))
    first_rows = first.collect()
    log_rows = sorted(map(tuple, store.read("processed_files").collect()))
    again = silver.run_load(store, landed, 99, dt.datetime(2027, 1, 11))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first_rows))
    log = store.read("processed_files")
    assert sorted(map(tuple, log.collect())) == log_rows
    assert log.select("file_path").distinct().count() == landed.count()
    fold = silver.apply_files_in_arrival_order(spark, sf)
    assert same(first.select(*CLEAN_COLUMNS), fold)
    assert first.groupBy("socrata_id").count().where("count > 1").count() == 0
    assert first.groupBy("id").count().where("count > 1").count() == 0


def test_untouched_rows_keep_everything(spark, sf):
    stored = read_table(spark, sf, "inspections")
    out = silver.load_bronze_to_silver(spark, sf)
    changed = silver.silver_change_set(spark, sf).select("socrata_id")
    assert same(stored.join(changed, "socrata_id", "left_anti").select(*INSPECTIONS.fieldNames()),
                out.join(changed, "socrata_id", "left_anti").select(*INSPECTIONS.fieldNames()))


def test_accepted_plus_rejected_is_all_elements(spark, sf):
    m = silver.load_metrics(spark, sf)
    from burrow.sources.landed import scan_elements
    waiting = silver.waiting_files(read_table(spark, sf, "landed_files"), read_table(spark, sf, "processed_files"))
    n = scan_elements(waiting.select("file_path", "body"), keep_malformed=False).count()
    tot = m.agg(F.sum("accepted"), F.sum("rejected")).first()
    assert tot[0] + tot[1] == n


def test_extract_lands_every_row_once_after_restart(spark, sf):
    got = ingest.ingest_restart_after_failure(spark, sf)
    want = extract.incremental_extract(spark, sf)
    assert got.where("copies != 1").count() == 0
    assert same(got.select("src_id", "src_created_at"), want.select("src_id", "src_created_at"))


def test_extract_then_cursor_is_last_row(spark, sf):
    store = ingest.seeded_extract_store(spark, sf, "test-extract")
    feed = read_table(spark, sf, "feed_rows")
    bounds = ingest.run_extract(spark, feed, store, f"{store.root}/bronze").collect()
    hw = extract.high_water_mark(spark, sf).first()
    from burrow.operators.cursor_ops import read_cursor
    cur = read_cursor(store.read("ingest_cursor"))
    assert (cur.created_at, cur.key, cur.status) == (hw.last_created_at, hw.last_id, "COMPLETE")
    assert sum(b.row_count for b in bounds) == hw.rows_after_cursor
    # a second run finds nothing new and writes no batch
    assert ingest.run_extract(spark, feed, store, f"{store.root}/bronze").count() == 0


def test_gold_plans_stay_in_the_jvm_and_prune(spark, sf):
    s = read_table(spark, sf, "inspections")
    plan = gold.borough_summary(s)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema: struct<borough:string,inspection_date:timestamp_ntz,result:string>" in plan
    assert "IsNotNull(borough)" in plan


def test_cursor_filter_reaches_the_scan(spark, sf):
    plan = extract.incremental_extract(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [" in plan and "GreaterThan(src_created_at" in plan


def test_daily_run_equals_direct_cleaning_of_feed_rows(spark, sf):
    """The daily run lands feed rows as JSON and loads them back; cleaning the feed rows
    directly with the column functions and merging them after the landed files must give
    the same borough summary."""
    from burrow.functions.numbers import clean_coordinate_text
    from burrow.functions.text import clean_zip_text, strip_ws
    from burrow.functions.times import parse_iso_text
    from burrow.operators.cursor_ops import read_cursor, rows_after
    from burrow.operators.merge import merge_into_table
    from burrow.operators.validate import annotate, clean
    from burrow.plans import daily
    from burrow.sources.landed import scan_elements

    got = daily.daily_end_to_end(spark, sf)
    stored = read_table(spark, sf, "inspections")
    waiting = silver.waiting_files(read_table(spark, sf, "landed_files"), read_table(spark, sf, "processed_files"))
    landed = clean(annotate(scan_elements(waiting.select("file_path", "body"), keep_malformed=False)).where("accepted"))
    landed = landed.withColumn("__src", F.lit(0))
    feed = rows_after(read_table(spark, sf, "feed_rows"), read_cursor(read_table(spark, sf, "ingest_cursor")),
                      "src_created_at", "src_id")
    dates_ok = ((F.col("inspection_date").isNull() | parse_iso_text(F.col("inspection_date")).isNotNull())
                & (F.col("approved_date").isNull() | parse_iso_text(F.col("approved_date")).isNotNull()))
    direct = feed.where(dates_ok).select(
        F.lit(1).alias("__src"), F.lit("feed").alias("file_path"),
        F.row_number().over(__import__("pyspark.sql.window", fromlist=["Window"]).Window
                            .orderBy("src_created_at", "src_id")).cast("int").alias("pos"),
        strip_ws(F.col("src_id")).alias("socrata_id"),
        *[strip_ws(F.col(c)).alias(c) for c in ("inspection_type", "borough", "result", "nta", "community_board")],
        clean_zip_text(F.col("zip_code")).alias("zip_code"),
        parse_iso_text(F.col("inspection_date")).alias("inspection_date"),
        parse_iso_text(F.col("approved_date")).alias("approved_date"),
        clean_coordinate_text(F.col("latitude")).alias("latitude"),
        clean_coordinate_text(F.col("longitude")).alias("longitude"),
        F.col("src_created_at").alias("created_at"), F.col("src_updated_at").alias("updated_at"))
    incoming = landed.unionByName(direct.select(*landed.columns))
    table = merge_into_table(stored, incoming, arrival_cols=["__src", "file_path", "pos"])
    assert same(got, gold.borough_summary(table.select(*INSPECTIONS.fieldNames())))


def test_splitting_the_files_into_runs_gives_the_same_table(spark, sf):
    landed = read_table(spark, sf, "landed_files")
    one = silver.run_load(silver.seeded_store(spark, sf, "test-one-run"), landed, 1, dt.datetime(2027, 1, 10))
    store = silver.seeded_store(spark, sf, "test-three-runs")
    paths = sorted(r.file_path for r in silver.waiting_files(landed, store.read("processed_files")).collect())
    cuts = [paths[: len(paths) // 3], paths[len(paths) // 3: 2 * len(paths) // 3], paths[2 * len(paths) // 3:]]
    for i, part in enumerate(cuts):
        out = silver.run_load(store, landed.where(F.col("file_path").isin(part)), 10 + i, dt.datetime(2027, 1, 10))
    assert same(one.select(*CLEAN_COLUMNS), out.select(*CLEAN_COLUMNS))
