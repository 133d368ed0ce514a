"""Cursor filter, pages, batches and the distributed ranking."""

import datetime as dt
import random

from pyspark.sql import functions as F

from burrow.operators import cursor_ops as C
from burrow.operators.ranking import global_rank

J31, F1, F2 = dt.datetime(2026, 1, 31), dt.datetime(2026, 2, 1), dt.datetime(2026, 2, 2)
ROWS = [("a", J31), ("b", J31), ("c", J31), ("a", F1), ("a", F2)]


def feed(spark, rows=ROWS):
    return spark.createDataFrame(rows, "src_id string, src_created_at timestamp_ntz")


def ids(df):
    return sorted((r.src_created_at, r.src_id) for r in df.collect())


def test_no_cursor_pages_of_two(spark):
    b = C.assign_batches(feed(spark), "src_created_at", "src_id", size=2)
    bounds = C.batch_bounds(b, "src_created_at", "src_id").orderBy("batch_no").collect()
    assert [r.row_count for r in bounds] == [2, 2, 1]
    assert [(r.year, r.month, r.day) for r in bounds] == [("2026", "01", "31"), ("2026", "02", "01"), ("2026", "02", "02")]


def test_cursor_with_and_without_id(spark):
    after_b = C.rows_after(feed(spark), C.Cursor("p", J31, "b"), "src_created_at", "src_id")
    assert ids(after_b) == [(J31, "c"), (F1, "a"), (F2, "a")]
    after_t = C.rows_after(feed(spark), C.Cursor("p", J31, None), "src_created_at", "src_id")
    assert ids(after_t) == [(F1, "a"), (F2, "a")]
    assert C.rows_after(feed(spark), C.Cursor("p", F2, "a"), "src_created_at", "src_id").count() == 0


def test_high_water_mark_and_lookback(spark):
    hw = C.high_water_mark(feed(spark), C.Cursor("p", F2, "a"), "src_created_at", "src_id").first()
    assert (hw.last_created_at, hw.last_id, hw.rows_after_cursor, hw.status) == (F2, "a", 0, "COMPLETE")
    late = feed(spark, ROWS + [("b", F1)])
    lb = C.lookback_rows(late, C.Cursor("p", F2, "a"), "src_created_at", "src_id", 1).collect()
    assert sorted((r.src_created_at, r.src_id, r.after_cursor) for r in lb) == [
        (F1, "a", False), (F1, "b", False), (F2, "a", False)]


def test_current_cursor_defaults_and_ties(spark):
    log = spark.createDataFrame(
        [("other", J31, "x", "COMPLETE", F1), ("other", F1, None, "COMPLETE", F1), ("other", J31, "z", "COMPLETE", J31)],
        "pipeline string, last_created_at timestamp_ntz, last_id string, status string, updated_at timestamp_ntz")
    rows = {r.pipeline: r for r in C.current_cursors(log).collect()}
    assert rows["inspection_feed"].last_created_at == dt.datetime(1970, 1, 1)
    assert rows["inspection_feed"].status == "HISTORICAL_RUNNING" and rows["inspection_feed"].updated_at is None
    assert (rows["other"].last_created_at, rows["other"].last_id) == (F1, None)


def test_cursor_movements(spark):
    log = spark.createDataFrame(
        [("p", J31, None, "HISTORICAL_RUNNING", J31), ("p", J31, "a", "HISTORICAL_RUNNING", F1),
         ("p", J31, "a", "COMPLETE", F2), ("p", J31, None, "COMPLETE", dt.datetime(2026, 2, 3)),
         ("p", J31, None, "COMPLETE", dt.datetime(2026, 2, 4))],
        "pipeline string, last_created_at timestamp_ntz, last_id string, status string, updated_at timestamp_ntz")
    got = [(r.movement, r.status_change) for r in C.cursor_movements(log).orderBy("updated_at").collect()]
    assert got == [("start", False), ("forward", False), ("still", True), ("backward", False), ("still", False)]


def test_global_rank_is_dense_and_ordered(spark):
    rng = random.Random(3)
    # a third of the rows share one timestamp, as a bulk load does
    rows = [(f"id{i:05d}", J31 if i % 3 == 0 else J31 + dt.timedelta(seconds=rng.randint(0, 10**6))) for i in range(3000)]
    df = spark.createDataFrame(rows, "src_id string, src_created_at timestamp_ntz")
    for parts in (7, None):  # explicit partitions, then adaptive coalescing of the ranges
        prev = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", "50")
        try:
            ranked = global_rank(df, [F.col("src_created_at"), F.col("src_id")], "rk", num_partitions=parts).collect()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", prev)
        got = [(r.src_created_at, r.src_id) for r in sorted(ranked, key=lambda r: r.rk)]
        assert [r.rk for r in sorted(ranked, key=lambda r: r.rk)] == list(range(1, 3001))
        assert got == sorted((t, i) for i, t in rows)


def test_keyset_page_is_top_k(spark):
    page = C.keyset_page(feed(spark), C.Cursor("p", J31, "a"), "src_created_at", "src_id", size=2)
    assert [(r.position, r.src_id) for r in page.orderBy("position").collect()] == [(1, "b"), (2, "c")]
    plan = page._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan or "TopK" in plan or "Limit" in plan
