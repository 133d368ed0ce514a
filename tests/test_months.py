"""A load rewrites only the months in which something changed."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from burrow.plans import silver
from burrow.operators import gold
from burrow.schemas import INSPECTIONS
from burrow.session import work_dir
from burrow.sources import months
from burrow.sources.store import TableStore

RUN = dt.datetime(2027, 1, 10)


def record(key, created, updated, **fields):
    return {":id": key, ":created_at": created, ":updated_at": updated, "inspection_date": created} | fields


def landed(spark, **files):
    return spark.createDataFrame([(k, json.dumps(v)) for k, v in files.items()], "file_path string, body string")


def files_by_month(store):
    root = store.path(silver.SILVER)
    return {m: sorted(f for f in os.listdir(f"{root}/{m}") if f.endswith(".parquet"))
            for m in os.listdir(root) if m.startswith(months.MONTH)}


def rows(table):
    return {r.socrata_id: (r.id, r.created_at.month, r.borough) for r in table.collect()}


def seeded(spark, label):
    """Made-up inspections of three months, one a month but for March."""
    store = TableStore(spark, work_dir(spark, label))
    store.publish({silver.SILVER: spark.createDataFrame([], INSPECTIONS)})
    silver.seed_cells(store)
    first = [record(k, f"2026-{m}-05T00:00:00", "2026-05-01T00:00:00", borough="Bronx")
             for k, m in [("a", "01"), ("b", "02"), ("c", "03"), ("d", "03")]]
    silver.run_load(store, landed(spark, f1=first), 1, RUN, keep_cells=True)
    return store


def test_only_changed_months_are_rewritten(spark):
    store = seeded(spark, "test-months")
    before, ids = files_by_month(store), rows(store.read(silver.SILVER, INSPECTIONS))
    assert len(before) == 3

    edit = record("c", "2026-03-05T00:00:00", "2026-06-01T00:00:00", borough="Queens")
    out = rows(silver.run_load(store, landed(spark, f2=[edit]), 2, RUN, keep_cells=True))
    after = files_by_month(store)
    assert {m for m in after if after[m] != before[m]} == {"created_month=2026-03"}
    assert out == ids | {"c": (ids["c"][0], 3, "Queens")}

    # the same records again, in another file, change nothing
    silver.run_load(store, landed(spark, f3=[edit]), 3, RUN, keep_cells=True)
    assert files_by_month(store) == after


def test_a_record_leaves_its_old_month(spark):
    store = seeded(spark, "test-moves")
    ids = rows(store.read(silver.SILVER, INSPECTIONS))
    moved = record("b", "2026-01-07T00:00:00", "2026-06-01T00:00:00", borough="Queens")
    out = rows(silver.run_load(store, landed(spark, f2=[moved]), 2, RUN, keep_cells=True))
    assert out == ids | {"b": (ids["b"][0], 1, "Queens")}
    boroughs = gold.summaries_of(store.read(silver.CELLS))[0]
    assert {r.borough: r.total_inspections for r in boroughs.collect()} == {"Bronx": 3, "Queens": 1}


def test_a_stop_between_the_months_is_mended(spark):
    store = seeded(spark, "test-stop")
    ids = rows(store.read(silver.SILVER, INSPECTIONS))
    path = store.path(silver.SILVER)
    stale = months.within(months.read(spark, path), ["2026-02"]).checkpoint()
    moved = landed(spark, f2=[record("b", "2026-01-07T00:00:00", "2026-06-01T00:00:00", borough="Queens")])
    silver.run_load(store, moved, 2, RUN, publish_log=False, keep_cells=True)
    months.write(stale, path)  # as if the old month had not been reached
    assert store.read(silver.SILVER, INSPECTIONS).count() == 5
    out = silver.run_load(store, moved, 3, RUN, keep_cells=True)
    assert out.count() == 4 and rows(out) == ids | {"b": (ids["b"][0], 1, "Queens")}
    boroughs = gold.summaries_of(store.read(silver.CELLS))[0]
    assert {r.borough: r.total_inspections for r in boroughs.collect()} == {"Bronx": 3, "Queens": 1}


def test_month_of_any_creation_time(spark):
    times = ["2026-03-31 23:59:59", "0099-12-01 00:00:00", "+12345-01-01 00:00:00", None]
    rows = spark.createDataFrame([(t,) for t in times], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("created_at"))
    assert [r[months.MONTH] for r in months.with_month(rows).select(months.MONTH).collect()] == [
        "2026-03", "0099-12", "12345-01", "none"]
