"""Gold summaries, upserts and checks on small invented tables."""

import datetime as dt
from decimal import Decimal

import pytest

from burrow.operators import gold, quality
from burrow.operators.quality import KeyConstraintError
from burrow.operators.upsert import upsert, upsert_report

R = dt.datetime(2027, 1, 10)


def silver(spark, rows):
    return spark.createDataFrame(rows, "socrata_id string, borough string, zip_code string, result string, "
                                       "inspection_date timestamp_ntz")


def test_rates_score_and_nulls(spark):
    rows = [("1", "Bronx", "10001", "Failed for Rat Act", dt.datetime(2026, 1, 1)),
            ("2", "Bronx", "10001", "Bait applied", None),
            ("3", "Bronx", "10001", "Passed", dt.datetime(2026, 2, 1)),
            ("4", "Queens", "10001", "Rat Activity", None),
            ("5", "Queens", "10001", None, None),
            ("6", None, "10001", "Passed", None),
            ("7", "", None, "Failed for Other R", None)]
    s = silver(spark, rows)
    b = {r.borough: r for r in gold.borough_summary(s).collect()}
    assert set(b) == {"Bronx", "Queens", ""}
    assert b["Bronx"].pass_rate == Decimal("33.33") and b["Bronx"].last_inspection_date == dt.datetime(2026, 2, 1)
    assert b["Queens"].monitoring_rate == Decimal("50.00") and b["Queens"].passed == 0
    assert b["Queens"].last_inspection_date is None
    h = {(r.zip_code, r.borough): r for r in gold.zipcode_hotspots(s).collect()}
    assert h[("10001", "Bronx")].infestation_score == Decimal("100.00")
    assert h[("10001", "Queens")].infestation_score == Decimal("0.00")
    assert len(h) == 2  # one zip code, two boroughs; null keys dropped
    m = gold.monthly_trends(s).collect()
    assert (m[0].year, m[0].month) == (None, None)


def test_upsert_keeps_vanished_and_ids(spark):
    prior = spark.createDataFrame([(1, "Bronx", 5, R), (4, "GONE", 2, R)],
                                  "id long, borough string, total_inspections long, refreshed_at timestamp_ntz")
    new = spark.createDataFrame([("Bronx", 7), ("Queens", 3)], "borough string, total_inspections long")
    run = dt.datetime(2027, 2, 1)
    out = upsert(prior, new, ["borough"], run)
    rows = {r.borough: r for r in out.collect()}
    assert (rows["Bronx"].id, rows["Bronx"].total_inspections, rows["Bronx"].refreshed_at) == (1, 7, run)
    assert (rows["GONE"].id, rows["GONE"].refreshed_at) == (4, R)
    assert rows["Queens"].id == 5
    rep = upsert_report("t", out).first()
    assert (rep.inserted, rep.updated, rep.kept, rep.rows_after) == (1, 1, 1, 3)


def test_upsert_refuses_bad_keys(spark):
    prior = spark.createDataFrame([(1, "Bronx", R)], "id long, borough string, refreshed_at timestamp_ntz")
    with pytest.raises(KeyConstraintError):
        upsert(prior, spark.createDataFrame([("Bronx",), ("Bronx",)], "borough string"), ["borough"], R)
    with pytest.raises(KeyConstraintError):
        upsert(prior, spark.createDataFrame([(None,)], "borough string"), ["borough"], R)


def test_checks_count_failures(spark):
    b = spark.createDataFrame([("Bronx", None), ("Bronx", 1)], "borough string, total_inspections long")
    rows = {(r.column_name, r.check_name): r.failures for r in quality.finish([
        quality.not_null_checks(b, "t", ["borough", "total_inspections"]),
        quality.unique_check(b, "t", "borough"),
        quality.accepted_values_check(b.union(spark.createDataFrame([("BRONX", 1), ("", 1)], b.schema)), "t", "borough",
                                      ["Bronx"])]).collect()}
    assert rows == {("borough", "not_null"): 0, ("total_inspections", "not_null"): 1, ("borough", "unique"): 1,
                    ("borough", "accepted_values"): 2}
