"""Column functions on small hand-built rows, odd values included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from burrow.functions.numbers import clean_coordinate_text
from burrow.functions.outcomes import infestation_score, percent_rate, result_class
from burrow.functions.text import clean_zip_text, strip_ws
from burrow.functions.times import parse_iso_text


def one_col(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_strip_removes_ascii_and_unicode_space(spark):
    vals = ["\t Queens \n", "\u3000Bronx\u00a0", " \x1cA b\x1f ", " \u2003 ", None, "in  side", "\u200bX"]
    out = one_col(spark, vals, strip_ws)
    assert out == ["Queens", "Bronx", "A b", "", None, "in  side", "\u200bX"]
    # stripping twice equals stripping once
    assert one_col(spark, out, strip_ws) == out


def test_clean_zip(spark):
    vals = ["0", " 0 ", "00000", "", "11101", " 11101-1234\t", None, "0 0"]
    assert one_col(spark, vals, clean_zip_text) == [None, None, "00000", "", "11101", "11101-1234", None, "0 0"]


def test_clean_coordinates(spark):
    vals = ["0", "1e-11", "", "n/a", "1e-10", "999", "NaN", " -73.5 ", "inf", "-Infinity", "1d", "0x1p3", "0.0",
            None, "+.5", "5."]
    out = one_col(spark, vals, clean_coordinate_text)
    assert out[:5] == [None, None, None, None, 1e-10]
    assert out[5] == 999.0 and out[6] != out[6]
    assert out[7:10] == [-73.5, float("inf"), float("-inf")]
    assert out[10:] == [None, None, None, None, 0.5, 5.0]


def test_parse_iso_text(spark):
    vals = ["2026-02-20", "2026-02-20T10:00:00+02:00", "2026-02-20T10:00:00.123Z", "2026-02-30", "not-a-date", "",
            "31/12/2025", "2026-02-20T10:00:00-05:30", "2026-02-20T10:00", None, "2026"]
    out = one_col(spark, vals, parse_iso_text)
    assert out == [dt.datetime(2026, 2, 20), dt.datetime(2026, 2, 20, 8), dt.datetime(2026, 2, 20, 10, 0, 0, 123000),
                   None, None, None, None, dt.datetime(2026, 2, 20, 15, 30), dt.datetime(2026, 2, 20, 10), None, None]


@pytest.mark.parametrize("n,d,expected", [(1, 32, "3.13"), (23, 160, "14.38"), (201, 20000, "1.01"),
                                          (1, 3, "33.33"), (2, 3, "66.67"), (5, 5, "100.00"), (0, 7, "0.00"),
                                          (1, 8, "12.50"), (123456789, 987654321, "12.50")])
def test_percent_rate_is_exact(spark, n, d, expected):
    df = spark.createDataFrame([(n, d)], "n long, d long")
    assert df.select(percent_rate(F.col("n"), F.col("d"))).first()[0] == Decimal(expected)


def test_infestation_score(spark):
    df = spark.createDataFrame([(1, 1, 3), (0, 4, 4), (0, 0, 2)], "t long, f long, n long")
    got = [r[0] for r in df.select(infestation_score(F.col("t"), F.col("f"), F.col("n"))).collect()]
    assert got == [Decimal("100.00"), Decimal("200.00"), Decimal("0.00")]


def test_result_class_is_exact(spark):
    vals = ["Passed", "passed", " Passed", "Failed for Rat Act", "Failed for Other R", "Bait applied",
            "Stoppage done", "Cleanup done", "Monitoring visit", "Rat Activity", "No access", None]
    assert one_col(spark, vals, result_class) == [
        "passed", None, None, "failed", "failed", "treated", "treated", "treated", "monitoring", "monitoring",
        None, None]


def test_iso_z_text_round_trips(spark):
    from burrow.functions.times import iso_z_text
    vals = [dt.datetime(2026, 2, 20, 10, 0, 0, 123000), dt.datetime(2026, 2, 20, 10, 0, 0, 123456),
            dt.datetime(2026, 2, 20)]
    df = spark.createDataFrame([(v,) for v in vals], "v timestamp_ntz")
    text = [r[0] for r in df.select(iso_z_text(F.col("v"))).collect()]
    assert text == ["2026-02-20T10:00:00.123Z", "2026-02-20T10:00:00.123456Z", "2026-02-20T00:00:00.000Z"]
    back = [r[0] for r in spark.createDataFrame([(t,) for t in text], "t string")
            .select(parse_iso_text(F.col("t"))).collect()]
    assert back == vals


def test_usual_times_equal_their_other_forms(spark):
    """The same moment written with an offset of zero takes the general way."""
    usual = ["2026-03-05T01:02:03.123", "2026-03-05T01:02:03.5Z", "2026-03-05 23:59:59z", "2026-02-30T00:00:00Z", "0001-01-01T00:00:00",
             "2026-03-05T24:00:00Z", "2026-03-05T12:61:00", "9999-12-31T23:59:59.999999"]
    rows = spark.createDataFrame([(x, x.rstrip("Zz") + "+00:00") for x in usual], "a string, b string")
    got = rows.select(parse_iso_text(F.col("a")).alias("a"), parse_iso_text(F.col("b")).alias("b")).collect()
    assert [r.a for r in got] == [r.b for r in got]
    assert [r.a is None for r in got] == [False, False, False, True, False, True, True, False]
