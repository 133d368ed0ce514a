"""Summaries read the large table once, however often their small result is used."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from burrow.operators import gold
from burrow.operators.quality import key_violations
from burrow.operators.upsert import upsert


@pytest.mark.parametrize("job", ["upsert", "constraints"])
def test_source_is_read_once(spark, job):
    read = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(x):
        read.add(1)
        return x

    source = spark.range(100).select(counted.asNondeterministic()(F.col("id") % 10).alias("k"))
    summary = source.groupBy("k").agg(F.count("*").alias("n"))
    if job == "upsert":
        prior = spark.createDataFrame([(1, 3, 5, dt.datetime(2020, 1, 1))],
                                      "id long, k long, n long, refreshed_at timestamp_ntz")
        assert upsert(prior, summary, ["k"], dt.datetime(2021, 1, 1)).count() == 10
    else:
        assert key_violations(summary, ["k"]).count() == 0
    assert read.value == 100


def test_three_summaries_from_one_read(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(x):
        read.add(1)
        return "Queens" if x % 2 else "Bronx"

    rows = spark.range(100).select(
        counted.asNondeterministic()("id").alias("borough"), F.lit("10001").alias("zip_code"),
        F.lit("Passed").alias("result"), F.lit("2026-02-03 04:05:06").cast("timestamp_ntz").alias("inspection_date"))
    boroughs, trends, hotspots = gold.all_summaries(rows)
    for summary in (boroughs, trends, hotspots):
        assert [r.total_inspections for r in summary.collect()] == [50, 50]
    assert {str(r.last_inspection_date) for r in boroughs.collect()} == {"2026-02-03 04:05:06"}
    assert read.value == 100
