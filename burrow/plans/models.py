"""Predictive jobs over the cleaned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burrow.functions.outcomes import percent_rate
from burrow.operators import breaks, gold, models
from burrow.sources.tables import read_table


def failure_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's fail rate per borough from its monthly trend history (least squares).

    An inspection dated after its own record was last written is a typing error and left out,
    since one such date would move the month to forecast.
    """
    silver = read_table(spark, data_dir, "inspections")
    written = F.greatest("created_at", "updated_at")
    silver = silver.where(written.isNull() | (F.col("inspection_date") <= written))
    return models.fail_rate_forecast(gold.monthly_trends(silver, ordered=False))


def inspection_failure_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learnt chance of a failed outcome per (type, borough, zip code, month) segment,
    with the segment's observed counts; trained on 80% of rows (stable hash split)."""
    examples = models.failure_examples(read_table(spark, data_dir, "inspections"))
    model = models.train_failure_classifier(examples)
    scored = models.score(model, examples)
    segments = scored.groupBy(*models.FEATURES).agg(
        F.sum("weight").cast("long").alias("inspections"),
        F.sum(F.col("weight") * F.col("label")).cast("long").alias("failed"),
        F.first("p_failed").alias("p_failed"))
    # undo the category prefix: '=x' is the value x, 'null' a missing value
    return segments.select(
        *[F.when(F.col(c) != "null", F.substring(F.col(c), F.lit(2), F.length(c))).alias(c) for c in models.FEATURES[:3]],
        F.when(F.col("month") != "null", F.substring("month", 2, 2).cast("int")).alias("month"),
        "inspections", "failed", "p_failed")


def fail_rate_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The months in which the fail rate of a zip code and borough shifted for good."""
    cells = gold.outcome_cells(read_table(spark, data_dir, "inspections").where("zip_code is not null"))
    series = cells.where("month is not null").select("zip_code", "borough", "month", "total_inspections", "failed")
    return breaks.rate_segments(series, ["zip_code", "borough"]).withColumn(
        "fail_rate", percent_rate(F.col("failed"), F.col("total_inspections")))
