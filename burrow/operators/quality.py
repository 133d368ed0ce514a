"""Declarative shape checks on tables: not_null, unique and accepted_values.

Each table is checked in one aggregation pass for all of its not-null columns; unique and
accepted-values checks are one grouped aggregation each.  The report has one row per check:
``table_name, column_name, check_name, failures, passed``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burrow.functions.outcomes import BOROUGHS
from burrow.session import checkpoint_root


def not_null_checks(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Rows with a null, per column, in one pass over ``df``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    rows = counts.unpivot([], columns, "column_name", "failures")
    return rows.select(F.lit(table).alias("table_name"), "column_name",
                       F.lit("not_null").alias("check_name"), "failures")


def unique_check(df: DataFrame, table: str, column: str) -> DataFrame:
    """Distinct non-null values occurring more than once."""
    dup = (df.where(F.col(column).isNotNull()).groupBy(column).count().where("count > 1")
           .agg(F.count(F.lit(1)).alias("failures")))
    return dup.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                      F.lit("unique").alias("check_name"), "failures")


def accepted_values_check(df: DataFrame, table: str, column: str, values: list[str]) -> DataFrame:
    """Distinct non-null values outside ``values`` (case-sensitive)."""
    bad = (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
           .agg(F.count_distinct(column).alias("failures")))
    return bad.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                      F.lit("accepted_values").alias("check_name"), "failures")


def finish(checks: list[DataFrame]) -> DataFrame:
    out = reduce(DataFrame.unionByName, checks)
    return out.withColumn("failures", F.col("failures").cast("long")).withColumn(
        "passed", F.col("failures") == 0)


def gold_checks(borough: DataFrame, monthly: DataFrame, hotspots: DataFrame,
                names: tuple[str, str, str], time_keys: tuple[str, str]) -> DataFrame:
    """The 33 declared checks of the three summary tables."""
    b_name, m_name, h_name = names
    y, m = time_keys
    b_cols = ["borough", "total_inspections", "passed", "pass_rate", "failed", "fail_rate", "treated",
              "treated_rate", "monitoring", "monitoring_rate", "last_inspection_date"]
    m_cols = [y, m, "borough", "total_inspections", "passed", "pass_rate", "failed", "fail_rate",
              "treated", "treated_rate", "monitoring", "monitoring_rate"]
    h_cols = ["zip_code", "borough", "total_inspections", "failed", "fail_rate", "treated",
              "treated_rate", "infestation_score"]
    return finish([
        not_null_checks(borough, b_name, b_cols),
        unique_check(borough, b_name, "borough"),
        not_null_checks(monthly, m_name, m_cols),
        not_null_checks(hotspots, h_name, h_cols),
        accepted_values_check(hotspots, h_name, "borough", BOROUGHS),
    ])


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows that break key rules: 'null_key' when any key is null, 'duplicate_key' when
    another row has the same all-non-null key.  ``df`` is computed once."""
    checkpoint_root(df.sparkSession)
    df = df.checkpoint()
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    nulls = df.where(any_null).withColumn("violation", F.lit("null_key"))
    dup_keys = df.where(~any_null).groupBy(*keys).count().where("count > 1").select(*keys)
    dups = df.join(dup_keys, keys, "left_semi").withColumn("violation", F.lit("duplicate_key"))
    return nulls.unionByName(dups)


class KeyConstraintError(ValueError):
    pass


def assert_valid_keys(df: DataFrame, keys: list[str], what: str) -> None:
    """Refuse a write whose key columns hold a null or a repeated key."""
    bad = key_violations(df.select(*keys), keys).limit(1).collect()
    if bad:
        raise KeyConstraintError(f"{what}: {bad[0]['violation']} on {keys}: {bad[0].asDict()}")
