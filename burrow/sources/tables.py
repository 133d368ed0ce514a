"""Typed reads of the stored tables (one Parquet dataset per table under a data folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from burrow import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` under its declared schema (no inference)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_silver_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table under its declared fourteen-column layout."""
    return read_table(spark, data_dir, "inspections").select(*schemas.INSPECTIONS.fieldNames())
