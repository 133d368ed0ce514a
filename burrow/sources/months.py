"""The cleaned table, partitioned by the month its records were created in.

A load changes mostly recent records.  With the table split by month it rewrites the months in
which something changed and leaves the files of all others as they are; Spark's dynamic
partition overwrite replaces just the partitions that are written.

A record whose creation time moves to another month is first written to its new month and then
taken out of the old one.  A run that stops between the two leaves it in both.  The next run
over the same files sees both copies (:func:`find`) and removes the older one.  Spark swaps the
folders of finished partitions one after the other; a driver lost within such a swap can cost
a month, which a rebuild from the landed files restores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from burrow.operators.joins import rows_with_keys
from burrow.schemas import INSPECTIONS

MONTH = "created_month"
KEY, VERSION = "socrata_id", "updated_at"
SCHEMA = StructType([*INSPECTIONS.fields, StructField(MONTH, StringType())])


def with_month(rows: DataFrame) -> DataFrame:
    """``rows`` with the month of creation as text, such as 2026-03; 'none' without a creation time."""
    at = F.col("created_at")
    year, month = F.year(at).cast("string"), F.month(at).cast("string")
    # every row of the table passes here, and format_string takes longer than reading a row
    text = F.concat(F.lpad(year, F.greatest(F.length(year), F.lit(4)), F.lit("0")), F.lit("-"), F.lpad(month, 2, "0"))
    return rows.withColumn(MONTH, F.coalesce(text, F.lit("none")))


def read(spark: SparkSession, path: str) -> DataFrame:
    """The table with its month column, which filters prune partitions by."""
    return spark.read.schema(SCHEMA).parquet(path)


def months_in(rows: DataFrame) -> list[str]:
    """The months that occur in ``rows``; there are never more than the calendar has."""
    return sorted(r[0] for r in rows.select(MONTH).distinct().collect())


def within(table: DataFrame, months: list[str]) -> DataFrame:
    return table.where(F.col(MONTH).isin(months))


def find(table: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where the records of ``keys`` lie, and their rows.

    Only the key, version and month columns of the whole table are read, then whole rows of the
    months that hold such a record.  The places name every copy of a record; the rows are the
    newest copies.
    """
    places = rows_with_keys(table.select(KEY, VERSION, MONTH), keys, KEY).checkpoint()
    newest = places.groupBy(KEY).agg(F.max(F.struct(VERSION, MONTH))[MONTH].alias(MONTH))
    return places.select(KEY, MONTH), within(table, months_in(newest)).join(newest, [KEY, MONTH], "left_semi")


def write(rows: DataFrame, path: str, whole: bool = False) -> None:
    """Replace the months that occur in ``rows``, or the ``whole`` table.

    A very large month is written by several tasks.
    """
    (rows.select(*SCHEMA.fieldNames()).hint("rebalance", MONTH)
     .write.mode("overwrite").option("partitionOverwriteMode", "static" if whole else "dynamic")
     .partitionBy(MONTH).parquet(path))


def outdated(places: DataFrame, arrived: DataFrame) -> DataFrame:
    """Places of copies that the records of ``arrived`` have left."""
    return places.join(arrived.select(KEY, MONTH), [KEY, MONTH], "left_anti")


def apply(spark: SparkSession, path: str, arrived: DataFrame, left: DataFrame) -> None:
    """Write changed and new records to their months, then remove the copies named by ``left``."""
    changed = arrived.where("change is not null")
    months = months_in(changed)
    if months:
        kept = within(read(spark, path), months).join(changed.select(KEY, MONTH), [KEY, MONTH], "left_anti")
        write(kept.unionByName(changed.select(*SCHEMA.fieldNames())), path)
    months = months_in(left)
    if months:
        kept = within(read(spark, path), months).join(left, [KEY, MONTH], "left_anti")
        emptied = set(months) - set(months_in(kept))
        write(kept, path)
        for month in emptied:  # a dynamic overwrite leaves a partition alone that it writes no row to
            spark.createDataFrame([], INSPECTIONS).write.mode("overwrite").parquet(f"{path}/{MONTH}={month}")
