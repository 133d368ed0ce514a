"""Bronze sink: batches of source rows landed as JSON arrays in date partitions.

Each batch becomes one object holding one JSON array, under
``<root>/raw/year=YYYY/month=MM/day=DD/batch=<name>/`` where the date is that of the
batch's **last** row and ``name`` is ``batch_<last created time>_<last id>`` (no colons).
Every source field is kept, nulls included.  A replayed batch has the same name and replaces
the earlier object (dynamic partition overwrite), so a restart never duplicates rows.

The array is assembled per batch with ``collect_list`` over a group bounded by the page
size (1,000 rows), after a shuffle that spreads batches over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burrow.functions.times import compact_z_text, iso_z_text
from burrow.schemas import FEED_TEXT_FIELDS


def feed_record(source_fields: list[str] = FEED_TEXT_FIELDS) -> Column:
    """A feed row as a source record: system keys with colons, times as ISO text with Z."""
    return F.struct(
        F.col("src_id").alias(":id"),
        iso_z_text(F.col("src_created_at")).alias(":created_at"),
        iso_z_text(F.col("src_updated_at")).alias(":updated_at"),
        *[F.col(c) for c in source_fields],
    )


def batch_name(last_ts: Column, last_key: Column, suffix: Column | None = None) -> Column:
    name = F.concat(F.lit("batch_"), compact_z_text(last_ts),
                    F.lit("_"), F.regexp_replace(last_key, r"[^A-Za-z0-9._-]", "_"))
    return F.concat(name, F.lit("_"), suffix) if suffix is not None else name


def batch_bodies(batched: DataFrame, bounds: DataFrame, record: Column,
                 run_tag: str | None = None) -> DataFrame:
    """One row per batch: ``year, month, day, batch, body`` (the JSON array text)."""
    rows = batched.select("batch_no", "row_rank", record.alias("rec"))
    arrays = rows.groupBy("batch_no").agg(
        F.array_sort(F.collect_list(F.struct("row_rank", "rec"))).alias("items"))
    suffix = F.lit(run_tag) if run_tag else None
    return arrays.join(bounds, "batch_no").select(
        "batch_no", "year", "month", "day",
        batch_name(F.col("last_ts"), F.col("last_key"), suffix).alias("batch"),
        F.to_json(F.transform("items", lambda x: x["rec"]), {"ignoreNullFields": "false"}).alias("body"),
    )


def write_batches(bodies: DataFrame, root: str) -> None:
    """Write each batch body as one text object in its date and batch partition."""
    (bodies.repartition("year", "month", "day", "batch")
     .select("year", "month", "day", "batch", "body")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month", "day", "batch")
     .text(f"{root.rstrip('/')}/raw"))


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """Landed batches written by :func:`write_batches` as ``(file_path, landed_at, body)``.

    ``file_path`` is ``raw/year=../month=../day=../<batch>.json``, the layout of the source.
    """
    df = (spark.read.option("wholetext", "true").option("basePath", f"{root.rstrip('/')}/raw")
          .text(f"{root.rstrip('/')}/raw"))
    if "batch" not in df.columns:  # nothing has landed yet, so there are no partitions
        return spark.createDataFrame([], "file_path string, landed_at timestamp_ntz, body string")
    return df.select(
        F.format_string("raw/year=%s/month=%s/day=%s/%s.json",
                        F.col("year").cast("string"), F.lpad(F.col("month").cast("string"), 2, "0"),
                        F.lpad(F.col("day").cast("string"), 2, "0"), F.col("batch")).alias("file_path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("value").alias("body"),
    )
