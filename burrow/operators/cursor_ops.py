"""Keyset cursor operators of the extractor: read, filter, page, batch, advance, audit.

The cursor table is a small control table (one row per cursor write).  The driver reads
the one current row; its values become literals in the filter, so the time bound reaches
the Parquet scan as a pushed filter.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from burrow.functions.cursor import after_cursor
from burrow.operators.ranking import global_rank
from burrow.functions.times import ntz_literal

DEFAULT_PIPELINE = "inspection_feed"
EPOCH_START = dt.datetime(1970, 1, 1)
HISTORICAL_RUNNING = "HISTORICAL_RUNNING"
COMPLETE = "COMPLETE"
PAGE_SIZE = 1000


@dataclass(frozen=True)
class Cursor:
    """Position of an extract: rows strictly after ``(created_at, key)`` are new."""
    pipeline: str
    created_at: dt.datetime
    key: str | int | None
    status: str = HISTORICAL_RUNNING

    def as_columns(self) -> tuple[Column, Column]:
        return ntz_literal(self.created_at), F.lit(self.key)


def current_cursors(cursor_log: DataFrame, pipelines=(DEFAULT_PIPELINE,)) -> DataFrame:
    """Per pipeline, its latest cursor write; named pipelines never written get the default.

    Latest is by ``updated_at``, then the greater ``last_created_at``, then the greater
    ``last_id`` (null lowest).  The default is ``(1970-01-01, null, HISTORICAL_RUNNING)``.
    """
    spark = cursor_log.sparkSession
    defaults = spark.createDataFrame(
        [(p, EPOCH_START, None, HISTORICAL_RUNNING, None) for p in pipelines],
        "pipeline string, last_created_at timestamp_ntz, last_id string, status string, "
        "updated_at timestamp_ntz",
    )
    log = cursor_log.select("pipeline", "last_created_at", "last_id", "status", "updated_at")
    # a default row has a null updated_at, which sorts below every real write
    latest = (log.unionByName(defaults)
              .groupBy("pipeline")
              .agg(F.max(F.struct("updated_at", "last_created_at", "last_id", "status")).alias("c")))
    return latest.select("pipeline", "c.last_created_at", "c.last_id", "c.status", "c.updated_at")


def read_cursor(cursor_log: DataFrame, pipeline: str = DEFAULT_PIPELINE) -> Cursor:
    """The current cursor of one pipeline as driver-side values (one small row)."""
    row = (current_cursors(cursor_log.where(F.col("pipeline") == pipeline), (pipeline,))
           .first())
    return Cursor(pipeline, row["last_created_at"], row["last_id"], row["status"])


def rows_after(df: DataFrame, cursor: Cursor, ts: str, key: str) -> DataFrame:
    """Rows strictly after the cursor in ``(ts, key)`` order."""
    t, k = cursor.as_columns()
    if cursor.key is None:
        return df.where(F.col(ts) > t)
    return df.where((F.col(ts) > t) | ((F.col(ts) == t) & (F.col(key) > k)))


def lookback_rows(df: DataFrame, cursor: Cursor, ts: str, key: str, days: int) -> DataFrame:
    """Rows a lookback run reads: created at or after ``T - days``, flagged when after the cursor.

    With ``days <= 0`` the lookback is off and only rows after the cursor are read.
    """
    t, k = cursor.as_columns()
    if days <= 0:
        return rows_after(df, cursor, ts, key).withColumn("after_cursor", F.lit(True))
    bound = ntz_literal(cursor.created_at - dt.timedelta(days=days))
    return (df.where(F.col(ts) >= bound)
            .withColumn("after_cursor", after_cursor(F.col(ts), F.col(key), t, k)))


def keyset_page(df: DataFrame, cursor: Cursor, ts: str, key: str, size: int = PAGE_SIZE) -> DataFrame:
    """The first ``size`` rows after the cursor in cursor order, with 1-based ``position``.

    Planned as a top-k (TakeOrderedAndProject); the numbering runs over at most ``size`` rows.
    """
    page = rows_after(df, cursor, ts, key).orderBy(ts, key).limit(size)
    return page.withColumn("position", F.row_number().over(Window.orderBy(ts, key)).cast("int"))


def assign_batches(df: DataFrame, ts: str, key: str, size: int = PAGE_SIZE) -> DataFrame:
    """Number rows in ``(ts, key)`` order and cut them into consecutive batches of ``size``."""
    ranked = global_rank(df, [F.col(ts), F.col(key)], "row_rank")
    return ranked.withColumn("batch_no", F.floor((F.col("row_rank") - 1) / F.lit(size)).cast("long") + 1)


def batch_bounds(batched: DataFrame, ts: str, key: str) -> DataFrame:
    """One row per batch: size, first and last ``(ts, key)``, and the last row's date parts."""
    agg = batched.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(F.struct(F.col("row_rank"), F.col(ts).alias("t"), F.col(key).alias("k"))).alias("first"),
        F.max(F.struct(F.col("row_rank"), F.col(ts).alias("t"), F.col(key).alias("k"))).alias("last"),
    )
    return agg.select(
        "batch_no", "row_count",
        F.col("first.t").alias("first_ts"), F.col("first.k").alias("first_key"),
        F.col("last.t").alias("last_ts"), F.col("last.k").alias("last_key"),
        F.date_format("last.t", "yyyy").alias("year"),
        F.date_format("last.t", "MM").alias("month"),
        F.date_format("last.t", "dd").alias("day"),
    )


def high_water_mark(df: DataFrame, cursor: Cursor, ts: str, key: str) -> DataFrame:
    """The cursor a run saves: the greatest ``(ts, key)`` after the cursor, else the cursor.

    One global aggregate (partial max per task); both values come from the same row.
    """
    new = rows_after(df, cursor, ts, key)
    t, k = cursor.as_columns()
    agg = new.agg(F.max(F.struct(F.col(ts).alias("t"), F.col(key).alias("k"))).alias("m"),
                  F.count(F.lit(1)).alias("rows_after_cursor"))
    return agg.select(
        F.lit(cursor.pipeline).alias("pipeline"),
        F.when(F.col("m").isNull(), t).otherwise(F.col("m.t")).alias("last_created_at"),
        F.when(F.col("m").isNull(), k).otherwise(F.col("m.k")).alias("last_id"),
        F.col("rows_after_cursor"),
        F.lit(COMPLETE).alias("status"),
    )


def cursor_movements(cursor_log: DataFrame) -> DataFrame:
    """Each cursor write compared with the previous write of its pipeline.

    ``movement``: start, forward, still or backward under (time, id) order with a null id
    lowest; ``status_change`` when the status differs from the previous write.
    """
    w = Window.partitionBy("pipeline").orderBy(
        F.col("updated_at").asc_nulls_first(), F.col("last_created_at").asc_nulls_first(),
        F.col("last_id").asc_nulls_first())
    pos = F.struct(F.col("last_created_at"), F.col("last_id"))
    prev = F.lag(pos).over(w)
    prev_status = F.lag("status").over(w)
    first = F.row_number().over(w) == 1
    return cursor_log.select(
        "pipeline", "updated_at", "last_created_at", "last_id", "status",
        F.when(first, "start").when(pos > prev, "forward").when(pos == prev, "still")
        .otherwise("backward").alias("movement"),
        F.when(first, F.lit(False)).otherwise(~F.col("status").eqNullSafe(prev_status))
        .alias("status_change"),
    )
