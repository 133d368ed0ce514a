"""Streaming sources and ``foreachBatch`` sinks for bronze and silver."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from burrow.operators import cursor_ops as C
from burrow.plans import ingest, silver
from burrow.schemas import FEED_ROWS, INGEST_CURSOR, LANDED_FILES
from burrow.sources.store import TableStore

RUN_TS = dt.datetime(2027, 1, 10)


def landed_object_stream(spark: SparkSession, inbox: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed objects (``file_path, landed_at, body``) arriving as Parquet files in ``inbox``."""
    r = spark.readStream.schema(LANDED_FILES)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(inbox)


def bronze_json_stream(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Bronze batch objects written by this library, as they arrive: ``file_path, body``."""
    df = (spark.readStream.format("text").option("wholetext", "true")
          .schema("value string, year string, month string, day string, batch string")
          .load(f"{bronze_root.rstrip('/')}/raw"))
    return df.select(
        F.format_string("raw/year=%s/month=%s/day=%s/%s.json", "year", "month", "day", "batch").alias("file_path"),
        F.col("value").alias("body"))


def feed_stream(spark: SparkSession, inbox: str, name_glob: str = "*.parquet") -> DataFrame:
    """Feed rows appended as Parquet files."""
    return spark.readStream.schema(FEED_ROWS).option("pathGlobFilter", name_glob).parquet(inbox)


def _run(query_builder, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = query_builder.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def run_silver_stream(source: DataFrame, store: TableStore, checkpoint: str, run_ts: dt.datetime = RUN_TS,
                      keep_cells: bool = False, available_now: bool = True) -> StreamingQuery:
    """The cleaning load over a stream of landed objects.

    A micro-batch rewrites only the months of the cleaned table in which a record changed.  With
    ``keep_cells`` the outcome cells are kept current too, and every summary adds up from them.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        silver.run_load(store, batch.select("file_path", "body"), run_id=batch_id, run_ts=run_ts,
                        keep_cells=keep_cells)

    return _run(source.writeStream.foreachBatch(per_batch), checkpoint, available_now)


def run_quarantine_stream(source: DataFrame, quarantine_root: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Rejects of arriving landed objects written per source file (replays overwrite)."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        landed = batch.select("file_path", "body")
        silver.write_quarantine(silver.rejects(silver.annotated_elements(landed), landed), quarantine_root)

    return _run(source.writeStream.foreachBatch(per_batch), checkpoint, available_now)


def run_feed_stream(source: DataFrame, store: TableStore, bronze_root: str, checkpoint: str,
                    pipeline: str = C.DEFAULT_PIPELINE, run_ts: dt.datetime = RUN_TS,
                    available_now: bool = True) -> StreamingQuery:
    """Continuous extract: rows past the starting cursor landed per micro-batch in pages.

    The cursor at the stream's first start is kept with the store, and every micro-batch is
    filtered on it, so a row that arrives late but lies past it is landed too.  The stream's
    checkpoint sees to it that each row is read once.  Objects are named by micro-batch, so a
    replayed one rewrites its own.  The stored cursor follows as the greatest row so far.
    """
    start_table = f"{ingest.CURSOR_TABLE}_stream_start"
    start = store.read(start_table, INGEST_CURSOR)
    if start is None:
        log = store.read(ingest.CURSOR_TABLE, INGEST_CURSOR)
        store.publish({start_table: log})
        start = store.read(start_table, INGEST_CURSOR)
    since = C.read_cursor(start, pipeline)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        ingest.run_extract(batch.sparkSession, batch, store, bronze_root, pipeline=pipeline, run_ts=run_ts,
                           since=since, run_tag=f"part{batch_id}")

    return _run(source.writeStream.foreachBatch(per_batch), checkpoint, available_now)


__all__ = ["landed_object_stream", "bronze_json_stream", "feed_stream", "run_silver_stream",
           "run_quarantine_stream", "run_feed_stream"]
