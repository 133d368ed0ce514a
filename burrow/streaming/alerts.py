"""Alerts for inspections that newly turn out failed, while landed files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from burrow.functions.outcomes import is_class
from burrow.operators.validate import clean_records

ALERTS = ("socrata_id string, file_path string, pos int, result string, inspection_date timestamp_ntz, "
          "borough string, zip_code string, updated_at timestamp_ntz")
ALERT_COLUMNS = [c.split()[0] for c in ALERTS.split(", ")]
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _watcher(columns: list[str]):
    # defined here so that it is shipped by value to the Python workers
    from pyspark.sql import Row
    from pyspark.sql.streaming import StatefulProcessor

    class NewFailures(StatefulProcessor):
        """Keeps, per inspection, its current version's time and whether it can still raise an alert."""

        def init(self, handle) -> None:
            self.current = handle.getValueState("current", "version long, settled boolean")

        def handleInputRows(self, key, rows, timerValues):
            current = self.current.get()
            version, settled = current or (None, False)
            if settled:
                return
            rows = sorted(rows, key=lambda r: (r["file_path"], r["pos"]))
            if not current:
                version = rows[0]["stored_version"]
            known = version is not None
            for row in rows:
                if known and (row["version"] is None or row["version"] <= version):
                    continue
                known, version = True, row["version"]
                # without a time, the row is never replaced
                settled = row["failed"] or version is None
                if row["failed"]:
                    yield Row(**{c: row[c] for c in columns})
                if settled:
                    break
            self.current.update((version, settled))

        def close(self) -> None:
            pass

    return NewFailures()


def _watched(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.select(*columns, F.unix_micros(F.col("updated_at").cast("timestamp")).alias("version"),
                       is_class(F.col("result"), "failed").alias("failed"))


def new_failures(arriving: DataFrame, stored: DataFrame) -> DataFrame:
    """The record with which each inspection first became a failed one, over a stream of landed files.

    Files must arrive in the order of their paths.  ``stored`` is the cleaned table as it was before
    the stream's first start, also at a restart.  An inspection is alerted once, whatever arrives
    later; one that is stored as failed never is.  A micro-batch puts the versions of one inspection
    in order in memory.

    Stored rows are looked up as records arrive, so state is kept only for inspections that had some.
    """
    records = _watched(clean_records(arriving), *ALERT_COLUMNS)
    before = _watched(stored, "socrata_id").select(
        "socrata_id", F.col("version").alias("stored_version"),
        (F.col("version").isNull() | F.coalesce("failed", F.lit(False))).alias("stored_settled"))
    open_records = records.join(before, "socrata_id", "left").where("stored_settled is not true")
    return open_records.drop("stored_settled").groupBy("socrata_id").transformWithState(
        _watcher(ALERT_COLUMNS), ALERTS, "append", "none")


def run_failure_alerts(arriving: DataFrame, stored: DataFrame, path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append :func:`new_failures` to the Parquet files in ``path``; a restart neither loses nor repeats any."""
    spark = arriving.sparkSession
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)  # the store that this kind of state needs
    try:
        trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
        query = (new_failures(arriving, stored).writeStream.format("parquet").outputMode("append")
                 .option("checkpointLocation", checkpoint).trigger(**trigger).start(path))
    finally:
        spark.conf.set(PROVIDER, before)
    if available_now:
        query.awaitTermination()
    return query
