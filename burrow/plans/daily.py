"""The whole daily run as one Spark application.

1. extract: feed rows after the stored cursor landed as bronze batches; cursor saved after;
2. load: waiting landed files (path order), then the new batches (batch order), validated,
   cleaned, quarantined, merged newer-wins and logged, published together;
3. gold: the three summaries rebuilt from that one silver snapshot, published together,
   then the 33 checks.  Step 3 runs only when step 2 succeeded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burrow.plans import gold as gold_jobs
from burrow.plans import ingest, silver
from burrow.sources import bronze
from burrow.sources.store import TableStore
from burrow.sources.tables import read_table, table_path
from burrow.session import work_dir

RUN_TS = dt.datetime(2027, 1, 10)


def run_daily(spark: SparkSession, data_dir: str, store: TableStore, run_ts: dt.datetime = RUN_TS) -> dict:
    """Run extract, load and gold against ``store``; returns the published gold paths and checks."""
    bronze_root = f"{store.root}/bronze"
    ingest.run_extract(spark, read_table(spark, data_dir, "feed_rows"), store, bronze_root, run_ts=run_ts)
    landed = (read_table(spark, data_dir, "landed_files").select("file_path", "body")
              .withColumn("__src", F.lit(0)))
    new = bronze.read_batches(spark, bronze_root).select("file_path", "body").withColumn("__src", F.lit(1))
    silver.run_load(store, landed.unionByName(new), run_id=1, run_ts=run_ts,
                    arrival_cols=("__src", "file_path", "pos"))
    staged = gold_jobs.rebuild_gold(silver.loaded_table(store), store)
    checks = gold_jobs.check_gold(spark, staged)
    store.publish({"gold_checks": checks})
    return {"gold": staged, "checks": store.read("gold_checks")}


def daily_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily run; returns the borough summary it published."""
    store = TableStore(spark, work_dir(spark, "daily"))
    store.commit({"inspections": table_path(data_dir, "inspections"),
                  "processed_files": table_path(data_dir, "processed_files"),
                  "ingest_cursor": table_path(data_dir, "ingest_cursor")})
    out = run_daily(spark, data_dir, store)
    return spark.read.parquet(out["gold"][gold_jobs.BOROUGH_TABLE])
