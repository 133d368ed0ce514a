"""Streaming the bronze objects this library writes equals loading them in batch."""

import datetime as dt
import os

from burrow.plans import ingest, silver
from burrow.schemas import INSPECTIONS
from burrow.session import work_dir
from burrow.sources import bronze
from burrow.sources.store import TableStore
from burrow.sources.tables import read_table, table_path
from burrow.streaming import jobs


def test_bronze_json_stream_equals_batch_load(spark, small_dir):
    store = ingest.seeded_extract_store(spark, small_dir, "test-bronze-stream")
    root = f"{store.root}/bronze"
    ingest.run_extract(spark, read_table(spark, small_dir, "feed_rows"), store, root, page_size=100)

    def fresh(label):
        st = TableStore(spark, work_dir(spark, label))
        st.commit({"inspections": table_path(small_dir, "inspections")})
        return st

    batch_store = fresh("test-bronze-batch")
    want = silver.run_load(batch_store, bronze.read_batches(spark, root), 1, dt.datetime(2027, 1, 10))
    stream_store = fresh("test-bronze-stream-load")
    ckpt = os.path.join(stream_store.root, "_ckpt")
    jobs.run_silver_stream(jobs.bronze_json_stream(spark, root), stream_store, ckpt)
    # a restart with nothing new changes nothing
    jobs.run_silver_stream(jobs.bronze_json_stream(spark, root), stream_store, ckpt)
    got = stream_store.read("inspections", INSPECTIONS)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert stream_store.read("processed_files").count() == bronze.read_batches(spark, root).count()
