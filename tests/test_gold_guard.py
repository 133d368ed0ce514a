"""Summaries are built only from a cleaned table whose load came to its end."""

import datetime as dt

import pytest

from burrow.plans import silver
from burrow.sources.tables import read_table


def test_unfinished_load_is_refused(spark, small_dir):
    store = silver.seeded_store(spark, small_dir, "guard")
    assert silver.loaded_table(store).count() == read_table(spark, small_dir, "inspections").count()
    landed = read_table(spark, small_dir, "landed_files")
    silver.run_load(store, landed, 1, dt.datetime(2027, 1, 10), publish_log=False)
    with pytest.raises(RuntimeError, match="no finished cleaning load"):
        silver.loaded_table(store)
    silver.run_load(store, landed, 2, dt.datetime(2027, 1, 10))
    assert silver.loaded_table(store).count() > 0
