"""Keyed upsert of a freshly computed gold result onto its stored version.

Keys found now take the new measures and the run's ``refreshed_at``; they keep their stored
id, or get an id unused in the stored table (``max(id) + k`` in key order).  Keys only in
the stored table are returned unchanged.  Gold tables are bounded by their key domains
(boroughs, months, zip codes), so the full outer join on the keys is a small shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burrow.operators.quality import assert_valid_keys
from burrow.operators.ranking import global_rank
from burrow.functions.times import ntz_literal
from burrow.session import checkpoint_root


def upsert(prior: DataFrame, new: DataFrame, keys: list[str], run_ts: dt.datetime) -> DataFrame:
    """Rows of ``prior`` and ``new`` merged on ``keys`` with ids and refresh stamps.

    Adds a ``__status`` column: 'inserted', 'updated' or 'kept'.
    """
    checkpoint_root(new.sparkSession)
    new = new.checkpoint()  # a small summary of a large table, used several times below
    assert_valid_keys(new, keys, "new result")
    measures = [c for c in new.columns if c not in keys]
    p = prior.select(*keys, *[F.col(c).alias(f"p__{c}") for c in prior.columns if c not in keys])
    n = new.select(*keys, *[F.col(c).alias(f"n__{c}") for c in measures], F.lit(True).alias("__in_new"))
    j = p.join(n, keys, "full_outer")
    in_new = F.col("__in_new").isNotNull()
    in_prior = F.col("p__id").isNotNull()
    cols = [F.col("p__id").alias("id"), *keys]
    for c in measures:
        cols.append(F.when(in_new, F.col(f"n__{c}")).otherwise(F.col(f"p__{c}")).alias(c))
    cols.append(F.when(in_new, ntz_literal(run_ts)).otherwise(F.col("p__refreshed_at"))
                .alias("refreshed_at"))
    cols.append(F.when(in_new & in_prior, "updated").when(in_new, "inserted").otherwise("kept")
                .alias("__status"))
    merged = j.select(*cols)
    base = prior.agg(F.max("id")).first()[0] or 0
    fresh = global_rank(merged.where(F.col("id").isNull()), [F.col(k) for k in keys], "__k")
    fresh = fresh.withColumn("id", F.lit(base).cast("long") + F.col("__k")).drop("__k")
    return merged.where(F.col("id").isNotNull()).unionByName(fresh)


def upsert_report(table_name: str, upserted: DataFrame, set_aside: int = 0) -> DataFrame:
    """One row: inserted, updated, kept, rows_after and set_aside counts of an upsert."""
    s = F.col("__status")
    return upserted.agg(
        F.count_if(s == "inserted").alias("inserted"),
        F.count_if(s == "updated").alias("updated"),
        F.count_if(s == "kept").alias("kept"),
    ).select(
        F.lit(table_name).alias("table_name"), "inserted", "updated", "kept",
        (F.col("inserted") + F.col("updated") + F.col("kept")).alias("rows_after"),
        F.lit(set_aside).cast("long").alias("set_aside"),
    )
