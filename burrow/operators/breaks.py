"""Lasting shifts in a rate: the best cut of a monthly series into segments of constant rate."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# the workers need numpy and pandas, but not this package
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Cuts whose costs differ by no more than this are equally good.
SAME_COST = 1e-6


def segment_starts(total: np.ndarray, hits: np.ndarray) -> list[int]:
    """First positions of the segments with the least cost, the fewest and earliest on ties.

    A segment costs the entropy of its rate over its rows, and each one after the first adds the
    logarithm of all rows.
    """
    size = len(total)
    at = np.concatenate([[0], np.cumsum(total)]), np.concatenate([[0], np.cumsum(hits)])
    n, k = (np.maximum(c[None, :] - c[:, None], 0).astype(float) for c in at)
    part = lambda x: x * np.log(np.where(x > 0, x, 1) / np.where(n > 0, n, 1))
    place = np.arange(size + 1)
    cost = np.where(place[None, :] > place[:, None], -part(k) - part(n - k), np.inf)
    extra = np.log(at[0][-1])
    best = np.full(size + 1, -extra)  # of everything from a place on, in any number of segments
    for i in range(size - 1, -1, -1):
        best[i] = (cost[i, i + 1:] + extra + best[i + 1:]).min()
    limit = best[0] + SAME_COST
    rest = [cost[:, size]]  # the same, in one segment, in two, and so on
    while rest[-1][0] > limit:
        rest.append((cost + extra + rest[-1][None, :]).min(axis=1))
    starts, spent = [0], 0.0
    for later in reversed(rest[:-1]):
        here = spent + cost[starts[-1]] + extra
        starts.append(int(np.flatnonzero(here + later <= limit)[0]))
        spent = here[starts[-1]]
    return starts


def rate_segments(series: DataFrame, keys: list[str]) -> DataFrame:
    """Segments of each series of ``series`` (``keys``, month, total_inspections, failed).

    Returns ``keys``, segment_no, first_month, last_month and both sums.  A series has one row a
    month, so it is small however many inspections it stands for.
    """
    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("month", ignore_index=True)
        starts = segment_starts(rows["total_inspections"].to_numpy(), rows["failed"].to_numpy())
        rows["segment_no"] = np.searchsorted(starts, rows.index, side="right")
        return rows.groupby([*keys, "segment_no"], as_index=False).agg(
            first_month=("month", "first"), last_month=("month", "last"),
            total_inspections=("total_inspections", "sum"), failed=("failed", "sum"))

    named = ", ".join(f"{k} {series.schema[k].dataType.simpleString()}" for k in keys)
    return series.groupBy(*keys).applyInPandas(
        cut, f"{named}, segment_no int, first_month date, last_month date, total_inspections long, failed long")
