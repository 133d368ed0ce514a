"""Key joins between a large table and a small key set, broadcasting only what is bounded.

Spark can broadcast only the right side of a semi or anti join.  When the large table is
the left side of an anti join ("bronze objects not yet loaded"), the plain plan shuffles the
large side.  These helpers first reduce the question to key columns, then broadcast the small
key set behind a row-count check, falling back to a shuffled join above the bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Key sets up to this many rows are broadcast (a few tens of MB of short keys).
DEFAULT_BROADCAST_KEYS = 1_000_000


def _maybe_broadcast(keys: DataFrame, limit: int) -> DataFrame:
    return F.broadcast(keys) if keys.count() <= limit else keys


def rows_with_keys(big: DataFrame, keys: DataFrame, key: str, limit: int = DEFAULT_BROADCAST_KEYS) -> DataFrame:
    """Rows of ``big`` whose ``key`` occurs in ``keys``; the big side is never shuffled when
    the key set is within ``limit``."""
    k = keys.select(key).distinct().checkpoint(eager=True)
    return big.join(_maybe_broadcast(k, limit), key, "left_semi")


def rows_without_keys(small: DataFrame, big_keys: DataFrame, key: str,
                      limit: int = DEFAULT_BROADCAST_KEYS) -> DataFrame:
    """Rows of ``small`` whose ``key`` does not occur in ``big_keys``.

    The big key column is streamed once against the broadcast keys of ``small`` to find the
    keys present; the anti join then runs between two small frames.
    """
    cand = small.select(key).distinct().checkpoint(eager=True)
    if cand.count() > limit:
        return small.join(big_keys.select(key), key, "left_anti")
    present = big_keys.select(key).join(F.broadcast(cand), key, "left_semi").distinct()
    return small.join(present, key, "left_anti")


def new_objects(landed: DataFrame, log: DataFrame, key: str = "file_path",
                limit: int = DEFAULT_BROADCAST_KEYS) -> DataFrame:
    """Landed objects (with bodies) whose path is not in the load log.

    The anti join runs on paths only; bodies are then fetched with a semi join against the
    broadcast list of waiting paths, so bodies are never shuffled for the comparison.
    """
    waiting = landed.select(key).join(log.select(key), key, "left_anti")
    return rows_with_keys(landed, waiting, key, limit)
