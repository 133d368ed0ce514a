"""Newer-wins merge of arriving record versions into the current-state table.

Rule (a fold over arrivals, the stored row arriving first): the first arrival of a key
becomes its row; a later arrival replaces the whole row only when both its ``updated_at``
and the current row's are non-null and the incoming one is strictly greater.  Hence an equal
time keeps the earlier row, a null incoming time never wins, and a stored null time freezes
the row.

Set-based form.  Per key, the fold's result depends only on (a) the first arrival and (b)
the earliest arrival carrying the greatest non-null ``updated_at``.  Both are computed by
one aggregation of the increment (``min_by`` with partial aggregation, so a key repeated in
many files is combined map-side before the shuffle).  The stored table is then read twice:

* once to fetch the rows of the incoming keys.  They are decided and checkpointed together
  with the new keys, so everything that follows from a change works on the increment's size;
* once to copy the rows of all other keys.

Both are joins on the key alone.  When the incoming keys fit ``broadcast_bytes`` they are
broadcast and the stored table isn't shuffled; otherwise both sides are shuffled.

New keys get surrogate ids ``max(stored id) + k`` in order of first arrival, numbered with
the distributed ranking (no single-partition window).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burrow.operators.ranking import global_rank
from burrow.schemas import SILVER_FIELDS
from burrow.session import checkpoint_root

# Upper bound on the size of the incoming keys for a broadcast.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
KEY = "socrata_id"
VERSION = "updated_at"


def _record(cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def reduce_increment(incoming: DataFrame, fields: list[str] = SILVER_FIELDS, key: str = KEY,
                     version: str = VERSION, arrival_cols: list[str] = ("file_path", "pos")) -> DataFrame:
    """One row per incoming key: its first arrival and its best arrival.

    ``incoming`` carries ``fields`` plus the arrival order ``file_path, pos``.  Best is the
    greatest non-null version, earliest arrival among ties (null when no version is set).
    """
    arrival = F.struct(*[F.col(c) for c in arrival_cols])
    rec = F.struct(*[F.col(c) for c in fields + ["file_path", "pos"]], arrival.alias("__arrival"))
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(version))
    newest = F.struct(F.col(version).isNull(), -micros, *[F.col(c) for c in arrival_cols])
    return incoming.groupBy(key).agg(
        F.min_by(rec, arrival).alias("first"),
        F.min_by(rec, newest).alias("best"),
    )


def _decide(stored_version: Column, has_stored: Column) -> tuple[Column, Column]:
    """(takes_best, takes_first) for a key given its stored version and reduced increment."""
    best_v = F.col(f"best.{VERSION}")
    first_v = F.col(f"first.{VERSION}")
    replaces_stored = has_stored & stored_version.isNotNull() & best_v.isNotNull() & (best_v > stored_version)
    new_takes_best = ~has_stored & first_v.isNotNull()
    new_takes_first = ~has_stored & first_v.isNull()
    return replaces_stored | new_takes_best, new_takes_first


def _touched_and_rest(stored: DataFrame | None, incoming: DataFrame, fields: list[str], key: str,
                      broadcast_bytes: int, arrival_cols: list[str]) -> tuple[DataFrame, DataFrame | None]:
    """The decided rows of all incoming keys, checkpointed, and the stored rows of other keys."""
    checkpoint_root(incoming.sparkSession)
    inc = reduce_increment(incoming, fields, key, arrival_cols=list(arrival_cols)).checkpoint()
    old_type = "struct<" + ",".join(f"{c}:{incoming.schema[c].dataType.simpleString()}" for c in fields) + ">"
    rest = None
    if stored is None:
        found = inc.withColumns({"id": F.lit(None).cast("long"), "old": F.lit(None).cast(old_type)})
    else:
        keys = inc.select(key)
        # a broadcast key takes its own bytes and some 32 of the row and the hash table
        if (inc.agg(F.sum(F.octet_length(key) + 32)).first()[0] or 0) <= broadcast_bytes:
            keys = F.broadcast(keys)
        rows = stored.select("id", *fields)
        rest = rows.join(keys, key, "left_anti")
        hits = rows.join(keys, key, "left_semi").select(key, "id", _record(fields).cast(old_type).alias("old"))
        found = inc.join(hits, key, "left")
    has_stored = F.col("old").isNotNull()
    takes_best, takes_first = _decide(F.col(f"old.{VERSION}"), has_stored)

    def winner(c: str, otherwise: Column) -> Column:
        return F.when(takes_best, F.col(f"best.{c}")).when(takes_first, F.col(f"first.{c}")).otherwise(otherwise)

    touched = found.select(
        "id", *[winner(c, F.col(f"old.{c}")).alias(c) for c in fields],
        F.when((takes_best | takes_first) & has_stored, "update").when(~has_stored, "insert").alias("change"),
        winner("file_path", F.lit(None)).alias("from_file"), winner("pos", F.lit(None)).alias("from_pos"),
        "old", F.col("first.__arrival").alias("__first"))
    return touched.checkpoint(), rest


def merge_newer_wins(stored: DataFrame | None, incoming: DataFrame,
                     fields: list[str] = SILVER_FIELDS, key: str = KEY,
                     broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                     arrival_cols: list[str] = ("file_path", "pos")) -> DataFrame:
    """Merge ``incoming`` (fields + file_path, pos) into ``stored`` (id + fields).

    Returns one row per key in either input with ``id`` (null for new keys, see
    :func:`merge_into_table`), the winning ``fields``, ``change`` ('insert', 'update' or null
    when the stored row stays), ``from_file``/``from_pos`` of the winning arrival and
    ``old`` (the stored row's fields; null for new keys and for keys that nothing arrived for).
    """
    touched, rest = _touched_and_rest(stored, incoming, fields, key, broadcast_bytes, arrival_cols)
    return _with_rest(touched.drop("__first"), rest)


def _with_rest(touched: DataFrame, rest: DataFrame | None) -> DataFrame:
    return touched if rest is None else touched.unionByName(rest, allowMissingColumns=True)


def _numbered(touched: DataFrame, last_id: int) -> DataFrame:
    """``touched`` with ids for its new keys, counted on from ``last_id`` in order of first arrival."""
    is_new = F.coalesce(F.col("change") == "insert", F.lit(False))
    new = global_rank(touched.where(is_new), [F.col("__first")], "__k")
    new = new.withColumn("id", F.lit(last_id).cast("long") + F.col("__k")).drop("__k")
    return touched.where(~is_new).unionByName(new).drop("__first")


def greatest_id(stored: DataFrame | None) -> int:
    return 0 if stored is None else stored.agg(F.max("id")).first()[0] or 0


def merge_arrivals(stored: DataFrame, incoming: DataFrame, last_id: int,
                   broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                   arrival_cols: list[str] = ("file_path", "pos")) -> DataFrame:
    """The rows that the incoming keys have after the merge, and no others.

    ``stored`` needs to hold the rows of those keys only; ``last_id`` is the whole table's greatest id.
    """
    touched, _ = _touched_and_rest(stored, incoming, SILVER_FIELDS, KEY, broadcast_bytes, arrival_cols)
    return _numbered(touched, last_id)


def merge_into_table(stored: DataFrame | None, incoming: DataFrame,
                     broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                     arrival_cols: list[str] = ("file_path", "pos")) -> DataFrame:
    """The silver table after merging ``incoming``: id + fields + change provenance.

    New keys get ``max(stored id) + k``, k in order of first arrival; existing ids never change.
    """
    touched, rest = _touched_and_rest(stored, incoming, SILVER_FIELDS, KEY, broadcast_bytes, arrival_cols)
    return _with_rest(_numbered(touched, greatest_id(stored)), rest)
