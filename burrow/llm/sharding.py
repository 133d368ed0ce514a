"""Deal documents to shards that are alike in bytes, tokens and rows.

Documents fall into a bounded number of units by a hash of their text, so equal texts stay
together.  A unit too large for fine balance is split between its texts, and only the copies of
a single text that is itself too large are spread.  The units' sizes are then packed on the driver: largest first, each into the shard where the dot product of its size vector and
the shard's remaining capacity is highest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burrow.session import checkpoint_root

SHARDS = 40
#: Units before large ones are split; this bounds what the driver packs.
UNITS = 1 << 13
#: No unit is meant to exceed this fraction of a shard's bytes or rows.
UNIT_FRACTION = 1 / 64
#: Bytes that every row costs besides its text.
ROW_BYTES = 16


def text_bytes(text: Column) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def pack_vectors(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each size vector (one row each); the first dimension is balanced closest."""
    total = sizes.sum(axis=0).astype(float)
    scaled = sizes / np.where(total > 0, total, 1) * shards
    scaled[:, 0] *= 4
    room = np.tile(scaled.sum(axis=0) / shards, (shards, 1))
    out = np.zeros(len(sizes), dtype=np.int64)
    for i in np.argsort(-scaled.sum(axis=1), kind="stable"):
        out[i] = best = int(np.argmax(room @ scaled[i]))
        room[best] -= scaled[i]
    return _even_out(sizes[:, 0].astype(np.int64), out, shards)


def _even_out(sizes: np.ndarray, shard: np.ndarray, shards: int) -> np.ndarray:
    """Swap units between the largest and the smallest shard while that brings them closer."""
    load = np.bincount(shard, sizes, shards).astype(np.int64)
    for _ in range(50 * shards):
        high, low = int(np.argmax(load)), int(np.argmin(load))
        gap = load[high] - load[low]
        a, b = np.flatnonzero(shard == high), np.flatnonzero(shard == low)
        if not len(a) or not len(b):
            break
        gain = sizes[a][:, None] - sizes[b]
        i, j = np.unravel_index(np.argmin(np.abs(gap - 2 * gain)), gain.shape)
        if abs(gap - 2 * gain[i, j]) >= gap:
            break
        shard[a[i]], shard[b[j]] = low, high
        load[high] -= gain[i, j]
        load[low] += gain[i, j]
    return shard


def _pieces(groups: pd.DataFrame, most: np.ndarray) -> np.ndarray:
    """Into how many units each group must be split so that none exceeds ``most`` bytes and rows."""
    return np.ceil(groups[["size", "n"]].to_numpy(dtype=float) / most).max(axis=1, initial=1).astype("int64")


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The shard and the place in it of every row of ``docs`` (doc_id, text).

    Columns: doc_id, size, text_crc32, tokens, shard, slot.  ``size`` is the text's bytes in
    UTF-8 plus 16, ``tokens`` its blanks plus one; a null text has neither bytes nor a
    checksum.  Slots count from 0 in each shard without gaps.  Rows of equal text share a
    shard unless together they exceed 1/64 of one.  Repeated rows each get a slot.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    text = F.col("text")
    rows = docs.select(
        "doc_id", text_bytes(text).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.coalesce(F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1, F.lit(0))
        .cast("long").alias("tokens"),
        F.xxhash64("text").alias("text_key"),
        F.pmod(F.xxhash64("text"), F.lit(UNITS)).cast("int").alias("cell")).checkpoint()
    measures = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("n")]
    cells = rows.groupBy("cell").agg(*measures).toArrow().to_pandas()
    most = np.maximum(cells[["size", "n"]].sum().to_numpy() * UNIT_FRACTION / shards, 1)
    cells["pieces"] = _pieces(cells, most)
    pieces = spark.createDataFrame(pa.Table.from_pandas(cells[["cell", "pieces"]], preserve_index=False))
    dealt = rows.join(F.broadcast(pieces), "cell")
    # texts whose copies exceed a unit; the limit is a share of the total, so there are few
    large = (dealt.where("pieces > 1").groupBy("text_key").agg(*measures)
             .where((F.col("size") > float(most[0])) | (F.col("n") > float(most[1]))).toArrow().to_pandas())
    large["copies_in"] = _pieces(large, most)
    large["offset"] = cells["pieces"].max() + large["copies_in"].cumsum() - large["copies_in"]
    spread = spark.createDataFrame(pa.Table.from_pandas(
        large[["text_key", "copies_in", "offset"]].astype("int64"), preserve_index=False))
    split = (dealt.join(F.broadcast(spread), "text_key", "left").withColumn("piece", F.coalesce(
        F.col("offset") + F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("copies_in")),
        F.pmod(F.xxhash64("text_key", F.lit(1)), F.col("pieces")))))
    units = split.groupBy("cell", "piece").agg(*measures).toArrow().to_pandas()
    units = units.sort_values(["cell", "piece"], ignore_index=True)
    units["shard"] = pack_vectors(units[["size", "tokens", "n"]].to_numpy(), shards)
    units["before"] = units.groupby("shard")["n"].cumsum() - units["n"]
    placed = spark.createDataFrame(pa.Table.from_pandas(
        units[["cell", "piece", "shard", "before"]], preserve_index=False))
    place = F.row_number().over(Window.partitionBy("cell", "piece").orderBy("doc_id", "text_crc32"))
    return (split.withColumn("place", place).join(F.broadcast(placed), ["cell", "piece"])
            .select("doc_id", "size", "text_crc32", "tokens", F.col("shard").cast("int"),
                    (F.col("before") + F.col("place") - 1).alias("slot")))
