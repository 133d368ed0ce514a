"""Distributed dense numbering in a total order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.  Instead:

1. range-partition the rows on the order keys (Spark samples the keys to pick boundaries,
   so partitions are balanced even when one day or one source holds a third of the rows)
   and sort within each partition;
2. tag each row with its partition id and its position inside the partition, and write the
   tagged rows to the checkpoint folder, so both passes below see identical partitions even
   if an executor is lost and work is recomputed;
3. count rows per partition (one small row per partition), turn the counts into starting
   offsets with a running sum over that small table, and broadcast the offsets -- their
   size is bounded by the partition count, not by the data;
4. rank = offset of the partition + position inside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from burrow.session import checkpoint_root

_PID, _POS = "__rank_pid", "__rank_pos"


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "row_rank",
                num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``rank_col`` numbering all rows of ``df`` in ``order``.

    Rows equal in every order key get distinct consecutive ranks in an unspecified order.
    """
    checkpoint_root(df.sparkSession)
    # Rows equal in every order key may take any order; a hash of the whole row as the last
    # key lets the range partitioner split a hot key over several partitions.
    order = list(order) + [F.xxhash64(*[F.col(c) for c in df.columns])]
    # Without an explicit count, adaptive execution may coalesce adjacent range partitions to
    # its advisory size; coalescing keeps the ranges in order, so offsets stay correct.
    ranged = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    tagged = (ranged
              .sortWithinPartitions(*order)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id()))
    # monotonically_increasing_id = (partition id << 33) + position in partition
    tagged = tagged.withColumn(_POS, F.col(_POS) - F.shiftleft(F.col(_PID).cast("long"), 33))
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PID,
        (F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"),
    )
    ranked = tagged.join(F.broadcast(offsets), _PID, "inner")
    return ranked.withColumn(
        rank_col, (F.coalesce(F.col("__offset"), F.lit(0)) + F.col(_POS) + 1).cast("long")
    ).drop(_PID, _POS, "__offset")
