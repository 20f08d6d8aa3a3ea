"""Consecutive row numbers over a global order without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted by the order, each task
numbers its own rows, and a tiny table of per-partition row counts (one row
per shuffle partition, a size fixed by configuration) turns local numbers
into global ones through a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Row ids from monotonically_increasing_id() keep the partition id above this bit.
_PARTITION_SHIFT = 33


def with_row_numbers(df: DataFrame, order_by: list[str], out: str = "row_no") -> DataFrame:
    """Add ``out`` = 1, 2, 3, ... following ``order_by`` (ties in an arbitrary but fixed order).

    The ordered rows are read twice, once to count each partition and once
    to number it, and both reads must see the same partitions. They are stored
    once: in the session's checkpoint folder if it has one (a lost executor then
    costs a re-read, not a recomputation), else in the executors' memory and disks.
    """
    # An explicit partition count keeps adaptive execution from coalescing
    # this shuffle, so both readers of it see the same partitions.
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n_parts, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_id", _PARTITION_SHIFT))
        .withColumn("_local", F.col("_id") - F.shiftleft("_part", _PARTITION_SHIFT))
    )
    if df.sparkSession.sparkContext.getCheckpointDir() is not None:
        ordered = ordered.checkpoint(eager=True)
    else:
        ordered = ordered.persist()
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select("_part", (F.sum("_size").over(before) - F.col("_size")).alias("_start"))
    numbered = ordered.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(out, F.col("_start") + F.col("_local") + 1).drop("_id", "_part", "_local", "_start")
