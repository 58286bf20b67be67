"""Global positions without a single-partition window."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_positions(df: DataFrame, order: list[Column | str], name: str = "position") -> DataFrame:
    """Add 1-based positions in a total ``order`` (keys must be unique).

    The frame is range-partitioned and sorted; each row's index inside its
    partition comes from ``monotonically_increasing_id`` and the partition's
    offset from a table of per-partition counts, whose size is the number of
    partitions, so no task ever holds more than its own range.
    """
    ordered = (df.orderBy(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())
               .persist(StorageLevel.MEMORY_AND_DISK))
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + local + 1).cast("bigint"))
            .drop("_pid", "_mid", "_offset"))
