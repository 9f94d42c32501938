"""Surrogate keys for fact rows.

``add_surrogate_id`` is the cheap unique id: each task numbers its own rows.
``add_consecutive_id`` gives ids 0..n-1 in a fixed sort order without ever
pulling the table into one task: a range-partitioned sort, per-partition
row counts (one small row per partition), their running offsets, and a
broadcast of those offsets back to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.storage import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def add_surrogate_id(df: DataFrame, name: str = "trip_id") -> DataFrame:
    """Unique 64-bit id per row; not consecutive and not stable between runs."""
    return df.withColumn(name, F.monotonically_increasing_id())


def add_consecutive_id(df: DataFrame, order_by, name: str = "trip_id") -> DataFrame:
    """Ids 0..n-1 following ``order_by`` (ascending, NULLs first).

    Rows equal in every ordering column take consecutive ids in any order.
    A per-row tie-breaker ends the sort key, so the range partitioner can
    split a run of equal rows (a hot key, or many duplicates) across tasks
    instead of sending the whole run to one.  The sorted rows are
    checkpointed once so both passes see the same split.
    """
    cols = [F.col(c).asc_nulls_first() for c in order_by]
    sorted_rows = materialize(
        df.withColumn("__tie", F.monotonically_increasing_id())
        .orderBy(*cols, F.col("__tie"))
        .drop("__tie")
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mono", F.monotonically_increasing_id()))
    counts = sorted_rows.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    offsets = counts.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"))
    local = F.col("__mono") - F.shiftleft(F.col("__pid").cast("bigint"), _ROW_BITS)
    return (sorted_rows.join(F.broadcast(offsets), "__pid")
            .withColumn(name, F.coalesce(F.col("__offset"), F.lit(0)) + local)
            .drop("__pid", "__mono", "__offset"))
