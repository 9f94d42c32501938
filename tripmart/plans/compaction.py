"""Merging the small files that many loads leave in a partitioned silver table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.plans.layers import read_silver
from tripmart.plans.loads import publish, published
from tripmart.schemas import SILVER_COLUMNS, SILVER_PARTITION
from tripmart.storage import materialize

#: A partition may keep one file for each started piece of this size.
FILE_BYTES = 64 << 20
SILVER = "silver"


def partition_files(spark: SparkSession, path: str) -> DataFrame:
    """``(pickup_location_id, rows, files, bytes)`` of each partition of a stored silver table."""
    by_file = (read_silver(spark, path).select(SILVER_PARTITION, "_metadata.file_path", "_metadata.file_size")
               .groupBy(SILVER_PARTITION, "file_path").agg(F.count("*").alias("rows"), F.max("file_size").alias("bytes")))
    return by_file.groupBy(SILVER_PARTITION).agg(
        F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("bytes").alias("bytes"))


def _pieces(size: int) -> Column:
    return F.ceil(F.col("bytes") / size)


def write_merged(spark: SparkSession, path: str, stats: DataFrame, target: str) -> None:
    """Write the table at ``path`` to ``target`` with few files in each partition.

    A file's rows are dealt out by their position in it, so a large partition
    is spread evenly over tasks, also if many of its rows are equal.  Merged
    files can be smaller than those they replace, hence twice ``FILE_BYTES``.
    """
    pieces = stats.select(F.col(SILVER_PARTITION).alias("zone"), _pieces(2 * FILE_BYTES).alias("pieces"))
    rows = read_silver(spark, path).select(*SILVER_COLUMNS, F.col("_metadata.row_index").alias("row_index"))
    (rows.join(F.broadcast(pieces), F.col(SILVER_PARTITION).eqNullSafe(F.col("zone")))
     .withColumn("piece", F.col("row_index") % F.col("pieces"))
     .repartition(SILVER_PARTITION, "piece").select(*SILVER_COLUMNS)
     .write.mode("overwrite").partitionBy(SILVER_PARTITION).parquet(target))


def compact_silver(spark: SparkSession, root: str) -> DataFrame:
    """Merge the small files of the silver table published under ``root``; no trip changes.

    The merged table is written beside the current one and published once its
    rows have been counted, so a stop leaves the current table in use.  If no
    partition has more files than its size calls for, nothing is written.
    No load may run meanwhile.  Returns ``pickup_location_id``, ``rows``,
    ``files_before`` and ``files_after``, one row per partition.
    """
    current = published(spark, root)
    if current is None:
        raise ValueError(f"no silver table is published under {root}")
    before = materialize(partition_files(spark, f"{current}/{SILVER}"))
    after = before

    def merge(folder: str) -> None:
        nonlocal after
        write_merged(spark, f"{current}/{SILVER}", before, f"{folder}/{SILVER}")
        after = materialize(partition_files(spark, f"{folder}/{SILVER}"))
        counts = [df.select(SILVER_PARTITION, "rows") for df in (before, after)]
        if not (counts[0].exceptAll(counts[1]).isEmpty() and counts[1].exceptAll(counts[0]).isEmpty()):
            raise RuntimeError("the merged table does not hold the rows of the current one")

    if not before.where(F.col("files") > _pieces(FILE_BYTES)).isEmpty():
        publish(spark, root, merge)
    earlier = before.select(F.col(SILVER_PARTITION).alias("zone"), F.col("files").alias("files_before"))
    return (after.join(earlier, F.col(SILVER_PARTITION).eqNullSafe(F.col("zone")))
            .select(SILVER_PARTITION, "rows", "files_before", F.col("files").alias("files_after")))
