"""Reading input tables and writing layer tables.

Writers replace or extend whole tables by path.  Partitioned writes go
through a ``rebalance`` hint: one shuffle on the partition column that
adaptive execution splits when one key is hot (one pickup zone can hold a
tenth of all trips) and coalesces when keys are small, so each task writes
few, reasonably sized files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               format: str = "parquet") -> DataFrame:
    """Scan a stored table; with a schema, columns come back in its order and types.

    A partitioned Parquet table lists its partition column last and infers
    its type, so the schema puts both right.
    """
    reader = spark.read.format(format)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    if schema is not None:
        df = df.select(*[f.name for f in schema])
    return df


def overwrite_partitioned(df: DataFrame, path: str, by: str, format: str = "parquet") -> None:
    """Replace the whole table at ``path``, partitioned by ``by``; NULL keys kept."""
    (df.hint("rebalance", by).write.format(format).partitionBy(by)
     .mode("overwrite").option("partitionOverwriteMode", "static").save(path))


def check_same_schema(df: DataFrame, schema: T.StructType) -> None:
    """Raise unless ``df`` has exactly these column names, order and types."""
    got = [(f.name, f.dataType) for f in df.schema]
    want = [(f.name, f.dataType) for f in schema]
    if got != want:
        raise ValueError(f"schema mismatch: expected {want}, got {got}")


def append_partitioned(df: DataFrame, path: str, by: str, schema: T.StructType,
                       format: str = "parquet") -> None:
    """Append rows to a partitioned table after checking their schema; nothing is
    written when it differs."""
    check_same_schema(df, schema)
    df.hint("rebalance", by).write.format(format).partitionBy(by).mode("append").save(path)


def overwrite_table(df: DataFrame, path: str, format: str = "parquet") -> None:
    """Replace an unpartitioned table."""
    df.write.format(format).mode("overwrite").save(path)
