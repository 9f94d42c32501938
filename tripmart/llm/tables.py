"""Small helpers shared by the operators: input columns and intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.storage import new_run_dir

BROADCAST_BYTES = 64 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Later steps read the table instead of repeating the work before it, also
    after an executor was lost.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only ``(doc_id, text)`` of ``docs``, so that its other columns cannot clash."""
    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_bytes(docs: DataFrame) -> int:
    """Bytes of all texts in ``(doc_id, text)`` rows; sizes the number of partitions."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def _bytes(name: str, kind: T.DataType) -> Column:
    """About how many bytes a value takes; list items count as numbers of eight bytes."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(name), F.lit(0)) + 16
    if isinstance(kind, T.ArrayType):
        fields = len(kind.elementType.fields) if isinstance(kind.elementType, T.StructType) else 1
        return F.greatest(F.coalesce(F.size(name), F.lit(0)), F.lit(0)) * 8 * fields + 16
    return F.lit(8)


def small(df: DataFrame, most: int = BROADCAST_BYTES) -> DataFrame:
    """The stored table ``df``, marked to go to every task if its measured size is at most ``most`` bytes."""
    size = df.agg(F.sum(sum((_bytes(f.name, f.dataType) for f in df.schema), F.lit(0)).cast("long"))).first()[0] or 0
    return F.broadcast(df) if size <= most else df


def with_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose id is in the distinct ``ids``.

    A short list of ids is sent to every task, so that long texts are not
    shuffled; a longer one is joined by a shuffle.
    """
    return docs.join(small(stored(ids, "ids")), id_col, "left_semi")


def joined_small(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Inner join that sends the stored table ``right`` to every task if it is small, else shuffles both."""
    return left.join(small(right), on)
