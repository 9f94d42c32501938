"""Repeatable samples that do not depend on partitioning.

``DataFrame.sample`` draws per partition, so the same seed picks different
rows when the input is split differently.  The samplers here decide each row
from a hash of its own values, so a row's fate is fixed by its content and
the seed alone, and the whole table is sampled (never a prefix).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_MASK_53 = (1 << 53) - 1


def md5_unit_bucket(text: Column) -> Column:
    """First 8 hex digits of MD5(text) as an unsigned integer in [0, 2^32)."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def keyed_sample(df: DataFrame, fraction: float, key: Column) -> DataFrame:
    """Rows whose MD5 bucket of ``key`` text is below ``fraction * 2^32``."""
    return df.where(md5_unit_bucket(key) < F.lit(fraction * _TWO_32))


def trip_sample_key(seed: str, time_col: str = "pickup_datetime",
                    file_col: str = "file_name") -> Column:
    """``seed|yyyy-MM-dd HH:mm:ss|file_name``, NULL parts written as empty text."""
    return F.concat(F.lit(f"{seed}|"),
                    F.coalesce(F.substring(F.col(time_col).cast("string"), 1, 19), F.lit("")),
                    F.lit("|"), F.coalesce(F.col(file_col), F.lit("")))


def keyed_trip_sample(df: DataFrame, fraction: float = 0.1, seed: str = "0") -> DataFrame:
    """Silver rows kept by the MD5 rule over seed, pickup time and file name."""
    return keyed_sample(df, fraction, trip_sample_key(seed))


def row_hash_sample(df: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Bernoulli sample where each row's draw is a 64-bit hash of its values, the load time aside.

    Rows identical in those columns are kept or dropped together; otherwise
    the draws are independent.  The same seed gives the same rows whatever
    the partitioning.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns if c != "created_on"])
    u = (h.bitwiseAND(F.lit(_MASK_53)).cast("double")) / float(1 << 53)
    return df.where(u < F.lit(float(fraction)))


def sample_rows(df: DataFrame, fraction: float, seed: int | None = None, keys=None) -> DataFrame:
    """Sample without replacement.

    With ``keys`` (column names) rows are chosen by the MD5 rule over the
    seed and those keys; otherwise by a hash of all values and the seed.
    """
    if fraction >= 1.0:
        return df
    if keys:
        text = F.concat_ws("|", F.lit(str(seed or 0)), *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
        return keyed_sample(df, fraction, text)
    return row_hash_sample(df, fraction, seed or 0)
