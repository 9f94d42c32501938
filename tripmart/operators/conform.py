"""Row-wise operators that bring each feed layout to the silver schema.

All of these are projections and filters, so Catalyst collapses them into
one whole-stage-generated pipeline and pushes the filters into the scan.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions import codes
from tripmart.schemas import SILVER_SCHEMA, FeedSpec


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip blanks around every column name, in one projection.

    Raises when two names become equal.
    """
    stripped = [c.strip() for c in df.columns]
    if len(set(stripped)) != len(stripped):
        raise ValueError(f"column names collide after trimming: {df.columns}")
    return df.toDF(*stripped)


def rename_columns(df: DataFrame, mapping: dict) -> DataFrame:
    """Rename columns; names absent from ``df`` are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def drop_columns(df: DataFrame, names) -> DataFrame:
    return df.drop(*names)


def add_constants(df: DataFrame, values: dict) -> DataFrame:
    return df.withColumns({k: F.lit(v) for k, v in values.items()})


def cast_columns(df: DataFrame, types: dict) -> DataFrame:
    """Cast columns; text that does not convert becomes NULL."""
    return df.withColumns({k: F.col(k).try_cast(t) for k, t in types.items()})


def conform_to_schema(df: DataFrame, schema: T.StructType = SILVER_SCHEMA) -> DataFrame:
    """Keep the schema's columns in its order and types; extra columns are dropped.

    Raises when a schema column is missing.
    """
    missing = [f.name for f in schema if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns for the schema: {missing}")
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema])


def select_columns(df: DataFrame, names) -> DataFrame:
    return df.select(*names)


def valid_amounts(total: Column = None, distance: Column = None) -> Column:
    """Silver's validity rule: total above 0 and distance above 0.

    NULL amounts make the predicate NULL, which ``where`` drops; kept as two
    plain comparisons so both reach the Parquet scan as pushed filters.
    """
    total = F.col("total_amount") if total is None else total
    distance = F.col("trip_distance") if distance is None else distance
    return (total > 0) & (distance > 0)


def invalid_amounts(total: Column = None, distance: Column = None) -> Column:
    """True exactly where ``valid_amounts`` keeps no row (NULL counts as invalid)."""
    return ~F.coalesce(valid_amounts(total, distance), F.lit(False))


def filter_positive_total(df: DataFrame) -> DataFrame:
    return df.where(F.col("total_amount") > 0)


def filter_positive_distance(df: DataFrame) -> DataFrame:
    return df.where(F.col("trip_distance") > 0)


def add_file_name(df: DataFrame, source: str | None = None) -> DataFrame:
    """Add ``file_name``: the ``source`` column when given, else the input file path."""
    if source is not None:
        return df.withColumn("file_name", F.col(source))
    return df.withColumn("file_name", F.col("_metadata.file_path"))


def add_created_on(df: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Add ``created_on``: ``run_ts`` when given, else the query's start time.

    ``run_ts`` is a wall-clock time read in the session time zone, whatever
    the time zone of the Python process.
    """
    if run_ts is None:
        return df.withColumn("created_on", F.current_timestamp())
    text = run_ts.strftime("%Y-%m-%d %H:%M:%S.%f")
    return df.withColumn("created_on", F.to_timestamp(F.lit(text), "yyyy-MM-dd HH:mm:ss.SSSSSS"))


def union_feeds(dfs) -> DataFrame:
    """UNION ALL of conformed frames, matched by column name; duplicates stay."""
    return reduce(DataFrame.unionByName, dfs)


def with_lineage(df: DataFrame, run_ts: dt.datetime | None, source: str | None = "source_file") -> DataFrame:
    """Add file_name and created_on, dropping the raw ``source`` column."""
    src = source if source in df.columns else None
    out = add_created_on(add_file_name(df, src), run_ts)
    return out.drop(src) if src else out


def conform_coordinate_feed(bronze: DataFrame, feed: FeedSpec, assign) -> DataFrame:
    """Bring a 2010/2014-style bronze frame to silver.

    Keeps valid rows only, replaces coordinates by zone ids through
    ``assign(df, lon, lat, out)``, codes vendor and payment text, reads fare
    text as a number where the layout stores it as text, and sets ``extra``
    to 0.0.  ``bronze`` must already carry file_name and created_on.
    """
    df = trim_headers(bronze)
    if feed.validate:
        df = df.where(valid_amounts())
    for lon, lat, out in feed.coordinates:
        df = assign(df, lon, lat, out)
    coord_cols = [c for lon, lat, _ in feed.coordinates for c in (lon, lat)]
    df = drop_columns(df, coord_cols + ["store_and_fwd_flag"])
    df = df.withColumns({
        "vendor_id": codes.encode_vendor("vendor_id"),
        "payment_type": codes.encode_payment("payment_type"),
        "fare_amount": (codes.parse_decimal("fare_amount") if feed.parse_fare_text
                        else F.col("fare_amount").cast("double")),
        "extra": F.lit(0.0),
    })
    return conform_to_schema(df)


def conform_zoned_feed(bronze: DataFrame, feed: FeedSpec) -> DataFrame:
    """Bring a 2019-style bronze frame to silver: renames and one surcharge.

    No row is filtered.  ``bronze`` must already carry file_name and created_on.
    """
    df = rename_columns(trim_headers(bronze), feed.renames)
    df = df.withColumn("surcharge", codes.sum_null_as_zero("congestion_surcharge", "improvement_surcharge"))
    df = drop_columns(df, ["store_and_fwd_flag", "congestion_surcharge", "improvement_surcharge"])
    return conform_to_schema(df)
