"""Layer jobs: raw feeds to bronze, bronze to silver, silver to gold.

The functions taking DataFrames and paths are the reusable jobs.  The
functions taking ``(spark, folder)`` run a job over the input tables found
in ``folder`` (``trips_2010``, ``trips_2014``, ``trips_2019``, ``zones``)
and return its result as a DataFrame; jobs that store a table write it
under a new folder in the session's shared folder and return it read back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.operators import conform, sampling, spatial, star
from tripmart.operators.ids import add_consecutive_id
from tripmart.schemas import (BRONZE_PARTITION, FACT_COLUMNS, FEEDS, SILVER_COLUMNS,
                              SILVER_PARTITION, SILVER_SCHEMA, FeedSpec)
from tripmart.sources.tables import (append_partitioned, overwrite_partitioned, overwrite_table,
                                     read_input, read_table)
from tripmart.storage import new_run_dir

# Load time of the named jobs over a folder, so that a rerun gives the same rows.
# Jobs over DataFrames and paths take the current time unless given one.
DEFAULT_RUN_TS = dt.datetime(2024, 1, 1, 0, 0, 0)

# Column holding the exact text of a string partition key in the data files:
# a partition path cannot tell empty text from NULL.
_EXACT_SUFFIX = "_text"


# ---------------------------------------------------------------------------
# Bronze

def bronze_frame(raw: DataFrame, feed: FeedSpec, run_ts: dt.datetime | None = None) -> DataFrame:
    """Raw rows with trimmed names, bronze renames, ``file_name`` and ``created_on``.

    ``file_name`` is the ``source_file`` column when the input has one, else
    the path of the file each row was read from.  No row is dropped or changed.
    Without ``run_ts`` the load time is the time the query starts.
    """
    df = conform.rename_columns(conform.trim_headers(raw), feed.bronze_renames)
    df = conform.with_lineage(df, run_ts)
    return df.select(*[f.name for f in feed.bronze_schema])


def write_bronze(bronze: DataFrame, path: str, format: str = "parquet") -> None:
    """Replace the bronze table at ``path``, partitioned by vendor_id."""
    key = BRONZE_PARTITION
    if dict(bronze.dtypes)[key] == "string":
        bronze = bronze.withColumn(key + _EXACT_SUFFIX, F.col(key))
    overwrite_partitioned(bronze, path, key, format)


def read_bronze(spark: SparkSession, path: str, feed: FeedSpec, format: str = "parquet") -> DataFrame:
    """The stored bronze table in the layout's column order, values as loaded."""
    schema = feed.bronze_schema
    key = BRONZE_PARTITION
    if dict((f.name, f.dataType.simpleString()) for f in schema)[key] == "string":
        stored = T.StructType(schema.fields + [T.StructField(key + _EXACT_SUFFIX, T.StringType())])
        df = read_table(spark, path, stored, format)
        return df.withColumn(key, F.col(key + _EXACT_SUFFIX)).select(*schema.fieldNames())
    return read_table(spark, path, schema, format)


def build_bronze(raw: DataFrame, feed: FeedSpec, path: str,
                 run_ts: dt.datetime | None = None, format: str = "parquet") -> None:
    write_bronze(bronze_frame(raw, feed, run_ts), path, format)


# ---------------------------------------------------------------------------
# Silver

def silver_frame(bronze: DataFrame, feed: FeedSpec, index: spatial.ZoneIndex | None,
                 sample_fraction: float | None = None, seed: int = 0) -> DataFrame:
    """One layout's bronze rows conformed to silver.

    A sample, when asked for, is drawn from valid rows before the zone join,
    so unsampled rows are never joined.
    """
    fraction = feed.sample_fraction if sample_fraction is None else sample_fraction
    if feed.coordinates:
        if index is None:
            raise ValueError(f"layout {feed.year} needs a zone index")
        df = bronze
        if feed.validate:
            df = df.where(conform.valid_amounts())
        if fraction < 1.0:
            df = sampling.row_hash_sample(df, fraction, seed)

        def assign(frame, lon, lat, out):
            return spatial.assign_zone(frame, index, lon, lat, out)
        return conform.conform_coordinate_feed(df, feed, assign)
    df = conform.conform_zoned_feed(bronze, feed)
    if feed.validate:
        df = df.where(conform.valid_amounts())
    if fraction < 1.0:
        df = sampling.row_hash_sample(df, fraction, seed)
    return df


def silver_union(bronze_by_year: dict, index: spatial.ZoneIndex | None, feeds=None,
                 sample_fractions: dict | None = None, seed: int = 0) -> DataFrame:
    """All layouts conformed and unioned (duplicates kept)."""
    feeds = feeds or [FEEDS[y] for y in sorted(bronze_by_year)]
    fr = sample_fractions or {}
    parts = [silver_frame(bronze_by_year[f.year], f, index, fr.get(f.year), seed) for f in feeds]
    return conform.union_feeds(parts)


def write_silver(silver: DataFrame, path: str, format: str = "parquet") -> None:
    """Replace the silver table in one write, partitioned by pickup zone."""
    overwrite_partitioned(silver.select(*SILVER_COLUMNS), path, SILVER_PARTITION, format)


def read_silver(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    return read_table(spark, path, SILVER_SCHEMA, format)


def append_to_silver(rows: DataFrame, path: str, format: str = "parquet") -> None:
    """Append conformed rows to silver after checking names, order and types."""
    append_partitioned(rows, path, SILVER_PARTITION, SILVER_SCHEMA, format)


# ---------------------------------------------------------------------------
# Gold

GOLD_TABLES = {
    "dim_time": star.dim_time,
    "dim_payment_type": star.dim_payment_type,
    "dim_vendors": star.dim_vendors,
    "dim_rate_code": star.dim_rate_code,
    "fact_trips": star.fact_trips,
}


def build_gold(silver: DataFrame) -> dict:
    """The five gold tables as DataFrames, each a column-pruned projection of silver."""
    return {name: fn(silver) for name, fn in GOLD_TABLES.items()}


def stable_fact(silver: DataFrame) -> DataFrame:
    """Fact rows with ids 0..n-1 in the order of the 16 fact columns."""
    fact = silver.select(*FACT_COLUMNS)
    return add_consecutive_id(fact, FACT_COLUMNS, "trip_id")


# ---------------------------------------------------------------------------
# Inputs of a folder

_INDEX_CACHE: dict = {}


def zone_index(spark: SparkSession, folder: str,
               cell_size: float = spatial.DEFAULT_CELL_SIZE) -> spatial.ZoneIndex:
    """The grid index of ``folder``'s zones, built once per session and version of the zone table."""
    zones = read_input(spark, folder, "zones")
    version = zones.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct().collect()
    key = (spark.sparkContext.applicationId, tuple(sorted(version)), cell_size)
    if key not in _INDEX_CACHE:
        _INDEX_CACHE[key] = spatial.build_zone_index(zones, cell_size)
    return _INDEX_CACHE[key]


def raw_trips(spark: SparkSession, folder: str, year: int) -> DataFrame:
    return read_input(spark, folder, f"trips_{year}")


def bronze_inputs(spark: SparkSession, folder: str, run_ts=DEFAULT_RUN_TS, years=(2010, 2014, 2019)) -> dict:
    return {y: bronze_frame(raw_trips(spark, folder, y), FEEDS[y], run_ts) for y in years}


def silver_of_folder(spark: SparkSession, folder: str, run_ts=DEFAULT_RUN_TS,
                     years=(2010, 2014, 2019), sample_fractions=None, seed: int = 0) -> DataFrame:
    """Silver rows of the folder's feeds (unsampled by default), not stored."""
    needs_index = any(FEEDS[y].coordinates for y in years)
    index = zone_index(spark, folder) if needs_index else None
    return silver_union(bronze_inputs(spark, folder, run_ts, years), index,
                        [FEEDS[y] for y in years], sample_fractions, seed)


def unzoned_silver(spark: SparkSession, folder: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Silver rows of all feeds without their zone ids: no point is looked up, for jobs that need no zone."""
    def no_zone(df, lon, lat, out):
        return df.withColumn(out, F.lit(None).cast("int"))
    parts = [conform.conform_coordinate_feed(rows, FEEDS[y], no_zone) if FEEDS[y].coordinates
             else conform.conform_zoned_feed(rows, FEEDS[y])
             for y, rows in bronze_inputs(spark, folder, run_ts).items()]
    return conform.union_feeds(parts).drop("pickup_location_id", "dropoff_location_id")


# ---------------------------------------------------------------------------
# Named jobs over a folder

def _bronze_query(spark: SparkSession, folder: str, year: int, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    path = new_run_dir(spark, f"bronze_{year}")
    build_bronze(raw_trips(spark, folder, year), FEEDS[year], path, run_ts)
    return read_bronze(spark, path, FEEDS[year])


def bronze_2010(spark: SparkSession, folder: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """2010 feed stored in bronze unchanged, plus file name and load time."""
    return _bronze_query(spark, folder, 2010, run_ts)


def bronze_2014(spark: SparkSession, folder: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """2014 feed stored in bronze, names trimmed, plus file name and load time."""
    return _bronze_query(spark, folder, 2014, run_ts)


def bronze_2019(spark: SparkSession, folder: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """2019 feed stored in bronze with VendorID renamed vendor_id."""
    return _bronze_query(spark, folder, 2019, run_ts)


def silver_2010(spark: SparkSession, folder: str) -> DataFrame:
    """Valid 2010 trips in the silver schema, with zone ids from coordinates."""
    return silver_of_folder(spark, folder, years=(2010,))


def silver_2014(spark: SparkSession, folder: str) -> DataFrame:
    """Valid 2014 trips in the silver schema, with zone ids from coordinates."""
    return silver_of_folder(spark, folder, years=(2014,))


def silver_2019(spark: SparkSession, folder: str) -> DataFrame:
    """All 2019 trips in the silver schema."""
    return silver_of_folder(spark, folder, years=(2019,))


def build_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver of all three feeds, unsampled, stored in one partitioned write."""
    path = new_run_dir(spark, "silver")
    write_silver(silver_of_folder(spark, folder), path)
    return read_silver(spark, path)


def build_silver_sampled(spark: SparkSession, folder: str, fraction: float = 0.001,
                         seed: int = 0) -> DataFrame:
    """Silver as first designed: a 1-in-1000 sample of valid older trips, all 2019 trips."""
    path = new_run_dir(spark, "silver_sampled")
    silver = silver_of_folder(spark, folder, sample_fractions={2010: fraction, 2014: fraction}, seed=seed)
    write_silver(silver, path)
    return read_silver(spark, path)


def _gold_query(spark: SparkSession, folder: str, name: str) -> DataFrame:
    path = new_run_dir(spark, name)
    silver = silver_of_folder if name == "fact_trips" else unzoned_silver
    table = GOLD_TABLES[name](silver(spark, folder))
    overwrite_table(table, path)
    return spark.read.schema(table.schema).parquet(path)


def gold_dim_time(spark: SparkSession, folder: str) -> DataFrame:
    return _gold_query(spark, folder, "dim_time")


def gold_dim_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    return _gold_query(spark, folder, "dim_payment_type")


def gold_dim_vendors(spark: SparkSession, folder: str) -> DataFrame:
    return _gold_query(spark, folder, "dim_vendors")


def gold_dim_rate_code(spark: SparkSession, folder: str) -> DataFrame:
    return _gold_query(spark, folder, "dim_rate_code")


def gold_fact_trips(spark: SparkSession, folder: str) -> DataFrame:
    return _gold_query(spark, folder, "fact_trips")


def stable_trip_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows numbered 0..n-1 in a fixed order, independent of partitioning."""
    return stable_fact(silver_of_folder(spark, folder))


def keyed_trip_sample(spark: SparkSession, folder: str, fraction: float = 0.1,
                      seed: str = "0") -> DataFrame:
    """Silver trips chosen by a hash of their values, whatever the partitioning."""
    return sampling.keyed_trip_sample(silver_of_folder(spark, folder), fraction, seed)


def deduplicate(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """One row per distinct row with the number of copies (NULL equals NULL)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name))


def deduplicate_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct silver rows with their copy counts, stored and read back."""
    path = new_run_dir(spark, "silver_distinct")
    overwrite_table(deduplicate(silver_of_folder(spark, folder)), path)
    return read_table(spark, path, T.StructType(SILVER_SCHEMA.fields + [T.StructField("copies", T.LongType())]))


def _keyed_query(spark: SparkSession, folder: str, build, name: str) -> DataFrame:
    path = new_run_dir(spark, name)
    table = build(unzoned_silver(spark, folder))
    overwrite_table(table, path)
    return spark.read.schema(table.schema).parquet(path)


def dim_vendor_keyed(spark: SparkSession, folder: str) -> DataFrame:
    return _keyed_query(spark, folder, star.dim_vendor_keyed, "dim_vendor")


def dim_payment_keyed(spark: SparkSession, folder: str) -> DataFrame:
    return _keyed_query(spark, folder, star.dim_payment_keyed, "dim_payment")


def dim_rate_code_keyed(spark: SparkSession, folder: str) -> DataFrame:
    return _keyed_query(spark, folder, star.dim_rate_code_keyed, "dim_rate_code_keyed")


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    """One row per zone id with borough and zone name, stored and read back."""
    path = new_run_dir(spark, "dim_location")
    table = star.dim_location(read_input(spark, folder, "zones"))
    overwrite_table(table, path)
    return spark.read.schema(table.schema).parquet(path)


def append_2019_to_silver(spark: SparkSession, folder: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Silver of the older feeds, then the 2019 rows appended after a schema check."""
    path = new_run_dir(spark, "silver_append")
    write_silver(silver_of_folder(spark, folder, run_ts, years=(2010, 2014)), path)
    append_to_silver(silver_of_folder(spark, folder, run_ts, years=(2019,)), path)
    return read_silver(spark, path)


# ---------------------------------------------------------------------------
# Full refresh

def current_time(spark: SparkSession) -> dt.datetime:
    """The current wall-clock time in the session's time zone."""
    return spark.range(1).select(F.current_timestamp().cast("timestamp_ntz")).first()[0]


def full_refresh_tables(spark: SparkSession, raw_by_year: dict, zones: DataFrame, root: str,
                        run_ts: dt.datetime | None = None, cell_size: float = spatial.DEFAULT_CELL_SIZE,
                        format: str = "parquet") -> DataFrame:
    """Rebuild bronze, silver and gold under ``root`` from raw feeds; each write
    replaces its whole table and runs only after the previous one succeeded.

    All layers share one load time: ``run_ts``, or the time the run starts.
    ``format`` is any table format the session can write.
    Returns one row per table written with its row count.
    """
    run_ts = run_ts or current_time(spark)
    root = root.rstrip("/")
    paths = {}
    for year in sorted(raw_by_year):
        paths[f"bronze_{year}"] = f"{root}/bronze/yellow_tripdata_{year}"
        build_bronze(raw_by_year[year], FEEDS[year], paths[f"bronze_{year}"], run_ts, format)
    bronze = {y: read_bronze(spark, paths[f"bronze_{y}"], FEEDS[y], format) for y in raw_by_year}
    index = spatial.build_zone_index(zones, cell_size)
    paths["silver"] = f"{root}/silver/trips"
    write_silver(silver_union(bronze, index), paths["silver"], format)
    silver = read_silver(spark, paths["silver"], format)
    written = {f"bronze_{y}": df for y, df in bronze.items()} | {"silver": silver}
    for name, table in build_gold(silver).items():
        paths[name] = f"{root}/gold/{name}"
        overwrite_table(table, paths[name], format)
        written[name] = read_table(spark, paths[name], table.schema, format)
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
              for name, df in written.items()]
    return reduce(DataFrame.unionByName, counts)


def full_refresh(spark: SparkSession, folder: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Rebuild every layer from the folder's raw feeds and report row counts."""
    raw = {y: raw_trips(spark, folder, y) for y in (2010, 2014, 2019)}
    return full_refresh_tables(spark, raw, read_input(spark, folder, "zones"),
                               new_run_dir(spark, "warehouse"), run_ts)
