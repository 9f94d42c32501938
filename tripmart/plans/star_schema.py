"""A star schema in which every trip has exactly one row in each dimension.

Keys are ``bigint``.  A missing code has a key of its own, outside the range of codes,
so inner joins neither lose nor multiply trips.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions import codes
from tripmart.operators.star import dim_location
from tripmart.operators.timeparts import iso_weekday
from tripmart.plans.layers import silver_of_folder
from tripmart.plans.loads import publish
from tripmart.sources.tables import overwrite_table, read_input
from tripmart.storage import new_run_dir

MISSING = -(1 << 40)
#: Key columns of the fact, with the dimension that each one points to.
DIMENSION_OF = {"vendor_key": "vendor", "payment_key": "payment", "rate_code_key": "rate_code", "pickup_location_key": "location",
                "dropoff_location_key": "location", "date_key": "date"}
MEASURES = ("trip_distance", "fare_amount", "tip_amount", "total_amount")


def _key(code: Column) -> Column:
    return F.coalesce(code.cast("bigint"), F.lit(MISSING))


def keyed_fact(silver: DataFrame) -> DataFrame:
    """One row per trip: its pickup time, a key for each dimension, and the measures."""
    return silver.select(
        "pickup_datetime", _key(F.col("vendor_id")).alias("vendor_key"), _key(F.col("payment_type")).alias("payment_key"),
        _key(F.col("rate_code")).alias("rate_code_key"), _key(F.col("pickup_location_id")).alias("pickup_location_key"),
        _key(F.col("dropoff_location_id")).alias("dropoff_location_key"),
        _key(F.unix_date(F.to_date("pickup_datetime"))).alias("date_key"), *MEASURES)


def dimensions(fact: DataFrame, zones: DataFrame) -> dict[str, DataFrame]:
    """The five dimensions: a row for every key in the fact, and for every zone."""
    def keys(name: str) -> DataFrame:
        return reduce(DataFrame.union, [fact.select(F.col(k).alias("key")) for k, d in DIMENSION_OF.items() if d == name]).distinct()
    code = F.when(F.col("key") != MISSING, F.col("key")).cast("int")
    day = F.date_from_unix_date(code)
    places = dim_location(zones).where("location_id is not null").withColumn("key", _key(F.col("location_id"))).drop("location_id")
    return {
        "vendor": keys("vendor").withColumn("vendor", codes.label_vendor(code)),
        "payment": keys("payment").withColumn("payment_label", codes.label_payment(code)),
        "rate_code": keys("rate_code").withColumn("rate_code_description", codes.label_rate_code(code)),
        "location": keys("location").union(places.select("key")).distinct().join(places, "key", "left"),
        "date": keys("date").select("key", day.alias("pickup_date"), F.year(day).alias("year"), F.quarter(day).alias("quarter"),
                                    F.month(day).alias("month"), iso_weekday(day).alias("weekday")),
    }


def check_keys(fact: DataFrame, tables: dict[str, DataFrame]) -> None:
    """Raise unless dimension keys are unique and not NULL, and every key in the fact is in its dimension."""
    for name, table in tables.items():
        rows, known, distinct = table.agg(F.count("*"), F.count("key"), F.countDistinct("key")).first()
        if not rows == known == distinct:
            raise ValueError(f"keys of dimension {name} repeat or are NULL")
    for key, name in DIMENSION_OF.items():
        if not fact.select(F.col(key).alias("key")).distinct().join(tables[name], "key", "left_anti").isEmpty():
            raise ValueError(f"dimension {name} lacks keys of {key}")


def refresh_star(silver: DataFrame, zones: DataFrame, root: str) -> str:
    """Write the fact and its five dimensions, check their keys, and only then let readers find them; returns their folder."""
    spark = silver.sparkSession

    def write(folder: str) -> None:
        overwrite_table(keyed_fact(silver), f"{folder}/fact")
        fact = spark.read.parquet(f"{folder}/fact")
        tables = dimensions(fact, zones)
        for name, table in tables.items():
            overwrite_table(table, f"{folder}/dim_{name}")
        check_keys(fact, {name: spark.read.parquet(f"{folder}/dim_{name}") for name in tables})
    return publish(spark, root, write)


def joined_star(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip with the attributes of all its dimensions, from the tables in ``folder``."""
    df = spark.read.parquet(f"{folder}/fact")
    for key, name in DIMENSION_OF.items():
        dim = spark.read.parquet(f"{folder}/dim_{name}").withColumnRenamed("key", key)
        if name == "location":
            dim = dim.withColumnsRenamed({c: f"{key.split('_')[0]}_{c}" for c in ("borough", "zone")})
        df = df.join(dim, key)
    return df.select("pickup_datetime", "pickup_date", "year", "quarter", "month", "weekday", "vendor", "payment_label",
                     "rate_code_description", "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone", *MEASURES)


def keyed_star_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The star schema of a folder's trips, stored and joined again."""
    root = new_run_dir(spark, "star_schema")
    return joined_star(spark, refresh_star(silver_of_folder(spark, folder), read_input(spark, folder, "zones"), root))
