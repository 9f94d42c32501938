"""Loads that replace files whole, ids that stay, and tables that are published together, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripmart.plans import star_schema
from tripmart.schemas import SILVER_SCHEMA


def silver(spark, rows):
    """Silver trips with only a file, a pickup zone and a fare."""
    df = spark.createDataFrame(rows, "file_name string, pickup_location_id int, fare_amount double")
    return df.select(*(F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SILVER_SCHEMA))


def files(spark, *names):
    return spark.createDataFrame([(n,) for n in names], "file_name string")


def trips(df):
    return sorted(map(str, ((r.file_name, r.pickup_location_id, r.fare_amount) for r in df.collect())))


def test_missing_codes_keep_their_trips_in_the_star(spark, tmp_dir):
    rows = silver(spark, [("a", 1, 1.0), ("a", 77, 2.0), ("a", None, 3.0)]).withColumn("pickup_datetime", F.when(
        F.col("fare_amount") > 1, F.lit(dt.datetime(2019, 12, 30, 1))).cast("timestamp_ntz"))
    zones = spark.createDataFrame([(0, "1", "B", "Z")], "feature_pos long, location_i string, borough string, zone string")
    found = star_schema.joined_star(spark, star_schema.refresh_star(rows, zones, tmp_dir)).orderBy("fare_amount").collect()
    assert [(r.fare_amount, r.pickup_zone, r.year, r.weekday, r.vendor) for r in found] == [
        (1.0, "Z", None, None, None), (2.0, None, 2019, 1, None), (3.0, None, 2019, 1, None)]
    repeated = spark.createDataFrame([(1,), (1,)], "key long")
    with pytest.raises(ValueError):
        star_schema.check_keys(rows, {"vendor": repeated})
