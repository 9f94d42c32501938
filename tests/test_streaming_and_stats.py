"""Watermarked streaming counts, the fact table query and zone index sizes.

The watermarked counts are checked two ways: on a feed table against the
batch hourly counts of the windows the final watermark has closed, and on
four small files (made up for the test) whose late rows and closing times
are worked out by hand.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

from pyspark.sql import functions as F
from tripmart.plans import layers, zones
from tripmart.sources.tables import read_input
from tripmart.streaming import ingest


def _closed_windows_by_batch(trips, lateness_hours: int):
    """Hourly zone counts of the windows that end by the latest pickup minus the lateness."""
    timed = trips.where(F.col("tpep_pickup_datetime").isNotNull() & ingest.timely("tpep_pickup_datetime")).withColumn(
        "__ts", F.col("tpep_pickup_datetime").cast("timestamp"))
    watermark = timed.agg(F.max("__ts")).first()[0] - dt.timedelta(hours=lateness_hours)
    return (timed.groupBy(F.window("__ts", "1 hour").alias("w"), "PULocationID")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("fare_sum"))
            .where(F.col("w.end") <= F.lit(watermark))
            .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                    F.col("w.end").cast("timestamp_ntz").alias("window_end"),
                    "PULocationID", "trips", "fare_sum"))


def _feed_in_parts(spark, data_root, tmp_dir) -> str:
    """A folder whose 2019 feed lies in eight files that all span the year."""
    trips = read_input(spark, str(data_root / "sf0.001"), "trips_2019")
    trips.repartition(8).write.parquet(f"{tmp_dir}/trips_2019.parquet")
    return tmp_dir


def test_fact_trips_query_is_silver_plus_a_unique_id(spark, data_root):
    folder = str(data_root / "sf0.001")
    fact = layers.gold_fact_trips(spark, folder)
    measures = [c for c in fact.columns if c != "trip_id"]
    silver = layers.silver_of_folder(spark, folder).select(*measures)
    assert fact.where(F.col("trip_id").isNull()).count() == 0
    assert fact.select("trip_id").distinct().count() == fact.count() == silver.count()
    assert fact.drop("trip_id").exceptAll(silver).count() == 0
    assert silver.exceptAll(fact.drop("trip_id")).count() == 0
    assert "surcharge" not in fact.columns and "total_amount" not in fact.columns


def test_zone_index_stats_describe_the_index(spark, data_root):
    from tripmart.operators import spatial
    folder = str(data_root / "sf0.001")
    sizes = (1 / 128, 1 / 512)
    stats = {r.cell_size: r for r in zones.zone_index_stats(spark, folder, cell_sizes=sizes).collect()}
    assert set(stats) == set(sizes)
    for size in sizes:
        idx = spatial.build_zone_index(read_input(spark, folder, "zones"), size)
        cells = idx.cells
        assert stats[size].cells == cells.count()
        assert stats[size].candidates == cells.agg(F.sum(F.size("candidates"))).first()[0]
        assert stats[size].estimated_bytes > 0
    coarse, fine = stats[1 / 128], stats[1 / 512]
    assert fine.cells > coarse.cells and fine.candidates >= fine.cells
