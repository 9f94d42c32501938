"""Reports over the silver trips of a folder of input tables.

Each function builds silver from the folder's raw feeds (all three layouts,
unsampled) and runs one report from ``tripmart.operators.reports`` or
``tripmart.operators.star`` over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import reports, sampling, star
from tripmart.plans.layers import silver_of_folder, unzoned_silver
from tripmart.sources.tables import overwrite_table, read_input
from tripmart.storage import materialize, new_run_dir


def _locations(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_location(read_input(spark, folder, "zones"))


def star_report(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, fares and tips by pickup year, vendor name and payment label."""
    return star.star_report(unzoned_silver(spark, folder)).select(
        "year", "vendor", "payment_label", "trips", "fare_sum", "tip_sum")


def fact_with_zone_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip with pickup and drop-off borough and zone names."""
    locs = _locations(spark, folder)
    df = silver_of_folder(spark, folder).select(
        "pickup_datetime", "pickup_location_id", "dropoff_location_id", "fare_amount")
    df = star.attach_zone_names(df, locs, "pickup_location_id", "pickup")
    df = star.attach_zone_names(df, locs, "dropoff_location_id", "dropoff")
    return df.select("pickup_datetime", "pickup_location_id", "pickup_borough", "pickup_zone",
                     "dropoff_location_id", "dropoff_borough", "dropoff_zone", "fare_amount")


def trips_by_pickup_zone_month(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, revenue and mean distance by pickup month and pickup zone."""
    return reports.trips_by_pickup_zone_month(silver_of_folder(spark, folder))


def zone_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, fares and mean minutes for every pickup and drop-off zone pair."""
    return reports.zone_flow_matrix(silver_of_folder(spark, folder))


def borough_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily trips and revenue per pickup borough."""
    return reports.borough_daily_revenue(silver_of_folder(spark, folder), _locations(spark, folder))


def hourly_demand_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean fare by pickup year, ISO weekday and hour."""
    return reports.hourly_demand_profile(unzoned_silver(spark, folder))


def tip_rate_by_payment_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Tips over fares by vendor and payment code, for trips with a positive fare."""
    return reports.tip_rate_by_payment_vendor(unzoned_silver(spark, folder))


def airport_trips_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly JFK and Newark rate trips with mean fare and distance."""
    return reports.airport_trips_by_month(unzoned_silver(spark, folder))


def trip_speed_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and exact lower-median speed by pickup hour over plausible trips."""
    return reports.trip_speed_by_hour(unzoned_silver(spark, folder))


def zone_pair_trip_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, mean and exact lower-median trip minutes per pickup and drop-off zone pair."""
    return reports.zone_pair_trip_minutes(silver_of_folder(spark, folder))


def top_pickup_zones_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest pickup zones of every month, ties to the lower id."""
    return reports.top_pickup_zones_per_month(silver_of_folder(spark, folder))


def layout_month_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, mean fare and tip, and card share per layout year and file month."""
    return reports.layout_month_comparison(unzoned_silver(spark, folder))


def rolling_daily_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Daily trips per pickup borough with their trailing seven-day mean."""
    return reports.rolling_daily_trips(silver_of_folder(spark, folder), _locations(spark, folder))


def zone_rank_in_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup zones ranked within their borough by trips, ties sharing a rank."""
    return reports.zone_rank_in_borough(silver_of_folder(spark, folder), _locations(spark, folder))


def approx_fare_quantiles_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched median and 90th-percentile fare per pickup zone, exact trip counts."""
    return reports.approx_fare_quantiles_by_zone(silver_of_folder(spark, folder))


def approx_distinct_zone_pairs_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched number of distinct zone pairs per day, exact trip counts."""
    return reports.approx_distinct_zone_pairs_daily(silver_of_folder(spark, folder))


def heavy_hitter_zone_pairs(spark: SparkSession, folder: str, share: float = 0.002) -> DataFrame:
    """Zone pairs with at least ``share`` of all trips that have both zone ids.

    The pair table is bounded by the square of the zone count, so exact
    per-pair counts are cheap; the counts reported are exact.
    """
    pairs = materialize(reports.zone_pair_counts(silver_of_folder(spark, folder)))
    total = pairs.agg(F.coalesce(F.sum("trips"), F.lit(0))).first()[0]
    return reports.heavy_hitter_pairs(pairs, int(total), share)


def sampled_revenue_estimate(spark: SparkSession, folder: str, fraction: float = 0.01,
                             seed: str = "0") -> DataFrame:
    """Monthly revenue estimated from a keyed 1% sample of all silver trips."""
    sample = sampling.keyed_trip_sample(silver_of_folder(spark, folder), fraction, seed)
    return reports.sampled_revenue_estimate(sample, fraction)


def vendor_hourly_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """Active hours and trips per active hour of every vendor and day, for fleet planning."""
    return reports.vendor_hourly_utilisation(unzoned_silver(spark, folder))


def trips_in_progress_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Trips started and the peak number in progress at once per hour, to size the fleet."""
    return reports.trips_in_progress_by_hour(unzoned_silver(spark, folder))


def shared_ride_potential(spark: SparkSession, folder: str) -> DataFrame:
    """Cab rides saved if trips from one zone to one borough within five minutes were shared.

    Repeated rows count as one trip, so that no trip shares with its own copy.
    """
    return reports.shared_ride_potential(silver_of_folder(spark, folder).distinct(), _locations(spark, folder))


def fare_per_mile_outliers_by_rate_code(spark: SparkSession, folder: str) -> DataFrame:
    """Trips whose fare per mile lies outside their rate code's fences, to find faulty meters.

    Rated and flagged trips per feed file are stored beside the outliers.
    """
    fenced = reports.with_quantile_fences(reports.fare_per_mile(unzoned_silver(spark, folder)), "rate_code", "fare_per_mile")
    outside = reports.outside_fences("fare_per_mile")
    outliers = fenced.where(outside)
    root = new_run_dir(spark, "fare_per_mile_outliers")
    overwrite_table(fenced.groupBy("file_name").agg(F.count("*").alias("rated"), F.count_if(outside).alias("flagged")), f"{root}/files")
    overwrite_table(outliers, f"{root}/trips")
    return spark.read.schema(outliers.schema).parquet(f"{root}/trips")
