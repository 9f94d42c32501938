"""Aggregate reports over silver trips.

Every report aggregates by its own keys with Spark's partial (map-side)
aggregation, so only one small row per key and task crosses the shuffle.
Reports that need zone names aggregate by zone id first and join the
one-row-per-zone location table afterwards, so the trips are never joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.ids import add_consecutive_id
from tripmart.operators.timeparts import (folder_month, folder_year, hour_start, hours_between, iso_weekday,
                                          minutes_between, month_text)
from tripmart.storage import materialize

_BROADCAST_KEYS = 100_000


def _one():
    return F.lit(1)


def _trips():
    return F.count(_one()).alias("trips")


def trips_by_pickup_zone_month(silver: DataFrame) -> DataFrame:
    return (silver.groupBy(month_text("pickup_datetime").alias("month"), "pickup_location_id")
            .agg(_trips(), F.sum("total_amount").alias("revenue"),
                 F.avg("trip_distance").alias("mean_distance")))


def zone_flow_matrix(silver: DataFrame) -> DataFrame:
    mins = minutes_between("pickup_datetime", "dropoff_datetime")
    return (silver.groupBy("pickup_location_id", "dropoff_location_id")
            .agg(_trips(), F.sum("fare_amount").alias("fare_sum"), F.avg(mins).alias("mean_minutes")))


def borough_daily_revenue(silver: DataFrame, locations: DataFrame) -> DataFrame:
    by_zone = (silver.groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "pickup_location_id")
               .agg(_trips(), F.sum("total_amount").alias("revenue")))
    named = by_zone.join(locations.select(F.col("location_id").alias("pickup_location_id"), "borough"),
                         "pickup_location_id", "left")
    return (named.groupBy("pickup_date", "borough")
            .agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue")))


def hourly_demand_profile(silver: DataFrame) -> DataFrame:
    ts = F.col("pickup_datetime")
    return (silver.where(ts.isNotNull())
            .groupBy(F.year(ts).alias("year"), iso_weekday(ts).alias("weekday"), F.hour(ts).alias("hour"))
            .agg(_trips(), F.avg("fare_amount").alias("mean_fare")))


def tip_rate_by_payment_vendor(silver: DataFrame) -> DataFrame:
    return (silver.where(F.col("fare_amount") > 0)
            .groupBy("vendor_id", "payment_type")
            .agg(_trips(), F.coalesce(F.sum("tip_amount"), F.lit(0.0)).alias("tip_sum"),
                 F.sum("fare_amount").alias("fare_sum"))
            .withColumn("tip_rate", F.col("tip_sum") / F.col("fare_sum")))


def airport_trips_by_month(silver: DataFrame) -> DataFrame:
    return (silver.where(F.col("rate_code").isin(2, 3))
            .groupBy(month_text("pickup_datetime").alias("month"), "rate_code")
            .agg(_trips(), F.avg("fare_amount").alias("mean_fare"),
                 F.avg("trip_distance").alias("mean_distance")))


def plausible_speeds(silver: DataFrame) -> DataFrame:
    """(hour, speed in mph) of trips with 0 < distance <= 100 and a positive duration."""
    hours = hours_between("pickup_datetime", "dropoff_datetime")
    return (silver.where((F.col("trip_distance") > 0) & (F.col("trip_distance") <= 100)
                         & F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull()
                         & (F.col("dropoff_datetime") > F.col("pickup_datetime")))
            .select(F.hour("pickup_datetime").alias("hour"),
                    (F.col("trip_distance") / hours).alias("speed")))


def lower_median_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Exact value at position ceil(n/2) of each key's ascending values.

    The rows are sorted by (key, value) across range partitions and numbered
    consecutively; each key's first position and count then locate its
    median row.  No key's values are ever gathered into one task.
    """
    numbered = add_consecutive_id(df.select(key, value), [key, value], "__pos")
    bounds = numbered.groupBy(key).agg(F.min("__pos").alias("__first"), F.count(_one()).alias("__n"))
    target = bounds.select(key, (F.col("__first") + F.ceil(F.col("__n") / 2) - 1).alias("__pos"))
    return numbered.join(target, [key, "__pos"]).select(key, F.col(value).alias("median"))


def trip_speed_by_hour(silver: DataFrame) -> DataFrame:
    speeds = plausible_speeds(silver)
    stats = speeds.groupBy("hour").agg(_trips(), F.avg("speed").alias("mean_speed"))
    medians = lower_median_by_key(speeds, "hour", "speed").withColumnRenamed("median", "median_speed")
    return stats.join(medians, "hour").select("hour", "trips", "mean_speed", "median_speed")


def zone_pair_trip_minutes(silver: DataFrame) -> DataFrame:
    """Trips, mean and exact lower-median minutes per (pickup zone, drop-off zone) pair.

    Only trips with both zones known and a drop-off after the pickup count.
    The median runs on the distributed sort of ``lower_median_by_key``, so a
    pair holding a large share of all trips is still split across tasks.
    """
    minutes = minutes_between("pickup_datetime", "dropoff_datetime")
    timed = (silver.where(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull()
                          & F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull()
                          & (F.col("dropoff_datetime") > F.col("pickup_datetime")))
             .select(F.struct("pickup_location_id", "dropoff_location_id").alias("pair"),
                     minutes.alias("minutes")))
    stats = timed.groupBy("pair").agg(_trips(), F.avg("minutes").alias("mean_minutes"))
    medians = lower_median_by_key(timed, "pair", "minutes").withColumnRenamed("median", "median_minutes")
    return (stats.join(medians, "pair")
            .select(F.col("pair.pickup_location_id").alias("pickup_location_id"),
                    F.col("pair.dropoff_location_id").alias("dropoff_location_id"),
                    "trips", "mean_minutes", "median_minutes"))


def top_pickup_zones_per_month(silver: DataFrame, k: int = 10) -> DataFrame:
    counts = (silver.where(F.col("pickup_location_id").isNotNull() & F.col("pickup_datetime").isNotNull())
              .groupBy(month_text("pickup_datetime").alias("month"), "pickup_location_id")
              .agg(_trips()))
    w = Window.partitionBy("month").orderBy(F.col("trips").desc(), F.col("pickup_location_id").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("month", F.col("rank").cast("int").alias("rank"), "pickup_location_id", "trips"))


def layout_month_comparison(silver: DataFrame) -> DataFrame:
    pt = F.col("payment_type")
    return (silver.groupBy(folder_year("file_name").alias("layout"), folder_month("file_name").alias("file_month"))
            .agg(_trips(), F.avg("fare_amount").alias("mean_fare"), F.avg("tip_amount").alias("mean_tip"),
                 F.count(F.when(pt == 1, _one())).alias("__credit"), F.count(pt).alias("__coded"))
            .withColumn("credit_share", F.when(F.col("__coded") > 0, F.col("__credit") / F.col("__coded")))
            .drop("__credit", "__coded"))


def _pickup_borough(silver: DataFrame, locations: DataFrame, by) -> DataFrame:
    """Trips per (by..., pickup borough), aggregated by zone id before the name join."""
    by_zone = silver.groupBy(*by, "pickup_location_id").agg(_trips())
    named = by_zone.join(locations.select(F.col("location_id").alias("pickup_location_id"), "borough"),
                         "pickup_location_id", "left")
    return named


def rolling_daily_trips(silver: DataFrame, locations: DataFrame, days: int = 7) -> DataFrame:
    dated = silver.where(F.col("pickup_datetime").isNotNull()).withColumn(
        "pickup_date", F.to_date("pickup_datetime"))
    daily = (_pickup_borough(dated, locations, ["pickup_date"])
             .groupBy("pickup_date", "borough").agg(F.sum("trips").alias("trips")))
    day_no = F.datediff(F.col("pickup_date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("borough").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.withColumn("trailing_7d_mean", F.sum("trips").over(w) / float(days))


def zone_rank_in_borough(silver: DataFrame, locations: DataFrame) -> DataFrame:
    counts = (_pickup_borough(silver.where(F.col("pickup_location_id").isNotNull()), locations, [])
              .where(F.col("borough").isNotNull())
              .groupBy("borough", "pickup_location_id").agg(F.sum("trips").alias("trips")))
    w = Window.partitionBy("borough").orderBy(F.col("trips").desc())
    return counts.withColumn("rank", F.rank().over(w).cast("int"))


def approx_fare_quantiles_by_zone(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile fare per pickup zone from a quantile sketch."""
    q = F.percentile_approx("fare_amount", [0.5, 0.9], accuracy)
    return (silver.groupBy("pickup_location_id").agg(_trips(), q.alias("__q"))
            .select("pickup_location_id", "trips", F.col("__q")[0].alias("p50_fare"),
                    F.col("__q")[1].alias("p90_fare")))


def approx_distinct_zone_pairs_daily(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct (pickup, drop-off) zone pairs per day from a HyperLogLog++ sketch."""
    both = F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull()
    pair = F.when(both, F.struct("pickup_location_id", "dropoff_location_id"))
    return (silver.where(F.col("pickup_datetime").isNotNull())
            .groupBy(F.to_date("pickup_datetime").alias("pickup_date"))
            .agg(_trips(), F.approx_count_distinct(pair, rsd).alias("distinct_pairs")))


def sampled_revenue_estimate(sample: DataFrame, fraction: float) -> DataFrame:
    """Monthly revenue scaled up from a sample drawn with probability ``fraction``."""
    return (sample.groupBy(month_text("pickup_datetime").alias("month"))
            .agg(F.count(_one()).alias("sampled_trips"),
                 (F.coalesce(F.sum("total_amount"), F.lit(0.0)) / fraction).alias("revenue_estimate")))


def zone_pair_counts(silver: DataFrame) -> DataFrame:
    """Trips per (pickup, drop-off) zone pair with both ids present."""
    return (silver.where(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull())
            .groupBy("pickup_location_id", "dropoff_location_id").agg(_trips()))


def heavy_hitter_pairs(pair_counts: DataFrame, total: int, share: float = 0.002) -> DataFrame:
    """Pairs carrying at least ``share`` of ``total`` trips, with their counts."""
    return (pair_counts.where(F.col("trips") >= F.lit(share * total))
            .select("pickup_location_id", "dropoff_location_id", F.col("trips").alias("trips_estimate")))


def vendor_hourly_utilisation(silver: DataFrame) -> DataFrame:
    """Trips, hours with a pickup, and trips per such hour, by vendor and calendar day."""
    hourly = (silver.where(F.col("pickup_datetime").isNotNull())
              .groupBy("vendor_id", F.to_date("pickup_datetime").alias("pickup_date"), F.hour("pickup_datetime").alias("hour"))
              .agg(_trips()))
    return (hourly.groupBy("vendor_id", "pickup_date")
            .agg(F.sum("trips").alias("trips"), F.count(_one()).alias("active_hours"))
            .withColumn("trips_per_active_hour", F.col("trips") / F.col("active_hours")))


def trips_in_progress_by_hour(silver: DataFrame) -> DataFrame:
    """Trips started and the most trips in progress at once, per clock hour in which a trip starts.

    A trip runs from its pickup up to, not including, its drop-off; trips
    without both times in that order never run.  Changes are first summed by
    instant, so an hour has few rows however many trips it holds.  Only the
    table of hours, bounded by the calendar, is summed up in one task; the
    instants of each hour then start from its result.
    """
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    change = lambda at, by, started: F.struct(at.alias("at"), F.lit(by).alias("change"), F.lit(started).alias("started"))
    changes = (silver.where(dropoff > pickup)
               .select(F.inline(F.array(change(pickup, 1, 1), change(dropoff, -1, 0), change(hour_start(pickup), 0, 0))))
               .groupBy("at").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
               .withColumn("hour_start", hour_start("at")))
    changes = materialize(changes)
    hours = changes.groupBy("hour_start").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
    before = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    opened = (hours.withColumn("running", F.coalesce(F.sum("change").over(before), F.lit(0)))
              .where(F.col("started") > 0).select("hour_start", "running", "started"))
    so_far = Window.partitionBy("hour_start").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    peaks = (changes.withColumn("more", F.sum("change").over(so_far))
             .groupBy("hour_start").agg(F.max("more").alias("more")))
    return opened.join(peaks, "hour_start").select("hour_start", "started", (F.col("running") + F.col("more")).alias("peak"))


def fare_per_mile(silver: DataFrame) -> DataFrame:
    """Trips with a fare and a positive distance, refunds included, with their fare per mile."""
    return (silver.where(F.col("fare_amount").isNotNull() & (F.col("trip_distance") > 0))
            .select("file_name", "rate_code", "pickup_datetime", "trip_distance", "fare_amount",
                    (F.col("fare_amount") / F.col("trip_distance")).alias("fare_per_mile")))


def with_quantile_fences(df: DataFrame, key: str, value: str, reach: float = 1.5) -> DataFrame:
    """``df`` with ``lower_fence`` and ``upper_fence`` of its key (NULL is a key), from exact quartiles.

    The quartiles are the values at positions ceil(n/4) and ceil(3n/4) of a
    key's ascending values, found by numbering all rows in a distributed sort.
    The fences lie ``reach`` times their distance outside them.
    """
    numbered = add_consecutive_id(df.select(key, value), [key, value], "__pos")
    spans = numbered.groupBy(key).agg(F.min("__pos").alias("first"), F.count(_one()).alias("n"))
    at = lambda quarters: F.col("first") + F.ceil(F.col("n") * quarters / 4) - 1
    wanted = spans.select(F.inline(F.array(F.struct(F.lit(1).alias("quarters"), at(1).alias("__pos")),
                                           F.struct(F.lit(3).alias("quarters"), at(3).alias("__pos")))))
    value_at = lambda quarters: F.max(F.when(F.col("quarters") == quarters, F.col(value)))
    spread = F.col("q3") - F.col("q1")
    fences = materialize(numbered.join(wanted, "__pos").groupBy(F.col(key).alias("__key"))
                         .agg(value_at(1).alias("q1"), value_at(3).alias("q3"))
                         .select("__key", (F.col("q1") - reach * spread).alias("lower_fence"),
                                 (F.col("q3") + reach * spread).alias("upper_fence")))
    few = fences.count() <= _BROADCAST_KEYS
    return df.join(F.broadcast(fences) if few else fences, F.col(key).eqNullSafe(F.col("__key"))).drop("__key")


def outside_fences(value: str) -> Column:
    return (F.col(value) < F.col("lower_fence")) | (F.col(value) > F.col("upper_fence"))


def shared_ride_potential(trips: DataFrame, locations: DataFrame, minutes: int = 5) -> DataFrame:
    """Trips per pickup zone and drop-off borough, and the most pairs of them that could share a cab.

    Two trips can share if their pickups are at most ``minutes`` apart; a cab
    takes two.  Sorted by pickup time, a chain of n trips with no longer gap
    between neighbours holds exactly floor(n/2) pairs, and no pair reaches
    across chains.  Trips within one stretch of ``minutes`` always belong to
    one chain, so only the count and ends of each stretch are sorted: what
    one task holds of a busy zone is bounded by the calendar, not by its trips.
    """
    width = minutes * 60_000_000
    at = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("pickup_datetime"))
    route = ["pickup_location_id", "dropoff_borough"]
    boroughs = locations.select(F.col("location_id").alias("dropoff_location_id"), F.col("borough").alias("dropoff_borough"))
    stretches = (trips.where(F.col("pickup_location_id").isNotNull() & F.col("pickup_datetime").isNotNull())
                 .join(boroughs.where(F.col("dropoff_borough").isNotNull()), "dropoff_location_id")
                 .select(*route, at.alias("at"))
                 .groupBy(*route, F.floor(F.col("at") / width).alias("stretch"))
                 .agg(_trips(), F.min("at").alias("first"), F.max("at").alias("last")))
    in_order = Window.partitionBy(*route).orderBy("stretch")
    apart = F.coalesce(F.col("first") - F.lag("last").over(in_order) > width, F.lit(True))
    return (stretches.withColumn("starts", apart.cast("int"))
            .withColumn("chain", F.sum("starts").over(in_order))
            .groupBy(*route, "chain").agg(F.sum("trips").alias("trips"))
            .groupBy(*route).agg(F.sum("trips").alias("trips"), F.sum(F.floor(F.col("trips") / 2)).alias("shared_pairs")))
