"""Hourly demand per zone, forecast from the weekly rhythm of past trips.

Most zones have few trips in any one hour of the week, so their own counts
say little about their rhythm.  Shares of the week are therefore blended:
an hour of a weekday in the whole city with the product of its hour's and
its weekday's share, and an hour of a weekday in one zone with that of the
city.  The more trips there are, the more they count against the blend.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.timeparts import hour_start, iso_weekday

#: Trips that the broader rhythm counts for when it is blended with a narrower one.
BLEND_TRIPS = 10_000
HOURS_A_WEEK = 168


def hourly_counts(trips: DataFrame, zone: str, pickup: str) -> DataFrame:
    """``(zone, hour_start, trips)`` for every zone and hour with trips; a NULL pickup time keeps its zone."""
    return (trips.where(F.col(zone).isNotNull()).groupBy(zone, hour_start(pickup).alias("hour_start"))
            .agg(F.count("*").alias("trips")))


def _blend(trips: Column, total: Column, share: Column) -> Column:
    return (trips + BLEND_TRIPS * share) / (total + BLEND_TRIPS)


def weekly_shares(counts: DataFrame, zone: str) -> DataFrame:
    """``(zone, weekday, hour, past_trips, share)``: each zone's trips and how they spread over the week.

    ``counts`` holds past hours only.  Every zone has all 168 rows; shares add up to 1.
    """
    hours = F.explode(F.sequence(F.lit(0), F.lit(HOURS_A_WEEK - 1))).alias("slot")
    slot = ((iso_weekday("hour_start") - 1) * 24 + F.hour("hour_start")).alias("slot")
    seen = counts.groupBy(zone, slot).agg(F.sum("trips").alias("trips"))
    cells = (counts.select(zone).distinct().select(zone, hours).join(seen, [zone, "slot"], "left")
             .select(zone, "slot", F.coalesce("trips", F.lit(0)).alias("trips"))
             .withColumn("past_trips", F.sum("trips").over(Window.partitionBy(zone))))
    over = lambda *keys: F.sum("trips").over(Window.partitionBy(*keys))
    city = (cells.groupBy("slot").agg(F.sum("trips").alias("trips"))
            .withColumns({"weekday": F.floor(F.col("slot") / 24).cast("int") + 1, "hour": F.col("slot") % 24})
            .withColumns({"total": over(F.lit(0)), "of_day": over("weekday"), "of_hour": over("hour")}))
    product = F.col("of_day") * F.col("of_hour") / F.col("total") / F.col("total")
    city = city.select("slot", "weekday", "hour", _blend(F.col("trips"), F.col("total"), product).alias("city_share"))
    return cells.join(city, "slot").select(
        zone, "weekday", "hour", "past_trips", _blend(F.col("trips"), F.col("past_trips"), F.col("city_share")).alias("share"))


def hourly_forecast(counts: DataFrame, zone: str, since: dt.datetime, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """One row per zone and hour from ``start`` to before ``end``: ``hour_start``, true ``trips``, ``forecast``.

    Only hours from ``since`` to before ``start`` are learned from.  A zone
    without trips in them is forecast to have none.
    """
    at = F.col("hour_start")
    moment = lambda when: F.lit(when.isoformat(" ")).cast("timestamp_ntz")
    shares = weekly_shares(counts.where((at >= moment(since)) & (at < moment(start))), zone)
    weeks = (start - since) / dt.timedelta(weeks=1)
    expected = shares.select(zone, "weekday", "hour", (F.col("past_trips") * F.col("share") / weeks).alias("expected"))
    hours = F.sequence(moment(start), moment(end - dt.timedelta(hours=1)), F.expr("interval 1 hour"))
    return (counts.select(zone).distinct().select(zone, F.explode(hours).alias("hour_start"))
            .withColumns({"weekday": iso_weekday("hour_start"), "hour": F.hour("hour_start")})
            .join(counts, [zone, "hour_start"], "left").join(expected, [zone, "weekday", "hour"], "left")
            .select(zone, "hour_start", F.coalesce("trips", F.lit(0)).alias("trips"),
                    F.coalesce("expected", F.lit(0.0)).alias("forecast")))
