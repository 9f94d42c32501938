"""Demand forecasts, shared rides and merged silver files."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tripmart.operators import forecast, reports

START = dt.datetime(2019, 3, 4)


def test_forecast_learns_only_from_the_past(spark):
    rows = [(1, START + dt.timedelta(hours=h)) for h in range(0, 336, 24)] + [(2, None), (3, START + dt.timedelta(days=15)), (None, START)]
    end = START + dt.timedelta(weeks=3)

    def run(rows):
        counts = forecast.hourly_counts(spark.createDataFrame(rows, "zone int, pickup timestamp_ntz"), "zone", "pickup")
        return {(r.zone, r.hour_start): (r.trips, r.forecast) for r in
                forecast.hourly_forecast(counts, "zone", START, START + dt.timedelta(weeks=2), end).collect()}
    got = run(rows)
    assert len(got) == 3 * 168
    assert sum(f for (zone, _), (_, f) in got.items() if zone == 1) == pytest.approx(7)
    assert all(f == 0 for (zone, _), (_, f) in got.items() if zone != 1)
    later = run(rows + [(1, START + dt.timedelta(days=16))] * 50)
    assert {k: f for k, (_, f) in later.items()} == {k: f for k, (_, f) in got.items()}
    assert run([]) == {}


def most_pairs(times: list) -> int:
    """The largest number of pairs at most 300 seconds apart, by trying every partner of the first trip."""
    if len(times) < 2:
        return 0
    first, rest = times[0], times[1:]
    return max([most_pairs(rest)] + [1 + most_pairs(rest[:i] + rest[i + 1:]) for i, t in enumerate(rest) if abs(t - first) <= 300])


def test_shared_rides_equal_the_best_pairing(spark):
    rng = random.Random(5)
    routes = {(zone, borough): [rng.choice([86_000, 0]) + rng.randrange(0, 1800, 50) for _ in range(rng.randrange(1, 9))]
              for zone in range(12) for borough in (10, 20)}
    rows = [(zone, to, START + dt.timedelta(seconds=t)) for (zone, to), times in routes.items() for t in times]
    rows += [(None, 10, START), (1, None, START), (1, 30, START), (1, 99, START), (1, 10, None)]
    trips = spark.createDataFrame(rows, "pickup_location_id int, dropoff_location_id int, pickup_datetime timestamp_ntz")
    places = spark.createDataFrame([(10, "A"), (20, "B"), (30, None)], "location_id int, borough string")
    got = {(r.pickup_location_id, r.dropoff_borough): (r.trips, r.shared_pairs)
           for r in reports.shared_ride_potential(trips, places).collect()}
    assert got == {(zone, {10: "A", 20: "B"}[to]): (len(times), most_pairs(times)) for (zone, to), times in routes.items()}
