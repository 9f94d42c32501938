"""Queries without one exact answer: checked against brute force within their bounds."""

from __future__ import annotations

import csv
import io
import json
import math
from collections import defaultdict

import numpy as np
import pytest

from tripmart.plans import  layers, reports
from tripmart.sources.tables import read_input


@pytest.fixture(scope="module")
def mid(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def silver_rows(spark, mid):
    return layers.silver_of_folder(spark, mid).collect()


def test_fare_quantiles_within_rank_error(spark, mid, silver_rows):
    got = {r.pickup_location_id: r for r in reports.approx_fare_quantiles_by_zone(spark, mid).collect()}
    fares = defaultdict(list)
    counts = defaultdict(int)
    for r in silver_rows:
        counts[r.pickup_location_id] += 1
        if r.fare_amount is not None:
            fares[r.pickup_location_id].append(r.fare_amount)
    assert set(got) == set(counts)
    for zone, row in got.items():
        assert row.trips == counts[zone]
        vals = sorted(fares[zone])
        n = len(vals)
        for q, v in ((0.5, row.p50_fare), (0.9, row.p90_fare)):
            if n == 0:
                assert v is None
                continue
            assert v in vals
            at_or_below = sum(1 for x in vals if x <= v)
            assert abs(at_or_below - q * n) <= 0.01 * n + 1 or \
                sum(1 for x in vals if x < v) <= q * n <= at_or_below


def test_distinct_pairs_within_relative_error(spark, mid, silver_rows):
    got = {r.pickup_date: r for r in reports.approx_distinct_zone_pairs_daily(spark, mid).collect()}
    pairs, trips = defaultdict(set), defaultdict(int)
    for r in silver_rows:
        if r.pickup_datetime is None:
            continue
        d = r.pickup_datetime.date()
        trips[d] += 1
        if r.pickup_location_id is not None and r.dropoff_location_id is not None:
            pairs[d].add((r.pickup_location_id, r.dropoff_location_id))
    assert set(got) == set(trips)
    errors = []
    for d, row in got.items():
        assert row.trips == trips[d]
        exact = len(pairs[d])
        if exact == 0:
            assert row.distinct_pairs == 0
            continue
        errors.append(abs(row.distinct_pairs - exact) / exact)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_heavy_hitters_bounds(spark, mid, silver_rows):
    got = {(r.pickup_location_id, r.dropoff_location_id): r.trips_estimate
           for r in reports.heavy_hitter_zone_pairs(spark, mid).collect()}
    counts = defaultdict(int)
    for r in silver_rows:
        if r.pickup_location_id is not None and r.dropoff_location_id is not None:
            counts[(r.pickup_location_id, r.dropoff_location_id)] += 1
    n = sum(counts.values())
    for pair, c in counts.items():
        if c >= 0.002 * n:
            assert pair in got and abs(got[pair] - c) <= 0.0001 * n
        if c < 0.0018 * n:
            assert pair not in got


def test_sampled_revenue_uses_a_one_percent_sample(spark, mid, silver_rows):
    got = reports.sampled_revenue_estimate(spark, mid).collect()
    sampled = sum(r.sampled_trips for r in got)
    n = len(silver_rows)
    assert abs(sampled - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)


def _split_fields(line):
    return next(csv.reader(io.StringIO(line), quotechar='"', escapechar="\\", doublequote=False))
