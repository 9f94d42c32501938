"""The zone join against closed-form shapes and a brute-force ray cast.

Zones here are made up for the tests: squares, a triangle, a square with a
hole, a two-part zone and an overlapping rectangle placed last in file order
with the lowest id, so first-match and lowest-id give different answers.
"""

from __future__ import annotations

import json
import math
import random
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tripmart.operators import spatial

U = 1.0 / 256  # lattice step in degrees
X0, Y0 = -74.25, 40.5


def _pt(x, y):
    return [X0 + x * U, Y0 + y * U]


def _ring(points):
    ring = [_pt(x, y) for x, y in points]
    return ring + [ring[0]]


def _zones():
    feats = []
    for n in range(8):
        ox, oy = 16 * (n % 4), 16 * (n // 4)
        kind = n % 4
        if kind == 0:
            geom = {"type": "Polygon", "coordinates": [_ring([(ox, oy), (ox + 16, oy), (ox + 16, oy + 16), (ox, oy + 16)])]}
        elif kind == 1:
            geom = {"type": "Polygon", "coordinates": [_ring([(ox, oy), (ox + 16, oy), (ox, oy + 16)])]}
        elif kind == 2:
            geom = {"type": "Polygon", "coordinates": [
                _ring([(ox, oy), (ox + 16, oy), (ox + 16, oy + 16), (ox, oy + 16)]),
                _ring([(ox + 4, oy + 4), (ox + 4, oy + 12), (ox + 12, oy + 12), (ox + 12, oy + 4)])]}
        else:
            geom = {"type": "MultiPolygon", "coordinates": [
                [_ring([(ox, oy), (ox + 6, oy), (ox + 6, oy + 16), (ox, oy + 16)])],
                [_ring([(ox + 10, oy), (ox + 16, oy), (ox + 16, oy + 16), (ox + 10, oy + 16)])]]}
        feats.append((n, str(100 + n), "B", f"Z{n}", json.dumps(geom)))
    overlap = {"type": "Polygon", "coordinates": [_ring([(8, 8), (40, 8), (40, 24), (8, 24)])]}
    feats.append((8, "1", "OVERLAP", "OVERLAP", json.dumps(overlap)))
    feats.append((9, "99", "Unknown", None, None))
    return feats


def _inside(kind, u, v):
    """Closed-form strict containment inside a tile, u and v tile coordinates."""
    if not (0 < u < 16 and 0 < v < 16):
        return False
    if kind == 0:
        return True
    if kind == 1:
        return u + v < 16
    if kind == 2:
        return not (4 <= u <= 12 and 4 <= v <= 12)
    return u < 6 or u > 10


def _expected(x, y):
    for n in range(8):
        ox, oy = 16 * (n % 4), 16 * (n // 4)
        if _inside(n % 4, x - ox, y - oy):
            return 100 + n
    if 8 < x < 40 and 8 < y < 24:
        return 1
    return None


@pytest.fixture(scope="module")
def zones(spark):
    return spark.createDataFrame(_zones(), "feature_pos bigint, location_i string, borough string, zone string, geometry string")


@pytest.mark.parametrize("cell", [1.0 / 512, 1.0 / 97, 0.05])
def test_lattice_matches_closed_form(spark, zones, cell):
    index = spatial.build_zone_index(zones, cell)
    pts = [(float(x), float(y), *_pt(x, y)) for x in range(-3, 70, 1) for y in range(-3, 36, 1)]
    pts += [(x + 0.5, y + 0.25, *_pt(x + 0.5, y + 0.25)) for x in range(-1, 66, 3) for y in range(-1, 34, 3)]
    df = spark.createDataFrame(pts, "x double, y double, lon double, lat double")
    got = {(r.x, r.y): r.z for r in spatial.assign_zone(df, index, "lon", "lat", "z").collect()}
    want = {(x, y): _expected(x, y) for x, y, _, _ in pts}
    assert got == want


def test_row_count_kept_and_nulls(spark, zones):
    index = spatial.build_zone_index(zones)
    rows = [(1, *_pt(4, 4)), (2, *_pt(4, 4)), (3, None, 40.51), (4, float("nan"), 40.51),
            (5, float("inf"), 40.5), (6, 407.3, -74.0), (7, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "id int, lon double, lat double")
    got = sorted((r.id, r.z) for r in spatial.assign_zone(df, index, "lon", "lat", "z").collect())
    assert got == [(1, 100), (2, 100), (3, None), (4, None), (5, None), (6, None), (7, None)]


def test_lookup_returns_every_containing_feature(spark, zones):
    index = spatial.build_zone_index(zones)
    pts = spark.createDataFrame([_pt(10, 10), _pt(4, 4), _pt(90, 90)], "longitude double, latitude double")
    got = sorted((r.feature_pos, r.location_id) for r in spatial.lookup_zones(pts, zones, index).collect())
    assert got == [(0, 100), (0, 100), (8, 1)]


def test_trip_side_is_not_shuffled(spark, zones):
    index = spatial.build_zone_index(zones)
    df = spark.range(1000).selectExpr("-74.2 + id * 1e-4 AS lon", "40.55 AS lat")
    plan = spatial.assign_zone(df, index, "lon", "lat", "z")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def _ray_cast(poly_rings, px, py):
    """Exact even-odd test with fractions; None when on an edge."""
    inside = False
    for ring in poly_rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
            x1, y1, x2, y2 = map(Fraction, (x1, y1, x2, y2))
            cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
            if cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
                return None
            if (y1 > py) != (y2 > py) and (cross > 0) == (y2 > y1):
                inside = not inside
    return inside


@settings(max_examples=15, deadline=None)
@given(st.integers(min_value=0, max_value=10_000), st.sampled_from([1.0 / 64, 1.0 / 512, 0.01]))
def test_random_concave_polygons_match_exact_ray_cast(spark, seed, cell):
    rnd = random.Random(seed)
    feats, shapes = [], []
    for n in range(3):
        cx, cy = rnd.randint(0, 20) / 64, rnd.randint(0, 20) / 64
        k = rnd.randint(3, 12)
        ring = []
        for i in range(k):  # star-shaped, usually concave
            ang = 2 * math.pi * i / k
            r = rnd.randint(2, 16) / 64
            ring.append((round(cx + r * math.cos(ang), 6), round(cy + r * math.sin(ang), 6)))
        shapes.append([ring])
        geom = {"type": "Polygon", "coordinates": [[list(p) for p in ring + [ring[0]]]]}
        feats.append((n, str(10 + n), "b", "z", json.dumps(geom)))
    zones = spark.createDataFrame(feats, "feature_pos bigint, location_i string, borough string, zone string, geometry string")
    index = spatial.build_zone_index(zones, cell)
    pts = [(i, rnd.randint(-10, 70) / 128, rnd.randint(-10, 70) / 128) for i in range(300)]
    df = spark.createDataFrame(pts, "id int, lon double, lat double")
    got = {r.id: r.z for r in spatial.assign_zone(df, index, "lon", "lat", "z").collect()}
    for i, x, y in pts:
        want = None
        for n, rings in enumerate(shapes):
            if _ray_cast(rings, Fraction(x), Fraction(y)):
                want = 10 + n
                break
        assert got[i] == want, (seed, i, x, y)


def test_index_of_a_large_zone_grows_with_its_outline(spark):
    """A made-up diamond of 10 degrees with a hole, over a small zone; points on a grid against the closed form."""
    import json
    diamond = [[5, 0], [10, 5], [5, 10], [0, 5], [5, 0]]
    hole = [[5, 4], [6, 5], [5, 6], [4, 5], [5, 4]]
    square = [[2, 5], [2.1, 5], [2.1, 5.1], [2, 5.1], [2, 5]]
    zones = spark.createDataFrame(
        [(0, "7", json.dumps({"type": "Polygon", "coordinates": [square]})),
         (1, "8", json.dumps({"type": "Polygon", "coordinates": [diamond, hole]}))], "feature_pos long, location_i string, geometry string") \
        .selectExpr("*", "'b' as borough", "'z' as zone")
    index = spatial.build_zone_index(zones)
    assert len(index.levels) > 1 and index.cell_count < 600_000  # 10 by 10 degrees hold 26 million of the smallest cells
    points = [(x * 0.0937 + 0.0011, y * 0.0871 + 0.0013) for x in range(-4, 112) for y in range(-4, 118)]
    found = spatial.assign_zone(spark.createDataFrame(points, "x double, y double"), index, "x", "y", "zone_id").collect()
    for r in found:
        away = abs(r.x - 5) + abs(r.y - 5)
        want = 7 if 2 < r.x < 2.1 and 5 < r.y < 5.1 else 8 if 1 < away < 5 else None
        assert r.zone_id == want, r
