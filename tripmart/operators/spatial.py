"""Point-in-polygon zone assignment as an equi-join on grid cells.

A zone feature contains a point when the point is strictly inside its
geometry under the even-odd rule over every ring of every part (holes
exclude, islands include) and lies on none of its edges.  Coordinates are
planar, longitude first.

Instead of testing each point against every zone, the zones are turned into
a grid index once, with Spark:

1. Each feature's rings become edges ``(x1, y1, x2, y2)``.
2. The grid has square cells of ``cell_size`` degrees anchored at (0, 0).
   For each feature, every cell its bounding box touches is classified:

   * *boundary* cells, which some edge of the feature meets, keep the
     feature's edges whose latitude range meets the cell's row of cells and
     that reach at least the cell's western side.  Those are exactly the
     edges a ray cast east from any point of the cell can cross, so the
     even-odd count over them is the count over the whole feature.
   * *interior* cells, which no edge meets and whose centre is inside, keep
     no edges: every point of the cell is inside.
   * *exterior* cells are dropped.

3. The index has one row per cell with its candidate features sorted by
   file position.

A feature whose bounding box holds too many cells starts with larger ones:
only those that its outline meets are divided, so the index of a country
grows with its outline, not with its area.

Points are keyed by their cell and left-joined to the index; since cells are
unique the join never multiplies rows, and the trip side is never shuffled
when the index is broadcast.  The containment test is a handful of
higher-order array expressions evaluated inside the JVM.

The index size depends only on the zones and the cell size, never on the
number of trips, and it is measured before it is broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.storage import materialize

# Default cell edge in degrees (about 200 m at 40 degrees north).
DEFAULT_CELL_SIZE = 1.0 / 512
# A cell of one level is this many cells of the level below wide.
_LEVEL_STEP = 16
_MAX_LEVEL = 4
# Features with more cells than this in their bounding box start at a higher level.
MAX_BOX_CELLS = 1 << 16
# Slack in degrees around cells and bands, far above double rounding error.
_MARGIN_FACTOR = 1e-6
# Largest index we broadcast; above this the join becomes a shuffle join.
DEFAULT_MAX_BROADCAST_BYTES = 512 * 1024 * 1024
# Coordinates beyond this magnitude belong to no zone and get no cell.
_MAX_ABS_DEGREES = 360.0

_GEOMETRY_JSON = "struct<type:string, coordinates:string>"
_MULTIPOLYGON = "array<array<array<array<double>>>>"


def parse_geometry(geometry: Column) -> tuple[Column, Column]:
    """GeoJSON geometry text to (type, polygons).

    ``polygons`` is ``array<polygon<ring<[lon, lat]>>>``; a Polygon is
    wrapped as a one-part MultiPolygon.  NULL or unreadable text gives NULL.
    """
    g = F.from_json(geometry, _GEOMETRY_JSON)
    coords = (F.when(g["type"] == "Polygon", F.concat(F.lit("["), g["coordinates"], F.lit("]")))
              .when(g["type"] == "MultiPolygon", g["coordinates"]))
    return g["type"], F.from_json(coords, _MULTIPOLYGON)


def zone_features(zones: DataFrame) -> DataFrame:
    """Zones with ``location_id`` as integer and parsed ``polygons``.

    Columns: feature_pos, location_i, location_id, borough, zone,
    geometry_type, polygons.
    """
    gtype, polys = parse_geometry(F.col("geometry"))
    return zones.select(
        "feature_pos", "location_i",
        F.col("location_i").try_cast("int").alias("location_id"),
        "borough", "zone",
        F.when(polys.isNotNull(), gtype).alias("geometry_type"),
        polys.alias("polygons"),
    )


def zone_edges(features: DataFrame) -> DataFrame:
    """One row per ring edge: feature_pos, location_id, x1, y1, x2, y2.

    Each ring is closed implicitly (last vertex back to the first), so an
    unclosed ring still bounds an area; a closed ring gains one zero-length
    edge, which never counts.
    """
    rings = features.where(F.col("polygons").isNotNull()).select(
        "feature_pos", "location_id", F.explode(F.flatten("polygons")).alias("ring"))
    rotated = F.concat(F.slice("ring", 2, F.size("ring")), F.slice("ring", 1, 1))
    pairs = F.zip_with("ring", rotated, lambda a, b: F.struct(
        a[0].alias("x1"), a[1].alias("y1"), b[0].alias("x2"), b[1].alias("y2")))
    return rings.select("feature_pos", "location_id", F.inline(pairs))


# ---------------------------------------------------------------------------
# Containment expressions over an array of edge structs.

def _cross(e, px: Column, py: Column) -> Column:
    return (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])


def odd_crossings(edges: Column, px: Column, py: Column) -> Column:
    """True when a ray cast east from (px, py) crosses an odd number of edges."""
    def step(acc, e):
        spans = (e["y1"] > py) != (e["y2"] > py)
        east = (_cross(e, px, py) > 0) == (e["y2"] > e["y1"])
        return acc != (spans & east)
    return F.aggregate(edges, F.lit(False), step)


def on_some_edge(edges: Column, px: Column, py: Column) -> Column:
    """True when (px, py) lies on one of the edges."""
    return F.exists(edges, lambda e: (_cross(e, px, py) == 0)
                    & px.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]))
                    & py.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])))


def candidate_contains(c, px: Column, py: Column) -> Column:
    """Containment of (px, py) in one index candidate."""
    return c["interior"] | (odd_crossings(c["edges"], px, py)
                            & ~on_some_edge(c["edges"], px, py))


# ---------------------------------------------------------------------------
# The grid index.

@dataclass(frozen=True)
class ZoneIndex:
    """A materialized grid index over zone features.

    ``cells`` has columns ``level int, cx int, cy int, candidates array<struct<
    feature_pos, location_id, interior, edges>>`` sorted by feature_pos.  ``levels``
    are those that occur; cells of level 0 are ``cell_size`` degrees wide.
    """

    cells: DataFrame
    cell_size: float
    edge_count: int
    cell_count: int
    candidate_count: int
    levels: tuple[int, ...] = (0,)

    @property
    def estimated_bytes(self) -> int:
        return 48 * self.edge_count + 40 * self.candidate_count + 24 * self.cell_count

    def for_join(self, max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
        """The cells, hinted for broadcast only when their measured size allows."""
        if self.estimated_bytes <= max_broadcast_bytes:
            return F.broadcast(self.cells)
        return self.cells


def cell_of(lon: Column, lat: Column, cell_size: float) -> tuple[Column, Column]:
    """Grid cell (cx, cy) of a point; NULL for NULL, NaN, infinite or absurd values."""
    ok = (F.abs(lon) <= _MAX_ABS_DEGREES) & (F.abs(lat) <= _MAX_ABS_DEGREES)
    cx = F.when(ok, F.floor(lon / F.lit(cell_size)).cast("int"))
    cy = F.when(ok, F.floor(lat / F.lit(cell_size)).cast("int"))
    return cx, cy


def _segment_meets_box(x1, y1, x2, y2, bx0, by0, bx1, by1) -> Column:
    """True when segment (x1,y1)-(x2,y2) meets the closed box; may over-report."""
    overlap = ((F.greatest(x1, x2) >= bx0) & (F.least(x1, x2) <= bx1)
               & (F.greatest(y1, y2) >= by0) & (F.least(y1, y2) <= by1))
    dx, dy = x2 - x1, y2 - y1

    def side(cx, cy):
        return F.signum(dx * (cy - y1) - dy * (cx - x1))
    sides = [side(bx0, by0), side(bx1, by0), side(bx0, by1), side(bx1, by1)]
    all_pos = sides[0] > 0
    all_neg = sides[0] < 0
    for s in sides[1:]:
        all_pos = all_pos & (s > 0)
        all_neg = all_neg & (s < 0)
    return overlap & ~all_pos & ~all_neg


def _classified(cells: DataFrame, edges: DataFrame, s: float) -> DataFrame:
    """``cells`` of features, ``s`` degrees wide, that are not outside of them.

    Adds ``boundary``, whether an edge of the feature meets the cell, and
    ``east``, the edges that a ray cast east from the cell can cross.
    """
    m = s * _MARGIN_FACTOR

    def lo(v):
        return F.floor((v - F.lit(m)) / F.lit(s)).cast("int")

    def hi(v):
        return F.floor((v + F.lit(m)) / F.lit(s)).cast("int")

    # Edges of each feature by row of cells (band) they reach.
    rows = edges.withColumn("cy", F.explode(F.sequence(lo(F.least("y1", "y2")), hi(F.greatest("y1", "y2")))))
    bands = rows.groupBy("feature_pos", "cy").agg(F.collect_list(F.struct("x1", "y1", "x2", "y2", "exmax")).alias("band"))

    # Cells some edge meets, with the cell box widened by the margin.  Only the
    # part of an edge within a row gives cells there, so a long edge gives few.
    dy = F.col("y2") - F.col("y1")

    def x_at(y) -> Column:
        inside = F.greatest(F.least("y1", "y2"), F.least(F.greatest("y1", "y2"), y))
        x = F.when(dy != 0, F.col("x1") + (inside - F.col("y1")) / dy * (F.col("x2") - F.col("x1")))
        return F.greatest(F.least("x1", "x2"), F.least(F.greatest("x1", "x2"), x))
    bottom, top = x_at(F.col("cy") * s - m), x_at((F.col("cy") + 1) * s + m)
    west = F.when(dy != 0, F.least(bottom, top)).otherwise(F.least("x1", "x2"))
    east = F.when(dy != 0, F.greatest(bottom, top)).otherwise(F.col("exmax"))
    touched = (rows.withColumn("cx", F.explode(F.sequence(lo(west), hi(east))))
               .where(_segment_meets_box(
                   F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"),
                   F.col("cx") * s - m, F.col("cy") * s - m,
                   (F.col("cx") + 1) * s + m, (F.col("cy") + 1) * s + m))
               .select("feature_pos", "cx", "cy").distinct()
               .withColumn("boundary", F.lit(True)))

    x0 = F.col("cx") * s
    return (cells.join(touched, ["feature_pos", "cx", "cy"], "left")
            .join(bands, ["feature_pos", "cy"], "left")
            .withColumn("boundary", F.coalesce("boundary", F.lit(False)))
            .withColumn("band", F.coalesce("band", F.array()))
            .withColumn("east", F.filter("band", lambda e: e["exmax"] >= x0 - F.lit(m)))
            .where(F.col("boundary") | odd_crossings(F.col("east"), (F.col("cx") + 0.5) * s, (F.col("cy") + 0.5) * s)))


def build_zone_index(zones: DataFrame, cell_size: float = DEFAULT_CELL_SIZE) -> ZoneIndex:
    """Build and materialize the grid index of a zones table.

    ``zones`` has feature_pos, location_i and geometry (GeoJSON text).
    Features with NULL or unreadable geometry never contain a point.
    """
    s = float(cell_size)
    edges = zone_edges(zone_features(zones)).select(
        "feature_pos", "location_id", "x1", "y1", "x2", "y2",
        F.greatest("x1", "x2").alias("exmax"))
    boxes = edges.groupBy("feature_pos", "location_id").agg(
        F.min(F.least("x1", "x2")).alias("bx0"), F.max("exmax").alias("bx1"),
        F.min(F.least("y1", "y2")).alias("by0"), F.max(F.greatest("y1", "y2")).alias("by1"))

    def span(low: str, high: str, size: float) -> Column:
        m = F.lit(size * _MARGIN_FACTOR)
        return F.sequence(F.floor((F.col(low) - m) / size).cast("int"), F.floor((F.col(high) + m) / size).cast("int"))

    width, height = F.col("bx1") - F.col("bx0"), F.col("by1") - F.col("by0")
    level = F.lit(_MAX_LEVEL)
    for k in range(_MAX_LEVEL - 1, -1, -1):
        size = s * _LEVEL_STEP ** k
        level = F.when((width / size + 1) * (height / size + 1) <= MAX_BOX_CELLS, k).otherwise(level)
    boxes = materialize(boxes.withColumn("level", level))

    kept, divided = [], None
    for k in range(boxes.agg(F.max("level")).first()[0] or 0, -1, -1):
        size = s * _LEVEL_STEP ** k
        cells = (boxes.where(F.col("level") == k)
                 .withColumn("cx", F.explode(span("bx0", "bx1", size))).withColumn("cy", F.explode(span("by0", "by1", size)))
                 .select("feature_pos", "location_id", "cx", "cy"))
        found = _classified(cells if divided is None else cells.union(divided), edges, size)
        if k:
            found = materialize(found)
            within = F.sequence(F.lit(0), F.lit(_LEVEL_STEP - 1))
            divided = (found.where("boundary").withColumn("dx", F.explode(within)).withColumn("dy", F.explode(within))
                       .select("feature_pos", "location_id", (F.col("cx") * _LEVEL_STEP + F.col("dx")).alias("cx"),
                               (F.col("cy") * _LEVEL_STEP + F.col("dy")).alias("cy")))
            found = found.where("not boundary")
        kept.append(found.select(F.lit(k).alias("level"), "cx", "cy", F.struct(
            "feature_pos", "location_id",
            (~F.col("boundary")).alias("interior"),
            F.when(F.col("boundary"), F.transform(
                "east", lambda e: F.struct(e["x1"].alias("x1"), e["y1"].alias("y1"),
                                           e["x2"].alias("x2"), e["y2"].alias("y2"))))
            .otherwise(F.array().cast("array<struct<x1:double,y1:double,x2:double,y2:double>>"))
            .alias("edges")).alias("c")))
    cells = materialize(reduce(DataFrame.union, kept).groupBy("level", "cx", "cy")
                        .agg(F.array_sort(F.collect_list("c")).alias("candidates")))
    stats = cells.select(
        F.count(F.lit(1)).alias("cells"),
        F.coalesce(F.sum(F.size("candidates")), F.lit(0)).alias("candidates"),
        F.coalesce(F.sum(F.aggregate("candidates", F.lit(0), lambda a, c: a + F.size(c["edges"]))),
                   F.lit(0)).alias("edges"), F.collect_set("level").alias("levels")).first()
    return ZoneIndex(cells, s, int(stats["edges"]), int(stats["cells"]), int(stats["candidates"]), tuple(sorted(stats["levels"])) or (0,))


def _probe(df: DataFrame, index: ZoneIndex, lon: str, lat: str, tag: str,
           max_broadcast_bytes: int) -> tuple[DataFrame, str]:
    """Left-join each row's cell to the index; returns (joined, candidates column name).

    The index side carries the same column names in every probe, so the
    pickup and drop-off probes of one query plan the same broadcast and
    adaptive execution sends the index to the executors once.
    """
    cand, found = "__zone_cand", []
    for level in index.levels:
        cx, cy = cell_of(F.col(lon), F.col(lat), index.cell_size * _LEVEL_STEP ** level)
        kx, ky = f"__{tag}_cx", f"__{tag}_cy"
        ix, iy, name = "__zone_cx", "__zone_cy", cand if level == index.levels[0] else f"{cand}_{level}"
        right = index.for_join(max_broadcast_bytes).where(F.col("level") == level) if len(index.levels) > 1 \
            else index.for_join(max_broadcast_bytes)
        right = right.select(F.col("cx").alias(ix), F.col("cy").alias(iy), F.col("candidates").alias(name))
        df = (df.withColumns({kx: cx, ky: cy}).join(right, (F.col(kx) == F.col(ix)) & (F.col(ky) == F.col(iy)), "left")
              .drop(kx, ky, ix, iy))
        found.append(name)
    if len(found) > 1:
        every = F.array_sort(F.concat(*(F.coalesce(c, F.array()) for c in found)))
        df = df.withColumn(cand, every).drop(*found[1:])
    return df, cand


def assign_zone(df: DataFrame, index: ZoneIndex, lon: str, lat: str, out: str,
                max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Add ``out``: location id of the first feature in file order containing the point.

    NULL when a coordinate is NULL or no feature contains the point.  Every
    input row appears exactly once in the output.
    """
    joined, name = _probe(df, index, lon, lat, out, max_broadcast_bytes)
    px, py = F.col(lon), F.col(lat)
    hits = F.filter(name, lambda c: candidate_contains(c, px, py))
    first = F.try_element_at(hits, F.lit(1))
    return joined.withColumn(out, first["location_id"]).drop(name)


def containing_zones(df: DataFrame, index: ZoneIndex, lon: str, lat: str, tag: str = "pt",
                     max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Add ``{tag}_hits``: all (feature_pos, location_id) containing the point, in file order."""
    joined, name = _probe(df, index, lon, lat, tag, max_broadcast_bytes)
    px, py = F.col(lon), F.col(lat)
    hits = F.transform(F.filter(name, lambda c: candidate_contains(c, px, py)),
                       lambda c: F.struct(c["feature_pos"].alias("feature_pos"),
                                          c["location_id"].alias("location_id")))
    return joined.withColumn(f"{tag}_hits", F.coalesce(hits, F.array().cast(
        "array<struct<feature_pos:bigint,location_id:int>>"))).drop(name)


def lookup_zones(points: DataFrame, zones: DataFrame, index: ZoneIndex,
                 lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Every (point, containing feature) pair, with the feature's names.

    Points in no feature give no row; a point in two features gives two.
    The names come from an equi-join with the zones table on feature_pos;
    adaptive execution broadcasts it once its measured size is known.
    """
    hits = containing_zones(points, index, lon, lat, "lookup")
    exploded = hits.select(*points.columns, F.inline("lookup_hits"))
    names = zones.select("feature_pos", "borough", "zone")
    return exploded.join(names, "feature_pos", "left")


# ---------------------------------------------------------------------------
# The nearest zone of points outside all zones.

# Zones whose distances differ by less than this count as equally near.
_SAME_DISTANCE = 1e-9


def _once(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once although ``body`` uses it for every item of a list."""
    return F.transform(F.array(value), body)[0]


def _edge_distance(e, px: Column, py: Column) -> Column:
    """Planar distance from (px, py) to the edge ``e``."""
    dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]
    length = dx * dx + dy * dy
    along = F.when(length > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), ((px - e["x1"]) * dx + (py - e["y1"]) * dy) / length)))
    t = F.coalesce(along, F.lit(0.0))
    return F.hypot(px - e["x1"] - t * dx, py - e["y1"] - t * dy)


def outline_blocks(zones: DataFrame) -> DataFrame:
    """All zone edges in blocks of neighbouring ones: ``block``, a box around it, one of its vertices, and its edges.

    There are about as many blocks as edges in one, the square root of all edges.
    """
    edges = zone_edges(zone_features(zones)).withColumns({"mx": (F.col("x1") + F.col("x2")) / 2, "my": (F.col("y1") + F.col("y2")) / 2})
    n, x0, x1, y0, y1 = edges.agg(F.count("*"), F.min("mx"), F.max("mx"), F.min("my"), F.max("my")).first()
    side = max(1, round(n ** 0.25))

    def strip(c: str, low: float | None, high: float | None) -> Column:
        return F.floor((F.col(c) - F.lit(low)) / F.lit(max((high or 0) - (low or 0), 1e-9)) * side)
    blocks = edges.groupBy(strip("mx", x0, x1).alias("bx"), strip("my", y0, y1).alias("by")).agg(
        F.min(F.least("x1", "x2")).alias("west"), F.max(F.greatest("x1", "x2")).alias("east"),
        F.min(F.least("y1", "y2")).alias("south"), F.max(F.greatest("y1", "y2")).alias("north"),
        F.min(F.struct("x1", "y1")).alias("vertex"),
        F.collect_list(F.struct("x1", "y1", "x2", "y2", "feature_pos", "location_id")).alias("edges"))
    return materialize(blocks.select((F.col("bx") * (side + 1) + F.col("by")).alias("block"), "west", "east", "south", "north",
                                     F.col("vertex.x1").alias("vx"), F.col("vertex.y1").alias("vy"), "edges"))


def nearest_zone(points: DataFrame, zones: DataFrame, lon: str, lat: str,
                 max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """``points`` with ``nearest_location_id`` and ``distance`` to the nearest edge of any zone, in degrees.

    Each distinct point is first held against the boxes around blocks of
    edges.  A block whose box is farther away than a known vertex of another one cannot
    have the nearest edge, so a point is compared with the edges of a few blocks only,
    however far from all zones it lies.  Only the boxes, about the square root of
    the number of edges, pass through the driver.  Of equally near zones the first in file
    order counts.  Both columns are NULL for a NULL coordinate and without any zone.
    """
    blocks = outline_blocks(zones)
    boxes = blocks.drop("edges").collect()
    if not boxes:
        return points.withColumns({"nearest_location_id": F.lit(None).cast("int"), "distance": F.lit(None).cast("double")})
    known = F.array(*(F.struct(*(F.lit(v).alias(k) for k, v in r.asDict().items())) for r in boxes))
    px, py = F.col("px"), F.col("py")

    def gap(box) -> Column:
        zero = F.lit(0.0)
        return F.hypot(F.greatest(box["west"] - px, zero, px - box["east"]), F.greatest(box["south"] - py, zero, py - box["north"]))
    places = points.select((F.col(lon) + 0.0).alias("px"), (F.col(lat) + 0.0).alias("py")).where("px is not null and py is not null").distinct()
    reach = F.array_min(F.transform(known, lambda b: F.hypot(px - b["vx"], py - b["vy"])))
    near = places.select("px", "py", F.explode(_once(reach, lambda most: F.transform(
        F.filter(known, lambda b: gap(b) <= most + 2 * _SAME_DISTANCE), lambda b: b["block"]))).alias("block"))

    edge_bytes = 48 * (blocks.agg(F.sum(F.size("edges"))).first()[0] or 0)
    edges = blocks.select("block", "edges")
    found = near.join(F.broadcast(edges) if edge_bytes <= max_broadcast_bytes else edges, "block").select("px", "py", F.transform(
        "edges", lambda e: F.struct(_edge_distance(e, px, py).alias("distance"), e["feature_pos"].alias("feature_pos"),
                                    e["location_id"].alias("location_id"))).alias("found"))

    def nearest_of(c: str) -> Column:
        least = F.array_min(F.transform(c, lambda f: f["distance"]))
        return _once(least, lambda low: F.filter(c, lambda f: f["distance"] <= low + _SAME_DISTANCE))
    best = (found.select("px", "py", nearest_of("found").alias("found")).groupBy("px", "py")
            .agg(F.flatten(F.collect_list("found")).alias("found"))
            .select("px", "py", F.array_min("found")["distance"].alias("distance"), F.array_min(F.transform(
                nearest_of("found"), lambda f: F.struct(f["feature_pos"], f["location_id"].alias("id"))))["id"].alias("nearest_location_id")))
    joined = points.join(best, (F.col(lon) == F.col("px")) & (F.col(lat) == F.col("py")), "left")
    return joined.select(*(points[c] for c in points.columns), "nearest_location_id", "distance")
