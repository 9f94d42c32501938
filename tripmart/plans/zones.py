"""Zone jobs: parsing and checking the zone file, assigning and looking up zones.

Every job keys points to the grid index of ``tripmart.operators.spatial``;
none tests a point against all zones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import conform, spatial
from tripmart.plans.layers import raw_trips, silver_union, write_silver, zone_index
from tripmart.plans.loads import publish, published
from tripmart.schemas import FEEDS
from tripmart.sources.tables import overwrite_table, read_input

_POINT_COLS = ("source_file", "pickup_datetime", "pickup_longitude", "pickup_latitude",
               "dropoff_longitude", "dropoff_latitude")


def older_trip_points(spark: SparkSession, folder: str) -> DataFrame:
    """Every 2010 and 2014 trip row with its layout and the coordinate columns."""
    parts = [raw_trips(spark, folder, y).select(F.lit(y).alias("layout"), *_POINT_COLS)
             for y in (2010, 2014)]
    return reduce(DataFrame.unionByName, parts)


def assign_trip_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup and drop-off zone id of every 2010 and 2014 trip, over all rows."""
    index = zone_index(spark, folder)
    df = older_trip_points(spark, folder)
    df = spatial.assign_zone(df, index, "pickup_longitude", "pickup_latitude", "pickup_location_id")
    df = spatial.assign_zone(df, index, "dropoff_longitude", "dropoff_latitude", "dropoff_location_id")
    return df.select("layout", *_POINT_COLS, "pickup_location_id", "dropoff_location_id")


def nearest_zone_for_unzoned_points(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest zone, and the distance to it in degrees, of every 2010 and 2014 trip end that lies in no zone."""
    end = lambda name: F.struct(F.lit(name).alias("trip_end"), F.col(f"{name}_longitude").alias("longitude"),
                                F.col(f"{name}_latitude").alias("latitude"), F.col(f"{name}_location_id").alias("zone_id"))
    ends = (assign_trip_zones(spark, folder)
            .select("layout", "source_file", "pickup_datetime", F.inline(F.array(end("pickup"), end("dropoff"))))
            .where("longitude is not null and latitude is not null and zone_id is null").drop("zone_id"))
    found = spatial.nearest_zone(ends, read_input(spark, folder, "zones"), "longitude", "latitude")
    return found.select("layout", "source_file", "pickup_datetime", "trip_end", "longitude", "latitude", "nearest_location_id", "distance")


def lookup_all_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Every zone feature containing each distinct pickup point, with its names."""
    points = (older_trip_points(spark, folder)
              .select(F.col("pickup_longitude").alias("longitude"),
                      F.col("pickup_latitude").alias("latitude"))
              .where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
              .distinct())
    zones = read_input(spark, folder, "zones")
    out = spatial.lookup_zones(points, zones, zone_index(spark, folder))
    return out.select("longitude", "latitude", "feature_pos", "location_id", "borough", "zone")


def parse_zones_frame(zones: DataFrame) -> DataFrame:
    """Typed zone rows: id, names, shape type, part, ring and vertex counts, bounding box."""
    f = spatial.zone_features(zones)
    rings = F.flatten("polygons")
    verts = F.flatten(rings)
    lons = F.transform(verts, lambda v: v[0])
    lats = F.transform(verts, lambda v: v[1])
    return f.select(
        "feature_pos", "location_id", "borough", "zone", "geometry_type",
        F.size("polygons").alias("parts"), F.size(rings).alias("rings"),
        F.size(verts).alias("vertices"),
        F.array_min(lons).alias("min_lon"), F.array_max(lons).alias("max_lon"),
        F.array_min(lats).alias("min_lat"), F.array_max(lats).alias("max_lat"),
    ).withColumns({c: F.when(F.col("geometry_type").isNotNull(), F.col(c))
                   for c in ("parts", "rings", "vertices")})


def parse_zones(spark: SparkSession, folder: str) -> DataFrame:
    """The zone file as typed rows in file order."""
    return parse_zones_frame(read_input(spark, folder, "zones"))


def zone_geometry_issues(zones: DataFrame) -> DataFrame:
    """One row per feature and issue: null_geometry, unclosed_ring, short_ring,
    shared_id, untidy_name."""
    f = spatial.zone_features(zones)
    rings = F.flatten("polygons")
    ids = zones.groupBy("location_i").agg(F.count(F.lit(1)).alias("n_same"))
    z = F.col("zone")
    untidy = z.isNull() | z.startswith(" ") | z.endswith(" ") | z.contains("  ")
    checks = {
        "null_geometry": F.col("geometry").isNull(),
        "unclosed_ring": F.exists(rings, lambda r: (F.size(r) > 0) & ~F.coalesce(
            F.try_element_at(r, F.lit(1)) == F.try_element_at(r, F.lit(-1)), F.lit(False))),
        "short_ring": F.exists(rings, lambda r: F.size(r) < 4),
        "shared_id": F.col("n_same") > 1,
        "untidy_name": untidy,
    }
    joined = (zones.select("feature_pos", "location_i", "geometry", "zone")
              .join(f.select("feature_pos", "polygons"), "feature_pos")
              .join(ids, "location_i", "left"))
    issues = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                for name, cond in checks.items()]), lambda x: x.isNotNull())
    return joined.select("feature_pos", "location_i", F.explode(issues).alias("issue"))


def zone_geometry_check(spark: SparkSession, folder: str) -> DataFrame:
    """Problems in the zone file: missing geometry, bad rings, shared ids, untidy names."""
    return zone_geometry_issues(read_input(spark, folder, "zones"))


def classify_point(lon: Column, lat: Column, zone_id: Column) -> Column:
    """null, zero, out_of_range, no_zone or zoned, the first that applies."""
    return (F.when(lon.isNull() | lat.isNull(), "null")
            .when((lon == 0) & (lat == 0), "zero")
            .when((F.abs(lon) > 180) | (F.abs(lat) > 90), "out_of_range")
            .when(zone_id.isNull(), "no_zone")
            .otherwise("zoned"))


def coordinate_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of 2010 and 2014 pickup and drop-off points by quality category."""
    zoned = assign_trip_zones(spark, folder)
    roles = F.array(
        F.struct(F.lit("pickup").alias("role"),
                 classify_point(F.col("pickup_longitude"), F.col("pickup_latitude"),
                                F.col("pickup_location_id")).alias("category")),
        F.struct(F.lit("dropoff").alias("role"),
                 classify_point(F.col("dropoff_longitude"), F.col("dropoff_latitude"),
                                F.col("dropoff_location_id")).alias("category")))
    return (zoned.select("layout", F.inline(roles))
            .groupBy("layout", "role", "category").agg(F.count(F.lit(1)).alias("rows")))


def zone_overlap_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Trips whose pickup lies in several features, by winning and other zone id.

    The distinct pickup points are looked up once and the per-point counts
    joined back, so a point shared by many trips is tested once.
    """
    trips = older_trip_points(spark, folder)
    per_point = (trips.where(F.col("pickup_longitude").isNotNull() & F.col("pickup_latitude").isNotNull())
                 .groupBy("pickup_longitude", "pickup_latitude").agg(F.count(F.lit(1)).alias("n")))
    hits = spatial.containing_zones(per_point, zone_index(spark, folder),
                                    "pickup_longitude", "pickup_latitude", "pu")
    multi = hits.where(F.size("pu_hits") >= 2).select(
        "n", F.col("pu_hits")[0]["location_id"].alias("first_location_id"),
        F.explode(F.slice("pu_hits", 2, 1 << 30)).alias("other"))
    return (multi.groupBy("first_location_id", F.col("other.location_id").alias("other_location_id"))
            .agg(F.sum("n").alias("trips")))


def zone_index_stats(spark: SparkSession, folder: str, cell_sizes=(1 / 128, 1 / 256, 1 / 512, 1 / 1024)) -> DataFrame:
    """Size of the zone grid index at several cell sizes, to choose the cell for a zone file.

    One row per cell size: cells, candidate (cell, feature) entries, edge
    entries and the estimated bytes broadcast to every executor.
    """
    zones_df = read_input(spark, folder, "zones")
    rows = []
    for size in cell_sizes:
        idx = spatial.build_zone_index(zones_df, size)
        rows.append((float(size), idx.cell_count, idx.candidate_count, idx.edge_count, idx.estimated_bytes))
    return spark.createDataFrame(
        rows, "cell_size double, cells bigint, candidates bigint, edges bigint, estimated_bytes bigint")


_CHANGED = ("file_name", "pickup_datetime", "old_pickup_location_id", "new_pickup_location_id",
            "old_dropoff_location_id", "new_dropoff_location_id")


def changed_zones(bronze: DataFrame, year: int, old: spatial.ZoneIndex, new: spatial.ZoneIndex) -> DataFrame:
    """Trips of one layout with coordinates that have another zone id at either end under the new zones."""
    df = bronze.where(conform.valid_amounts())
    same = F.lit(True)
    for lon, lat, out in FEEDS[year].coordinates:
        df = spatial.assign_zone(spatial.assign_zone(df, old, lon, lat, f"old_{out}"), new, lon, lat, f"new_{out}")
        same = same & F.col(f"old_{out}").eqNullSafe(F.col(f"new_{out}"))
    return df.where(~same).select(*_CHANGED)


def apply_zone_file(spark: SparkSession, bronze_by_year: dict, zones: DataFrame, root: str) -> DataFrame:
    """Build silver under ``root`` with these zones; returns the trips whose zone ids differ from the silver before.

    Silver is stored with the zone file it was built from, so the next zone
    file is compared with that one, and the same file again changes nothing.  The first call has nothing to
    compare and returns no rows.  Readers find silver, its zones and the changes in the folder that
    ``loads.published`` names, always of one zone file.
    """
    before = published(spark, root)
    new = spatial.build_zone_index(zones)
    old = spatial.build_zone_index(spark.read.parquet(f"{before}/zones")) if before else new

    def write(folder: str) -> None:
        overwrite_table(zones, f"{folder}/zones")
        write_silver(silver_union(bronze_by_year, new), f"{folder}/silver")
        changes = [changed_zones(df, y, old, new) for y, df in bronze_by_year.items() if FEEDS[y].coordinates]
        overwrite_table(reduce(DataFrame.unionByName, changes), f"{folder}/changes")
    return spark.read.parquet(f"{publish(spark, root, write)}/changes")
