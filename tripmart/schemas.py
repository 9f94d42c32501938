"""Feed layouts and the silver schema.

Each yearly layout of the trip feed is described as data by a ``FeedSpec``:
its raw column names in file order, renames, constant columns, casts,
coordinate columns and whether the validity filter applies.  A new layout
is a new spec, not new code.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

# Raw column names of the 2010 and 2014 layouts, in file order.  The 2014
# CSV header writes every name after vendor_id with one leading blank.
COORDINATE_LAYOUT_COLUMNS = (
    "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count",
    "trip_distance", "pickup_longitude", "pickup_latitude", "rate_code",
    "store_and_fwd_flag", "dropoff_longitude", "dropoff_latitude",
    "payment_type", "fare_amount", "surcharge", "mta_tax", "tip_amount",
    "tolls_amount", "total_amount",
)

# Raw column names of the 2019 layout, in file order.
ZONED_LAYOUT_COLUMNS = (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
    "passenger_count", "trip_distance", "RatecodeID", "store_and_fwd_flag",
    "PULocationID", "DOLocationID", "payment_type", "fare_amount", "extra",
    "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
    "total_amount", "congestion_surcharge",
)

# 2019 names renamed on the way to silver (bronze renames only VendorID).
ZONED_RENAMES = {
    "VendorID": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "RatecodeID": "rate_code",
    "PULocationID": "pickup_location_id",
    "DOLocationID": "dropoff_location_id",
}
BRONZE_ZONED_RENAMES = {"VendorID": "vendor_id"}

NTZ = T.TimestampNTZType()


def _struct(pairs) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


S, I, D = T.StringType(), T.IntegerType(), T.DoubleType()

# Typed raw layouts, as stored in the trip tables (names already trimmed).
RAW_2010 = _struct([
    ("vendor_id", S), ("pickup_datetime", NTZ), ("dropoff_datetime", NTZ),
    ("passenger_count", I), ("trip_distance", D), ("pickup_longitude", D),
    ("pickup_latitude", D), ("rate_code", I), ("store_and_fwd_flag", S),
    ("dropoff_longitude", D), ("dropoff_latitude", D), ("payment_type", S),
    ("fare_amount", S), ("surcharge", D), ("mta_tax", D), ("tip_amount", D),
    ("tolls_amount", D), ("total_amount", D),
])
RAW_2014 = _struct([(f.name, D if f.name == "fare_amount" else f.dataType) for f in RAW_2010])
RAW_2019 = _struct([
    ("VendorID", I), ("tpep_pickup_datetime", NTZ), ("tpep_dropoff_datetime", NTZ),
    ("passenger_count", I), ("trip_distance", D), ("RatecodeID", I),
    ("store_and_fwd_flag", S), ("PULocationID", I), ("DOLocationID", I),
    ("payment_type", I), ("fare_amount", D), ("extra", D), ("mta_tax", D),
    ("tip_amount", D), ("tolls_amount", D), ("improvement_surcharge", D),
    ("total_amount", D), ("congestion_surcharge", D),
])

# The conformed silver table: 18 columns, all nullable.  vendor_id and
# payment_type are integer codes in every layout.
SILVER_SCHEMA = _struct([
    ("vendor_id", I), ("pickup_datetime", NTZ), ("dropoff_datetime", NTZ),
    ("passenger_count", I), ("trip_distance", D), ("rate_code", I),
    ("pickup_location_id", I), ("dropoff_location_id", I), ("payment_type", I),
    ("fare_amount", D), ("extra", D), ("mta_tax", D), ("tip_amount", D),
    ("tolls_amount", D), ("surcharge", D), ("total_amount", D),
    ("file_name", S), ("created_on", T.TimestampType()),
])
SILVER_COLUMNS = tuple(f.name for f in SILVER_SCHEMA)

# The fact table drops the two derived amounts and adds a surrogate id.
FACT_COLUMNS = tuple(c for c in SILVER_COLUMNS if c not in ("surcharge", "total_amount"))

SILVER_PARTITION = "pickup_location_id"
BRONZE_PARTITION = "vendor_id"


@dataclass(frozen=True)
class FeedSpec:
    """One yearly layout of the trip feed.

    ``raw_schema`` types the raw columns (names trimmed).  ``coordinates``
    holds the (longitude, latitude) column pairs that become pickup and
    drop-off zone ids; a layout without them already carries zone ids.
    ``validate`` applies silver's positive-amount and positive-distance
    rules.  ``sample_fraction`` below 1 keeps only that share of valid rows.
    """

    year: int
    raw_schema: T.StructType
    glob: str
    renames: dict = field(default_factory=dict)
    bronze_renames: dict = field(default_factory=dict)
    coordinates: tuple = ()
    validate: bool = False
    parse_fare_text: bool = False
    sample_fraction: float = 1.0

    @property
    def raw_columns(self) -> tuple:
        return tuple(f.name for f in self.raw_schema)

    @property
    def bronze_schema(self) -> T.StructType:
        fields = [T.StructField(self.bronze_renames.get(f.name, f.name), f.dataType, True)
                  for f in self.raw_schema]
        return T.StructType(fields + [T.StructField("file_name", S, True),
                                      T.StructField("created_on", T.TimestampType(), True)])


PICKUP_DROPOFF = (("pickup_longitude", "pickup_latitude", "pickup_location_id"),
                  ("dropoff_longitude", "dropoff_latitude", "dropoff_location_id"))

FEED_2010 = FeedSpec(2010, RAW_2010, "yellow_tripdata_2010-*", coordinates=PICKUP_DROPOFF,
                     validate=True, parse_fare_text=True)
FEED_2014 = FeedSpec(2014, RAW_2014, "yellow_tripdata_2014-*", coordinates=PICKUP_DROPOFF,
                     validate=True)
FEED_2019 = FeedSpec(2019, RAW_2019, "yellow_tripdata_2019-*", renames=ZONED_RENAMES,
                     bronze_renames=BRONZE_ZONED_RENAMES)

def text_codes(feed: FeedSpec) -> FeedSpec:
    """``feed`` with vendor and payment codes as text, the way files hold them."""
    fields = [T.StructField(f.name, S if f.name in ("vendor_id", "VendorID", "payment_type") else f.dataType)
              for f in feed.raw_schema]
    return replace(feed, raw_schema=T.StructType(fields))


FEEDS = {2010: FEED_2010, 2014: FEED_2014, 2019: FEED_2019}

# Names a landing header must carry, per layout year, in order.
LAYOUT_HEADERS = {2010: COORDINATE_LAYOUT_COLUMNS, 2014: COORDINATE_LAYOUT_COLUMNS,
                  2019: ZONED_LAYOUT_COLUMNS}
