"""Fact and dimension tables, and reports over them.

The per-trip dimensions hold one row per silver row and have no key.  The
keyed dimensions hold one row per distinct code and are the ones safe to
join to the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import codes
from tripmart.operators.ids import add_surrogate_id
from tripmart.schemas import FACT_COLUMNS
from tripmart.storage import materialize


# Per-trip dimensions -------------------------------------------------------

def dim_time(silver: DataFrame) -> DataFrame:
    return silver.select("pickup_datetime", "dropoff_datetime")


def dim_payment_type(silver: DataFrame) -> DataFrame:
    """The payment label of every trip, replacing its code."""
    return silver.select(codes.label_payment("payment_type").alias("payment_type"))


def dim_vendors(silver: DataFrame) -> DataFrame:
    return silver.select("vendor_id", codes.label_vendor("vendor_id").alias("vendor"))


def dim_rate_code(silver: DataFrame) -> DataFrame:
    return silver.select("rate_code", codes.label_rate_code("rate_code").alias("rate_code_description"))


def fact_trips(silver: DataFrame, extra_measures=()) -> DataFrame:
    """Silver columns without surcharge and total (unless asked for), plus trip_id."""
    cols = list(FACT_COLUMNS[:-2]) + list(extra_measures) + list(FACT_COLUMNS[-2:])
    return add_surrogate_id(silver.select(*cols), "trip_id")


# Keyed dimensions ----------------------------------------------------------

def keyed_dimension(silver: DataFrame, key: str, attributes: dict) -> DataFrame:
    """One row per distinct non-NULL ``key`` with computed attribute columns."""
    keys = silver.select(key).where(F.col(key).isNotNull()).distinct()
    return keys.withColumns({name: fn(F.col(key)) for name, fn in attributes.items()})


def dim_vendor_keyed(silver: DataFrame) -> DataFrame:
    return keyed_dimension(silver, "vendor_id", {"vendor": codes.label_vendor})


def dim_payment_keyed(silver: DataFrame) -> DataFrame:
    return keyed_dimension(silver, "payment_type", {"payment_label": codes.label_payment})


def dim_rate_code_keyed(silver: DataFrame) -> DataFrame:
    return keyed_dimension(silver, "rate_code", {"rate_code_description": codes.label_rate_code})


def dim_location(zones: DataFrame) -> DataFrame:
    """One row per zone id with the names of its lowest-positioned feature."""
    named = zones.select(F.col("location_i").try_cast("int").alias("location_id"),
                         "feature_pos", F.struct("borough", "zone").alias("names"))
    return (named.groupBy("location_id")
            .agg(F.min_by("names", "feature_pos").alias("names"))
            .select("location_id", "names.borough", "names.zone"))


# Reports -------------------------------------------------------------------

def star_sums(fact: DataFrame, *keys: str) -> DataFrame:
    """Trips, fares and tips by pickup year and codes, and by ``keys`` if given; such rows can be merged."""
    return (fact.groupBy(*keys, F.year("pickup_datetime").alias("year"), "vendor_id", "payment_type")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("fare_sum"), F.sum("tip_amount").alias("tip_sum")))


def merged_star_sums(sums: DataFrame, dim_vendor: DataFrame | None = None, dim_payment: DataFrame | None = None) -> DataFrame:
    """The star report from rows of ``star_sums``, joined to the keyed dimensions of vendors and payments.

    Dimensions that are not given are built from the codes in ``sums``.  Codes
    sharing a label are merged; NULL is a group like any other.
    """
    dim_vendor = dim_vendor_keyed(sums) if dim_vendor is None else dim_vendor
    dim_payment = dim_payment_keyed(sums) if dim_payment is None else dim_payment
    return (sums.join(dim_vendor, "vendor_id", "left").join(dim_payment, "payment_type", "left")
            .groupBy("year", "vendor", "payment_label")
            .agg(F.sum("trips").alias("trips"), F.sum("fare_sum").alias("fare_sum"), F.sum("tip_sum").alias("tip_sum")))


def star_report(fact: DataFrame, dim_vendor: DataFrame | None = None,
                dim_payment: DataFrame | None = None) -> DataFrame:
    """Trips, fares and tips by pickup year, vendor name and payment label.

    The fact is aggregated by code first (partial aggregation before the
    shuffle), so only a few hundred rows are stored, joined to the keyed
    dimensions and merged.
    """
    return merged_star_sums(materialize(star_sums(fact)), dim_vendor, dim_payment)


def attach_zone_names(df: DataFrame, locations: DataFrame, id_col: str, prefix: str) -> DataFrame:
    """Add ``{prefix}_borough`` and ``{prefix}_zone`` for ``id_col``; one row per input row.

    ``locations`` has one row per location_id, so the left join cannot
    multiply rows; it is joined without a hint and adaptive execution
    broadcasts it from its measured size.
    """
    names = locations.select(F.col("location_id").alias(id_col),
                             F.col("borough").alias(f"{prefix}_borough"),
                             F.col("zone").alias(f"{prefix}_zone"))
    return df.join(names, id_col, "left")
