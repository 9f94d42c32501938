"""Layer jobs: file round trips, invariants, plans and restarts."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tripmart.operators import ids, sampling
from tripmart.plans import layers
from tripmart.schemas import FEEDS, SILVER_SCHEMA
from tripmart.sources.tables import read_input

RUN_TS = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def odd(data_root):
    return str(data_root / "odd")


def test_bronze_round_trip_keeps_every_value(spark, odd, tmp_dir):
    raw = layers.raw_trips(spark, odd, 2010)
    layers.build_bronze(raw, FEEDS[2010], f"{tmp_dir}/b", RUN_TS)
    back = layers.read_bronze(spark, f"{tmp_dir}/b", FEEDS[2010])
    want = layers.bronze_frame(raw, FEEDS[2010], RUN_TS)
    assert back.columns == want.columns
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    vendors = {r[0] for r in back.select("vendor_id").distinct().collect()}
    assert "" in vendors and None in vendors and "VTS " in vendors


def test_bronze_rewrite_replaces_earlier_rows(spark, small, tmp_dir):
    raw = layers.raw_trips(spark, small, 2019)
    path = f"{tmp_dir}/b19"
    layers.build_bronze(raw, FEEDS[2019], path, RUN_TS)
    layers.build_bronze(raw.limit(10), FEEDS[2019], path, RUN_TS)
    assert layers.read_bronze(spark, path, FEEDS[2019]).count() == 10


def test_append_with_changed_type_fails_and_writes_nothing(spark, small, tmp_dir):
    silver = layers.silver_of_folder(spark, small, years=(2019,))
    path = f"{tmp_dir}/s"
    layers.write_silver(silver, path)
    bad = silver.withColumn("fare_amount", F.col("fare_amount").cast("string"))
    with pytest.raises(ValueError):
        layers.append_to_silver(bad, path)
    assert layers.read_silver(spark, path).count() == silver.count()


def test_conform_requires_every_schema_column(spark):
    from tripmart.operators.conform import conform_to_schema
    df = spark.createDataFrame([(1,)], "vendor_id int")
    with pytest.raises(ValueError):
        conform_to_schema(df)


def test_gold_tables_have_silver_row_count_and_unique_ids(spark, small):
    silver = layers.silver_of_folder(spark, small)
    n = silver.count()
    gold = layers.build_gold(silver)
    for name, df in gold.items():
        assert df.count() == n, name
    fact = gold["fact_trips"]
    assert fact.select("trip_id").distinct().count() == n


def test_consecutive_ids_do_not_depend_on_partitioning(spark, small):
    silver = layers.silver_of_folder(spark, small)
    a = layers.stable_fact(silver.repartition(3))
    b = layers.stable_fact(silver.repartition(11, "file_name"))
    ids_a = sorted(r[0] for r in a.select("trip_id").collect())
    assert ids_a == list(range(silver.count()))
    key = [c for c in a.columns if c != "trip_id"]
    assert a.exceptAll(b).count() == 0 or a.groupBy(*key).agg(F.collect_set("trip_id")).exceptAll(
        b.groupBy(*key).agg(F.collect_set("trip_id"))).count() == 0


def test_consecutive_ids_over_ties(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (2,), (1,)], "v int")
    out = ids.add_consecutive_id(df, ["v"], "id").orderBy("id").collect()
    assert [r.id for r in out] == [0, 1, 2, 3, 4]
    assert [r.v for r in out] == [None, 1, 1, 1, 2]


def test_consecutive_ids_split_a_run_of_equal_rows(spark):
    # Three rows in five share one key: the sort must not send them all to one task.
    key = F.when(F.col("id") % 5 < 3, F.lit(0)).otherwise(F.col("id"))
    df = spark.range(0, 100_000, 1, 8).select(key.alias("k"), (F.col("id") % 2).alias("v"))
    df = df.withColumn("v", F.when(F.col("k") == 0, F.lit(0)).otherwise(F.col("v")))
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")  # keep the small test data in many tasks
    try:
        out = ids.add_consecutive_id(df, ["k", "v"], "pos")
        hot = out.where("k = 0").groupBy(F.spark_partition_id().alias("p")).count().collect()
        stats = out.agg(F.min("pos"), F.max("pos"), F.countDistinct("pos")).first()
        block = out.where("k = 0").agg(F.min("pos"), F.max("pos")).first()
    finally:
        spark.conf.set(name, before)
    assert len(hot) > 1 and max(r["count"] for r in hot) < 60_000
    assert tuple(stats) == (0, 99_999, 100_000)
    assert tuple(block) == (0, 59_999)


def test_keyed_sample_does_not_depend_on_partitioning(spark, small):
    silver = layers.silver_of_folder(spark, small)
    a = sampling.keyed_trip_sample(silver.repartition(2), 0.3, "7")
    b = sampling.keyed_trip_sample(silver.repartition(13), 0.3, "7")
    assert a.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sampled_silver_keeps_2019_whole_and_a_binomial_share(spark, data_root):
    folder = str(data_root / "sf0.01")
    frac = 0.1
    sampled = layers.silver_of_folder(spark, folder, sample_fractions={2010: frac, 2014: frac}, seed=3)
    full = layers.silver_of_folder(spark, folder)
    older = full.where(~F.col("file_name").startswith("yellow_tripdata_2019")).count()
    kept = sampled.where(~F.col("file_name").startswith("yellow_tripdata_2019")).count()
    assert abs(kept - frac * older) <= 4 * math.sqrt(older * frac * (1 - frac))
    assert sampled.where(F.col("file_name").startswith("yellow_tripdata_2019")).count() == \
        read_input(spark, folder, "trips_2019").count()
    assert sampled.exceptAll(full).count() == 0


def test_validity_filter_reaches_the_scan(spark, small):
    silver = layers.silver_of_folder(spark, small, years=(2010,))
    plan = silver._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "total_amount" in plan.split("PushedFilters")[1][:300]


def test_zone_index_is_broadcast_once_per_silver_build(spark, small):
    # Pickup and drop-off probes of the two coordinate layouts: four joins, one broadcast.
    silver = layers.silver_of_folder(spark, small)
    silver.collect()
    plan = silver._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan
    final = plan.split("isFinalPlan=true")[1].split("+- == Initial Plan ==")[0]
    assert final.count("ReusedExchange") == 3


def test_partitioned_silver_keeps_null_zone_partition(spark, small, tmp_dir):
    silver = layers.silver_of_folder(spark, small)
    layers.write_silver(silver, f"{tmp_dir}/silver")
    back = layers.read_silver(spark, f"{tmp_dir}/silver")
    assert back.schema == SILVER_SCHEMA
    assert back.where(F.col("pickup_location_id").isNull()).count() == \
        silver.where(F.col("pickup_location_id").isNull()).count() > 0
    assert back.exceptAll(silver).count() == 0 and silver.exceptAll(back).count() == 0


def test_star_report_same_with_and_without_keyed_dimensions(spark, small):
    from tripmart.operators import star
    silver = layers.silver_of_folder(spark, small)
    fact = star.fact_trips(silver)
    direct = star.star_report(fact)
    joined = star.star_report(fact, star.dim_vendor_keyed(silver), star.dim_payment_keyed(silver))
    assert direct.exceptAll(joined).count() == 0 and joined.exceptAll(direct).count() == 0


def test_hot_zone_is_split_across_write_tasks(spark, tmp_dir):
    import os
    # Made-up rows: zone 1 holds a third of them, the rest spread over 300 zones.
    df = spark.range(60000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise((F.col("id") % 300 + 2).cast("int")).alias("pickup_location_id"),
        (F.col("id") * 1.5).alias("fare_amount"), F.col("id").cast("string").alias("file_name"))
    silver = spark.createDataFrame([], SILVER_SCHEMA).unionByName(df, allowMissingColumns=True)
    old = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    try:
        layers.write_silver(silver, f"{tmp_dir}/silver")
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", old)
    hot = [f for f in os.listdir(f"{tmp_dir}/silver/pickup_location_id=1") if f.endswith(".parquet")]
    assert len(hot) > 1
    assert layers.read_silver(spark, f"{tmp_dir}/silver").count() == 60000


def test_sample_ignores_the_load_time(spark, data_root):
    import datetime as dt

    from tripmart.operators.sampling import row_hash_sample
    from tripmart.plans.layers import bronze_inputs
    one, two = (row_hash_sample(bronze_inputs(spark, str(data_root / "sf0.001"), dt.datetime(2024, 1, day), (2014,))[2014], 0.2)
                .drop("created_on").collect() for day in (1, 2))
    assert one and sorted(map(str, one)) == sorted(map(str, two))
