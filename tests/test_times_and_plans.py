"""Times stay exact in any session time zone, and jobs without zones look none up."""

from __future__ import annotations

import datetime as dt

import pytest

from tripmart.operators import reports
from tripmart.plans import layers
from tripmart.plans import reports as report_plans


@pytest.fixture()
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_trip_of_half_a_second_has_a_speed(spark):
    start = dt.datetime(2019, 1, 1, 8)
    trips = spark.createDataFrame([(start, start + dt.timedelta(milliseconds=500), 0.01)],
                                  "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, trip_distance double")
    row = reports.trip_speed_by_hour(trips).first()
    assert row.hour == 8 and row.mean_speed == pytest.approx(72.0) and row.median_speed == pytest.approx(72.0)


def test_star_report_joins_the_keyed_dimensions_and_no_zone(spark, data_root):
    plan = report_plans.star_report(spark, str(data_root / "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter") == 2 and "candidates" not in plan


@pytest.mark.parametrize("job", [report_plans.hourly_demand_profile,
                                 report_plans.airport_trips_by_month])
def test_jobs_without_zones_join_no_zone_index(spark, data_root, job):
    plan = job(spark, str(data_root / "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan


def test_unzoned_silver_is_silver_without_zones(spark, data_root):
    folder = str(data_root / "sf0.001")
    unzoned = layers.unzoned_silver(spark, folder)
    silver = layers.silver_of_folder(spark, folder).select(*unzoned.columns)
    assert unzoned.exceptAll(silver).isEmpty() and silver.exceptAll(unzoned).isEmpty()


def test_full_refresh_reports_a_year_without_rows(spark, data_root, tmp_dir):
    folder = str(data_root / "sf0.001")
    raw = {y: layers.raw_trips(spark, folder, y) for y in (2014, 2019)}
    raw[2014] = raw[2014].where("false")
    counts = layers.full_refresh_tables(spark, raw, layers.read_input(spark, folder, "zones"), tmp_dir)
    rows = {r.table_name: r.rows for r in counts.collect()}
    assert rows["bronze_2014"] == 0 and rows["silver"] == rows["bronze_2019"] > 0
