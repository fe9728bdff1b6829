"""Full build, declared data tests and incremental refresh behaviour."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pedalflow.plans import refresh, refresh_sql
from pedalflow.plans.hourly import HOURLY_COLUMNS, trips_hourly
from pedalflow.plans.quality import check_accepted_values, check_unique
from pedalflow.plans.trips import stage_trips
from pedalflow.sinks import overwrite_partitions, write_partitioned
from tests.compare import assert_same, duck, spark_rows
from tests.conftest import sf_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_data_quality_tests_match_duckdb(spark, folder):
    src = sf_dir(folder)
    assert_same(refresh.data_quality_tests(spark, src), duck(src), refresh_sql.DATA_QUALITY_TESTS_SQL)


def test_refresh_all_counts_and_rerun(spark, scratch_dir):
    src = sf_dir("sf0.01")
    wh = refresh.Warehouse(os.path.join(scratch_dir, "wh"))
    first = refresh.build_all(spark, src, wh)
    assert_same(first, duck(src), refresh_sql.REFRESH_ALL_SQL)
    tests = spark.read.parquet(wh.path("data_quality_results"))
    assert tests.count() == 12
    again = refresh.build_all(spark, src, wh)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))


def test_quality_checks_on_seeded_violations(spark):
    df = spark.createDataFrame(
        [("a", "nyc"), ("a", "jc"), (None, None), (None, "paris"), ("b", "nyc")], "station_id string, city string"
    )
    assert check_unique(df, "station_id").count() == 1
    assert check_accepted_values(df, "city").count() == 1


# Trip rows below are made up for the tests.
def _trip(ride, start, end, station_a="A", station_b="B", member="member"):
    return (ride, "classic_bike", start, end, "Alpha", station_a, "Beta", station_b, "40.7", "-74.0", "40.71", "-74.01", member,
            "/data/landing/trips/nyc/202605-bikeshare-tripdata_1.csv")


LANDED_SCHEMA = (
    "ride_id string, rideable_type string, started_at string, ended_at string, start_station_name string, "
    "start_station_id string, end_station_name string, end_station_id string, start_lat string, start_lng string, "
    "end_lat string, end_lng string, member_casual string, source_file string"
)


def test_incremental_refresh_replaces_only_recent_days(spark, scratch_dir):
    from pedalflow.plans.trips import clean_trips

    old = [_trip("R1", "2026-05-10 08:00:00", "2026-05-10 08:20:00"), _trip("R2", "2026-05-19 23:30:00", "2026-05-20 00:05:00")]
    new = [
        # Starts the day before the cutoff and arrives on it.
        _trip("R3", "2026-05-24 23:50:00", "2026-05-25 00:10:00", "C", "D"),
        _trip("R4", "2026-05-26 09:00:00.500", "2026-05-26 09:30:00", "A", "A", None),
        _trip("R5", "2026-05-26 09:10:00", "2026-05-26 09:11:00", "A", "C", "Member"),
    ]
    wh = refresh.Warehouse(os.path.join(scratch_dir, "wh"))
    landed_old = spark.createDataFrame(old, LANDED_SCHEMA)
    landed_all = spark.createDataFrame(old + new, LANDED_SCHEMA)
    # Prior state: everything built from the old trips only.
    write_partitioned(clean_trips(landed_old), wh.path("trips"), "start_date", ["start_station_id"])
    prior = refresh.refresh_trips_hourly(spark, wh, dt.date(2026, 5, 28), 3)
    prior_rows = spark_rows(prior)
    # New trips land; the trips table is rebuilt and the hourly table refreshed.
    write_partitioned(clean_trips(landed_all), wh.path("trips"), "start_date", ["start_station_id"])
    after = refresh.refresh_trips_hourly(spark, wh, dt.date(2026, 5, 28), 3)
    full = trips_hourly(stage_trips(clean_trips(landed_all)))
    cutoff = dt.date(2026, 5, 25)
    assert spark_rows(after.filter(F.col("activity_date") >= cutoff)) == spark_rows(full.filter(F.col("activity_date") >= cutoff))
    assert spark_rows(after.filter(F.col("activity_date") < cutoff)) == prior_rows
    arrival = after.filter((F.col("station_id") == "D") & (F.col("activity_date") == cutoff)).collect()
    assert len(arrival) == 1 and arrival[0].arrivals == 1
    after_rows = spark_rows(after)
    # Idempotent rerun; empty input leaves the table unchanged.
    again = refresh.refresh_trips_hourly(spark, wh, dt.date(2026, 5, 28), 3)
    assert spark_rows(again) == after_rows
    overwrite_partitions(full.limit(0), wh.path("trips_hourly"), "activity_date")
    assert spark_rows(wh.read(spark, "trips_hourly", HOURLY_COLUMNS)) == after_rows
