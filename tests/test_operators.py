"""Operators on small hand-built rows, and checks on the physical plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pedalflow.operators import first_per_key
from pedalflow.plans import hourly, status, trips
from tests.conftest import sf_dir


def _ts(day, minute):
    return dt.datetime(2026, 5, day, 23, 0) + dt.timedelta(minutes=minute)


def test_first_per_key_keeps_one_row_per_key(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("b", 2), (None, 5), (None, 4)], "k string, v long")
    got = {r.k: r.v for r in first_per_key(df, ["k"], [F.col("v").desc()]).collect()}
    assert got == {"a": 3, "b": 2, None: 5}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trip_cleaning_plan_limits_groups_before_shuffle(spark):
    clean = trips.clean_trips(trips.landed_trips(spark, sf_dir("sf0.001")))
    plan = _plan(clean)
    assert "WindowGroupLimit" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_day_filter_prunes_partitions(spark):
    trips_table = trips.clean_trips_table(spark, sf_dir("sf0.001"))
    day = trips.stage_trips(trips_table, day=dt.date(2025, 5, 1))
    text = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(start_date" in text and "2025-05-01" in text


def test_marts_plan_has_no_python(spark):
    plan = _plan(hourly.build_demand_weather(spark, sf_dir("sf0.001")))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scan_reads_only_used_columns(spark):
    plan = _plan(status.stale_station_reports(status.staged_status(spark, sf_dir("sf0.001"))))
    assert "ReadSchema: struct<data:string,publish_time:timestamp>" in plan


def test_status_change_plan_has_no_python(spark):
    plan = _plan(status.station_status_changes(status.staged_status(spark, sf_dir("sf0.001"))))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_stage_weather_zone_conversion_keeps_earlier_hour(spark):
    from pedalflow.plans.weather import RAW_WEATHER_SCHEMA, stage_weather

    ingest = dt.datetime(2026, 6, 1)
    rows = [
        ("nyc", 40.7, -74.0, "2025-11-02T05:00", 1.0, 50.0, 0.0, 5.0, 0.0, ingest),
        ("nyc", 40.7, -74.0, "2025-11-02T06:00", 2.0, 50.0, 0.0, 5.0, 0.0, ingest),
        ("nyc", 40.7, -74.0, "2025-11-02T07:00", 3.0, 50.0, 0.0, 5.0, 0.0, ingest),
        ("nyc", 40.7, -74.0, "junk", 4.0, 50.0, 0.0, 5.0, 0.0, ingest),
    ]
    raw = spark.createDataFrame(rows, RAW_WEATHER_SCHEMA)
    plain = {r.temp_c: r.weather_hour for r in stage_weather(raw).collect()}
    assert plain[1.0] == dt.datetime(2025, 11, 2, 5) and plain[4.0] is None
    local = sorted((r.weather_hour, r.temp_c) for r in stage_weather(raw, "America/New_York").collect() if r.weather_hour)
    assert local == [(dt.datetime(2025, 11, 2, 1), 1.0), (dt.datetime(2025, 11, 2, 2), 3.0)]
    assert stage_weather(raw, "America/New_York").filter(F.col("weather_hour").isNull()).count() == 1


def test_rejected_trips_with_many_copies_of_one_ride(spark):
    from tests.test_refresh import LANDED_SCHEMA, _trip

    hot = [_trip("HOT", "2025-05-01 08:00:00", "2025-05-01 08:10:00")] * 50
    rows = hot + [
        _trip("HOT", "2025-05-01 07:59:00", "2025-05-01 08:10:00"),  # earlier start: the chosen copy
        _trip("OLD", "2024-05-31 10:00:00", "2024-05-31 10:20:00"),  # chosen but out of scope
        _trip("OLD", "2024-05-31 10:00:00", "2024-05-31 10:30:00"),
        _trip(None, "2025-05-01 08:00:00", "2025-05-01 08:10:00"),
        _trip("SHORT", "2025-05-01 08:00:00", "2025-05-01 08:00:30"),
        _trip("BAD", "N/A", "2025-05-01 08:00:30"),
    ]
    landed = spark.createDataFrame(rows, LANDED_SCHEMA)
    rejected = trips.rejected_trips(landed).groupBy("ride_id", "reason").count().collect()
    got = {(r.ride_id, r.reason): r["count"] for r in rejected}
    assert got == {
        ("HOT", "duplicate"): 50,
        ("OLD", "out_of_scope"): 1,
        ("OLD", "duplicate"): 1,
        (None, "missing_field"): 1,
        ("SHORT", "duration"): 1,
        ("BAD", "missing_field"): 1,
    }
    clean = trips.clean_trips(landed).collect()
    assert [(r.ride_id, r.started_at) for r in clean] == [("HOT", dt.datetime(2025, 5, 1, 7, 59))]
    assert len(clean) + sum(got.values()) == len(rows)
