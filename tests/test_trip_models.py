"""Trip models checked against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from pedalflow.plans import hourly, hourly_sql, trips, trips_sql, weather
from tests.compare import assert_same, duck
from tests.conftest import sf_dir

def _clean(s, d):
    return trips.clean_trips(trips.landed_trips(s, d), trips.DEFAULT_INGEST_TS)


def _staged(s, d):
    return trips.stage_trips(_clean(s, d))


def _station_hourly(s, d):
    staged = _staged(s, d)
    return hourly.mart_station_hourly(hourly.trips_hourly(staged), hourly.trip_stations(staged))


# The plans, compared without writing tables (writers are covered below).
CASES = {
    "clean_trips": (_clean, trips_sql.CLEAN_TRIPS_SQL),
    "rejected_trips": (lambda s, d: trips.rejected_trips(trips.landed_trips(s, d)), trips_sql.REJECTED_TRIPS_SQL),
    "stage_trips": (lambda s, d: trips.stage_trips_view(s, d), trips_sql.STAGE_TRIPS_SQL),
    "trips_hourly": (lambda s, d: hourly.trips_hourly(_staged(s, d)), hourly_sql.TRIPS_HOURLY_SQL),
    "trip_stations": (lambda s, d: hourly.trip_stations(_staged(s, d)), hourly_sql.TRIP_STATIONS_SQL),
    "mart_station_hourly": (_station_hourly, hourly_sql.MART_STATION_HOURLY_SQL),
    "mart_demand_weather": (lambda s, d: hourly.build_demand_weather(s, d), hourly_sql.MART_DEMAND_WEATHER_SQL),
    "load_weather": (lambda s, d: weather.weather_from_payloads(s, d), hourly_sql.LOAD_WEATHER_SQL),
    "stage_weather": (lambda s, d: weather.stage_weather_view(s, d), hourly_sql.STAGE_WEATHER_SQL),
    "weather_duplicate_hours": (lambda s, d: weather.weather_duplicate_hours_report(s, d), hourly_sql.WEATHER_DUPLICATE_HOURS_SQL),
    "weather_gaps": (lambda s, d: weather.weather_gaps_report(s, d), hourly_sql.WEATHER_GAPS_SQL),
}

# The jobs that write tables, compared on what they read back.
WRITERS = {
    "clean_trips": (trips.clean_trips_table, trips_sql.CLEAN_TRIPS_SQL),
    "rejected_trips": (trips.rejected_trips_table, trips_sql.REJECTED_TRIPS_SQL),
    "stage_trips_single_day": (trips.stage_trips_single_day, trips_sql.STAGE_TRIPS_SINGLE_DAY_SQL),
    "trips_hourly": (hourly.trips_hourly_table, hourly_sql.TRIPS_HOURLY_SQL),
    "trip_stations": (hourly.trip_stations_table, hourly_sql.TRIP_STATIONS_SQL),
    "mart_station_hourly": (hourly.mart_station_hourly_table, hourly_sql.MART_STATION_HOURLY_SQL),
    "mart_demand_weather": (hourly.mart_demand_weather_table, hourly_sql.MART_DEMAND_WEATHER_SQL),
    "load_weather": (weather.load_weather_table, hourly_sql.LOAD_WEATHER_SQL),
}


@pytest.mark.parametrize("name", sorted(WRITERS))
def test_written_tables_match_duckdb(spark, name):
    build, sql = WRITERS[name]
    src = sf_dir("sf0.01")
    assert_same(build(spark, src), duck(src), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, folder):
    build, sql = CASES[name]
    src = sf_dir(folder)
    assert_same(build(spark, src), duck(src), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trip_station_history(spark, folder):
    src = sf_dir(folder)
    assert_same(hourly.trip_station_history_report(spark, src), duck(src), hourly_sql.TRIP_STATION_HISTORY_SQL)
