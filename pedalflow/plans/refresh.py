"""Full and incremental builds of the trip, weather and station tables.

A full build loads every source, stages it, builds all models, writes every
table and runs the declared data tests.  Each model reads the tables written
before it, so every stage starts from stored data instead of recomputing the
chain (this also bounds the lineage a lost executor has to replay).

An incremental refresh replaces only recent day partitions.  With
``cutoff = as_of - days`` it reads trips that started from ``cutoff - 1 day``
(a trip lasts at most a day, so this catches arrivals on the cutoff day of
trips that began the day before) and replaces activity days ``>= cutoff``.
Older partitions stay as they were, reruns are idempotent, and empty input
leaves the table unchanged.  The trip station dimension is always rebuilt in
full.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.plans.hourly import (
    DEMAND_WEATHER_COLUMNS,
    HOURLY_COLUMNS,
    STATION_COLUMNS,
    STATION_HOURLY_COLUMNS,
    mart_demand_weather,
    mart_station_hourly,
    trip_stations,
    trips_hourly,
)
from pedalflow.plans.quality import run_declared_tests
from pedalflow.plans.stations import (
    RAW_STATION_INFO_COLUMNS,
    RAW_STATION_INFO_SCHEMA,
    load_station_info,
    stage_station_info,
)
from pedalflow.plans.status import CHANGE_COLUMNS, stage_station_status, station_status_changes
from pedalflow.plans.trips import DEFAULT_INGEST_TS, TRIP_COLUMNS, clean_trips, stage_trips
from pedalflow.plans.weather import RAW_WEATHER_COLUMNS, RAW_WEATHER_SCHEMA, load_weather, stage_weather
from pedalflow.session import dataset_root, ensure_utc, path_exists, shared
from pedalflow.sinks import overwrite_partitions, read_back, write_partitioned, write_snapshot, write_table
from pedalflow.sources import read_table

log = logging.getLogger(__name__)

DEFAULT_LOOKBACK_DAYS = 3
TABLES = [
    "trips",
    "weather",
    "station_info",
    "trip_stations",
    "trips_hourly",
    "mart_station_hourly",
    "mart_demand_weather",
    "station_status_changes",
]


@dataclass(frozen=True)
class Warehouse:
    """Locations of the written tables under one root folder."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def exists(self, spark: SparkSession, table: str) -> bool:
        return path_exists(spark, self.path(table) + "/_SUCCESS")

    def read(self, spark: SparkSession, table: str, columns) -> DataFrame:
        return read_back(spark, self.path(table), columns)


def default_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse(os.path.join(dataset_root(spark, source_dir), "warehouse"))


# --------------------------------------------------------------------------
# Full build
# --------------------------------------------------------------------------


def build_all(spark: SparkSession, source_dir: str, wh: Warehouse, ingest_ts=DEFAULT_INGEST_TS) -> DataFrame:
    """Load, stage and build every table from the raw tables in ``source_dir``.

    Returns one row per written table with its row count; the declared data
    tests are written to ``data_quality_results`` and failures are logged.
    """
    ensure_utc(spark)
    # Raw tables.
    write_partitioned(
        clean_trips(read_table(spark, source_dir, "landed_trips"), ingest_ts),
        wh.path("trips"), "start_date", ["start_station_id"],
    )
    write_snapshot(load_weather(read_table(spark, source_dir, "weather_payloads")), wh.path("weather"), RAW_WEATHER_SCHEMA)
    write_snapshot(
        load_station_info(read_table(spark, source_dir, "info_feeds")), wh.path("station_info"), RAW_STATION_INFO_SCHEMA
    )
    # Staging views over the stored raw tables.
    staged_trips = stage_trips(wh.read(spark, "trips", TRIP_COLUMNS))
    staged_weather = stage_weather(wh.read(spark, "weather", RAW_WEATHER_COLUMNS))
    staged_info = stage_station_info(wh.read(spark, "station_info", RAW_STATION_INFO_COLUMNS))
    staged_status = stage_station_status(read_table(spark, source_dir, "status_messages"))
    for name, df in (
        ("stage_trips", staged_trips),
        ("stage_weather", staged_weather),
        ("stage_station_info", staged_info),
        ("stage_station_status", staged_status),
    ):
        df.createOrReplaceTempView(name)
    # Models, each from the stored tables before it.
    write_table(trip_stations(staged_trips), wh.path("trip_stations"))
    write_partitioned(trips_hourly(staged_trips), wh.path("trips_hourly"), "activity_date", ["city", "station_id"])
    write_partitioned(
        mart_station_hourly(wh.read(spark, "trips_hourly", HOURLY_COLUMNS), wh.read(spark, "trip_stations", STATION_COLUMNS)),
        wh.path("mart_station_hourly"), "activity_date", ["city", "station_id"],
    )
    write_partitioned(
        mart_demand_weather(wh.read(spark, "mart_station_hourly", STATION_HOURLY_COLUMNS), staged_weather),
        wh.path("mart_demand_weather"), "activity_date", ["city", "station_id"],
    )
    write_table(station_status_changes(staged_status), wh.path("station_status_changes"))
    # Declared data tests; failures are reported, writes stay.
    results = run_declared_tests(
        {
            "stage_trips": staged_trips,
            "stage_weather": staged_weather,
            "stage_station_status": staged_status,
            "stage_station_info": staged_info,
            "mart_station_hourly": wh.read(spark, "mart_station_hourly", STATION_HOURLY_COLUMNS),
            "mart_demand_weather": wh.read(spark, "mart_demand_weather", DEMAND_WEATHER_COLUMNS),
        }
    )
    write_table(results, wh.path("data_quality_results"))
    failed = spark.read.parquet(wh.path("data_quality_results")).filter(~F.col("passed"))
    for row in failed.collect():
        log.warning("data test failed: %s.%s %s (%d rows)", row.model, row.column_name, row.test, row.failures)
    return table_row_counts(spark, wh)


def table_row_counts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Row count of each written table, one aggregate per table."""
    parts = [
        spark.read.parquet(wh.path(t)).agg(F.count("*").alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t in TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full build of every table from the raw tables of ``source_dir``."""
    return build_all(spark, source_dir, default_warehouse(spark, source_dir))


def data_quality_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twelve declared tests on full builds of the staged tables and marts."""
    ensure_utc(spark)
    staged_trips = shared(stage_trips(clean_trips(read_table(spark, source_dir, "landed_trips"), DEFAULT_INGEST_TS)))
    staged_weather = stage_weather(load_weather(read_table(spark, source_dir, "weather_payloads")))
    station_hourly = mart_station_hourly(trips_hourly(staged_trips), trip_stations(staged_trips))
    return run_declared_tests(
        {
            "stage_trips": staged_trips,
            "stage_weather": staged_weather,
            "stage_station_status": stage_station_status(read_table(spark, source_dir, "status_messages")),
            "stage_station_info": stage_station_info(load_station_info(read_table(spark, source_dir, "info_feeds"))),
            "mart_station_hourly": station_hourly,
            "mart_demand_weather": mart_demand_weather(station_hourly, staged_weather),
        }
    )


# --------------------------------------------------------------------------
# Incremental refresh
# --------------------------------------------------------------------------


def lookback_cutoff(as_of: dt.date, days: int = DEFAULT_LOOKBACK_DAYS) -> dt.date:
    return as_of - dt.timedelta(days=days)


def refresh_trips_hourly(
    spark: SparkSession, wh: Warehouse, as_of: dt.date, days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Replace the day partitions of ``trips_hourly`` from the cutoff on.

    Reads the day-partitioned trips table from ``cutoff - 1 day`` (partition
    pruning keeps the scan to those days).  Without an existing hourly table
    the run is a full build.
    """
    ensure_utc(spark)
    trips = wh.read(spark, "trips", TRIP_COLUMNS)
    if not wh.exists(spark, "trips_hourly"):
        write_partitioned(trips_hourly(stage_trips(trips)), wh.path("trips_hourly"), "activity_date", ["city", "station_id"])
        return wh.read(spark, "trips_hourly", HOURLY_COLUMNS)
    cutoff = lookback_cutoff(as_of, days)
    recent = trips.filter(F.col("start_date") >= F.lit(cutoff - dt.timedelta(days=1)))
    fresh = trips_hourly(stage_trips(recent)).filter(F.col("activity_date") >= F.lit(cutoff))
    overwrite_partitions(fresh, wh.path("trips_hourly"), "activity_date", ["city", "station_id"])
    return wh.read(spark, "trips_hourly", HOURLY_COLUMNS)


def refresh_marts(
    spark: SparkSession, wh: Warehouse, weather: DataFrame, as_of: dt.date, days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Rebuild the trip station dimension in full, refresh the hourly table,
    then replace the recent day partitions of both marts from them.

    ``weather`` is the staged weather.  Older mart partitions keep the
    station names they were built with.
    """
    ensure_utc(spark)
    write_table(trip_stations(stage_trips(wh.read(spark, "trips", TRIP_COLUMNS))), wh.path("trip_stations"))
    refresh_trips_hourly(spark, wh, as_of, days)
    cutoff = F.lit(lookback_cutoff(as_of, days))
    hourly = wh.read(spark, "trips_hourly", HOURLY_COLUMNS).filter(F.col("activity_date") >= cutoff)
    stations = wh.read(spark, "trip_stations", STATION_COLUMNS)
    overwrite_partitions(mart_station_hourly(hourly, stations), wh.path("mart_station_hourly"), "activity_date", ["city", "station_id"])
    recent = wh.read(spark, "mart_station_hourly", STATION_HOURLY_COLUMNS).filter(F.col("activity_date") >= cutoff)
    overwrite_partitions(mart_demand_weather(recent, weather), wh.path("mart_demand_weather"), "activity_date", ["city", "station_id"])
    return wh.read(spark, "mart_demand_weather", DEMAND_WEATHER_COLUMNS)


def station_status_changes_of(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return wh.read(spark, "station_status_changes", CHANGE_COLUMNS)
