"""Hourly station activity, the trip station dimension and the demand marts.

Every trip gives two events: a departure at its start station and hour, and an
arrival at its end station and hour.  Both carry the trip's file city, so a
station used from both cities appears under both.  Events are produced with
one ``inline`` over a single scan of the trips (no self-union), and counted
with one aggregation whose partial step runs before the shuffle, so a busy
hub station costs one pre-aggregated row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalflow.functions import (
    classify_city,
    day_of_week,
    hour_bucket,
    hour_of_day,
    is_weekend,
    mean_hundredths,
    rounded_hundredths,
)
from pedalflow.operators import first_per_key, sequence_changes
from pedalflow.plans.trips import DEFAULT_INGEST_TS, clean_trips, landed_trips, stage_trips
from pedalflow.plans.weather import stage_weather, weather_from_payloads
from pedalflow.session import ensure_utc, shared, table_path
from pedalflow.sinks import read_back, write_partitioned, write_table

HOURLY_COLUMNS = [
    "city",
    "station_id",
    "activity_hour",
    "activity_date",
    "departures",
    "arrivals",
    "avg_departure_duration_min",
    "member_departures",
    "casual_departures",
]
STATION_COLUMNS = ["station_id", "station_name", "lat", "lon", "station_city"]
STATION_HOURLY_COLUMNS = [
    "city",
    "station_id",
    "station_name",
    "lat",
    "lon",
    "activity_hour",
    "activity_date",
    "departures",
    "arrivals",
    "avg_departure_duration_min",
    "member_departures",
    "casual_departures",
    "hour_of_day",
    "day_of_week",
    "is_weekend",
]
DEMAND_WEATHER_COLUMNS = [
    "city",
    "station_id",
    "station_name",
    "lat",
    "lon",
    "activity_hour",
    "activity_date",
    "hour_of_day",
    "day_of_week",
    "is_weekend",
    "departures",
    "arrivals",
    "avg_departure_duration_min",
    "member_departures",
    "casual_departures",
    "temp_c",
    "humidity_pct",
    "precip_mm",
    "wind_kmh",
    "snow_cm",
]
WEATHER_MEASURES = ["temp_c", "humidity_pct", "precip_mm", "wind_kmh", "snow_cm"]


def trip_events(trips: DataFrame) -> DataFrame:
    """One departure and one arrival per trip, from a single scan.

    Columns: city, station_id, activity_hour, is_departure, trip_duration_sec,
    member_casual.  Events without a station id are dropped.
    """
    dep = F.struct(
        F.col("start_station_id").alias("station_id"),
        hour_bucket(F.col("started_at")).alias("activity_hour"),
        F.lit(True).alias("is_departure"),
    )
    arr = F.struct(
        F.col("end_station_id").alias("station_id"),
        hour_bucket(F.col("ended_at")).alias("activity_hour"),
        F.lit(False).alias("is_departure"),
    )
    return (
        trips.select("city", "trip_duration_sec", "member_casual", F.inline(F.array(dep, arr)))
        .filter(F.col("station_id").isNotNull())
    )


def hourly_counts(events: DataFrame) -> DataFrame:
    """Departures, arrivals, mean departure minutes and rider mix per
    (city, station_id, activity_hour)."""
    dep = F.col("is_departure")
    member = F.col("member_casual") == F.lit("member")
    h = F.when(dep, rounded_hundredths(F.col("trip_duration_sec")))
    agg = events.groupBy("city", "station_id", "activity_hour").agg(
        F.count_if(dep).alias("departures"),
        F.count_if(~dep).alias("arrivals"),
        F.sum(h).alias("__sum_h"),
        F.count_if(dep & member).alias("member_departures"),
        F.count_if(dep & ~member).alias("casual_departures"),
    )
    return agg.select(
        "city",
        "station_id",
        "activity_hour",
        F.to_date("activity_hour").alias("activity_date"),
        "departures",
        "arrivals",
        mean_hundredths(F.col("__sum_h"), F.col("departures")).alias("avg_departure_duration_min"),
        "member_departures",
        "casual_departures",
    )


def trips_hourly(staged: DataFrame) -> DataFrame:
    """Station-hour activity from staged (or clean) trips."""
    return hourly_counts(trip_events(staged))


def station_sightings(trips: DataFrame) -> DataFrame:
    """Start and end sightings of trip stations that have an id and both
    coordinates: station_id, station_name, lat, lon, seen_at."""
    start = F.struct(
        F.col("start_station_id").alias("station_id"),
        F.col("start_station_name").alias("station_name"),
        F.col("start_lat").alias("lat"),
        F.col("start_lng").alias("lon"),
        F.col("started_at").alias("seen_at"),
    )
    end = F.struct(
        F.col("end_station_id").alias("station_id"),
        F.col("end_station_name").alias("station_name"),
        F.col("end_lat").alias("lat"),
        F.col("end_lng").alias("lon"),
        F.col("ended_at").alias("seen_at"),
    )
    return trips.select(F.inline(F.array(start, end))).filter(
        F.col("station_id").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    )


def trip_stations(trips: DataFrame) -> DataFrame:
    """Trip station dimension: the latest sighting per station id.

    Ties on time go to the smallest name, then lat, then lon (NULLs last).
    Name and coordinates come from that one sighting, even a NULL name.
    """
    latest = first_per_key(
        station_sightings(trips),
        ["station_id"],
        [
            F.col("seen_at").desc(),
            F.col("station_name").asc_nulls_last(),
            F.col("lat").asc_nulls_last(),
            F.col("lon").asc_nulls_last(),
        ],
    )
    return latest.select(
        "station_id", "station_name", "lat", "lon", classify_city(F.col("lat"), F.col("lon")).alias("station_city")
    )


def calendar_features(hour: Column) -> list[Column]:
    return [
        hour_of_day(hour).alias("hour_of_day"),
        day_of_week(hour).alias("day_of_week"),
        is_weekend(hour).alias("is_weekend"),
    ]


def mart_station_hourly(hourly: DataFrame, stations: DataFrame) -> DataFrame:
    """Hourly activity with trip-station name and coordinates and calendar
    features.  A left join on station id alone keeps every hourly row.

    No broadcast is forced: the dimension has one row per trip station, and
    Spark broadcasts it only when its measured size is under the broadcast
    threshold (AQE re-checks at run time); otherwise both sides are shuffled
    on station id.
    """
    dim = stations.select("station_id", "station_name", "lat", "lon")
    joined = hourly.join(dim, "station_id", "left")
    return joined.select(
        "city",
        "station_id",
        "station_name",
        "lat",
        "lon",
        "activity_hour",
        "activity_date",
        "departures",
        "arrivals",
        "avg_departure_duration_min",
        "member_departures",
        "casual_departures",
        *calendar_features(F.col("activity_hour")),
    )


def mart_demand_weather(station_hourly: DataFrame, weather: DataFrame) -> DataFrame:
    """Station-hour demand with that city's weather of the same hour.

    A left join on city and the exact hour (no nearest-hour matching); rows
    without weather keep NULL measures.  Weather has one row per city and
    hour, a size bounded by the calendar, not by the trips.
    """
    w = weather.select(
        "city",
        F.col("weather_hour").alias("activity_hour"),
        *WEATHER_MEASURES,
    )
    return station_hourly.join(w, ["city", "activity_hour"], "left").select(*DEMAND_WEATHER_COLUMNS)


# --------------------------------------------------------------------------
# Jobs over an input folder
# --------------------------------------------------------------------------


def _staged(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_trips(clean_trips(landed_trips(spark, source_dir), DEFAULT_INGEST_TS))


def _shared_staged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged trips computed once for the hourly and station branches."""
    return shared(_staged(spark, source_dir))


def write_hourly(spark: SparkSession, df: DataFrame, path: str, columns: list[str]) -> DataFrame:
    write_partitioned(df, path, "activity_date", ["city", "station_id"])
    return read_back(spark, path, columns, df.schema)


def trips_hourly_table(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Build the hourly station table in full from the landed trips."""
    ensure_utc(spark)
    path = path or table_path(spark, source_dir, "trips_hourly")
    return write_hourly(spark, trips_hourly(_staged(spark, source_dir)), path, HOURLY_COLUMNS)


def trip_stations_table(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Rebuild the trip station dimension in full."""
    ensure_utc(spark)
    path = path or table_path(spark, source_dir, "trip_stations")
    write_table(trip_stations(_staged(spark, source_dir)), path)
    return read_back(spark, path, STATION_COLUMNS)


def mart_station_hourly_table(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    ensure_utc(spark)
    staged = _shared_staged(spark, source_dir)
    mart = mart_station_hourly(trips_hourly(staged), trip_stations(staged))
    path = path or table_path(spark, source_dir, "mart_station_hourly")
    return write_hourly(spark, mart, path, STATION_HOURLY_COLUMNS)


def build_demand_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flagship plan, from landed trips and weather payloads, unwritten."""
    ensure_utc(spark)
    staged = _shared_staged(spark, source_dir)
    station_hourly = mart_station_hourly(trips_hourly(staged), trip_stations(staged))
    weather = stage_weather(weather_from_payloads(spark, source_dir))
    return mart_demand_weather(station_hourly, weather)


def mart_demand_weather_table(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Flagship: hourly station demand with station attributes, calendar
    features and weather, written partitioned by activity date."""
    path = path or table_path(spark, source_dir, "mart_demand_weather")
    return write_hourly(spark, build_demand_weather(spark, source_dir), path, DEMAND_WEATHER_COLUMNS)


def trip_station_history(trips: DataFrame) -> DataFrame:
    """Versions of each trip station's name over time.

    Sightings are ordered per station by time, then name, lat and lon
    ascending (NULLs last).  A version is a maximal run of consecutive
    sightings with the same name (NULL-safe); its coordinates are those of its
    first sighting and it is valid until the next version starts.  Runs are
    found day by day per station (see ``sequence_changes``), so the busiest
    hub station is spread over many tasks; only the version starts, a few per
    station, are then ordered per station.
    """
    order = [
        F.col("seen_at").asc(),
        F.col("station_name").asc_nulls_last(),
        F.col("lat").asc_nulls_last(),
        F.col("lon").asc_nulls_last(),
    ]
    starts = sequence_changes(station_sightings(trips), "station_id", F.to_date("seen_at"), order, ["station_name"])
    w = Window.partitionBy("station_id").orderBy("__pos")
    next_pos = F.coalesce(F.lead("__pos").over(w), F.col("__count") + 1)
    return starts.select(
        "station_id",
        "station_name",
        "lat",
        "lon",
        F.col("seen_at").alias("valid_from"),
        F.lead("seen_at").over(w).alias("valid_to"),
        (next_pos - F.col("__pos")).alias("sightings"),
    )


def trip_station_history_report(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    return trip_station_history(_staged(spark, source_dir))
