"""Trips: landed CSV rows to clean, staged and quarantined trips.

``clean_trips`` turns landed rows (all text, any field possibly empty) into
typed, valid, unique, in-scope trips.  The steps run in this order, which
matters for the result:

1. empty text becomes NULL, times and coordinates are parsed (failures NULL);
2. the city comes from the landing folder, the duration from whole seconds;
3. rows missing a required value, or lasting under a minute or over a day,
   are dropped;
4. one row per ride id survives: earliest start, then end, then the other
   columns ascending with NULLs last;
5. the start date is derived and the two-year scope applied.

Because the scope is applied after de-duplication, an out-of-scope copy can
win its ride and remove it; this is deliberate and matches how the trips
table has always been built.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.functions import (
    blank_to_null,
    day_of_week,
    duration_minutes,
    duration_seconds,
    hour_bucket,
    is_weekend,
    parse_trip_time,
    to_double,
)
from pedalflow.operators import first_per_key, number_rows
from pedalflow.session import ensure_utc, table_path
from pedalflow.sinks import materialize_view, read_back, write_partitioned
from pedalflow.sources import read_table

# The 13 trip columns of the public trip CSV files, in their canonical order.
CANONICAL = [
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
]
LANDED_COLUMNS = CANONICAL + ["source_file"]
# A trip needs these after parsing; end coordinates may be missing.
REQUIRED = ["ride_id", "started_at", "ended_at", "start_station_id", "end_station_id", "start_lat", "start_lng"]
MIN_DURATION_SEC = 60
MAX_DURATION_SEC = 24 * 60 * 60
SCOPE_START = dt.date(2024, 6, 1)
SCOPE_END = dt.date(2026, 5, 31)
# Logical load time stamped on every row of a run unless the caller gives one.
DEFAULT_INGEST_TS = dt.datetime(2026, 6, 1, 0, 0, 0)
JC_LANDING_MARK = "/trips/jc/"

TRIP_COLUMNS = CANONICAL + ["city", "trip_duration_sec", "start_date", "ingest_ts"]
STAGE_COLUMNS = CANONICAL + [
    "city",
    "trip_duration_sec",
    "trip_duration_min",
    "start_hour",
    "day_of_week",
    "is_weekend",
    "is_member",
    "start_date",
    "ingest_ts",
]
SINGLE_DAY_COLUMNS = [
    "ride_id",
    "city",
    "started_at",
    "ended_at",
    "start_station_id",
    "end_station_id",
    "trip_duration_sec",
    "trip_duration_min",
    "start_hour",
    "day_of_week",
    "is_weekend",
    "is_member",
    "start_date",
]
REJECTED_COLUMNS = LANDED_COLUMNS + ["reason"]
DEFAULT_DEV_DAY = dt.date(2025, 5, 1)


def city_from_path(path: Column) -> Column:
    """'jc' for files under a ``/trips/jc/`` landing folder, else 'nyc'."""
    return F.when(path.contains(JC_LANDING_MARK), F.lit("jc")).otherwise(F.lit("nyc"))


def parse_landed(landed: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Typed trips from landed text rows, before any row is dropped.

    Adds ``city``, ``trip_duration_sec`` and the flags ``missing_field`` and
    ``bad_duration``.  With ``keep_raw`` the untouched landed text is kept in
    a ``raw`` struct for quarantine output.
    """
    text = {c: blank_to_null(F.col(c)) for c in CANONICAL}
    started = parse_trip_time(text["started_at"])
    ended = parse_trip_time(text["ended_at"])
    typed = {
        **text,
        "started_at": started,
        "ended_at": ended,
        "start_lat": to_double(text["start_lat"]),
        "start_lng": to_double(text["start_lng"]),
        "end_lat": to_double(text["end_lat"]),
        "end_lng": to_double(text["end_lng"]),
    }
    cols = [typed[c].alias(c) for c in CANONICAL]
    cols.append(city_from_path(F.col("source_file")).alias("city"))
    cols.append(duration_seconds(started, ended).alias("trip_duration_sec"))
    cols.append(F.col("source_file"))
    if keep_raw:
        cols.append(F.struct(*[F.col(c) for c in LANDED_COLUMNS]).alias("raw"))
    df = landed.select(*cols)
    missing = None
    for c in REQUIRED:
        term = F.col(c).isNull()
        missing = term if missing is None else (missing | term)
    bad_duration = ~F.col("trip_duration_sec").between(MIN_DURATION_SEC, MAX_DURATION_SEC)
    return df.withColumn("missing_field", missing).withColumn("bad_duration", bad_duration)


def survivor_order() -> list[Column]:
    """Which copy of a ride wins: earliest start, then end, then the other
    columns ascending with NULLs last, then the landed file name."""
    rest = [c for c in CANONICAL if c not in ("ride_id", "started_at", "ended_at")] + ["city"]
    return (
        [F.col("started_at").asc(), F.col("ended_at").asc()]
        + [F.col(c).asc_nulls_last() for c in rest]
        + [F.col("source_file").asc()]
    )


def _valid(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("missing_field") & ~F.col("bad_duration"))


def _ingest_col(ingest_ts) -> Column:
    if ingest_ts is None:
        return F.current_timestamp()
    return F.lit(ingest_ts).cast("timestamp")


def in_scope(start_date: Column, scope=(SCOPE_START, SCOPE_END)) -> Column:
    return start_date.between(F.lit(scope[0]), F.lit(scope[1]))


def chosen_trips(landed: DataFrame) -> DataFrame:
    """The surviving copy of every ride, before the scope filter, with its
    ``source_file`` and ``start_date``."""
    valid = _valid(parse_landed(landed))
    return first_per_key(valid, ["ride_id"], survivor_order()).withColumn(
        "start_date", F.to_date("started_at")
    )


def clean_trips(landed: DataFrame, ingest_ts=None, scope=(SCOPE_START, SCOPE_END)) -> DataFrame:
    """Typed, valid, unique, in-scope trips with city, duration and start date."""
    chosen = chosen_trips(landed)
    return chosen.filter(in_scope(F.col("start_date"), scope)).withColumn(
        "ingest_ts", _ingest_col(ingest_ts)
    ).select(*TRIP_COLUMNS)


def rejected_trips(landed: DataFrame, scope=(SCOPE_START, SCOPE_END)) -> DataFrame:
    """Every landed row that ``clean_trips`` does not keep, with the first rule it fails.

    Reasons, in order: ``missing_field``, ``duration``, ``duplicate`` (valid
    but not the chosen copy of its ride) and ``out_of_scope`` (the chosen
    copy starts outside the scope).  Clean rows plus rejected rows give back
    the landed rows.

    The valid copies of a ride are ranked once, in the order that cleaning
    chooses by: the first is the chosen one, the others are duplicates.
    """
    typed = parse_landed(landed, keep_raw=True)
    invalid = typed.filter(F.col("missing_field") | F.col("bad_duration")).select(
        "raw",
        F.when(F.col("missing_field"), F.lit("missing_field")).otherwise(F.lit("duration")).alias("reason"),
    )
    ranked = number_rows(_valid(typed), ["ride_id"], survivor_order(), "__copy").select(
        "raw",
        F.when(F.col("__copy") > 1, F.lit("duplicate"))
        .when(~in_scope(F.to_date("started_at"), scope), F.lit("out_of_scope"))
        .alias("reason"),
    )
    return invalid.unionByName(ranked.filter(F.col("reason").isNotNull())).select("raw.*", "reason")


def stage_trips(trips: DataFrame, day=None) -> DataFrame:
    """Staged trips: minutes, start hour, weekday, weekend and member flags.

    ``start_date`` passes through unchanged, so a ``day`` filter on a
    day-partitioned trips table prunes to one folder.
    """
    if day is not None:
        trips = trips.filter(F.col("start_date") == F.lit(day))
    return trips.select(
        *CANONICAL,
        "city",
        "trip_duration_sec",
        duration_minutes(F.col("trip_duration_sec")).alias("trip_duration_min"),
        hour_bucket(F.col("started_at")).alias("start_hour"),
        day_of_week(F.col("started_at")).alias("day_of_week"),
        is_weekend(F.col("started_at")).alias("is_weekend"),
        (F.col("member_casual") == F.lit("member")).alias("is_member"),
        "start_date",
        "ingest_ts",
    )


# --------------------------------------------------------------------------
# Jobs over an input folder
# --------------------------------------------------------------------------


def landed_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "landed_trips")


def write_trips(spark: SparkSession, trips: DataFrame, path: str) -> DataFrame:
    """Overwrite the trips table, one folder per start day, rows ordered by
    start station within each day."""
    write_partitioned(trips, path, "start_date", ["start_station_id"])
    return read_back(spark, path, TRIP_COLUMNS, trips.schema)


def clean_trips_table(spark: SparkSession, source_dir: str, ingest_ts=DEFAULT_INGEST_TS, path: str | None = None) -> DataFrame:
    """Clean the landed trips of ``source_dir`` and overwrite the trips table."""
    ensure_utc(spark)
    path = path or table_path(spark, source_dir, "trips")
    return write_trips(spark, clean_trips(landed_trips(spark, source_dir), ingest_ts), path)


def rejected_trips_table(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Quarantine the landed rows that cleaning drops, next to the trips table."""
    ensure_utc(spark)
    path = path or table_path(spark, source_dir, "trips_rejected")
    rejected_trips(landed_trips(spark, source_dir)).write.mode("overwrite").parquet(path)
    return read_back(spark, path, REJECTED_COLUMNS)


def stage_trips_view(spark: SparkSession, source_dir: str, ingest_ts=DEFAULT_INGEST_TS) -> DataFrame:
    """Register and return the ``stage_trips`` view over freshly cleaned trips."""
    ensure_utc(spark)
    staged = stage_trips(clean_trips(landed_trips(spark, source_dir), ingest_ts))
    return materialize_view(staged, "stage_trips")


def stage_trips_single_day(spark: SparkSession, source_dir: str, day=DEFAULT_DEV_DAY) -> DataFrame:
    """Development slice: staged trips starting on ``day``.

    Reads the day-partitioned trips table, so only that day's folder is
    scanned.
    """
    trips = clean_trips_table(spark, source_dir)
    return stage_trips(trips, day=day).select(*SINGLE_DAY_COLUMNS)
