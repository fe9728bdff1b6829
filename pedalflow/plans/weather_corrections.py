"""Late weather corrections, carried into the demand mart.

A weather response can correct hours long past.  The raw weather table is
therefore kept by month: a merge reads and rewrites only the months that new
responses touch, and the mart is rewritten only on days whose rows change.
The mart is written before the weather table, so a run that stops in between
finds the same corrections again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalflow.functions import parse_weather_time
from pedalflow.operators import first_per_key
from pedalflow.plans.hourly import DEMAND_WEATHER_COLUMNS, STATION_HOURLY_COLUMNS, WEATHER_MEASURES, mart_demand_weather
from pedalflow.plans.weather import RAW_WEATHER_COLUMNS, RAW_WEATHER_SCHEMA, load_weather, stage_weather, unnest_weather
from pedalflow.session import ensure_utc, shared
from pedalflow.sinks import overwrite_partitions, write_partitioned

MONTHLY_SCHEMA = T.StructType([*RAW_WEATHER_SCHEMA.fields, T.StructField("month", T.StringType())])
MART_SCHEMA = """
city string, station_id string, station_name string, lat double, lon double, activity_hour timestamp,
hour_of_day bigint, day_of_week bigint, is_weekend boolean, departures bigint, arrivals bigint,
avg_departure_duration_min double, member_departures bigint, casual_departures bigint,
temp_c double, humidity_pct double, precip_mm double, wind_kmh double, snow_cm double, activity_date date
"""


def with_month(rows: DataFrame) -> DataFrame:
    """Add the month of each weather time; times that don't parse share one."""
    month = F.date_format(parse_weather_time(F.col("time")), "yyyy-MM")
    return rows.withColumn("month", F.coalesce(month, F.lit("unknown")))


def write_monthly_weather(payloads: DataFrame, path: str) -> None:
    """Load the raw weather table in full, one folder per month."""
    write_partitioned(with_month(load_weather(payloads)), path, "month", ["city", "time"])


def read_monthly_weather(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MONTHLY_SCHEMA).parquet(path)


def merged_months(stored: DataFrame, payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The months that ``payloads`` touch, as stored and as merged.

    Per city and time the latest response wins, as in a full load, so the
    order in which responses are merged doesn't matter.
    """
    fresh = shared(with_month(unnest_weather(payloads)))
    months = [r.month for r in fresh.select("month").distinct().collect()]  # one per month of the calendar
    before = stored.filter(F.col("month").isin(months))
    both = fresh.unionByName(before.withColumn("pos", F.lit(-1)))
    after = first_per_key(both, ["city", "time"], [F.col("ingest_ts").desc(), F.col("pos").asc()])
    return before, shared(after.select(*RAW_WEATHER_COLUMNS, "month"))


def changed_hours(before: DataFrame, after: DataFrame) -> DataFrame:
    """City hours (``city``, ``activity_hour``) whose measures differ between
    two raw weather tables.  A missing hour equals one without any measure."""
    unknown = F.array(F.struct(*[F.lit(None).cast("double").alias(m) for m in WEATHER_MEASURES]))

    def measures(raw: DataFrame, name: str) -> DataFrame:
        hours = stage_weather(raw).groupBy("city", F.col("weather_hour").alias("activity_hour"))
        return hours.agg(F.array_sort(F.collect_list(F.struct(*WEATHER_MEASURES))).alias(name))

    both = measures(before, "old").join(measures(after, "new"), ["city", "activity_hour"], "full_outer")
    same = F.coalesce("old", unknown).eqNullSafe(F.coalesce("new", unknown))
    return both.filter(~same & F.col("activity_hour").isNotNull()).select("city", "activity_hour")


def correct_demand_weather(spark: SparkSession, payloads: DataFrame, weather_path: str, mart_path: str) -> DataFrame:
    """Merge new responses into the weather table and correct the mart.

    Returns the corrected days: per city and day the distinct hours and the
    rows whose weather changed, and the departures of those rows.  A response
    that repeats known values changes nothing; one that gives null for a
    known value does change it.
    """
    ensure_utc(spark)
    before, after = merged_months(read_monthly_weather(spark, weather_path), payloads)
    changed = shared(changed_hours(before, after))
    mart = spark.read.schema(MART_SCHEMA).parquet(mart_path)
    candidates = [r.day for r in changed.select(F.to_date("activity_hour").alias("day")).distinct().collect()]
    hit = mart.filter(F.col("activity_date").isin(candidates)).join(changed, ["city", "activity_hour"], "left_semi")
    report = shared(
        hit.groupBy("city", "activity_date").agg(
            F.count_distinct("activity_hour").alias("hours_changed"),
            F.count("*").alias("rows_changed"),
            F.sum("departures").alias("departures"),
        )
    )
    days = [r.activity_date for r in report.select("activity_date").distinct().collect()]
    if days:
        station_hours = mart.filter(F.col("activity_date").isin(days)).select(*STATION_HOURLY_COLUMNS).distinct()
        corrected = shared(mart_demand_weather(station_hours, stage_weather(after)).select(*DEMAND_WEATHER_COLUMNS))
        overwrite_partitions(corrected, mart_path, "activity_date", ["city", "station_id"])
    overwrite_partitions(after, weather_path, "month", ["city", "time"])
    return report
