"""Training table of the demand model: quiet hours, past demand and weather.

Hours without trips have no row in the hourly table, but a model has to learn
from them too.  Each active day of a station is packed into one row with its
24 hourly counts.  Past demand is then looked up among the days of a station,
at most a few hundred short rows, before the hours are unfolded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalflow.plans.hourly import WEATHER_MEASURES, calendar_features, trips_hourly
from pedalflow.plans.trips import DEFAULT_INGEST_TS, clean_trips, landed_trips, stage_trips
from pedalflow.plans.weather import stage_weather, weather_from_payloads
from pedalflow.session import ensure_utc, table_path
from pedalflow.sinks import read_back, write_partitioned

TRAINING_COLUMNS = [
    "city", "station_id", "activity_hour", "activity_date", "departures", "hour_of_day", "day_of_week", "is_weekend",
    "departures_1d", "departures_7d", "avg_departures_7d", *WEATHER_MEASURES,
]
WEEK_HOURS = 7 * 24


def station_days(hourly: DataFrame) -> DataFrame:
    """One row per city, station and active day: ``hours``, its departures by
    hour, and the same of a day (``day_ago``) and a week earlier
    (``week_ago``), null if not active then; ``past_week``, the departures of
    the seven days before."""
    in_hour = [F.sum(F.when(F.hour("activity_hour") == h, F.col("departures")).otherwise(0)) for h in range(24)]
    days = hourly.groupBy("city", "station_id", "activity_date").agg(F.array(*in_hour).alias("hours"), F.sum("departures").alias("total"))
    in_order = Window.partitionBy("city", "station_id").orderBy(F.unix_date("activity_date"))
    return days.select(
        "city",
        "station_id",
        "activity_date",
        "hours",
        F.first("hours").over(in_order.rangeBetween(-1, -1)).alias("day_ago"),
        F.first("hours").over(in_order.rangeBetween(-7, -7)).alias("week_ago"),
        F.coalesce(F.sum("total").over(in_order.rangeBetween(-7, -1)), F.lit(0)).alias("past_week"),
    )


def demand_training_table(hourly: DataFrame, weather: DataFrame) -> DataFrame:
    """Every hour of each station's active days with its departures, what was
    known of demand before that day, calendar features and weather.

    Days and hours without trips count as 0, also before a station's first
    trip.  Nothing from the row's own day or later enters the past demand.
    """
    hours = station_days(hourly).select("*", F.posexplode("hours").alias("hour", "departures"))
    start = F.unix_seconds(F.col("activity_date").cast("timestamp"))
    hours = hours.withColumn("activity_hour", F.timestamp_seconds(start + F.col("hour") * 3600))
    rows = hours.select(
        "city",
        "station_id",
        "activity_hour",
        "activity_date",
        "departures",
        *calendar_features(F.col("activity_hour")),
        F.coalesce(F.get("day_ago", F.col("hour")), F.lit(0)).alias("departures_1d"),
        F.coalesce(F.get("week_ago", F.col("hour")), F.lit(0)).alias("departures_7d"),
        (F.col("past_week") / WEEK_HOURS).alias("avg_departures_7d"),
    )
    measures = weather.select("city", F.col("weather_hour").alias("activity_hour"), *WEATHER_MEASURES)
    return rows.join(measures, ["city", "activity_hour"], "left").select(*TRAINING_COLUMNS)


def build_demand_training_table(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Write the training table, one folder per day."""
    ensure_utc(spark)
    path = path or table_path(spark, source_dir, "demand_training")
    hourly = trips_hourly(stage_trips(clean_trips(landed_trips(spark, source_dir), DEFAULT_INGEST_TS)))
    table = demand_training_table(hourly, stage_weather(weather_from_payloads(spark, source_dir)))
    write_partitioned(table, path, "activity_date", ["city", "station_id"])
    return read_back(spark, path, TRAINING_COLUMNS, table.schema)
