"""Hourly weather: unnest API responses, merge re-fetches, stage, and check.

A response holds ``hourly.time[]`` with parallel measure arrays.  Rows are
driven by ``time``: element ``i`` of each measure array goes with time ``i``; a
missing, null, empty or short array gives NULL and a longer one is cut.
Re-fetched months deliver an hour twice; the latest response wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalflow.functions import hour_bucket, parse_weather_time
from pedalflow.operators import first_per_key
from pedalflow.session import ensure_utc, table_path
from pedalflow.sinks import materialize_view, read_back, write_snapshot
from pedalflow.sources import read_table

# Measures requested from the hourly weather archive, in table order.
RAW_MEASURES = ["temperature_2m", "relative_humidity_2m", "precipitation", "wind_speed_10m", "snowfall"]
# Staged names of the same measures; units are unchanged.
STAGED_NAMES = {
    "temperature_2m": "temp_c",
    "relative_humidity_2m": "humidity_pct",
    "precipitation": "precip_mm",
    "wind_speed_10m": "wind_kmh",
    "snowfall": "snow_cm",
}

RAW_WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("time", T.StringType()),
        *[T.StructField(m, T.DoubleType()) for m in RAW_MEASURES],
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)
RAW_WEATHER_COLUMNS = [f.name for f in RAW_WEATHER_SCHEMA.fields]
STAGE_WEATHER_COLUMNS = ["city", "latitude", "longitude", "weather_hour", *STAGED_NAMES.values(), "ingest_ts"]

_HOURLY_SCHEMA = T.StructType(
    [
        T.StructField(
            "hourly",
            T.StructType(
                [T.StructField("time", T.ArrayType(T.StringType()))]
                + [T.StructField(m, T.ArrayType(T.DoubleType())) for m in RAW_MEASURES]
            ),
        )
    ]
)


def unnest_weather(payloads: DataFrame) -> DataFrame:
    """One row per element of ``hourly.time`` of every response, before merging.

    Coordinates and city come from the payload row (the configured location),
    not from the response body; ``ingest_ts`` is the fetch time.
    """
    parsed = payloads.select(
        "city", "latitude", "longitude", "fetched_at", F.from_json("body", _HOURLY_SCHEMA).alias("j")
    )
    exploded = parsed.select(
        "city",
        "latitude",
        "longitude",
        "fetched_at",
        F.col("j.hourly").alias("h"),
        F.posexplode(F.col("j.hourly.time")).alias("pos", "time"),
    )
    return exploded.select(
        "city",
        "latitude",
        "longitude",
        "time",
        *[F.get(F.col(f"h.{m}"), F.col("pos")).alias(m) for m in RAW_MEASURES],
        F.col("fetched_at").alias("ingest_ts"),
        "pos",
    )


def load_weather(payloads: DataFrame) -> DataFrame:
    """Raw weather table: one row per (city, time), the latest response winning."""
    merged = first_per_key(
        unnest_weather(payloads),
        ["city", "time"],
        [F.col("ingest_ts").desc(), F.col("pos").asc()],
    )
    return merged.select(*RAW_WEATHER_COLUMNS)


def empty_responses(payloads: DataFrame) -> DataFrame:
    """Responses that give no weather rows (error bodies, no ``hourly.time``)."""
    times = F.from_json("body", _HOURLY_SCHEMA)["hourly"]["time"]
    return payloads.filter(F.coalesce(F.size(times), F.lit(-1)) <= 0).select("city", "fetched_at", "body")


def stage_weather(raw: DataFrame, to_zone: str | None = None) -> DataFrame:
    """Parse the hour (NULL when it does not parse; the row stays) and rename
    the measures.

    By default there is no time-zone conversion: the text is a UTC label.
    With ``to_zone`` the hour is converted from UTC to that zone's wall
    clock; when a clock change maps two UTC hours to one local hour, the
    earlier UTC hour is kept.
    """
    utc_hour = hour_bucket(parse_weather_time(F.col("time")))
    hour = utc_hour if to_zone is None else F.from_utc_timestamp(utc_hour, to_zone)
    staged = raw.select(
        "city",
        "latitude",
        "longitude",
        hour.alias("weather_hour"),
        *[F.col(m).alias(n) for m, n in STAGED_NAMES.items()],
        "ingest_ts",
        utc_hour.alias("__utc_hour"),
    )
    if to_zone is not None:
        keyed = staged.filter(F.col("weather_hour").isNotNull())
        unparsed = staged.filter(F.col("weather_hour").isNull())
        staged = first_per_key(keyed, ["city", "weather_hour"], [F.col("__utc_hour").asc()]).unionByName(unparsed)
    return staged.drop("__utc_hour")


def weather_duplicate_hours(payloads: DataFrame) -> DataFrame:
    """City-hours delivered more than once across responses, before merging."""
    rows = stage_weather(unnest_weather(payloads))
    return (
        rows.filter(F.col("weather_hour").isNotNull())
        .groupBy("city", "weather_hour")
        .agg(F.count("*").alias("copies"), F.count_distinct("ingest_ts").alias("responses"))
        .filter(F.col("copies") > 1)
    )


def weather_gaps(staged: DataFrame) -> DataFrame:
    """Runs of missing hours in each city's series between its first and last hour.

    Works on distinct hours only: the next present hour comes from ``lead``
    over a city's hours, and a jump of more than one hour is a gap.  The
    series of one city is a calendar (a few tens of thousands of hours), so
    a window per city stays small however many trips there are.
    """
    hours = staged.filter(F.col("weather_hour").isNotNull()).select("city", "weather_hour").distinct()
    w = Window.partitionBy("city").orderBy("weather_hour")
    nxt = hours.withColumn("next_hour", F.lead("weather_hour").over(w))
    step = F.expr("INTERVAL 1 HOUR")
    gaps = nxt.filter(F.col("next_hour") > F.col("weather_hour") + step)
    return gaps.select(
        "city",
        (F.col("weather_hour") + step).alias("gap_start"),
        (F.col("next_hour") - step).alias("gap_end"),
        ((F.unix_seconds("next_hour") - F.unix_seconds("weather_hour")) / 3600 - 1).cast("bigint").alias("hours"),
    )


# --------------------------------------------------------------------------
# Jobs over an input folder
# --------------------------------------------------------------------------


def weather_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "weather_payloads")


def weather_from_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_weather(weather_payloads(spark, source_dir))


def load_weather_table(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Load the raw weather table against its declared schema.

    Responses that gave no rows are written to a report table beside it.
    """
    ensure_utc(spark)
    path = path or table_path(spark, source_dir, "weather")
    payloads = weather_payloads(spark, source_dir)
    write_snapshot(load_weather(payloads), path, RAW_WEATHER_SCHEMA)
    empty_responses(payloads).write.mode("overwrite").parquet(path + "_empty_responses")
    return read_back(spark, path, RAW_WEATHER_COLUMNS)


def stage_weather_view(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    staged = stage_weather(weather_from_payloads(spark, source_dir))
    return materialize_view(staged, "stage_weather")


def weather_duplicate_hours_report(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    return weather_duplicate_hours(weather_payloads(spark, source_dir))


def weather_gaps_report(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    return weather_gaps(stage_weather(weather_from_payloads(spark, source_dir)))


def weather_empty_responses_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather responses that give no rows (error bodies, no hourly times)."""
    ensure_utc(spark)
    return empty_responses(weather_payloads(spark, source_dir))
