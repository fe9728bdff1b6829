"""Models of hourly station demand: a least-squares fit on weather and
calendar features, a next-day forecast, and clusters of stations by their
weekly demand profile.  All fitting runs in Spark ML; only the fitted
coefficients (a few dozen numbers) come back to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.plans.hourly import mart_demand_weather, mart_station_hourly, trip_stations, trips_hourly
from pedalflow.plans.trips import DEFAULT_INGEST_TS, SCOPE_END, clean_trips, landed_trips, stage_trips
from pedalflow.plans.weather import stage_weather, weather_from_payloads
from pedalflow.session import ensure_checkpoint_dir, ensure_utc, shared

WEATHER_FEATURES = ["temp_c", "precip_mm", "wind_kmh", "humidity_pct"]
HOUR_FEATURES = [f"hour_{h}" for h in range(1, 24)]
FEATURES = [*WEATHER_FEATURES, "is_weekend", *HOUR_FEATURES]
FORECAST_WEEKS = 4
RECENT_DAYS = 7
BACKTEST_DAYS = 28
BACKTEST_WEEKS = 8
PROFILE_SLOTS = 7 * 24
CLUSTERS = 6
CLUSTER_SEED = 7


def regression_rows(demand: DataFrame) -> DataFrame:
    """Training rows: station-hours with all four weather measures, with the
    weekend flag and one indicator per hour of day (hour 0 is the base)."""
    rows = demand.filter(F.col("temp_c").isNotNull() & F.col("precip_mm").isNotNull()
                         & F.col("wind_kmh").isNotNull() & F.col("humidity_pct").isNotNull())
    return rows.select(
        F.col("departures").cast("double").alias("label"),
        *[F.col(c) for c in WEATHER_FEATURES],
        F.col("is_weekend").cast("double").alias("is_weekend"),
        *[(F.col("hour_of_day") == h).cast("double").alias(f"hour_{h}") for h in range(1, 24)],
    )


def fit_demand(demand: DataFrame):
    """Unregularised least squares by the normal equations, which Spark ML
    accumulates in one distributed pass and solves on the driver."""
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(regression_rows(demand))
    model = LinearRegression(
        featuresCol="features", labelCol="label", solver="normal", regParam=0.0, standardization=False, fitIntercept=True
    ).fit(assembled)
    return model


def demand_regression(spark: SparkSession, demand: DataFrame) -> DataFrame:
    """One row per feature with its fitted coefficient."""
    model = fit_demand(demand)
    rows = [("intercept", float(model.intercept))] + [
        (name, float(c)) for name, c in zip(FEATURES, model.coefficients.toArray(), strict=True)
    ]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def demand_forecast(spark: SparkSession, demand: DataFrame, weather: DataFrame) -> DataFrame:
    """Next-day hourly departures per station.

    The baseline for each station and hour is the mean departures of that
    hour on the same weekday in the previous four weeks (hours without trips
    count as 0).  It is adjusted by the fitted weather coefficients times the
    difference between the forecast day's weather at that hour and the mean
    weather of the baseline hours, and never drops below 0.  Where the
    forecast day has no weather yet, the mean of that hour over the last
    ``RECENT_DAYS`` days with weather stands in.  The forecast day is the day
    after the last activity day, and every station with past demand gets all
    24 hours.
    """
    last_day = demand.select(F.max("activity_date")).scalar()
    target = F.date_add(last_day, 1)
    lags = [F.date_sub(target, 7 * k) for k in range(1, FORECAST_WEEKS + 1)]
    history = demand.filter(F.col("activity_date").isin(*lags))
    stations = demand.select("city", "station_id").distinct()
    hours = stations.select("city", "station_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day"))
    base = history.groupBy("city", "station_id", "hour_of_day").agg(
        (F.sum("departures") / F.lit(FORECAST_WEEKS)).alias("baseline")
    )
    model = fit_demand(demand)
    coef = dict(zip(FEATURES, model.coefficients.toArray(), strict=True))
    past_weather = (
        weather.filter(F.to_date("weather_hour").isin(*lags))
        .groupBy("city", F.hour("weather_hour").alias("hour_of_day"))
        .agg(*[F.avg(c).alias(f"past_{c}") for c in WEATHER_FEATURES])
    )
    known = weather.filter(F.to_date("weather_hour") <= target)
    newest = known.groupBy("city").agg(F.max(F.to_date("weather_hour")).alias("newest"))
    days = F.when(F.col("newest") == target, 1).otherwise(RECENT_DAYS)
    day_weather = (
        known.join(newest, "city")
        .filter(F.date_diff("newest", F.to_date("weather_hour")) < days)
        .groupBy("city", F.hour("weather_hour").alias("hour_of_day"))
        .agg(*[F.avg(c).alias(c) for c in WEATHER_FEATURES])
    )
    adjust = sum(
        (F.lit(float(coef[c])) * F.coalesce(F.col(c) - F.col(f"past_{c}"), F.lit(0.0)) for c in WEATHER_FEATURES),
        F.lit(0.0),
    )
    out = (
        hours.join(base, ["city", "station_id", "hour_of_day"], "left")
        .join(past_weather, ["city", "hour_of_day"], "left")
        .join(day_weather, ["city", "hour_of_day"], "left")
    )
    return out.select(
        "city",
        "station_id",
        (F.to_timestamp(target) + F.make_interval(hours=F.col("hour_of_day"))).alias("forecast_hour"),
        F.coalesce(F.col("baseline"), F.lit(0.0)).alias("baseline"),
        F.greatest(F.coalesce(F.col("baseline"), F.lit(0.0)) + adjust, F.lit(0.0)).alias("forecast_departures"),
    )


def backtest_hours(hourly: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Actual, baseline and forecast departures of each station's hours from
    ``first_day`` to ``last_day``, where any of them isn't 0.

    The baseline is the same hour a week earlier, the forecast its mean over
    the last ``BACKTEST_WEEKS`` weeks.  Demand is read once: each row is dealt
    to its own day and to the later days whose forecast it counts for.
    """
    weeks = F.explode(F.sequence(F.lit(0), F.lit(BACKTEST_WEEKS))).alias("weeks")
    recent = hourly.filter(F.col("departures") > 0).filter(F.col("activity_date") > F.lit(first_day - dt.timedelta(weeks=BACKTEST_WEEKS + 1)))
    dealt = recent.select("city", "station_id", "activity_date", F.hour("activity_hour").alias("hour_of_day"), "departures", weeks)
    dealt = dealt.withColumn("activity_date", F.date_add("activity_date", 7 * F.col("weeks"))).filter(F.col("activity_date").between(first_day, last_day))

    def total(of: Column) -> Column:
        return F.sum(F.when(of, F.col("departures")).otherwise(0))

    return dealt.groupBy("city", "station_id", "activity_date", "hour_of_day").agg(
        total(F.col("weeks") == 0).alias("departures"),
        total(F.col("weeks") == 1).alias("baseline"),
        (total(F.col("weeks") > 0) / BACKTEST_WEEKS).alias("forecast"),
    )


def demand_backtest(hourly: DataFrame, last_day: dt.date = SCOPE_END, days: int = BACKTEST_DAYS) -> DataFrame:
    """Errors of hourly forecasts on each of the last ``days`` days per city.

    All 24 hours count for every station that was active in the city before
    that day; hours without departures have 0.
    """
    first_day = last_day - dt.timedelta(days=days - 1)
    seen = hourly.groupBy("city", "station_id").agg(F.min("activity_date").alias("since"))
    each_day = F.explode(F.sequence(F.greatest(F.date_add("since", 1), F.lit(first_day)), F.lit(last_day))).alias("activity_date")
    tested = seen.groupBy("city", "since").agg(F.count("*").alias("stations")).filter(F.col("since") < F.lit(last_day))
    tested = tested.select("city", "stations", each_day).groupBy("city", "activity_date").agg((24 * F.sum("stations")).alias("station_hours"))

    hours = backtest_hours(hourly, first_day, last_day).join(seen, ["city", "station_id"]).filter(F.col("since") < F.col("activity_date"))
    errors = hours.groupBy("city", "activity_date").agg(
        F.sum("departures").alias("departures"),
        F.sum(F.pow(F.col("departures") - F.col("baseline"), 2)).alias("baseline_error"),
        F.sum(F.pow(F.col("departures") - F.col("forecast"), 2)).alias("forecast_error"),
    )
    return tested.join(errors, ["city", "activity_date"], "left").select(
        "city",
        "activity_date",
        "station_hours",
        F.coalesce("departures", F.lit(0)).alias("departures"),
        (F.coalesce("baseline_error", F.lit(0.0)) / F.col("station_hours")).alias("baseline_mse"),
        (F.coalesce("forecast_error", F.lit(0.0)) / F.col("station_hours")).alias("forecast_mse"),
    )


def station_profiles(hourly: DataFrame) -> DataFrame:
    """Each station's share of departures in each of the 168 hours of the
    week (day of week x hour of day) as an array, with its total departures.

    Counts per (station, week hour) are gathered into a map of at most 168
    entries per station and spread into a fixed-length array.
    """
    slot = (F.dayofweek("activity_hour") - 1) * 24 + F.hour("activity_hour")
    counts = hourly.filter(F.col("departures") > 0).groupBy("station_id", slot.alias("slot")).agg(
        F.sum("departures").alias("d")
    )
    per_station = counts.groupBy("station_id").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "d"))).alias("m"), F.sum("d").alias("departures")
    )
    profile = F.transform(
        F.sequence(F.lit(0), F.lit(PROFILE_SLOTS - 1)),
        lambda s: F.coalesce(F.col("m")[s], F.lit(0)) / F.col("departures"),
    )
    return per_station.select("station_id", "departures", profile.alias("profile"))


def station_demand_clusters(hourly: DataFrame, k: int = CLUSTERS, seed: int = CLUSTER_SEED) -> DataFrame:
    """Cluster trip stations by their normalised weekly departure profile with
    k-means (Spark ML), one row per station with departures, and the week
    hour (0 = Sunday 00:00) where its profile peaks."""
    # k-means passes over its input once per iteration: cut the lineage to
    # the profiles (one row per station) so the trips are read only once.
    ensure_checkpoint_dir(hourly.sparkSession)
    profiles = station_profiles(hourly).withColumn("features", array_to_vector("profile")).checkpoint()
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(profiles)
    peak = F.array_position(F.col("profile"), F.array_max("profile")) - 1
    return model.transform(profiles).select(
        "station_id",
        F.col("cluster").cast("int").alias("cluster"),
        "departures",
        peak.cast("int").alias("peak_week_hour"),
    )


# --------------------------------------------------------------------------
# Jobs over an input folder
# --------------------------------------------------------------------------


def _demand(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    ensure_utc(spark)
    staged = shared(stage_trips(clean_trips(landed_trips(spark, source_dir), DEFAULT_INGEST_TS)))
    weather = stage_weather(weather_from_payloads(spark, source_dir))
    return mart_demand_weather(mart_station_hourly(trips_hourly(staged), trip_stations(staged)), weather), weather


def demand_regression_report(spark: SparkSession, source_dir: str) -> DataFrame:
    demand, _ = _demand(spark, source_dir)
    return demand_regression(spark, demand)


def demand_forecast_report(spark: SparkSession, source_dir: str) -> DataFrame:
    demand, weather = _demand(spark, source_dir)
    return demand_forecast(spark, demand, weather)


def demand_backtest_report(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    hourly = trips_hourly(stage_trips(clean_trips(landed_trips(spark, source_dir), DEFAULT_INGEST_TS)))
    return demand_backtest(shared(hourly.select("city", "station_id", "activity_date", "activity_hour", "departures")))


def station_demand_clusters_report(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    staged = stage_trips(clean_trips(landed_trips(spark, source_dir), DEFAULT_INGEST_TS))
    return station_demand_clusters(trips_hourly(staged))

