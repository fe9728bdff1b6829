"""Reports over clean trips and hourly station activity.

All of them are aggregations whose partial step runs before the shuffle, so a
station or city holding a large share of the trips is pre-aggregated on the
map side.  Rankings work on aggregated rows (stations per city and day or
month), never on raw trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalflow.functions import haversine_km, hour_of_day, month_start
from pedalflow.plans.hourly import WEATHER_MEASURES, mart_demand_weather, mart_station_hourly, trip_stations, trips_hourly
from pedalflow.plans.trips import (
    DEFAULT_INGEST_TS,
    SCOPE_END,
    SCOPE_START,
    CANONICAL,
    chosen_trips,
    clean_trips,
    in_scope,
    landed_trips,
    stage_trips,
)
from pedalflow.plans.weather import stage_weather, weather_from_payloads
from pedalflow.session import ensure_utc, shared

TOP_STATIONS = 10
TOP_ROUTES = 20
ANOMALY_MIN_ROWS = 8
ANOMALY_Z = 3
HEAVY_ROUTE_SHARE = 0.001
# Rain bands in millimetres per hour: none, light below 2.5, heavy from 2.5.
HEAVY_RAIN_MM = 2.5
TEMP_BAND_C = 5
HOUR_MICROS = 3_600_000_000


def rank_within(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Add ``dense_rank`` (1 for the largest ``value``) and ``percent_rank``
    ((r - 1) / (n - 1) with competition rank r, 0 when n = 1) within ``group``.

    Ranks come from the histogram of values per group (one row per distinct
    value), so no task ever sorts a whole group, however large.
    """
    hist = df.groupBy(*group, value).agg(F.count("*").alias("__k"))
    w = Window.partitionBy(*group).orderBy(F.col(value).desc())
    ranked = hist.select(
        *group,
        value,
        F.row_number().over(w).alias("dense_rank"),
        (F.sum("__k").over(w) - F.col("__k") + 1).alias("__rank"),
        F.sum("__k").over(Window.partitionBy(*group)).alias("__n"),
    )
    ranked = ranked.select(
        *group,
        value,
        F.col("dense_rank").cast("int").alias("dense_rank"),
        F.when(F.col("__n") > 1, (F.col("__rank") - 1) / (F.col("__n") - 1)).otherwise(F.lit(0.0)).alias("percent_rank"),
    )
    return df.join(ranked, [*group, value])


def station_daily_demand(hourly: DataFrame) -> DataFrame:
    """Daily departures, arrivals, net flow and active hours per city and
    trip station, summed from the hourly table."""
    return hourly.groupBy("city", "station_id", "activity_date").agg(
        F.sum("departures").alias("departures"),
        F.sum("arrivals").alias("arrivals"),
        (F.sum("arrivals") - F.sum("departures")).alias("net_flow"),
        F.count("*").alias("active_hours"),
    )


def station_daily_rank(daily: DataFrame) -> DataFrame:
    """Rank stations by daily departures within each city and day."""
    ranked = rank_within(daily.select("city", "station_id", "activity_date", "departures"), ["city", "activity_date"], "departures")
    return ranked.select("city", "station_id", "activity_date", "departures", "dense_rank", "percent_rank")


def station_rolling_7day_demand(daily: DataFrame) -> DataFrame:
    """Trailing seven calendar days per station; a window per station over at
    most one row per day."""
    day_no = F.datediff(F.col("activity_date"), F.lit(dt.date(1970, 1, 1)))
    w = Window.partitionBy("city", "station_id").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(
        "city",
        "station_id",
        "activity_date",
        F.sum("departures").over(w).alias("departures_7d"),
        F.sum("arrivals").over(w).alias("arrivals_7d"),
        F.count("*").over(w).alias("days_active_7d"),
    )


def station_rebalancing_need(hourly: DataFrame) -> DataFrame:
    """Largest running surplus and deficit of bikes over a station's day."""
    w = Window.partitionBy("city", "station_id", "activity_date").orderBy("activity_hour")
    running = hourly.select(
        "city", "station_id", "activity_date",
        F.sum(F.col("arrivals") - F.col("departures")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("bal"),
    )
    agg = running.groupBy("city", "station_id", "activity_date").agg(F.max("bal").alias("hi"), F.min("bal").alias("lo"))
    ends = hourly.groupBy("city", "station_id", "activity_date").agg(
        (F.sum("arrivals") - F.sum("departures")).alias("end_balance")
    )
    return agg.join(ends, ["city", "station_id", "activity_date"]).select(
        "city", "station_id", "activity_date",
        F.greatest(F.col("hi"), F.lit(0)).cast("bigint").alias("max_surplus"),
        F.greatest(-F.col("lo"), F.lit(0)).cast("bigint").alias("max_deficit"),
        F.col("end_balance").cast("bigint").alias("end_balance"),
    )


def top_start_stations_monthly(trips: DataFrame, k: int = TOP_STATIONS) -> DataFrame:
    """The ``k`` stations with the most departures per city and month (ties
    by station id); ranked over station counts, not trips."""
    counts = trips.groupBy("city", month_start(F.col("start_date")).alias("month"), F.col("start_station_id").alias("station_id")).agg(
        F.count("*").alias("departures")
    )
    w = Window.partitionBy("city", "month").orderBy(F.col("departures").desc(), F.col("station_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("city", "month", F.col("rank").cast("int"), "station_id", "departures")


def od_pairs_monthly(trips: DataFrame) -> DataFrame:
    """Trip counts, member trips and duration summary per city, month and
    ordered station pair."""
    return trips.groupBy(
        "city", month_start(F.col("start_date")).alias("month"), "start_station_id", "end_station_id"
    ).agg(
        F.count("*").alias("trips"),
        F.count_if(F.col("member_casual") == "member").alias("members"),
        F.avg("trip_duration_sec").alias("avg_duration_sec"),
        F.min("trip_duration_sec").alias("min_duration_sec"),
        F.max("trip_duration_sec").alias("max_duration_sec"),
    )


def top_routes(trips: DataFrame, k: int = TOP_ROUTES) -> DataFrame:
    """The ``k`` most travelled routes per city over the whole scope, round
    trips excluded; direction matters."""
    counts = (
        trips.filter(F.col("start_station_id") != F.col("end_station_id"))
        .groupBy("city", "start_station_id", "end_station_id")
        .agg(F.count("*").alias("trips"))
    )
    w = Window.partitionBy("city").orderBy(F.col("trips").desc(), "start_station_id", "end_station_id")
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("city", F.col("rank").cast("int"), "start_station_id", "end_station_id", "trips")


def scope_day_counts(scope=(SCOPE_START, SCOPE_END)) -> Column:
    """Map of day kind to the number of such days in the scope, computed by
    Spark from the scope's calendar."""
    days = F.sequence(F.lit(scope[0]), F.lit(scope[1]))
    weekend = F.size(F.filter(days, lambda d: F.dayofweek(d).isin(1, 7)))
    return F.create_map(F.lit("weekend"), weekend.cast("bigint"), F.lit("weekday"), (F.size(days) - weekend).cast("bigint"))


def hour_of_day_profile(staged: DataFrame, scope=(SCOPE_START, SCOPE_END)) -> DataFrame:
    """Average departures per hour of day and day kind per city; all 48 cells
    of each city with trips, empty cells as 0."""
    kind = F.when(F.col("is_weekend"), F.lit("weekend")).otherwise(F.lit("weekday"))
    counts = staged.groupBy("city", kind.alias("day_kind"), hour_of_day(F.col("start_hour")).cast("int").alias("hour_of_day")).agg(
        F.count("*").alias("departures")
    )
    cells = (
        staged.select("city").distinct()
        .select("city", F.explode(F.array(F.lit("weekday"), F.lit("weekend"))).alias("day_kind"))
        .select("city", "day_kind", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day"))
    )
    out = cells.join(counts, ["city", "day_kind", "hour_of_day"], "left")
    days = scope_day_counts(scope)[F.col("day_kind")]
    return out.select(
        "city", "day_kind", "hour_of_day",
        F.coalesce("departures", F.lit(0)).cast("bigint").alias("departures"),
        days.alias("days"),
        (F.coalesce("departures", F.lit(0)) / days).alias("avg_departures"),
    )


def rider_mix_monthly(trips: DataFrame) -> DataFrame:
    """Trips and mean duration per city, month, bike type and rider type
    (text as landed: case variants are their own groups)."""
    return trips.groupBy("city", month_start(F.col("start_date")).alias("month"), "rideable_type", "member_casual").agg(
        F.count("*").alias("trips"), F.avg("trip_duration_sec").alias("avg_duration_sec")
    )


def weather_demand_bands(demand: DataFrame) -> DataFrame:
    """Departures per station-hour by rain band and 5-degree temperature band
    per city, over hours with trip activity."""
    rain = (
        F.when(F.col("precip_mm").isNull(), F.lit("unknown"))
        .when(F.col("precip_mm") == 0, F.lit("none"))
        .when(F.col("precip_mm") < HEAVY_RAIN_MM, F.lit("light"))
        .otherwise(F.lit("heavy"))
    )
    temp = (F.floor(F.col("temp_c") / TEMP_BAND_C) * TEMP_BAND_C).cast("int")
    return demand.groupBy("city", rain.alias("rain_band"), temp.alias("temp_band")).agg(
        F.count("*").alias("station_hours"),
        F.sum("departures").alias("departures"),
        (F.sum("departures") / F.count("*")).alias("avg_departures"),
    )


def daily_system_summary(staged: DataFrame) -> DataFrame:
    """Daily trips, member and casual trips, mean minutes and active start
    stations per city."""
    return staged.groupBy("city", "start_date").agg(
        F.count("*").alias("trips"),
        F.count_if(F.col("is_member")).alias("member_trips"),
        F.count_if(~F.col("is_member")).alias("casual_trips"),
        F.avg("trip_duration_min").alias("avg_duration_min"),
        F.count_distinct("start_station_id").alias("active_start_stations"),
        F.dayofweek(F.col("start_date")).isin(1, 7).alias("is_weekend"),
    )


def round_trip_share(trips: DataFrame) -> DataFrame:
    """Share of trips returning to their start station per city, month and
    rider type."""
    same = F.col("start_station_id") == F.col("end_station_id")
    agg = trips.groupBy("city", month_start(F.col("start_date")).alias("month"), "member_casual").agg(
        F.count("*").alias("trips"), F.count_if(same).alias("round_trips")
    )
    return agg.withColumn("share", F.col("round_trips") / F.col("trips"))


def cross_city_trips(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Trips whose start and end stations lie in different cities by the
    coordinate rule, per file city and month."""
    s = stations.select(F.col("station_id").alias("start_station_id"), F.col("station_city").alias("from_city"))
    e = stations.select(F.col("station_id").alias("end_station_id"), F.col("station_city").alias("to_city"))
    joined = trips.select("city", "start_date", "start_station_id", "end_station_id").join(s, "start_station_id").join(e, "end_station_id")
    return (
        joined.filter(F.col("from_city") != F.col("to_city"))
        .groupBy("city", month_start(F.col("start_date")).alias("month"), "from_city", "to_city")
        .agg(F.count("*").alias("trips"))
    )


def trip_distance_stats(trips: DataFrame) -> DataFrame:
    """Great-circle distance and speed per city and rider type, for trips
    with usable end coordinates (a 0 end coordinate is a bad fix)."""
    rows = trips.filter(
        F.col("end_lat").isNotNull() & F.col("end_lng").isNotNull() & (F.col("end_lat") != 0) & (F.col("end_lng") != 0)
    ).withColumn("km", haversine_km(F.col("start_lat"), F.col("start_lng"), F.col("end_lat"), F.col("end_lng")))
    return rows.groupBy("city", "member_casual").agg(
        F.count("*").alias("trips"),
        F.avg("km").alias("avg_km"),
        F.avg(F.col("km") / (F.col("trip_duration_sec") / 3600)).alias("avg_kmh"),
        F.count_if(F.col("km") == 0).alias("zero_distance"),
    )


def duration_by_hour_and_type(staged: DataFrame) -> DataFrame:
    """Count, mean, lower median and maximum duration per city, bike type and
    start hour.  The exact median keeps a count per distinct duration (at most
    one per second of a day) per group, so its memory is bounded."""
    return staged.groupBy("city", "rideable_type", F.hour("start_hour").alias("hour_of_day")).agg(
        F.count("*").alias("trips"),
        F.avg("trip_duration_sec").alias("avg_sec"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY trip_duration_sec)").cast("bigint").alias("median_sec"),
        F.max("trip_duration_sec").alias("max_sec"),
    )


FILE_MONTH = r"/(?:JC-)?([0-9]{6})[^/]*$"


def late_landed_trips(landed: DataFrame, scope=(SCOPE_START, SCOPE_END)) -> DataFrame:
    """Clean trips that landed in a later month's file than the month they
    started, per start month and city."""
    chosen = chosen_trips(landed).filter(in_scope(F.col("start_date"), scope))
    file_month = F.regexp_extract(F.col("source_file"), FILE_MONTH, 1)
    start_month = month_start(F.col("started_at"))
    late = (F.nullif(file_month, F.lit("")).try_cast("int") > F.date_format(start_month, "yyyyMM").cast("int"))
    agg = chosen.groupBy("city", start_month.alias("start_month")).agg(
        F.count("*").alias("trips"), F.count_if(F.coalesce(late, F.lit(False))).alias("late")
    )
    return agg.withColumn("late_share", F.col("late") / F.col("trips"))


def ride_id_conflicts(landed: DataFrame) -> DataFrame:
    """Ride ids whose landed copies disagree (not just repeat)."""
    return (
        landed.filter(F.col("ride_id").isNotNull())
        .groupBy("ride_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct(F.struct(*CANONICAL)).alias("versions"),
            F.count_distinct("source_file").alias("files"),
        )
        .filter(F.col("versions") >= 2)
    )


def demand_anomalies(station_hourly: DataFrame) -> DataFrame:
    """Station-hours far above the station's usual level for that hour of day
    and day kind.

    Group statistics come from an aggregate joined back on the group key, not
    from a window over each group's rows.  The test z >= 3 is done exactly in
    integers, (n x - S)^2 >= 9 (n Q - S^2) with n x > S, where S and Q are the
    sum and sum of squares of departures, so values right at the threshold do
    not depend on floating-point rounding.
    """
    keys = ["city", "station_id", "hour_of_day", "is_weekend"]
    stats = station_hourly.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.sum("departures").alias("sx"),
        F.sum(F.col("departures") * F.col("departures")).alias("sxx"),
    )
    spread = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    stats = stats.filter((F.col("n") >= ANOMALY_MIN_ROWS) & (spread > 0)).withColumn("spread", spread)
    dev = F.col("n") * F.col("departures") - F.col("sx")
    mean = F.col("sx") / F.col("n")
    sd = F.sqrt(F.col("spread").cast("double")) / F.col("n")
    return (
        station_hourly.join(stats, keys)
        .filter((dev > 0) & (dev * dev >= F.lit(int(ANOMALY_Z * ANOMALY_Z)) * F.col("spread")))
        .select("city", "station_id", "activity_hour", "departures", mean.alias("mean_departures"),
                ((F.col("departures") - mean) / sd).alias("z"))
    )


# Approximate reports ------------------------------------------------------


def approx_duration_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90 and p99 of duration per city and month from a quantile
    sketch; the rank error is at most 1 / accuracy of the trips."""
    q = F.percentile_approx("trip_duration_sec", [0.5, 0.9, 0.99], accuracy)
    agg = trips.groupBy("city", month_start(F.col("start_date")).alias("month")).agg(
        F.count("*").alias("trips"), q.alias("q")
    )
    return agg.select(
        "city", "month", "trips",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_distinct_od_pairs_daily(trips: DataFrame) -> DataFrame:
    """Distinct station pairs and start stations per city and day.

    The counts are exact.  A day's distinct pairs are bounded by the stations
    in use, so counting them costs one pre-aggregated shuffle of (city, day,
    pair) rows; HyperLogLog++ sketches were measured to miss the required
    accuracy for days with under 20 distinct values (off by 2 at 19).
    """
    pairs = trips.groupBy("city", "start_date", "start_station_id", "end_station_id").agg(F.count("*").alias("k"))
    return pairs.groupBy("city", "start_date").agg(
        F.sum("k").alias("trips"),
        F.count("*").alias("distinct_pairs"),
        F.count_distinct("start_station_id").alias("distinct_starts"),
    )


def approx_heavy_routes(trips: DataFrame, share: float = HEAVY_ROUTE_SHARE) -> DataFrame:
    """Routes carrying at least ``share`` of their city's trips.

    Pair counts are exact: the partial aggregation before the shuffle already
    reduces each task to one row per pair it saw, and the number of pairs is
    bounded by the station count squared, so a sketch would save little.  The
    city totals are a second tiny aggregate joined on city.
    """
    pairs = trips.groupBy("city", "start_station_id", "end_station_id").agg(F.count("*").alias("est_trips"))
    totals = trips.groupBy("city").agg(F.count("*").alias("n"))
    return (
        pairs.join(totals, "city")
        .filter(F.col("est_trips") >= F.col("n") * share)
        .select("city", "start_station_id", "end_station_id", "est_trips")
    )


def bikes_in_use_hourly(trips: DataFrame) -> DataFrame:
    """Per city and hour: trips under way at any time, the most at one instant,
    and the minutes ridden within the hour.

    A trip is under way from its start, included, to its end, excluded.  It
    gives each hour it touches a step up and, if it ends there, a step down.
    Steps at one instant are summed before the shuffle; their running sum is
    the number of bikes out.
    """
    started, ended, hour = F.unix_micros("started_at"), F.unix_micros("ended_at"), F.col("h") * HOUR_MICROS
    spans = trips.select(
        "city",
        started.alias("s"),
        ended.alias("e"),
        F.explode(F.sequence(F.floor(started / HOUR_MICROS), F.floor((ended - 1) / HOUR_MICROS))).alias("h"),
    )
    since, until = F.greatest("s", hour), F.least("e", hour + HOUR_MICROS)
    up = F.struct(since.alias("at"), F.lit(1).alias("step"), F.lit(1).alias("trips"), (until - since).alias("ridden"))
    down = F.struct(until.alias("at"), F.lit(-1).alias("step"), F.lit(0).alias("trips"), F.lit(0).cast("bigint").alias("ridden"))
    steps = spans.select("city", "h", F.inline(F.array(up, down)))
    instants = steps.groupBy("city", "h", "at").agg(*[F.sum(c).alias(c) for c in ("step", "trips", "ridden")])
    out = F.sum("step").over(Window.partitionBy("city", "h").orderBy("at"))
    hours = instants.withColumn("out", out).groupBy("city", "h").agg(
        F.sum("trips").alias("trips"), F.max("out").alias("peak_in_use"), (F.sum("ridden") / 60e6).alias("ride_minutes")
    )
    return hours.select("city", F.timestamp_micros(hour).alias("activity_hour"), "trips", "peak_in_use", "ride_minutes")


# --------------------------------------------------------------------------
# Jobs over an input folder
# --------------------------------------------------------------------------


def _clean(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    return clean_trips(landed_trips(spark, source_dir), DEFAULT_INGEST_TS)


def _staged(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_trips(_clean(spark, source_dir))


def _hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    return trips_hourly(_staged(spark, source_dir))


def station_daily_demand_report(spark, source_dir):
    return station_daily_demand(_hourly(spark, source_dir))


def station_daily_rank_report(spark, source_dir):
    return station_daily_rank(station_daily_demand(_hourly(spark, source_dir)))


def station_rolling_7day_demand_report(spark, source_dir):
    return station_rolling_7day_demand(station_daily_demand(_hourly(spark, source_dir)))


def station_rebalancing_need_report(spark, source_dir):
    return station_rebalancing_need(_hourly(spark, source_dir))


def top_start_stations_monthly_report(spark, source_dir):
    return top_start_stations_monthly(_clean(spark, source_dir))


def od_pairs_monthly_report(spark, source_dir):
    return od_pairs_monthly(_clean(spark, source_dir))


def top_routes_report(spark, source_dir):
    return top_routes(_clean(spark, source_dir))


def hour_of_day_profile_report(spark, source_dir):
    return hour_of_day_profile(_staged(spark, source_dir))


def rider_mix_monthly_report(spark, source_dir):
    return rider_mix_monthly(_clean(spark, source_dir))


def _demand(spark, source_dir):
    staged = shared(_staged(spark, source_dir))
    station_hourly = mart_station_hourly(trips_hourly(staged), trip_stations(staged))
    return mart_demand_weather(station_hourly, stage_weather(weather_from_payloads(spark, source_dir)))


def weather_demand_bands_report(spark, source_dir):
    return weather_demand_bands(_demand(spark, source_dir))


def weather_match_rate(demand: DataFrame) -> DataFrame:
    """Share of demand rows that found weather, per city and month."""
    any_measure = None
    for c in WEATHER_MEASURES:
        term = F.col(c).isNotNull()
        any_measure = term if any_measure is None else (any_measure | term)
    agg = demand.groupBy("city", month_start(F.col("activity_date")).alias("month")).agg(
        F.count("*").alias("rows"), F.count_if(any_measure).alias("matched")
    )
    return agg.withColumn("match_rate", F.col("matched") / F.col("rows"))


def weather_match_rate_report(spark, source_dir):
    return weather_match_rate(_demand(spark, source_dir))


def daily_system_summary_report(spark, source_dir):
    return daily_system_summary(_staged(spark, source_dir))


def bikes_in_use_hourly_report(spark, source_dir):
    return bikes_in_use_hourly(_clean(spark, source_dir))


def round_trip_share_report(spark, source_dir):
    return round_trip_share(_clean(spark, source_dir))


def cross_city_trips_report(spark, source_dir):
    clean = shared(_clean(spark, source_dir))
    return cross_city_trips(clean, trip_stations(stage_trips(clean)))


def trip_distance_stats_report(spark, source_dir):
    return trip_distance_stats(_clean(spark, source_dir))


def duration_by_hour_and_type_report(spark, source_dir):
    return duration_by_hour_and_type(_staged(spark, source_dir))


def late_landed_trips_report(spark, source_dir):
    ensure_utc(spark)
    return late_landed_trips(landed_trips(spark, source_dir))


def ride_id_conflicts_report(spark, source_dir):
    return ride_id_conflicts(landed_trips(spark, source_dir))


def demand_anomalies_report(spark, source_dir):
    staged = shared(_staged(spark, source_dir))
    return demand_anomalies(mart_station_hourly(trips_hourly(staged), trip_stations(staged)))


def approx_duration_quantiles_report(spark, source_dir):
    return approx_duration_quantiles(_clean(spark, source_dir))


def approx_distinct_od_pairs_daily_report(spark, source_dir):
    return approx_distinct_od_pairs_daily(_clean(spark, source_dir))


def approx_heavy_routes_report(spark, source_dir):
    return approx_heavy_routes(_clean(spark, source_dir))

