"""Trip reports checked against DuckDB statements, and approximate reports
checked against their stated error bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pedalflow.plans import trip_reports as r
from pedalflow.plans import trip_reports_sql as q
from pedalflow.plans import trips
from tests.compare import assert_same, duck
from tests.conftest import sf_dir

CASES = {
    "station_daily_demand": (r.station_daily_demand_report, q.STATION_DAILY_DEMAND_SQL),
    "station_daily_rank": (r.station_daily_rank_report, q.STATION_DAILY_RANK_SQL),
    "station_rolling_7day_demand": (r.station_rolling_7day_demand_report, q.STATION_ROLLING_7DAY_DEMAND_SQL),
    "station_rebalancing_need": (r.station_rebalancing_need_report, q.STATION_REBALANCING_NEED_SQL),
    "top_start_stations_monthly": (r.top_start_stations_monthly_report, q.TOP_START_STATIONS_MONTHLY_SQL),
    "od_pairs_monthly": (r.od_pairs_monthly_report, q.OD_PAIRS_MONTHLY_SQL),
    "top_routes": (r.top_routes_report, q.TOP_ROUTES_SQL),
    "hour_of_day_profile": (r.hour_of_day_profile_report, q.HOUR_OF_DAY_PROFILE_SQL),
    "rider_mix_monthly": (r.rider_mix_monthly_report, q.RIDER_MIX_MONTHLY_SQL),
    "weather_demand_bands": (r.weather_demand_bands_report, q.WEATHER_DEMAND_BANDS_SQL),
    "weather_match_rate": (r.weather_match_rate_report, q.WEATHER_MATCH_RATE_SQL),
    "daily_system_summary": (r.daily_system_summary_report, q.DAILY_SYSTEM_SUMMARY_SQL),
    "round_trip_share": (r.round_trip_share_report, q.ROUND_TRIP_SHARE_SQL),
    "cross_city_trips": (r.cross_city_trips_report, q.CROSS_CITY_TRIPS_SQL),
    "trip_distance_stats": (r.trip_distance_stats_report, q.TRIP_DISTANCE_STATS_SQL),
    "duration_by_hour_and_type": (r.duration_by_hour_and_type_report, q.DURATION_BY_HOUR_AND_TYPE_SQL),
    "late_landed_trips": (r.late_landed_trips_report, q.LATE_LANDED_TRIPS_SQL),
    "ride_id_conflicts": (r.ride_id_conflicts_report, q.RIDE_ID_CONFLICTS_SQL),
    "demand_anomalies": (r.demand_anomalies_report, q.DEMAND_ANOMALIES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, folder):
    build, sql = CASES[name]
    src = sf_dir(folder)
    assert_same(build(spark, src), duck(src), sql, digits=10)


def _clean(spark, folder):
    return trips.clean_trips(trips.landed_trips(spark, sf_dir(folder)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duration_quantiles_within_rank_error(spark, folder):
    got = {(x.city, x.month): x for x in r.approx_duration_quantiles_report(spark, sf_dir(folder)).collect()}
    clean = _clean(spark, folder).withColumn("month", F.trunc("start_date", "month"))
    groups = clean.groupBy("city", "month").agg(F.sort_array(F.collect_list("trip_duration_sec")).alias("v")).collect()
    assert len(groups) == len(got)
    for g in groups:
        row, values, n = got[(g.city, g.month)], g.v, len(g.v)
        assert row.trips == n
        for qv, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(qv * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, f"{est} is not a value of the group"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_pairs_within_error(spark, folder):
    got = {(x.city, x.start_date): x for x in r.approx_distinct_od_pairs_daily_report(spark, sf_dir(folder)).collect()}
    exact = (
        _clean(spark, folder)
        .groupBy("city", "start_date")
        .agg(
            F.count("*").alias("trips"),
            F.count_distinct("start_station_id", "end_station_id").alias("pairs"),
            F.count_distinct("start_station_id").alias("starts"),
        )
        .collect()
    )
    assert len(exact) == len(got)
    for e in exact:
        g = got[(e.city, e.start_date)]
        assert g.trips == e.trips
        for est, true in ((g.distinct_pairs, e.pairs), (g.distinct_starts, e.starts)):
            assert abs(est - true) <= (1 if true < 20 else 0.05 * true)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_routes_bounds(spark, folder):
    clean = _clean(spark, folder)
    exact = clean.groupBy("city", "start_station_id", "end_station_id").agg(F.count("*").alias("k"))
    totals = {x.city: x.n for x in clean.groupBy("city").agg(F.count("*").alias("n")).collect()}
    counts = {(x.city, x.start_station_id, x.end_station_id): x.k for x in exact.collect()}
    got = {(x.city, x.start_station_id, x.end_station_id): x.est_trips for x in r.approx_heavy_routes_report(spark, sf_dir(folder)).collect()}
    for key, k in counts.items():
        n = totals[key[0]]
        if k >= 0.001 * n:
            assert key in got
        if k < 0.0005 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - counts[key]) <= 0.0005 * totals[key[0]]
