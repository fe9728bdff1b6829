"""Overnight bike moves and the forecast backtest, against versions by hand."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pedalflow.functions import haversine_km
from pedalflow.plans import bike_moves, demand_models
from pedalflow.plans.demand_models import BACKTEST_WEEKS
from tests.conftest import sf_dir


def greedy(stations, distance):
    """Moves one after another, for stations {id: net flow} of one city and day."""
    left, moves = dict(stations), []
    pairs = sorted((distance[a, b], a, b) for a in left for b in left if left[a] > 0 > left[b])
    for metres, a, b in pairs:
        if bikes := min(left[a], -left[b]):
            moves.append((a, b, bikes, metres))
            left[a] -= bikes
            left[b] += bikes
    return sorted(moves)


def test_moves_equal_a_sequential_choice(spark):
    rng = random.Random(2)
    # Made-up stations on a grid, so that many distances are equal.
    places = {f"s{i}": (40.7 + rng.randrange(5) / 100, -74 + rng.randrange(5) / 100) for i in range(40)}
    stations = spark.createDataFrame([(k, *v) for k, v in places.items()], "station_id string, lat double, lon double")
    a, b = (stations.select(*[F.col(c).alias(f"{side}_{c}") for c in stations.columns]) for side in "ab")
    km = haversine_km(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon"))
    distance = {(r[0], r[1]): r[2] for r in a.crossJoin(b).select("a_station_id", "b_station_id", F.round(km * 1000).cast("bigint")).collect()}
    daily, expected = [], {}
    for day in range(1, 13):
        date = dt.date(2025, 5, day)
        flows = {s: rng.randrange(-6, 7) for s in rng.sample(sorted(places), rng.randrange(1, 40))}
        daily += [("nyc", s, date, flow) for s, flow in flows.items()] + [("nyc", "unknown", date, 50)]
        expected[date] = greedy(flows, distance)
    table = spark.createDataFrame(daily, "city string, station_id string, activity_date date, net_flow bigint")
    got = defaultdict(list)
    for r in bike_moves.overnight_bike_moves(table, stations).collect():
        got[r.activity_date].append((r.from_station_id, r.to_station_id, r.bikes, r.distance_m))
    assert {d: sorted(got[d]) for d in expected} == expected
    assert bike_moves.overnight_bike_moves(table.limit(0), stations).count() == 0


def test_moves_compare_few_of_all_pairs(monkeypatch):
    compared, metres = [], bike_moves.metres
    monkeypatch.setattr(bike_moves, "metres", lambda *places: compared.append(found := metres(*places)) or found)
    rng, n = random.Random(4), 4000
    stations = pd.DataFrame(
        {
            "city": "nyc",
            "activity_date": dt.date(2025, 5, 1),
            "station_id": [f"s{i}" for i in range(n)],
            "net_flow": [rng.choice((-2, -1, 1, 2)) for _ in range(n)],
            "lat": [40.7 + rng.random() / 5 for _ in range(n)],
            "lon": [-74 + rng.random() / 5 for _ in range(n)],
        }
    )
    moves, flow = bike_moves.day_moves(stations), stations["net_flow"]
    assert moves["bikes"].sum() == min(flow[flow > 0].sum(), -flow[flow < 0].sum())
    assert sum(found.size for found in compared) < (flow > 0).sum() * (flow < 0).sum() / 4


def demand(spark, rows):
    rows = [(city, station, day, dt.datetime.combine(day, dt.time(hour)), n) for (city, station, day, hour), n in rows.items()]
    return spark.createDataFrame(rows, "city string, station_id string, activity_date date, activity_hour timestamp, departures bigint")


def test_backtest_counts_all_hours_and_sees_only_earlier_days(spark):
    rng, last, days = random.Random(1), dt.date(2025, 5, 31), 5
    rows = {
        ("nyc", f"s{rng.randrange(6)}", last - dt.timedelta(days=rng.randrange(90)), rng.randrange(24)): rng.randrange(4) for _ in range(900)
    }
    rows |= {("nyc", "new", last - dt.timedelta(days=2), 8): 9, ("nyc", "new", last, 8): 3, ("jc", "a", last, 1): 5}

    def expected(day):
        tested = {s for c, s, d, _ in rows if c == "nyc" and d < day}
        actual, base, forecast = [], [], []
        for s in tested:
            for hour in range(24):
                past = [rows.get(("nyc", s, day - dt.timedelta(weeks=k), hour), 0) for k in range(BACKTEST_WEEKS + 1)]
                actual.append(past[0])
                base.append((past[0] - past[1]) ** 2)
                forecast.append((past[0] - sum(past[1:]) / BACKTEST_WEEKS) ** 2)
        return len(actual), sum(actual), pytest.approx(sum(base) / len(actual)), pytest.approx(sum(forecast) / len(actual))

    got = {(r.city, r.activity_date): tuple(r)[2:] for r in demand_models.demand_backtest(demand(spark, rows), last, days).collect()}
    assert got == {("nyc", day): expected(day) for day in (last - dt.timedelta(days=i) for i in range(days))}

    changed = {k: n + 7 if k[2] >= last - dt.timedelta(days=1) else n for k, n in rows.items()}
    columns = ["station_id", "activity_date", "hour_of_day", "forecast"]
    both = [demand_models.backtest_hours(demand(spark, r), last - dt.timedelta(days=4), last).filter("forecast > 0") for r in (rows, changed)]
    assert both[0].count() > 0
    assert sorted(both[0].select(columns).collect()) == sorted(both[1].select(columns).collect())


def test_forecasts_beat_the_baseline_on_landed_trips(spark):
    rows = demand_models.demand_backtest_report(spark, sf_dir("sf0.01")).collect()
    assert {r.activity_date for r in rows} == {dt.date(2026, 5, 4) + dt.timedelta(days=i) for i in range(28)}
    assert sum(r.forecast_mse * r.station_hours for r in rows) <= sum(r.baseline_mse * r.station_hours for r in rows)
