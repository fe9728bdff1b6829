"""Graph and model queries checked against brute-force computations on the
driver over small inputs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pedalflow.operators.graph import connected_components, pagerank
from pedalflow.operators.ordering import global_row_number
from pedalflow.plans import demand_models, network, trips
from tests.conftest import sf_dir


def _clean(spark, folder="sf0.01"):
    return trips.clean_trips(trips.landed_trips(spark, sf_dir(folder)))


def _edges(clean):
    return [(r.start_station_id, r.end_station_id, r["count"]) for r in
            clean.groupBy("start_station_id", "end_station_id").count().collect()]


def _brute_pagerank(edges, d=0.85):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for u, v, c in edges:
        w[idx[u], idx[v]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(10_000):
        flow = np.zeros(n)
        nz = out > 0
        flow += (r[nz, None] * w[nz] / out[nz, None]).sum(axis=0)
        new = (1 - d) / n + d * (flow + r[~nz].sum() / n)
        if np.abs(new - r).sum() < 1e-13:
            r = new
            break
        r = new
    return dict(zip(nodes, r, strict=True))


def test_pagerank_matches_power_iteration(spark):
    clean = _clean(spark)
    got = {r.station_id: r for r in network.station_pagerank(clean).collect()}
    want = _brute_pagerank(_edges(clean))
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k].pagerank - v) < 1e-9
    assert abs(sum(r.pagerank for r in got.values()) - 1) < 1e-9
    order = sorted(want, key=lambda k: (-got[k].pagerank, k))
    assert [got[k].rank for k in order] == list(range(1, len(order) + 1))


def test_pagerank_with_dangling_node(spark):
    # A -> B, B -> A, B -> C; C has no out-edges.
    nodes = spark.createDataFrame([("A",), ("B",), ("C",)], "id string")
    edges = spark.createDataFrame([("A", "B", 1.0), ("B", "A", 2.0), ("B", "C", 1.0)], "src string, dst string, weight double")
    got = {r.id: r.rank for r in pagerank(nodes, edges).collect()}
    want = _brute_pagerank([("A", "B", 1), ("B", "A", 2), ("B", "C", 1)])
    for k in want:
        assert abs(got[k] - want[k]) < 1e-9


def test_components_match_union_find(spark):
    nodes = spark.createDataFrame([("a",), ("b",), ("c",), ("d",), ("e",), ("f",)], "id string")
    edges = spark.createDataFrame([("b", "a"), ("c", "b"), ("e", "d"), ("f", "f")], "src string, dst string")
    got = {r.id: r.label for r in connected_components(nodes, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "f": "f"}
    clean = _clean(spark, "odd")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v, _ in _edges(clean):
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    rows = network.station_connected_components(clean).collect()
    comp = {}
    for k in parent:
        comp.setdefault(find(k), []).append(k)
    want = {k: (min(members), len(members)) for members in comp.values() for k in members}
    assert {r.station_id: (r.component, r.component_size) for r in rows} == want


def test_global_row_number(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("v"))
    got = sorted((r.v, r.rn) for r in global_row_number(df, [F.col("v").desc()]).collect())
    assert [rn for _, rn in sorted(got, key=lambda t: -t[0])] == list(range(1, 1001))


def test_regression_matches_least_squares(spark):
    demand, _ = demand_models._demand(spark, sf_dir("sf0.01"))
    rows = demand_models.regression_rows(demand).collect()
    x = np.array([[1.0] + [r[c] for c in demand_models.FEATURES] for r in rows])
    y = np.array([r.label for r in rows])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    got = {r.feature: r.coefficient for r in demand_models.demand_regression(spark, demand).collect()}
    names = ["intercept", *demand_models.FEATURES]
    assert list(got) == names or set(got) == set(names)
    for name, b in zip(names, beta, strict=True):
        assert abs(got[name] - b) <= 1e-6 * max(1.0, abs(b))


def test_clusters_and_forecast_shapes(spark):
    src = sf_dir("sf0.01")
    clusters = demand_models.station_demand_clusters_report(spark, src).collect()
    assert len({r.station_id for r in clusters}) == len(clusters)
    assert all(0 <= r.cluster < demand_models.CLUSTERS for r in clusters)
    assert all(0 <= r.peak_week_hour < 168 for r in clusters)
    forecast = demand_models.demand_forecast_report(spark, src)
    per_station = forecast.groupBy("city", "station_id").count().collect()
    assert per_station and all(r["count"] == 24 for r in per_station)
    assert forecast.filter(F.col("forecast_departures") < 0).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_components_report_covers_all_stations(spark, folder):
    clean = _clean(spark, folder)
    stations = {r.id for r in network.station_nodes(clean).collect()}
    got = network.station_connected_components_report(spark, sf_dir(folder)).collect()
    assert {r.station_id for r in got} == stations


def test_forecast_baseline_equals_brute_force(spark):
    import datetime as dt

    demand, weather = demand_models._demand(spark, sf_dir("sf0.01"))
    rows = demand.select("city", "station_id", "activity_date", "hour_of_day", "departures").collect()
    last = max(r.activity_date for r in rows)
    target = last + dt.timedelta(days=1)
    lags = {target - dt.timedelta(days=7 * k) for k in range(1, demand_models.FORECAST_WEEKS + 1)}
    sums, stations = {}, set()
    for r in rows:
        stations.add((r.city, r.station_id))
        if r.activity_date in lags:
            key = (r.city, r.station_id, r.hour_of_day)
            sums[key] = sums.get(key, 0) + r.departures
    got = {
        (r.city, r.station_id, r.forecast_hour.hour): r.baseline
        for r in demand_models.demand_forecast(spark, demand, weather).collect()
    }
    assert {(c, s) for c, s, _ in got} == stations
    for (c, s) in stations:
        for h in range(24):
            assert got[(c, s, h)] == pytest.approx(sums.get((c, s, h), 0) / demand_models.FORECAST_WEEKS)
    assert all(r.forecast_hour.date() == target for r in demand_models.demand_forecast(spark, demand, weather).collect()[:5])


def test_forecast_follows_the_weather(spark):
    demand, weather = demand_models._demand(spark, sf_dir("sf0.001"))
    newest = weather.agg(F.max("weather_hour")).first()[0]
    warmer = weather.withColumn("temp_c", F.col("temp_c") + F.when(F.date_diff(F.lit(newest), "weather_hour") < 7, 15).otherwise(0))
    slope = {r.feature: r.coefficient for r in demand_models.demand_regression(spark, demand).collect()}["temp_c"]
    a, b = (
        {(r.city, r.station_id, r.forecast_hour): r for r in demand_models.demand_forecast(spark, demand, w).collect()}
        for w in (weather, warmer)
    )
    assert slope and any(a[k].forecast_departures != b[k].forecast_departures for k in a)
    assert all(a[k].baseline == b[k].baseline for k in a)


def test_unfinished_iterations_are_errors(spark):
    edges = spark.range(60).selectExpr("id AS src", "id + 1 AS dst", "1.0D AS weight")
    nodes = spark.range(61)
    assert connected_components(nodes, edges).select("label").distinct().count() == 1
    with pytest.raises(RuntimeError):
        connected_components(nodes, edges, max_iterations=8)
    with pytest.raises(RuntimeError):
        pagerank(nodes, edges, max_iterations=10)
    assert pagerank(nodes.limit(0), edges.limit(0)).count() == 0


def test_global_row_number_keeps_wide_rows(spark):
    rows = spark.range(2_000_000).select(F.xxhash64("id").alias("k"), F.repeat(F.lit("wide"), 20).alias("text"))
    got = global_row_number(rows, [F.col("k").asc()])
    n, low, high, distinct = got.agg(F.count("*"), F.min("rn"), F.max("rn"), F.count_distinct("rn")).first()
    assert (n, low, high, distinct) == (2_000_000, 1, 2_000_000, 2_000_000)
    ranged = got.select("k", "rn").orderBy("rn").limit(1000).collect()
    assert ranged == sorted(ranged, key=lambda r: r.k)
