"""Bike moves between stations after each day, so that stations regain the
stock they began with.

The closest pair of a station with bikes to spare and one that lacks some comes
first, then the next closest.  Pairs are looked for within a reach that doubles
once all pairs in it are settled.  Most stations are done while it is short, so
few of all possible pairs are ever compared.  Cities and days are independent,
and the stations of one city and day fit a task.
"""

from __future__ import annotations

import itertools
import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.functions.geo import EARTH_RADIUS_KM
from pedalflow.plans.hourly import trip_stations, trips_hourly
from pedalflow.plans.trip_reports import station_daily_demand
from pedalflow.plans.trips import DEFAULT_INGEST_TS, clean_trips, landed_trips, stage_trips
from pedalflow.session import ensure_utc, shared, ship_with_tasks

ship_with_tasks(sys.modules[__name__])

MOVE_SCHEMA = "city string, activity_date date, from_station_id string, to_station_id string, bikes bigint, distance_m bigint"
# The last reach spans the earth.
REACHES_M = [100 * 2**i for i in range(19)]
# Pairs that are held as Python objects at once.
PAIRS_AT_ONCE = 100_000


def metres(giving: np.ndarray, taking: np.ndarray) -> np.ndarray:
    """Great-circle distances in whole metres between places (latitude, longitude) in radians."""
    (lat1, lon1), (lat2, lon2) = giving.T, taking.T
    a = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return np.floor(2000 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(a)) + 0.5).astype(np.int64)


def cells(places: np.ndarray, size: float) -> np.ndarray:
    """Number of the cube with edges of ``size`` metres that holds each place."""
    lat, lon = places.T
    points = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])
    x, y, z = np.floor((points + 1) * (1000 * EARTH_RADIUS_KM / size)).astype(np.int64) + 1
    return (x << 40) + (y << 20) + z


def pairs_within(giving: np.ndarray, taking: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of ``giving`` and ``taking`` at most ``reach`` metres apart, and their distance."""
    here, there = cells(giving, reach + 1), cells(taking, reach + 1)
    order = np.argsort(there)
    there, found = there[order], []
    for x, y, z in itertools.product((-1, 0, 1), repeat=3):
        beside = here + (x << 40) + (y << 20) + z
        first = np.searchsorted(there, beside)
        number = np.searchsorted(there, beside, side="right") - first
        rows = np.repeat(np.arange(len(here)), number)
        columns = order[np.arange(len(rows)) + np.repeat(first - np.cumsum(number) + number, number)]
        distance = metres(giving[rows], taking[columns])
        near = distance <= reach
        found.append((rows[near], columns[near], distance[near]))
    return tuple(np.concatenate(part) for part in zip(*found))


def day_moves(stations: pd.DataFrame) -> pd.DataFrame:
    """The moves among the stations of one city and day."""
    stations = stations.sort_values("station_id")
    giving, taking = stations[stations["net_flow"] > 0], stations[stations["net_flow"] < 0]
    spare, lacking = giving["net_flow"].tolist(), (-taking["net_flow"]).tolist()
    from_places, to_places = (np.radians(side[["lat", "lon"]].to_numpy()) for side in (giving, taking))
    moves = []
    for reach in REACHES_M:
        if not (any(spare) and any(lacking)):
            break
        left, wanting = np.flatnonzero(spare), np.flatnonzero(lacking)
        if len(left) * len(wanting) <= PAIRS_AT_ONCE:  # few enough to compare them all
            reach = REACHES_M[-1]
        rows, columns, distance = pairs_within(from_places[left], to_places[wanting], reach)
        # Both sides are in order of their ids, so the place settles ties.
        order = np.lexsort((columns, rows, distance))
        for part in np.split(order, range(PAIRS_AT_ONCE, len(order), PAIRS_AT_ONCE)):
            for i, j, m in zip(left[rows[part]].tolist(), wanting[columns[part]].tolist(), distance[part].tolist()):
                if bikes := min(spare[i], lacking[j]):
                    spare[i] -= bikes
                    lacking[j] -= bikes
                    moves.append((i, j, bikes, m))
    rows, columns, bikes, distance = np.array(moves, dtype=np.int64).reshape(-1, 4).T
    return pd.DataFrame(
        {
            "city": stations["city"].iloc[0],
            "activity_date": stations["activity_date"].iloc[0],
            "from_station_id": giving["station_id"].to_numpy()[rows],
            "to_station_id": taking["station_id"].to_numpy()[columns],
            "bikes": bikes,
            "distance_m": distance,
        }
    )


def overnight_bike_moves(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Moves for each city and day of ``daily`` (daily demand per station).

    Stations without coordinates in ``stations`` take no part."""
    uneven = daily.filter(F.col("net_flow") != 0).join(stations.select("station_id", "lat", "lon").dropna(), "station_id")
    return uneven.groupBy("city", "activity_date").applyInPandas(day_moves, MOVE_SCHEMA)


def overnight_bike_moves_report(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    staged = shared(stage_trips(clean_trips(landed_trips(spark, source_dir), DEFAULT_INGEST_TS)))
    return overnight_bike_moves(station_daily_demand(trips_hourly(staged)), trip_stations(staged))
