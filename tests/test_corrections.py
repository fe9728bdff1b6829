"""Corrections carried into stored tables: late weather and landed status feeds."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from pedalflow.plans import status_backfill, status_sql, training, training_sql, weather_corrections
from pedalflow.plans.hourly import DEMAND_WEATHER_COLUMNS, STATION_HOURLY_COLUMNS, mart_demand_weather
from pedalflow.plans.status import CHANGE_COLUMNS, TRACKED, station_status_changes
from pedalflow.plans.weather import load_weather, stage_weather
from pedalflow.sinks import write_partitioned
from tests.compare import assert_same, duck
from tests.conftest import sf_dir

PAYLOAD = "fetched_at timestamp, city string, latitude double, longitude double, body string"


def response(minute, city, temperatures):
    """A made-up response: temperatures by time."""
    body = json.dumps({"hourly": {"time": list(temperatures), "temperature_2m": list(temperatures.values())}})
    return (dt.datetime(2025, 7, 1, 0, minute), city, 40.7, -74.0, body)


def station_hours(spark):
    rows = [
        (city, station, dt.datetime(2025, month, 3, hour), dt.date(2025, month, 3), departures)
        for city, station, month, hour, departures in [
            ("nyc", "a", 5, 8, 2), ("nyc", "b", 5, 8, 3), ("nyc", "a", 5, 9, 1), ("jc", "a", 5, 8, 7), ("nyc", "a", 6, 8, 4), ("nyc", "a", 6, 9, 5),
        ]
    ]
    known = spark.createDataFrame(rows, "city string, station_id string, activity_hour timestamp, activity_date date, departures bigint")
    schema = spark.createDataFrame([], weather_corrections.MART_SCHEMA).schema
    return known.select(*[c if c in known.columns else F.lit(None).cast(schema[c].dataType).alias(c) for c in STATION_HOURLY_COLUMNS])


def files(folder):
    return {os.path.join(root, name) for root, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_late_weather_equals_a_full_load(spark, scratch_dir):
    first = [response(1, "nyc", {"2025-05-03T08:00": 10.0, "2025-05-03T09:00": 11.0, "2025-06-03T08:00": 20.0, "soon": 1.0})]
    late = [
        response(2, "nyc", {"2025-05-03T08:00": 12.0, "2025-05-03T09:00": 11.0, "2025-05-04T09:00": 5.0}),
        response(3, "jc", {"2025-05-03T08:00": None}),
        response(4, "nyc", {"2025-05-03T08:00": None}),
    ]
    hours = station_hours(spark)
    everything = mart_demand_weather(hours, stage_weather(load_weather(spark.createDataFrame(first + late, PAYLOAD))))
    want = sorted(map(str, everything.collect()))
    for name, steps in {"together": [late], "one by one": [[r] for r in late], "backwards": [[r] for r in late[::-1]]}.items():
        weather, mart = f"{scratch_dir}/{name}/weather", f"{scratch_dir}/{name}/mart"
        start = spark.createDataFrame(first, PAYLOAD)
        weather_corrections.write_monthly_weather(start, weather)
        write_partitioned(mart_demand_weather(hours, stage_weather(load_weather(start))), mart, "activity_date")
        june = {f for f in files(weather) | files(mart) if "2025-06" in f}
        reports = [
            weather_corrections.correct_demand_weather(spark, spark.createDataFrame(step, PAYLOAD), weather, mart).collect() for step in steps
        ]
        stored = spark.read.schema(weather_corrections.MART_SCHEMA).parquet(mart).select(*DEMAND_WEATHER_COLUMNS)
        assert sorted(map(str, stored.collect())) == want
        assert june and june <= files(weather) | files(mart)
        if name == "together":
            assert [tuple(r) for r in reports[0]] == [("nyc", dt.date(2025, 5, 3), 1, 2, 5)]
        again = weather_corrections.correct_demand_weather(spark, spark.createDataFrame(late, PAYLOAD), weather, mart)
        assert again.count() == 0


def test_log_corrected_by_missed_snapshots(spark, scratch_dir):
    rng = random.Random(5)
    schema = "station_id string, publish_time timestamp, " + ", ".join(f"{c} bigint" for c in TRACKED)

    def snapshot(station, minutes, bikes):
        return (station, dt.datetime(2025, 5, 1) + dt.timedelta(minutes=minutes), bikes, *[None] * (len(TRACKED) - 1))

    seen = [snapshot(rng.choice("abc"), rng.randrange(6000), rng.choice([0, 1, None])) for _ in range(60)]
    missed = [snapshot(rng.choice("abcd"), rng.randrange(6000), rng.choice([0, 1, None])) for _ in range(25)]
    # The log's only row of the 11th goes, as the change now shows on the 10th.
    seen += [snapshot("e", 0, 1), snapshot("e", 14500, 2)]
    missed += [snapshot("e", 14300, 2), (None, *snapshot("e", 5, 9)[1:])]
    path = f"{scratch_dir}/log"
    before = station_status_changes(spark.createDataFrame(seen, schema))
    status_backfill.write_change_log(before, path)
    both = spark.createDataFrame(seen + missed, schema)
    corrections = status_backfill.correct_change_log(spark, both, path)
    log = status_backfill.read_change_log(spark, path).select(*CHANGE_COLUMNS)
    assert sorted(map(str, log.collect())) == sorted(map(str, station_status_changes(both).collect()))
    removed, added = (corrections.filter(F.col("action") == a).drop("action") for a in ("remove", "add"))
    assert removed.count() > 0 and added.count() > 0
    assert sorted(map(str, before.exceptAll(removed).unionByName(added).collect())) == sorted(map(str, log.collect()))
    assert status_backfill.correct_change_log(spark, both, path).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_backfill_matches_duckdb(spark, folder):
    src = sf_dir(folder)
    assert_same(status_backfill.backfill_status_changes(spark, src), duck(src), status_sql.BACKFILL_STATUS_CHANGES_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_training_table_matches_duckdb(spark, folder):
    src = sf_dir(folder)
    assert_same(training.build_demand_training_table(spark, src), duck(src), training_sql.DEMAND_TRAINING_TABLE_SQL)
