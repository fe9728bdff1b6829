"""Streaming jobs: results equal their batch forms across several landed
files, micro-batches and a restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from pedalflow.plans import hourly, status, trips
from pedalflow.streaming import status as stream_status
from pedalflow.streaming import trips as stream_trips
from tests.compare import spark_rows
from tests.conftest import sf_dir


def _land(table_path: str, folder: str, parts: int, first: int, last: int) -> None:
    """Land rows of a table, in table order, as ``parts`` files; write files
    ``first`` to ``last - 1`` only (a later call lands the rest)."""
    table = pq.read_table(table_path)
    step = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    for i in range(first, last):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))


@pytest.fixture()
def landed_status(scratch_dir):
    folder = os.path.join(scratch_dir, "status_messages")
    return folder


def test_status_changes_stream_equals_batch_across_restart(spark, scratch_dir, landed_status):
    src = os.path.join(sf_dir("sf0.01"), "status_messages.parquet")
    table, ckpt = os.path.join(scratch_dir, "changes"), os.path.join(scratch_dir, "ckpt")
    _land(src, landed_status, 6, 0, 3)
    stream_status.run_status_changes(spark, landed_status, table, ckpt, max_files_per_trigger=1, flush=False)
    _land(src, landed_status, 6, 3, 6)
    got = stream_status.run_status_changes(spark, landed_status, table, ckpt, max_files_per_trigger=2)
    want = status.station_status_changes(status.stage_station_status(spark.read.parquet(src)))
    rows = spark_rows(got)
    assert rows == spark_rows(want)
    assert len(rows) == len(set(rows))


def test_a_station_with_most_messages_gives_the_same_changes(spark, scratch_dir, landed_status):
    # Made-up messages: one station reports every 20 seconds, with equal times and repeats among them.
    start = dt.datetime(2026, 5, 1)
    rows = []
    for i in range(6000):
        station = "hub" if i % 3 else f"s{i % 50}"
        data = {"station_id": station, "num_bikes_available": i // 7 % 4, "num_docks_available": None if i % 11 == 0 else 5}
        rows.append((f"m{i}", json.dumps(data), start + dt.timedelta(seconds=20 * (i - i % 2))))
    spark.createDataFrame(rows, stream_status.STATUS_MESSAGE_SCHEMA).orderBy("publish_time").coalesce(4).write.parquet(landed_status)
    table, ckpt = os.path.join(scratch_dir, "changes"), os.path.join(scratch_dir, "ckpt")
    got = stream_status.run_status_changes(spark, landed_status, table, ckpt, max_files_per_trigger=1)
    want = status.station_status_changes(status.stage_station_status(spark.read.parquet(landed_status)))
    assert spark_rows(got) == spark_rows(want)
    assert spark.read.parquet(table).count() > 0  # most changes come from the stream itself


def test_trip_streams_equal_batch_across_restart(spark, scratch_dir):
    src = os.path.join(sf_dir("sf0.01"), "landed_trips.parquet")
    folder, root = os.path.join(scratch_dir, "landed"), os.path.join(scratch_dir, "trips")
    _land(src, folder, 4, 0, 2)
    stream_trips.run_trip_streams(spark, folder, root, max_files_per_trigger=1)
    _land(src, folder, 4, 2, 4)
    stream_trips.run_trip_streams(spark, folder, root, max_files_per_trigger=1)
    clean = trips.clean_trips(spark.read.parquet(src))
    assert spark_rows(stream_trips.current_trips(spark, root)) == spark_rows(clean.select(*stream_trips.STREAM_TRIP_COLUMNS))
    want_hourly = hourly.trips_hourly(trips.stage_trips(clean)).select(*stream_trips.HOURLY_STREAM_COLUMNS)
    assert spark_rows(stream_trips.current_hourly(spark, root)) == spark_rows(want_hourly)
    quarantined = spark.read.parquet(os.path.join(root, "quarantine")).count()
    assert quarantined == trips.rejected_trips(spark.read.parquet(src)).filter("reason IN ('missing_field', 'duration')").count()


def test_fan_out_matches_feed_bodies(spark, scratch_dir):
    src = sf_dir("sf0.1")
    table, ckpt = os.path.join(scratch_dir, "fan"), os.path.join(scratch_dir, "ckpt")
    got = stream_status.run_fan_out(spark, os.path.join(src, "status_feeds.parquet"), table, ckpt)
    rows = got.collect()
    expected = []
    for f in spark.read.parquet(os.path.join(src, "status_feeds.parquet")).collect():
        try:
            body = json.loads(f.body)
        except ValueError:
            continue
        stations = (body.get("data") or {}).get("stations") if isinstance(body, dict) else None
        if not isinstance(stations, list):
            continue
        stamp = f.modified_at.strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00"
        for s in stations:
            if isinstance(s, dict):
                expected.append((f.file_path, json.dumps({**s, "ingest_ts": stamp, "feed_last_updated": body.get("last_updated")}, sort_keys=True), f.modified_at))
    norm = [(r.file_path, json.dumps(json.loads(r.data), sort_keys=True), r.publish_time) for r in rows]
    assert sorted(norm) == sorted(expected)
    # A rerun from the checkpoint adds nothing.
    again = stream_status.run_fan_out(spark, os.path.join(src, "status_feeds.parquet"), table, ckpt)
    assert again.count() == len(rows)
