"""Trip files of differing layouts, against a plain reading of each."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
from pedalflow.plans.trips import CANONICAL, clean_trips
from pedalflow.sources.landed import rejected_trip_files, trip_file_rows

# A made-up trip.
TRIP = dict(zip(CANONICAL, ["R1", "classic_bike", "2025-05-01 08:00:00", "2025-05-01 08:10:00", "A", "1", "B", "2", "40.7", "-74.0", "40.8", "", "member"]))


def csv_file(columns, trips, end="\n", **changes):
    out = io.StringIO()
    writer = csv.writer(out, lineterminator=end)
    writer.writerow(columns)
    writer.writerows([(t | changes).get(c, "more") for c in columns] for t in trips)
    return out.getvalue().encode()


def test_each_file_is_read_by_its_own_header(spark):
    second = TRIP | {"ride_id": "R2", "start_station_name": 'Two\nlines, "quoted"'}
    few = [c for c in CANONICAL if c not in ("rideable_type", "member_casual")]
    files = [
        ("/data/landing/trips/jc/a.csv", csv_file(CANONICAL, [TRIP, second])),
        ("/data/landing/trips/jc/a_reexport.csv", csv_file(CANONICAL, [TRIP, second])),
        ("/data/landing/trips/nyc/b.csv", csv_file(["extra", *reversed(CANONICAL)], [TRIP, TRIP | {"ride_id": "R3"}])),
        ("/data/landing/trips/nyc/c.csv", b"\xef\xbb\xbf" + csv_file(few, [TRIP | {"ride_id": "R4"}], "\r\n") + b"\r\n"),
        ("/data/landing/trips/nyc/latin.csv", csv_file(CANONICAL, [TRIP | {"ride_id": "R5", "end_station_name": "Caf~"}]).replace(b"~", b"\xe9")),
        ("/data/landing/trips/nyc/short.csv", csv_file(CANONICAL, []) + b"R6,classic_bike,2025-05-01 08:00:00,2025-05-01 08:10:00,A,1,B,2,40.7,-74.0"),
        ("/data/landing/trips/nyc/lacks.csv", csv_file([c for c in CANONICAL if c != "start_lng"], [TRIP])),
        ("/data/landing/trips/nyc/empty.csv", b""),
    ]
    table = spark.createDataFrame(files, "file_path string, content binary")
    trips = {r.ride_id: r for r in clean_trips(trip_file_rows(table), dt.datetime(2026, 6, 1)).collect()}
    assert {k: r.city for k, r in trips.items()} == {"R1": "jc", "R2": "jc", "R3": "nyc", "R4": "nyc", "R5": "nyc", "R6": "nyc"}
    assert trips["R2"].start_station_name == 'Two\nlines, "quoted"' and trips["R5"].end_station_name == "Caf�"
    assert trips["R4"].rideable_type is None and trips["R3"].rideable_type == "classic_bike" and trips["R6"].end_lat is None
    rejected = {os.path.basename(r.file_path): r.missing_columns for r in rejected_trip_files(table).collect()}
    assert rejected["lacks.csv"] == "start_lng" and set(rejected) == {"lacks.csv", "empty.csv"}
    assert clean_trips(trip_file_rows(table.limit(0))).count() == 0
