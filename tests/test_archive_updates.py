"""The trips table brought up to date from new versions of the archives."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

from pedalflow.plans import archive_updates
from pedalflow.plans.trips import CANONICAL, DEFAULT_INGEST_TS, clean_trips

VERSIONS = "key string, version_id string, last_modified timestamp, content binary"


def archive(*rides):
    """A made-up archive with one trip for each (ride, day of May 2025)."""
    lines = [f"{ride},classic_bike,2025-05-{day:02d} 08:00:00,2025-05-{day:02d} 08:10:00,A,1,B,2,40.7,-74.0,40.7,-74.0,member" for ride, day in rides]
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("trips.csv", "\n".join([",".join(CANONICAL), *lines]))
    return buf.getvalue()


def version(key, number, content):
    return (f"{key}-bikeshare-tripdata.zip", f"v{number}", dt.datetime(2025, 6, number), content)


def files(folder):
    return {os.path.join(root, name) for root, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_only_news_is_opened_and_written(spark, scratch_dir, monkeypatch):
    def update(rows, **args):
        got = archive_updates.update_trips(spark, spark.createDataFrame(rows, VERSIONS), scratch_dir, **args)
        return sorted((r.ride_id, r.start_date.day, r.city) for r in got.collect())

    first = [
        version("202505", 1, archive(("a", 1), ("b", 2), ("c", 3), ("d", 4))),
        version("JC-202505", 2, archive(("b", 2), ("e", 5))),
        version("202504", 3, b"no archive"),
        version("notes", 4, archive(("z", 9))),
    ]
    assert update(first, rebuild=True) == [("a", 1, "nyc"), ("b", 2, "jc"), ("c", 3, "nyc"), ("d", 4, "nyc"), ("e", 5, "jc")]
    before = files(scratch_dir)
    # The new version drops b, which the other archive still holds, and c, which leaves its day empty.
    later = [version("202505", 10, archive(("a", 1), ("d", 6))), version("202505", 11, None), version("202505", 12, archive(("q", 1))[:-30])]
    closed = [(key, v, when, None) for key, v, when, _ in first]
    want = [("a", 1, "nyc"), ("b", 2, "jc"), ("d", 6, "nyc"), ("e", 5, "jc")]
    assert update(closed + later) == want
    kept = {f for f in before if any(part in f for part in ("start_date=2025-05-01", "start_date=2025-05-02", "start_date=2025-05-05", "key=JC-"))}
    assert len(kept) == 4 and kept <= files(scratch_dir)
    skipped = spark.read.parquet(f"{scratch_dir}/skipped_versions").select("version_id").distinct().collect()
    assert {r.version_id for r in skipped} == {"v3", "v11", "v12"}
    assert update(first + later) == want
    assert update([version("202505", 13, archive(("c", 3)))]) == [("b", 2, "jc"), ("c", 3, "nyc"), ("e", 5, "jc")]
