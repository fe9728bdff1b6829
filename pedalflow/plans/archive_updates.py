"""Keep the trips table up to date as monthly archives appear or are published again.

The table ``archives`` holds, per archive, the rows of the version that
counts: the newest one that can be read.  An update opens only versions newer
than those, so archives without news stay closed.  Rides that the new or the
replaced version holds are then chosen anew among all archives, and only days
whose trips change are written again.  The trips are written before the
archives, so a run that stops in between finds the same versions again.
"""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.functions import blank_to_null
from pedalflow.operators import first_per_key
from pedalflow.plans.trips import CANONICAL, DEFAULT_INGEST_TS, TRIP_COLUMNS, clean_trips
from pedalflow.session import ensure_utc, shared, ship_with_tasks
from pedalflow.sinks import overwrite_partitions, write_partitioned
from pedalflow.sources.archives import archive_expand, csv_members, is_damaged, monthly_archives

VERSION_SCHEMA = "key string, version_id string, last_modified timestamp, readable boolean"
ARCHIVE_SCHEMA = (
    "version_id string, last_modified timestamp, city string, member string, line bigint, " + ", ".join(f"{c} string" for c in CANONICAL) + ", key string"
)
TRIP_SCHEMA = """
ride_id string, rideable_type string, started_at timestamp, ended_at timestamp, start_station_name string, start_station_id string,
end_station_name string, end_station_id string, start_lat double, start_lng double, end_lat double, end_lng double,
member_casual string, city string, trip_duration_sec bigint, ingest_ts timestamp, start_date date
"""

ship_with_tasks(sys.modules[__name__])


def is_readable(content: bytes | None) -> bool:
    """Whether this is a ZIP file whose CSV members can all be read."""
    if content is None or not zipfile.is_zipfile(io.BytesIO(content)):
        return False
    try:
        return not any(is_damaged(zf, name) for zf, name in csv_members(content))
    except (zipfile.BadZipFile, ValueError, OSError):
        return False


def _check_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch[["key", "version_id", "last_modified"]].assign(readable=[is_readable(c) for c in batch["content"]])


def as_landed(rows: DataFrame) -> DataFrame:
    """Archive rows in the shape that cleaning takes, which tells the city by the path."""
    return rows.select(*CANONICAL, F.concat_ws("/", F.lit("/trips"), "city", "key", "member").alias("source_file"))


def read_archives(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the counting versions.  Line 0 of an archive names its version."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{root}/archives")


def read_trips(spark: SparkSession, root: str) -> DataFrame:
    """The trips.  Rows without a ride only mark days left empty."""
    return spark.read.schema(TRIP_SCHEMA).parquet(f"{root}/trips").filter(F.col("ride_id").isNotNull()).select(*TRIP_COLUMNS)


def newer_versions(versions: DataFrame, archives: DataFrame) -> DataFrame:
    """Versions of monthly archives newer than the one that counts, opened and checked."""
    held = archives.filter("line = 0").select("key", F.struct("last_modified", "version_id").alias("held"))
    fresh = monthly_archives(versions).join(held, "key", "left")
    fresh = fresh.filter(F.col("held").isNull() | (F.struct("last_modified", "version_id") > F.col("held")))
    return fresh.select("key", "version_id", "last_modified", "content").repartition("version_id").mapInPandas(_check_batches, VERSION_SCHEMA)


def rows_of(versions: DataFrame, chosen: DataFrame) -> DataFrame:
    """All rows of the chosen versions, and for each a line 0."""
    expanded = archive_expand(versions.join(chosen.select("version_id"), "version_id", "left_semi"))
    marks = chosen.withColumn("line", F.lit(0).cast("bigint"))
    rows = expanded.join(chosen, "key").unionByName(marks, allowMissingColumns=True)
    return rows.select("version_id", "last_modified", "city", "member", "line", *CANONICAL, "key")


def changed_days(before: DataFrame, after: DataFrame) -> list:
    """Days on which two sets of trips differ in more than their load time."""
    columns = [c for c in TRIP_COLUMNS if c != "ingest_ts"]
    signed = after.select(*columns, F.lit(1).alias("sign")).unionByName(before.select(*columns, F.lit(-1).alias("sign")))
    days = signed.groupBy(*columns).agg(F.sum("sign").alias("sign")).filter("sign <> 0").select("start_date").distinct()
    return [r.start_date for r in days.collect()]  # at most the days in scope


def update_trips(spark: SparkSession, versions: DataFrame, root: str, rebuild: bool = False, ingest_ts=DEFAULT_INGEST_TS) -> DataFrame:
    """Bring the tables under ``root`` up to date with ``versions`` (``key``,
    ``version_id``, ``last_modified``, ``content``) and return the trips.

    ``rebuild`` starts from empty tables.  Of equal times the greatest version
    id counts.  Versions without content, or that can't be read, are skipped
    and listed in the table ``skipped_versions``.  Running several updates, or
    the same one again, leaves the same trips.
    """
    ensure_utc(spark)
    archives = spark.createDataFrame([], ARCHIVE_SCHEMA) if rebuild else read_archives(spark, root)
    trips = spark.createDataFrame([], TRIP_SCHEMA).select(*TRIP_COLUMNS) if rebuild else read_trips(spark, root)
    write = write_partitioned if rebuild else overwrite_partitions

    checked = shared(newer_versions(versions, archives))
    newest = [F.col("last_modified").desc(), F.col("version_id").desc()]
    chosen = shared(first_per_key(checked.filter("readable"), ["key"], newest).drop("readable"))
    fresh = shared(rows_of(versions, chosen))

    # Rides that the new or the replaced versions hold, wherever else they are.
    replaced = archives.join(chosen.select("key"), "key", "left_semi")
    others = archives.join(chosen.select("key"), "key", "left_anti")
    ride = blank_to_null(F.col("ride_id")).alias("ride_id")
    rides = shared(fresh.select(ride).unionByName(replaced.select(ride)).filter("ride_id IS NOT NULL").distinct())
    elsewhere = others.withColumn("ride", ride).join(rides.withColumnRenamed("ride_id", "ride"), "ride", "left_semi").drop("ride")
    after = shared(clean_trips(as_landed(fresh.unionByName(elsewhere.select(*fresh.columns)).filter("line > 0")), ingest_ts))

    days = changed_days(trips.join(rides, "ride_id", "left_semi"), after)
    on_days = F.col("start_date").isin(days)
    rows = trips.filter(on_days).join(rides, "ride_id", "left_anti").select(*TRIP_COLUMNS).unionByName(after.filter(on_days))
    all_days = spark.createDataFrame([(d,) for d in days], "start_date date")
    emptied = all_days.join(rows.select("start_date").distinct(), "start_date", "left_anti")
    write(shared(rows.unionByName(emptied, allowMissingColumns=True)), f"{root}/trips", "start_date", ["start_station_id"])
    write(checked.filter("NOT readable").drop("readable"), f"{root}/skipped_versions", "version_id")
    write(fresh, f"{root}/archives", "key", ["member", "line"])
    return read_trips(spark, root)
