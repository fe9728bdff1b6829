"""Repair the station change log from landed feeds after gaps in the stream.

A snapshot that the stream missed can add a row to the log, and can make a
later row superfluous, because the change now shows earlier.  The log is kept
by day, and only days with corrections are written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.plans.status import CHANGE_COLUMNS, TRACKED, staged_status, station_status_changes, status_feed_explode
from pedalflow.session import ensure_utc, shared, table_path
from pedalflow.sinks import overwrite_partitions, write_partitioned
from pedalflow.sources import read_table

LOG_SCHEMA = "station_id string, publish_time timestamp, " + ", ".join(f"{c} bigint" for c in TRACKED) + ", day date"


def by_day(changes: DataFrame) -> DataFrame:
    return changes.select(*CHANGE_COLUMNS, F.to_date("publish_time").alias("day"))


def write_change_log(changes: DataFrame, path: str) -> None:
    write_partitioned(by_day(changes), path, "day", ["station_id", "publish_time"])


def read_change_log(spark: SparkSession, path: str) -> DataFrame:
    """The log's rows.  Rows without a station only mark days left empty."""
    return spark.read.schema(LOG_SCHEMA).parquet(path).filter(F.col("station_id").isNotNull())


def log_corrections(log: DataFrame, restated: DataFrame) -> DataFrame:
    """Rows to 'add' to a change log and to 'remove' from it to get another,
    in one aggregation; rows are the same only if all columns are."""
    signed = restated.withColumn("sign", F.lit(1)).unionByName(log.withColumn("sign", F.lit(-1)))
    sums = signed.groupBy(*CHANGE_COLUMNS, "day").agg(F.sum("sign").alias("sign")).filter("sign <> 0")
    return sums.select(F.when(F.col("sign") > 0, F.lit("add")).otherwise(F.lit("remove")).alias("action"), *CHANGE_COLUMNS, "day")


def correct_change_log(spark: SparkSession, snapshots: DataFrame, path: str) -> DataFrame:
    """Bring the log in ``path`` to what all ``snapshots`` together give.

    Returns one row per correction.  A second run corrects nothing.
    """
    restated = shared(by_day(station_status_changes(snapshots)))
    corrections = shared(log_corrections(read_change_log(spark, path), restated))
    days = corrections.select("day").distinct()
    rows = restated.join(days, "day", "left_semi")
    # A day without rows can't be overwritten; one row without a station takes their place.
    emptied = days.join(restated.select("day").distinct(), "day", "left_anti")
    marks = emptied.select(*[F.lit(None).cast(restated.schema[c].dataType).alias(c) for c in CHANGE_COLUMNS], "day")
    overwrite_partitions(rows.unionByName(marks), path, "day", ["station_id", "publish_time"])
    return corrections.select("action", *CHANGE_COLUMNS)


def backfill_status_changes(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Build the change log from the stream, then correct it by the landed feeds."""
    ensure_utc(spark)
    path = path or table_path(spark, source_dir, "status_change_log")
    streamed = shared(staged_status(spark, source_dir).select(*CHANGE_COLUMNS))
    write_change_log(station_status_changes(streamed), path)
    landed = status_feed_explode(read_table(spark, source_dir, "status_feeds")).select(*CHANGE_COLUMNS)
    return correct_change_log(spark, streamed.unionByName(landed), path)
