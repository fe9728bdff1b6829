"""Streaming trip cleaning and hourly counts over landed trip files.

Valid landed rows (required values present, one minute to one day long) feed
a streaming aggregation keyed by ride id whose state holds each ride's
current survivor, chosen by the same order as the batch cleaning (earliest
start, then end, then the other columns ascending with NULLs last).  A copy
landing in any later batch can replace the survivor.

Each micro-batch's changed rides are merged into a trips log (one partition
per batch, replaced if the batch is retried) and their events move in the
hourly table: the old survivor's departure and arrival are taken out, the new
one's put in.  Every read of earlier state inside a batch is limited to
earlier batches, so a retried batch computes and writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalflow.functions import hour_bucket
from pedalflow.plans.trips import (
    CANONICAL,
    LANDED_COLUMNS,
    SCOPE_END,
    SCOPE_START,
    in_scope,
    parse_landed,
)
from pedalflow.sinks import write_partitioned
from pedalflow.session import path_exists
from pedalflow.streaming.tables import BATCH_COL, landed_file_stream, latest_per_key, read_upserted

LANDED_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LANDED_COLUMNS])
STREAM_TRIP_COLUMNS = [
    "ride_id",
    "started_at",
    "ended_at",
    "start_station_id",
    "end_station_id",
    "city",
    "trip_duration_sec",
    "start_date",
]
LOG_COLUMNS = [*CANONICAL, "city", "trip_duration_sec", "start_date", "in_scope", "ingest_ts"]
HOURLY_STREAM_COLUMNS = [
    "city",
    "station_id",
    "activity_hour",
    "departures",
    "arrivals",
    "member_departures",
    "casual_departures",
]
COUNT_COLUMNS = HOURLY_STREAM_COLUMNS[3:]


def survivor_key() -> list:
    """Fields of a struct whose minimum is the surviving copy of a ride.

    Struct comparison puts NULL fields first, so each nullable column is
    preceded by its NULL flag to sort NULLs last.
    """
    rest = [c for c in CANONICAL if c not in ("ride_id", "started_at", "ended_at")] + ["city"]
    fields = [F.col("started_at").alias("k0"), F.col("ended_at").alias("k1")]
    for i, c in enumerate(rest):
        fields.append(F.col(c).isNull().alias(f"n{i}"))
        fields.append(F.col(c).alias(c))
    fields.append(F.col("source_file").alias("source_file"))
    fields.append(F.col("trip_duration_sec").alias("trip_duration_sec"))
    return fields


def survivor_updates(landed: DataFrame) -> DataFrame:
    """Streaming aggregate: each ride's current surviving copy."""
    typed = parse_landed(landed).filter(~F.col("missing_field") & ~F.col("bad_duration"))
    best = typed.groupBy("ride_id").agg(F.min(F.struct(*survivor_key())).alias("s"))
    return best.select(
        "ride_id",
        F.col("s.k0").alias("started_at"),
        F.col("s.k1").alias("ended_at"),
        *[F.col(f"s.{c}").alias(c) for c in CANONICAL if c not in ("ride_id", "started_at", "ended_at")],
        F.col("s.city").alias("city"),
        F.col("s.trip_duration_sec").alias("trip_duration_sec"),
    )


def rejected_rows(landed: DataFrame) -> DataFrame:
    """Landed rows that fail a row rule, with the first rule they fail."""
    typed = parse_landed(landed, keep_raw=True)
    bad = typed.filter(F.col("missing_field") | F.col("bad_duration"))
    reason = F.when(F.col("missing_field"), F.lit("missing_field")).otherwise(F.lit("duration"))
    return bad.select("raw.*", reason.alias("reason"))


def _events(trips: DataFrame, sign: int) -> DataFrame:
    """Signed departure and arrival counts of in-scope trips."""
    member = F.col("member_casual") == F.lit("member")
    dep = F.struct(
        F.col("start_station_id").alias("station_id"),
        hour_bucket(F.col("started_at")).alias("activity_hour"),
        F.lit(sign).alias("departures"),
        F.lit(0).alias("arrivals"),
        F.when(member, sign).otherwise(0).alias("member_departures"),
        F.when(F.col("member_casual").isNotNull() & ~member, sign).otherwise(0).alias("casual_departures"),
    )
    arr = F.struct(
        F.col("end_station_id").alias("station_id"),
        hour_bucket(F.col("ended_at")).alias("activity_hour"),
        F.lit(0).alias("departures"),
        F.lit(sign).alias("arrivals"),
        F.lit(0).alias("member_departures"),
        F.lit(0).alias("casual_departures"),
    )
    return trips.filter("in_scope").select("city", F.inline(F.array(dep, arr)))


class TripStreamSink:
    """``foreachBatch`` sink maintaining the trips log and the hourly table."""

    def __init__(self, trips_log: str, hourly_log: str, scope=(SCOPE_START, SCOPE_END)):
        self.trips_log = trips_log
        self.hourly_log = hourly_log
        self.scope = scope

    def _earlier(self, spark: SparkSession, path: str, keys, columns, batch_id: int, touched: DataFrame):
        """Current rows of the keys in ``touched`` as of the earlier batches.

        The log is first cut to those keys (a semi-join, broadcast when the
        batch's keys are few), so a batch costs in proportion to what it
        touches rather than to the whole history.
        """
        if not path_exists(spark, path):
            return None
        earlier = spark.read.parquet(path).filter(F.col(BATCH_COL) < batch_id)
        return latest_per_key(earlier.join(touched, list(keys), "left_semi"), keys, columns)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        new = (
            batch.withColumn("start_date", F.to_date("started_at"))
            .withColumn("in_scope", in_scope(F.col("start_date"), self.scope))
            .withColumn("ingest_ts", F.current_timestamp())
            .select(*LOG_COLUMNS)
        )
        old = self._earlier(spark, self.trips_log, ["ride_id"], LOG_COLUMNS, batch_id, new.select("ride_id"))
        deltas = _events(new, 1)
        if old is not None:
            deltas = deltas.unionByName(_events(old, -1))
        change = deltas.groupBy("city", "station_id", "activity_hour").agg(
            *[F.sum(c).alias(c) for c in COUNT_COLUMNS]
        )
        keys = ["city", "station_id", "activity_hour"]
        prev_hourly = self._earlier(spark, self.hourly_log, keys, HOURLY_STREAM_COLUMNS, batch_id, change.select(*keys))
        if prev_hourly is not None:
            both = prev_hourly.unionByName(change)
            change = both.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])
        for df, path in ((new, self.trips_log), (change, self.hourly_log)):
            (
                df.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(BATCH_COL)
                .parquet(path)
            )
        batch.unpersist()


def run_trip_streams(
    spark: SparkSession, landed_path: str, root: str, max_files_per_trigger: int | None = None
) -> None:
    """Run the trip stream over the landed files until they are all read."""
    landed = landed_file_stream(spark, LANDED_SCHEMA, landed_path, max_files_per_trigger)
    sink = TripStreamSink(f"{root}/trips_log", f"{root}/hourly_log")
    main = (
        survivor_updates(landed)
        .writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", f"{root}/checkpoint/trips")
        .trigger(availableNow=True)
        .start()
    )
    quarantine = (
        rejected_rows(landed)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/checkpoint/quarantine")
        .trigger(availableNow=True)
        .start(f"{root}/quarantine")
    )
    main.awaitTermination()
    quarantine.awaitTermination()


def current_trips(spark: SparkSession, root: str) -> DataFrame:
    trips = read_upserted(spark, f"{root}/trips_log", ["ride_id"], LOG_COLUMNS)
    return trips.filter("in_scope").select(*STREAM_TRIP_COLUMNS)


def current_hourly(spark: SparkSession, root: str) -> DataFrame:
    hourly = read_upserted(spark, f"{root}/hourly_log", ["city", "station_id", "activity_hour"], HOURLY_STREAM_COLUMNS)
    return hourly.filter((F.col("departures") > 0) | (F.col("arrivals") > 0))


def run_clean_trips(spark: SparkSession, landed_path: str, table_path: str, checkpoint: str) -> DataFrame:
    """Run the trip stream, then lay the current trips out by start day."""
    run_trip_streams(spark, landed_path, checkpoint)
    write_partitioned(current_trips(spark, checkpoint), table_path, "start_date", ["start_station_id"])
    return spark.read.parquet(table_path).select(*STREAM_TRIP_COLUMNS)


def run_trips_hourly(spark: SparkSession, landed_path: str, table_path: str, checkpoint: str) -> DataFrame:
    run_trip_streams(spark, landed_path, checkpoint)
    return current_hourly(spark, checkpoint)
