"""Feed station information: truncate-load, staging, history and coverage.

Station-information responses are JSON documents ``{last_updated, ttl,
version, data: {stations: [...]}}``.  A response is usable when it parses and
``data.stations`` is an array.  Each load replaces the whole table, so the
table holds the latest usable response.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalflow.functions import classify_city, safe_long
from pedalflow.operators.changes import any_changed
from pedalflow.operators.ordering import global_row_number
from pedalflow.session import ensure_utc, table_path
from pedalflow.sinks import materialize_view, read_back, write_snapshot
from pedalflow.sources import read_table

log = logging.getLogger(__name__)

RAW_STATION_INFO_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("capacity", T.LongType()),
        T.StructField("region_id", T.StringType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)
RAW_STATION_INFO_COLUMNS = [f.name for f in RAW_STATION_INFO_SCHEMA.fields]
STAGE_STATION_INFO_COLUMNS = ["station_id", "name", "lat", "lon", "capacity", "region_id", "city", "ingest_ts"]
ATTRIBUTES = ["name", "lat", "lon", "capacity", "region_id"]
HISTORY_COLUMNS = ["station_id", *ATTRIBUTES, "valid_from", "valid_to", "is_current"]
COVERAGE_COLUMNS = ["station_id", "in_status", "in_info", "snapshots", "info_rows"]

_STATIONS_SCHEMA = T.StructType(
    [
        T.StructField(
            "data",
            T.StructType(
                [
                    T.StructField(
                        "stations",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("station_id", T.StringType()),
                                    T.StructField("name", T.StringType()),
                                    T.StructField("lat", T.DoubleType()),
                                    T.StructField("lon", T.DoubleType()),
                                    T.StructField("capacity", T.StringType()),
                                    T.StructField("region_id", T.StringType()),
                                ]
                            )
                        ),
                    )
                ]
            ),
        )
    ]
)


def has_station_array(body: Column) -> Column:
    """True when the body is valid JSON whose ``data.stations`` is an array."""
    kind = F.schema_of_variant(F.variant_get(F.try_parse_json(body), "$.data.stations", "variant"))
    return F.coalesce(kind.startswith("ARRAY"), F.lit(False))


def flatten_stations(responses: DataFrame) -> DataFrame:
    """One row per ``data.stations`` element of usable responses.

    Columns: the six station fields, ``ingest_ts`` (the response's fetch
    time) and ``pos`` (the element's position).  Unknown keys are dropped.
    """
    usable = responses.filter(has_station_array(F.col("body")))
    exploded = usable.select(
        F.col("fetched_at").alias("ingest_ts"),
        F.posexplode(F.from_json("body", _STATIONS_SCHEMA)["data"]["stations"]).alias("pos", "s"),
    )
    return exploded.select(
        F.col("s.station_id").alias("station_id"),
        F.col("s.name").alias("name"),
        F.col("s.lat").alias("lat"),
        F.col("s.lon").alias("lon"),
        safe_long(F.col("s.capacity")).alias("capacity"),
        F.col("s.region_id").alias("region_id"),
        "ingest_ts",
        "pos",
    )


def failed_loads(responses: DataFrame) -> DataFrame:
    """Responses whose load fails: unparseable or without a stations array."""
    return responses.filter(~has_station_array(F.col("body"))).select("fetched_at", "body")


def load_station_info(responses: DataFrame) -> DataFrame:
    """Raw station table after loading every response in fetch order.

    Each usable response replaces the table and unusable ones leave it as it
    was, so the result is the latest usable response.  Its fetch time is found
    by an aggregate (a scalar subquery), not by collecting rows.
    """
    usable = responses.filter(has_station_array(F.col("body")))
    latest = usable.select(F.max("fetched_at")).scalar()
    return flatten_stations(responses.filter(F.col("fetched_at") == latest)).select(*RAW_STATION_INFO_COLUMNS)


def stage_station_info(raw: DataFrame) -> DataFrame:
    """Feed stations with a city from coordinates; repeated ids stay."""
    return raw.select(
        "station_id", "name", "lat", "lon", "capacity", "region_id",
        classify_city(F.col("lat"), F.col("lon")).alias("city"),
        "ingest_ts",
    )


def station_info_history(responses: DataFrame) -> DataFrame:
    """Versions of feed stations across usable information responses.

    A version starts at the first response listing a station, when any
    attribute differs (NULL-safely) from its previous listing, and when the
    station comes back after a response that did not list it.  It ends at
    the next usable response that changes it or no longer lists it.

    Usable responses are numbered in fetch order with a distributed row
    number, and each is paired with the next one by a join on that number.
    """
    usable = responses.filter(has_station_array(F.col("body"))).select("fetched_at").distinct()
    numbered = global_row_number(usable, [F.col("fetched_at").asc()], "seq")
    following = numbered.select((F.col("seq") - 1).alias("seq"), F.col("fetched_at").alias("next_fetched_at"))
    seq = numbered.join(following, "seq", "left")
    listed = flatten_stations(responses).filter(F.col("station_id").isNotNull())
    first_listing = listed.groupBy("station_id", F.col("ingest_ts").alias("fetched_at")).agg(
        F.min_by(F.struct(*ATTRIBUTES), F.col("pos")).alias("a")
    )
    rows = first_listing.join(seq, "fetched_at").select("station_id", "fetched_at", "seq", "next_fetched_at", "a.*")
    w = Window.partitionBy("station_id").orderBy("fetched_at")
    prev_seq = F.lag("seq").over(w)
    starts = prev_seq.isNull() | (prev_seq != F.col("seq") - 1) | any_changed(
        [F.col(c) for c in ATTRIBUTES], [F.lag(c).over(w) for c in ATTRIBUTES]
    )
    runs = rows.withColumn("__start", starts.cast("int")).withColumn(
        "__run", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    versions = runs.groupBy("station_id", "__run").agg(
        F.min_by(F.struct(*ATTRIBUTES), F.col("fetched_at")).alias("a"),
        F.min("fetched_at").alias("valid_from"),
        F.max_by("next_fetched_at", F.col("fetched_at")).alias("valid_to"),
    )
    return versions.select(
        "station_id", "a.*", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


def feed_station_coverage(status: DataFrame, info: DataFrame) -> DataFrame:
    """Reconcile feed station ids between the status stream and the
    information table: which side lists each id and how often."""
    s = status.filter(F.col("station_id").isNotNull()).groupBy("station_id").agg(F.count("*").alias("snapshots"))
    i = info.filter(F.col("station_id").isNotNull()).groupBy("station_id").agg(F.count("*").alias("info_rows"))
    both = s.join(i, "station_id", "full_outer")
    return both.select(
        "station_id",
        F.col("snapshots").isNotNull().alias("in_status"),
        F.col("info_rows").isNotNull().alias("in_info"),
        F.coalesce("snapshots", F.lit(0)).cast("bigint").alias("snapshots"),
        F.coalesce("info_rows", F.lit(0)).cast("bigint").alias("info_rows"),
    )


# --------------------------------------------------------------------------
# Jobs over an input folder
# --------------------------------------------------------------------------


def info_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "info_feeds")


def load_station_info_table(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Truncate-load the raw station table from the latest usable response.

    Failed loads (responses without a stations array) are written to a
    report table beside it and logged as errors.
    """
    ensure_utc(spark)
    path = path or table_path(spark, source_dir, "station_info")
    responses = info_feeds(spark, source_dir)
    failures = failed_loads(responses)
    failures.write.mode("overwrite").parquet(path + "_failed_loads")
    failed = spark.read.parquet(path + "_failed_loads").select("fetched_at")
    for row in failed.orderBy("fetched_at").toLocalIterator():
        log.error("station information response fetched at %s has no data.stations array", row.fetched_at)
    write_snapshot(load_station_info(responses), path, RAW_STATION_INFO_SCHEMA)
    return read_back(spark, path, RAW_STATION_INFO_COLUMNS)


def stage_station_info_view(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    staged = stage_station_info(load_station_info(info_feeds(spark, source_dir)))
    return materialize_view(staged, "stage_station_info")


def station_info_history_table(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Rebuild the station history from every information response."""
    ensure_utc(spark)
    path = path or table_path(spark, source_dir, "station_info_history")
    station_info_history(info_feeds(spark, source_dir)).write.mode("overwrite").parquet(path)
    return read_back(spark, path, HISTORY_COLUMNS)


def station_info_failed_loads_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station-information responses whose load fails (no stations array)."""
    ensure_utc(spark)
    return failed_loads(info_feeds(spark, source_dir))
