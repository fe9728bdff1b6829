"""The trip-flow graph of trip stations: connected groups and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.operators.graph import connected_components, pagerank
from pedalflow.operators.ordering import global_row_number
from pedalflow.plans.trips import DEFAULT_INGEST_TS, clean_trips, landed_trips
from pedalflow.session import ensure_checkpoint_dir, ensure_utc

DAMPING = 0.85
TOLERANCE = 1e-10


def station_nodes(trips: DataFrame) -> DataFrame:
    """Every station id that starts or ends a trip."""
    return (
        trips.select(F.inline(F.array(F.struct(F.col("start_station_id").alias("id")), F.struct(F.col("end_station_id").alias("id")))))
        .distinct()
    )


def trip_edges(trips: DataFrame) -> DataFrame:
    """Directed edges weighted by trip counts, round trips included."""
    return trips.groupBy(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst")).agg(
        F.count("*").cast("double").alias("weight")
    )


def station_connected_components(trips: DataFrame) -> DataFrame:
    """Stations linked by any trip, ignoring direction: each station's
    component is the smallest station id in it (text order)."""
    labels = connected_components(station_nodes(trips), trip_edges(trips))
    sizes = labels.groupBy("label").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("station_id"), F.col("label").alias("component"), "component_size"
    )


def station_pagerank(trips: DataFrame) -> DataFrame:
    """PageRank of trip stations over trip counts, with rank 1 the largest
    (ties by station id)."""
    ranks = pagerank(station_nodes(trips), trip_edges(trips), DAMPING, TOLERANCE)
    ordered = global_row_number(ranks, [F.col("rank").desc(), F.col("id").asc()], "position")
    return ordered.select(F.col("id").alias("station_id"), F.col("rank").alias("pagerank"), F.col("position").alias("rank"))


def _clean(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    ensure_checkpoint_dir(spark)
    return clean_trips(landed_trips(spark, source_dir), DEFAULT_INGEST_TS)


def station_connected_components_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return station_connected_components(_clean(spark, source_dir))


def station_pagerank_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return station_pagerank(_clean(spark, source_dir))
