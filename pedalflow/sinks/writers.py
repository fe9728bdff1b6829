"""Parquet writers.

Tables are plain Parquet folders.  Day-partitioned tables are laid out with one
folder per day and rows sorted within each file by the clustering columns, so
that filters on the day prune folders and filters on the clustering columns
skip row groups by their statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str) -> None:
    """Rebuild a table in full."""
    df.write.mode("overwrite").parquet(path)


def write_snapshot(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Truncate and load against a declared schema (names, order and types)."""
    df.to(schema).write.mode("overwrite").parquet(path)


def _partitioned_writer(df: DataFrame, partition: str, cluster: Sequence[str]):
    # Rebalance on the day: AQE splits a day larger than the advisory partition
    # size over several tasks and merges small days, so one busy day never
    # lands in a single task.  Each task writes one sorted file per day it holds.
    return (
        df.hint("rebalance", partition)
        .sortWithinPartitions(partition, *cluster)
        .write.partitionBy(partition)
    )


def write_partitioned(df: DataFrame, path: str, partition: str, cluster: Sequence[str] = ()) -> None:
    """Overwrite a whole table, partitioned by ``partition`` and clustered by ``cluster``."""
    _partitioned_writer(df, partition, cluster).mode("overwrite").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition: str, cluster: Sequence[str] = ()) -> None:
    """Replace only the partitions present in ``df`` and keep all others.

    Rerunning with the same input gives the same table.  An empty ``df``
    leaves the table unchanged.
    """
    (
        _partitioned_writer(df, partition, cluster)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(path)
    )


def read_back(spark: SparkSession, path: str, columns: Sequence[str], schema: StructType | None = None) -> DataFrame:
    """Read a written table with its columns in the declared order.

    Partition columns come back last from a partitioned folder; this puts them
    back where the table declares them.  With ``schema``, a partitioned table
    without rows, which has no files, can be read as well.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path).select(*columns)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model to SQL under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
