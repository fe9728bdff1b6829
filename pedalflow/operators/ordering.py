"""Ordering within keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.session import ensure_checkpoint_dir


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rn") -> DataFrame:
    """Add the 1-based position of each row within its key, in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first in ``order``.

    Planned as ``row_number() == 1``, which Spark turns into a group limit on
    both sides of the shuffle: each map task forwards at most one row per key,
    so a key that holds a large share of the rows costs no more to shuffle
    than any other.
    """
    rn = "__first_rn"
    return number_rows(df, keys, order, rn).filter(F.col(rn) == 1).drop(rn)


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rn") -> DataFrame:
    """1-based position of each row in a total order, without moving all rows
    into one task.

    Rows are range-partitioned by the order; each partition numbers its rows
    locally and adds the number of rows in the partitions before it (a
    running sum over one count per partition).  The partitioning is
    checkpointed: planned twice, it could differ between rows and counts.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn("__pid", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("__local", F.row_number().over(Window.partitionBy("__pid").orderBy(*order)))
    counts = ranged.groupBy("__pid").agg(F.count("*").alias("__n"))
    offsets = counts.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
    )
    out = local.join(offsets, "__pid")
    return out.withColumn(name, (F.coalesce(F.col("__offset"), F.lit(0)) + F.col("__local")).cast("int")).drop(
        "__pid", "__local", "__offset"
    )
