"""Table scans by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``folder``.

    A table is either ``{folder}/{name}.parquet`` or a folder of that name;
    Spark lists both the same way.  Filters and projections applied later are
    pushed into the scan.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
