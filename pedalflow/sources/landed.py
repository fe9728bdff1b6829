"""Scans of landed trip CSV files into the text rows that cleaning takes."""

from __future__ import annotations

import io
import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalflow.plans.trips import CANONICAL, LANDED_COLUMNS
from pedalflow.session import ship_with_tasks
from pedalflow.sources import archives
from pedalflow.sources.archives import BATCH_ROWS, canonical_rows, csv_records, header_map

FILE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LANDED_COLUMNS])
REJECTED_FILE_SCHEMA = "file_path string, missing_columns string"


def read_trip_csv(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str] = CANONICAL) -> DataFrame:
    """Headered trip CSV files as all-text rows in the landed-trips layout.

    ``columns`` is the files' header, in order.  Every header is checked
    against it (a file with its columns in another order fails the read
    instead of being misread), nothing is type-inferred, and malformed lines
    are kept with what could be read.  Canonical columns the files lack are
    NULL; ``source_file`` is each row's full file path.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "PERMISSIVE")
        .csv(paths if isinstance(paths, str) else list(paths))
    )
    cols = [F.col(c) if c in columns else F.lit(None).cast("string").alias(c) for c in CANONICAL]
    return rows.select(*cols, F.col("_metadata.file_path").alias("source_file")).select(*LANDED_COLUMNS)


def trip_file_rows(files: DataFrame) -> DataFrame:
    """Rows of whole CSV files (``file_path``, ``content``) in the landed-trips
    layout, each file read by its own header.

    Columns may come in any order, among others, or be missing where cleaning
    can do without them; a file that lacks another one gives no rows.
    """
    ship_with_tasks(archives)
    ship_with_tasks(sys.modules[__name__])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["file_path"], batch["content"], strict=True):
                if missing_columns(content):
                    continue
                rows = []
                for _, values in canonical_rows(csv_records(io.BytesIO(content))):
                    rows.append([*values, path])
                    if len(rows) == BATCH_ROWS:
                        yield pd.DataFrame(rows, columns=LANDED_COLUMNS)
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=LANDED_COLUMNS)

    return files.select("file_path", "content").repartition("file_path").mapInPandas(run, FILE_SCHEMA)


def missing_columns(content: bytes | None) -> list[str]:
    return header_map(next(csv_records(io.BytesIO(content or b"")), []))[1]


def rejected_trip_files(files: DataFrame) -> DataFrame:
    """Files whose header lacks a required column, with the columns they lack."""
    ship_with_tasks(archives)
    ship_with_tasks(sys.modules[__name__])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lacking = batch["content"].map(missing_columns)
            yield pd.DataFrame({"file_path": batch["file_path"], "missing_columns": lacking.map(",".join)})[lacking.map(bool)]

    return files.select("file_path", "content").mapInPandas(run, REJECTED_FILE_SCHEMA)
