"""Add columns computed from one text column, batch by batch, where the rows lie."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from pedalflow.session import ensure_checkpoint_dir, ship_with_tasks

# Rows that are held as Python objects at once, and their bytes unless one row has more.
ROWS_AT_ONCE = 1000
BYTES_AT_ONCE = 8_000_000
Convert = Callable[[list], Sequence]


def small_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Halves of ``batch``, and halves of these, until each is small enough."""
    if batch.num_rows > 1 and (batch.num_rows > ROWS_AT_ONCE or batch.nbytes > BYTES_AT_ONCE):
        half = batch.num_rows // 2
        yield from small_parts(batch.slice(0, half))
        yield from small_parts(batch.slice(half))
    elif batch.num_rows:
        yield batch


def add_columns(
    df: DataFrame, source: str, schema: str, prepare: Callable[[], Convert], module: str, keep_source: bool = True
) -> DataFrame:
    """Add the columns of ``schema`` (DDL), made from column ``source``.

    ``prepare`` runs once in each task and returns the function that turns
    the list of values of a batch into one list or Arrow array per new
    column.  ``module`` names the module whose code the tasks need.  Columns
    of ``df`` that have the name of a new one are replaced, and the source
    goes unless ``keep_source``.
    """
    ship_with_tasks(sys.modules[__name__])
    ship_with_tasks(sys.modules[module])
    new = StructType.fromDDL(schema)
    gone = {n.lower() for n in new.names} | (set() if keep_source else {source.lower()})
    kept = df.select(df[source].alias("__value"), *[df[c] for c in df.columns if c.lower() not in gone])
    kinds = [KINDS[f.dataType.simpleString()] for f in new.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = prepare()
        for batch in (part for batch in batches for part in small_parts(batch)):
            made = convert(batch.column(0).to_pylist())
            made = [c if isinstance(c, pa.Array) else pa.array(c, kind) for c, kind in zip(made, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *made], [*batch.schema.names[1:], *new.names])

    return kept.mapInArrow(run, StructType(kept.schema.fields[1:] + new.fields))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to this session's checkpoint folder.

    Like ``checkpoint()``, but compressed, and later reads skip columns."""
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


KINDS = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<bigint>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}
