"""Bounded samples of labelled rows, for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Labels are counted in this many bits of the hash.
CELL_BITS = 12


def remainder(id_col: str, parts: int):
    """crc32 of the id as text, modulo ``parts``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % parts


def sample_ids(labelled: DataFrame, id_col: str, label_col: str, rows: int) -> DataFrame:
    """At most ``rows`` ids with their labels, in equal parts for each label.

    Ids are taken in the order of their hash, so the choice does not depend
    on how rows are spread over partitions.  ``label_rows`` says how many
    rows carry the label altogether.  Null ids and labels are left out.
    """
    known = labelled.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    known = known.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.xxhash64(id_col).alias("hash"))
    known = known.withColumn("cell", F.shiftright("hash", 64 - CELL_BITS))
    # Rows are counted by cells of the hash, and only the first cells are ranked.
    earlier = Window.partitionBy("label").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = known.groupBy("label", "cell").agg(F.count("*").alias("n")).withColumns(
        {"before": F.coalesce(F.sum("n").over(earlier), F.lit(0)), "label_rows": F.sum("n").over(Window.partitionBy("label"))}
    )
    each = max(1, rows // max(1, known.select("label").distinct().count()))
    order = Window.partitionBy("label").orderBy("hash", "id")
    first = known.join(cells.filter(F.col("before") < each), ["label", "cell"]).withColumn("place", F.row_number().over(order))
    return first.filter(F.col("place") <= each).select("id", "label", "label_rows")
