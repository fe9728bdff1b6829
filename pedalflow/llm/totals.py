"""Running sums over long ordered sequences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_totals_before(df: DataFrame, key: str, block: str, order: Sequence[Column], values: dict[str, Column]) -> DataFrame:
    """Add for each name the sum of its value over the earlier rows of ``key``.

    Sums run within each block, then over one row per block."""
    rows = Window.partitionBy(key, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    own = df.withColumns({name: F.coalesce(F.sum(v).over(rows), F.lit(0)) for name, v in values.items()})
    blocks = df.groupBy(F.col(key).alias("__k"), F.col(block).alias("__b")).agg(*[F.sum(v).alias(f"__{n}") for n, v in values.items()])
    earlier = Window.partitionBy("__k").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumns({f"__{n}": F.coalesce(F.sum(f"__{n}").over(earlier), F.lit(0)) for n in values})
    joined = own.join(blocks, own[key].eqNullSafe(F.col("__k")) & own[block].eqNullSafe(F.col("__b")))
    return joined.withColumns({n: F.col(n) + F.col(f"__{n}") for n in values}).drop("__k", "__b", *[f"__{n}" for n in values])
