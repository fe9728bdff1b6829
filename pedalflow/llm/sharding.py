"""Shards of nearly equal size by histogram sort.

Rows are ordered by the hash of their text, then by that of their id.  The
bytes below candidate boundaries are counted exactly over all partitions.
Around each boundary that is not yet close enough to its target the counts
are refined, twelve key bits at a time.  Once every boundary is settled, rows
are exchanged once.  Equal texts are neighbours, so they share a shard unless
a boundary has to cut through a large group of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.session import ensure_checkpoint_dir

# Each key has five digits of twelve bits; the text's come before the id's.
DIGIT_BITS = 12
DIGITS = 5
KEY_BITS = DIGITS * DIGIT_BITS
ROW_BYTES = 8
TOLERANCE = 0.005
ROWS_PER_BLOCK = 50_000


def key(value: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.coalesce(value.cast("string"), F.lit(""))), 64 - KEY_BITS)


def row_size(text: Column) -> Column:
    """UTF-8 bytes of the text plus a constant for the row."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("bigint")


@dataclass
class Boundary:
    """A cut before (``text_key``, ``id_key``).  While it is open, it lies
    within the keys that share its first ``depth`` digits, and ``below`` bytes
    are under them."""

    target: float
    text_key: int = 0
    id_key: int = 0
    depth: int = 0
    below: int = 0
    settled: bool = False

    def cell(self) -> tuple[int, int]:
        return self.text_key, self.id_key


def find_boundaries(keys: DataFrame, shards: int, tolerance: float) -> list[Boundary]:
    """Cuts between shards; ``keys`` has ``text_key``, ``id_key`` and ``size``."""
    total = keys.agg(F.sum("size")).first()[0] or 0
    cuts = [Boundary(total * (i + 1) / shards) for i in range(shards - 1)]
    slack = tolerance * total / shards
    for depth in range(2 * DIGITS):
        opened = {c.cell() for c in cuts if not c.settled}
        if not opened:
            break
        shift = KEY_BITS - DIGIT_BITS * (depth % DIGITS + 1)
        column = F.col("text_key" if depth < DIGITS else "id_key")
        digit = F.shiftright(column, shift).bitwiseAND((1 << DIGIT_BITS) - 1)
        before = F.shiftright(column, shift + DIGIT_BITS)
        # Only rows in the cells of open boundaries are counted again.
        inside = F.lit(False)
        for text_key, id_key in opened:
            own = before == ((text_key if depth < DIGITS else id_key) >> (shift + DIGIT_BITS))
            inside |= own & (F.col("text_key") == text_key) if depth >= DIGITS else own
        cell = [(before if depth < DIGITS else F.col("text_key")).alias("a"), (F.lit(0) if depth < DIGITS else before).alias("b")]
        counted = keys.filter(inside).groupBy(*cell, digit.alias("digit")).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        found: dict[tuple[int, int], list] = {}
        for row in counted.collect():  # at most 4096 rows for each boundary
            found.setdefault((row["a"], row["b"]), []).append((row["digit"], row["size"], row["n"]))
        for cut in cuts:
            if cut.settled:
                continue
            high = shift + DIGIT_BITS
            at = (cut.text_key >> high, 0) if depth < DIGITS else (cut.text_key, cut.id_key >> high)
            refine(cut, sorted(found.get(at, [])), depth, shift, slack)
    return cuts


def refine(cut: Boundary, cells: list[tuple[int, int, int]], depth: int, shift: int, slack: float) -> None:
    """Move a boundary to the digit in whose rows its target lies, and settle
    it if an end of that digit is close enough or nothing is left to cut."""
    for digit, size, rows in cells:
        if cut.below + size < cut.target:
            cut.below += size
            continue
        start, end = cut.target - cut.below, cut.below + size - cut.target
        last = rows == 1 or depth == 2 * DIGITS - 1
        after = end < start and (end <= slack or last)
        step = (digit + after) << shift
        if depth < DIGITS:
            cut.text_key += step
        else:
            cut.id_key += step
        cut.below += size * after
        cut.depth = depth + 1
        cut.settled = last or min(start, end) <= slack
        return
    cut.settled = True


def assign_shards(
    docs: DataFrame, shards: int, text_col: str = "text", id_col: str = "doc_id", tolerance: float = TOLERANCE
) -> DataFrame:
    """Add ``size``, ``shard`` (from 0) and ``slot``, the row's place in its
    shard, without gaps from 0.

    Shards differ from equal size by ``tolerance`` of a shard or by half of
    the row at a boundary.  A null text has no bytes.  Null ids count as empty
    ones.  Rows that repeat both text and id stay together.  Columns of
    ``docs`` with the name of a new one are replaced.  An empty table stays
    empty.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keyed = docs.drop("size", "shard", "slot").withColumns(
        {"__text_key": key(docs[text_col]), "__id_key": key(docs[id_col]), "size": row_size(docs[text_col])}
    )
    keys = keyed.select(F.col("__text_key").alias("text_key"), F.col("__id_key").alias("id_key"), "size").checkpoint()
    cuts = find_boundaries(keys, shards, tolerance)

    def number_below(text_key: Column, id_key: Column) -> Column:
        passed = [((text_key > c.text_key) | ((text_key == c.text_key) & (id_key >= c.id_key))).cast("int") for c in cuts]
        return sum(passed, F.lit(0))

    # Places are counted by blocks of a shard, so that no task numbers a whole one.
    blocks = keys.count() // (shards * ROWS_PER_BLOCK) + 1
    by_block = keys.groupBy(number_below(F.col("text_key"), F.col("id_key")).alias("__s"), (F.col("id_key") % blocks).alias("__b"))
    earlier = Window.partitionBy("__s").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_block.agg(F.count("*").alias("n")).select("__s", "__b", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__start"))
    placed = keyed.withColumns({"shard": number_below(F.col("__text_key"), F.col("__id_key")), "__block": F.col("__id_key") % blocks})
    order = Window.partitionBy("shard", "__block").orderBy("__text_key", "__id_key")
    placed = placed.withColumn("__place", F.row_number().over(order))
    placed = placed.join(starts, (F.col("shard") == F.col("__s")) & (F.col("__block") == F.col("__b")))
    return placed.withColumn("slot", F.col("__start") + F.col("__place") - 1).drop(
        "__text_key", "__id_key", "__block", "__place", "__s", "__b", "__start"
    )
