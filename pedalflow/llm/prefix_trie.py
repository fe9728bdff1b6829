"""The tree of turns that conversations begin with.

A conversation is a path from the root, one node per turn; conversations that
begin alike share nodes.  A node is known by the digest of all turns up to it,
from prefix sums that run over blocks of rows, so a conversation of any length
is spread over many tasks.

Conversations are grouped by blocks of ``BLOCK_TURNS`` turns first.  Where all
that come to a block go on alike, it stands for its turns as it is.  Only where
they part are its turns compared, once for each distinct block.

What a subtree holds is summed over its conversations instead of its nodes: a
conversation counts with the text that it shares with a smaller one.  So no
step walks the tree level by level.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.batches import stored
from pedalflow.llm.totals import with_totals_before
from pedalflow.session import ship_with_tasks

BLOCK_TURNS = 8
ROWS_PER_RUN = 1000
IDS_PER_PART = 5000
# Parents of more than this share of all nodes: at most 100 of them exist.
HOT_SHARE = 0.01
# Each sum has 30 bits a turn, which leaves room for 2^33 turns.
SUMS = ["s0", "s1", "s2", "s3"]


def node_id(place: Column, sums: list[Column]) -> Column:
    return F.struct(F.xxhash64(place, *sums).alias("x"), F.xxhash64(F.lit(1), place, *sums).alias("y"))


def turns_with_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Rows (``conv``, ``t``): each turn with its depth, its node and the one
    above it, its length and that of the turns before it.  Every conversation
    also gets the root, which has depth 0 and no text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").alias("conv"),
        F.coalesce(F.col("turn").cast("bigint"), F.lit(-(2**62))).alias("turn"),
        role.alias("role"),
        text.alias("text"),
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), role, text).alias("b"),
        F.char_length(text).cast("bigint").alias("size"),
    )
    rows = rows.withColumn("run", F.floor(F.col("turn") / ROWS_PER_RUN))
    rows = with_totals_before(rows, "conv", "run", [F.col("turn"), F.col("role"), F.col("text")], {"place": F.lit(1)})
    rows = stored(rows.select("conv", (F.col("place") + 1).alias("place"), "a", "b", "size"))
    rows = rows.withColumns({f"own_{s}": F.shiftrightunsigned(F.xxhash64(F.lit(i), "place", "a", "b"), 34) for i, s in enumerate(SUMS)})
    rows = rows.withColumn("run", F.floor(F.col("place") / ROWS_PER_RUN))
    rows = with_totals_before(rows, "conv", "run", [F.col("place")], {s: F.col(f"own_{s}") for s in SUMS} | {"chars": F.col("size")})
    turn = F.struct(
        F.col("place").cast("bigint").alias("depth"),
        node_id(F.col("place"), [F.col(s) + F.col(f"own_{s}") for s in SUMS]).alias("node"),
        node_id(F.col("place") - 1, [F.col(s) for s in SUMS]).alias("above"),
        "size",
        F.col("chars").cast("bigint").alias("chars"),
    )
    zero = F.lit(0).cast("bigint")
    above = F.struct(zero.alias("x"), zero.alias("y"))
    none = [zero for _ in SUMS]
    root = F.struct(zero.alias("depth"), node_id(F.lit(0).cast("bigint"), none).alias("node"), above.alias("above"), zero.alias("size"), zero.alias("chars"))
    ids = conversations.select(F.col("conv_id").alias("conv")).filter("conv IS NOT NULL").distinct()
    return rows.select("conv", turn.alias("t")).unionByName(ids.select("conv", root.alias("t")))


def by_turn(blocks: DataFrame, totals: dict[str, Column]) -> DataFrame:
    """Totals for each turn from those of distinct blocks (``turns``, ``alone``)."""
    each = blocks.select("*", F.explode("turns").alias("t"))
    parted = each.filter("NOT alone").groupBy("t").agg(*[total.alias(name) for name, total in totals.items()])
    return each.filter("alone").select("t", *totals).unionByName(parted).select("t.*", *totals)


def with_parents(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``.  Parents of very many nodes are few enough to be
    sent to all tasks; so no task gets all children of one node."""
    least = HOT_SHARE * nodes.count()
    parents = nodes.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    hot = F.broadcast(parents.filter(F.col("n_children") > least).drop("n_children"))
    rest = parents.filter(F.col("n_children") <= least).drop("n_children")
    return nodes.join(hot, "above").unionByName(nodes.join(hot, "above", "left_anti").join(rest, "above", "left"))


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 (``ends_sha256``) of the comma-joined ids (``conv``) that end at
    each ``node``, in ascending order.

    Ids are sorted and joined in parts; only the digest itself, which can't be
    split, reads the parts of a node one after another."""
    ship_with_tasks(sys.modules[__name__])
    parts = ends.groupBy("node", F.floor(F.col("conv") / IDS_PER_PART).alias("part"))
    parts = parts.agg(F.array_join(F.array_sort(F.collect_list("conv")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for x, y, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if (x, y) == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (x, y), hashlib.sha256(ids.encode())
            yield as_batch(done)
        if node:
            yield as_batch([(*node, digest.hexdigest())])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], ["x", "y", "ends_sha256"])

    ordered = parts.repartition("node").sortWithinPartitions("node", "part").select("node.x", "node.y", "ids")
    found = ordered.mapInArrow(run, "x bigint, y bigint, ends_sha256 string")
    return found.select(F.struct("x", "y").alias("node"), "ends_sha256")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree over ``turns`` (``conv_id``, ``turn``,
    ``role``, ``text``; other columns are ignored).

    ``conversations`` lists the ids (``conv_id``) that belong to the tree, for
    those without turns; without it they are the ids in ``turns``.

    A node is named by ``conv_id``, the smallest conversation that begins with
    its turns, and ``depth``, their number; ``parent_conv_id`` is the
    parent's.  ``n_convs`` conversations begin with these turns, ``n_children``
    nodes follow, and ``n_leaves`` nodes below it, or the node itself, have
    none.  ``saved_chars`` is what a shared copy of each turn saves in the
    subtree, in code points, and ``ends_sha256`` is the digest of the
    conversations that end here.

    A null turn comes first, null roles and texts are empty ones, rows that
    repeat a turn all count, ordered by role and text.  Rows without a
    conversation id belong to none and are left out.  Without conversations
    there are no nodes.
    """
    each = stored(turns_with_nodes(turns, turns if conversations is None else conversations))
    blocks = each.groupBy("conv", F.floor(F.col("t.depth") / BLOCK_TURNS).alias("block")).agg(F.array_sort(F.collect_list("t")).alias("turns"))
    blocks = stored(blocks.select("conv", F.element_at("turns", -1)["node"].alias("end"), "turns"))
    kinds = blocks.groupBy("end").agg(F.count("*").alias("n_convs"), F.min("conv").alias("conv_id"), F.any_value("turns").alias("turns"))
    kinds = kinds.withColumn("start", F.col("turns")[0]["above"])
    only = kinds.groupBy("start").agg(F.count("*").alias("n"), F.min("end").alias("end")).filter("n = 1").select("end", F.lit(True).alias("alone"))
    kinds = stored(kinds.join(only, "end", "left").withColumn("alone", F.coalesce("alone", F.lit(False))))

    nodes = stored(by_turn(kinds, {"n_convs": F.sum("n_convs"), "conv_id": F.min("conv_id")}))
    children = nodes.groupBy(F.col("above").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))

    # Of its own nodes, those that no smaller conversation has, the first tells what a conversation shares.
    own = nodes.groupBy(F.col("conv_id").alias("conv")).agg(F.min("chars").alias("shared"), F.max((F.col("n_children") == 0).cast("int")).alias("leaf"))
    ends = each.groupBy("conv").agg(F.max("t").alias("t")).select("conv", "t.node", (F.col("t.chars") + F.col("t.size")).alias("total"))
    ends = stored(ends.join(own, "conv", "left").select("conv", "node", F.coalesce("shared", "total").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf")))
    sums = blocks.select("conv", "end").join(ends, "conv").groupBy("end")
    sums = sums.agg(F.sum("shared").alias("shared"), F.sum("leaf").alias("n_leaves"), F.min("conv").alias("first"), F.min_by("shared", "conv").alias("first_shared"))
    totals = {"shared": F.sum("shared"), "n_leaves": F.sum("n_leaves"), "first_shared": F.min_by("first_shared", "first")}
    sums = by_turn(kinds.select("end", "turns", "alone").join(sums, "end"), totals).select("node", *totals)

    found = with_parents(nodes).join(sums, "node").join(end_digests(ends), "node", "left")
    return found.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        (F.col("shared") - F.col("first_shared") - (F.col("n_convs") - 1) * F.col("chars")).alias("saved_chars"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
