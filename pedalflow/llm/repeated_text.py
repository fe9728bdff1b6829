"""Remove passages that occur more than once, found by merging suffix orders.

A passage is a string of ``length`` bytes.  The work is spread over tasks by
the passages' content: the smallest hashed substring within a passage picks
its group, so equal passages meet, and neighbouring passages with the same
pick travel together as one piece of text.  Pieces of a group that are equal
travel once, with their number.

Within a task the pieces are dealt to shards.  Each shard gets its Burrows-
Wheeler transform.  The transforms are merged by refining their interleave: it
starts from the order by the first few bytes, and each round lengthens the
prefix that it is sorted by.  Shards are sorted already, so a round merges
runs and never sorts suffixes anew.  Rows that still share a block once the
prefix has ``length`` bytes are equal passages.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.llm.batches import add_columns, stored
from pedalflow.session import ship_with_tasks

LENGTH = 400
SHARD_BYTES = 250_000
MERGED_BYTES = 1_000_000
# Distinct pieces of one group that a task may have to hold at once.
GROUP_PIECES = 20_000
# The hashed substrings have this part of a passage's length.
SUBSTRING_SHARE = 4
# Bytes in the first order of an interleave; nine bits each fit a key.
FIRST = 7
FACTOR = 0x9E3779B97F4A7C15
LOW_BITS = np.uint64((1 << 28) - 1)


class RollingHash:
    """Hashes of all substrings of one length, from sums of powers modulo 2^64."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def __call__(self, raw: np.ndarray, size: int) -> np.ndarray:
        if len(self.powers) <= len(raw):
            self.powers, self.inverses = (
                np.cumprod(np.where(np.arange(2 * len(raw) + 1), np.uint64(f), np.uint64(1)), dtype=np.uint64)
                for f in (FACTOR, pow(FACTOR, -1, 1 << 64))
            )
        sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * self.powers[: len(raw)], out=sums[1:])
        hashes = (sums[size:] - sums[:-size]) * self.inverses[: len(raw) - size + 1]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        return hashes ^ hashes >> np.uint64(29)


def cut_pieces(raw: np.ndarray, length: int, rolling: RollingHash) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, start and number of passages of each piece of a text."""
    if len(raw) < length:
        return (np.zeros(0, dtype=np.int64),) * 3
    hashes = rolling(raw, size := max(2, length // SUBSTRING_SHARE))
    span, n = length - size + 1, len(raw) - length + 1
    # Positions in the low bits: of equal hashes the first counts.
    marked = (hashes & ~LOW_BITS) | np.arange(len(hashes), dtype=np.uint64)
    padded = np.full(-(-len(marked) // span) * span, np.iinfo(np.uint64).max)
    padded[: len(marked)] = marked
    blocks = padded.reshape(-1, span)
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    picked = (np.minimum(to_end[:n], from_start[span - 1 : span - 1 + n]) & LOW_BITS).astype(np.int64)
    starts = np.concatenate([[0], np.flatnonzero(np.diff(picked)) + 1])
    return hashes[picked[starts]].view(np.int64), starts, np.diff(np.append(starts, n))


def transform(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Burrows-Wheeler transform of a shard, with the position of each row's
    suffix and the key of its first bytes.

    Symbols are bytes plus one; 0 ends a piece and fills up what is missing.
    Rows are sorted by the first ``length`` symbols of their suffixes.
    """
    ends = np.cumsum([len(p) + 1 for p in pieces]) - 1
    sizes = np.diff(ends, prepend=-1)
    text = np.zeros(ends[-1] + 1 + FIRST, dtype=np.int64)
    text[: ends[-1]] = np.frombuffer(b"\x00".join(pieces), dtype=np.uint8)
    text[: ends[-1]] += 1
    text[ends] = 0
    n = ends[-1] + 1
    key = np.zeros(n, dtype=np.int64)
    for i in range(FIRST):
        key <<= 9
        key |= text[i : n + i]
    for i in range(1, FIRST):  # nothing of the next piece
        key[ends[sizes > i] - i] &= -1 << 9 * (FIRST - 1 - i)
    key[ends] = 0
    rows = np.argsort(key).astype(np.int32)
    block = block_starts(first_key := key[rows])
    rank = np.zeros(n + 1, dtype=np.int32)
    rank[rows] = block
    rank[ends] = 0
    left = np.repeat(ends, sizes).astype(np.int32) - np.arange(n, dtype=np.int32)
    open_rows, size, ways = np.flatnonzero(shared(block)), FIRST, 63 // int(n + 1).bit_length()
    while len(open_rows) and size < length:
        at = rows[open_rows]
        more = left[at]
        packed = rank[at].astype(np.int64)
        for i in range(1, ways):
            packed *= n + 1
            packed += np.where(more > i * size, rank[np.minimum(at + i * size, n)] + 1, 0)
        order = np.argsort(packed)
        at = at[order]
        rows[open_rows] = at
        block = open_rows[block_starts(packed[order])]
        rank[at] = block
        open_rows = open_rows[shared(block)]
        size *= ways
    return text[rows - 1], rows, first_key


def block_starts(keys: np.ndarray) -> np.ndarray:
    """For sorted keys, the first row with the same key."""
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return np.repeat(first, np.diff(first, append=len(keys)))


def shared(block: np.ndarray) -> np.ndarray:
    """Rows whose block has another row; blocks are contiguous."""
    same = block[1:] == block[:-1]
    return np.concatenate([[False], same]) | np.concatenate([same, [False]])


def merge(shards: list[tuple[np.ndarray, np.ndarray, np.ndarray]], length: int) -> np.ndarray:
    """Merge transforms; returns for each row of the shards, one shard after
    the other, the block of rows with the same first ``length`` bytes.

    The stable order of a transform's symbols leads from each row to that of
    the suffix one byte later, so no text is needed here.
    """
    offsets = np.cumsum([0, *(len(s[0]) for s in shards)])
    one = np.concatenate([np.argsort(s[0].astype(np.int16), kind="stable") + o for s, o in zip(shards, offsets)]).astype(np.int32)
    keys = np.concatenate([s[2] for s in shards])
    size = min(FIRST, length)
    keys >>= 9 * (FIRST - size)
    n = len(keys)
    steps = [(1, one)]
    while steps[-1][0] * 2 < size:
        steps.append((steps[-1][0] * 2, steps[-1][1][steps[-1][1]]))

    def later(rows: np.ndarray, bytes_later: int) -> np.ndarray:
        for distance, step in reversed(steps):
            while bytes_later >= distance:
                rows, bytes_later = step[rows], bytes_later - distance
        return rows

    order = np.argsort(keys, kind="stable")
    sorted_blocks = block_starts(keys[order])
    block = np.empty(n, dtype=np.int32)
    block[order] = sorted_blocks
    places = np.flatnonzero(shared(sorted_blocks))
    open_rows, ways = order[places].astype(np.int32), 63 // int(n).bit_length()
    while len(open_rows) and size < length:
        packed, at, done = block[open_rows].astype(np.int64), open_rows, 0
        for i in range(1, ways):
            start = min(i * size, length - size)
            at, done = later(at, start - done), start
            packed *= n
            packed += block[at]
        # Rows of a shard are in order already: a stable sort merges the runs.
        order = np.argsort(packed, kind="stable")
        open_rows = open_rows[order]
        blocks = block_starts(packed[order])
        block[open_rows] = places[blocks]
        still = shared(blocks)
        open_rows, places = open_rows[still], places[still]
        if size * ways < length:
            steps.append((size, later(np.arange(n, dtype=np.int32), size)))
        size *= ways
    return block


def repeats(pieces: list[bytes], copies: np.ndarray, length: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each piece the runs (start, end) of passages that occur elsewhere."""
    shards, firsts, held, total = [], [0], 0, 0
    for i, piece in enumerate(pieces):
        held += len(piece) + 1
        if held >= SHARD_BYTES or i + 1 == len(pieces):
            shards.append(transform(pieces[firsts[-1] : i + 1], length))
            firsts.append(i + 1)
            held = 0
    block = merge(shards, length)
    sizes = np.array([len(p) + 1 for p in pieces])
    begins = np.cumsum(sizes) - sizes
    position = np.empty(len(block), dtype=np.int64)
    for symbols, rows, _ in shards:
        position[total : total + len(rows)] = rows + total
        total += len(rows)
    of_position = np.empty_like(block)
    of_position[position] = block
    passages = np.maximum(sizes - length, 0)
    starts = np.repeat(begins - (np.cumsum(passages) - passages), passages) + np.arange(passages.sum())
    counted = np.bincount(of_position[starts], weights=np.repeat(copies, passages), minlength=len(block))
    again = np.zeros(len(block) + 1, dtype=np.int8)
    again[starts] = counted[of_position[starts]] > 1
    edges = np.flatnonzero(np.diff(again, prepend=0))
    first, last = edges[::2], edges[1::2]
    cut = np.searchsorted(first, np.append(begins, len(block)))
    return [(first[a:b] - at, last[a:b] - at) for a, b, at in zip(cut, cut[1:], begins)]


def text_key(column):
    """Two hashes that tell texts apart; equal texts are handled once."""
    return F.struct(F.xxhash64(column).alias("a"), F.xxhash64(column, F.lit(1)).alias("b"))


def find_pieces(texts: DataFrame, length: int) -> DataFrame:
    """(``grp``, ``digest``, ``start``, ``passages``) of all pieces of ``texts`` (``a``, ``b``, ``text``).

    Equal pieces of a batch are one row, with their number as ``copies``."""
    ship_with_tasks(sys.modules[__name__])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash()
        for batch in batches:
            a, b = (batch.column(i).to_numpy() for i in (0, 1))
            columns, held = [], 0
            for i, text in enumerate(batch.column(2)):
                text = text.as_py()
                groups, starts, passages = cut_pieces(np.frombuffer(text, dtype=np.uint8), length, rolling)
                ends = (starts + passages + length - 1).tolist()
                digests = b"".join(hashlib.blake2b(text[s:e], digest_size=8).digest() for s, e in zip(starts.tolist(), ends))
                n = len(starts)
                columns.append((np.full(n, a[i]), np.full(n, b[i]), groups, np.frombuffer(digests, dtype=np.int64), starts, passages))
                held += n
                if held > 200_000:
                    yield from distinct(columns)
                    columns, held = [], 0
            if columns:
                yield from distinct(columns)

    def distinct(columns) -> list[pa.RecordBatch]:
        found = pa.table([np.concatenate(c) for c in zip(*columns)], ["a", "b", "grp", "digest", "start", "passages"])
        at = ["a", "b", "start", "passages"]
        found = found.group_by(["grp", "digest"], use_threads=False).aggregate([*((c, "first") for c in at), ([], "count_all")])
        found = found.select(["grp", "digest", *(f"{c}_first" for c in at), "count_all"])
        return found.rename_columns(["grp", "digest", *at, "copies"]).to_batches()

    schema = "grp bigint, digest bigint, a bigint, b bigint, start bigint, passages bigint, copies bigint"
    return texts.select("a", "b", "text").mapInArrow(run, schema)


def repeated_passages(pieces: DataFrame, length: int) -> DataFrame:
    """Merge the pieces (``a``, ``b``, ``grp``, ``start``, ``copies``, ``piece``)
    of each group; returns the ``edges`` of the runs of repeated passages in
    each piece that occurs once, as places in its text (``a``, ``b``)."""
    ship_with_tasks(sys.modules[__name__])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def settle(rows) -> pa.RecordBatch:
            a, b, _, starts, copies, texts = zip(*rows)
            runs = repeats(list(texts), np.array(copies), length)
            found = [i for i, (first, _) in enumerate(runs) if copies[i] == 1 and len(first)]
            edges = pa.array([np.concatenate(runs[i]) + starts[i] for i in found], pa.list_(pa.int64()))
            columns = [pa.array([of[i] for i in found], pa.int64()) for of in (a, b)]
            return pa.RecordBatch.from_arrays([*columns, edges], ["a", "b", "edges"])

        rows, held = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if held >= MERGED_BYTES and row[2] != rows[-1][2]:  # groups arrive in order and stay whole
                    yield settle(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[5])
        if rows:
            yield settle(rows)

    ordered = pieces.select("a", "b", "grp", "start", "copies", "piece").repartition("grp").sortWithinPartitions("grp")
    return ordered.mapInArrow(run, "a bigint, b bigint, edges array<bigint>")


def slice_pieces(texts: DataFrame, pieces: DataFrame, length: int) -> DataFrame:
    """Add to each of ``pieces`` its bytes, from one copy of its text."""
    wanted = pieces.groupBy("a", "b").agg(F.collect_list(F.struct("grp", "copies", "start", "passages")).alias("wanted"))
    once = Window.partitionBy("a", "b").orderBy("a")
    one_copy = texts.withColumn("n", F.row_number().over(once)).filter("n = 1").drop("n")
    own = one_copy.join(wanted, ["a", "b"]).select("a", "b", "text", F.explode("wanted").alias("w")).select("a", "b", "text", "w.*")
    size = F.col("passages") + length - 1
    return own.withColumn("piece", F.substring("text", (F.col("start") + 1).cast("int"), size.cast("int"))).drop("text")


def find_single(docs: DataFrame, text_col: str = "text", length: int = LENGTH, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Where the passages that occur only once start in each distinct text.

    Returns ``a`` and ``b``, the text's key, and ``edges`` in ascending order:
    such passages start from the first edge up to the second (excluded), from
    the third up to the fourth, and so on.  Some of these runs may be empty.
    A text whose passages all occur more than once is left out.

    A piece that occurs more than once holds repeated passages only, so its
    copies need nothing from the merge, however many they are.
    """
    texts = docs.select(F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text")).filter(F.octet_length("text") >= length)
    texts = texts.select(text_key(F.col("text")).alias("k"), "text").select("k.*", "text")
    first = F.min(F.struct("a", "b", "start", "passages")).alias("at")
    # Dealt by group alone, pieces move once for both counts: copies of a piece, and kinds of a group.
    kinds = find_pieces(texts, length).repartition("grp").groupBy("grp", "digest").agg(F.sum("copies").alias("copies"), first)
    group = Window.partitionBy("grp")
    kinds = kinds.select("grp", "copies", "at.*", F.count("*").over(group).alias("kinds"), F.min("copies").over(group).alias("fewest"))
    # Equal passages of one piece would have two picks, so a piece alone in its group needs no merge either.
    merge_group = F.expr("fewest = 1 and kinds > 1")
    kinds = stored(kinds.select(*(F.when(merge_group, F.col(c)).alias(c) for c in ("grp", "kinds")), "copies", "a", "b", "start", "passages"))

    # Each run adds both its ends: a run within another takes its part out again.
    whole = F.array("start", F.col("start") + F.col("passages"))
    edges = kinds.filter("copies = 1").select("a", "b", whole.alias("edges"))
    merged = slice_pieces(texts, kinds.filter(F.col("kinds") <= group_pieces), length)
    edges = edges.unionByName(repeated_passages(merged, length))
    large = kinds.filter(F.col("kinds") > group_pieces)
    if not large.isEmpty():
        edges = edges.unionByName(large.filter("copies = 1").select("a", "b", whole.alias("edges")))
        edges = edges.unionByName(count_passages(slice_pieces(texts, large, length), length))
    edges = edges.select("a", "b", F.col("edges").cast("array<int>"))
    return edges.groupBy("a", "b").agg(F.array_sort(F.flatten(F.collect_list("edges"))).alias("edges"))


def count_passages(pieces: DataFrame, length: int) -> DataFrame:
    """Passages that occur once, of groups too large for one task, as ``edges``.

    Each passage is a row here, counted by its digest."""
    each = pieces.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("passages").cast("int") - 1)))
    passage = F.substring("piece", F.col("i") + 1, F.lit(length))
    each = each.select("a", "b", (F.col("start") + F.col("i")).alias("s"), "copies", text_key(passage).alias("passage"))
    once = each.groupBy("passage").agg(F.sum("copies").alias("n"), F.min(F.struct("a", "b", "s")).alias("at")).filter("n = 1")
    return once.select("at.a", "at.b", F.array("at.s", F.col("at.s") + 1).alias("edges"))


def remove_repeats(
    docs: DataFrame, text_col: str = "text", length: int = LENGTH, group_pieces: int = GROUP_PIECES, as_text: bool = False
) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes of
    the text outside repeated passages.

    Every byte that lies in a string of ``length`` bytes which also starts
    elsewhere, in the same text or another, is removed, in all places.
    Passages may overlap.  A null text counts as empty; texts shorter than
    ``length`` stay whole.  Repeated rows are copies like any other.  With
    ``as_text``, ``kept`` is a string, without the characters that lost a part.
    """
    found = find_single(docs, text_col, length, group_pieces)
    raw = F.coalesce(docs[text_col].cast("binary"), F.lit(b""))
    keyed = docs.withColumn("__key", text_key(raw))
    found = found.select(F.struct("a", "b").alias("__found"), F.col("edges").alias("__edges"))
    joined = keyed.join(found, keyed["__key"] == found["__found"], "left")
    # The bytes are made after the join, so that it moves each text once.
    value = F.struct(raw.alias("text"), F.col("__edges").alias("edges"))

    def prepare():
        def cut(text, edges):
            kept, spans, at, removed = [], 0, 0, 0
            # Between the runs of single passages all passages repeat.
            bounds = [0, *(edges or ()), max(0, len(text) - length + 1)]
            for first, last in zip(bounds[::2], bounds[1::2]):
                if first == last:
                    continue
                if first > at or not spans:
                    spans += 1
                    kept.append(text[at:first])
                    at = first
                end = last + length - 1
                removed += end - at
                at = end
            left = b"".join([*kept, text[at:]])
            return len(text), removed, spans, left.decode(errors="ignore") if as_text else left

        return lambda values: list(zip(*(cut(v["text"], v["edges"]) for v in values))) or [[]] * 4

    out = joined.withColumn("__cut", value).drop("__key", "__found", "__edges")
    schema = f"n_bytes bigint, n_removed bigint, n_spans bigint, kept {'string' if as_text else 'binary'}"
    return add_columns(out, "__cut", schema, prepare, __name__, keep_source=False)
