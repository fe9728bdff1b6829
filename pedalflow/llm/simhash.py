"""Near-duplicate groups by SimHash fingerprints and Golay-code keys.

A 64-bit fingerprint has three segments of at most 23 bits.  The binary Golay
code is perfect: every 23-bit word lies within three bits of exactly one of
its 4096 codewords.  If two fingerprints differ in at most three bits, then at
least two of their segments differ in at most one bit each.  So one side is
filed under the codewords of its own segments, by pairs of segments, and the
other side looks under the codewords of all words within one bit of its
segments: every link has a key in common.  The join then counts the bits.

Equal texts share one fingerprint, so a large group of copies is one row here.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.batches import add_columns, stored
from pedalflow.session import ensure_checkpoint_dir, ship_with_tasks

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
SEGMENTS = ((0, 23), (23, 23), (46, 18))
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
HASHES_AT_ONCE = 100_000


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bit i is set if it is set in over half of the shingles' hashes.

    Words are split at white space and ASCII letters lower-cased; a text of
    fewer words is one shingle, and a text without words has fingerprint 0."""
    import xxhash

    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64) + 1)
    starts = [0, *ends[:-1].tolist()]
    ends = (ends - 1).tolist()[min(shingle_words, len(words)) - 1 :]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, len(ends), HASHES_AT_ONCE):
        part = zip(starts[at : at + HASHES_AT_ONCE], ends[at : at + HASHES_AT_ONCE])
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in part], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<i8")[0])


def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """The syndrome of each single bit, and for each of the 2048 syndromes the
    one error of at most three bits that has it."""
    syndromes = []
    for bit in range(23):
        rest = 1 << bit
        for high in range(22, 10, -1):
            if rest >> high & 1:
                rest ^= GENERATOR << (high - 11)
        syndromes.append(rest)
    errors = np.zeros(2048, dtype=np.int64)
    for weight in (1, 2, 3):
        for bits in combinations(range(23), weight):
            syndrome = 0
            for bit in bits:
                syndrome ^= syndromes[bit]
            errors[syndrome] = sum(1 << bit for bit in bits)
    return np.array(syndromes, dtype=np.int64), errors


def near_codewords(words: np.ndarray) -> np.ndarray:
    """For each 23-bit word the numbers of the codewords that it and its 23
    neighbours belong to: the own one first, then up to five more, or -1."""
    syndromes, errors = golay_tables()
    own = np.zeros(len(words), dtype=np.int64)
    for bit, syndrome in enumerate(syndromes):
        own ^= (words >> bit & 1) * syndrome
    flips = np.array([0, *(1 << bit for bit in range(23))])
    codes = (words[:, None] ^ flips ^ errors[own[:, None] ^ np.array([0, *syndromes])]) >> 11
    first = codes[:, 0]
    codes = np.sort(np.where(codes == first[:, None], -1, codes), axis=1)
    fresh = np.diff(codes, axis=1, prepend=-1) != 0
    out = np.full((len(words), 6), -1, dtype=np.int64)
    out[:, 0] = first
    rows, columns = np.nonzero(fresh)
    out[rows, fresh.cumsum(axis=1)[rows, columns]] = codes[rows, columns]
    return out


def keys(prints: np.ndarray, near: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows (number of the fingerprint, key); with ``near`` for all words
    within one bit of the segments, else for the segments themselves."""
    codes = [near_codewords((prints.astype("<u8") >> np.uint64(a) & np.uint64((1 << n) - 1)).astype(np.int64)) for a, n in SEGMENTS]
    codes = codes if near else [c[:, :1] for c in codes]
    rows, made = [], []
    for pair, (a, b) in enumerate(combinations(codes, 2)):
        both = np.where((a[:, :, None] >= 0) & (b[:, None, :] >= 0), (pair << 24) + (a[:, :, None] << 12) + b[:, None, :], -1)
        row, *_ = found = np.nonzero(both >= 0)
        rows.append(row)
        made.append(both[found])
    return np.concatenate(rows), np.concatenate(made)


def with_keys(prints: DataFrame, near: bool) -> DataFrame:
    ship_with_tasks(sys.modules[__name__])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(values), 2000):
                row, key = keys(values[at : at + 2000], near)
                yield pa.RecordBatch.from_arrays([pa.array(key.astype(np.int32)), pa.array(values[at + row])], ["key", "fp"])

    return prints.select("fp").mapInArrow(run, "key int, fp bigint")


def close_pairs(prints: DataFrame) -> DataFrame:
    """Pairs (``src`` < ``dst``) of distinct fingerprints ``fp`` that differ in
    at most ``MAX_BITS`` bits."""
    filed = with_keys(prints, near=False).withColumnRenamed("fp", "dst")
    looking = with_keys(prints, near=True).withColumnRenamed("fp", "src")
    close = (F.col("src") < F.col("dst")) & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= MAX_BITS)
    return looking.join(filed, (looking["key"] == filed["key"]) & close).select("src", "dst").distinct()


def connect(links: DataFrame) -> DataFrame:
    """The smallest node (``root``) that each ``node`` of ``links`` is connected to.

    Rounds replace links by links to the smallest neighbour, first for larger
    neighbours and then for smaller ones, until only stars are left.  Their
    number grows with the logarithm of a chain's length, and links get fewer
    from round to round.
    """
    def to_smallest(links: DataFrame) -> DataFrame:
        """Each link (``u``, ``v``) with the smallest neighbour of ``u``."""
        return links.join(links.groupBy("u").agg(F.min("v").alias("m")), "u")

    def turned(links: DataFrame) -> DataFrame:
        return links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u > v").distinct()

    def state(links: DataFrame):
        return links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    links = turned(links.select(F.col("src").alias("u"), F.col("dst").alias("v"))).checkpoint()
    before, now = None, state(links)
    while now != before:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = to_smallest(both).filter("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
        smaller = to_smallest(turned(larger))
        links = turned(smaller.select(F.col("v").alias("u"), F.col("m").alias("v")).union(smaller.select("u", "m"))).checkpoint()
        before, now = now, state(links)
    return links.select(F.col("u").alias("node"), F.col("v").alias("root"))


def add_fingerprints(docs: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fp``, the fingerprint as a signed 64-bit number; 0 for a null or empty text."""

    def prepare():
        return lambda values: [[fingerprint(v, shingle_words) for v in values]]

    value = F.col(text_col).cast("binary")
    return add_columns(docs.withColumn("__text", value), "__text", "fp bigint", prepare, __name__, keep_source=False)


def group_fingerprints(prints: DataFrame) -> DataFrame:
    """For each distinct ``fp`` of ``prints`` (``id``, ``fp``) its group's
    smallest fingerprint (``root``) and smallest id (``component_id``)."""
    groups = prints.groupBy("fp").agg(F.min("id").alias("first"))
    links = close_pairs(groups)
    rooted = groups.join(connect(links).withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return rooted.join(smallest, "root").select("fp", "root", "component_id")


def group_near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``id_col``, ``fp`` and ``component_id`` of every row.

    Two documents are linked if their fingerprints differ in at most
    ``MAX_BITS`` bits, those without words included.  ``component_id`` is the
    smallest id reached over links, the own one included.  Null ids are never
    the smallest; a group that has no other id has a null one.  Repeated rows
    come out as often as they go in.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = add_fingerprints(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text").drop("text")
    prints = prints.checkpoint()
    return prints.join(group_fingerprints(prints), "fp").select(F.col("id").alias(id_col), "fp", "component_id")


def keep_one(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row of each group of near duplicates, that with the smallest id.

    A row without an id stays only if none of its group has one.  Of rows with
    the same id, the text's hash decides; of equal rows any one stays.  An id
    that different texts share names no group, so each text keeps its own.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # Numbers are written with the rows, so they stay the same whenever the rows are read.
    rows = stored(add_fingerprints(docs, text_col).withColumn("__row", F.monotonically_increasing_id()))
    prints = rows.select(F.col(id_col).alias("id"), "fp", F.xxhash64(text_col).alias("text"), "__row")
    rank = F.struct(F.col("id").isNull().alias("a"), F.col("id").alias("b"), F.col("text").alias("c"), F.col("__row").alias("row"))
    # Copies share a fingerprint: the first of each goes on to its group.
    firsts = prints.groupBy("fp").agg(F.min(rank).alias("first")).join(group_fingerprints(prints), "fp")
    staying = firsts.groupBy("root").agg(F.min("first").alias("first")).select(F.col("first.row").alias("__row"))
    return rows.join(staying, "__row", "left_semi").select(docs.columns)
