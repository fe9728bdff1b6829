"""Groups of words that differ by one letter, named by their most common form.

Two words are near if one inserted, deleted or replaced character turns one
into the other: then their common beginning and common end together reach the
longer one's length less one.

Words are filed under what is left of them when two neighbouring characters
are taken out, at every second place, for their own length and for one more.
Near words share the key whose gap holds their difference.  With an alphabet
of 90 letters at most 8190 words share a key, so one common stem never fills a
task.  Within a key, padded matrices of code points are compared, one block of
rows with another.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.batches import stored
from pedalflow.session import ship_with_tasks

LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 7
MIN_COUNT = 2
# A form is this many times as common as its variant.
FORM_RATIO = 10
GAP = 2
CODES_AT_ONCE = 4_000_000
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def words_of(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """The columns of ``docs`` with ``word`` in place of the text, one row for
    each run of at least ``min_length`` letters.  A-Z become lower case."""
    runs = F.regexp_extract_all(text_col, F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    kept = docs.select(*[docs[c] for c in docs.columns if c.lower() not in (text_col.lower(), "word")], F.explode(runs).alias("word"))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    ascii_only = F.octet_length("word") == F.char_length("word")
    return kept.withColumn("word", F.when(ascii_only, F.lower("word")).otherwise(F.translate("word", upper, upper.lower())))


def code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lengths, and the words' code points plus one in rows that are filled up
    with zeros: from the first character on, and from the last one back."""
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4") + np.uint32(1)
    width = int(sizes.max(initial=0))
    forward, backward = np.zeros((2, len(words), width), dtype=np.uint32)
    forward[np.arange(width) < sizes[:, None]] = codes
    backward[np.arange(width) >= width - sizes[:, None]] = codes
    return sizes, forward, backward[:, ::-1]


def prefix_hashes(codes: np.ndarray, factor: int) -> np.ndarray:
    """Hashes of each row's first 0, 1, 2, ... characters."""
    powers = np.cumprod(np.full(codes.shape[1], factor, dtype=np.uint64), dtype=np.uint64)
    return np.pad(np.cumsum(codes * powers, axis=1, dtype=np.uint64), ((0, 0), (1, 0)))


def gap_keys(codes: np.ndarray, back: np.ndarray, longer: int) -> Iterator[tuple[int, np.ndarray]]:
    """For words of one length the start of each gap, in a word of ``longer``
    characters, with the keys of what lies around it."""
    first, last = prefix_hashes(codes, FACTORS[0]), prefix_hashes(back, FACTORS[1])
    for start in range(0, longer, GAP):
        key = first[:, start] * np.uint64(FACTORS[1]) + last[:, max(longer - start - GAP, 0)] + np.uint64((longer << 32) + start)
        key ^= key >> np.uint64(31)
        yield start, key * np.uint64(FACTORS[0])


def file_words(counted: DataFrame) -> DataFrame:
    """A row (``key``, ``longer``, ``start``, ``word``, ``n``) for each word and gap."""
    ship_with_tasks(sys.modules[__name__])
    names = ["key", "longer", "start", "word", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = batch.column(0), batch.column(1)
            sizes = np.fromiter(map(len, words.to_pylist()), dtype=np.int64, count=len(words))
            for size in np.unique(sizes):
                all_rows = np.flatnonzero(sizes == size)
                step = max(1, CODES_AT_ONCE // int(size))
                for at in range(0, len(all_rows), step):
                    rows = pa.array(all_rows[at : at + step])
                    some, n = words.take(rows), counts.take(rows)
                    _, codes, back = code_points(some.to_pylist())
                    for longer in (int(size), int(size) + 1):
                        for start, keys in gap_keys(codes, back, longer):
                            places = [pa.array(np.full(len(keys), v, dtype=np.int32)) for v in (longer, start)]
                            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *places, some, n], names)

    return counted.select("word", "n").mapInArrow(run, "key bigint, longer int, start int, word string, n bigint")


def near_rows(keys: np.ndarray, longer: np.ndarray, start: np.ndarray, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows with the same key whose words are near.

    A pair has several keys in common where letters repeat; it counts under
    the one whose gap holds the first difference."""
    sizes, codes, back = code_points(words.to_pylist())
    left, right = [], []
    rows, apart = np.arange(len(keys)), 0
    step = max(1, CODES_AT_ONCE // max(1, codes.shape[1]))
    while len(rows):
        apart += 1
        rows = rows[rows + apart < len(keys)]
        rows = rows[keys[rows] == keys[rows + apart]]
        for at in range(0, len(rows), step):
            a = rows[at : at + step]
            b = a + apart
            fits = np.maximum(sizes[a], sizes[b]) == longer[a]
            a, b = a[fits], b[fits]
            same_start = (codes[a] != codes[b]).argmax(axis=1)
            same_end = (back[a] != back[b]).argmax(axis=1)
            near = (same_start + same_end >= longer[a] - 1) & (same_start // GAP * GAP == start[a])
            left.append(a[near])
            right.append(b[near])
    return (np.concatenate(side) if side else np.zeros(0, dtype=np.int64) for side in (left, right))


def near_words(counted: DataFrame) -> DataFrame:
    """Both directions (``word``, ``other``, ``other_n``) of each pair of near
    words among the distinct ones of ``counted`` (``word``, ``n``)."""
    filed = file_words(counted).repartition("key").sortWithinPartitions("key")

    def settle(table: pa.Table) -> Iterator[pa.RecordBatch]:
        """Compare words of like lengths, so that a long one doesn't widen all rows."""
        keys = table["key"].to_numpy()
        same = keys[1:] == keys[:-1]
        table = table.filter(pa.array(np.append(same, False) | np.append(False, same)))
        classes = np.frexp(table["longer"].to_numpy())[1]
        for each in np.unique(classes):
            part = table.filter(pa.array(classes == each)).combine_chunks()
            words, n = part["word"].combine_chunks(), part["n"].combine_chunks()
            a, b = near_rows(part["key"].to_numpy(), part["longer"].to_numpy(), part["start"].to_numpy(), words)
            own, other = pa.array(np.concatenate([a, b])), pa.array(np.concatenate([b, a]))
            yield pa.RecordBatch.from_arrays([words.take(own), words.take(other), n.take(other)], ["word", "other", "other_n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            # Rows of the last key may go on in the next batch.
            keys = batch.column(0).to_numpy()
            cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            held.append(batch.slice(0, cut))
            if cut:
                yield from settle(pa.Table.from_batches(held))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield from settle(pa.Table.from_batches(held))

    return filed.mapInArrow(run, "word string, other string, other_n bigint")


def last_forms(forms: DataFrame) -> DataFrame:
    """For each ``word`` the ``root`` that its forms lead to.

    Each round doubles the steps taken.  As counts grow tenfold with a step,
    few rounds reach the end."""
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(ahead, "root").isEmpty():
            return roots
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def group_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """Spelling variants among ``words``, one row per occurrence of a ``word``.

    Returns the distinct words of at least ``min_length`` characters and
    ``min_count`` occurrences (``n``), with the number of near words
    (``n_near``) and the ``form``: the most common near word, of equal ones
    the smallest, if it is at least ``ratio`` times as common; ``form_n`` is
    its count.  ``root`` is where the forms lead, or the word itself.  Null
    words are left out.
    """
    counted = words.filter(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    counted = stored(counted.filter(F.col("n") >= min_count))
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best")
    near = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best)
    common = -F.col("best.rank") >= ratio * F.col("n")
    found = counted.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best.other")).alias("form"),
        F.when(common, -F.col("best.rank")).alias("form_n"),
    )
    found = stored(found)
    roots = last_forms(found.filter("form IS NOT NULL"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
