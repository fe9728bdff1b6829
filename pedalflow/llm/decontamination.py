"""Find benchmark items inside documents by a prefix-filtered set join.

An item is cut into windows of consecutive words.  A document holds a window
only if it holds every shingle of it, so it is enough to look up the rarest
one (the prefix, of length one, of the window's shingles in order of rarity).
Length and position then tell whether the window can lie around that place,
and the words themselves are compared.

Benchmark items go to the tasks in blocks of bounded size and the documents
stay where they are, so nothing is shuffled but the counts of shingles.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.batches import add_columns
from pedalflow.session import ship_with_tasks

WINDOW_WORDS = 13
SHINGLE_WORDS = 2
# Words of benchmark items sent to the tasks at once.
BLOCK_WORDS = 1_000_000
# A document is contaminated if at least one in so many of its words is hit.
HIT_SHARE = 20
# Upper-case ASCII in lower case; ASCII that is neither letter nor digit as a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII bytes, in lower case."""
    return (text or b"").translate(WORD_BYTES).split()


def item_windows(words: list[bytes], size: int) -> list[tuple[bytes, ...]]:
    """All windows of ``size`` words; a shorter item is one window."""
    return [tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []


def shingles(words, size: int):
    return zip(*(words[i:] for i in range(size)))


def item_blocks(items: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The items' ids and words, in blocks of about ``BLOCK_WORDS`` words."""
    block, held = [], 0
    rows = items.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).cast("binary").alias("text"))
    for row in rows.toLocalIterator():
        words = words_of(row["text"])
        block.append((row["item"], words))
        held += len(words)
        if held >= BLOCK_WORDS:
            yield block
            block, held = [], 0
    if block:
        yield block


def shingle_counts(docs: DataFrame, text_col: str, wanted: set[tuple[bytes, ...]]) -> dict[tuple[bytes, ...], int]:
    """How often each wanted shingle occurs in all documents."""
    ship_with_tasks(sys.modules[__name__])
    numbers = {s: i for i, s in enumerate(wanted)}
    sizes = sorted({len(s) for s in wanted})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                words = words_of(text)
                for size in sizes:
                    found.update(filter(numbers.__contains__, shingles(words, size)))
        yield pa.RecordBatch.from_arrays(
            [pa.array([numbers[s] for s in found], pa.int64()), pa.array(found.values(), pa.int64())], ["shingle", "n"]
        )

    counts = docs.select(F.col(text_col).cast("binary")).mapInArrow(run, "shingle bigint, n bigint")
    totals = dict(counts.groupBy("shingle").agg(F.sum("n")).collect())  # one row for each shingle of the block
    return {s: totals.get(i, 0) for s, i in numbers.items()}


def find_items(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add to each document what it holds of the items' windows.

    New columns: ``n_words``; ``hit_starts`` and ``hit_ends``, the runs of
    words covered by windows (end excluded); ``n_hit``, the words in them;
    ``item_ids``, the items with a window in the document, sorted as strings;
    ``contaminated``, whether at least one in ``HIT_SHARE`` words is hit.

    A null or empty text has no words, neither in documents nor in items.
    Repeated items count once.  Windows of an item without an id are hits,
    but name no item.  With no items, nothing is hit.
    """
    out = docs.withColumns(
        {"hit_starts": F.lit(None).cast("array<int>"), "hit_ends": F.lit(None).cast("array<int>"), "item_ids": F.lit(None).cast("array<string>")}
    )
    blocks = list(item_blocks(items, item_col, item_text_col)) or [[]]
    for block in blocks:
        windows: dict[tuple[bytes, ...], set[str | None]] = defaultdict(set)
        for item, words in block:
            for window in item_windows(words, window_words):
                windows[window].add(item)
        out = mark_windows(out, docs, dict(windows), text_col, shingle_words)
    return out.withColumn("contaminated", (F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words")))


def mark_windows(
    marked: DataFrame, docs: DataFrame, windows: dict[tuple[bytes, ...], set[str | None]], text_col: str, shingle_words: int
) -> DataFrame:
    """Add the hits of one block of windows to those already marked."""
    own = {w: list(shingles(w, min(shingle_words, len(w)))) for w in windows}
    counts = shingle_counts(docs, text_col, {s for each in own.values() for s in each}) if windows else {}
    # For each rarest shingle, where its windows start before it and how long they are.
    places: dict[tuple[bytes, ...], set[tuple[int, int]]] = defaultdict(set)
    for window, each in own.items():
        at = min(range(len(each)), key=lambda i: (counts[each[i]], each[i], i))
        places[each[at]].add((at, len(window)))
    places = dict(places)
    sizes = sorted({len(s) for s in places})

    def prepare():
        def search(text, starts, ends, items):
            words = words_of(text)
            hit, found = bytearray(len(words)), set(items or ())
            for start, end in zip(starts or (), ends or ()):
                hit[start:end] = b"\x01" * (end - start)
            for size in sizes:
                for i, shingle in enumerate(shingles(words, size)):
                    if shingle in places:
                        for before, length in places[shingle]:
                            start = i - before
                            if start >= 0 and start + length <= len(words):
                                held = windows.get(tuple(words[start : start + length]))
                                if held is not None:
                                    hit[start : start + length] = b"\x01" * length
                                    found |= held
            edges = np.flatnonzero(np.diff(np.frombuffer(b"\x00" + hit + b"\x00", dtype=np.int8))).astype(np.int32)
            return len(words), edges[::2], edges[1::2], sum(hit), sorted(found - {None})

        def convert(values):
            rows = [search(v["text"], v["starts"], v["ends"], v["items"]) for v in values]
            return list(zip(*rows)) or [[]] * 5

        return convert

    value = F.struct(
        F.col(text_col).cast("binary").alias("text"), F.col("hit_starts").alias("starts"), F.col("hit_ends").alias("ends"), F.col("item_ids").alias("items")
    )
    schema = "n_words bigint, hit_starts array<int>, hit_ends array<int>, n_hit bigint, item_ids array<string>"
    return add_columns(marked.withColumn("__search", value), "__search", schema, prepare, __name__, keep_source=False)
