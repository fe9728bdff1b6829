"""Document fingerprints from spot signatures.

A signature starts at a spot, an occurrence of a very common word or the start
of a line, and chains it with the next content words.  Running text has many
spots, so small edits change few signatures.  The fingerprint of a text is the
set of its signatures, each as eight hexadecimal digits.

Which words are common is counted over all texts.  A language with few texts
may have none of them, so a fixed share of all other words, chosen by hash,
are spots too.  Every language thus has spots throughout a text.

Likeness is the Jaccard similarity of two sets.  It can't exceed the ratio of
their sizes, so the near-duplicate join only compares sets of similar length,
and only those that share one of their rarest signatures.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.session import ensure_checkpoint_dir

# The most frequent words of all texts that are spots.
COMMON_WORDS = 128
# One in so many of the other words is a spot.
OTHER_WORDS = 4
# Scripts written without spaces; each of their letters counts as a word.
UNSPACED = (
    r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F"
    r"\x{20000}-\x{3FFFF}"
)
WORD = rf"[\p{{L}}\p{{M}}&&[^{UNSPACED}]]+|[\p{{L}}&&[{UNSPACED}]]\p{{M}}*|\n"
LINE = "\n"
CHAIN = 2
REACH = 8
ALIKE = 0.8
# The sign bit of a word's number tells whether it is a spot.
SPOT = -(2**63)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def word_numbers(text: Column) -> Column:
    """A text's words and line starts in order, each as a 64-bit hash; none for a text without letters."""
    lettered = F.when(text.rlike(r"\p{L}"), F.concat(F.lit(LINE), F.lower(text))).otherwise("")
    words = F.regexp_extract_all(lettered, F.lit(WORD), F.lit(0))
    return F.transform(words, lambda word: F.xxhash64(word))


def common_words(docs: DataFrame, text_col: str = "text", most: int = COMMON_WORDS) -> list[int]:
    """The numbers of the ``most`` most frequent words of all texts."""
    words = docs.select(F.explode(word_numbers(F.col(text_col))).alias("word")).filter(F.col("word") != F.xxhash64(F.lit(LINE)))
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    return [row["word"] for row in counts.orderBy(F.desc("n"), "word").limit(most).collect()]


def signatures(text: Column, common: list[int]) -> Column:
    """The sorted set of a text's signatures, as numbers below 2^32.

    ``common`` comes from ``common_words``; only sets made with the same words
    can be compared.  Where content words are missing after a spot, the next words
    of any kind are added.  Empty for a null text and a text without letters."""

    def marked(word: Column) -> Column:
        is_spot = word.isin(common) | (word == F.xxhash64(F.lit(LINE))) | (word % OTHER_WORDS == 0)
        return F.when(is_spot, word.bitwiseOR(F.lit(SPOT))).otherwise(word.bitwiseAND(F.lit(~SPOT)))

    def signature(word: Column, words: Column, at: Column) -> Column:
        # Single items, since each slice would copy all words of the text.
        near = F.array(*[F.get(words, at + i) for i in range(1, REACH + 1)])
        following = F.array(*[F.get(words, at + i) for i in range(1, CHAIN + 1)])
        chain = F.slice(F.concat(F.filter(near, lambda w: w >= 0), following), 1, CHAIN)
        return F.hash(word, chain).cast("bigint").bitwiseAND(0xFFFFFFFF)

    def of(words: Column) -> Column:
        made = F.transform(words, lambda word, at: F.when((word < 0) & (at + 1 < F.size(words)), signature(word, words, at)))
        return F.array_sort(F.array_distinct(F.array_compact(made)))

    return let(F.transform(word_numbers(text), marked), of)


def as_text(signatures: Column) -> Column:
    return F.array_join(F.transform(signatures, lambda s: F.lower(F.lpad(F.hex(s), 8, "0"))), "")


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; 1 for two empty ones.

    Pairs whose sizes alone keep them below ``at_least`` get 0 without a
    comparison of their signatures."""
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return (
        F.when(large == 0, 1.0)
        .when((small == 0) | (small < at_least * large), 0.0)
        .otherwise(let(shared, lambda n: n / (F.size(a) + F.size(b) - n)))
    )


def near_duplicates(docs: DataFrame, alike: float = ALIKE, text_col: str = "text", id_col: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Classes of equal fingerprints, and the links between them.

    Returns (``id_col``, ``class_id``) for every row and (``a``, ``b``,
    ``likeness``) for each pair of classes with a likeness of ``alike`` or
    more.  A class is named by its smallest id.  All texts without signatures
    are one class.  Null ids never name a class unless it has no other.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    common = common_words(docs, text_col)
    rows = docs.select(F.col(id_col).alias("id"), signatures(F.col(text_col), common).alias("set")).checkpoint()
    sets = rows.groupBy("set").agg(F.min("id").alias("class_id"))
    members = rows.join(sets, "set").select(F.col("id").alias(id_col), "class_id")
    sets = sets.filter(F.size("set") > 0).withColumn("length", F.size("set")).checkpoint()

    # Signatures in order of rarity; sets that are alike share one of the first
    # length - ceil(alike * length) + 1.
    each = sets.select("class_id", "length", F.explode("set").alias("s"))
    ranked = each.join(each.groupBy("s").agg(F.count("*").alias("n")), "s")
    ordered = ranked.groupBy("class_id", "length").agg(F.array_sort(F.collect_list(F.struct("n", "s")))["s"].alias("by_rarity"))
    prefix = ordered.select("class_id", "length", F.explode(F.slice("by_rarity", 1, F.col("length") - F.ceil(alike * F.col("length") - 1e-9).cast("int") + 1)).alias("s"))
    # Lengths by powers of 1 / alike: a set is alike only to sets of its own band and the next.
    band = F.floor(F.log(F.col("length")) / (math.log(1 / alike) + 1e-9)) if alike < 1 else F.col("length")
    prefix = prefix.withColumn("band", band.cast("int"))
    right = prefix.select(F.col("class_id").alias("b"), F.col("length").alias("b_length"), "s", "band")
    left = prefix.select(F.col("class_id").alias("a"), F.col("length").alias("a_length"), "s", F.explode(F.array("band", F.col("band") + 1)).alias("band"))
    fits = (F.col("a_length") >= alike * F.col("b_length")) & (
        (F.col("a_length") < F.col("b_length")) | ((F.col("a_length") == F.col("b_length")) & (F.col("a") < F.col("b")))
    )
    pairs = left.join(right, ["s", "band"]).filter(fits).select("a", "b").distinct()
    compared = pairs.join(sets.select(F.col("class_id").alias("a"), F.col("set").alias("a_set")), "a")
    compared = compared.join(sets.select(F.col("class_id").alias("b"), F.col("set").alias("b_set")), "b")
    links = compared.select("a", "b", likeness(F.col("a_set"), F.col("b_set"), alike).alias("likeness"))
    return members, links.filter(F.col("likeness") >= alike)
