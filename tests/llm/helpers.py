"""Small documents made up for the tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def random_words(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def documents(spark, texts, ids=None):
    """Documents with these texts and a column whose name clashes with results."""
    rows = [(i, t, "en", "s", None if t is None else len(t)) for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS score", "'y' AS shard", "7 AS n_tokens", "'z' AS n_words")


ODD_TEXTS = [None, "", " \n\t ", "a", "é", "😀 b", "Same words here", "Same words here", "x" * 5000]
