"""Text quality scores from a factorisation machine.

A text is described by the shares of its hashed words, by statistics of its
structure and by hashed metadata.  The model adds a weight for each feature
and, through vectors of low rank, one for each pair of features:

    sum_{i<j} <v_i, v_j> x_i x_j = 1/2 sum_f ((sum_i v_if x_i)^2 - sum_i v_if^2 x_i^2)

so a score takes time linear in the number of features.  It is fitted on a
bounded sample of labelled rows and applied to every text where it lies.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.batches import add_columns
from pedalflow.llm.samples import sample_ids

WORD_BUCKETS = 1024
METADATA_BUCKETS = 64
RANK = 6
TRAINING_ROWS = 6000
ROWS_AT_ONCE = 512
WORDS_TOGETHER = 40
# A text counts as good from this score on.
GOOD = 0.7


def structure(raw: bytes, words: np.ndarray) -> list[float]:
    """Statistics of a text's bytes and hashed words; all zero for an empty text."""
    n = len(words)
    if not n:
        return [0.0] * 14
    count = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    size = len(raw)
    upper, lower = count[65:91].sum(), count[97:123].sum()
    letters = max(1, upper + lower)
    digits, high, space = count[48:58].sum(), count[128:].sum(), count[32] + count[10]
    ends = count[ord(".")] + count[ord(",")]
    symbols = size - upper - lower - digits - high - space - ends
    _, times = np.unique(words, return_counts=True)
    # Distinct words among neighbours, which does not depend on the length.
    whole = n - n % WORDS_TOGETHER
    near = np.sort(words[:whole].reshape(-1, WORDS_TOGETHER), axis=1)
    distinct = len(near) + np.count_nonzero(np.diff(near, axis=1)) + len(np.unique(words[whole:]))
    lines = raw.split(b"\n")
    return [
        np.log1p(size),
        upper / letters,
        digits / size,
        high / size,
        space / size,
        ends / n,
        symbols / size,
        min(symbols / n, 5.0),
        len(times) / n,
        times.max() / n,
        distinct / n,
        np.count_nonzero(words[1:] == words[:-1]) / n,
        len(set(lines)) / len(lines),
        min(size / n, 40.0),
    ]


def describe(text: str | None, metadata: Sequence[str] | None) -> np.ndarray:
    """The features of one text: hashed words, hashed metadata, structure."""
    raw = (text or "").encode()
    words = np.fromiter(map(crc32, raw.lower().split()), dtype=np.uint32)
    shares = np.sqrt(np.bincount(words % WORD_BUCKETS, minlength=WORD_BUCKETS) / max(1, len(words)))
    about = np.zeros(METADATA_BUCKETS)
    for value in metadata or ():
        about[crc32(str(value).encode()) % METADATA_BUCKETS] += 1
    return np.concatenate([shares, about, structure(raw, words)]).astype(np.float32)


@dataclass
class FactorisationMachine:
    """Weights for features that are centred and scaled by ``mean`` and ``scale``."""

    mean: np.ndarray
    scale: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margins(self, x: np.ndarray) -> np.ndarray:
        x = np.clip((x - self.mean) / self.scale, -5, 5)
        pairs = ((x @ self.vectors) ** 2 - (x**2) @ (self.vectors**2)).sum(axis=1) / 2
        return self.bias + x @ self.weights + pairs

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(x), -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, row_weights: np.ndarray, epochs: int = 30, seed: int = 7) -> FactorisationMachine:
    """Fit by minibatches of logistic loss with Adagrad steps and weight decay."""
    rng = np.random.default_rng(seed)
    columns = x.shape[1]
    structural = np.arange(columns) >= WORD_BUCKETS + METADATA_BUCKETS
    mean = np.where(structural, x.mean(axis=0), 0).astype(np.float32)
    scale = np.where(structural, np.maximum(x.std(axis=0), 1e-3), 1).astype(np.float32)
    share = float(np.clip(np.average(y, weights=row_weights), 0.01, 0.99))
    model = FactorisationMachine(
        mean, scale, float(np.log(share / (1 - share))), np.zeros(columns, np.float32),
        rng.normal(0, 0.01, (columns, RANK)).astype(np.float32),
    )
    z = np.clip((x - mean) / scale, -5, 5)
    decay = np.where(structural, 1e-4, 1e-3).astype(np.float32)
    seen = [1e-2, np.full(columns, 1e-2, np.float32), np.full((columns, RANK), 1e-2, np.float32)]
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(y)), max(1, len(y) // 128)):
            part = z[rows]
            sums = part @ model.vectors
            pairs = (sums**2 - (part**2) @ (model.vectors**2)).sum(axis=1) / 2
            margin = np.clip(model.bias + part @ model.weights + pairs, -30, 30)
            off = ((1 / (1 + np.exp(-margin)) - y[rows]) * row_weights[rows] / len(rows)).astype(np.float32)
            steps = [
                off.sum(),
                part.T @ off + decay * model.weights,
                part.T @ (off[:, None] * sums) - ((part**2).T @ off)[:, None] * model.vectors + decay[:, None] * model.vectors,
            ]
            seen = [total + step**2 for total, step in zip(seen, steps)]
            model.bias -= 0.1 * float(steps[0]) / seen[0] ** 0.5
            model.weights -= 0.1 * steps[1] / np.sqrt(seen[1])
            model.vectors -= 0.05 * steps[2] / np.sqrt(seen[2])
    return model


def train(
    docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id", label_col: str = "quality",
    metadata: Sequence[str] = (), rows: int = TRAINING_ROWS,
) -> FactorisationMachine | None:
    """Fit a model on at most ``rows`` labelled documents.

    Labels are 1 for good texts and 0 for others.  Each label gives half of
    the sample and is weighted by how common it is.  Null ids and labels are
    left out.  Returns None if no document is labelled.
    """
    chosen = F.broadcast(sample_ids(labels, id_col, label_col, rows))  # at most ``rows`` rows
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), about(docs, metadata).alias("about"))
    described = add_features(texts.join(chosen, "id"), "text", "about").select("features", "label", "label_rows").toPandas()
    if described.empty:
        return None
    x = np.stack([np.frombuffer(f, dtype=np.float32) for f in described["features"]])
    y = described["label"].to_numpy(np.float64)
    own = described.groupby("label")["label"].transform("size").to_numpy()
    weights = described["label_rows"].to_numpy() / own
    return fit(x, y, weights / weights.mean())


def about(docs: DataFrame, metadata: Sequence[str]):
    """Metadata as texts; numbers by their order of magnitude."""
    kinds = dict(docs.dtypes)
    values = [F.floor(F.log2(F.col(c) + 1)) if kinds[c] in ("int", "bigint", "double") else F.col(c) for c in metadata]
    texts = [F.concat(F.lit(f"{c}="), F.coalesce(v.cast("string"), F.lit("null"))) for c, v in zip(metadata, values)]
    return F.array(*texts).cast("array<string>")


def add_features(df: DataFrame, text_col: str, about_col: str) -> DataFrame:
    def prepare():
        return lambda values: [[describe(v["text"], v["about"]).tobytes() for v in values]]

    both = F.struct(F.col(text_col).alias("text"), F.col(about_col).alias("about"))
    return add_columns(df.withColumn("__both", both), "__both", "features binary", prepare, __name__, keep_source=False)


def score(
    docs: DataFrame, model: FactorisationMachine | None, text_col: str = "text", metadata: Sequence[str] = ()
) -> DataFrame:
    """Add ``score``, between 0 and 1, higher for better texts.

    Null and empty texts are scored like any other text without words.
    Without a model every score is 0.5.
    """
    def prepare():
        def convert(values):
            scores = []
            for i in range(0, len(values), ROWS_AT_ONCE):
                part = values[i : i + ROWS_AT_ONCE]
                if model is None:
                    scores += [0.5] * len(part)
                else:
                    scores += model.scores(np.stack([describe(v["text"], v["about"]) for v in part])).tolist()
            return [scores]

        return convert

    both = F.struct(F.col(text_col).alias("text"), about(docs, metadata).alias("about"))
    return add_columns(docs.withColumn("__both", both), "__both", "score double", prepare, __name__, keep_source=False)
