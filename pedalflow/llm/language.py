"""Language identification in two steps.

First the language family is predicted, then the languages of that family
are told apart by one linear support vector machine for each pair of them.
Both read hashed letter trigrams of the whole text.  The models are fitted
on a bounded sample of texts with a known language.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.batches import add_columns
from pedalflow.llm.samples import sample_ids

BUCKETS = 4096
TRAINING_ROWS = 4000
ROWS_AT_ONCE = 512
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
# Lower-case ASCII letters and non-ASCII bytes stay, the rest becomes a space.
LETTER_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
# Close relatives by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af fy lb yi",
    "romance": "fr es it pt ro ca gl oc la",
    "slavic": "ru uk be pl cs sk bg sr hr bs sl mk",
    "uralic": "fi et hu",
    "indic": "hi ur bn pa mr gu ne",
    "turkic": "tr az kk uz tk",
    "semitic": "ar he mt am",
}


def family_of(lang: str) -> str:
    code = re.split("[-_]", lang.lower())[0]
    return next((family for family, codes in FAMILIES.items() if code in codes.split()), lang)


def trigrams(text: str) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams; zero for a text without letters."""
    b = np.frombuffer(b" " + text.encode().translate(LETTER_BYTES) + b" ", dtype=np.uint8).astype(np.uint32)
    b = b[1:][(b[1:] != 32) | (b[:-1] != 32)] if len(b) > 2 else b
    keys = ((b[:-2] * 961 + b[1:-1] * 31 + b[2:]) * np.uint32(2654435761)) >> np.uint32(20)
    return np.sqrt(np.bincount(keys, minlength=BUCKETS) / max(1, len(keys))).astype(np.float32)


def separate(x: np.ndarray, y: np.ndarray, epochs: int = 20, penalty: float = 1e-4, seed: int = 5) -> np.ndarray:
    """Weights, the last one for a constant, of a linear support vector machine.

    ``y`` is 1 or -1.  Averaged subgradient steps over rows in random order."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    rng = np.random.default_rng(seed)
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())) * len(y)
    w, mean, t = np.zeros(x.shape[1]), np.zeros(x.shape[1]), 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(y)), max(1, len(y) // 32)):
            t += 1
            wrong = rows[y[rows] * (x[rows] @ w) < 1]
            w *= 1 - 1 / (t + 10)
            w += (x[wrong].T @ (y[wrong] * share[wrong])) / (penalty * (t + 10) * len(rows))
            w *= min(1, 1 / (penalty**0.5 * max(1e-12, np.linalg.norm(w))))
            mean += (w - mean) / t
    return mean


@dataclass
class LanguageModel:
    """``families``: languages by family; ``family_weights``: a row for each
    family; ``pair_weights``: by pair of languages, positive for the first."""

    families: dict[str, list[str]]
    family_weights: np.ndarray
    pair_weights: dict[tuple[str, str], np.ndarray]

    def predict(self, x: np.ndarray) -> list[tuple[str, float]]:
        x = np.hstack([x, np.ones((len(x), 1), np.float32)])
        margins = x @ self.family_weights.T
        best = margins.argmax(axis=1)
        sure = 1 / (1 + np.exp(-2 * np.clip(margins[np.arange(len(x)), best], -15, 15)))
        out: list[tuple[str, float]] = [("", 0.0)] * len(x)
        for number, langs in enumerate(self.families.values()):
            rows = np.flatnonzero(best == number)
            wins = np.zeros((len(rows), len(langs)))
            for i, j in combinations(range(len(langs)), 2):
                first = 1 / (1 + np.exp(-2 * np.clip(x[rows] @ self.pair_weights[langs[i], langs[j]], -15, 15)))
                wins[:, i] += first
                wins[:, j] += 1 - first
            for row, own in zip(rows, wins):
                k = int(own.argmax())
                out[row] = langs[k], float(sure[row] * (own[k] / (len(langs) - 1) if len(langs) > 1 else 1))
        return out


def train(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", rows: int = TRAINING_ROWS
) -> LanguageModel | None:
    """Fit on at most ``rows`` texts, in equal parts for each language.

    Null ids, null languages and texts without letters are left out.
    Returns None if nothing is left.
    """
    chosen = F.broadcast(sample_ids(docs, id_col, lang_col, rows))  # at most ``rows`` rows
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id")

    def prepare():
        return lambda values: [[trigrams(v).tobytes() if v and LETTER.search(v) else None for v in values]]

    found = add_columns(texts, "text", "grams binary", prepare, __name__).select("grams", "label").dropna().toPandas()
    if found.empty:
        return None
    x = np.stack([np.frombuffer(g, dtype=np.float32) for g in found["grams"]])
    langs = found["label"].to_numpy(object)
    families: dict[str, list[str]] = {}
    for lang in sorted(set(langs)):
        families.setdefault(family_of(lang), []).append(lang)
    of = np.array([family_of(lang) for lang in langs], dtype=object)
    pairs = {}
    for members in families.values():
        for a, b in combinations(members, 2):
            own = (langs == a) | (langs == b)
            pairs[a, b] = separate(x[own], np.where(langs[own] == a, 1.0, -1.0))
    return LanguageModel(families, np.stack([separate(x, np.where(of == f, 1.0, -1.0)) for f in families]), pairs)


def identify(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, between 0 and 1.

    A null text, a text without any letter, and every text if there is no
    model, are ``und`` with score 0.
    """
    def prepare():
        def convert(values):
            made = [(UNKNOWN, 0.0)] * len(values)
            rows = [i for i, v in enumerate(values) if model is not None and v and LETTER.search(v)]
            for at in range(0, len(rows), ROWS_AT_ONCE):
                part = rows[at : at + ROWS_AT_ONCE]
                for i, found in zip(part, model.predict(np.stack([trigrams(values[i]) for i in part]))):
                    made[i] = found
            return list(zip(*made)) or [[], []]

        return convert

    return add_columns(docs, text_col, "lang_pred string, score double", prepare, __name__)
