from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pedalflow.llm import language, quality
from pedalflow.llm.samples import sample_ids
from tests.llm.helpers import ODD_TEXTS, documents, random_words


def test_pairs_are_scored_in_linear_time_but_exactly():
    rng = np.random.default_rng(1)
    n = 12
    model = quality.FactorisationMachine(np.zeros(n), np.ones(n), 0.3, rng.normal(size=n), rng.normal(size=(n, 4)))
    x = rng.normal(size=(5, n))
    for row, margin in zip(x, model.margins(x)):
        pairs = sum(model.vectors[i] @ model.vectors[j] * row[i] * row[j] for i, j in itertools.combinations(range(n), 2))
        assert margin == pytest.approx(0.3 + model.weights @ row + pairs)


def test_quality_on_held_out_texts(spark):
    rng = random.Random(2)
    texts = [random_words(rng, rng.randrange(5, 200)) for _ in range(150)]
    texts += [" ".join(f"w{rng.randrange(400)}###" for _ in range(rng.randrange(5, 200))) for _ in range(150)]
    docs = documents(spark, [*texts, *ODD_TEXTS])
    known = [(i, int(i < 150)) for i in range(300) if i % 3] + [(None, 1), (7, None), (100_000, 0)]
    model = quality.train(docs, spark.createDataFrame(known, "doc_id bigint, quality int"), metadata=["n_chars", "lang"])
    rows = quality.score(docs, model, metadata=["n_chars", "lang"]).collect()
    assert len(rows) == len(texts) + len(ODD_TEXTS) and all(0 <= r["score"] <= 1 for r in rows)
    held_out = [r for r in rows if r["doc_id"] < 300 and r["doc_id"] % 3 == 0]
    assert np.mean([(r["score"] >= 0.5) == (r["doc_id"] < 150) for r in held_out]) > 0.95


def test_no_labels(spark):
    docs = documents(spark, ["a", None])
    model = quality.train(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert model is None and {r["score"] for r in quality.score(docs, model).collect()} == {0.5}


def test_languages_on_held_out_texts(spark):
    rng = random.Random(3)
    parts = {"en": "th ing ly wh ea", "de": "sch ung ei pf tz", "fr": "eau ou é oi que", "es": "ción ñ ado ll rr", "ja": "か な で す は"}
    rows = []
    for i in range(400):
        lang = rng.choice(list(parts))
        text = " ".join("".join(rng.choices(parts[lang].split(), k=rng.randrange(1, 5))) for _ in range(rng.randrange(5, 60)))
        rows.append((i, text, lang if i % 4 else None, lang))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, truth string")
    model = language.train(docs)
    assert sorted(map(sorted, model.families.values())) == [["de", "en"], ["es", "fr"], ["ja"]]
    held_out = language.identify(docs, model).filter("lang IS NULL").collect()
    assert np.mean([r["lang_pred"] == r["truth"] for r in held_out]) > 0.95
    odd = {r["doc_id"]: r for r in language.identify(documents(spark, [*ODD_TEXTS, "12 !"]), model).collect()}
    assert [odd[i]["lang_pred"] == "und" for i in range(10)] == [True] * 3 + [False] * 6 + [True]
    assert all(0 <= r["score"] <= 1 for r in odd.values())
    assert language.identify(docs, language.train(docs.limit(0))).first()["lang_pred"] == "und"


def test_sample_takes_the_first_ids_of_each_label_by_hash(spark):
    rows = [(i, "common" if i % 10 else "rare") for i in range(3000)] + [(None, "common"), (1, None)]
    df = spark.createDataFrame(rows, "doc_id bigint, kind string")
    hashed = df.dropna().withColumn("h", F.xxhash64("doc_id")).collect()
    for size in (1, 50, 10_000):
        want = set()
        for kind, total in (("common", 2700), ("rare", 300)):
            own = sorted((r.h, r.doc_id) for r in hashed if r.kind == kind)
            want |= {(i, kind, total) for _, i in own[: max(1, size // 2)]}
        assert set(map(tuple, sample_ids(df, "doc_id", "kind", size).collect())) == want
    assert sample_ids(df.limit(0), "doc_id", "kind", 10).count() == 0


def test_distinct_neighbours_count_the_last_words_too():
    first = [f"w{i}" for i in range(40)]
    varied, repeated = first + [f"v{i}" for i in range(39)], first + ["v"] * 39
    shares = [quality.describe(" ".join(words), None)[-4] for words in (first, varied, repeated)]
    assert shares == pytest.approx([1, 1, 41 / 79])
