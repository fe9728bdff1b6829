from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from pedalflow.llm import repeated_text
from tests.llm.helpers import ODD_TEXTS, documents


def by_hand(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    out = []
    for t in raw:
        gone = np.zeros(len(t) + 1, dtype=int)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = 1
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((len(t), int(gone.sum()), int((np.diff(gone, prepend=0) == 1).sum()), kept))
    return out


@pytest.mark.parametrize("group_pieces", [20_000, 1])  # merged in tasks, and counted by passage
def test_matches_counting_all_strings(spark, monkeypatch, group_pieces):
    monkeypatch.setattr(repeated_text, "SHARD_BYTES", 500)
    rng = random.Random(8)
    base = "".join(rng.choice("abcé \n") for _ in range(900))
    texts = [*ODD_TEXTS, "ab" * 40, "ab" * 30 + "c", base[:31], base[:32]]
    for _ in range(25):
        cuts = [(s := rng.randrange(850), s + rng.randrange(1, 90)) for _ in range(rng.randrange(1, 6))]
        texts.append("".join(base[a:b] + str(rng.randrange(10**6)) for a, b in cuts))
    rows = repeated_text.remove_repeats(documents(spark, texts), length=32, group_pieces=group_pieces).collect()
    want = by_hand(texts, 32)
    assert len(rows) == len(texts)
    for r in rows:
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) == want[r["doc_id"]]


def test_empty_table_and_text_output(spark):
    assert repeated_text.remove_repeats(documents(spark, ["a"]).limit(0)).count() == 0
    rows = repeated_text.remove_repeats(documents(spark, ["xé" * 20, "é" * 8 + "y"]), length=9, as_text=True).collect()
    assert all("�" not in r["kept"] for r in rows)


def test_corpus_loses_repeated_passages_of_over_fifty_words(spark):
    rng = random.Random(5)
    # Made-up words; the shared passage has 51 of them and fewer than 400 bytes.
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(3, 7))) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=51))
    own = [f"{i} {' '.join(rng.choices(words, k=80))} {i}" for i in range(6)]
    docs = documents(spark, [f"{a}\n{passage}\n{b}" for a, b in zip(own[:2], own[2:4])] + own[4:])
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert len(passage) < 400
    assert got == {0: own[0] + own[2], 1: own[1] + own[3], 2: own[4], 3: own[5]}


def test_texts_without_single_passages_need_no_row(spark):
    base = "".join(random.Random(6).choices("abcdef ", k=300))
    docs = documents(spark, [base] * 3 + ["x" * 9])
    assert repeated_text.find_single(docs, length=40).count() == 0
    rows = repeated_text.remove_repeats(docs, length=40).collect()
    assert sorted((r["n_removed"], r["n_spans"]) for r in rows) == [(0, 0), (300, 1), (300, 1), (300, 1)]


def moved_bytes(plan):
    """Bytes that the exchanges of an executed plan moved."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return moved_bytes(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return moved_bytes(plan.plan())
    own = plan.metrics().apply("dataSize").value() if plan.nodeName() == "Exchange" else 0
    return own + sum(moved_bytes(plan.children().apply(i)) for i in range(plan.children().size()))


def test_texts_move_once_to_cut_pieces_and_once_to_lose_them(spark):
    rng = random.Random(9)
    texts = ["".join(rng.choices("abcdefgh ", k=20_000)) for _ in range(12)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cut = repeated_text.remove_repeats(documents(spark, [t + texts[0][:900] for t in texts]), length=400)
        assert len(cut.collect()) == 12
        moved = moved_bytes(cut._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert 1.9 < moved / sum(map(len, texts)) < 2.6


def test_equal_pieces_travel_as_one_row(spark):
    text = "".join(random.Random(10).choices("abcdefgh ", k=900)).encode()
    texts = spark.createDataFrame([(1, 2, text)] * 5, "a bigint, b bigint, text binary").coalesce(1)
    rows = repeated_text.find_pieces(texts, 100).collect()
    assert {r["copies"] for r in rows} == {5}
    assert len(rows) == len({(r["grp"], r["digest"]) for r in rows})
    assert sum(r["passages"] for r in rows) == 801
