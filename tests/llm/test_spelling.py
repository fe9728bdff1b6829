from __future__ import annotations

import random
from collections import Counter

import pytest

from pedalflow.llm import spelling
from tests.llm.helpers import ODD_TEXTS, documents


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def by_hand(words, min_length=3, min_count=2, ratio=10):
    n = {w: c for w, c in Counter(w for w in words if w and len(w) >= min_length).items() if c >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= ratio * n[w]}
    out = {}
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out[w] = (n[w], len(near[w]), form.get(w), n.get(form.get(w)), root)
    return out


@pytest.mark.parametrize("codes_at_once", [4_000_000, 7])
def test_matches_comparing_all_words(spark, monkeypatch, codes_at_once):
    monkeypatch.setattr(spelling, "CODES_AT_ONCE", codes_at_once)
    rng = random.Random(3)
    kinds = {"".join(rng.choice("abé") for _ in range(rng.randrange(2, 8))) for _ in range(150)}
    kinds |= {"aaaa" * 9, "aaaa" * 9 + "a", "b" + "aaaa" * 9, "😀ab", "😀b", "x" * 300, "x" * 299 + "y"}
    words = [w for w in sorted(kinds) for _ in range(rng.choice([1, 2, 3, 30, 400]))] + [None, ""]
    rows = spelling.group_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int"), min_length=3).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in rows} == by_hand(words)
    assert len(rows) == len({r.word for r in rows})


def test_words_are_runs_of_letters(spark):
    texts = [*ODD_TEXTS, "ÀBCdefg, abcdefgh1ijklmno Straßenbahn"]
    rows = spelling.words_of(documents(spark, texts).select("doc_id", "text", "n_words")).collect()
    assert sorted(r.word for r in rows if r.doc_id == len(texts) - 1) == ["abcdefgh", "ijklmno", "straßenbahn", "Àbcdefg"]
    assert spelling.group_variants(spelling.words_of(documents(spark, ["a"]).limit(0))).count() == 0
