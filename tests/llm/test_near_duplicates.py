from __future__ import annotations

import random

import numpy as np

from pedalflow.llm import simhash, spot_signatures
from tests.llm.helpers import ODD_TEXTS, documents, random_words


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = "new"
    return " ".join(words)


def corpus(rng):
    texts = list(ODD_TEXTS)
    for _ in range(12):
        first = random_words(rng, rng.randrange(60, 400))
        texts += [first, first, *(edited(rng, first, rng.randrange(1, 8)) for _ in range(6))]
    return texts


def test_close_prints_share_a_key():
    rng = random.Random(5)
    prints = np.array([rng.getrandbits(64) for _ in range(2000)], dtype=np.uint64)
    other = np.array([p ^ np.uint64(sum(1 << b for b in rng.sample(range(64), rng.randrange(4)))) for p in prints])
    filed, looking = [set() for _ in prints], [set() for _ in prints]
    for sets, values, near in ((filed, prints, False), (looking, other, True)):
        for row, key in zip(*simhash.keys(values.view(np.int64), near)):
            sets[row].add(key)
    assert all(a & b for a, b in zip(filed, looking))


def test_groups_match_all_pairs(spark):
    texts = corpus(random.Random(6))
    rows = simhash.group_near_duplicates(documents(spark, texts)).collect()
    prints = [simhash.fingerprint((t or "").encode()) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            label[i] = min(label[j] for j, b in enumerate(prints) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3)
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(label))
    kept = simhash.keep_one(documents(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(label))


def test_repeated_and_missing_ids(spark):
    docs = documents(spark, ["one two three", "one two three", "four five six", None], [5, 5, None, 3])
    got = sorted((r["doc_id"] or -1, r["component_id"] or -1) for r in simhash.group_near_duplicates(docs).collect())
    assert got == [(-1, -1), (3, 3), (5, 5), (5, 5)]
    assert sorted(r["text"] or "" for r in simhash.keep_one(docs).collect()) == ["", "four five six", "one two three"]
    assert simhash.group_near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    one, other = "one two three", "quite another text of some words"
    docs = documents(spark, [one, other, one, one, other, None, ""], [7, 7, None, 2, None, None, None])
    kept = [(r["doc_id"], r["text"] or "") for r in simhash.keep_one(docs).collect()]
    assert sorted(kept, key=str) == [(2, one), (7, other), (None, "")]
    alone = documents(spark, [one, one], [None, None])
    assert simhash.keep_one(alone).columns == alone.columns and simhash.keep_one(alone).count() == 1


def test_spot_signature_links_match_all_pairs(spark):
    rng = random.Random(7)
    texts = [t if t is None else t.replace("w1", "the w1").replace("w2", "of w2") for t in corpus(rng)]
    docs = documents(spark, texts)
    signed = docs.select("doc_id", spot_signatures.signatures(docs["text"], spot_signatures.common_words(docs)).alias("s"))
    sets = {r["doc_id"]: frozenset(r["s"]) for r in signed.collect()}
    assert [i for i in range(5) if not sets[i]] == [0, 1, 2]
    members, links = spot_signatures.near_duplicates(docs, alike=0.7)
    of = {r["doc_id"]: r["class_id"] for r in members.collect()}
    assert all((of[i] == of[j]) == (sets[i] == sets[j]) for i in sets for j in sets)
    want = {
        frozenset((of[i], of[j])) for i in sets for j in sets
        if of[i] != of[j] and sets[i] and sets[j] and len(sets[i] & sets[j]) / len(sets[i] | sets[j]) >= 0.7
    }
    assert {frozenset((r["a"], r["b"])) for r in links.collect()} == want and want


def test_every_language_has_spots_throughout(spark):
    """Texts of one line that begin alike, in languages that few texts are in."""
    rng = random.Random(9)
    made_up = {"russian": ("абвгдежзиклмнопрст", " "), "arabic": ("ابتثجحدرزسشصعفقكلم", " "), "chinese": ("天地人日月山水火木金土大小上下中", "")}
    texts = ["the cat and the dog of the house " * 5] * 200
    for letters, space in made_up.values():
        first = ["".join(rng.choices(letters, k=4)) for _ in range(200)]
        other = first[:20] + ["".join(rng.choices(letters, k=4)) for _ in range(180)]
        texts += [space.join(words) for words in (first, other, first[:150] + other[150:])]
    docs = documents(spark, texts)
    signed = docs.select("doc_id", spot_signatures.signatures(docs["text"], spot_signatures.common_words(docs)).alias("s"))
    sets = [set(r["s"]) for r in signed.orderBy("doc_id").collect()][200:]
    for first, other, edited in zip(sets[::3], sets[1::3], sets[2::3]):
        assert len(first) > 30
        assert len(first & other) / len(first | other) < 0.3
        assert 0.4 < len(first & edited) / len(first | edited) < 0.9


def test_connect_long_chains_and_stars(spark):
    rng = random.Random(11)
    order = rng.sample(range(500), 500)
    chain = list(zip(order[:200], order[1:201]))
    star = [(order[300], x) for x in order[301:400]]
    links = spark.createDataFrame(chain + star, "src bigint, dst bigint")
    roots = {r["node"]: r["root"] for r in simhash.connect(links).collect()}
    for part in (order[:201], order[300:400]):
        assert all(roots.get(x, x) == min(part) for x in part)
