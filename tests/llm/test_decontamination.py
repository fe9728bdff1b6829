from __future__ import annotations

import random
import re

from pedalflow.llm import decontamination
from tests.llm.helpers import ODD_TEXTS, documents, random_words


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def by_hand(text, items, size):
    words, hit, found = plain_words(text), set(), set()
    for item, item_text in items:
        own = plain_words(item_text)
        for i in range(max(1, len(own) - size + 1)) if own else ():
            window = own[i : i + size]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found |= {str(item)} - {"None"}
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


def test_matches_a_search_by_hand(spark, monkeypatch):
    rng = random.Random(4)
    items = [(i, random_words(rng, n, 30)) for i, n in enumerate([1, 2, 4, 5, 6, 9, 12, 20])]
    items += [(3, items[3][1]), (99, None), (100, ""), (None, random_words(rng, 7, 30)), (101, "Tail é")]
    texts = [*ODD_TEXTS, "tail É tail é", "TAIL, é!"]
    for _ in range(60):
        parts = [random_words(rng, rng.randrange(12), 30)]
        for _ in range(rng.randrange(3)):
            words = (rng.choice(items)[1] or "").split()
            cut = rng.randrange(len(words) + 1)
            parts += [" ".join(words[cut : cut + rng.randrange(3, 9)]).upper(), random_words(rng, rng.randrange(5), 30)]
        texts.append(" ".join(parts))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for block in (1_000_000, 10):  # in one block, and in several
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
        rows = decontamination.find_items(documents(spark, texts), benchmark, window_words=5).collect()
        assert len(rows) == len(texts)
        for row in rows:
            got = row["n_words"], row["n_hit"], row["item_ids"], row["contaminated"]
            assert got == by_hand(texts[row["doc_id"]], items, 5)
            assert sum(e - s for s, e in zip(row["hit_starts"], row["hit_ends"])) == row["n_hit"]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id bigint, text string")
    row = decontamination.find_items(documents(spark, ["a b"]), none).first()
    assert (row["n_words"], row["n_hit"], row["item_ids"], row["contaminated"]) == (2, 0, [], False)
    assert decontamination.find_items(documents(spark, ["a"]).limit(0), none).count() == 0
