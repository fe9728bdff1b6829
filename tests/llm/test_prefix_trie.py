from __future__ import annotations

import hashlib
import random

import pytest

from pedalflow.llm import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string, node string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256"]


def by_hand(rows, ids):
    paths = {c: [] for c in ids}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        paths[conv].append((role or "", text or ""))
    members = {}
    for conv, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(tuple(path[:d]), []).append(conv)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[: len(n)] == n and len(m) > len(n) for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("ids_per_part", [5000, 3])
def test_matches_a_tree_by_hand(spark, monkeypatch, ids_per_part):
    monkeypatch.setattr(prefix_trie, "IDS_PER_PART", ids_per_part)
    monkeypatch.setattr(prefix_trie, "ROWS_PER_RUN", 4)
    rng = random.Random(5)
    # Made-up turns with few different texts, so that conversations share long beginnings.
    rows = [
        (conv, turn, rng.choice(["user", None]), rng.choice(["", None, "é😀"]) if rng.random() < 0.15 else "same")
        for conv in range(-20, 60)
        for turn in range(rng.choice([1, 3, 8, 20]))
    ]
    rows += [(100, None, "user", "a"), (100, 0, "user", "b"), (100, 0, "user", "b"), (100, 0, None, "c")]
    ids = {r[0] for r in rows} | {500, 501}
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows] + [(None, 0, "user", "a", "x", "y")], SCHEMA)
    found = prefix_trie.build_trie(turns, spark.createDataFrame([(i,) for i in ids], "conv_id bigint"))
    assert sorted((tuple(r) for r in found.select(COLUMNS).collect()), key=repr) == by_hand(rows, ids)


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie.build_trie(spark.createDataFrame([], SCHEMA)).count() == 0
