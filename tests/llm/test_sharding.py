from __future__ import annotations

import random

from pyspark.sql import functions as F

from pedalflow.llm import sharding
from tests.llm.helpers import ODD_TEXTS, documents


def test_sizes_are_near_equal_and_slots_without_gaps(spark):
    rng = random.Random(9)
    texts = [*ODD_TEXTS, *("y" * rng.randrange(300) for _ in range(1500)), *["copy" * 20] * 700]
    rows = sharding.assign_shards(documents(spark, texts), 7).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    assert all(r["size"] == len((texts[r["doc_id"]] or "").encode()) + 8 for r in rows)
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(7)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows if r["size"] < 4000) + 0.02 * sizes[0] + 5008
    for s in range(7):
        slots = sorted(r["slot"] for r in rows if r["shard"] == s)
        assert slots == list(range(len(slots)))


def test_places_do_not_depend_on_partitions(spark):
    docs = documents(spark, [str(i) * 5 for i in range(300)])
    columns = ["doc_id", "shard", "slot"]
    a, b = (sharding.assign_shards(d, 4).select(columns) for d in (docs, docs.repartition(13, F.rand(1))))
    assert sorted(a.collect()) == sorted(b.collect())


def test_repeated_missing_and_no_rows(spark):
    docs = documents(spark, ["a"] * 6 + [None], [1, 1, 1, 1, None, None, 2])
    assert sharding.assign_shards(docs, 3).count() == 7
    assert sharding.assign_shards(docs.limit(0), 3).count() == 0
