"""Contiguous shards: balance, gapless slots, and order."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

from precinct.llm.sharding import shard_documents


def test_shards_are_contiguous_and_balanced(documents):
    rng = random.Random(1)
    texts = ["é" * rng.randrange(300) for _ in range(2000)] + [None, "", "x" * 20_000]
    rows = shard_documents(documents(texts).repartition(5), shards=7).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    assert [r.size for r in rows] == [len((t or "").encode()) + 16 for t in texts]
    assert [r.text_crc32 for r in rows] == [zlib.crc32((t or "").encode()) for t in texts]
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(s == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(7))
    target = sum(sizes.values()) / 7
    assert all(abs(s - target) <= max(r.size for r in rows) for s in sizes.values())


def test_odd_tables(documents):
    assert shard_documents(documents([])).count() == 0
    rows = shard_documents(documents([(5, "a")] * 90), shards=9).collect()
    assert sorted((r.shard, r.slot) for r in rows) == [(s, k) for s in range(9) for k in range(10)]
    clash = documents(["a", "b"]).withColumnsRenamed({"lang": "shard", "source": "size"})
    assert [r.slot for r in shard_documents(clash, shards=2).orderBy("doc_id").collect()] == [0, 0]
