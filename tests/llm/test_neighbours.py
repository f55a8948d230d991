"""Neighbours against exact inner products: recall, ties, copies and unusable vectors."""

from __future__ import annotations

import numpy as np

from precinct.llm.neighbours import search

SCHEMA = "vec_id long, embedding array<float>, label int"


def exact(vectors: dict[int, np.ndarray], query: int, count: int):
    scores = sorted((-float(vectors[query] @ v), i) for i, v in vectors.items() if i != query)
    return [(i, -s) for s, i in scores[:count]]


def test_recall_on_vectors_of_any_length(spark):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(4000, 24)) * rng.uniform(0.5, 1.5, size=(4000, 1))
    vectors = {k: v.astype(np.float32).astype(float) for k, v in enumerate(data)}
    table = spark.createDataFrame([(k, v.tolist(), 0) for k, v in vectors.items()], SCHEMA)
    rows = search(table, table.where("vec_id % 20 = 0"), 10).collect()
    assert len(rows) == 200 * 10
    hits = 0
    for q in range(0, 4000, 20):
        own = sorted((r for r in rows if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert all(abs(r.score - vectors[q] @ vectors[r.vec_id]) < 1e-9 for r in own)
        hits += len({r.vec_id for r in own} & {i for i, _ in exact(vectors, q, 10)})
    assert hits / 2000 >= 0.9


def test_recall_with_a_few_long_vectors(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(6000, 64))
    data *= np.where(np.arange(6000) % 100 == 7, 10, 1)[:, None] / np.linalg.norm(data, axis=1, keepdims=True)
    vectors = data.astype(np.float32).astype(float)
    table = spark.createDataFrame([(k, v.tolist(), 0) for k, v in enumerate(vectors)], SCHEMA)
    found = {(r.query_id, r.vec_id) for r in search(table, table.where("vec_id % 60 = 0")).collect()}
    products = vectors[::60] @ vectors.T
    products[np.arange(100), np.arange(0, 6000, 60)] = -np.inf
    nearest = np.argsort(-products, axis=1)[:, :20]
    assert sum((60 * q, i) in found for q, row in enumerate(nearest.tolist()) for i in row) / nearest.size >= 0.95


def test_copies_ties_and_unusable_vectors(spark):
    good = {k: np.array([1.0, 0.0]) for k in range(0, 60)} | {100: np.array([0.0, 1.0]), 101: np.array([0.5, 5.0]), 102: np.array([-1.0, 0.0])}
    bad = [(200, None, 0), (220, [0.0, 0.0], 0), (240, [1.0, None], 0), (260, [float("nan"), 1.0], 0), (280, [float("inf"), 1.0], 0), (300, [1.0], 0), (320, [], 0)]
    table = spark.createDataFrame([(k, v.tolist(), 0) for k, v in good.items()] + bad, SCHEMA)
    rows = search(table, table.where("vec_id % 20 = 0"), 5).collect()
    for q in (0, 20, 40, 100):
        assert [(r.vec_id, r.score) for r in sorted((r for r in rows if r.query_id == q), key=lambda r: r["rank"])] == exact(good, q, 5)
    assert {r.query_id for r in rows} == {0, 20, 40, 100}
    assert search(table.limit(0), table.limit(0)).count() == 0
    assert search(table.where("vec_id = 100"), table).where("query_id = 100").count() == 0
