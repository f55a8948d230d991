"""Whitened embeddings against a plain eigendecomposition, and eigenvalue counts against one too."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from precinct.llm.whitening import above, fit, leading, whiten, whitened_embeddings
from precinct.sources.tables import read_table

SCHEMA = "vec_id long, embedding array<float>, component int"


def check(rows, vectors, components=16):
    """Compare ``rows`` with components computed from ``vectors``, (vec_id, entries) of one length."""
    points = {i: [math.floor(64 * c) + 1_000_000 for c in v] for i, v in vectors}
    distinct = np.array(sorted(set(map(tuple, points.values()))), float)
    centred = distinct - distinct.mean(axis=0)
    covariance = centred.T @ centred / len(distinct)
    values = np.linalg.eigvalsh(covariance)[::-1][:components]
    values = values[values > 1e-12 * np.trace(covariance)]
    by_component = defaultdict(dict)
    sums = distinct.astype(np.int64).sum(axis=0).tolist()
    for r in rows:
        by_component[r.component][r.vec_id] = r.whitened
        assert r.n == len(distinct) and r.identity_error < 1e-9
        assert r.deviation == sum((len(distinct) * x - s) ** 2 for x, s in zip(points[r.vec_id], sums))
        assert r.explained == pytest.approx(values[r.component - 1] / np.trace(covariance), rel=1e-9)
    assert set(by_component) == set(range(1, len(values) + 1))
    first = {p: i for i, p in sorted(((i, tuple(p)) for i, p in points.items()), reverse=True) for p, i in [(p, i)]}
    found = np.array([[by_component[k][first[tuple(map(int, p))]] for k in sorted(by_component)] for p in distinct])
    assert np.abs(found.T @ found / len(distinct) - np.eye(len(values))).max() < 1e-8
    # Back in the space of the points, each component is an eigenvector: V u = e u.
    axes = (found / np.sqrt(values)).T @ centred / len(distinct)
    assert np.abs(covariance @ axes.T - axes.T * values).max() < 1e-8 * values[0]


def test_components_equal_a_plain_decomposition(spark):
    rng = np.random.default_rng(2)
    data = (rng.normal(size=(600, 24)) * rng.uniform(0.1, 2, size=24)).astype(np.float32).astype(float)
    vectors = [(k, v.tolist()) for k, v in enumerate(data)] + [(k + 600, data[0].tolist()) for k in range(300)]
    table = spark.createDataFrame([(i, v, 0) for i, v in vectors], SCHEMA).repartition(5)
    check(whiten(table, fit(table)).collect(), vectors)


def test_the_embeddings_table(spark, small):
    vectors = [(r.vec_id, r.embedding) for r in read_table(spark, small, "embeddings").collect()]
    vectors = [(i, v) for i, v in vectors if v and all(c is not None and math.isfinite(c) for c in v)]
    rows = whitened_embeddings(spark, small).collect()
    assert len(rows) == 16 * len(vectors)
    check(rows, vectors)


def test_unusable_short_and_flat_vectors(spark):
    bad = [(1, None, 0), (2, [], 0), (3, [1.0, None, 0.0], 0), (4, [float("nan"), 1.0, 0.0], 0), (5, [1.0, float("-inf"), 0.0], 0)]
    flat = [(k, [float(k % 5), 2.0, 1.0], 0) for k in range(10, 30)]
    rare = [(40, [1.0, 1.0], 0), (41, [3.0, 1.0], 0), (42, [7.0], 0), (None, [3.0, 1.0], 0)]
    table = spark.createDataFrame(bad + flat + rare, SCHEMA)
    rows = whiten(table, fit(table)).collect()
    assert {r.component for r in rows} == {1}
    check([r for r in rows if r.vec_id and r.vec_id < 40], [(i, v) for i, v, _ in flat])
    assert sorted((r.vec_id or 0, abs(round(r.whitened, 9))) for r in rows if not r.vec_id or r.vec_id >= 40) == [(0, 1.0), (40, 1.0), (41, 1.0)]
    assert whiten(table.limit(0), fit(table.limit(0))).count() == 0
    assert whiten(table.where(F.col("vec_id") < 6), fit(table.where(F.col("vec_id") < 6))).count() == 0


@settings(max_examples=150, deadline=None)
@given(st.integers(1, 12), st.integers(0, 10_000), st.booleans())
def test_counts_and_slices(size, seed, repeated):
    rng = np.random.default_rng(seed)
    turn, _ = np.linalg.qr(rng.normal(size=(size, size)))
    wanted = np.sort(rng.integers(-3, 4, size) if repeated else rng.normal(size=size) * 10.0 ** rng.integers(-3, 4, size))[::-1]
    matrix = (turn * wanted) @ turn.T
    matrix = (matrix + matrix.T) / 2
    for shift in rng.normal(size=5) * 3:
        assert above(matrix, shift) == (wanted > shift).sum()
    values, vectors = leading(matrix, size)
    norm = max(1e-300, np.abs(wanted).max())
    assert np.abs(values - wanted).max() <= 1e-11 * norm
    assert np.abs(vectors @ vectors.T - np.eye(size)).max() < 1e-6
    assert np.abs(matrix @ vectors.T - vectors.T * values).max() <= 1e-11 * norm
