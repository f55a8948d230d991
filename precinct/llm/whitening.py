"""Whitened embeddings: the leading components of their covariance, each scaled to variance one.

Entries are put on a grid of whole numbers, so sums over any number of rows are exact, and
every distinct vector counts once. The covariance, as large as the vectors are long, is
sliced by its spectrum: the signs in the LDLᵀ form of a shifted matrix tell how many
eigenvalues lie above the shift, which isolates each of the leading ones; Rayleigh quotient
iteration then finds it with its vector, and counts on both sides certify its number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.sources.tables import read_table
from precinct.storage import write_checkpoint

COMPONENTS = 16
#: An entry ``c`` lies on the grid at ``floor(GRID_STEPS * c) + GRID_ORIGIN``.
GRID_STEPS = 64
GRID_ORIGIN = 1_000_000
#: A component whose variance is below this share of the total has none to scale.
LEAST_SHARE = 1e-12
BATCH_ENTRIES = 1 << 21


def above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric ``matrix`` exceed ``shift``.

    They are the positive pivots of the LDLᵀ form of the shifted matrix (Sylvester's law of
    inertia). Pivots are chosen by Bunch and Kaufman's rule: single numbers, or blocks of two
    rows, which have one eigenvalue of each sign.
    """
    a = matrix - shift * np.eye(len(matrix))
    edge, positive = (1 + 17 ** 0.5) / 8, 0
    while len(a):
        size, swap, below = 1, None, np.abs(a[1:, 0])
        if len(below) and below.max() > 0 and abs(a[0, 0]) < edge * below.max():
            r = 1 + int(below.argmax())
            across = np.abs(np.delete(a[r], r)).max()
            if abs(a[0, 0]) * across < edge * below.max() ** 2:
                size, swap = (1, [0, r]) if abs(a[r, r]) >= edge * across else (2, [1, r])
        if swap:
            order = np.arange(len(a))
            order[swap] = order[swap[::-1]]
            a = a[np.ix_(order, order)]
        pivot, side = a[:size, :size], a[size:, :size]
        positive += 1 if size == 2 else int(pivot[0, 0] > 0)
        a = a[size:, size:] - side @ np.linalg.solve(pivot, side.T) if np.any(side) else a[size:, size:]
    return positive


def leading(matrix: np.ndarray, count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric ``matrix``, falling, and their unit vectors as rows.

    Eigenvalues closer than rounding can tell share a slice; their vectors are kept at right
    angles to each other.
    """
    size = len(matrix)
    reach = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    if reach == 0:
        return np.zeros(min(count, size)), np.eye(size)[:count]
    tight = reach * size * np.finfo(float).eps * 4
    values, vectors, known = np.zeros(0), np.zeros((0, size)), {-reach - tight: size, reach + tight: 0}
    for k in range(min(count, size)):
        while True:
            # The nearest shifts with more than k eigenvalues above, and with k or fewer.
            low = max(s for s, n in known.items() if n > k)
            high = min(s for s, n in known.items() if n <= k)
            alone = known[low] == k + 1 and known[high] == k
            if alone or high - low <= tight:
                value, vector = _iterate(matrix, (low + high) / 2, vectors[values - high <= tight], tight)
                if low - tight <= value <= high + tight and _certified(matrix, value, k, tight):
                    break
                if high - low <= tight:
                    raise ArithmeticError(f"eigenvalue {k + 1} near {value} does not have its number")
            middle = (low + high) / 2
            known[middle] = above(matrix, middle)
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors


def _certified(matrix: np.ndarray, value: float, k: int, tight: float) -> bool:
    """Whether ``value`` is eigenvalue ``k`` from 0: at most ``k`` lie above it, and more do above a hair less."""
    hair = 4 * tight
    return above(matrix, value + hair) <= k < above(matrix, value - hair)


def _iterate(matrix: np.ndarray, shift: float, apart: np.ndarray, tight: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, at right angles to the vectors ``apart``."""
    identity = np.eye(len(matrix))
    vector, settled = np.random.default_rng(len(apart)).normal(size=len(matrix)), False
    for turn in range(60):
        try:
            vector = np.linalg.solve(matrix - shift * identity, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (shift + tight) * identity, vector)
        for _ in range(2):
            vector = vector - apart.T @ (apart @ vector)
            vector = vector / np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        if settled:
            break
        settled = np.linalg.norm(matrix @ vector - value * vector) <= tight / 4
        # The first turns keep the slice's own shift, so that the quotient settles inside it.
        shift = value if turn > 1 else shift
    return value, vector


@dataclass
class Whitening:
    """Mean, components and their scales for vectors of one length; sums and count are whole numbers."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float = 0.0

    def apply(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``n`` times each point's distance from the mean, as whole numbers, and the whitened points."""
        apart = self.n * points - self.sums
        return apart, (apart / self.n) @ (self.vectors / np.sqrt(self.values)[:, None]).T


def _usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, point``: vectors with entries, all finite, on the grid."""
    whole = F.expr("size(embedding) > 0 and forall(embedding, c -> c is not null and not isnan(c) and abs(c) < double('inf'))")
    on_grid = F.transform("embedding", lambda c: F.floor(F.lit(float(GRID_STEPS)) * c.cast("double")) + F.lit(GRID_ORIGIN).cast("long"))
    return vectors.where(whole).select("vec_id", on_grid.alias("point"))


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows of ``batch`` by length of their ``point``, as row numbers and a matrix."""
    points = batch.column("point")
    lengths = points.value_lengths().to_numpy()
    for size in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == size)
        step = max(1, BATCH_ENTRIES // size)
        for part in np.split(rows, range(step, len(rows), step)):
            yield part, points.take(pa.array(part)).flatten().to_numpy().reshape(len(part), size)


def _summed(points: DataFrame, of, kind: str) -> dict[int, tuple[int, np.ndarray]]:
    """For each length of ``points``: how many there are, and the sum over them of the arrays that ``of`` gives.

    Every task adds up its own rows first, so what is shuffled depends on the number of
    tasks and the length of the vectors only.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for b in batches:
            for _, matrix in _matrices(b):
                now = held.setdefault(matrix.shape[1], [0, 0])
                now[0] += len(matrix)
                now[1] = now[1] + of(matrix)
        for size, (n, total) in held.items():
            yield pa.RecordBatch.from_pydict({"size": [size], "n": [n], "total": [total.ravel()]})

    parts = points.select("point").mapInArrow(add, f"size long, n long, total array<{kind}>")
    cells = parts.select("size", "n", F.posexplode("total").alias("place", "value")).groupBy("size", "place").agg(F.sum("n").alias("n"), F.sum("value").alias("value"))
    found = cells.groupBy("size").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("place", "value"))).alias("cells")).select("size", "n", "cells.value")
    return {r["size"]: (r["n"], np.array(r["value"])) for r in found.collect()}


def fit(vectors: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """A whitening for each length of usable vectors, from each distinct point of the grid once.

    Components without variance are left out. What reaches Spark's driver is as large as the
    covariance matrix, whatever the number of vectors.
    """
    points = write_checkpoint(_usable(vectors).select("point").distinct(), "grid_points")
    means = _summed(points, lambda m: m.sum(axis=0), "long")

    def centred(m: np.ndarray) -> np.ndarray:
        n, sums = means[m.shape[1]]
        return (n * m - sums) / n

    models = {}
    for size, (n, total) in _summed(points, lambda m: centred(m).T @ centred(m), "double").items():
        covariance = total.reshape(size, size) / n
        covariance, trace = (covariance + covariance.T) / 2, float(np.trace(covariance))
        values, directions = leading(covariance, components) if trace > 0 else (np.zeros(0), np.zeros((0, size)))
        kept = values > LEAST_SHARE * trace
        models[size] = Whitening(n, means[size][1], values[kept], directions[kept], trace)

    def whitened(m: np.ndarray) -> np.ndarray:
        _, found = models[m.shape[1]].apply(m)
        return np.vstack([found.sum(axis=0), found.T @ found])

    for size, (n, total) in _summed(points, whitened, "double").items():
        mean, *products = total.reshape(-1, len(models[size].values)) / n
        models[size].identity_error = float(np.abs(np.array(products) - np.outer(mean, mean) - np.eye(len(mean))).max())
    return models


def whiten(vectors: DataFrame, models: dict[int, Whitening]) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for every usable vector and component.

    Vectors that are null or empty, or hold null or non-finite entries, give no rows; nor do
    vectors of a length that ``models`` lacks. Repeated rows repeat. ``deviation`` is the
    exact squared distance from the mean times ``n`` squared, null beyond 64 bits.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(models)
    kind = vectors.schema["vec_id"].dataType.simpleString()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for rows, points in _matrices(b):
                model = shared.value.get(points.shape[1])
                count = len(model.values) if model else 0
                if not count:
                    continue
                apart, found = model.apply(points)
                # Whole numbers wrap around, so a sum that fits is right whatever its parts did.
                deviation = pa.array((apart * apart).sum(axis=1), mask=(apart.astype(float) ** 2).sum(axis=1) > 2.0 ** 63 * (1 - 1e-9))
                each = pa.array(np.repeat(np.arange(len(rows)), count))
                yield pa.RecordBatch.from_pydict({
                    "vec_id": b.column("vec_id").take(pa.array(rows)).take(each), "component": np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows)),
                    "n": np.full(len(each), model.n), "deviation": deviation.take(each), "whitened": found.ravel(),
                    "explained": np.tile(model.values / model.trace, len(rows)), "identity_error": np.full(len(each), model.identity_error)})

    return _usable(vectors).mapInArrow(
        project, f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding on the 16 leading components, each of variance one over the distinct vectors."""
    vectors = read_table(spark, base_dir, "embeddings")
    return whiten(vectors, fit(vectors))
