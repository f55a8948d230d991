"""The two-label chain against sums over every labelling."""

from __future__ import annotations

from itertools import product

import numpy as np

from precinct.llm.chain import Chain, best_labels, marginals, train


def every_labelling(scores, chain):
    for ys in product((0, 1), repeat=len(scores)):
        total = chain.start[ys[0]] + sum(s for s, y in zip(scores, ys) if y) + sum(chain.moves[a, b] for a, b in zip(ys, ys[1:]))
        yield ys, total


def test_marginals_and_best_labels():
    rng = np.random.default_rng(1)
    for trial in range(20):
        chain = Chain(rng.normal(size=2), rng.normal(size=(2, 2)) * 2)
        sequences = [rng.normal(size=n) * 3 for n in rng.integers(1, 8, size=5)]
        first = np.concatenate([np.arange(len(s)) == 0 for s in sequences])
        found, moves = marginals(np.concatenate(sequences), first, chain)
        want, wanted_moves = [], np.zeros((2, 2))
        for s in sequences:
            labellings = list(every_labelling(s, chain))
            weights = np.exp([t for _, t in labellings])
            weights /= weights.sum()
            want.extend(sum(w * np.array(ys) for w, (ys, _) in zip(weights, labellings)))
            for w, (ys, _) in zip(weights, labellings):
                for a, b in zip(ys, ys[1:]):
                    wanted_moves[a, b] += w
            assert tuple(best_labels(s.tolist(), chain)) == max(labellings, key=lambda l: l[1])[0]
        assert np.allclose(found, want) and np.allclose(moves, wanted_moves)
    assert best_labels([], chain) == [] and len(marginals(np.zeros(0), np.zeros(0, bool), chain)[0]) == 0


def test_long_sequences_stay_finite():
    found, _ = marginals(np.full(50_000, -900.0), np.arange(50_000) == 0, Chain(np.zeros(2), np.full((2, 2), 30.0)))
    assert np.isfinite(found).all() and found.max() < 1e-6


def test_training_learns_features_and_moves():
    rng = np.random.default_rng(2)
    labels = np.repeat(rng.integers(0, 2, 400), 5)
    kinds = np.where(rng.random(len(labels)) < 0.8, labels, 1 - labels)
    weights, chain = train(kinds, np.arange(len(kinds)) % 50 == 0, labels, np.array([0, 1]), np.array([0, 1, 2]), 2)
    assert weights[1] > 0.5 > -0.5 > weights[0] and chain.moves[0, 0] > chain.moves[0, 1]
    found, _ = marginals(weights[kinds], np.arange(len(kinds)) % 50 == 0, chain)
    assert ((found > 0.5) == labels).mean() > (kinds == labels).mean() + 0.05
