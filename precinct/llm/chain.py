"""Linear-chain conditional random fields with two labels.

Sequences are laid end to end. Each step is a 2 x 2 matrix from the label before to the
label here, and the first step of a sequence ignores what stands before it, so one scan
serves any number of sequences. The scan works on many stretches of steps side by side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Chain:
    """``start``: scores of the first label; ``moves``: scores from each label (row) to the next."""

    start: np.ndarray
    moves: np.ndarray

    @classmethod
    def flat(cls) -> Chain:
        return cls(np.zeros(2), np.zeros((2, 2)))


def _steps(scores: np.ndarray, first: np.ndarray, chain: Chain) -> np.ndarray:
    """Matrices ``[from, to, step]``; ``scores`` favour label 1 and ``first`` marks where sequences begin."""
    scores = np.clip(scores, -50, 50)
    here = np.exp(np.stack([np.minimum(-scores, 0), np.minimum(scores, 0)]))
    return np.where(first, np.exp(chain.start)[None, :, None], np.exp(chain.moves)[:, :, None]) * here[None]


def marginals(scores: np.ndarray, first: np.ndarray, chain: Chain) -> tuple[np.ndarray, np.ndarray]:
    """Each step's probability of label 1, and the expected moves summed over all steps but the first ones."""
    n = len(scores)
    if n == 0:
        return np.zeros(0), np.zeros((2, 2))
    length = int(np.ceil(np.sqrt(n)))
    stretches = -(-n // length)
    steps = np.ones((2, 2, stretches * length))
    steps[:, :, :n] = _steps(scores, first, chain)
    steps = np.ascontiguousarray(steps.reshape(2, 2, stretches, length).transpose(3, 0, 1, 2))

    # What a whole stretch does to the labels before it, then the labels at every stretch's edges.
    whole = np.broadcast_to(np.eye(2)[:, :, None], (2, 2, stretches))
    for m in steps:
        whole = (whole[:, :, None] * m[None]).sum(axis=1)
        whole = whole / whole.sum(axis=(0, 1))
    before, after = np.ones((2, stretches)), np.ones((2, stretches))
    for k in range(1, stretches):
        v = before[:, k - 1] @ whole[:, :, k - 1]
        before[:, k] = v / v.sum()
    for k in range(stretches - 1, 0, -1):
        v = whole[:, :, k] @ after[:, k]
        after[:, k - 1] = v / v.sum()

    forward, backward = np.empty((length, 2, stretches)), np.empty((length, 2, stretches))
    previous = np.empty((length, 2, stretches))
    for k in range(length):
        previous[k] = before
        before = (before[:, None] * steps[k]).sum(axis=0)
        forward[k] = before = before / before.sum(axis=0)
    for k in range(length - 1, -1, -1):
        backward[k] = after
        after = (steps[k] * after[None]).sum(axis=1)
        after = after / after.sum(axis=0)

    def flat(a: np.ndarray) -> np.ndarray:
        return np.moveaxis(a, 0, -1).reshape(*a.shape[1:-1], -1)[..., :n]

    both = flat(forward * backward)
    pairs = flat(previous[:, :, None] * steps * backward[:, None])[:, :, ~first]
    return both[1] / both.sum(axis=0), (pairs / pairs.sum(axis=(0, 1))).sum(axis=2)


def best_labels(scores: list[float], chain: Chain) -> list[int]:
    """The most probable labels of one sequence (Viterbi); a tie goes to label 0."""
    if not scores:
        return []
    (aa, ab), (ba, bb) = chain.moves.tolist()
    zero, one = float(chain.start[0]), float(chain.start[1]) + scores[0]
    back = []
    for s in scores[1:]:
        back.append((int(one + ba > zero + aa), int(one + bb > zero + ab)))
        zero, one = max(zero + aa, one + ba), max(zero + ab, one + bb) + s
    labels = [int(one > zero)]
    for b in reversed(back):
        labels.append(b[labels[-1]])
    return labels[::-1]


def train(kinds: np.ndarray, first: np.ndarray, labels: np.ndarray, features: np.ndarray, ends: np.ndarray, width: int,
          rounds: int = 50, rate: float = 0.3, decay: float = 0.1) -> tuple[np.ndarray, Chain]:
    """Feature weights and chain that maximise the likelihood of ``labels``.

    Steps of one kind (such as one word) share features: step ``t`` has those of kind
    ``kinds[t]``, which are ``features[ends[k]:ends[k + 1]]``, numbers below ``width``.
    Gradient steps are scaled for each weight (Adam); ``decay`` pulls weights to zero.
    """
    counts = np.diff(ends)
    owner = np.repeat(np.arange(len(counts)), counts)
    parts = [np.zeros(width), np.zeros(2), np.zeros((2, 2))]
    mean, spread = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    observed = np.zeros((2, 2))
    later = np.flatnonzero(~first)
    np.add.at(observed, (labels[later - 1], labels[later]), 1)
    started = np.bincount(labels[first], minlength=2)
    for k in range(1, rounds + 1):
        chain = Chain(parts[1], parts[2])
        kind_scores = np.bincount(owner, parts[0][features], minlength=len(counts))
        found, moves = marginals(kind_scores[kinds], first, chain)
        wrong = np.bincount(kinds, labels - found, minlength=len(counts))
        start = np.array([(1 - found[first]).sum(), found[first].sum()])
        slopes = [np.bincount(features, wrong[owner], minlength=width), started - start, observed - moves]
        for i, slope in enumerate(slopes):
            slope = slope - decay * parts[i]
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            spread[i] = 0.99 * spread[i] + 0.01 * slope ** 2
            parts[i] = parts[i] + rate * (mean[i] / (1 - 0.9 ** k)) / (np.sqrt(spread[i] / (1 - 0.99 ** k)) + 1e-8)
    return parts[0], Chain(parts[1], parts[2])
