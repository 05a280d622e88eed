"""A linear-chain conditional random field with two labels, over many sequences at once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

STEEPEST = 30.0


class Chain(NamedTuple):
    """``weights`` score label 1 for each feature number; ``moves[a, b]`` scores label a before b; ``start`` label 1 first."""

    weights: np.ndarray
    moves: np.ndarray
    start: float


def _forward(steps: np.ndarray, width: int) -> np.ndarray:
    """Running products of 2x2 matrices ``(n, 2, 2)``, each scaled to sum 1, applied to a row vector.

    The stream is cut into rows of ``width`` that advance side by side; a
    short second pass carries the vector from row to row.
    """
    rows = steps.reshape(-1, width, 2, 2)
    done = np.empty_like(rows)
    now = rows[:, 0]
    done[:, 0] = now = now / now.sum(axis=(1, 2), keepdims=True)
    for i in range(1, width):
        a, b = now, rows[:, i]
        now = a[:, :, :1] * b[:, :1, :] + a[:, :, 1:] * b[:, 1:, :]
        now /= now.sum(axis=(1, 2), keepdims=True)
        done[:, i] = now
    carried = np.empty((len(rows), 2))
    u, v = 0.5, 0.5
    for i, ((a, b), (c, d)) in enumerate(done[:, -1].tolist()):
        carried[i] = u, v
        u, v = u * a + v * c, u * b + v * d
        u, v = u / (u + v), v / (u + v)
    return (carried[:, None, :1] * done[:, :, 0] + carried[:, None, 1:] * done[:, :, 1]).reshape(-1, 2)


def marginals(model: Chain, scores: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of label 1 at each place, and the expected count of each move, by forward-backward.

    ``scores`` holds all sequences one after another, ``at`` their offsets.
    """
    n = len(scores)
    if not n:
        return np.zeros(0), np.zeros((2, 2))
    odds = np.exp(np.clip(scores, -STEEPEST, STEEPEST))
    steps = np.empty((n, 2, 2))
    steps[:] = np.exp(model.moves)
    first = at[:-1][np.diff(at) > 0]
    steps[first] = (1.0, np.exp(model.start))  # equal rows: nothing is carried over from the sequence before
    steps[:, :, 1] *= odds[:, None]
    width = max(1, int(np.sqrt(n)))
    pad = np.broadcast_to(np.full((2, 2), 0.25), (-n % width, 2, 2))
    ahead = _forward(np.concatenate((steps, pad)), width)[:n]
    ahead /= ahead.sum(axis=1, keepdims=True)
    # Backward, position i sees the product of the steps after it: the same scan on transposed steps from the end.
    later = np.concatenate((steps[1:], np.full((1, 2, 2), 0.25)))[::-1].transpose(0, 2, 1)
    behind = _forward(np.concatenate((later, pad)), width)[:n][::-1]
    both = ahead * behind
    share = both[:, 1] / both.sum(axis=1)
    inner = np.ones(n, bool)
    inner[first] = False
    inner = np.flatnonzero(inner)
    pairs = ahead[inner - 1, :, None] * steps[inner] * behind[inner, None, :]
    return share, (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def fit(features: np.ndarray, labels: np.ndarray, at: np.ndarray, size: int, rounds: int = 80, decay: float = 1.0) -> Chain:
    """Fit a chain to labelled sequences by gradient steps on the penalised likelihood.

    ``features`` lists the numbers (below ``size``) of each place's features.
    """
    first = at[:-1][np.diff(at) > 0]
    inner = np.ones(len(labels), bool)
    inner[first] = False
    inner = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[inner - 1], labels[inner]), 1)
    flat = features.ravel()
    counts = np.bincount(flat, minlength=size) + decay
    values = np.zeros(size + 5)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1):
        model = Chain(values[:size], values[size : size + 4].reshape(2, 2), float(values[-1]))
        share, moves = marginals(model, model.weights[features].sum(axis=1), at)
        pull = np.bincount(flat, np.repeat(labels - share, features.shape[1]), size) - decay * model.weights
        slope = np.concatenate(
            (pull / counts, ((seen - moves) / max(1, len(inner))).ravel(), [(labels[first] - share[first]).mean()])
        )
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        values = values + 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return Chain(values[:size], values[size : size + 4].reshape(2, 2), float(values[-1]))
