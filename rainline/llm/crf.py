"""A linear-chain conditional random field over many sequences at once, in numpy.

Sequences lie one after the other; ``lengths`` cuts them. ``scores`` holds what
each position's features say for each label, ``moves`` what a change of label
from one position to the next adds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass
class Field:
    weights: np.ndarray  # (features, labels)
    moves: np.ndarray  # (labels, labels)


def _steps(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """For step 0, 1, ... the rows of all sequences that are long enough."""
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    for t in range(int(sizes[0]) if len(sizes) else 0):
        yield starts[:np.searchsorted(-sizes, -t)] + t


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _forward_backward(scores: np.ndarray, moves: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log sums over all labellings up to and from each position, and of each position's sequence as a whole."""
    ahead, behind, total = scores.copy(), np.zeros_like(scores), np.zeros(len(scores))
    steps = list(_steps(lengths))
    for rows in steps[1:]:
        ahead[rows] += _logsumexp(ahead[rows - 1][:, :, None] + moves, 1)
    for rows in steps[:0:-1]:
        behind[rows - 1] = _logsumexp(moves + (scores[rows] + behind[rows])[:, None, :], 2)
    total[:] = _logsumexp(ahead + behind, 1) if len(scores) else 0
    return ahead, behind, total


def marginals(scores: np.ndarray, moves: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The probability of each label at each position."""
    ahead, behind, total = _forward_backward(scores, moves, lengths)
    return np.exp(ahead + behind - total[:, None])


def viterbi(scores: np.ndarray, moves: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The labels of each sequence's best labelling."""
    best, back = scores.copy(), np.zeros(scores.shape, np.int64)
    steps = list(_steps(lengths))
    for rows in steps[1:]:
        ways = best[rows - 1][:, :, None] + moves
        back[rows] = ways.argmax(1)
        best[rows] += ways.max(1)
    labels = best.argmax(1) if len(best) else np.zeros(0, np.int64)
    for rows in steps[:0:-1]:
        labels[rows - 1] = back[rows, labels[rows]]
    return labels


def train(features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, n_labels: int, penalty: float = 1e-3,
          rounds: int = 200, rate: float = 0.1) -> Field:
    """Fit weights by gradient steps (Adam) on the penalised log likelihood; no randomness."""
    n = max(1, len(features))
    inner = np.ones(len(features), bool)
    inner[(np.cumsum(lengths) - lengths)[lengths > 0]] = False
    after = np.flatnonzero(inner)
    truth = np.eye(n_labels)[labels]
    seen = np.zeros((n_labels, n_labels))
    np.add.at(seen, (labels[after - 1], labels[after]), 1)
    shape = (features.shape[1] + n_labels, n_labels)
    theta, first, second = np.zeros(shape), np.zeros(shape), np.zeros(shape)
    for step in range(1, rounds + 1):
        weights, moves = theta[:-n_labels], theta[-n_labels:]
        scores = features @ weights
        ahead, behind, total = _forward_backward(scores, moves, lengths)
        expected = np.exp(ahead[after - 1][:, :, None] + moves + (scores[after] + behind[after])[:, None, :]
                          - total[after][:, None, None]).sum(0)
        slope = np.vstack([features.T @ (np.exp(ahead + behind - total[:, None]) - truth), expected - seen]) / n
        slope += penalty * theta
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        theta = theta - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return Field(theta[:-n_labels], theta[-n_labels:])
