"""The random field against every labelling of short sequences; all scores are made up here."""

from itertools import product

import numpy as np
import pytest

from rainline.llm import crf


def labellings(scores, moves):
    """Each labelling of one sequence with its score."""
    for labels in product(range(scores.shape[1]), repeat=len(scores)):
        yield labels, sum(scores[i, y] for i, y in enumerate(labels)) + sum(moves[a, b] for a, b in zip(labels, labels[1:]))


@pytest.mark.parametrize("n_labels", [2, 3])
def test_marginals_and_best_labels_equal_trying_all(n_labels):
    rng = np.random.default_rng(n_labels)
    lengths = np.array([4, 0, 1, 6, 2])
    scores, moves = rng.normal(0, 2, (lengths.sum(), n_labels)), rng.normal(0, 2, (n_labels, n_labels))
    found, best = crf.marginals(scores, moves, lengths), crf.viterbi(scores, moves, lengths)
    for start, length in zip(np.cumsum(lengths) - lengths, lengths):
        if not length:
            continue
        every = list(labellings(scores[start:start + length], moves))
        weights = np.exp([score for _, score in every])
        want = np.zeros((length, n_labels))
        for (labels, _), weight in zip(every, weights / weights.sum()):
            want[range(length), labels] += weight
        assert np.allclose(found[start:start + length], want)
        assert tuple(best[start:start + length]) == max(every, key=lambda e: e[1])[0]


def test_very_long_and_no_sequences():
    scores = np.full((5000, 2), 500.0)
    assert np.allclose(crf.marginals(scores, np.zeros((2, 2)), np.array([5000])), 0.5)
    none = np.zeros((0, 2))
    assert crf.marginals(none, np.zeros((2, 2)), np.array([], int)).shape == (0, 2)
    assert len(crf.viterbi(none, np.zeros((2, 2)), np.array([], int))) == 0


def test_training_learns_labels_that_only_neighbours_tell():
    rng = np.random.default_rng(1)
    # A label repeats the one before, but for the first, which a feature tells.
    firsts = rng.integers(0, 2, 60)
    lengths = np.full(60, 5)
    labels = np.repeat(firsts, 5)
    features = np.zeros((300, 2))
    features[np.arange(0, 300, 5), firsts] = 1
    field = crf.train(features, labels, lengths, 2)
    assert (crf.viterbi(features @ field.weights, field.moves, lengths) == labels).all()
