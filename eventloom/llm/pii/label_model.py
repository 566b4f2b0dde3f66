"""Estimate labeler accuracies from their agreement alone (Dawid and Skene, 1979).

The model assumes that each labeler that votes is correct with some probability (its accuracy),
independently of the others.
"""

import numpy as np
from numpy.typing import ArrayLike

from eventloom.llm.linear import log_odds, sigmoid

# The prior is equivalent to 20 votes per labeler at 90% accuracy. It breaks the symmetry between
# the two classes and keeps estimates stable when there are few candidates.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.9, 20

# Cap the accuracy because labelers are never fully independent.
_MAX_ACCURACY = 0.95

_TOLERANCE = 1e-9
_MAX_ITERATIONS = 1000


def estimate_accuracies(
    votes: np.ndarray,
    counts: np.ndarray,
    base_rate: float,
    min_accuracies: ArrayLike = 0.5,
) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximization.

    Each row of `votes` is a vote pattern with a 1, 0 or -1 per labeler, and `counts` is the number
    of candidates with each pattern. `base_rate` is the fraction of positive candidates. Patterns
    with a single vote are ignored because they carry no information about agreement. Estimates are
    bounded below by `min_accuracies`.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    n_votes = counts @ (votes != 0) + _PRIOR_VOTES
    for _ in range(_MAX_ITERATIONS):
        n_positive = counts * compute_posteriors(votes, accuracies, base_rate)
        n_correct = n_positive @ (votes > 0) + (counts - n_positive) @ (votes < 0)
        estimates = (n_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / n_votes
        previous = accuracies
        accuracies = np.clip(estimates, min_accuracies, _MAX_ACCURACY)
        if np.abs(accuracies - previous).max() < _TOLERANCE:
            break
    return accuracies


def compute_posteriors(
    votes: np.ndarray, accuracies: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the posterior probability of the positive class for each vote pattern."""
    return sigmoid(log_odds(base_rate) + votes @ log_odds(accuracies))
