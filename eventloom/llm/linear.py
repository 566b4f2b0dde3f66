"""Solvers for small linear models fitted on a bounded sample."""

from collections.abc import Sequence

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def log_odds(probabilities: np.ndarray) -> np.ndarray:
    """Convert probabilities to log odds."""
    return np.log(probabilities) - np.log1p(-probabilities)


def fit_hinge(
    rows: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    n_features: int,
    cost: float,
    tolerance: float = 0.01,
    max_passes: int = 200,
) -> np.ndarray:
    """Fit linear SVM weights w that minimize |w|^2 / 2 + cost * sum(max(0, 1 - label * w.row)).

    Each row is a sparse vector of (distinct feature indices, values), and each label is -1 or +1.
    Uses dual coordinate descent (Hsieh et al., 2008), optimizing one example's dual variable at a
    time within [0, `cost`]. Shrinking skips examples at a bound until the active set converges,
    after which all examples are checked again.
    """
    weights = np.zeros(n_features)
    duals = np.zeros(len(rows))
    squared_norms = np.array([values @ values for _, values in rows])
    rng = np.random.default_rng(0)
    active_indices = all_indices = np.flatnonzero(squared_norms)
    for _ in range(max_passes):
        max_violation, updated_indices = 0.0, []
        for i in rng.permutation(active_indices):
            features, values = rows[i]
            gradient = labels[i] * (weights[features] @ values) - 1
            new_dual = min(max(duals[i] - gradient / squared_norms[i], 0.0), cost)
            if new_dual != duals[i]:
                weights[features] += (new_dual - duals[i]) * labels[i] * values
                duals[i], max_violation = new_dual, max(max_violation, abs(gradient))
                updated_indices.append(i)
        if max_violation <= tolerance and len(active_indices) == len(all_indices):
            break
        active_indices = updated_indices if max_violation > tolerance else all_indices
    return weights


def fit_logistic(
    features: np.ndarray,
    values: np.ndarray,
    targets: np.ndarray,
    offsets: np.ndarray,
    penalty: float,
    n_steps: int = 400,
) -> np.ndarray:
    """Fit L2-regularized logistic regression weights to target probabilities.

    Example i has `values[i]` at the indices `features[i]`, and baseline log odds of `offsets[i]`.
    Uses Nesterov accelerated gradient descent, with each weight's step size set by an upper bound
    on its curvature.
    """
    flat_features = features.ravel()
    abs_values = np.abs(values)
    curvature = (
        penalty
        + np.bincount(
            flat_features, (abs_values * abs_values.sum(1, keepdims=True)).ravel()
        )
        / 4
    )
    weights = lookahead = np.zeros(len(curvature))
    for step in range(n_steps):
        errors = sigmoid(offsets + (lookahead[features] * values).sum(1)) - targets
        gradient = (
            np.bincount(flat_features, (values * errors[:, None]).ravel())
            + penalty * lookahead
        )
        weights, prev_weights = lookahead - gradient / curvature, weights
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights
