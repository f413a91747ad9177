"""In-memory logistic regression on a bounded sample of examples."""

from collections.abc import Sequence

import numpy as np

MAX_ITERATIONS = 60
TOLERANCE = 1e-3


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: Sequence[tuple[np.ndarray, np.ndarray]],
    targets: np.ndarray,
    ridge: float,
    lasso: float = 0.0,
    least_weight: float = -np.inf,
) -> tuple[float, np.ndarray]:
    """Fit `targets` in [0, 1] by coordinate descent with Newton steps, and return the bias and weights.

    Each feature is a sparse column of (example indices, values). A featureless pseudo-example with target 0.25
    keeps the bias finite and makes it negative when there is no training data.
    """
    targets = np.append(targets, 0.25)
    logits = np.zeros(len(targets))
    weights = np.zeros(len(features))
    for _ in range(MAX_ITERATIONS):
        prev_logits = logits.copy()
        probs = sigmoid(logits)
        logits -= np.clip((probs - targets).sum() / (probs @ (1 - probs)), -1, 1)
        for feature_idx, (example_idx, values) in enumerate(features):
            probs = sigmoid(logits[example_idx])
            weight = weights[feature_idx]
            hessian = (probs * (1 - probs)) @ values**2 + ridge
            newton_numerator = (
                hessian * weight
                - (probs - targets[example_idx]) @ values
                - ridge * weight
            )
            proposed_weight = (
                np.sign(newton_numerator)
                * max(abs(newton_numerator) - lasso, 0)
                / hessian
            )
            weights[feature_idx] = min(
                max(proposed_weight, least_weight, weight - 1), weight + 1
            )
            logits[example_idx] += (weights[feature_idx] - weight) * values
        if np.abs(logits - prev_logits).max() < TOLERANCE:
            break
    return float(logits[-1]), weights
