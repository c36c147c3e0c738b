"""A sparse linear classifier that minimises the non-negative positive-unlabelled (nnPU) risk.

There are no labelled negatives, so their risk is estimated by subtracting the positives'
contribution from the unlabelled risk (Kiryo et al., 2017). With class prior ``p``, the total is:

    p * loss(positives as 1) + max(0, loss(unlabelled as 0) - p * loss(positives as 0))

The difference is negative only when the model overfits the labelled positives.
"""

import numpy as np

STEPS = 400
LEARNING_RATE = 0.15

# Margin of a row with no active features, corresponding to a score of 0.05.
BIAS = -3.0

# Feature dropout: each step keeps only this fraction of the features. Otherwise, correlated
# features split the weight between them, and rows with only one of them become false negatives.
KEPT_FEATURE_FRACTION = 0.25

# Typical decay rates for Adam's first and second moment estimates.
_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.99


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def risk_gradient(
    margins: np.ndarray,
    positive_weights: np.ndarray,
    unlabelled_weights: np.ndarray,
    prior: float,
) -> np.ndarray:
    """Return the gradient of the sigmoid-loss risk with respect to each row's margin.

    ``positive_weights`` and ``unlabelled_weights`` are the normalised row weights in each sample.
    When the negative-class risk is below zero, its gradient is reversed to correct overfitting.
    """
    scores = sigmoid(margins)
    negative_weights = unlabelled_weights - prior * positive_weights
    sign = 1.0 if negative_weights @ scores >= 0 else -1.0
    return (
        (sign * negative_weights - prior * positive_weights * (sign > 0))
        * scores
        * (1 - scores)
    )


def fit_weights(
    rows: np.ndarray,
    columns: np.ndarray,
    positive_weights: np.ndarray,
    unlabelled_weights: np.ndarray,
    prior: float,
    penalty: float,
    seed: int,
) -> np.ndarray:
    """Fit feature weights for a sparse binary matrix with COO indices ``rows`` and ``columns``.

    Weights are non-negative: a feature can only raise a score, so benign text cannot offset toxic
    content. ``penalty`` is the L1 regularisation strength.
    """
    rng = np.random.default_rng(seed)
    weights = np.zeros(columns.max(initial=-1) + 1)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        keep_mask = (rng.random(len(weights)) < KEPT_FEATURE_FRACTION)[columns]
        active_rows = rows[keep_mask]
        active_cols = columns[keep_mask]
        margins = BIAS + np.bincount(
            active_rows, weights[active_cols], len(positive_weights)
        )
        margin_gradient = risk_gradient(
            margins, positive_weights, unlabelled_weights, prior
        )
        gradient = (
            np.bincount(active_cols, margin_gradient[active_rows], len(weights))
            + penalty
        )
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SCALE_MOMENTUM) * (gradient**2 - second_moment)
        denominator = np.sqrt(second_moment / (1 - _SCALE_MOMENTUM**step)) + penalty
        weights = np.maximum(weights - LEARNING_RATE * first_moment / denominator, 0)
    return weights
