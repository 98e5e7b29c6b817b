"""Penalised logistic regression on a bounded sample, using cyclic coordinate descent.

Each coordinate takes a soft-thresholded Newton step within a trust region (Genkin, Lewis and
Madigan, "Large-Scale Bayesian Logistic Regression for Text Categorization", 2007).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# A sparse column of the design matrix: the row indices and values of its nonzero entries.
Feature = tuple[np.ndarray, np.ndarray]

# The fit converges when a pass over all features reduces the objective by less than this fraction.
_TOLERANCE = 1e-3


def probability(log_odds: Column) -> Column:
    """Convert a column of log odds to probabilities with the logistic function."""
    return 1 / (1 + F.exp(-log_odds))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Apply the logistic function to an array without overflow."""
    return 0.5 * (1 + np.tanh(log_odds / 2))


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of label 1, smoothed to stay finite even if a class is absent."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def log_loss(log_odds: np.ndarray, labels: np.ndarray) -> float:
    """Return the negative log likelihood of the labels."""
    return float(np.logaddexp(0, log_odds).sum() - log_odds @ labels)


def fit_logistic(
    features: Sequence[Feature],
    labels: np.ndarray,
    lasso: float | np.ndarray,
    ridge: float = 0.0,
    non_negative: bool = False,
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the total log loss plus the penalties."""
    intercept = prior_log_odds(labels)
    weights = np.zeros(len(features))
    if len(np.unique(labels)) < 2:
        return intercept, weights
    lasso = np.broadcast_to(lasso, weights.shape)
    trust_radius = np.ones(len(features))
    margins = np.full(len(labels), intercept)
    prev_objective = np.inf
    while True:
        for j, (rows, values) in enumerate(features):
            probs = sigmoid(margins[rows])
            gradient = values @ (probs - labels[rows]) + ridge * weights[j]
            hessian = np.square(values) @ (probs * (1 - probs)) + ridge + 1e-9
            numerator = hessian * weights[j] - gradient
            target = np.sign(numerator) * max(abs(numerator) - lasso[j], 0) / hessian
            step = (max(target, 0) if non_negative else target) - weights[j]
            step = min(max(step, -trust_radius[j]), trust_radius[j])
            trust_radius[j] = min(max(2 * abs(step), trust_radius[j] / 2), 2)
            weights[j] += step
            margins[rows] += step * values
        probs = sigmoid(margins)
        intercept_step = np.clip(
            (labels - probs).sum() / (probs @ (1 - probs) + 1e-9), -1, 1
        )
        intercept = intercept + float(intercept_step)
        margins = margins + intercept_step
        loss = log_loss(margins, labels)
        objective = loss + lasso @ np.abs(weights) + ridge / 2 * weights @ weights
        if prev_objective - objective < _TOLERANCE * (objective + 1):
            return intercept, weights
        prev_objective = objective
