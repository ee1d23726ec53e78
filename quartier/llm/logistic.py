"""Logistic regression for a small number of dense features, and score calibration built on it."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_NEWTON_STEPS = 50


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def with_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])


class QuadraticLoss(NamedTuple):
    """A quadratic loss term, ``slope @ w + w @ curvature @ w / 2``. Terms are additive across rows and tasks."""

    slope: np.ndarray
    curvature: np.ndarray

    @classmethod
    def of_log_loss(
        cls, design: np.ndarray, targets: np.ndarray, weights: np.ndarray
    ) -> QuadraticLoss:
        """Return the second-order Taylor approximation of the given rows' log loss around ``weights``."""
        probabilities = sigmoid(design @ weights)
        hessian = (design.T * (probabilities * (1 - probabilities))) @ design
        return cls(design.T @ (probabilities - targets) - hessian @ weights, hessian)


def fit_logistic(
    design: np.ndarray,
    targets: np.ndarray,
    ridge: float,
    extra_loss: QuadraticLoss | None = None,
) -> np.ndarray:
    """Minimise log loss + ridge penalty + ``extra_loss`` using Newton's method. The last column is the intercept."""
    n_weights = design.shape[1]
    linear_term, hessian = extra_loss or (np.zeros(n_weights), 0)
    hessian = hessian + np.diag([ridge] * (n_weights - 1) + [1e-2])

    def compute_loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + (linear_term + hessian @ weights / 2) @ weights
        )

    weights = np.zeros(n_weights)
    for _ in range(_NEWTON_STEPS):
        data_loss = QuadraticLoss.of_log_loss(design, targets, weights)
        step = (
            -np.linalg.solve(
                data_loss.curvature + hessian, data_loss.slope + linear_term
            )
            - weights
        )
        while (
            compute_loss(weights + step) > compute_loss(weights)
            and np.abs(step).max() > 1e-9
        ):
            step /= 2
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_platt_scaling(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling weights that map held-out scores, plus an intercept, to the log odds of a positive label.

    Labels are smoothed by class counts, so few rows or a single class give moderate odds, and no rows give even odds.
    """
    n_positives = labels.sum()
    targets = np.where(
        labels,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    return fit_logistic(with_intercept(scores), targets, ridge=0.1)
