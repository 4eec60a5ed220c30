"""Optimisers for fitting linear classifiers to bounded samples of labelled data."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

SparseRow = tuple[np.ndarray, np.ndarray]

_TEMPERATURES = np.geomspace(0.02, 50, 321)
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader with elastic-net penalties (McMahan et al., 2013).

    Uses per-coordinate learning rates. A weight stays at exactly zero until the magnitude of its
    accumulated gradient exceeds ``l1``, which keeps the model sparse.
    """

    rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 0.02
    l2: float = 0.02
    epochs: int = 2

    def fit(
        self, rows: Sequence[SparseRow], labels: np.ndarray, shape: tuple
    ) -> np.ndarray:
        """Fit a multinomial logistic regression and return its (features, classes) weight matrix."""
        linear_acc = np.zeros(shape, np.float32)
        squared_acc = np.zeros(shape, np.float32)
        for _ in range(self.epochs):
            for (features, values), label in zip(rows, labels):
                linear = linear_acc.take(features, axis=0)
                squared = squared_acc.take(features, axis=0)
                weights = self._leader(linear, squared)
                error = softmax(values @ weights)
                error[label] -= 1
                gradient = np.outer(values, error)
                squared_acc[features] = new_squared = squared + gradient**2
                inverse_rate_delta = (
                    np.sqrt(new_squared) - np.sqrt(squared)
                ) / self.rate
                linear_acc[features] = linear + gradient - inverse_rate_delta * weights
        return self._leader(linear_acc, squared_acc)

    def _leader(self, linear_acc: np.ndarray, squared_acc: np.ndarray) -> np.ndarray:
        quadratic_term = (self.smoothing + np.sqrt(squared_acc)) / self.rate + self.l2
        return (np.clip(linear_acc, -self.l1, self.l1) - linear_acc) / quadratic_term


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the softmax temperature that minimises log loss (Guo et al., 2017).

    Labels are Laplace-smoothed, as a perfectly classified sample would drive the temperature to zero.
    """
    num_examples, num_classes = logits.shape
    if num_examples == 0:
        return 1.0
    targets = (num_examples * np.eye(num_classes)[labels] + 1) / (
        num_examples + num_classes
    )

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return np.logaddexp.reduce(scaled, axis=1).sum() - (targets * scaled).sum()

    return float(min(_TEMPERATURES, key=loss))


def fit_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss and return its weights and bias.

    ``labels`` must be 1 or -1. Each Newton step solves a ridge regression on the examples that
    violate the margin (Keerthi and DeCoste, 2005).
    """
    features = np.hstack([features, np.ones((len(features), 1), features.dtype)])
    penalty = np.append(np.ones(features.shape[1] - 1), 1e-6)

    def hinge_losses(weights: np.ndarray) -> np.ndarray:
        return np.maximum(0, 1 - labels * (features @ weights.astype(features.dtype)))

    def objective(weights: np.ndarray) -> float:
        return penalty @ weights**2 + costs @ hinge_losses(weights) ** 2

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        violates_margin = hinge_losses(weights) > 0
        sqrt_costs = np.sqrt(costs[violates_margin])
        weighted_support = features[violates_margin] * sqrt_costs[:, None]
        hessian = weighted_support.T @ weighted_support + np.diag(penalty)
        step = (
            np.linalg.solve(
                hessian, (sqrt_costs * labels[violates_margin]) @ weighted_support
            )
            - weights
        )
        best_weights = min(
            (weights + step / 2**halvings for halvings in range(8)), key=objective
        )
        if objective(best_weights) > (1 - 1e-4) * objective(weights):
            break
        weights = best_weights
    return weights[:-1], float(weights[-1])
