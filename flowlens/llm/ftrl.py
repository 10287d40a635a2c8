"""Sparse multinomial logistic regression with FTRL-Proximal, and temperature scaling.

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (KDD 2013), and Guo, Pleiss, Sun
and Weinberger, "On Calibration of Modern Neural Networks" (ICML 2017).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader with per-coordinate learning rates and elastic-net penalties.

    The optimiser state has shape (2, features, classes) and holds the adjusted gradient sums (z in
    the paper) and the squared gradient sums (n). Weights are derived from the state and are exactly
    zero when ``abs(z) <= l1``.
    """

    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss."""
        z, n = state
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self,
        state: np.ndarray,
        feature_indices: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> None:
        """Update the state in place from one sparse example. Feature indices must be unique."""
        active_state = state[:, feature_indices]
        weights = self.weights(active_state)
        errors = softmax(values @ weights)
        errors[label] -= 1
        gradient = np.outer(values, errors)
        n = active_state[1] + gradient**2
        sigma = (np.sqrt(n) - np.sqrt(active_state[1])) / self.alpha
        state[:, feature_indices] = active_state[0] + gradient - sigma * weights, n


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 if there are no examples.

    Labels are smoothed with Laplace's rule of succession; otherwise, perfectly classified data
    would drive the temperature to zero. The loss is convex in the inverse temperature, so
    bisection finds the point where its derivative is zero.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - smoothing) + smoothing / logits.shape[1]
    )
    low, high = 0.05, 20.0
    while high / low > 1.0001:
        middle = (low * high) ** 0.5
        overconfident = ((softmax(logits / middle) - targets) * logits).sum() > 0
        low, high = (middle, high) if overconfident else (low, middle)
    return high
