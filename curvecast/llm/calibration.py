"""Turn a classifier's raw values into probabilities."""

from __future__ import annotations

import numpy as np


def fit_logistic(values: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None, ridge: float = 1e-2) -> np.ndarray:
    """Slope and intercept of P(label 1) = 1 / (1 + exp(-(slope * value + intercept))), by Newton's method.

    labels may be shares between 0 and 1.  A small ridge keeps separable data finite.
    """
    x = np.stack([values, np.ones_like(values)], 1).astype(float)
    weights = np.ones(len(x)) if weights is None else weights
    beta = np.zeros(2)
    for _ in range(50):
        p = sigmoid(x @ beta)
        hessian = (x * (weights * p * (1 - p))[:, None]).T @ x + ridge * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (weights * (labels - p)) - ridge * beta)
        beta = beta + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return beta


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -500, 500)))
