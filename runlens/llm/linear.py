"""Logistic regression on a bounded matrix, by Newton steps of conjugate gradients."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(x: np.ndarray, y: np.ndarray, ridge: float) -> np.ndarray:
    """Weights, the last one the intercept, for targets between 0 and 1."""
    x = np.hstack([x, np.ones((len(x), 1))]).astype(np.float64)
    w = np.zeros(x.shape[1])
    penalty = np.full(len(w), ridge * max(len(x), 1))
    penalty[-1] = 1e-6
    for _ in range(12):
        p = sigmoid(x @ w)
        slope = x.T @ (y - p) - penalty * w
        curve = p * (1 - p) + 1e-6
        step, left = np.zeros_like(w), slope.copy()
        way, size = left.copy(), left @ left
        enough = 1e-4 * size
        for _ in range(40):
            if size <= enough:
                break
            bent = x.T @ (curve * (x @ way)) + penalty * way
            rate = size / (way @ bent)
            step += rate * way
            left -= rate * bent
            way, size = left + way * (left @ left) / size, left @ left
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w
