"""Small models fitted on tables of bounded size."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, truth: np.ndarray, counts: np.ndarray | None = None, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression, the constant first; ``truth`` may hold probabilities."""
    x = np.column_stack([np.ones(len(x)), x])
    share = np.full(len(x), 1 / max(len(x), 1)) if counts is None else counts / max(counts.sum(), 1)
    w = np.zeros(x.shape[1])
    for _ in range(50):  # Newton steps; the ridge keeps them finite
        p = sigmoid(x @ w)
        slope = x.T @ (share * (truth - p)) - ridge * w
        bend = (x * (share * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w = w + np.linalg.solve(bend, slope)
    return w
