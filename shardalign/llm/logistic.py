"""Logistic regression for small feature matrices, fitted where the job is planned."""

from __future__ import annotations

import numpy as np


def with_constant(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))])


def fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Coefficients, the constant last, by Newton's method with a ridge penalty on all but the constant.

    One class alone, or no rows, gives coefficients of zero and a finite constant.
    """
    x = with_constant(np.asarray(x, float))
    weight = np.ones(len(x)) if weight is None else weight
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = probability(x @ beta)
        gradient = x.T @ (weight * (y - p)) - penalty * beta
        hessian = (x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        beta += step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return beta


def probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


def predict(x: np.ndarray, beta: np.ndarray) -> np.ndarray:
    return probability(with_constant(x) @ beta)
