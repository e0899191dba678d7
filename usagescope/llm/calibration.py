"""Logistic curves that turn scores into probabilities."""

from __future__ import annotations

import numpy as np


def logistic_curve(x: np.ndarray, y: np.ndarray, n: np.ndarray | int = 1) -> tuple[np.ndarray, float]:
    """Slopes and offset of a logistic curve over the columns of `x`, by Newton's method. Each row counts `n` times.

    A light pull draws the slopes towards 0, and a column whose slope would be negative gets 0. Without both
    classes in `y` the curve is flat, and as good as 1 if there are only ones, else 0.
    """
    slopes = np.zeros(x.shape[1])
    if not 0 < y.sum() < len(y):
        return slopes, 20.0 if len(y) and y.all() else -20.0
    used = np.ones(len(slopes), bool)
    while True:
        design, w = np.column_stack([x[:, used], np.ones(len(x))]), np.zeros(used.sum() + 1)
        pull = np.append(np.full(used.sum(), 0.02), 1e-6)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
            step = np.linalg.solve((design.T * (n * p * (1 - p))) @ design + np.diag(pull), design.T @ (n * (y - p)) - pull * w)
            w += np.clip(step, -5, 5)
            if np.abs(step).max() < 1e-6:
                break
        if (w[:-1] >= 0).all():
            slopes[used] = w[:-1]
            return slopes, float(w[-1])
        used[np.flatnonzero(used)[w[:-1] < 0]] = False
