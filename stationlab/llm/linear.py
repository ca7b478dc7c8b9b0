"""A linear classifier with hinge loss, fitted by dual coordinate descent."""

from __future__ import annotations

import numpy as np


def fit_hinge(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, width: int, cost: float = 1.0,
              epochs: int = 12, seed: int = 0) -> np.ndarray:
    """Weights that minimise ``|w|^2 / 2 + cost * sum(max(0, 1 - y w.x))``.

    ``rows`` are sparse ``(indices, values)``; give a bias as a constant
    feature. Each step solves the dual problem for one example exactly and
    updates the weights at once. Both classes get the same total cost.
    """
    signs = np.where(labels > 0, 1.0, -1.0)
    share = np.where(signs > 0, (signs > 0).mean(), (signs < 0).mean())
    bounds = cost * 0.5 / np.maximum(share, 1e-9)
    norms = np.array([float(values @ values) for _, values in rows])
    dual, weights = np.zeros(len(rows)), np.zeros(width)
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        moved = 0.0
        for i in order.permutation(len(rows)):
            if not norms[i]:
                continue
            at, values = rows[i]
            gradient = signs[i] * float(weights[at] @ values) - 1
            new = min(max(dual[i] - gradient / norms[i], 0.0), bounds[i])
            if new != dual[i]:
                weights[at] += (new - dual[i]) * signs[i] * values
                moved = max(moved, abs(new - dual[i]) / bounds[i])
                dual[i] = new
        if moved < 1e-3:
            break
    return weights
