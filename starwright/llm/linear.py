"""Logistic regression on a bounded in-memory sample."""

from __future__ import annotations

import numpy as np


def fit_logistic(x: np.ndarray, y: np.ndarray, l2: float = 1e-4, steps: int = 300,
                 weight: np.ndarray | None = None) -> np.ndarray:
    """Weights (features + 1, outputs) of one independent binary classifier per column of `y`.

    `x` is (rows, features), `y` (rows, outputs) holds 0 or 1; the last weight row is
    the bias, which is not penalised.  `weight` weighs the rows, 1 on average.  Accelerated gradient descent with the step set
    by the largest curvature, so no learning rate is tuned.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)]).astype(np.float32)
    y = y.astype(np.float32)
    share = (np.ones(len(x)) if weight is None else weight)[:, None].astype(np.float32) / len(x)
    v = np.ones(x.shape[1], np.float32)
    for _ in range(20):
        v = x.T @ (share * (x @ v)[:, None])[:, 0]
        v /= np.linalg.norm(v) or 1
    curvature = 0.3 * float((share[:, 0] * (x @ v) ** 2).sum()) + l2
    penalty = np.full((x.shape[1], 1), l2, np.float32)
    penalty[-1] = 0
    w = np.zeros((x.shape[1], y.shape[1]), np.float32)
    ahead, momentum = w, 1.0
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        new = ahead - (x.T @ (share * (p - y)) + penalty * ahead) / curvature
        following = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead = new + (momentum - 1) / following * (new - w)
        w, momentum = new, following
    return w
