"""Monotone calibration of scores by the pool-adjacent-violators method."""

from __future__ import annotations

import numpy as np


def isotonic_fit(scores: np.ndarray, targets: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Knots ``(x, y)`` of a non-decreasing map from score to expected target.

    Neighbouring blocks whose means fall are pooled; each remaining block
    becomes one knot at its mean score, and :func:`isotonic_apply`
    interpolates between knots, so different scores seldom tie.  An empty
    input gives one knot at one half.
    """
    if len(scores) == 0:
        return np.array([0.0]), np.array([0.5])
    order = np.argsort(scores, kind="stable")
    x = np.asarray(scores, dtype=float)[order]
    y = np.asarray(targets, dtype=float)[order]
    w = np.ones(len(x)) if weights is None else np.asarray(weights, dtype=float)[order]
    blocks: list[list[float]] = []  # weight, sum of w*x, sum of w*y
    for xi, yi, wi in zip(x, y, w, strict=True):
        blocks.append([wi, wi * xi, wi * yi])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][0] >= blocks[-1][2] * blocks[-2][0]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    table = np.array(blocks)
    return table[:, 1] / table[:, 0], table[:, 2] / table[:, 0]


def isotonic_apply(knots: tuple[np.ndarray, np.ndarray], scores: np.ndarray) -> np.ndarray:
    """Calibrated values in 0..1 of raw scores."""
    return np.clip(np.interp(scores, knots[0], knots[1]), 0.0, 1.0)
