"""Cumulative-link ordinal regression on sparse binary features.

An example's score is the sum of its features' weights, and ``P(grade <= k) = sigmoid(threshold[k] - score)``.
All grades share the weights and differ only in their ordered thresholds.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_MAX_SWEEPS = 200
_CONVERGENCE_TOLERANCE = 1e-3
# Revisit zero-weight features at this interval. Other sweeps update only the active set.
_FULL_SWEEP_EVERY = 25


def fit_cumulative_link(
    feature_rows: Sequence[np.ndarray],
    labels: np.ndarray,
    counts: np.ndarray,
    l1_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights and increasing thresholds by coordinate descent with Newton steps.

    ``feature_rows`` lists the indices of the examples containing each feature. ``labels`` encodes the grades as
    consecutive integers from 0, and ``counts`` gives each example's frequency. ``l1_penalty`` is the L1 penalty in
    log-likelihood per unit of weight, which keeps uninformative or redundant features at exactly zero.
    """
    cum_probs = np.cumsum(np.bincount(labels, counts))[:-1] / counts.sum()
    thresholds = np.concatenate(
        [[-np.inf], np.log(cum_probs / (1 - cum_probs)), [np.inf]]
    )
    weights = np.zeros(len(feature_rows))
    scores = np.zeros(len(labels))

    for sweep in range(_MAX_SWEEPS):
        is_full_sweep = sweep % _FULL_SWEEP_EVERY == 0 or sweep == 1
        largest_step = 0.0
        for feature in (
            range(len(feature_rows)) if is_full_sweep else np.flatnonzero(weights)
        ):
            rows = feature_rows[feature]
            cdf_low, cdf_high = (
                _sigmoid(thresholds[labels[rows] + offset] - scores[rows])
                for offset in (0, 1)
            )
            gradient = counts[rows] @ (1 - cdf_low - cdf_high) + l1_penalty
            hessian = counts[rows] @ (
                cdf_low * (1 - cdf_low) + cdf_high * (1 - cdf_high)
            )
            step = max(_newton_step(gradient, hessian), -weights[feature])
            weights[feature] += step
            scores[rows] += step
            largest_step = max(largest_step, abs(step))
        for k in range(1, len(thresholds) - 1):
            step = _threshold_step(k, thresholds, labels, counts, scores)
            thresholds[k] += step
            largest_step = max(largest_step, abs(step))
        if is_full_sweep and largest_step < _CONVERGENCE_TOLERANCE:
            break
    return weights, thresholds[1:-1]


def _threshold_step(
    k: int,
    thresholds: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    scores: np.ndarray,
) -> float:
    """Return the Newton step for threshold ``k``, clipped to half the gap to each neighbour to preserve ordering."""
    rows = np.flatnonzero((labels == k - 1) | (labels == k))
    cdf_low, cdf_high = (
        _sigmoid(thresholds[labels[rows] + offset] - scores[rows]) for offset in (0, 1)
    )
    cdf_k = _sigmoid(thresholds[k] - scores[rows])
    gradients = (
        np.where(labels[rows] == k, 1, -1)
        * cdf_k
        * (1 - cdf_k)
        / np.maximum(cdf_high - cdf_low, 1e-12)
    )
    step = _newton_step(
        counts[rows] @ gradients,
        counts[rows] @ (gradients**2 + gradients * (1 - 2 * cdf_k)),
    )
    return float(
        np.clip(
            step,
            (thresholds[k - 1] - thresholds[k]) / 2,
            (thresholds[k + 1] - thresholds[k]) / 2,
        )
    )


def _newton_step(gradient: float, hessian: float) -> float:
    """Return the Newton step, clipped to [-1, 1] because the loss has almost no curvature far from its minimum."""
    return min(max(-gradient / max(hessian, 1e-9), -1.0), 1.0)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
