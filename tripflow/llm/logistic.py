"""Sparse logistic regression for a sample of bounded size."""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np

_L1, _L2 = 0.2, 0.002
_N_SWEEPS = 40
# The intercept is regularized toward this value, so no row is predicted positive without evidence.
_PRIOR_INTERCEPT = -5.0


@dataclass(frozen=True)
class FeatureMatrix:
    """A sparse feature matrix in coordinate (COO) format, plus a few dense columns."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_columns: int
    dense: np.ndarray

    def with_dense(self, column: np.ndarray) -> FeatureMatrix:
        return replace(self, dense=np.column_stack([self.dense, column]))


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    dense_weights: np.ndarray
    sparse_weights: np.ndarray

    def probabilities(self, features: FeatureMatrix) -> np.ndarray:
        products = features.values * self.sparse_weights[features.columns]
        sparse_logits = np.bincount(
            features.rows, products, minlength=len(features.dense)
        )
        return _sigmoid(
            self.intercept + features.dense @ self.dense_weights + sparse_logits
        )


def fit_logistic(features: FeatureMatrix, target: np.ndarray) -> LinearModel:
    """Fit on rows whose `target` is not NaN, constraining sparse weights to be non-negative.

    Uses coordinate descent on the elastic-net loss, with Newton steps clipped to [-1, 1] (Genkin,
    Lewis and Madigan, "Large-scale Bayesian logistic regression for text categorization", 2007).
    """
    labeled_rows = np.flatnonzero(~np.isnan(target))
    entries = np.flatnonzero(~np.isnan(target[features.rows]))
    entries = entries[np.argsort(features.columns[entries], kind="stable")]
    column_offsets = np.searchsorted(
        features.columns[entries], np.arange(features.n_columns + 1)
    )
    rows, values = features.rows[entries], features.values[entries]
    columns = [
        (labeled_rows, column)
        for column in (np.ones(len(labeled_rows)), *features.dense[labeled_rows].T)
    ]
    n_dense = len(columns)
    columns += [
        (rows[start:stop], values[start:stop])
        for start, stop in pairwise(column_offsets)
    ]

    prior = np.append(_PRIOR_INTERCEPT, np.zeros(len(columns) - 1))
    weights = prior.copy()
    logits = np.full(len(target), _PRIOR_INTERCEPT)
    for _ in range(_N_SWEEPS):
        for column, (rows, values) in enumerate(columns):
            is_sparse = column >= n_dense
            predicted = _sigmoid(logits[rows])
            penalty_gradient = _L2 * (weights[column] - prior[column]) + _L1 * is_sparse
            gradient = (predicted - target[rows]) @ values + penalty_gradient
            if is_sparse and weights[column] == 0 and gradient >= 0:
                continue
            hessian = (predicted * (1 - predicted)) @ values**2 + _L2
            min_step = -min(1.0, weights[column]) if is_sparse else -1.0
            step = min(1.0, max(min_step, -gradient / hessian))
            weights[column] += step
            logits[rows] += step * values
    return LinearModel(float(weights[0]), weights[1:n_dense], weights[n_dense:])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
