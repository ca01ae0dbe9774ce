"""L1-regularised logistic regression with soft labels, for training sets of bounded size."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MAX_ITERATIONS = 1500


class SparseMatrix(NamedTuple):
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        products = self.values * vector[self.columns]
        return np.bincount(self.rows, products, self.shape[0]).astype(float, copy=False)

    def transposed(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def beside(self, other: SparseMatrix) -> SparseMatrix:
        return SparseMatrix(
            np.concatenate([self.rows, other.rows]),
            np.concatenate([self.columns, other.columns + self.shape[1]]),
            np.concatenate([self.values, other.values]),
            (self.shape[0], self.shape[1] + other.shape[1]),
        )


def to_sparse(dense: np.ndarray) -> SparseMatrix:
    rows, columns = np.nonzero(dense)
    return SparseMatrix(rows, columns, dense[rows, columns].astype(float), dense.shape)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: SparseMatrix,
    targets: np.ndarray,
    counts: np.ndarray,
    l1: float | np.ndarray,
    lowest: float | np.ndarray = -np.inf,
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the total log loss plus the `l1` penalty.

    Each row represents `counts` examples with mean label `targets`. `lowest` is a lower bound on
    the weights. A pseudo-example with label 0.5 and no features keeps the intercept finite when a
    class is missing. With an empty training set, every predicted probability is 0.5.

    Uses accelerated proximal gradient descent with restarts, scaling each coordinate's step size
    by a bound on its curvature.
    """
    n_rows, n_features = features.shape
    intercept_column = to_sparse(np.ones((n_rows + 1, 1)))
    design = features._replace(shape=(n_rows + 1, n_features)).beside(intercept_column)
    targets = np.append(targets, 0.5)
    counts = np.append(counts, 1.0)
    l1 = np.append(np.broadcast_to(l1, n_features), 0.0)
    lowest = np.append(np.broadcast_to(lowest, n_features), -np.inf)

    abs_design = design._replace(values=np.abs(design.values))
    curvature = (
        abs_design.transposed().times(
            counts * abs_design.times(np.ones(n_features + 1))
        )
        / 4
    )
    step = 1 / np.maximum(curvature, 1e-12)

    weights = lookahead = np.zeros(n_features + 1)
    momentum_steps = 0
    for _ in range(MAX_ITERATIONS):
        errors = counts * (sigmoid(design.times(lookahead)) - targets)
        updated = lookahead - step * design.transposed().times(errors)
        proximal = np.maximum(
            np.sign(updated) * np.maximum(np.abs(updated) - step * l1, 0), lowest
        )
        descent_direction = (proximal - lookahead) / step
        delta = proximal - weights
        momentum_steps = momentum_steps + 1 if descent_direction @ delta > 0 else 0
        weights = proximal
        lookahead = proximal + delta * momentum_steps / (momentum_steps + 3)
        if np.abs(descent_direction).max() < 1e-3:
            break
    return float(weights[-1]), weights[:-1]
