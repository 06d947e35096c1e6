"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cohortkit.arrays import sigmoid

# Minimum gap between adjacent thresholds, so that every grade has a non-zero probability.
MIN_GAP = 0.05


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        ).astype(float)

    def transposed(self) -> SparseRows:
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])


class OrdinalModel(NamedTuple):
    """P(grade > k) = sigmoid(features . weights - thresholds[k]), with weights shared across thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls, features: SparseRows, grades: np.ndarray, penalty: float, steps: int
    ) -> OrdinalModel:
        """Minimize the negative log-likelihood with an L1 `penalty` on the non-negative weights.

        `grades` must be consecutive integers starting at 0. Uses accelerated projected gradient descent (Beck and
        Teboulle, 2009) with per-feature scaling and backtracking line search.
        """
        n_features = features.shape[1]
        cdf = np.cumsum(np.bincount(grades))[:-1] / max(len(grades), 1)
        solution = point = np.concatenate(
            [np.zeros(n_features), np.log(cdf / (1 - cdf))]
        )
        if not len(cdf):
            return cls(solution, cdf)
        sum_squares = np.bincount(features.columns, features.values**2, n_features)
        curvature = np.concatenate([sum_squares + 1e-9, np.full(len(cdf), len(grades))])
        l1_gradient = np.concatenate([np.full(n_features, penalty), np.zeros(len(cdf))])
        lr = 1.0
        for step in range(steps):
            loss, gradient = cls(*np.split(point, [n_features])).loss_and_gradient(
                features, grades
            )
            while True:
                trial = _project_to_feasible(
                    point - lr * (gradient + l1_gradient) / curvature, n_features
                )
                loss_bound = (
                    loss
                    + gradient @ (trial - point)
                    + curvature @ (trial - point) ** 2 / (2 * lr)
                )
                if cls(*np.split(trial, [n_features])).loss(
                    features, grades
                ) <= loss_bound + 1e-9 * (1 + loss):
                    break
                lr /= 2
            point = _project_to_feasible(
                trial + step / (step + 3) * (trial - solution), n_features
            )
            solution = trial
            lr = lr * 1.1
        return cls(*np.split(solution, [n_features]))

    def exceedance(self, features: SparseRows) -> np.ndarray:
        """Return P(grade > k) for each row and threshold k."""
        return sigmoid(features.times(self.weights)[:, None] - self.thresholds)

    def loss(self, features: SparseRows, grades: np.ndarray) -> float:
        return self._likelihood(features, grades)[0]

    def loss_and_gradient(
        self, features: SparseRows, grades: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the loss and its gradient, ordered as weights followed by thresholds."""
        loss, lower_margin, upper_margin = self._likelihood(features, grades)
        p_below = sigmoid(-lower_margin)
        p_above = sigmoid(-upper_margin)
        gap_term = 1 / np.expm1(lower_margin + upper_margin)
        n_grades = len(self.thresholds) + 1
        lower_grad = np.bincount(grades, p_below + gap_term, n_grades)
        upper_grad = np.bincount(grades, p_above + gap_term, n_grades)
        return loss, np.concatenate(
            [
                features.transposed().times(p_above - p_below),
                lower_grad[1:] - upper_grad[:-1],
            ]
        )

    def _likelihood(
        self, features: SparseRows, grades: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the negative log-likelihood and each row's margins to its grade's lower and upper thresholds."""
        scores = features.times(self.weights)
        bounds = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        lower_margin = scores - bounds[grades]
        upper_margin = bounds[grades + 1] - scores
        gap_term = np.log(-np.expm1(-lower_margin - upper_margin))
        return (
            (
                np.logaddexp(0, -lower_margin)
                + np.logaddexp(0, -upper_margin)
                - gap_term
            ).sum(),
            lower_margin,
            upper_margin,
        )


def _project_to_feasible(point: np.ndarray, n_features: int) -> np.ndarray:
    weights, thresholds = np.split(point, [n_features])
    gaps = MIN_GAP * np.arange(len(thresholds))
    return np.concatenate(
        [np.maximum(weights, 0), np.maximum.accumulate(thresholds - gaps) + gaps]
    )
