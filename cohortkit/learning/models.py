"""Fitted classifiers (dense layers or tree ensembles) and the link that maps their output to a probability."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from cohortkit.arrays import sigmoid
from cohortkit.compact import CompactMatrix, Matrix
from cohortkit.learning.trees import StoredTrees, Trees
from cohortkit.operators.scaling import ScalerParams
from cohortkit.protocol import FOREST

LAYERS_TYPE = "array<struct<weights array<array<double>>, bias array<double>>>"

_ROWS_PER_PRODUCT = 768


def apply_scales(
    scaler_params: Sequence[ScalerParams],
    columns: Sequence[str],
    raw_features: np.ndarray,
) -> np.ndarray:
    """Impute and scale `raw_features`, a matrix of `columns` with NaN for missing values."""
    values = raw_features[
        :, [columns.index(params.feature) for params in scaler_params]
    ]
    fill_value, center, scale = (
        np.array([params[1:] for params in scaler_params]).reshape(-1, 3).T
    )
    return (np.where(np.isfinite(values), values, fill_value) - center) / scale


@dataclass(frozen=True)
class Layers:
    """Dense layers stored as (inputs x units weights, biases), with ReLU hidden activations and a single output."""

    layers: Sequence[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def from_records(cls, records: Sequence[dict]) -> Layers:
        return cls(
            [
                (np.array(layer["weights"]).T.copy(), np.array(layer["bias"]))
                for layer in records
            ]
        )

    def to_records(self) -> list[dict]:
        return [
            {"weights": weights.T.tolist(), "bias": bias.tolist()}
            for weights, bias in self.layers
        ]

    def output(self, features: Matrix) -> np.ndarray:
        """Run the forward pass, padding batches to a fixed shape so identical rows round identically."""
        if isinstance(features, CompactMatrix):
            (weights, bias), *remaining_layers = self.layers
            batch_starts = range(0, max(1, len(features)), _ROWS_PER_PRODUCT)
            values = (
                np.vstack(
                    [
                        features[start : start + _ROWS_PER_PRODUCT] @ weights
                        for start in batch_starts
                    ]
                )
                + bias
            )
            return (
                Layers(remaining_layers).output(np.maximum(values, 0))
                if remaining_layers
                else values[:, 0]
            )
        padded = np.pad(features, ((0, -len(features) % _ROWS_PER_PRODUCT), (0, 0)))
        result = np.empty(len(padded))
        for start in range(0, len(padded), _ROWS_PER_PRODUCT):
            values = np.ascontiguousarray(padded[start : start + _ROWS_PER_PRODUCT])
            for weights, bias in self.layers[:-1]:
                values = np.maximum(values @ weights + bias, 0)
            weights, bias = self.layers[-1]
            result[start : start + _ROWS_PER_PRODUCT] = (values * weights[:, 0]).sum(
                axis=1
            ) + bias[0]
        return result[: len(features)]


class Link(NamedTuple):
    """Map raw model output to a probability: average over `votes` trees if set, otherwise apply the sigmoid."""

    base_margin: float
    votes: int | None

    def __call__(self, output: np.ndarray) -> np.ndarray:
        return output / self.votes if self.votes else sigmoid(self.base_margin + output)


@dataclass(frozen=True)
class Model:
    """A classifier fitted on scaled features. It can also score raw values if `scales` is set.

    `history` has one record per epoch or tree of an iterative fit and is not persisted. `votes` is the number of
    trees in a forest, since `body` may store a single tree as several subtrees.
    """

    family: str
    body: Layers | Trees | StoredTrees
    base_margin: float = 0.0
    scales: Sequence[ScalerParams] = ()
    history: Sequence[tuple] = ()
    votes: int | None = None

    @property
    def link(self) -> Link:
        return Link(
            self.base_margin,
            (self.votes or self.body.tree_count) if self.family == FOREST else None,
        )
