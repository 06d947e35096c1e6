"""Hyperparameters for the four model families."""

from __future__ import annotations

import math
from dataclasses import dataclass

from cohortkit.protocol import SEED

# The leaves of a boosted tree are tracked in a single integer bitmask.
MAX_BOOSTED_LEAVES = 32
MAX_FOREST_BINS = 32_768


@dataclass(frozen=True)
class LogisticSettings:
    """Logistic regression hyperparameters.

    The objective is `c` times the weighted log loss plus half the sum of squared coefficients.
    """

    c: float = 1.0
    max_iter: int = 100

    def __post_init__(self) -> None:
        _require_positive(self, "c", "max_iter")


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    A `max_depth` of None is unlimited. `max_features` is "sqrt", "log2" (both rounded down) or None for all features.

    Features with more than `max_bins` distinct values are discretized into that many quantile bins. More bins need
    larger histograms, and 256 or more take two bytes per value instead of one.
    """

    n_estimators: int = 100
    max_depth: int | None = None
    min_samples_leaf: int = 1
    min_samples_split: int = 2
    max_features: str | None = "sqrt"
    max_bins: int = 255
    seed: int = SEED

    def __post_init__(self) -> None:
        _require_positive(self, "n_estimators", "max_depth", "min_samples_leaf")
        if not 2 <= self.max_bins <= MAX_FOREST_BINS:
            raise ValueError(f"max_bins must lie between 2 and {MAX_FOREST_BINS}")
        if self.max_features not in ("sqrt", "log2", None):
            raise ValueError(
                f"max_features must be 'sqrt', 'log2' or None, got {self.max_features!r}"
            )

    @property
    def depth_limit(self) -> float:
        return self.max_depth or math.inf

    def features_per_split(self, num_features: int) -> int:
        choices = {
            "sqrt": math.isqrt(num_features),
            "log2": num_features.bit_length() - 1,
            None: num_features,
        }
        return max(1, choices[self.max_features])


@dataclass(frozen=True)
class NetworkSettings:
    """Neural network hyperparameters.

    `alpha` scales the L2 penalty (half the sum of squared weights) relative to the loss summed over `batch_size` rows.

    Training stops after more than `patience` consecutive epochs that fail to improve the best accuracy by
    `tolerance`, or after `max_iter` epochs.
    """

    hidden_layer_sizes: tuple[int, ...] = (100,)
    alpha: float = 1e-4
    learning_rate_init: float = 1e-3
    max_iter: int = 200
    batch_size: int = 200
    patience: int = 10
    tolerance: float = 1e-4
    seed: int = SEED

    def __post_init__(self) -> None:
        _require_positive(self, "learning_rate_init", "max_iter", "batch_size")


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters.

    `max_iter` is the maximum number of trees. A `max_depth` of None is unlimited.

    With more than `early_stopping_above` rows, 10% are held out for validation, and training stops once `patience`
    consecutive trees fail to reduce the validation loss by more than `tolerance`.
    """

    learning_rate: float = 0.1
    max_iter: int = 100
    max_depth: int | None = None
    max_leaf_nodes: int = 31
    min_samples_leaf: int = 20
    l2_regularization: float = 0.0
    early_stopping_above: int = 10_000
    patience: int = 10
    tolerance: float = 1e-7

    def __post_init__(self) -> None:
        _require_positive(
            self,
            "learning_rate",
            "max_iter",
            "max_depth",
            "min_samples_leaf",
            "patience",
        )
        if not 2 <= self.max_leaf_nodes <= MAX_BOOSTED_LEAVES:
            raise ValueError(
                f"max_leaf_nodes must lie between 2 and {MAX_BOOSTED_LEAVES}"
            )


def _require_positive(settings: object, *names: str) -> None:
    for name in names:
        value = getattr(settings, name)
        if value is not None and not value > 0:
            raise ValueError(f"{name} must be positive, got {value}")
