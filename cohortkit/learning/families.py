"""The four model families of the study, with their baseline settings and search spaces."""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np

from cohortkit.learning.boosting import train_boosting
from cohortkit.learning.forest import train_forests
from cohortkit.learning.logistic import train_logistic
from cohortkit.learning.models import Model
from cohortkit.learning.network import train_networks
from cohortkit.learning.settings import (
    BoostingSettings,
    ForestSettings,
    LogisticSettings,
    NetworkSettings,
)
from cohortkit.learning.shards import Shards
from cohortkit.learning.training_set import NO_FOLD, FitSpec, TrainingSet
from cohortkit.protocol import BOOSTING, FOREST, LOGISTIC, NETWORK


@dataclass(frozen=True)
class Family:
    """A model family. Random search samples `draws` points from `grid`, each overriding the `searched` settings."""

    name: str
    train: Callable[[Shards, Sequence[FitSpec]], list[Model]]
    baseline: Any
    searched: Any
    grid: Mapping[str, Sequence]
    draws: int

    def candidates(self, seed: int) -> list[Any]:
        """Sample candidate settings from the grid without replacement, independently of other families."""
        shape = [len(values) for values in self.grid.values()]
        points = range(math.prod(shape))
        sampled_points = random.Random(f"{self.name}:{seed}").sample(
            points, min(self.draws, len(points))
        )
        grid_coords = (
            zip(self.grid, np.unravel_index(point, shape), strict=True)
            for point in sampled_points
        )
        return [
            replace(self.searched, **{name: self.grid[name][i] for name, i in coords})
            for coords in grid_coords
        ]

    def fit(
        self, training: TrainingSet, candidates: Sequence[Any], folds: Sequence[int]
    ) -> list[dict[int, Model]]:
        """Fit one model per candidate and fold, holding out that fold's rows."""
        fit_specs = [
            FitSpec(settings, training.subsets[fold])
            for settings in candidates
            for fold in folds
        ]
        models = iter(self.train(training.shards, fit_specs))
        return [{fold: next(models) for fold in folds} for _ in candidates]

    def fit_once(self, training: TrainingSet, settings: Any) -> Model:
        """Fit a single model on the full training set."""
        return self.fit(training, [settings], [NO_FOLD])[0][NO_FOLD]


# The study's baseline settings, search grids and candidate counts.
FOREST_FAMILY = Family(
    FOREST,
    train_forests,
    baseline=ForestSettings(n_estimators=300, max_depth=10, min_samples_leaf=15),
    searched=ForestSettings(),
    grid={
        "n_estimators": (200, 300, 400, 500),
        "max_depth": (6, 8, 10, 12, None),
        "min_samples_leaf": (5, 10, 15, 20, 30),
        "min_samples_split": (2, 5, 10, 20),
        "max_features": ("sqrt", "log2", None),
    },
    draws=14,
)

LOGISTIC_FAMILY = Family(
    LOGISTIC,
    train_logistic,
    baseline=LogisticSettings(c=1.0, max_iter=2000),
    searched=LogisticSettings(max_iter=2500),
    grid={"c": tuple(10 ** (-3 + 4 * step / 29) for step in range(30))},
    draws=12,
)

NETWORK_FAMILY = Family(
    NETWORK,
    train_networks,
    baseline=NetworkSettings(
        hidden_layer_sizes=(64, 32), alpha=0.001, learning_rate_init=0.001, max_iter=500
    ),
    searched=NetworkSettings(max_iter=250),
    grid={
        "hidden_layer_sizes": ((64, 32), (96, 48), (128, 64), (64,)),
        "alpha": (0.00001, 0.0001, 0.001, 0.005, 0.01),
        "learning_rate_init": (0.0005, 0.001, 0.002, 0.005),
    },
    draws=10,
)

BOOSTING_FAMILY = Family(
    BOOSTING,
    train_boosting,
    baseline=BoostingSettings(
        learning_rate=0.05,
        max_iter=300,
        max_depth=6,
        min_samples_leaf=30,
        l2_regularization=1.0,
    ),
    searched=BoostingSettings(),
    grid={
        "max_depth": (3, 4, 5, 6, 8, None),
        "min_samples_leaf": (10, 20, 30, 50, 80),
        "learning_rate": (0.01, 0.03, 0.05, 0.08, 0.1),
        "l2_regularization": (0.0, 0.5, 1.0, 2.0, 5.0),
        "max_iter": (150, 200, 300),
    },
    draws=14,
)

ALL_FAMILIES = (FOREST_FAMILY, LOGISTIC_FAMILY, NETWORK_FAMILY, BOOSTING_FAMILY)
