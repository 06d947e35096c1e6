"""Prepare labelled data for training: fold assignment, validation splits for early stopping, and sharding."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.cluster import spread
from cohortkit.compact import Matrix, block_sizes, feature_count
from cohortkit.functions.vectors import assemble_vector
from cohortkit.learning.models import Model, apply_scales
from cohortkit.learning.scoring import score_by_fold
from cohortkit.learning.shards import Shards
from cohortkit.operators import sampling
from cohortkit.operators.scaling import ScalerParams, fit_scaler_params_per_fold

NO_FOLD = -1
MAX_FOLDS = 30
VALIDATION_FRACTION = 0.1


class Shard(NamedTuple):
    """A columnar block of training rows.

    `keys` are pseudorandom and deterministic. `withheld` is a bitmask in which bit `fold + 1` marks the validation
    rows that the fit for `fold` uses for early stopping.
    """

    features: Matrix
    labels: np.ndarray
    keys: np.ndarray
    folds: np.ndarray
    withheld: np.ndarray


@dataclass(frozen=True)
class Subset:
    """The training split for one fit: all rows outside `fold`. Sizes are (class 0, class 1) row counts.

    For compact vectors, `blocks` holds the size of each one-hot block.
    """

    fold: int
    sizes: tuple[int, int]
    withheld_sizes: tuple[int, int]
    width: int
    raw: tuple[str, ...] = ()
    scales: tuple[ScalerParams, ...] = ()
    blocks: tuple[int, ...] = ()

    @property
    def stored_width(self) -> int:
        """Number of values stored per row to represent its `width` features."""
        return self.width - sum(self.blocks) + len(self.blocks)

    @property
    def size(self) -> int:
        return sum(self.sizes)

    @property
    def class_weights(self) -> np.ndarray:
        return balanced_class_weights(self.sizes)

    def take(self, shard: Shard) -> Shard:
        """Filter a shard to this subset, scale any raw features and convert `withheld` to a boolean mask."""
        row_idx = np.flatnonzero(shard.folds != self.fold)
        filtered = Shard(*(column[row_idx] for column in shard))
        features = (
            apply_scales(self.scales, self.raw, filtered.features)
            if self.raw
            else filtered.features
        )
        return filtered._replace(
            features=features, withheld=(filtered.withheld >> (self.fold + 1)) & 1 == 1
        )


class FitSpec(NamedTuple):
    """The hyperparameters and training subset for one model."""

    settings: Any
    subset: Subset


def balanced_class_weights(class_counts: Sequence[int]) -> np.ndarray:
    """Return per-class sample weights that balance the two classes and sum to the row count over all rows."""
    return sum(class_counts) / (2 * np.asarray(class_counts, dtype=np.float64))


def split_shard_by_fit(
    shard: Shard, subsets: Mapping[int, Subset]
) -> Iterator[tuple[int, Shard]]:
    """Yield each fit's key and its rows of the shard. Fits with the same subset share one copy."""
    keys_by_subset = defaultdict(list)
    for key, subset in subsets.items():
        keys_by_subset[subset].append(key)
    for subset, keys in keys_by_subset.items():
        subset_shard = subset.take(shard)
        for key in keys:
            yield key, subset_shard


class TrainingSet:
    """Labelled rows split into stratified folds, with one Subset per fold and a NO_FOLD Subset of all rows.

    Features come from the pre-scaled `features` array or, if given, the `raw` columns, for which imputation and
    scaling are fitted separately on each subset. `key` names a unique ID column. The `rows` attribute holds these
    columns, the label and `fold`. The `shards` stay cached until the `with` block exits.
    """

    def __init__(
        self,
        rows: DataFrame,
        label: str,
        *,
        key: str,
        seed: int,
        folds: int = 1,
        raw: Sequence[str] = (),
    ):
        if not 1 <= folds <= MAX_FOLDS:
            raise ValueError(f"The number of folds must lie between 1 and {MAX_FOLDS}")
        order = sampling.build_fold_order(rows, label, folds, seed=seed, key=key)
        if set(order.class_sizes) != {0, 1}:
            raise ValueError(
                f"Training needs rows of both classes 0 and 1, found {sorted(order.class_sizes)}"
            )
        self.label, self.raw = label, tuple(raw)
        self.folds = list(range(folds)) if folds > 1 else []
        width, blocks = (
            (len(raw), ())
            if raw
            else rows.select(feature_count(rows), block_sizes(rows)).first()
        )
        self.subsets, val_ends = _plan_subsets(
            order.class_sizes, self.folds, width, tuple(blocks)
        )
        full_set = self.subsets[NO_FOLD]
        prefix_flags = order.leading(*val_ends, *order.fold_ends(folds))
        val_flags = prefix_flags[: len(val_ends)]
        fold_flags = prefix_flags[len(val_ends) :]
        folds_df = order.rows.withColumn("fold", sampling.fold_number(fold_flags))
        self.rows = folds_df.select(key, label, "fold", *(raw or ["features"]))
        if raw:
            self._fit_scales()
        columns = {
            "features": assemble_vector(raw) if raw else F.col("features"),
            "labels": F.col(label).cast("tinyint"),
            "keys": F.xxhash64(sampling.DRAW),
            "folds": F.col("fold"),
            "withheld": sum(
                (flag.cast("int") * (1 << bit) for bit, flag in enumerate(val_flags)),
                F.lit(0),
            ),
        }
        self.shards = Shards.of(
            folds_df.withColumns(columns), Shard, full_set.size, full_set.stored_width
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.shards.release()

    def score_out_of_fold(
        self, models: Mapping[Hashable, Mapping[int, Model]], model_col: str = "model"
    ) -> DataFrame:
        """For each key in `models`, score every row with the model trained without that row's fold."""
        return score_by_fold(spread(self.rows), models, model_col, self.raw)

    def _fit_scales(self) -> None:
        scales = fit_scaler_params_per_fold(self.rows, self.raw, list(self.subsets))
        for fold, subset in self.subsets.items():
            self.subsets[fold] = replace(
                subset, raw=self.raw, scales=scales[fold], width=len(scales[fold])
            )


def _plan_subsets(
    class_counts: sampling.ClassCounts,
    folds: Sequence[int],
    width: int,
    blocks: tuple[int, ...],
) -> tuple[dict[int, Subset], list[sampling.ClassCounts]]:
    """Return the subsets and, for each, the end offset of its validation rows in each class's ordering.

    Each fit uses the first rows of each class for validation, skipping its held-out fold.
    """
    fold_sizes = sampling.fold_sizes(class_counts, len(folds)) if folds else []
    subsets, val_ends = {}, []
    for fold in (NO_FOLD, *folds):
        held_out = fold_sizes[fold] if fold != NO_FOLD else {0: 0, 1: 0}
        sizes = {label: class_counts[label] - held_out[label] for label in (0, 1)}
        if 0 in sizes.values():
            raise ValueError(
                f"Training needs rows of both classes 0 and 1, but all of one lie in fold {fold}"
            )
        train_sizes = sampling.train_class_counts(sizes, VALIDATION_FRACTION)
        val_sizes = {
            label: sizes[label] - max(train_sizes[label], 1) for label in sizes
        }
        offsets = {
            label: sum(size[label] for size in fold_sizes[: max(fold, 0)])
            for label in sizes
        }
        val_ends.append(
            {
                label: size + held_out[label] * (size > offsets[label])
                for label, size in val_sizes.items()
            }
        )
        subsets[fold] = Subset(
            fold,
            (sizes[0], sizes[1]),
            (val_sizes[0], val_sizes[1]),
            width,
            blocks=blocks,
        )
    return subsets, val_ends
