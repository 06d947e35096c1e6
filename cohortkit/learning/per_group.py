"""Per-group logistic regression for any number and size of groups.

Each small group is fitted in a single task. Large groups are sharded and fitted together in shared Newton passes.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.arrays import group_indexes_by_value, to_matrix
from cohortkit.blocks import Block
from cohortkit.cluster import checkpoint, materialize, ship_package, task_slots
from cohortkit.learning.logistic import Points, loss_terms, minimize, solver_for
from cohortkit.learning.settings import LogisticSettings
from cohortkit.learning.shards import Shards
from cohortkit.learning.training_set import balanced_class_weights
from cohortkit.operators.joins import lookup_join
from cohortkit.operators.ordering import with_position
from cohortkit.sources.tables import create_small_df

# A group is small if it has at most a quarter of the rows per task slot, with that threshold clamped to these bounds.
MIN_SMALL_GROUP_ROWS = 20_000
MAX_SMALL_GROUP_ROWS = 1_000_000
LARGE_GROUPS_PER_PASS = 5_000


class _GroupedShard(NamedTuple):
    features: np.ndarray
    labels: np.ndarray
    keys: np.ndarray
    groups: np.ndarray


def fit_per_group(
    rows: DataFrame, group_col: str, label: str, key: str, settings: LogisticSettings
) -> DataFrame:
    """Fit each group that has both classes and return (`group_col`, `row_count`, `coefficients`), intercept last.

    `rows` must have a `features` array, a non-null `group_col` and a unique `key` column.
    """
    rows = materialize(
        rows.select(
            group_col, key, F.col(label).cast("tinyint").alias("labels"), "features"
        )
    )
    sizes_df = rows.groupBy(group_col).agg(
        F.count("*").alias("size"), F.sum("labels").alias("positives")
    )
    size_threshold = rows.count() // (4 * task_slots(rows.sparkSession))
    large_groups_df = checkpoint(
        sizes_df.where(
            F.col("size")
            > min(MAX_SMALL_GROUP_ROWS, max(MIN_SMALL_GROUP_ROWS, size_threshold))
        )
    )
    schema = f"`{group_col}` {dict(rows.dtypes)[group_col]}, row_count bigint, coefficients array<double>"
    num_large_groups = large_groups_df.count()
    if not num_large_groups:
        return _fit_small_groups(rows, group_col, settings, schema)
    indexed_groups_df = checkpoint(
        with_position(large_groups_df, [], [F.col(group_col)], start=0)
    )
    joined_df = lookup_join(
        rows, indexed_groups_df.select(group_col, "position"), group_col
    )
    models_df = _fit_small_groups(
        joined_df.where("position IS NULL"), group_col, settings, schema
    )
    width = rows.select(F.size("features")).first()[0]
    for batch_start in range(0, num_large_groups, LARGE_GROUPS_PER_PASS):
        in_batch = F.col("position").between(
            batch_start, batch_start + LARGE_GROUPS_PER_PASS - 1
        )
        batch_groups = indexed_groups_df.where(
            in_batch & F.expr("positives NOT IN (0, size)")
        ).collect()
        batch_df = joined_df.where(in_batch).withColumns(
            {"keys": F.xxhash64(key), "groups": F.col("position")}
        )
        with Shards.of(
            batch_df, _GroupedShard, sum(row.size for row in batch_groups), width
        ) as shards:
            class_counts = {
                row.position: (row.size - row.positives, row.positives)
                for row in batch_groups
            }
            coefficients = _fit_large_groups(shards, class_counts, settings, width)
        model_rows = [
            (row[group_col], row.size, coefficients[row.position].tolist())
            for row in batch_groups
        ]
        models_df = models_df.unionByName(
            create_small_df(rows.sparkSession, model_rows, schema)
        )
    return models_df


def _fit_small_groups(
    rows: DataFrame, group_col: str, settings: LogisticSettings, schema: str
) -> DataFrame:
    def fit_group(table: pa.Table) -> pa.Table:
        features = to_matrix(table["features"])
        labels = table["labels"].to_numpy()
        solution = None
        if labels.min() < labels.max():
            solver = solver_for(settings, features.shape[1])
            class_weights = balanced_class_weights(np.bincount(labels))
            while not solver.done:
                solver.update(loss_terms(features, labels, class_weights, solver.point))
            solution = solver.point
        coefficients = pa.array([solution], pa.list_(pa.float64()))
        return pa.table(
            {
                group_col: table[group_col][:1],
                "row_count": [len(labels)],
                "coefficients": coefficients,
            }
        )

    ship_package(rows.sparkSession)
    return (
        rows.groupBy(group_col)
        .applyInArrow(fit_group, schema)
        .where(F.isnotnull("coefficients"))
    )


def _fit_large_groups(
    shards: Shards,
    class_counts: Mapping[int, tuple[int, int]],
    settings: LogisticSettings,
    width: int,
) -> Points:
    solvers = {group_id: solver_for(settings, width) for group_id in class_counts}

    def compute_loss_terms(points: Points, shard: _GroupedShard) -> Iterator[Block]:
        for group_id, indexes in group_indexes_by_value(shard.groups):
            if group_id in points:
                class_weights = balanced_class_weights(class_counts[group_id])
                yield group_id, loss_terms(
                    shard.features[indexes],
                    shard.labels[indexes],
                    class_weights,
                    points[group_id],
                )

    minimize(shards, solvers, compute_loss_terms)
    return {group_id: solver.point for group_id, solver in solvers.items()}
