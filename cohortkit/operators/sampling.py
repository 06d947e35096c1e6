"""Stratified splits, samples and folds with exact sizes that do not depend on partitioning.

Each row is assigned a random draw: a seeded 64-bit hash of its key. The first k rows of a class are those
whose hash is at most the k-th smallest in that class. This cutoff is found by radix selection (counting
rows by progressively longer hash prefixes), so the rows themselves are neither sorted nor shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.cluster import materialize, task_slots
from cohortkit.sources.tables import create_small_df

ClassCounts = Mapping[Hashable, int]

DRAW = "_draw"
TRAIN = "train"
TEST = "test"

MAX_CLASSES = 100
PREFIX_BITS = 10
COPIES_PER_CHUNK = 10_000
# A row id is the row's hash prefix followed by this many bits for its rank among rows with the same prefix.
ROW_RANK_BITS = 36


def allocate_proportionally(
    class_sizes: ClassCounts, sample_size: int
) -> dict[Hashable, int]:
    """Allocate `sample_size` in proportion to class size by the largest remainder method. Ties go to the lower label."""
    total = sum(class_sizes.values())
    allocations = {
        label: divmod(sample_size * size, total or 1)
        for label, size in class_sizes.items()
    }
    unallocated = sample_size - sum(quotient for quotient, _ in allocations.values())
    rounded_up_labels = sorted(
        allocations, key=lambda label: (-allocations[label][1], label)
    )[:unallocated]
    return {
        label: quotient + (label in rounded_up_labels)
        for label, (quotient, _) in allocations.items()
    }


def ceil_fraction(size: int, fraction: float) -> int:
    """Return ceil(`size` * `fraction`), treating `fraction` as an exact decimal to avoid floating-point error."""
    return math.ceil(size * Fraction(str(fraction)))


def train_class_counts(
    class_sizes: ClassCounts, test_share: float
) -> dict[Hashable, int]:
    total = sum(class_sizes.values())
    return allocate_proportionally(
        class_sizes, total - ceil_fraction(total, test_share)
    )


def fold_sizes(class_sizes: ClassCounts, folds: int) -> list[dict[Hashable, int]]:
    """Return row counts per fold and class, assigning rows to folds round-robin, one class after another."""
    sizes = [{} for _ in range(folds)]
    num_assigned = 0
    for label, size in sorted(class_sizes.items()):
        for fold in range(folds):
            sizes[fold][label] = size // folds + (
                (fold - num_assigned) % folds < size % folds
            )
        num_assigned += size
    return sizes


def count_classes(rows: DataFrame, label: str) -> dict[Hashable, int]:
    counts = dict(rows.groupBy(label).count().limit(MAX_CLASSES + 1).collect())
    _validate_classes(counts, label)
    return counts


class _Bucket(NamedTuple):
    """The rows of a class that share a hash `prefix`, and the target row's `rank` among them."""

    prefix: int
    size: int
    rank: int


class StratifiedRandomOrder:
    """A seeded random ordering of the rows within each class.

    `key` names a unique column. Without one, a row is identified by its values and its index among exact
    duplicates, which costs one shuffle. Orderings with different `purpose` values are independent.
    """

    def __init__(
        self,
        rows: DataFrame,
        label: str,
        *,
        seed: int,
        purpose: str,
        key: str | None = None,
    ):
        salt = F.lit(f"{purpose}:{seed}")
        if key:
            self.rows = rows.withColumn(DRAW, F.xxhash64(salt, key))
        else:
            # xxhash64 skips nulls, so the null mask has to be hashed as well.
            row_hash = F.xxhash64(
                salt, "_copy", *rows.columns, *map(F.isnull, rows.columns)
            )
            self.rows = materialize(
                _with_duplicate_index(rows).select(*rows.columns, row_hash.alias(DRAW))
            )
        self._label = label
        self._top_counts = self._count_prefixes(
            self.rows, 64 - PREFIX_BITS, MAX_CLASSES << PREFIX_BITS
        )
        _validate_classes(self._top_counts, label)
        self.class_sizes = {
            value: sum(counts.values()) for value, counts in self._top_counts.items()
        }

    def leading(self, *quotas: ClassCounts) -> list[Column]:
        """Return one filter condition on `rows` per quota, selecting the first `quota[class]` rows of each class."""
        cutoffs = self._draws_at(
            {(label, rank) for quota in quotas for label, rank in quota.items() if rank}
        )
        conditions = []
        for quota in quotas:
            cutoff = F.lit(None)
            for label, rank in quota.items():
                cutoff = F.when(
                    F.col(self._label) == label, cutoffs.get((label, rank))
                ).otherwise(cutoff)
            conditions.append(F.coalesce(F.col(DRAW) <= cutoff, F.lit(False)))
        return conditions

    def fold_ends(self, folds: int) -> list[dict[Hashable, int]]:
        """Return the cumulative class counts at the end of each fold except the last."""
        sizes = fold_sizes(self.class_sizes, folds)
        return [
            {
                label: sum(size[label] for size in sizes[:end])
                for label in self.class_sizes
            }
            for end in range(1, folds)
        ]

    def _count_prefixes(
        self, rows: DataFrame, shift: int, max_buckets: int
    ) -> dict[Hashable, dict[int, int]]:
        counts = defaultdict(dict)
        counts_df = rows.groupBy(
            self._label, F.shiftright(DRAW, shift).alias("prefix")
        ).count()
        for label, prefix, size in (
            counts_df.orderBy("prefix").limit(max_buckets + 1).collect()
        ):
            counts[label][prefix] = size
        return counts

    def _draws_at(
        self, targets: set[tuple[Hashable, int]]
    ) -> dict[tuple[Hashable, int], int]:
        """Find the hash at each (class, rank) by radix selection. Each pass narrows the candidates about 1000x."""
        shift = 64 - PREFIX_BITS
        buckets = {
            (label, rank): _find_bucket(self._top_counts[label], rank)
            for label, rank in targets
        }
        while shift and buckets:
            all_buckets_small = (
                max(bucket.size for bucket in buckets.values()) <= 1 << PREFIX_BITS
            )
            step_bits = shift if all_buckets_small else min(shift, PREFIX_BITS)
            is_candidate = F.lit(False)
            for label in self.class_sizes:
                prefixes = {
                    bucket.prefix
                    for (bucket_label, _), bucket in buckets.items()
                    if bucket_label == label
                }
                is_candidate |= (F.col(self._label) == label) & F.shiftright(
                    DRAW, shift
                ).isin(prefixes)
            shift -= step_bits
            counts = self._count_prefixes(
                self.rows.where(is_candidate), shift, len(buckets) << PREFIX_BITS
            )
            for target, bucket in buckets.items():
                child_sizes = {
                    prefix: size
                    for prefix, size in counts[target[0]].items()
                    if prefix >> step_bits == bucket.prefix
                }
                buckets[target] = _find_bucket(child_sizes, bucket.rank)
        return {target: bucket.prefix for target, bucket in buckets.items()}


def fold_number(fold_end_conditions: Sequence[Column]) -> Column:
    """Return each row's fold index, given the `StratifiedRandomOrder.leading` conditions for `fold_ends`."""
    return sum(
        ((~condition).cast("int") for condition in fold_end_conditions), F.lit(0)
    )


def stratified_split(
    rows: DataFrame,
    label: str,
    *,
    test_share: float,
    seed: int,
    key: str | None = None,
    row_id: str | None = None,
) -> DataFrame:
    """Add a train/test `split` column that preserves class proportions. The test size is rounded up.

    If `row_id` is set, also add a deterministic, unique 64-bit id under that name, at the cost of a shuffle.
    """
    order = StratifiedRandomOrder(rows, label, seed=seed, purpose="split", key=key)
    (is_train,) = order.leading(train_class_counts(order.class_sizes, test_share))
    split_df = order.rows.withColumn("split", F.when(is_train, TRAIN).otherwise(TEST))
    if row_id:
        bucket = F.shiftright(DRAW, ROW_RANK_BITS)
        rank = F.row_number().over(
            Window.partitionBy(bucket).orderBy(DRAW, *rows.columns)
        )
        split_df = split_df.withColumn(
            row_id, F.shiftleft(bucket, ROW_RANK_BITS) + rank
        )
    return split_df.drop(DRAW)


def stratified_samples(
    rows: DataFrame,
    label: str,
    sizes: Sequence[int],
    *,
    seed: int,
    key: str | None = None,
) -> list[DataFrame]:
    """Return a stratified sample of exactly each requested size, capped at the total row count."""
    order = StratifiedRandomOrder(rows, label, seed=seed, purpose="sample", key=key)
    total = sum(order.class_sizes.values())
    quotas = [
        allocate_proportionally(order.class_sizes, min(size, total)) for size in sizes
    ]
    return [
        order.rows.where(is_sampled).drop(DRAW) for is_sampled in order.leading(*quotas)
    ]


def stratified_folds(
    rows: DataFrame,
    label: str,
    folds: int,
    *,
    seed: int,
    key: str | None = None,
    name: str = "fold",
) -> DataFrame:
    """Add a fold number. Fold sizes differ by at most one, overall and within each class."""
    order = build_fold_order(rows, label, folds, seed=seed, key=key)
    return order.rows.withColumn(
        name, fold_number(order.leading(*order.fold_ends(folds)))
    ).drop(DRAW)


def build_fold_order(
    rows: DataFrame, label: str, folds: int, *, seed: int, key: str | None
) -> StratifiedRandomOrder:
    return StratifiedRandomOrder(
        rows, label, seed=seed, purpose=f"{folds} folds", key=key
    )


def split_summary(
    rows: DataFrame, label: str, weight: Column | None = None
) -> DataFrame:
    """Return `rows` and `positive_rate` for both splits, even if empty. Each input row counts `weight` times."""
    weight = F.lit(1) if weight is None else weight

    def summarise_split(split: str) -> Column:
        split_weight = F.when(F.col("split") == split, weight)
        positive_rate = F.try_divide(
            F.sum(split_weight * F.col(label)), F.sum(split_weight)
        )
        return F.struct(
            F.lit(split).alias("split"),
            F.zeroifnull(F.sum(split_weight)).alias("rows"),
            positive_rate.alias("positive_rate"),
        )

    return rows.agg(
        F.array(summarise_split(TRAIN), summarise_split(TEST)).alias("splits")
    ).select(F.inline("splits"))


def expected_split_summary(
    rows: DataFrame, label: str, *, test_share: float
) -> DataFrame:
    """Compute the summary of a `stratified_split` from the class counts alone, without running the split."""
    class_sizes = count_classes(rows, label)
    train_sizes = train_class_counts(class_sizes, test_share)
    split_counts = [(TRAIN, value, train_sizes[value]) for value in class_sizes]
    split_counts += [
        (TEST, value, class_sizes[value] - train_sizes[value]) for value in class_sizes
    ]
    counts_df = create_small_df(
        rows.sparkSession, split_counts, "split string, label bigint, copies bigint"
    )
    return split_summary(counts_df, "label", F.col("copies"))


def with_class_weights(rows: DataFrame, label: str) -> DataFrame:
    """Add a balanced `class_weight`: classes have equal total weight, and the weights sum to the row count."""
    class_sizes = count_classes(rows, label)
    weight = F.lit(None).cast("double")
    for value, size in class_sizes.items():
        weight = F.when(
            F.col(label) == value, sum(class_sizes.values()) / (len(class_sizes) * size)
        ).otherwise(weight)
    return rows.withColumn("class_weight", weight)


def _validate_classes(classes: Mapping[Hashable, object], label: str) -> None:
    if None in classes or len(classes) > MAX_CLASSES:
        raise ValueError(
            f"Column {label} must hold at most {MAX_CLASSES} classes and no nulls"
        )


def _find_bucket(bucket_sizes: Mapping[int, int], rank: int) -> _Bucket:
    for prefix, size in bucket_sizes.items():
        if rank <= size:
            return _Bucket(prefix, size, rank)
        rank -= size
    raise ValueError(
        "A class has fewer rows than its quota; the input must not change between passes"
    )


def _with_duplicate_index(rows: DataFrame) -> DataFrame:
    """Add `_copy`, a row's index among its duplicates. Heavily duplicated rows are exploded across multiple tasks."""
    counts_df = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    duplicate_count = F.col("_copies")
    chunk_size = F.lit(COPIES_PER_CHUNK)
    single_chunk_df = counts_df.where(duplicate_count <= chunk_size).withColumn(
        "_from", F.lit(1).cast("bigint")
    )
    multi_chunk_df = counts_df.where(duplicate_count > chunk_size).withColumn(
        "_from", F.explode(F.sequence(F.lit(1), duplicate_count, chunk_size))
    )
    chunks_df = single_chunk_df.unionByName(
        multi_chunk_df.repartition(
            task_slots(rows.sparkSession), "_from", *rows.columns
        )
    )
    return chunks_df.withColumn(
        "_copy",
        F.explode(
            F.sequence(
                "_from", F.least(F.col("_from") + chunk_size - 1, duplicate_count)
            )
        ),
    )
