"""Exact running totals and row numbers within groups of any size.

A plain window function processes an entire group in one task. This module uses a bounded sample of the
sort keys to range-partition large groups into slices of similar size. Each slice is windowed
independently, then adjusted for the rest of its group using a summary table with one row per slice.
The sample only affects load balancing, not the results.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby, islice

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cohortkit.cluster import materialize, estimate_partitions, task_slots
from cohortkit.functions.sorting import sort_key

MIN_SLICE_ROWS = 50_000
TARGET_SLICE_ROWS = 2_000_000
MAX_SLICES = 16_384
SLICES_PER_SLOT = 8
SAMPLES_PER_SLICE = 20

_SLICE = "_slice"
_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


@dataclass(frozen=True)
class RangePartitionedGroups:
    """Grouped rows, range-partitioned by ascending `order`. Chained operations share one shuffle.

    `is_cut` is true for rows of groups that span multiple slices, or None if no group does.
    `partitions` is the shuffle partition count, or None if the shuffle is already applied or left to Spark.
    """

    rows: DataFrame
    keys: list[str]
    order: list[Column]
    is_cut: Column | None
    partitions: int | None = None

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
    ) -> RangePartitionedGroups:
        """Materialize `rows` and choose the range bounds. `order` must be unique within each group."""
        rows = materialize(rows)
        range_key = sort_key([*map(F.col, keys), *order])
        group_hash = F.xxhash64(F.lit(0), *keys)
        row_count = rows.count()
        bounds = _sample_range_bounds(
            rows.select(range_key.alias("place"), group_hash.alias("group")), row_count
        )
        partitions = estimate_partitions(rows.sparkSession, row_count)
        if not bounds:
            return cls(
                rows.withColumn(_SLICE, F.lit(0)),
                list(keys),
                list(order),
                None,
                partitions,
            )
        is_split_group = group_hash.isin({bound.group for bound in bounds})
        sliced_df = _with_range_id(
            rows, F.when(is_split_group, range_key), [bound.place for bound in bounds]
        )
        return cls(sliced_df, list(keys), list(order), is_split_group, partitions)

    def with_totals(self, measures: Mapping[str, Column]) -> RangePartitionedGroups:
        """Add three window columns per measure. Measures must be non-null; Spark prunes unused columns.

        `<name>_running` is the cumulative sum including the current row, and `<name>_total` is the group sum.
        `<name>_next` is the value in the next row, or null for the last row of the group.
        """
        df = self.rows.withColumns(
            {f"_{name}": measure for name, measure in measures.items()}
        )
        slice_window, window_cols = self._in_slice(), {}
        running_window = slice_window.rowsBetween(_FIRST, 0)
        total_window = slice_window.rowsBetween(_FIRST, _LAST)
        for name in measures:
            total = F.sum(f"_{name}")
            window_cols[f"{name}_running"], window_cols[f"{name}_total"] = total.over(
                running_window
            ), total.over(total_window)
            window_cols[f"{name}_next"] = F.lead(f"_{name}").over(slice_window)
        # Including a constant slice id in the partition keys would make the window trigger a second shuffle.
        partition_keys = self.keys if self.is_cut is None else [*self.keys, _SLICE]
        partitioned_df = (
            df.repartition(self.partitions, *partition_keys)
            if self.partitions and partition_keys
            else df
        )
        totals_df = partitioned_df.withColumns(window_cols)
        if self.is_cut is not None:
            totals_df = self._add_other_slices(
                totals_df, df.where(self.is_cut), list(measures)
            )
        return replace(
            self,
            rows=totals_df.select(*dict.fromkeys([*self.rows.columns, *window_cols])),
            partitions=None,
        )

    def where(self, condition: Column) -> RangePartitionedGroups:
        return replace(self, rows=self.rows.where(condition))

    def materialized(self) -> RangePartitionedGroups:
        """Materialize the current result so it can be reused without recomputation."""
        return replace(self, rows=materialize(self.rows))

    def slice_maxima(self, value: Column) -> DataFrame:
        """Return the rows with the maximum `value` in each slice, a superset of the per-group maxima."""
        slice_max = F.max(value).over(self._in_slice().rowsBetween(_FIRST, _LAST))
        return (
            self.rows.withColumn("_highest", slice_max)
            .where(value == F.col("_highest"))
            .drop(_SLICE, "_highest")
        )

    def result(self) -> DataFrame:
        return self.rows.drop(_SLICE)

    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)

    def _add_other_slices(
        self, totals_df: DataFrame, split_groups_df: DataFrame, names: Sequence[str]
    ) -> DataFrame:
        """Convert per-slice results to per-group results by broadcast-joining a summary of each slice.

        Each range bound adds at most two slices, so the broadcast table has at most 2 * MAX_SLICES rows.
        """
        group_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        order_key = self.order[0] if len(self.order) == 1 else sort_key(self.order)
        slice_aggs = []
        summary_cols = []
        adjusted_cols = {}
        for name in names:
            slice_aggs += [
                F.sum(f"_{name}").alias(f"_{name}_sum"),
                F.min_by(f"_{name}", order_key).alias(f"_{name}_first"),
            ]
            summary_cols += [
                F.sum(f"_{name}_sum")
                .over(group_window.rowsBetween(_FIRST, -1))
                .alias(f"_{name}_before"),
                F.sum(f"_{name}_sum")
                .over(group_window.rowsBetween(_FIRST, _LAST))
                .alias(f"_{name}_overall"),
                F.lead(f"_{name}_first").over(group_window).alias(f"_{name}_after"),
            ]
            adjusted_cols[f"{name}_running"] = F.expr(
                f"{name}_running + zeroifnull(_{name}_before)"
            )
            adjusted_cols[f"{name}_total"] = F.expr(
                f"coalesce(_{name}_overall, {name}_total)"
            )
            adjusted_cols[f"{name}_next"] = F.expr(
                f"coalesce({name}_next, _{name}_after)"
            )
        join_key = F.struct(*self.keys, _SLICE)
        summary_df = (
            split_groups_df.groupBy(*self.keys, _SLICE)
            .agg(*slice_aggs)
            .select(join_key.alias("_address"), *summary_cols)
        )
        return totals_df.join(
            F.broadcast(summary_df), join_key == F.col("_address"), "left"
        ).withColumns(adjusted_cols)


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add the `RangePartitionedGroups.with_totals` columns for each of the `measures`."""
    return RangePartitionedGroups.of(rows, keys, order).with_totals(measures).result()


def with_position(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], start: int = 1
) -> DataFrame:
    """Add `position`, the row number within each group sorted by `order`, counting from `start`."""
    numbered_df = running_totals(rows, keys, order, {"place": F.lit(1)})
    return numbered_df.select(
        *rows.columns,
        (F.col("place_running") + (start - 1)).cast("int").alias("position"),
    )


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group by `order`. Each task shuffles only one row per group."""
    non_key_cols = [name for name in rows.columns if name not in keys]
    first_row = F.min_by(F.struct(*non_key_cols), sort_key(order)).alias("_first")
    return rows.groupBy(*keys).agg(first_row).select(*keys, "_first.*")


def _sample_range_bounds(sort_keys_df: DataFrame, size: int) -> list[Row]:
    """Return ascending range bounds for groups larger than one slice, as (JSON sort key, group hash) rows."""
    target_parallelism = min(
        SLICES_PER_SLOT * task_slots(sort_keys_df.sparkSession), size // MIN_SLICE_ROWS
    )
    num_slices = min(
        MAX_SLICES, max(math.ceil(size / TARGET_SLICE_ROWS), target_parallelism)
    )
    if num_slices <= 1:
        return []
    sample_size = num_slices * SAMPLES_PER_SLICE
    sample = (
        sort_keys_df.sample(min(1.0, sample_size / size), seed=0)
        .orderBy("place")
        .limit(2 * sample_size)
        .select(F.to_json("place").alias("place"), "group")
        .collect()
    )
    stride = max(1, math.ceil(len(sample) / num_slices))
    groups = groupby(sample, lambda row: row.group)
    return [
        bound
        for _, group_rows in groups
        for bound in islice(group_rows, stride, None, stride)
    ]


def _with_range_id(rows: DataFrame, place: Column, bounds: Sequence[str]) -> DataFrame:
    """Add the slice id: the number of `bounds` at or below the sort key `place`, or 0 if the key is null.

    The binary search is unrolled into one projection per step, because a loop inside an expression would
    be interpreted instead of using code generation.
    """
    rows = rows.withColumns({"_place": place, _SLICE: F.lit(0)})
    sorted_bounds = F.from_json(
        F.lit(f"[{','.join(bounds)}]"), ArrayType(rows.schema["_place"].dataType)
    )
    for bit in reversed(range(len(bounds).bit_length())):
        candidate_id = F.col(_SLICE) + (1 << bit)
        is_at_or_above_bound = F.try_element_at(sorted_bounds, candidate_id) <= F.col(
            "_place"
        )
        rows = rows.withColumn(
            _SLICE, F.when(is_at_or_above_bound, candidate_id).otherwise(F.col(_SLICE))
        )
    return rows.drop("_place")
