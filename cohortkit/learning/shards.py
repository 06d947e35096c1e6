"""Training data cached as shards: size-bounded blocks of NumPy arrays.

All learners follow the same pattern: tasks reduce their shards to partial aggregates whose size depends on the model
rather than the data, and Spark sums them. Each pass is shared by all folds and candidates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched
from typing import Any, NamedTuple, Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.arrays import Batches
from cohortkit.blocks import (
    BLOCK_SCHEMA,
    Block,
    aggregate_blocks,
    decode,
    encode,
    to_blocks,
)
from cohortkit.cluster import checkpoint, run_concurrently, new_scratch_path, task_slots
from cohortkit.compact import to_feature_matrix

Item = TypeVar("Item")
Result = TypeVar("Result")

# Partition count and rows per partition both grow with the square root of the row count, until partitions reach the
# target size. The partition count never depends on the cluster.
ROWS_PER_SQUARED_PARTITION = 8_000
TARGET_PARTITION_ROWS = 2_000_000
MAX_PARTITIONS = 65_536
MAX_SHARD_ROWS = 32_768
MAX_SHARD_CELLS = 4_000_000
MAX_CONCURRENT_GROUPS = 16
# Up to this row count, merging partial aggregates with a shuffle would take longer than computing them.
SMALL_TABLE_ROWS = 65_536


def add_arrays(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return [np.add(*pair, dtype=np.float64) for pair in zip(left, right, strict=True)]


class _Origin(NamedTuple):
    rows: DataFrame
    layout: type
    size: int


class Shards:
    """A cached table of shards, checkpointed to recover from executor loss. Use as a context manager."""

    def __init__(self, blocks: DataFrame, partitions: int, origin: _Origin):
        self.spark = blocks.sparkSession
        self.partitions = partitions
        self.size = origin.size
        self._origin = origin
        self.table = checkpoint(blocks).persist()

    @classmethod
    def of(cls, rows: DataFrame, layout: type, size: int, width: int) -> Shards:
        """Pack `size` rows into `layout` named tuples, with each field holding the matching column as an array.

        The first field is `features`, stored as `width` values per row. The `keys` field must be a hash of the row ID.
        """
        origin = _Origin(rows.select(*layout._fields), layout, size)
        partitions = min(
            MAX_PARTITIONS,
            max(min_partitions(size), math.isqrt(size // ROWS_PER_SQUARED_PARTITION)),
        )
        shuffled_df = origin.rows.repartition(partitions, "keys").sortWithinPartitions(
            "keys"
        )
        rows_per_shard = min(MAX_SHARD_ROWS, MAX_SHARD_CELLS // max(width, 1))
        return cls(
            to_blocks(shuffled_df, partial(_batches_to_shards, layout, rows_per_shard)),
            partitions,
            origin,
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release()

    @property
    def is_small(self) -> bool:
        return self.size <= SMALL_TABLE_ROWS

    def release(self) -> None:
        self.table.unpersist()

    def combined(
        self, combine: Callable[[Sequence[Any]], Any], group_size: int
    ) -> Shards:
        """Coalesce to the target partition size and `combine` each group of up to `group_size` shards into one."""

        def combine_shards(batches: Batches) -> Iterator[Block]:
            return (
                (0, combine(shards))
                for shards in batched(
                    (shard for _, shard in decode(batches)), group_size
                )
            )

        partitions = min_partitions(self.size)
        return Shards(
            to_blocks(self.table.coalesce(partitions), combine_shards),
            partitions,
            self._origin,
        )

    def dealt(self, num_tables: int, shards_per_table: int) -> list[DataFrame]:
        """Hash-partition the source rows into Parquet tables of shards.

        Shard assignment and row order depend only on the keys.
        """
        df, layout, _ = self._origin
        num_shards = num_tables * shards_per_table
        path = new_scratch_path(self.spark, "dealt")

        def encode_shard(group: pa.Table) -> pa.Table:
            return pa.table(
                encode(
                    group["key"][0].as_py(), _build_shard(layout, group.sort_by("keys"))
                )
            )

        keyed_df = df.withColumn("key", F.pmod(F.hash("keys"), F.lit(num_shards)))
        grouped = keyed_df.repartitionById(self.partitions, F.col("key")).groupBy("key")
        blocks = grouped.applyInArrow(encode_shard, BLOCK_SCHEMA).withColumn(
            "table", F.col("key") % num_tables
        )
        blocks.write.option("maxRecordsPerFile", 1).partitionBy("table").parquet(path)
        return [
            self.spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/table={table}")
            for table in range(num_tables)
        ]

    def aggregate(
        self,
        summarize: Callable[[Any], Iterable[Block]],
        summary_bytes: int,
        merge: Callable[[Any, Any], Any] = add_arrays,
        finalize: Callable[[int, Any], Any] = lambda _, total: total,
        may_fetch: bool = True,
    ) -> dict[int, Any]:
        """Aggregate the shards in a single pass. See `aggregate_blocks`."""
        size_hints = {"partitions": self.partitions, "summary_bytes": summary_bytes}
        return aggregate_blocks(
            self.table, summarize, merge, finalize, may_fetch=may_fetch, **size_hints
        )

    def side_by_side(
        self,
        train: Callable[[list[Item]], list[Result]],
        items: Sequence[Item],
        num_tasks: int | None = None,
    ) -> list[Result]:
        """Train all items together, or in concurrent groups if a pass of `num_tasks` tasks would leave slots idle."""
        max_groups = min(
            MAX_CONCURRENT_GROUPS,
            max(1, task_slots(self.spark) // (num_tasks or self.partitions)),
        )
        num_groups = math.ceil(len(items) / math.ceil(len(items) / max_groups))
        results = run_concurrently(
            self.spark,
            train,
            [list(items[group::num_groups]) for group in range(num_groups)],
        )
        return [
            results[index % num_groups][index // num_groups]
            for index in range(len(items))
        ]


def min_partitions(size: int) -> int:
    return min(MAX_PARTITIONS, max(2, math.ceil(size / TARGET_PARTITION_ROWS)))


def _build_shard(layout: type, rows: pa.Table) -> Any:
    return layout(
        to_feature_matrix(rows["features"]),
        *(rows[name].to_numpy() for name in layout._fields[1:]),
    )


def _batches_to_shards(layout: type, limit: int, batches: Batches) -> Iterator[Block]:
    buffer = None
    for batch in batches:
        buffer = (
            pa.concat_tables([buffer, pa.table(batch)]) if buffer else pa.table(batch)
        )
        while len(buffer) >= limit:
            yield 0, _build_shard(layout, buffer[:limit])
            buffer = buffer[limit:]
    if buffer:
        yield 0, _build_shard(layout, buffer)
