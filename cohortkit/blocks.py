"""Blocks of NumPy arrays stored as DataFrame rows, with an integer grouping `key` and a binary `payload`.

Iterative algorithms read the same rows hundreds of times. Stacking them into blocks once, as MLlib does,
avoids per-row conversion on every pass. Payloads are only read by the application that wrote them.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import starmap
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructType

from cohortkit.arrays import Batches, map_batches
from cohortkit.cluster import ship_package, task_slots
from cohortkit.workers import tune_worker

Block = tuple[int, Any]

BLOCK_SCHEMA = StructType().add("key", IntegerType()).add("payload", BinaryType())
# Partial aggregates up to this total size are collected to the driver. Larger ones are merged via a shuffle.
MAX_FETCH_BYTES = 16 << 20
# Maximum number of partial aggregates that one task merges per key.
MAX_FAN_IN = 256


def encode(key: int, payload: Any) -> pa.RecordBatch:
    return pa.record_batch(
        {"key": pa.array([key], pa.int32()), "payload": serialize_payloads([payload])}
    )


def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        yield from zip(
            batch["key"].to_pylist(),
            deserialize_payloads(batch["payload"]),
            strict=True,
        )


def serialize_payloads(values: Iterable[Any]) -> pa.BinaryArray:
    return pa.array(
        [pickle.dumps(value, pickle.HIGHEST_PROTOCOL) for value in values], pa.binary()
    )


def deserialize_payload(payload: bytes | pa.Buffer) -> Any:
    return pickle.loads(payload)


def deserialize_payloads(payloads: pa.Array | pa.ChunkedArray) -> Iterator[Any]:
    return (deserialize_payload(payload.as_buffer()) for payload in payloads)


def to_blocks(
    df: DataFrame, build_blocks: Callable[[Batches], Iterable[Block]]
) -> DataFrame:
    """Convert each partition to blocks using `build_blocks`."""
    return map_batches(
        df, lambda batches: starmap(encode, build_blocks(batches)), BLOCK_SCHEMA
    )


def map_blocks(blocks: DataFrame, func: Callable[[Any], Iterable[Block]]) -> DataFrame:
    """Apply `func` to each payload and return the resulting blocks."""
    return to_blocks(blocks, lambda batches: _flat_map(func, batches))


def group_blocks(
    blocks: DataFrame,
    func: Callable[[int, Iterator[Any]], Iterable[Block]],
    partitions: int,
    by: str = "key",
) -> DataFrame:
    """Group blocks on column `by` and apply `func` to each group's key and an iterator of its payloads.

    Groups are assigned round-robin to an explicit number of partitions, because their size in bytes is
    a poor estimate of their compute cost.
    """
    ship_package(blocks.sparkSession)

    def process_group(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tune_worker()
        yield from starmap(
            encode,
            func(group_key[0].as_py(), (payload for _, payload in decode(batches))),
        )

    return (
        blocks.repartitionById(partitions, F.col(by))
        .groupBy(by)
        .applyInArrow(process_group, BLOCK_SCHEMA)
    )


@contextmanager
def pinned(blocks: DataFrame, partitions: int) -> Iterator[DataFrame]:
    """Cache blocks (one row per key) with the partitioning of `cogroup_blocks`, so they are shuffled only once."""
    cached_df = blocks.repartitionById(partitions, F.col("key")).persist()
    try:
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


def cogroup_blocks(
    cached_df: DataFrame,
    blocks: DataFrame,
    func: Callable[[int, Any, list[Any]], Iterable[Block]],
    partitions: int,
) -> DataFrame:
    """Apply `func` to each key, its payload cached by `pinned` and a small list of its payloads from `blocks`."""

    def process_cogroup(left: pa.Table, right: pa.Table) -> pa.Table:
        ((key, payload),) = decode(left.to_batches())
        return pa.Table.from_batches(
            starmap(
                encode, func(key, payload, list(deserialize_payloads(right["payload"])))
            )
        )

    partitioned_df = blocks.repartitionById(partitions, F.col("key"))
    return (
        cached_df.groupBy("key")
        .cogroup(partitioned_df.groupBy("key"))
        .applyInArrow(process_cogroup, BLOCK_SCHEMA)
    )


def aggregate_blocks(
    blocks: DataFrame,
    summarize: Callable[[Any], Iterable[Block]],
    merge: Callable[[Any, Any], Any],
    finalize: Callable[[int, Any], Any] = lambda _, total: total,
    *,
    partitions: int,
    summary_bytes: int,
    may_fetch: bool = True,
    keys: int | None = None,
) -> dict[int, Any]:
    """Summarize each block, merge the summaries by key and apply `finalize` to each result.

    Each of the input's `partitions` is pre-aggregated to about `summary_bytes`. If `may_fetch` is false, even
    small results are merged and finalized on the executors, which suits frequently repeated passes.
    Such passes should also set `keys` to the number of keys, because empty tasks still report to the driver.
    """
    partial_df = to_blocks(
        blocks,
        lambda batches: merge_by_key(_flat_map(summarize, batches), merge).items(),
    )
    if may_fetch and partitions * summary_bytes <= MAX_FETCH_BYTES:
        return {
            key: finalize(key, total)
            for key, total in merge_by_key(_collect_blocks(partial_df), merge).items()
        }
    num_reducers = min(partitions, task_slots(blocks.sparkSession))
    if partitions > MAX_FAN_IN:
        num_salts = math.ceil(partitions / MAX_FAN_IN)
        salted_df = partial_df.withColumn(
            "salted", F.col("key") * num_salts + F.spark_partition_id() % num_salts
        )
        partial_df = group_blocks(
            salted_df,
            lambda key, parts: [(key // num_salts, reduce(merge, parts))],
            num_reducers,
            "salted",
        )
    num_reducers = min(num_reducers, keys or num_reducers)
    return dict(
        _collect_blocks(
            group_blocks(
                partial_df,
                lambda key, parts: [(key, finalize(key, reduce(merge, parts)))],
                num_reducers,
            )
        )
    )


def merge_by_key(
    blocks: Iterable[Block], merge: Callable[[Any, Any], Any]
) -> dict[int, Any]:
    totals = {}
    for key, value in blocks:
        totals[key] = merge(totals[key], value) if key in totals else value
    return totals


def _flat_map(
    func: Callable[[Any], Iterable[Block]], batches: Batches
) -> Iterator[Block]:
    return (block for _, payload in decode(batches) for block in func(payload))


def _collect_blocks(blocks: DataFrame) -> Iterator[Block]:
    return decode(blocks.toArrow().to_batches())
