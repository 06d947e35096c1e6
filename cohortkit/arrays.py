"""Helpers for converting between NumPy arrays and DataFrames via Arrow."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cohortkit.cluster import ship_package
from cohortkit.workers import tune_worker

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this package to the executors and apply `func` with `mapInArrow`, skipping empty batches."""
    ship_package(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        tune_worker()
        yield from func(batch for batch in batches if batch.num_rows)

    return df.mapInArrow(process_partition, schema)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length numeric arrays to a matrix. Null elements become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    if vectors.null_count or lengths.min() != lengths.max():
        raise ValueError("Feature vectors must be present and equally long")
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(vectors), lengths[0])


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Iterable[int]
) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def gather(values: np.ndarray, indexes: np.ndarray) -> np.ndarray:
    """Return the elements at flat `indexes`, which must be valid. Faster than bounds-checked indexing."""
    return values.take(indexes, mode="wrap")


def group_indexes_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct integer in ascending order, with the indexes at which it occurs."""
    if len(values):
        order = np.argsort(values, kind="stable")
        for indexes in np.split(order, np.flatnonzero(np.diff(values[order])) + 1):
            yield int(values[indexes[0]]), indexes


def chunk_indexes_by_size(sizes: Iterable[int], target_size: int) -> list[np.ndarray]:
    """Split item indexes into consecutive chunks that exceed `target_size` by at most one item."""
    return [
        indexes
        for _, indexes in group_indexes_by_value(
            lengths_to_offsets(sizes)[:-1] // target_size
        )
    ]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margins))


def log_losses(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return (
        np.log1p(np.exp(-np.abs(margins))) + np.maximum(margins, 0) - labels * margins
    )
