"""Compact one-hot encoded feature vectors whose storage size is independent of the number of categories.

A compact vector is a struct: the numeric features in `numbers`, followed by one-hot blocks of the given `sizes`.
`codes` holds the 1-based index of the active category in each block, or 0 if none is active.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortkit.arrays import lengths_to_offsets, to_matrix


def is_compact(rows: DataFrame) -> bool:
    return isinstance(rows.schema["features"].dataType, StructType)


def block_sizes(rows: DataFrame) -> Column:
    return F.col("features.sizes") if is_compact(rows) else F.array().cast("array<int>")


def feature_count(rows: DataFrame) -> Column:
    """Return the length of the `features` vector, whether dense or compact."""
    if is_compact(rows):
        return F.aggregate(
            "features.sizes", F.size("features.numbers"), lambda acc, size: acc + size
        )
    return F.size("features")


def with_dense_features(rows: DataFrame) -> DataFrame:
    """Convert the `features` column to a dense array."""
    if not is_compact(rows):
        return rows
    one_hot_sql = "zip_with(features.codes, features.sizes, (code, n) -> transform(sequence(1, n), i -> double(i = code)))"
    return rows.withColumn(
        "features", F.expr(f"concat(features.numbers, flatten({one_hot_sql}))")
    )


@dataclass(frozen=True)
class CompactMatrix:
    """A matrix whose rows are compact vectors."""

    numbers: np.ndarray
    codes: np.ndarray
    sizes: tuple[int, ...]

    @property
    def shape(self) -> tuple[int, int]:
        return len(self), self.numbers.shape[1] + sum(self.sizes)

    def __len__(self) -> int:
        return len(self.numbers)

    def __getitem__(self, rows: np.ndarray | slice) -> CompactMatrix:
        return CompactMatrix(self.numbers[rows], self.codes[rows], self.sizes)

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        indexes, values = self.entries()
        return (weights[indexes] * values[:, :, None]).sum(axis=1)

    def astype(self, dtype: type) -> CompactMatrix:
        return CompactMatrix(self.numbers.astype(dtype), self.codes, self.sizes)

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the column indexes and values of each row's potentially nonzero entries."""
        num_numeric = self.numbers.shape[1]
        one_hot_indexes = (
            num_numeric
            + lengths_to_offsets(self.sizes)[:-1]
            + np.maximum(self.codes - 1, 0)
        )
        indexes = np.hstack(
            (
                np.broadcast_to(np.arange(num_numeric), self.numbers.shape),
                one_hot_indexes,
            )
        )
        return indexes, np.hstack((self.numbers, self.codes > 0))


Matrix = np.ndarray | CompactMatrix


def to_feature_matrix(vectors: pa.Array | pa.ChunkedArray) -> Matrix:
    """Convert a non-empty column of dense or compact vectors to a matrix."""
    if not pa.types.is_struct(vectors.type):
        return to_matrix(vectors)
    numbers, codes, sizes = vectors.flatten()
    return CompactMatrix(
        to_matrix(numbers), to_matrix(codes).astype(np.int32), tuple(sizes[0].as_py())
    )


def locate_features(
    feature_indexes: np.ndarray, num_numeric: int, sizes: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Map each dense feature index to its column in `[numbers, codes]` and its category code (0 if numeric)."""
    offsets = lengths_to_offsets([1] * num_numeric + list(sizes))
    columns = np.searchsorted(offsets, feature_indexes, side="right") - 1
    return columns, np.where(
        columns < num_numeric, 0, feature_indexes - offsets[columns] + 1
    )
