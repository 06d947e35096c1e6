"""Executor-side embeddings, L2-normalized in double precision so that dot products equal cosine similarities."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortkit.arrays import group_indexes_by_value, lengths_to_offsets


class UnitVectors(NamedTuple):
    """Unit vectors stored in one flat array. Inputs must be finite and nonzero, but may differ in dimension."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Array) -> UnitVectors:
        dimensions = pc.list_value_length(vectors).to_numpy()
        offsets = lengths_to_offsets(dimensions)
        values = vectors.flatten().to_numpy().astype(np.float64)
        # Scale by the largest absolute component first to avoid overflow or underflow when squaring.
        values /= np.repeat(
            np.maximum.reduceat(np.abs(values), offsets[:-1]), dimensions
        )
        values /= np.repeat(
            np.sqrt(np.add.reduceat(values**2, offsets[:-1])), dimensions
        )
        return cls(values, offsets)

    def matrix(self, start: int, end: int) -> np.ndarray:
        """Return the vectors in `[start, end)` as a matrix. They must all have the same dimension."""
        return self.values[self.offsets[start] : self.offsets[end]].reshape(
            end - start, -1
        )

    def by_dimension(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Group the vectors by dimension and yield each group's row indexes and matrix."""
        for dimension, rows in group_indexes_by_value(np.diff(self.offsets)):
            yield rows, self.values[self.offsets[rows, None] + np.arange(dimension)]
