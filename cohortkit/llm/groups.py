"""Apply a function to many small groups without the overhead of one Arrow batch per group."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortkit.arrays import Batches, map_batches


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Batches],
    schema: str,
) -> DataFrame:
    """Call `func` with batches of complete groups and their offsets.

    Keys must be integer columns, and the caller must ensure that each group fits in a single task's memory.
    """

    def process_partition(batches: Batches) -> Batches:
        for batch, offsets in _iter_complete_groups(batches, keys):
            yield from func(batch, offsets)

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys), process_partition, schema
    )


def group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    columns = [batch[key].to_numpy() for key in keys]
    key_changed = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [batch.num_rows]])


def _iter_complete_groups(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    pending = []
    for incoming in batches:
        batch = pa.concat_batches([*pending, incoming])
        *starts, _ = group_offsets(batch, keys)
        if starts[-1]:
            yield batch.slice(0, starts[-1]), np.array(starts)
        pending = [batch.slice(starts[-1])]
    for batch in pending:
        yield batch, np.array([0, batch.num_rows])
