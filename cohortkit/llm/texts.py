"""Helpers for processing text as NumPy byte arrays on executors, in cache-sized slices of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cohortkit.arrays import chunk_indexes_by_size
from cohortkit.cluster import ship_package

SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for the byte values in `members`."""
    return np.isin(np.arange(256), list(members))


def prepare_session(spark: SparkSession) -> None:
    """Ship the package to executors and cap the Arrow batch size, unless the session already sets a limit.

    Spark's default allows batches of up to 64 MB, and the JVM and Python worker hold several copies of each.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], text: Column | str, result_type: str
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, one slice of rows at a time.

    Before `func` is called, nulls are replaced with empty strings and invalid UTF-8 with U+FFFD.
    """
    prepare_session(SparkSession.active())

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts):
                yield func(texts[row_slice].fill_null(""))

    return F.arrow_udf(process_batches, result_type)(F.make_valid_utf8(text))


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return contiguous row slices of roughly `target_bytes` each. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return [
        slice(chunk[0], chunk[-1] + 1)
        for chunk in chunk_indexes_by_size(sizes, target_bytes)
    ]


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class TextBytes:
    """A batch of texts in one contiguous UTF-8 buffer. Text i is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBytes:
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lines(cls, texts: pa.Array) -> TextBytes:
        """Build the buffer with a newline appended to each text, so no word or line spans two texts."""
        return cls.of(pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n"))

    def runs(self, byte_table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each maximal run of bytes matching `byte_table`."""
        boundaries = np.flatnonzero(
            np.diff(byte_table.take(self.data), prepend=False, append=False)
        )
        return boundaries[::2], boundaries[1::2]

    def between(self, boundaries: np.ndarray) -> pa.LargeBinaryArray:
        """Return a zero-copy array of the byte ranges between consecutive `boundaries`."""
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(boundaries, np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)

    def distinct(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, pa.LargeBinaryArray]:
        """Dictionary-encode sorted, non-overlapping byte spans, returning each span's index and the dictionary."""
        spans_and_gaps = self.between(
            np.append(np.column_stack([starts, ends]), len(self.data))
        )
        encoded = spans_and_gaps.take(2 * np.arange(len(starts))).dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def segment_indexes(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Map each of the sorted `positions` to the index of the `offsets` segment that contains it."""
    return np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(positions, offsets))
    )
