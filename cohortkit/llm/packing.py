"""Pack documents into training sequences using bounded-space online best fit (Csirik and Johnson, 2001).

Each partition is an independent stream, so texts are tokenized and packed in one pass without a shuffle. Only the
last few sequences of a stream are left underfilled.
"""

from __future__ import annotations

from collections import defaultdict, deque
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.arrays import Batches, map_batches, lengths_to_offsets
from cohortkit.llm.byte_pairs import worker_encoder
from cohortkit.llm.texts import TextBytes, prepare_session, slice_by_bytes
from cohortkit.llm.word_cache import ID_TYPE

SEQUENCE_TOKENS = 2_048
MAX_OPEN_BINS = 256
EOS_TOKEN_ID = 0
# A sequence id holds a per-stream counter in its low bits and the stream (partition) id in its high bits.
STREAM_SHIFT = 32


class OpenBins:
    """Tracks up to `limit` open sequences. Bit f of a bitset is set if any has exactly f free token slots."""

    def __init__(self, capacity: int, limit: int) -> None:
        self._capacity, self._limit = capacity, limit
        self._spaces = 0
        self._by_space: dict[int, deque[int]] = defaultdict(deque)
        self._open = self._started = 0

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to the best-fitting open sequence and return the sequence id and offset.

        Ties are broken in FIFO order. A new sequence is opened if none has room.
        """
        if fit_mask := self._spaces >> size:
            free_space = size + _lowest_bit(fit_mask)
            sequence_id = self._take(free_space)
        else:
            sequence_id = self._started
            free_space = self._capacity
            self._started += 1
        if free_space > size:
            if self._open == self._limit:
                self._take(_lowest_bit(self._spaces))
            self._put(sequence_id, free_space - size)
        return sequence_id, self._capacity - free_space

    def _put(self, sequence_id: int, free_space: int) -> None:
        self._by_space[free_space].append(sequence_id)
        self._spaces |= 1 << free_space
        self._open += 1

    def _take(self, free_space: int) -> int:
        queue = self._by_space[free_space]
        if len(queue) == 1:
            self._spaces ^= 1 << free_space
        self._open -= 1
        return queue.popleft()


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = MAX_OPEN_BINS,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Return one row per document piece: the id, `piece`, `start`, `length`, `ids`, `sequence_id` and `offset`.

    Each document is tokenized and terminated with `end_id`, so a null or empty text yields one token. Only documents
    longer than `capacity` are split: the first piece holds the remainder, and the rest are full. `start` is the
    piece's token offset in the document, and `ids` holds its token ids as little-endian unsigned 32-bit integers.

    All rows are packed, including duplicates and rows with a null id. Other columns are ignored, and empty input
    yields no pieces. Each partition is sorted by id, so task retries produce the same packing.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be positive")
    prepare_session(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    ordered = (
        docs.select(id_col, F.make_valid_utf8(text_col))
        .toDF("id", "text")
        .sortWithinPartitions("id", "text")
    )
    schema = f"id {ordered.schema['id'].dataType.simpleString()}, piece int, start bigint, length bigint, ids binary"
    pack = partial(_pack_stream, definition, capacity, open_bins, end_id)
    streams = ordered.withColumn("stream", F.spark_partition_id())
    return map_batches(
        streams, pack, f"{schema}, sequence_id bigint, offset bigint"
    ).withColumnRenamed("id", id_col)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, token `ids`, and piece `lengths` for building an attention mask."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
        "parts"
    )
    ids = F.reduce("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    sequences = pieces.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("parts.length").alias("lengths")
    )


def _pack_stream(
    definition: Broadcast, capacity: int, open_bins: int, end_id: int, batches: Batches
) -> Batches:
    bins = OpenBins(capacity, open_bins)
    for batch in batches:
        for rows in slice_by_bytes(batch["text"]):
            token_ids, offsets = worker_encoder(definition.value).encode(
                batch["text"][rows].fill_null("")
            )
            doc_idx, piece_idx, start, length = _split_into_pieces(
                np.diff(offsets) + 1, capacity
            )
            sequence_id, offset = np.array(
                [bins.place(size) for size in length.tolist()]
            ).T
            byte_offsets = lengths_to_offsets(length) * ID_TYPE.itemsize
            tokens = TextBytes(
                np.insert(token_ids, offsets[1:], end_id).view(np.uint8), byte_offsets
            )
            yield pa.record_batch(
                {
                    "id": batch["id"][rows].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": start,
                    "length": length,
                    "ids": tokens.between(byte_offsets).cast(pa.binary()),
                    "sequence_id": sequence_id
                    + (batch["stream"][0].as_py() << STREAM_SHIFT),
                    "offset": offset,
                }
            )


def _split_into_pieces(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """Return the document index, piece index, start offset and length of each piece."""
    piece_counts = -(-sizes // capacity)
    doc_idx = np.repeat(np.arange(len(sizes)), piece_counts)
    piece_idx = np.arange(len(doc_idx)) - lengths_to_offsets(piece_counts)[doc_idx]
    end = sizes[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    start = np.maximum(end - capacity, 0)
    return doc_idx, piece_idx, start, end - start


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
