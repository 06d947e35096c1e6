"""SentencePiece encoding (streaming Viterbi) and decoding.

The `sentencepiece` library is only used to load the model and normalize text. Segmentation is implemented here and
produces the same token ids as the library.
"""

from __future__ import annotations

import struct
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cohortkit.arrays import lengths_to_offsets, chunk_indexes_by_size, to_list_array
from cohortkit.llm.piece_model import NEG_INF, MemoDict, PieceModel
from cohortkit.llm.texts import (
    SLICE_BYTES,
    TextBytes,
    prepare_session,
    to_struct_array,
    apply_text_udf,
)
from cohortkit.llm.word_cache import WordCache

SPACE_MARK = "▁"
# The text SentencePiece emits when decoding an unknown piece.
UNKNOWN_TEXT = " ⁇ "


def encode(text: Column | str, model_path: str) -> Column:
    """Encode a text column to token ids without truncation. Null or empty text yields an empty array.

    Ties between segmentations go to the one with the longer last piece. The result depends only on the text column,
    so duplicate rows get the same ids, other columns cannot conflict, and empty input yields empty output.
    """
    model = Path(model_path).read_bytes()
    return apply_text_udf(
        lambda texts: _worker_encoder(model).encode(texts), text, "array<int>"
    )


def encode_verified(text: Column | str, model_path: str) -> Column:
    """Return a struct of token `ids` (see `encode`) and `round_trip`, true if they decode to the exact input.

    Encoding and decoding run in one UDF to avoid serializing the ids back to Python.
    """
    model = Path(model_path).read_bytes()

    def encode_and_verify(texts: pa.Array) -> pa.StructArray:
        ids = _worker_encoder(model).encode(texts)
        return to_struct_array(
            ids=ids, round_trip=pc.equal(_worker_decoder(model).decode(ids), texts)
        )

    return apply_text_udf(
        encode_and_verify, text, "struct<ids: array<int>, round_trip: boolean>"
    )


def decode(ids: Column | str, model_path: str) -> Column:
    """Decode token ids to normalized text, replacing the U+2581 marker with a space.

    Null arrays, null ids and control ids produce no text. Out-of-vocabulary ids decode as the unknown piece, and
    invalid UTF-8 is replaced with U+FFFD.
    """
    model = Path(model_path).read_bytes()
    prepare_session(SparkSession.active())

    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for rows in chunk_indexes_by_size(
                pc.list_value_length(id_lists).fill_null(0).to_numpy(), SLICE_BYTES
            ):
                yield _worker_decoder(model).decode(id_lists[rows[0] : rows[-1] + 1])

    return F.arrow_udf(decode_ids, "string")(ids)


def stream_pieces(characters: Iterable[str], model: PieceModel) -> Iterator[str]:
    """Yield the best segmentation, emitting each piece as soon as later input cannot change it.

    A sliding window holds the best path to each recent boundary, as far back as the longest piece. A path is
    `[score, last piece, backpointer, bitset of distances to its boundaries]`. A path stays active only if a
    partially matched piece starts at its end. Once all active paths share a boundary, the pieces before it are
    emitted and freed. Competing paths can only fail to converge on periodic input, in which case their backpointers
    are retained until the repetition ends.
    """
    path = [0.0, "", None, 1]
    window = deque([path], model.longest + 1)
    transitions = model.start().after
    pending_mask = 0
    for character in characters:
        pieces, partial_match_lengths, transitions = transitions[character]
        pending_mask = pending_mask << 1 | 1
        best_score = NEG_INF
        for length, piece, transition_scores in pieces:
            prev_path = window[-length]
            if (score := prev_path[0] + transition_scores[prev_path[1]]) > best_score:
                best_score = score
                path = [
                    score,
                    piece,
                    prev_path,
                    (prev_path[3] << length | 1) & pending_mask,
                ]
        shared_boundaries = path[3]
        for length in partial_match_lengths:
            shared_boundaries &= window[-length][3] << length
        window.append(path)
        if shared_boundaries:
            pending_mask = (shared_boundaries & -shared_boundaries) - 1
            common_ancestor = path
            for _ in range((path[3] & pending_mask).bit_count()):
                common_ancestor = common_ancestor[2]
            yield from _commit(common_ancestor)
    yield from _commit(path)


def _commit(path: list) -> list[str]:
    """Return the pieces on `path` since the last commit and clear their backpointers."""
    pieces = []
    while (prev_path := path[2]) is not None:
        pieces.append(path[1])
        path[2], path = None, prev_path
    return pieces[::-1]


class Encoder:
    """Encodes text to token ids using a unigram or BPE model without user-defined symbols."""

    def __init__(self, model: bytes) -> None:
        self._library = sp = SentencePieceProcessor(model_proto=model)
        special_checks = (sp.is_control, sp.is_unknown, sp.is_unused, sp.is_byte)
        vocab = {
            sp.id_to_piece(id): id
            for id in range(len(sp))
            if not any(check(id) for check in special_checks)
        }
        scores = {piece: sp.get_score(id) for piece, id in vocab.items()}
        # BPE models store integer merge ranks as their scores.
        self._model = PieceModel(
            scores, by_merges=all(score.is_integer() for score in scores.values())
        )
        self._byte_ids = [sp.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._ids = MemoDict(self._spell)
        self._ids.update({piece: struct.pack("<I", id) for piece, id in vocab.items()})
        # It is safe to split between two characters that are never adjacent in a piece: all paths converge there.
        self._apart = np.ones((256, 256), bool)
        self._apart[:, 0x80:0xC0] = False
        for left, right in {pair for piece in vocab for pair in pairwise(piece)}:
            self._apart[left.encode()[-1], right.encode()[0]] = False
        self._cache = WordCache(lambda words: map(self._encode_word, words))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = TextBytes.of(
            pa.array(
                [self._library.normalize(text) for text in texts.to_pylist()],
                pa.string(),
            )
        )
        is_boundary = np.ones(len(normalized.data), bool)
        is_boundary[1:] = self._apart.take(
            normalized.data[:-1].astype(np.uint16) << 8 | normalized.data[1:]
        )
        ids, offsets = self._cache.ids(normalized, is_boundary)
        return to_list_array(ids.view(np.int32), np.diff(offsets))

    def _encode_word(self, word: bytes) -> bytes:
        return b"".join(
            map(self._ids.__getitem__, stream_pieces(word.decode(), self._model))
        )

    def _spell(self, character: str) -> bytes:
        """Encode an out-of-vocabulary character with byte fallback if available, otherwise as the unknown piece."""
        ids = [self._byte_ids[byte] for byte in character.encode()]
        ids = ids if self._library.is_byte(ids[0]) else [self._library.unk_id()]
        return struct.pack(f"<{len(ids)}I", *ids)


class Decoder:
    """Decodes lists of token ids to text using an id-to-bytes lookup table."""

    def __init__(self, model: bytes) -> None:
        sp = SentencePieceProcessor(model_proto=model)
        self._unknown = sp.unk_id()
        self._texts = pa.array(
            [_token_bytes(sp, id) for id in range(len(sp))], pa.large_binary()
        )
        self._prefix = b" " if sp.normalize("a").startswith(SPACE_MARK) else b""

    def decode(self, id_lists: pa.Array) -> pa.StringArray:
        ids = id_lists.flatten()
        in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._texts)))
        pieces = TextBytes.of(
            self._texts.take(pc.if_else(in_vocab, ids, self._unknown))
        )
        row_offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        texts = pieces.between(pieces.offsets[row_offsets]).to_pylist()
        return pa.array(
            [
                text.removeprefix(self._prefix).decode(errors="replace")
                for text in texts
            ],
            pa.string(),
        )


def _token_bytes(sp: SentencePieceProcessor, id: int) -> bytes:
    piece = sp.id_to_piece(id)
    if sp.is_byte(id):
        return bytes([int(piece[1:-1], 16)])
    if sp.is_unknown(id):
        return UNKNOWN_TEXT.encode()
    return b"" if sp.is_control(id) else piece.replace(SPACE_MARK, " ").encode()


@lru_cache(maxsize=1)
def _worker_encoder(model: bytes) -> Encoder:
    """Return a cached encoder, so all tasks on a Python worker share it and its word cache."""
    return Encoder(model)


@lru_cache(maxsize=1)
def _worker_decoder(model: bytes) -> Decoder:
    return Decoder(model)
