"""Tokenize texts with a word-level cache, so each distinct word is encoded only once."""

from __future__ import annotations

import os
from collections.abc import Callable, Collection, Iterable

import numpy as np
import pyarrow as pa

from cohortkit.llm.texts import TextBytes

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
ID_TYPE = np.dtype("<u4")
MAX_CACHE_BYTES = 96 << 20
# Python's memory overhead per dict entry, excluding the key and value payloads.
_ENTRY_BYTES = 130


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ[TOKENIZER_FOLDER_VARIABLE], name)


class WordCache:
    """Cache of the token ids that `encode` returns for each word, stored as bytes.

    When full, it evicts the newest half of its entries, because frequent words tend to be seen first.
    """

    def __init__(self, encode: Callable[[list[bytes]], Iterable[bytes]]) -> None:
        self._encode = encode
        self._known: dict[bytes, bytes] = {}
        self._size = 0

    def ids(
        self, texts: TextBytes, boundary_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets. `boundary_mask` marks bytes that must start a token."""
        starts = np.append(boundary_mask, True)
        starts[texts.offsets] = True
        starts = np.flatnonzero(starts)
        words = texts.between(starts).dictionary_encode()
        encoded = TextBytes.of(
            self._lookup(words.dictionary.to_numpy(False).tolist()).take(words.indices)
        )
        offsets = encoded.offsets[np.searchsorted(starts, texts.offsets)]
        return encoded.data.view(ID_TYPE), offsets // ID_TYPE.itemsize

    def _lookup(self, words: list[bytes]) -> pa.LargeBinaryArray:
        cache = self._known
        if self._size > MAX_CACHE_BYTES:
            for _ in range(len(cache) // 2):
                cache.popitem()
            self._size = _estimate_cache_bytes(cache.keys(), cache.values())
        misses = [word for word in words if word not in cache]
        encoded = list(self._encode(misses))
        cache.update(zip(misses, encoded, strict=True))
        self._size += _estimate_cache_bytes(misses, encoded)
        return pa.array(list(map(cache.__getitem__, words)), pa.large_binary())


def _estimate_cache_bytes(words: Collection[bytes], encoded: Collection[bytes]) -> int:
    return _ENTRY_BYTES * len(words) + sum(map(len, words)) + sum(map(len, encoded))
