"""Encode texts as token ids using a byte-level BPE definition from the `tokenizers` library."""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from cohortkit.arrays import lengths_to_offsets
from cohortkit.llm.texts import TextBytes, byte_lookup_table
from cohortkit.llm.word_cache import ID_TYPE, WordCache

# Possible leading bytes of a UTF-8 whitespace character.
_MAY_START_SPACE = byte_lookup_table(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")
_LETTER = byte_lookup_table(string.ascii_letters.encode())
_WORDS_PER_BATCH = 256


class BytePairEncoder:
    """A caching BPE encoder that matches the library's ids for each full text, without adding special tokens.

    The byte-level regex always starts a token at a space or newline followed by non-whitespace, after such a
    newline, and where punctuation follows a letter. Texts are split at these boundaries, and only words missing
    from this worker's cache are passed to the library.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        pre_tok = tokenizer.pre_tokenizer
        supported = (
            isinstance(pre_tok, pre_tokenizers.ByteLevel)
            and pre_tok.use_regex
            and not pre_tok.add_prefix_space
        )
        added_tokens = tokenizer.get_added_tokens_decoder()
        added_chars = {
            character for token in added_tokens.values() for character in token.content
        }
        matches_space = added_chars & set(" \n") or any(
            token.lstrip or token.rstrip for token in added_tokens.values()
        )
        if tokenizer.normalizer is not None or matches_space or not supported:
            raise ValueError(
                "Expected a byte-level BPE tokenizer that leaves texts and their spaces as they are"
            )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # A byte-level vocabulary represents each byte as one character.
        byte_lengths = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        byte_lengths |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        self._token_bytes = np.array(
            [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
        )
        self._ends_word = byte_lookup_table(
            "".join(set(string.punctuation) - added_chars).encode()
        )
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text within them."""
        texts = TextBytes.of(texts)
        is_newline = texts.data == ord("\n")
        splits = is_newline | (texts.data == ord(" "))
        splits[:-1] &= ~_MAY_START_SPACE.take(texts.data[1:])
        splits[texts.offsets[texts.offsets > 0] - 1] = False
        splits[1:] |= (splits & is_newline)[:-1] | (
            _LETTER.take(texts.data[:-1]) & self._ends_word.take(texts.data[1:])
        )
        return self._cache.ids(texts, splits)

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        """Encode runs of concatenated words, then recover the word boundaries from the token byte lengths."""
        for batch in batched(words, _WORDS_PER_BATCH):
            runs = []
            for word in batch:
                if (
                    not runs
                    or word[0] != ord(" ")
                    or len(word) == 1
                    or _MAY_START_SPACE[word[1]]
                ):
                    runs.append([])
                runs[-1].append(word)
            texts = [b"".join(run).decode() for run in runs]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            ids = np.concatenate(
                [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
            )
            ends = np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]),
                lengths_to_offsets(list(map(len, batch))),
            )
            ends = (ends * ID_TYPE.itemsize).tolist()
            data = ids.tobytes()
            yield from map(data.__getitem__, map(slice, ends, ends[1:]))


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> BytePairEncoder:
    """Return the encoder shared by all tasks in a Python worker, so they reuse its word cache."""
    return BytePairEncoder(definition)
