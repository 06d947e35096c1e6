"""Per-line word, symbol and repetition counts for a batch of texts, and the features derived from them."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from cohortkit.llm.texts import TextBytes, byte_lookup_table, segment_indexes

WINDOW_WORDS = 3

_IN_WORD = ~byte_lookup_table(b" \t\n\v\f\r")
_STARTS_CHARACTER = ~byte_lookup_table(bytes(range(0x80, 0xC0)))
_SYMBOL = byte_lookup_table(b"#*$%&|<>")
_CAPITAL = byte_lookup_table(string.ascii_uppercase.encode())
_DIGIT = byte_lookup_table(string.digits.encode())
_PUNCTUATION = byte_lookup_table(string.punctuation.encode())
_SENTENCE_END = byte_lookup_table(b".?!")


@dataclass(frozen=True)
class LineFeatures:
    """Statistics with one entry per non-blank line. Lines are split on line feeds, and words on ASCII whitespace."""

    text: np.ndarray
    words: np.ndarray
    characters: np.ndarray
    symbols: np.ndarray
    capitals: np.ndarray
    digits: np.ndarray
    punctuation: np.ndarray
    # Number of words in an n-gram (n = WINDOW_WORDS) that repeats within the same text. N-grams can span lines.
    repeat_words: np.ndarray
    # Number of words identical to the preceding word.
    doubled_words: np.ndarray
    short_words: np.ndarray
    is_repeat: np.ndarray
    ends_sentence: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> LineFeatures:
        texts = TextBytes.of_lines(texts)
        word_starts, word_ends = texts.runs(_IN_WORD)
        word_codes, _ = texts.distinct(word_starts, word_ends)
        text_idx = segment_indexes(word_starts, texts.offsets)
        word_codes = _factorize_pairs(text_idx, word_codes)

        line_offsets = np.concatenate(
            [[0], np.flatnonzero(texts.data == ord("\n")) + 1]
        )
        word_offsets = np.searchsorted(word_starts, line_offsets)
        nonblank = np.flatnonzero(np.diff(word_offsets))
        starts = line_offsets[nonblank]
        first_word = word_offsets[nonblank]
        n_words = np.diff(word_offsets)[nonblank]
        line_codes, _ = texts.distinct(starts, line_offsets[nonblank + 1])

        def count_bytes(lookup_table: np.ndarray) -> np.ndarray:
            return np.add.reduceat(
                lookup_table.take(texts.data), starts, dtype=np.int32
            )

        def count_words(mask: np.ndarray) -> np.ndarray:
            return np.add.reduceat(mask, first_word, dtype=np.int32)

        return cls(
            text=text_idx[first_word],
            words=n_words,
            characters=count_bytes(_IN_WORD & _STARTS_CHARACTER),
            symbols=count_bytes(_SYMBOL),
            capitals=count_bytes(_CAPITAL),
            digits=count_bytes(_DIGIT),
            punctuation=count_bytes(_PUNCTUATION),
            repeat_words=count_words(_in_repeated_window(word_codes, text_idx)),
            doubled_words=count_words(np.diff(word_codes, prepend=-1) == 0),
            short_words=count_words(word_ends - word_starts <= 3),
            is_repeat=pd.Index(
                _factorize_pairs(text_idx[first_word], line_codes)
            ).duplicated(),
            ends_sentence=_SENTENCE_END[
                texts.data[word_ends[first_word + n_words - 1] - 1]
            ],
        )

    def features(self) -> np.ndarray:
        """Return a matrix of vocabulary-independent features with one row per line.

        Each feature also has a copy scaled by line length, so that short neighbors do not outweigh a long line.
        """
        char_counts = np.column_stack(
            [self.symbols, self.capitals, self.digits, self.punctuation]
        )
        word_counts = np.column_stack(
            [self.repeat_words, self.doubled_words, self.short_words]
        )
        base_features = np.column_stack(
            [
                np.ones(len(self.words)),
                np.sqrt(char_counts / (self.characters[:, None] + 10)),
                word_counts / (self.words[:, None] + 2),
                1 / np.sqrt(self.words),
                np.log(self.characters / self.words) / 2,
                self.is_repeat,
                self.ends_sentence,
            ]
        )
        return np.hstack(
            [base_features, base_features * np.log1p(self.words)[:, None] / 3]
        )


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign a dense integer code to each distinct pair of input codes."""
    return pd.factorize(first * (second.max(initial=0) + 1) + second)[0]


def _in_repeated_window(word_codes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Return a mask of the words in repeated n-grams. `word_codes` must not be shared between texts."""
    starts = np.flatnonzero(
        text_idx[: 1 - WINDOW_WORDS] == text_idx[WINDOW_WORDS - 1 :]
    )
    ngram_codes = word_codes[starts]
    for offset in range(1, WINDOW_WORDS):
        ngram_codes = _factorize_pairs(ngram_codes, word_codes[starts + offset])
        repeated = np.bincount(ngram_codes)[ngram_codes] > 1
        starts = starts[repeated]
        ngram_codes = ngram_codes[repeated]
    mask = np.zeros(len(word_codes), bool)
    mask[starts[:, None] + np.arange(WINDOW_WORDS)] = True
    return mask
