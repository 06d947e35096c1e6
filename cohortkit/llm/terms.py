"""Sparse text features: lowercase words, plus prefix stems that generalize to word forms not seen in training."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortkit.llm.ordinal import SparseRows
from cohortkit.llm.texts import TextBytes, byte_lookup_table, segment_indexes

STEM_LENGTHS = (4, 6)
STEM_MARK = "*"
# Exponent on the word count for length normalization. An isolated term gets less weight in a long text than in a
# short one, while a cluster of terms still gives a strong signal.
LENGTH_DAMPING = 0.2
TYPICAL_WORDS = 300

_WORD_BYTES = byte_lookup_table(
    (string.ascii_letters + string.digits).encode() + bytes(range(0x80, 0x100))
)
_OTHER_SEPARATORS = r"[^\x00-\x7f\pL\pM\pN]"


class Terms(NamedTuple):
    """A batch of tokenized texts. With n distinct words, word w has terms `spellings[w]`, `spellings[w + n]`, etc."""

    owner: np.ndarray
    word: np.ndarray
    spellings: pa.Array
    texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> Terms:
        buffer = TextBytes.of_lines(
            pc.replace_substring_regex(texts, _OTHER_SEPARATORS, " ")
        )
        starts, ends = buffer.runs(_WORD_BYTES)
        word_ids, dictionary = buffer.distinct(starts, ends)
        words = pc.utf8_lower(dictionary.cast(pa.string()))
        stems = [
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, n), STEM_MARK, ""
            )
            for n in STEM_LENGTHS
        ]
        return cls(
            segment_indexes(starts, buffer.offsets),
            word_ids,
            pa.concat_arrays([words, *stems]),
            len(texts),
        )

    def features(self, vocabulary: pa.Array) -> SparseRows:
        """Build a sparse document-term matrix over `vocabulary` with length-normalized log(1 + count) values."""
        indexes = pc.index_in(self.spellings, vocabulary).fill_null(-1).to_numpy()
        term_ids = indexes.reshape(1 + len(STEM_LENGTHS), -1).take(self.word, axis=1)
        kind, position = np.nonzero(term_ids >= 0)
        pairs, counts = np.unique(
            self.owner[position] * len(vocabulary) + term_ids[kind, position],
            return_counts=True,
        )
        rows, columns = np.divmod(pairs, max(len(vocabulary), 1))
        relative_lengths = np.bincount(self.owner, minlength=self.texts) / TYPICAL_WORDS
        values = np.log1p(counts) / relative_lengths[rows] ** LENGTH_DAMPING
        return SparseRows(rows, columns, values, (self.texts, len(vocabulary)))
