"""Tests comparing best-fit packing with a list-based reference, and packed token IDs with the tokenizer."""

from __future__ import annotations

import math
import zlib
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortkit.llm import queries, word_cache
from cohortkit.llm.byte_pairs import BytePairEncoder
from cohortkit.llm.packing import OpenBins, assemble_sequences, pack_documents
from cohortkit.llm.word_cache import resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, prose
from tests.support import read_rows, sample_data_dir

TOKENIZER_PATH = resolve_tokenizer_path(queries.BYTE_PAIR_FILE)
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
ENCODER = BytePairEncoder(TOKENIZER.to_str())


def plain_ids(text):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]


def assert_contiguous(chunks, capacity):
    for _, group in groupby(
        sorted(chunks, key=lambda row: (row.sequence_id, row.offset)),
        lambda row: row.sequence_id,
    ):
        offsets, lengths = zip(
            *((row.offset, row.length) for row in group), strict=True
        )
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity


@given(st.lists(st.integers(1, 20)), st.integers(1, 4))
def test_bitset_placement_matches_list_based_reference(sizes, max_open_bins):
    bins, reference_bins, bin_count = OpenBins(20, max_open_bins), [], 0
    for size in sizes:
        reference_bins.sort(key=lambda entry: -entry[1])
        candidates = [entry for entry in reference_bins if entry[1] + size <= 20]
        sequence_id, offset = (
            reference_bins.pop(reference_bins.index(candidates[0]))
            if candidates
            else (bin_count, 0)
        )
        bin_count += not candidates
        if offset + size < 20:
            reference_bins = [
                *reference_bins[len(reference_bins) == max_open_bins :],
                (sequence_id, offset + size),
            ]
        assert bins.place(size) == (sequence_id, offset)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("ab's1. \n\t\x1c\x85\xa0 　é日") | st.text(), min_size=1, max_size=5
    )
)
def test_cached_word_encoding_matches_full_text_encoding(texts):
    ids, offsets = ENCODER.encode(pa.array(texts))
    assert [
        [*text_ids.tolist(), 0] for text_ids in np.split(ids, offsets[1:-1])
    ] == list(map(plain_ids, texts))


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(word_cache, "MAX_CACHE_BYTES", 1_000)
    for text in map(prose, range(5)):
        assert [*ENCODER.encode(pa.array([text]))[0].tolist(), 0] == plain_ids(text)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoder(
            Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json")).to_str()
        )


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, " a" * 63),
        (21, " a" * 64),
        (22, " a" * 127),
        (None, "no id"),
        (3, "one"),
    ]
    packed_df = pack_documents(
        make_documents_df(spark, rows), TOKENIZER_PATH, capacity=64
    )
    chunks = packed_df.orderBy("piece").collect()
    assert_contiguous(chunks, 64)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    for id, text in rows:
        doc_chunks, expected = [
            chunk for chunk in chunks if chunk.doc_id == id
        ], plain_ids(text)
        token_bytes = b"".join(
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)]
            for row in doc_chunks
        )
        assert np.frombuffer(token_bytes, "<u4").tolist() == expected * rows.count(
            (id, text)
        )
        assert all(chunk.length == 64 for chunk in doc_chunks if chunk.piece)
        assert doc_chunks[-1].piece == math.ceil(len(expected) / 64) - 1 and doc_chunks[
            -1
        ].start + doc_chunks[-1].length == len(expected)


def test_sample_corpus_packs_with_minimal_padding(spark):
    data_dir = sample_data_dir("sf0.01")
    token_ids = {
        row["doc_id"]: np.array(plain_ids(row["text"]), "<u4")
        for row in read_rows(data_dir, "documents")
    }
    chunks = queries.best_fit_packing(spark, data_dir).collect()
    assert_contiguous(chunks, 2048)
    assert all(
        row.ids_crc32
        == zlib.crc32(token_ids[row.doc_id][row.start : row.start + row.length])
        for row in chunks
    )
    assert sum(row.length for row in chunks) == sum(map(len, token_ids.values()))
    assert (
        len({row.sequence_id for row in chunks})
        < 1.03 * sum(row.length for row in chunks) / 2048
    )
