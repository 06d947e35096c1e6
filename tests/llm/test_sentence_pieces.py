"""Tests comparing streaming Viterbi tokenization with the SentencePiece library and exhaustive search."""

from __future__ import annotations

from functools import cache
from itertools import islice
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cohortkit.llm import queries
from cohortkit.llm.piece_model import PieceModel
from cohortkit.llm.sentence_pieces import Encoder, decode, encode, stream_pieces
from cohortkit.llm.word_cache import resolve_tokenizer_path
from cohortkit.sources.tables import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, evaluate_column
from tests.support import read_rows

MODEL_PATH = resolve_tokenizer_path(queries.SENTENCE_PIECE_FILE)
REFERENCE_PROCESSOR = SentencePieceProcessor(model_file=MODEL_PATH)
ENCODER = Encoder(Path(MODEL_PATH).read_bytes())


@settings(deadline=None, max_examples=300)
@given(st.text("thean  ▁=-.\né") | st.text())
def test_token_ids_match_sentencepiece(text):
    assert ENCODER.encode(pa.array([text])).to_pylist() == [
        REFERENCE_PROCESSOR.encode(text)
    ]


@given(
    st.dictionaries(st.text("ab", min_size=1, max_size=4), st.floats(-9, -1)),
    st.text("ab", max_size=40),
)
def test_unigram_model_returns_most_probable_segmentation(scores, text):
    scores = {"a": -5.0, "b": -5.0} | scores

    @cache
    def best_score(suffix):
        return max(
            (
                scores[piece] + best_score(suffix[len(piece) :])
                for piece in scores
                if suffix.startswith(piece)
            ),
            default=0,
        )

    pieces = list(stream_pieces(text, PieceModel(scores, by_merges=False)))
    assert "".join(pieces) == text and sum(map(scores.get, pieces)) == pytest.approx(
        best_score(text)
    )


def test_emits_pieces_before_consuming_all_input():
    model = PieceModel(
        {"a": -3.0, "b": -3.0, "c": -3.0, "ab": -1.0, "bc": -2.5, "ca": -5.5},
        by_merges=False,
    )
    char_stream = iter("abc" * 100)
    assert list(islice(stream_pieces(char_stream, model), 4)) == ["ab", "c", "ab", "c"]
    assert len(list(char_stream)) > 285


def test_edge_case_texts_round_trip(spark):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert evaluate_column(
        spark, EDGE_CASE_TEXTS, encode("text", MODEL_PATH)
    ) == REFERENCE_PROCESSOR.encode(texts)
    assert (
        evaluate_column(
            spark, EDGE_CASE_TEXTS, decode(encode("text", MODEL_PATH), MODEL_PATH)
        )
        == texts
    )


def test_decode_handles_null_and_invalid_ids(spark):
    word_id = REFERENCE_PROCESSOR.piece_to_id("▁the")
    invalid_byte_id = REFERENCE_PROCESSOR.piece_to_id("<0xFF>")
    id_lists = [
        None,
        [],
        [1, word_id, None, word_id, 2],
        [word_id, -1, 99_999],
        [invalid_byte_id],
    ]
    texts = (
        create_small_df(spark, zip(id_lists), "ids array<int>")
        .select(decode("ids", MODEL_PATH))
        .collect()
    )
    assert [text for (text,) in texts] == ["", "", "the the", "the ⁇  ⁇ ", "�"]


def test_sample_corpus_matches_reference(spark, sample):
    expected = [
        (row["doc_id"], REFERENCE_PROCESSOR.encode(row["text"]), True)
        for row in read_rows(sample, "documents")
    ]
    assert sorted(
        queries.sentence_piece_round_trip(spark, sample).drop("n_tokens").collect()
    ) == sorted(expected)
