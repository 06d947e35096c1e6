"""Tests for quality filtering: rule statistics, the CRF, and its predictions on held-out texts."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from cohortkit.llm.crf import LinearChainCRF
from cohortkit.llm.quality import QualityModel
from cohortkit.sources.tables import read_table, create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    evaluate_column,
    prose,
    split_words,
)
from tests.support import read_rows, sample_data_dir

RANDOM = np.random.default_rng(0)


@pytest.fixture(scope="module")
def model(spark):
    data_dir = sample_data_dir("sf0.01")
    labels_df = read_table(spark, data_dir, "labels").where("doc_id % 2 = 0")
    return QualityModel.fit(read_table(spark, data_dir, "documents"), labels_df)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 2 * n_repeat_words > len(words),
    }


def path_score(crf, features, path):
    return features @ crf.weights @ path + sum(
        crf.transitions[transition] for transition in pairwise(path)
    )


def test_counts_match_reference(spark, model, sample):
    unique_words = [f"w{i}" for i in range(60)]
    boundary_texts = [
        " ".join(words)
        for words in (
            unique_words[:49],
            unique_words[:50],
            unique_words[:45] + unique_words[:15],
        )
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "a b",
        "c a b c",
        *(row["text"] for row in read_rows(sample, "documents")),
    ]
    for text, actual in zip(
        texts, evaluate_column(spark, texts, model.assess("text")), strict=True
    ):
        assert actual | reference_counts(text) == actual
        assert not (actual["base_failed"] and actual["kept"])


def test_viterbi_matches_brute_force():
    for _ in range(20):
        crf, features = LinearChainCRF(
            RANDOM.normal(size=3), RANDOM.normal(size=(2, 2))
        ), RANDOM.normal(size=(7, 3))
        best_path = max(
            product((0, 1), repeat=7), key=lambda path: path_score(crf, features, path)
        )
        assert crf.decode(
            np.vstack([features, features]), np.array([0, 7, 7, 14])
        ).tolist() == [*best_path, *best_path]


def test_gradients_match_finite_differences():
    features = RANDOM.normal(size=(5, 3))
    labels = (1, 0, 0, 1, 1)

    def loss(values):
        crf = LinearChainCRF(values[:3], values[3:].reshape(2, 2))
        scores = [path_score(crf, features, path) for path in product((0, 1), repeat=5)]
        return (np.logaddexp.reduce(scores) - path_score(crf, features, labels)) / 5

    params = RANDOM.normal(size=7)
    actual = LinearChainCRF(params[:3], params[3:].reshape(2, 2)).gradients(
        features[:, None], np.array(labels)[:, None]
    )
    expected = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in 1e-6 * np.eye(7)
    ]
    assert np.append(*actual) == pytest.approx(expected, abs=1e-6)


def test_held_out_predictions_match_labels(spark, model):
    data_dir = sample_data_dir("sf0.01")
    labeled_df = read_table(spark, data_dir, "documents").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    scored_rows = (
        labeled_df.where("doc_id % 2 = 1")
        .select("quality", model.assess("text").alias("found"))
        .collect()
    )
    is_correct = [
        prediction.kept == bool(quality)
        for quality, prediction in scored_rows
        if not prediction.base_failed
    ]
    assert np.mean(is_correct) > 0.98


def test_labels_each_line_as_content_or_boilerplate(spark, model, sample):
    clean_ids = {row["doc_id"] for row in read_rows(sample, "labels") if row["quality"]}
    lines = "\n".join(
        row["text"]
        for row in read_rows(sample, "documents")
        if row["doc_id"] in clean_ids
    ).split("\n")
    article = sorted({line for line in lines if 400 < len(line) < 600})[:3]
    menus = [" | ".join(prose(seed, 40).split()) for seed in range(6)]
    texts = [
        "\n".join([menus[0], *article, "", menus[1]]),
        "\n".join([*menus, article[0]]),
    ]
    texts.append("\n".join(["Back to the top.", article[0], "Back to the top."]))
    mostly_content, mostly_menus, with_footer = evaluate_column(
        spark, texts, model.assess("text")
    )
    assert with_footer["content_lines"][1:] == [True, False] and with_footer["kept"]
    assert (
        mostly_content["content_lines"] == [False, True, True, True, False]
        and mostly_content["kept"]
    )
    assert (
        mostly_menus["content_lines"] == [False] * 6 + [True]
        and not mostly_menus["kept"]
    )


def test_falls_back_to_base_rules_without_usable_labels(spark):
    docs_df = make_documents_df(
        spark, [(1, prose(1)), (1, prose(1)), (2, None), (None, prose(2))]
    )
    labels_df = create_small_df(
        spark, [(1, None), (2, 0), (None, 0)], "doc_id bigint, quality int"
    )
    actual = evaluate_column(
        spark,
        [prose(1), None],
        QualityModel.fit(docs_df, labels_df).assess("text")["kept"],
    )
    assert actual == [True, False]
