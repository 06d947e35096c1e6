"""Tests for language identification: GRU gradients and accuracy on held-out documents."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from cohortkit.llm import queries
from cohortkit.llm.gru import PADDING, ByteTagger
from cohortkit.llm.language import LanguageModel, LanguageTrainingSettings
from cohortkit.llm.samples import stratified_sample
from cohortkit.sources.tables import create_small_df
from tests.llm.support import evaluate_column, prose, with_conflicting_columns
from tests.support import read_rows, sample_data_dir, write_table


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    tagger = ByteTagger(
        *(rng.normal(size=weights.shape) for weights in ByteTagger.random(3, 4, rng))
    )
    symbols = rng.integers(5, size=(6, 3))
    labels = np.array([0, 3, 1])
    symbols[4:, 1] = PADDING

    def loss(model):
        return -np.log(
            model.probabilities(symbols)[labels, :, range(3)][symbols.T != PADDING]
        ).mean()

    for (name, weights), gradient in zip(
        tagger._asdict().items(), tagger.gradients(symbols, labels), strict=True
    ):
        step = 1e-7 * rng.normal(size=weights.shape)
        loss_delta = loss(tagger._replace(**{name: weights + step})) - loss(
            tagger._replace(**{name: weights - step})
        )
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-4)


def test_identifies_held_out_documents_without_label_leakage(spark, tmp_path):
    rows = read_rows(sample_data_dir("sf0.01"), "documents")
    held_out_labels = {
        row["doc_id"]: row["lang"]
        for row in rows
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    }
    masked_rows = [
        row | {"lang": "xx"} if row["doc_id"] in held_out_labels else row
        for row in rows
    ]
    actual = queries.language_id(
        spark, write_table(tmp_path, "documents", masked_rows)
    ).collect()
    assert (
        len(actual) == len(rows)
        and {row.doc_id for row in actual if row.held_out} == held_out_labels.keys()
    )
    assert (
        np.mean(
            [
                row.lang_pred == held_out_labels[row.doc_id]
                for row in actual
                if row.held_out
            ]
        )
        > 0.98
    )
    assert all(0 <= row.score <= 1 and row.lang_pred != "xx" for row in actual)


def test_handles_edge_case_rows_and_classifies_full_text(spark):
    rows = [
        (1, prose(1), "latin"),
        (1, prose(1), "latin"),
        (2, "слово за слово " * 9, "cyrillic"),
    ]
    rows += [
        (3, None, "none"),
        (4, "12 34", "digits"),
        (5, "unlabelled", None),
        (None, "no id", "other"),
    ]
    docs_df = with_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, text string, lang string")
    )
    model = LanguageModel.fit(docs_df, training=LanguageTrainingSettings(steps=40))
    assert model.languages == ("cyrillic", "latin")
    texts = [
        None,
        "",
        "1 + 2 🙂",
        "да",
        prose(2),
        prose(2),
        prose(3, 2_000) + " слово" * 200_000,
    ]
    actual = evaluate_column(spark, texts, model.identify("text"))
    assert [row["language"] for row in actual] == [
        "und",
        "und",
        "und",
        "cyrillic",
        "latin",
        "latin",
        "cyrillic",
    ]
    assert [row["score"] for row in actual[:3]] == [0, 0, 0]


def test_stratified_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    input_df = spark.range(3_000).selectExpr(
        "id", "string(id) AS text", "least(id div 10, 1) AS label"
    )
    baseline, repartitioned = (
        sorted(stratified_sample(df, df, 200, 0).collect())
        for df in (input_df, input_df.repartition(5))
    )
    assert baseline == repartitioned and np.bincount(
        [row.label for row in baseline]
    ).tolist() == [10, 100]
