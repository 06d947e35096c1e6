"""Tests for ordinal regression and toxicity scoring on held-out documents. The insults used here are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from cohortkit.llm.ordinal import OrdinalModel, SparseRows
from cohortkit.llm.toxicity import ToxicityModel
from cohortkit.sources.tables import read_table, create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    evaluate_column,
    prose,
    with_conflicting_columns,
)
from tests.support import sample_data_dir


def to_sparse_rows(matrix):
    return SparseRows(*np.nonzero(matrix), matrix[matrix != 0], matrix.shape)


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, toxic int")
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    features = to_sparse_rows(rng.poisson(0.5, (30, 3)))
    grades = rng.integers(4, size=30)

    def make_model(values):
        return OrdinalModel(values[:3], values[3:])

    params = np.array([0.5, 1.0, 2.0, -1.0, 0.5, 2.0])
    losses = np.array(
        [
            [
                make_model(params + step).loss(features, grades)
                for step in eps * np.eye(6)
            ]
            for eps in (1e-6, -1e-6)
        ]
    )
    _, gradient = make_model(params).loss_and_gradient(features, grades)
    assert gradient == pytest.approx((losses[0] - losses[1]) / 2e-6, abs=1e-5)


def test_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(1)
    matrix = rng.poisson(0.4, (8_000, 4))
    weights = [2.0, 1.0, 0.0, 3.0]
    thresholds = [1.0, 2.5, 5.0]
    grades = np.searchsorted(
        thresholds, matrix @ weights + rng.logistic(size=len(matrix))
    )
    model = OrdinalModel.fit(to_sparse_rows(matrix), grades, penalty=0.1, steps=250)
    assert np.append(*model) == pytest.approx(weights + thresholds, abs=0.2)


def test_predicts_graded_severity_regardless_of_position_in_text(spark):
    insults = ["", "grumbler", "snarkface", "vilewretch"]
    rows = [(id, f"{prose(id, 40)} {insults[id % 4]}") for id in range(200)]
    docs_df = make_documents_df(
        spark, [*rows, rows[1], (None, "no id"), (200, None), (201, "unlabelled")]
    )
    grades = [(id, id % 4) for id in range(201)]
    model = ToxicityModel.fit(
        docs_df, make_labels_df(spark, [*grades, grades[1], (201, None), (None, 3)])
    )
    actual = evaluate_column(
        spark,
        [f"{prose(999, 40)} “{insult.upper()}”" for insult in insults],
        model.assess("text"),
    )
    assert [row["grade"] for row in actual] == [0, 1, 2, 3]
    assert [row["severity"] for row in actual] == pytest.approx([0, 1, 2, 3], abs=0.2)
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + " vilewretch snarkface" * 3]
    assert evaluate_column(spark, texts, model.assess("text")["toxic"]) == [
        False
    ] * len(EDGE_CASE_TEXTS) + [True]


@pytest.mark.parametrize("grade", [0, 2])
def test_single_class_training_data_gives_constant_prediction(spark, grade):
    model = ToxicityModel.fit(
        make_documents_df(spark, [(1, prose(1))]), make_labels_df(spark, [(1, grade)])
    )
    expected = {
        "severity": grade,
        "grade": grade,
        "p_toxic": bool(grade),
        "toxic": bool(grade),
    }
    assert evaluate_column(spark, [prose(2)], model.assess("text")) == [expected]


def test_held_out_predictions_match_labels(spark):
    data_dir = sample_data_dir("sf0.1")
    docs_df = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels")
    model = ToxicityModel.fit(docs_df, labels_df.where("doc_id % 3 != 0"))
    held_out_df = docs_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id").select(
        "toxic", model.assess("text")["toxic"]
    )
    is_toxic, is_flagged = np.array(held_out_df.collect(), bool).T
    assert len(model.regression.thresholds) == 3
    assert is_flagged[is_toxic].mean() > 0.85 and is_flagged[~is_toxic].mean() < 0.01
