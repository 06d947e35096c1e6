"""Tests for feature imputation, scaling, encoding and persistence."""

from __future__ import annotations

import numpy as np
import pytest

from cohortkit.operators import preparation
from cohortkit.operators.preparation import Preprocessor
from cohortkit.plans import features
from cohortkit.protocol import FEATURES
from cohortkit.sources.outputs import OutputFolder
from cohortkit.sources.tables import create_small_df

SCHEMA = "word string, varied int, flat double, blank double"
TRAINING_ROWS = [
    ("b", 1, 5, None),
    ("b", 2, 5, None),
    ("a", 3, 5, None),
    ("a", 4, 5, None),
    ("c", None, 5, None),
]
UNSEEN_ROWS = [
    ("c", 10, 7, 1),
    ("z", None, float("inf"), 1),
    (None, 2, float("nan"), 1),
]


@pytest.fixture(scope="module")
def fitted(spark):
    train_df = create_small_df(spark, TRAINING_ROWS, SCHEMA)
    return Preprocessor.fit(train_df, train_df.columns)


def transform_unseen_rows(spark, preprocessor):
    return sorted(
        row.features
        for row in preprocessor.transform(
            create_small_df(spark, UNSEEN_ROWS, SCHEMA)
        ).collect()
    )


def test_columns_are_transformed_by_type_using_training_statistics(spark, fitted):
    feature_names = [
        row.feature for row in fitted.catalog().orderBy("position").collect()
    ]
    assert feature_names == [
        "num__varied",
        "num__flat",
        "cat__word_a",
        "cat__word_b",
        "cat__word_c",
    ]
    np.testing.assert_allclose(
        transform_unseen_rows(spark, fitted),
        [[-0.5, 0, 1, 0, 0], [0, 0, 0, 0, 0], [7.5, 2, 0, 0, 1]],
    )


def test_preprocessor_save_load_round_trip(spark, fitted, tmp_path):
    folder = OutputFolder.at(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        Preprocessor.load(folder, "recipe")
    fitted.save(folder, "recipe")
    assert transform_unseen_rows(
        spark, Preprocessor.load(folder, "recipe")
    ) == transform_unseen_rows(spark, fitted)


def test_numeric_columns_can_be_declared_categorical(spark):
    df = create_small_df(spark, TRAINING_ROWS, SCHEMA)
    assert preparation.split_columns_by_type(df, df.columns, ["varied"]) == (
        ["flat", "blank"],
        ["word", "varied"],
    )


def test_transform_rejects_dense_vectors_above_max_width(spark, fitted, monkeypatch):
    monkeypatch.setattr(preparation, "MAX_DENSE_WIDTH", 4)
    with pytest.raises(ValueError, match="too many for dense"):
        transform_unseen_rows(spark, fitted)


def test_all_missing_feature_is_null_and_constant_feature_is_zero(spark, odd):
    features_pdf = features.prepare_features(spark, odd).toPandas()
    assert features_pdf.num__smoke.isna().all()
    assert (features_pdf.num__gluc == 0).all()
