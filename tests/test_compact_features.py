"""Tests that compact vectors, which save space on one-hot features, yield the same models as dense vectors."""

from __future__ import annotations

import numpy as np
import pytest

from cohortkit.cluster import materialize
from cohortkit.compact import with_dense_features
from cohortkit.learning.families import ALL_FAMILIES
from cohortkit.learning.scoring import score
from cohortkit.learning.settings import (
    BoostingSettings,
    ForestSettings,
    LogisticSettings,
    NetworkSettings,
)
from cohortkit.learning.training_set import TrainingSet
from cohortkit.operators.preparation import Preprocessor
from cohortkit.plans.features import prepare_features
from cohortkit.protocol import FEATURES
from tests.support import assert_same_rows

SETTINGS = (
    ForestSettings(4, max_depth=5, min_samples_leaf=2),
    LogisticSettings(),
    NetworkSettings((8, 4), max_iter=2),
    BoostingSettings(max_iter=3, max_depth=3, min_samples_leaf=5),
)


def test_compact_and_dense_vectors_produce_same_scores_for_all_families(spark):
    df = spark.range(600, numPartitions=2).selectExpr(
        "id",
        "sin(id) AS pulse",
        "if(id % 11 = 0, NULL, string(id % 3)) AS ward",
        "if(id < 550, string(id % 17), 'unseen') AS job",
        "int(sin(id) + cos(id * id) + int(id % 17 < 4) * 2 > id % 3) AS label",
    )
    preprocessor = Preprocessor.fit(df.where("id < 550"), ["pulse", "ward", "job"])
    scores = []
    dense_df, compact_df = (
        materialize(preprocessor.transform(df, is_compact))
        for is_compact in (False, True)
    )
    assert_same_rows(with_dense_features(compact_df), dense_df)
    for features_df in (dense_df, compact_df):
        with TrainingSet(features_df, "label", key="id", seed=1) as training_set:
            family_settings = zip(ALL_FAMILIES, SETTINGS, strict=True)
            models = {
                family.name: family.fit_once(training_set, settings)
                for family, settings in family_settings
            }
        scores.append(
            score(features_df, models).toPandas().sort_values(["model", "id"]).score
        )
    np.testing.assert_allclose(*scores, atol=1e-6)
