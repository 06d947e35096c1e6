"""Tests for scoring with saved models."""

from __future__ import annotations

import numpy as np
import pytest

from cohortkit.learning import trees
from cohortkit.learning.families import LOGISTIC_FAMILY
from cohortkit.learning.scoring import score
from cohortkit.plans.inputs import read_holdout_split
from cohortkit.plans.records_sql import CLEAN_PATIENTS
from cohortkit.plans.training import train_save_reload_score
from cohortkit.protocol import BASELINE
from cohortkit.sources import model_store
from cohortkit.sources.outputs import OutputFolder
from tests.brute_force import pairwise_auc
from tests.support import assert_same_rows, get_query_plan, read_rows, write_table


@pytest.fixture(scope="module")
def saved(odd):
    return {model["model_name"]: model for model in read_rows(odd, "saved_models")}


def test_forest_above_broadcast_limit_is_scored_and_saved_from_disk(
    spark, odd, tmp_path, monkeypatch
):
    df = read_holdout_split(spark, odd)
    name = "r1_random_forest"
    models = model_store.load_models(spark, odd, [name])
    expected = score(df, models).toArrow()
    monkeypatch.setattr(model_store, "NODES_PER_PART", 200)
    monkeypatch.setattr(trees, "MAX_BROADCAST_BYTES", models[name].body.nbytes // 2)
    for folder in (tmp_path / "first", tmp_path / "second"):
        model_store.save_model(OutputFolder.at(spark, folder), BASELINE, models[name])
        models = model_store.load_models(spark, folder, [name])
        assert isinstance(models[name].body, trees.StoredTrees)
    assert_same_rows(score(df, models), expected)


def test_multiple_stored_ensembles_are_scored_in_single_scan(
    spark, odd, tmp_path, monkeypatch
):
    df = read_holdout_split(spark, odd)
    names = ["r1_random_forest", "r1_hist_gradient_boosting"]
    models = model_store.load_models(spark, odd, names)
    expected = score(df, models).toArrow()
    monkeypatch.setattr(model_store, "NODES_PER_PART", 200)
    monkeypatch.setattr(
        trees,
        "MAX_BROADCAST_BYTES",
        min(model.body.nbytes for model in models.values()) * 2 // 3,
    )
    for model in models.values():
        model_store.save_model(OutputFolder.at(spark, tmp_path), BASELINE, model)
    scored_df = score(df, model_store.load_models(spark, tmp_path, names))
    assert "feature_rows" in get_query_plan(
        scored_df
    ) and "Exchange" not in get_query_plan(scored_df)
    assert_same_rows(scored_df, expected)


def test_reloads_newly_trained_model_when_saved_models_table_exists(
    spark, odd, saved, tmp_path
):
    write_table(tmp_path, "saved_models", list(saved.values()))
    actual_df, expected_df = (
        train_save_reload_score(spark, odd, output, [LOGISTIC_FAMILY])
        for output in (tmp_path, None)
    )
    assert_same_rows(actual_df, expected_df)
