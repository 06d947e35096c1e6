"""Tests for training costs: passes over the data, Spark jobs, and bytes collected to the driver."""

from __future__ import annotations

import pickle

import numpy as np
import pytest
from pyspark import RDD

from cohortkit import blocks
from cohortkit.learning import shards
from cohortkit.learning.families import BOOSTING_FAMILY, NETWORK_FAMILY
from cohortkit.learning.settings import BoostingSettings, NetworkSettings
from cohortkit.learning.training_set import NO_FOLD, FitSpec
from tests.test_learners import (
    collect_fold_subset,
    predict_scores,
    make_training_set,
    imbalanced_dataset,
)

WIDTHS = (20, 2, 3, 2)


@pytest.fixture(scope="module")
def training(spark):
    with make_training_set(spark, *imbalanced_dataset()) as training_set:
        yield training_set


def spy_on(monkeypatch, target, name):
    """Patch a method and return a list that records the (args, result) of each call."""
    calls, original = [], getattr(target, name)

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        calls.append((args, result))
        return result

    monkeypatch.setattr(target, name, wrapper)
    return calls


def test_boosting_collects_trees_instead_of_histograms(training, monkeypatch):
    settings = BoostingSettings(max_iter=5, max_depth=4)
    features = collect_fold_subset(training).features
    expected = predict_scores(BOOSTING_FAMILY.fit_once(training, settings), features)
    monkeypatch.setattr(shards, "SMALL_TABLE_ROWS", 0)
    collect_calls = spy_on(monkeypatch, RDD, "collect")
    model = BOOSTING_FAMILY.fit_once(training, settings)
    np.testing.assert_array_equal(predict_scores(model, features), expected)
    assert (
        sum(len(pickle.dumps(result)) for _, result in collect_calls) < 5 * 3_000
        and model.body.tree_count == 5
    )


def test_distributed_network_training_collects_one_average_per_round(
    training, monkeypatch
):
    settings = NetworkSettings((64,), max_iter=1)
    features = collect_fold_subset(training).features
    expected = predict_scores(NETWORK_FAMILY.fit_once(training, settings), features)
    monkeypatch.setattr(shards, "SMALL_TABLE_ROWS", 0)
    to_arrow_calls = spy_on(monkeypatch, type(training.rows), "toArrow")
    model = NETWORK_FAMILY.fit_once(training, settings)
    np.testing.assert_array_equal(predict_scores(model, features), expected)
    parameter_count = sum(
        weights.size + bias.size for weights, bias in model.body.layers
    )
    assert (
        max(table.nbytes for _, table in to_arrow_calls)
        < 3 * 4 * parameter_count + 1_000
    )


def test_boosting_search_minimizes_partitions_for_histogram_exchange(
    training, monkeypatch
):
    monkeypatch.setattr(training.shards, "partitions", 7)
    monkeypatch.setattr(
        training.shards, "side_by_side", lambda _, fits, partitions: partitions
    )
    fit_spec = FitSpec(BoostingSettings(), training.subsets[NO_FOLD])
    assert [
        BOOSTING_FAMILY.train(training.shards, [fit_spec] * fit_count)
        for fit_count in (1, 6, 42)
    ] == [6, 4, 2]
    monkeypatch.setattr(shards, "TARGET_PARTITION_ROWS", training.shards.size // 5)
    assert BOOSTING_FAMILY.train(training.shards, [fit_spec] * 42) == 5
