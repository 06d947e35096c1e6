"""Tests of the four learning algorithms against their definitions, using synthetic data."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from cohortkit import blocks
from cohortkit.learning import shards
from cohortkit.learning.families import (
    ALL_FAMILIES,
    BOOSTING_FAMILY,
    FOREST_FAMILY,
    NETWORK_FAMILY,
)
from cohortkit.learning.settings import (
    BoostingSettings,
    ForestSettings,
    LogisticSettings,
    NetworkSettings,
)
from cohortkit.learning.training_set import NO_FOLD, Shard, TrainingSet
from cohortkit.sources.model_store import save_model
from tests import brute_force

NUM_ROWS = 600


def make_training_set(spark, features, labels, folds=3):
    table = pa.table(
        {"id": range(len(labels)), "label": labels, "features": list(features)}
    )
    return TrainingSet(
        spark.createDataFrame(table), "label", key="id", seed=1, folds=folds
    )


def imbalanced_dataset():
    """Generate data with interacting, categorical, constant and duplicate features, and many copies of one vector."""
    rng = np.random.default_rng(5)
    a, b = rng.normal(size=(2, NUM_ROWS)).round(1)
    features = np.column_stack(
        (a, b, rng.integers(0, 3, NUM_ROWS), np.ones(NUM_ROWS), a)
    )
    features[: NUM_ROWS // 6] = features[0]
    logits = 2 * features[:, 0] * features[:, 1] + features[:, 0] + features[:, 2] - 2
    return features, (rng.random(NUM_ROWS) < brute_force.sigmoid(logits)).astype(int)


@pytest.fixture(scope="module")
def training(spark):
    with make_training_set(spark, *imbalanced_dataset()) as training_set:
        yield training_set


def collect_fold_subset(training_set, fold=NO_FOLD):
    decoded_shards = [
        shard
        for _, shard in blocks.decode(training_set.shards.table.toArrow().to_batches())
    ]
    return training_set.subsets[fold].take(
        Shard(*map(np.concatenate, zip(*decoded_shards, strict=True)))
    )


def predict_scores(model, features):
    return model.link(model.body.output(features))


@pytest.mark.parametrize(
    ("kind", "name", "value"),
    [
        (LogisticSettings, "c", 0.0),
        (ForestSettings, "max_depth", 0),
        (ForestSettings, "max_features", "all"),
        (ForestSettings, "max_bins", 1),
        (NetworkSettings, "learning_rate_init", float("nan")),
        (BoostingSettings, "max_leaf_nodes", 33),
    ],
)
def test_invalid_settings_raise_error_with_parameter_name(kind, name, value):
    with pytest.raises(ValueError, match=name):
        kind(**{name: value})


def test_each_training_subset_has_stratified_ten_percent_validation_split(training):
    for fold, subset in training.subsets.items():
        data = collect_fold_subset(training, fold)
        assert tuple(np.bincount(data.labels)) == subset.sizes
        assert tuple(np.bincount(data.labels[data.withheld])) == subset.withheld_sizes
        assert data.withheld.sum() == math.ceil(subset.size / 10)
        assert abs(subset.withheld_sizes[1] - subset.sizes[1] / 10) < 1


@pytest.mark.parametrize("labels", [[0] * 9, [0] * 8 + [1], [0, 1, 2] * 3])
def test_each_training_subset_requires_exactly_two_classes(spark, labels):
    with pytest.raises(ValueError, match="both classes"):
        make_training_set(spark, np.zeros((9, 2)), labels)


@pytest.mark.parametrize(("rule", "expected"), [("sqrt", 3), ("log2", 3), (None, 13)])
def test_features_per_split_are_rounded_down(rule, expected):
    assert ForestSettings(max_features=rule).features_per_split(13) == expected


def test_higher_max_bins_gives_finer_forest_split_thresholds(spark):
    features = np.arange(3_000.0)[:, None]
    with make_training_set(
        spark, features, (features[:, 0] > 1_005).astype(int), folds=1
    ) as training_set:
        stump_settings = [
            ForestSettings(9, max_depth=1, max_bins=bins) for bins in (4, 3_000)
        ]
        coarse, fine = (
            models[NO_FOLD].body
            for models in FOREST_FAMILY.fit(training_set, stump_settings, [NO_FOLD])
        )
    assert set(coarse.value[coarse.low >= 0]) <= {749.5, 1_499.5}
    assert np.median(fine.value[fine.low >= 0]) == pytest.approx(1_005.5, abs=1)


def test_boosting_matches_brute_force_best_first_growth(training):
    settings = BoostingSettings(
        0.3, 4, max_depth=4, max_leaf_nodes=7, l2_regularization=2.0
    )
    features, labels, *_ = collect_fold_subset(training)
    logits = np.full(NUM_ROWS, math.log(labels.mean() / (1 - labels.mean())))
    for _ in range(settings.max_iter):
        probs = brute_force.sigmoid(logits)

        def sum_gradients_and_hessians(indices, probs=probs):
            return (
                np.sum(probs[indices] - labels[indices]),
                np.sum(probs[indices] * (1 - probs[indices])) + 2.0,
            )

        def score_nodes(*nodes):
            return sum(
                gradient**2 / hessian
                for gradient, hessian in map(sum_gradients_and_hessians, nodes)
            )

        leaves = [(np.arange(NUM_ROWS), 0)]
        while len(leaves) < settings.max_leaf_nodes:
            candidate_splits = [
                (score_nodes(*children) - score_nodes(indices), leaf_index, children)
                for leaf_index, (indices, depth) in enumerate(leaves)
                if depth < settings.max_depth
                for children in brute_force.enumerate_binary_splits(
                    features, indices, settings.min_samples_leaf
                )
            ]
            _, leaf_index, children = max(candidate_splits, key=lambda split: split[0])
            leaves[leaf_index : leaf_index + 1] = [
                (child, leaves[leaf_index][1] + 1) for child in children
            ]
        for indices, _ in leaves:
            logits[indices] -= settings.learning_rate * np.divide(
                *sum_gradients_and_hessians(indices)
            )
    model = BOOSTING_FAMILY.fit_once(training, settings)
    np.testing.assert_allclose(
        predict_scores(model, features), brute_force.sigmoid(logits), atol=1e-9
    )


def test_boosting_stops_early_when_validation_loss_plateaus(training):
    settings = BoostingSettings(
        0.3, 200, max_leaf_nodes=12, min_samples_leaf=5, early_stopping_above=0
    )
    model = BOOSTING_FAMILY.fit_once(training, settings)
    data = collect_fold_subset(training)
    iterations, train_loss, val_loss = np.array(model.history).T
    plateaus = [
        i
        for i in range(10, len(train_loss))
        if val_loss[i - 9 : i + 1].min() >= val_loss[i - 10] - 1e-7
    ]
    assert iterations.tolist() == list(range(model.body.tree_count + 1))
    assert plateaus == [model.body.tree_count] and (np.diff(train_loss) < 0).all()
    losses = -np.log(np.abs(1 - data.labels - predict_scores(model, data.features)))
    assert (train_loss[-1], val_loss[-1]) == pytest.approx(
        (losses[~data.withheld].mean(), losses[data.withheld].mean())
    )
    for tree in model.body.to_arrow().to_pylist():
        leaf_assignments = [
            brute_force.find_leaf(tree, vector)
            for vector in data.features[~data.withheld]
        ]
        leaf_sizes = np.unique(leaf_assignments, return_counts=True)[1]
        assert (
            len(tree) == 2 * len(leaf_sizes) - 1
            and len(leaf_sizes) <= 12
            and leaf_sizes.min() >= 5
        )


def test_network_learns_interaction_and_restores_best_epoch(training):
    model = NETWORK_FAMILY.fit_once(training, NetworkSettings((16, 8), 1e-4, 0.03))
    data = collect_fold_subset(training)
    accuracies = [epoch.validation_accuracy for epoch in model.history]
    best_index = int(np.argmax(accuracies))
    assert [epoch.epoch for epoch in model.history if epoch.is_kept] == [best_index + 1]
    assert len(accuracies) == best_index + 12
    probs = predict_scores(model, data.features)
    assert np.mean(((probs > 0.5) == data.labels)[data.withheld]) == pytest.approx(
        accuracies[best_index]
    )
    logistic_probs = brute_force.logistic_scores(
        data.features, brute_force.fit_logistic(data.features, data.labels)
    )
    assert (
        brute_force.pairwise_auc(data.labels, probs)
        > brute_force.pairwise_auc(data.labels, logistic_probs) + 0.03
    )


SMALL_SETTINGS = [
    ForestSettings(4, min_samples_leaf=2),
    LogisticSettings(),
    NetworkSettings((4,), max_iter=2),
    BoostingSettings(max_iter=3, max_depth=3),
]
PARAM_OVERRIDES = [
    {
        "n_estimators": 5,
        "max_depth": 2,
        "min_samples_leaf": 9,
        "min_samples_split": 20,
        "max_features": None,
    },
    {"c": 0.1},
    {"hidden_layer_sizes": (4, 2), "alpha": 0.01, "learning_rate_init": 0.002},
    {
        "max_depth": 2,
        "min_samples_leaf": 80,
        "learning_rate": 0.2,
        "l2_regularization": 5.0,
        "max_iter": 2,
    },
]


@pytest.mark.parametrize(
    ("family", "settings", "changes"),
    list(zip(ALL_FAMILIES, SMALL_SETTINGS, PARAM_OVERRIDES)),
)
def test_each_tuned_hyperparameter_affects_predictions(
    training, family, settings, changes
):
    assert changes.keys() == family.grid.keys()
    candidates = [
        settings,
        settings,
        *(replace(settings, **{name: value}) for name, value in changes.items()),
    ]
    features = collect_fold_subset(training).features
    baseline, refit, *variants = (
        predict_scores(models[0], features)
        for models in family.fit(training, candidates, [0])
    )
    assert np.array_equal(baseline, refit)
    assert not any(np.array_equal(baseline, variant) for variant in variants)
