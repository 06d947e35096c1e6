"""Tests for classification metrics and evaluation curves."""

from __future__ import annotations

import numpy as np
import pytest

from cohortkit.operators import curves, metrics
from cohortkit.plans import evaluation, evaluation_sql
from cohortkit.sources.tables import create_small_df
from tests.brute_force import pairwise_auc
from tests.support import get_query_plan, run_sql, write_table

SCORED_ROWS = [
    (1, 0.9),
    (1, 0.8),
    (0, 0.8),
    (1, 0.5),
    (0, 0.4),
    (0, 0.3),
    (0, 0.2),
    (0, 0.1),
]


def make_scored_df(spark, rows):
    return create_small_df(spark, rows, "label int, score double")


def read_predictions_by_run(data_dir):
    valid_pdf = run_sql(
        data_dir, f"SELECT * FROM {evaluation_sql.VALID_PREDICTIONS}"
    ).to_pandas()
    return {
        run_id: (group.label.to_numpy(), group.score.to_numpy())
        for run_id, group in valid_pdf.groupby("run_id")
    }


@pytest.fixture(scope="module")
def long_runs(tmp_path_factory):
    """Write runs too large for a sketch to be exact, with continuous, heavily tied and narrow-range scores."""
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 9_000)
    base_scores = 1 / (1 + np.exp(rng.normal(0.5 - labels)))
    rows = [
        {"run_id": run_id, "label": int(label), "score": score}
        for run_id, scores in enumerate(
            (base_scores, base_scores.round(1), 0.5 + base_scores * 1e-6)
        )
        for label, score in zip(labels, scores, strict=True)
    ]
    return write_table(tmp_path_factory.mktemp("long_runs"), "predictions", rows)


def test_classification_metrics_match_known_values(spark):
    result = metrics.classification_metrics(
        make_scored_df(spark, SCORED_ROWS), []
    ).first()
    assert (result.tn, result.fp, result.fn, result.tp) == (4, 1, 1, 2)
    metric_values = (result.accuracy, result.f1, result.auc, result.pr_area)
    assert metric_values == pytest.approx((3 / 4, 2 / 3, 9 / 10, 61 / 72))


def test_pr_curve_starts_at_precision_one_when_top_scores_tie(spark):
    result = metrics.classification_metrics(
        make_scored_df(spark, [(1, 0.9), (0, 0.9), (1, 0.4), (0, 0.1)]), []
    ).first()
    assert (result.auc, result.pr_area) == pytest.approx((5 / 8, 2 / 3))


def test_roc_curve_drops_redundant_intermediate_points(spark):
    roc_df = (
        curves.roc_points(curves.thresholds(make_scored_df(spark, SCORED_ROWS), []))
        .orderBy("point")
        .select("fpr", "tpr")
    )
    np.testing.assert_allclose(
        roc_df.collect(), [(0, 0), (0, 1 / 3), (1 / 5, 2 / 3), (1 / 5, 1), (1, 1)]
    )


def test_accuracy_and_f1_prunes_unused_columns(spark, sample):
    assert "struct<run_id:bigint,label:int,score:double>" in get_query_plan(
        evaluation.accuracy_and_f1(spark, sample)
    )


@pytest.mark.parametrize("tables", ["odd", "long_runs"])
def test_approx_roc_auc_bounds_contain_exact_auc(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    runs = read_predictions_by_run(data_dir)
    results = evaluation.approx_roc_auc(spark, data_dir).collect()
    assert {row.run_id for row in results} == runs.keys()
    for run_id, positives, negatives, estimate, lower, upper in results:
        labels, scores = runs[run_id]
        assert (negatives, positives) == tuple(np.bincount(labels, minlength=2))
        if not positives or not negatives:
            assert estimate is lower is upper is None
            continue
        near_tie_fraction = np.mean(
            np.abs(scores[labels == 1][:, None] - scores[labels == 0]) <= 0.001
        )
        assert 0 <= lower <= estimate <= upper <= 1
        assert lower - 1e-9 <= pairwise_auc(labels, scores) <= upper + 1e-9
        assert upper - lower <= near_tie_fraction + 1e-9


@pytest.mark.parametrize("tables", ["odd", "sample", "long_runs"])
def test_approx_roc_grid_is_within_tolerance_of_exact_curve(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    runs = {
        run_id: pair
        for run_id, pair in read_predictions_by_run(data_dir).items()
        if len(set(pair[0])) == 2
    }
    grids = (
        evaluation.approx_roc_grid(spark, data_dir)
        .toPandas()
        .sort_values("step")
        .groupby("run_id")
    )
    assert grids.groups.keys() == runs.keys()
    for run_id, grid in grids:
        labels, scores = runs[run_id]
        thresholds = np.append(np.unique(scores), np.inf)
        fpr, tpr = (
            1
            - np.searchsorted(np.sort(scores[labels == c]), thresholds)
            / np.sum(labels == c)
            for c in (0, 1)
        )
        assert grid.step.tolist() == list(range(51))
        assert grid.tpr.is_monotonic_increasing and grid.tpr.iloc[-1] == 1
        for point in grid.itertuples():
            lower, upper = (
                tpr[fpr <= point.fpr + offset].max(initial=0) + offset
                for offset in (-0.005, 0.005)
            )
            assert lower <= point.tpr <= upper
