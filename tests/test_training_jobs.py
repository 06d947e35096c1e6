"""Tests for the jobs that fit, cross-validate, tune and save models."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.ml.classification import (
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array

from cohortkit.learning import per_group
from cohortkit.learning.families import ALL_FAMILIES, FOREST_FAMILY
from cohortkit.operators.sampling import with_class_weights
from cohortkit.plans import training
from cohortkit.plans.features import CODED_COLUMNS, stratified_kfold
from cohortkit.plans.inputs import read_split
from cohortkit.plans.records_sql import DERIVED_FEATURE_COLUMNS, IS_CLEAN
from cohortkit.protocol import FEATURES, LOGISTIC
from cohortkit.sources.model_store import load_models, model_name
from tests.brute_force import fit_logistic, logistic_scores, pairwise_auc, standardize
from tests.support import SMALL_FAMILIES, run_sql, sample_data_dir


def read_split_arrays(data_dir, split):
    split_pdf = run_sql(
        data_dir, f"SELECT * FROM feature_rows WHERE split = '{split}' ORDER BY row_id"
    ).to_pandas()
    return np.stack(split_pdf.features), split_pdf.cardio.to_numpy()


def read_clean_screenings(data_dir):
    """Return the clean training and holdout screenings as pandas DataFrames."""
    query = f"SELECT DISTINCT *, {DERIVED_FEATURE_COLUMNS} FROM screenings WHERE {IS_CLEAN} ORDER BY screening_id"
    clean_pdf = run_sql(data_dir, query).to_pandas()
    return (
        clean_pdf[~clean_pdf.holdout & clean_pdf.cardio.isin([0, 1])],
        clean_pdf[clean_pdf.holdout],
    )


def reference_metrics(labels, scores):
    predictions = scores > 0.5
    f1 = 2 * np.sum(predictions * labels) / (predictions.sum() + labels.sum())
    return np.mean(predictions == labels), f1, pairwise_auc(labels, scores)


def compute_mean_cv_scores(features, labels, folds, c=1.0):
    fold_metrics = []
    for val_mask in (folds == fold for fold in set(folds)):
        params = fit_logistic(features[~val_mask], labels[~val_mask], c)
        fold_metrics.append(
            reference_metrics(
                labels[val_mask], logistic_scores(features[val_mask], params)
            )
        )
    return np.mean(fold_metrics, axis=0)


def load_mllib_split(spark, data_dir, split):
    weighted_df = with_class_weights(read_split(spark, data_dir, split), "cardio")
    return weighted_df.withColumn(
        "features", array_to_vector("features")
    ).withColumnRenamed("cardio", "label")


def test_logistic_coefficients_match_mllib(spark, sample):
    df = load_mllib_split(spark, sample, "train")
    estimator = LogisticRegression(
        regParam=1 / df.count(),
        standardization=False,
        weightCol="class_weight",
        tol=1e-10,
    )
    model = estimator.fit(df)
    actual_pdf = training.logistic_coefficients(spark, sample).toPandas()
    assert actual_pdf.term.tolist() == [*FEATURES, "intercept"]
    np.testing.assert_allclose(
        actual_pdf.coefficient, [*model.coefficients, model.intercept], atol=1e-4
    )


def test_random_forest_metrics_match_reloaded_model_and_mllib_auc(
    spark, sample, tmp_path
):
    report = training.random_forest_baseline(spark, sample, tmp_path).first()
    (reloaded,) = training.holdout_metrics(
        spark, sample, load_models(spark, tmp_path, ["r1_random_forest"])
    ).values()
    assert reloaded == pytest.approx((report.test_acc, report.test_f1, report.test_auc))
    min_samples_leaf = FOREST_FAMILY.baseline.min_samples_leaf
    estimator = RandomForestClassifier(
        numTrees=100, maxDepth=10, minInstancesPerNode=min_samples_leaf, seed=1
    )
    # A freshly fitted model references the session, which is not serializable once it has observed a query.
    estimator.fit(load_mllib_split(spark, sample, "train")).save(
        str(tmp_path / "mllib")
    )
    scored_df = RandomForestClassificationModel.load(str(tmp_path / "mllib")).transform(
        load_mllib_split(spark, sample, "test")
    )
    labels, scores = zip(
        *scored_df.select("label", vector_to_array("probability")[1]).collect(),
        strict=True,
    )
    assert report.test_auc == pytest.approx(pairwise_auc(labels, scores), abs=0.03)


def test_regularization_path_matches_reference_fits(spark, sample):
    (features, labels), (test_features, test_labels) = read_split_arrays(
        sample, "train"
    ), read_split_arrays(sample, "test")
    path_pdf = training.logistic_penalty_path(spark, sample).toPandas()
    np.testing.assert_allclose(path_pdf.c, np.logspace(-3, 1, 30))
    for step in path_pdf.itertuples():
        params = fit_logistic(features, labels, step.c)
        losses = -np.log(np.abs(1 - labels - logistic_scores(features, params)))
        assert step.coefficient_norm == pytest.approx(np.linalg.norm(params[:-1]))
        assert step.train_loss == pytest.approx(
            (losses[labels == 0].mean() + losses[labels == 1].mean()) / 2
        )
        assert step.test_auc == pytest.approx(
            pairwise_auc(test_labels, logistic_scores(test_features, params))
        )


def test_out_of_fold_scores_use_models_trained_on_other_folds(spark, odd):
    features, labels = read_split_arrays(odd, "train")
    scored_pdf = (
        training.out_of_fold_scores(spark, odd, SMALL_FAMILIES)
        .orderBy("row_id")
        .toPandas()
    )
    logistic_pdf = scored_pdf[scored_pdf.model == LOGISTIC]
    for val_mask in (logistic_pdf.fold.to_numpy() == fold for fold in range(5)):
        expected = logistic_scores(
            features[val_mask], fit_logistic(features[~val_mask], labels[~val_mask])
        )
        np.testing.assert_allclose(logistic_pdf.score[val_mask], expected, atol=1e-6)
    assert scored_pdf.model.nunique() == 4
    for _, rows in scored_pdf.groupby("model"):
        assert rows.fold.tolist() == logistic_pdf.fold.tolist()
        assert pairwise_auc(labels, rows.score) > 0.65


def test_reloaded_models_give_same_score_for_identical_features(spark, odd):
    features, labels = read_split_arrays(odd, "test")
    scored_pdf = (
        training.train_save_reload_score(spark, odd, families=SMALL_FAMILIES)
        .orderBy("row_id")
        .toPandas()
    )
    assert (scored_pdf.prediction == (scored_pdf.score > 0.5)).all()
    for _, rows in scored_pdf.groupby("model"):
        assert (
            rows.groupby(np.unique(features, axis=0, return_inverse=True)[1])
            .score.nunique()
            .max()
            == 1
        )
        assert pairwise_auc(labels, rows.score) > 0.65


def test_all_families_beat_blood_pressure_baseline_with_default_settings(spark):
    data_dir = sample_data_dir("sf0.01")
    features, labels = read_split_arrays(data_dir, "test")
    min_auc = max(0.75, pairwise_auc(labels, features[:, FEATURES.index("ap_hi")]))
    by_family = (
        training.train_save_reload_score(spark, data_dir).toPandas().groupby("model")
    )
    assert len(by_family) == len(ALL_FAMILIES)
    for _, rows in by_family:
        assert (
            min_auc < pairwise_auc(rows.cardio, rows.score) < 0.87
            and (rows.prediction == rows.cardio).mean() >= 0.67
        )


def test_early_stopping_reports_flag_last_iteration_and_best_epoch(spark, sample):
    iterations_pdf = training.boosting_early_stopping(spark, sample).toPandas()
    assert iterations_pdf.iteration.tolist() == list(range(len(iterations_pdf)))
    assert iterations_pdf.is_last.tolist() == [False] * (len(iterations_pdf) - 1) + [
        True
    ]
    epochs_pdf = training.mlp_early_stopping(spark, sample).toPandas()
    assert epochs_pdf.index[epochs_pdf.is_kept].tolist() == [
        epochs_pdf.validation_accuracy.idxmax()
    ]
    assert epochs_pdf.train_loss.iloc[-1] < epochs_pdf.train_loss.iloc[0]


def test_training_on_numeric_and_categorical_columns_matches_reference(spark, odd):
    train_pdf, holdout_pdf = read_clean_screenings(odd)

    def build_features(pdf):
        columns = [standardize(pdf[list(FEATURES)], train_pdf[list(FEATURES)])]
        for name in CODED_COLUMNS:
            imputed = pdf[name].where(
                pdf[name].notna(), min(train_pdf[name].mode(), default=None)
            )
            columns += [
                (imputed == value).to_numpy()
                for value in train_pdf[name].dropna().unique()
            ]
        return np.column_stack(columns)

    scored_pdf = (
        training.train_on_mixed_columns(spark, odd).orderBy("screening_id").toPandas()
    )
    assert scored_pdf.screening_id.tolist() == holdout_pdf.screening_id.tolist()
    expected = logistic_scores(
        build_features(holdout_pdf),
        fit_logistic(build_features(train_pdf), train_pdf.cardio),
    )
    np.testing.assert_allclose(scored_pdf.score, expected, atol=1e-7)


def test_raw_cross_validation_refits_preprocessing_per_fold(spark, odd):
    train_pdf, _ = read_clean_screenings(odd)
    raw = train_pdf[list(FEATURES)]
    scored_df = training.cross_validate_raw_records(spark, odd).orderBy("screening_id")
    ids, _, folds, scores = map(np.array, zip(*scored_df.collect(), strict=True))
    assert ids.tolist() == train_pdf.screening_id.tolist()
    for val_mask in (folds == fold for fold in range(5)):
        params = fit_logistic(
            standardize(raw[~val_mask], raw[~val_mask]), train_pdf.cardio[~val_mask]
        )
        np.testing.assert_allclose(
            scores[val_mask],
            logistic_scores(standardize(raw[val_mask], raw[~val_mask]), params),
            atol=1e-7,
        )


@pytest.mark.parametrize(
    ("tables", "small_group_rows"), [("odd", 20_000), ("odd", 0), ("sample", 30)]
)
def test_fits_one_model_per_clinic_regardless_of_size(
    spark, request, tables, small_group_rows, monkeypatch
):
    monkeypatch.setattr(per_group, "MAX_SMALL_GROUP_ROWS", small_group_rows)
    monkeypatch.setattr(per_group, "LARGE_GROUPS_PER_PASS", 2)
    data_dir = request.getfixturevalue(tables)
    rows_by_clinic = {
        name: rows
        for name, rows in read_clean_screenings(data_dir)[0].groupby("clinic")
    }
    coefficients_pdf = training.logistic_per_clinic(spark, data_dir).toPandas()
    assert set(coefficients_pdf.clinic) == {
        name for name, rows in rows_by_clinic.items() if rows.cardio.nunique() == 2
    }
    for name, terms in coefficients_pdf.groupby("clinic"):
        raw = rows_by_clinic[name][list(FEATURES)]
        expected = fit_logistic(standardize(raw, raw), rows_by_clinic[name].cardio)
        np.testing.assert_allclose(
            terms.set_index("term").coefficient[list(training.TERMS)],
            expected,
            atol=1e-6,
        )
        assert set(terms.row_count) == {len(raw)}


@pytest.mark.parametrize("family", ALL_FAMILIES, ids=lambda family: family.name)
def test_candidates_are_distinct_reproducible_grid_points(family):
    candidates = family.candidates(42)
    assert len(set(candidates)) == family.draws
    assert candidates == family.candidates(42) != family.candidates(43)
    assert all(
        getattr(settings, name) in values
        for settings in candidates
        for name, values in family.grid.items()
    )
