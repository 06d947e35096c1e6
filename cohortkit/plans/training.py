"""Jobs that fit, cross-validate and save classifiers with their baseline hyperparameters."""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit import protocol
from cohortkit.cluster import run_concurrently, materialize, spread
from cohortkit.functions.scores import prediction
from cohortkit.functions.vectors import item_at
from cohortkit.learning.families import (
    ALL_FAMILIES,
    BOOSTING_FAMILY,
    FOREST_FAMILY,
    LOGISTIC_FAMILY,
    NETWORK_FAMILY,
    Family,
)
from cohortkit.learning.logistic import coefficients_of
from cohortkit.learning.models import Model
from cohortkit.learning.per_group import fit_per_group
from cohortkit.learning.scoring import score, score_by_fold
from cohortkit.learning.training_set import NO_FOLD, TrainingSet
from cohortkit.operators.metrics import classification_metrics, validation_report
from cohortkit.operators.preparation import Preprocessor, load_scaler_params
from cohortkit.operators.scaling import standardize_by_group
from cohortkit.plans.features import BASELINE_FOLDS, CODED_COLUMNS, PREPARATION
from cohortkit.plans.inputs import read_holdout_split, load_training_set
from cohortkit.protocol import BASELINE, FEATURES, LABEL, LOGISTIC, METRICS, SEED
from cohortkit.sources.metric_files import baseline_metrics_file
from cohortkit.sources.model_store import model_name, load_output_models, save_model
from cohortkit.sources.outputs import OutputFolder
from cohortkit.sources.tables import read_table, create_small_df

TERMS = (*FEATURES, "intercept")


def holdout_metrics(
    spark: SparkSession, data_dir: str, models: Mapping[Hashable, Model]
) -> dict[Hashable, tuple]:
    """Return (accuracy, F1, ROC AUC) for each model on the stored holdout set."""
    scored_df = score(
        spread(read_holdout_split(spark, data_dir)), models
    ).withColumnRenamed(LABEL, "label")
    metrics_df = classification_metrics(scored_df, ["model"]).select(
        "model", "accuracy", "f1", "auc"
    )
    return {key: tuple(values) for key, *values in metrics_df.collect()}


def save_with_scaling(
    outputs: OutputFolder, data_dir: str, phase: str, model: Model
) -> None:
    """Save a model with the scaler parameters from `data_dir`, if present, so that it can score unscaled rows."""
    scaler_params = load_scaler_params(
        OutputFolder(outputs.spark, data_dir), PREPARATION
    )
    save_model(outputs, phase, replace(model, scales=scaler_params))


def baseline_scores_output_path(family: str) -> str:
    return f"scores/{family}.parquet"


def run_baseline(
    spark: SparkSession,
    data_dir: str,
    family: Family,
    output: str | None = None,
    keep_scores: bool = False,
) -> DataFrame:
    """Cross-validate a model family, refit on the full training set, evaluate, and save the model and metrics.

    `keep_scores` also saves the row-level scores used to compute the metrics. Holdout rows have a null `fold`.
    """
    outputs = OutputFolder.at(spark, output)
    with load_training_set(spark, data_dir, BASELINE_FOLDS) as training:
        (models,) = family.fit(training, [family.baseline], [*training.folds, NO_FOLD])
    save_with_scaling(outputs, data_dir, BASELINE, models[NO_FOLD])
    combined_df = training.rows.unionByName(
        read_holdout_split(spark, data_dir).withColumn("fold", F.lit(NO_FOLD))
    )
    scored_df = score_by_fold(spread(combined_df), {family.name: models})
    eval_df = scored_df.withColumns(
        {"label": F.col(LABEL), "fold": F.nullif("fold", F.lit(NO_FOLD))}
    )
    if keep_scores:
        eval_df = outputs.write_table(
            baseline_scores_output_path(family.name), eval_df.drop(LABEL)
        )
    report_df = validation_report(eval_df, ["model"]).select("model", *METRICS)
    return outputs.write_report(baseline_metrics_file(family.name), report_df)


def random_forest_baseline(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and evaluate the class-weighted random forest baseline."""
    return run_baseline(spark, data_dir, FOREST_FAMILY, output)


def logistic_regression_baseline(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and evaluate the class-weighted logistic regression baseline."""
    return run_baseline(spark, data_dir, LOGISTIC_FAMILY, output)


def mlp_baseline(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and evaluate the multilayer perceptron (MLP) baseline."""
    return run_baseline(spark, data_dir, NETWORK_FAMILY, output)


def gradient_boosting_baseline(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and evaluate the gradient-boosted trees baseline."""
    return run_baseline(spark, data_dir, BOOSTING_FAMILY, output)


def out_of_fold_scores(
    spark: SparkSession, data_dir: str, families: Sequence[Family] = ALL_FAMILIES
) -> DataFrame:
    """Return each model family's out-of-fold score for every training row."""
    with load_training_set(spark, data_dir, BASELINE_FOLDS) as training:
        fitted = run_concurrently(
            spark,
            lambda family: family.fit(training, [family.baseline], training.folds),
            families,
        )
    return training.score_out_of_fold(
        {
            family.name: models
            for family, (models,) in zip(families, fitted, strict=True)
        }
    )


def train_save_reload_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    families: Sequence[Family] = ALL_FAMILIES,
) -> DataFrame:
    """Fit each family on the full training set, save and reload the models, then score the holdout set."""
    outputs = OutputFolder.at(spark, output)
    with load_training_set(spark, data_dir) as training:
        fitted = run_concurrently(
            spark, lambda family: family.fit_once(training, family.baseline), families
        )
    run_concurrently(
        spark, partial(save_with_scaling, outputs, data_dir, BASELINE), fitted
    )
    reloaded = load_output_models(
        outputs, (model_name(BASELINE, family.name) for family in families)
    )
    models_by_family = {model.family: model for model in reloaded.values()}
    return score(spread(read_holdout_split(spark, data_dir)), models_by_family).select(
        "*", prediction()
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and intercept of the baseline logistic regression."""
    with load_training_set(spark, data_dir) as training:
        coefficients = coefficients_of(
            LOGISTIC_FAMILY.fit_once(training, LOGISTIC_FAMILY.baseline)
        )
    rows = zip(range(len(TERMS)), TERMS, coefficients, strict=True)
    return create_small_df(spark, rows, "position int, term string, coefficient double")


def logistic_penalty_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression for each `c` in the search grid to show its sensitivity to regularization."""
    configs = [
        replace(LOGISTIC_FAMILY.searched, c=c) for c in LOGISTIC_FAMILY.grid["c"]
    ]
    with load_training_set(spark, data_dir) as training:
        models = {
            step: fitted[NO_FOLD]
            for step, fitted in enumerate(
                LOGISTIC_FAMILY.fit(training, configs, [NO_FOLD])
            )
        }
    test_metrics = holdout_metrics(spark, data_dir, models)
    rows = (
        (
            step,
            configs[step].c,
            np.linalg.norm(coefficients_of(model)[:-1]),
            *model.history[-1],
            test_metrics[step][-1],
        )
        for step, model in models.items()
    )
    return create_small_df(
        spark,
        rows,
        "step int, c double, coefficient_norm double, train_loss double, test_auc double",
    )


def boosting_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees with early stopping on a 10% validation split. Return train and validation loss per tree."""
    with load_training_set(spark, data_dir) as training:
        model = BOOSTING_FAMILY.fit_once(
            training, replace(BOOSTING_FAMILY.baseline, early_stopping_above=0)
        )
    rows = ((*entry, entry is model.history[-1]) for entry in model.history)
    return create_small_df(
        spark,
        rows,
        "iteration int, train_loss double, validation_loss double, is_last boolean",
    )


def mlp_early_stopping(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the MLP until accuracy on a 10% validation split stops improving, and save the best epoch's weights."""
    with load_training_set(spark, data_dir) as training:
        model = NETWORK_FAMILY.fit_once(training, NETWORK_FAMILY.baseline)
    save_with_scaling(OutputFolder.at(spark, output), data_dir, BASELINE, model)
    schema = "epoch int, train_loss double, validation_accuracy double, is_kept boolean"
    return create_small_df(spark, model.history, schema)


def train_on_mixed_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a preprocessor and a logistic regression on raw screenings, then score the holdout set."""
    outputs = OutputFolder.at(spark, output)
    screenings = _read_clean_screenings(spark, data_dir, CODED_COLUMNS)
    train_df = screenings.where(_is_training_row())
    preprocessor = Preprocessor.fit(train_df, [*FEATURES, *CODED_COLUMNS])
    with TrainingSet(
        preprocessor.transform(train_df), LABEL, key="screening_id", seed=SEED
    ) as training:
        save_model(
            outputs,
            BASELINE,
            LOGISTIC_FAMILY.fit_once(training, LOGISTIC_FAMILY.baseline),
        )
    preprocessor.save(outputs, PREPARATION)
    return score_mixed_columns(screenings.where("holdout"), outputs.root).select(
        "screening_id", LABEL, "score"
    )


def score_mixed_columns(screenings: DataFrame, artifact_dir: str) -> DataFrame:
    """Add `score` to raw screenings using the preprocessor and model saved by `train_on_mixed_columns`."""
    artifacts = OutputFolder(screenings.sparkSession, artifact_dir)
    features_df = Preprocessor.load(artifacts, PREPARATION).transform(
        protocol.with_derived_features(screenings)
    )
    models = load_output_models(artifacts, [model_name(BASELINE, LOGISTIC)])
    return score(features_df.select(*screenings.columns, "features"), models).drop(
        "model"
    )


def cross_validate_raw_records(
    spark: SparkSession, data_dir: str, family: Family = LOGISTIC_FAMILY
) -> DataFrame:
    """Return out-of-fold scores for the training screenings, refitting imputation and scaling in each fold."""
    train_df = _read_clean_screenings(spark, data_dir).where(_is_training_row())
    with TrainingSet(
        train_df,
        LABEL,
        key="screening_id",
        seed=SEED,
        folds=BASELINE_FOLDS,
        raw=FEATURES,
    ) as training:
        (models,) = family.fit(training, [family.baseline], training.folds)
    return training.score_out_of_fold({family.name: models}).drop("model")


def logistic_per_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize features and fit a logistic regression separately for each clinic, and return the coefficients."""
    train_df = _read_clean_screenings(spark, data_dir, ["clinic"]).where(
        _is_training_row() & F.isnotnull("clinic")
    )
    scaled_df = standardize_by_group(train_df, FEATURES, "clinic")
    return (
        fit_per_group(
            scaled_df, "clinic", LABEL, "screening_id", LOGISTIC_FAMILY.baseline
        )
        .select(
            "clinic",
            F.posexplode("coefficients").alias("position", "coefficient"),
            "row_count",
        )
        .select("clinic", item_at(TERMS).alias("term"), "coefficient", "row_count")
    )


def _is_training_row() -> Column:
    return ~F.col("holdout") & protocol.is_labelled()


def _read_clean_screenings(
    spark: SparkSession, data_dir: str, extra: Sequence[str] = ()
) -> DataFrame:
    """Read the screenings that pass the plausibility rules, deduplicate them and add derived features."""
    valid_df = read_table(spark, data_dir, "screenings").where(protocol.is_plausible())
    deduplicated_df = valid_df.select(
        "screening_id", "holdout", *protocol.RECORD_VALUES, *extra
    ).distinct()
    return protocol.with_derived_features(materialize(deduplicated_df))
