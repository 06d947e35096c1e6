"""Jobs that evaluate logged predictions. Metrics use only rows with a label of 0 or 1 and a score in [0, 1]."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.cluster import estimate_partitions
from cohortkit.functions.missing import nan_as_null
from cohortkit.functions.sorting import desc_nulls_last_keys
from cohortkit.operators import comparison, curves, metrics
from cohortkit.operators.joins import lookup_join
from cohortkit.plans.inputs import read_valid_predictions
from cohortkit.protocol import DAYS_PER_YEAR, ID, LABEL, TEST_METRICS, is_labelled
from cohortkit.sources.tables import read_records, read_table

RUN = ["run_id"]
ROC_GRID_STEPS = 50
# AUCs are rounded before runs are compared so that floating-point error cannot break a tie.
AREA_DECIMALS = 12


def accuracy_and_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and positive-class F1 for each run."""
    return metrics.confusion_counts(read_valid_predictions(spark, data_dir), RUN).drop(
        "tn", "fp", "fn", "tp"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's confusion matrix as four rows, one per (actual, predicted) pair."""
    return metrics.confusion_cells(
        metrics.confusion_counts(read_valid_predictions(spark, data_dir), RUN), RUN
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each run, regardless of size. The AUC is null for single-class runs."""
    metrics_df = metrics.classification_metrics(
        read_valid_predictions(spark, data_dir), RUN
    )
    return metrics_df.select("run_id", "positives", "negatives", "auc")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve for each run, dropping redundant points."""
    return curves.roc_points(
        curves.thresholds(read_valid_predictions(spark, data_dir), RUN)
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision-recall curve for each run."""
    return curves.pr_points(
        curves.thresholds(read_valid_predictions(spark, data_dir), RUN)
    )


def pr_curve_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision-recall AUC for each run, with the positive rate as the chance baseline."""
    metrics_df = metrics.classification_metrics(
        read_valid_predictions(spark, data_dir), RUN
    )
    return metrics_df.selectExpr(
        "run_id", "positives / (positives + negatives) AS positive_rate", "pr_area"
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximises F1 for each run."""
    return curves.best_f1_points(
        curves.thresholds(read_valid_predictions(spark, data_dir), RUN)
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's ROC AUC with guaranteed bounds, without ranking its scores."""
    return curves.bounded_roc_auc(read_valid_predictions(spark, data_dir), RUN)


def approx_roc_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's ROC curve on a shared 51-point grid for plotting and comparison."""
    return curves.roc_grid(read_valid_predictions(spark, data_dir), RUN, ROC_GRID_STEPS)


def cv_report_from_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-validation and holdout metrics for each run."""
    return metrics.validation_report(read_valid_predictions(spark, data_dir), RUN)


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill labels for unlabelled predictions from patient records. Unknown or conflicting labels stay null."""
    labels_df = (
        read_records(spark, data_dir)
        .where(is_labelled())
        .groupBy(F.col(ID).alias("patient_id"))
        .agg(
            F.min(LABEL).cast("int").alias("outcome"),
            (F.min(LABEL) == F.max(LABEL)).alias("agreed"),
        )
    )
    unlabelled_df = read_table(spark, data_dir, "predictions").where(F.isnull("label"))
    scores_df = nan_as_null(
        unlabelled_df.select("run_id", "patient_id", "fold", "score")
    )
    return lookup_join(scores_df, labels_df, "patient_id").selectExpr(
        *scores_df.columns,
        "if(agreed, outcome, NULL) AS label",
        "CASE agreed WHEN true THEN 'matched' WHEN false THEN 'conflict' ELSE 'unknown' END AS status",
    )


def subgroup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each run by gender and age decade, excluding patients with conflicting values for either."""
    decade = 10 * F.floor(F.col("age") / (10 * DAYS_PER_YEAR))
    subgroups_df = (
        read_records(spark, data_dir)
        .where("gender IS NOT NULL AND age IS NOT NULL")
        .groupBy(F.col(ID).alias("patient_id"))
        .agg(
            F.min("gender").alias("gender"),
            F.min(decade).alias("age_decade"),
            (
                (F.min("gender") == F.max("gender")) & (F.min(decade) == F.max(decade))
            ).alias("agreed"),
        )
        .where("agreed")
    )
    scores_df = read_valid_predictions(spark, data_dir).select(
        "run_id", "patient_id", "label", "score"
    )
    keys = ["run_id", "gender", "age_decade"]
    num_partitions = estimate_partitions(
        spark, read_table(spark, data_dir, "predictions").count()
    )
    metrics_df = metrics.classification_metrics(
        lookup_join(scores_df, subgroups_df, "patient_id", "inner", num_partitions),
        keys,
    )
    return metrics_df.select(*keys, "row_count", "accuracy", "f1", "auc")


def round_deltas_from_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout metrics of the best runs before and after tuning, per study and model."""
    holdout_df = read_valid_predictions(spark, data_dir).where(F.isnull("fold"))
    metrics_df = metrics.classification_metrics(holdout_df, RUN).selectExpr(
        "run_id",
        "accuracy AS test_acc",
        "f1 AS test_f1",
        "auc AS test_auc",
        f"round(auc, {AREA_DECIMALS}) AS merit",
    )
    runs_df = metrics_df.join(read_table(spark, data_dir, "scoring_runs"), "run_id")
    sort_keys = [*desc_nulls_last_keys("merit"), F.col("run_id")]
    return comparison.pair_best(
        runs_df, ["study_id"], ["run_id", *TEST_METRICS], sort_keys
    ).select(
        "study_id",
        "model",
        F.col("before.run_id").alias("round_1_run_id"),
        F.col("after.run_id").alias("round_2_run_id"),
        *comparison.delta_columns(),
    )


def prediction_flips_between_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holdout predictions that became correct or incorrect after tuning, using each model's latest run per round."""
    keys = ["study_id", "model"]
    runs_df = read_table(spark, data_dir, "scoring_runs")
    latest_runs_df = comparison.pair_best(
        runs_df, ["study_id"], RUN, [F.bitwise_not("run_id")]
    ).selectExpr(
        *keys,
        "stack(2, before.run_id, false, after.run_id, true) AS (run_id, is_tuned)",
    )
    holdout_df = read_valid_predictions(spark, data_dir).where(
        "fold IS NULL AND patient_id IS NOT NULL"
    )
    scores_df = lookup_join(holdout_df, latest_runs_df, "run_id", "inner")
    flips_df = metrics.count_prediction_flips(
        scores_df, keys, "patient_id", "is_tuned", "scored_at"
    )
    return flips_df.withColumnRenamed("subjects", "patient_count")
