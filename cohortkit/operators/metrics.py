"""Exact classification metrics per group of scored rows (`keys`, `label`, `score`)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.scores import accuracy, confusion_sums, f1, predicts_positive
from cohortkit.operators.curves import pr_area, roc_auc, thresholds


def confusion_counts(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `tn`, `fp`, `fn`, `tp`, `row_count`, `accuracy` and `f1` per group. Supports streaming DataFrames."""
    return _with_accuracy_and_f1(
        scored_df.groupBy(*keys).agg(*confusion_sums("label", "1 - label"))
    )


def confusion_cells(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot the confusion matrix into four rows per group, including zero-count cells."""
    stack_expr = "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, row_count)"
    return counts_df.select(*keys, F.expr(stack_expr))


def classification_metrics(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the `confusion_counts` metrics plus `positives`, `negatives`, `auc` and `pr_area`."""
    return metrics_from_thresholds(thresholds(scored_df, keys).result(), keys)


def metrics_from_thresholds(thresholds_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    metrics_df = thresholds_df.groupBy(*keys).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        roc_auc().alias("auc"),
        pr_area().alias("pr_area"),
        *confusion_sums("positives", "negatives"),
    )
    return _with_accuracy_and_f1(metrics_df)


def validation_report(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute cross-validation and hold-out metrics per group. A null `fold` marks a hold-out row.

    Cross-validation metrics are unweighted means over the folds, not metrics of the pooled rows.
    """
    return (
        classification_metrics(scored_df, [*keys, "fold"])
        .groupBy(*keys)
        .agg(
            F.expr("int(count(fold)) AS folds"),
            F.expr("avg(accuracy) FILTER (WHERE fold IS NOT NULL) AS cv_acc_mean"),
            F.expr("avg(f1) FILTER (WHERE fold IS NOT NULL) AS cv_f1_mean"),
            F.expr("""CASE WHEN every(auc IS NOT NULL OR fold IS NULL)
                   THEN avg(auc) FILTER (WHERE fold IS NOT NULL) END AS cv_auc_mean"""),
            F.expr("max(accuracy) FILTER (WHERE fold IS NULL) AS test_acc"),
            F.expr("max(f1) FILTER (WHERE fold IS NULL) AS test_f1"),
            F.expr("max(auc) FILTER (WHERE fold IS NULL) AS test_auc"),
        )
    )


def count_prediction_flips(
    scored_df: DataFrame,
    keys: Sequence[str],
    subject_col: str,
    is_later_col: str,
    time_col: str,
) -> DataFrame:
    """Count transitions between correct and incorrect predictions per group, for subjects scored in both runs.

    The Boolean `is_later_col` marks the later of the two runs. Rows are deduplicated per subject and run
    by keeping the latest `time_col`, with ties broken by highest score, then highest label.
    """
    is_correct = (predicts_positive() == (F.col("label") == 1)).alias("is_right")
    prediction = F.struct(time_col, "score", "label", is_correct)
    correct_before = F.col("before")
    correct_after = F.col("after")
    return (
        scored_df.groupBy(*keys, subject_col)
        .agg(
            F.max(F.when(~F.col(is_later_col), prediction))["is_right"].alias("before"),
            F.max(F.when(F.col(is_later_col), prediction))["is_right"].alias("after"),
        )
        .where(correct_before.isNotNull() & correct_after.isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("subjects"),
            F.count_if(correct_before & correct_after).alias("both_right"),
            F.count_if(~correct_before & correct_after).alias("repaired"),
            F.count_if(correct_before & ~correct_after).alias("broken"),
            F.count_if(~correct_before & ~correct_after).alias("both_wrong"),
        )
    )


def _with_accuracy_and_f1(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumns(
        {"row_count": F.expr("tn + fp + fn + tp"), "accuracy": accuracy(), "f1": f1()}
    )
