"""Select the best trials from logged hyperparameter searches and convert their parameters to and from JSON."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.cluster import ship_package
from cohortkit.functions.json_text import (
    grouped_members,
    single_line_json_object,
    to_json_string,
)
from cohortkit.functions.missing import finite_or_null
from cohortkit.functions.sorting import sort_key

# Mean AUCs are rounded before comparison so that floating-point summation order cannot break a tie.
MEAN_AUC_DECIMALS = 9


def select_best_trials(trials_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the trial with the highest mean `fold_auc` per search, breaking ties by the earliest candidate.

    A trial with no folds, or with a null or non-finite fold AUC, counts as failed and is never selected.
    Duplicate rows are counted once.
    """
    mean_auc_expr = F.expr(
        "try_divide(aggregate(fold_auc, 0D, (total, auc) -> total + auc), size(fold_auc))"
    )
    cv_auc = F.col("cv_auc_mean")
    rank_key = sort_key(
        [-F.round(cv_auc, MEAN_AUC_DECIMALS), F.col("candidate"), F.col("trial_id")]
    )
    best = F.min_by(
        F.struct("trial_id", "candidate", cv_auc, "params"),
        F.when(cv_auc.isNotNull(), rank_key),
    )
    return (
        trials_df.select(
            *group_cols,
            "trial_id",
            "candidate",
            finite_or_null(mean_auc_expr).alias("cv_auc_mean"),
            "params",
        )
        .distinct()
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("trials"),
            F.count_if(cv_auc.isNull()).alias("failed_trials"),
            best.alias("winner"),
        )
        .select(*group_cols, "trials", "failed_trials", "winner.*")
    )


def best_params_to_json(best_trials_df: DataFrame) -> DataFrame:
    """Serialise each study as one JSON line: {"study_id": ..., "best_params": {model: {parameter: value}}}."""
    json_member = F.concat(
        to_json_string(F.col("model")),
        F.lit(":"),
        single_line_json_object(F.col("params")),
    )
    return (
        best_trials_df.select("study_id", json_member.alias("member"))
        .groupBy("study_id")
        .agg(F.array_join(F.sort_array(F.collect_list("member")), ",").alias("members"))
        .select(
            F.format_string(
                '{"study_id":%d,"best_params":{%s}}', "study_id", "members"
            ).alias("value")
        )
    )


def parse_best_params(json_df: DataFrame) -> DataFrame:
    """Parse the output of `best_params_to_json` into one typed row per study, model and parameter."""
    ship_package(json_df.sparkSession)
    raw_value = F.col("text")
    value_type = F.col("kind")
    study_id = F.get_json_object("value", "$.study_id").cast("bigint").alias("study_id")
    json_members = F.inline(grouped_members(F.col("value"), "best_params"))
    return json_df.select(study_id, json_members).select(
        "study_id",
        F.col("group").alias("model"),
        F.col("name").alias("parameter"),
        value_type.alias("value_type"),
        F.when(value_type.isin("integer", "float"), raw_value.try_cast("double")).alias(
            "number_value"
        ),
        F.when(value_type.isin("string", "list"), raw_value).alias("text_value"),
    )
