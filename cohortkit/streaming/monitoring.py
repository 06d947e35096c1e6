"""Streaming jobs that monitor scores and results. Output is independent of batching, arrival order and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.missing import nan_as_null
from cohortkit.functions.scores import is_evaluable
from cohortkit.functions.sorting import sort_key
from cohortkit.operators.comparison import best_result_first
from cohortkit.operators.metrics import confusion_counts
from cohortkit.protocol import TEST_METRICS
from cohortkit.sources.outputs import OutputFolder
from cohortkit.streaming.feeds import deduplicate_stream, read_feed
from cohortkit.streaming.sinks import upsert_table


def stream_run_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert daily confusion counts, accuracy and F1 per run. Late scores are counted by event date."""
    keys = ["run_id", "score_date"]
    valid_predictions = read_feed(spark, data_dir, "predictions").where(is_evaluable())
    daily_metrics = confusion_counts(
        valid_predictions.withColumn("score_date", F.col("scored_at").cast("date")),
        keys,
    )
    return upsert_table(
        daily_metrics.drop("row_count"),
        OutputFolder.at(spark, output),
        "run_metrics",
        keys,
    )


def stream_best_run_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the best result and the distinct result count per study, `round` and model."""
    keys = ["study_id", "round", "model"]
    result_columns = ["result_id", *TEST_METRICS]
    results = read_feed(spark, data_dir, "model_results").where(
        "model IS NOT NULL AND round IS NOT NULL"
    )
    best = F.min_by(
        F.struct(*result_columns), sort_key([*best_result_first(), F.col("result_id")])
    )
    best_runs = (
        deduplicate_stream(
            nan_as_null(results).select(*keys, *result_columns), ["result_id"]
        )
        .groupBy(*keys)
        .agg(best.alias("best"), F.count("*").alias("results_seen"))
        .select(*keys, "best.*", "results_seen")
    )
    return upsert_table(best_runs, OutputFolder.at(spark, output), "best_runs", keys)
