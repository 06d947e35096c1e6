"""Streaming jobs for incoming records. Output is independent of batching, arrival order and restarts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit import protocol
from cohortkit.functions.missing import nan_as_null, count_null_columns
from cohortkit.functions.rules import failed_rules
from cohortkit.functions.vectors import posexplode_columns, item_at
from cohortkit.operators.profile import pearson
from cohortkit.protocol import FEATURES, LABEL, RECORD_COLUMNS, RECORD_VALUES
from cohortkit.sources.outputs import OutputFolder
from cohortkit.sources.record_files import nullify_valid_line_text
from cohortkit.sources.tables import create_small_df
from cohortkit.streaming.feeds import deduplicate_stream, read_feed, read_record_feed
from cohortkit.streaming.sinks import append_or_quarantine, upsert_table

LATE_AFTER = "INTERVAL 24 HOURS"


def stream_ingest_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest each record file exactly once, adding derived features and quarantining invalid rows.

    Reads the `patient_files` feed (one file per row) if `folder` has one, otherwise all files under it, recursively.
    """
    outputs = OutputFolder.at(spark, output)
    enriched = protocol.with_derived_features(read_record_feed(folder, outputs))
    validated = nullify_valid_line_text(
        enriched.withColumn("reason", F.coalesce("reason", _quarantine_reason()))
    )
    accepted = append_or_quarantine(validated, outputs, "ingested_records")
    return accepted.select("file_id", *RECORD_COLUMNS, "age_years", "bmi")


def stream_clean_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate screenings and add derived features, then append plausible rows and quarantine the rest."""
    screenings = read_feed(spark, data_dir, "screenings").select(
        "screening_id", "patient_id", *RECORD_VALUES
    )
    enriched = protocol.with_derived_features(
        deduplicate_stream(screenings, ["screening_id"])
    )
    validated = enriched.withColumn("reason", _quarantine_reason())
    return append_or_quarantine(
        validated, OutputFolder.at(spark, output), "clean_screenings"
    )


def stream_daily_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert audit metrics per examination date. Late screenings are counted by event date."""
    screenings = nan_as_null(read_feed(spark, data_dir, "screenings"))
    flags = {
        **protocol.audit_flags(),
        "dropped_rows": ~protocol.is_plausible().eqNullSafe(True),
        "late_rows": F.expr(f"received_at > examined_at + {LATE_AFTER}"),
    }
    flagged = screenings.select(
        "screening_id",
        F.coalesce("examined_at", "received_at").cast("date").alias("exam_date"),
        count_null_columns(RECORD_VALUES).alias("missing"),
        *(flag.alias(name) for name, flag in flags.items()),
    )
    daily_metrics = (
        deduplicate_stream(flagged, ["screening_id"])
        .groupBy("exam_date")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("missing").alias("missing_total"),
            *(F.count_if(name).alias(name) for name in flags),
        )
    )
    return upsert_table(
        daily_metrics, OutputFolder.at(spark, output), "daily_audit", ["exam_date"]
    )


def stream_duplicate_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert duplicate counts per clinic, both by screening id and by record values."""
    screenings = nan_as_null(read_feed(spark, data_dir, "screenings"))

    def tag_distinct_rows(kind: str, *columns: str) -> DataFrame:
        keys = ["clinic", *columns]
        return deduplicate_stream(screenings.select(*keys), keys).select(
            "clinic", F.lit(kind).alias("kind")
        )

    clinic_counts = (
        screenings.select("clinic", F.lit("row").alias("kind"))
        .union(tag_distinct_rows("new id", "screening_id"))
        .union(tag_distinct_rows("new values", *RECORD_VALUES))
        .groupBy("clinic")
        .agg(
            F.expr("count_if(kind = 'row') AS row_count"),
            F.expr(
                "count_if(kind = 'row') - count_if(kind = 'new id') AS duplicate_rows_full"
            ),
            F.expr(
                "count_if(kind = 'row') - count_if(kind = 'new values') AS duplicate_rows_without_id"
            ),
        )
    )
    return upsert_table(
        clinic_counts, OutputFolder.at(spark, output), "duplicate_audit", ["clinic"]
    )


def stream_scaler_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each feature's mean, standard deviation and label correlation over the training rows."""
    is_training = protocol.is_plausible() & protocol.is_labelled() & ~F.col("holdout")
    training = protocol.with_derived_features(
        read_feed(spark, data_dir, "screenings").where(is_training)
    )
    value = F.col("value")
    feature_stats = (
        training.select(LABEL, posexplode_columns(FEATURES))
        .groupBy("position")
        .agg(
            F.count(value).alias("present"),
            F.count_if(value.isNull()).alias("missing"),
            F.avg(value).alias("mean"),
            F.stddev_pop(value).alias("deviation"),
            pearson(value, F.col(LABEL)).alias("label_correlation"),
        )
        .withColumn("feature", item_at(FEATURES))
        .drop("position")
    )
    stored_stats = upsert_table(
        feature_stats, OutputFolder.at(spark, output), "scaler_statistics", ["feature"]
    )
    all_features = create_small_df(spark, zip(FEATURES), "feature string")
    return all_features.join(stored_stats, "feature", "left").fillna(
        0, ["present", "missing"]
    )


def _quarantine_reason() -> Column:
    """Build a quarantine reason listing the plausibility rules a record fails, or null if it passes all of them."""
    return F.concat(
        F.lit("implausible: "),
        F.nullif(failed_rules(protocol.PLAUSIBILITY_RULES), F.lit("")),
    )
