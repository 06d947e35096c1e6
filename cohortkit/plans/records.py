"""Jobs that ingest, audit, clean, profile and upsert raw records.

A job's `source` accepts any input supported by `read_records`: a data directory, a table or a
`;`-delimited file. Results are written to `output`, which defaults to a new directory in the cluster's shared storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit import protocol
from cohortkit.cluster import materialize
from cohortkit.functions.missing import nan_as_null
from cohortkit.functions.rules import failed_rules
from cohortkit.operators import audit, profile
from cohortkit.operators.joins import lookup_join
from cohortkit.plans.inputs import read_patient_files
from cohortkit.protocol import ID, LABEL, MEASURES, RECORD_COLUMNS, RECORD_VALUES
from cohortkit.sources import files, record_files
from cohortkit.sources.deliveries import Deliveries
from cohortkit.sources.outputs import OutputFolder
from cohortkit.sources.tables import read_records, read_table
from cohortkit.sources.versions import VersionedTable

AUDIT_REPORT = "data_audit.csv"


def ingest_patient_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest record files into the `patients` table, quarantining rejected files and malformed lines."""
    _, stored_df = _ingest_records(
        read_patient_files(spark, folder), OutputFolder.at(spark, output)
    )
    return stored_df


def load_large_record_file(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Ingest one record file of any size as `ingest_patient_files` does, and return each line with its `status`.

    Malformed lines never fail the job. They keep their line number and raw text (`raw_line`) instead of parsed values.
    """
    if files.is_directory(spark, files.require(spark, path, "record file")):
        raise FileNotFoundError(f"Missing record file: {path} is a folder")
    deliveries = Deliveries.of_files(spark, files.list_files_recursive(spark, path))
    record_files.require_valid_headers(deliveries)
    parsed_df, _ = _ingest_records(deliveries, OutputFolder.at(spark, output))
    status = (
        F.when(F.isnull("reason"), "ok")
        .when(F.col("reason") == record_files.WRONG_FIELD_COUNT, "field_count")
        .when(F.col("reason") == record_files.MISSING_ID, "no_id")
        .otherwise("bad_value")
    )
    return parsed_df.select(
        "line_number",
        status.alias("status"),
        *RECORD_COLUMNS,
        F.col("line").alias("raw_line"),
    )


def validate_patient_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each input file can be loaded, with its valid and invalid line counts."""
    return record_files.validate_files(read_patient_files(spark, folder))


def data_audit_report(
    spark: SparkSession,
    source: str | DataFrame,
    output: str | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Count rows, missing values, duplicates, classes and invalid blood pressures before and after cleaning."""
    records_df = read_records(spark, source, extra_columns)
    report_df = audit.audit_report(
        records_df, ID, protocol.is_plausible(), protocol.audit_flags()
    )
    return OutputFolder.at(spark, output).write_report(AUDIT_REPORT, report_df)


def audit_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit screenings by clinic to trace invalid records to their source."""
    records_df = read_table(spark, data_dir, "screenings").select(
        "clinic", "patient_id", *RECORD_VALUES
    )
    return audit.audit_by(
        records_df,
        ["clinic"],
        "patient_id",
        protocol.is_plausible(),
        protocol.audit_flags(),
    )


def clean_patients(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Return records with plausible blood pressure, height and weight, without deduplicating."""
    return read_records(spark, source).where(protocol.is_plausible())


def rejected_patients(
    spark: SparkSession, source: str | DataFrame, output: str | None = None
) -> DataFrame:
    """Quarantine the records removed by cleaning, each with the validation rules it failed."""
    validation_cols = {
        "failed_rules": failed_rules(protocol.PLAUSIBILITY_RULES),
        "bad_bp": protocol.has_invalid_pressure(),
    }
    rejected_df = read_records(spark, source).where(
        ~protocol.is_plausible().eqNullSafe(True)
    )
    output_folder = OutputFolder.at(spark, output)
    return output_folder.write_table(
        "rejected_patients.parquet",
        nan_as_null(rejected_df).withColumns(validation_cols),
    )


def duplicate_record_groups(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Find groups of records with identical values, whether or not they share an ID."""
    return (
        audit.value_groups(read_records(spark, source), ID)
        .where("row_count > 1")
        .drop("missing_ids")
    )


def missing_value_profile(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Profile each column's missing values and range before and after cleaning."""
    return audit.column_profile(read_records(spark, source), protocol.is_plausible())


def class_balance(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Compute the count and proportion of clean records per label, including invalid labels."""
    return profile.class_balance(clean_patients(spark, source), LABEL)


def correlation_matrix(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Compute pairwise correlations of the main measures and the label over the clean records."""
    records_df = protocol.with_derived_features(clean_patients(spark, source))
    return profile.correlation_matrix(records_df, protocol.CORRELATION_COLUMNS)


def approx_medians(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Estimate feature medians for imputation with a quantile sketch, avoiding the shuffle that exact medians need."""
    records_df = protocol.with_derived_features(clean_patients(spark, source))
    return profile.approximate_medians(records_df, protocol.FEATURES)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality per clinic to predict the size of a one-hot encoding."""
    columns = [
        "screening_id",
        "patient_id",
        *MEASURES,
        "chest_pain",
        "fasting",
        "occupation",
    ]
    return profile.approximate_cardinality(
        read_table(spark, data_dir, "screenings"), ["clinic"], columns
    )


def upsert_patients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each patient's latest plausible screening into the stored study table.

    The first upsert starts from `patients`. Each upsert writes a new version, so the previous version stays
    readable if the write is interrupted.
    """
    table = VersionedTable(OutputFolder.at(spark, output), "study_records")
    current_df = read_records(
        spark, data_dir if table.latest() is None else table.read()
    )
    return table.write(
        merge_screenings(current_df, read_table(spark, data_dir, "screenings"))
    )


def merge_screenings(records_df: DataFrame, screenings: DataFrame) -> DataFrame:
    """Upsert each patient's latest plausible screening, replacing all of that patient's existing records.

    `action` marks each row as inserted, updated or kept, and `screening_id` identifies the source screening.
    """
    latest_screening = F.max_by(
        F.struct(*RECORD_VALUES, "screening_id"),
        F.struct("examined_at", "screening_id"),
    )
    latest_df = materialize(
        screenings.where(
            protocol.is_plausible()
            & F.expr("patient_id IS NOT NULL AND examined_at IS NOT NULL")
        )
        .groupBy(F.col("patient_id").alias(ID))
        .agg(latest_screening.alias("screening"))
        .select(ID, "screening.*")
    )
    existing_ids_df = records_df.select(ID, F.lit("updated").alias("action")).distinct()
    upserts_df = latest_df.join(existing_ids_df, ID, "left").fillna(
        {"action": "inserted"}
    )
    unchanged_df = lookup_join(
        nan_as_null(records_df), latest_df.select(ID), ID, "left_anti"
    ).withColumn("action", F.lit("kept"))
    return unchanged_df.unionByName(upserts_df, allowMissingColumns=True).select(
        *RECORD_COLUMNS, "action", "screening_id"
    )


def _ingest_records(
    deliveries: Deliveries, output_folder: OutputFolder
) -> tuple[DataFrame, DataFrame]:
    """Write valid records and quarantine invalid lines. Return all parsed lines and the stored records."""
    parsed_df = materialize(
        record_files.nullify_valid_line_text(
            record_files.parse_record_files(deliveries)
        )
    )
    invalid_df = parsed_df.where(F.isnotnull("reason"))
    valid_df = parsed_df.where(F.isnull("reason"))
    output_folder.write_table(
        "quarantine.parquet", invalid_df.select(*record_files.QUARANTINE_COLUMNS)
    )
    return parsed_df, output_folder.write_table(
        "patients.parquet", valid_df.select("file_id", *RECORD_COLUMNS)
    )
