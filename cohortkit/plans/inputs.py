"""Input readers shared by multiple jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit import protocol
from cohortkit.functions.scores import is_evaluable
from cohortkit.learning.training_set import TrainingSet
from cohortkit.operators.sampling import TEST, TRAIN
from cohortkit.protocol import LABEL, SEED
from cohortkit.sources import files
from cohortkit.sources.deliveries import Deliveries
from cohortkit.sources.tables import read_records, read_table, table_path


def read_patient_files(spark: SparkSession, folder: str) -> Deliveries:
    """Read the `patient_files` table if it exists in `folder`, otherwise all files in `folder` recursively."""
    if files.exists(spark, table_path(folder, "patient_files")):
        return Deliveries.of_table(read_table(spark, folder, "patient_files"))
    input_files = files.list_files_recursive(
        spark, files.require(spark, folder, "delivery folder")
    )
    if not input_files:
        raise FileNotFoundError(
            f"Missing record files: {folder} has neither patient_files nor any file"
        )
    return Deliveries.of_files(spark, input_files)


def read_labelled_patients(
    spark: SparkSession, source: str | DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Read the records that pass the plausibility rules and have a label of 0 or 1."""
    return read_records(spark, source, extra_columns).where(
        protocol.is_plausible() & protocol.is_labelled()
    )


def read_valid_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions").where(is_evaluable())


def read_split(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Read `row_id`, the label and `features` for one split of the stored features."""
    df = read_table(spark, data_dir, "feature_rows")
    return df.where(F.col("split") == split).select("row_id", LABEL, "features")


def read_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_split(spark, data_dir, TEST)


def load_training_set(
    spark: SparkSession, data_dir: str, num_folds: int = 1
) -> TrainingSet:
    """Load the stored training split as a TrainingSet for model fitting."""
    return TrainingSet(
        read_split(spark, data_dir, TRAIN),
        LABEL,
        key="row_id",
        seed=SEED,
        folds=num_folds,
    )
