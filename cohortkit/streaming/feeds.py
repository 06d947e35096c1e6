"""Streaming sources for input tables. A feed is an append-only Parquet directory or a single file."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.protocol import METRICS, RECORD_TYPES, RECORD_VALUES
from cohortkit.sources import files
from cohortkit.sources.deliveries import Deliveries
from cohortkit.sources.feature_store import FEATURE_SCHEMA
from cohortkit.sources.outputs import OutputFolder
from cohortkit.sources.record_files import PARSED_SCHEMA, parse_record_files
from cohortkit.sources.tables import create_small_df, table_path

# A backlog is processed in micro-batches of this size, each committed independently.
MAX_BATCH_BYTES = 64 << 30
# Caps the duplicates per key that a task receives from the first stage of `deduplicate_stream`.
NUM_SALT_BUCKETS = 1_024

_VALUES_SCHEMA = ", ".join(f"{name} {RECORD_TYPES[name]}" for name in RECORD_VALUES)
_METRICS_SCHEMA = ", ".join(f"{name} double" for name in METRICS)
FEED_SCHEMAS = {
    "patient_files": "file_id bigint, file_name string, received_at timestamp_ntz, csv_text string",
    "screenings": f"""screening_id bigint, patient_id bigint, examined_at timestamp_ntz, received_at timestamp_ntz,
        holdout boolean, {_VALUES_SCHEMA}, clinic string, chest_pain string, fasting boolean, occupation string""",
    "feature_rows": FEATURE_SCHEMA,
    "predictions": "run_id bigint, patient_id bigint, fold int, label int, score double, scored_at timestamp_ntz",
    "model_results": f"""result_id bigint, study_id bigint, model string, {_METRICS_SCHEMA}, round string,
        reported_at timestamp_ntz""",
}


def read_feed(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    path = files.require(spark, table_path(data_dir, name), f"feed {name}")
    if not files.is_directory(spark, path):
        # The streaming file source accepts only directories and glob patterns.
        path = table_path(data_dir, "{" + name + "}")
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    return (
        spark.readStream.schema(FEED_SCHEMAS[name]).options(**rate_limit).parquet(path)
    )


def read_record_feed(folder: str, outputs: OutputFolder) -> DataFrame:
    """Stream `parse_record_files` output from the `patient_files` feed if `folder` has one, otherwise from its files.

    Spark's file source cannot number lines across file splits or detect empty files. New files are therefore
    first parsed into a staging table, which is committed atomically to `landed` together with their paths.
    """
    spark = outputs.spark
    landed_dir = outputs.path("landed")
    if files.exists(spark, table_path(folder, "patient_files")):
        return parse_record_files(
            Deliveries.of_table(read_feed(spark, folder, "patient_files"))
        )
    source_files = files.list_files_recursive(
        spark, files.require(spark, folder, "delivery folder")
    )
    files_df = create_small_df(spark, source_files, "path string, is_hidden boolean")
    if files.list_names(spark, landed_dir):
        files_df = files_df.join(
            spark.read.parquet(files.join(landed_dir, "*", "paths")),
            "path",
            "left_anti",
        )
    if new_files := [files.ListedFile(*row) for row in files_df.collect()]:
        batch_id = uuid.uuid4().hex
        staging = OutputFolder(spark, outputs.path(f"landing/{batch_id}"))
        staging.write_table(
            "lines", parse_record_files(Deliveries.of_files(spark, new_files))
        )
        staging.write_table("paths", files_df.select("path"))
        files.commit_directory(spark, staging.root, files.join(landed_dir, batch_id))
    reader = spark.readStream.schema(PARSED_SCHEMA).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    return reader.parquet(files.join(landed_dir, "*", "lines"))


def deduplicate_stream(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first row per key. No watermark is used because duplicates can arrive arbitrarily late.

    Spark shuffles every duplicate to the task that holds the key's state and allows no upstream aggregation. Rows
    are therefore first deduplicated per key, salted by input partition, to spread a hot key across tasks.
    """
    # The state store compares keys bitwise. Adding zero normalizes -0.0 to 0.0, which batch jobs treat as equal.
    stream = stream.withColumns(
        {
            name: F.col(name) + 0.0
            for name, dtype in stream[keys].dtypes
            if dtype == "double"
        }
    )
    salted = stream.withColumn("_salt", F.spark_partition_id() % NUM_SALT_BUCKETS)
    return salted.dropDuplicates([*keys, "_salt"]).drop("_salt").dropDuplicates(keys)
