"""Read and write tables and reports in a job's output directory."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from cohortkit.cluster import checkpoint, new_output_path
from cohortkit.sources import files

# Use RFC 4180 quoting and preserve surrounding whitespace and embedded line breaks in values.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class OutputFolder:
    """Named outputs under a root directory. Writing to an existing name overwrites only that output."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> OutputFolder:
        """Return an OutputFolder at `root`, defaulting to a new path in the cluster's shared directory."""
        return cls(spark, str(root) if root else new_output_path(spark, "output"))

    def path(self, name: str) -> str:
        if any(part in ("", ".", "..") for part in name.split("/")):
            raise ValueError(f"An output name must stay inside its folder: {name!r}")
        return files.join(self.root, name)

    def has(self, name: str) -> bool:
        """Return whether the output exists and its write completed."""
        return files.is_write_complete(self.spark, self.path(name))

    def require(self, name: str) -> str:
        if not self.has(name):
            raise FileNotFoundError(
                f"Missing output {name}: nothing complete at {self.path(name)}"
            )
        return self.path(name)

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `df` as a Parquet table and read it back."""
        _overwrite_writer(df).partitionBy(*partition_by).parquet(self.path(name))
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*df.columns)
        )

    def read_table(self, name: str, schema: str | None = None) -> DataFrame:
        return self.spark.read.load(self.require(name), "parquet", schema)

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write `df` as CSV with a header, encoding nulls as empty fields."""
        _overwrite_writer(df).options(**CSV_OPTIONS).csv(self.path(name))

    def read_csv(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        return self.spark.read.options(multiLine=True, **CSV_OPTIONS).csv(
            self.require(name), schema
        )

    def write_report(self, name: str, df: DataFrame) -> DataFrame:
        """Checkpoint `df` to avoid recomputation, write it as CSV and return the checkpointed DataFrame."""
        report_df = checkpoint(df)
        self.write_csv(name, report_df)
        return report_df

    def write_lines(self, name: str, lines_df: DataFrame) -> DataFrame:
        """Write a single string column as text, one row per line, and read it back as a `value` column."""
        _overwrite_writer(lines_df).text(self.path(name))
        return self.spark.read.text(self.path(name))


def _overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites all partitions and writes `_SUCCESS`, regardless of cluster defaults."""
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    }
    return df.write.mode("overwrite").options(**options)
