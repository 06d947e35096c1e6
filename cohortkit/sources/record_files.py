"""Strict parsing of incoming `;`-delimited record files for batch and streaming jobs.

Columns are matched by exact name and extra columns are ignored. A file is rejected unless its header has each
record column exactly once. A line is invalid if it has the wrong number of fields, a malformed value or no id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.text import column_index, field_at, parse_header, split_lines
from cohortkit.protocol import RECORD_COLUMNS, RECORD_TYPES
from cohortkit.sources.deliveries import Deliveries
from cohortkit.sources.tables import NULL_VALUES, RECORD_SEPARATOR

# Eighteen digits always fit a bigint.
NUMBER_PATTERNS = {"bigint": r"-?[0-9]{1,18}", "double": r"-?[0-9]{1,18}(\.[0-9]+)?"}
QUARANTINE_COLUMNS = ("file_id", "file_name", "line_number", "line", "reason")
_RECORD_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in RECORD_TYPES.items())
PARSED_SCHEMA = f"file_id bigint, file_name string, line_number bigint, line string, reason string, {_RECORD_SCHEMA}"

# Line rejection reasons, in the order they are checked.
WRONG_FIELD_COUNT = "wrong_field_count"
MALFORMED_VALUE = "malformed_value"
MISSING_ID = "missing_id"


def parse_record_files(deliveries: Deliveries) -> DataFrame:
    """Parse files into typed record columns, with one row per non-empty data line and one per rejected file.

    `reason` is null for valid lines and otherwise explains why the line or its file was rejected.
    """
    is_output_row = _is_data_line() | (F.col("status") != "ok")
    normalized_record = F.regexp_replace(
        "record", "|".join(filter(None, NULL_VALUES)), ""
    )
    return (
        _validate_lines(deliveries)
        .where(is_output_row)
        .withColumn(
            "values",
            F.from_csv(
                F.when(F.isnull("reason"), normalized_record),
                _RECORD_SCHEMA,
                {"sep": ";"},
            ),
        )
        .select(*QUARANTINE_COLUMNS, "values.*")
    )


def nullify_valid_line_text(parsed_df: DataFrame) -> DataFrame:
    """Set `line` to null for valid records so that they are not stored twice."""
    return parsed_df.withColumn("line", F.when(F.isnotnull("reason"), F.col("line")))


def validate_files(deliveries: Deliveries) -> DataFrame:
    """Return each file's `status`, missing or duplicate columns, and valid and invalid line counts."""
    return (
        _validate_lines(deliveries)
        .groupBy("file_id", "status", "bad_columns")
        .agg(
            F.count_if(_is_data_line()).alias("lines"),
            F.count_if(F.isnull("reason")).alias("good_lines"),
        )
        .withColumn("bad_lines", F.col("lines") - F.col("good_lines"))
        .drop("lines")
    )


def require_valid_headers(deliveries: Deliveries) -> None:
    """Raise ValueError if a file is rejected, naming the file and any missing or duplicate columns."""
    for file in _validate_headers(deliveries.texts).where("status != 'ok'").take(1):
        reason = (
            f"its header lacks or repeats {file.bad_columns}"
            if file.bad_columns
            else file.status
        )
        raise ValueError(f"Cannot load {file.file_name}: {reason}")


def _is_data_line() -> Column:
    return F.expr("line_number > 1 AND line != ''")


def _validate_headers(files_df: DataFrame) -> DataFrame:
    header = F.col("header")
    expected_columns = F.lit(list(RECORD_COLUMNS))
    invalid_columns = F.filter(
        expected_columns,
        lambda name: F.size(header) - F.size(F.array_remove(header, name)) != 1,
    )
    status = (
        F.when(F.isnull("lines"), "empty")
        .when(F.size("not_once") > 0, "bad_header")
        .otherwise("ok")
    )
    return (
        files_df.withColumn(
            "lines", F.when(F.col("csv_text") != "", split_lines(F.col("csv_text")))
        )
        .withColumn("header", parse_header(F.col("lines"), RECORD_SEPARATOR))
        .withColumn("not_once", invalid_columns)
        .withColumn(
            "status", F.when(F.col("is_hidden"), "hidden_name").otherwise(status)
        )
        .select(
            "file_id",
            "file_name",
            "csv_text",
            "status",
            F.when(
                F.col("status") == "bad_header", F.array_join("not_once", ",")
            ).alias("bad_columns"),
            F.size(header).alias("field_count"),
            F.transform(
                expected_columns, lambda name: column_index(header, name)
            ).alias("indexes"),
            F.when(F.col("status") == "ok", F.col("lines")).alias("lines"),
        )
    )


def _validate_lines(deliveries: Deliveries) -> DataFrame:
    """Return one validation result per line, including headers and empty lines, and one per rejected file.

    `record` concatenates a line's 13 record fields in schema order, starting with the id.
    """
    record_fields = F.transform(
        "indexes", lambda index: field_at(F.col("fields"), index)
    )
    id_error = F.when(
        F.substring_index("record", ";", 1).isin(*NULL_VALUES), MISSING_ID
    )
    reason = (
        F.when(F.col("status") != "ok", F.concat_ws(": ", "status", "bad_columns"))
        .when(F.size("fields") != F.col("field_count"), WRONG_FIELD_COUNT)
        .otherwise(
            F.coalesce(
                F.concat(
                    F.lit(f"{MALFORMED_VALUE}: "),
                    _first_malformed_field(F.col("record")),
                ),
                id_error,
            )
        )
    )
    return (
        deliveries.explode(_validate_headers(deliveries.texts))
        .withColumn("fields", F.split("line", RECORD_SEPARATOR))
        .withColumn("record", F.concat_ws(";", record_fields))
        .withColumn("reason", reason)
    )


def _first_malformed_field(record: Column) -> Column:
    """Return the name of the first malformed field in `record`, or null. Valid lines need only one regex match."""
    field_patterns = [
        f"(?:{'|'.join((NUMBER_PATTERNS[dtype], *NULL_VALUES))})"
        for dtype in RECORD_TYPES.values()
    ]
    valid_prefix_pattern = "".join(
        f"(?:{pattern};" for pattern in field_patterns
    ) + ")?" * len(field_patterns)
    position = F.regexp_count(
        F.regexp_extract(record, rf"\A{valid_prefix_pattern}", 0), F.lit(";")
    )
    return F.when(
        ~record.rlike(rf"\A{';'.join(field_patterns)}\z"),
        F.get(F.lit(list(RECORD_COLUMNS)), position),
    )
