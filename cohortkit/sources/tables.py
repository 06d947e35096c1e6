"""Readers for input tables, with clear errors for missing tables or columns."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortkit.functions.text import parse_decimal
from cohortkit.protocol import RECORD_COLUMNS, RECORD_TYPES
from cohortkit.sources import files

RECORD_SEPARATOR = ";"
NULL_VALUES = ("", "NA", "NaN")


def table_path(data_dir: str, name: str) -> str:
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(
        files.require(spark, table_path(data_dir, name), f"table {name}")
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows, such as fitted values. Uses Arrow so that reading it needs no Python task."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)


def require_columns(
    df: DataFrame, columns: Iterable[str], source_name: str
) -> DataFrame:
    """Validate that `df` has all `columns` and return it unchanged. Does not trigger a Spark job."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"Missing columns in {source_name}: {', '.join(missing)}")
    return df


def read_records(
    spark: SparkSession, source: str | DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Read the 13 patient record columns and any `extra_columns`.

    `source` is a DataFrame, a `.parquet` table, a `;`-delimited file with a header, a `.csv` directory of
    such files, or a data directory containing `patients.parquet`.
    """
    if isinstance(source, DataFrame):
        records = source
    elif (path := files.require(spark, source, "patient records").rstrip("/")).endswith(
        ".parquet"
    ):
        records = spark.read.parquet(path)
    elif path.endswith(".csv") or not files.is_directory(spark, path):
        records = _read_delimited(spark, path, extra_columns)
    else:
        records = read_table(spark, path, "patients")
    columns = (*RECORD_COLUMNS, *extra_columns)
    return require_columns(records, columns, "the patient records").select(*columns)


def _read_delimited(
    spark: SparkSession, path: str, extra_columns: Sequence[str]
) -> DataFrame:
    """Read and cast delimited records. A malformed value fails the job instead of becoming null.

    An extra column is cast to double if all its non-null values are numeric.
    """
    raw_df = _read_fields(spark, path, (*RECORD_COLUMNS, *extra_columns))
    types = dict(RECORD_TYPES)
    if extra_columns:
        numeric = raw_df.agg(
            *(
                F.count(name) == F.count(parse_decimal(F.col(name)))
                for name in extra_columns
            )
        ).first()
        types |= {
            name: "double"
            for name, is_numeric in zip(extra_columns, numeric, strict=True)
            if is_numeric
        }
    typed_columns = {}
    for name, dtype in types.items():
        text = F.col(name)
        parse_error = F.raise_error(
            F.concat(F.lit(f"Malformed {name} in {path}: "), text)
        )
        value = parse_decimal(text) if dtype == "double" else text.try_cast(dtype)
        typed_columns[name] = F.when(text.isNotNull(), F.coalesce(value, parse_error))
    return raw_df.withColumns(typed_columns)


def _read_fields(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read `columns` as nullable strings. Columns resolve by name, so each distinct header needs its own read."""
    paths = [
        file.path
        for file in files.list_files_recursive(spark, path)
        if not file.is_hidden
    ]
    paths_by_header = defaultdict(list)
    for file, header in zip(paths, files.read_first_lines(spark, paths), strict=True):
        if header is not None:
            paths_by_header[header].append(files.escape_glob(file))
    if not paths_by_header:
        raise FileNotFoundError(f"Missing patient records: {path} holds no text")
    options = {
        "ignoreLeadingWhiteSpace": True,
        "ignoreTrailingWhiteSpace": True,
        "enforceSchema": False,
    }
    dfs = []
    for group_paths in paths_by_header.values():
        raw_df = spark.read.csv(
            group_paths, sep=RECORD_SEPARATOR, header=True, mode="FAILFAST", **options
        )
        dfs.append(require_columns(raw_df, columns, group_paths[0]).select(*columns))
    normalized_columns = (
        F.when(~F.col(name).isin(*NULL_VALUES), F.col(name)).alias(name)
        for name in columns
    )
    return reduce(DataFrame.union, dfs).select(*normalized_columns)
