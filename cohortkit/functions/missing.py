"""Helpers for normalizing missing values. Spark sorts NaN above every number, so convert it to null first."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns(
        {name: F.expr(f"if(isnan(`{name}`), NULL, `{name}`)") for name in float_columns}
    )


def with_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that even an empty table yields one group. Column aggregates ignore it."""
    return df.unionByName(
        df.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )


def finite_or_null(value: Column) -> Column:
    """Cast `value` to double, returning null if it is NaN or infinite."""
    number = value.cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def count_null_columns(columns: Iterable[str]) -> Column:
    """Count the nulls across `columns` in each row."""
    return F.expr(" + ".join(f"int(`{name}` IS NULL)" for name in columns))
