"""Exact medians for groups of any size.

Spark's built-in `median` holds all distinct values of a group in one task's memory. This module counts
each distinct value first, then locates the median from the cumulative counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.ordering import running_totals


def count_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the occurrences of each distinct `value` (including null) per group, as `copies`."""
    return df.groupBy(*keys, "value").agg(F.count("*").alias("copies"))


def with_cumulative_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the counts (`present_running`, `present_total`) and the sum (`mass_total`) of the non-null values."""
    measures = {
        "present": F.expr("if(value IS NULL, 0, copies)"),
        "mass": F.expr("zeroifnull(value * copies)"),
    }
    return running_totals(counts_df, keys, [F.col("value")], measures)


def median() -> Column:
    """Aggregate `with_cumulative_counts` into the median, averaging the two middle values for an even count."""
    lower = F.expr("min(value) FILTER (WHERE 2 * present_running >= present_total)")
    upper = F.expr("min(value) FILTER (WHERE 2 * present_running > present_total)")
    return lower / 2 + upper / 2
