"""Median imputation and standardisation of numeric columns."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cohortkit.functions.missing import finite_or_null
from cohortkit.functions.vectors import posexplode_columns, assemble_vector
from cohortkit.operators.joins import lookup_join
from cohortkit.operators.medians import count_values, median, with_cumulative_counts

SCALER_PARAMS_SCHEMA = "feature string, fill double, center double, spread double"


class ScalerParams(NamedTuple):
    """Fitted parameters for one feature: impute missing values with `fill`, then apply (value - center) / spread."""

    feature: str
    fill: float
    center: float
    spread: float

    def filled(self) -> Column:
        return F.coalesce(finite_or_null(F.col(self.feature)), F.lit(self.fill))

    def scaled(self) -> Column:
        return (self.filled() - self.center) / self.spread


def fit_scaler_params(
    train_df: DataFrame, columns: Sequence[str]
) -> tuple[ScalerParams, ...]:
    """Fit ScalerParams for each column, in order, skipping columns with no finite values.

    `fill` is the exact median. `center` and `spread` are the mean and population standard deviation after
    imputation. A constant column gets a `spread` of 1.
    """
    if not columns:
        return ()
    return _scaler_params_from_stats(
        _compute_scaler_stats(_count_column_values(train_df, columns)).collect(),
        columns,
    )


def fit_scaler_params_per_fold(
    train_df: DataFrame, columns: Sequence[str], folds: Sequence[int]
) -> dict[int, tuple[ScalerParams, ...]]:
    """Fit ScalerParams for each fold on its out-of-fold rows, based on the `fold` column, in a single scan."""
    counts_df = (
        _count_column_values(train_df, columns, ["fold"])
        .withColumn(
            "fold", F.explode(F.array_remove(F.lit(list(folds)), F.col("fold")))
        )
        .groupBy("fold", "position", "value")
        .agg(F.sum("copies").alias("copies"))
    )
    stats = _compute_scaler_stats(counts_df, ["fold"]).collect()
    return {
        fold: _scaler_params_from_stats(
            [row for row in stats if row.fold == fold], columns
        )
        for fold in folds
    }


def impute_medians(
    df: DataFrame, columns: Sequence[str], scalers: Sequence[ScalerParams]
) -> DataFrame:
    """Replace null, NaN and infinite values with the fitted median. Columns without ScalerParams become null."""
    return df.withColumns(
        _null_columns(columns) | {scaler.feature: scaler.filled() for scaler in scalers}
    )


def standardize(
    df: DataFrame, columns: Sequence[str], scalers: Sequence[ScalerParams]
) -> DataFrame:
    """Impute, centre and scale the columns. Columns without ScalerParams become null."""
    return df.withColumns(
        _null_columns(columns) | {scaler.feature: scaler.scaled() for scaler in scalers}
    )


def standardize_by_group(
    df: DataFrame, columns: Sequence[str], group_col: str
) -> DataFrame:
    """Add a `features` vector standardised per group, using 0 where a group has no finite values for a column."""
    map_entry = F.struct("position", F.struct("fill", "center", "spread"))
    group_stats_df = (
        _compute_scaler_stats(
            _count_column_values(df, columns, [group_col]), [group_col]
        )
        .groupBy(group_col)
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("_scales"))
    )

    def scale_value(value: Column, position: Column) -> Column:
        stats = F.col("_scales")[position]
        return F.zeroifnull(
            (F.coalesce(finite_or_null(value), stats["fill"]) - stats["center"])
            / stats["spread"]
        )

    features = F.transform(assemble_vector(columns), scale_value)
    return (
        lookup_join(df, group_stats_df, group_col)
        .withColumn("features", features)
        .drop("_scales")
    )


def _count_column_values(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    long_df = df.select(*group_cols, posexplode_columns(columns)).withColumn(
        "value", finite_or_null(F.col("value"))
    )
    return count_values(long_df, [*group_cols, "position"])


def _compute_scaler_stats(
    counts_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `fill`, `center` and `spread` per group and `position`.

    Imputed values only add a point mass at the median, so the mean and variance are adjusted in closed form.
    """
    keys = [*group_cols, "position"]
    variance = "scatter + filled_share * (1 - filled_share) * pow(fill - mean, 2)"
    return (
        with_cumulative_counts(counts_df, keys)
        .where("present_total > 0")
        .withColumn("mean", F.expr("mass_total / present_total"))
        .groupBy(*keys)
        .agg(
            median().alias("fill"),
            F.expr("max(mean) AS mean"),
            F.expr("sum(copies * pow(value - mean, 2)) / sum(copies) AS scatter"),
            F.expr("1 - max(present_total) / sum(copies) AS filled_share"),
            F.expr("min(value) = max(value) AS is_constant"),
        )
        .selectExpr(
            *keys,
            "fill",
            "if(is_constant, fill, mean + filled_share * (fill - mean)) AS center",
            f"if(is_constant OR {variance} = 0, 1, sqrt({variance})) AS spread",
        )
    )


def _scaler_params_from_stats(
    stats: Sequence[Row], columns: Sequence[str]
) -> tuple[ScalerParams, ...]:
    sorted_stats = sorted(stats, key=lambda row: row.position)
    return tuple(
        ScalerParams(columns[row.position], row.fill, row.center, row.spread)
        for row in sorted_stats
    )


def _null_columns(columns: Sequence[str]) -> dict[str, Column]:
    return dict.fromkeys(columns, F.lit(None).cast("double"))
