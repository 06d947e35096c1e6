"""A fitted preprocessor that assembles numeric and categorical columns into one feature vector per row."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cohortkit.operators.encoding import OneHotEncoding
from cohortkit.operators.scaling import (
    SCALER_PARAMS_SCHEMA,
    ScalerParams,
    fit_scaler_params,
)
from cohortkit.sources.outputs import OutputFolder
from cohortkit.sources.tables import create_small_df

MAX_DENSE_WIDTH = 100_000
_CATEGORY_SCHEMA = "column_name string, value string, copies bigint, position int"


def numeric_feature_name(column: str) -> str:
    return f"num__{column}"


def scales_output_path(name: str) -> str:
    return f"{name}/scales.parquet"


def split_columns_by_type(
    rows: DataFrame, columns: Sequence[str], categorical: Sequence[str] = ()
) -> tuple[list[str], list[str]]:
    """Split `columns` into numeric and categorical by type. Columns in `categorical` are never treated as numeric."""
    numeric_cols = [
        c
        for c in columns
        if isinstance(rows.schema[c].dataType, NumericType) and c not in categorical
    ]
    return numeric_cols, [name for name in columns if name not in numeric_cols]


@dataclass(frozen=True)
class Preprocessor:
    """Assembles standardised numeric features followed by one-hot encoded features.

    Columns with no values in the training data are omitted.
    """

    scales: tuple[ScalerParams, ...]
    encoding: OneHotEncoding

    @classmethod
    def fit(
        cls,
        training: DataFrame,
        columns: Sequence[str],
        categorical: Sequence[str] = (),
    ) -> Preprocessor:
        numeric_cols, categorical_cols = split_columns_by_type(
            training, columns, categorical
        )
        if categorical_cols:
            encoding = OneHotEncoding.fit(training, categorical_cols)
        else:
            encoding = OneHotEncoding(
                create_small_df(training.sparkSession, [], _CATEGORY_SCHEMA), {}
            )
        return cls(fit_scaler_params(training, numeric_cols), encoding)

    @property
    def width(self) -> int:
        return len(self.scales) + self.encoding.width

    def transform(self, rows: DataFrame, compact: bool = False) -> DataFrame:
        """Add `features` from the fitted columns. With `compact`, store category codes instead of one-hot vectors."""
        numeric_features = F.array(*(params.scaled() for params in self.scales)).cast(
            "array<double>"
        )
        if compact and self.encoding.blocks:
            codes = F.array(*self.encoding.codes()).alias("codes")
            sizes = F.lit(
                [block.size for block in self.encoding.blocks.values()]
            ).alias("sizes")
            features = F.struct(numeric_features.alias("numbers"), codes, sizes).alias(
                "features"
            )
        elif self.width > MAX_DENSE_WIDTH:
            raise ValueError(
                f"{self.width} features are too many for dense vectors; use the encoding's positions"
            )
        else:
            features = F.concat(numeric_features, *self.encoding.indicators()).alias(
                "features"
            )
        return self.encoding.with_positions(rows, list(self.encoding.blocks)).select(
            *rows.columns, features
        )

    def catalog(self) -> DataFrame:
        """Return the `position` and name of every feature, with fitted statistics for the numeric features."""
        prefixed_params = [
            params._replace(feature=numeric_feature_name(params.feature))
            for params in self.scales
        ]
        one_hot_df = self.encoding.categories.select(
            (F.col("position") + len(self.scales)).alias("position"),
            F.expr("concat('cat__', column_name, '_', value)").alias("feature"),
        )
        return _scaler_params_to_df(
            one_hot_df.sparkSession, prefixed_params
        ).unionByName(one_hot_df, allowMissingColumns=True)

    def save(self, folder: OutputFolder, name: str) -> None:
        folder.write_table(
            scales_output_path(name), _scaler_params_to_df(folder.spark, self.scales)
        )
        folder.write_table(_categories_output_path(name), self.encoding.categories)

    @classmethod
    def load(cls, folder: OutputFolder, name: str) -> Preprocessor:
        return cls(
            _read_scaler_params(folder, name),
            OneHotEncoding.of(folder.read_table(_categories_output_path(name))),
        )


def load_scaler_params(folder: OutputFolder, name: str) -> tuple[ScalerParams, ...]:
    """Load a saved preprocessor's scaler parameters. Return () if it is missing or has categorical features."""
    is_numeric_only = (
        folder.has(scales_output_path(name))
        and folder.read_table(_categories_output_path(name)).isEmpty()
    )
    return _read_scaler_params(folder, name) if is_numeric_only else ()


def _categories_output_path(name: str) -> str:
    return f"{name}/categories.parquet"


def _read_scaler_params(folder: OutputFolder, name: str) -> tuple[ScalerParams, ...]:
    return tuple(
        ScalerParams(*values)
        for _, *values in sorted(folder.read_table(scales_output_path(name)).collect())
    )


def _scaler_params_to_df(
    spark: SparkSession, scales: Sequence[ScalerParams]
) -> DataFrame:
    rows = [(position, *params) for position, params in enumerate(scales)]
    return create_small_df(spark, rows, f"position int, {SCALER_PARAMS_SCHEMA}")
