"""Feature engineering jobs: derivation, splitting, sampling, imputation, scaling and encoding."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit import protocol
from cohortkit.compact import with_dense_features
from cohortkit.operators import encoding, sampling, scaling
from cohortkit.operators.preparation import Preprocessor, numeric_feature_name
from cohortkit.plans.inputs import read_labelled_patients, read_split
from cohortkit.protocol import FEATURES, ID, LABEL, MEASURES, SEED
from cohortkit.sources.feature_store import (
    FEATURE_NAMES,
    FeatureStore,
    features_as_columns,
)
from cohortkit.sources.outputs import OutputFolder
from cohortkit.sources.tables import read_table, create_small_df

TEST_SHARE = 0.2
BASELINE_FOLDS = 5
SEARCH_FOLDS = 3
CODED_COLUMNS = ("clinic", "chest_pain", "fasting")
CATEGORICAL_COLUMNS = (*CODED_COLUMNS, "occupation")
FEATURE_COLUMNS = tuple(map(numeric_feature_name, FEATURES))
# Vectors with more one-hot indicators than this are stored in compact form.
MAX_DENSE_INDICATORS = 512

PREPARATION = "preparation"
SPLIT_SUMMARY = "split_summary.csv"


def derive_features(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Return the 13 unscaled features and the `label` for each clean, labelled record."""
    records_df = protocol.with_derived_features(read_labelled_patients(spark, source))
    return records_df.select(ID, *FEATURES, F.col(LABEL).cast("int").alias("label"))


def stratified_split(
    spark: SparkSession, source: str | DataFrame, seed: int = SEED
) -> DataFrame:
    """Assign the clean, labelled records to an exact, deterministic 80/20 train/test `split`."""
    return sampling.stratified_split(
        read_labelled_patients(spark, source), LABEL, test_share=TEST_SHARE, seed=seed
    )


def split_summary(
    spark: SparkSession, source: str | DataFrame, output: str | None = None
) -> DataFrame:
    """Report the row count and positive rate of the train and test splits."""
    summary_df = sampling.expected_split_summary(
        read_labelled_patients(spark, source), LABEL, test_share=TEST_SHARE
    )
    return OutputFolder.at(spark, output).write_report(SPLIT_SUMMARY, summary_df)


def stratified_subsample(
    spark: SparkSession, source: str | DataFrame, sizes: Sequence[int] = (20_000, 500)
) -> DataFrame:
    """Draw a stratified sample of the clean, labelled records for each size, tagged with `max_points`."""
    samples = sampling.stratified_samples(
        read_labelled_patients(spark, source), LABEL, sizes, seed=SEED
    )
    tagged_dfs = (
        df.select(F.lit(size).alias("max_points"), "*")
        for size, df in zip(sizes, samples, strict=True)
    )
    return reduce(DataFrame.union, tagged_dfs)


def stratified_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training rows to stratified folds for baseline cross-validation and for hyperparameter search."""
    df = read_split(spark, data_dir, sampling.TRAIN).select("row_id", LABEL)
    for num_folds in (BASELINE_FOLDS, SEARCH_FOLDS):
        df = sampling.stratified_folds(
            df, LABEL, num_folds, seed=SEED, key="row_id", name=f"fold_of_{num_folds}"
        )
    return df


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight the training rows so that both classes have equal total weight."""
    return sampling.with_class_weights(
        read_split(spark, data_dir, sampling.TRAIN).select("row_id", LABEL), LABEL
    )


def prepare_features(
    spark: SparkSession,
    source: str | DataFrame,
    output: str | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Clean and split the records, then derive, impute and scale features, fitting on the training split only.

    Writes a feature store, the fitted preprocessor and the split summary. `output` can then be used as the
    data directory for the training and embedding jobs. The stored vectors also include `extra_columns`: numeric
    columns are scaled and all others are one-hot encoded using the training categories. Vectors with more than
    `MAX_DENSE_INDICATORS` indicators use the format defined in `cohortkit.compact`.
    """
    output_folder = OutputFolder.at(spark, output)
    records_df = read_labelled_patients(spark, source, extra_columns)
    split_df = sampling.stratified_split(
        records_df, LABEL, test_share=TEST_SHARE, seed=SEED, row_id="row_id"
    )
    features_df = protocol.with_derived_features(split_df)
    preprocessor = Preprocessor.fit(
        features_df.where(F.col("split") == sampling.TRAIN), [*FEATURES, *extra_columns]
    )
    preprocessor.save(output_folder, PREPARATION)
    feature_names = [
        numeric_feature_name(scaler.feature) for scaler in preprocessor.scales
    ]
    use_compact = preprocessor.encoding.width > MAX_DENSE_INDICATORS
    prepared_df = preprocessor.transform(features_df, use_compact).select(
        "row_id", ID, "split", LABEL, "features"
    )
    stored_df = FeatureStore(output_folder).write(prepared_df, preprocessor.catalog())
    output_folder.write_csv(SPLIT_SUMMARY, sampling.split_summary(stored_df, LABEL))
    return features_as_columns(stored_df.drop("row_id"), feature_names, FEATURE_COLUMNS)


def feature_store_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the feature rows by split, read each split back and return their union with one column per feature."""
    store = FeatureStore(OutputFolder.at(spark, output))
    catalog_df = create_small_df(
        spark, enumerate(FEATURE_COLUMNS), "position int, feature string"
    )
    store.write(
        with_dense_features(read_table(spark, data_dir, "feature_rows")), catalog_df
    )
    df = store.load(sampling.TRAIN).unionByName(store.load(sampling.TEST))
    feature_names = store.names(len(FEATURE_COLUMNS))
    return features_as_columns(
        df.select("row_id", "split", LABEL, "features"), feature_names, feature_names
    )


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing screening measures with the exact training medians."""
    df, train_df = _read_screenings(spark, data_dir, MEASURES)
    return scaling.impute_medians(
        df, MEASURES, scaling.fit_scaler_params(train_df, MEASURES)
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardise the screening measures using training statistics."""
    df, train_df = _read_screenings(spark, data_dir, MEASURES)
    return scaling.standardize(
        df, MEASURES, scaling.fit_scaler_params(train_df, MEASURES)
    )


def mode_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in each categorical screening column with its training mode."""
    df, train_df = _read_screenings(spark, data_dir, CATEGORICAL_COLUMNS)
    return encoding.fill_modes(df, train_df, CATEGORICAL_COLUMNS)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each categorical value's one-hot index and the vector `width`. This sparse form suits free text."""
    df, train_df = _read_screenings(spark, data_dir, CATEGORICAL_COLUMNS)
    encoder = encoding.OneHotEncoding.fit(train_df, CATEGORICAL_COLUMNS)
    return encoder.with_positions(df, CATEGORICAL_COLUMNS).select(
        "screening_id",
        *(f"{name}_position" for name in CATEGORICAL_COLUMNS),
        F.lit(encoder.width).alias("width"),
    )


def preprocess_mixed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense feature vector per screening by scaling its measures and one-hot encoding its coded columns."""
    columns = (*MEASURES, *CODED_COLUMNS)
    df, train_df = _read_screenings(spark, data_dir, columns)
    return Preprocessor.fit(train_df, columns).transform(df).drop(*columns)


def fitted_feature_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the names and fitted statistics of the screening features, and write the names in vector order."""
    columns = (*MEASURES, *CATEGORICAL_COLUMNS)
    _, train_df = _read_screenings(spark, data_dir, columns)
    catalog_df = Preprocessor.fit(train_df, columns).catalog()
    OutputFolder.at(spark, output).write_csv(
        FEATURE_NAMES, catalog_df.orderBy("position").select("feature")
    )
    return catalog_df


def _read_screenings(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return all screenings and their training subset."""
    df = read_table(spark, data_dir, "screenings").select(
        "screening_id", "holdout", *columns
    )
    return df, df.where(~F.col("holdout"))
