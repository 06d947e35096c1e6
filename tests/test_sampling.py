"""Tests for stratified splitting, sampling and k-fold assignment."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortkit.operators import sampling
from cohortkit.plans import features
from cohortkit.plans.inputs import read_labelled_patients
from tests.support import assert_same_rows

class_sizes = st.dictionaries(st.integers(0, 3), st.integers(1, 60), min_size=1)


def counts(df, *columns):
    return Counter(map(tuple, df.select(*columns).collect()))


@pytest.mark.parametrize(
    ("sizes", "train"),
    [
        ((7, 4), (5, 3)),
        ((34_690, 33_964), (27_752, 27_171)),
        ((2, 2), (2, 1)),
        ((10, 5), (8, 4)),
    ],
)
def test_train_class_counts_use_largest_remainder_method(sizes, train):
    assert sampling.train_class_counts(dict(enumerate(sizes)), 0.2) == dict(
        enumerate(train)
    )


@given(class_sizes, st.floats(0, 1))
def test_allocation_sums_to_sample_size_and_is_proportional(sizes, fraction):
    total = sum(sizes.values())
    sample_size = round(fraction * total)
    allocation = sampling.allocate_proportionally(sizes, sample_size)
    assert sum(allocation.values()) == sample_size
    assert all(
        abs(allocation[label] - sample_size * size / total) < 1
        for label, size in sizes.items()
    )


@given(class_sizes, st.integers(2, 7))
def test_fold_sizes_match_round_robin_assignment(sizes, num_folds):
    sorted_labels = [label for label in sorted(sizes) for _ in range(sizes[label])]
    expected = [
        {label: sorted_labels[fold::num_folds].count(label) for label in sizes}
        for fold in range(num_folds)
    ]
    assert sampling.fold_sizes(sizes, num_folds) == expected


def test_split_preserves_duplicates_and_is_independent_of_partitioning(spark, odd):
    df = read_labelled_patients(spark, odd)
    split_df = features.stratified_split(spark, df)
    assert_same_rows(split_df.drop("split"), df)
    assert_same_rows(
        sampling.split_summary(split_df, "cardio"), features.split_summary(spark, odd)
    )
    assert_same_rows(
        features.stratified_split(spark, df.repartition(5).sortWithinPartitions("age")),
        split_df,
    )
    reseeded_df = features.stratified_split(spark, df, seed=7)
    assert counts(reseeded_df, "cardio", "split") == counts(split_df, "cardio", "split")
    assert counts(reseeded_df, "id", "split") != counts(split_df, "id", "split")


def test_duplicate_rows_are_split_independently(spark, monkeypatch):
    monkeypatch.setattr(sampling, "COPIES_PER_CHUNK", 64)
    df = spark.range(6_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS value", "int(id % 3 = 1) AS label"
    )
    split_df = sampling.stratified_split(df, "label", test_share=0.2, seed=1)
    test_counts = counts(split_df.where("split = 'test'"), F.col("value") < 0, "label")
    assert split_df.count() == 6_000
    assert (
        test_counts[False, 1] == 400
        and test_counts[True, 0] + test_counts[False, 0] == 800
    )
    assert 340 < test_counts[True, 0] < 460


def test_leading_flags_rows_with_lowest_random_values_per_class(spark, monkeypatch):
    monkeypatch.setattr(sampling, "PREFIX_BITS", 3)
    df = spark.range(3_000).selectExpr(
        "id", "if(id % 7 = 0, 'rare', 'common') AS label"
    )
    order = sampling.StratifiedRandomOrder(
        df, "label", seed=3, purpose="test", key="id"
    )
    quotas = [{"rare": 1, "common": 1_234}, {"rare": 429, "common": 0}]
    flags = [
        flag.alias(f"in_{index}") for index, flag in enumerate(order.leading(*quotas))
    ]
    flagged_pdf = order.rows.select("*", *flags).toPandas()
    ranks = flagged_pdf.groupby("label")[sampling.DRAW].rank()
    for index, quota in enumerate(quotas):
        assert (
            flagged_pdf[f"in_{index}"] == (ranks <= flagged_pdf.label.map(quota))
        ).all()
    assert abs(flagged_pdf.id.corr(flagged_pdf.in_0)) < 0.06


def test_subsamples_have_exact_sizes_and_class_proportions(spark, sample):
    df = read_labelled_patients(spark, sample)
    samples_df = features.stratified_subsample(spark, sample)
    small_df = samples_df.where("max_points = 500").drop("max_points")
    assert_same_rows(samples_df.where("max_points = 20000").drop("max_points"), df)
    assert counts(small_df, "*") <= counts(df, "*")
    assert sampling.count_classes(
        small_df, "cardio"
    ) == sampling.allocate_proportionally(sampling.count_classes(df, "cardio"), 500)


def test_folds_are_balanced_overall_and_per_class(spark, odd):
    folds_df = features.stratified_kfold(spark, odd)
    sorted_labels = sorted(row.cardio for row in folds_df.collect())
    for num_folds in (5, 3):
        expected = Counter(
            (index % num_folds, label) for index, label in enumerate(sorted_labels)
        )
        assert counts(folds_df, f"fold_of_{num_folds}", "cardio") == expected


@pytest.mark.parametrize("label", ["id", "nullif(id % 2, 0)"])
def test_rejects_high_cardinality_or_null_labels(spark, label):
    df = spark.range(500).selectExpr("id", f"{label} AS label")
    with pytest.raises(ValueError, match="classes and no nulls"):
        sampling.stratified_folds(df, "label", 3, seed=0, key="id")


def test_row_ids_are_unique_when_random_values_collide(spark):
    df = spark.range(200).selectExpr("id", "id % 2 AS label", "id div 4 AS key")
    split_df, repartitioned_split_df = (
        sampling.stratified_split(
            input_df, "label", test_share=0.2, seed=1, key="key", row_id="row_id"
        )
        for input_df in (df, df.repartition(3))
    )
    assert split_df.select("row_id").distinct().count() == 200
    assert_same_rows(split_df, repartitioned_split_df)
