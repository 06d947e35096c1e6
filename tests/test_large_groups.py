"""Tests for operators that handle data skew by spreading large groups and hot keys across tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortkit import cluster
from cohortkit.functions.sorting import desc_nulls_last_keys, asc_nulls_last_keys
from cohortkit.operators import joins, ordering
from cohortkit.operators.medians import count_values, median, with_cumulative_counts
from cohortkit.plans.evaluation import subgroup_metrics
from tests.support import assert_same_rows, get_query_plan, with_settings

NUM_ROWS = 3_000


@pytest.fixture
def skewed(spark, monkeypatch):
    """Return a skewed DataFrame in which the null key and key 1 each account for a third of the rows."""
    monkeypatch.setattr(ordering, "TARGET_SLICE_ROWS", 50)
    special_values = "array(double('NaN'), double('inf'), double('-inf'), NULL, 0D, -0D, 1e-300D, 1 / 3)"
    return spark.range(NUM_ROWS).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 1 ELSE id % 200 END AS key",
        f"if(id % 16 < 8, {special_values}[id % 16], sin(id)) AS number",
        r"""array(NULL, '', '"', '\\', 'é', '😀', '～')[id % 7] AS text""",
    )


def max_partition_size(spark, df):
    with with_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        return (
            df.select("*", F.spark_partition_id().alias("task"))
            .toPandas()
            .task.value_counts()
            .max()
        )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_totals_match_builtin_window_functions(spark, skewed, keys):
    order_by = [
        *asc_nulls_last_keys("text"),
        *desc_nulls_last_keys("number"),
        F.col("id"),
    ]
    amount = F.col("id") % 5
    window = Window.partitionBy(*keys).orderBy(*order_by)
    expected_df = skewed.withColumns(
        {
            "a_running": F.sum(amount).over(window),
            "a_total": F.sum(amount).over(Window.partitionBy(*keys)),
            "a_next": F.lead(amount).over(window),
        }
    )
    totals_df = ordering.running_totals(skewed, keys, order_by, {"a": amount})
    assert_same_rows(totals_df.drop("number"), expected_df.drop("number"))
    assert (
        max_partition_size(spark, totals_df)
        < NUM_ROWS / 3
        <= max_partition_size(spark, expected_df)
    )


def test_median_matches_builtin_aggregate(skewed):
    df = skewed.selectExpr(
        "key", "if(id % 11 = 0, NULL, double(id * id % 97)) AS value"
    )
    actual_df = (
        with_cumulative_counts(count_values(df, ["key"]), ["key"])
        .groupBy("key")
        .agg(median().alias("middle"))
    )
    assert_same_rows(
        actual_df, df.groupBy("key").agg(F.median("value").alias("middle"))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join_and_distributes_hot_keys(
    spark, skewed, how, monkeypatch
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 30)
    monkeypatch.setattr(joins, "PROBE_FRACTION", 0.5)
    df = skewed.select("key", "id")
    lookup_df = spark.range(100).selectExpr("id AS key", "-id AS found")
    joined_df = joins.lookup_join(df, lookup_df, "key", how)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))
    assert max_partition_size(spark, joined_df) < NUM_ROWS / 4


@pytest.mark.parametrize(("letters", "is_broadcast"), [(1, True), (100, False)])
def test_lookup_table_is_broadcast_only_below_size_threshold(
    spark, skewed, letters, is_broadcast, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 5_000)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 30)
    monkeypatch.setattr(joins, "PROBE_FRACTION", 0.5)
    df = skewed.select("key", "id").repartition(8, "id")
    lookup_df = spark.range(100).selectExpr(
        "id AS key", f"if(id > 0, repeat('x', {letters}), NULL) AS found"
    )
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = joins.LookupTable.write(lookup_df, "key").attach(df)
        assert ("BroadcastHashJoin" in get_query_plan(joined_df)) == is_broadcast
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))
    assert max_partition_size(spark, joined_df) < NUM_ROWS / 4


def test_running_totals_limit_partition_size_for_many_small_groups(spark, monkeypatch):
    monkeypatch.setattr(cluster, "ROWS_PER_TASK", 200)
    df = spark.range(NUM_ROWS).selectExpr("id", "id % 1000 AS key")
    totals_df = ordering.running_totals(df, ["key"], [F.col("id")], {"a": F.lit(1)})
    totals_pdf = totals_df.select("*", F.spark_partition_id().alias("task")).toPandas()
    assert (
        totals_pdf.task.value_counts().max() < 400
        and (totals_pdf.a_running == totals_pdf.id // 1000 + 1).all()
    )
    assert get_query_plan(totals_df).count(") Exchange") == 1


def test_subgroup_metrics_are_independent_of_partition_size(spark, odd, monkeypatch):
    expected = subgroup_metrics(spark, odd).toArrow()
    monkeypatch.setattr(
        cluster, "ROWS_PER_TASK", sum(expected["row_count"].to_pylist()) // 4
    )
    assert_same_rows(subgroup_metrics(spark, odd), expected)
