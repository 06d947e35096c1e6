"""Tests for connected components and group batching."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from cohortkit.llm.components import connected_components, merge_roots
from cohortkit.llm.groups import map_groups
from cohortkit.sources.tables import create_small_df
from tests.llm.support import reference_connected_components
from tests.support import with_settings


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_merge_roots_returns_min_node_per_component(edges):
    src, dst = np.array(edges, int).reshape(-1, 2).T
    assert merge_roots(np.arange(30), src, dst).tolist() == list(
        reference_connected_components(range(30), edges).values()
    )


def test_connected_components_match_reference_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = list(pairwise(rng.sample(range(100), 100)))
    edges += [(999, leaf) for leaf in range(700, 999)]
    edges += [(rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(200)]
    edges_df = create_small_df(
        spark, [*edges, *edges[:5], (7, 7), (None, 3)], "node int, lower int"
    ).repartition(3)
    expected = [
        (node, root)
        for node, root in reference_connected_components(range(1000), edges).items()
        if node != root
    ]
    assert sorted(connected_components(edges_df).collect()) == expected


def test_map_groups_keeps_groups_intact_across_batch_boundaries(spark):
    def compute_group_sizes(batch, offsets):
        yield pa.record_batch(
            {"key": batch["key"].take(offsets[:-1]), "size": np.diff(offsets)}
        )

    df = spark.range(400).selectExpr("bigint(sqrt(id)) AS key")
    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = map_groups(
            df, ["key"], compute_group_sizes, "key bigint, size bigint"
        ).collect()
    assert sorted(actual) == [(key, 2 * key + 1) for key in range(20)]
