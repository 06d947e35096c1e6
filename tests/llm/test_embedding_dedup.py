"""Tests for embedding deduplication, checked against a brute-force cosine similarity matrix."""

from __future__ import annotations

import math

import numpy as np

from cohortkit.cluster import ScratchTable
from cohortkit.llm import crowds
from cohortkit.llm.embedding_dedup import near_duplicate_vectors
from cohortkit.llm.nn_descent import NNDescentSettings, NeighborGraph
from cohortkit.sources.tables import create_small_df
from tests.llm.support import (
    reference_connected_components,
    force_skew_join,
    with_conflicting_columns,
)

DIMENSION = 24


def make_cluster(rng, size, noise):
    center = rng.normal(size=DIMENSION)
    return center / np.linalg.norm(center) + rng.normal(
        0, noise / DIMENSION**0.5, (size, DIMENSION)
    )


def cosine_adjacency_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def assert_equals_brute_force(spark, vectors):
    df = create_small_df(
        spark, enumerate(vectors.tolist()), "vec_id bigint, embedding array<double>"
    ).repartition(3)
    adjacency = cosine_adjacency_matrix(vectors)
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (id, degree, components[id], components[id] == id, 1.0)
        for id, degree in enumerate(adjacency.sum(axis=1).tolist())
    ]
    assert sorted(near_duplicate_vectors(df).collect()) == expected


def test_pairs_chains_duplicates_and_dense_clusters_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(crowds, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(0)
    angles = 0.25 * np.arange(12)
    plane = np.linalg.qr(rng.normal(size=(DIMENSION, 2)))[0].T
    dense_cluster = make_cluster(rng, 300, 0.03)
    vector_groups = [
        rng.normal(size=(400, DIMENSION)),
        *(make_cluster(rng, size, 0.2) for size in (2, 2, 2, 3, 5, 20, 150)),
        np.column_stack([np.cos(angles), np.sin(angles)]) @ plane,
        dense_cluster,
        dense_cluster[:100] + 0.25 * plane[0],
        np.repeat(dense_cluster[:2], 30, axis=0),
    ]
    assert_equals_brute_force(spark, rng.permutation(np.vstack(vector_groups)))


def test_handles_skewed_exact_and_near_duplicates_without_broadcast(spark, monkeypatch):
    force_skew_join(monkeypatch)
    rng = np.random.default_rng(2)
    duplicates = np.repeat(rng.normal(size=(1, DIMENSION)), 100, axis=0)
    # 0.0 and -0.0 compare equal, so they must get the same salt.
    duplicates[:, 0] = np.tile([0.0, -0.0], 50)
    vector_groups = [
        duplicates,
        2 * duplicates[:1],
        make_cluster(rng, 100, 0.15),
        rng.normal(size=(100, DIMENSION)),
    ]
    assert_equals_brute_force(spark, rng.permutation(np.vstack(vector_groups)))


def test_single_edge_merges_large_clusters(spark):
    rng = np.random.default_rng(3)
    # Four clusters on an arc, each just below the similarity threshold with the next. Only points shifted toward each other connect them.
    angles = np.repeat(np.arange(4) * (math.acos(0.95) + 0.003), 600)
    angles[[300, 901, 1501]] += 0.002
    angles[[900, 1500]] -= 0.002
    vectors = np.column_stack(
        [
            np.cos(angles),
            np.sin(angles),
            rng.normal(0, 1e-5, (len(angles), DIMENSION - 2)),
        ]
    )
    cluster_edge_counts = (
        cosine_adjacency_matrix(vectors).reshape(4, 600, 4, 600).sum(axis=(1, 3))
    )
    assert np.diagonal(cluster_edge_counts, 1).tolist() == [1, 1, 0]
    assert_equals_brute_force(spark, np.vstack([vectors, vectors[[300, 300]]]))


def test_dense_cluster_edges_are_exact_for_any_grouping(spark, monkeypatch):
    monkeypatch.setattr(crowds, "BLOCK_ROWS", 5)
    force_skew_join(monkeypatch)
    rng = np.random.default_rng(4)
    groups = [
        center + rng.normal(0, 0.15, (22, 3)) for center in rng.normal(size=(12, 3))
    ]
    # Add vectors of a different dimension, including a group whose centroid is zero.
    groups += [
        np.array([[1.0, 0.0], [-1.0, 0.0]]),
        np.array([[-1.0, 0.1]]),
        np.array([[0.0, 1.0]]),
    ]
    members = [
        (vector, group_id)
        for group_id, vectors in enumerate(groups)
        for vector in vectors.tolist()
    ]
    rows = [
        (id, vector, 1 + id % 3, group_id)
        for id, (vector, group_id) in enumerate(members)
    ]
    nodes_df = create_small_df(
        spark, rows, "id bigint, vector array<double>, copies bigint, component bigint"
    )
    actual = crowds.find_links(nodes_df, 0.95)

    _, vectors, copies, group_ids = zip(*rows, strict=True)
    adjacency = cosine_adjacency_matrix(
        np.array(
            [
                [*vector, 0, 0] if len(vector) == 3 else [0, 0, 0, *vector]
                for vector in vectors
            ]
        )
    )
    counts = dict(actual.counts.groupBy("id").sum("n_links").collect())
    assert [counts.get(id, 0) for id in range(len(rows))] == (
        adjacency @ np.array(copies)
    ).tolist()
    cross_group_edges = {
        (group_ids[a], group_ids[b])
        for a, b in np.argwhere(adjacency)
        if group_ids[a] < group_ids[b]
    }
    assert (
        sorted(actual.bridges.collect()) == sorted(cross_group_edges)
        and (12, 13) in cross_group_edges
    )


def test_nn_descent_improves_recall_and_grows_full_neighbor_lists(spark):
    rng = np.random.default_rng(1)
    vectors = np.vstack([make_cluster(rng, 20, 0.1) for _ in range(10)])
    rows = [(id, vector, 1) for id, vector in enumerate(vectors.tolist())]
    nodes = ScratchTable.write(
        create_small_df(spark, rows, "id bigint, vector array<double>, copies bigint")
    )
    recalls = []
    for rounds in (0, 8):
        graph = NeighborGraph(
            nodes,
            NNDescentSettings(
                neighbors=3, leaf_size=6, seed_recall=0.85, max_rounds=rounds
            ),
        )
        graph.improve()
        recalls.append(graph.links().count() / cosine_adjacency_matrix(vectors).sum())
    assert recalls[0] < 0.6 and recalls[1] > 0.98


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        *enumerate(2 * invalid_vectors),
        (20, [1e200, 0.0]),
        (21, [1e-200, 0.0]),
        (21, [1e-200, 0.0]),
    ]
    rows += [(22, [1.0, 0.0, 0.0]), (23, [-1.0, 0.0]), (None, [1e200, 0.0])]
    df = with_conflicting_columns(
        create_small_df(spark, rows, "vec_id bigint, embedding array<double>")
    )
    actual = (
        near_duplicate_vectors(df).orderBy("vec_id").drop("audited_recall").collect()
    )
    singletons = [(id, 0, id, True) for id in (None, *range(12), 22, 23)]
    assert actual == [
        *singletons[:-2],
        (20, 1, 20, True),
        (21, 1, 20, False),
        *singletons[-2:],
    ]
