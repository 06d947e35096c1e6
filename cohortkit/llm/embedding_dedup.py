"""Near-duplicate embedding detection using connected components of a neighbor graph, with a recall audit."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.arrays import Batches, map_batches
from cohortkit.cluster import ScratchTable, materialize
from cohortkit.llm import crowds
from cohortkit.llm.components import connected_components, with_component
from cohortkit.llm.nn_descent import NNDescentSettings, NeighborGraph
from cohortkit.llm.unit_vectors import UnitVectors
from cohortkit.operators.joins import LookupTable

_log = logging.getLogger(__name__)
_ROWS_PER_BATCH = 1_024


@dataclass(frozen=True)
class RecallAuditSettings:
    """Settings for the recall audit, which compares the `probes` vectors with the smallest id hashes to all others.

    Recall is the mean fraction of true links found, over the probes that have links; it is null if none do. While it
    is below `min_recall`, the search is repeated with new trees, up to `max_searches` searches in total.
    """

    probes: int = 1_000
    min_recall: float = 0.97
    max_searches: int = 4


def near_duplicate_vectors(
    df: DataFrame,
    id: str = "vec_id",
    vector: str = "embedding",
    descent: NNDescentSettings = NNDescentSettings(),
    audit: RecallAuditSettings = RecallAuditSettings(),
) -> DataFrame:
    """Return `n_links`, `component_id`, `kept` and the overall `audited_recall` for each integer id.

    Two vectors link if their cosine similarity meets the threshold. `component_id` is the smallest id in the connected
    component, and that vector is marked `kept`. Exact duplicates are searched once and always link to each other.

    Null, empty and zero vectors have no links, nor do vectors with a null or non-finite element. Vectors of different
    dimensions never link. Rows are deduplicated by id, keeping the greatest vector. A null id has no links and is
    kept. Other columns are ignored, and empty input produces an empty result.
    """
    deduplicated = df.groupBy(F.col(id).cast("bigint").alias("id")).agg(
        F.max(vector).alias("vector")
    )
    vectors = materialize(deduplicated)
    is_valid = F.forall("vector", lambda value: F.abs(value) < math.inf) & F.exists(
        "vector", lambda value: value != 0
    )
    by_vector = vectors.where(is_valid).dropna().groupBy("vector")
    nodes = ScratchTable.write(
        by_vector.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    node_stats, recall = _search(nodes, descent, audit)

    canonical_ids = nodes.rows.where("copies > 1").select(
        "vector", F.col("id").alias("original")
    )
    node = F.when(F.col("id").isNotNull(), F.coalesce("original", "id")).alias("node")
    members = (
        LookupTable.write(canonical_ids, "vector").attach(vectors).select("id", node)
    )
    duplicates = node_stats.where("copies > 1 OR n_links > 0").withColumnRenamed(
        "id", "node"
    )
    component = F.coalesce("component", "id")
    return (
        LookupTable.write(duplicates, "node")
        .attach(members)
        .select(
            F.col("id").alias(id),
            F.coalesce(F.col("n_links") + F.col("copies") - 1, F.lit(0)).alias(
                "n_links"
            ),
            component.alias("component_id"),
            component.eqNullSafe(F.col("id")).alias("kept"),
            F.lit(recall).alias("audited_recall"),
        )
    )


def _search(
    nodes: ScratchTable, descent: NNDescentSettings, audit: RecallAuditSettings
) -> tuple[DataFrame, float | None]:
    graph = NeighborGraph(nodes, descent)
    ground_truth = materialize(
        _exact_link_counts(nodes, descent.threshold, audit.probes)
    )
    for _ in range(audit.max_searches):
        graph.improve()
        node_stats = materialize(_summarize_graph(graph, descent))
        (recall,) = (
            node_stats.join(F.broadcast(ground_truth), "id")
            .agg(F.avg(F.col("n_links") / F.col("true_links")))
            .first()
        )
        if recall is None or recall >= audit.min_recall:
            break
    else:
        _log.warning(
            "The audited recall is only %.3f after %d searches",
            recall,
            audit.max_searches,
        )
    return node_stats, recall


def _summarize_graph(graph: NeighborGraph, descent: NNDescentSettings) -> DataFrame:
    """Return each node's `id`, `copies`, `component` and `n_links` (the total copies of its linked nodes)."""
    links = graph.links()
    components = connected_components(links.union(graph.bridges))
    is_saturated = (F.col("links") >= descent.max_neighbors).alias("crowded")
    flagged = graph.table.rows.select("id", "vector", "copies", is_saturated)
    nodes = with_component(flagged, "id", components)
    exact_links = crowds.find_links(nodes.where("crowded"), descent.threshold)
    counts = _neighbor_link_counts(links, flagged.drop("vector")).union(
        exact_links.counts
    )
    totals = counts.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    nodes = nodes.select("id", "copies", "component")
    if exact_links.bridges is not None:
        merged = LookupTable.write(
            connected_components(exact_links.bridges).toDF("component", "merged"),
            "component",
        )
        nodes = merged.attach(nodes).select(
            "id", "copies", F.coalesce("merged", "component").alias("component")
        )
    return nodes.join(totals, "id", "left").fillna(0, "n_links")


def _neighbor_link_counts(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each link endpoint's `id`, with the other endpoint's `copies` as `n_links`.

    Links between two saturated (`crowded`) nodes are excluded. A hub can appear in any number of neighbor lists, so
    the endpoint lookups split hot keys to handle skew.
    """
    symmetric_links = materialize(links.union(links.select("other", "id")).distinct())
    node_overrides = LookupTable.write(nodes.where("crowded OR copies > 1"), "id")
    endpoints = node_overrides.attach(symmetric_links).select(
        F.col("other").alias("id"),
        F.coalesce("copies", F.lit(1)).alias("n_links"),
        F.col("crowded").alias("other_crowded"),
    )
    return (
        node_overrides.attach(endpoints)
        .where("(crowded AND other_crowded) IS NOT TRUE")
        .select("id", "n_links")
    )


def _exact_link_counts(
    nodes: ScratchTable, threshold: float, num_probes: int
) -> DataFrame:
    """Sample probes and count their links exactly in one scan of all nodes, omitting probes with no links."""
    sample_key = F.xxhash64("id") / 2.0**64 + 0.5
    probes = (
        nodes.rows.where(sample_key * nodes.size <= 2 * num_probes)
        .orderBy(sample_key, "id")
        .limit(num_probes)
        .toArrow()
    )
    counts = map_batches(
        nodes.rows,
        partial(_count_probe_links, probes, threshold),
        "id bigint, n_links bigint",
    )
    return (
        counts.where("n_links > 0")
        .groupBy("id")
        .agg(F.sum("n_links").alias("true_links"))
    )


def _count_probe_links(probes: pa.Table, threshold: float, batches: Batches) -> Batches:
    probe_ids = probes["id"].to_numpy()
    counts = np.zeros(len(probes), np.int64)
    probe_groups = UnitVectors.of(probes["vector"].combine_chunks()).by_dimension()
    probes_by_dimension = {
        matrix.shape[1]: (indexes, matrix) for indexes, matrix in probe_groups
    }
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            block = batch.slice(start, _ROWS_PER_BATCH)
            ids = block["id"].to_numpy()
            copies = block["copies"].to_numpy()
            for rows, vectors in UnitVectors.of(block["vector"]).by_dimension():
                if vectors.shape[1] in probes_by_dimension:
                    indexes, matrix = probes_by_dimension[vectors.shape[1]]
                    linked = (matrix @ vectors.T >= threshold) & (
                        probe_ids[indexes, None] != ids[rows]
                    )
                    counts[indexes] += linked @ copies[rows]
    yield pa.record_batch({"id": probe_ids, "n_links": counts})
