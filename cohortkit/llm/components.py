"""Connected components for distributed graphs and for bounded subgraphs held in memory by a single task."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.cluster import ScratchTable

# Avoid small files: the session's shuffle partitions are sized for the corpus, and the graph is usually far smaller.
MIN_EDGES_PER_FILE = 50_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `component`, identified by the root (the smallest reachable node).

    `edges` has two columns of any orderable type. Direction, duplicates, self-loops and edges with a null endpoint
    are ignored.

    In each iteration, every node takes its smallest neighbour as its parent. The edge to the parent is rewired to
    the grandparent, and every other edge to the parents of its endpoints (Liu and Tarjan, 2019). The edge count
    never grows, and path lengths halve in each iteration. Both sides of each join are materialized, which truncates
    the lineage and lets adaptive query execution split the skewed partitions of high-degree nodes across tasks.
    """
    src, dst = (F.col(name) for name in edges.columns)
    graph = ScratchTable.write(
        edges.where(src != dst).select(*_orient_edge(src, dst)).distinct()
    )
    num_changed = graph.size
    while num_changed:
        files = math.ceil(graph.size / MIN_EDGES_PER_FILE)
        parents = ScratchTable.write(
            graph.rows.groupBy("node")
            .agg(F.min("lower").alias("parent"))
            .coalesce(files)
        )
        rewired = ScratchTable.write(
            _rewire_edges(graph.rows, parents.rows).coalesce(files),
            moving=F.count_if("moved"),
        )
        graph.release()
        parents.release()
        graph = rewired
        num_changed = rewired.totals["moving"]
    return graph.rows.select("node", F.col("lower").alias("component"))


def with_roots(components: DataFrame) -> DataFrame:
    """Add a row for each component's root (its smallest node) to the output of `connected_components`."""
    return components.union(components.select("component", "component").distinct())


def with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add a `component` column to `df`. Roots and isolated nodes use their own node id."""
    joined_df = df.join(
        components.withColumnRenamed("node", node_col), node_col, "left"
    )
    return joined_df.withColumn("component", F.coalesce("component", node_col))


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge the components linked by the (`src`, `dst`) edges and return each node's root (smallest index)."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _rewire_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    lower_parents = parents.toDF("lower", "parent_of_lower")
    joined_df = (
        edges.select("node", "lower")
        .join(parents, "node")
        .join(lower_parents, "lower", "left")
    )
    is_parent_edge = F.col("lower") == F.col("parent")
    src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
    dst = F.coalesce("parent_of_lower", "lower")
    is_changed = (~is_parent_edge | F.col("parent_of_lower").isNotNull()).alias("moved")
    rewired_df = joined_df.where(src != dst).select(*_orient_edge(src, dst), is_changed)
    return rewired_df.groupBy("node", "lower").agg(F.max("moved").alias("moved"))


def _orient_edge(src: Column, dst: Column) -> tuple[Column, Column]:
    return F.greatest(src, dst).alias("node"), F.least(src, dst).alias("lower")
