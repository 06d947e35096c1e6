"""Neighbor graph construction with NN-descent (Dong et al., 2011), tuned to find all pairs above a cosine threshold.

Neighbor lists are initialized from the leaves of random-projection trees. Each round compares every node's neighbors
and reverse neighbors pairwise and inserts the candidates that improve a list. A link is a pair that meets the
threshold. A list filled with links may be missing others, so its capacity doubles. A node with `max_neighbors` links
is saturated: its list accepts no more entries, and `crowds` counts its links exactly instead of listing them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.arrays import Batches, map_batches, lengths_to_offsets, to_list_array
from cohortkit.cluster import ScratchTable
from cohortkit.llm.components import merge_roots
from cohortkit.llm.groups import group_offsets, map_groups
from cohortkit.llm.unit_vectors import UnitVectors

SIGNATURE_BITS = 62
_PAIR_SCHEMA = "id bigint, other bigint, cosine double"


@dataclass(frozen=True)
class NNDescentSettings:
    """NN-descent parameters. `seed_recall` is the target recall of the trees alone for pairs at the threshold."""

    threshold: float = 0.95
    neighbors: int = 6
    max_neighbors: int = 48
    leaf_size: int = 256
    seed_recall: float = 0.98
    max_rounds: int = 12
    # Stop once a round increases the link count by no more than this fraction.
    tolerance: float = 1e-4

    def trees(self, n_nodes: int) -> int:
        """Return the number of trees needed to reach `seed_recall`.

        A random hyperplane separates two vectors with probability proportional to their angle (Charikar, 2002).
        """
        p_same_side = 1 - max(math.acos(self.threshold), 1e-3) / math.pi
        p_same_leaf = p_same_side ** (1 + math.log2(max(1, n_nodes / self.leaf_size)))
        return max(
            1, math.ceil(math.log(1 - self.seed_recall) / math.log(1 - p_same_leaf))
        )


class NeighborGraph:
    """Neighbor lists for `nodes`, a table with a unique `id`, a `vector` and a `copies` count.

    `table` adds `neighbors` (`cosine`, `other` and `fresh`, most similar first), the number of `links` among them,
    and `bar`, the similarity cutoff for new candidates. Each round writes a new table and releases the previous one.
    `bridges` holds links that span every leaf's connected components, even between nodes whose lists are full.
    """

    def __init__(self, nodes: ScratchTable, settings: NNDescentSettings) -> None:
        self._nodes, self._settings = nodes, settings
        self._forests = count()
        self.table: ScratchTable | None = None
        self.bridges = nodes.rows.where(F.lit(False)).select(
            "id", F.col("id").alias("other")
        )

    def improve(self) -> None:
        """Seed candidates from a new forest, then iterate until the link count converges or `max_rounds` is reached."""
        seeds = ScratchTable.write(self._leaf_pairs(next(self._forests)))
        self.bridges = self.bridges.union(
            seeds.rows.where("bridge").select("id", "other")
        )
        self._merge(seeds.rows.drop("bridge"))
        for _ in range(self._settings.max_rounds):
            previous_link_count = self.table.totals["links"]
            self._merge(self._local_joins())
            if self.table.totals["links"] <= previous_link_count * (
                1 + self._settings.tolerance
            ):
                break

    def links(self) -> DataFrame:
        """Return the (`id`, `other`) neighbor pairs that meet the similarity threshold."""
        edges = self.table.rows.where("links > 0").select("id", F.inline("neighbors"))
        return edges.where(F.col("cosine") >= self._settings.threshold).select(
            "id", "other"
        )

    def _leaf_pairs(self, forest: int) -> DataFrame:
        """Generate candidate pairs from the leaves of random-projection trees.

        Each tree sorts nodes by hyperplane signature and splits them into leaves of bounded size, which avoids skew.
        """
        nodes = self._nodes.rows.select("id", "vector")
        trees = self._settings.trees(self._nodes.size)
        hashed = map_batches(
            nodes,
            partial(_compute_signatures, forest, trees),
            f"{nodes.schema.toDDL()}, signs array<bigint>",
        )
        exploded = hashed.select(
            "id", "vector", F.posexplode("signs").alias("tree", "signs")
        )
        sort_keys = ["tree", "dimension", "signs", "id"]
        partitioned = exploded.withColumn(
            "dimension", F.size("vector")
        ).repartitionByRange(*sort_keys)
        nearest = math.ceil(2 * self._settings.neighbors / trees)
        search = partial(_search_leaves, self._settings, nearest)
        return map_batches(
            partitioned.sortWithinPartitions(*sort_keys),
            search,
            f"{_PAIR_SCHEMA}, bridge boolean",
        )

    def _local_joins(self) -> DataFrame:
        """Generate candidate pairs within each node's neighborhood.

        Each vector is shuffled only to its few direct neighbors, rather than to all of its two-hop neighbors.
        """
        edges = self.table.rows.select("id", F.inline("neighbors"))
        reverse_edges = edges.select(
            F.col("other").alias("id"), "cosine", F.col("id").alias("other"), "fresh"
        )
        neighborhoods = self._best(
            edges.unionByName(reverse_edges),
            F.max("fresh"),
            2 * self._settings.max_neighbors,
        )
        active = neighborhoods.withColumn(
            "active", F.max("fresh").over(Window.partitionBy("id"))
        ).where("active")
        known_ids = F.when(F.col("bar") <= 1, F.col("neighbors.other")).alias("known")
        neighbor_data = self.table.rows.select(
            F.col("id").alias("other"), "vector", "bar", known_ids
        )
        joined = active.select("id", "other", "fresh").join(neighbor_data, "other")
        return map_groups(joined, ["id"], _join_neighbors, _PAIR_SCHEMA)

    def _merge(self, candidates: DataFrame) -> None:
        settings, previous = self._settings, self.table
        edges = candidates.withColumn("fresh", F.lit(True))
        if previous:
            existing_edges = previous.rows.select(
                "id", F.inline("neighbors")
            ).withColumn("fresh", F.lit(False))
            edges = edges.unionByName(existing_edges)
        neighbor_lists = (
            self._best(edges, F.min("fresh"), settings.max_neighbors)
            .groupBy("id")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("cosine", "other", "fresh")), asc=False
                ).alias("neighbors"),
                F.count_if(F.col("cosine") >= settings.threshold).alias("links"),
            )
        )
        link_count = F.coalesce("links", F.lit(0))
        doublings = F.greatest(
            F.ceil(F.log2((link_count + 1) / settings.neighbors)), F.lit(0)
        )
        capacity = F.least(
            settings.neighbors * 2**doublings, F.lit(settings.max_neighbors)
        ).cast("int")
        min_cosine = F.coalesce(
            F.try_element_at("neighbors.cosine", capacity), F.lit(-math.inf)
        )
        cutoff = F.when(link_count >= settings.max_neighbors, math.inf).otherwise(
            min_cosine
        )
        columns = {
            "neighbors": F.slice("neighbors", 1, capacity),
            "links": link_count,
            "bar": cutoff,
        }
        merged = self._nodes.rows.join(neighbor_lists, "id", "left").withColumns(
            columns
        )
        self.table = ScratchTable.write(
            merged, links=F.coalesce(F.sum("links"), F.lit(0))
        )
        if previous:
            previous.release()

    @staticmethod
    def _best(edges: DataFrame, fresh_agg: Column, limit: int) -> DataFrame:
        """Deduplicate edges and keep the `limit` most similar per id.

        Both steps reduce map-side first, which limits skew from high-degree nodes.
        """
        distinct = edges.groupBy("id", "other").agg(
            F.max("cosine").alias("cosine"), fresh_agg.alias("fresh")
        )
        rank = F.row_number().over(
            Window.partitionBy("id").orderBy(F.desc("cosine"), F.desc("other"))
        )
        return (
            distinct.withColumn("rank", rank).where(F.col("rank") <= limit).drop("rank")
        )


def _compute_signatures(forest: int, trees: int, batches: Batches) -> Batches:
    for batch in batches:
        signatures = np.empty((batch.num_rows, trees), np.int64)
        for rows, vectors in UnitVectors.of(batch["vector"]).by_dimension():
            for tree in range(trees):
                planes = np.random.default_rng([forest, tree]).normal(
                    size=(vectors.shape[1], SIGNATURE_BITS)
                )
                signatures[rows, tree] = (vectors @ planes > 0) @ (
                    1 << np.arange(SIGNATURE_BITS)
                )
        yield batch.append_column(
            "signs", to_list_array(signatures.ravel(), np.full(batch.num_rows, trees))
        )


def _search_leaves(
    settings: NNDescentSettings, nearest: int, batches: Batches
) -> Batches:
    for batch in batches:
        ids = batch["id"].to_numpy()
        vectors = UnitVectors.of(batch["vector"])
        pairs = []
        for first, last in pairwise(group_offsets(batch, ["tree", "dimension"])):
            offsets = (
                np.linspace(
                    first, last, math.ceil((last - first) / settings.leaf_size) + 1
                )
                .round()
                .astype(int)
            )
            for start, end in pairwise(offsets):
                row, col, *rest = _search_leaf(
                    vectors.matrix(start, end), settings, nearest
                )
                pairs.append((ids[start + row], ids[start + col], *rest))
        yield pa.record_batch(
            list(map(np.concatenate, zip(*pairs, strict=True))),
            ["id", "other", "cosine", "bridge"],
        )


def _search_leaf(
    vectors: np.ndarray, settings: NNDescentSettings, nearest: int
) -> tuple[np.ndarray, ...]:
    """Return each vector's nearest neighbors and up to `max_neighbors` links, plus a spanning forest of all links."""
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, -np.inf)
    adjacency = cosines >= settings.threshold
    n_neighbors = np.minimum(
        np.clip(adjacency.sum(axis=1), nearest, settings.max_neighbors),
        len(vectors) - 1,
    )
    selected = np.zeros_like(adjacency)
    spanning_edges = _spanning_forest(adjacency)
    remaining = cosines.copy()
    rows = np.arange(len(vectors))
    for rank in range(n_neighbors.max()):
        rows = rows[n_neighbors[rows] > rank]
        best = remaining[rows].argmax(axis=1)
        selected[rows, best], remaining[rows, best] = True, -np.inf
    row, col = np.nonzero(selected | spanning_edges)
    return row, col, cosines[row, col], spanning_edges[row, col]


def _spanning_forest(adjacency: np.ndarray) -> np.ndarray:
    """Return a sparse subset of edges that preserves the connected components."""
    forest = np.zeros_like(adjacency)
    roots = np.arange(len(adjacency))
    while (cross_edges := adjacency & (roots[:, None] != roots)).any():
        rows = np.flatnonzero(cross_edges.any(axis=1))
        rows = rows[np.unique(roots[rows], return_index=True)[1]]
        cols = cross_edges[rows].argmax(axis=1)
        forest[rows, cols], roots = True, merge_roots(roots, rows, cols)
    return forest


def _join_neighbors(batch: pa.RecordBatch, offsets: np.ndarray) -> Batches:
    """Yield the pairs in each neighborhood that have a `fresh` endpoint and would improve the first node's list."""
    ids, cutoffs, fresh = (
        batch[name].to_numpy(False) for name in ("other", "bar", "fresh")
    )
    vectors = UnitVectors.of(batch["vector"])
    known_ids = batch["known"].flatten().to_numpy()
    sizes = pc.list_value_length(batch["known"]).fill_null(0).to_numpy()
    known_offsets = lengths_to_offsets(sizes)
    parent_rows = np.repeat(np.arange(len(ids)), sizes)
    pairs = []
    for start, end in pairwise(offsets):
        members = slice(start, end)
        known_slice = slice(known_offsets[start], known_offsets[end])
        matrix = vectors.matrix(start, end)
        cosines = matrix @ matrix.T
        is_candidate = (cosines > cutoffs[members, None]) & (
            fresh[members, None] | fresh[members]
        )
        entry, col = np.nonzero(known_ids[known_slice, None] == ids[members])
        is_candidate[parent_rows[known_slice][entry] - start, col] = False
        np.fill_diagonal(is_candidate, False)
        row, col = np.nonzero(is_candidate)
        pairs.append((ids[start + row], ids[start + col], cosines[row, col]))
    yield pa.record_batch(
        list(map(np.concatenate, zip(*pairs, strict=True))), ["id", "other", "cosine"]
    )
