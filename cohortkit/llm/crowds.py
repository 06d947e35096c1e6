"""Exact link counts within and between large groups of near-duplicate vectors, without materializing the pairs.

A group's core is the set of vectors within half the threshold angle of its centroid. By the triangle inequality,
all core vectors link to each other, so a tight group of any size needs no pairwise comparisons. Only the remaining
boundary vectors (`rim`) are compared with the group, in bounded-size tiles that return counts.

Each group also has a bounding ball around its centroid. Two groups can link only if their balls are within the
threshold angle, and only through members within that angle of the other ball. These candidates use the same tiling.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.arrays import Batches, map_batches, to_list_array, to_matrix
from cohortkit.cluster import ScratchTable, materialize
from cohortkit.llm.groups import map_groups
from cohortkit.llm.unit_vectors import UnitVectors
from cohortkit.operators.joins import LookupTable

BLOCK_ROWS = 1_024
# Tolerance that prevents rounding error from misclassifying a boundary vector as core.
_MARGIN = 1e-9
# Tolerance that prevents rounding error from pruning a link. An angle near zero has half the precision of its cosine.
_ANGLE_MARGIN = 1e-5
_TILE = ["first", "second", "low", "high"]


class ClusterLinks(NamedTuple):
    """Partial link counts and the edges between components.

    `counts` has columns `id` and `n_links`. Summing `n_links` per id gives the total `copies` of its linked members.
    `bridges` has one edge per linked pair of components, or is None if there are no such pairs.
    """

    counts: DataFrame
    bridges: DataFrame | None = None


def find_links(members: DataFrame, threshold: float) -> ClusterLinks:
    """Count all links among `members`, which has columns `id`, `vector`, `copies` and the current `component`."""
    normalized = map_batches(
        members,
        _normalize,
        "id bigint, copies bigint, component bigint, vector array<double>",
    )
    normalized = ScratchTable.write(normalized)
    if not normalized.size:
        return ClusterLinks(
            normalized.rows.select("id", F.col("copies").alias("n_links"))
        )
    centroids = LookupTable.write(_compute_centroids(normalized.rows), "component")
    scored = centroids.attach(normalized.rows, "inner").select(
        *normalized.rows.columns, _cosine_to_center().alias("cosine")
    )
    flagged = scored.withColumn(
        "core", F.col("cosine") > math.cos(math.acos(threshold) / 2) + _MARGIN
    )
    classified = ScratchTable.write(
        flagged,
        rim=F.count_if(~F.col("core")),
        several=F.min("component") < F.max("component"),
    )
    normalized.release()
    intra_counts = _count_intra_group_links(classified, threshold)
    if not classified.totals["several"]:
        return ClusterLinks(intra_counts)

    radii = classified.rows.groupBy("component").agg(
        _angle(F.min("cosine")).alias("radius")
    )
    balls = ScratchTable.write(
        centroids.attach(radii, "inner").withColumnRenamed("component", "other")
    )
    reach = math.acos(threshold) + _ANGLE_MARGIN
    nearby_groups = ScratchTable.write(_find_nearby_groups(balls, reach))
    if not nearby_groups.size:
        return ClusterLinks(intra_counts)
    candidates = LookupTable.write(
        nearby_groups.rows.join(balls.rows, "other"), "component"
    ).attach(classified.rows, "inner")
    candidates = candidates.where(
        _angle(_cosine_to_center()) <= F.col("radius") + reach
    )
    inter_counts = ScratchTable.write(_count_inter_group_links(candidates, threshold))
    bridges = (
        inter_counts.rows.select("first", "second").distinct()
        if inter_counts.size
        else None
    )
    return ClusterLinks(
        intra_counts.union(inter_counts.rows.select("id", "n_links")), bridges
    )


def _compute_centroids(unit_vectors: DataFrame) -> DataFrame:
    """Return each component's unit centroid, or zeros if its vectors cancel out (no links are inferred or pruned)."""
    sums = (
        unit_vectors.select("component", F.posexplode("vector"))
        .groupBy("component", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    centroids = sums.groupBy("component").agg(
        F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias("center"),
        F.sqrt(F.sum(F.col("sum") ** 2)).alias("length"),
    )
    scale = F.when(F.col("length") > _MARGIN, 1 / F.col("length")).otherwise(0.0)
    return centroids.select(
        "component", F.transform("center", lambda value: value * scale).alias("center")
    )


def _cosine_to_center() -> Column:
    return F.reduce(
        F.zip_with("vector", "center", lambda a, b: a * b),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def _angle(cosine: Column) -> Column:
    return F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine)))


def _count_intra_group_links(classified: ScratchTable, threshold: float) -> DataFrame:
    is_core = F.col("core")
    group_stats = classified.rows.groupBy("component").agg(
        F.sum(F.when(is_core, F.col("copies"))).alias("core_copies"),
        F.ceil(F.count_if(is_core) / BLOCK_ROWS).alias("core_blocks"),
        F.ceil(F.count_if(~is_core) / BLOCK_ROWS).alias("rim_blocks"),
    )
    members = LookupTable.write(group_stats, "component").attach(
        classified.rows, "inner"
    )
    core_counts = members.where(is_core).select(
        "id", (F.col("core_copies") - F.col("copies")).alias("n_links")
    )
    return (
        core_counts.union(_count_boundary_links(members, threshold))
        if classified.totals["rim"]
        else core_counts
    )


def _count_boundary_links(members: DataFrame, threshold: float) -> DataFrame:
    """Count links by comparing each boundary block with itself and all later blocks. Core blocks are numbered last."""
    is_core = F.col("core")
    boundary_blocks = F.col("rim_blocks")
    core_blocks = F.col("core_blocks")
    id_hash = F.xxhash64("id")
    block = F.when(is_core, boundary_blocks + F.pmod(id_hash, core_blocks)).otherwise(
        F.pmod(id_hash, boundary_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(is_core, boundary_blocks).otherwise(boundary_blocks + core_blocks) - 1,
    )
    paired = members.where(boundary_blocks > 0).withColumns(
        {"first": F.col("component"), "second": F.col("component")}
    )
    return _count_tile_links(
        _replicate_to_tiles(paired, block, partner_blocks), threshold
    ).select("id", "n_links")


def _find_nearby_groups(balls: ScratchTable, reach: float) -> DataFrame:
    """Return (`component`, `other`) pairs, in both directions, whose bounding balls are at most `reach` apart."""
    num_blocks = F.lit(math.ceil(balls.size / BLOCK_ROWS))
    with_dimension = balls.rows.withColumn("dimension", F.size("center"))
    tiles = _replicate_to_tiles(
        with_dimension,
        F.pmod(F.xxhash64("other"), num_blocks),
        F.sequence(F.lit(0), num_blocks - 1),
    )
    return map_groups(
        tiles,
        ["dimension", "low", "high"],
        partial(_find_nearby_ball_pairs, reach),
        "component long, other long",
    )


def _count_inter_group_links(candidates: DataFrame, threshold: float) -> DataFrame:
    """Count links between every block of group `first` and every block of `second`, whose blocks are numbered last."""
    pair = F.struct(
        F.least("component", "other").alias("first"),
        F.greatest("component", "other").alias("second"),
    )
    paired = materialize(
        candidates.select(pair.alias("pair"), "component", "id", "copies", "vector")
    )
    in_first = F.col("component") == F.col("pair.first")
    first_blocks = F.col("firsts")
    second_blocks = F.col("seconds")
    block_counts = paired.groupBy("pair").agg(
        F.ceil(F.count_if(in_first) / BLOCK_ROWS).alias("firsts"),
        F.ceil(F.count_if(~in_first) / BLOCK_ROWS).alias("seconds"),
    )
    members = LookupTable.write(
        block_counts.where((first_blocks > 0) & (second_blocks > 0)), "pair"
    ).attach(paired, "inner")
    id_hash = F.xxhash64("id")
    block = F.when(in_first, F.pmod(id_hash, first_blocks)).otherwise(
        first_blocks + F.pmod(id_hash, second_blocks)
    )
    partner_blocks = F.when(
        in_first, F.sequence(first_blocks, first_blocks + second_blocks - 1)
    ).otherwise(F.sequence(F.lit(0), first_blocks - 1))
    return _count_tile_links(
        _replicate_to_tiles(members.select("*", "pair.*"), block, partner_blocks),
        threshold,
    )


def _replicate_to_tiles(
    rows: DataFrame, block: Column, partner_blocks: Column
) -> DataFrame:
    """Replicate each row once per partner block, keyed by the tile's ordered block pair (`low`, `high`)."""
    replicated = rows.withColumn("block", block).withColumn(
        "partner", F.explode(partner_blocks)
    )
    return replicated.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )


def _count_tile_links(tiles: DataFrame, threshold: float) -> DataFrame:
    tiles = tiles.select(*_TILE, "block", "id", "copies", "vector")
    schema = "first bigint, second bigint, id bigint, n_links bigint"
    return map_groups(tiles, _TILE, partial(_count_tile_links_batch, threshold), schema)


def _count_tile_links_batch(
    threshold: float, batch: pa.RecordBatch, offsets: np.ndarray
) -> Batches:
    block, low, high, copies = (
        batch[name].to_numpy() for name in ("block", "low", "high", "copies")
    )
    vectors = UnitVectors.of(batch["vector"])
    counts = np.zeros(batch.num_rows, np.int64)
    for start, end in pairwise(offsets):
        left, right = (
            np.flatnonzero(block[start:end] == side[start]) for side in (low, high)
        )
        matrix = vectors.matrix(start, end)
        linked = matrix[left] @ matrix[right].T >= threshold
        if low[start] == high[start]:
            linked = np.triu(linked, 1)
        counts[start + left] += linked @ copies[start + right]
        counts[start + right] += copies[start + left] @ linked
    yield batch.select(["first", "second", "id"]).append_column(
        "n_links", pa.array(counts)
    ).filter(counts > 0)


def _find_nearby_ball_pairs(
    reach: float, batch: pa.RecordBatch, offsets: np.ndarray
) -> Batches:
    block, low, high, group_ids, radii = (
        batch[name].to_numpy() for name in ("block", "low", "high", "other", "radius")
    )
    for start, end in pairwise(offsets):
        left, right = (
            np.flatnonzero(block[start:end] == side[start]) for side in (low, high)
        )
        centroids = to_matrix(batch["center"][start:end])
        angles = np.arccos(np.clip(centroids[left] @ centroids[right].T, -1, 1))
        is_nearby = angles <= radii[start + left, None] + radii[start + right] + reach
        row, column = np.nonzero(
            np.triu(is_nearby, 1) if low[start] == high[start] else is_nearby
        )
        endpoints = group_ids[start + left[row]], group_ids[start + right[column]]
        yield pa.record_batch(
            {
                "component": np.concatenate(endpoints),
                "other": np.concatenate(endpoints[::-1]),
            }
        )


def _normalize(batches: Batches) -> Batches:
    for batch in batches:
        unit_vectors = UnitVectors.of(batch["vector"])
        passthrough = batch.select(["id", "copies", "component"])
        yield passthrough.append_column(
            "vector", to_list_array(unit_vectors.values, np.diff(unit_vectors.offsets))
        )
