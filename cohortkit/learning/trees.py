"""Decision tree ensembles represented as flat arrays, held in memory or, if large, in files."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.arrays import (
    Batches,
    gather,
    map_batches,
    lengths_to_offsets,
    to_list_array,
)
from cohortkit.blocks import decode, deserialize_payloads, serialize_payloads
from cohortkit.cluster import new_scratch_path, ship_package
from cohortkit.compact import CompactMatrix, Matrix, locate_features

TREES_TYPE = "array<array<struct<feature int, threshold double, low int, high int, leaf double>>>"
# Each row holds some of the trees in the ensemble `owner`, serialized as a block payload.
PART_SCHEMA = (
    "owner bigint, part bigint, tree_count bigint, node_count bigint, payload binary"
)

# Above this total size, ensembles are neither collected nor broadcast. Tasks read them from files instead.
MAX_BROADCAST_BYTES = 96 << 20
BYTES_PER_NODE = 20

_WALKS_PER_CHUNK = 32_768


class Trees(NamedTuple):
    """Concatenated trees with `sizes` nodes each. The child indices `low` and `high` are relative to the tree's root.

    An internal node routes a row to `low` if its `feature` is at most `value`. A leaf has `low` set to -1 and
    predicts `value`.
    """

    sizes: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def from_arrow(cls, trees: pa.ListArray) -> Trees:
        """Build an ensemble from an Arrow value of TREES_TYPE."""
        nodes = trees.flatten()
        feature, threshold, low, high, leaf = (
            nodes.field(name).fill_null(0).to_numpy()
            for name in ("feature", "threshold", "low", "high", "leaf")
        )
        is_leaf = nodes.field("leaf").is_valid().to_numpy(zero_copy_only=False)
        sizes = np.diff(trees.offsets.to_numpy())
        return cls(
            sizes,
            feature,
            np.where(is_leaf, leaf, threshold),
            np.where(is_leaf, -1, low),
            high,
        )

    def to_arrow(self) -> pa.ListArray:
        is_leaf = self.low < 0
        fields = {
            "feature": pa.array(self.feature.astype(np.int32), mask=is_leaf),
            "threshold": pa.array(self.value, mask=is_leaf),
            "low": pa.array(self.low.astype(np.int32), mask=is_leaf),
            "high": pa.array(self.high.astype(np.int32), mask=is_leaf),
            "leaf": pa.array(self.value, mask=~is_leaf),
        }
        return to_list_array(
            pa.StructArray.from_arrays(list(fields.values()), list(fields)), self.sizes
        )

    @property
    def tree_count(self) -> int:
        return len(self.sizes)

    @property
    def nbytes(self) -> int:
        return len(self.low) * BYTES_PER_NODE

    def output(self, features: Matrix) -> np.ndarray:
        """Return the sum of leaf values for each row, accumulated in tree order."""
        offsets = lengths_to_offsets(self.sizes)
        total = np.zeros(len(features))
        trees_per_chunk = max(1, _WALKS_PER_CHUNK // max(1, len(features)))
        block_sizes = features.sizes if isinstance(features, CompactMatrix) else ()
        matrix = np.ascontiguousarray(
            np.hstack((features.numbers, features.codes)) if block_sizes else features
        )
        for start in range(0, self.tree_count, trees_per_chunk):
            for leaf_values in self._walk(
                matrix, block_sizes, offsets[start : start + trees_per_chunk + 1]
            ):
                total += leaf_values
        return total

    def _walk(
        self, features: np.ndarray, block_sizes: tuple[int, ...], offsets: np.ndarray
    ) -> np.ndarray:
        """Traverse a chunk of consecutive trees and return leaf values (trees x rows). Leaves act as self-loops."""
        span = slice(offsets[0], offsets[-1])
        roots = offsets[:-1] - offsets[0]
        is_internal = self.low[span] >= 0
        value = self.value[span]
        feature = np.where(is_internal, self.feature[span], 0).astype(np.intp)
        if block_sizes:
            feature, code = locate_features(
                feature, features.shape[1] - len(block_sizes), block_sizes
            )
        children = (
            np.stack((self.low[span], self.high[span]), axis=1)
            + roots.repeat(np.diff(offsets))[:, None]
        )
        children = np.where(
            is_internal[:, None], children, np.arange(len(value))[:, None]
        ).ravel()
        flat_features = features.ravel()
        leaf_idx = node = roots.repeat(len(features))
        row_start = np.tile(np.arange(len(features)) * features.shape[1], len(roots))
        active_idx = np.arange(len(node))
        while len(active_idx):
            for _ in range(2):
                flat_idx = gather(feature, node)
                flat_idx += row_start
                feature_value = gather(flat_features, flat_idx)
                if block_sizes:
                    split_code = gather(code, node)
                    feature_value = np.where(
                        split_code > 0, feature_value == split_code, feature_value
                    )
                branch = node + node
                branch += feature_value > gather(value, node)
                node = gather(children, branch)
            is_active = gather(is_internal, node)
            if np.count_nonzero(is_active) < len(node) / 2:
                leaf_idx[active_idx] = node
                remaining = np.flatnonzero(is_active)
                active_idx = active_idx[remaining]
                node = node[remaining]
                row_start = row_start[remaining]
        return gather(value, leaf_idx).reshape(len(roots), len(features))


@dataclass(frozen=True)
class StoredTrees:
    """An ensemble in shared storage, referenced by one Parquet file URI per part."""

    parts: tuple[str, ...]
    tree_count: int

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(*map(unquote, self.parts)).select("part", "payload")

    def output(self, features: Matrix) -> np.ndarray:
        """Like `Trees.output`, but load only one part into memory at a time."""
        total = np.zeros(len(features))
        for uri in self.parts:
            (trees,) = deserialize_payloads(
                pq.ParquetFile(uri.replace("s3a://", "s3://")).read(["payload"])[
                    "payload"
                ]
            )
            total += trees.output(features)
        return total


def describe_parts(blocks: DataFrame) -> DataFrame:
    """Convert (owner, (part, Trees)) blocks to PART_SCHEMA rows, so counts can be read without deserializing trees."""

    def describe_batches(batches: Batches) -> Batches:
        for owner, (part, trees) in decode(batches):
            counts = {"tree_count": [trees.tree_count], "node_count": [len(trees.low)]}
            yield pa.record_batch(
                {
                    "owner": [owner],
                    "part": [part],
                    **counts,
                    "payload": serialize_payloads([trees]),
                }
            )

    return map_batches(blocks, describe_batches, PART_SCHEMA)


def pack_trees(rows: DataFrame) -> DataFrame:
    """Replace the `trees` column (TREES_TYPE) with `tree_count`, `node_count` and a serialized `payload`."""

    @F.arrow_udf("binary")
    def pack(values: pa.Array) -> pa.Array:
        return serialize_payloads(Trees.from_arrow(trees.values) for trees in values)

    ship_package(rows.sparkSession)
    counts = {"tree_count": F.size("trees"), "node_count": F.size(F.flatten("trees"))}
    return rows.withColumns({**counts, "payload": pack("trees")}).drop("trees")


def unpack_trees(rows: DataFrame) -> DataFrame:
    """Replace the `payload` column with the deserialized `trees` (TREES_TYPE)."""

    @F.arrow_udf(TREES_TYPE)
    def unpack(payloads: pa.Array) -> pa.Array:
        parts = [trees.to_arrow() for trees in deserialize_payloads(payloads)]
        return to_list_array(pa.concat_arrays(parts), [len(part) for part in parts])

    ship_package(rows.sparkSession)
    return rows.withColumn("trees", unpack("payload")).drop("payload")


def collect_ensembles(df: DataFrame) -> dict[int | str, Trees | StoredTrees]:
    """Assemble ensembles from PART_SCHEMA rows, collecting them to the driver only if small enough to broadcast."""
    (node_count,) = df.agg(F.zeroifnull(F.sum("node_count"))).first()
    return (
        _fetch_trees(df)
        if node_count * BYTES_PER_NODE <= MAX_BROADCAST_BYTES
        else _store_trees(df)
    )


def _fetch_trees(df: DataFrame) -> dict[int | str, Trees]:
    collected = df.select("owner", "part", "payload").toArrow().sort_by("part")
    parts_by_owner = defaultdict(list)
    for owner, trees in zip(
        collected["owner"].to_pylist(),
        deserialize_payloads(collected["payload"]),
        strict=True,
    ):
        parts_by_owner[owner].append(trees)
    return {
        owner: Trees(*map(np.concatenate, zip(*parts, strict=True)))
        for owner, parts in parts_by_owner.items()
    }


def _store_trees(df: DataFrame) -> dict[int | str, StoredTrees]:
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession, "trees")
    df.select("owner", "part", "tree_count", "payload").write.option(
        "maxRecordsPerFile", 1
    ).parquet(path)
    sorted_paths = F.sort_array(
        F.collect_list(F.struct("part", "_metadata.file_path"))
    )["file_path"]
    manifest_df = (
        spark.read.parquet(path).groupBy("owner").agg(sorted_paths, F.sum("tree_count"))
    )
    return {
        owner: StoredTrees(tuple(parts), count)
        for owner, parts, count in manifest_df.collect()
    }
