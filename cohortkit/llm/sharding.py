"""Size-bounded sharding with extendible hashing (Fagin et al., 1979), using only DataFrame operations.

Rows are bucketed by the leading bits of their key's hash, and a bucket splits on the next bit only if it exceeds the
byte limit. The directory alone is therefore enough to map a key to its shard. When rows are added, each shard is
either retained or split; rows never move to an unrelated shard.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.cluster import ScratchTable
from cohortkit.operators.joins import broadcast_if_small
from cohortkit.sources.outputs import OutputFolder

MAX_SHARD_BYTES = 64 << 20
# Leaves room for the sign bit and a leading sentinel 1 that distinguishes prefixes of different lengths.
HASH_BITS = 62
# Each pass computes bucket sizes this many levels deeper than uniformly distributed data would need.
SPARE_LEVELS = 2

SHARD = "shard_id"
SHARDS_TABLE = "shards.parquet"
DIRECTORY_TABLE = "shard_directory.parquet"


@dataclass(frozen=True)
class ShardDirectory:
    """Shard metadata, one row per shard: `shard_id`, `prefix`, `depth`, `n_rows`, `n_bytes` and `oversized`.

    `prefix` is the shard's `depth` hash bits as a binary string, and `shard_id` is its value with a 1 prepended.
    Rows that share a key, such as duplicates or null-key rows, have the same hash and cannot be split. If they (or
    a single very long text) exceed the limit, they get a dedicated shard flagged `oversized`.
    Null sizes count as zero. Empty buckets are omitted, so an empty table has no shards. The byte limit is
    inclusive. All input columns are preserved, except that an existing `shard_id` column is replaced.
    """

    key: str
    max_bytes: int
    shards: ScratchTable

    @classmethod
    def build(
        cls, df: DataFrame, key: str, size: Column, max_bytes: int = MAX_SHARD_BYTES
    ) -> ShardDirectory:
        """Split buckets until each fits `max_bytes`. `size` is bytes per row; only hashes and sizes are rescanned."""
        if max_bytes < 1:
            raise ValueError("max_bytes must be positive")
        sizes_df = df.select(
            _hash(key).alias("hash"),
            F.coalesce(size.cast("bigint"), F.lit(0)).alias("n_bytes"),
        )
        sizes = ScratchTable.write(sizes_df, n_bytes=F.sum("n_bytes"))
        pending_df = sizes.rows
        largest_bytes = sizes.totals["n_bytes"] or 0
        depth = 0
        shard_dfs = []
        while largest_bytes is not None:
            max_depth = min(
                HASH_BITS,
                depth
                + max(depth, (largest_bytes // max_bytes).bit_length() + SPARE_LEVELS),
            )
            leaves_df = _split_buckets(pending_df, depth, max_depth, max_bytes)
            buckets = ScratchTable.write(
                leaves_df, largest=F.max(F.when(F.col("splits"), F.col("n_bytes")))
            )
            shard_dfs.append(buckets.rows.where("NOT splits"))
            to_split_df = broadcast_if_small(buckets).where("splits").select(SHARD)
            pending_df = sizes.rows.join(
                to_split_df,
                _bucket(F.col("hash"), max_depth) == F.col(SHARD),
                "left_semi",
            )
            largest_bytes = buckets.totals["largest"]
            depth = max_depth
        shards_df = reduce(DataFrame.union, shard_dfs).select(
            SHARD,
            F.substring(F.bin(SHARD), 2, HASH_BITS).alias("prefix"),
            "depth",
            "n_rows",
            "n_bytes",
            (F.col("n_bytes") > max_bytes).alias("oversized"),
        )
        directory = cls(key, max_bytes, ScratchTable.write(shards_df))
        sizes.release()
        return directory

    def assign(self, df: DataFrame) -> DataFrame:
        """Add or replace the `shard_id` column. It is null for rows whose bucket is not in the directory."""
        return self._locate(df).select("row.*", SHARD)

    def write(self, df: DataFrame, output: str | None = None) -> DataFrame:
        """Write `df` as Parquet partitioned by shard, along with the shard directory, and return the stored rows."""
        folder = OutputFolder.at(df.sparkSession, output)
        # Salt oversized shards to spread each write over up to ceil(n_bytes / max_bytes) tasks.
        salt = F.spark_partition_id() % F.greatest(
            F.ceil(F.col("n_bytes") / self.max_bytes), F.lit(1)
        )
        partitioned_df = (
            self._locate(df).withColumn("writer", salt).repartition(SHARD, "writer")
        )
        stored_df = folder.write_table(
            SHARDS_TABLE, partitioned_df.select("row.*", SHARD), [SHARD]
        )
        folder.write_table(DIRECTORY_TABLE, self.shards.rows)
        return stored_df

    def _locate(self, df: DataFrame) -> DataFrame:
        """Join each row to its shard through a directory with roughly as many slots as shards.

        A shallow shard spans several slots. The few deep shards, caused by very large individual rows, share a slot
        to avoid doubling the whole directory.
        """
        global_depth = self.shards.size.bit_length()
        min_hash = F.expr(f"shiftleft({SHARD}, {HASH_BITS} - depth)")
        max_hash = min_hash.bitwiseOR(F.expr(f"~shiftleft(-1L, {HASH_BITS} - depth)"))
        slots_df = broadcast_if_small(self.shards).select(
            SHARD,
            "n_bytes",
            min_hash.alias("first"),
            max_hash.alias("last"),
            F.explode(
                F.sequence(
                    _bucket(min_hash, global_depth), _bucket(max_hash, global_depth)
                )
            ).alias("slot"),
        )
        hashed_df = df.drop(SHARD).select(
            F.struct("*").alias("row"), _hash(self.key).alias("hash")
        )
        in_slot = _bucket(F.col("hash"), global_depth) == F.col("slot")
        return hashed_df.join(
            slots_df,
            in_slot & F.col("hash").between(F.col("first"), F.col("last")),
            "left",
        )


def _hash(key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - HASH_BITS).bitwiseOR(
        F.lit(1 << HASH_BITS)
    )


def _bucket(key_hash: Column, depth: int) -> Column:
    return F.shiftright(key_hash, HASH_BITS - depth)


def _split_buckets(
    df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Split buckets from `min_depth` to `max_depth` and return the leaves. `splits` flags those to split further."""
    aggs = [F.sum("n_rows"), F.sum("n_bytes"), F.min("low"), F.max("high")]
    aggs = [
        agg.alias(name)
        for agg, name in zip(aggs, ("n_rows", "n_bytes", "low", "high"), strict=True)
    ]
    row_stats_df = df.withColumns(
        {"n_rows": F.lit(1), "low": F.col("hash"), "high": F.col("hash")}
    )
    cells_df = row_stats_df.groupBy(
        _bucket(F.col("hash"), max_depth).alias("cell")
    ).agg(*aggs)
    buckets_df = (
        cells_df.withColumn(
            "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
        )
        .groupBy(F.expr(f"shiftright(cell, {max_depth} - depth)").alias(SHARD), "depth")
        .agg(*aggs)
        .withColumn(
            "splits", (F.col("n_bytes") > max_bytes) & (F.col("low") < F.col("high"))
        )
    )
    # Aggregating sibling buckets gives their parent's totals, which determine whether the parent splits.
    siblings_df = buckets_df.groupBy(F.shiftright(SHARD, 1), "depth").agg(
        *aggs,
        F.collect_list(F.struct(SHARD, "n_rows", "n_bytes", "splits")).alias(
            "siblings"
        ),
    )
    parent_splits = (F.col("n_bytes") > max_bytes) & (F.col("low") < F.col("high"))
    nodes_df = siblings_df.where(parent_splits | (F.col("depth") == min_depth)).select(
        "depth", F.inline("siblings")
    )
    return nodes_df.where(~F.col("splits") | (F.col("depth") == max_depth))
