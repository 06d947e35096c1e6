"""Equi-joins for large tables with potentially skewed join keys."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cohortkit.cluster import ScratchTable

MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 32 << 20
HOT_KEY_ROWS = 50_000
MAX_HOT_KEYS = 2_000
MAX_SALTS = 4_096
PROBE_FRACTION = 0.01

_SALT = "_salt"


def broadcast_if_small(table: ScratchTable) -> DataFrame:
    """Return the table's rows, with a broadcast hint if the row count is small. Assumes a narrow numeric table."""
    return F.broadcast(table.rows) if table.size <= MAX_BROADCAST_ROWS else table.rows


@dataclass(frozen=True)
class LookupTable:
    """A materialized table with few rows per `key`, columns of any type, and a byte size estimated on write."""

    rows: DataFrame
    key: str
    n_bytes: int

    @classmethod
    def write(cls, df: DataFrame, key: str) -> LookupTable:
        scratch_table = ScratchTable.write(df, n_bytes=F.sum(_estimate_row_bytes(df)))
        return cls(scratch_table.rows, key, scratch_table.totals["n_bytes"] or 0)

    def attach(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join `rows` to this table, using a broadcast join if it is small and the skew-aware `lookup_join` if not."""
        if self.n_bytes <= MAX_BROADCAST_BYTES:
            return rows.join(F.broadcast(self.rows), self.key, how)
        return lookup_join(rows, self.rows, self.key, how)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    partitions: int | None = None,
) -> DataFrame:
    """Join `rows` to `lookup_df`, which has few rows per `key`. Supports inner, left, semi and anti joins.

    Adaptive query execution cannot split a skewed join whose other side is an aggregate, as lookup tables
    usually are. Instead, hot keys (including null) are detected by sampling and salted in proportion to
    their row counts. Only the `lookup_df` rows for those keys are replicated.

    If `partitions` is set, the join uses that many partitions regardless of the input size in bytes.
    """

    def join(left: DataFrame, right: DataFrame, join_keys: list[str]) -> DataFrame:
        if partitions:
            left = left.repartition(partitions, *join_keys)
            right = right.repartition(partitions, *join_keys)
        return left.join(right, join_keys, how)

    key_hash = F.xxhash64(key)
    hot_keys = (
        rows.select(key_hash.alias("fingerprint"))
        .sample(PROBE_FRACTION, seed=0)
        .groupBy("fingerprint")
        .agg((F.count("*") / PROBE_FRACTION).alias("size"))
        .where(F.col("size") > HOT_KEY_ROWS)
        .orderBy(F.desc("size"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    if not hot_keys:
        return join(rows, lookup_df, [key])
    salt_counts = {
        row.fingerprint: min(MAX_SALTS, math.ceil(row.size / HOT_KEY_ROWS))
        for row in hot_keys
    }
    salt_count_map = F.expr(
        f"map({', '.join(f'{hot_hash}L, {count}' for hot_hash, count in salt_counts.items())})"
    )
    is_hot = key_hash.isin(list(salt_counts))
    # Include the partition id to spread exact duplicates, which would otherwise all hash to the same salt.
    salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *rows.columns), salt_count_map[key_hash]
    )
    all_salts = F.sequence(
        F.lit(0), F.when(is_hot, salt_count_map[key_hash] - 1).otherwise(0)
    )
    salted_df = rows.withColumn(_SALT, F.when(is_hot, salt.cast("int")).otherwise(0))
    return join(
        salted_df, lookup_df.withColumn(_SALT, F.explode(all_salts)), [key, _SALT]
    ).drop(_SALT)


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate row size as eight bytes per column plus the byte length of each non-numeric value as a string."""
    non_numeric_cols = [
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    ]
    lengths = (
        F.zeroifnull(F.octet_length(F.col(name).cast("string")))
        for name in non_numeric_cols
    )
    return sum(lengths, F.lit(8 * len(df.columns)).cast("bigint"))
