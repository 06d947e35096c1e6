"""Near-duplicate detection with SimHash (Charikar, 2002) and pigeonhole blocking (Manku et al., 2007).

Two fingerprints within Hamming distance d match on at least one of any d + 1 disjoint bit blocks. Fingerprints are
therefore bucketed by block, and distances are only checked within a bucket. A bucket too large for one task, due to
a large corpus or a large near-duplicate group, is split the same way on the bits that still vary within it.
No matches are lost, and each bucket emits a spanning forest rather than all matching pairs.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.arrays import Batches
from cohortkit.cluster import ScratchTable, materialize
from cohortkit.llm.components import connected_components, merge_roots, with_roots
from cohortkit.llm.groups import map_groups
from cohortkit.llm.texts import apply_text_udf
from cohortkit.operators.joins import LookupTable, broadcast_if_small

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
MAX_BUCKET_SIZE = 2_048
_SHINGLES_PER_BATCH = 1 << 15
_BUCKET_KEYS = ["mask", "value"]


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bits set in more than half of the XXH64 hashes of the text's word shingles.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. Text shorter than a shingle is treated as
    a single shingle. Null or blank text yields zero.
    """
    return apply_text_udf(partial(_compute_fingerprints, shingle_words), text, "bigint")


def near_duplicate_groups(
    df: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the smallest id in its connected component.

    Texts are never truncated, and tied bits are set to 0. Null and blank texts all have fingerprint zero, so they
    form one group. Duplicate rows are preserved. `component_id` is null only if every id in the group is null.
    Other columns are ignored, and empty input yields empty output.

    `max_bucket` caps the number of fingerprints compared per bucket and does not affect the result.
    """
    hashed_df = materialize(
        df.select(
            F.col(id).alias("id"), fingerprint(text, shingle_words).alias("fingerprint")
        )
    )
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
    )
    components_df = with_roots(
        connected_components(
            find_near_duplicate_edges(
                distinct_df.select("fingerprint"), max_distance, max_bucket
            )
        )
    )
    # Build a lookup with one row per fingerprint, for duplicates only, so the documents are joined just once.
    joined_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    dupes_df = joined_df.where("copies > 1 OR component IS NOT NULL")
    dupes_df = materialize(
        dupes_df.select(
            "fingerprint",
            "id",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    min_ids = LookupTable.write(
        dupes_df.groupBy("component").agg(F.min("id").alias("first_id")), "component"
    )
    result_df = LookupTable.write(
        min_ids.attach(dupes_df).select("fingerprint", "first_id"), "fingerprint"
    ).attach(hashed_df)
    return result_df.select(
        F.col("id").alias(id),
        "fingerprint",
        F.coalesce("first_id", "id").alias("component_id"),
    )


def drop_near_duplicates(
    df: DataFrame, id: str = "doc_id", text: str = "text", **settings: int
) -> DataFrame:
    """Deduplicate `df`, keeping the smallest id in each `near_duplicate_groups` group. Columns are unchanged.

    Retained rows are also deduplicated on id and text. Null ids are treated as equal.
    """
    groups_df = near_duplicate_groups(df, id, text, **settings).toDF(
        "id", "fingerprint", "component_id"
    )
    is_canonical = F.max(F.col("id").eqNullSafe(F.col("component_id"))).alias("stays")
    flagged_df = (
        groups_df.groupBy("id")
        .agg(is_canonical, F.count("*").alias("rows"))
        .where("NOT stays OR rows > 1")
    )
    duplicate_ids = ScratchTable.write(
        flagged_df.drop("rows"), repeated=F.count_if("stays")
    )
    lookup_df = broadcast_if_small(duplicate_ids)
    same_id = df[id].eqNullSafe(lookup_df["id"])
    unique_df = df.join(lookup_df, same_id, "left_anti")
    if not duplicate_ids.totals["repeated"]:
        return unique_df
    return unique_df.union(
        df.join(lookup_df, same_id & lookup_df["stays"], "left_semi").dropDuplicates(
            [id, text]
        )
    )


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return edges connecting exactly the distinct fingerprints transitively linked by pairs within `max_distance`.

    `fingerprints_df` is scanned several times, so it should be materialized.
    """
    if not 0 <= max_distance < max_bucket.bit_length():
        raise ValueError(
            "max_distance must not be negative, and max_bucket must be at least 2 ** max_distance"
        )
    n_blocks = max_distance + 1
    masks = np.array(
        [
            sum(1 << bit for bit in range(block, BITS, n_blocks))
            for block in range(n_blocks)
        ],
        np.uint64,
    )
    masked_df = fingerprints_df.withColumn(
        "mask", F.explode(F.lit(masks.view(np.int64)))
    )
    small_bucket_dfs = []
    while True:
        bucketed_df = masked_df.withColumn(
            "value", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        varying_bits = (
            F.bit_or("fingerprint")
            .bitwiseXOR(F.bit_and("fingerprint"))
            .alias("varying")
        )
        stats_df = bucketed_df.groupBy(*_BUCKET_KEYS).agg(
            F.count("*").alias("size"), varying_bits
        )
        oversized = ScratchTable.write(
            stats_df.where(F.col("size") > max_bucket).select(
                *_BUCKET_KEYS, _refine_masks(n_blocks)
            )
        )
        if not oversized.size:
            candidates_df = reduce(DataFrame.unionByName, small_bucket_dfs, bucketed_df)
            return map_groups(
                candidates_df,
                _BUCKET_KEYS,
                partial(_verify_candidate_pairs, max_distance),
                "first bigint, second bigint",
            )
        joined_df = bucketed_df.join(
            broadcast_if_small(oversized), _BUCKET_KEYS, "left"
        )
        small_bucket_dfs.append(joined_df.where("finer IS NULL").drop("finer"))
        # Overlapping buckets can produce the same sub-bucket; deduplicate so it is verified only once.
        masked_df = materialize(
            joined_df.select("fingerprint", F.explode("finer").alias("mask")).distinct()
        )


def _refine_masks(n_blocks: int) -> Column:
    """Build `n_blocks` masks, each covering all constant bits plus an equal share of the `varying` bits."""
    block_sql = f"bit_count(varying & ~shiftleft(-1L, bit)) % {n_blocks}"
    mask_sql = f"reduce(sequence(0, {BITS - 1}), ~varying, (bits, bit) -> bits | shiftleft(bigint({block_sql} = block), bit))"
    return F.expr(f"transform(sequence(0, {n_blocks - 1}), block -> {mask_sql})").alias(
        "finer"
    )


def _verify_candidate_pairs(
    max_distance: int, batch: pa.RecordBatch, offsets: np.ndarray
) -> Batches:
    """Compare all pairs in each bucket, one row offset at a time, and yield a spanning forest of the matches."""
    fingerprints = batch["fingerprint"].to_numpy()
    bits = fingerprints.view(np.uint64)
    roots = np.arange(len(bits))
    n_following = np.repeat(offsets[1:], np.diff(offsets)) - roots - 1
    order = np.argsort(-n_following, kind="stable")
    ordered_bits = bits[order]
    for step, count in enumerate(
        len(bits) - np.cumsum(np.bincount(n_following))[:-1], 1
    ):
        rows = order[:count]
        matches = rows[
            np.bitwise_count(ordered_bits[:count] ^ bits[step:].take(rows))
            <= max_distance
        ]
        roots = merge_roots(roots, matches, matches + step)
    has_parent = roots != np.arange(len(bits))
    yield pa.record_batch(
        {"first": fingerprints[has_parent], "second": fingerprints[roots[has_parent]]}
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    bit_vectors = [
        _majority_bits(text, shingle_words)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return pa.array(np.packbits(bit_vectors).view(np.int64))


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > len(hashes)
