"""Bounded sampling of labeled texts for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_LABELS = 1_000
# The hash filter oversamples each label by this factor, and ranking then enforces the exact quota.
OVERSAMPLING_FACTOR = 1.5
_HASH_RANGE = 1 << 52


def stratified_sample(
    examples: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to `max_rows` distinct (`text`, `label`) rows, with an equal quota per label.

    `examples` has `id` and `text` columns, and `labels` has `id` and `label`. Rows are sampled by a hash of their id,
    so the result does not depend on partitioning. Rows with a null in any of these columns are dropped.
    """
    labels = labels.select("id", "label").dropna()
    label_counts = labels.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    if len(label_counts) > min(MAX_LABELS, max_rows):
        raise ValueError(
            f"A sample of {max_rows} rows can hold at most {min(MAX_LABELS, max_rows)} labels"
        )
    quota = max_rows // max(len(label_counts), 1)
    fraction = F.coalesce(
        *(
            F.when(F.col("label") == label, OVERSAMPLING_FACTOR * quota / count)
            for label, count in label_counts
        ),
        F.lit(0),
    )
    uniform_hash = (
        F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(_HASH_RANGE)) / _HASH_RANGE
    )
    sampled_labels = (
        labels.where(uniform_hash < fraction)
        .distinct()
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("label").orderBy(uniform_hash, "id")
            ),
        )
        .where(F.col("rank") <= quota)
    )
    texts = (
        examples.select("id", "text").dropna().join(F.broadcast(sampled_labels), "id")
    )
    return (
        texts.groupBy("id", "label")
        .agg(F.min("text").alias("text"))
        .select("text", "label")
        .distinct()
    )


def excerpt(text_col: str, length: int) -> Column:
    """Return a substring of up to `length` characters, starting at an offset derived from a hash of the text."""
    n_offsets = F.greatest(F.length(text_col) - length, F.lit(0)) + 1
    return F.substring(
        text_col, F.pmod(F.xxhash64(text_col), n_offsets).cast("int") + 1, length
    )
