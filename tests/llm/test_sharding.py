"""Tests comparing extendible hash sharding with a reference that splits one bucket at a time."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from cohortkit.llm.sharding import SHARDS_TABLE, ShardDirectory
from tests.llm.support import make_documents_df
from tests.support import get_query_plan


def reference_prefixes(sizes, limit, prefix=""):
    if sum(sizes.values()) <= limit or len(sizes) == 1:
        return dict.fromkeys(sizes, prefix)
    buckets = {"0": {}, "1": {}}
    for id, size in sizes.items():
        buckets[
            f"{xxhash.xxh64_intdigest(id.to_bytes(8, 'little'), 42):064b}"[len(prefix)]
        ][id] = size
    return reference_prefixes(buckets["0"], limit, prefix + "0") | reference_prefixes(
        buckets["1"], limit, prefix + "1"
    )


@pytest.mark.parametrize("limit", [2_000, 10**9])
def test_only_oversized_buckets_split(spark, limit):
    rng = random.Random(0)
    sizes = {id: rng.randrange(100) for id in range(1_000)} | {
        1_000: 2_000,
        1_001: 1_990,
        1_002: 5_000,
    }
    docs_df = make_documents_df(spark, [(id, "x" * size) for id, size in sizes.items()])
    directory = ShardDirectory.build(docs_df, "doc_id", F.octet_length("text"), limit)
    assigned_df = directory.assign(docs_df)
    actual = (
        assigned_df.join(directory.shards.rows, "shard_id")
        .select("doc_id", "prefix")
        .collect()
    )
    assert sorted(actual) == sorted(reference_prefixes(sizes, limit).items())
    assert all(
        shard.n_bytes <= limit or shard.n_rows == 1
        for shard in directory.shards.rows.collect()
    )
    assert "Python" not in get_query_plan(
        assigned_df
    ) and "Arrow" not in get_query_plan(assigned_df)


def test_written_shards_preserve_edge_case_rows(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (3, "é" * 40),
        (None, "no key"),
        (4, "long " * 200_000),
        *[(5, "a copy")] * 50,
    ]
    docs_df = make_documents_df(spark, rows).withColumn("shard_id", F.lit("stale"))
    directory = ShardDirectory.build(docs_df, "doc_id", F.octet_length("text"), 100)
    written_df = directory.write(docs_df, str(tmp_path))
    assert (
        written_df.drop("shard_id").orderBy("doc_id").collect()
        == docs_df.drop("shard_id").orderBy("doc_id").collect()
    )
    shards_df = directory.shards.rows
    assert sorted(
        shards_df.where("oversized").select("n_rows", "n_bytes").collect()
    ) == [(1, 1_000_000), (50, 300)]
    assert sorted(written_df.groupBy("shard_id").count().collect()) == sorted(
        shards_df.select("shard_id", "n_rows").collect()
    )
    assert (
        len(list((tmp_path / SHARDS_TABLE).glob("shard_id=*"))) == directory.shards.size
    )
