"""Tests for SimHash near-duplicate groups, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from cohortkit.llm import queries
from cohortkit.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from cohortkit.sources.tables import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    evaluate_column,
    prose,
    reference_connected_components,
    force_skew_join,
    split_words,
)
from tests.support import read_rows


def plain_fingerprint(text, length=4):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + length])
        for i in range(max(len(words) - length + 1, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes, strict=True)
        ),
        2,
    )


def reference_groups(fingerprints, distance=4):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= distance
    ]
    return reference_connected_components(fingerprints, edges)


def test_edge_case_fingerprints_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, "two shingles tie on bits"]
    assert [
        bits % 2**64 for bits in evaluate_column(spark, texts, fingerprint("text"))
    ] == list(map(plain_fingerprint, texts))


def test_sample_corpus_matches_reference(spark, sample):
    fingerprints = {
        row["doc_id"]: plain_fingerprint(row["text"])
        for row in read_rows(sample, "documents")
    }
    expected = [
        (id, f"{fingerprints[id]:016x}", component_id)
        for id, component_id in reference_groups(fingerprints).items()
    ]
    assert sorted(queries.simhash_near_dedup(spark, sample).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("distance", "max_bucket"), [(4, 2048), (4, 40), (1, 4), (0, 2)]
)
def test_splitting_hot_buckets_preserves_connected_components(
    spark, distance, max_bucket
):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(4)]
    for _ in range(600):
        fingerprints.append(
            rng.choice(fingerprints[:60])
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    fingerprints = {bits - 2**63: bits for bits in fingerprints}
    edges = find_near_duplicate_edges(
        create_small_df(spark, zip(fingerprints), "fingerprint bigint"),
        distance,
        max_bucket,
    ).collect()
    assert reference_connected_components(fingerprints, edges) == reference_groups(
        fingerprints, distance
    )


def test_handles_skewed_groups_without_broadcast(spark, monkeypatch):
    force_skew_join(monkeypatch)
    near_dup_text = prose(1, 600)
    exact_dup_text = prose(2)
    texts = {
        id: (f"{near_dup_text} edit {id}", exact_dup_text, prose(id + 2))[id % 3]
        for id in range(300)
    }
    actual_df = near_duplicate_groups(
        make_documents_df(spark, texts.items(), 4)
    ).select("doc_id", "component_id")
    expected = reference_groups(
        {id: plain_fingerprint(text) for id, text in texts.items()}
    )
    assert sorted(actual_df.collect()) == sorted(expected.items())


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    long_text, other_text = prose(1, 3_000), prose(2)
    rows = [
        (5, long_text),
        (3, long_text.upper() + " more"),
        (None, long_text),
        (8, other_text),
        (8, other_text),
        (10, None),
        (9, " "),
    ]
    docs_df = make_documents_df(spark, [*rows, (11, prose(3))])
    groups = (
        near_duplicate_groups(docs_df)
        .select("doc_id", "component_id")
        .orderBy("doc_id")
        .collect()
    )
    assert groups == [
        (None, 3),
        (3, 3),
        (5, 3),
        (8, 8),
        (8, 8),
        (9, 9),
        (10, 9),
        (11, 11),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 8, 9, 11]
