"""End-to-end tests for the corpus pipeline, and empty-input tests for every job."""

from __future__ import annotations

import pytest

import corpus_pipeline
from cohortkit.cli import discover_jobs
from cohortkit.llm import queries
from tests.llm.support import make_documents_df
from tests.support import read_rows, sample_data_dir, write_table


def test_pipeline_filters_bad_documents_and_packs_the_rest(spark, tmp_path):
    data_dir = sample_data_dir("sf0.01")
    docs = read_rows(data_dir, "documents")
    labels = read_rows(data_dir, "labels")
    clean_ids = {row["doc_id"] for row in labels if row["quality"] and not row["toxic"]}
    min_id_by_text = {
        row["text"]: row["doc_id"]
        for row in sorted(docs, key=lambda row: -row["doc_id"])
    }
    text = max((row["text"] for row in docs if row["doc_id"] in clean_ids), key=len)
    # Synthetic cases: a toxic text, texts with no detectable language, an exact duplicate and a near duplicate.
    bad_texts = [
        f"{text[:500]} you stupid idiot, you worthless clown",
        None,
        "",
        "12 + 34",
        text,
        f"{text} again",
    ]
    write_table(
        tmp_path,
        "documents",
        docs
        + [
            {"doc_id": 5_000 + i, "text": bad_text}
            for i, bad_text in enumerate(bad_texts)
        ],
    )
    packed_df = corpus_pipeline.run(spark, write_table(tmp_path, "labels", labels))
    packed_ids = {row.doc_id for row in packed_df.select("doc_id").collect()}
    assert packed_ids <= set(min_id_by_text.values())
    assert len(
        clean_ids.intersection(min_id_by_text.values()) - packed_ids
    ) <= 0.01 * len(clean_ids)


def test_every_stage_handles_edge_case_rows(spark):
    data_dir = sample_data_dir("sf0.01")
    clean_ids = {
        row["doc_id"]
        for row in read_rows(data_dir, "labels")
        if row["quality"] and not row["toxic"]
    }
    text_a, text_b, *_ = (
        row["text"]
        for row in read_rows(data_dir, "documents")
        if row["doc_id"] in clean_ids
    )
    docs_df = make_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, text_a),
            (3, text_a),
            (None, text_b),
            (4, "of the " * 200_000),
        ],
    )
    expected = [[None, 1, 2, 3, 3, 4], [None, 3, 3, 4], [None, 1, 3, 4]]
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), expected_ids in zip(filters, expected, strict=True):
        filtered = stage(spark, docs_df, data_dir).orderBy("doc_id").toArrow()
        assert (filtered.column_names, filtered["doc_id"].to_pylist()) == (
            docs_df.columns,
            expected_ids,
        )
    first_chunks = (
        pack(spark, docs_df, data_dir).where("piece = 0").orderBy("doc_id").collect()
    )
    assert [row.doc_id for row in first_chunks] == expected[0]


def test_stages_tolerate_invalid_utf8(spark, sample):
    # The text deliberately contains an invalid UTF-8 byte.
    docs_df = spark.sql("SELECT 1L AS doc_id, string(X'746865FF20616E64') AS text")
    assert (
        corpus_pipeline.pack(
            spark, corpus_pipeline.drop_toxic(spark, docs_df, sample), sample
        ).count()
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [*discover_jobs([queries]).values(), corpus_pipeline.run],
    ids=lambda job: job.__name__,
)
def test_empty_tables_give_empty_results(spark, tmp_path, job):
    for table in ("documents", "labels", "embeddings", "pages"):
        write_table(tmp_path, table, [])
    assert job(spark, str(tmp_path)).collect() == []
