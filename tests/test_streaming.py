"""Test that streaming jobs match the batch results despite out-of-order data and restarts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cohortkit.plans.records_sql import DERIVED_FEATURE_COLUMNS, IS_CLEAN
from cohortkit.sources import versions
from cohortkit.sources.outputs import OutputFolder
from cohortkit.sources.tables import create_small_df
from cohortkit.streaming import (
    feeds,
    models,
    monitoring,
    monitoring_sql,
    records,
    records_sql,
)
from tests.brute_force import (
    fit_logistic,
    logistic_scores,
    pairwise_auc,
    score_saved_model,
)
from tests.odd_tables import VALID_LINE, HEADER, add_saved_models, write_edge_case_files
from tests.support import (
    assert_same_rows,
    pair_jobs_with_sql,
    get_query_plan,
    read_rows,
    run_sql,
    write_table,
)

JOBS = pair_jobs_with_sql(records, records_sql) | pair_jobs_with_sql(
    monitoring, monitoring_sql
)
FEEDS = {
    "stream_ingest_files": "patient_files",
    "stream_run_metrics": "predictions",
    "stream_best_run_upsert": "model_results",
}


def run_with_simulated_crash(spark, job, source_dir, feed, work_dir):
    """Run the job on shuffled rows in two batches, deleting the first batch's commit to simulate a crash."""
    rows = read_rows(source_dir, feed)
    output_dir = work_dir / "output"
    random.Random(0).shuffle(rows)
    job(spark, write_table(work_dir, feed, rows[::2], part=0), output_dir)
    (commits_dir,) = output_dir.glob("_progress/*/commits")
    for commit_file in commits_dir.iterdir():
        commit_file.unlink()
    return job(spark, write_table(work_dir, feed, rows[1::2], part=1), output_dir)


@pytest.mark.parametrize("name", JOBS)
def test_restarted_stream_matches_batch_result(spark, odd, tmp_path, name):
    job, sql = JOBS[name]
    assert_same_rows(
        run_with_simulated_crash(
            spark, job, odd, FEEDS.get(name, "screenings"), tmp_path
        ),
        run_sql(odd, sql),
    )


@pytest.mark.parametrize("name", ["stream_clean_features", "stream_scaler_statistics"])
def test_stream_handles_single_empty_file(spark, empty, name):
    job, sql = JOBS[name]
    assert_same_rows(job(spark, empty), run_sql(empty, sql))


def test_new_files_are_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    (input_dir / "first.csv").write_text(
        f"{HEADER}\n{VALID_LINE}\n{VALID_LINE.replace('170', '17')}"
    )
    assert records.stream_ingest_files(spark, input_dir, output_dir).count() == 1
    (input_dir / "second.csv").write_text(f"{HEADER}\n{VALID_LINE}\n1;2")
    assert records.stream_ingest_files(spark, input_dir, output_dir).count() == 2
    ingested_df = spark.read.parquet(str(output_dir / "ingested_records.parquet"))
    reasons = [
        row.reason for row in ingested_df.where("outcome = 'quarantined'").collect()
    ]
    assert sorted(reasons) == ["implausible: height_range", "wrong_field_count"]


def test_empty_and_hidden_files_are_quarantined_once(spark, tmp_path):
    input_dir = write_edge_case_files(tmp_path / "inbox")
    assert [
        records.stream_ingest_files(spark, input_dir, tmp_path).count()
        for _ in range(2)
    ] == [3, 3]
    quarantined_df = spark.read.parquet(
        str(tmp_path / "ingested_records.parquet")
    ).where("outcome = 'quarantined'")
    expected = [("_draft.csv", "hidden_name"), ("empty.csv", "empty")]
    assert sorted(quarantined_df.select("file_name", "reason").collect()) == expected


def test_stream_deduplication_uses_native_operator(spark, odd):
    plan = get_query_plan(
        feeds.deduplicate_stream(
            feeds.read_feed(spark, odd, "screenings"), ["screening_id"]
        )
    )
    assert "Deduplicate" in plan and "Arrow" not in plan


def test_each_screening_is_scored_once(spark, odd, tmp_path):
    with pytest.raises(FileNotFoundError, match="r2_hist_gradient_boosting"):
        models.stream_score_screenings(spark, tmp_path)
    saved_models = read_rows(add_saved_models(tmp_path), "saved_models")
    model = next(
        model
        for model in saved_models
        if model["model_name"] == "r2_hist_gradient_boosting"
    )
    expected = []
    for row in run_sql(
        odd,
        f"SELECT DISTINCT *, {DERIVED_FEATURE_COLUMNS} FROM screenings WHERE {IS_CLEAN}",
    ).to_pylist():
        pairs = ((row[scale["feature"]], scale) for scale in model["scaling"])
        vector = [
            ((s["fill"] if value is None else value) - s["center"]) / s["spread"]
            for value, s in pairs
        ]
        expected.append((row["screening_id"], score_saved_model(model, vector)))
    scored_df = run_with_simulated_crash(
        spark, models.stream_score_screenings, odd, "screenings", tmp_path
    )
    np.testing.assert_allclose(
        sorted(scored_df.select("screening_id", "score").collect()), sorted(expected)
    )


def test_online_training_is_idempotent_and_approximates_batch_auc(
    spark, sample, tmp_path
):
    rows = sorted(read_rows(sample, "feature_rows"), key=lambda row: row["row_id"])
    is_test = np.array([row["split"] == "test" for row in rows])
    features = np.array([row["features"] for row in rows])
    labels = np.array([row["cardio"] for row in rows])
    scored_df = run_with_simulated_crash(
        spark, models.stream_train_logistic, sample, "feature_rows", tmp_path
    )
    online_scores = scored_df.orderBy("row_id").toPandas().score
    batch_scores = logistic_scores(
        features[is_test], fit_logistic(features[~is_test], labels[~is_test])
    )
    assert (
        pairwise_auc(labels[is_test], online_scores)
        > pairwise_auc(labels[is_test], batch_scores) - 0.01
    )

    model_table = versions.VersionedTable(
        OutputFolder.at(spark, tmp_path / "output"), "online_logistic"
    )
    state_before_replay = model_table.read().toArrow()
    models.learn_batch(
        model_table, spark.read.parquet(f"{sample}/feature_rows.parquet"), 1
    )
    assert list(model_table.versions()) == [1, 0]
    assert model_table.read().toArrow() == state_before_replay


def test_upsert_table_merges_changes_with_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "CHANGES_PER_SNAPSHOT", 2)
    table = versions.UpsertTable(OutputFolder.at(spark, tmp_path), "totals", ["key"])
    expected = {}
    for batch_id, changes in [
        (0, {"a": 1, None: 1}),
        (1, {"a": 2}),
        (1, {"a": 2}),
        (2, {None: 3, "b": 3}),
    ]:
        table.upsert(
            create_small_df(spark, changes.items(), "key string, value int"), batch_id
        )
        expected |= changes
        assert sorted(table.read().collect(), key=str) == sorted(
            expected.items(), key=str
        )
