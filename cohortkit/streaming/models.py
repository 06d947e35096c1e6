"""Streaming jobs for model scoring and online training."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit import protocol
from cohortkit.blocks import Block
from cohortkit.functions.scores import prediction
from cohortkit.learning.logistic import (
    Newton,
    Points,
    linear_model,
    loss_terms,
    minimize,
)
from cohortkit.learning.scoring import score
from cohortkit.learning.settings import LogisticSettings
from cohortkit.learning.shards import Shards
from cohortkit.operators.sampling import TRAIN
from cohortkit.plans.inputs import read_holdout_split
from cohortkit.protocol import BOOSTING, FEATURES, LABEL, MEASURES, TUNED
from cohortkit.sources.model_store import load_models, model_name
from cohortkit.sources.outputs import OutputFolder
from cohortkit.sources.tables import create_small_df
from cohortkit.sources.versions import VersionedTable
from cohortkit.streaming.feeds import deduplicate_stream, read_feed
from cohortkit.streaming.sinks import append_table, run_until_caught_up

# Weak regularization keeps the intercept finite while only one class has been seen.
INTERCEPT_PENALTY = 0.01
_LEAST_SCORE, _GREATEST_SCORE = np.nextafter([0.0, 1.0], 0.5).tolist()


class _BatchShard(NamedTuple):
    features: np.ndarray
    labels: np.ndarray
    keys: np.ndarray


def stream_score_screenings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate plausible screenings and score them with the saved tuned boosting model."""
    models = load_models(spark, data_dir, [model_name(TUNED, BOOSTING)])
    clean = read_feed(spark, data_dir, "screenings").where(protocol.is_plausible())
    deduplicated = deduplicate_stream(
        clean.select("screening_id", "patient_id", *MEASURES), ["screening_id"]
    )
    scored = score(
        protocol.with_derived_features(deduplicated), models, raw=FEATURES
    ).drop("model")
    return append_table(
        scored.select("*", prediction()),
        OutputFolder.at(spark, output),
        "screening_scores",
    )


def stream_train_logistic(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: DataFrame | None = None,
) -> DataFrame:
    """Update a logistic model with each micro-batch of training rows, then score the stored test rows.

    Training rows come from `feed`, which defaults to the `feature_rows` feed.
    """
    outputs = OutputFolder.at(spark, output)
    versions = VersionedTable(outputs, "online_logistic")
    training = (
        read_feed(spark, data_dir, "feature_rows") if feed is None else feed
    ).where(F.col("split") == TRAIN)
    run_until_caught_up(
        training.writeStream.foreachBatch(partial(learn_batch, versions)),
        outputs,
        versions.name,
    )
    model = linear_model(np.array(versions.read().first().coefficients))
    scored = score(read_holdout_split(spark, data_dir), {model.family: model}).drop(
        "model"
    )
    clipped_score = F.least(
        F.greatest("score", F.lit(_LEAST_SCORE)), F.lit(_GREATEST_SCORE)
    )
    return scored.withColumn("score", clipped_score).select("*", prediction())


def learn_batch(versions: VersionedTable, batch: DataFrame, batch_id: int) -> None:
    """Update the model with one batch and save it as version `batch_id`, skipping batches already processed.

    Earlier batches are summarized by the coefficients and the Hessian of their loss, which together form a
    quadratic penalty for the new fit. The result approximates a fit on the full dataset.
    """
    latest = versions.latest()
    if latest is not None and latest >= batch_id:
        return
    num_rows, num_features = batch.agg(F.count("*"), F.max(F.size("features"))).first()
    if not num_rows:
        return
    settings = LogisticSettings()
    prior_mean = np.zeros(num_features + 1)
    penalty = np.diag([1 / settings.c] * num_features + [INTERCEPT_PENALTY])
    if latest is not None:
        prior_mean, penalty = map(np.array, versions.read(latest).first())
    solver = Newton(penalty, prior_mean, settings.max_iter)
    training = batch.withColumns({"labels": F.col(LABEL), "keys": F.xxhash64("row_id")})
    with Shards.of(training, _BatchShard, num_rows, num_features) as shards:
        minimize(shards, {0: solver}, _unweighted_loss_terms)
    state = [(solver.point.tolist(), solver.curvature.tolist())]
    schema = "coefficients array<double>, curvature array<array<double>>"
    versions.write(create_small_df(batch.sparkSession, state, schema), batch_id)


def _unweighted_loss_terms(points: Points, shard: _BatchShard) -> Iterator[Block]:
    for key, coefficients in points.items():
        yield key, loss_terms(shard.features, shard.labels, np.ones(2), coefficients)
