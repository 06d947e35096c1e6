"""Score rows with multiple models in a single scan, without a shuffle.

Models of bounded size are broadcast. Forests grow with their training data, so tasks read large ones from shared
storage one part at a time and score many rows per read.
"""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from cohortkit.arrays import Batches, map_batches, to_list_array
from cohortkit.compact import to_feature_matrix
from cohortkit.functions.vectors import item_at, assemble_vector
from cohortkit.learning.models import Model, apply_scales
from cohortkit.learning.trees import StoredTrees

# Buffer this many bytes of input rows to amortize each read of the stored trees.
TARGET_BATCH_BYTES = 32 << 20

_OUTPUTS = "_outputs"


def score(
    df: DataFrame,
    models: Mapping[Hashable, Model],
    model_col: str = "model",
    raw: Sequence[str] = (),
) -> DataFrame:
    """Return one row per input row and model, with the model key in `model_col`, non-feature columns and `score`.

    Features come from the pre-scaled `features` array or, if given, the `raw` columns, which each model scales itself.
    """
    return score_by_fold(
        df, {key: {None: model} for key, model in models.items()}, model_col, raw
    )


def score_by_fold(
    df: DataFrame,
    models: Mapping[Hashable, Mapping[int | None, Model]],
    model_col: str = "model",
    raw: Sequence[str] = (),
) -> DataFrame:
    """Like `score`, but each key has one model per `fold` value, which scores only the rows in that fold."""
    if raw:
        if not all(
            model.scales for by_fold in models.values() for model in by_fold.values()
        ):
            raise ValueError(
                "Only models that carry their scaling can score raw values"
            )
        df = df.withColumn("features", assemble_vector(raw)).drop(*raw)
    passthrough_cols = [column for column in df.columns if column != "features"]
    broadcast_models = df.sparkSession.sparkContext.broadcast(list(models.values()))
    any_stored = any(
        isinstance(model.body, StoredTrees)
        for by_fold in models.values()
        for model in by_fold.values()
    )

    def score_batches(batches: Batches) -> Batches:
        for batch in _coalesce_batches(batches) if any_stored else batches:
            scores = _scores(batch, broadcast_models.value, raw)
            score_lists = to_list_array(
                scores.ravel(), np.full(len(scores), scores.shape[1])
            )
            yield batch.select(passthrough_cols).append_column(_OUTPUTS, score_lists)

    schema = StructType([df.schema[column] for column in passthrough_cols]).add(
        _OUTPUTS, ArrayType(DoubleType())
    )
    return (
        map_batches(df, score_batches, schema)
        .select(*passthrough_cols, F.posexplode(_OUTPUTS).alias("_slot", "score"))
        .select(
            item_at(list(models), "_slot").alias(model_col), *passthrough_cols, "score"
        )
    )


def _scores(
    batch: pa.RecordBatch,
    models: Sequence[Mapping[int | None, Model]],
    raw: Sequence[str],
) -> np.ndarray:
    features = to_feature_matrix(batch["features"])
    scores = np.zeros((batch.num_rows, len(models)))
    for model_idx, by_fold in enumerate(models):
        for fold, model in by_fold.items():
            row_idx = (
                slice(None)
                if fold is None
                else np.flatnonzero(batch["fold"].to_numpy() == fold)
            )
            inputs = (
                apply_scales(model.scales, raw, features[row_idx])
                if raw
                else features[row_idx]
            )
            scores[row_idx, model_idx] = model.link(model.body.output(inputs))
    return scores


def _coalesce_batches(batches: Batches) -> Batches:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= TARGET_BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)
