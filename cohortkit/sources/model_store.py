"""Save and load models as Parquet rows using the `saved_models` table schema.

Models trained by this package may span several rows, indexed by an extra `part` column, each holding a subset
of the trees. The extra `votes` column holds a forest's tree count, since some trees may be stored in fragments.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortkit.arrays import chunk_indexes_by_size, to_list_array
from cohortkit.learning.models import LAYERS_TYPE, Layers, Model
from cohortkit.learning.trees import (
    TREES_TYPE,
    StoredTrees,
    Trees,
    collect_ensembles,
    pack_trees,
    unpack_trees,
)
from cohortkit.operators.scaling import SCALER_PARAMS_SCHEMA, ScalerParams
from cohortkit.protocol import BASELINE, BOOSTING, FOREST, LOGISTIC, NETWORK, TUNED
from cohortkit.sources import files
from cohortkit.sources.outputs import OutputFolder
from cohortkit.sources.tables import read_table, create_small_df, table_path

DISPLAY_NAMES = {
    FOREST: "Forest",
    LOGISTIC: "Logistic model",
    NETWORK: "Neural network",
    BOOSTING: "Boosted trees",
}
NODES_PER_PART = 100_000
MAX_LAYER_WEIGHTS = 1_000_000

_NAME_PREFIXES = {BASELINE: "r1", TUNED: "r2"}


def model_name(phase: str, family: str) -> str:
    return f"{_NAME_PREFIXES[phase]}_{family}"


def model_output_path(name: str) -> str:
    return f"models/{name}.parquet"


def serialize_model(spark: SparkSession, phase: str, model: Model) -> DataFrame:
    """Serialize a model to a DataFrame with the storage schema."""
    scaling = F.array(*(F.struct(*map(F.lit, params)) for params in model.scales))
    return _serialize_body(spark, model.body).select(
        F.lit(model_name(phase, model.family)).alias("model_name"),
        F.lit(phase).alias("round"),
        F.lit(model.family).alias("model"),
        F.lit(DISPLAY_NAMES[model.family]).alias("display_name"),
        scaling.cast(f"array<struct<{SCALER_PARAMS_SCHEMA}>>").alias("scaling"),
        "layers",
        "trees",
        F.lit(float(model.base_margin)).alias("base_margin"),
        F.col("part").cast("int"),
        F.lit(model.votes).cast("int").alias("votes"),
    )


def save_model(folder: OutputFolder, phase: str, model: Model) -> None:
    """Save a model under `models/`, overwriting any existing model with the same phase and family."""
    folder.write_table(
        model_output_path(model_name(phase, model.family)),
        serialize_model(folder.spark, phase, model),
    )


def read_model_rows(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> DataFrame:
    """Read the named models' rows from the `saved_models` table if `folder` has one, otherwise from `models/`."""
    names = list(names)
    if files.exists(spark, table_path(folder, "saved_models")):
        return read_table(spark, folder, "saved_models").where(
            F.col("model_name").isin(names)
        )
    return _read_saved_rows(OutputFolder(spark, folder), names)


def load_output_models(folder: OutputFolder, names: Iterable[str]) -> dict[str, Model]:
    """Load the named models written by `save_model`, ignoring other data in `folder`. Raise if any is missing."""
    return deserialize_models(_read_saved_rows(folder, names))


def load_models(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, Model]:
    """Load models from a data directory in the order given by `names`. Raise if any is missing."""
    names = list(names)
    models = deserialize_models(read_model_rows(spark, folder, names))
    missing = [name for name in names if name not in models]
    if missing:
        raise FileNotFoundError(
            f"Missing saved models in {folder}: {', '.join(missing)}"
        )
    return {name: models[name] for name in names}


def deserialize_models(rows: DataFrame) -> dict[str, Model]:
    """Deserialize a small DataFrame into models keyed by name, checking sizes before collecting weights or trees."""
    defaults = {"part": F.lit(0), "votes": F.lit(None).cast("int")}
    rows = rows.withColumns(
        {name: value for name, value in defaults.items() if name not in rows.columns}
    )
    layers = F.expr(
        f"if(size(flatten(flatten(layers.weights))) <= {MAX_LAYER_WEIGHTS}, layers, NULL) AS layers"
    )
    headers = (
        rows.where("part = 0")
        .select("model_name", "model", "scaling", "base_margin", "votes", layers)
        .collect()
    )
    oversized = [header.model_name for header in headers if header.layers is None]
    if oversized:
        raise ValueError(
            f"More than {MAX_LAYER_WEIGHTS} weights in {', '.join(oversized)}"
        )
    bodies = {
        header.model_name: Layers.from_records(header.layers)
        for header in headers
        if header.layers
    }
    if len(bodies) < len(headers):
        bodies |= collect_ensembles(
            pack_trees(rows.where("size(trees) > 0")).withColumnRenamed(
                "model_name", "owner"
            )
        )
    return {
        header.model_name: Model(
            header.model,
            bodies[header.model_name],
            header.base_margin,
            [ScalerParams(**params.asDict()) for params in header.scaling],
            votes=header.votes,
        )
        for header in headers
    }


def _read_saved_rows(folder: OutputFolder, names: Iterable[str]) -> DataFrame:
    return folder.spark.read.parquet(
        *(folder.require(model_output_path(name)) for name in names)
    )


def _serialize_body(
    spark: SparkSession, body: Layers | Trees | StoredTrees
) -> DataFrame:
    if isinstance(body, Layers):
        return create_small_df(
            spark,
            [(0, body.to_records(), [])],
            f"part int, layers {LAYERS_TYPE}, trees {TREES_TYPE}",
        )
    if isinstance(body, Trees):
        lengths = [
            len(chunk) for chunk in chunk_indexes_by_size(body.sizes, NODES_PER_PART)
        ]
        arrow_table = pa.table(
            {
                "part": range(len(lengths)),
                "trees": to_list_array(body.to_arrow(), lengths),
            }
        )
        trees_df = spark.createDataFrame(
            arrow_table, StructType.fromDDL(f"part int, trees {TREES_TYPE}")
        )
    else:
        trees_df = unpack_trees(body.table(spark))
    return trees_df.withColumn("layers", F.array().cast(LAYERS_TYPE))
