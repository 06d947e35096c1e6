"""Streaming table sinks with exactly-once semantics.

Each call processes all available input and then returns the table. Calling it again with the same output
folder resumes from the checkpointed offsets and state, whether the previous run completed or was interrupted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cohortkit.cluster import task_slots
from cohortkit.sources.outputs import OutputFolder
from cohortkit.sources.tables import create_small_df
from cohortkit.sources.versions import UpsertTable

ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_until_caught_up(
    writer: DataStreamWriter, outputs: OutputFolder, name: str
) -> None:
    """Run the streaming query until all available input is processed."""
    with _stream_defaults(outputs.spark):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=outputs.path(f"_progress/{name}")
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_table(
    stream: DataFrame,
    outputs: OutputFolder,
    name: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append each row exactly once to the Parquet table `name`."""
    path = outputs.path(f"{name}.parquet")
    run_until_caught_up(
        stream.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", path),
        outputs,
        name,
    )
    return outputs.spark.read.schema(stream.schema).parquet(path)


def append_or_quarantine(
    stream: DataFrame, outputs: OutputFolder, name: str
) -> DataFrame:
    """Append all rows, routing those with a `reason` to the quarantine partition, and return the accepted rows.

    A single sink commits both partitions atomically, so the feed is read once and they stay consistent.
    """
    outcome = F.when(F.isnull("reason"), "accepted").otherwise("quarantined")
    stored = append_table(
        stream.withColumn("outcome", outcome), outputs, name, ["outcome"]
    )
    return stored.where("outcome = 'accepted'").drop("outcome", "reason")


def upsert_table(
    aggregates: DataFrame, outputs: OutputFolder, name: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregate into the UpsertTable `name`. Each batch writes only the changed rows."""
    table = UpsertTable(outputs, name, keys)
    run_until_caught_up(
        aggregates.writeStream.outputMode("update").foreachBatch(table.upsert),
        outputs,
        name,
    )
    return (
        table.read()
        if table.exists()
        else create_small_df(outputs.spark, [], aggregates.schema.toDDL())
    )


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A streaming query copies them when it starts.

    State never expires in these jobs, so it is stored on disk in RocksDB. Adaptive query execution cannot
    repartition state, so the default is one shuffle partition per task slot.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.shuffle.partitions": str(task_slots(spark)),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
