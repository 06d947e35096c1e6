"""Cluster utilities for shared storage, lineage truncation and parallelism."""

from __future__ import annotations

import math
import re
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from importlib import resources
from pathlib import Path
from typing import Any, TypeVar
from urllib.parse import urlsplit

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cohortkit.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
ROWS_PER_TASK = 500_000

_setup_lock = threading.RLock()
_scratch_folders: dict[str, str] = {}
_shipped_contexts = weakref.WeakSet()


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder accessible to all executors.

    Falls back to the application's scratch folder in the warehouse if none is configured.
    """
    return spark.conf.get(SHARED_FOLDER_SETTING, None) or _get_scratch_folder(spark)


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder for results that outlive the application."""
    return files.join(get_shared_folder(spark), _unique_name(purpose))


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for intermediate data, in a temporary folder deleted when the application exits."""
    return files.join(_get_scratch_folder(spark), _unique_name(purpose))


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in shared storage and reload them, so they are computed once and survive executor loss."""
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, "table"))


@dataclass(frozen=True)
class ScratchTable:
    """A materialized DataFrame with a known row count, whose files iterative jobs can delete once superseded."""

    rows: DataFrame
    size: int
    totals: dict[str, Any]
    release: Callable[[], None]

    @classmethod
    def write(cls, rows: DataFrame, **totals: Column) -> ScratchTable:
        """Write `rows`, computing the `totals` aggregates as observed metrics to avoid an extra pass."""
        spark = rows.sparkSession
        observation = Observation()
        path = new_scratch_path(spark, "table")
        aggregates = [
            expr.alias(name) for name, expr in {**totals, "size": F.count("*")}.items()
        ]
        materialized_df = _write_and_reload(
            rows.observe(observation, *aggregates), path
        )
        return cls(
            materialized_df,
            observation.get["size"],
            observation.get,
            lambda: files.delete_directory(spark, path),
        )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows`, preserving partitioning. Faster than `materialize` on small data, slower on large data."""
    configure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def configure_checkpoint_dir(spark: SparkSession) -> None:
    """Set the checkpoint directory to the scratch folder so checkpoints are deleted when the application exits."""
    with _setup_lock:
        folder = _get_scratch_folder(spark)
        if folder.rpartition("/")[2] not in (
            spark.sparkContext.getCheckpointDir() or ""
        ):
            spark.sparkContext.setCheckpointDir(folder)


def task_slots(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def estimate_partitions(spark: SparkSession, rows: int) -> int | None:
    """Return the partition count for sorting or grouping this many rows, or None if they fit in one task.

    Spark sizes tasks by compressed bytes, but narrow rows are many times larger in memory.
    """
    return (
        max(task_slots(spark), math.ceil(rows / ROWS_PER_TASK))
        if rows > ROWS_PER_TASK
        else None
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a stream, or a scan with few partitions, across all task slots before expensive per-row work."""
    num_slots = task_slots(df.sparkSession)
    return (
        df.repartition(num_slots)
        if df.isStreaming or df.rdd.getNumPartitions() <= num_slots
        else df
    )


def run_concurrently(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `work` to a few independent items, one thread each, so their Spark jobs run concurrently."""
    items = list(items)
    if len(items) <= 1:
        return [work(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on Python workers, once per Spark context."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc in _shipped_contexts:
            return
        # Spark serves added files to the executors from this folder and deletes it on shutdown.
        path = Path(SparkFiles.getRootDirectory()) / f"{_unique_name(__package__)}.zip"
        with zipfile.ZipFile(path, "x") as archive:
            _add_sources(archive, resources.files(__package__), __package__)
        sc.addPyFile(str(path))
        _shipped_contexts.add(sc)


def _get_scratch_folder(spark: SparkSession) -> str:
    parent = spark.conf.get(SHARED_FOLDER_SETTING, None) or _get_shared_warehouse(spark)
    with _setup_lock:
        if parent not in _scratch_folders:
            _scratch_folders[parent] = files.create_temp_directory(spark, parent)
        return _scratch_folders[parent]


def _get_shared_warehouse(spark: SparkSession) -> str:
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if urlsplit(warehouse).scheme in ("", "file") and not re.fullmatch(
        r"local(\[.*\])?", spark.sparkContext.master
    ):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return warehouse


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _unique_name(purpose: str) -> str:
    return f"{purpose}-{uuid.uuid4().hex}"


def _add_sources(
    archive: zipfile.ZipFile, folder: resources.abc.Traversable, prefix: str
) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
