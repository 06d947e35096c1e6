"""Versioned tables, stored as numbered Parquet directories to isolate readers from concurrent writes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.sources import files
from cohortkit.sources.outputs import OutputFolder

CHANGES_PER_SNAPSHOT = 16
_VERSION = "_version"


@dataclass(frozen=True)
class VersionedTable:
    """A table that stores each version in full. A version is visible only after its write has committed."""

    folder: OutputFolder
    name: str

    def versions(self) -> Iterator[int]:
        """Return the committed version numbers, newest first."""
        names = files.list_names(self.folder.spark, self.folder.path(self.name))
        numbers = sorted((int(name) for name in names if name.isdigit()), reverse=True)
        return (number for number in numbers if self.folder.has(self._output(number)))

    def latest(self) -> int | None:
        return next(self.versions(), None)

    def read(self, *versions: int) -> DataFrame:
        """Read the given versions, or the latest if none are given."""
        selected_versions = versions or [self.latest()]
        if None in selected_versions:
            raise FileNotFoundError(
                f"Missing table {self.name}: no finished version in {self.folder.root}"
            )
        return self.folder.spark.read.parquet(
            *(self.folder.require(self._output(v)) for v in selected_versions)
        )

    def write(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Write `rows` as `version` (the next version by default) and return the stored rows."""
        if version is None:
            version = next(self.versions(), -1) + 1
        return self.folder.write_table(self._output(version), rows)

    def _output(self, version: int) -> str:
        return f"{self.name}/{version:010d}"


class UpsertTable:
    """A merge-on-read table with one row per key, updated by numbered batches of upserts.

    Each batch writes only its own rows. Changes are compacted into a snapshot every CHANGES_PER_SNAPSHOT batches,
    which bounds the merge cost of a read.
    """

    def __init__(self, folder: OutputFolder, name: str, keys: Sequence[str]):
        self._keys = list(keys)
        self._changes = VersionedTable(folder, f"{name}/changes")
        self._snapshots = VersionedTable(folder, f"{name}/snapshots")

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert one batch. Replaying a batch is idempotent."""
        self._changes.write(
            changes.withColumn(_VERSION, F.lit(batch_id).cast("bigint")), batch_id
        )
        if (batch_id + 1) % CHANGES_PER_SNAPSHOT == 0 and next(
            self._snapshots.versions(), -1
        ) < batch_id:
            self._snapshots.write(self._merged(), batch_id)

    def exists(self) -> bool:
        return self._changes.latest() is not None

    def read(self) -> DataFrame:
        return self._merged().drop(_VERSION)

    def _merged(self) -> DataFrame:
        snapshot_version = next(self._snapshots.versions(), -1)
        change_versions = list(
            takewhile(
                lambda version: version > snapshot_version, self._changes.versions()
            )
        )
        if not change_versions:
            return self._snapshots.read()
        df = self._changes.read(*change_versions)
        if snapshot_version >= 0:
            df = df.unionByName(self._snapshots.read(snapshot_version))
        elif len(change_versions) == 1:
            return df
        latest_row = F.max_by(F.struct(*df.columns), _VERSION).alias("row")
        return df.groupBy(*self._keys).agg(latest_row).select("row.*")
