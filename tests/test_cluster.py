"""Tests for shared storage and fault recovery."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit import cluster
from cohortkit.sources import files
from cohortkit.sources.outputs import OutputFolder
from tests.support import with_settings


def test_materialize_writes_to_configured_shared_folder(spark):
    shared_folder = Path(spark.conf.get(cluster.SHARED_FOLDER_SETTING))
    materialized_df = cluster.materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        path.startswith(shared_folder.as_uri()) for path in materialized_df.inputFiles()
    )


def test_checkpoint_writes_to_application_scratch_folder(spark):
    assert cluster.checkpoint(spark.range(5)).count() == 5
    assert list(
        Path(cluster.new_scratch_path(spark, "any")).parent.glob("*/rdd-*/part-*")
    )


@pytest.mark.parametrize("size", [0, 5])
def test_scratch_table_reports_totals_and_deletes_files_on_release(spark, size):
    table = cluster.ScratchTable.write(
        spark.range(size).distinct(), odd=F.count_if(F.col("id") % 2 == 1)
    )
    assert (table.size, table.totals["odd"], table.rows.count()) == (
        size,
        size // 2,
        size,
    )
    paths = table.rows.inputFiles()
    table.release()
    assert paths and not any(files.exists(spark, path) for path in paths)


def test_shared_folder_setting_is_required_on_cluster():
    session = Mock()
    session.conf = {"spark.sql.warehouse.dir": "file:/home/analyst/spark-warehouse"}
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=cluster.SHARED_FOLDER_SETTING):
        cluster.get_shared_folder(session)


def test_write_table_overwrites_all_partitions_and_preserves_sibling_files(
    spark, tmp_path
):
    folder = OutputFolder.at(spark, tmp_path)
    (tmp_path / "notes.txt").write_text("keep")
    with with_settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for size in (3, 1):
            written_df = folder.write_table(
                "rows.parquet",
                spark.range(size).selectExpr("id", "id AS part"),
                ["part"],
            )
    assert (
        written_df.count() == 1
        and folder.has("rows.parquet")
        and (tmp_path / "notes.txt").exists()
    )
    for name in ("", "..", "a/../.."):
        with pytest.raises(ValueError, match="inside its folder"):
            folder.path(name)
