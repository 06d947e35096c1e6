"""Shared test fixtures: a Spark session and three data directories."""

from __future__ import annotations

import pytest

from cohortkit.session import build_session
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import sample_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Planning and compilation dominate the runtime of thousands of tiny queries. These settings halve it.
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
    }
    # The second value (maxFailures) allows one retry per task, so failed tasks are retried as on a cluster.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory of the smallest sample dataset."""
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """Return a directory of small edge-case tables with nulls, duplicates, ties and malformed text."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return a directory of empty tables with the same schemas."""
    return write_empty_tables(tmp_path_factory.mktemp("empty"))
