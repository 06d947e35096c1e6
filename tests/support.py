"""Shared test helpers for loading sample data, running DuckDB queries and comparing results."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from dataclasses import replace
from pathlib import Path
from types import ModuleType

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cohortkit.learning.families import (
    BOOSTING_FAMILY,
    FOREST_FAMILY,
    LOGISTIC_FAMILY,
    NETWORK_FAMILY,
    Family,
)

TOLERANCE = 1e-9


def _make_small_family(
    family: Family, grid: dict[str, tuple], **settings: object
) -> Family:
    baseline = replace(family.baseline, **settings)
    return replace(family, baseline=baseline, searched=baseline, grid=grid, draws=2)


# The four model families with fewer trees, epochs and search candidates, for integration tests.
SMALL_FAMILIES = (
    _make_small_family(
        FOREST_FAMILY,
        {"max_depth": (3, None), "max_features": ("log2",)},
        n_estimators=10,
    ),
    _make_small_family(LOGISTIC_FAMILY, {"c": (0.1, 2.0)}),
    _make_small_family(
        NETWORK_FAMILY,
        {"hidden_layer_sizes": ((16,), (16, 8))},
        learning_rate_init=0.05,
        max_iter=5,
    ),
    _make_small_family(
        BOOSTING_FAMILY,
        {"l2_regularization": (0.0, 2.0)},
        learning_rate=0.3,
        max_depth=2,
        max_iter=4,
    ),
)


def sample_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def pair_jobs_with_sql(
    jobs_module: ModuleType, sql_module: ModuleType
) -> dict[str, tuple[Callable, str]]:
    """Pair each function in `jobs_module` with the SQL constant of the same name in uppercase."""
    return {
        name: (job, getattr(sql_module, name.upper()))
        for name, job in vars(jobs_module).items()
        if callable(job) and hasattr(sql_module, name.upper())
    }


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query with every table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            location = path / "**" / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{location}')"
            )
        return connection.sql(query).to_arrow_table()


def write_table(
    data_dir: Path, name: str, rows: list[dict], part: int | None = None
) -> str:
    """Write table `name`, or one of its part files, using the sample data's schema. Omitted columns are null."""
    schema = pq.read_schema(Path(sample_data_dir("sf0.001")) / f"{name}.parquet")
    path = data_dir / f"{name}.parquet"
    if part is not None:
        path /= f"{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return str(data_dir)


def read_rows(data_dir: str | Path, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing doubles within TOLERANCE."""
    left, right = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _column_types(left) == _column_types(right)
    assert left.num_rows == right.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(left), _sorted_rows(right), strict=True
    ):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def with_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def read_output_text(output_dir: Path) -> str:
    """Return the concatenated text of all part files in a Spark output directory."""
    return "".join(part.read_text() for part in sorted(output_dir.glob("part-*")))


def _column_types(table: pa.Table) -> list[tuple[str, object]]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows with doubles rounded and compared last, so floating-point error cannot misalign them."""
    is_double = [dtype == pa.float64() for _, dtype in _column_types(table)]
    column_order = sorted(range(table.num_columns), key=is_double.__getitem__)
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows, key=lambda row: [_sort_key(row[index]) for index in column_order]
    )


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 7))
    return (
        1,
        [_sort_key(item) for item in value] if isinstance(value, list) else value,
    )


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right
