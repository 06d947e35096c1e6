"""Column expressions for assembling numeric columns into an array or unpivoting them into rows."""

from __future__ import annotations

from collections.abc import Hashable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def assemble_vector(columns: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(f'double(`{name}`)' for name in columns)})")


def posexplode_columns(columns: Sequence[str]) -> Column:
    """Explode `columns` into one (`position`, `value`) row per column."""
    return F.posexplode(assemble_vector(columns)).alias("position", "value")


def item_at(items: Sequence[Hashable], position_col: str = "position") -> Column:
    """Look up an element of a short literal list by the 0-based index in `position_col`."""
    return F.get(F.lit(list(items)), position_col)
