"""Sort keys that can be compared as plain ascending values, alone or inside a struct."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def desc_nulls_last_keys(*columns: str) -> list[Column]:
    """Return keys that sort numeric columns in descending order, nulls last."""
    return [key for name in columns for key in (F.isnull(name), F.negative(name))]


def asc_nulls_last_keys(*columns: str) -> list[Column]:
    """Return keys that sort columns in ascending order, nulls last."""
    return [key for name in columns for key in (F.isnull(name), F.col(name))]


def sort_key(keys: Iterable[Column]) -> Column:
    """Combine `keys` into a struct that sorts lexicographically."""
    return F.struct(*(key.alias(f"key_{index}") for index, key in enumerate(keys)))


def count_at_most(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count the elements <= `value` by binary search in an ascending array of up to `max_length` elements."""
    strides = F.lit([1 << bit for bit in reversed(range(max_length.bit_length()))])

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.try_element_at(sorted_array, count + stride) <= value, count + stride
        ).otherwise(count)

    return F.aggregate(strides, F.lit(0), advance)
