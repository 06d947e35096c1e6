"""Row-level validation rules defined as named SQL predicates. A rule that evaluates to null fails."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def passes_all(rules: Mapping[str, str]) -> Column:
    """Combine the rules with a plain AND to allow predicate pushdown."""
    return F.expr(" AND ".join(f"({rule})" for rule in rules.values()))


def failed_rules(rules: Mapping[str, str]) -> Column:
    """Return the comma-separated names of the rules a row fails, or an empty string if all pass."""
    return matching_condition_names(
        {name: F.expr(f"({rule}) IS NOT TRUE") for name, rule in rules.items()}
    )


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in the given order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
