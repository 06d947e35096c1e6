"""Column expressions for scored rows with a binary `label` and a `score` (the probability of class 1)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECISION_THRESHOLD = 0.5


def is_evaluable() -> Column:
    """Check that `label` is 0 or 1 and `score` is in [0, 1]. A null or NaN in either column fails."""
    return F.expr("label IN (0, 1) AND score >= 0 AND score <= 1")


def predicts_positive() -> Column:
    """Check whether `score` exceeds the decision threshold. A score of exactly 0.5 predicts class 0."""
    return F.col("score") > DECISION_THRESHOLD


def prediction() -> Column:
    return predicts_positive().cast("int").alias("prediction")


def confusion_sums(positives_sql: str, negatives_sql: str) -> list[Column]:
    """Build the `tn`, `fp`, `fn` and `tp` aggregates from SQL for each row's positive and negative counts."""
    cells = {
        "tn": ("<=", negatives_sql),
        "fp": (">", negatives_sql),
        "fn": ("<=", positives_sql),
        "tp": (">", positives_sql),
    }
    return [
        F.expr(
            f"sum(if(score {operator} {DECISION_THRESHOLD}D, {count_sql}, 0)) AS {name}"
        )
        for name, (operator, count_sql) in cells.items()
    ]


def accuracy() -> Column:
    return F.expr("try_divide(tp + tn, tn + fp + fn + tp)")


def f1() -> Column:
    """Compute the F1 score of class 1 from the confusion matrix counts, or 0 if undefined."""
    return F.expr("zeroifnull(try_divide(2 * tp, 2 * tp + fp + fn))")
