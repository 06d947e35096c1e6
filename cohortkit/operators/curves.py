"""ROC and precision-recall curves per group of scored rows (`keys`, `label`, `score`)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.sorting import count_at_most
from cohortkit.operators.ordering import RangePartitionedGroups, first_per_group

# Scores within a bin differ by less than 0.001, and a power of two avoids rounding errors when binning.
SCORE_BINS = 1024
# Together these keep the error of a grid point below 0.002 on either axis.
SKETCH_ACCURACY = 2_000
POSITIVE_QUANTILES = 511

_PRECISION = "positives_running / (positives_running + negatives_running)"
_RECALL = "try_divide(positives_running, positives_total)"


def thresholds(scored_df: DataFrame, keys: Sequence[str]) -> RangePartitionedGroups:
    """Return class counts for each group and distinct score, in descending score order.

    `positives` and `negatives` count the rows with that score, their `_running` columns count rows at or
    above it, and their `_total` columns count the whole group. `point_running` is the threshold's rank.
    """
    measures = {
        "positives": F.col("positives"),
        "negatives": F.col("negatives"),
        "point": F.lit(1),
    }
    return RangePartitionedGroups.of(
        _class_counts(scored_df, [*keys, "score"]), keys, [-F.col("score")]
    ).with_totals(measures)


def roc_auc() -> Column:
    """Aggregate `thresholds` into ROC AUC: the fraction of pairs ranked correctly, with ties counting half."""
    concordant_pairs = "sum(negatives * (positives_running - positives / 2))"
    return F.expr(
        f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives))"
    )


def pr_area() -> Column:
    """Aggregate `thresholds` into trapezoidal PR AUC (not average precision), from recall 0 and precision 1."""
    prev_predicted_positives = (
        "positives_running - positives + negatives_running - negatives"
    )
    prev_precision = f"coalesce(try_divide(positives_running - positives, {prev_predicted_positives}), 1)"
    return F.expr(
        f"try_divide(sum(positives * ({_PRECISION} + {prev_precision}) / 2), sum(positives))"
    )


def roc_points(threshold_counts: RangePartitionedGroups) -> DataFrame:
    """Return (`point`, `threshold`, `fpr`, `tpr`) from the origin, dropping evenly spaced collinear points."""
    keep_point = F.expr(
        "point_running = 1 OR NOT (positives <=> positives_next AND negatives <=> negatives_next)"
    )
    points_df = (
        threshold_counts.where(keep_point).with_totals({"kept": F.lit(1)}).result()
    )
    rates = {
        "fpr": ("try_divide(negatives_running, negatives_total)", 0.0),
        "tpr": (_RECALL, 0.0),
    }
    return _with_rates_and_start_point(
        points_df, threshold_counts.keys, "kept_running", rates
    )


def pr_points(threshold_counts: RangePartitionedGroups) -> DataFrame:
    """Return (`point`, `threshold`, `recall`, `precision`) per threshold, starting at recall 0 and precision 1."""
    rates = {"recall": (_RECALL, 0.0), "precision": (_PRECISION, 1.0)}
    return _with_rates_and_start_point(
        threshold_counts.result(), threshold_counts.keys, "point_running", rates
    )


def best_f1_points(threshold_counts: RangePartitionedGroups) -> DataFrame:
    """Return the threshold that maximises F1 for each group with positives. Ties go to the highest threshold."""
    denominator = "positives_running + negatives_running + positives_total"
    f1 = F.expr(f"2 * positives_running / ({denominator})")
    candidates_df = threshold_counts.slice_maxima(
        F.when(F.col("positives_total") > 0, f1)
    ).select(
        *threshold_counts.keys,
        F.col("score").alias("threshold"),
        f1.alias("f1"),
        F.expr(_PRECISION).alias("precision"),
        F.expr(_RECALL).alias("recall"),
        # Unlike doubles, 25 decimal places distinguish any two such ratios for groups of up to a trillion rows.
        F.expr(
            f"CAST(positives_running AS DECIMAL(38, 25)) / CAST({denominator} AS DECIMAL(14))"
        ).alias("exact"),
    )
    return first_per_group(
        candidates_df, threshold_counts.keys, [-F.col("exact"), -F.col("threshold")]
    ).drop("exact")


def bounded_roc_auc(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate ROC AUC with guaranteed bounds, using at most SCORE_BINS + 1 histogram bins per group.

    Pairs in different bins are ranked exactly. Pairs in the same bin count as discordant in `auc_low`,
    concordant in `auc_high` and tied in `auc_estimate`.
    """
    bins_df = _class_counts(
        scored_df.withColumn("bin", F.floor(F.col("score") * SCORE_BINS)),
        [*keys, "bin"],
    )
    higher_bins_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("bin"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def auc_expr(tie_weight: float) -> Column:
        concordant_pairs = F.sum(
            F.col("negatives")
            * (F.col("positives_above") + tie_weight * F.col("positives"))
        )
        return F.try_divide(
            concordant_pairs, F.expr("double(sum(positives)) * sum(negatives)")
        )

    return (
        bins_df.withColumn(
            "positives_above", F.zeroifnull(F.sum("positives").over(higher_bins_window))
        )
        .groupBy(*keys)
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            auc_expr(0.5).alias("auc_estimate"),
            auc_expr(0.0).alias("auc_low"),
            auc_expr(1.0).alias("auc_high"),
        )
    )


def roc_grid(scored_df: DataFrame, keys: Sequence[str], num_steps: int) -> DataFrame:
    """Estimate `tpr` at `num_steps` + 1 evenly spaced `fpr` values, using one quantile sketch per class.

    Groups that lack either class are omitted.
    """
    threshold_levels = [1 - step / num_steps for step in range(num_steps + 1)]
    positive_levels = [
        (index + 0.5) / POSITIVE_QUANTILES for index in range(POSITIVE_QUANTILES)
    ]

    def approx_quantiles(label: int, levels: list[float]) -> Column:
        levels_sql = ", ".join(f"{level!r}D" for level in levels)
        return F.expr(
            f"percentile_approx(if(label = {label}, score, NULL), array({levels_sql}), {SKETCH_ACCURACY})"
        )

    step = F.col("step")
    tpr = F.when(step == num_steps, 1.0).otherwise(F.col("tpr"))
    return (
        scored_df.groupBy(*keys)
        .agg(
            approx_quantiles(0, threshold_levels).alias("cuts"),
            approx_quantiles(1, positive_levels).alias("positive_scores"),
        )
        .where(F.isnotnull("positive_scores"))
        .select(
            *keys,
            F.posexplode(F.transform("cuts", _tpr_at_threshold)).alias("step", "tpr"),
        )
        .select(*keys, step, (step / num_steps).alias("fpr"), tpr.alias("tpr"))
    )


def _tpr_at_threshold(cut: Column) -> Column:
    return (
        1
        - count_at_most(F.col("positive_scores"), cut, POSITIVE_QUANTILES)
        / POSITIVE_QUANTILES
    )


def _class_counts(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return scored_df.groupBy(*keys).agg(
        F.expr("count_if(label = 1) AS positives"),
        F.expr("count_if(label = 0) AS negatives"),
    )


def _with_rates_and_start_point(
    points_df: DataFrame,
    keys: Sequence[str],
    index_col: str,
    rates: Mapping[str, tuple[str, float]],
) -> DataFrame:
    """Compute `rates`, given as name -> (SQL formula, start value), and prepend point 0 to each group."""
    current_point = F.struct(
        F.col(index_col).alias("point"),
        F.col("score").alias("threshold"),
        *(F.expr(formula).alias(name) for name, (formula, _) in rates.items()),
    )
    start_point = F.struct(
        F.lit(0).cast("bigint").alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        *(F.lit(value).alias(name) for name, (_, value) in rates.items()),
    )
    return points_df.select(
        *keys,
        F.inline(
            F.when(
                F.col(index_col) == 1, F.array(start_point, current_point)
            ).otherwise(F.array(current_point))
        ),
    )
