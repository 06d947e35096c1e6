"""The study protocol: patient record schema, plausibility rules and derived features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.rules import passes_all

SEED = 42

ID = "id"
LABEL = "cardio"
MEASURES = (
    "age",
    "gender",
    "height",
    "weight",
    "ap_hi",
    "ap_lo",
    "cholesterol",
    "gluc",
    "smoke",
    "alco",
    "active",
)
RECORD_VALUES = (*MEASURES, LABEL)
RECORD_COLUMNS = (ID, *RECORD_VALUES)
RECORD_TYPES = {
    name: "double" if name == "weight" else "bigint" for name in RECORD_COLUMNS
}
FEATURES = (*MEASURES, "age_years", "bmi")
CORRELATION_COLUMNS = (
    "age_years",
    "height",
    "weight",
    "bmi",
    "ap_hi",
    "ap_lo",
    "cholesterol",
    "gluc",
    LABEL,
)

# Plausible value ranges: blood pressure in mmHg, height in cm, weight in kg.
PLAUSIBILITY_RULES = {
    "pressure_order": "ap_hi >= ap_lo",
    "ap_hi_range": "ap_hi > 0 AND ap_hi <= 250",
    "ap_lo_range": "ap_lo > 0 AND ap_lo <= 200",
    "height_range": "height >= 120 AND height <= 220",
    "weight_range": "weight >= 30 AND weight <= 250",
}
DAYS_PER_YEAR = 365.25

# Values of the `model` column.
FOREST = "random_forest"
LOGISTIC = "logistic_regression"
NETWORK = "mlp"
BOOSTING = "hist_gradient_boosting"
FAMILIES = (FOREST, LOGISTIC, NETWORK, BOOSTING)

# Values of the `round` column: a study fits each model family with baseline hyperparameters, then with tuned ones.
BASELINE = "round_1"
TUNED = "round_2_tuned"
PHASES = (BASELINE, TUNED)

CV_METRICS = ("cv_acc_mean", "cv_f1_mean", "cv_auc_mean")
TEST_METRICS = ("test_acc", "test_f1", "test_auc")
METRICS = (*CV_METRICS, *TEST_METRICS)


def is_plausible() -> Column:
    """Return a predicate that is true if a record passes all plausibility rules, and false or null otherwise."""
    return passes_all(PLAUSIBILITY_RULES)


def is_labelled() -> Column:
    return F.col(LABEL).isin(0, 1)


def has_invalid_pressure() -> Column:
    """Flag inverted or non-positive blood pressure. Unlike the plausibility rules, this has no upper bounds."""
    return F.expr("coalesce(ap_hi < ap_lo OR ap_hi <= 0 OR ap_lo <= 0, false)")


def audit_flags() -> dict[str, Column]:
    """Return the predicates counted in every audit, keyed by metric name."""
    return {
        "target_0": F.col(LABEL) == 0,
        "target_1": F.col(LABEL) == 1,
        "bad_bp": has_invalid_pressure(),
    }


def with_derived_features(df: DataFrame) -> DataFrame:
    """Add the age in years and the body-mass index, both unrounded."""
    height_m = F.col("height") / 100.0
    return df.withColumns(
        {
            "age_years": F.col("age") / DAYS_PER_YEAR,
            "bmi": F.try_divide("weight", height_m * height_m),
        }
    )
