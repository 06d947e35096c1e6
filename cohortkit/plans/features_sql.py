"""Independent DuckDB reference queries that the tests compare with the feature jobs' output."""

from cohortkit.plans.records_sql import (
    CLEAN_PATIENTS,
    DERIVED_FEATURE_COLUMNS,
    MEASURE_LIST,
    unpivot_sql,
)
from cohortkit.protocol import MEASURES

_CATEGORICAL = {
    "clinic": "clinic",
    "chest_pain": "chest_pain",
    "fasting": "CASE fasting WHEN true THEN 'True' WHEN false THEN 'False' END",
    "occupation": "occupation",
}
_TRAINING_CATEGORY_VALUES = " UNION ALL ".join(
    f"SELECT {index} AS slot, '{name}' AS name, {expr} AS value FROM training"
    for index, (name, expr) in enumerate(_CATEGORICAL.items())
)
_MODE_IMPUTED_COLUMNS = ", ".join(
    f"""CASE WHEN (SELECT count({name}) FROM training) > 0 THEN coalesce({name},
        (SELECT {name} FROM training WHERE {name} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1))
        END AS {name}""" for name in _CATEGORICAL
)
_FITTED_STATS_CTE = f"""
WITH training AS (SELECT * FROM screenings WHERE NOT holdout),
cells AS (SELECT slot, name, CASE WHEN isfinite(value) THEN value END AS value FROM ({unpivot_sql("training", MEASURES)})),
fills AS (SELECT name, median(value) AS fill FROM cells GROUP BY name HAVING fill IS NOT NULL),
scales AS (
    SELECT slot, name, fill, avg(coalesce(value, fill)) AS center,
           CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(coalesce(value, fill)) END AS spread
    FROM cells JOIN fills USING (name) GROUP BY slot, name, fill
), categories AS (
    SELECT *, (row_number() OVER (ORDER BY slot, value) - 1)::INT AS place
    FROM (SELECT DISTINCT * FROM ({_TRAINING_CATEGORY_VALUES}) WHERE value IS NOT NULL)
), filled AS (SELECT * REPLACE ({_MODE_IMPUTED_COLUMNS}) FROM screenings)"""


def _fitted_stat_sql(name: str, statistic: str) -> str:
    return f"(SELECT {statistic} FROM scales WHERE name = '{name}')"


def _imputed_sql(name: str) -> str:
    median_sql = _fitted_stat_sql(name, "fill")
    return f"CASE WHEN isfinite({name}::DOUBLE) AND {median_sql} IS NOT NULL THEN {name}::DOUBLE ELSE {median_sql} END"


def _scaled_sql(name: str) -> str:
    return f"({_imputed_sql(name)} - {_fitted_stat_sql(name, 'center')}) / {_fitted_stat_sql(name, 'spread')}"


def _category_index_sql(name: str) -> str:
    return f"(SELECT place FROM categories WHERE name = '{name}' AND value = {_CATEGORICAL[name]})"


LABELLED_PATIENTS = f"{CLEAN_PATIENTS} AND cardio IN (0, 1)"

DERIVE_FEATURES = f"SELECT id, {MEASURE_LIST}, {DERIVED_FEATURE_COLUMNS}, cardio::INT AS label FROM ({LABELLED_PATIENTS})"

SPLIT_SUMMARY = f"""
WITH sizes AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE cardio = 1) AS ones, n - (n + 4) // 5 AS train,
           greatest(n, 1) AS whole,
           train * ones // whole + (train * ones % whole > train * (n - ones) % whole)::INT AS train_ones
    FROM ({LABELLED_PATIENTS})
)
SELECT 'train' AS split, train AS "rows", train_ones / nullif(train, 0) AS positive_rate FROM sizes
UNION ALL SELECT 'test', n - train, (ones - train_ones) / nullif(n - train, 0) FROM sizes"""

BALANCED_CLASS_WEIGHTS = """
SELECT row_id, cardio, count(*) OVER () / (2 * count(*) OVER (PARTITION BY cardio)) AS class_weight
FROM feature_rows WHERE split = 'train'"""

FEATURE_STORE_ROUND_TRIP = "SELECT row_id, split, cardio, {} FROM feature_rows".format(
    ", ".join(
        f"features[{index}] AS num__{name}"
        for index, name in enumerate((*MEASURES, "age_years", "bmi"), 1)
    )
)

MEDIAN_IMPUTE = f"""{_FITTED_STATS_CTE}
SELECT screening_id, holdout, {", ".join(f"{_imputed_sql(name)} AS {name}" for name in MEASURES)} FROM screenings"""

STANDARD_SCALE = f"""{_FITTED_STATS_CTE}
SELECT screening_id, holdout, {", ".join(f"{_scaled_sql(name)} AS {name}" for name in MEASURES)} FROM screenings"""

MODE_IMPUTE = f"{_FITTED_STATS_CTE} SELECT screening_id, holdout, clinic, chest_pain, fasting, occupation FROM filled"

ONE_HOT_ENCODE = f"""{_FITTED_STATS_CTE}
SELECT screening_id, {", ".join(f"{_category_index_sql(name)} AS {name}_position" for name in _CATEGORICAL)},
       (SELECT count(*)::INT FROM categories) AS width
FROM filled"""

PREPROCESS_MIXED_COLUMNS = f"""{_FITTED_STATS_CTE}
SELECT screening_id, holdout,
       [x FOR x IN numbers IF x IS NOT NULL] || [list_contains(ones, place)::DOUBLE FOR place IN range(width)]
           AS features
FROM (SELECT screening_id, holdout, [{", ".join(map(_scaled_sql, MEASURES))}] AS numbers,
             [{", ".join(map(_category_index_sql, ("clinic", "chest_pain", "fasting")))}] AS ones,
             (SELECT count(*) FROM categories WHERE name <> 'occupation') AS width
      FROM filled)"""

FITTED_FEATURE_CATALOG = f"""{_FITTED_STATS_CTE}
SELECT (row_number() OVER (ORDER BY slot) - 1)::INT AS "position", 'num__' || name AS feature, fill, center, spread
FROM scales
UNION ALL
SELECT place + (SELECT count(*)::INT FROM scales), 'cat__' || name || '_' || value, NULL, NULL, NULL FROM categories"""
