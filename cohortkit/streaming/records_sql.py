"""Independent DuckDB reference queries that the tests compare with the final output of the record streams."""

from cohortkit.plans.records_sql import (
    HAS_INVALID_PRESSURE,
    DERIVED_FEATURE_COLUMNS,
    INGEST_PATIENT_FILES,
    IS_CLEAN,
    MISSING_VALUE_COUNT,
    VALUE_LIST,
    COLUMNS_NAN_AS_NULL,
)
from cohortkit.protocol import FEATURES

_ONCE = f"(SELECT DISTINCT {COLUMNS_NAN_AS_NULL} FROM screenings)"

STREAM_INGEST_FILES = f"SELECT *, {DERIVED_FEATURE_COLUMNS} FROM ({INGEST_PATIENT_FILES}) WHERE {IS_CLEAN}"

STREAM_CLEAN_FEATURES = f"SELECT screening_id, patient_id, {VALUE_LIST}, {DERIVED_FEATURE_COLUMNS} FROM {_ONCE} WHERE {IS_CLEAN}"

STREAM_DAILY_AUDIT = f"""
SELECT coalesce(examined_at, received_at)::DATE AS exam_date, count(*) AS row_count,
       sum({MISSING_VALUE_COUNT})::BIGINT AS missing_total,
       count(*) FILTER (WHERE cardio = 0) AS target_0, count(*) FILTER (WHERE cardio = 1) AS target_1,
       count(*) FILTER (WHERE {HAS_INVALID_PRESSURE}) AS bad_bp, count(*) FILTER (WHERE {IS_CLEAN} IS NOT TRUE) AS dropped_rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(examined_at) > 86400000000) AS late_rows
FROM {_ONCE} GROUP BY exam_date"""

STREAM_DUPLICATE_AUDIT = f"""
SELECT clinic, count(*) AS row_count, count(*) - count(DISTINCT screening_id) AS duplicate_rows_full,
       count(*) - count(DISTINCT ({VALUE_LIST})) AS duplicate_rows_without_id
FROM (SELECT {COLUMNS_NAN_AS_NULL} FROM screenings) GROUP BY clinic"""

STREAM_SCALER_STATISTICS = f"""
WITH training AS (SELECT *, {DERIVED_FEATURE_COLUMNS} FROM screenings WHERE {IS_CLEAN} AND NOT holdout AND cardio IN (0, 1))
""" + " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, count(x) AS present, count(*) - count(x) AS missing, avg(x) AS mean,
        stddev_pop(x) AS deviation,
        CASE WHEN min(x) < max(x) AND count(DISTINCT cardio) FILTER (WHERE x IS NOT NULL) = 2
             THEN corr(x, cardio) END AS label_correlation
        FROM (SELECT {name}::DOUBLE AS x, cardio FROM training)"""
    for name in FEATURES
)
