"""What the record jobs return, stated independently in DuckDB SQL. The tests compare the two."""

from cohortkit.protocol import (
    CORRELATION_COLUMNS,
    FEATURES,
    MEASURES,
    RECORD_COLUMNS,
    RECORD_VALUES,
)

IS_CLEAN = """(ap_lo > 0 AND ap_lo <= 200 AND ap_lo <= ap_hi AND ap_hi <= 250
    AND height BETWEEN 120 AND 220 AND weight BETWEEN 30 AND 250 AND NOT isnan(weight))"""
HAS_INVALID_PRESSURE = "coalesce(ap_hi < ap_lo OR ap_hi <= 0 OR ap_lo <= 0, false)"
DERIVED_FEATURE_COLUMNS = (
    "age / 365.25::DOUBLE AS age_years, weight / pow(height / 100, 2) AS bmi"
)
COLUMNS_NAN_AS_NULL = (
    "* REPLACE (CASE WHEN NOT isnan(weight) THEN weight END AS weight)"
)
VALUE_LIST = ", ".join(RECORD_VALUES)
MEASURE_LIST = ", ".join(MEASURES)
MISSING_VALUE_COUNT = " + ".join(f"({name} IS NULL)::INT" for name in RECORD_VALUES)


def unpivot_sql(table: str, columns: tuple[str, ...], carried: str = "") -> str:
    """A query with one row (slot, name, value) per cell of numeric columns."""
    return " UNION ALL ".join(
        f"SELECT {carried} {slot} AS slot, '{name}' AS name, {name}::DOUBLE AS value FROM {table}"
        for slot, name in enumerate(columns)
    )


def _audit_metrics_sql(identifier: str) -> str:
    return f"""
        count(*) FILTER (WHERE counted) AS row_count,
        coalesce(sum(({identifier} IS NULL)::INT + {MISSING_VALUE_COUNT}) FILTER (WHERE counted), 0)::BIGINT
            AS missing_total,
        row_count - count(DISTINCT ({identifier}, {VALUE_LIST})) FILTER (WHERE counted) AS duplicate_rows_full,
        row_count - count(DISTINCT ({VALUE_LIST})) FILTER (WHERE counted) AS duplicate_rows_without_id,
        count(*) FILTER (WHERE counted AND cardio = 0) AS target_0,
        count(*) FILTER (WHERE counted AND cardio = 1) AS target_1,
        count(*) FILTER (WHERE counted AND {HAS_INVALID_PRESSURE}) AS bad_bp"""


_FIELDS = ", ".join(
    f"trim(fields[list_position(header, '{name}')], ' ') AS {name}"
    for name in RECORD_COLUMNS
)
_IS_WELL_FORMED = " AND ".join(
    f"regexp_full_match({name}, '|NA|NaN|-?[0-9]{{1,18}}{'([.][0-9]+)?' if name == 'weight' else ''}')"
    for name in RECORD_COLUMNS
)
_TYPED_COLUMNS = ", ".join(
    f"try_cast(nullif({name}, 'NaN') AS {'DOUBLE' if name == 'weight' else 'BIGINT'}) AS {name}"
    for name in RECORD_COLUMNS
)
_VALIDATED_LINES_CTE = rf"""
WITH texts AS (
    SELECT file_id, csv_text, regexp_split_to_array(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '\r?\n') AS lines,
           [trim(name, ' ') FOR name IN string_split(lines[1], ';')] AS header
    FROM patient_files
), headers AS (
    SELECT *, [name FOR name IN {list(RECORD_COLUMNS)} IF len([x FOR x IN header IF x = name]) <> 1] AS lacking,
           CASE WHEN coalesce(csv_text, '') = '' THEN 'empty' WHEN len(lacking) > 0 THEN 'bad_header'
                ELSE 'ok' END AS status
    FROM texts
), split AS (
    SELECT file_id, len(fields) = len(header) AS fits, {_FIELDS}
    FROM (SELECT *, string_split(line, ';') AS fields
          FROM (SELECT file_id, header, unnest(lines[2:]) AS line FROM headers WHERE status = 'ok')
          WHERE line <> '')
), judged AS (
    SELECT *, fits AND id NOT IN ('', 'NA', 'NaN') AND {_IS_WELL_FORMED} AS good FROM split
)"""

INGEST_PATIENT_FILES = (
    f"{_VALIDATED_LINES_CTE} SELECT file_id, {_TYPED_COLUMNS} FROM judged WHERE good"
)

VALIDATE_PATIENT_FILES = f"""{_VALIDATED_LINES_CTE}
SELECT file_id, status, CASE WHEN status = 'bad_header' THEN array_to_string(lacking, ',') END AS bad_columns,
       count(*) FILTER (WHERE good) AS good_lines, count(*) FILTER (WHERE NOT good) AS bad_lines
FROM headers LEFT JOIN judged USING (file_id)
GROUP BY file_id, status, lacking"""

DATA_AUDIT_REPORT = f"""
WITH records AS (SELECT {COLUMNS_NAN_AS_NULL} FROM patients), stages AS (
    SELECT 'raw' AS stage, {_audit_metrics_sql("id")} FROM (SELECT *, true AS counted FROM records)
    UNION ALL
    SELECT 'cleaned', {_audit_metrics_sql("id")} FROM (SELECT *, {IS_CLEAN} AS counted FROM records)
)
SELECT stage, row_count AS "rows", 13::BIGINT AS cols, * EXCLUDE (stage, row_count) FROM stages
UNION ALL BY NAME
SELECT 'drop_summary' AS stage, max(row_count) - min(row_count) AS dropped_rows_after_cleaning FROM stages"""

AUDIT_BY_CLINIC = f"""
WITH records AS (SELECT {COLUMNS_NAN_AS_NULL} FROM screenings)
SELECT clinic, stage, {_audit_metrics_sql("patient_id")}
FROM (SELECT *, 'raw' AS stage, true AS counted FROM records UNION ALL SELECT *, 'cleaned', {IS_CLEAN} FROM records)
GROUP BY clinic, stage"""

CLEAN_PATIENTS = f"SELECT * FROM patients WHERE {IS_CLEAN}"

REJECTED_PATIENTS = f"""
SELECT *, concat_ws(',',
           CASE WHEN (ap_hi >= ap_lo) IS NOT TRUE THEN 'pressure_order' END,
           CASE WHEN (ap_hi BETWEEN 1 AND 250) IS NOT TRUE THEN 'ap_hi_range' END,
           CASE WHEN (ap_lo BETWEEN 1 AND 200) IS NOT TRUE THEN 'ap_lo_range' END,
           CASE WHEN (height BETWEEN 120 AND 220) IS NOT TRUE THEN 'height_range' END,
           CASE WHEN (weight BETWEEN 30 AND 250) IS NOT TRUE THEN 'weight_range' END) AS failed_rules,
       {HAS_INVALID_PRESSURE} AS bad_bp
FROM (SELECT {COLUMNS_NAN_AS_NULL} FROM patients) WHERE {IS_CLEAN} IS NOT TRUE"""

DUPLICATE_RECORD_GROUPS = f"""
SELECT {VALUE_LIST}, count(*) AS row_count, count(DISTINCT id) AS distinct_ids, min(id) AS first_id
FROM (SELECT {COLUMNS_NAN_AS_NULL} FROM patients) GROUP BY ALL HAVING count(*) > 1"""

MISSING_VALUE_PROFILE = f"""
WITH raw AS (SELECT {COLUMNS_NAN_AS_NULL} FROM patients), cleaned AS ({CLEAN_PATIENTS})
""" + " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, '{name}' AS column_name, count({name}) AS present,
        count(*) - count({name}) AS missing, min({name})::DOUBLE AS min_value, max({name})::DOUBLE AS max_value
        FROM {stage}""" for stage in ("raw", "cleaned") for name in RECORD_COLUMNS
)

CLASS_BALANCE = f"""
SELECT cardio, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
FROM ({CLEAN_PATIENTS}) WHERE cardio IS NOT NULL GROUP BY cardio"""

CORRELATION_MATRIX = (
    f"WITH records AS (SELECT *, {DERIVED_FEATURE_COLUMNS} FROM ({CLEAN_PATIENTS})) "
    + " UNION ALL ".join(
        f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_rows,
        CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
        FROM records WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
        for a in CORRELATION_COLUMNS
        for b in CORRELATION_COLUMNS
    )
)

UNPIVOTED_CLEAN_FEATURES = f"WITH records AS (SELECT *, {DERIVED_FEATURE_COLUMNS} FROM ({CLEAN_PATIENTS})) {unpivot_sql('records', FEATURES)}"

UPSERT_PATIENTS = f"""
WITH latest AS (
    SELECT patient_id AS id, {VALUE_LIST}, screening_id FROM screenings
    WHERE {IS_CLEAN} AND patient_id IS NOT NULL AND examined_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY examined_at DESC, screening_id DESC) = 1
)
SELECT {COLUMNS_NAN_AS_NULL}, 'kept' AS action, NULL::BIGINT AS screening_id
FROM patients WHERE id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT id, {VALUE_LIST}, CASE WHEN id IN (SELECT id FROM patients) THEN 'updated' ELSE 'inserted' END, screening_id
FROM latest"""
