"""What the comparison jobs return, stated independently in DuckDB SQL. The tests compare the two."""

from cohortkit.plans.evaluation_sql import DELTA_COLUMNS
from cohortkit.protocol import METRICS

_METRIC_LIST = ", ".join(METRICS)
DISTINCT_RESULTS = "(SELECT DISTINCT * REPLACE ({}) FROM model_results)".format(
    ", ".join(
        f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}" for name in METRICS
    )
)


def _field_sql(name: str) -> str:
    return f"nullif(trim(fields[list_position(header, '{name}')], ' '), '')"


def _metric_sql(name: str) -> str:
    number = f"try_cast({_field_sql(name)} AS DOUBLE)"
    is_decimal = f"regexp_full_match({_field_sql(name)}, '[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?')"
    return f"CASE WHEN {is_decimal} AND isfinite({number}) THEN {number} END AS {name}"


_PARSED_REPORTS_CTE = rf"""
WITH expected AS (
    SELECT study_id, file_id, file_name,
           list_position(['random_forest_metrics.csv', 'logistic_regression_metrics.csv', 'mlp_metrics.csv',
                          'hist_gradient_boosting_metrics.csv', 'tuned_model_metrics.csv'], file_name) AS file_order,
           regexp_split_to_array(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '\r?\n') AS lines,
           [trim(name, ' ') FOR name IN string_split(lines[1], ',')] AS header
    FROM metric_files WHERE file_order > 0
), parsed AS (
    SELECT study_id, file_order, file_id, line_number, {_field_sql("model")} AS model, {", ".join(map(_metric_sql, METRICS))},
           CASE WHEN list_contains(header, 'round') THEN {_field_sql("round")}
                WHEN file_order = 5 THEN 'round_2_tuned' ELSE 'round_1' END AS round
    FROM (SELECT *, string_split(line, ',') AS fields
          FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
                FROM expected))
    WHERE line_number > 1 AND line <> '' AND len(fields) = len(header)
)"""
_MISSING_COLUMNS = ", ".join(
    f"CASE WHEN bool_or(list_contains(header, '{name}')) IS NOT TRUE THEN '{name}' END"
    for name in ("model", "test_acc", "test_f1", "test_auc")
)

MODEL_LEADERBOARD = f"""{_PARSED_REPORTS_CTE}
SELECT study_id,
       row_number() OVER (PARTITION BY study_id ORDER BY test_auc DESC NULLS LAST, test_f1 DESC NULLS LAST,
                          file_order, file_id, line_number)::INT AS "position",
       model, {_METRIC_LIST}, round
FROM parsed"""

CHECK_STUDY_REPORTS = f"""{_PARSED_REPORTS_CTE}, common AS (
    SELECT study_id, model FROM parsed WHERE round = 'round_1'
    INTERSECT SELECT study_id, model FROM parsed WHERE round = 'round_2_tuned'
), checked AS (
    SELECT s.study_id, count(file_id)::INT AS files_found,
           (SELECT count(*) FROM parsed p WHERE p.study_id = s.study_id) AS result_rows,
           concat_ws(',', {_MISSING_COLUMNS}) AS missing_columns,
           (SELECT count(model)::INT FROM common c WHERE c.study_id = s.study_id) AS common_models
    FROM (SELECT DISTINCT study_id FROM metric_files) s LEFT JOIN expected e ON e.study_id = s.study_id
    GROUP BY s.study_id
)
SELECT *, CASE WHEN files_found = 0 THEN 'no_files' WHEN missing_columns <> '' THEN 'missing_columns'
               WHEN common_models = 0 THEN 'no_common_model' ELSE 'ready' END AS status
FROM checked"""

BEST_RUN_PER_MODEL = f"""
SELECT study_id, round, model, result_id, {_METRIC_LIST} FROM {DISTINCT_RESULTS}
WHERE model IS NOT NULL AND round IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY study_id, round, model ORDER BY
    test_auc DESC NULLS LAST, test_f1 DESC NULLS LAST, test_acc DESC NULLS LAST, result_id) = 1"""

ROUND_DELTA_REPORT = f"""
WITH best AS ({BEST_RUN_PER_MODEL})
SELECT study_id, model,
       row_number() OVER (PARTITION BY study_id ORDER BY b.test_auc - a.test_auc DESC NULLS LAST, model)::INT
           AS "position",
       {DELTA_COLUMNS}
FROM best a JOIN best b USING (study_id, model) WHERE a.round = 'round_1' AND b.round = 'round_2_tuned'"""

TUNED_RANKING = f"""
SELECT result_id, study_id,
       row_number() OVER (PARTITION BY study_id ORDER BY test_auc DESC NULLS LAST, model NULLS LAST, result_id)::INT
           AS "position",
       model, cv_auc_mean, test_acc, test_f1, test_auc
FROM {DISTINCT_RESULTS} WHERE round = 'round_2_tuned'"""

COMMON_MODELS = """
SELECT study_id, model, row_number() OVER (PARTITION BY study_id ORDER BY model)::INT AS "position"
FROM (SELECT study_id, model FROM model_results WHERE round = 'round_1'
      INTERSECT SELECT study_id, model FROM model_results WHERE round = 'round_2_tuned')
WHERE model IS NOT NULL"""

TUNING_GAIN_SUMMARY = """
SELECT model, count(*) AS studies, count(*) FILTER (WHERE gain > 0) AS improved,
       count(*) FILTER (WHERE gain = 0) AS unchanged, count(*) FILTER (WHERE gain < 0) AS worsened,
       avg(gain) AS mean_gain, median(gain) AS median_gain, min(gain) AS min_gain, max(gain) AS max_gain
FROM (SELECT model, max(test_auc) FILTER (WHERE round = 'round_2_tuned')
                    - max(test_auc) FILTER (WHERE round = 'round_1') AS gain
      FROM model_results WHERE model IS NOT NULL AND isfinite(test_auc) GROUP BY study_id, model)
WHERE gain IS NOT NULL GROUP BY model"""

BEST_CANDIDATE = """
WITH rated AS (
    SELECT DISTINCT trial_id, study_id, model, candidate, params,
           CASE WHEN len(fold_auc) = len([auc FOR auc IN fold_auc IF isfinite(auc)]) THEN list_avg(fold_auc) END
               AS cv_auc_mean
    FROM search_trials
), winners AS (
    SELECT * FROM rated WHERE cv_auc_mean IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY study_id, model
                               ORDER BY round(cv_auc_mean, 9) DESC, candidate, trial_id) = 1
)
SELECT study_id, model, trials, failed_trials, trial_id, candidate, cv_auc_mean, params
FROM (SELECT study_id, model, count(*) AS trials, count(*) - count(cv_auc_mean) AS failed_trials
      FROM rated GROUP BY ALL)
LEFT JOIN winners USING (study_id, model)"""
