"""Independent DuckDB reference queries that the tests compare with the evaluation jobs' output."""

VALID_PREDICTIONS = "(SELECT * FROM predictions WHERE label IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score))"
DELTA_COLUMNS = ", ".join(
    f"a.{metric} AS round_1_{metric}, b.{metric} AS round_2_{metric}, b.{metric} - a.{metric} AS delta_{metric}"
    for metric in ("test_acc", "test_f1", "test_auc")
)


def metrics_sql(keys: str, relation: str) -> str:
    """Build a subquery of metrics per group, computing ROC AUC from the rank sum of the positives (Mann-Whitney U)."""
    return f"""(
    SELECT {keys}, count(*) AS row_count, sum(label)::BIGINT AS positives, row_count - positives AS negatives,
           count(*) FILTER (WHERE label = 1 AND score > 0.5) AS tp,
           count(*) FILTER (WHERE label = 0 AND score > 0.5) AS fp, positives - tp AS fn, negatives - fp AS tn,
           (tp + tn) / row_count AS accuracy, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
           (sum(label * midrank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY score)
                    + (count(*) OVER (PARTITION BY {keys}, score) - 1) / 2 AS midrank FROM {relation})
    GROUP BY {keys})"""


def thresholds_sql(keys: str, relation: str) -> str:
    """Build a subquery with one row per group and distinct score, including cumulative counts at or above that score."""
    return f"""(
    SELECT {keys}, score AS threshold, ones, zeros, row_number() OVER down AS point,
           sum(ones) OVER down AS tp, sum(zeros) OVER down AS fp,
           sum(ones) OVER (PARTITION BY {keys}) AS positives, sum(zeros) OVER (PARTITION BY {keys}) AS negatives,
           tp / nullif(positives, 0) AS recall, tp / (tp + fp) AS "precision"
    FROM (SELECT {keys}, score, sum(label) AS ones, sum(1 - label) AS zeros FROM {relation} GROUP BY ALL)
    WINDOW down AS (PARTITION BY {keys} ORDER BY score DESC))"""


def pr_area_sql(keys: str, relation: str) -> str:
    return f"""(
    SELECT {keys}, any_value(positives / (positives + negatives)) AS positive_rate, sum(strip) AS pr_area
    FROM (SELECT *, (recall - lag(recall, 1, 0) OVER along) * ("precision" + lag("precision", 1, 1) OVER along) / 2
                    AS strip
          FROM {thresholds_sql(keys, relation)} WINDOW along AS (PARTITION BY {keys} ORDER BY point))
    GROUP BY {keys})"""


_RUN_METRICS = metrics_sql("run_id", VALID_PREDICTIONS)
_RUN_THRESHOLDS = thresholds_sql("run_id", VALID_PREDICTIONS)

ACCURACY_AND_F1 = f"SELECT run_id, row_count, accuracy, f1 FROM {_RUN_METRICS}"

CONFUSION_MATRIX = f"""
SELECT run_id, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted, unnest([tn, fp, fn, tp]) AS row_count
FROM {_RUN_METRICS}"""

ROC_AUC = f"SELECT run_id, positives, negatives, auc FROM {_RUN_METRICS}"

ROC_CURVE = f"""
WITH kept AS (
    SELECT * FROM {_RUN_THRESHOLDS} WINDOW along AS (PARTITION BY run_id ORDER BY point)
    QUALIFY point = 1 OR (ones = lead(ones) OVER along AND zeros = lead(zeros) OVER along) IS NOT TRUE
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY threshold DESC) AS point, threshold,
       fp / nullif(negatives, 0) AS fpr, recall AS tpr
FROM kept
UNION ALL SELECT DISTINCT run_id, 0, NULL, 0, 0 FROM kept"""

PR_CURVE = f"""
SELECT run_id, point, threshold, recall, "precision" FROM {_RUN_THRESHOLDS}
UNION ALL SELECT DISTINCT run_id, 0, NULL, 0, 1 FROM {VALID_PREDICTIONS}"""

PR_CURVE_AREA = f"SELECT * FROM {pr_area_sql('run_id', VALID_PREDICTIONS)}"

BEST_F1_THRESHOLD = f"""
SELECT run_id, threshold, 2 * tp / (tp + fp + positives) AS f1, "precision", recall
FROM {_RUN_THRESHOLDS} WHERE positives > 0
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold DESC) = 1"""

CV_REPORT_FROM_PREDICTIONS = f"""
WITH parts AS {metrics_sql("run_id, fold", VALID_PREDICTIONS)}, validated AS (
    SELECT run_id, count(*) AS folds, avg(accuracy) AS cv_acc_mean, avg(f1) AS cv_f1_mean,
           CASE WHEN count(auc) = count(*) THEN avg(auc) END AS cv_auc_mean
    FROM parts WHERE fold IS NOT NULL GROUP BY run_id
)
SELECT run_id, coalesce(folds, 0)::INT AS folds, cv_acc_mean, cv_f1_mean, cv_auc_mean,
       accuracy AS test_acc, f1 AS test_f1, auc AS test_auc
FROM validated FULL JOIN (SELECT * FROM parts WHERE fold IS NULL) USING (run_id)"""

ATTACH_LABELS = """
SELECT run_id, patient_id, fold, CASE WHEN NOT isnan(score) THEN score END AS score,
       CASE WHEN outcomes = 1 THEN outcome::INT END AS label,
       CASE outcomes WHEN 1 THEN 'matched' WHEN 2 THEN 'conflict' ELSE 'unknown' END AS status
FROM predictions LEFT JOIN (
    SELECT id, count(DISTINCT cardio) AS outcomes, max(cardio) AS outcome FROM patients
    WHERE cardio IN (0, 1) GROUP BY id
) ON id = patient_id
WHERE predictions.label IS NULL"""

SUBGROUP_METRICS = f"""
WITH known AS (
    SELECT * FROM (SELECT DISTINCT id, gender, (10 * floor(age / 3652.5::DOUBLE))::BIGINT AS age_decade
                   FROM patients WHERE gender IS NOT NULL AND age IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY id) = 1
), scored AS (SELECT * FROM {VALID_PREDICTIONS} JOIN known ON id = patient_id)
SELECT run_id, gender, age_decade, row_count, accuracy, f1, auc
FROM {metrics_sql("run_id, gender, age_decade", "scored")}"""

ROUND_DELTAS_FROM_PREDICTIONS = f"""
WITH holdout AS (SELECT * FROM {VALID_PREDICTIONS} WHERE fold IS NULL), best AS (
    SELECT study_id, model, round, run_id, accuracy AS test_acc, f1 AS test_f1, auc AS test_auc
    FROM {metrics_sql("run_id", "holdout")} JOIN scoring_runs USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY study_id, model, round ORDER BY round(auc, 12) DESC NULLS LAST, run_id) = 1
)
SELECT study_id, model, a.run_id AS round_1_run_id, b.run_id AS round_2_run_id, {DELTA_COLUMNS}
FROM best a JOIN best b USING (study_id, model) WHERE a.round = 'round_1' AND b.round = 'round_2_tuned'"""

PREDICTION_FLIPS_BETWEEN_ROUNDS = f"""
WITH decisions AS (
    SELECT study_id, model, round, patient_id, (score > 0.5) = (label = 1) AS is_right
    FROM {VALID_PREDICTIONS} JOIN (SELECT study_id, model, round, max(run_id) AS run_id FROM scoring_runs GROUP BY ALL)
         USING (run_id)
    WHERE fold IS NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, patient_id ORDER BY scored_at DESC, score DESC, label DESC) = 1
)
SELECT study_id, model, count(*) AS patient_count,
       count(*) FILTER (WHERE a.is_right AND b.is_right) AS both_right,
       count(*) FILTER (WHERE NOT a.is_right AND b.is_right) AS repaired,
       count(*) FILTER (WHERE a.is_right AND NOT b.is_right) AS broken,
       count(*) FILTER (WHERE NOT a.is_right AND NOT b.is_right) AS both_wrong
FROM decisions a JOIN decisions b USING (study_id, model, patient_id)
WHERE a.round = 'round_1' AND b.round = 'round_2_tuned' GROUP BY study_id, model"""
