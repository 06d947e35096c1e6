"""Independent DuckDB reference queries that the tests compare with the final output of the monitoring streams."""

from cohortkit.plans.evaluation_sql import VALID_PREDICTIONS, metrics_sql
from cohortkit.plans.reports_sql import BEST_RUN_PER_MODEL

STREAM_RUN_METRICS = f"""
WITH dated AS (SELECT *, scored_at::DATE AS score_date FROM {VALID_PREDICTIONS})
SELECT run_id, score_date, tn, fp, fn, tp, accuracy, f1 FROM {metrics_sql("run_id, score_date", "dated")}"""

STREAM_BEST_RUN_UPSERT = f"""
SELECT study_id, round, model, result_id, test_acc, test_f1, test_auc, results_seen
FROM ({BEST_RUN_PER_MODEL})
JOIN (SELECT study_id, round, model, count(DISTINCT result_id) AS results_seen FROM model_results GROUP BY ALL)
     USING (study_id, round, model)"""
