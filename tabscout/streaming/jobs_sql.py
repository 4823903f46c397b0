"""DuckDB SQL queries that compute the final results of the streaming jobs."""

from tabscout.plans.shared_sql import ARCHIVE, CORPUS, CURRENT_RUNS, PAIRS

EVALUATION_CACHE_MERGE = f"""
WITH {CURRENT_RUNS}
SELECT dataset_id, model, run_id, score, training_time, inference_time, skipped, reason
FROM current_runs QUALIFY count(score) OVER (PARTITION BY dataset_id) > 0"""

STREAM_MODEL_PROFILES = f"""
WITH {ARCHIVE}
SELECT task_type, model, count(*) FILTER (NOT skipped) AS n_runs, count(*) FILTER (skipped) AS n_skipped,
    coalesce(avg(score), 0) AS mean_score, coalesce(avg(training) FILTER (NOT skipped), 0) AS mean_training_time,
    coalesce(avg(inference) FILTER (NOT skipped), 0) AS mean_inference_time
FROM archive GROUP BY ALL"""

STREAM_COLUMN_STATS = f"""
WITH {CORPUS}
SELECT dataset_id, col_no, n_rows, non_null, n_distinct > 1 AS varying, if(s.is_numeric, zeros, NULL) AS zeros,
    low AS min_value, high AS max_value, mean, var_samp(num - low) AS variance
FROM stats s JOIN cells USING (dataset_id, col_no) GROUP BY ALL"""

STREAM_REGRESSION_METRICS = f"""
WITH {PAIRS}
SELECT dataset_id, model, fold, count(*) AS n_pairs, avg((y - y_hat) * (y - y_hat)) AS mse, sqrt(mse) AS rmse
FROM pairs WHERE task_type = 'regression' GROUP BY dataset_id, model, fold"""
