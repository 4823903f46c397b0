"""DuckDB SQL equivalents of the scoring jobs."""

from tabscout.plans.shared_sql import PAIRS, RANKED_SCORES


def _scores(group_by: str) -> str:
    return f"""{PAIRS},
    supports AS (
        SELECT {group_by}, actual AS label, count(*) AS support, count(*) FILTER (actual = predicted) AS hits
        FROM pairs WHERE task_type = 'classification' GROUP BY ALL),
    guessed AS (SELECT {group_by}, predicted AS label, count(*) AS guesses FROM pairs GROUP BY ALL),
    classified AS (
        SELECT {group_by}, sum(support)::BIGINT AS n_pairs, sum(hits) / sum(support) AS accuracy,
            sum(support * 2 * hits / (support + coalesce(guesses, 0))) / sum(support) AS f1_score
        FROM supports LEFT JOIN guessed USING ({group_by}, label) GROUP BY ALL),
    regressed AS (
        SELECT {group_by}, count(*) AS n_pairs, avg((y - y_hat) * (y - y_hat)) AS mse, sqrt(mse) AS rmse,
            CASE WHEN n_pairs = 1 THEN NULL WHEN min(y) = max(y) THEN (mse = 0)::DOUBLE ELSE 1 - mse / var_pop(y) END
                AS r2_score,
            1 / (1 + rmse) AS primary_score
        FROM pairs WHERE task_type = 'regression' GROUP BY {group_by}),
    scores AS (
        SELECT {group_by}, 'classification' AS task_type, f1_score AS primary_score, f1_score AS score FROM classified
        UNION ALL SELECT {group_by}, 'regression', primary_score, -rmse FROM regressed)"""


_LEADERBOARDS = f"""{_scores("dataset_id, model")},
leaderboards AS (
    SELECT dataset_id, model, task_type,
        (row_number() OVER (d ORDER BY round(primary_score, 9) DESC, model))::INT AS rank, primary_score,
        round_even(1e4 * coalesce(primary_score / nullif(sum(primary_score) OVER d, 0), 0), 0) / 1e4 AS confidence
    FROM scores WINDOW d AS (PARTITION BY dataset_id)),
winners AS (SELECT dataset_id, model, primary_score FROM leaderboards WHERE rank = 1)"""

CLASSIFICATION_METRICS = f"""
WITH {_LEADERBOARDS}
SELECT dataset_id, model, n_pairs, as_numbers, accuracy, f1_score
FROM classified JOIN (SELECT DISTINCT dataset_id, model, as_numbers FROM pairs) USING (dataset_id, model)"""

REGRESSION_METRICS = f"WITH {_LEADERBOARDS} SELECT * FROM regressed"

CV_SCORES = f"""
WITH {_scores("dataset_id, model, fold")}
SELECT dataset_id, model, task_type, count(*)::INT AS n_folds, avg(score) AS score FROM scores GROUP BY ALL"""

CONFUSION_MATRIX = f"""
WITH {PAIRS},
counts AS (
    SELECT dataset_id, model, actual, predicted, count(*) AS found
    FROM pairs WHERE task_type = 'classification' GROUP BY ALL),
known AS (SELECT DISTINCT dataset_id, model, unnest([actual, predicted]) AS label FROM counts),
grid AS (
    SELECT dataset_id, model, a.label AS actual, b.label AS predicted
    FROM known a JOIN known b USING (dataset_id, model))
SELECT grid.*, coalesce(found, 0) AS n_pairs FROM grid LEFT JOIN counts USING (dataset_id, model, actual, predicted)"""

LEADERBOARD_EXPORT = f"WITH {_LEADERBOARDS} SELECT * FROM leaderboards"

REGRESSION_FIT = f"""
WITH {_LEADERBOARDS}
SELECT dataset_id, row_no, model, y AS actual, y_hat AS predicted,
    min(least(y, y_hat)) OVER d AS range_min, max(greatest(y, y_hat)) OVER d AS range_max
FROM pairs JOIN winners USING (dataset_id, model) WHERE task_type = 'regression'
WINDOW d AS (PARTITION BY dataset_id)"""

PREDICTION_SAMPLE = f"""
WITH {_LEADERBOARDS}
SELECT dataset_id, (row_number() OVER (PARTITION BY dataset_id ORDER BY row_no))::INT AS sample_no, model, row_no,
    actual, predicted
FROM pairs JOIN winners USING (dataset_id, model) QUALIFY sample_no <= 50"""

WINNER_AGREEMENT = f"""
WITH {_LEADERBOARDS}, {RANKED_SCORES}
SELECT dataset_id, r.model AS meta_model, probability AS meta_probability, w.model AS benchmark_model, primary_score,
    r.model = w.model AS agree
FROM (SELECT * FROM ranked WHERE mode = 'accurate' AND rank = 1) r FULL JOIN winners w USING (dataset_id)"""
