"""DuckDB reference queries for the archive jobs."""

from tabscout.plans.shared_sql import ARCHIVE, CURRENT_RUNS, RANKED_SCORES
from tabscout.settings import META_COLUMNS

_FEATURES = (
    "model_mean_score",
    "model_mean_training_time",
    "model_mean_inference_time",
    *META_COLUMNS,
)

_WINNERS = """
winners AS (
    SELECT dataset_id, first(model ORDER BY score DESC NULLS LAST, ordinal NULLS LAST, model) AS best_model,
        max(score) AS best_score, count(score)::INT AS n_scored, (count(*) - count(score))::INT AS n_failed
    FROM current_runs LEFT JOIN candidate_models USING (model) GROUP BY ALL HAVING n_scored > 0)"""

BEST_MODEL = f"WITH {CURRENT_RUNS}, {_WINNERS} SELECT * FROM winners"

MODEL_PROFILES = f"""
WITH {ARCHIVE}
SELECT model, model_id, n_runs, model_mean_score AS mean_score, model_mean_training_time AS mean_training_time,
    model_mean_inference_time AS mean_inference_time
FROM profiles"""

RANKING_ROWS = f"""
WITH {ARCHIVE}
SELECT dataset_id, mode, model, relevance, train_label, model_id, {", ".join(_FEATURES)}
FROM graded JOIN profiles USING (model)"""

_OVER_TRAINING = "FILTER (trains) OVER ()"
_IMPUTED_FEATURES = ", ".join(
    f"coalesce({name}, median({name}) {_OVER_TRAINING}, 0) AS {name}"
    for name in _FEATURES
)
_SCALED_FEATURES = ", ".join(
    f"""({name} - avg({name}) {_OVER_TRAINING}) / if(min({name}) {_OVER_TRAINING} < max({name}) {_OVER_TRAINING},
        stddev_pop({name}) {_OVER_TRAINING}, 1) AS {name}"""
    for name in _FEATURES
)

CANDIDATE_ROWS = f"""
WITH {ARCHIVE},
paired AS (
    SELECT r.*, p.* EXCLUDE (model), score IS NOT NULL AS trains
    FROM (SELECT *, unnest((SELECT list(model) FROM profiles)) AS model FROM records) r
    JOIN profiles p USING (model) LEFT JOIN current_runs USING (dataset_id, model)),
filled AS (SELECT dataset_id, model, model_id, trains, {_IMPUTED_FEATURES} FROM paired)
SELECT dataset_id, model, model_id, {_SCALED_FEATURES} FROM filled QUALIFY bool_or(trains) OVER ()"""

TOP_K_MODELS = (
    f"WITH {RANKED_SCORES} SELECT * EXCLUDE (score) FROM ranked WHERE rank <= 3"
)

COMPARE_MODES = f"""
WITH {RANKED_SCORES}
SELECT dataset_id, rank, a.model AS accurate_model, a.probability AS accurate_probability, f.model AS fast_model,
    f.probability AS fast_probability, a.model = f.model AS same_model
FROM (FROM ranked WHERE mode = 'accurate') a FULL JOIN (FROM ranked WHERE mode = 'fast') f USING (dataset_id, rank)
WHERE rank <= 3"""

RANKING_METRICS = f"""
WITH {ARCHIVE},
compared AS (
    SELECT dataset_id, mode, model, r.score, train_label,
        avg(train_label) OVER (PARTITION BY dataset_id, mode, r.score) AS gain
    FROM ranker_scores r JOIN graded USING (dataset_id, mode, model) WHERE isfinite(r.score)),
tops AS (
    SELECT mode, count(*) AS size,
        list(model ORDER BY score DESC, model)[:3] AS picked, list(gain ORDER BY score DESC, model)[:3] AS gains,
        list(model ORDER BY train_label DESC, model)[:3] AS best,
        list(train_label ORDER BY train_label DESC)[:3] AS ideal
    FROM compared GROUP BY dataset_id, mode)
SELECT mode, count(*) AS n_datasets, avg((picked[1] = best[1])::INT) AS top_1_accuracy,
    avg(list_contains(picked, best[1])::INT) AS top_3_accuracy,
    avg(CASE WHEN size = 1 THEN 1 WHEN ideal[1] = 0 THEN 0
        ELSE list_sum(list_transform(gains, lambda gain, place: gain / log2(place + 1)))
            / list_sum(list_transform(ideal, lambda gain, place: gain / log2(place + 1))) END) AS ndcg_at_3,
    avg(list_sum(list_transform(picked, lambda name, place:
        list_contains(best, name)::INT * len(list_intersect(picked[:place], best)) / place)) / least(3, size))
        AS map_at_3
FROM tops GROUP BY mode"""

AUTOML_GAP_REPORT = f"""
WITH {CURRENT_RUNS}, {RANKED_SCORES},
tools AS (
    SELECT dataset_id, tool, max(score) FILTER (error IS NULL AND isfinite(score)) AS best
    FROM automl_results GROUP BY ALL),
outside AS (
    SELECT dataset_id, count(*)::INT AS n_tools, (count(*) - count(best))::INT AS n_failed_tools,
        first(tool ORDER BY best DESC, tool) FILTER (best IS NOT NULL) AS best_tool, max(best) AS best_automl_score
    FROM tools GROUP BY ALL)
SELECT outside.*, model AS recommended_model, score AS recommender_score, best_automl_score - score AS score_gap
FROM outside LEFT JOIN (SELECT dataset_id, model FROM ranked WHERE mode = 'accurate' AND rank = 1) USING (dataset_id)
LEFT JOIN current_runs USING (dataset_id, model)"""

META_DATASET_EXPORT = f"""
WITH {ARCHIVE}, {_WINNERS}
SELECT dataset_id, dataset_name, task_type, n_rows, best_model, best_score, n_scored AS n_scores,
    count(*)::INT AS n_timings, sum(training) AS total_training_time,
    sum(coalesce(length(reason), 0))::BIGINT AS reason_chars,
    list_count([{", ".join(META_COLUMNS)}])::INT AS n_meta_features
FROM archive JOIN winners USING (dataset_id) GROUP BY ALL"""
