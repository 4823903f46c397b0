"""DuckDB SQL equivalents of the training jobs that don't fit a model."""

from tabscout.plans.shared_sql import CORPUS, CURRENT_RUNS, ENTRIES

_CONTENTS = f"""{CORPUS},
contents AS (
    SELECT dataset_id, n_rows, bool_or(is_target) AS has_target,
        (count(*) FILTER (NOT is_target AND non_null > 0))::INT AS features_kept,
        (count(*) FILTER (NOT is_target AND non_null = 0))::INT AS features_dropped
    FROM stats GROUP BY ALL)"""

CATALOG_SELECT = f"""
WITH {_CONTENTS},
scanned AS (
    SELECT *, (row_number() OVER (ORDER BY number_of_instances, dataset_id))::INT AS scan_position
    FROM entries WHERE large_enough AND target IS NOT NULL QUALIFY scan_position <= 2500)
SELECT dataset_id, (row_number() OVER (ORDER BY scan_position))::INT AS pick_no, scan_position, dataset_name, target,
    n_rows
FROM scanned JOIN contents USING (dataset_id) WHERE has_target AND features_kept > 0 QUALIFY pick_no <= 100"""

PENDING_EVALUATIONS = f"""
WITH {ENTRIES}, {CURRENT_RUNS}
SELECT dataset_id, target, if(count(model) = 0, 'new', 'retry') AS state, count(model)::INT AS failed_models
FROM entries LEFT JOIN current_runs USING (dataset_id) WHERE large_enough AND target IS NOT NULL
GROUP BY ALL HAVING count(score) = 0"""

CORPUS_INGEST = f"""
WITH {_CONTENTS},
statuses AS (
    SELECT dataset_id, CASE WHEN NOT large_enough THEN 'too_small' WHEN target IS NULL THEN 'no_single_target'
        WHEN n_rows IS NULL THEN 'no_data' WHEN NOT has_target THEN 'target_not_found'
        WHEN features_kept = 0 THEN 'no_features' ELSE 'ok' END AS status
    FROM entries LEFT JOIN contents USING (dataset_id)),
counts AS (
    SELECT dataset_id, 'ok' AS status, n_rows AS rows_in, sum(copies - 1)::BIGINT AS duplicates_removed,
        count(*) AS rows_out, features_kept, features_dropped
    FROM contents JOIN distinct_rows USING (dataset_id) GROUP BY ALL)
SELECT * FROM statuses LEFT JOIN counts USING (dataset_id, status)"""
