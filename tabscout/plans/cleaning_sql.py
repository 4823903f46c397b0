"""DuckDB reference queries for the cleaning jobs."""

from tabscout.plans.shared_sql import CORPUS, outside_fences

COLUMN_PRUNING = f"""
WITH {CORPUS}
SELECT dataset_id, col_no, column_name,
    CASE n_distinct WHEN 0 THEN 'empty' WHEN 1 THEN 'constant' ELSE 'keep' END AS verdict,
    if(n_distinct > 1, count(*) FILTER (n_distinct > 1) OVER (PARTITION BY dataset_id ORDER BY col_no) - 1, NULL)::INT
        AS new_col_no
FROM stats WHERE NOT is_target"""

DEDUPLICATE_ROWS = f"WITH {CORPUS} SELECT * FROM distinct_rows"

IQR_FILTER = f"""
WITH {CORPUS}
SELECT row_id, dataset_id FROM cells c JOIN stats USING (dataset_id, col_no) GROUP BY ALL
HAVING NOT bool_or(
    c.data_type IN ('integer', 'real') AND NOT c.is_target AND (num IS NULL OR {outside_fences("num")}))"""

IMPUTE_MISSING_CELLS = f"""
WITH {CORPUS},
modes AS (
    SELECT dataset_id, col_no, txt AS mode_fill FROM cells WHERE txt IS NOT NULL GROUP BY dataset_id, col_no, txt
    QUALIFY row_number() OVER (PARTITION BY dataset_id, col_no ORDER BY count(*) DESC, txt) = 1)
SELECT row_id, col_no, dataset_id, if(c.is_numeric, coalesce(mean, 0), NULL) AS mean_fill,
    if(c.is_numeric, coalesce(middle, 0), NULL) AS median_fill, mode_fill
FROM cells c JOIN stats USING (dataset_id, col_no) LEFT JOIN modes USING (dataset_id, col_no)
WHERE val IS NULL AND NOT c.is_target"""

LABEL_ENCODE = f"""
WITH {CORPUS}
SELECT row_id, dataset_id, (dense_rank() OVER (PARTITION BY dataset_id ORDER BY num, txt) - 1)::INT AS class_index,
    n_unique::INT AS n_classes
FROM cells JOIN targets USING (dataset_id) WHERE is_target AND val IS NOT NULL AND task_type = 'classification'"""

DATASET_ELIGIBILITY = f"""
WITH {CORPUS},
features AS (
    SELECT dataset_id, count(*) > 1 AS has_feature, bool_or(n_distinct > 1 AND NOT is_target) AS has_varying
    FROM stats GROUP BY ALL)
SELECT dataset_id, n_rows, labelled_rows,
    CASE WHEN NOT has_varying THEN 'no_features' WHEN n_rows < 50 THEN 'too_few_rows'
        WHEN n_unique < 2 THEN 'constant_target' ELSE 'ok' END AS cv_status,
    CASE WHEN labelled_rows = 0 THEN 'no_labels' WHEN NOT has_feature THEN 'no_features'
        WHEN labelled_rows < 5 THEN 'too_few_rows'
        WHEN task_type = 'classification' AND n_unique = 1 THEN 'one_class' ELSE 'ok' END AS holdout_status
FROM targets JOIN features USING (dataset_id)"""
