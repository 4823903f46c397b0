"""DuckDB reference queries for the profiling jobs."""

from tabscout.plans.shared_sql import CORPUS

_IMPUTED = f"""{CORPUS},
features AS (SELECT * FROM stats WHERE n_distinct > 1 AND NOT is_target),
widths AS (
    SELECT dataset_id, sum(n_rows) AS n_cells, (count(*) FILTER (is_numeric))::INT AS n_numeric
    FROM features GROUP BY ALL),
filled AS (
    SELECT dataset_id, col_no, row_id, n_rows AS n, coalesce(num, mean) AS x,
        coalesce(num - low - avg(num - low) OVER (PARTITION BY dataset_id, col_no), 0) AS d
    FROM cells JOIN features f USING (dataset_id, col_no) WHERE f.is_numeric)"""

TARGET_DIAGNOSTICS = f"""
WITH {CORPUS}
SELECT dataset_id, target, task_type, labelled_rows, n_rows - labelled_rows AS missing_targets, n_unique, class_balance
FROM targets"""

META_SHAPE = f"""
WITH {_IMPUTED}
SELECT dataset_id, n_rows AS n_samples, count(*)::INT AS n_features,
    (count(*) FILTER (is_numeric))::INT AS n_numeric, (count(*) FILTER (NOT is_numeric))::INT AS n_categorical,
    sum(n_rows - non_null) / sum(n_rows) AS missing_ratio,
    greatest(sum(n_rows - non_null), sum(if(is_numeric, zeros + n_rows - non_null, 0))) / sum(n_rows)
        AS feature_sparsity
FROM features GROUP BY dataset_id, n_rows"""

META_MOMENTS = f"""
WITH {_IMPUTED},
moments AS (
    SELECT dataset_id, col_no, n, avg(d * d) AS m2, avg(d * d * d) AS m3, avg(d * d * d * d) AS m4,
        count(*) FILTER (abs(d) > (3 + 1e-9) * sigma) AS outliers
    FROM (SELECT *, stddev_samp(d) OVER (PARTITION BY dataset_id, col_no) AS sigma FROM filled) GROUP BY ALL),
means AS (
    SELECT dataset_id, avg(m2 * n / (n - 1)) AS spread, sum(outliers) AS outliers,
        avg(if(n < 3, 0, m3 / pow(m2, 1.5) * sqrt(n * (n - 1)) / (n - 2))) AS skew,
        avg(if(n < 4, 0, ((n + 1) * (m4 / m2 / m2 - 3) + 6) * (n - 1) / (n - 2) / (n - 3))) AS tails
    FROM moments GROUP BY ALL)
SELECT dataset_id, coalesce(spread, 0) AS mean_variance, if(abs(skew) > 1e-9, skew, 0) AS mean_skewness,
    if(abs(tails) > 1e-9, tails, 0) AS mean_kurtosis, coalesce(outliers / n_cells, 0) AS outlier_percentage
FROM widths LEFT JOIN means USING (dataset_id)"""

META_ENTROPY = f"""
WITH {_IMPUTED},
shares AS (SELECT dataset_id, count(*) / n AS p FROM filled GROUP BY dataset_id, col_no, n, round_even(x * 10000, 0))
SELECT dataset_id, n_numeric, coalesce(sum(-p * log2(p + 1e-12)) / n_numeric, 0) AS mean_entropy
FROM widths LEFT JOIN shares USING (dataset_id) GROUP BY dataset_id, n_numeric"""

META_CORRELATION = f"""
WITH {_IMPUTED},
pairs AS (
    SELECT dataset_id, abs(corr(a.d, b.d)) AS r FROM filled a JOIN filled b USING (dataset_id, row_id)
    WHERE a.col_no < b.col_no GROUP BY dataset_id, a.col_no, b.col_no)
SELECT dataset_id, count(r) AS n_pairs, coalesce(avg(r), 0) AS mean_abs_correlation
FROM widths LEFT JOIN pairs USING (dataset_id) GROUP BY ALL"""
