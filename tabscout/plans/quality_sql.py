"""DuckDB SQL equivalents of the data quality jobs."""

from tabscout.plans.shared_sql import CORPUS, NUMBER_FEATURES, finite, outside_fences

_AUDIT = f"""{CORPUS},
coverage AS (
    SELECT *, n_rows - non_null AS missing,
        NOT is_numeric AND n_distinct > least(40, greatest(10, n_rows // 10)) AS high_cardinality
    FROM stats),
repeats AS (SELECT dataset_id, sum(copies - 1)::BIGINT AS duplicate_rows FROM distinct_rows GROUP BY ALL),
numbers AS (SELECT * FROM cells WHERE data_type IN ('integer', 'real')),
outliers AS (
    SELECT dataset_id, col_no, q1, q3, count(*) FILTER ({outside_fences("num")}) AS outlier_count,
        100 * outlier_count / count(*) AS outlier_pct
    FROM numbers JOIN stats USING (dataset_id, col_no) WHERE NOT stats.is_target GROUP BY dataset_id, col_no, q1, q3),
twins AS (
    SELECT dataset_id, a.col_no AS col_no_a, b.col_no AS col_no_b, a.column_name AS name_a, b.column_name AS name_b,
        count(*) AS n_rows, corr(a.num, b.num) AS correlation
    FROM numbers a JOIN numbers b USING (dataset_id, row_id)
    WHERE a.col_no < b.col_no AND a.num IS NOT NULL AND b.num IS NOT NULL
    GROUP BY ALL HAVING min(a.num) < max(a.num) AND min(b.num) < max(b.num) AND abs(correlation) > 0.9)"""

DATASET_SUMMARY = f"""
WITH {_AUDIT}
SELECT dataset_id, count(DISTINCT row_id) AS n_rows, count(DISTINCT col_no)::INT AS n_columns,
    (count(DISTINCT col_no) FILTER (is_numeric))::INT AS numeric_columns,
    (count(DISTINCT col_no) FILTER (NOT is_numeric))::INT AS categorical_columns,
    count(*) - count(val) AS missing_values, duplicate_rows,
    (8 * count(num) + coalesce(sum(strlen(txt)), 0))::BIGINT AS logical_bytes
FROM cells JOIN repeats USING (dataset_id) GROUP BY ALL"""

DATASET_HEALTH = f"""
WITH {_AUDIT},
facts AS (
    SELECT dataset_id, coalesce(task_type, 'classification') AS task_type, c.n_rows,
        sum(missing) / sum(c.n_rows) AS missing_ratio, duplicate_rows,
        (count(*) FILTER (high_cardinality))::INT AS high_cardinality_columns,
        coalesce(c.n_rows - labelled_rows, 0) AS target_missing, class_balance
    FROM coverage c JOIN repeats USING (dataset_id) LEFT JOIN targets USING (dataset_id) GROUP BY ALL)
SELECT *,
    100 - if(n_rows < 50, 20, 0) - if(missing_ratio >= 0.15, 18, if(missing_ratio >= 0.05, 8, 0))
        - if(duplicate_rows > 0, 10, 0) - if(high_cardinality_columns > 0, 10, 0)
        - if(class_balance < 0.35, 12, 0) - if(target_missing > 0, 10, 0) AS readiness_score,
    concat_ws(',', if(n_rows < 50, 'small', NULL), if(missing_ratio >= 0.15, 'missing', NULL),
        if(duplicate_rows > 0, 'duplicates', NULL), if(high_cardinality_columns > 0, 'cardinality', NULL),
        if(class_balance < 0.35, 'imbalance', NULL), if(target_missing > 0, 'unlabelled', NULL)) AS warnings
FROM facts"""

EDA_REPORT = f"""
WITH {_AUDIT}
SELECT dataset_id, if(100 * missing > 40 * n_rows, 'drop', 'impute') AS advice, col_no, col_no AS other_col_no,
    column_name, 100 * missing / n_rows AS measure
FROM coverage WHERE missing > 0
UNION ALL SELECT dataset_id, 'drop_one', col_no_a, col_no_b, name_a, correlation FROM twins
UNION ALL SELECT dataset_id, 'outliers', col_no, col_no, column_name, outlier_pct
FROM outliers JOIN cols USING (dataset_id, col_no) WHERE outlier_pct > 5"""

COLUMN_COVERAGE = f"""
WITH {_AUDIT}
SELECT dataset_id, col_no, column_name, data_type, non_null, missing / n_rows AS missing_ratio,
    if(missing > 0 AND place <= 12, place::INT, NULL) AS missing_rank, n_distinct AS distinct_values, high_cardinality
FROM (SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY missing DESC, col_no) AS place FROM coverage)"""

COLUMN_ROLES = f"""
WITH {CORPUS}
SELECT dataset_id, col_no, column_name,
    CASE WHEN row_number() OVER (
        PARTITION BY dataset_id
        ORDER BY list_position(['target', 'label', 'class', 'y', 'output', 'prediction', 'response', 'outcome'],
            lower(column_name)) NULLS LAST, col_no DESC) = 1 THEN 'target'
        WHEN is_numeric THEN 'numeric' ELSE 'categorical' END AS role,
    is_target AS catalog_target
FROM cols"""

CORRELATED_PAIRS = f"WITH {_AUDIT} SELECT * FROM twins"

IQR_OUTLIERS = f"WITH {_AUDIT} SELECT * FROM outliers"

_NUMBER_CELLS = " UNION ALL ".join(
    f"SELECT row_id, '{name}' AS name, {finite(name)} AS x FROM machine_checks UNION ALL SELECT NULL, '{name}', NULL"
    for name in (*NUMBER_FEATURES, "repair_hours")
)

CORRELATION_MATRIX = f"""
WITH numbers AS ({_NUMBER_CELLS}),
shared AS (
    SELECT a.name AS feature_x, b.name AS feature_y, a.x + 0 * b.x AS x, b.x + 0 * a.x AS y
    FROM numbers a JOIN numbers b ON a.row_id IS NOT DISTINCT FROM b.row_id)
SELECT feature_x, feature_y, count(x) AS n_rows,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round_even(100 * corr(x, y), 0) / 100 + 0 END AS correlation
FROM shared GROUP BY ALL"""

CLASS_DISTRIBUTION = f"""
WITH {CORPUS}
SELECT dataset_id, (row_number() OVER (PARTITION BY dataset_id ORDER BY size DESC, num, txt))::INT AS rank,
    num AS label_number, txt AS label_text, size AS n_rows
FROM classes JOIN targets USING (dataset_id) WHERE task_type = 'classification' QUALIFY rank <= 12"""

TARGET_HISTOGRAM = f"""
WITH {CORPUS},
widths AS (
    SELECT dataset_id, low, high, if(low = high, 1, list_min(list_filter(
        flatten([[(factor || 'e' || power)::DOUBLE FOR factor IN [1, 2, 5]] FOR power IN range(-300, 300)]),
        lambda width: (high - low) / width <= 25 + 1e-9))) AS bin_width
    FROM targets WHERE task_type = 'regression'),
placed AS (
    SELECT dataset_id, bin_width, size, num / bin_width AS steps,
        if(num = high AND low < high AND abs(steps - round(steps)) <= 1e-9, round(steps) - 1, floor(steps + 1e-9))
            ::BIGINT AS bin_no
    FROM classes JOIN widths USING (dataset_id))
SELECT dataset_id, bin_no, bin_no * bin_width AS bin_start, bin_width, sum(size)::BIGINT AS n_rows
FROM placed GROUP BY ALL"""
