"""Common table expressions shared by the jobs' DuckDB SQL queries."""

from tabscout.settings import META_COLUMNS


def finite(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}::DOUBLE) THEN {expr}::DOUBLE + 0 END"


def outside_fences(expr: str) -> str:
    return f"{expr} NOT BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9"


ENTRIES = r"""
entries AS (
    SELECT dataset_id, coalesce(name, 'dataset_' || dataset_id) AS dataset_name, number_of_instances,
        coalesce(number_of_instances >= 50 AND NOT isnan(number_of_instances), false) AS large_enough,
        list_filter(
            list_transform(
                string_split(default_target_attribute, ','),
                lambda piece: regexp_replace(piece, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')),
            lambda piece: piece <> '') AS pieces,
        CASE WHEN len(pieces) = 1 THEN pieces[1] END AS target
    FROM dataset_catalog)"""

# Requires a ``cells`` CTE: one row per cell with column metadata, ``num`` or ``txt``, and both coalesced as ``val``.
CELL_FACTS = """
stats AS (
    SELECT dataset_id, col_no, column_name, data_type, is_numeric, is_target, count(*) AS n_rows,
        count(val) AS non_null, count(DISTINCT val) AS n_distinct, count(*) FILTER (num = 0) AS zeros,
        favg(num) AS mean, min(num) AS low, max(num) AS high, median(num) AS middle,
        quantile_cont(num, 0.25) AS q1, quantile_cont(num, 0.75) AS q3
    FROM cells GROUP BY ALL),
classes AS (SELECT dataset_id, num, txt, count(*) AS size FROM cells WHERE is_target AND val IS NOT NULL GROUP BY ALL),
targets AS (
    SELECT dataset_id, column_name AS target, n_rows, non_null AS labelled_rows, n_distinct AS n_unique, low, high,
        CASE WHEN NOT is_numeric OR n_distinct = 0 OR (n_distinct <= 20 AND 5 * n_distinct < non_null)
            THEN 'classification' ELSE 'regression' END AS task_type,
        CASE WHEN task_type = 'classification' THEN smallest / largest END AS class_balance, smallest
    FROM stats
    LEFT JOIN (SELECT dataset_id, min(size) AS smallest, max(size) AS largest FROM classes GROUP BY ALL)
        USING (dataset_id)
    WHERE is_target)"""

CORPUS = f"""{ENTRIES},
cols AS (
    SELECT c.*, data_type IN ('integer', 'real', 'boolean') AS is_numeric,
        coalesce(col_no = min(col_no) FILTER (column_name = target) OVER (PARTITION BY dataset_id), false) AS is_target
    FROM dataset_columns c LEFT JOIN entries USING (dataset_id)),
cells AS (
    SELECT row_id, cols.*, CASE WHEN is_numeric THEN {finite("r.cells[col_no + 1].num")} END AS num,
        CASE WHEN NOT is_numeric THEN r.cells[col_no + 1].txt END AS txt, coalesce(num::VARCHAR, txt) AS val
    FROM dataset_rows r JOIN cols USING (dataset_id)),
distinct_rows AS (
    SELECT min(row_id) AS row_id, dataset_id, count(*) AS copies
    FROM (SELECT dataset_id, row_id, list(val ORDER BY col_no) AS content FROM cells GROUP BY ALL)
    GROUP BY dataset_id, content),
{CELL_FACTS}"""

CURRENT_RUNS = f"""
current_runs AS (
    SELECT * REPLACE (CASE WHEN NOT skipped THEN {finite("score")} END AS score) FROM model_runs
    QUALIFY row_number() OVER (PARTITION BY dataset_id, model ORDER BY finished_at DESC, run_id DESC) = 1)"""

ARCHIVE = f"""{CURRENT_RUNS},
records AS (SELECT * REPLACE ({", ".join(f"{finite(name)} AS {name}" for name in META_COLUMNS)}) FROM meta_records),
archive AS (
    SELECT *, coalesce({finite("training_time")}, 0) AS training, coalesce({finite("inference_time")}, 0) AS inference
    FROM current_runs JOIN records USING (dataset_id)),
profiles AS (
    SELECT model, (row_number() OVER (ORDER BY model) - 1)::INT AS model_id, count(*) AS n_runs,
        coalesce(avg(score), 0) AS model_mean_score, avg(training) AS model_mean_training_time,
        avg(inference) AS model_mean_inference_time
    FROM archive WHERE NOT skipped GROUP BY model),
graded AS (
    SELECT *, greatest(0, round_even(20 * (score - penalty), 0))::BIGINT AS relevance,
        greatest(0, round_even(20 * (merit - penalty), 0))::BIGINT AS train_label
    FROM (
        SELECT *, if(mode = 'fast', 0.05 * ln(1 + greatest(training, 0) + 5 * greatest(inference, 0)), 0) AS penalty,
            CASE WHEN task_type <> 'regression' THEN score WHEN score = 0 THEN 1
                ELSE min(abs(score)) OVER (PARTITION BY dataset_id) / abs(score) END AS merit
        FROM (SELECT *, unnest(['accurate', 'fast']) AS mode FROM archive WHERE score IS NOT NULL)))"""

RANKED_SCORES = """
ranked AS (
    SELECT dataset_id, mode, (row_number() OVER (g ORDER BY score DESC, model))::INT AS rank, model, score,
        weight / sum(weight) OVER g AS probability, (count(*) OVER g)::INT AS n_candidates
    FROM (
        SELECT *, exp(score - max(score) OVER (PARTITION BY dataset_id, mode)) AS weight
        FROM ranker_scores WHERE isfinite(score))
    WINDOW g AS (PARTITION BY dataset_id, mode))"""

_DECIMAL = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"

PAIRS = rf"""
usable AS (
    SELECT DISTINCT p.*, task_type, try_cast(actual AS DOUBLE) AS y, try_cast(predicted AS DOUBLE) AS y_hat
    FROM fold_predictions p JOIN meta_records USING (dataset_id)
    WHERE (task_type = 'classification' AND actual IS NOT NULL AND predicted IS NOT NULL)
        OR (task_type = 'regression' AND isfinite(y) AND isfinite(y_hat)
            AND regexp_full_match(actual, {_DECIMAL}) AND regexp_full_match(predicted, {_DECIMAL}))),
pairs AS (
    SELECT * REPLACE (if(as_numbers, regexp_replace(predicted, '\.0$', ''), predicted) AS predicted)
    FROM (
        SELECT *, bool_and(task_type = 'classification' AND regexp_full_match(actual, '-?[0-9]+')
            AND regexp_full_match(predicted, '-?[0-9]+(\.0)?')) OVER (PARTITION BY dataset_id, model) AS as_numbers
        FROM usable))"""

NUMBER_FEATURES = (
    "age_years",
    "load_kw",
    "load_hp",
    "temperature",
    "vibration",
    "humidity",
    "fault_count",
    "firmware",
    "spare_gauge",
)
NUMERIC_FEATURES = (*NUMBER_FEATURES, "outdoor")
CATEGORICAL_FEATURES = ("site", "shift", "material")
