"""DuckDB reference queries for the feature jobs."""

from collections.abc import Iterable

from tabscout.plans.shared_sql import (
    CATEGORICAL_FEATURES,
    NUMBER_FEATURES,
    NUMERIC_FEATURES,
    finite,
    outside_fences,
)


def _imputation_ctes(
    numeric_cols: Iterable[str], agg_func: str, is_training: str
) -> str:
    """Build the ``numbers`` and ``texts`` CTEs: one row per ``machine_checks`` cell, imputed from the training rows."""

    def unpivot_sql(column_exprs: dict[str, str]) -> str:
        return " UNION ALL ".join(
            f"SELECT row_id, {is_training} AS trains, {i} AS no, '{name}' AS name, {expr} AS raw FROM machine_checks"
            for i, (name, expr) in enumerate(column_exprs.items())
        )

    return f"""
    numbers AS (
        SELECT *, coalesce(raw, {agg_func}(raw) FILTER (trains) OVER (PARTITION BY no)) AS x
        FROM ({unpivot_sql({name: finite(name) for name in numeric_cols})})),
    raw_texts AS ({unpivot_sql({name: name for name in CATEGORICAL_FEATURES})}),
    modes AS (
        SELECT no, raw AS commonest FROM raw_texts WHERE trains AND raw IS NOT NULL GROUP BY no, raw
        QUALIFY row_number() OVER (PARTITION BY no ORDER BY count(*) DESC, raw) = 1),
    texts AS (SELECT *, coalesce(raw, commonest) AS x FROM raw_texts JOIN modes USING (no))"""


def _pivot_sql(source: str, names: Iterable[str], suffix: str = "") -> str:
    columns = ", ".join(
        f"max(x) FILTER (name = '{name}') AS {name}{suffix}" for name in names
    )
    return f"(SELECT row_id, {columns} FROM {source} GROUP BY row_id)"


def _model_matrix_sql(agg_func: str, is_training: str, value_expr: str) -> str:
    return f"""
    WITH {_imputation_ctes(NUMERIC_FEATURES, agg_func, is_training)},
    kept AS (
        SELECT no, row_number() OVER (ORDER BY no) - 1 AS place, avg(x) AS centre,
            if(min(x) < max(x), stddev_pop(x), 1) AS sigma
        FROM numbers WHERE trains AND x IS NOT NULL GROUP BY no),
    categories AS (
        SELECT no, x, (SELECT count(*) FROM kept) + row_number() OVER (ORDER BY no, x) - 1 AS place
        FROM texts WHERE trains GROUP BY no, x)
    SELECT row_id, place::INT AS feature_index, name AS feature, {value_expr} AS value FROM numbers JOIN kept USING (no)
    UNION ALL SELECT row_id, place::INT, name || '_' || x, 1 FROM texts JOIN categories USING (no, x)"""


_CATEGORY_INDEX = "(dense_rank() OVER (PARTITION BY no ORDER BY texts.x) - 1)::INT"

PREPROCESS_TABLE = f"""
WITH {_imputation_ctes(NUMBER_FEATURES, "avg", "true")},
slots AS (SELECT row_id, name, {_CATEGORY_INDEX} AS x FROM texts)
SELECT row_id, n.* EXCLUDE (row_id), outdoor, s.* EXCLUDE (row_id),
    (SELECT count(DISTINCT (name, x))::INT FROM slots WHERE x > 0) AS n_indicators, label
FROM machine_checks JOIN {_pivot_sql("numbers", NUMBER_FEATURES)} n USING (row_id)
LEFT JOIN {_pivot_sql("slots", CATEGORICAL_FEATURES, "_slot")} s USING (row_id)"""

PREPROCESS_TABLE_TRIMMED = f"""
WITH {_imputation_ctes(NUMBER_FEATURES, "avg", "true")},
fences AS (SELECT no, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM numbers GROUP BY no),
kept AS (
    SELECT row_id FROM numbers JOIN fences USING (no)
    GROUP BY row_id HAVING count(*) FILTER ({outside_fences("x")}) = 0),
scaled AS (
    SELECT row_id, name, (n.x - min(n.x) OVER c) / coalesce(nullif(max(n.x) OVER c - min(n.x) OVER c, 0), 1) AS x
    FROM numbers n JOIN kept USING (row_id) WINDOW c AS (PARTITION BY no)),
slots AS (SELECT row_id, name, {_CATEGORY_INDEX} AS x FROM texts JOIN kept USING (row_id))
SELECT row_id, n.* EXCLUDE (row_id), outdoor, s.* EXCLUDE (row_id), label
FROM machine_checks JOIN {_pivot_sql("scaled", NUMBER_FEATURES)} n USING (row_id)
LEFT JOIN {_pivot_sql("slots", CATEGORICAL_FEATURES, "_slot")} s USING (row_id)"""

MODEL_MATRIX_SCALED = _model_matrix_sql(
    "avg", "label IS NOT NULL", "coalesce((raw - centre) / sigma, 0)"
)

MODEL_MATRIX_MEDIAN = _model_matrix_sql(
    "median", "coalesce(isfinite(repair_hours), false)", "x"
)
