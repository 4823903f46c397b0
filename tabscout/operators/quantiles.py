"""Exact and approximate quantiles, computed without loading a whole column into a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabscout.functions.values import finite, zero_if_null, within_iqr_bounds
from tabscout.operators.ordering import with_running_total
from tabscout.operators.skew import HotKeys
from tabscout.operators.tables import NumberSummary, unpivot_numeric_columns
from tabscout.runtime import create_local_dataframe

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "q3": 0.75}

# Accuracy for percentile_approx: the relative rank error is at most 1/10,000.
SKETCH_ACCURACY = 10_000
# For columns with at least this many values, approximate quantiles are used to bracket the exact ones first.
MIN_VALUES_TO_BRACKET = 200_000


def exact_quantiles(
    values: DataFrame,
    group_cols: Sequence[str],
    quantiles: Mapping[str, float],
    hot_keys: HotKeys,
) -> DataFrame:
    """Compute linearly interpolated quantiles of ``value`` per group, with one column per entry in ``quantiles``."""
    value_counts = values.groupBy(*group_cols, "value").agg(
        F.count("*").alias("copies")
    )
    ranked = with_running_total(value_counts, group_cols, ["value"], "copies", hot_keys)

    def interpolate_quantile(probability: float) -> Column:
        position = probability * (F.col("total") - 1)
        lower = F.max(F.when(F.col("before") <= F.floor(position), F.col("value")))
        upper = F.max(F.when(F.col("before") <= F.ceil(position), F.col("value")))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return ranked.groupBy(*group_cols).agg(
        *[interpolate_quantile(q).alias(name) for name, q in quantiles.items()]
    )


def table_quantiles(
    table: DataFrame,
    summaries: Mapping[str, NumberSummary],
    quantiles: Mapping[str, float],
) -> dict[str, tuple[float, ...]]:
    """Compute exact quantiles for each column in ``summaries`` that has at least one value.

    For large tables, only values near a quantile are shuffled individually.
    """
    columns = [name for name, summary in summaries.items() if summary.count]
    if not columns:
        return {}
    large_cols = [
        name for name in columns if summaries[name].count >= MIN_VALUES_TO_BRACKET
    ]
    margin = 2 / SKETCH_ACCURACY + 2 / MIN_VALUES_TO_BRACKET
    if large_cols:
        probability_bounds = [
            min(max(q + offset, 0.0), 1.0)
            for q in sorted(quantiles.values())
            for offset in (-margin, margin)
        ]
        for col_no, _, brackets in _sketch_quantiles(
            table, large_cols, probability_bounds
        ).collect():
            table = table.withColumn(
                large_cols[col_no],
                _collapse_between(finite(large_cols[col_no]), brackets),
            )
    shuffle_fractions = {
        name: 4 * margin * len(quantiles) if name in large_cols else 1
        for name in columns
    }
    sizes = {
        i: int(summaries[name].count * shuffle_fractions[name])
        for i, name in enumerate(columns)
    }
    sizes = {i: size for i, size in sizes.items() if size >= MIN_VALUES_TO_BRACKET}
    hot_keys = HotKeys.of_sizes(
        table.sparkSession, "col_no", sizes, sum(sizes.values())
    )
    values = unpivot_numeric_columns(table, columns).filter(F.col("value").isNotNull())
    return {
        columns[i]: tuple(results)
        for i, *results in exact_quantiles(
            values, ["col_no"], quantiles, hot_keys
        ).collect()
    }


def estimated_quartiles(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each column's quartiles and median, with an exact count of values outside the resulting IQR bounds."""
    approx_stats = {
        i: (count, *quartiles)
        for i, count, quartiles in _sketch_quantiles(
            table, columns, [0.25, 0.5, 0.75]
        ).collect()
        if count
    }
    estimates = create_local_dataframe(
        table.sparkSession,
        [
            (i, name, *approx_stats.get(i, (0, None, None, None)))
            for i, name in enumerate(columns)
        ],
        "col_no int, feature string, non_null bigint, q1 double, median double, q3 double",
    )
    values = unpivot_numeric_columns(table, columns).join(
        F.broadcast(estimates), "col_no"
    )
    outlier_counts = (
        values.filter(~within_iqr_bounds(F.col("value"), F.col("q1"), F.col("q3")))
        .groupBy("col_no")
        .count()
    )
    joined = estimates.join(outlier_counts, "col_no", "left")
    return joined.withColumn("outlier_count", zero_if_null("count")).drop(
        "col_no", "count"
    )


def _sketch_quantiles(
    table: DataFrame, columns: Sequence[str], probabilities: list[float]
) -> DataFrame:
    grouped = unpivot_numeric_columns(table, columns).groupBy("col_no")
    return grouped.agg(
        F.count("value"), F.percentile_approx("value", probabilities, SKETCH_ACCURACY)
    )


def _collapse_between(value: Column, brackets: Sequence[float]) -> Column:
    """Clamp values outside the ``low, high, low, high, ...`` brackets to a bracket boundary, preserving ranks."""
    clamped = F.when(value.isNull(), F.lit(None))
    for low, high in zip(brackets[::2], brackets[1::2], strict=True):
        clamped = clamped.when(value <= high, F.greatest(value, F.lit(low)))
    return clamped.otherwise(brackets[-1])
