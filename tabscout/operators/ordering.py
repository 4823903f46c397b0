"""Exact row positions and running totals within groups of any size.

A window function sorts a whole group in one task, which is fine for non-hot groups. Hot groups are
range-partitioned instead, and each range is offset by the total size of the preceding ranges.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabscout.operators.skew import HotKeys
from tabscout.runtime import materialize


def with_position(
    df: DataFrame, order_cols: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Add each row's zero-based ``position`` within its ``hot_keys.key`` group, and the group size as ``total``."""
    group_cols = [hot_keys.key]
    non_hot_df = df.filter(~hot_keys.is_hot()) if hot_keys else df
    non_hot_df = non_hot_df.withColumns(
        {
            "position": F.row_number()
            .over(Window.partitionBy(group_cols).orderBy(*order_cols))
            .cast("bigint")
            - 1,
            "total": F.count("*").over(Window.partitionBy(group_cols)),
        }
    )
    if not hot_keys:
        return non_hot_df
    sorted_df = _range_partition_hot_rows(
        df, group_cols, order_cols, hot_keys
    ).sortWithinPartitions(*group_cols, *order_cols)
    ranges = materialize(
        sorted_df.withColumn("_serial", F.monotonically_increasing_id())
    )
    sizes = ranges.groupBy(*group_cols, "_range").agg(
        F.count("*").alias("_size"), F.min("_serial").alias("_first")
    )
    # Ranges are contiguous, so there is at most one offset per hot key plus one per partition.
    hot_df = ranges.join(
        F.broadcast(_with_offsets(sizes, group_cols)), [*group_cols, "_range"]
    )
    hot_df = hot_df.withColumn(
        "position", F.col("_offset") + F.col("_serial") - F.col("_first")
    )
    return non_hot_df.unionByName(hot_df.drop("_range", "_serial", "_first", "_offset"))


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight_col: str,
    hot_keys: HotKeys,
) -> DataFrame:
    """Add ``before``, the sum of ``weight_col`` over the group's preceding rows, and ``total``, the group's sum."""
    non_hot_df = df.filter(~hot_keys.is_hot()) if hot_keys else df
    non_hot_df = non_hot_df.withColumns(
        {
            "before": _exclusive_running_sum(weight_col, group_cols, order_cols),
            "total": F.sum(weight_col).over(Window.partitionBy(*group_cols)),
        }
    )
    if not hot_keys:
        return non_hot_df
    ranges = materialize(
        _range_partition_hot_rows(df, group_cols, order_cols, hot_keys)
    )
    sizes = ranges.groupBy(*group_cols, "_range").agg(F.sum(weight_col).alias("_size"))
    hot_df = ranges.join(_with_offsets(sizes, group_cols), [*group_cols, "_range"])
    hot_df = hot_df.withColumn(
        "before",
        F.col("_offset")
        + _exclusive_running_sum(weight_col, [*group_cols, "_range"], order_cols),
    )
    return non_hot_df.unionByName(hot_df.drop("_range", "_offset"))


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    order_cols: Sequence[Column | str],
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with the row number in ``rank_col`` if given.

    For limits of up to 1,000, Spark also applies the limit before the shuffle, so group size doesn't matter.
    """
    ranked_df = df.withColumn(
        rank_col or "_rank",
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols)),
    )
    return ranked_df.filter(F.col(rank_col or "_rank") <= n).drop("_rank")


def _range_partition_hot_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    hot_keys: HotKeys,
) -> DataFrame:
    """Range-partition the hot rows and add ``_range``. Bounds are sampled, so materialize the result before reuse."""
    return (
        df.filter(hot_keys.is_hot())
        .repartitionByRange(*group_cols, *order_cols)
        .withColumn("_range", F.spark_partition_id())
    )


def _with_offsets(sizes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    totals = {
        "_offset": _exclusive_running_sum("_size", group_cols, ["_range"]),
        "total": F.sum("_size").over(Window.partitionBy(*group_cols)),
    }
    return sizes.withColumns(totals).drop("_size")


def _exclusive_running_sum(
    weight_col: str, group_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(weight_col).over(running_window) - F.col(weight_col)
