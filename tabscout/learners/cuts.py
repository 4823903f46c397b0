"""Candidate tree splits for numeric features: between all distinct values if there are few, otherwise at quantiles.

Each block builds a rank summary of the values at ``SUMMARY_POINTS`` evenly spaced ranks and the row count that each
represents. Summaries are merged and compressed in groups of ``BLOCKS_PER_MERGE`` until one remains per column. Each
compression adds a rank error below 1/2048 of the row count, for any distribution: 0.05% in total for up to a thousand
blocks, and 0.1% for up to a million. Unlike a streaming sketch, the result does not depend on task completion order.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabscout.learners.sets import Blocks
from tabscout.operators import skew
from tabscout.operators.records import Record, map_records

BINS = 255
SUMMARY_POINTS = 2048
BLOCKS_PER_MERGE = 1024

_CENTRE_STEPS = 2**24
_POINTS = (
    "key bigint, block bigint, column int, value double, count bigint, thinned boolean"
)
_TARGETS = "key bigint, block bigint, count bigint, mean double, variance double"


def find_bins(blocks: Blocks, key: str) -> DataFrame:
    """Compute the numeric feature ``bins`` and the approximate target mean and standard deviation for each ``key``.

    If a column's bins are ``exact``, ``values`` holds all its distinct values. Otherwise it holds its quantiles.
    """
    metadata = blocks.facts

    def summarise_features(block: Record) -> Iterator[Record]:
        x = block["x"].reshape(len(block["y"]), -1)
        for column in range(metadata[block["set_id"]].n_numbers):
            yield block | {"key": block[key], "column": column} | rank_summary(
                x[:, column]
            )

    def summarise_target(block: Record) -> Iterator[Record]:
        yield block | {"key": block[key]} | _compute_moments(block["y"])

    summary_df = map_records(blocks.table, summarise_features, _POINTS)
    max_blocks = blocks.most
    while max_blocks > BLOCKS_PER_MERGE:
        summary_df = _compress_summary(
            summary_df.withColumn("block", F.expr(f"block div {BLOCKS_PER_MERGE}"))
        )
        max_blocks = max_blocks // BLOCKS_PER_MERGE + 1
    is_exact = ~F.col("thinned") & (F.col("n_values") <= BINS)
    by_column = _with_cumulative_counts(summary_df, ["key", "column"]).groupBy(
        "key", "column"
    )
    by_column = by_column.agg(
        F.bool_and(is_exact).alias("exact"),
        F.sort_array(
            F.collect_list(F.when(is_exact | _contains_quantile(BINS), F.col("value")))
        ).alias("values"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    bins_df = by_column.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct(*by_column.columns[1:]))).alias("bins")
    )
    target_stats_df = _target_scales(
        map_records(blocks.table.select(key, "block", "y"), summarise_target, _TARGETS)
    )
    return target_stats_df.join(bins_df.hint("merge"), "key", "left").withColumnRenamed(
        "key", key
    )


def block_bins(block: Record, n_numbers: int) -> Record:
    """Compute the ``find_bins`` result locally for a key with a single block, where no merge is needed."""

    def compute_column_bins(column: np.ndarray) -> Record:
        values, counts, is_compressed = rank_summary(column).values()
        ranks = counts.cumsum()
        is_exact = not is_compressed and len(values) <= BINS
        contains_quantile = (
            np.minimum(ranks * BINS // ranks[-1], BINS - 1)
            > (ranks - counts) * BINS // ranks[-1]
        )
        return {
            "exact": is_exact,
            "values": values[is_exact | contains_quantile],
            "low": values[0],
            "high": values[-1],
        }

    count, centre, variance = _compute_moments(block["y"]).values()
    scale = 2.0 ** np.rint(np.log(variance) / np.log(2) / 2) if variance else 0.0
    if step := scale / _CENTRE_STEPS:
        centre = np.rint(count * centre / count / step) * step
    columns = block["x"].reshape(count, -1).T[:n_numbers]
    return {
        "bins": list(map(compute_column_bins, columns)),
        "centre": centre,
        "scale": scale,
    }


def with_bins(blocks: Blocks, bins: DataFrame, key: str, n_columns: int) -> DataFrame:
    """Join the blocks to ``bins`` on ``key``, with a broadcast join if the total ``n_columns`` is small enough."""
    lookup_df = bins.drop(*set(blocks.table.columns) - {key})
    if n_columns * BINS * 8 <= skew.MAX_BROADCAST_BYTES:
        return blocks.table.join(F.broadcast(lookup_df), key)
    replicated_df = lookup_df.withColumn(
        "block", F.explode(F.sequence("least_block", "last_block"))
    )
    return blocks.table.join(replicated_df.hint("merge"), [key, "block"])


def rank_summary(values: np.ndarray) -> Record:
    """Return distinct values and counts. Above ``SUMMARY_POINTS``, keep only the extremes and evenly spaced ranks."""
    distinct, counts = np.unique(values + 0.0, return_counts=True)
    if len(distinct) <= SUMMARY_POINTS:
        return {"value": distinct, "count": counts, "thinned": False}
    ranks = counts.cumsum()
    indices = np.unique(
        ranks.searchsorted(np.arange(SUMMARY_POINTS + 1) * len(values) / SUMMARY_POINTS)
    )
    return {
        "value": distinct[indices],
        "count": np.diff(ranks[indices], prepend=0),
        "thinned": True,
    }


def _compute_moments(y: np.ndarray) -> Record:
    offsets = y - y[0]
    return {"count": len(y), "mean": y[0] + offsets.mean(), "variance": offsets.var()}


def _with_cumulative_counts(summary_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge equal values in each group and add the cumulative (``upto``), ``total`` and distinct value counts."""
    merged = summary_df.repartition(*keys).groupBy(*keys, "value")
    merged = merged.agg(
        F.sum("count").alias("count"), F.bool_or("thinned").alias("thinned")
    )
    ordered_window = Window.partitionBy(*keys).orderBy("value")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return merged.withColumns(
        {
            "upto": F.sum("count").over(
                ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "total": F.sum("count").over(full_window),
            "n_values": F.count("*").over(full_window),
            "thinned": F.bool_or("thinned").over(full_window),
        }
    )


def _contains_quantile(steps: int) -> Column:
    """Check whether a summary point's rank range contains any quantile from ``1 / steps`` to ``(steps - 1) / steps``."""
    return F.expr(
        f"least(upto * {steps} div total, {steps - 1}) > (upto - count) * {steps} div total"
    )


def _compress_summary(summary_df: DataFrame) -> DataFrame:
    keys = ["key", "block", "column"]
    rank = F.col("upto")
    over_limit = F.col("n_values") > SUMMARY_POINTS
    is_extreme = rank.isin(F.col("count"), F.col("total"))
    pruned_df = _with_cumulative_counts(summary_df, keys).filter(
        ~over_limit | is_extreme | _contains_quantile(SUMMARY_POINTS)
    )
    count = rank - F.lag(rank, 1, 0).over(Window.partitionBy(*keys).orderBy("value"))
    return pruned_df.select(
        *keys,
        "value",
        count.alias("count"),
        (F.col("thinned") | over_limit).alias("thinned"),
    )


def _target_scales(blocks: DataFrame) -> DataFrame:
    """Aggregate per-block target moments into a ``centre``, ``scale`` and block range for each key.

    ``scale`` is a power of two, or 0 for a constant target. ``centre`` is rounded to a step much larger than the
    floating-point summation error.
    """
    mean = F.sum(F.col("count") * F.col("mean")) / F.sum("count")
    scale = F.pow(2.0, F.rint(F.log2(F.avg("variance") + F.var_pop("mean")) / 2))
    step = scale / _CENTRE_STEPS
    return blocks.groupBy("key").agg(
        F.coalesce(F.rint(F.try_divide(mean, step)) * step, F.min("mean")).alias(
            "centre"
        ),
        F.coalesce(scale, F.lit(0.0)).alias("scale"),
        F.min("block").alias("least_block"),
        F.max("block").alias("last_block"),
    )
