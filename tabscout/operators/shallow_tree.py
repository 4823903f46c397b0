"""Fit one shallow decision tree per dataset, growing all trees together with one aggregation per level.

Gini impurity and squared error share one formula. Each row is assigned a class and a weight: its label and 1
for classification, or a constant class and its target for regression. If ``L`` and ``R`` are a class's weights
on either side of a split, the impurity decrease is ``sum(L^2)/n_left + sum(R^2)/n_right - sum((L+R)^2)/n``.

Regular datasets are repartitioned by ID once, and all levels reuse that partitioning. Rows of the few hot datasets
are not shuffled: only their partial aggregates are, and their trees are broadcast. Both paths produce the same trees.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabscout.functions.targets import is_classification
from tabscout.operators.corpus import LABEL, Corpus, has_label
from tabscout.runtime import get_parallelism

DEPTH = 3
# Number of candidate cut points per feature, taken at exact quantiles starting from the minimum.
CUTS = 16
# Regression targets are quantized to integers up to this value, so their sums don't depend on row order.
TARGET_STEPS = 2**20


def quantile_cuts() -> dict[str, Column]:
    """Build aggregates for a column's cut points from its ``non_null`` count and the count ``before`` each ``value``."""
    return {
        f"cut{i}": F.expr(f"max(if(before * {CUTS} <= non_null * {i}, value, NULL))")
        for i in range(CUTS)
    }


def bin_index(value: Column, cuts: Column) -> Column:
    return _count_below(value, cuts, 0, CUTS).cast("tinyint")


def importance_variance(
    corpus: Corpus, binned: DataFrame, targets: DataFrame
) -> DataFrame:
    """Compute the population variance of feature importances for each dataset whose tree has at least one split.

    ``binned`` holds each row's label and feature ``bins``, and ``targets`` is the corresponding ``label_summary``.
    """
    scaled_label = (F.col("label_number") - F.col("min_label")) / (
        F.col("max_label") - F.col("min_label")
    )
    valid_rows = binned.filter(has_label() & (F.size("bins") > 1))
    rows = corpus.attach(valid_rows, targets.filter(F.col("n_unique") > 1)).select(
        "dataset_id",
        "bins",
        F.when(is_classification(), F.xxhash64(*LABEL)).otherwise(0).alias("class"),
        F.when(is_classification(), 1.0)
        .otherwise(F.rint(scaled_label * TARGET_STEPS))
        .alias("weight"),
    )
    hot_keys = corpus.hot
    regular_rows = rows.filter(~hot_keys.is_hot()) if hot_keys else rows
    variances = _normalized_gain_variance(
        _grow_trees(
            regular_rows.repartition(get_parallelism(corpus.spark), "dataset_id"),
            "merge",
        )
    )
    if not hot_keys:
        return variances
    return variances.union(
        _normalized_gain_variance(
            _grow_trees(rows.filter(hot_keys.is_hot()), "broadcast").repartition(
                "dataset_id"
            )
        )
    )


def _count_below(value: Column, cuts: Column, low: int, high: int) -> Column:
    """Count the sorted cut points below ``value``, using a binary search unrolled into nested conditions."""
    if low == high:
        return F.lit(low)
    mid = (low + high) // 2
    lower = _count_below(value, cuts, low, mid)
    upper = _count_below(value, cuts, mid + 1, high)
    return F.when(cuts[mid] < value, upper).otherwise(lower)


def _grow_trees(rows: DataFrame, join_hint: str) -> DataFrame:
    """Return one row per dataset with its feature count (``width``) and the ``_split_columns`` of all levels."""
    trees = _with_next_level(rows, 0)
    for depth in range(1, DEPTH):
        trees = _with_next_level(
            rows.join(trees.drop("width").hint(join_hint), "dataset_id"), depth
        )
    return trees


def _split_columns(depth: int) -> list[str]:
    """List the ``(gain, feature, cut)`` columns of the nodes above ``depth``. Each is null if no split reduces impurity.

    The children of node ``n`` are ``2n + 1`` and ``2n + 2``.
    """
    return [f"split{node}" for node in range(2**depth - 1)]


def _traverse_tree(depth: int, node: int = 0) -> Column:
    """Return the node a row reaches ``depth`` levels below ``node``, or null if it reaches a leaf earlier."""
    if depth == 0:
        return F.lit(node)
    split = F.col(f"split{node}")
    goes_right = F.get("bins", split.feature) > split.cut
    left, right = (_traverse_tree(depth - 1, 2 * node + offset) for offset in (1, 2))
    return F.when(goes_right, right).when(~goes_right, left)


def _with_next_level(rows: DataFrame, depth: int) -> DataFrame:
    """Extend each tree with the best splits at ``depth``. Earlier splits are carried forward to avoid recomputation."""
    tree_cols = ["dataset_id", "width", *_split_columns(depth)]
    per_class = (
        rows.withColumns({"width": F.size("bins"), "node": _traverse_tree(depth)})
        .select(
            *tree_cols,
            "node",
            "class",
            "weight",
            F.posexplode_outer("bins").alias("feature", "bin"),
        )
        .groupBy(*tree_cols, "node", "feature", "class")
        .agg(
            F.sum("weight").alias("w"),
            F.count("*").alias("n"),
            *[
                F.expr(f"sum(if(bin <= {cut}, weight, 0)) AS w{cut}")
                for cut in range(CUTS)
            ],
            *[F.expr(f"count_if(bin <= {cut}) AS n{cut}") for cut in range(CUTS)],
        )
    )
    purity_exprs = [
        f"try_divide(sum(w{cut} * w{cut}), sum(n{cut})) + try_divide(sum(pow(w - w{cut}, 2)), sum(n) - sum(n{cut}))"
        for cut in range(CUTS)
    ]
    per_feature = per_class.groupBy(*tree_cols, "node", "feature").agg(
        F.array(*map(F.expr, purity_exprs)).alias("purities"),
        F.expr("sum(w * w) / sum(n) AS unsplit"),
    )
    best_purity = F.array_max("purities")
    parent_purity = F.col("unsplit")
    cut = F.array_position("purities", best_purity) - 1
    split = F.struct(
        (best_purity - parent_purity).alias("gain"), "feature", cut.alias("cut")
    )
    candidate_splits = per_feature.select(
        *tree_cols,
        "node",
        F.when(best_purity > parent_purity * (1 + 1e-12), split).alias("split"),
    )
    nodes = range(2**depth - 1, 2 ** (depth + 1) - 1)
    return candidate_splits.groupBy(tree_cols).agg(
        *(
            F.expr(f"max(if(node = {node}, split, NULL)) AS split{node}")
            for node in nodes
        )
    )


def _normalized_gain_variance(trees: DataFrame) -> DataFrame:
    splits = trees.select(
        "dataset_id", "width", F.inline(F.array(_split_columns(DEPTH)))
    ).filter(F.col("gain").isNotNull())
    gains = splits.groupBy("dataset_id", "width", "feature").agg(
        F.sum("gain").alias("gain")
    )
    sum_of_squares = F.sum(F.col("gain") ** 2) / F.sum("gain") ** 2
    n_features = F.max("width")
    variance = F.greatest((sum_of_squares * n_features - 1) / n_features**2, F.lit(0.0))
    return gains.groupBy("dataset_id").agg(variance.alias("feature_importance_var"))
