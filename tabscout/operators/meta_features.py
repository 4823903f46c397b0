"""Meta-features: the statistics that describe a dataset to the recommender.

All rows are included, even duplicate and unlabelled ones, but only features with at least two distinct values.
Numeric statistics impute missing values with the column mean, and are 0 if there are no numeric features.
Every function returns one row per dataset that has a non-constant feature.
"""

import math
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabscout.functions.targets import task_type
from tabscout.functions.values import snap_to_zero
from tabscout.operators.corpus import (
    COLUMN,
    Corpus,
    is_feature,
    is_numeric,
    label_summary,
    labels_at,
    number_at,
)
from tabscout.operators.covariance import covariance_summary
from tabscout.operators.ordering import with_running_total
from tabscout.operators.shallow_tree import (
    bin_index,
    importance_variance,
    quantile_cuts,
)
from tabscout.operators.skew import HotKeys
from tabscout.runtime import run_concurrently, materialize, get_parallelism
from tabscout.settings import META_FEATURES, TOLERANCE

OUTLIER_DEVIATIONS = 3.0
# Values are rounded to four decimal places when computing entropy.
ENTROPY_STEPS = 10_000
# Approximate number of rows whose values one task can count and sort without spilling.
ROWS_PER_TASK = 2**17


def describe(corpus: Corpus, with_tree: bool = True) -> DataFrame:
    """Compute ``task_type`` and all meta-features. ``with_tree=False`` skips the only one that fits a model.

    A dataset without a target is treated as if it had a constant numeric one.

    The rows are scanned three times: for column statistics, value counts and ``_build_feature_vectors``. Moments,
    entropy and quantile cuts are computed in a single pass over the value counts, so those are never materialized.
    """
    run_concurrently(corpus.spark, [lambda: corpus.stats, lambda: corpus.hot])
    cuts = quantile_cuts() if with_tree else {}
    feature_metrics = _compute_feature_metrics(
        corpus,
        lambda cells: _with_entropy(_with_deviations(cells), _power_sums(), cuts),
        with_tree,
    )
    profiles = materialize(
        _summarise_datasets(
            corpus,
            feature_metrics,
            *_mean_moments(),
            _mean_entropy(),
            *_layout_aggregates(with_tree),
        )
    )
    vectors = materialize(_build_feature_vectors(corpus, profiles))

    def compute_target_features() -> DataFrame:
        targets = materialize(label_summary(vectors))
        tasks = targets.select(
            "dataset_id",
            "task_type",
            F.coalesce("class_balance", F.lit(1.0)).alias("balance"),
        )
        return (
            _union_by_name(
                tasks, materialize(importance_variance(corpus, vectors, targets))
            )
            if with_tree
            else tasks
        )

    parts = run_concurrently(
        corpus.spark,
        [
            partial(covariance_summary, corpus, vectors, profiles),
            compute_target_features,
        ],
    )
    constant_task = F.when(
        F.col("target").isNull(), task_type(F.lit(True), F.lit(1), F.col("n_samples"))
    )
    meta_features = _merge_profiles(
        profiles.withColumn("constant_task", constant_task), *parts
    ).withColumns(
        {
            "task_type": F.coalesce("constant_task", "task_type"),
            "class_imbalance_ratio": F.col("balance"),
        }
    )
    names = [name for name in META_FEATURES if name in meta_features.columns]
    return meta_features.select(
        "dataset_id", "task_type", *[F.col(name).cast("double") for name in names]
    )


def shape(corpus: Corpus) -> DataFrame:
    """Compute dataset size, feature counts by type, missing ratio and sparsity, without imputation."""
    return _summarise_datasets(corpus, None)


def compute_moment_features(corpus: Corpus) -> DataFrame:
    """Compute ``shape`` plus mean variance, bias-corrected skewness and kurtosis, and the z-score outlier ratio."""
    cells = _with_deviations(_unaggregated_value_counts(corpus))
    return _summarise_datasets(
        corpus,
        cells.groupBy(COLUMN).agg(*_alias_columns(_power_sums())),
        *_mean_moments(),
    )


def entropy(corpus: Corpus) -> DataFrame:
    """Compute ``shape`` plus the mean entropy of the numeric features, in bits."""
    return _summarise_datasets(
        corpus,
        _with_entropy(_unaggregated_value_counts(corpus), {}, {}),
        _mean_entropy(),
    )


def compute_covariance_features(corpus: Corpus) -> DataFrame:
    """Compute ``shape`` plus the mean absolute correlation and the variance explained by two principal components."""
    profiles = _summarise_datasets(corpus, None, *_layout_aggregates(with_cuts=False))
    return _merge_profiles(
        profiles,
        covariance_summary(corpus, _build_feature_vectors(corpus, profiles), profiles),
    )


def compute_importance_features(corpus: Corpus) -> DataFrame:
    """Compute ``shape`` plus the variance of a shallow tree's feature importances."""
    cuts = _compute_feature_metrics(
        corpus,
        lambda cells: cells.groupBy(COLUMN).agg(*_alias_columns(quantile_cuts())),
        ranked=True,
    )
    profiles = materialize(
        _summarise_datasets(corpus, cuts, *_layout_aggregates(with_cuts=True))
    )
    vectors = materialize(_build_feature_vectors(corpus, profiles).drop("x"))
    return _merge_profiles(
        profiles,
        importance_variance(corpus, vectors, materialize(label_summary(vectors))),
    )


def format_profile(meta_features: DataFrame) -> DataFrame:
    """Unpivot the result of ``describe`` to one row per meta-feature, with a display name and a rank by value."""
    long_df = meta_features.drop("task_type").unpivot(
        "dataset_id", None, "feature", "value"
    )
    long_df = long_df.withColumn("feature", F.initcap(F.translate("feature", "_", " ")))
    rank_window = Window.partitionBy("dataset_id").orderBy(F.desc("value"), "feature")
    return long_df.withColumn("rank", F.row_number().over(rank_window))


def non_constant_features(corpus: Corpus) -> DataFrame:
    return corpus.stats.filter(F.col("varying") & is_feature())


def _numeric_features(corpus: Corpus) -> DataFrame:
    return non_constant_features(corpus).filter(is_numeric()).drop("column_name")


def _unaggregated_value_counts(corpus: Corpus) -> DataFrame:
    """Return value counts like those in ``_compute_feature_metrics``, but with one row per cell."""
    return corpus.numbers_of(_numeric_features(corpus)).withColumn("copies", F.lit(1))


def _compute_feature_metrics(
    corpus: Corpus, metric_fn: Callable[[DataFrame], DataFrame], ranked: bool
) -> DataFrame:
    """Apply ``metric_fn`` to each numeric feature's value counts (``value``, ``copies``) joined to ``column_stats``.

    If ``ranked``, ``before`` counts the column's smaller values. Cells of non-hot datasets are shuffled once, by column
    and before enrichment, and later steps reuse that partitioning. Only columns of hot datasets are split further.
    """
    hot_keys = corpus.hot
    cells = corpus.numbers()
    features = _numeric_features(corpus)

    def count_values(df: DataFrame, split_keys: HotKeys) -> DataFrame:
        counts = df.groupBy(*COLUMN, "value").agg(F.count("*").alias("copies"))
        return (
            with_running_total(counts, COLUMN, ["value"], "copies", split_keys)
            if ranked
            else counts
        )

    n_partitions = max(
        get_parallelism(corpus.spark), math.ceil(hot_keys.total / ROWS_PER_TASK)
    )
    non_hot_cells = (
        cells.filter(~hot_keys.is_hot()) if hot_keys else cells
    ).repartition(n_partitions, *COLUMN)
    feature_metrics = metric_fn(
        count_values(non_hot_cells, HotKeys(hot_keys.key, {})).join(
            features.hint("merge"), COLUMN
        )
    )
    if not hot_keys:
        return feature_metrics
    hot_features = F.broadcast(features.filter(hot_keys.is_hot()))
    return feature_metrics.union(
        metric_fn(
            count_values(cells.filter(hot_keys.is_hot()), hot_keys).join(
                hot_features, COLUMN
            )
        )
    )


def _summarise_datasets(
    corpus: Corpus, feature_metrics: DataFrame | None, *aggregates: Column
) -> DataFrame:
    """Compute ``shape`` plus ``aggregates`` of the non-constant features and target, joined to ``feature_metrics``."""
    columns = corpus.stats.filter(F.col("varying") | F.col("is_target"))
    if feature_metrics is not None:
        columns = columns.join(feature_metrics.hint("merge"), COLUMN, "left")
    null_count = F.col("n_rows") - F.col("non_null")
    n_cells, n_missing, n_zero_or_missing = (
        F.sum(F.when(is_feature(), count))
        for count in (F.col("n_rows"), null_count, F.col("zeros") + null_count)
    )
    summary = columns.groupBy("dataset_id").agg(
        F.max("n_rows").alias("n_samples"),
        F.count_if(is_feature()).cast("int").alias("n_features"),
        F.count_if(is_feature() & is_numeric()).cast("int").alias("n_numeric"),
        F.count_if(is_feature() & ~is_numeric()).cast("int").alias("n_categorical"),
        F.try_divide(n_missing, n_cells).alias("missing_ratio"),
        F.try_divide(F.greatest(n_missing, n_zero_or_missing), n_cells).alias(
            "feature_sparsity"
        ),
        *aggregates,
    )
    return summary.filter(F.col("n_features") > 0).fillna(0)


def _layout_aggregates(with_cuts: bool) -> list[Column]:
    """Return aggregate expressions for a dataset's ``target`` and the ``layout`` of its numeric features."""
    cuts = F.array(*quantile_cuts()) if with_cuts else F.lit(None).cast("array<double>")
    feature = F.struct(
        "col_no", "mean", _value_range().alias("span"), cuts.alias("cuts")
    )
    return [
        F.sort_array(
            F.collect_list(F.when(is_feature() & is_numeric(), feature))
        ).alias("layout"),
        F.max(
            F.when(
                F.col("is_target"), F.struct("col_no", is_numeric().alias("numeric"))
            )
        ).alias("target"),
    ]


def _build_feature_vectors(corpus: Corpus, profiles: DataFrame) -> DataFrame:
    """Return each row's label and imputed numeric features, centred and scaled in ``x`` and as the tree's ``bins``."""
    imputed = F.transform(
        "layout", lambda column: F.coalesce(number_at(column.col_no), column.mean)
    )
    columns = labels_at(F.col("target.col_no"), F.col("target.numeric")) | {
        "x": F.zip_with(
            imputed, "layout", lambda value, column: (value - column.mean) / column.span
        ),
        "bins": F.zip_with(
            imputed, "layout", lambda value, column: bin_index(value, column.cuts)
        ),
    }
    rows = corpus.attach(
        corpus.spread_rows(), profiles.select("dataset_id", "layout", "target")
    )
    return rows.withColumns(columns).select("dataset_id", "row_id", *columns)


def _value_range() -> Column:
    return F.col("max_value") - F.col("min_value")


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _union_by_name(*parts: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)


def _merge_profiles(profiles: DataFrame, *parts: DataFrame) -> DataFrame:
    """Add the columns of ``parts`` to each profile, defaulting to 0. Uses a single aggregation instead of joins."""
    unioned = _union_by_name(profiles.drop("layout", "target"), *parts)
    merged = unioned.groupBy("dataset_id").agg(
        *(F.expr(f"max({name}) AS {name}") for name in unioned.columns[1:])
    )
    return merged.filter(F.col("n_samples").isNotNull()).fillna(0)


def _with_deviations(cells: DataFrame) -> DataFrame:
    """Add the outlier flag ``far`` and the deviation from the mean ``d``, range-scaled to keep its powers bounded."""
    imputed_variance = (
        F.col("variance") * (F.col("non_null") - 1) / (F.col("n_rows") - 1)
    )
    deviation = F.col("value") - F.col("mean")
    is_outlier = F.abs(deviation) > (OUTLIER_DEVIATIONS + TOLERANCE) * F.sqrt(
        imputed_variance
    )
    return cells.withColumns({"d": deviation / _value_range(), "far": is_outlier})


def _power_sums() -> dict[str, Column]:
    """Return power sums and the outlier count for ``_with_deviations`` output. Mean-imputed values contribute 0."""
    powers = {
        f"d{power}": F.expr(f"sum(copies * {' * '.join('d' * power)})")
        for power in (1, 2, 3, 4)
    }
    return powers | {"outliers": F.expr("sum(if(far, copies, 0))")}


def _mean_moments() -> list[Column]:
    """Return dataset-level moment and outlier aggregates based on each column's ``_power_sums``."""
    n = F.col("n_rows").cast("double")
    n_non_null = F.col("non_null")
    # d1 is the rounding error of the mean, which matters for large values with a small spread.
    d1, d2, d3, d4 = (F.try_divide(f"d{power}", n_non_null) for power in (1, 2, 3, 4))
    m2 = (d2 - d1**2) * n_non_null / n
    m3 = (d3 - 3 * d1 * d2 + 2 * d1**3) * n_non_null / n
    m4 = (d4 - 4 * d1 * d3 + 6 * d1**2 * d2 - 3 * d1**4) * n_non_null / n
    skewness = F.when(n > 2, F.try_divide(m3, m2**1.5) * F.sqrt(n * (n - 1)) / (n - 2))
    kurtosis = F.when(
        n > 3,
        ((n + 1) * (F.try_divide(m4, m2**2) - 3) + 6) * (n - 1) / ((n - 2) * (n - 3)),
    )
    return [
        F.avg(F.try_divide(m2 * _value_range() * _value_range() * n, n - 1)).alias(
            "mean_variance"
        ),
        snap_to_zero(F.avg(skewness)).alias("mean_skewness"),
        snap_to_zero(F.avg(kurtosis)).alias("mean_kurtosis"),
        F.try_divide(F.sum("outliers"), F.sum(F.when(is_feature(), n))).alias(
            "outlier_percentage"
        ),
    ]


def _with_entropy(
    cells: DataFrame, sums: Mapping[str, Column], maxima: Mapping[str, Column]
) -> DataFrame:
    """Aggregate each column's ``sums``, ``maxima``, count of values ``at_mean`` and entropy ``bits`` of the rest.

    Values are first grouped by rounded value. The mean's bucket is kept separate, as missing values are added later.
    """
    rounded = F.rint(F.col("value") * ENTROPY_STEPS)
    at_mean = F.col("at_mean")
    cells = cells.withColumn(
        "at_mean", rounded == F.rint(F.col("mean") * ENTROPY_STEPS)
    )
    buckets = cells.groupBy(*COLUMN, "n_rows", "at_mean", rounded).agg(
        F.sum("copies").alias("copies"), *_alias_columns(sums), *_alias_columns(maxima)
    )
    return buckets.groupBy(COLUMN).agg(
        F.sum(F.when(at_mean, 0.0).otherwise(_entropy_term(F.col("copies")))).alias(
            "bits"
        ),
        F.sum(F.when(at_mean, F.col("copies")).otherwise(0)).alias("at_mean"),
        *(F.sum(name).alias(name) for name in sums),
        *(F.max(name).alias(name) for name in maxima),
    )


def _mean_entropy() -> Column:
    return F.avg(
        F.col("bits") + _entropy_term(F.expr("at_mean + n_rows - non_null"))
    ).alias("mean_entropy")


def _entropy_term(copies: Column) -> Column:
    probability = copies / F.col("n_rows")
    return -probability * F.log2(probability + 1e-12)
