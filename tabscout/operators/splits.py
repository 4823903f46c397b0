"""Random samples, holdout splits and folds of exact sizes.

Rows are sorted by a seeded hash of their id, within each class for stratified splits, and then assigned to
splits at regular intervals. This preserves class proportions without per-class quotas, and the result is
deterministic regardless of input order, partitioning or task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabscout.functions.targets import is_classification
from tabscout.operators.corpus import LABEL, Corpus, is_feature
from tabscout.operators.ordering import with_position
from tabscout.operators.skew import HotKeys
from tabscout.runtime import run_concurrently
from tabscout.settings import (
    FOLDS,
    MAX_ROWS,
    MIN_HOLDOUT_ROWS,
    MIN_ROWS,
    SEED,
    TEST_SIZE,
)

MIN_ROWS_TO_FOLD = 4
ROWS_PER_FOLD = 5


def check_eligibility(corpus: Corpus) -> DataFrame:
    """Return ``target_summary`` with ``cv_status`` and ``holdout_status``: 'ok', or why that benchmark can't run."""
    stats, targets = run_concurrently(
        corpus.spark, [lambda: corpus.stats, lambda: corpus.targets]
    )
    feature_counts = stats.groupBy("dataset_id").agg(
        F.count_if(is_feature()).alias("n_features"),
        F.count_if(is_feature() & F.col("varying")).alias("n_varying"),
    )
    cv_status = (
        F.when(F.col("n_varying") == 0, "no_features")
        .when(F.col("n_rows") < MIN_ROWS, "too_few_rows")
        .when(F.col("n_unique") < 2, "constant_target")
    )
    holdout_status = (
        F.when(F.col("labelled_rows") == 0, "no_labels")
        .when(F.col("n_features") == 0, "no_features")
        .when(F.col("labelled_rows") < MIN_HOLDOUT_ROWS, "too_few_rows")
        .when(is_classification() & (F.col("n_unique") == 1), "one_class")
    )
    statuses = {
        "cv_status": cv_status.otherwise("ok"),
        "holdout_status": holdout_status.otherwise("ok"),
    }
    return targets.join(feature_counts, "dataset_id").withColumns(statuses)


def shuffled(
    df: DataFrame,
    hot_keys: HotKeys,
    seed: Column | int = SEED,
    strata: Sequence[Column] = (),
) -> DataFrame:
    """Add each row's random ``position`` among its dataset's ``total`` rows, keeping each stratum contiguous."""
    sort_keys = {f"_stratum{i}": stratum for i, stratum in enumerate(strata)}
    sort_keys["_draw"] = F.xxhash64(F.lit(seed).cast("bigint"), "row_id")
    return with_position(
        df.withColumns(sort_keys), [*sort_keys, "row_id"], hot_keys
    ).drop(*sort_keys)


def cap_rows(
    df: DataFrame, hot_keys: HotKeys, max_rows: int = MAX_ROWS, seed: int = SEED
) -> DataFrame:
    """Downsample each dataset that exceeds ``max_rows`` to exactly that many rows, without replacement."""
    return (
        shuffled(df, hot_keys, seed)
        .filter(F.col("position") < max_rows)
        .drop("position", "total")
    )


def holdout_plan(
    targets: DataFrame, test_size: Column | float = TEST_SIZE, seed: Column | int = SEED
) -> DataFrame:
    """Filter ``target_summary`` to splittable datasets and add ``train_rows``, ``test_rows`` and ``stratified``."""
    n_labelled = F.col("labelled_rows")
    n_classes = F.col("n_unique")
    test_rows = F.ceil(n_labelled * test_size)
    fits_all_classes = F.least(test_rows, n_labelled - test_rows) >= n_classes
    return targets.filter(n_labelled >= MIN_HOLDOUT_ROWS).withColumns(
        {
            "train_rows": n_labelled - test_rows,
            "test_rows": test_rows,
            "stratified": is_classification()
            & (n_classes > 1)
            & (F.col("smallest_class") > 1)
            & fits_all_classes,
            "seed": F.lit(seed),
        }
    )


def holdout_split(
    corpus: Corpus, plan: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the labelled rows of the datasets in ``plan`` with an ``is_test`` flag, retaining ``extra_cols``."""
    df = corpus.attach(
        corpus.labelled(), plan.select("dataset_id", "test_rows", "stratified", "seed")
    )
    df = df.select(
        "row_id", "dataset_id", "test_rows", "stratified", "seed", *LABEL, *extra_cols
    )
    df = shuffled(
        df, corpus.hot, F.col("seed"), _stratification_keys(F.col("stratified"))
    )
    # True exactly where floor(position * test_rows / total) is about to increment. The product can overflow 64 bits.
    is_test = F.expr(
        "cast(position AS decimal(19, 0)) * test_rows % total + test_rows >= total"
    )
    return df.withColumn("is_test", is_test).drop("position", "total", "seed")


def fold_plan(targets: DataFrame) -> DataFrame:
    """Filter ``target_summary`` to datasets that can be cross-validated and add ``n_folds`` and ``scored_on_train``.

    A dataset with too few labelled rows or a singleton class gets one fold and is scored on its training data.
    """
    n_labelled = F.col("labelled_rows")
    min_class_size = F.col("smallest_class")
    scored_on_train = (n_labelled < MIN_ROWS_TO_FOLD) | (
        is_classification() & (min_class_size == 1)
    )
    max_folds = F.when(is_classification(), min_class_size).otherwise(
        F.greatest(F.lit(2), F.floor(n_labelled / ROWS_PER_FOLD))
    )
    n_folds = (
        F.when(scored_on_train, 1)
        .otherwise(F.least(F.lit(FOLDS), max_folds))
        .cast("int")
    )
    eligible_df = targets.filter(
        (F.col("n_rows") >= MIN_ROWS) & (F.col("n_unique") > 1)
    )
    return eligible_df.withColumns(
        {"n_folds": n_folds, "scored_on_train": scored_on_train}
    )


def assign_folds(
    corpus: Corpus, plan: DataFrame, extra_cols: Sequence[str] = (), seed: int = SEED
) -> DataFrame:
    """Return the labelled rows of the datasets in ``plan`` with their ``fold``, retaining ``extra_cols``."""
    plan_cols = ("dataset_id", "task_type", "n_folds", "scored_on_train")
    df = corpus.attach(corpus.labelled(), plan.select(*plan_cols)).select(
        "row_id", *plan_cols, *LABEL, *extra_cols
    )
    df = shuffled(df, corpus.hot, seed, _stratification_keys(is_classification()))
    return df.withColumn(
        "fold", (F.col("position") % F.col("n_folds")).cast("int")
    ).drop("position", "total")


def deal(
    df: DataFrame, n_rows: int, n_folds: int, stratum: Column, seed: int = SEED
) -> DataFrame:
    """Assign the ``n_rows`` rows of a single table, keyed by ``row_id``, round-robin to stratified folds."""
    hot_keys = HotKeys.of_sizes(df.sparkSession, "_table", {0: n_rows}, n_rows)
    shuffled_df = shuffled(df.withColumn("_table", F.lit(0)), hot_keys, seed, [stratum])
    return shuffled_df.withColumn(
        "fold", (F.col("position") % n_folds).cast("int")
    ).drop("_table", "position", "total")


def group_folds(df: DataFrame, group_col: str) -> DataFrame:
    """Return one row per group with its ``group_size``, ``n_folds`` and ``fold``.

    Groups are assigned round-robin in order of size, so fold sizes differ by at most the size of the largest group.
    """
    group_sizes = df.groupBy(F.col(group_col).alias("row_id")).agg(
        F.count("*").cast("int").alias("group_size")
    )
    n_groups = group_sizes.count()
    n_folds = max(1, min(FOLDS, n_groups))
    folds_df = deal(group_sizes, n_groups, n_folds, F.col("group_size"))
    return folds_df.select(
        F.col("row_id").alias(group_col),
        "group_size",
        F.lit(n_folds).alias("n_folds"),
        "fold",
    )


def _stratification_keys(stratified: Column) -> list[Column]:
    return [F.when(stratified, F.col(name)) for name in LABEL]
