"""Jobs that clean, sample and split every dataset in the corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscout.operators import cleaning, splits
from tabscout.operators.corpus import is_feature
from tabscout.operators.skew import HotKeys
from tabscout.runtime import run_concurrently
from tabscout.settings import MAX_ROWS
from tabscout.sources.datasets import read_corpus, write_corpus
from tabscout.sources.store import Store
from tabscout.sources.tables import read_table

QUICK_LOOK_ROWS = 100


def column_pruning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check every feature, write the corpus without empty or constant features, and list datasets with none left."""
    corpus = read_corpus(spark, data_dir)
    store = Store(spark, output_dir)
    feature_counts = corpus.stats.groupBy("dataset_id").agg(
        F.count_if(is_feature() & F.col("varying")).alias("kept")
    )
    writes = [
        lambda: write_corpus(store, cleaning.drop_constant_features(corpus)),
        lambda: store.write(
            "datasets_without_features", feature_counts.filter("kept = 0").drop("kept")
        ),
    ]
    run_concurrently(spark, writes)
    return cleaning.pruning_verdicts(corpus)


def deduplicate_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate each dataset, keeping first occurrences. Write the corpus and return each row's occurrence count."""
    corpus = read_corpus(spark, data_dir, with_targets=False)
    deduplicated = write_corpus(
        Store(spark, output_dir),
        cleaning.drop_duplicates(corpus.keep_columns(corpus.columns)),
    )
    return deduplicated.rows.select("row_id", "dataset_id", "copies")


def iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with no IQR outliers or missing values in any integer or real feature."""
    return cleaning.drop_outlier_rows(read_corpus(spark, data_dir)).rows.select(
        "row_id", "dataset_id"
    )


def impute_missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imputation values for each missing feature cell: its column's mean and median, or its mode."""
    cells = cleaning.filled_cells(read_corpus(spark, data_dir))
    return cells.select(
        "row_id", "col_no", "dataset_id", "mean_fill", "median_fill", "mode_fill"
    )


def label_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each classification dataset's labels as zero-based indexes, and write the index-to-label mapping."""
    corpus = read_corpus(spark, data_dir).targets_only()
    indexes = Store(spark, output_dir).write(
        "class_labels", cleaning.class_indexes(corpus)
    )
    return cleaning.encode_labels(corpus, indexes).select(
        "row_id", "dataset_id", "class_index", "n_classes"
    )


def dataset_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each dataset is eligible for cross-validation and holdout benchmarks, with the reason if not."""
    statuses = splits.check_eligibility(read_corpus(spark, data_dir))
    return statuses.select(
        "dataset_id", "n_rows", "labelled_rows", "cv_status", "holdout_status"
    )


def sample_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the rows randomly sampled from each dataset under the default and preview row limits."""
    df = read_table(spark, data_dir, "dataset_rows").select("row_id", "dataset_id")
    return splits.shuffled(df, HotKeys.find(df, "dataset_id")).select(
        "row_id",
        "dataset_id",
        F.col("total").alias("n_rows"),
        (F.col("position") < MAX_ROWS).alias("in_default"),
        (F.col("position") < QUICK_LOOK_ROWS).alias("in_quick"),
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 20% (rounded up) of each dataset's labelled rows, stratified where possible."""
    corpus = read_corpus(spark, data_dir)
    split_df = splits.holdout_split(corpus, splits.holdout_plan(corpus.targets))
    return split_df.select("row_id", "dataset_id", "test_rows", "stratified", "is_test")


def cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign each dataset's labelled rows to evenly sized folds, stratified for classification."""
    corpus = read_corpus(spark, data_dir)
    folds_df = splits.assign_folds(corpus, splits.fold_plan(corpus.targets))
    return folds_df.select(
        "row_id", "dataset_id", "task_type", "n_folds", "scored_on_train", "fold"
    )
