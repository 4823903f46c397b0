"""Jobs that profile datasets and tables by task type and meta-features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscout.operators import meta_features
from tabscout.operators.corpus import target_summary
from tabscout.settings import MIN_ROWS
from tabscout.sources.datasets import read_corpus, tables_as_corpus
from tabscout.sources.store import Store
from tabscout.sources.tables import read_machine_checks, read_table

# Warehouse tables to profile, mapped to their target columns.
WAREHOUSE_TARGETS = {
    "lineitem": "l_returnflag",
    "orders": "o_orderstatus",
    "customer": "c_mktsegment",
    "part": "p_retailprice",
    "supplier": "s_acctbal",
    "events": "event_type",
    "nation": "n_regionkey",
}


def corpus_meta_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each dataset's task type and 16 meta-features, and write them as a table."""
    return Store(spark, output_dir).write(
        "meta_features", meta_features.describe(read_corpus(spark, data_dir))
    )


def target_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dataset's task type, target completeness and class balance."""
    corpus = read_corpus(spark, data_dir)
    return target_summary(corpus.columns, corpus.with_labels()).select(
        "dataset_id",
        "target",
        "task_type",
        "labelled_rows",
        "missing_targets",
        "n_unique",
        "class_balance",
    )


def meta_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dataset's size, feature counts by type, missing value ratio and sparsity."""
    return meta_features.shape(read_corpus(spark, data_dir))


def meta_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the variance, skewness, kurtosis and z-score outliers of each dataset's numeric features."""
    return meta_features.compute_moment_features(read_corpus(spark, data_dir)).select(
        "dataset_id",
        "mean_variance",
        "mean_skewness",
        "mean_kurtosis",
        "outlier_percentage",
    )


def meta_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean entropy, in bits, of each dataset's numeric features."""
    return meta_features.entropy(read_corpus(spark, data_dir)).select(
        "dataset_id", "n_numeric", "mean_entropy"
    )


def meta_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute pairwise correlation of each dataset's numeric features."""
    n_pairs = F.expr("bigint(n_numeric) * (n_numeric - 1) div 2 AS n_pairs")
    return meta_features.compute_covariance_features(
        read_corpus(spark, data_dir)
    ).select("dataset_id", n_pairs, "mean_abs_correlation")


def meta_pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance explained by each dataset's first two principal components."""
    return meta_features.compute_covariance_features(
        read_corpus(spark, data_dir)
    ).select("dataset_id", "n_numeric", "pca_component_1_var", "pca_component_2_var")


def meta_importance_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance of feature importances from one shallow decision tree per dataset."""
    importance_df = meta_features.compute_importance_features(
        read_corpus(spark, data_dir)
    )
    return importance_df.select("dataset_id", "n_numeric", "feature_importance_var")


def table_meta_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the model-free meta-features of ``machine_checks`` with display names, sorted by descending value."""
    corpus = tables_as_corpus(
        [(read_machine_checks(spark, data_dir, "label"), "label")]
    )
    return meta_features.format_profile(
        meta_features.describe(corpus, with_tree=False)
    ).drop("dataset_id")


def warehouse_tables_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile tables of different schemas in one query plan, excluding those with too few rows or a constant target."""
    tables = [
        (read_table(spark, data_dir, name), target)
        for name, target in WAREHOUSE_TARGETS.items()
    ]
    corpus = tables_as_corpus(tables)
    profiles = meta_features.describe(corpus, with_tree=False)
    eligible_df = corpus.targets.filter(
        (F.col("n_rows") >= MIN_ROWS) & (F.col("n_unique") > 1)
    )
    table_name = F.lit(list(WAREHOUSE_TARGETS))[F.col("dataset_id")].alias("table_name")
    return profiles.join(eligible_df, "dataset_id", "left_semi").select(
        table_name, *profiles.columns[1:]
    )
