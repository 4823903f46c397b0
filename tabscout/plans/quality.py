"""Data quality and profiling jobs for datasets and tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscout.operators import correlation, distributions, quality
from tabscout.operators.quantiles import estimated_quartiles
from tabscout.operators.tables import columns_of
from tabscout.runtime import materialize
from tabscout.settings import NUMBER_TYPES
from tabscout.sources.datasets import (
    mark_catalog_targets,
    read_corpus,
    tables_as_corpus,
)
from tabscout.sources.store import Store
from tabscout.sources.tables import read_machine_checks, read_table


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each dataset's rows, columns, missing values, duplicates and bytes."""
    return quality.summarize_datasets(read_corpus(spark, data_dir, with_targets=False))


def dataset_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute a readiness score and warnings for each dataset, and write its health report as JSON."""
    health = Store(spark, output_dir).write(
        "health_reports", quality.health(read_corpus(spark, data_dir)), "json"
    )
    return health.select(
        "dataset_id",
        "task_type",
        "n_rows",
        "missing_ratio",
        "duplicate_rows",
        "high_cardinality_columns",
        "target_missing",
        "class_balance",
        "readiness_score",
        "warnings",
    )


def eda_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive cleaning advice from missing values, correlations and outliers, and write a text report per dataset."""
    corpus = read_corpus(spark, data_dir)
    advice = materialize(quality.cleaning_advice(corpus))
    Store(spark, output_dir).write(
        "eda_reports",
        quality.build_advice_reports(corpus, advice).select("line"),
        "text",
    )
    return advice.select(
        "dataset_id", "advice", "col_no", "other_col_no", "column_name", "measure"
    )


def table_cleaning_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``eda_report`` cleaning advice for ``machine_checks`` and its label, formatted as sentences."""
    corpus = tables_as_corpus(
        [(read_machine_checks(spark, data_dir, "label"), "label")]
    )
    return quality.cleaning_advice(corpus).select(
        "advice", "column_name", "other_name", "measure", "sentence"
    )


def column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage and cardinality per column, flagging those with the most missing values or high cardinality."""
    return quality.coverage(read_corpus(spark, data_dir, with_targets=False))


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each categorical column's cardinality and flag it if too high for one-hot encoding."""
    return quality.estimated_cardinality(
        read_corpus(spark, data_dir, with_targets=False)
    )


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each dataset's target from its column names, and include the catalog target for comparison."""
    columns, catalog = (
        read_table(spark, data_dir, name)
        for name in ("dataset_columns", "dataset_catalog")
    )
    roles = quality.assign_column_roles(mark_catalog_targets(columns, catalog))
    return roles.select(
        "dataset_id",
        "col_no",
        "column_name",
        "role",
        F.col("is_target").alias("catalog_target"),
    )


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated pairs of numeric columns in each dataset."""
    return correlation.find_redundant_pairs(
        read_corpus(spark, data_dir, with_targets=False)
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full correlation matrix of the numeric ``machine_checks`` columns in long format, to two decimals."""
    table = read_table(spark, data_dir, "machine_checks")
    numeric_cols = columns_of(table, NUMBER_TYPES)
    matrix = correlation.correlation_matrices(
        tables_as_corpus([(table.select("row_id", *numeric_cols), None)])
    )
    return matrix.selectExpr(
        "name_a AS feature_x", "name_b AS feature_y", "n_rows", "correlation"
    )


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values outside the IQR fences for each numeric feature of each dataset."""
    return quality.count_iqr_outliers(read_corpus(spark, data_dir))


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and median of each numeric feature in ``machine_checks``, and count its outliers."""
    table = read_machine_checks(spark, data_dir, "label")
    return estimated_quartiles(table, columns_of(table, NUMBER_TYPES))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12 most frequent classes of each classification dataset."""
    classes = distributions.commonest_classes(read_corpus(spark, data_dir))
    return classes.select("dataset_id", "rank", "label_number", "label_text", "n_rows")


def target_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of each regression dataset's target, using equal-width bins with round-number edges."""
    bins = distributions.histogram(read_corpus(spark, data_dir))
    return bins.select("dataset_id", "bin_no", "bin_start", "bin_width", "n_rows")


def dataset_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each dataset and map it to its canonical dataset, the first one with identical content."""
    return quality.with_canonical_dataset_id(
        quality.compute_fingerprints(read_corpus(spark, data_dir, with_targets=False))
    )
