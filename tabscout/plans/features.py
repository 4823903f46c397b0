"""Feature engineering jobs for the large ``machine_checks`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscout.functions.values import finite
from tabscout.operators.encoding import model_matrix
from tabscout.operators.preprocessing import PreprocessedTable, preprocess
from tabscout.sources.store import Store
from tabscout.sources.tables import read_machine_checks


def preprocess_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing values and one-hot encode. Write the table with indicators and return it with category indexes."""
    preprocessed = preprocess(read_machine_checks(spark, data_dir, "label"), "label")
    write_preprocessed(Store(spark, output_dir), preprocessed)
    df = preprocessed.with_slots()
    return df.select(
        *df.drop("label").columns,
        F.lit(preprocessed.n_indicators).alias("n_indicators"),
        "label"
    )


def preprocess_table_trimmed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Like ``preprocess_table``, but also drop outlier rows and min-max scale numeric features to [0, 1]."""
    df = read_machine_checks(spark, data_dir, "label")
    preprocessed = preprocess(df, "label", remove_outliers=True, scaling="minmax")
    write_preprocessed(Store(spark, output_dir), preprocessed)
    return preprocessed.with_slots()


def model_matrix_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mean-imputed, standardised, one-hot encoded matrix for all rows, fitted on the labelled rows."""
    df = read_machine_checks(spark, data_dir, "label")
    return model_matrix(
        df.drop("label"), df.filter(F.col("label").isNotNull()), "mean", "standard"
    )


def model_matrix_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the median-imputed, one-hot encoded matrix for all rows, fitted on rows with finite ``repair_hours``."""
    df = read_machine_checks(spark, data_dir, "repair_hours")
    return model_matrix(
        df.drop("repair_hours"),
        df.filter(finite("repair_hours").isNotNull()),
        "median",
        "none",
    )


def write_preprocessed(store: Store, preprocessed: PreprocessedTable) -> None:
    """Write the preprocessed table, the indicator-to-category mapping and the preprocessing log."""
    mapping_tables = (
        {"indicators": preprocessed.indicators()}
        if preprocessed.encoding.categories
        else {}
    )
    store.write_all(prepared_table=preprocessed.with_indicators(), **mapping_tables)
    store.write_document(
        "preprocessing_log",
        {"steps": preprocessed.log, "n_indicators": preprocessed.n_indicators},
    )
