"""Schemas and readers for the input tables, each stored as one Parquet file or folder."""

from pyspark.sql import DataFrame, SparkSession

from tabscout.settings import CLASSIFICATION, META_COLUMNS, REGRESSION

SCHEMAS = {
    "dataset_catalog": "dataset_id bigint, name string, number_of_instances double, default_target_attribute string",
    "dataset_columns": "dataset_id bigint, col_no int, column_name string, data_type string",
    "dataset_rows": """row_id bigint, dataset_id bigint, cells array<struct<num: double, txt: string>>,
        loaded_at timestamp""",
    "machine_checks": """row_id bigint, age_years double, load_kw double, load_hp double, temperature double,
        vibration double, humidity double, fault_count bigint, firmware bigint, spare_gauge double,
        outdoor boolean, site string, shift string, material string, label string, repair_hours double""",
    "csv_uploads": """upload_id bigint, session_id bigint, uploaded_at timestamp, file_name string,
        content string, target_column string, analysis_mode string, test_size double, random_state int""",
    "api_requests": "request_id bigint, received_at timestamp, body string",
    "candidate_models": "model string, ordinal int, classifies boolean, regresses boolean, needs_scaling boolean",
    "meta_records": "dataset_id bigint, dataset_name string, task_type string, n_rows bigint, n_cols bigint, "
    + ", ".join(f"{name} double" for name in META_COLUMNS),
    "model_runs": """run_id bigint, dataset_id bigint, model string, score double, training_time double,
        inference_time double, skipped boolean, reason string, finished_at timestamp""",
    "fold_predictions": "dataset_id bigint, model string, row_no bigint, fold int, actual string, predicted string",
    "ranker_scores": "dataset_id bigint, mode string, model string, score double",
    "automl_results": "dataset_id bigint, tool string, score double, elapsed_seconds double, error string",
}

# Task type for each target column of machine_checks. A job that uses one target ignores the other.
MACHINE_TARGETS = {"label": CLASSIFICATION, "repair_hours": REGRESSION}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, inferring the schema if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_machine_checks(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Read the row id, the features and the given target column from ``machine_checks``."""
    return read_table(spark, data_dir, "machine_checks").drop(
        *MACHINE_TARGETS.keys() - {target}
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table from ``data_dir`` as a file stream."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source accepts a single file only as a glob pattern. This pattern also matches a folder.
    return reader.parquet(f"{data_dir}/{name}[.]parquet")
