"""Load a corpus from the dataset repository's tables or from ordinary typed tables."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabscout.functions.targets import parse_single_target
from tabscout.functions.values import named
from tabscout.operators.corpus import Corpus
from tabscout.operators.skew import SALT_COL
from tabscout.operators.tables import ROW_ID, column_types
from tabscout.runtime import run_concurrently, create_local_dataframe, materialize
from tabscout.settings import NUMERIC_TYPES
from tabscout.sources.store import Store
from tabscout.sources.tables import SCHEMAS, read_table


def read_corpus(
    spark: SparkSession,
    data_dir: str,
    with_targets: bool = True,
    loaded_before: datetime | None = None,
) -> Corpus:
    """Read all datasets in the repository, optionally as of a point in time. The catalog is only read for targets."""
    columns, rows = (
        read_table(spark, data_dir, name)
        for name in ("dataset_columns", "dataset_rows")
    )
    if loaded_before:
        rows = rows.filter(F.col("loaded_at") < loaded_before)
    if not with_targets:
        return Corpus(
            columns.withColumn("is_target", F.lit(False)),
            split_cells_by_type(rows),
            columns.count(),
        )
    marked_columns = mark_catalog_targets(
        columns, read_table(spark, data_dir, "dataset_catalog")
    )
    marked_columns, n_columns = run_concurrently(
        spark, [partial(materialize, marked_columns), columns.count]
    )
    return Corpus(marked_columns, split_cells_by_type(rows), n_columns)


def split_cells_by_type(rows: DataFrame) -> DataFrame:
    """Split ``cells`` into numeric and string arrays, so that column pruning can skip the one a job doesn't use."""
    return rows.withColumns(
        {"nums": F.col("cells.num"), "txts": F.col("cells.txt")}
    ).drop("cells", "loaded_at")


def mark_catalog_targets(columns: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``is_target``, true for the first column whose name matches the dataset's single catalog target."""
    targets = catalog.select(
        "dataset_id",
        parse_single_target(F.col("default_target_attribute")).alias("_target"),
    )
    matching_col_no = F.when(F.col("column_name") == F.col("_target"), F.col("col_no"))
    is_target = F.col("col_no").eqNullSafe(
        F.min(matching_col_no).over(Window.partitionBy("dataset_id"))
    )
    return (
        columns.join(targets, "dataset_id", "left")
        .withColumn("is_target", is_target)
        .drop("_target")
    )


def write_corpus(store: Store, corpus: Corpus) -> Corpus:
    """Write a corpus in the repository's table layout and read it back."""
    cells = F.arrays_zip(F.col("nums").alias("num"), F.col("txts").alias("txt"))
    zipped_rows = corpus.rows.withColumn("cells", cells).drop("nums", "txts", SALT_COL)
    columns, rows = store.write_all(
        dataset_columns=corpus.columns, dataset_rows=zipped_rows
    )
    return Corpus(columns, split_cells_by_type(rows), corpus.column_bound)


def tables_as_corpus(tables: Sequence[tuple[DataFrame, str | None]]) -> Corpus:
    """Build a corpus from ``(table, target)`` pairs, assigning dataset IDs 0, 1, ... A target may be ``None``.

    A ``row_id`` column is used as the row identifier, not as data. If it is missing, a hash of the row is used instead.
    That is sufficient for profiling, but call ``with_row_ids`` before splitting the data.
    """
    columns, row_dfs = [], []
    for dataset_id, (table, target) in enumerate(tables):
        types = column_types(table)
        if target is not None and target not in types:
            raise ValueError(
                f"The table has no column '{target}' to use as the target."
            )
        columns += [
            (dataset_id, i, name, dtype, name == target)
            for i, (name, dtype) in enumerate(types.items())
        ]
        row_id = (
            F.col(ROW_ID).cast("bigint")
            if ROW_ID in table.columns
            else F.xxhash64(*map(named, types))
        )
        numeric_cols = [name for name, dtype in types.items() if dtype in NUMERIC_TYPES]
        row_dfs.append(
            table.select(
                F.lit(dataset_id).cast("bigint").alias("dataset_id"),
                row_id.alias("row_id"),
                _build_cell_array(list(types), set(numeric_cols), "double").alias(
                    "nums"
                ),
                _build_cell_array(
                    list(types), types.keys() - numeric_cols, "string"
                ).alias("txts"),
            )
        )
    schema = SCHEMAS["dataset_columns"] + ", is_target boolean"
    return Corpus(
        create_local_dataframe(row_dfs[0].sparkSession, columns, schema),
        reduce(DataFrame.union, row_dfs),
        len(columns),
    )


def _build_cell_array(
    all_cols: list[str], selected_cols: set[str], dtype: str
) -> Column:
    return F.array(
        *[
            (named(name) if name in selected_cols else F.lit(None)).cast(dtype)
            for name in all_cols
        ]
    )
