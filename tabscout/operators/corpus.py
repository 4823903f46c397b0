"""Store datasets with different schemas in two DataFrames so a single query plan can process them all."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabscout.functions.targets import is_classification, task_type
from tabscout.functions.values import finite, zero_if_null
from tabscout.operators.skew import SALT_COL, HotKeys
from tabscout.runtime import run_concurrently, materialize, locked_cached_property
from tabscout.settings import NUMBER_TYPES, NUMERIC_TYPES

# Maximum total column count at which per-column statistics are still small enough to broadcast.
MAX_BROADCAST_COLUMNS = 200_000
# Inputs up to this row count often fit in a single row group, which only one task can read.
MAX_ROWS_TO_SPREAD = 2**20

COLUMN = ["dataset_id", "col_no"]
LABEL = ("label_number", "label_text")


def is_numeric() -> Column:
    return F.col("data_type").isin(*NUMERIC_TYPES)


def is_number() -> Column:
    """Return a predicate that matches numeric columns, excluding booleans."""
    return F.col("data_type").isin(*NUMBER_TYPES)


def is_feature() -> Column:
    return ~F.col("is_target")


def has_label() -> Column:
    return F.col("label_number").isNotNull() | F.col("label_text").isNotNull()


def label_as_text() -> Column:
    return F.coalesce("label_text", F.col("label_number").cast("string"))


def number_at(col_no: Column) -> Column:
    return finite(F.get("nums", col_no))


def text_at(col_no: Column) -> Column:
    return F.get("txts", col_no)


def labels_at(col_no: Column, numeric: Column) -> dict[str, Column]:
    return {
        "label_number": F.when(numeric, number_at(col_no)),
        "label_text": F.when(~numeric, text_at(col_no)),
    }


@dataclass(frozen=True)
class Corpus:
    """Column metadata and row data for a collection of datasets.

    ``columns`` has ``dataset_id, col_no, column_name, data_type, is_target``. ``rows`` has ``dataset_id,
    row_id, nums, txts``: numeric values are stored at ``nums[col_no]`` and categorical values at
    ``txts[col_no]``. Null, NaN, infinite and absent values are treated as missing; extra elements are ignored.
    ``column_bound`` is an upper bound on the row count of ``columns``.
    """

    columns: DataFrame
    rows: DataFrame
    column_bound: int

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @locked_cached_property
    def hot(self) -> HotKeys:
        """Hot keys identifying the datasets that are too large for a single task."""
        return HotKeys.find(self.rows, "dataset_id")

    @locked_cached_property
    def stats(self) -> DataFrame:
        """The result of ``column_stats``, materialized on first access."""
        return materialize(column_stats(self))

    @locked_cached_property
    def targets(self) -> DataFrame:
        """The result of ``target_summary``, materialized on first access."""
        return materialize(target_summary(self.columns, self.with_labels()))

    def attach(
        self, rows: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join rows to a dataset- or column-level lookup, using a broadcast or salted join to avoid skew.

        With too many columns to broadcast, the result keeps its salt column so later joins can avoid another shuffle.
        """
        if self.column_bound <= MAX_BROADCAST_COLUMNS:
            return rows.join(F.broadcast(lookup), "dataset_id", how)
        return self._salted(rows).join(
            self.hot.replicated(lookup), ["dataset_id", SALT_COL], how
        )

    def only(self, datasets: DataFrame) -> Self:
        """Filter the corpus to the IDs in ``datasets``, which must have at most one row per corpus dataset."""
        ids = datasets.select("dataset_id")
        columns = self.columns.join(ids, "dataset_id", "left_semi")
        return replace(
            self, columns=columns, rows=self.attach(self.rows, ids, "left_semi")
        )

    def among(self, ids: Sequence[int]) -> Self:
        """Filter to a short list of dataset IDs. Unlike the join in ``only``, this allows predicate pushdown."""
        id_filter = F.col("dataset_id").isin(list(ids))
        columns = self.columns.filter(id_filter)
        return type(self)(columns, self.rows.filter(id_filter), columns.count())

    def materialized(self) -> Self:
        """Return a materialized copy. Use this for a derived corpus that will be scanned repeatedly."""
        jobs = [partial(materialize, self.columns), partial(materialize, self.rows)]
        return type(self)(*run_concurrently(self.spark, jobs), self.column_bound)

    def spread_rows(self) -> DataFrame:
        """Return rows for expensive operations, repartitioned by dataset across all cores if the corpus is small."""
        if self.hot.total > MAX_ROWS_TO_SPREAD:
            return self.rows
        return self._salted(self.rows).repartition(
            self.spark.sparkContext.defaultParallelism, "dataset_id", SALT_COL
        )

    def sizes(self) -> DataFrame:
        return self.rows.groupBy("dataset_id").agg(F.count("*").alias("n_rows"))

    def numbers(self) -> DataFrame:
        """Return a ``(dataset_id, col_no, value)`` row per finite value in ``nums``, regardless of declared type.

        Aggregating these before joining the column metadata avoids a row-level join.
        """
        return self._values("nums", finite("value"))

    def texts(self) -> DataFrame:
        """Return the non-null values in ``txts``, in the same format as ``numbers``."""
        return self._values("txts", F.col("value"))

    def numbers_of(self, columns: DataFrame) -> DataFrame:
        """Return one row per non-missing ``value`` in the given numeric columns, with its column metadata."""
        cells = self.attach(self.rows, columns).withColumn(
            "value", number_at(F.col("col_no"))
        )
        return cells.filter(F.col("value").isNotNull()).select(
            *columns.columns, "value"
        )

    def with_labels(self) -> DataFrame:
        """Return rows from datasets that have a target, adding its value as ``label_number`` or ``label_text``."""
        target = self.columns.filter("is_target").select(
            "dataset_id", "col_no", is_numeric().alias("numeric")
        )
        labels = labels_at(F.col("col_no"), F.col("numeric"))
        return (
            self.attach(self.rows, target).withColumns(labels).drop("col_no", "numeric")
        )

    def labelled(self) -> DataFrame:
        """Return the rows from ``with_labels`` that have a non-null label."""
        return self.with_labels().filter(has_label())

    def packed(self, rows: DataFrame, columns: DataFrame) -> DataFrame:
        """Compact ``nums`` and ``txts`` to the given columns, normalizing missing values to null.

        Two packed rows from the same dataset are equal if and only if they contain the same values.
        """
        layout = columns.groupBy("dataset_id").agg(
            F.sort_array(F.collect_list(F.when(is_numeric(), F.col("col_no")))).alias(
                "_numeric"
            ),
            F.sort_array(F.collect_list(F.when(~is_numeric(), F.col("col_no")))).alias(
                "_categorical"
            ),
        )
        cells = {
            "nums": F.transform("_numeric", number_at),
            "txts": F.transform("_categorical", text_at),
        }
        return (
            self.attach(rows, layout)
            .withColumns(cells)
            .drop("_numeric", "_categorical")
        )

    def keep_columns(self, columns: DataFrame, target_last: bool = False) -> Self:
        """Select the given columns, renumber them from 0 and normalize missing values to null."""
        order = ["is_target", "col_no"] if target_last else ["col_no"]
        layout_entry = F.struct(*order, is_numeric().alias("numeric"))
        layout = columns.groupBy("dataset_id").agg(
            F.sort_array(F.collect_list(layout_entry)).alias("layout")
        )
        rows = self.attach(self.rows, layout).select(
            "dataset_id",
            "row_id",
            F.transform(
                "layout",
                lambda column: F.when(column.numeric, number_at(column.col_no)),
            ).alias("nums"),
            F.transform(
                "layout", lambda column: F.when(~column.numeric, text_at(column.col_no))
            ).alias("txts"),
        )
        new_col_no = (
            F.row_number().over(Window.partitionBy("dataset_id").orderBy(order)) - 1
        )
        return replace(
            self,
            columns=columns.select(self.columns.columns).withColumn(
                "col_no", new_col_no
            ),
            rows=rows,
        )

    def targets_only(self) -> Self:
        """Return a materialized corpus of only the targets, so label operations avoid shuffling full rows."""
        columns = self.columns.filter("is_target")
        targets = type(self)(columns, self.rows, columns.count())
        labels = materialize(
            targets.with_labels().select("dataset_id", "row_id", *LABEL)
        )
        rows = labels.withColumns(
            {"nums": F.array("label_number"), "txts": F.array("label_text")}
        ).drop(*LABEL)
        return replace(
            targets, columns=columns.withColumn("col_no", F.lit(0)), rows=rows
        )

    def _salted(self, rows: DataFrame) -> DataFrame:
        return rows if SALT_COL in rows.columns else self.hot.salted(rows, "row_id")

    def _values(self, cells: str, value: Column) -> DataFrame:
        exploded = self.rows.select(
            "dataset_id", F.posexplode(cells).alias("col_no", "value")
        )
        return exploded.withColumn("value", value).filter(F.col("value").isNotNull())


def aggregate_cell_totals(rows: DataFrame) -> DataFrame:
    """Compute fixed-width aggregates of the numeric and text values for each dataset and column position.

    This is a single aggregation with no joins, so it also supports streaming DataFrames.
    """
    cells = rows.select(
        "dataset_id",
        F.posexplode_outer(F.arrays_zip("nums", "txts")).alias("place", "cell"),
    )
    cells = cells.select(
        "dataset_id",
        zero_if_null("place").alias("col_no"),
        finite(F.col("cell.nums")).alias("number"),
        "cell.txts",
    )
    # Compare hashes to keep the aggregation state fixed-width regardless of string length.
    text_hash = F.when(F.col("txts").isNotNull(), F.xxhash64("txts"))
    return cells.groupBy(COLUMN).agg(
        F.count("*").alias("rows_seen"),
        F.count("number").alias("numbers"),
        F.count_if(F.col("number") == 0).alias("zeros"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        F.avg("number").alias("mean"),
        F.var_samp("number").alias("variance"),
        F.var_samp(F.col("number") - _centering_offset("number")).alias(
            "local_variance"
        ),
        F.count("txts").alias("texts"),
        (F.min(text_hash) < F.max(text_hash)).alias("texts_vary"),
    )


def resolve_column_stats(totals: DataFrame, columns: DataFrame) -> DataFrame:
    """Select statistics from ``aggregate_cell_totals`` by each column's declared type, omitting empty datasets."""
    # Every row is counted at position 0, so the maximum count per dataset is its row count.
    n_rows = F.max("rows_seen").over(Window.partitionBy("dataset_id"))
    joined = columns.join(totals, COLUMN, "full").withColumn("n_rows", n_rows)
    numeric = is_numeric()
    is_varying = F.col("min_value") < F.col("max_value")
    variance = (
        F.when(
            is_varying
            & (_centering_offset("min_value") == _centering_offset("max_value")),
            F.col("local_variance"),
        )
        .when(is_varying, F.col("variance"))
        .when(F.col("numbers") > 1, 0.0)
    )
    return joined.filter(
        F.col("data_type").isNotNull() & F.col("n_rows").isNotNull()
    ).select(
        *columns.columns,
        "n_rows",
        zero_if_null(F.when(numeric, F.col("numbers")).otherwise(F.col("texts"))).alias(
            "non_null"
        ),
        F.when(numeric, is_varying)
        .otherwise(F.col("texts_vary"))
        .eqNullSafe(True)
        .alias("varying"),
        F.when(numeric, zero_if_null("zeros")).alias("zeros"),
        *[
            F.when(numeric, F.col(name)).alias(name)
            for name in ("min_value", "max_value", "mean")
        ],
        F.when(numeric, variance).alias("variance"),
    )


def column_stats(corpus: Corpus) -> DataFrame:
    """Compute each column's count, range, mean and variance, plus its dataset's ``n_rows``, in a single scan."""
    return resolve_column_stats(aggregate_cell_totals(corpus.rows), corpus.columns)


def label_counts(labels: DataFrame) -> DataFrame:
    """Count ``with_labels`` rows by dataset and label. Unlabelled rows are grouped under a null label."""
    return labels.groupBy("dataset_id", *LABEL).agg(F.count("*").alias("n_rows"))


def label_summary(labels: DataFrame) -> DataFrame:
    """Summarize each dataset's task type, label completeness, range and class balance from ``with_labels`` rows."""
    class_size = F.when(has_label(), F.col("n_rows"))
    counts = label_counts(labels).groupBy("dataset_id")
    summary = counts.agg(
        F.sum("n_rows").alias("n_rows"),
        zero_if_null(F.sum(class_size)).alias("labelled_rows"),
        F.count(class_size).alias("n_unique"),
        F.min(class_size).alias("smallest_class"),
        F.max(class_size).alias("largest_class"),
        F.min("label_number").alias("min_label"),
        F.max("label_number").alias("max_label"),
    )
    return (
        summary.withColumn("missing_targets", F.col("n_rows") - F.col("labelled_rows"))
        .withColumn(
            "task_type",
            task_type(
                F.col("min_label").isNotNull(),
                F.col("n_unique"),
                F.col("labelled_rows"),
            ),
        )
        .withColumn(
            "class_balance",
            F.when(
                is_classification(), F.col("smallest_class") / F.col("largest_class")
            ),
        )
    )


def target_summary(columns: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``label_summary`` of each dataset that has a target, adding the column name as ``target``."""
    target = columns.filter("is_target").select(
        "dataset_id", F.col("column_name").alias("target")
    )
    return label_summary(labels).join(target, "dataset_id")


def _centering_offset(col_name: str) -> Column:
    """Round to the nearest multiple of 2^20.

    Large values with a small spread share an offset, which can be subtracted without losing precision.
    """
    return F.rint(F.col(col_name) / 2**20) * 2**20
