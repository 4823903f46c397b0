"""Preprocessing for training outside this library: optional imputation, outlier removal, scaling and encoding."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscout.functions.values import finite, named, within_iqr_bounds
from tabscout.operators.encoding import (
    Encoding,
    NumericEncoding,
    Scaling,
    fit_categorical_imputation,
    fit_categories,
    build_numeric_encoding,
    one_hot,
)
from tabscout.operators.quantiles import QUARTILES, table_quantiles
from tabscout.operators.tables import categorical_columns, columns_of, summarize_numbers
from tabscout.runtime import run_concurrently
from tabscout.settings import NUMBER_TYPES

# A schema can't hold one column per category of a high-cardinality feature. Above this limit, use a sparse vector.
MAX_INDICATOR_COLUMNS = 1000


@dataclass(frozen=True)
class PreprocessedTable:
    """Preprocessed ``rows`` before one-hot expansion, the categorical ``encoding``, and a ``log`` of applied steps.

    A category's *slot* is its index among its column's categories. Slot 0 has no indicator.
    """

    rows: DataFrame
    encoding: Encoding
    log: list[str]

    @property
    def n_indicators(self) -> int:
        return sum(max(encoder.size - 1, 0) for encoder in self.encoding.categories)

    def indicators(self) -> DataFrame:
        """Return the ``column``, ``slot`` and ``category`` of every indicator. Requires a categorical column."""
        names = F.lit([encoder.name for encoder in self.encoding.categories])
        indicator_df = self.encoding.table.filter(F.col("code") > 0)
        return indicator_df.select(names[F.col("col_no")], "code", "value").toDF(
            "column", "slot", "category"
        )

    def with_indicators(self) -> DataFrame:
        """One-hot encode each categorical as 0/1 columns ``<column>_<slot>`` or as a vector ``<column>_indicators``.

        Names use the slot rather than the category, because Spark column names are case-insensitive ('day' vs 'Day').
        """
        df = self.encoding.with_codes(self.rows)
        indicator_cols = []
        for i, encoder in enumerate(self.encoding.categories):
            code = F.col(f"_code{i}")
            if encoder.size - 1 > MAX_INDICATOR_COLUMNS:
                df = one_hot(
                    df.withColumn(f"_code{i}", code - 1),
                    {f"_code{i}": encoder.size - 1},
                )
                indicator_cols.append(code.alias(f"{encoder.name}_indicators"))
            else:
                indicator_cols += [
                    code.eqNullSafe(slot).cast("int").alias(f"{encoder.name}_{slot}")
                    for slot in range(1, encoder.size)
                ]
        passthrough_cols = self.rows.drop(
            *[encoder.name for encoder in self.encoding.categories]
        ).columns
        return df.select(*map(named, passthrough_cols), *indicator_cols)

    def with_slots(self) -> DataFrame:
        """Return the rows with each categorical column replaced by ``<column>_slot``."""
        encoders = enumerate(self.encoding.categories)
        slots = {
            encoder.name: F.col(f"_code{i}").alias(f"{encoder.name}_slot")
            for i, encoder in encoders
        }
        return self.encoding.with_codes(self.rows).select(
            *[slots.get(name, named(name)) for name in self.rows.columns]
        )


def preprocess(
    table: DataFrame,
    target: str | None,
    fill: bool = True,
    remove_outliers: bool = False,
    scaling: Scaling = "none",
    encode: bool = True,
) -> PreprocessedTable:
    """Apply the enabled steps in parameter order, fitting each on the output of the previous step.

    The target and boolean columns pass through unchanged, and all-null columns stay null.
    """
    features = table.drop(target) if target else table
    numeric_cols = columns_of(features, NUMBER_TYPES)
    categorical_cols = categorical_columns(features)
    df = table.withColumns({name: finite(name) for name in numeric_cols})
    log = []

    def summarize(current_df: DataFrame) -> dict:
        return {
            name: summary
            for name, summary in summarize_numbers(current_df, numeric_cols).items()
            if summary.count
        }

    summaries, categorical_imputers = run_concurrently(
        table.sparkSession,
        [
            lambda: summarize(df),
            lambda: fit_categorical_imputation(df, categorical_cols),
        ],
    )
    if fill:
        encoders = [
            *(
                NumericEncoding(name, summary.mean)
                for name, summary in summaries.items()
            ),
            *categorical_imputers,
        ]
        df = df.withColumns({encoder.name: encoder.column() for encoder in encoders})
        log.append(
            "Filled missing numbers with their column's mean and missing categories with its commonest value."
        )
    if remove_outliers:
        for name, (q1, q3) in table_quantiles(df, summaries, QUARTILES).items():
            df = df.filter(within_iqr_bounds(named(name), q1, q3))
        log.append(
            "Removed the rows with a number more than 1.5 interquartile ranges beyond its quartiles."
        )
    if scaling != "none":
        non_null_summaries = {
            name: replace(summary, n_rows=summary.count)
            for name, summary in summarize(df).items()
        }
        encoders = [
            build_numeric_encoding(name, summary, summary.mean, scaling)
            for name, summary in non_null_summaries.items()
        ]
        df = df.withColumns(
            {encoder.name: encoder._replace(fill=None).column() for encoder in encoders}
        )
        log.append(f"Applied {scaling} scaling to the number features.")
    if not encode:
        return PreprocessedTable(df, Encoding.of([]), log)
    log.append(
        "One-hot encoded the categorical features, dropping the first category of each."
    )
    categories, vocabulary = fit_categories(df, categorical_cols)
    return PreprocessedTable(
        df,
        Encoding.of(
            [], [encoder._replace(fill=None) for encoder in categories], vocabulary
        ),
        log,
    )
