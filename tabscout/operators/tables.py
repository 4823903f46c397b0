"""Column types, summary statistics and category counts for a single typed table."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    CharType,
    DateType,
    FractionalType,
    IntegralType,
    NullType,
    StringType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from tabscout.functions.values import finite, named
from tabscout.runtime import materialize
from tabscout.settings import NUMERIC_TYPES

ROW_ID = "row_id"

_DECLARED_TYPES = (
    (BooleanType, "boolean"),
    (IntegralType, "integer"),
    ((FractionalType, NullType), "real"),
    ((StringType, CharType, VarcharType), "string"),
    ((DateType, TimestampType, TimestampNTZType), "date"),
)


def column_types(df: DataFrame) -> dict[str, str]:
    """Return the declared type of every column except ``row_id``, in schema order."""
    types = {}
    for field in df.schema:
        type_name = next(
            (
                name
                for classes, name in _DECLARED_TYPES
                if isinstance(field.dataType, classes)
            ),
            None,
        )
        if type_name is None:
            raise TypeError(
                f"Column '{field.name}' is {field.dataType.simpleString()}; flatten or cast it first."
            )
        if field.name != ROW_ID:
            types[field.name] = type_name
    return types


def columns_of(df: DataFrame, type_names: Sequence[str]) -> list[str]:
    return [
        name for name, type_name in column_types(df).items() if type_name in type_names
    ]


def categorical_columns(df: DataFrame) -> list[str]:
    return [
        name
        for name, type_name in column_types(df).items()
        if type_name not in NUMERIC_TYPES
    ]


def with_row_ids(df: DataFrame) -> DataFrame:
    """Ensure ``df`` has a unique ``row_id``. Generated ids are materialized so task retries can't change them.

    Existing ids are validated, because joining on duplicate or null ids would multiply or drop rows.
    """
    if ROW_ID not in df.columns:
        return materialize(df.withColumn(ROW_ID, F.monotonically_increasing_id()))
    is_integral = isinstance(df.schema[ROW_ID].dataType, IntegralType)
    if not is_integral or df.agg(F.count_distinct(ROW_ID) < F.count("*")).first()[0]:
        raise ValueError(
            f"'{ROW_ID}' must hold a different whole number in every row; rename it if it is data."
        )
    return df


@dataclass(frozen=True)
class NumberSummary:
    """Summary statistics for a numeric column. All but the counts are ``None`` if it has no finite values."""

    n_rows: int
    count: int
    low: float | None
    high: float | None
    mean: float | None
    variance: float | None

    @property
    def varying(self) -> bool:
        return self.count > 0 and self.low < self.high

    def filled_moments(self, fill_value: float) -> tuple[float, float]:
        """Return the mean and population standard deviation after imputing ``fill_value``, without another scan."""
        if not self.varying:
            return fill_value, 0.0
        non_null_ratio = self.count / self.n_rows
        delta = fill_value - self.mean
        variance = (
            non_null_ratio * self.variance
            + non_null_ratio * (1 - non_null_ratio) * delta * delta
        )
        return self.mean + (1 - non_null_ratio) * delta, math.sqrt(variance)


def summarize_numbers(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, NumberSummary]:
    """Compute summary statistics for ``columns`` in one scan, collecting one row per column."""
    if not columns:
        return {}
    min_value = F.min("value")
    max_value = F.max("value")
    mean = F.greatest(min_value, F.least(max_value, F.avg("value")))
    grouped = unpivot_numeric_columns(df, columns).groupBy("col_no")
    rows = grouped.agg(
        F.count("*"), F.count("value"), min_value, max_value, mean, F.var_pop("value")
    ).collect()
    summaries = {col_no: NumberSummary(*values) for col_no, *values in rows}
    return {
        name: summaries.get(i, NumberSummary(0, 0, None, None, None, None))
        for i, name in enumerate(columns)
    }


def unpivot_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one ``(col_no, value)`` row per cell, where ``col_no`` is the index in ``columns``."""
    return df.select(
        F.posexplode(F.array(*map(finite, columns)).cast("array<double>")).alias(
            "col_no", "value"
        )
    )


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(col_no, value, n_rows)`` for each distinct non-null value of the given categorical columns."""
    string_values = F.array(*[named(name).cast("string") for name in columns]).cast(
        "array<string>"
    )
    cells = df.select(F.posexplode(string_values).alias("col_no", "value")).filter(
        F.col("value").isNotNull()
    )
    return cells.groupBy("col_no", "value").agg(F.count("*").alias("n_rows"))
