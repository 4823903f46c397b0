"""Feature encoding: impute missing values, scale numeric columns and one-hot encode categorical columns.

Encodings are fitted on training data and can then be applied to any rows.
"""

import json
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import accumulate
from typing import Literal, NamedTuple, Self

from pyspark.ml.feature import OneHotEncoder
from pyspark.ml.param import Param, Params
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscout.functions.values import finite, named
from tabscout.operators.ordering import top_n_per_group, with_position
from tabscout.operators.quantiles import MEDIAN, table_quantiles
from tabscout.operators.skew import ROW_BYTES, HotKeys, broadcast_or_salted_join
from tabscout.operators.tables import (
    ROW_ID,
    NumberSummary,
    categorical_columns,
    category_counts,
    columns_of,
    summarize_numbers,
)
from tabscout.operators.vocabulary import Vocabulary, VocabularyStage
from tabscout.runtime import run_concurrently, create_local_dataframe, materialize
from tabscout.settings import NUMERIC_TYPES

ENCODED_COL = "_coded"

type Fill = Literal["mean", "median"]
type Scaling = Literal["none", "centre", "standard", "minmax"]

_FEATURES_SCHEMA = (
    "index int, column int, code int, feature string, centre double, scale double"
)


class NumericEncoding(NamedTuple):
    """Imputes a numeric column with ``fill``, then scales it as ``(value - centre) / scale``."""

    name: str
    fill: float | None
    centre: float = 0.0
    scale: float = 1.0

    def column(self) -> Column:
        imputed = F.coalesce(finite(self.name), F.lit(self.fill))
        return (
            imputed
            if (self.centre, self.scale) == (0, 1)
            else (imputed - self.centre) / self.scale
        )


class CategoricalEncoding(NamedTuple):
    """One-hot encoding settings for a column with ``size`` categories. Missing values are imputed with ``fill``."""

    name: str
    fill: str | None
    size: int = 0

    def column(self) -> Column:
        return F.coalesce(named(self.name).cast("string"), F.lit(self.fill))


class Encoding(VocabularyStage):
    """A pipeline stage that adds ``ENCODED_COL``: numeric features followed by category codes (-1 if unseen).

    The vocabulary is a DataFrame whose ``col_no`` indexes into ``categories``. It is joined and saved without being
    collected to the driver.
    """

    codings = Param(
        Params._dummy(),
        "codings",
        "the codings of the numeric and the categorical columns, as JSON",
    )

    @classmethod
    def of(
        cls,
        numeric: Sequence[NumericEncoding],
        categorical: Sequence[CategoricalEncoding] = (),
        vocabulary: Vocabulary | None = None,
    ) -> Self:
        return cls()._set(codings=json.dumps([numeric, categorical])).keep(vocabulary)

    @property
    def numbers(self) -> list[NumericEncoding]:
        return [
            NumericEncoding(*fields)
            for fields in json.loads(self.getOrDefault(self.codings))[0]
        ]

    @property
    def categories(self) -> list[CategoricalEncoding]:
        return [
            CategoricalEncoding(*fields)
            for fields in json.loads(self.getOrDefault(self.codings))[1]
        ]

    def layout(self) -> tuple[int, tuple[int, ...]]:
        """Return the numeric feature count and the cardinality of each categorical column in ``ENCODED_COL``."""
        cardinalities = tuple(enc.size for enc in self.categories if enc.size)
        return (
            len(self.numbers) if cardinalities else max(len(self.numbers), 1)
        ), cardinalities

    def as_array(self, codes: Sequence[Column] = ()) -> Column:
        """Build an array of the numeric features followed by ``codes``.

        Falls back to a single 0 if both are empty, because estimators need at least one feature.
        """
        return F.array(
            *[*(enc.column() for enc in self.numbers), *codes] or [F.lit(0)]
        ).cast("array<double>")

    def with_codes(self, dataset: DataFrame) -> DataFrame:
        """Add ``_code<col_no>`` for each categorical column, with null for out-of-vocabulary values."""
        for i, enc in enumerate(self.categories):
            lookup = self.table.filter(F.col("col_no") == i).selectExpr(
                "value AS _value", f"code AS _code{i}"
            )
            dataset = self.vocabulary().attach(
                dataset.withColumn("_value", enc.column()), lookup, ["_value"]
            )
        return dataset.drop("_value")

    def features(self) -> DataFrame:
        """Return each ``feature`` with its ``index``, its ``column`` and ``code`` in ``ENCODED_COL``, and its scaling."""
        rows = [
            (i, i, 0, enc.name, enc.centre, enc.scale)
            for i, enc in enumerate(self.numbers)
        ]
        numeric_df = create_local_dataframe(
            SparkSession.active(), rows, _FEATURES_SCHEMA
        )
        if self.table is None:
            return numeric_df
        non_empty = [(i, enc) for i, enc in enumerate(self.categories) if enc.size]
        starts = accumulate((enc.size for _, enc in non_empty), initial=len(rows))
        lookup = [
            (i, enc.name, start, len(rows) + pos)
            for pos, ((i, enc), start) in enumerate(zip(non_empty, starts))
        ]
        lookup = create_local_dataframe(
            numeric_df.sparkSession,
            lookup,
            "col_no int, name string, first int, column int",
        )
        indicators = self.table.join(F.broadcast(lookup), "col_no")
        indicators = indicators.selectExpr(
            "first + code", "column", "code", "name || '_' || value", "0D", "1D"
        )
        return numeric_df.union(indicators)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        code_cols = [f"_code{i}" for i in range(len(self.categories))]
        codes = [
            F.coalesce(name, F.lit(-1))
            for name, enc in zip(code_cols, self.categories)
            if enc.size
        ]
        return (
            self.with_codes(dataset)
            .withColumn(ENCODED_COL, self.as_array(codes))
            .drop(*code_cols)
        )


def one_hot(df: DataFrame, cardinalities: Mapping[str, int]) -> DataFrame:
    """One-hot encode category codes as sparse vectors of the given sizes. Null or negative codes give zero vectors."""
    if not cardinalities:
        return df
    vector_cols = [f"_vector{i}" for i in range(len(cardinalities))]
    for name, size in cardinalities.items():
        # OneHotEncoder drops the last category and reads the category count from metadata instead of scanning the data.
        df = df.withColumn(name, F.when(F.col(name) >= 0, F.col(name)).otherwise(size))
        df = df.withMetadata(
            name, {"ml_attr": {"type": "nominal", "num_vals": size + 1}}
        )
    encoded = (
        OneHotEncoder(inputCols=list(cardinalities), outputCols=vector_cols)
        .fit(df)
        .transform(df)
    )
    replacements = {
        name: F.col(vector_col).alias(name, metadata={"ml_attr": {"num_attrs": size}})
        for vector_col, (name, size) in zip(vector_cols, cardinalities.items())
    }
    return encoded.select(*(replacements.get(name, named(name)) for name in df.columns))


def fit_encodings(
    features: DataFrame, strategy: Fill, scalings: Sequence[Scaling]
) -> dict[Scaling, Encoding]:
    """Fit one encoding per scaling method on all columns of the training data ``features``, sharing statistics.

    Columns that are entirely missing in the training data are dropped.
    """

    def fit_numeric() -> dict[Scaling, list[NumericEncoding]]:
        stats = summarize_numbers(features, columns_of(features, NUMERIC_TYPES))
        fill_values = compute_numeric_fill_values(features, stats, strategy)
        return {
            s: [
                build_numeric_encoding(c, stats[c], fill_values[c], s)
                for c in fill_values
            ]
            for s in scalings
        }

    fit_categorical = partial(fit_categories, features, categorical_columns(features))
    numeric, categorical = run_concurrently(
        features.sparkSession, [fit_numeric, fit_categorical]
    )
    return {
        scaling: Encoding.of(encodings, *categorical)
        for scaling, encodings in numeric.items()
    }


def fit_encoding(features: DataFrame, strategy: Fill, scaling: Scaling) -> Encoding:
    return fit_encodings(features, strategy, [scaling])[scaling]


def compute_numeric_fill_values(
    train: DataFrame, summaries: Mapping[str, NumberSummary], strategy: Fill
) -> dict[str, float]:
    """Return the mean or exact median of each non-empty column in ``summaries``, preserving column order."""
    means = {name: summary.mean for name, summary in summaries.items() if summary.count}
    if strategy == "mean":
        return means
    medians = table_quantiles(train, summaries, MEDIAN)
    return {name: medians[name][0] for name in means}


def build_numeric_encoding(
    name: str, summary: NumberSummary, fill_value: float, scaling: Scaling
) -> NumericEncoding:
    """Build a column's imputation and scaling parameters. Constant columns are centred at 0 but not rescaled."""
    mean, stddev = summary.filled_moments(fill_value)
    match scaling:
        case "none":
            return NumericEncoding(name, fill_value)
        case "centre":
            return NumericEncoding(name, fill_value, mean)
        case "standard":
            return NumericEncoding(name, fill_value, mean, stddev or 1.0)
        case "minmax":
            return NumericEncoding(
                name, fill_value, summary.low, summary.high - summary.low or 1.0
            )
    raise ValueError(f"Unknown scaling '{scaling}'.")


def fit_categories(
    train: DataFrame, names: Sequence[str]
) -> tuple[list[CategoricalEncoding], Vocabulary | None]:
    """Fit encodings and a vocabulary for the given columns, imputing with the mode (smallest value on ties)."""
    if not names:
        return [], None
    vocabulary = Vocabulary.learn(category_counts(train, names), ["col_no"])
    stats = {
        row.col_no: (row.value, row.size)
        for row in vocabulary.columns(["col_no"]).collect()
    }
    return [
        CategoricalEncoding(name, *stats.get(i, (None, 0)))
        for i, name in enumerate(names)
    ], vocabulary


def fit_categorical_imputation(
    train: DataFrame, names: Sequence[str]
) -> list[CategoricalEncoding]:
    """Fit imputation-only encodings that use the same fill values as ``fit_categories``."""
    modes_df = top_n_per_group(
        category_counts(train, names), ["col_no"], [F.desc("n_rows"), "value"]
    )
    modes = dict(modes_df.select("col_no", "value").collect())
    return [CategoricalEncoding(name, modes.get(i)) for i, name in enumerate(names)]


def model_matrix(
    features: DataFrame, train: DataFrame, strategy: Fill, scaling: Scaling
) -> DataFrame:
    """Encode ``features`` as ``(row_id, feature_index, feature, value)`` rows, omitting zero-valued indicators.

    In this long format the vocabulary stays in a DataFrame and is joined, so there is no limit on cardinality.
    """
    numeric_cols = columns_of(features, NUMERIC_TYPES)
    categorical_cols = categorical_columns(features)
    encoding, imputers, counts = run_concurrently(
        features.sparkSession,
        [
            lambda: fit_encoding(
                train.select(*map(named, numeric_cols)), strategy, scaling
            ),
            lambda: fit_categorical_imputation(train, categorical_cols),
            lambda: materialize(
                category_counts(train, categorical_cols).withColumn("_table", F.lit(0))
            ),
        ],
    )
    vocab_size, n_bytes = counts.agg(
        F.count("*"), F.sum(F.octet_length("value") + ROW_BYTES)
    ).first()
    hot_keys = HotKeys.of_sizes(
        features.sparkSession, "_table", {0: vocab_size}, vocab_size
    )
    vocabulary = with_position(counts, ["col_no", "value"], hot_keys).select(
        "col_no",
        "value",
        (F.col("position") + len(encoding.numbers)).cast("int").alias("feature_index"),
        F.concat_ws("_", _name_at(categorical_cols, "col_no"), "value").alias(
            "feature"
        ),
    )
    categorical_values = F.array(*[imputer.column() for imputer in imputers]).cast(
        "array<string>"
    )
    categorical_df = features.select(
        ROW_ID, F.posexplode(categorical_values).alias("col_no", "value")
    )
    indicators = broadcast_or_salted_join(
        categorical_df, vocabulary, ["col_no", "value"], n_bytes or 0
    )
    numeric_values = F.array(*[enc.column() for enc in encoding.numbers]).cast(
        "array<double>"
    )
    numeric_df = features.select(
        ROW_ID, F.posexplode(numeric_values).alias("feature_index", "value")
    )
    feature_name = _name_at(
        [enc.name for enc in encoding.numbers], "feature_index"
    ).alias("feature")
    numeric_df = numeric_df.select(ROW_ID, "feature_index", feature_name, "value")
    return numeric_df.union(
        indicators.select(ROW_ID, "feature_index", "feature", F.lit(1.0))
    )


def _name_at(names: list[str], index_col: str) -> Column:
    return F.get(F.lit(names).cast("array<string>"), index_col)
