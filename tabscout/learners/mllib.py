"""Fit linear and naive Bayes models on a single typed table with MLlib."""

import json
import math
from typing import Self

from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.param import Param, Params
from pyspark.ml.regression import LinearRegression
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscout.functions.values import named
from tabscout.learners.pools import Learner
from tabscout.learners.sets import BLOCK_CELLS, SetMetadata, TrainingSets
from tabscout.learners.stages import PREDICTION_COL
from tabscout.operators.encoding import ENCODED_COL, one_hot

FEATURES_COL = "_features"
PROBABILITY_COL = "_probability"
# Maps a partition count limit to the rows per partition required to scale up to that limit.
SPREAD = {8: 2_000, 64: 16_000}

_REGRESSOR_PARAMS = {
    "featuresCol": FEATURES_COL,
    "labelCol": "_label",
    "predictionCol": PREDICTION_COL,
}
_CLASSIFIER_PARAMS = _REGRESSOR_PARAMS | {
    "probabilityCol": PROBABILITY_COL,
    "rawPredictionCol": "",
    "weightCol": "_weight",
}


class SparseVectorAssembler(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``FEATURES_COL``, a sparse vector of numeric and one-hot features built from ``ENCODED_COL``."""

    layout = Param(
        Params._dummy(),
        "layout",
        "how many numbers there are, and categories per column, as JSON",
    )

    @classmethod
    def of(cls, facts: SetMetadata) -> Self:
        return cls()._set(layout=json.dumps([facts.n_numbers, facts.categories]))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        n_numeric, cardinalities = json.loads(self.getOrDefault(self.layout))
        input_cols = [f"_cell{i}" for i in range(n_numeric + len(cardinalities))]
        expanded_df = dataset.selectExpr(
            "*", *(f"{ENCODED_COL}[{i}] AS {name}" for i, name in enumerate(input_cols))
        )
        expanded_df = one_hot(
            expanded_df, dict(zip(input_cols[n_numeric:], cardinalities))
        )
        assembled_df = VectorAssembler(
            inputCols=input_cols, outputCol=FEATURES_COL, handleInvalid="keep"
        ).transform(expanded_df)
        features = F.col(FEATURES_COL).alias(
            FEATURES_COL,
            metadata={"ml_attr": {"num_attrs": n_numeric + sum(cardinalities)}},
        )
        return assembled_df.select(*map(named, dataset.columns), features)


def fit(learner: Learner, training: TrainingSets) -> list[Transformer]:
    """Fit on a single set and return the stages that add ``PREDICTION_COL``, plus ``PROBABILITY_COL`` for classifiers."""
    (facts,), params = training.facts.values(), dict(learner.params)
    n_blocks = facts.n_rows * max(facts.n_columns, 64) / BLOCK_CELLS
    n_partitions = math.ceil(
        max(
            n_blocks,
            *(
                min(limit, facts.n_rows / partition_rows)
                for limit, partition_rows in SPREAD.items()
            ),
        )
    )
    # Partitioning and sorting by row ID alone makes the fit reproducible.
    train_df = training.weighted(params.pop("balanced", False)).rows.repartition(
        n_partitions, "row_id"
    )
    label_metadata = (
        {"ml_attr": {"type": "nominal", "num_vals": max(facts.n_classes, 2)}}
        if facts.n_classes
        else {}
    )
    columns = (
        F.col("x").alias(ENCODED_COL),
        F.col("y").alias("_label", metadata=label_metadata),
        F.col("weight").alias("_weight"),
    )
    train_df = train_df.sortWithinPartitions("row_id").select(*columns).persist()
    assembler = SparseVectorAssembler.of(facts)
    try:
        return [
            assembler,
            ESTIMATORS[learner.family](train_df, facts, **params).fit(
                assembler.transform(train_df).drop(ENCODED_COL)
            ),
        ]
    finally:
        train_df.unpersist()


def _build_logistic_regression(
    rows: DataFrame, facts: SetMetadata, *, iterations: int, tolerance: float = 1e-6
) -> Estimator:
    """Build a logistic regression with an L2 penalty of half the squared unstandardised coefficients.

    MLlib averages the loss, so the equivalent ``regParam`` is ``1 / n``.
    """
    return LogisticRegression(
        **_CLASSIFIER_PARAMS,
        family="multinomial",
        regParam=1 / facts.n_rows,
        standardization=False,
        maxIter=iterations,
        tol=tolerance,
    )


def _build_linear_regression(
    rows: DataFrame, facts: SetMetadata, *, strength: float = 0.0, l1_share: float = 0.0
) -> Estimator:
    """Build a linear regression, compensating for MLlib dividing the L2 penalty by the label's standard deviation.

    Ordinary least squares gets a negligible L2 penalty so the solution is unique when one-hot features are collinear.
    """
    label_stddev = rows.agg(F.stddev_pop("_label")).first()[0]
    l1_penalty = strength * l1_share
    l2_penalty = (strength * (1 - l1_share) or 1e-11) * (label_stddev or 1.0)
    return LinearRegression(
        **_REGRESSOR_PARAMS,
        regParam=l1_penalty + l2_penalty,
        elasticNetParam=l1_penalty / (l1_penalty + l2_penalty),
        standardization=not strength,
        maxIter=2000,
        tol=1e-12,
    )


def _build_naive_bayes(rows: DataFrame, facts: SetMetadata) -> Estimator:
    if not facts.n_classes:
        raise ValueError("Naive Bayes only classifies; it can't predict a number.")
    return NaiveBayes(**_CLASSIFIER_PARAMS, modelType="gaussian")


ESTIMATORS = {
    "logistic": _build_logistic_regression,
    "least_squares": _build_linear_regression,
    "elastic_net": _build_linear_regression,
    "naive_bayes": _build_naive_bayes,
}
