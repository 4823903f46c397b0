"""Train learners on a single large typed table and return pipelines that accept its raw rows."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscout.functions.values import finite, named
from tabscout.learners import mllib
from tabscout.learners.models import FittedModels
from tabscout.learners.pools import Learner
from tabscout.learners.sets import SetMetadata, TrainingSets
from tabscout.learners.stacking import StackedEnsemble
from tabscout.learners.stages import LabelDecoder, SetModel
from tabscout.operators.encoding import (
    ENCODED_COL,
    Encoding,
    Fill,
    Scaling,
    fit_encodings,
)
from tabscout.operators.tables import ROW_ID, category_counts, column_types
from tabscout.operators.vocabulary import Vocabulary
from tabscout.runtime import run_concurrently
from tabscout.settings import CLASSIFICATION, FOLDS, SEED

SCALINGS = ("none", "centre", "standard")

_LABEL = "_label"


def target_value(df: DataFrame, target_col: str, task: str) -> Column:
    """Return the target as a number for regression or a string for classification. Missing values are null."""
    if task != CLASSIFICATION:
        return finite(target_col)
    is_real = column_types(df.select(named(target_col)))[target_col] == "real"
    return (finite(target_col) if is_real else named(target_col)).cast("string")


@dataclass(frozen=True)
class TableTrainer:
    """Labelled rows and the state shared by all learners: the class vocabulary, if any, and an encoding per scaling."""

    rows: DataFrame
    n_rows: int
    n_classes: int
    classes: Vocabulary | None
    encodings: Mapping[Scaling, Encoding]

    @classmethod
    def learn(
        cls, train_df: DataFrame, target_col: str, task: str, features: Fill | Encoding
    ) -> Self:
        """Build a trainer from the labelled rows of ``train_df``.

        ``features`` is either a fitted encoding or the imputation strategy used to fit one on all non-target columns.
        """
        df = train_df.withColumn(
            _LABEL, target_value(train_df, target_col, task)
        ).filter(F.col(_LABEL).isNotNull())

        def compute_label_stats() -> tuple[int, int, Vocabulary | None]:
            if task != CLASSIFICATION:
                return df.count(), 0, None
            classes = Vocabulary.learn(category_counts(df, [_LABEL]), ["col_no"])
            n_rows, n_classes = classes.table.agg(F.sum("n_rows"), F.count("*")).first()
            return n_rows or 0, n_classes, classes

        def build_encodings() -> dict[Scaling, Encoding]:
            if isinstance(features, Encoding):
                return dict.fromkeys(SCALINGS, features)
            return fit_encodings(df.drop(target_col, _LABEL), features, SCALINGS)

        label_stats, encodings = run_concurrently(
            train_df.sparkSession, [compute_label_stats, build_encodings]
        )
        return cls(df, *label_stats, encodings)

    def training_set(self, scaling: Scaling, seed: int = SEED) -> TrainingSets:
        """Encode the rows as a single training set with ``set_id`` 0."""
        encoding = self.encodings[scaling]
        df = encoding.transform(self.rows)
        label_col = _LABEL
        if self.classes:
            label_codes_df = self.classes.table.selectExpr(
                f"value AS {_LABEL}", "double(code) AS _code"
            )
            df = self.classes.attach(df, label_codes_df, [_LABEL])
            label_col = "_code"
        df = df.selectExpr(
            "0L AS set_id",
            f"bigint({ROW_ID}) AS row_id",
            f"{ENCODED_COL} AS x",
            f"{label_col} AS y",
        )
        return TrainingSets(
            df, {0: SetMetadata(self.n_rows, self.n_classes, *encoding.layout(), seed)}
        )

    def fit(self, learner: Learner, seed: int = SEED) -> PipelineModel:
        """Fit a pipeline that adds ``PREDICTED_LABEL_COL`` (a string class label or a number) to raw rows."""
        training_set = self._checked_set(learner, seed)
        if learner.family in mllib.ESTIMATORS:
            return self._pipeline(learner, mllib.fit(learner, training_set))
        return self._pipeline(
            learner,
            [SetModel.of(FittedModels.fit(learner, training_set), 0, self.n_classes)],
        )

    def fit_calibrated(
        self, learner: Learner, seed: int = SEED, n_folds: int = FOLDS
    ) -> PipelineModel:
        """Fit a classifier as ``fit`` does, but with calibrated probabilities in ``SCORES_COL``.

        A multinomial logistic model maps the learner's scores to probabilities (Platt, 1999). It is fitted on
        out-of-fold scores, because the learner is overconfident on its own training rows.
        """
        if not self.classes:
            raise ValueError("Only a classifier can be calibrated.")
        return self._pipeline(
            learner,
            StackedEnsemble.fit(
                self._checked_set(learner, seed), [learner], n_folds
            ).stages(0),
        )

    def _checked_set(self, learner: Learner, seed: int) -> TrainingSets:
        if not self.n_rows:
            raise ValueError("There are no labelled rows to train on.")
        return self.training_set(learner.scaling, seed)

    def _pipeline(self, learner: Learner, stages: list[Transformer]) -> PipelineModel:
        return PipelineModel(
            [self.encodings[learner.scaling], *stages, LabelDecoder.of(self.classes)]
        )


def coefficients(pipeline: PipelineModel) -> DataFrame:
    """Return a linear pipeline's coefficients and intercepts as ``class, feature, coefficient, centre, scale`` rows.

    Each coefficient applies to ``(value - centre) / scale``. ``class`` is null for regression.
    """
    encoding, *_, model, decoder = pipeline.stages
    coef_df = _extract_coefficients(model).join(encoding.features(), "index", "left")
    coef_df = coef_df.fillna({"feature": "(intercept)", "centre": 0.0, "scale": 1.0})
    if decoder.table is None:
        coef_df = coef_df.withColumn("class", F.lit(None).cast("string"))
    else:
        coef_df = coef_df.join(
            decoder.table.selectExpr("code AS output", "value AS class"), "output"
        )
    return coef_df.orderBy("output", "index").select(
        "class", "feature", "coefficient", "centre", "scale"
    )


def importances(pipeline: PipelineModel, top_n: int) -> list[tuple[str, float]]:
    """Return the ``top_n`` encoded features in descending order of split gain share or mean absolute coefficient."""
    encoding, *_, model, _ = pipeline.stages
    if isinstance(model, SetModel):
        importance_df = encoding.features().join(
            model.models().importances(), ["column", "code"], "left"
        )
    else:
        weights_df = (
            _extract_coefficients(model)
            .groupBy("index")
            .agg(F.avg(F.abs("coefficient")).alias("importance"))
        )
        importance_df = encoding.features().join(weights_df, "index")
    ranked_df = (
        importance_df.select("feature", "importance")
        .fillna(0.0)
        .orderBy(F.desc("importance"), "feature")
    )
    return [tuple(row) for row in ranked_df.take(top_n)]


def _extract_coefficients(model: Transformer) -> DataFrame:
    """Return an MLlib linear model's ``coefficient`` per ``output`` and feature ``index`` (-1 for the intercept)."""
    if hasattr(type(model), "coefficientMatrix"):
        weights = np.column_stack(
            [model.interceptVector.toArray(), model.coefficientMatrix.toArray()]
        )
    else:
        weights = np.append(model.intercept, model.coefficients.toArray())[None]
    output_idx, column_idx = np.indices(weights.shape).reshape(2, -1)
    table = pa.table(
        {"output": output_idx, "index": column_idx - 1, "coefficient": weights.ravel()}
    )
    return SparkSession.active().createDataFrame(table)
