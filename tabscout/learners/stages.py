"""MLlib pipeline stages that apply a single training set's model and decode its class labels."""

from collections.abc import Callable
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.param import Param, Params
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabscout.learners.models import SCORERS, FittedModels, argmax_class
from tabscout.operators.encoding import ENCODED_COL
from tabscout.operators.records import Record, records
from tabscout.operators.stored_stage import TableBackedStage
from tabscout.operators.tables import ROW_ID, with_row_ids
from tabscout.operators.vocabulary import Vocabulary, VocabularyStage
from tabscout.runtime import to_matrix, ship_package

SCORES_COL = "_scores"
PREDICTION_COL = "_prediction"
PREDICTED_LABEL_COL = "_predicted"

type Scorer = Callable[[np.ndarray], np.ndarray]


class SetModel(TableBackedStage):
    """Scores ``ENCODED_COL`` like ``FittedModels.score``, adding ``SCORES_COL`` and ``PREDICTION_COL`` (class index or value)."""

    family = Param(Params._dummy(), "family", "the algorithm that fitted the model")
    n_classes = Param(
        Params._dummy(), "n_classes", "the number of classes, or 0 for regression"
    )

    @classmethod
    def of(cls, models: FittedModels, set_id: int, n_classes: int) -> Self:
        stage = cls()._set(family=models.family, n_classes=n_classes)
        stage.table = models.table.filter(F.col("set_id") == set_id).withColumn(
            "set_id", F.lit(0).cast("bigint")
        )
        return stage

    def models(self) -> FittedModels:
        return FittedModels(self.getOrDefault(self.family), self.table)

    def record(self) -> Record:
        """Collect and cache the model's single row. Only applies to model families in ``SCORERS``."""
        if "_record" not in vars(self):
            (self._record,) = records(self.table.toArrow())
        return self._record

    def scores(self, features: Column) -> Column:
        """Score an array column of encoded features without a shuffle. Only supports model families in ``SCORERS``."""
        return self.derived(features, lambda scorer, x: scorer(x))

    def derived(
        self, features: Column, batch_fn: Callable[[Scorer, np.ndarray], np.ndarray]
    ) -> Column:
        """Call ``batch_fn`` with the model's scorer and each batch's feature matrix, returning one array per row."""
        ship_package(self.table.sparkSession)
        scorer = partial(SCORERS[self.getOrDefault(self.family)], self.record())

        def score_batch(batch: pa.Array) -> pa.Array:
            scores = batch_fn(scorer, to_matrix(batch))
            return pa.ListArray.from_arrays(
                np.arange(len(scores) + 1) * scores.shape[1], scores.ravel()
            )

        # Mark the UDF nondeterministic so the optimizer doesn't evaluate it twice, for a filter and for the result.
        return F.arrow_udf(score_batch, "array<double>").asNondeterministic()(features)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.getOrDefault(self.family) in SCORERS:
            scored_df = dataset.withColumn(SCORES_COL, self.scores(F.col(ENCODED_COL)))
        else:
            indexed_df = with_row_ids(dataset.drop(SCORES_COL))
            scores = self.models().score(
                indexed_df.selectExpr(
                    "0L AS set_id", f"bigint({ROW_ID})", f"{ENCODED_COL} AS x"
                )
            )
            scored_df = indexed_df.join(
                scores.select(ROW_ID, F.col("scores").alias(SCORES_COL)), ROW_ID, "left"
            )
            scored_df = (
                scored_df if ROW_ID in dataset.columns else scored_df.drop(ROW_ID)
            )
        prediction = (
            argmax_class(F.col(SCORES_COL))
            if self.getOrDefault(self.n_classes)
            else F.col(SCORES_COL)[0]
        )
        return scored_df.withColumn(PREDICTION_COL, prediction.cast("double"))


class LabelDecoder(VocabularyStage):
    """Adds ``PREDICTED_LABEL_COL``: the label for the class index in ``PREDICTION_COL``, or the value itself for regression."""

    @classmethod
    def of(cls, classes: Vocabulary | None) -> Self:
        return cls().keep(classes)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.table is None:
            return dataset.withColumn(PREDICTED_LABEL_COL, F.col(PREDICTION_COL))
        labels_df = self.table.select(
            F.col("code").cast("double").alias(PREDICTION_COL),
            F.col("value").alias(PREDICTED_LABEL_COL),
        )
        return self.vocabulary().attach(dataset, labels_df, [PREDICTION_COL])
