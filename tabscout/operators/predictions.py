"""Scoring for a log of held-out predictions whose values are stored as strings."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabscout.functions.values import parse_decimal
from tabscout.operators import metrics
from tabscout.operators.ordering import top_n_per_group
from tabscout.operators.skew import HotKeys, matrix_cells
from tabscout.runtime import materialize
from tabscout.settings import CLASSIFICATION, REGRESSION

MODEL_KEY = ["dataset_id", "model"]
SAMPLE_ROWS = 50


@dataclass(frozen=True)
class PredictionLog:
    """Logged ``(dataset_id, model, row_no, fold, actual, predicted)`` rows and each dataset's ``task_type``.

    A pair is a row whose actual and predicted values are both valid for its task. Rows are deduplicated.
    """

    log: DataFrame
    tasks: DataFrame
    hot: HotKeys

    def label_pairs(self) -> DataFrame:
        return self._pairs(
            CLASSIFICATION, F.col("actual").isNotNull() & F.col("predicted").isNotNull()
        )

    def number_pairs(self, as_text: bool = False) -> DataFrame:
        parsed = {name: parse_decimal(F.col(name)) for name in ("actual", "predicted")}
        pairs = self._pairs(
            REGRESSION, parsed["actual"].isNotNull() & parsed["predicted"].isNotNull()
        )
        return pairs if as_text else pairs.withColumns(parsed)

    def confusion(self, extra_group_cols: Sequence[str] = ()) -> DataFrame:
        """Return confusion counts with normalized labels. A cell can appear twice, once for '1' and once for '1.0'.

        A model that was trained on integer labels may log them as floats. If all of a model's labels
        on a dataset are integers, ``as_numbers`` is true and the '.0' suffix is stripped.
        """
        counts = metrics.confusion_counts(
            self.label_pairs(), [*MODEL_KEY, *extra_group_cols]
        )
        is_integer_pair = F.col("actual").rlike(r"\A-?[0-9]+\z") & F.col(
            "predicted"
        ).rlike(r"\A-?[0-9]+(\.0)?\z")
        integer_flags = counts.groupBy(MODEL_KEY).agg(
            F.bool_and(is_integer_pair).alias("as_numbers")
        )
        return self.hot.join(counts, integer_flags, MODEL_KEY, "actual").withColumn(
            "predicted", _aligned_prediction()
        )

    def scores(self, extra_group_cols: Sequence[str] = ()) -> DataFrame:
        """Compute metrics grouped by dataset, model and any ``extra_group_cols``."""
        group_cols = [*MODEL_KEY, *extra_group_cols]
        classification_df = metrics.classification_scores(
            self.confusion(extra_group_cols), [*group_cols, "as_numbers"]
        )
        regression_df = metrics.regression_scores(self.number_pairs(), group_cols)
        return classification_df.withColumn(
            "task_type", F.lit(CLASSIFICATION)
        ).unionByName(
            regression_df.withColumn("task_type", F.lit(REGRESSION)),
            allowMissingColumns=True,
        )

    def leaderboards(self) -> DataFrame:
        return metrics.leaderboard(self.scores(), ["dataset_id"])

    def winners(self) -> DataFrame:
        return self.leaderboards().filter(F.col("rank") == 1)

    def winning_fit(self) -> DataFrame:
        """Return the pairs of each regression dataset's best model, with the combined actual and predicted range."""
        pairs = self.number_pairs()
        ranges = pairs.groupBy(MODEL_KEY).agg(
            F.min(F.least("actual", "predicted")).alias("range_min"),
            F.max(F.greatest("actual", "predicted")).alias("range_max"),
        )
        best_models = metrics.leaderboard(
            metrics.regression_scores(pairs, MODEL_KEY), ["dataset_id"]
        ).filter(F.col("rank") == 1)
        return self.hot.join(
            pairs, ranges.join(best_models, MODEL_KEY, "left_semi"), MODEL_KEY, "row_no"
        )

    def winning_sample(self, n: int = SAMPLE_ROWS) -> DataFrame:
        """Return the first ``n`` pairs of each dataset's best model, numbered in ``sample_no``."""
        pairs = self.label_pairs().union(self.number_pairs(as_text=True))
        sample = top_n_per_group(pairs, MODEL_KEY, ["row_no"], n, "sample_no")
        sample = sample.join(self.winners().select(*MODEL_KEY, "as_numbers"), MODEL_KEY)
        return sample.withColumn("predicted", _aligned_prediction())

    def _pairs(self, task: str, is_valid: Column) -> DataFrame:
        datasets = self.tasks.filter(F.col("task_type") == task).select("dataset_id")
        return self.hot.join(
            self.log.filter(is_valid), datasets, ["dataset_id"], "row_no", "left_semi"
        ).distinct()


def dense_confusion_matrix(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's full confusion matrix over all its actual and predicted labels, including zero counts."""
    counts = materialize(
        counts.groupBy(*group_cols, "actual", "predicted").agg(
            F.sum("n_pairs").alias("n_pairs")
        )
    )
    labels = counts.select(
        *group_cols, F.explode(F.array("actual", "predicted")).alias("actual")
    ).distinct()
    cells = matrix_cells(labels, group_cols, "actual", "predicted")
    return cells.join(counts, [*group_cols, "actual", "predicted"], "left").fillna(
        0, "n_pairs"
    )


def _aligned_prediction() -> Column:
    return F.when(
        F.col("as_numbers"), F.substring_index("predicted", ".", 1)
    ).otherwise(F.col("predicted"))
