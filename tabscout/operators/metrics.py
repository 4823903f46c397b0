"""Evaluation metrics for ``actual`` versus ``predicted`` values, grouped by arbitrary columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabscout.functions.values import zero_if_null
from tabscout.settings import CLASSIFICATION

# Primary scores that are equal to this many decimal places are tied.
TIE_PLACES = 9


def confusion_counts(pairs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return pairs.groupBy(*group_cols, "actual", "predicted").agg(
        F.count("*").alias("n_pairs")
    )


def classification_scores(confusion: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute accuracy and weighted F1 from ``confusion_counts``. F1 is both the primary and cross-validation score."""
    label_counts = F.expr(
        """stack(2, actual, n_pairs, 0L, if(actual = predicted, n_pairs, 0L),
                    predicted, 0L, n_pairs, 0L) AS (label, support, guesses, hits)"""
    )
    totals = [F.sum(name).alias(name) for name in ("support", "guesses", "hits")]
    class_totals = (
        confusion.select(*group_cols, label_counts)
        .groupBy(*group_cols, "label")
        .agg(*totals)
    )
    f1 = 2 * F.col("hits") / (F.col("support") + F.col("guesses"))
    scores = class_totals.groupBy(*group_cols).agg(
        F.sum("support").alias("n_pairs"),
        (F.sum("hits") / F.sum("support")).alias("accuracy"),
        (F.sum(f1 * F.col("support")) / F.sum("support")).alias("f1_score"),
    )
    return scores.withColumns(
        {"primary_score": F.col("f1_score"), "score": F.col("f1_score")}
    )


def regression_scores(pairs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute MSE, RMSE and R-squared. The primary score is ``1 / (1 + RMSE)``, the cross-validation score ``-RMSE``.

    R-squared is null for a single pair. For a constant target it is 1 if the predictions are exact, otherwise 0.
    """
    error = F.col("actual") - F.col("predicted")
    totals = pairs.groupBy(*group_cols).agg(
        F.count("*").alias("n_pairs"),
        F.avg(error * error).alias("mse"),
        F.when(F.min("actual") < F.max("actual"), F.var_pop("actual")).alias(
            "variance"
        ),
    )
    r2 = F.coalesce(
        1 - F.try_divide("mse", "variance"), (F.col("mse") == 0).cast("double")
    )
    rmse = F.sqrt("mse")
    return totals.withColumns(
        {
            "rmse": rmse,
            "r2_score": F.when(F.col("n_pairs") > 1, r2),
            "primary_score": 1 / (1 + rmse),
            "score": 0.0 - rmse,
        }
    ).drop("variance")


def task_scores(pairs: DataFrame, group_cols: Sequence[str], task: str) -> DataFrame:
    if task == CLASSIFICATION:
        return classification_scores(confusion_counts(pairs, group_cols), group_cols)
    return regression_scores(pairs, group_cols)


def mean_over_folds(fold_scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the unweighted mean of the fold scores, so every fold counts equally regardless of size."""
    return fold_scores.groupBy(*group_cols).agg(
        F.count("*").cast("int").alias("n_folds"), F.avg("score").alias("score")
    )


def leaderboard(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add each model's ``rank`` by primary score and its ``confidence``, its share of the group's total score."""
    group_window = Window.partitionBy(*group_cols)
    rank_window = group_window.orderBy(
        F.round("primary_score", TIE_PLACES).desc(), "model"
    )
    score_share = zero_if_null(
        F.try_divide("primary_score", F.sum("primary_score").over(group_window))
    )
    return scores.withColumns(
        {
            "rank": F.row_number().over(rank_window),
            "confidence": F.rint(score_share * 1e4) / 1e4,
        }
    )
