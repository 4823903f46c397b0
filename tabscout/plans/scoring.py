"""Jobs that score the logged predictions of earlier benchmarks."""

from pyspark.sql import DataFrame, SparkSession

from tabscout.operators import metrics, ranking
from tabscout.operators.predictions import (
    MODEL_KEY,
    PredictionLog,
    dense_confusion_matrix,
)
from tabscout.operators.skew import HotKeys
from tabscout.sources.store import Store
from tabscout.sources.tables import read_table


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted F1 per dataset and classifier, after aligning label types."""
    scores = metrics.classification_scores(
        read_predictions(spark, data_dir).confusion(), [*MODEL_KEY, "as_numbers"]
    )
    return scores.select(*MODEL_KEY, "n_pairs", "as_numbers", "accuracy", "f1_score")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE, RMSE and R-squared per dataset and regressor."""
    return metrics.regression_scores(
        read_predictions(spark, data_dir).number_pairs(), MODEL_KEY
    ).drop("score")


def cv_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each model's fold scores: weighted F1 for classification, negative RMSE for regression."""
    return metrics.mean_over_folds(
        read_predictions(spark, data_dir).scores(["fold"]), [*MODEL_KEY, "task_type"]
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense confusion matrix per dataset and classifier, including zero counts."""
    return dense_confusion_matrix(
        read_predictions(spark, data_dir).confusion(), MODEL_KEY
    )


def leaderboard_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank each dataset's models, write the leaderboards as CSV and read them back."""
    ranked = read_predictions(spark, data_dir).leaderboards()
    columns = (*MODEL_KEY, "task_type", "rank", "primary_score", "confidence")
    return Store(spark, output_dir).write(
        "leaderboards", ranked.select(*columns), "csv"
    )


def regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted values for each regression dataset's best model, with their combined range."""
    fit = read_predictions(spark, data_dir).winning_fit()
    return fit.select(
        "dataset_id", "row_no", "model", "actual", "predicted", "range_min", "range_max"
    )


def prediction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 predictions of each dataset's best model."""
    sample = read_predictions(spark, data_dir).winning_sample()
    return sample.select(
        "dataset_id", "sample_no", "model", "row_no", "actual", "predicted"
    )


def winner_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the ranker's top logged recommendation matches the best benchmark model for each dataset."""
    recommendations = ranking.top_recommendations(
        read_table(spark, data_dir, "ranker_scores")
    )
    return ranking.compare_with_winners(
        recommendations, read_predictions(spark, data_dir).winners()
    )


def read_predictions(spark: SparkSession, data_dir: str) -> PredictionLog:
    predictions = read_table(spark, data_dir, "fold_predictions")
    return PredictionLog(
        predictions,
        read_table(spark, data_dir, "meta_records"),
        HotKeys.find(predictions, "dataset_id"),
    )
