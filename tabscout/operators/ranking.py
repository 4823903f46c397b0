"""Per-dataset model ranking: training labels, top recommendations and ranking metrics.

Each group contains one dataset's models, so window partitions hold only a few rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabscout.functions.scores import cost_penalty, relevance_grade, softmax
from tabscout.functions.values import finite, zero_if_null
from tabscout.operators.runs import RUN_KEY, filter_scored_runs
from tabscout.settings import ACCURATE, FAST, MODES, REGRESSION, TOP_K

GROUP = ["dataset_id", "mode"]


def grade_runs(runs: DataFrame) -> DataFrame:
    """Return one row per scored run and mode, with its ``relevance`` grade and ``train_label``.

    A negative RMSE always gets grade 0, so regression labels use the ratio of the best RMSE to the run's RMSE.
    """
    rmse = F.abs("score")
    rmse_ratio = F.coalesce(
        F.try_divide(F.min(rmse).over(Window.partitionBy("dataset_id")), rmse),
        F.lit(1.0),
    )
    normalized_score = F.when(F.col("task_type") == REGRESSION, rmse_ratio).otherwise(
        F.col("score")
    )
    cost = cost_penalty(F.col("training_time"), F.col("inference_time"))
    penalty = F.when(F.col("mode") == FAST, cost).otherwise(0.0)
    return (
        filter_scored_runs(runs)
        .withColumn("merit", normalized_score)
        .withColumn("mode", F.explode(F.lit(list(MODES))))
        .withColumn("relevance", relevance_grade(F.col("score") - penalty))
        .withColumn("train_label", relevance_grade(F.col("merit") - penalty))
        .drop("merit")
    )


def top_models(scores: DataFrame, top_k: int = TOP_K) -> DataFrame:
    """Return the top models per dataset and mode, with a softmax ``probability`` over all candidates in the group."""
    window = Window.partitionBy(GROUP)
    ranked = finite_scores(scores).withColumns(
        {
            "rank": _rank_by("score"),
            "probability": softmax(F.col("score"), window),
            "n_candidates": F.count("*").over(window).cast("int"),
        }
    )
    return ranked.filter(F.col("rank") <= top_k)


def top_recommendations(scores: DataFrame, mode: str = ACCURATE) -> DataFrame:
    """Return each dataset's top-ranked model as ``meta_model`` and ``meta_probability``."""
    top_ranked = top_models(scores.filter(F.col("mode") == mode), 1)
    return top_ranked.selectExpr(
        "dataset_id", "model AS meta_model", "probability AS meta_probability"
    )


def pivot_by_mode(top_ranked: DataFrame) -> DataFrame:
    """Pivot the ``top_models`` output to one row per dataset and rank, with model and probability columns per mode."""
    agg_exprs = [
        F.max(F.when(F.col("mode") == mode, F.col(field))).alias(f"{mode}_{field}")
        for mode in MODES
        for field in ("model", "probability")
    ]
    pivoted = (
        top_ranked.filter(F.col("mode").isin(*MODES))
        .groupBy("dataset_id", "rank")
        .agg(*agg_exprs)
    )
    return pivoted.withColumn(
        "same_model", F.col("accurate_model") == F.col("fast_model")
    )


def evaluate_ranking(
    predictions: DataFrame, group_cols: Sequence[str] = ("mode",)
) -> DataFrame:
    """Compute top-1 and top-3 accuracy, NDCG@3 and MAP@3 of ``score`` against ``train_label``, averaged over datasets.

    Both rankings break ties by model name. For NDCG, models with tied scores use their mean label as the gain instead.
    """
    predicted_rank = F.col("predicted")
    true_rank = F.col("true_rank")
    n_models = F.count("*")
    ranked = finite_scores(predictions).withColumns(
        {
            "predicted": _rank_by("score"),
            "true_rank": _rank_by("train_label"),
            "gain": F.avg("train_label").over(Window.partitionBy(*GROUP, "score")),
        }
    )
    is_hit = (predicted_rank <= TOP_K) & (true_rank <= TOP_K)
    ranked = ranked.withColumn(
        "hits",
        F.count_if(is_hit).over(Window.partitionBy(GROUP).orderBy(predicted_rank)),
    )

    def compute_dcg(gain_col: str, rank: Column) -> Column:
        return F.sum(F.when(rank <= TOP_K, F.col(gain_col) / F.log2(rank + 1)))

    best_model_rank = F.min(F.when(true_rank == 1, predicted_rank))
    ndcg = zero_if_null(
        F.try_divide(
            compute_dcg("gain", predicted_rank), compute_dcg("train_label", true_rank)
        )
    )
    metrics = {
        "top_1_accuracy": (best_model_rank == 1).cast("double"),
        "top_3_accuracy": (best_model_rank <= TOP_K).cast("double"),
        "ndcg_at_3": F.when(n_models == 1, 1.0).otherwise(ndcg),
        "map_at_3": zero_if_null(F.sum(F.when(is_hit, F.col("hits") / predicted_rank)))
        / F.least(n_models, F.lit(TOP_K)),
    }
    per_dataset = ranked.groupBy("dataset_id", *group_cols).agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    return per_dataset.groupBy(*group_cols).agg(
        F.count("*").alias("n_datasets"), *[F.avg(name).alias(name) for name in metrics]
    )


def compare_with_winners(recommendations: DataFrame, winners: DataFrame) -> DataFrame:
    """Join ``top_recommendations`` to each dataset's benchmark winner. ``agree`` is null if either side is missing."""
    benchmark = winners.select(
        "dataset_id", F.col("model").alias("benchmark_model"), "primary_score"
    )
    joined = recommendations.join(benchmark, "dataset_id", "full")
    return joined.withColumn("agree", F.col("meta_model") == F.col("benchmark_model"))


def compute_automl_gap(
    automl_results: DataFrame,
    recommendations: DataFrame,
    runs: DataFrame,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the score gap between the best AutoML tool and the recommended model for each dataset.

    ``tools`` lists each tool's best valid score or, if it has none, one of its errors. ``group_cols`` distinguishes
    multiple recommendations for the same dataset.
    """
    valid_score = F.when(F.col("error").isNull(), finite("score"))
    error_message = F.coalesce(F.min("error"), F.lit("no finite score"))
    per_tool = automl_results.groupBy("dataset_id", "tool").agg(
        F.max(valid_score).alias("score"),
        F.max(
            F.struct(valid_score, finite("elapsed_seconds").alias("seconds"))
        ).seconds.alias("elapsed_seconds"),
        F.when(F.count(valid_score) == 0, error_message).alias("error"),
    )
    automl_summary = per_tool.groupBy("dataset_id").agg(
        F.count("*").cast("int").alias("n_tools"),
        F.count_if(F.col("score").isNull()).cast("int").alias("n_failed_tools"),
        F.min(
            F.when(F.col("score").isNotNull(), F.struct(-F.col("score"), "tool"))
        ).tool.alias("best_tool"),
        F.max("score").alias("best_automl_score"),
        F.sort_array(
            F.collect_list(F.struct("tool", "score", "elapsed_seconds", "error"))
        ).alias("tools"),
    )
    recommender_scores = (
        recommendations.select(
            "dataset_id", *group_cols, F.col("meta_model").alias("model")
        )
        .join(runs, RUN_KEY, "left")
        .selectExpr(
            "dataset_id",
            *group_cols,
            "model AS recommended_model",
            "score AS recommender_score",
        )
    )
    gap = F.col("best_automl_score") - F.col("recommender_score")
    return automl_summary.join(recommender_scores, "dataset_id", "left").withColumn(
        "score_gap", gap
    )


def finite_scores(scores: DataFrame) -> DataFrame:
    return filter_scored_runs(scores.withColumn("score", finite("score")))


def _rank_by(column: str) -> Column:
    return F.row_number().over(
        Window.partitionBy(GROUP).orderBy(F.desc(column), "model")
    )
