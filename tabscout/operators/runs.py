"""Queries over the evaluation log: latest runs, best models and per-model performance profiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscout.functions.values import finite, zero_if_null
from tabscout.operators.ordering import top_n_per_group
from tabscout.runtime import collect_bounded, create_local_dataframe
from tabscout.settings import MAX_LEARNERS, META_COLUMNS, META_FEATURES

RUN_KEY = ["dataset_id", "model"]
# Sort columns that determine the latest run of a model on a dataset (greater is later).
RUN_ORDER = ["finished_at", "run_id"]
TIMING_FIELDS = ("score", "training_time", "inference_time", "skipped", "reason")
PROFILE_MEANS = ("mean_score", "mean_training_time", "mean_inference_time")


def current_runs(run_log: DataFrame) -> DataFrame:
    """Return the latest run for each dataset and model."""
    return with_clean_score(
        top_n_per_group(run_log, RUN_KEY, [F.desc(name) for name in RUN_ORDER])
    )


def with_clean_score(runs: DataFrame) -> DataFrame:
    """Set ``score`` to null if the run was skipped or the score is not finite."""
    return runs.withColumn("score", F.when(~F.col("skipped"), finite("score")))


def filter_scored_runs(runs: DataFrame) -> DataFrame:
    return runs.filter(F.col("score").isNotNull())


def archived_runs(records: DataFrame, run_log: DataFrame) -> DataFrame:
    """Return the latest runs for the datasets in ``records``, joined with their task type and meta-features."""
    meta_features = records.select(
        "dataset_id", "task_type", *[finite(name).alias(name) for name in META_COLUMNS]
    )
    return (
        current_runs(run_log)
        .drop("reason", *RUN_ORDER)
        .join(meta_features, "dataset_id")
    )


def best_models(runs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Select each dataset's best model from its latest runs, breaking ties by candidate order (unlisted models last)."""
    sort_key = F.struct(-F.col("score"), F.col("ordinal").isNull(), "ordinal", "model")
    candidate_rows = collect_bounded(
        candidates.select("model", "ordinal"), MAX_LEARNERS, "candidate models"
    )
    return (
        runs.join(
            F.broadcast(
                create_local_dataframe(
                    runs.sparkSession, candidate_rows, "model string, ordinal int"
                )
            ),
            "model",
            "left",
        )
        .groupBy("dataset_id")
        .agg(
            F.min(F.when(F.col("score").isNotNull(), sort_key)).model.alias(
                "best_model"
            ),
            F.max("score").alias("best_score"),
            F.count("score").cast("int").alias("n_scored"),
            F.count_if(F.col("score").isNull()).cast("int").alias("n_failed"),
        )
        .filter(F.col("n_scored") > 0)
    )


def compute_model_profiles(runs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the mean score and timings of the latest runs, excluding skipped ones. Missing timings count as 0."""
    not_skipped = ~F.col("skipped")
    mean_times = [
        zero_if_null(F.avg(F.when(not_skipped, zero_if_null(finite(name))))).alias(
            f"mean_{name}"
        )
        for name in ("training_time", "inference_time")
    ]
    return runs.groupBy(*group_cols).agg(
        F.count_if(not_skipped).alias("n_runs"),
        F.count_if(~not_skipped).alias("n_skipped"),
        F.count("score").alias("n_scored"),
        zero_if_null(F.avg("score")).alias("mean_score"),
        *mean_times,
    )


def profiles_with_model_ids(runs: DataFrame) -> DataFrame:
    """Profile each model that ran, across both task types, and assign a zero-based ``model_id`` in name order."""
    profiles = compute_model_profiles(runs, ["model"]).filter(F.col("n_runs") > 0)
    # The array is bounded: one element per model, regardless of the size of the log.
    sorted_profiles = profiles.agg(
        F.sort_array(F.collect_list(F.struct("model", "n_runs", *PROFILE_MEANS))).alias(
            "pool"
        )
    )
    return sorted_profiles.select(
        F.posexplode("pool").alias("model_id", "profile")
    ).select("model_id", "profile.*")


def find_unevaluated_entries(entries: DataFrame, runs: DataFrame) -> DataFrame:
    """Return entries with no scored latest run, marked 'new' or, if ``failed_models`` is nonzero, 'retry'."""
    run_counts = runs.groupBy("dataset_id").agg(
        F.count("*").alias("tried"), F.count("score").alias("succeeded")
    )
    pending = entries.join(run_counts, "dataset_id", "left").filter(
        zero_if_null("succeeded") == 0
    )
    return pending.withColumns(
        {
            "state": F.when(F.col("tried").isNull(), "new").otherwise("retry"),
            "failed_models": zero_if_null("tried").cast("int"),
        }
    ).drop("tried", "succeeded")


def build_meta_dataset(
    records: DataFrame, runs: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the records that have a best model, with scores, timings and meta-features as map columns."""
    map_entries = F.sort_array(
        F.collect_list(F.struct("model", F.struct(*TIMING_FIELDS).alias("timing")))
    )
    finite_times = {name: finite(name) for name in ("training_time", "inference_time")}
    timings = (
        runs.withColumns(finite_times)
        .groupBy("dataset_id")
        .agg(F.map_from_entries(map_entries).alias("model_timings"))
    )
    scores = F.transform_values("model_timings", lambda _, timing: timing.score)
    return (
        records.withColumns({name: finite(name) for name in META_COLUMNS})
        .join(
            best_models(runs, candidates).select(
                "dataset_id", "best_model", "best_score"
            ),
            "dataset_id",
        )
        .join(timings, "dataset_id")
        .withColumn(
            "model_scores", F.map_filter(scores, lambda _, score: score.isNotNull())
        )
        .withColumn(
            "meta_features",
            F.map_from_arrays(F.lit(list(META_FEATURES)), F.array(*META_COLUMNS)),
        )
    )


def unnest_runs(meta_dataset: DataFrame) -> DataFrame:
    """Flatten stored ``build_meta_dataset`` output into ``archived_runs`` rows for retraining."""
    exploded = meta_dataset.select(
        "dataset_id",
        "task_type",
        *META_COLUMNS,
        F.explode("model_timings").alias("model", "run"),
    )
    return exploded.select("*", "run.*").drop("run", "reason")
