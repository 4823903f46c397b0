"""Jobs on the benchmark archive that don't require a fitted model."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tabscout.learners.recommender import PROFILE_FEATURES, fit_ranking_encoding
from tabscout.operators import ranking, runs, splits
from tabscout.runtime import collect_bounded, create_local_dataframe, materialize
from tabscout.settings import MAX_LEARNERS, META_COLUMNS
from tabscout.sources import meta_csv
from tabscout.sources.store import Store
from tabscout.sources.tables import read_table

_PROFILE = "model string, model_id int, " + ", ".join(
    f"{name} double" for name in PROFILE_FEATURES
)


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best-scoring learner for each evaluated dataset among its current runs."""
    current_runs = runs.current_runs(read_table(spark, data_dir, "model_runs"))
    return runs.best_models(
        current_runs, read_table(spark, data_dir, "candidate_models")
    )


def model_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each learner by its mean score, training time and inference time over the archive."""
    profiles = runs.profiles_with_model_ids(read_archive(spark, data_dir))
    return profiles.select("model", "model_id", "n_runs", *runs.PROFILE_MEANS)


def ranking_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ranker's training table: dataset features, model profile and a relevance label for each mode."""
    archive = materialize(read_archive(spark, data_dir))
    profiles = create_local_dataframe(spark, _collect_profiles(archive), _PROFILE)
    train_df = ranking.grade_runs(archive).join(F.broadcast(profiles), "model")
    label_cols = ("relevance", "train_label")
    return train_df.select(
        "dataset_id",
        "mode",
        "model",
        *label_cols,
        "model_id",
        *PROFILE_FEATURES,
        *META_COLUMNS,
    )


def candidate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair every archived dataset with every known model, imputed and standardised like the training rows."""
    archive = materialize(read_archive(spark, data_dir))
    profiles = _collect_profiles(archive)
    train_df = runs.filter_scored_runs(archive).join(
        F.broadcast(create_local_dataframe(spark, profiles, _PROFILE)), "model"
    )
    encoding, n_rows = fit_ranking_encoding(train_df)
    candidates = F.array(
        *[F.struct(*map(F.lit, row)) for row in profiles if n_rows]
    ).cast(f"array<struct<{_PROFILE}>>")
    pairs = read_table(spark, data_dir, "meta_records").select(
        "dataset_id", F.inline(candidates), *META_COLUMNS
    )
    return pairs.withColumns(
        {
            encoder.name: encoder.column()
            for encoder in encoding.numbers
            if encoder.name != "model_id"
        }
    )


def group_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ranker's training rows into balanced folds, grouped by dataset to prevent leakage."""
    scored_runs = materialize(
        runs.filter_scored_runs(read_archive(spark, data_dir)).select(runs.RUN_KEY)
    )
    return scored_runs.join(splits.group_folds(scored_runs, "dataset_id"), "dataset_id")


def top_k_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three models per dataset and mode by logged ranker score, with probabilities."""
    top_models = ranking.top_models(read_table(spark, data_dir, "ranker_scores"))
    return top_models.select(
        "dataset_id", "mode", "rank", "model", "probability", "n_candidates"
    )


def compare_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each dataset's top three models to compare the accurate and cost-aware modes."""
    return ranking.pivot_by_mode(
        ranking.top_models(read_table(spark, data_dir, "ranker_scores"))
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the logged ranker scores against the ground-truth labels for each mode."""
    join_keys = [*ranking.GROUP, "model"]
    labels = ranking.grade_runs(read_archive(spark, data_dir)).select(
        *join_keys, "train_label"
    )
    return ranking.evaluate_ranking(
        read_table(spark, data_dir, "ranker_scores").join(labels, join_keys)
    )


def automl_gap_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each recommendation's score gap to the best external AutoML tool and write a JSON report of all tools."""
    gaps = ranking.compute_automl_gap(
        read_table(spark, data_dir, "automl_results"),
        ranking.top_recommendations(read_table(spark, data_dir, "ranker_scores")),
        runs.current_runs(read_table(spark, data_dir, "model_runs")),
    )
    return Store(spark, output_dir).write("automl_reports", gaps, "json").drop("tools")


def meta_dataset_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the archive as one CSV record per dataset, then read it back and summarise each record."""
    meta_dataset = runs.build_meta_dataset(
        read_table(spark, data_dir, "meta_records"),
        materialize(runs.current_runs(read_table(spark, data_dir, "model_runs"))),
        read_table(spark, data_dir, "candidate_models"),
    )
    store = Store(spark, output_dir)
    timings = "map_values(model_timings)"
    meta_csv.write(store, meta_dataset)
    return meta_csv.read(store).selectExpr(
        "dataset_id",
        "dataset_name",
        "task_type",
        "n_rows",
        "best_model",
        "model_scores[best_model] AS best_score",
        "size(model_scores) AS n_scores",
        "size(model_timings) AS n_timings",
        f"aggregate({timings}, 0D, (total, run) -> total + nvl(run.training_time, 0)) AS total_training_time",
        f"aggregate({timings}, 0L, (total, run) -> total + nvl(length(run.reason), 0)) AS reason_chars",
        "size(array_compact(map_values(meta_features))) AS n_meta_features",
    )


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.archived_runs(
        read_table(spark, data_dir, "meta_records"),
        read_table(spark, data_dir, "model_runs"),
    )


def _collect_profiles(archive: DataFrame) -> list[Row]:
    profiles = runs.profiles_with_model_ids(archive).select(
        "model", "model_id", *runs.PROFILE_MEANS
    )
    return collect_bounded(profiles, MAX_LEARNERS, "model profiles")
