"""The recommender: one learning-to-rank model per mode that ranks learners from a dataset's meta-features."""

import json
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from itertools import count
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabscout.learners.models import FittedModels
from tabscout.learners.pools import RANKER, Learner
from tabscout.learners.sets import SetMetadata, TrainingSets
from tabscout.learners.stages import SetModel
from tabscout.operators import ranking
from tabscout.operators.encoding import (
    Encoding,
    NumericEncoding,
    build_numeric_encoding,
    compute_numeric_fill_values,
)
from tabscout.operators.runs import (
    PROFILE_MEANS,
    compute_model_profiles,
    filter_scored_runs,
)
from tabscout.operators.splits import group_folds
from tabscout.operators.tables import summarize_numbers
from tabscout.runtime import collect_bounded, run_concurrently, create_file, materialize
from tabscout.settings import (
    ACCURATE,
    MAX_LEARNERS,
    META_COLUMNS,
    META_FEATURES,
    MODES,
    SEED,
)
from tabscout.sources.store import Store

logger = logging.getLogger(__name__)

PROFILE_FEATURES = tuple(f"model_{name}" for name in PROFILE_MEANS)
RANKING_FEATURES = (*META_COLUMNS, "model_id", *PROFILE_FEATURES)
QUALITY_METRICS = ("top_1_accuracy", "top_3_accuracy", "ndcg_at_3", "map_at_3")
BACKGROUND_ROWS = 16
ARTIFACT_NAME = "recommender"

# Matches Spark errors for missing or corrupt files, as opposed to transient storage failures.
_UNREADABLE_ERROR_PATTERN = re.compile(
    "PATH_NOT_FOUND|UNABLE_TO_INFER_SCHEMA|ChecksumException|EOFException|not a Parquet file"
)
_CANDIDATE_SCHEMA = "task_type string, model string, model_id int, " + ", ".join(
    f"{name} double" for name in PROFILE_FEATURES
)


@dataclass(frozen=True)
class Recommender:
    """Rankers and the state needed to score a dataset. The state does not grow with the run archive.

    ``offers`` holds the profile of every model that has a scored run for a task type, and ``background`` a small
    sample of encoded training rows for explanations. A recommender fitted without scored runs has no candidates.
    """

    offers: list[dict]
    encoding: Encoding
    rankers: dict[str, SetModel]
    background: list[list[float]] = field(default_factory=list)
    metrics: dict = field(default_factory=dict)

    @classmethod
    def fit(cls, runs: DataFrame, learner: Learner = RANKER, seed: int = SEED) -> Self:
        """Fit model profiles, imputation, scaling and both rankers using only ``archived_runs``."""
        return cls.fit_each([runs], learner, seed)[0]

    @classmethod
    def fit_each(
        cls, archives: Sequence[DataFrame], learner: Learner = RANKER, seed: int = SEED
    ) -> list[Self]:
        """Fit one recommender per archive in a single plan, with one training set per archive and mode."""
        prepared = run_concurrently(
            archives[0].sparkSession, [partial(cls._prepare, runs) for runs in archives]
        )
        set_ids = [
            dict(zip(MODES, count(i * len(MODES)))) if unfitted.offers else {}
            for i, (unfitted, _) in enumerate(prepared)
        ]
        train_dfs, metadata = [], {}
        for (unfitted, train_df), ids_by_mode in zip(prepared, set_ids, strict=True):
            for mode, set_id in ids_by_mode.items():
                train_dfs.append(
                    train_df.filter(F.col("mode") == mode).withColumn(
                        "set_id", F.lit(set_id).cast("bigint")
                    )
                )
                metadata[set_id] = SetMetadata(
                    unfitted.metrics["n_runs"], 0, len(RANKING_FEATURES), seed=seed
                )
        models = (
            FittedModels.fit(
                learner,
                TrainingSets(reduce(DataFrame.union, train_dfs).drop("mode"), metadata),
            )
            if train_dfs
            else None
        )
        return [
            replace(
                unfitted,
                rankers={
                    mode: SetModel.of(models, set_id, 0)
                    for mode, set_id in ids_by_mode.items()
                },
            )
            for (unfitted, _), ids_by_mode in zip(prepared, set_ids, strict=True)
        ]

    @classmethod
    def _prepare(cls, runs: DataFrame) -> tuple[Self, DataFrame]:
        """Return a recommender without rankers, and the training data for those rankers."""
        profiles = _collect_candidates(runs)
        graded_df = with_model_profile(ranking.grade_runs(runs), profiles)
        graded_df = materialize(
            graded_df.withColumn("row_id", F.xxhash64("dataset_id", "model"))
        )
        single_mode_df = graded_df.filter(F.col("mode") == ACCURATE)
        encoding, n_rows = fit_ranking_encoding(single_mode_df)
        columns = {
            "x": encoding.as_array(),
            "y": F.col("train_label").cast("double"),
            "group": F.col("dataset_id"),
        }
        train_df = graded_df.withColumns(columns).select("mode", "row_id", *columns)
        if not n_rows:
            return cls([], encoding, {}), train_df
        background_rows = (
            train_df.filter(F.col("mode") == ACCURATE)
            .orderBy("row_id")
            .take(BACKGROUND_ROWS)
        )
        return (
            cls(
                profiles,
                encoding,
                {},
                [row.x for row in background_rows],
                {"n_runs": n_rows},
            ),
            train_df,
        )

    def candidates(self, meta_features: DataFrame) -> DataFrame:
        """Expand each dataset's ``task_type`` and meta-features to one row per candidate model for that task type."""
        meta_features = meta_features.withColumnsRenamed(
            dict(zip(META_FEATURES, META_COLUMNS, strict=True))
        )
        task_profiles = F.filter(
            _candidates_literal(self.offers),
            lambda profile: profile.task_type == F.col("task_type"),
        )
        return _flatten_candidate(
            meta_features.withColumn("offer", F.explode(task_profiles))
        )

    def score(self, candidates: DataFrame, modes: Sequence[str] = MODES) -> DataFrame:
        """Return one row per candidate and ``mode``, with the raw ``score`` from that mode's ranker."""
        candidates = candidates.drop("score")
        encoded_df = candidates.withColumn("_x", self.encoding.as_array())
        scores = {
            f"_{mode}": (
                self.rankers[mode].scores(F.col("_x"))[0]
                if self.rankers
                else F.lit(None).cast("double")
            )
            for mode in modes
        }
        scores_by_mode = F.map_from_arrays(F.lit(list(modes)), F.array(*scores))
        return encoded_df.withColumns(scores).select(
            *candidates.columns, F.explode(scores_by_mode).alias("mode", "score")
        )

    def recommend(
        self, meta_features: DataFrame, modes: Sequence[str] = MODES
    ) -> DataFrame:
        """Return the top three models for each dataset and mode, with ``rank`` and ``probability``."""
        scores = self.score(self.candidates(meta_features), modes)
        return ranking.top_models(
            scores.select("dataset_id", "task_type", "mode", "model", "score")
        )

    def save(self, store: Store) -> None:
        """Publish a new version. It becomes visible only once all its files are written."""
        if not self.rankers:
            raise ValueError(
                "A recommender that was fitted on no scored run can't be saved."
            )
        state = {
            name: getattr(self, name) for name in ("offers", "background", "metrics")
        }
        state["codings"] = self.encoding.numbers
        with store.new_version(ARTIFACT_NAME) as version_dir:
            run_concurrently(
                store.spark,
                [
                    partial(self.rankers[mode].save, f"{version_dir}/{mode}")
                    for mode in MODES
                ],
            )
            create_file(
                store.spark, f"{version_dir}/state.json", json.dumps(state).encode()
            )

    @classmethod
    def load(cls, store: Store) -> Self:
        version_dir = store.latest(ARTIFACT_NAME)
        if version_dir is None:
            raise FileNotFoundError(f"{store.root} holds no saved recommender.")

        def read_ranker(mode: str) -> SetModel:
            # Load the trees eagerly so that corrupt files are detected here.
            ranker = SetModel.load(f"{version_dir}/{mode}")
            ranker.record()
            return ranker

        readers = [partial(read_ranker, mode) for mode in MODES]
        *rankers, state_row = run_concurrently(
            store.spark,
            [*readers, store.spark.read.text(f"{version_dir}/state.json").first],
        )
        state = json.loads(state_row.value if state_row else "")
        encoding = Encoding.of(
            [NumericEncoding(*fields) for fields in state.pop("codings")]
        )
        return cls(
            encoding=encoding, rankers=dict(zip(MODES, rankers, strict=True)), **state
        )


def fit_ranking_encoding(df: DataFrame) -> tuple[Encoding, int]:
    """Fit median imputation and standard scaling on ``RANKING_FEATURES``, and return the encoding and row count.

    ``model_id`` is an identifier, so it is not scaled.
    """
    summaries = summarize_numbers(df, RANKING_FEATURES)
    fill_values = compute_numeric_fill_values(df, summaries, "median")
    encodings = [
        build_numeric_encoding(
            name,
            summary,
            fill_values.get(name, 0.0),
            "none" if name == "model_id" else "standard",
        )
        for name, summary in summaries.items()
    ]
    return Encoding.of(encodings), summaries["model_id"].n_rows


def with_model_profile(runs: DataFrame, profiles: list[dict]) -> DataFrame:
    """Add the profile columns for each run's model and task type, or nulls if no profile matches."""
    task_type = F.col("task_type")
    model = F.col("model")
    matches = F.filter(
        _candidates_literal(profiles),
        lambda profile: (profile.task_type == task_type) & (profile.model == model),
    )
    return _flatten_candidate(runs.withColumn("offer", F.get(matches, 0)))


def out_of_fold_scores(runs: DataFrame, learner: Learner = RANKER) -> DataFrame:
    """Return each graded run with the ``score`` from a recommender fitted without its dataset's ``fold``."""
    return _cross_fit(runs, learner)[0]


def _cross_fit(
    runs: DataFrame, learner: Learner, *extra_archives: DataFrame
) -> tuple[DataFrame, list[Recommender]]:
    """Return the out-of-fold scores and one recommender per extra archive, fitted in the same passes as the folds."""
    folds = materialize(
        group_folds(filter_scored_runs(runs), "dataset_id").drop("group_size")
    )
    n_folds = next((row.n_folds for row in folds.take(1)), 1)
    runs = materialize(runs.join(folds, "dataset_id", "left"))

    def score_fold(is_held_out: Column, recommender: Recommender) -> DataFrame:
        scores = recommender.score(
            with_model_profile(
                filter_scored_runs(runs).filter(is_held_out), recommender.offers
            )
        )
        return scores.select("dataset_id", "mode", "model", "score")

    fold_filters = [F.col("fold").eqNullSafe(fold) for fold in range(n_folds)]
    recommenders = Recommender.fit_each(
        [runs.filter(~is_held_out) for is_held_out in fold_filters]
        + list(extra_archives),
        learner,
    )
    recommenders, extra_recommenders = recommenders[:n_folds], recommenders[n_folds:]
    scores = run_concurrently(
        runs.sparkSession,
        [
            partial(score_fold, *fold)
            for fold in zip(fold_filters, recommenders, strict=True)
        ],
    )
    labels = ranking.grade_runs(runs).select(
        "dataset_id", "mode", "model", "train_label", "fold", "n_folds"
    )
    return (
        labels.join(reduce(DataFrame.union, scores), ["dataset_id", "mode", "model"]),
        extra_recommenders,
    )


def evaluate_held_out(runs: DataFrame, learner: Learner = RANKER) -> dict:
    """Return the archive size and each mode's ranking metrics on held-out datasets. Requires at least two datasets."""
    return _compute_ranking_metrics(out_of_fold_scores(runs, learner))


def _compute_ranking_metrics(scores: DataFrame) -> dict:
    scores_df = materialize(scores)
    counts_df = scores_df.filter(F.col("mode") == ACCURATE).agg(
        F.count_distinct("dataset_id").alias("n_datasets"),
        F.count("*").alias("n_runs"),
        F.coalesce(F.max("n_folds"), F.lit(0)).alias("n_folds"),
    )
    results_by_mode = {
        row.mode: row.asDict() for row in ranking.evaluate_ranking(scores_df).collect()
    }
    metrics = {
        mode: {
            name: results_by_mode.get(mode, {}).get(name) for name in QUALITY_METRICS
        }
        for mode in MODES
    }
    return counts_df.first().asDict() | {"modes": metrics}


def fit_and_evaluate(runs: DataFrame, learner: Learner = RANKER) -> Recommender:
    """Fit a recommender on all runs and attach its held-out metrics, as computed by ``evaluate_held_out``."""
    scores, (recommender,) = _cross_fit(runs, learner, runs)
    return replace(recommender, metrics=_compute_ranking_metrics(scores))


def load_or_train(store: Store, train: Callable[[], Recommender]) -> Recommender:
    """Load the saved recommender. If it is missing or unreadable, call ``train`` and save the result.

    Any other error is re-raised, so that a transient storage failure can't cause a valid model to be replaced.
    """
    try:
        return Recommender.load(store)
    except FileNotFoundError:
        logger.info("There is no recommender in %s yet; training one.", store.root)
    except Exception as error:
        if not isinstance(
            error, (ValueError, LookupError, TypeError)
        ) and not _UNREADABLE_ERROR_PATTERN.search(str(error)):
            raise
        logger.warning(
            "The recommender in %s is unreadable; training a new one.",
            store.root,
            exc_info=True,
        )
    recommender = train()
    if recommender.rankers:
        recommender.save(store)
    return recommender


def _collect_candidates(runs: DataFrame) -> list[dict]:
    profiles = collect_bounded(
        compute_model_profiles(runs, ["task_type", "model"]).filter("n_runs > 0"),
        MAX_LEARNERS,
        "model profiles",
    )
    model_names = sorted({row.model for row in profiles})
    return [
        {
            "task_type": row.task_type,
            "model": row.model,
            "model_id": model_names.index(row.model),
        }
        | {f"model_{name}": row[name] for name in PROFILE_MEANS}
        for row in sorted(profiles)
        if row.n_scored
    ]


def _candidates_literal(profiles: list[dict]) -> Column:
    return F.from_json(
        F.lit(json.dumps(profiles)), f"array<struct<{_CANDIDATE_SCHEMA}>>"
    )


def _flatten_candidate(df: DataFrame) -> DataFrame:
    missing_columns = [
        name
        for name in ("model", "model_id", *PROFILE_FEATURES)
        if name not in df.columns
    ]
    return df.withColumns(
        {name: F.col("offer")[name] for name in missing_columns}
    ).drop("offer")
