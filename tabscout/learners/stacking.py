"""Stacking: cross-validation folds as extra training sets, and a logistic blender fitted on out-of-fold scores."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

from pyspark.ml import Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscout.learners.models import FittedModels, fit_and_score
from tabscout.learners.pools import STACKING_BLENDER, Learner
from tabscout.learners.sets import SetMetadata, TaskTracker, TrainingSets
from tabscout.learners.stages import SCORES_COL, SetModel
from tabscout.operators.encoding import ENCODED_COL
from tabscout.operators.skew import HotKeys
from tabscout.operators.splits import shuffled
from tabscout.runtime import run_concurrently, materialize


@dataclass(frozen=True)
class StratifiedFolds:
    """Stratified folds of training sets. The split of set ``s`` that excludes fold ``f`` has id ``s * (count + 1) + f``.

    Fold ``count`` is empty, so that index denotes the full set. With a single fold, no rows are excluded from training.
    """

    sets: TrainingSets
    count: int

    @classmethod
    def deal(cls, sets: TrainingSets, n_folds: int) -> Self:
        sizes = {set_id: meta.n_rows for set_id, meta in sets.facts.items()}
        hot_keys = HotKeys.of_sizes(sets.spark, "set_id", sizes, sum(sizes.values()))
        df = shuffled(sets.rows, hot_keys, strata=[F.col("y")]).withColumn(
            "fold", F.col("position") % n_folds
        )
        return cls(
            TrainingSets(materialize(df.drop("position", "total")), sets.facts), n_folds
        )

    def training_sides(self, with_whole: bool = False) -> TrainingSets:
        def exclude_fold(meta: SetMetadata, fold: int) -> SetMetadata:
            n_held_out = (
                len(range(fold, meta.n_rows, self.count))
                if 1 < self.count != fold
                else 0
            )
            return meta._replace(n_rows=meta.n_rows - n_held_out)

        splits = range(self.count + with_whole)
        df = self.sets.rows.withColumn("side", F.explode(F.lit(list(splits))))
        df = df.filter((F.col("side") != F.col("fold")) | F.lit(self.count == 1))
        df = df.withColumn("set_id", self.side_id(F.col("set_id"), F.col("side"))).drop(
            "side", "fold"
        )
        metadata = {
            self.side_id(set_id, split): exclude_fold(meta, split)
            for set_id, meta in self.sets.facts.items()
            for split in splits
        }
        return TrainingSets(df, metadata)

    def held_out(self) -> DataFrame:
        """Return every row keyed by the id of the training split that excludes it."""
        return self.sets.rows.withColumn(
            "set_id", self.side_id(F.col("set_id"), F.col("fold"))
        ).drop("fold")

    def as_whole(self, df: DataFrame) -> DataFrame:
        """Replace each row's ``set_id`` with the id of the training split that covers the full set."""
        return df.withColumn("set_id", self.side_id(F.col("set_id"), self.count))

    def side_id[T](self, set_id: T, fold: T) -> T:
        return set_id * (self.count + 1) + fold


@dataclass(frozen=True)
class StackedEnsemble:
    """Base classifiers and a blender for each set in ``folds``. Each base learner is fitted on all sets and folds at once."""

    folds: StratifiedFolds
    members: Sequence[FittedModels]
    blender: FittedModels

    @classmethod
    def fit(
        cls, sets: TrainingSets, base_learners: Sequence[Learner], n_folds: int
    ) -> Self:
        folds = StratifiedFolds.deal(sets, n_folds)
        train_splits = folds.training_sides(with_whole=True)
        base_models = run_concurrently(
            sets.spark,
            [
                partial(FittedModels.fit, learner, train_splits)
                for learner in base_learners
            ],
        )
        meta_features = _build_meta_features(
            folds, _scores(base_models, folds.held_out()), folds.held_out()
        )
        return cls(
            folds, base_models, _fit_blender(sets, len(base_learners), meta_features)
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Return blended class probabilities for encoded rows, in the same format as ``FittedModels.score``."""
        df = self.folds.as_whole(df)
        return self.blender.score(
            materialize(_build_meta_features(self.folds, _scores(self.members, df), df))
        )

    def stages(self, set_id: int) -> list[Transformer]:
        """Return one set's base models and blender as pipeline stages."""
        n_classes = self.folds.sets.facts[set_id].n_classes
        full_set_id = self.folds.side_id(set_id, self.folds.count)
        stages = []
        score_columns = ", ".join(f"_vote{i}" for i in range(len(self.members)))
        for i, model in enumerate(self.members):
            stages += [
                SetModel.of(model, full_set_id, n_classes),
                _select(f"* EXCEPT ({SCORES_COL}), {SCORES_COL} AS _vote{i}"),
            ]
        assembler = _select(
            f"* EXCEPT ({ENCODED_COL}, {score_columns}), concat({score_columns}) AS {ENCODED_COL}"
        )
        return [*stages, assembler, SetModel.of(self.blender, set_id, n_classes)]


def fit_and_score_stack(
    sets: TrainingSets, df: DataFrame, base_learners: Sequence[Learner], n_folds: int
) -> DataFrame:
    """Score ``df`` as a fitted ``StackedEnsemble`` would. Forests score during training, as in ``fit_and_score``."""
    folds = StratifiedFolds.deal(sets, n_folds)
    train_splits, held_out_df, df = (
        folds.training_sides(with_whole=True),
        folds.held_out(),
        folds.as_whole(df),
    )
    scoring_df = reduce(
        DataFrame.union,
        [source_df.select("set_id", "row_id", "x") for source_df in (held_out_df, df)],
    )

    def fit_and_score_learner(learner: Learner) -> DataFrame:
        tracker = TaskTracker(sets.spark)
        scores_df = materialize(
            fit_and_score(learner, train_splits, scoring_df, tracker, tracker)
        )
        if tracker.errors:
            raise ValueError(min(tracker.errors.values()))
        return scores_df

    score_dfs = run_concurrently(
        sets.spark,
        [partial(fit_and_score_learner, learner) for learner in base_learners],
    )
    blender = _fit_blender(
        sets, len(base_learners), _build_meta_features(folds, score_dfs, held_out_df)
    )
    return blender.score(materialize(_build_meta_features(folds, score_dfs, df)))


def _fit_blender(
    sets: TrainingSets, n_base_models: int, meta_features: DataFrame
) -> FittedModels:
    metadata = {
        set_id: meta._replace(n_numbers=n_base_models * meta.n_classes, categories=())
        for set_id, meta in sets.facts.items()
    }
    return FittedModels.fit(STACKING_BLENDER, TrainingSets(meta_features, metadata))


def _scores(base_models: Sequence[FittedModels], df: DataFrame) -> list[DataFrame]:
    return run_concurrently(
        df.sparkSession, [partial(model.score, df) for model in base_models]
    )


def _build_meta_features(
    folds: StratifiedFolds, score_dfs: Sequence[DataFrame], df: DataFrame
) -> DataFrame:
    """Concatenate the base models' scores into ``x`` and map training split ids back to the original ``set_id``."""
    score_columns = [f"vote{i}" for i in range(len(score_dfs))]
    score_dfs = [
        scores_df.withColumnRenamed("scores", name)
        for scores_df, name in zip(score_dfs, score_columns)
    ]
    df = reduce(
        lambda left, right: left.join(right, ["set_id", "row_id"]),
        score_dfs,
        df.drop("x"),
    )
    return df.withColumns(
        {
            "set_id": F.expr(f"set_id div {folds.count + 1}"),
            "x": F.concat(*score_columns),
        }
    ).drop(*score_columns)


def _select(columns: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT {columns} FROM __THIS__")
