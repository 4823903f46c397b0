"""Fit a learner on many training sets at once, and apply the resulting model table.

A learner's name always refers to the same algorithm, regardless of a training set's size or source.
"""

import logging
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabscout.learners import boosting, convex, forest, trees
from tabscout.learners.cuts import BINS
from tabscout.learners.pools import Learner
from tabscout.learners.sets import SCORED, Blocks, TaskTracker, TrainingSets
from tabscout.operators.neighbours import nearest_neighbours
from tabscout.operators.records import Record, salted_cogroup, records
from tabscout.operators.skew import ROW_BYTES, broadcast_or_salted_join
from tabscout.runtime import to_matrix, materialize

logger = logging.getLogger(__name__)

_PROBLEMS = {
    "logistic": convex.logistic,
    "least_squares": convex.least_squares,
    "elastic_net": convex.least_squares,
    "kernel_svm": convex.kernel_svm,
}
# Scoring functions for the families whose model is a single row that doesn't grow with the training set.
SCORERS = dict.fromkeys(_PROBLEMS, convex.score) | {"boosting": boosting.score}

# Training set IDs, and a callable that materializes their rows of the model table.
type Fit = tuple[Iterable[int], Callable[[], DataFrame]]


@dataclass(frozen=True)
class FittedModels:
    """The fitted models of one learner ``family``, stored in a ``table`` keyed by ``set_id``."""

    family: str
    table: DataFrame

    @classmethod
    def fit(
        cls, learner: Learner, sets: TrainingSets, ledger: TaskTracker | None = None
    ) -> Self:
        """Fit one model per set. Failures raise unless ``ledger`` can record them and at least one fit step ran."""
        return cls(learner.family, _fitted(learner, sets, ledger))

    def among(self, sets: DataFrame) -> Self:
        """Filter to the models whose ``set_id`` is in ``sets``, which must be small enough to broadcast."""
        return replace(
            self,
            table=self.table.join(
                F.broadcast(sets.select("set_id")), "set_id", "left_semi"
            ),
        )

    def score(self, rows: DataFrame, ledger: TaskTracker | None = None) -> DataFrame:
        """Return ``set_id, row_id, scores`` for each encoded row whose set has a model.

        Scores are a single predicted value or one probability per class. An SVM returns margins instead.
        """
        rows = rows.select("set_id", "row_id", "x")
        track_task = ledger.charged if ledger else lambda func: func
        if self.family not in SCORERS:
            return (_score_knn if self.family == "knn" else forest.score)(
                self.table, rows, track_task
            )
        scorer = SCORERS[self.family]

        def score(group: Record) -> Iterator[Record]:
            scores = scorer(
                next(records(group["parts"])), to_matrix(group["rows"]["x"])
            )
            yield group | {
                "row_id": group["rows"]["row_id"].to_numpy(),
                "scores": np.asarray_chkfinite(scores),
            }

        return salted_cogroup(rows, self.table, "set_id", track_task(score), SCORED)

    def importances(self) -> DataFrame:
        """Return ``set_id, column, code, importance``, using normalised split gain or mean absolute coefficients."""
        if self.family in ("knn", "kernel_svm"):
            raise ValueError(
                f"A model of the family '{self.family}' doesn't weigh its features."
            )
        return (convex if self.family in _PROBLEMS else trees).importances(self.table)


def fit_and_score(
    learner: Learner,
    sets: TrainingSets,
    rows: DataFrame,
    fit_tracker: TaskTracker,
    score_tracker: TaskTracker,
) -> DataFrame:
    """Fit the learner and score ``rows``, assuming no set has more rows to score than to train on.

    Forests, and boosters trained on small sets, are much larger than their input rows, so they score in the tasks that
    train them and are not materialized.
    """
    if learner.family not in ("forest", "tree", "boosting"):
        return FittedModels.fit(learner, sets, fit_tracker).score(rows, score_tracker)
    request = forest.ScoringRequest(rows.select("set_id", "row_id", "x"), score_tracker)
    scored_df = _fitted(learner, sets, fit_tracker, request)
    return (
        scored_df if learner.family == "boosting" else forest.average_votes(scored_df)
    )


def argmax_class(scores: Column) -> Column:
    """Return the index of the highest-scoring class, breaking ties by lowest index."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def describe_settings(learner: Learner) -> str:
    """Describe the learner's parameters and training method, including any approximations."""
    depth = (
        f"depth up to {learner.params['depth']}"
        if "depth" in learner.params
        else "any depth"
    )
    limits = f"every cut in nodes of up to {forest.NODE_ROWS} rows, else {BINS} bins, {depth}, leaves down to one row"
    method = {
        "boosting": f"second-order boosting on {BINS} bins per number, cut at the quantiles of all rows",
        "kernel_svm": f"RBF kernel through about {convex.LANDMARKS} landmarks, the loss squared, solved to convergence",
        "forest": f"splits try about the root of the features, or a third of them for regression; {limits}",
        "tree": limits,
    }.get(learner.family)
    parameters = ", ".join(
        f"{name}={value}"
        for name, value in {**learner.params, "scaling": learner.scaling}.items()
    )
    return f"{parameters}; {method}" if method else parameters


def _fitted(
    learner: Learner,
    sets: TrainingSets,
    ledger: TaskTracker | None,
    poll: forest.ScoringRequest | None = None,
) -> DataFrame:
    tracker = ledger or TaskTracker(sets.spark)
    result_dfs = []
    for set_ids, run_fit in _fit_by_family(
        learner,
        sets.only(set_id for set_id, metadata in sets.facts.items() if metadata.n_rows),
        tracker,
        poll,
    ):
        try:
            result_dfs.append(run_fit())
        except Exception as error:
            if ledger is None:
                raise
            logger.warning("%s failed: %s", learner.name, error)
            ledger.fail(set_ids, error)
    if not result_dfs or (ledger is None and tracker.errors):
        raise ValueError(
            min(tracker.errors.values(), default="There are no rows to train on.")
        )
    return reduce(DataFrame.union, result_dfs)


def _fit_by_family(
    learner: Learner,
    sets: TrainingSets,
    ledger: TaskTracker,
    poll: forest.ScoringRequest | None,
) -> Iterator[Fit]:
    family = learner.family
    params = dict(learner.params)
    if family in ("forest", "tree"):
        yield from forest.fit(
            sets, ledger, poll, **{"plain": family == "tree"} | params
        )
    elif family == "boosting":
        fit_boosting = partial(_fit_and_score_boosting, poll) if poll else boosting.fit
        for blocks in sets.in_blocks(boosting.row_cells):
            yield blocks.facts, partial(fit_boosting, blocks, ledger, **params)
    elif family in _PROBLEMS:
        sets = sets.weighted(params.pop("balanced", False))
        problem = _PROBLEMS[family](**params)
        for blocks in sets.in_blocks(partial(convex.row_cells, problem)):
            yield blocks.facts, partial(convex.fit, problem, blocks, ledger)
    elif family == "knn":
        yield sets.facts, partial(_fit_knn, sets, ledger, **params)
    else:
        raise ValueError(f"No learner is known by the name '{learner.name}'.")


def _fit_and_score_boosting(
    poll: forest.ScoringRequest, blocks: Blocks, ledger: TaskTracker, **params: float
) -> DataFrame:
    if blocks.most == 1:
        return boosting.fit_and_score(blocks, ledger, poll.rows, poll.ledger, **params)
    models = FittedModels("boosting", boosting.fit(blocks, ledger, **params))
    return models.score(
        poll.rows.filter(F.col("set_id").isin(list(blocks.facts))), poll.ledger
    )


def _fit_knn(sets: TrainingSets, ledger: TaskTracker, *, neighbours: int) -> DataFrame:
    """Materialize the training rows as the k-NN model, attributing the elapsed time to each set by row count."""
    start_time = time.perf_counter()
    n_rows = sum(metadata.n_rows for metadata in sets.facts.values())
    params_by_set = {
        set_id: (metadata.n_classes, metadata.n_numbers, neighbours)
        for set_id, metadata in sets.facts.items()
    }
    points = materialize(
        sets.beside("n_classes int, n_numbers int, neighbours int", params_by_set)
    )
    elapsed_seconds = time.perf_counter() - start_time
    for set_id, metadata in sets.facts.items():
        ledger.book(set_id, elapsed_seconds * metadata.n_rows / n_rows)
    return points


def _score_knn(points: DataFrame, rows: DataFrame, charged: Callable) -> DataFrame:
    """Return the class proportions or mean target of each row's nearest neighbours in the training set."""
    params_df = materialize(
        points.select("set_id", "n_classes", "neighbours").distinct()
    )
    n_sets, k = params_df.agg(
        F.count("*"), F.coalesce(F.max("neighbours"), F.lit(1))
    ).first()
    neighbours_df = nearest_neighbours(
        rows, points.withColumnRenamed("y", "label"), k, charged=charged
    )
    probabilities_sql = "transform(sequence(0, n_classes - 1), code -> size(filter(found, own -> own.label = code)) / size(found))"
    mean_sql = "array(aggregate(found.label, 0D, (total, label) -> total + label) / size(found))"
    neighbours_df = broadcast_or_salted_join(
        neighbours_df, params_df, ["set_id"], n_sets * ROW_BYTES
    )
    return neighbours_df.selectExpr(
        "set_id",
        "row_id",
        f"if(n_classes > 0, {probabilities_sql}, {mean_sql}) AS scores",
    )
