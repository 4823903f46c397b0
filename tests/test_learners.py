"""Common tests for all learners: fitting a synthetic signal, handling degenerate data and cross-validation."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from tabscout.learners import forest, sets
from tabscout.learners.pools import Learner
from tabscout.learners.stacking import StackedEnsemble
from tabscout.learners.stages import PREDICTION_COL
from tabscout.operators.encoding import ENCODED_COL
from tests.support import to_pandas
from tests.training_sets import (
    RADIUS,
    TARGETS,
    TrainingCase,
    X,
    build_training_sets,
    fitted_scores,
    get_learners,
)

LEARNERS = get_learners(0) | get_learners(3)
LINEAR_LEARNERS = ("logistic", "least_squares", "elastic_net")
CONSTANT_CASES = [(0, [4, 4, 4]), (0, [3, 5]), (1, [0, 0, 0]), (2, [0, 1, 0, 1])]
CATEGORY_CODES = np.column_stack(
    [np.digitize(RADIUS + X[:, 2], [0, 1, 2, 3]) - 1, np.arange(900) % 2]
)
FEATURES_BY_CARDINALITIES = {
    (4, 2): np.hstack([X, CATEGORY_CODES]),
    (): np.hstack(
        [X, CATEGORY_CODES[:, :1] == range(4), CATEGORY_CODES[:, 1:] == range(2)]
    ),
}


@pytest.fixture(scope="module", params=LEARNERS)
def outcome(request, spark) -> tuple[Learner, dict[str, list]]:
    """Fit all cases in a single plan and return the learner with its ``(n_classes, scores)`` pairs by case kind."""
    cases = [
        ("rings", TrainingCase(X[:700], y[:700], n), X[700:])
        for n, y in TARGETS.items()
    ]
    cases += [
        ("constant", TrainingCase(np.ones((len(y), 2)), y, n), np.ones((1, 2)))
        for n, y in CONSTANT_CASES
    ]
    for n in (0, 3):
        cases += [
            (
                "forms",
                TrainingCase(x[:250], TARGETS[n][:250], n, cardinalities),
                x[250:300],
            )
            for cardinalities, x in FEATURES_BY_CARDINALITIES.items()
        ]
    kinds, cases, test_features = zip(
        *(entry for entry in cases if request.param in get_learners(entry[1].n_classes))
    )
    learner = LEARNERS[request.param]
    scores_by_kind = {kind: [] for kind in kinds}
    for kind, case, scores in zip(
        kinds, cases, fitted_scores(spark, learner, cases, test_features), strict=True
    ):
        scores_by_kind[kind].append((case.n_classes, scores))
    return learner, scores_by_kind


def test_nonlinear_learners_fit_concentric_rings(outcome):
    learner, scores_by_kind = outcome
    for n_classes, scores in scores_by_kind["rings"] * (
        learner.family not in LINEAR_LEARNERS
    ):
        y = TARGETS[n_classes]
        if n_classes:
            assert (scores.argmax(axis=1) == y[700:]).mean() > 0.8
            assert learner.family == "kernel_svm" or scores.sum(
                axis=1
            ) == pytest.approx(1)
        else:
            assert np.mean((scores[:, 0] - y[700:]) ** 2) < 0.15 * y.var()


def test_handles_constant_features_and_targets(outcome):
    learner, scores_by_kind = outcome
    for n_classes, scores in scores_by_kind["constant"]:
        predictions = (
            (scores + 1) / 2 if learner.family == "kernel_svm" and n_classes else scores
        )
        assert predictions == pytest.approx(1 / n_classes if n_classes else 4, abs=0.2)


def test_category_codes_and_one_hot_encoding_give_same_scores(outcome):
    scores = [case_scores for _, case_scores in outcome[1]["forms"]]
    for indexed_scores, one_hot_scores in zip(scores[::2], scores[1::2], strict=True):
        assert indexed_scores == pytest.approx(one_hot_scores, abs=1e-3)


def test_stacked_ensemble_accuracy_and_persistence(spark, tmp_path):
    base_learners = [
        Learner("forest", "forest", {"trees": 20, "balanced": True}),
        LEARNERS["logistic_regression"],
    ]
    ensemble = PipelineModel(
        StackedEnsemble.fit(
            build_training_sets(spark, [TrainingCase(X[:700], TARGETS[3][:700], 3)]),
            base_learners,
            3,
        ).stages(0)
    )
    ensemble.save(str(tmp_path / "stack"))
    test_df = build_training_sets(
        spark, [TrainingCase(X[700:], TARGETS[3][700:], 3)]
    ).rows.withColumnRenamed("x", ENCODED_COL)
    before, after = (
        sorted(model.transform(test_df).select("row_id", "y", PREDICTION_COL).collect())
        for model in (ensemble, PipelineModel.load(str(tmp_path / "stack")))
    )
    assert (
        before == after
        and np.mean([label == predicted for _, label, predicted in before]) > 0.8
    )
