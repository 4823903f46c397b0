"""Tests for Newton solver convergence, including multi-block training and large class counts."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array

from tabscout.learners import convex, mllib, sets
from tabscout.learners.convex import TUBE
from tabscout.learners.models import FittedModels
from tabscout.learners.stages import PREDICTION_COL
from tabscout.operators.encoding import ENCODED_COL
from tests.support import run_and_count_jobs
from tests.training_sets import (
    RADIUS,
    TARGETS,
    TrainingCase,
    X,
    build_training_sets,
    get_learners,
    predict_scores,
)


def svm_gradient_norm(model, case: TrainingCase, weights: np.ndarray) -> float:
    """Return the norm of the SVM objective's gradient at ``weights``, in the space spanned by the landmarks."""
    landmarks = np.reshape(model.landmarks, (-1, case.x.shape[1]))
    kernel, gram = (
        np.exp(-model.gamma * ((x[:, None] - landmarks) ** 2).sum(axis=2))
        for x in (case.x, landmarks)
    )
    margins = weights[0] + kernel @ weights[1:]
    if case.n_classes:
        signs = np.where(case.y[:, None] == range(case.n_classes), 1, -1)
        errors = -signs * (1 - signs * margins).clip(min=0)
    else:
        errors = (
            margins - case.y[:, None] - (margins - case.y[:, None]).clip(-TUBE, TUBE)
        )
    return np.hypot(
        np.linalg.norm(kernel.T @ errors + gram @ weights[1:] / 2),
        np.linalg.norm(errors.sum(axis=0)),
    )


def test_svm_converges_with_up_to_1000_classes(spark):
    centres = np.random.default_rng(0).normal(size=(1000, 8))
    many_class_case = TrainingCase(
        np.vstack([centres, centres + 0.05]), np.arange(2000) % 1000, 1000
    )
    cases = [*(TrainingCase(X, y, n) for n, y in TARGETS.items()), many_class_case]
    models = FittedModels.fit(
        get_learners(3)["kernel_svm"], build_training_sets(spark, cases)
    )
    for case, model in zip(cases, sorted(models.table.collect()), strict=True):
        weights = np.reshape(model.weights, (-1, max(case.n_classes, 1)))
        assert model.gradient <= 1e-3
        assert svm_gradient_norm(model, case, weights) < 1e-3 * svm_gradient_norm(
            model, case, 0 * weights
        )


def test_per_class_hessians_give_same_svm_in_under_half_the_jobs(spark, monkeypatch):
    monkeypatch.setattr(sets, "BLOCK_ROWS", 450)
    case = TrainingCase(X, TARGETS[3], 3)
    learner = get_learners(3)["kernel_svm"]
    training = build_training_sets(spark, [case])
    direct_models, n_direct_jobs = run_and_count_jobs(
        spark, lambda: FittedModels.fit(learner, training)
    )
    monkeypatch.setattr(sets, "BLOCK_ROWS", len(X))
    single_block_models = FittedModels.fit(learner, training)
    monkeypatch.setattr(sets, "BLOCK_ROWS", 450)
    monkeypatch.setattr(convex, "FEW_CLASSES", 0)
    hessian_free_models, n_hessian_free_jobs = run_and_count_jobs(
        spark, lambda: FittedModels.fit(learner, training)
    )
    margins = predict_scores(direct_models, training.rows)[0]
    assert margins == pytest.approx(
        predict_scores(single_block_models, training.rows)[0], abs=1e-4
    )
    assert margins == pytest.approx(
        predict_scores(hessian_free_models, training.rows)[0], abs=0.02
    )
    assert 2 * n_direct_jobs < n_hessian_free_jobs


@pytest.mark.parametrize(
    ("n_classes", "name"),
    [(3, "logistic_regression"), (0, "elastic_net"), (0, "linear_regression")],
)
def test_single_and_multi_block_fits_match_mllib(spark, monkeypatch, n_classes, name):
    x = np.column_stack([X, X[:, 0] + X[:, 2] / 100, np.arange(900) % 7])
    training = build_training_sets(
        spark,
        [
            TrainingCase(
                x,
                np.digitize(X[:, 0] + RADIUS + (x[:, -1] == 2), [0.5, 2]),
                n_classes,
                (7,),
            )
        ],
    )
    learner = get_learners(n_classes)[name]
    scored_df = PipelineModel(mllib.fit(learner, training)).transform(
        training.rows.withColumnRenamed("x", ENCODED_COL)
    )
    output_col = (
        vector_to_array(mllib.PROBABILITY_COL)[0] if n_classes else PREDICTION_COL
    )
    expected = [
        value for _, value in sorted(scored_df.select("row_id", output_col).collect())
    ]
    for block_rows in (900, 300):
        monkeypatch.setattr(sets, "BLOCK_ROWS", block_rows)
        assert predict_scores(FittedModels.fit(learner, training), training.rows)[0][
            :, 0
        ] == pytest.approx(expected, abs=1e-3)


def test_partial_sums_per_pass_do_not_grow_with_block_count(spark, monkeypatch):
    monkeypatch.setattr(sets, "BLOCK_ROWS", 2)
    (blocks,) = build_training_sets(spark, [TrainingCase(X, RADIUS)] * 6).in_blocks(
        lambda metadata: 1
    )
    n_partial_sums = (
        blocks.table.selectExpr("spark_partition_id()", "set_id").distinct().count()
    )
    assert n_partial_sums < 8 * spark.sparkContext.defaultParallelism + 6
    assert blocks.table.selectExpr("sum(size(y))").first()[0] == 6 * len(X)
