"""Tests for shuffle and checkpoint disk usage during and after long-running fits."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import SparkSession

from tabscout.learners import boosting, forest, sets
from tabscout.learners.models import FittedModels, fit_and_score
from tabscout.learners.pools import Learner
from tabscout.learners.stacking import StackedEnsemble, fit_and_score_stack
from tests.training_sets import (
    RADIUS,
    TARGETS,
    TrainingCase,
    X,
    build_training_sets,
    create_encoded_df,
    predict_scores,
)


def list_shuffle_files(spark: SparkSession) -> set[Path]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_forest_cleans_up_shuffle_files_after_each_tree_batch(spark, monkeypatch):
    x = np.random.default_rng(0).random((3_000, 3))
    training = build_training_sets(spark, [TrainingCase(x, x.sum(axis=1))])
    shuffle_bytes = []
    original_grow = forest._from_first_tops
    existing_files = list_shuffle_files(spark)

    def grow_spy(*args):
        shuffle_bytes.append(
            sum(
                path.stat().st_size
                for path in list_shuffle_files(spark) - existing_files
                if path.exists()
            )
        )
        return original_grow(*args)

    monkeypatch.setattr(forest, "NODE_ROWS", 2_500)
    monkeypatch.setattr(forest, "WAVE_ENTRIES", 20 * len(x))
    monkeypatch.setattr(forest, "_from_first_tops", grow_spy)
    FittedModels.fit(Learner("forest", "forest", {"trees": 60, "depth": 3}), training)
    assert (
        len(shuffle_bytes) == 3 and shuffle_bytes[-1] - shuffle_bytes[0] < 20 * x.nbytes
    )


def test_boosting_retains_one_checkpoint_and_deletes_it_after_fit(spark, monkeypatch):
    training = build_training_sets(spark, [TrainingCase(X, RADIUS)])
    checkpointed_rdds = []
    checkpoint_counts = []
    original_grow = boosting._grow_round
    original_checkpoint = RDD.checkpoint

    def count_checkpoints() -> int:
        return sum(
            Path(urlparse(rdd.getCheckpointFile()).path).exists()
            for rdd in checkpointed_rdds
            if rdd.isCheckpointed()
        )

    monkeypatch.setattr(
        RDD,
        "checkpoint",
        lambda rdd: checkpointed_rdds.append(rdd) or original_checkpoint(rdd),
    )
    monkeypatch.setattr(sets, "BLOCK_ROWS", 450)
    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 2)
    monkeypatch.setattr(
        boosting,
        "_grow_round",
        lambda *args: checkpoint_counts.append(count_checkpoints())
        or original_grow(*args),
    )
    FittedModels.fit(
        Learner("boosting", "boosting", {"rounds": 8, "depth": 1, "rate": 0.3}),
        training,
    )
    assert (
        len(checkpointed_rdds) == 3
        and max(checkpoint_counts) == 1
        and not count_checkpoints()
    )


@pytest.mark.parametrize(("node_rows", "levels"), [(1_000, 12), (350, 12), (250, 1)])
def test_forest_fit_and_score_gives_same_scores_without_checkpointing_trees(
    spark, monkeypatch, node_rows, levels
):
    x_encoded, learner = np.column_stack([X, np.arange(900) % 5 - 1]), Learner(
        "forest", "forest", {"trees": 3}
    )
    cases = [
        TrainingCase(x_encoded[:700], y[:700], n, (4,))
        for n, y in ((0, RADIUS), (3, TARGETS[3]), (2, X[:, 0] > 2))
    ]
    training = build_training_sets(spark, cases)
    test_df = create_encoded_df(
        spark, [x_encoded[700:], x_encoded[899:], x_encoded[800:]]
    )
    monkeypatch.setattr(forest, "NODE_ROWS", node_rows)
    monkeypatch.setattr(forest, "LEVELS_PER_TIER", levels)
    monkeypatch.setattr(sets, "BLOCK_ROWS", 300)
    learner = (
        learner._replace(params=learner.params | {"depth": 2})
        if levels == 1
        else learner
    )
    expected = np.concatenate(
        [
            scores.ravel()
            for scores in predict_scores(FittedModels.fit(learner, training), test_df)
        ]
    )
    checkpointed_cols = []
    df_class = type(test_df)
    trackers = (sets.TaskTracker(spark), sets.TaskTracker(spark))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_cols.extend(df.columns) or original_checkpoint(df),
    )
    monkeypatch.setattr(forest, "WAVE_ENTRIES", 4_000 if levels > 1 else 8_000)
    actual = [
        score
        for row in sorted(
            fit_and_score(learner, training, test_df, *trackers).collect()
        )
        for score in row[2]
    ]
    assert actual == pytest.approx(expected, abs=1e-12) and (
        "threshold" in checkpointed_cols
    ) == (levels == 1)
    assert all(
        tracker.seconds(set_id) > 0 and not tracker.errors
        for tracker in trackers
        for set_id in training.facts
    )


def test_fit_and_score_stack_gives_same_scores_without_checkpointing_trees(
    spark, monkeypatch
):
    training = build_training_sets(spark, [TrainingCase(X[:700], TARGETS[3][:700], 3)])
    test_df = create_encoded_df(spark, [X[700:]])
    base_learners = [Learner("forest", "forest", {"trees": 5, "balanced": True})]
    (expected,) = predict_scores(
        StackedEnsemble.fit(training, base_learners, 2), test_df
    )
    checkpointed_cols = []
    original_checkpoint = type(test_df).checkpoint
    monkeypatch.setattr(
        type(test_df),
        "checkpoint",
        lambda df: checkpointed_cols.extend(df.columns) or original_checkpoint(df),
    )
    actual = np.array(
        [
            row.scores
            for row in sorted(
                fit_and_score_stack(training, test_df, base_learners, 2).collect()
            )
        ]
    )
    assert (
        actual == pytest.approx(expected, abs=1e-12)
        and "threshold" not in checkpointed_cols
    )
