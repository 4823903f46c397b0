"""Tests for recommender training, persistence and inference."""

import json
import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tabscout.learners.recommender import evaluate_held_out, out_of_fold_scores
from tabscout.learners.trees import LEAF, SHARDS
from tabscout.operators.ranking import evaluate_ranking
from tabscout.plans.archive import meta_dataset_export, read_archive
from tabscout.runtime import materialize
from tabscout.sources.tables import read_table
from tests.support import at, to_pandas, write_table


def assert_ranked(recommendations: pd.DataFrame, group_cols: list[str]) -> None:
    for _, group in recommendations.sort_values("rank").groupby(group_cols):
        assert list(group["rank"]) == [1, 2, 3] and group.model.is_unique
        assert (
            group.probability.is_monotonic_decreasing
            and 0 < group.probability.sum() <= 1
        )
    assert set(recommendations.task_type[recommendations.model == "elastic_net"]) <= {
        "regression"
    }
    assert set(
        recommendations.task_type[recommendations.model == "logistic_regression"]
    ) <= {"classification"}


def assert_evaluated(metrics: dict) -> None:
    assert set(metrics["modes"]) == {"accurate", "fast"} and metrics["n_datasets"] > 1
    for mode_metrics in metrics["modes"].values():
        assert len(mode_metrics) == 4 and all(
            0 <= value <= 1 + 1e-9 for value in mode_metrics.values()
        )


def test_out_of_fold_scores_have_no_target_leakage(spark, small_dir):
    runs_df = materialize(read_archive(spark, small_dir))
    is_perturbed = (
        F.col("dataset_id")
        == runs_df.where("score > 0").agg(F.min("dataset_id")).first()[0]
    )
    perturbed_df = runs_df.withColumn(
        "score", F.when(is_perturbed, 1 - F.col("score")).otherwise(F.col("score"))
    )
    before, after = (
        to_pandas(out_of_fold_scores(df).withColumn("own", is_perturbed))
        for df in (runs_df, perturbed_df)
    )
    joined = before.merge(after, on=["dataset_id", "mode", "model", "own"])
    is_unchanged = joined.score_x == joined.score_y
    assert (
        joined.own.any() and is_unchanged[joined.own].all() and not is_unchanged.all()
    )


def test_held_out_metrics_are_none_for_single_dataset(spark, odd_dir):
    metrics = evaluate_held_out(read_archive(spark, odd_dir).where("dataset_id = 101"))
    assert (metrics["n_datasets"], metrics["n_runs"], metrics["n_folds"]) == (1, 3, 1)
    assert set(metrics["modes"]["fast"].values()) == {None}
