"""Compare the results and cost of the nearest-neighbour join with a brute-force search."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tabscout.learners.models import FittedModels
from tabscout.learners.stages import PREDICTION_COL, SetModel
from tabscout.operators import neighbours
from tabscout.operators.encoding import ENCODED_COL
from tests.training_sets import (
    RADIUS,
    TrainingCase,
    X,
    build_training_sets,
    create_encoded_df,
    get_learners,
)


def test_reloaded_knn_model_matches_brute_force_search(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 50)
    monkeypatch.setattr(neighbours, "MAX_CELL_ROWS", 200)
    training = build_training_sets(spark, [TrainingCase(X, RADIUS)])
    PipelineModel(
        [SetModel.of(FittedModels.fit(get_learners(0)["knn"], training), 0, 0)]
    ).save(str(tmp_path / "knn"))
    result_df = PipelineModel.load(str(tmp_path / "knn")).transform(
        training.rows.withColumnRenamed("x", ENCODED_COL)
    )
    neighbour_ids = (
        np.linalg.norm(X[:, None] - X, axis=2).round(9).argsort(kind="stable")[:, :7]
    )
    predicted = [
        value
        for _, value in sorted(result_df.select("row_id", PREDICTION_COL).collect())
    ]
    assert predicted == pytest.approx(RADIUS[neighbour_ids].mean(axis=1))


def test_comparisons_scale_sublinearly_with_point_count(spark):
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(200, 6))
    comparison_count = spark.sparkContext.accumulator(0)

    def count_comparisons(kernel):
        return lambda batch: comparison_count.add(
            len(batch["rows"]) * len(batch["parts"])
        ) or kernel(batch)

    def measure_comparisons_per_query(n_points: int) -> float:
        x = rng.normal(size=(n_points, 6))
        initial_count = comparison_count.value
        points_df = create_encoded_df(spark, [x], label=[x[:, 0].copy()]).withColumn(
            "n_numbers", F.lit(6)
        )
        result_df = neighbours.nearest_neighbours(
            create_encoded_df(spark, [queries]), points_df, 7, charged=count_comparisons
        )
        expected = [
            set(((x - query) ** 2).sum(axis=1).argpartition(7)[:7]) for query in queries
        ]
        assert [
            set(ids)
            for _, ids in sorted(result_df.select("row_id", "found.id").collect())
        ] == expected
        return (comparison_count.value - initial_count) / len(queries)

    base_cost = measure_comparisons_per_query(15_000)
    scaled_cost = measure_comparisons_per_query(150_000)
    assert scaled_cost < 2.5 * base_cost and scaled_cost < 0.08 * 150_000
