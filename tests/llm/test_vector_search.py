"""Tests for the vector index against brute-force search."""

import math

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tabscout.llm import jobs, vector_search
from tabscout.llm.centroids import CentroidGraph
from tabscout.llm.vector_search import VectorIndex
from tabscout.runtime import create_local_dataframe
from tests.support import read_input


def create_vectors_df(spark, rows):
    vectors_df = create_local_dataframe(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)
    return vectors_df.withColumns(
        dict.fromkeys(["id", "vector", "score", "rank", "lists"], F.lit("mine"))
    )


def generate_clustered_vectors(n_rows: int, dim: int = 12) -> np.ndarray:
    rng = np.random.default_rng(0)
    return (
        rng.normal(size=(30, dim))[rng.integers(30, size=n_rows)]
        + rng.normal(size=(n_rows, dim)) / 2
    )


def check_and_compute_recall(
    results: list, vectors: np.ndarray, query_ids: range, k: int = 20
) -> float:
    """Assert that the results are complete, exactly scored and correctly ranked, then return recall@k."""
    by_query = {query_id: [] for query_id in query_ids}
    for row in sorted(results):
        by_query[row.query_id].append(row)
    hits = 0
    for query_id, rows in by_query.items():
        scores = np.where(
            np.arange(len(vectors)) == query_id,
            -np.inf,
            (vectors * vectors[query_id]).sum(axis=1),
        )
        ids = [row.vec_id for row in rows]
        assert [row.rank for row in rows] == list(range(1, k + 1)) and len(
            set(ids)
        ) == k
        assert [row.score for row in rows] == pytest.approx(scores[ids], abs=1e-12)
        assert ids == sorted(ids, key=lambda vec_id: (-scores[vec_id], vec_id))
        hits += len(set(ids) & set(np.argsort(-scores, kind="stable")[:k]))
    return hits / (k * len(query_ids))


def test_nearest_embeddings_job_has_high_recall(spark, medium_dir):
    vectors = np.stack(
        read_input(medium_dir, "embeddings").sort_values("vec_id").embedding
    ).astype(float)
    assert (
        check_and_compute_recall(
            jobs.nearest_embeddings(spark, medium_dir).collect(),
            vectors,
            range(0, len(vectors), 20),
        )
        > 0.95
    )


def test_high_recall_with_varying_norms_while_scanning_few_postings(spark):
    vectors = generate_clustered_vectors(8000) * np.random.default_rng(1).uniform(
        0.5, 2, (8000, 1)
    )
    vectors_df = create_vectors_df(spark, enumerate(vectors.tolist()))
    index = VectorIndex.build(vectors_df)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    calibration = index.calibrate(queries_df)
    assert (
        check_and_compute_recall(
            index.search(queries_df, ratio=calibration.ratio).collect(),
            vectors,
            range(0, 8000, 10),
        )
        > 0.93
    )
    list_sizes = np.diff(index.directory.offsets)
    _, probed_lists = index.directory.visits(vectors[::10], calibration.ratio, 20)
    assert (
        index.postings.count() == 8000 < list_sizes.sum()
        and list_sizes.max() < 5 * list_sizes.mean()
    )
    assert list_sizes[probed_lists].sum() / 800 < 0.25 * 8000


@pytest.mark.usefixtures("without_broadcasts")
def test_handles_duplicate_vectors_and_posting_lists_spanning_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_search, "SHARD_POSTINGS", 25)
    vectors = generate_clustered_vectors(600).round()
    vectors[::3] = 3.0
    vectors_df = create_vectors_df(spark, enumerate(vectors.tolist()))
    index = VectorIndex.build(vectors_df)
    assert index.postings.count() == 400 + 21
    assert (
        check_and_compute_recall(
            index.search(vectors_df.filter("vec_id % 20 = 0"), recall=1).collect(),
            vectors,
            range(0, 600, 20),
        )
        == 1
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (1, [2.0]),
        (1, [2.0]),
        (2, [0.0, 1.0]),
        (3, [-1.0, 0.0, 5.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = create_vectors_df(
        spark, [*rows, *enumerate(invalid_vectors, start=10)]
    )
    results = (
        VectorIndex.build(vectors_df)
        .search(vectors_df.filter("vec_id NOT IN (2, 3)"))
        .collect()
    )
    assert sorted(results) == [
        *[(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)],
        *[(1, 1, 0, 2.0), (1, 2, 2, 0.0), (1, 3, 3, -2.0)],
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_empty_result_without_candidates_or_queries(spark, rows):
    vectors_df = create_vectors_df(spark, rows)
    result_df = VectorIndex.build(vectors_df).search(vectors_df.filter("vec_id = 0"))
    assert result_df.collect() == [] and result_df.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]


@pytest.mark.parametrize("n_rows", [0, 2, 1500])
def test_saved_index_round_trips_and_is_not_overwritten(spark, tmp_path, n_rows):
    vectors_df = create_vectors_df(
        spark, enumerate(generate_clustered_vectors(n_rows).tolist())
    )
    index = VectorIndex.build(vectors_df, max_neighbours=5)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    index.save(str(tmp_path))
    results = VectorIndex.load(spark, str(tmp_path)).search(queries_df).collect()
    assert sorted(results) == sorted(index.search(queries_df).collect())
    assert len(results) == math.ceil(n_rows / 20) * min(5, n_rows - 1)
    with pytest.raises(AnalysisException, match="already exists"):
        index.save(str(tmp_path))


def test_centroid_graph_recall_against_full_scan():
    points = (generate_clustered_vectors(20_000) / 10).astype(np.float32)
    graph = CentroidGraph.fit(points, 600, seed=0)
    distances = np.linalg.norm(points[:300, None] - graph.centroids, axis=2)
    within_radius = distances <= 1.3 * distances.min(axis=1, keepdims=True)
    assert (
        within_radius[graph.search(points[:300], 1.3)].sum()
        > 0.95 * within_radius.sum()
    )
