"""Tests for gradient boosting: parity with a reference booster, multi-block training and quantile binning."""

import pickle
import tracemalloc
from itertools import permutations

import numpy as np
import pytest

from tabscout.learners import boosting, cuts, objectives, sets
from tabscout.learners.models import FittedModels, fit_and_score
from tabscout.learners.pools import Learner
from tabscout.learners.recommender import (
    Recommender,
    fit_and_evaluate,
    evaluate_held_out,
    out_of_fold_scores,
)
from tabscout.operators.records import records
from tabscout.plans.archive import read_archive
from tabscout.runtime import materialize
from tests.support import run_and_count_jobs
from tests.training_sets import (
    RADIUS,
    TARGETS,
    TrainingCase,
    X,
    build_training_sets,
    assert_cut_at_quantiles,
    fitted_scores,
)

SMALL_BOOSTING_LEARNER = Learner(
    "boosting",
    "boosting",
    {"rounds": 5, "depth": 3, "rate": 0.3, "row_share": 0.9, "min_rows": 9},
)


@pytest.mark.parametrize("block_rows", [1000, 200])
def test_boosting_matches_sequential_reference(spark, monkeypatch, block_rows):
    x, y = X.round(), RADIUS

    def fit_predict_tree(
        mask: np.ndarray, residuals: np.ndarray, depth: int
    ) -> np.ndarray:
        def score_node(node_mask: np.ndarray) -> float:
            return residuals[node_mask].sum() ** 2 / (node_mask.sum() + 1)

        left_masks = [
            mask & (column <= threshold)
            for column in x.T
            for threshold in np.unique(column[mask])[:-1]
        ]
        left = max(
            left_masks,
            key=lambda left: score_node(left) + score_node(mask & ~left),
            default=mask,
        )
        if (
            not depth
            or score_node(left) + score_node(mask & ~left)
            <= score_node(mask) + 1e-6 * y.var()
        ):
            return mask * residuals[mask].sum() / (mask.sum() + 1)
        return fit_predict_tree(left, residuals, depth - 1) + fit_predict_tree(
            mask & ~left, residuals, depth - 1
        )

    expected = np.full(len(y), y.mean())
    for _ in range(8):
        expected += 0.3 * fit_predict_tree(np.ones(len(y), bool), y - expected, 3)
    monkeypatch.setattr(sets, "BLOCK_ROWS", block_rows)
    learner = Learner("boosting", "boosting", {"rounds": 8, "depth": 3, "rate": 0.3})
    assert fitted_scores(spark, learner, [TrainingCase(x, y)])[0][
        :, 0
    ] == pytest.approx(expected, abs=1e-5)


def test_histogram_subtraction_preserves_trees_and_sets_share_spark_jobs(
    spark, monkeypatch
):
    x_encoded = np.column_stack([X, np.arange(900) % 5 - 1])
    cases = [
        TrainingCase(x_encoded[: 900 - 100 * n], y[: 900 - 100 * n], n, (4,))
        for n, y in TARGETS.items()
    ]
    training = build_training_sets(
        spark,
        [
            *cases,
            TrainingCase(np.ones((300, 1)), RADIUS[:300]),
            TrainingCase(X[:40], TARGETS[3][:40], 3),
        ],
    )
    single_block_models = sorted(
        FittedModels.fit(SMALL_BOOSTING_LEARNER, training).table.collect()
    )
    monkeypatch.setattr(sets, "BLOCK_ROWS", 200)
    monkeypatch.setattr("tabscout.learners.boosting.FEW_BLOCKS", 1)
    models, n_jobs = run_and_count_jobs(
        spark, lambda: FittedModels.fit(SMALL_BOOSTING_LEARNER, training)
    )
    assert (
        any(single_block_models[0].gain)
        and sorted(models.table.collect()) == single_block_models
    )
    assert n_jobs < 4 * 5 * 3 + 25 and not spark.sparkContext._jsc.getPersistentRDDs()


def test_multi_block_ranker_scores_match_single_block(spark, small_dir, monkeypatch):
    runs = materialize(read_archive(spark, small_dir))
    learner = SMALL_BOOSTING_LEARNER._replace(
        params=SMALL_BOOSTING_LEARNER.params | {"rounds": 2}
    )
    single_block_scores = sorted(out_of_fold_scores(runs, learner).collect())
    monkeypatch.setattr(sets, "BLOCK_ROWS", 100)
    assert sorted(out_of_fold_scores(runs, learner).collect()) == single_block_scores
    assert len({row.score for row in single_block_scores}) > 10


def test_boosting_learns_rare_extreme_value(spark):
    x = np.random.default_rng(0).random((40_000, 1))
    outlier_inputs = [
        np.where(np.arange(len(x))[:, None] < 12, outlier, x) for outlier in (-1.0, 9.0)
    ]
    cases = [
        TrainingCase(features, features[:, 0] + 100 * (np.arange(len(x)) < 12))
        for features in outlier_inputs
    ]
    learner = Learner("boosting", "boosting", {"rounds": 10, "depth": 2, "rate": 0.5})
    for case, scores in zip(
        cases,
        fitted_scores(
            spark, learner, cases, [features[10:14] for features in outlier_inputs]
        ),
        strict=True,
    ):
        assert scores[:, 0] == pytest.approx(case.y[10:14], abs=0.5)


def test_bin_edges_match_quantiles_after_multi_level_merge(spark, monkeypatch):
    monkeypatch.setattr(sets, "BLOCK_ROWS", 5000)
    monkeypatch.setattr(cuts, "BLOCKS_PER_MERGE", 3)
    rng = np.random.default_rng(0)
    noise = rng.normal(size=60_000)
    is_rare = rng.random(60_000) < 0.1
    clustered = np.where(is_rare, 50 * noise, 1e9 + noise / 1e3)
    x = np.column_stack(
        [clustered, np.exp(20 * noise), is_rare * noise, noise.round(1)]
    )
    (blocks,) = build_training_sets(spark, [TrainingCase(x, noise)]).in_blocks(
        lambda metadata: 1
    )
    *high_cardinality_bins, low_cardinality_bins = (
        cuts.find_bins(blocks, "set_id").first().bins
    )
    assert low_cardinality_bins.exact and low_cardinality_bins.values == list(
        np.unique(x[:, -1])
    )
    for column, column_bins in zip(np.sort(x, axis=0).T, high_cardinality_bins):
        assert not column_bins.exact
        assert_cut_at_quantiles(column, column_bins.values)


@pytest.mark.parametrize("level_cells", [2**20, 5_000])
def test_multi_block_fit_runs_one_job_per_level_regardless_of_width(
    spark, monkeypatch, level_cells
):
    training = build_training_sets(
        spark, [TrainingCase(X, y, n) for n, y in TARGETS.items()]
    )
    learner = SMALL_BOOSTING_LEARNER._replace(
        params=SMALL_BOOSTING_LEARNER.params | {"rounds": 8}
    )
    single_block_models = sorted(FittedModels.fit(learner, training).table.collect())
    monkeypatch.setattr(sets, "BLOCK_ROWS", 200)
    monkeypatch.setattr("tabscout.learners.boosting.LEVEL_CELLS", level_cells)
    monkeypatch.setattr("tabscout.learners.boosting.ROUNDS_PER_CHECKPOINT", 3)
    models, n_jobs = run_and_count_jobs(
        spark, lambda: FittedModels.fit(learner, training)
    )
    assert n_jobs < 8 * 3 + 20 and sorted(models.table.collect()) == single_block_models


def test_final_and_fold_rankers_are_trained_in_single_fit(spark, odd_dir, monkeypatch):
    runs = materialize(read_archive(spark, odd_dir))
    learner = SMALL_BOOSTING_LEARNER._replace(
        params=SMALL_BOOSTING_LEARNER.params | {"min_rows": 1}
    )
    standalone = Recommender.fit(runs, learner)
    metrics = evaluate_held_out(runs, learner)
    original_fit = FittedModels.fit
    fit_calls = []
    monkeypatch.setattr(
        FittedModels, "fit", lambda *args: fit_calls.append(args) or original_fit(*args)
    )
    combined = fit_and_evaluate(runs, learner)
    assert len(fit_calls) == 1 and combined.metrics == metrics and combined.rankers
    for mode, ranker in standalone.rankers.items():
        assert (
            combined.rankers[mode].table.drop("part").collect()
            == ranker.table.drop("part").collect()
        )


def make_small_block(
    set_id: int, n_classes: int, params: boosting.BoostingParams
) -> dict:
    row_slice = slice(40 * set_id, 40 * set_id + (1, 2, 30, 75)[set_id % 4])
    x = np.column_stack(
        [X[row_slice, : 1 + set_id % 3].round(1), np.arange(900)[row_slice] % 4 - 1]
    )
    metadata = sets.SetMetadata(
        len(x), n_classes, x.shape[1] - 1, (3,), seed=set_id % 2
    )
    bins = [{"values": np.unique(column), "exact": True} for column in x.T[:-1]]
    block = {
        "set_id": set_id,
        "row_id": np.arange(900)[row_slice],
        "x": x.ravel(),
        "y": TARGETS[n_classes][row_slice],
    }
    block |= {"centre": 1.0, "scale": 0.5, "bins": bins}
    return block | {"booster": boosting._Booster.of(block, metadata, params, False)}


@pytest.mark.parametrize(
    "limits",
    [{}, {"min_rows": 9}, {"row_share": 0.7, "feature_share": 0.6, "min_weight": 1}],
)
def test_batched_small_sets_share_grow_calls_and_match_individual_fits(
    spark, monkeypatch, limits
):
    params = boosting.BoostingParams(12, 4, 0.3, **limits)
    tracker = sets.TaskTracker(spark)
    blocks = [
        make_small_block(set_id, list(TARGETS)[set_id // 7], params)
        for set_id in range(21)
    ]
    expected = {
        block["set_id"]: boosting._fit_batch([block], tracker)[0] for block in blocks
    }
    grow_calls = []
    original_grow = boosting._Round.grow
    monkeypatch.setattr(
        boosting._Round,
        "grow",
        lambda *args: grow_calls.append(1) or original_grow(*args),
    )
    batches = boosting._plan_batches(
        {block["set_id"]: block["booster"].facts for block in blocks}, params.depth
    )
    actual = {
        fitted["set_id"]: fitted
        for ids in batches
        for fitted in boosting._fit_batch([blocks[i] for i in ids], tracker)
    }
    assert len(grow_calls) <= len(TARGETS) * 12 * 4 and actual.keys() == expected.keys()
    for set_id, model in expected.items():
        np.testing.assert_equal(actual[set_id], model)


def test_failed_set_does_not_abort_batch(spark):
    blocks = [
        make_small_block(set_id, 0, boosting.BoostingParams(3, 2, 0.3))
        for set_id in range(4)
    ]
    tracker = sets.TaskTracker(spark)
    blocks[2]["x"][0] = np.inf
    assert [model["set_id"] for model in boosting._fit_batch(blocks, tracker)] == [
        0,
        1,
        3,
    ]
    assert list(tracker.errors) == [2] and all(
        tracker.seconds(set_id) > 0 for set_id in range(4)
    )


def test_ranking_gradients_match_pairwise_reference():
    rng = np.random.default_rng(0)
    group = np.arange(40).repeat(rng.integers(1, 9, 40))
    relevance = rng.integers(1, 4, len(group)) * 1.0
    scores = rng.normal(size=len(group)).round()
    expected = np.zeros((2, len(group)))
    for rows in (np.flatnonzero(group == group_id) for group_id in range(40)):
        discounts = 1 / np.log2(2 + np.arange(len(rows)))
        ideal_dcg = np.sort(relevance[rows] - relevance[rows].min())[::-1] @ discounts
        discount = dict(zip(sorted(rows, key=lambda row: -scores[row]), discounts))
        for high, low in (
            pair
            for pair in permutations(rows, 2)
            if relevance[pair[0]] > relevance[pair[1]]
        ):
            misrank_prob = 1 / (1 + np.exp(scores[high] - scores[low]))
            grad = (
                misrank_prob
                * (relevance[high] - relevance[low])
                / ideal_dcg
                * abs(discount[high] - discount[low])
            )
            expected[:, [high, low]] += [
                [-grad, grad],
                [2 * grad * (1 - misrank_prob)] * 2,
            ]
    assert np.array(
        objectives.derivatives(relevance, 0, group)(scores[None])
    ) == pytest.approx(expected, abs=1e-12)


def test_ranking_block_deduplicates_group_features_without_changing_trees(monkeypatch):
    rng = np.random.default_rng(0)
    group = np.arange(500).repeat(8)
    x = (
        np.column_stack(
            [rng.integers(0, 200, (500, 16))[group], rng.integers(0, 7, (4000, 4))]
        )
        * 1.0
    )
    block = {"set_id": 0, "row_id": np.arange(4000), "group": group, "x": x.ravel()}
    block["y"] = (x[:, 0] // 50 + x[:, -1]) % 6
    block["bins"] = [
        {"values": np.unique(column), "exact": True} for column in x.T[:-1]
    ]
    booster = boosting._Booster.of(
        block,
        sets.SetMetadata(4000, 0, 19, (7,)),
        boosting.BoostingParams(4, 5, 0.3, 0.9),
        True,
    )
    assert len(pickle.dumps(booster.binned(block))) < 32 * len(x)
    monkeypatch.setattr(boosting, "ROWS_PER_SCAN", 1)
    (actual,) = boosting._fit_block(booster, block, lambda: None)
    monkeypatch.setattr(boosting, "ROWS_PER_SCAN", 10_000)
    monkeypatch.setattr(
        boosting._BlockState, "next_histograms", boosting._BlockState.histograms
    )
    np.testing.assert_equal(
        actual, next(boosting._fit_block(booster, block, lambda: None))
    )
    assert {0, 19} <= set(actual["column"][actual["child"] >= 0])


def test_sets_fitted_in_multiple_groups_match_single_block_models(spark, monkeypatch):
    training = build_training_sets(
        spark,
        [
            TrainingCase(X[start:], y[start:], n)
            for start in (0, 200, 400)
            for n, y in TARGETS.items()
        ],
    )
    learner = SMALL_BOOSTING_LEARNER._replace(
        params=SMALL_BOOSTING_LEARNER.params | {"rounds": 2}
    )
    single_block_models = sorted(FittedModels.fit(learner, training).table.collect())
    fit_calls = []
    original_fit = boosting._fit_across_blocks
    monkeypatch.setattr(sets, "BLOCK_ROWS", 200)
    monkeypatch.setattr(
        boosting,
        "_fit_across_blocks",
        lambda *args: fit_calls.append(1) or original_fit(*args),
    )
    assert (
        sorted(FittedModels.fit(learner, training).table.collect())
        == single_block_models
        and len(fit_calls) == 2
    )


def test_histogram_packing_halves_size_and_is_lossless():
    histogram = (
        np.random.default_rng(0).integers(-(2**30), 2**30, (3, 4, 500)) / 2.0**20
    )
    histogram[0], histogram[1:, 2, 7] = np.arange(500), (-(2.0**30) - 2.0**-20, 2.0**11)
    packed = boosting._packed(histogram)
    assert sum(array.nbytes for array in packed) < 0.51 * histogram.nbytes
    assert np.array_equal(boosting._unpack_histogram(0, packed)[1], histogram)


def test_full_multiclass_block_histograms_are_exact_without_per_column_gradient_copies():
    x = (
        np.random.default_rng(0).integers(0, 50, (sets.BLOCK_ROWS, 16))
        * (np.arange(16.0) > 0)
        * 1.0
    )
    block = {"set_id": 0, "row_id": np.arange(len(x)), "x": x.ravel(), "y": x[:, 1] % 8}
    block["bins"] = [{"values": np.unique(column), "exact": True} for column in x.T]
    booster = boosting._Booster.of(
        block,
        sets.SetMetadata(len(x), 8, 16),
        boosting.BoostingParams(1, 1, 0.3),
        False,
    )
    state = boosting._BlockState(booster, booster.binned(block))
    current_round = booster.new_round(0)
    state.start(0)
    tracemalloc.start()
    try:
        histograms = state.counted(current_round)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    np.testing.assert_equal(
        current_round.open_cells(histograms), state.histograms(current_round)
    )
    assert peak_bytes < 8 * state.pulls.nbytes


def test_local_binning_matches_distributed_binning_for_single_block_sets(spark):
    noise = np.random.default_rng(0).normal(size=5_000)
    cases = [
        TrainingCase(
            np.column_stack([noise, noise.round(2), noise.round()]), 1e6 + noise
        ),
        TrainingCase(X, RADIUS),
    ]
    cases += [
        TrainingCase(X[:4], np.array([-2.0, 0, 0, 2]) * 2.0**power)
        for power in range(-20, 20)
    ]
    training = build_training_sets(
        spark, [*cases, TrainingCase(X[:9], np.full(9, 0.1))]
    )
    (blocks,) = training.in_blocks(boosting.row_cells)
    expected = {
        row["set_id"]: row
        for row in records(cuts.find_bins(blocks, "set_id").toArrow())
    }
    for block in records(blocks.table.toArrow()):
        actual = cuts.block_bins(block, 3)
        actual["bins"] = [
            bins | {"column": i, "values": list(bins["values"])}
            for i, bins in enumerate(actual["bins"])
        ]
        assert actual == {name: expected[block["set_id"]][name] for name in actual}
    assert (
        run_and_count_jobs(
            spark, lambda: FittedModels.fit(SMALL_BOOSTING_LEARNER, training)
        )[1]
        <= 8
    )


def test_histograms_skip_unsampled_columns_without_changing_trees(monkeypatch):
    block = make_small_block(
        11, 3, boosting.BoostingParams(12, 4, 0.3, feature_share=0.3)
    )
    booster = block["booster"]
    original_new_round = boosting._Booster.new_round
    state = boosting._BlockState(booster, booster.binned(block))
    state.start(0)
    assert state.counted(booster.new_round(0))[0, 0].sum() <= 2 * len(block["y"])
    (actual,) = boosting._fit_block(booster, block, lambda: None)

    def new_round_with_all_columns(*args):
        current_round = original_new_round(*args)
        current_round.columns = list(range(booster.slots.n_columns))
        return current_round

    monkeypatch.setattr(boosting._Booster, "new_round", new_round_with_all_columns)
    np.testing.assert_equal(
        actual, next(boosting._fit_block(booster, block, lambda: None))
    )


@pytest.mark.parametrize("depth", [1, 4, 5, 6, 7])
@pytest.mark.parametrize("n_classes", TARGETS)
def test_large_batch_scoring_skips_shallow_tree_traversal_without_changing_scores(
    monkeypatch, n_classes, depth
):
    x = np.column_stack([X, (TARGETS[3] + np.arange(900) % 3) % 5 - 1])
    block = {
        "set_id": 0,
        "row_id": np.arange(900),
        "x": x.ravel(),
        "y": TARGETS[n_classes],
    }
    metadata = sets.SetMetadata(900, n_classes, 3, (4,))
    params = boosting.BoostingParams(12, depth, 0.3)
    booster = boosting._Booster.of(
        block | cuts.block_bins(block, 3), metadata, params, False
    )
    (model,) = boosting._fit_block(booster, block, lambda: None)
    edge_values = np.array([np.nan, np.inf, -np.inf, *model["threshold"]])
    x = np.vstack([x, edge_values[:, None].repeat(4, axis=1)])
    traversal_scores = np.vstack(
        [
            boosting.score(model, x[start : start + 100])
            for start in range(0, len(x), 100)
        ]
    )
    if depth <= 6:
        monkeypatch.setattr("tabscout.learners.trees.walk", None)
    assert np.array_equal(boosting.score(model, x), traversal_scores)


def test_fit_and_score_gives_same_scores_without_materializing_single_block_models(
    spark, monkeypatch
):
    monkeypatch.setattr(sets, "BLOCK_ROWS", 700)
    case_specs = [(0, 60), (0, 80), (2, 70), (3, 600), (0, 900), (2, 50)]
    cases = [
        TrainingCase(X[:n_rows], TARGETS[n_classes][:n_rows], n_classes)
        for n_classes, n_rows in case_specs
    ]
    training = build_training_sets(
        spark, [*cases, TrainingCase(X[:60] + np.inf, RADIUS[:60])]
    )
    eval_df = training.rows.filter("set_id <> 5 AND row_id > 0")
    expected = (
        FittedModels.fit(SMALL_BOOSTING_LEARNER, training, sets.TaskTracker(spark))
        .score(eval_df)
        .collect()
    )
    materialized_set_ids = []
    fit_tracker = sets.TaskTracker(spark)
    score_tracker = sets.TaskTracker(spark)

    def fit_spy(blocks, tracker, original_fit=boosting.fit, **params):
        materialized_set_ids.extend(blocks.facts)
        return original_fit(blocks, tracker, **params)

    monkeypatch.setattr(boosting, "fit", fit_spy)
    assert sorted(
        fit_and_score(
            SMALL_BOOSTING_LEARNER, training, eval_df, fit_tracker, score_tracker
        ).collect()
    ) == sorted(expected)
    assert materialized_set_ids == [4] and list(fit_tracker.errors) == [6]
    assert all(
        fit_tracker.seconds(set_id) and score_tracker.seconds(set_id)
        for set_id in range(5)
    )
