"""Known-answer tests that run jobs on tables small enough to compute the results by hand."""

import math

import pytest

from tabscout.operators.meta_features import describe
from tabscout.plans import archive, cleaning, features, quality, scoring
from tabscout.sources.datasets import tables_as_corpus
from tests.support import NAN, at, records, write_table


def write_corpus(data_dir, datasets: dict[int, tuple]) -> None:
    """Write ``(name, declared row count, target, rows)`` datasets with a numeric column x and a nominal column y."""
    write_table(
        data_dir,
        "dataset_catalog",
        [(dataset_id, *spec[:3]) for dataset_id, spec in datasets.items()],
    )
    columns = ((0, "x", "real"), (1, "y", "nominal"))
    write_table(
        data_dir,
        "dataset_columns",
        [(dataset_id, *column) for dataset_id in datasets for column in columns],
    )
    rows = [
        (i, [{"num": x}, {"txt": y}], at(0))
        for i, spec in datasets.items()
        for x, y in spec[3]
    ]
    write_table(
        data_dir, "dataset_rows", [(row_id, *row) for row_id, row in enumerate(rows)]
    )


def write_archive(
    data_dir, sizes: dict[int, float | None], scores: list[tuple[int, str, float]]
) -> None:
    defaults = {"task_type": "classification", "n_rows": 1, "n_cols": 1}
    write_table(
        data_dir,
        "meta_records",
        [defaults | {"dataset_id": i, "meta_n_samples": n} for i, n in sizes.items()],
    )
    write_table(
        data_dir,
        "model_runs",
        [(i, *run, 1.0, 0.5, False, None, at(0)) for i, run in enumerate(scores)],
    )


def test_dataset_health(spark, tmp_path):
    dirty_rows = [(1.0, "a"), (1.0, "a"), (2.0, "a"), (None, "b"), (3.0, None)]
    rows_with_nulls = [(None if i < 6 else i, f"k{i % 12}") for i in range(60)]
    write_corpus(
        tmp_path,
        {1: ("untidy", 5.0, "y", dirty_rows), 2: ("gappy", 60.0, "y", rows_with_nulls)},
    )
    assert sorted(quality.dataset_health(spark, str(tmp_path)).collect()) == [
        (
            1,
            "classification",
            5,
            0.2,
            1,
            0,
            1,
            1 / 3,
            30,
            "small,missing,duplicates,imbalance,unlabelled",
        ),
        (2, "classification", 60, 0.05, 0, 1, 0, 1.0, 82, "cardinality"),
    ]


def test_cv_scores_weight_folds_equally(spark, tmp_path):
    meta_records = [
        {"dataset_id": i, "task_type": task}
        for i, task in enumerate(["classification", "regression"])
    ]
    write_table(tmp_path, "meta_records", meta_records)
    clf_rows = [
        (0, "1", "1.0"),
        (0, "1", "2"),
        (0, "2", "2"),
        (0, "2", "2"),
        (1, "1", "1"),
        (1, None, "2"),
    ]
    reg_rows = [(0, "1", "2"), (0, "0", "7"), (1, "5", "4"), (1, "nan", "4")]
    predictions = [
        (i, "m", j, *row)
        for i, rows in enumerate([clf_rows, reg_rows])
        for j, row in enumerate(rows)
    ]
    write_table(tmp_path, "fold_predictions", predictions + predictions[:1])
    assert sorted(scoring.cv_scores(spark, str(tmp_path)).collect()) == [
        (0, "m", "classification", 2, pytest.approx(((2 / 3 + 4 / 5) / 2 + 1) / 2)),
        (1, "m", "regression", 2, pytest.approx(-(5 + 1) / 2)),
    ]


def write_predictions(
    data_dir, task: str, pairs_by_model: dict[str, list[tuple]]
) -> None:
    write_table(data_dir, "meta_records", [{"dataset_id": 1, "task_type": task}])
    rows = [
        (1, model, i, 0, *pair)
        for model, pairs in pairs_by_model.items()
        for i, pair in enumerate(pairs)
    ]
    write_table(data_dir, "fold_predictions", rows + rows[:1])


def test_classification_metrics(spark, tmp_path):
    numeric_pairs = [("1", "1.0"), ("1", "1"), ("1", "2"), ("2", "2.0"), ("2", None)]
    string_pairs = [("1", "1.0"), ("a", "a"), ("a", "A")]
    write_predictions(
        tmp_path, "classification", {"numbers": numeric_pairs, "texts": string_pairs}
    )
    assert sorted(scoring.classification_metrics(spark, str(tmp_path)).collect()) == [
        (1, "numbers", 4, True, 3 / 4, pytest.approx(3 / 4 * 4 / 5 + 1 / 4 * 2 / 3)),
        (1, "texts", 3, False, 1 / 3, pytest.approx(2 / 3 * 2 / 3)),
    ]


def test_regression_metrics(spark, tmp_path):
    pairs = {
        "exact": [("2", "2"), ("2", "2e0")],
        "off": [("0", "1"), ("4", "11"), ("9", "nan")],
        "once": [("1", "4")],
    }
    write_predictions(tmp_path, "regression", pairs)
    assert sorted(scoring.regression_metrics(spark, str(tmp_path)).collect()) == [
        (1, "exact", 2, 0.0, 0.0, 1.0, 1.0),
        (1, "off", 2, 25.0, 5.0, 1 - 25 / 4, 1 / 6),
        (1, "once", 1, 9.0, 3.0, None, 1 / 4),
    ]


def test_ranking_rows(spark, tmp_path):
    write_archive(
        tmp_path, {}, [(1, "a", 0.625), (1, "b", 0.875), (2, "a", -2.0), (2, "b", -8.0)]
    )
    tasks = {1: "classification", 2: "regression"}
    write_table(
        tmp_path,
        "meta_records",
        [{"dataset_id": i, "task_type": task} for i, task in tasks.items()],
    )
    rows = sorted(archive.ranking_rows(spark, str(tmp_path)).collect())
    # 12.5 and 17.5 round half to even. Every run takes 1 s and 0.5 s, so the fast-mode penalty is ln(4.5) = 1.504.
    assert [row.relevance for row in rows] == [12, 18, 11, 16, 0, 0, 0, 0]
    assert [row.train_label for row in rows] == [12, 18, 11, 16, 20, 5, 18, 3]
    assert {(row.model, *row[5:9]) for row in rows} == {
        ("a", 0, -0.6875, 1.0, 0.5),
        ("b", 1, -3.5625, 1.0, 0.5),
    }


def test_iqr_outliers(spark, tmp_path):
    values = [-5.0, -4.0, 2.0, 3.0, 4.0, 5.0, 6.0, 12.0, 12.5, NAN]
    write_corpus(
        tmp_path,
        {
            1: ("spread", 10.0, "y", [(x, "a") for x in values]),
            2: ("void", 1.0, "y", [(None, "a")]),
        },
    )
    # The IQR outlier bounds are -4 and 12.
    actual = quality.iqr_outliers(spark, str(tmp_path)).collect()
    assert sorted(actual) == [(1, 0, 2.0, 6.0, 2, 20.0), (2, 0, None, None, 0, 0.0)]


def test_impute_missing_cells(spark, tmp_path):
    rows_with_nulls = [(1.0, "b"), (2.0, "B"), (4.0, "b"), (9.0, "B"), (NAN, None)]
    write_corpus(
        tmp_path,
        {
            1: ("no target", 5.0, None, rows_with_nulls),
            2: ("void", 1.0, "y", [(None, None)]),
        },
    )
    assert sorted(cleaning.impute_missing_cells(spark, str(tmp_path)).collect()) == [
        (4, 0, 1, 4.0, 3.0, None),
        (4, 1, 1, None, None, "B"),
        (5, 0, 2, 0.0, 0.0, None),
    ]


def test_model_matrix_scaled(spark, tmp_path):
    rows = [
        (0, 1.0, "day", "a"),
        (1, 5.0, "Day", "b"),
        (2, 9.0, "night", None),
        (3, None, None, None),
    ]
    write_table(
        tmp_path,
        "machine_checks",
        [dict(zip(("row_id", "load_kw", "shift", "label"), row)) for row in rows],
    )
    assert sorted(features.model_matrix_scaled(spark, str(tmp_path)).collect()) == [
        *[
            (0, 0, "load_kw", -1.0),
            (0, 2, "shift_day", 1.0),
            (1, 0, "load_kw", 1.0),
            (1, 1, "shift_Day", 1.0),
        ],
        *[(2, 0, "load_kw", 3.0), (3, 0, "load_kw", 0.0), (3, 1, "shift_Day", 1.0)],
    ]


def test_candidate_rows_are_imputed_and_scaled_with_run_statistics(spark, tmp_path):
    write_archive(
        tmp_path,
        {1: 10.0, 2: 40.0, 3: None},
        [(1, "a", 0.9), (1, "b", 0.2), (2, "a", 0.7)],
    )
    rows = sorted(archive.candidate_rows(spark, str(tmp_path)).collect())
    # Both features have two equal training values and a third, with absolute z-scores of 1/sqrt(2) and sqrt(2).
    small_z, large_z = math.sqrt(0.5), math.sqrt(2)
    assert [row[:3] for row in rows] == [
        (i, *model) for i in (1, 2, 3) for model in (("a", 0), ("b", 1))
    ]
    assert [row.meta_n_samples for row in rows] == pytest.approx(
        [-small_z, -small_z, large_z, large_z, -small_z, -small_z]
    )
    assert [row.model_mean_score for row in rows] == pytest.approx(
        [small_z, -large_z] * 3
    )
    assert {(row.model_mean_training_time, row.meta_mean_entropy) for row in rows} == {
        (0.0, 0.0)
    }


def test_ranking_metrics(spark, tmp_path):
    scores = [(1, "a", 0.9), (1, "b", 0.7), (1, "c", 0.5), (1, "d", 0.1), (2, "a", 0.5)]
    write_archive(tmp_path, {1: 1.0, 2: 1.0}, scores)
    ranker_scores = [
        (1, "a", 1.0),
        (1, "b", 3.0),
        (1, "c", 0.0),
        (1, "d", 2.0),
        (2, "a", 0.0),
    ]
    write_table(
        tmp_path,
        "ranker_scores",
        [(i, "accurate", model, score) for i, model, score in ranker_scores],
    )
    # The labels are 18, 14, 10 and 2, and the predicted order is b, d, a.
    dcg = 14 + 2 / math.log2(3) + 18 / 2
    ideal_dcg = 18 + 14 / math.log2(3) + 10 / 2
    assert archive.ranking_metrics(spark, str(tmp_path)).collect() == [
        (
            "accurate",
            2,
            0.5,
            1.0,
            pytest.approx((dcg / ideal_dcg + 1) / 2),
            pytest.approx(((1 + 2 / 3) / 3 + 1) / 2),
        )
    ]


def test_sample_cap_enforces_exact_row_limit(spark, tmp_path):
    write_table(
        tmp_path,
        "dataset_columns",
        [(dataset_id, 0, "x", "real") for dataset_id in (0, 1)],
    )
    write_table(
        tmp_path,
        "dataset_rows",
        [(row_id, int(row_id < 7), None, None) for row_id in range(100_020)],
    )
    sample_df = cleaning.sample_cap(spark, str(tmp_path)).filter("in_default")
    assert dict(sample_df.groupBy("dataset_id").count().collect()) == {0: 100_000, 1: 7}


def test_meta_features_of_duplicate_rows_match_with_and_without_row_ids(spark):
    df = spark.range(300_000).selectExpr(
        "id AS row_id", "id % 2 AS a", "id % 3 AS b", "string(id % 2) AS y"
    )
    corpus = tables_as_corpus([(df, "y"), (df.drop("row_id"), "y")])
    with_ids, without_ids = records(describe(corpus).drop("dataset_id"))
    assert (
        with_ids == pytest.approx(without_ids)
        and without_ids["feature_importance_var"] == 0.25
    )
