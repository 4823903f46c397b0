"""Tests for samples, splits and folds: exact sizes, balance, randomness and reproducibility."""

import math
import shutil

import pandas as pd
import pytest

from tabscout.plans import archive, cleaning
from tabscout.plans.shared_sql import ARCHIVE, CORPUS
from tests.support import read_input, run_sql, to_pandas

LABELLED_ROWS_SQL = f"""
WITH {CORPUS}
SELECT row_id, dataset_id, val AS label, task_type AS task, n_rows, n_unique
FROM cells JOIN targets USING (dataset_id) WHERE is_target AND val IS NOT NULL"""


@pytest.fixture(params=["odd_dir", "medium_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_ignores_row_order(rows: pd.DataFrame, assignment_col: str) -> None:
    for _, dataset in rows.sort_values("row_id").groupby("dataset_id"):
        if len(dataset) > 500:
            assignments = dataset[assignment_col].astype(float)
            assert (
                abs(assignments.corr(dataset.row_id.rank())) < 0.15
                and abs(assignments.autocorr()) < 0.15
            )


def test_sample_cap(spark, folder):
    rows = to_pandas(cleaning.sample_cap(spark, folder))
    assert sorted(rows.row_id) == sorted(read_input(folder, "dataset_rows").row_id)
    for _, dataset in rows.groupby("dataset_id"):
        assert set(dataset.n_rows) == {len(dataset)} == {dataset.in_default.sum()}
        assert dataset.in_quick.sum() == min(100, len(dataset))
    assert_ignores_row_order(rows, "in_quick")


def test_holdout_split(spark, folder):
    labelled = (
        run_sql(LABELLED_ROWS_SQL, folder)
        .to_pandas()
        .groupby("dataset_id")
        .filter(lambda rows: len(rows) >= 5)
    )
    actual = to_pandas(cleaning.holdout_split(spark, folder))
    assert sorted(actual.row_id) == sorted(labelled.row_id)
    for _, rows in actual.merge(labelled).groupby("dataset_id"):
        n_rows = len(rows)
        n_test = math.ceil(len(rows) / 5)
        label_counts = rows.label.value_counts()
        can_stratify = label_counts.min() > 1 and 1 < len(label_counts) <= min(
            n_test, n_rows - n_test
        )
        assert set(rows.stratified) == {
            can_stratify and rows.task.iloc[0] == "classification"
        }
        assert set(rows.test_rows) == {n_test} == {rows.is_test.sum()}
        if rows.stratified.all():
            assert (
                (
                    rows.groupby("label").is_test.sum() - label_counts * n_test / n_rows
                ).abs()
                < 1
            ).all()
    assert_ignores_row_order(actual, "is_test")


def test_cv_folds(spark, folder):
    labelled = (
        run_sql(LABELLED_ROWS_SQL, folder)
        .to_pandas()
        .query("n_rows >= 50 and n_unique > 1")
    )
    actual = to_pandas(cleaning.cv_folds(spark, folder))
    assert sorted(actual.row_id) == sorted(labelled.row_id)
    for _, rows in actual.merge(labelled).groupby("dataset_id"):
        is_classification = rows.task.iloc[0] == "classification"
        n_folds = min(
            5,
            (
                rows.label.value_counts().min()
                if is_classification
                else max(2, len(rows) // 5)
            ),
        )
        n_folds = 1 if len(rows) < 4 else n_folds
        assert set(rows.n_folds) == {n_folds} and set(rows.scored_on_train) == {
            n_folds == 1
        }
        assert (
            set(rows.fold) == set(range(n_folds))
            and (rows.task_type == rows.task).all()
        )
        fold_sizes = pd.crosstab(
            rows.label if is_classification else rows.task, rows.fold, margins=True
        ).drop(columns="All")
        assert (fold_sizes.max(axis=1) - fold_sizes.min(axis=1) <= 1).all()
    assert_ignores_row_order(actual[~actual.scored_on_train], "fold")


def test_group_folds(spark, folder):
    rows = to_pandas(archive.group_folds(spark, folder))
    runs = run_sql(
        f"WITH {ARCHIVE} SELECT dataset_id, model FROM archive WHERE score IS NOT NULL",
        folder,
    ).to_pandas()
    assert len(rows) == len(runs) == len(rows.merge(runs))
    datasets = rows.groupby("dataset_id")
    fold_sizes = rows.fold.value_counts()
    assert (datasets.fold.nunique() == 1).all() and (
        datasets.model.transform("size") == rows.group_size
    ).all()
    assert sorted(fold_sizes.index) == list(range(min(5, datasets.ngroups))) and set(
        rows.n_folds
    ) == {len(fold_sizes)}
    assert fold_sizes.max() - fold_sizes.min() <= rows.group_size.max()
