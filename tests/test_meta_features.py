"""Test meta-features against pandas and NumPy reference implementations."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabscout.operators import covariance, meta_features
from tabscout.operators.corpus import Corpus
from tabscout.plans import profiling
from tabscout.plans.shared_sql import CORPUS
from tabscout.runtime import materialize
from tabscout.sources.datasets import tables_as_corpus
from tests.support import (
    assert_same_rows,
    run_and_count_jobs,
    read_input,
    records,
    run_sql,
)


def describe(features: pd.DataFrame, target: pd.Series | None) -> dict | None:
    """Return the task type and the 15 model-free meta-features, or ``None`` if no feature varies."""
    features = features.loc[:, features.nunique() > 1]
    if features.empty:
        return None
    label_counts = (
        pd.Series(0, features.index) if target is None else target
    ).value_counts()
    is_low_cardinality = (
        len(label_counts) <= 20 and 5 * len(label_counts) < label_counts.sum()
    )
    is_classification = (
        label_counts.empty
        or is_low_cardinality
        or not pd.api.types.is_numeric_dtype(label_counts.index)
    )
    raw = features.select_dtypes(["number", "bool"]).astype(float)
    shifted = raw - raw.min()
    n_missing = features.isna().sum().sum()
    x = shifted.fillna(shifted.mean())
    frequencies = [
        np.rint(raw[name].fillna(raw[name].mean()) * 1e4).value_counts(normalize=True)
        for name in raw
    ]
    variance_ratios = (
        np.linalg.eigvalsh(x.cov())[::-1] / x.var().sum() if x.shape[1] > 1 else [0, 0]
    )
    values = {
        "n_samples": len(features),
        "n_features": features.shape[1],
        "missing_ratio": n_missing / features.size,
        "n_numeric": x.shape[1],
        "n_categorical": features.shape[1] - x.shape[1],
        "mean_variance": x.var().mean(),
        "mean_skewness": x.skew().mean(),
        "mean_kurtosis": x.kurt().mean(),
        "mean_entropy": pd.Series(
            [-(p * np.log2(p + 1e-12)).sum() for p in frequencies]
        ).mean(),
        "mean_abs_correlation": pd.Series(
            x.corr().abs().values[np.triu_indices(x.shape[1], 1)]
        ).mean(),
        "pca_component_1_var": variance_ratios[0],
        "pca_component_2_var": variance_ratios[1],
        "feature_sparsity": max(n_missing, (raw.fillna(0) == 0).sum().sum())
        / features.size,
        "outlier_percentage": ((x - x.mean()).abs() > (3 + 1e-9) * x.std()).sum().sum()
        / features.size,
        "class_imbalance_ratio": (
            label_counts.min() / label_counts.max()
            if is_classification and len(label_counts)
            else 1
        ),
    }
    task = {"task_type": "classification" if is_classification else "regression"}
    return task | {name: float(np.nan_to_num(value)) for name, value in values.items()}


def describe_corpus(data_dir: str) -> list[dict]:
    profiles = []
    for dataset_id, cells in (
        run_sql(f"WITH {CORPUS} FROM cells", data_dir).to_pandas().groupby("dataset_id")
    ):
        columns = {
            "target" if is_target else col_no: column.set_index("row_id")[
                "num" if is_numeric else "txt"
            ]
            for (col_no, is_target, is_numeric), column in cells.groupby(
                ["col_no", "is_target", "is_numeric"]
            )
        }
        target = columns.pop("target", None)
        if columns and (profile := describe(pd.DataFrame(columns), target)):
            profiles.append({"dataset_id": dataset_id} | profile)
    return profiles


def check_corpus(spark, data_dir: str) -> list[float]:
    actual = sorted(
        records(profiling.corpus_meta_features(spark, data_dir)),
        key=lambda row: row["dataset_id"],
    )
    importance_variances = [row.pop("feature_importance_var") for row in actual]
    assert_same_rows(actual, describe_corpus(data_dir))
    for variance, m in zip(importance_variances, (row["n_numeric"] for row in actual)):
        assert (
            variance == 0
            or 1 / (7 * m) - 1 / m**2 <= variance <= (m - 1) / m**2 + 1e-12
        )
    return importance_variances


def test_corpus_meta_features(spark, medium_dir):
    assert np.mean(np.array(check_corpus(spark, medium_dir)) > 0) > 0.7


def test_corpus_meta_features_job_count_is_bounded(spark, small_dir):
    _, n_jobs = run_and_count_jobs(
        spark, lambda: profiling.corpus_meta_features(spark, small_dir)
    )
    assert n_jobs < 35


def test_column_statistics_do_not_shuffle_by_value_or_salt(
    spark, odd_dir, monkeypatch, capsys
):
    monkeypatch.setattr("tabscout.operators.corpus.MAX_BROADCAST_COLUMNS", 0)
    materialized = []
    monkeypatch.setattr(
        meta_features,
        "materialize",
        lambda df: materialized.append(df) or materialize(df),
    )
    profiling.corpus_meta_features(spark, odd_dir)
    materialized[0].explain()
    shuffles = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Exchange hashpartitioning" in line
    ]
    assert shuffles and not any(
        key in line for line in shuffles for key in ("value#", "at_mean#", "_salt#")
    )


def test_meta_pca_variance(spark, odd_dir):
    actual = records(
        profiling.meta_pca_variance(spark, odd_dir).withColumn(
            "n_numeric", F.expr("double(n_numeric)")
        )
    )
    assert_same_rows(
        actual,
        [{name: row[name] for name in actual[0]} for row in describe_corpus(odd_dir)],
    )


def test_wide_table_covariance_matches_numpy_and_stays_tiled(spark, monkeypatch):
    rng, materialized = np.random.default_rng(0), []
    noisy_low_rank = rng.normal(size=(40, 3)) @ rng.normal(size=(3, 5000)) + rng.normal(
        size=(40, 5000)
    )
    matrices = [
        noisy_low_rank * rng.uniform(1, 9, 5000),
        rng.normal(size=(300, 600)),
        rng.normal(size=(9, 3)),
    ]
    rows = [
        {"dataset_id": i, "row_id": j, "nums": row}
        for i, x in enumerate(matrices)
        for j, row in enumerate(x)
    ]
    rows_df = spark.createDataFrame(pa.Table.from_pylist(rows)).selectExpr(
        "*", "cast(array() AS array<string>) AS txts"
    )
    columns_df = rows_df.where("row_id = 0").selectExpr(
        "dataset_id", "explode(sequence(0, size(nums) - 1)) AS col_no"
    )
    columns_df = columns_df.selectExpr(
        "*", "'x' AS column_name", "'real' AS data_type", "false AS is_target"
    )
    monkeypatch.setattr(
        covariance,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    actual = sorted(
        meta_features.compute_covariance_features(
            Corpus(columns_df, rows_df, 5603).materialized()
        ).collect()
    )
    for x, row in zip(matrices, actual, strict=True):
        variances = np.linalg.svd(x - x.mean(axis=0), compute_uv=False) ** 2
        n_cols = x.shape[1]
        correlation = (np.abs(np.corrcoef(x.T)).sum() - n_cols) / (
            n_cols * (n_cols - 1)
        )
        assert row[-3:] == pytest.approx(
            (correlation, *variances[:2] / variances.sum()), rel=1e-9
        )
    assert (
        materialized[0].selectExpr("max(size(covariance))").first()[0]
        == covariance.TILE**2
    )


@pytest.mark.parametrize("rows_per_salt", [20_000, 10], ids=["ordinary", "hot"])
def test_shallow_tree_matches_exhaustive_split_search(
    spark, monkeypatch, rows_per_salt
):
    monkeypatch.setattr("tabscout.operators.skew.MIN_ROWS_PER_SALT", rows_per_salt)
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(rng.integers(0, 6, (900, 4)), columns=list("abcd"))
    pdf["y"] = pdf.a * (pdf.b > 2) + pdf.c / 2 + rng.normal(size=900)
    pdf["kind"] = pd.qcut(pdf.y, 3).astype(str)

    def compute_gains(x: pd.DataFrame, y: pd.DataFrame, depth: int) -> pd.Series:
        def impurity(rows: pd.DataFrame) -> float:
            return ((rows - rows.mean()) ** 2).sum().sum()

        candidates = [
            (name, threshold)
            for name in x
            for threshold in sorted(set(x[name]))[:-1]
            if depth
        ]
        splits = [
            (impurity(y) - impurity(y[x[n] <= t]) - impurity(y[x[n] > t]), n, t)
            for n, t in candidates
        ]
        gain, name, threshold = max(splits, default=(0, None, None))
        node_gains = pd.Series(gain * (x.columns == name), x.columns)
        child_masks = [x[name] <= threshold, x[name] > threshold] if gain > 1e-9 else []
        return sum(
            (compute_gains(x[mask], y[mask], depth - 1) for mask in child_masks),
            node_gains,
        )

    df = spark.createDataFrame(pdf)
    corpus = tables_as_corpus([(df.drop("kind"), "y"), (df.drop("y"), "kind")])
    actual = [
        row.feature_importance_var
        for row in sorted(meta_features.compute_importance_features(corpus).collect())
    ]
    total_gains = [
        compute_gains(pdf[list("abcd")], y, 3)
        for y in (pdf[["y"]], pd.get_dummies(pdf.kind, dtype=float))
    ]
    assert actual == pytest.approx(
        [(gains / gains.sum()).var(ddof=0) for gains in total_gains], abs=1e-6
    )


def test_table_meta_profile(spark, odd_dir):
    pdf = read_input(odd_dir, "machine_checks").astype({"outdoor": float})
    profile = describe(pdf.drop(columns=["row_id", "label", "repair_hours"]), pdf.label)
    actual = profiling.table_meta_profile(spark, odd_dir).orderBy("rank").collect()
    expected = {
        name.replace("_", " ").title(): value
        for name, value in profile.items()
        if name != "task_type"
    }
    assert {row.feature: row.value for row in actual} == pytest.approx(expected)
    assert actual == sorted(actual, key=lambda row: (-row.value, row.feature))


def test_warehouse_tables_profile(spark, small_dir):
    tables = {name: read_input(small_dir, name) for name in profiling.WAREHOUSE_TARGETS}
    expected = [
        {"table_name": name}
        | describe(tables[name].drop(columns=target), tables[name][target])
        for name, target in profiling.WAREHOUSE_TARGETS.items()
        if len(tables[name]) >= 50
    ]
    assert 0 < len(expected) < len(tables)
    assert_same_rows(
        records(profiling.warehouse_tables_profile(spark, small_dir)), expected
    )


def test_rejects_nested_columns(spark):
    with pytest.raises(TypeError, match="flatten"):
        tables_as_corpus([(spark.range(1).select(F.array("id").alias("ids")), None)])
