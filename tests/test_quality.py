"""Tests for estimates, fingerprints, quantiles and reports, which have no reference SQL."""

import json
import re
from itertools import combinations
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabscout.operators.correlation import TILE_SIZE, pairwise_correlations
from tabscout.operators.preprocessing import preprocess
from tabscout.operators.quality import estimated_cardinality
from tabscout.operators.quantiles import table_quantiles
from tabscout.operators.tables import summarize_numbers
from tabscout.plans import features, quality, quality_sql
from tabscout.sources.datasets import read_corpus, tables_as_corpus
from tabscout.sources.store import Store
from tests.odd_tables import write_corpus
from tests.support import NAN, read_input, run_sql, to_pandas


def test_approx_cardinality(spark, odd_dir):
    exact = run_sql(quality_sql.COLUMN_COVERAGE, odd_dir).to_pandas()
    exact = exact.query("data_type in ('nominal', 'string', 'date')")
    actual = to_pandas(quality.approx_cardinality(spark, odd_dir))
    joined = actual.merge(
        exact, on=["dataset_id", "col_no", "non_null", "high_cardinality"]
    )
    assert (
        len(joined) == len(actual) == len(exact)
        and (joined.distinct_estimate == joined.distinct_values).all()
    )


def test_high_cardinality_estimates_are_within_five_percent(spark):
    cardinalities = (300, 9_000, 150_000)
    df = spark.range(150_000).select(
        *[(F.col("id") % n).cast("string").alias(str(n)) for n in cardinalities]
    )
    actual = (
        estimated_cardinality(tables_as_corpus([(df, None)]))
        .orderBy("col_no")
        .collect()
    )
    assert [row.distinct_estimate for row in actual] == pytest.approx(
        cardinalities, rel=0.05
    )


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_approx_quartiles(spark, folder, request):
    folder = request.getfixturevalue(folder)
    pdf = read_input(folder, "machine_checks")
    rows = quality.approx_quartiles(spark, folder).collect()
    assert len(rows) == 9
    for row in rows:
        values = pdf[row.feature].dropna()
        assert row.non_null == len(values)
        if values.empty:
            assert row[2:] == (None, None, None, 0)
            continue
        for probability, estimate in (
            (0.25, row.q1),
            (0.5, row.median),
            (0.75, row.q3),
        ):
            assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1
        iqr_margin = 1.5 * (row.q3 - row.q1) + 1e-9
        assert (
            row.outlier_count
            == (~values.between(row.q1 - iqr_margin, row.q3 + iqr_margin)).sum()
        )


def test_table_quantiles_are_exact(spark):
    exprs = (
        "exp(randn(1)) AS smooth",
        "id % 2 AS tied",
        "7 AS `a.b`",
        "if(id < 4, id, NULL) AS rare",
    )
    df = spark.range(250_000).selectExpr(*exprs)
    probabilities = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    actual = table_quantiles(df, summarize_numbers(df, df.columns), probabilities)
    for name, values in to_pandas(df).items():
        assert actual[name] == pytest.approx(
            np.nanquantile(values, list(probabilities.values())), rel=1e-14
        )


def test_correlations_merge_across_batches_and_tasks(spark):
    exprs = (
        "1e9 + id / 1000 + randn(1) AS a",
        "if(id % 3 = 0, NULL, id) AS b",
        "if(id % 3 = 0, id, 0.1D) AS c",
    )
    df = spark.range(0, 60_000, numPartitions=2).selectExpr(*exprs)
    expected = to_pandas(df).eval("a = a - 1e9").corr()
    for row in pairwise_correlations(tables_as_corpus([(df, None)])).collect():
        has_zero_variance = (row.name_a, row.name_b) == ("b", "c")
        assert row.correlation == (
            None
            if has_zero_variance
            else pytest.approx(expected.loc[row.name_a, row.name_b], abs=1e-7)
        )


def test_multi_tile_correlations_match_pandas(spark, tmp_path):
    rng = np.random.default_rng(0)
    n_cols = 2 * TILE_SIZE + 9
    x = rng.normal(size=(30, n_cols)) + rng.normal(size=(30, 1))
    x[rng.random(x.shape) < 0.2] = NAN
    write_corpus(
        tmp_path, {1: (None, [(f"c{i}", "real") for i in range(n_cols)], x.tolist())}
    )
    actual = to_pandas(
        pairwise_correlations(read_corpus(spark, str(tmp_path)))
    ).sort_values(["col_no_a", "col_no_b"])
    pairs = np.triu_indices(n_cols)
    non_null_mask = np.isfinite(x).astype(int)
    assert np.array_equal([actual.col_no_a, actual.col_no_b], pairs)
    assert np.array_equal(actual.n_rows, (non_null_mask.T @ non_null_mask)[pairs])
    np.testing.assert_allclose(
        actual.correlation, pd.DataFrame(x).corr().to_numpy()[pairs], atol=1e-12
    )


def test_dataset_fingerprints(spark, tmp_path):
    columns = [("x", "real"), ("s", "string"), ("t", "string")]
    rows = [[0.0, "a", None], [None, None, "b"], [None, None, "b"], [1, "", ""]]
    variants = {
        5: (columns, rows),
        7: (
            columns,
            [[1, "", "", "surplus"], [NAN, None, "b"], [-0.0, "a"], [None, 3.0, "b"]],
        ),
        1: (columns, [*rows[:2], rows[3], rows[3]]),
        2: (columns, [[0.0, None, "a"], *rows[1:]]),
        3: (columns, [*rows[:3], [1, None, ""]]),
        4: ([("x", "integer"), *columns[1:]], rows),
        6: ([("X", "real"), *columns[1:]], rows),
    }
    write_corpus(
        tmp_path,
        {dataset_id: (None, *variant) for dataset_id, variant in variants.items()},
    )
    actual = quality.dataset_fingerprints(spark, str(tmp_path)).collect()
    assert {row.dataset_id: row.same_as for row in actual} == {
        i: i for i in variants
    } | {7: 5}
    assert len({row.fingerprint for row in actual}) == 6


def test_eda_report_is_written_as_readable_text(spark, odd_dir, tmp_path):
    quality.eda_report(spark, odd_dir, tmp_path)
    text = "".join(
        path.read_text() for path in sorted(tmp_path.glob("eda_reports/*/*.txt"))
    )
    dataset_ids = re.findall(
        r"Dataset (\d+)\nMissing cells\n(?:  .*%\n)+Advice\n(?:  .*\.\n)+", text
    )
    assert len(dataset_ids) == text.count(
        "Missing cells"
    ) > 5 and dataset_ids == sorted(dataset_ids, key=int)
    assert "Keep only one of 'x' and 'twin': their correlation is -1.00." in text
    assert (
        "Drop 'nil': 100.0% of its cells are missing." in text
        and "  price: 0.0%" in text
    )


def test_table_cleaning_advice(spark, odd_dir):
    pdf = read_input(odd_dir, "machine_checks").drop(columns=["row_id", "repair_hours"])
    numeric_pdf = pdf.select_dtypes("number")
    missing_pct = 100 * pdf.isna().mean()
    q1, q3 = numeric_pdf.quantile([0.25, 0.75]).values
    corr = (numeric_pdf - numeric_pdf.min()).corr()
    outlier_pct = (
        100
        * (
            (numeric_pdf < q1 - 1.5 * (q3 - q1)) | (numeric_pdf > q3 + 1.5 * (q3 - q1))
        ).mean()
    )
    expected = {
        ("drop" if pct > 40 else "impute", name, name): pct
        for name, pct in missing_pct.items()
        if pct
    }
    expected |= {
        ("outliers", name, name): pct for name, pct in outlier_pct.items() if pct > 5
    }
    expected |= {
        ("drop_one", a, b): corr.at[a, b]
        for a, b in combinations(corr, 2)
        if abs(corr.at[a, b]) > 0.9
    }
    actual = quality.table_cleaning_advice(spark, odd_dir).collect()
    assert {row[:3]: row.measure for row in actual} == pytest.approx(expected)


def test_prepared_table_is_one_hot_encoded_with_first_category_dropped(
    spark, odd_dir, tmp_path
):
    indexed = (
        to_pandas(features.preprocess_table(spark, odd_dir, tmp_path))
        .set_index("row_id")
        .sort_index()
    )
    written = (
        to_pandas(Store(spark, tmp_path).read("prepared_table"))
        .set_index("row_id")
        .sort_index()
    )
    log = json.loads(
        next(Path(tmp_path).glob("preprocessing_log/*/*.json")).read_text()
    )
    indicators = Store(spark, tmp_path).read("indicators").collect()
    assert (
        len(log["steps"]) == 2
        and set(indexed.n_indicators) == {len(indicators)}
        and "site" not in written
    )
    raw = read_input(odd_dir, "machine_checks").set_index("row_id").sort_index()
    for column, slot, category in indicators:
        assert (
            written[f"{column}_{slot}"] == (indexed[f"{column}_slot"] == slot)
        ).all()
        assert written[f"{column}_{slot}"][raw[column] == category].all()


def test_preprocessing_steps_are_configurable(spark):
    df = spark.createDataFrame(
        [(1.0, "a", 5), (3.0, None, None), (NAN, "b", 7)],
        "`x.1` double, s string, y int",
    )
    assert preprocess(df, "y", fill=False, encode=False).log == []
    prepared = preprocess(df, "y", fill=False, scaling="standard")
    expected = pd.DataFrame(
        {"x.1": [-1.0, 1.0, NAN], "y": [5, NAN, 7], "s_1": np.int32([0, 0, 1])}
    )
    pd.testing.assert_frame_equal(to_pandas(prepared.with_indicators()), expected)
