"""Tests for high-cardinality columns whose vocabulary should never be collected to the driver."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tabscout.learners.pools import Learner
from tabscout.learners.stages import PREDICTED_LABEL_COL
from tabscout.learners.table_trainer import TableTrainer, importances
from tabscout.operators.preprocessing import preprocess
from tabscout.settings import CLASSIFICATION

N_CATEGORIES = 300_000


@pytest.fixture
def table(spark, monkeypatch):
    """Return a DataFrame with an ID-like column, and fail any ``collect`` or ``toArrow`` of more than 100 rows."""
    df = spark.range(N_CATEGORIES).selectExpr(
        "id AS row_id",
        "format_string('k%06d', id) AS kind",
        "id % 10 AS x",
        "string(id % 10 > 4) AS label",
    )

    def enforce_row_limit(action):
        def wrapper(input_df):
            assert len(result := action(input_df)) <= 100
            return result

        return wrapper

    for name in ("collect", "toArrow"):
        monkeypatch.setattr(type(df), name, enforce_row_limit(getattr(type(df), name)))
    return df


def test_high_cardinality_column_is_encoded_as_indices_and_sparse_vectors(table):
    prepared = preprocess(table, "label")
    assert prepared.n_indicators == prepared.indicators().count() == N_CATEGORIES - 1
    assert prepared.with_slots().filter("kind_slot = row_id").count() == N_CATEGORIES
    first, last = sorted(
        prepared.with_indicators()
        .filter(F.col("row_id").isin(0, N_CATEGORIES - 1))
        .collect()
    )
    assert first.kind_indicators.size == N_CATEGORIES - 1 and not len(
        first.kind_indicators.indices
    )
    assert list(last.kind_indicators.indices) == [N_CATEGORIES - 2]


def test_model_saves_vocabulary_as_table(table, tmp_path):
    learner = Learner("boosting", "boosting", {"rounds": 1, "depth": 1, "rate": 1.0})
    TableTrainer.learn(table, "label", CLASSIFICATION, "mean").fit(learner).save(
        str(tmp_path / "model")
    )
    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    assert loaded_model.stages[0].table.count() == N_CATEGORIES
    assert (
        loaded_model.transform(table).filter(f"label = {PREDICTED_LABEL_COL}").count()
        == N_CATEGORIES
    )
    assert importances(loaded_model, 2) == [("x", 1.0), ("kind_k000000", 0.0)]
