"""Small synthetic training sets with a known signal, and helpers to fit and score many of them in one Spark plan."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabscout.learners.models import FittedModels
from tabscout.learners.pools import Learner, cross_validation_pool, holdout_pool
from tabscout.learners.sets import SetMetadata, TrainingSets
from tabscout.runtime import materialize
from tabscout.settings import CLASSIFICATION, REGRESSION
from tests.support import to_pandas

X = np.random.default_rng(2).normal(size=(900, 3)).round(2)
RADIUS = np.hypot(X[:, 0], X[:, 1])
TARGETS = {0: RADIUS, 2: (RADIUS > 1.2) * 1.0, 3: np.digitize(RADIUS, [0.9, 1.5]) * 1.0}


class TrainingCase(NamedTuple):
    x: np.ndarray
    y: np.ndarray
    n_classes: int = 0
    categories: tuple[int, ...] = ()


def get_learners(n_classes: int) -> dict[str, Learner]:
    task = CLASSIFICATION if n_classes else REGRESSION
    return holdout_pool(task) | cross_validation_pool(task)


def create_encoded_df(
    spark: SparkSession,
    matrices: Sequence[np.ndarray],
    **extra_cols: Sequence[np.ndarray]
) -> DataFrame:
    """Create a DataFrame with one set per feature matrix, using zero-based set IDs and per-set row IDs."""

    def to_arrow_table(set_id: int, x: np.ndarray) -> pa.Table:
        features = pa.ListArray.from_arrays(
            np.arange(len(x) + 1) * x.shape[1], x.ravel().astype(float)
        )
        columns = {
            "set_id": np.full(len(x), set_id),
            "row_id": np.arange(len(x)),
            "x": features,
        }
        return pa.table(
            columns | {name: values[set_id] for name, values in extra_cols.items()}
        )

    return materialize(
        spark.createDataFrame(
            pa.concat_tables(map(to_arrow_table, range(len(matrices)), matrices))
        )
    )


def build_training_sets(
    spark: SparkSession,
    cases: Sequence[TrainingCase],
    **extra_cols: Sequence[np.ndarray]
) -> TrainingSets:
    df = create_encoded_df(
        spark,
        [case.x for case in cases],
        y=[np.array(case.y, float) for case in cases],
        **extra_cols
    )
    metadata = [
        SetMetadata(len(x), n_classes, x.shape[1] - len(sizes), sizes)
        for x, _, n_classes, sizes in cases
    ]
    return TrainingSets(df, dict(enumerate(metadata)))


def predict_scores(models: FittedModels, df: DataFrame) -> list[np.ndarray]:
    """Score ``df`` and return one score matrix per set, with rows ordered by ``row_id``."""
    scores_pdf = to_pandas(models.score(df)).sort_values("row_id")
    return [np.stack(group.scores) for _, group in scores_pdf.groupby("set_id")]


def fitted_scores(
    spark: SparkSession,
    learner: Learner,
    cases: Sequence[TrainingCase],
    test_matrices: Sequence[np.ndarray] = (),
) -> list[np.ndarray]:
    """Fit a model per case and score its test matrix, or its training rows if ``test_matrices`` is empty."""
    sets = build_training_sets(spark, cases)
    return predict_scores(
        FittedModels.fit(learner, sets),
        create_encoded_df(spark, test_matrices) if test_matrices else sets.rows,
    )


def assert_cut_at_quantiles(
    sorted_values: np.ndarray, cut_points: Sequence[float]
) -> None:
    """Assert that every cut point matches an i/255 quantile and vice versa, within one rank plus 0.2% of the rows."""
    expected_ranks = np.arange(1, 255) * len(sorted_values) / 255
    tolerance = 1 + 0.002 * len(sorted_values)
    lower_ranks, upper_ranks = (
        sorted_values.searchsorted(cut_points, side)[:, None]
        for side in ("left", "right")
    )
    is_close = (lower_ranks - tolerance <= expected_ranks) & (
        expected_ranks <= upper_ranks + tolerance
    )
    assert (
        len(cut_points) <= 254
        and is_close.any(axis=0).all()
        and is_close.any(axis=1).all()
    )
