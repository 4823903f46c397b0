"""Pairwise correlations between the non-boolean numeric columns of each dataset.

Each task reduces its rows of a dataset to partial sums of products, which Spark then merges. Shuffle size
is quadratic in a dataset's column count but independent of its row count. For wide datasets, column pairs
are split into square *tiles*, and a task keeps only one tile's sums in memory at a time.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabscout.functions.values import zero_if_null
from tabscout.operators.corpus import Corpus, is_number
from tabscout.operators.skew import matrix_cells
from tabscout.runtime import ship_package

REDUNDANT_CORRELATION = 0.9
TILE_SIZE = 256

_TILE_KEY = ("dataset_id", "first_a", "first_b")
_PAIR_KEY = ("dataset_id", "place_a", "place_b")
_MOMENTS = ("mean_a", "mean_b", "squares_a", "squares_b", "products")


def pairwise_correlations(corpus: Corpus) -> DataFrame:
    """Compute Pearson's r for each numeric column pair, ``col_no_a <= col_no_b``, over pairwise-complete rows.

    Pairs with no complete rows are omitted. ``correlation`` is null if either column is constant over those rows.
    """
    ship_package(corpus.spark)
    numeric_cols = corpus.columns.filter(is_number())
    rows = corpus.packed(corpus.rows, numeric_cols).select(
        "dataset_id", F.col("nums").alias("x")
    )
    schema = "dataset_id bigint, place_a int, place_b int, n_rows bigint, " + ", ".join(
        f"{m} double" for m in _MOMENTS
    )
    partial_moments = (
        _explode_tiles(rows)
        .sortWithinPartitions(*_TILE_KEY)
        .mapInArrow(_compute_pair_moments, schema)
    )
    denominator = F.sqrt("squares_a") * F.sqrt("squares_b")
    correlation = F.when(
        denominator > 0,
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("products") / denominator)),
    )
    pairs = _merge_moments(partial_moments).select(
        *_PAIR_KEY, "n_rows", correlation.alias("correlation")
    )
    position = (
        F.row_number().over(Window.partitionBy("dataset_id").orderBy("col_no")) - 1
    )
    for side in "ab":
        column_lookup = numeric_cols.select(
            "dataset_id",
            position.alias(f"place_{side}"),
            F.col("col_no").alias(f"col_no_{side}"),
            F.col("column_name").alias(f"name_{side}"),
        )
        pairs = pairs.join(column_lookup, ["dataset_id", f"place_{side}"])
    return pairs.select(
        "dataset_id",
        "col_no_a",
        "col_no_b",
        "name_a",
        "name_b",
        "n_rows",
        "correlation",
    )


def correlation_matrices(corpus: Corpus) -> DataFrame:
    """Expand ``pairwise_correlations`` to all ordered pairs, including the diagonal, rounded to two decimals."""
    numeric_cols = corpus.columns.filter(is_number()).select(
        "dataset_id", F.struct("col_no", "column_name").alias("a")
    )
    cells = matrix_cells(numeric_cols, ["dataset_id"], "a", "b").withColumns(
        {
            "col_no_a": F.least("a.col_no", "b.col_no"),
            "col_no_b": F.greatest("a.col_no", "b.col_no"),
        }
    )
    return cells.join(
        pairwise_correlations(corpus), ["dataset_id", "col_no_a", "col_no_b"], "left"
    ).select(
        "dataset_id",
        *(F.col(side).col_no.alias(f"col_no_{side}") for side in "ab"),
        *(F.col(side).column_name.alias(f"name_{side}") for side in "ab"),
        zero_if_null("n_rows").alias("n_rows"),
        (F.rint(F.col("correlation") * 100) / 100 + 0.0).alias("correlation"),
    )


def find_redundant_pairs(corpus: Corpus) -> DataFrame:
    """Return pairs of distinct numeric columns whose absolute correlation exceeds ``REDUNDANT_CORRELATION``."""
    is_highly_correlated = F.abs("correlation") > REDUNDANT_CORRELATION
    return pairwise_correlations(corpus).filter(
        is_highly_correlated & (F.col("col_no_a") < F.col("col_no_b"))
    )


def _explode_tiles(rows: DataFrame) -> DataFrame:
    """Emit each row once per tile on or above the diagonal, slicing ``x`` at offsets ``first_a`` and ``first_b``."""
    rows = rows.selectExpr(
        "*", f"explode(sequence(0, size(x) - 1, {TILE_SIZE})) AS first_b"
    )
    rows = rows.selectExpr(
        "*", f"explode(sequence(0, first_b, {TILE_SIZE})) AS first_a"
    )
    slice_a, slice_b = (f"slice(x, first_{side} + 1, {TILE_SIZE})" for side in "ab")
    return rows.selectExpr(
        *_TILE_KEY,
        f"if(first_a = first_b, {slice_a}, concat({slice_a}, {slice_b})) AS x",
    )


def _merge_moments(partial_moments: DataFrame) -> DataFrame:
    """Merge each pair's per-task moments. Means are shifted by their minimum so constant columns stay exact."""
    window = Window.partitionBy(*_PAIR_KEY)
    n = F.col("n_rows")
    shifted = partial_moments.withColumns(
        {s: F.col(f"mean_{s}") - F.min(f"mean_{s}").over(window) for s in "ab"}
    )

    def merge_moment(moment_col: str, left: str, right: str) -> Column:
        a, b = F.col(left), F.col(right)
        return (
            F.sum(moment_col)
            + F.sum(n * a * b)
            - F.sum(n * a) * F.sum(n * b) / F.sum(n)
        ).alias(moment_col)

    return shifted.groupBy(*_PAIR_KEY).agg(
        F.sum(n).alias("n_rows"),
        merge_moment("squares_a", "a", "a"),
        merge_moment("squares_b", "b", "b"),
        merge_moment("products", "a", "b"),
    )


def iter_matrices_by_key(
    batches: Iterator[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[tuple[list[int], Iterator[np.ndarray]]]:
    """Yield each key in a sorted partition with its ``x`` values as one matrix per Arrow batch. Nulls become NaN."""

    def iter_key_runs() -> Iterator[tuple[list[int], np.ndarray]]:
        for batch in batches:
            keys = np.column_stack([batch[name].to_numpy() for name in key_cols])
            offsets = batch["x"].offsets.to_numpy()
            values = batch["x"].values.to_numpy(zero_copy_only=False)
            for start, stop in pairwise(
                [0, *np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, len(keys)]
            ):
                yield keys[start].tolist(), values[
                    offsets[start] : offsets[stop]
                ].reshape(stop - start, -1)

    for key, group in groupby(iter_key_runs(), itemgetter(0)):
        yield key, map(itemgetter(1), group)


def _compute_pair_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for (dataset_id, first_a, first_b), matrices in iter_matrices_by_key(
        batches, _TILE_KEY
    ):
        first_matrix = next(matrices)
        start_b = 0 if first_a == first_b else TILE_SIZE
        moments = _centred_moments(first_matrix, start_b)
        for x in matrices:
            moments = _pool_moments(moments, _centred_moments(x, start_b))
        a, b = np.indices(
            (min(first_matrix.shape[1], TILE_SIZE), first_matrix.shape[1] - start_b),
            np.int32,
        )
        a, b, has_rows = a + first_a, b + first_b, moments[0] > 0
        positions = [indices[a <= b][has_rows] for indices in (a, b)]
        counts, *stats = moments[:, has_rows]
        ids = np.full(len(counts), dataset_id)
        yield pa.record_batch(
            [ids, *positions, counts.astype(np.int64), *stats],
            [*_PAIR_KEY, "n_rows", *_MOMENTS],
        )


def _centred_moments(x: np.ndarray, start_b: int) -> np.ndarray:
    """Compute the count and ``_MOMENTS`` of a tile's upper-triangle pairs, centred over pairwise-complete rows."""
    is_valid, moments = ~np.isnan(x), []
    for col_a in range(min(x.shape[1], TILE_SIZE)):
        cols_b = slice(max(col_a, start_b), None)
        both_valid = is_valid[:, col_a, None] & is_valid[:, cols_b]
        mean_a, a = _centre(x[:, col_a, None], both_valid)
        mean_b, b = _centre(x[:, cols_b], both_valid)
        moments.append(
            np.stack(
                [
                    both_valid.sum(0),
                    mean_a,
                    mean_b,
                    (a * a).sum(0),
                    (b * b).sum(0),
                    (a * b).sum(0),
                ]
            )
        )
    return np.hstack(moments)


def _centre(values: np.ndarray, mask: np.ndarray) -> Sequence[np.ndarray]:
    minimum = np.where(mask.any(0), np.where(mask, values, np.inf).min(0), 0.0)
    shifted = np.where(mask, values - minimum, 0.0)
    mean = shifted.sum(0) / np.maximum(mask.sum(0), 1)
    return minimum + mean, np.where(mask, shifted - mean, 0.0)


def _pool_moments(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Combine the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    count = old[0] + new[0]
    weight = new[0] / np.maximum(count, 1)
    delta_a, delta_b = new[1:3] - old[1:3]
    correction = (
        old[0]
        * weight
        * np.stack([delta_a * delta_a, delta_b * delta_b, delta_a * delta_b])
    )
    return np.vstack(
        [
            count,
            old[1] + weight * delta_a,
            old[2] + weight * delta_b,
            old[3:] + new[3:] + correction,
        ]
    )
