"""Covariance statistics for each dataset, supporting any number of numeric features.

A covariance matrix is stored as a DataFrame of square *tiles*. Tasks compute tile products over bounded chunks of rows,
which are then summed, so shuffle size does not grow with a narrow dataset's row count. Eigenvalues of a single-tile
matrix are computed directly. For larger matrices, subspace iteration finds the top two, scanning the tiles once per step.
"""

from collections.abc import Iterator
from itertools import batched, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscout.functions.values import finite, zero_if_null, snap_to_zero
from tabscout.operators.corpus import Corpus
from tabscout.operators.correlation import iter_matrices_by_key
from tabscout.operators.iteration import (
    Solver,
    sum_vectors_by_key,
    run_solvers_in_lockstep,
)
from tabscout.operators.records import Record, stream_groups, map_batches
from tabscout.runtime import (
    create_local_dataframe,
    materialize,
    ship_package,
    get_parallelism,
)

TILE = 512
CHUNK_CELLS = 2**23
# Number of new search directions multiplied per pass, and number of leading directions retained between passes.
DIRECTIONS_PER_PASS = 16
DIRECTIONS_KEPT = 96
# Convergence tolerance. An eigenvalue's error is roughly the square of its residual.
RESIDUAL = 1e-6
MAX_PASSES = 500
# Number of wide datasets solved together in each pass. Their direction vectors are held in driver memory.
DATASETS_PER_PASS = 16

_TILE = ["dataset_id", "width", "first_a", "first_b"]
_PLACE = "dataset_id bigint, width int, first_a int, first_b int"
_PRODUCTS = f"{_PLACE}, products array<double>, squares_a array<double>, squares_b array<double>"
_TILES = f"{_PLACE}, correlation double, variance double, first double, second double, covariance array<double>"


def covariance_summary(
    corpus: Corpus, rows: DataFrame, layouts: DataFrame
) -> DataFrame:
    """Compute the mean absolute correlation and top two explained-variance ratios of each dataset's features ``x``.

    Features must already be centred and divided by ``layout.span``. Datasets with fewer than two are omitted.
    """
    tiles = covariance_tiles(corpus, rows, layouts)
    widths = (
        tiles.filter(f"width > {TILE} AND first_b = 0")
        .select("dataset_id", "width")
        .collect()
    )
    eigenvalues = [
        row
        for batch in batched(widths, DATASETS_PER_PASS)
        for row in _top_eigenvalues(tiles, dict(batch))
    ]
    eigenvalues = create_local_dataframe(
        corpus.spark, eigenvalues, "dataset_id bigint, first double, second double"
    )
    n_pairs = F.expr("bigint(max(width)) * (max(width) - 1) / 2")
    pc1, pc2 = (
        zero_if_null(finite(F.try_divide(F.max(name), F.sum("variance"))))
        for name in ("first", "second")
    )
    grouped = (
        tiles.drop("covariance")
        .unionByName(eigenvalues, allowMissingColumns=True)
        .groupBy("dataset_id")
    )
    return grouped.agg(
        F.least(zero_if_null(finite(F.sum("correlation") / n_pairs)), F.lit(1.0)).alias(
            "mean_abs_correlation"
        ),
        snap_to_zero(F.least(pc1, F.lit(1.0))).alias("pca_component_1_var"),
        snap_to_zero(F.least(pc2, 1 - pc1)).alias("pca_component_2_var"),
    )


def covariance_tiles(corpus: Corpus, rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Compute the tiles on and above the diagonal, keyed by column offsets ``first_a`` and ``first_b``.

    Each tile includes its sums of absolute ``correlation`` and ``variance``. All covariances within a dataset are
    scaled by the same factor.
    """
    ship_package(corpus.spark)
    sorted_rows = (
        rows.select("dataset_id", "x")
        .filter(F.size("x") > 1)
        .sortWithinPartitions("dataset_id")
    )
    products = map_batches(sorted_rows, _compute_product_tiles, _PRODUCTS).withColumn(
        "row_id", F.spark_partition_id()
    )
    spans = {
        f"span_{side}": F.slice("span", F.col(f"first_{side}") + 1, TILE)
        for side in "ab"
    }
    products = corpus.attach(products, layouts.select("dataset_id", "layout.span"))
    products = products.withColumns(spans | {"widest": F.array_max("span")}).drop(
        "span"
    )
    # Set the partition count explicitly: small tiles cost far more than their byte size suggests to AQE.
    tiles = products.repartition(get_parallelism(corpus.spark), *_TILE).groupBy(_TILE)
    return materialize(stream_groups(tiles, _sum_partial_tiles, _TILES))


def _compute_product_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
    for (dataset_id,), matrices in iter_matrices_by_key(batches, ["dataset_id"]):
        for x in _iter_chunks(matrices):
            squares = np.einsum("rc,rc->c", x, x)
            for first_a, first_b in combinations_with_replacement(
                range(0, x.shape[1], TILE), 2
            ):
                a = slice(first_a, first_a + TILE)
                b = slice(first_b, first_b + TILE)
                sums = {
                    "products": (x[:, a].T @ x[:, b]).ravel(),
                    "squares_a": squares[a],
                    "squares_b": squares[b],
                }
                yield dict(
                    zip(_TILE, (dataset_id, x.shape[1], first_a, first_b))
                ) | sums


def _iter_chunks(matrices: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    buffer = []
    for x in matrices:
        if sum(matrix.size for matrix in buffer) >= CHUNK_CELLS:
            yield np.vstack(buffer)
            buffer = []
        buffer.append(x)
    yield np.vstack(buffer)


def _sum_partial_tiles(parts: Iterator[Record]) -> Iterator[Record]:
    tile = next(parts)
    for part in parts:
        tile |= {
            name: tile[name] + part[name]
            for name in ("products", "squares_a", "squares_b")
        }
    products = tile["products"].reshape(len(tile["span_a"]), -1)
    correlations = np.abs(
        products / np.outer(np.sqrt(tile["squares_a"]), np.sqrt(tile["squares_b"]))
    )
    covariance = products * np.outer(
        tile["span_a"] / tile["widest"], tile["span_b"] / tile["widest"]
    )
    on_diagonal = tile["first_a"] == tile["first_b"]
    tile["correlation"] = (
        np.triu(correlations, 1) if on_diagonal else correlations
    ).sum()
    tile |= {
        "variance": covariance.trace() * on_diagonal,
        "first": None,
        "second": None,
        "covariance": None,
    }
    if not np.isfinite(covariance).all():
        tile |= {"correlation": np.nan, "variance": np.nan}
    elif tile["width"] > TILE:
        tile["covariance"] = covariance.ravel()
    else:
        tile["second"], tile["first"] = np.linalg.eigvalsh(covariance)[-2:].clip(min=0)
    yield tile


def _top_eigenvalues(
    tiles: DataFrame, widths: dict[int, int]
) -> list[tuple[int, float, float]]:
    """Return the two largest covariance eigenvalues of each given dataset as ``(dataset_id, first, second)``."""
    batch_tiles = materialize(
        tiles.filter(
            F.col("dataset_id").isin(list(widths)) & F.col("covariance").isNotNull()
        )
    )

    def multiply(directions: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
        def multiply_tile(tile: Record) -> Iterator[tuple[int, np.ndarray]]:
            if (vectors := directions.get(tile["dataset_id"])) is not None:
                a, b = (
                    slice(tile[name], tile[name] + TILE)
                    for name in ("first_a", "first_b")
                )
                product = np.zeros(vectors.shape)
                covariance = tile["covariance"].reshape(len(vectors[a]), -1)
                product[a], product[b] = (
                    covariance @ vectors[b],
                    covariance.T @ vectors[a],
                )
                yield tile["dataset_id"], product.ravel()

        return sum_vectors_by_key(batch_tiles, multiply_tile)

    solutions = run_solvers_in_lockstep(
        {
            dataset_id: _subspace_iteration(width)
            for dataset_id, width in widths.items()
        },
        multiply,
    )
    return [(dataset_id, *eigenvalues) for dataset_id, eigenvalues in solutions.items()]


def _subspace_iteration(width: int) -> Solver[np.ndarray, list[float]]:
    """Find the top two eigenvalues by expanding a subspace with the residuals of its leading Ritz vectors.

    This converges even when the eigenvalues are closely spaced.
    """
    basis = products = np.zeros((width, 0))
    directions = np.random.default_rng(0).normal(size=(width, DIRECTIONS_PER_PASS))
    for _ in range(MAX_PASSES):
        # Orthogonalize twice, since a single pass is not enough for very small residuals.
        for _ in range(2):
            directions = np.linalg.qr(directions - basis @ (basis.T @ directions)).Q
        basis, products = np.hstack([basis, directions]), np.hstack(
            [products, (yield directions).reshape(directions.shape)]
        )
        eigvals, eigvecs = (
            part[..., : -DIRECTIONS_KEPT - 1 : -1]
            for part in np.linalg.eigh(basis.T @ products)
        )
        basis, products = basis @ eigvecs, products @ eigvecs
        directions = (products - basis * eigvals)[:, :DIRECTIONS_PER_PASS]
        if np.linalg.norm(directions[:, :2], axis=0).max() <= RESIDUAL * eigvals[0]:
            break
    return eigvals[:2].clip(min=0).tolist()
