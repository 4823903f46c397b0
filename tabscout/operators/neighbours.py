"""Nearest-neighbour join by Euclidean distance, without a cross join of queries and points.

The space is recursively partitioned into cells of a few thousand points and searched best-first. Each query tracks a
queue of unvisited cells, ordered by distance, and its neighbours so far. Each iteration joins it to its next few cells:
an internal cell returns the distances to its children's bounding boxes, and a leaf returns its nearest points. These
points shrink the search radius, and cells outside it are pruned. All search state is stored in DataFrames.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscout.operators.ordering import top_n_per_group
from tabscout.operators.records import Kernel, Record, map_groups, salted_cogroup
from tabscout.operators.skew import ROW_BYTES, broadcast_or_salted_join
from tabscout.runtime import to_matrix, materialize, ship_package

CELL_ROWS = 1024
MAX_CELL_ROWS = 4 * CELL_ROWS
FAN_OUT = 32
MAX_LEVELS = 12
SAMPLE_ROWS = 2048
GAP_BONUS = 8
# Once a query reaches a leaf, the number of cells visited per iteration grows by this factor, up to MAX_VISITS.
VISIT_GROWTH = 6
MAX_VISITS = 4096
QUERIES_PER_PRODUCT = 256
# Distances that are equal to this many decimal places are tied. Ties are broken by lowest row id.
TIE_PLACES = 9

_QUERY = ["set_id", "row_id"]
_CUTS = "cell bigint, cuts array<struct<part: bigint, axis: bigint, above: double, into: bigint>>"
_REPLIES = "set_id bigint, row_id bigint, is_point boolean, id bigint, distance double, label double"
_TIE_MARGIN = 10.0 ** (1 - TIE_PLACES)


def nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    epsilon: float = 0.0,
    charged: Callable[[Kernel], Kernel] = lambda kernel: kernel,
) -> DataFrame:
    """Return each query's ``set_id`` and ``row_id``, with the ``k`` nearest points in its set sorted in ``found``.

    Both inputs have those two ids and an array ``x``. Points also have a numeric ``label`` and ``n_numbers``. Entries
    of ``x`` after the first ``n_numbers`` are category codes, or -1, and are treated as one-hot encoded. Each neighbour
    has the fields ``id``, ``distance`` and ``label``.

    The result is exact unless ``epsilon`` is positive, in which case each neighbour is at most ``1 + epsilon`` times as
    far as the true one. ``charged`` optionally wraps the cell search kernel for instrumentation.
    """
    ship_package(points.sparkSession)
    points = points.select(*_QUERY, "x", "label", "n_numbers")
    # Only the first k duplicates of a point can be selected, and dropping the rest ensures every cell can be split.
    points, n_levels = _assign_cells(
        top_n_per_group(points, ["set_id", F.xxhash64("x"), F.hash("x")], ["row_id"], k)
    )
    null_high = "cast(NULL AS array<double>) AS high"
    entries = points.selectExpr(
        "cell", "n_numbers", "row_id AS id", "x", null_high, "label"
    )
    boxes = _build_bounding_boxes(points, n_levels) if n_levels else None
    entries = entries.union(boxes) if n_levels else entries
    active_queries = queries.selectExpr(
        *_QUERY,
        "x",
        "double('inf') AS radius",
        "array(struct(0D AS distance, xxhash64(set_id) AS id)) AS cells",
        "cast(array() AS array<struct<rounded double, id bigint, distance double, label double>>) AS found",
    )
    results = []
    for iteration in count():
        n_visits = min(VISIT_GROWTH ** max(iteration - n_levels, 0), MAX_VISITS)
        visits = active_queries.select(
            *_QUERY,
            "x",
            "radius",
            F.explode(F.slice("cells.id", 1, n_visits)).alias("cell"),
        )
        candidates = salted_cogroup(
            visits,
            boxes if iteration < n_levels else entries,
            "cell",
            charged(partial(_search_cell, k)),
            _REPLIES,
        )
        active_queries = materialize(
            _update_query_state(active_queries, candidates, n_visits, k, epsilon)
        )
        results.append(
            active_queries.filter("size(cells) = 0 AND size(found) > 0").select(
                *_QUERY, "found"
            )
        )
        active_queries = active_queries.filter("size(cells) > 0")
        if not n_levels or (iteration >= n_levels and active_queries.isEmpty()):
            return reduce(DataFrame.union, results)


def one_hot_squared_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray | int:
    """Return the squared distance between one-hot encodings of the codes on the last axis; -1 encodes as all zeros."""
    pairs = zip(np.moveaxis(left, -1, 0), np.moveaxis(right, -1, 0), strict=True)
    return sum((a != b) * ((a >= 0).astype(np.int16) + (b >= 0)) for a, b in pairs)


def nearest(
    queries: np.ndarray, points: np.ndarray, k: int, n_categorical: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's nearest points, sorted by distance and then by index.

    A matrix product selects candidates, whose distances are then recomputed directly to avoid its rounding error.
    """
    k = min(k, len(points))
    n_numbers = points.shape[1] - n_categorical
    points, codes = np.hsplit(points, [n_numbers])
    centre = points.mean(axis=0)
    centred = points - centre
    squared_norms = (centred**2).sum(axis=1)
    indices = []
    distances = []
    for start in range(0, len(queries), QUERIES_PER_PRODUCT):
        chunk, query_codes = np.hsplit(
            queries[start : start + QUERIES_PER_PRODUCT], [n_numbers]
        )
        approx_scores = (
            squared_norms
            - (2 * (chunk - centre)) @ centred.T
            + one_hot_squared_distance(query_codes[:, None], codes)
        )
        kth_score = np.partition(approx_scores, k - 1, axis=1)[:, k - 1, None]
        query_idx, point_idx = np.nonzero(
            approx_scores
            <= kth_score + 1e-7 * (1 + np.abs(kth_score)) + 1e-12 * squared_norms.max()
        )
        squared_distances = ((chunk[query_idx] - points[point_idx]) ** 2).sum(axis=1)
        distance = np.sqrt(
            squared_distances
            + one_hot_squared_distance(query_codes[query_idx], codes[point_idx])
        )
        order = np.lexsort((point_idx, distance.round(TIE_PLACES), query_idx))
        top_k = order[
            np.searchsorted(query_idx, np.arange(len(chunk)))[:, None] + np.arange(k)
        ]
        indices.append(point_idx[top_k])
        distances.append(distance[top_k])
    return np.vstack(indices), np.vstack(distances)


def _assign_cells(points: DataFrame) -> tuple[DataFrame, int]:
    """Assign each point a ``cell`` and its ``ancestors``, splitting until cells are small. Also return the depth."""
    root_cols = {
        "cell": F.xxhash64("set_id"),
        "ancestors": F.array().cast("array<bigint>"),
    }
    points = materialize(points.withColumns(root_cols))
    for n_levels in count():
        sizes = points.groupBy("cell").count()
        n_cells, max_size = sizes.agg(F.count("*"), F.max("count")).first()
        if not n_cells or max_size <= MAX_CELL_ROWS or n_levels == MAX_LEVELS:
            return points, n_levels
        is_sampled = F.pmod(F.xxhash64("row_id", "count"), F.col("count")) < SAMPLE_ROWS
        sample = broadcast_or_salted_join(
            points, sizes, ["cell"], n_cells * ROW_BYTES
        ).filter(is_sampled & (F.col("count") > CELL_ROWS))
        sample = sample.withColumn(
            "n_parts", F.least(F.lit(FAN_OUT), F.col("count") / CELL_ROWS)
        )
        splits = materialize(map_groups(sample.groupBy("cell"), _split_cell, _CUTS))
        child_idx = F.aggregate(
            "cuts",
            F.lit(0).cast("bigint"),
            lambda acc, split: F.when(
                (acc == split.part) & (F.col("x")[split.axis] > split.above), split.into
            ).otherwise(acc),
        )
        child_cols = {
            "cell": F.xxhash64("cell", child_idx),
            "ancestors": F.array_append("ancestors", F.col("cell")),
        }
        points = broadcast_or_salted_join(
            points, splits, ["cell"], n_cells * FAN_OUT * ROW_BYTES, "left"
        )
        points = materialize(points.withColumns(child_cols).drop("cuts"))


def _split_cell(sample: pa.Table) -> Iterator[Record]:
    """Repeatedly bisect the largest partition of a cell's sample along the axis with the highest split score."""
    (cell,) = sample[:1].to_pylist()
    children = [to_matrix(sample.sort_by("row_id")["x"])]
    splits = []
    while len(children) < cell["n_parts"]:
        child_idx = max(range(len(children)), key=lambda i: len(children[i]))
        x = children[child_idx]
        axis = int(_axis_split_scores(x, x.shape[1] - cell["n_numbers"]).argmax())
        values = x[:, axis]
        if not values.min() < values.max():
            break
        threshold = min(np.median(values), values[values < values.max()].max())
        splits.append((child_idx, axis, threshold, len(children)))
        children[child_idx] = x[values <= threshold]
        children.append(x[values > threshold])
    yield cell | {"cuts": splits}


def _axis_split_scores(x: np.ndarray, n_categorical: int) -> np.ndarray:
    """Score each axis for splitting. Binary and categorical axes get a bonus, as their wide gaps prune more cells."""
    numeric, codes = np.hsplit(x, [x.shape[1] - n_categorical])
    is_binary = (
        (numeric == numeric.min(axis=0)) | (numeric == numeric.max(axis=0))
    ).all(axis=0)
    mode_freq = np.array(
        [np.unique(column, return_counts=True)[1].max() for column in codes.T]
    ) / len(x)
    return np.append(
        numeric.var(axis=0) * np.where(is_binary, GAP_BONUS, 1),
        GAP_BONUS * mode_freq * (1 - mode_freq),
    )


def _build_bounding_boxes(points: DataFrame, n_levels: int) -> DataFrame:
    """Return the child bounding boxes of each internal cell, in the point schema with the lower corner as ``x``."""
    bounds = points.select(
        "cell", "ancestors", "n_numbers", F.posexplode("x").alias("axis", "low")
    )
    bounds = bounds.withColumn("high", F.col("low"))
    levels = []
    cell_cols = ["cell", "ancestors", "n_numbers"]
    bound_aggs = (F.min("low").alias("low"), F.max("high").alias("high"))
    for level in reversed(range(n_levels)):
        bounds = bounds.groupBy(*cell_cols, "axis").agg(*bound_aggs)
        bounds = materialize(bounds) if level else bounds
        boxes = bounds.groupBy(cell_cols).agg(
            F.sort_array(F.collect_list(F.struct("axis", "low", "high"))).alias("box")
        )
        levels.append(
            boxes.selectExpr(
                f"ancestors[{level}]", "n_numbers", "cell", "box.low", "box.high", "0D"
            )
        )
        bounds = bounds.withColumns(
            {
                "cell": F.col("ancestors")[level],
                "ancestors": F.slice("ancestors", 1, level),
            }
        )
    return materialize(
        reduce(DataFrame.union, levels).toDF(
            "cell", "n_numbers", "id", "x", "high", "label"
        )
    )


def _search_cell(k: int, meeting: Record) -> Iterator[Record]:
    """Yield the candidates within each query's radius: a leaf's nearest points or an internal cell's children."""
    queries = meeting["rows"]
    entries = meeting["parts"].sort_by("id")
    query_x, entry_x = (
        np.asarray_chkfinite(to_matrix(table["x"])) for table in (queries, entries)
    )
    n_numbers = entries["n_numbers"][0].as_py()
    is_leaf = not entries["high"][0].is_valid
    if is_leaf:
        indices, distances = nearest(query_x, entry_x, k, query_x.shape[1] - n_numbers)
    else:
        indices = np.tile(np.arange(len(entry_x)), (len(query_x), 1))
        boxes = zip(entry_x, to_matrix(entries["high"]), strict=True)
        distances = np.column_stack(
            [_distances_to_box(query_x, low, high, n_numbers) for low, high in boxes]
        )
    in_radius = distances <= queries["radius"].to_numpy()[:, None] + _TIE_MARGIN
    candidates = {
        name: entries[name].to_numpy()[indices[in_radius]] for name in ("id", "label")
    }
    row_id = queries["row_id"].to_numpy()[in_radius.nonzero()[0]]
    yield meeting | candidates | {
        "row_id": row_id,
        "is_point": is_leaf,
        "distance": distances[in_radius],
    }


def _distances_to_box(
    x: np.ndarray, low: np.ndarray, high: np.ndarray, n_numbers: int
) -> np.ndarray:
    squared_diffs = (x - x.clip(low, high)) ** 2
    code_axes = slice(n_numbers, None)
    # A code outside the box differs from every code in it. The lowest code, which may be -1, gives the lower bound.
    squared_diffs[:, code_axes] = (squared_diffs[:, code_axes] > 0) * (
        (x[:, code_axes] >= 0).astype(int) + (low[code_axes] >= 0)
    )
    return np.sqrt(squared_diffs.sum(axis=1))


def _update_query_state(
    active_queries: DataFrame,
    candidates: DataFrame,
    n_visits: int,
    k: int,
    epsilon: float,
) -> DataFrame:
    """Merge new candidates into each query's top ``k``, shrink its radius and prune the cells outside it."""
    candidates_by_query = candidates.groupBy(_QUERY).agg(
        F.expr(
            f"""collect_list(struct(round(distance, {TIE_PLACES}) AS rounded, id, distance, label))
            FILTER (WHERE is_point) AS points"""
        ),
        F.expr(
            "collect_list(struct(distance, id)) FILTER (WHERE NOT is_point) AS children"
        ),
    )
    unvisited = f"sort_array(concat(slice(cells, {n_visits + 1}, size(cells)), nvl(children, array())))"
    max_distance = F.col("radius") / (1 + epsilon) + _TIE_MARGIN
    return (
        active_queries.join(candidates_by_query.hint("merge"), _QUERY, "left")
        .withColumn(
            "found",
            F.expr(f"slice(sort_array(concat(found, nvl(points, array()))), 1, {k})"),
        )
        .withColumn("radius", F.expr(f"nvl(get(found, {k - 1}).distance, radius)"))
        .withColumn(
            "cells",
            F.filter(F.expr(unvisited), lambda cell: cell.distance <= max_distance),
        )
        .drop("points", "children")
    )
