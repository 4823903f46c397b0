"""Approximate maximum inner product search over balanced posting lists, based on SPANN (Chen et al., 2021).

Vectors are projected onto a unit sphere, where a larger inner product means a smaller distance (Bachrach et al., 2014).
Each is assigned to the posting list of its nearest centroid, and replicated to a few more if it is near a cluster
boundary. A query traverses the centroid graph and probes the lists within a ratio of the nearest centroid's distance.
That ratio is calibrated by measuring recall against brute-force search.

The lists are concatenated and split into equal-sized shards, so a skewed list spans several. A vector or query is
shuffled once to each shard that it has lists in, and a task keeps one shard in memory while streaming its queries.
"""

import json
import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabscout.llm.batches import lengths_to_offsets, concat_ranges, sliced_udf
from tabscout.llm.centroids import CentroidGraph
from tabscout.llm.joins import Lookup
from tabscout.operators.ordering import top_n_per_group
from tabscout.operators.records import records_to_dataframe
from tabscout.runtime import (
    to_matrix,
    create_local_dataframe,
    materialize,
    ship_package,
)

logger = logging.getLogger(__name__)

SHARD_POSTINGS = 1 << 16
SAMPLE_PER_LIST = 32
# Centroids are fitted on the driver, so the sample is capped at this many values (64 MB).
MAX_SAMPLE_NUMBERS = 1 << 24
CALIBRATION_QUERIES = 128

_PRODUCTS_PER_STEP = 1 << 20
_QUERIES_PER_STEP = 1024
_FOUND = "query_id bigint, vec_id bigint, score double"
_LISTS = "list bigint, n_postings bigint, centroid array<float>, edges array<bigint>"
_SETTINGS = (
    "width int, radius double, shard_size bigint, max_replicas int, max_neighbours int"
)


class UnitSphereProjection(NamedTuple):
    """Maps vectors with dimension up to ``width`` and norm up to ``radius`` to unit vectors with an extra dimension."""

    width: int
    radius: float

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        vectors = (
            vectors.combine_chunks()
            if isinstance(vectors, pa.ChunkedArray)
            else vectors
        )
        x = np.zeros((len(vectors), self.width))
        x[np.arange(self.width) < vectors.value_lengths().to_numpy()[:, None]] = (
            vectors.flatten().to_numpy()
        )
        return x

    def lifted(self, x: np.ndarray) -> np.ndarray:
        x = x / self.radius
        return np.column_stack(
            [x, np.sqrt((1 - (x**2).sum(axis=1)).clip(min=0))]
        ).astype(np.float32)

    def directions(self, queries: np.ndarray) -> np.ndarray:
        x = queries / np.abs(queries).max(axis=1, keepdims=True).clip(min=1e-300)
        return np.pad(
            x / np.linalg.norm(x, axis=1, keepdims=True).clip(min=1), [(0, 0), (0, 1)]
        ).astype(np.float32)


class Calibration(NamedTuple):
    """A distance ``ratio`` and the ``recall`` it achieved on a sample of the queries."""

    ratio: float
    recall: float


@dataclass(frozen=True)
class IndexLayout:
    """Routing metadata. List ``i`` spans postings ``offsets[i]`` to ``offsets[i + 1]``, ``shard_size`` per shard."""

    sphere: UnitSphereProjection
    graph: CentroidGraph
    offsets: np.ndarray
    shard_size: int
    max_replicas: int

    def visits(
        self, queries: np.ndarray, ratio: float, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted (query, posting list) pairs to probe.

        A query whose lists might contain fewer than ``k`` other vectors also probes the next nearest lists.
        """
        directions = self.sphere.directions(queries)
        sizes = np.diff(self.offsets)
        query_idx, list_ids = self.graph.search(directions, ratio)
        pairs = [query_idx * len(sizes) + list_ids]
        min_postings = self.max_replicas * (k + 1)
        for underfilled_idx in np.flatnonzero(
            np.bincount(query_idx, sizes[list_ids]) < min_postings
        ):
            order = self.graph.in_order(directions[underfilled_idx])
            pairs.append(
                underfilled_idx * len(sizes)
                + order[: np.searchsorted(sizes[order].cumsum(), min_postings) + 1]
            )
        query_idx, list_ids = np.divmod(np.unique(np.concatenate(pairs)), len(sizes))
        return query_idx[sizes[list_ids] > 0], list_ids[sizes[list_ids] > 0]

    def routed(self, queries: pa.RecordBatch, ratio: float, k: int) -> pa.RecordBatch:
        """Return one row per query and ``shard``, with the ``lists`` to probe in that shard."""
        query_idx, list_ids = self.visits(
            self.sphere.matrix(queries["vector"]), ratio, k
        )
        first_shard = self.offsets[list_ids] // self.shard_size
        shard_counts = (
            (self.offsets[list_ids + 1] - 1) // self.shard_size - first_shard + 1
        )
        query_idx = query_idx.repeat(shard_counts)
        list_ids = list_ids.repeat(shard_counts)
        shard_ids = concat_ranges(first_shard, shard_counts)
        starts = np.flatnonzero(
            np.diff(query_idx, prepend=-1) | np.diff(shard_ids, prepend=-1)
        )
        list_ids = pa.ListArray.from_arrays(
            np.append(starts, len(list_ids)), list_ids.astype(np.int32)
        )
        return (
            queries.take(query_idx[starts])
            .append_column("lists", list_ids)
            .append_column("shard", pa.array(shard_ids[starts]))
        )


@dataclass(frozen=True)
class VectorIndex:
    """An inverted index of vectors.

    ``postings`` stores each ``id`` and ``vector`` with its posting ``lists``. ``directory`` is None for an empty index.
    """

    postings: DataFrame
    directory: IndexLayout | None
    max_neighbours: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        max_neighbours: int = 20,
        max_replicas: int = 3,
        boundary_ratio: float = 1.05,
        seed: int = 0,
    ) -> Self:
        """Index all rows with an integer ``vec_id`` and an array ``embedding`` into about sqrt(n) posting lists.

        Only centroid fitting uses a sample: ``SAMPLE_PER_LIST`` rows per list, capped by ``MAX_SAMPLE_NUMBERS``.
        Duplicate vectors keep only their ``max_neighbours + 1`` smallest ids, since no search can return the others.

        A row is skipped if its id is null or its vector is null, zero, or has a null or non-finite component.
        Shorter vectors are treated as zero-padded. Duplicate rows count once, whereas different vectors with the same
        id are separate candidates. Other columns are ignored, and empty input gives an index that returns no results.
        """
        spark = vectors.sparkSession
        ship_package(spark)
        valid_df = _drop_excess_duplicates(
            _select_valid_vectors(vectors), max_neighbours + 1
        )
        n_rows, width, radius = valid_df.agg(
            F.count("*"), F.max(F.size("vector")), F.max("length")
        ).first()
        if not n_rows:
            return cls(valid_df, None, max_neighbours)
        projection = UnitSphereProjection(width, radius)
        n_lists = max(
            1,
            min(
                math.isqrt(n_rows), MAX_SAMPLE_NUMBERS // (2 * SAMPLE_PER_LIST * width)
            ),
        )
        sample_df = valid_df.select(
            "vector", F.xxhash64("id", "vector", F.lit(seed)).alias("draw")
        )
        sample_df = sample_df.filter(
            F.pmod("draw", F.lit(n_rows)) < SAMPLE_PER_LIST * n_lists
        )
        sample = (
            sample_df.limit(2 * SAMPLE_PER_LIST * n_lists).toArrow().sort_by("draw")
            or valid_df.limit(1).toArrow()
        )
        graph = CentroidGraph.fit(
            projection.lifted(projection.matrix(sample["vector"])), n_lists, seed
        )

        def assign_lists(batch: pa.Array) -> pa.Array:
            row_idx, list_ids = graph.assign(
                projection.lifted(projection.matrix(batch)),
                max_replicas,
                boundary_ratio,
            )
            return pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(row_idx)), list_ids.astype(np.int32)
            )

        assign_lists_udf = sliced_udf(assign_lists, pa.list_(pa.int32()))
        postings_df = materialize(
            valid_df.select("id", "vector", assign_lists_udf("vector").alias("lists"))
        )
        sizes = dict(
            postings_df.select(F.explode("lists").alias("list"))
            .groupBy("list")
            .count()
            .collect()
        )
        offsets = lengths_to_offsets(
            [sizes.get(list_id, 0) for list_id in range(len(graph.centroids))]
        )
        shard_size = min(
            SHARD_POSTINGS,
            math.ceil(offsets[-1] / spark.sparkContext.defaultParallelism),
        )
        return cls(
            postings_df,
            IndexLayout(projection, graph, offsets, shard_size, max_replicas),
            max_neighbours,
        )

    def save(self, folder: str) -> None:
        """Write the index as Parquet to a new folder, so that other applications can search it without rebuilding it.

        The settings are written last, so an interrupted save can't be loaded.
        """
        spark = self.postings.sparkSession
        layout = self.directory
        self.postings.write.parquet(f"{folder}/postings")
        settings = (None,) * 4
        if layout:
            graph = layout.graph
            sizes = np.diff(layout.offsets)
            list_metadata = {"list": np.arange(len(sizes)), "n_postings": sizes}
            list_metadata |= {"centroid": graph.centroids, "edges": graph.edges}
            records_to_dataframe(spark, [list_metadata], _LISTS).write.parquet(
                f"{folder}/lists"
            )
            settings = (*layout.sphere, layout.shard_size, layout.max_replicas)
        create_local_dataframe(
            spark, [(*settings, self.max_neighbours)], _SETTINGS
        ).write.parquet(f"{folder}/settings")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a saved index. Only the layout, which has one row per posting list, is collected to the driver."""
        width, radius, shard_size, max_replicas, max_neighbours = spark.read.parquet(
            f"{folder}/settings"
        ).first()
        postings_df = spark.read.parquet(f"{folder}/postings")
        if width is None:
            return cls(postings_df, None, max_neighbours)
        ship_package(spark)
        list_metadata = spark.read.parquet(f"{folder}/lists").toArrow().sort_by("list")
        graph = CentroidGraph(
            to_matrix(list_metadata["centroid"]), to_matrix(list_metadata["edges"])
        )
        offsets = lengths_to_offsets(list_metadata["n_postings"].to_numpy())
        return cls(
            postings_df,
            IndexLayout(
                UnitSphereProjection(width, radius),
                graph,
                offsets,
                shard_size,
                max_replicas,
            ),
            max_neighbours,
        )

    def search(
        self, queries: DataFrame, recall: float = 0.97, ratio: float | None = None
    ) -> DataFrame:
        """Return each query's approximate nearest neighbours as ``query_id, rank, vec_id, score``.

        Queries have the same schema as the indexed input. Each gets up to ``max_neighbours`` results, excluding its own
        id. Scores are exact inner products, with ties broken by the smaller id. Queries with the same id share one
        ranking. If no distance ``ratio`` is given, ``calibrate`` selects one for the target ``recall``.
        """
        spark = queries.sparkSession
        layout = self.directory
        k = self.max_neighbours
        if layout is None:
            return _rank_top_k(create_local_dataframe(spark, [], _FOUND), k)
        ratio = ratio or self.calibrate(queries, recall).ratio

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _QUERIES_PER_STEP):
                    yield layout.routed(
                        batch[start : start + _QUERIES_PER_STEP], ratio, k
                    )

        postings_df = self._sharded()
        probes_df = self._fitted(queries).select("id", "vector")
        probes_df = probes_df.mapInArrow(
            route_queries, f"{probes_df.schema.toDDL()}, lists array<int>, shard bigint"
        )
        combined_df = postings_df.withColumn("is_query", F.lit(False)).unionByName(
            probes_df.withColumn("is_query", F.lit(True))
        )
        n_shards = math.ceil(layout.offsets[-1] / layout.shard_size)
        combined_df = combined_df.repartitionById(
            n_shards, F.col("shard").cast("int")
        ).sortWithinPartitions("shard", "is_query")
        return _rank_top_k(
            combined_df.mapInArrow(
                lambda batches: _search_shards(batches, layout.sphere, k), _FOUND
            ),
            k,
        )

    def calibrate(self, queries: DataFrame, recall: float = 0.97) -> Calibration:
        """Increase the distance ratio until it reaches the target ``recall``.

        Ground truth comes from a brute-force search for up to ``CALIBRATION_QUERIES`` sampled queries.
        """
        layout, k = self.directory, self.max_neighbours
        sample_table = (
            layout
            and self._fitted(queries)
            .orderBy(F.xxhash64("id"))
            .limit(CALIBRATION_QUERIES)
            .toArrow()
        )
        if not sample_table:
            return Calibration(1.0, 1.0)
        sample = _VectorBatch.of(sample_table, layout.sphere)

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                candidates = _VectorBatch.of(batch, layout.sphere)
                query_idx, candidate_idx, scores = _find_top_k(
                    sample,
                    candidates,
                    [(np.arange(len(sample.ids)), candidates.distinct())],
                    k,
                )
                matches = {
                    "query": query_idx,
                    "vec_id": candidates.ids[candidate_idx],
                    "score": scores,
                }
                yield pa.record_batch(
                    matches | {"lists": batch["lists"].take(candidate_idx)}
                )

        matches = self.postings.mapInArrow(
            search_brute_force,
            "query bigint, vec_id bigint, score double, lists array<int>",
        )
        ground_truth = top_n_per_group(
            matches, ["query"], [F.desc("score"), "vec_id"], k
        ).collect()
        ratio = 1.01
        while True:
            is_probed = np.zeros((len(sample.ids), len(layout.offsets)), bool)
            is_probed[layout.visits(sample.x, ratio, k)] = True
            measured_recall = np.mean(
                [is_probed[row.query, row.lists].any() for row in ground_truth] or [1.0]
            )
            if measured_recall >= min(recall, 1):
                logger.info(
                    "A distance ratio of %.3f finds %.3f of the true neighbours.",
                    ratio,
                    measured_recall,
                )
                return Calibration(ratio, float(measured_recall))
            ratio = 1 + (ratio - 1) * (2 if measured_recall < recall / 2 else 1.15)

    def _fitted(self, queries: DataFrame) -> DataFrame:
        """Return the valid queries, truncated to the dimension of the index."""
        return _select_valid_vectors(queries).withColumn(
            "vector", F.slice("vector", 1, self.directory.sphere.width)
        )

    def _sharded(self) -> DataFrame:
        """Return one row per vector and ``shard``, with the vector's posting ``lists`` in that shard."""
        offsets = F.from_json(
            F.lit(json.dumps(self.directory.offsets.tolist())), "array<bigint>"
        )
        row_hash = F.xxhash64("id", F.col("vector")[0])
        positions = F.transform(
            "lists",
            lambda list_id: offsets[list_id]
            + F.pmod(row_hash, offsets[list_id + 1] - offsets[list_id]),
        )
        shards = F.transform(
            positions, lambda position: F.floor(position / self.directory.shard_size)
        )
        exploded_df = self.postings.withColumn("shards", shards).withColumn(
            "shard", F.explode(F.array_distinct("shards"))
        )
        shard_lists = F.filter(
            "lists", lambda _, i: F.col("shards")[i] == F.col("shard")
        )
        return exploded_df.select("id", "vector", shard_lists.alias("lists"), "shard")


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Select the ``id``, ``vector`` and L2 norm (``length``) of the valid rows.

    Components are scaled before squaring to avoid overflow and underflow.
    """
    vector = F.col("embedding")
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector)).cast("double")
    df = vectors.select(
        F.col("vec_id").cast("bigint").alias("id"),
        vector.alias("vector"),
        max_abs.alias("largest"),
    )
    has_no_nulls = F.array_contains(
        F.col("vector").cast("array<double>"), math.inf
    ).isNotNull()
    df = df.filter(
        F.col("id").isNotNull()
        & (F.col("largest") > 0)
        & (F.col("largest") < math.inf)
        & has_no_nulls
    )
    norm_expr = "largest * sqrt(aggregate(vector, 0D, (total, x) -> total + x / largest * (x / largest)))"
    return df.selectExpr("id", "vector", f"{norm_expr} AS length")


def _drop_excess_duplicates(rows: DataFrame, max_ids_per_vector: int) -> DataFrame:
    key_cols = ["hash", "check"]
    rows = rows.withColumns({"hash": F.xxhash64("vector"), "check": F.hash("vector")})
    ranked_df = rows.select(*key_cols, "id").withColumn(
        "rank", F.dense_rank().over(Window.partitionBy(key_cols).orderBy("id"))
    )
    cutoff_df = (
        ranked_df.filter(F.col("rank") == max_ids_per_vector)
        .groupBy(key_cols)
        .agg(F.max("id").alias("last_id"))
    )
    cutoff_lookup = Lookup(cutoff_df, key_cols)
    return (
        rows
        if cutoff_lookup.is_empty
        else cutoff_lookup.attach(rows, "id", "left").filter(
            "id <= coalesce(last_id, id)"
        )
    )


def _rank_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    top_k_df = top_n_per_group(
        matches_df.repartition("query_id").distinct(),
        ["query_id"],
        [F.desc("score"), "vec_id"],
        k,
        "rank",
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


class _VectorBatch(NamedTuple):
    ids: np.ndarray
    x: np.ndarray

    @classmethod
    def of(
        cls, rows: pa.RecordBatch | pa.Table, projection: UnitSphereProjection
    ) -> Self:
        return cls(rows["id"].to_numpy(), projection.matrix(rows["vector"]))

    def distinct(self) -> np.ndarray:
        """Return the index of the first occurrence of each distinct row."""
        if len(np.unique(self.ids)) == len(self.ids):
            return np.arange(len(self.ids))
        return np.unique(
            np.column_stack([self.ids, self.x.view(np.int64)]),
            axis=0,
            return_index=True,
        )[1]


def _search_shards(
    batches: Iterator[pa.RecordBatch], projection: UnitSphereProjection, k: int
) -> Iterator[pa.RecordBatch]:
    """Search the shards of one partition, which must be sorted so that each shard's vectors precede its queries."""

    def split_batches_by_key() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            group_keys = 2 * batch["shard"].to_numpy() + batch["is_query"].to_numpy(
                zero_copy_only=False
            )
            for start, end in pairwise(
                [*np.flatnonzero(np.diff(group_keys, prepend=-1)), len(group_keys)]
            ):
                yield group_keys[start], batch[start:end]

    current_shard = None
    for group_key, group in groupby(split_batches_by_key(), itemgetter(0)):
        if group_key % 2 == 0:
            rows = pa.concat_batches([batch for _, batch in group])
            rows = rows.take(_VectorBatch.of(rows, projection).distinct())
            current_shard, candidates, posting_lists = (
                group_key // 2,
                _VectorBatch.of(rows, projection),
                _group_by_inverted_list(rows),
            )
        elif group_key // 2 == current_shard:
            for _, batch in group:
                queries = _VectorBatch.of(batch, projection)
                probes = (
                    (query_rows, posting_lists[list_id])
                    for list_id, query_rows in _group_by_inverted_list(batch).items()
                    if list_id in posting_lists
                )
                query_idx, candidate_idx, scores = _find_top_k(
                    queries, candidates, probes, k
                )
                yield pa.record_batch(
                    {
                        "query_id": queries.ids[query_idx],
                        "vec_id": candidates.ids[candidate_idx],
                        "score": scores,
                    }
                )


def _group_by_inverted_list(rows: pa.RecordBatch) -> dict[int, np.ndarray]:
    list_ids = rows["lists"].flatten().to_numpy()
    row_idx = rows["lists"].value_parent_indices().to_numpy()
    order = np.argsort(list_ids, kind="stable")
    unique_list_ids, starts = np.unique(list_ids[order], return_index=True)
    return dict(zip(unique_list_ids.tolist(), np.split(row_idx[order], starts[1:])))


def _find_top_k(
    queries: _VectorBatch,
    candidates: _VectorBatch,
    probes: Iterable[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, candidate indices and scores of each query's top ``k`` probed candidates.

    Matrix multiplication produces a shortlist. Its rounding error depends on row position, so the shortlist is selected
    with a tolerance and then rescored.
    """
    tolerance = 1e-12 * np.abs(queries.x).sum(axis=1) * np.abs(candidates.x).max()
    thresholds = np.full(len(queries.ids), -np.finfo(float).max)
    shortlist, n_buffered = [(np.empty(0, int), np.empty(0, int), np.empty(0))], 0

    def rerank_shortlist() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query_idx, candidate_idx, approx_scores = map(np.concatenate, zip(*shortlist))
        pairs = np.unique(
            (query_idx * len(candidates.ids) + candidate_idx)[
                approx_scores >= thresholds[query_idx]
            ]
        )
        query_idx, candidate_idx = np.divmod(pairs, len(candidates.ids))
        chunks = np.array_split(
            np.arange(len(pairs)), 1 + len(pairs) * candidates.x.shape[1] // (1 << 16)
        )
        scores = (
            np.concatenate(
                [
                    (
                        queries.x[query_idx[chunk]] * candidates.x[candidate_idx[chunk]]
                    ).sum(axis=1)
                    for chunk in chunks
                ]
            )
            + 0.0
        )
        order = np.lexsort((candidates.ids[candidate_idx], -scores, query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        return query_idx[top_k], candidate_idx[top_k], scores[top_k]

    for query_rows, candidate_rows in probes:
        for query_chunk in np.array_split(
            query_rows,
            math.ceil(len(query_rows) * len(candidate_rows) / _PRODUCTS_PER_STEP),
        ):
            approx_scores = queries.x[query_chunk] @ candidates.x[candidate_rows].T
            approx_scores[
                queries.ids[query_chunk, None] == candidates.ids[candidate_rows]
            ] = -np.inf
            if len(candidate_rows) >= k:
                thresholds[query_chunk] = np.fmax(
                    thresholds[query_chunk],
                    np.partition(approx_scores, -k, axis=1)[:, -k]
                    - tolerance[query_chunk],
                )
            query_idx, candidate_idx = np.nonzero(
                approx_scores >= thresholds[query_chunk, None]
            )
            shortlist.append(
                (
                    query_chunk[query_idx],
                    candidate_rows[candidate_idx],
                    approx_scores[query_idx, candidate_idx],
                )
            )
            n_buffered += len(query_idx)
            if n_buffered > _PRODUCTS_PER_STEP:
                shortlist, n_buffered = [rerank_shortlist()], 0
    return rerank_shortlist()
