"""Run iterative solvers for multiple keys together, sharing one Spark aggregation per iteration."""

from collections.abc import Callable, Generator, Iterable, Iterator, Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscout.operators.records import Record, map_partitions

CHUNK_SIZE = 1024

# A solver is a generator that yields requests, receives their aggregated sums via send(), and returns its solution.
type Solver[Q, T] = Generator[Q, np.ndarray, T]

# Add partial sums in partition order so floating-point rounding is deterministic across runs.
_VECTOR_SUM_SQL = f"""aggregate(sort_array(collect_list(struct(task, sums))).sums, array_repeat(0D, {CHUNK_SIZE}),
    (total, sums) -> zip_with(total, sums, (one, other) -> one + other)) AS sums"""


def run_solvers_in_lockstep[Q, T](
    solvers: Mapping[int, Solver[Q, T]],
    evaluate: Callable[[dict[int, Q]], Mapping[int, np.ndarray]],
) -> dict[int, T]:
    """Run the solvers in lockstep, batching their requests. Solvers that receive no response are dropped."""
    responses, solutions = dict.fromkeys(solvers), {}
    while responses:
        requests = {}
        for key, sums in responses.items():
            try:
                requests[key] = solvers[key].send(sums)
            except StopIteration as stop:
                solutions[key] = stop.value
        responses = evaluate(requests) if requests else {}
    return solutions


def sum_vectors_by_key(
    df: DataFrame, map_row: Callable[[Record], Iterable[tuple[int, np.ndarray]]]
) -> dict[int, np.ndarray]:
    """Sum the vectors from ``map_row`` by key, first within each partition and then in chunks across partitions."""

    def sum_partition(rows: Iterator[Record]) -> Iterator[Record]:
        totals = {}
        for key, vector in (pair for row in rows for pair in map_row(row)):
            totals[key] = totals.get(key, 0) + vector
        for key, total in totals.items():
            chunks = np.pad(total, (0, -len(total) % CHUNK_SIZE)).reshape(
                -1, CHUNK_SIZE
            )
            yield {
                "key": key,
                "length": len(total),
                "chunk": np.arange(len(chunks)),
                "sums": chunks,
            }

    partials = map_partitions(
        df, sum_partition, "key bigint, length bigint, chunk int, sums array<double>"
    )
    chunks = (
        partials.withColumn("task", F.spark_partition_id())
        .groupBy("key", "length", "chunk")
        .agg(F.expr(_VECTOR_SUM_SQL))
    )
    chunks = chunks.toArrow().sort_by([("key", "ascending"), ("chunk", "ascending")])
    sums = chunks["sums"].combine_chunks().flatten().to_numpy()
    lengths = chunks["length"].to_numpy()
    keys, offsets = np.unique(chunks["key"].to_numpy(), return_index=True)
    return {
        key: sums[offset * CHUNK_SIZE :][: lengths[offset]]
        for key, offset in zip(keys.tolist(), offsets)
    }
