"""Training sets stored in one table, keyed by ``set_id``, so that a single plan fits a learner on all of them.

A set is a table's training rows, or one fold of a dataset in a corpus. Its ``x`` is *encoded*: the numeric features,
then the category index of each categorical column, or -1 for an unseen category. Learners treat the indices as one-hot
features without storing the zeros. They pack the rows into *blocks* of bounded size, each stored as one table row.
"""

import math
import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, batched
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import AccumulatorParam
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscout.learners.arrays import QUANTIZATION_SCALE
from tabscout.operators.records import Record, map_groups, records
from tabscout.operators.skew import ROW_BYTES, broadcast_or_salted_join
from tabscout.runtime import (
    to_matrix,
    format_failure_reason,
    create_local_dataframe,
    materialize,
    ship_package,
    get_parallelism,
)
from tabscout.settings import SEED

BLOCK_ROWS = 2**15
BLOCK_CELLS = 2**23
BLOCKS_PER_TASK = 16
# Cap the task count, because every task sends its partial sums on every pass.
TASKS_PER_CORE = 8
# Maximum number of multi-block sets trained in the same passes. The driver holds their in-progress models.
SETS_PER_PASS = 24
SCORED = "set_id bigint, row_id bigint, scores array<double>"

_ROW_COLUMNS = {
    "row_id": "bigint",
    "group": "bigint",
    "x": "double",
    "y": "double",
    "weight": "double",
}


class SetMetadata(NamedTuple):
    """A set's size and layout. ``n_classes`` is 0 for regression and ranking; ``categories`` holds column cardinalities."""

    n_rows: int
    n_classes: int
    n_numbers: int
    categories: Sequence[int] = ()
    seed: int = SEED

    @property
    def n_columns(self) -> int:
        return self.n_numbers + len(self.categories)

    @property
    def n_features(self) -> int:
        return self.n_numbers + sum(self.categories)


@dataclass(frozen=True)
class TrainingSets:
    """Training ``rows`` with columns ``set_id, row_id, x, y``. Sets without an entry in ``facts`` are ignored.

    ``y`` is a class index or a numeric target. With a ``group`` column, it is a relevance grade within each group.
    """

    rows: DataFrame
    facts: Mapping[int, SetMetadata]

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    def only(self, set_ids: Iterable[int]) -> Self:
        return replace(self, facts={set_id: self.facts[set_id] for set_id in set_ids})

    def beside(self, ddl: str, values: Mapping[int, tuple]) -> DataFrame:
        """Broadcast-join per-set ``values`` onto the rows as extra columns, dropping sets that have no entry."""
        lookup_df = create_local_dataframe(
            self.spark,
            [(set_id, *fields) for set_id, fields in values.items()],
            f"set_id bigint, {ddl}",
        )
        return self.rows.join(F.broadcast(lookup_df), "set_id")

    def weighted(self, balanced: bool) -> Self:
        """Add a ``weight`` column: 1 or, if ``balanced``, a value that gives all classes in a set equal total weight."""
        if not balanced:
            return replace(self, rows=self.rows.withColumn("weight", F.lit(1.0)))
        rows = self.beside(
            "share double",
            {
                set_id: (meta.n_rows / meta.n_classes,)
                for set_id, meta in self.facts.items()
            },
        )
        weight = (
            F.rint(F.max("share") / F.count("*") * QUANTIZATION_SCALE)
            / QUANTIZATION_SCALE
        )
        class_weights = rows.groupBy("set_id", "y").agg(
            F.greatest(weight, F.lit(1 / QUANTIZATION_SCALE)).alias("weight")
        )
        n_bytes = ROW_BYTES * sum(meta.n_classes for meta in self.facts.values())
        return replace(
            self,
            rows=broadcast_or_salted_join(
                self.rows, class_weights, ["set_id", "y"], n_bytes
            ),
        )

    def in_blocks(
        self, cells_per_row: Callable[[SetMetadata], int]
    ) -> Iterator["Blocks"]:
        """Yield all single-block sets together, then the multi-block sets in batches.

        ``cells_per_row`` returns the number of values that the learner processes per row.
        """
        block_counts = {
            set_id: math.ceil(
                meta.n_rows
                / max(1, min(BLOCK_ROWS, BLOCK_CELLS // cells_per_row(meta)))
            )
            for set_id, meta in sorted(
                self.facts.items(),
                key=lambda entry: -entry[1].n_rows * cells_per_row(entry[1]),
            )
        }
        if single_block_sets := {
            set_id: count for set_id, count in block_counts.items() if count == 1
        }:
            # These fits vary widely in cost, so use more tasks than usual and schedule the longest first.
            yield self._packed(single_block_sets, 4 * get_parallelism(self.spark))
        for batch in batched(
            (entry for entry in block_counts.items() if entry[1] > 1), SETS_PER_PASS
        ):
            yield self._packed(dict(batch), self.spark.sparkContext.defaultParallelism)

    def _packed(self, block_counts: dict[int, int], min_tasks: int) -> "Blocks":
        block_ranges = zip(
            accumulate(block_counts.values(), initial=0), block_counts.values()
        )
        rows = self.beside(
            "first_block bigint, n_blocks bigint", dict(zip(block_counts, block_ranges))
        )
        return Blocks.pack(
            rows,
            self.only(block_counts).facts,
            sum(block_counts.values()),
            max(block_counts.values()),
            min_tasks,
        )


@dataclass(frozen=True)
class Blocks:
    """A materialized ``table`` with one row per ``block``: up to ``total`` blocks overall and up to ``most`` per key.

    A block stores per-row columns as arrays sorted by id, and columns that are constant within it as single values.
    """

    table: DataFrame
    facts: Mapping[int, SetMetadata]
    total: int
    most: int
    n_tasks: int

    @classmethod
    def pack(
        cls,
        rows: DataFrame,
        facts: Mapping[int, SetMetadata],
        total: int,
        max_blocks_per_key: int,
        min_tasks: int,
    ) -> Self:
        """Hash-partition rows by id, or by group if present, into ``n_blocks`` blocks starting at ``first_block``.

        When keys span several blocks, each task gets contiguous blocks so that it sends partial sums for few keys.
        """
        ship_package(rows.sparkSession)
        max_tasks = TASKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
        n_tasks = min(total, max(min_tasks, min(max_tasks, total // BLOCKS_PER_TASK)))
        sort_keys = ["group", "row_id"] if "group" in rows.columns else ["row_id"]
        rows = rows.withColumn(
            "block",
            F.col("first_block") + F.pmod(F.xxhash64(sort_keys[0]), F.col("n_blocks")),
        )
        task_expr = (
            f"block % {total} * {n_tasks} div {total}"
            if max_blocks_per_key > 1
            else f"block % {n_tasks}"
        )
        rows = rows.withColumn("task", F.expr(task_expr).cast("int"))
        dtypes = dict(rows.dtypes) | {
            name: f"array<{dtype}>" for name, dtype in _ROW_COLUMNS.items()
        }

        def pack_block(block: pa.Table) -> Iterator[Record]:
            yield pack_rows(block.sort_by([(name, "ascending") for name in sort_keys]))

        groups = rows.repartitionById(n_tasks, "task").groupBy("task", "block")
        table = map_groups(
            groups,
            pack_block,
            ", ".join(f"`{name}` {dtypes[name]}" for name in rows.columns),
        )
        return cls(materialize(table), facts, total, max_blocks_per_key, n_tasks)


def pack_rows(rows: pa.Table) -> Record:
    arrays = {
        name: rows[name].to_numpy()
        for name in (_ROW_COLUMNS.keys() - {"x"}) & set(rows.column_names)
    }
    return next(records(rows)) | arrays | {"x": to_matrix(rows["x"]).ravel()}


def get_feature_matrix(block: Record) -> np.ndarray:
    """Return a block's ``x`` as a matrix. Non-finite values are rejected because they can make solvers hang."""
    return np.asarray_chkfinite(block["x"]).reshape(len(block["y"]), -1)


class TaskTracker:
    """Tracks task time and errors per set, so that one failing set can't abort the others."""

    def __init__(self, spark: SparkSession, limit: float | None = None):
        self.limit = math.inf if limit is None else limit
        self._entries = spark.sparkContext.accumulator({}, _TrackerAccumulatorParam())

    def charged[T](
        self, kernel: Callable[[Record], Iterable[T]]
    ) -> Callable[[Record], list[T]]:
        """Wrap ``kernel`` to record its elapsed time and any error under the input record's ``set_id``."""

        def run(record: Record) -> list[T]:
            start_time = time.perf_counter()
            results = []
            reason = None
            try:
                results = list(kernel(record))
            except Exception as error:
                reason = format_failure_reason(error)
            self.book(record["set_id"], time.perf_counter() - start_time, reason)
            return results

        return run

    def timer(self, n_sets: int = 1) -> Callable[[], None]:
        """Return a function that raises ``TimeoutError`` once the time limit for ``n_sets`` fits is exceeded."""
        deadline = time.monotonic() + self.limit * n_sets

        def check_deadline() -> None:
            if time.monotonic() > deadline:
                raise TimeoutError("timeout")

        return check_deadline

    def book(self, set_id: int, seconds: float, reason: str | None = None) -> None:
        self._entries.add({set_id: (seconds, reason)})

    def fail(self, set_ids: Iterable[int], error: Exception) -> None:
        self._entries.add(dict.fromkeys(set_ids, (0.0, format_failure_reason(error))))

    def seconds(self, set_id: int) -> float:
        return self._entries.value.get(set_id, (0.0,))[0]

    @property
    def errors(self) -> dict[int, str]:
        return {
            set_id: reason
            for set_id, (_, reason) in self._entries.value.items()
            if reason
        }


class _TrackerAccumulatorParam(AccumulatorParam):
    def zero(self, value: dict) -> dict:
        return {}

    def addInPlace(self, value1: dict, value2: dict) -> dict:
        for set_id, (seconds, reason) in value2.items():
            prev_seconds, prev_reason = value1.get(set_id, (0.0, None))
            value1[set_id] = prev_seconds + seconds, prev_reason or reason
        return value1
