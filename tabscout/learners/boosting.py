"""Histogram-based second-order gradient boosting for regression, binary and multiclass classification, and ranking.

MLlib's gradient boosting supports neither multiclass classification nor ranking. Here, each pass over the data adds
one level to the trees of all training sets and classes. Executors cache the blocks with their gradients, which are
computed once per round. Tasks build a histogram for the smaller child of each split, and the sibling's is derived by
subtracting it from the parent's. Levels with very large histograms are shuffled by node instead, and only their best
splits are collected.

Training makes hundreds of short passes, so they run on a cached RDD to avoid query planning overhead. Every pass
rereads its blocks, so they use compact dtypes, and a column that is constant within every query group is stored and
aggregated once per group. When there are many sets, they are divided into a few concurrent *block groups*, so that
executors can build histograms for one while the driver selects splits for another.

Sums are exact, so models don't depend on task completion order. A single-block set needs no aggregation across tasks
and runs the same steps locally within one task. A task's small sets are trained together in batches. Models that are
fitted only for evaluation also score their rows in that task and aren't persisted.
"""

import math
import pickle
import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import cache, cached_property, partial
from itertools import chain, groupby, pairwise, starmap
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tabscout.learners import objectives, trees
from tabscout.learners.arrays import (
    QUANTIZATION_SCALE,
    KeyRuns,
    hash_ids,
    narrowed,
    quantize,
    softmax,
    aggregate_by_key,
    uniform,
)
from tabscout.learners.cuts import block_bins, find_bins
from tabscout.learners.leaf_masks import LeafMasks
from tabscout.learners.sets import (
    SCORED,
    Blocks,
    SetMetadata,
    TaskTracker,
    get_feature_matrix,
)
from tabscout.learners.slots import BinLayout
from tabscout.learners.sorted_cells import SortedCells
from tabscout.operators.records import (
    Record,
    records_to_dataframe,
    map_groups,
    map_records,
    records,
)
from tabscout.runtime import (
    to_matrix,
    run_concurrently,
    create_local_dataframe,
    resolve_hadoop_path,
    materialize,
    promptly,
    settle_worker,
)

LEAF_PENALTY = 1.0
MIN_GAIN = 1e-6
# Rounds between re-caching the blocks with updated margins. Each round caches only the fields its levels read.
ROUNDS_PER_UPDATE = 5
# Rounds between checkpoints of the cached blocks. This bounds the recomputation after an executor is lost.
ROUNDS_PER_CHECKPOINT = 25
# Maximum number of histogram cells for a level to be aggregated on the driver, regardless of row count.
LEVEL_CELLS = 2**20
# Each task pre-aggregates its blocks. Above this many tasks, the partial sums are first reduced on the executors.
FEW_BLOCKS = 32
LANES = 3
MIN_SETS_PER_LANE = 4
# With at least this many rows per node, scanning whole columns is faster than looking up each row's split.
ROWS_PER_SCAN = 2**10
# A set is small if it has at most SMALL_ROWS rows and half of BATCH_CELLS cells. A batch is full once it reaches
# BATCH_CELLS cells or BATCH_LEAVES leaves per round.
SMALL_ROWS = 2**10
BATCH_CELLS = 2**15
BATCH_LEAVES = 2**12
# With at least this many rows, building a model's ``LeafMasks`` is cheaper than traversing its trees.
MIN_MASKED_ROWS = 2**9
MODELS = f"{trees.SHARDS}, cuts array<array<double>>"

_BINNED = "block bigint, state binary"
# Blocks are already pickled, so a serialized storage level would add an extra copy to every pass.
_CACHED = StorageLevel.MEMORY_AND_DISK_DESER
_SUMS = ("n_rows", "gradient", "hessian")
_STEPS = np.array([1, QUANTIZATION_SCALE, QUANTIZATION_SCALE])[:, None, None]


class BoostingParams(NamedTuple):
    """Boosting hyperparameters. Each round fits one tree per output to the gradients, sampling rows and features."""

    rounds: int
    depth: int
    rate: float
    row_share: float = 1.0
    feature_share: float = 1.0
    min_weight: float = 1e-3
    min_rows: int = 1
    edge_cuts: bool = True


def row_cells(facts: SetMetadata) -> int:
    return facts.n_columns * _num_outputs(facts)


def fit(blocks: Blocks, ledger: TaskTracker, **params: float) -> DataFrame:
    """Fit one model per training set and return them as a DataFrame with the ``MODELS`` schema."""
    settings = BoostingParams(**params)
    facts = blocks.facts
    is_ranking = "group" in blocks.table.columns

    def build_booster(row: Record) -> _Booster:
        return _Booster.of(row, facts[row["set_id"]], settings, is_ranking)

    if blocks.most > 1:
        spark = blocks.table.sparkSession
        add_booster = ledger.charged(
            lambda row: [row | {"booster": build_booster(row)}]
        )
        bins = find_bins(blocks, "set_id").toArrow().sort_by("least_block")
        set_records = [record for row in records(bins) for record in add_booster(row)]
        fit_group = partial(
            _fit_across_blocks, settings, ledger, ledger.timer(len(set_records))
        )
        models = run_concurrently(
            spark,
            [
                partial(fit_group, *group)
                for group in _build_block_groups(blocks, set_records, ledger)
            ],
        )
        return materialize(
            records_to_dataframe(spark, chain.from_iterable(models), MODELS)
        )

    fit_batch = partial(_fit_single_blocks, facts, settings, ledger)
    return materialize(
        map_groups(
            _group_by_batch(blocks, blocks.table, settings.depth), fit_batch, MODELS
        )
    )


def fit_and_score(
    blocks: Blocks,
    ledger: TaskTracker,
    rows: DataFrame,
    scoring: TaskTracker,
    **params: float,
) -> DataFrame:
    """Fit single-block sets as ``fit`` does, and score ``rows`` in the same task.

    A small set's model is much larger than its rows, so shuffling the rows is cheaper than persisting the model.
    """
    settings = BoostingParams(**params)
    fit_batch = partial(_fit_single_blocks, blocks.facts, settings, ledger)

    @scoring.charged
    def score_rows(model: Record) -> Iterator[Record]:
        scores = np.asarray_chkfinite(score(model, to_matrix(model["rows"]["x"])))
        yield {
            "set_id": model["set_id"],
            "row_id": model["rows"]["asking"].to_numpy(),
            "scores": scores,
        }

    def score_batch(batch: pa.Table) -> Iterator[Record]:
        eval_rows = batch.select(["set_id", "asking", "x"]).filter(
            batch["asking"].is_valid()
        )
        for model in fit_batch(batch.filter(batch["asking"].is_null())):
            if set_rows := eval_rows.filter(
                pc.equal(eval_rows["set_id"], model["set_id"])
            ):
                yield from score_rows(model | {"rows": set_rows})

    combined_df = blocks.table.unionByName(
        rows.selectExpr("set_id", "row_id AS asking", "x"), allowMissingColumns=True
    )
    return materialize(
        map_groups(
            _group_by_batch(blocks, combined_df, settings.depth), score_batch, SCORED
        )
    )


def score(model: Record, x: np.ndarray) -> np.ndarray:
    """Return class probabilities, or a single column of predicted values or ranking scores."""
    if len(x) < MIN_MASKED_ROWS or not (masks := LeafMasks.of(model)):
        margins = np.vstack([sums for _, sums, _ in trees.votes(model, x)])
    elif model["n_classes"] == 2:
        margins = np.column_stack([np.zeros(len(x)), masks.margins(x, 1)])
    else:
        margins = masks.margins(x, max(model["n_classes"], 1))
    return softmax(margins, axis=1) if model["n_classes"] else margins


def _group_by_batch(blocks: Blocks, table: DataFrame, depth: int) -> GroupedData:
    """Group the rows of ``table`` by their set's training batch, dropping rows of sets that aren't in ``blocks``."""
    is_ranking = "group" in table.columns
    batches = (
        [[set_id] for set_id in blocks.facts]
        if is_ranking
        else list(_plan_batches(blocks.facts, depth))
    )
    n_tasks = min(blocks.n_tasks, len(batches))
    assignments = (
        (set_id, batch_id, batch_id % n_tasks)
        for batch_id, batch in enumerate(batches)
        for set_id in batch
    )
    assignments = create_local_dataframe(
        table.sparkSession, assignments, "set_id bigint, batch int, task int"
    )
    partitioned_df = (
        table.drop("task")
        .join(F.broadcast(assignments), "set_id")
        .repartitionById(n_tasks, "task")
    )
    return partitioned_df.groupBy("task", "batch")


def _plan_batches(sets: Mapping[int, SetMetadata], depth: int) -> Iterator[list[int]]:
    """Batch small sets that have the same number of classes. Every other set gets its own batch."""
    pending = {}
    for set_id, facts in sets.items():
        n_cells = facts.n_rows * row_cells(facts)
        if facts.n_rows > SMALL_ROWS or n_cells > BATCH_CELLS // 2:
            yield [set_id]
            continue
        batch, batch_cells = pending.pop(facts.n_classes, ([], 0))
        batch.append(set_id)
        if (
            batch_cells + n_cells >= BATCH_CELLS
            or len(batch) * _num_outputs(facts) << depth >= BATCH_LEAVES
        ):
            yield batch
        else:
            pending[facts.n_classes] = batch, batch_cells + n_cells
    yield from (batch for batch, _ in pending.values())


def _fit_single_blocks(
    facts: Mapping[int, SetMetadata],
    settings: BoostingParams,
    ledger: TaskTracker,
    batch: pa.Table,
) -> list[Record]:
    @ledger.charged
    def add_booster(block: Record) -> Iterator[Record]:
        metadata = facts[block["set_id"]]
        is_ranking = "group" in block
        yield block | {
            "booster": _Booster.of(
                block | block_bins(block, metadata.n_numbers),
                metadata,
                settings,
                is_ranking,
            )
        }

    return _fit_batch(
        [record for block in records(batch) for record in add_booster(block)], ledger
    )


def _fit_batch(batch: Sequence[Record], ledger: TaskTracker) -> list[Record]:
    """Fit a batch of sets, attributing the elapsed time to each in proportion to its cell count.

    If the joint fit fails, the sets are refitted individually to isolate the failure.
    """
    start_time = time.perf_counter()
    if len(batch) > 1:
        with suppress(Exception):
            models = list(_fit_jointly(batch, ledger.timer(len(batch))))
            seconds_per_cell = (time.perf_counter() - start_time) / sum(
                len(block["x"]) for block in batch
            )
            for block in batch:
                ledger.book(block["set_id"], seconds_per_cell * len(block["x"]))
            return models
    fit_block = ledger.charged(
        lambda block: _fit_block(block["booster"], block, ledger.timer())
    )
    return [model for block in batch for model in fit_block(block)]


def _fit_jointly(
    batch: Sequence[Record], check_time: Callable[[], None]
) -> Iterator[Record]:
    """Fit all sets in a batch as one multi-output problem, yielding the same models as ``_fit_block``."""
    batch = sorted(batch, key=lambda block: block["booster"].facts.seed)
    boosters = [block["booster"] for block in batch]
    settings = boosters[0].settings
    facts = boosters[0].facts
    rounds = []
    n_outputs = _num_outputs(facts)
    bin_indices = [
        block["booster"].slots.places(get_feature_matrix(block)) for block in batch
    ]
    cells = SortedCells([booster.slots for booster in boosters], bin_indices, n_outputs)
    y = np.concatenate(
        [
            (block["y"] - booster.centre) / booster.scale
            for block, booster in zip(batch, boosters)
        ]
    )
    derivatives = objectives.derivatives(np.asarray_chkfinite(y), facts.n_classes, None)
    by_seed = groupby(batch, lambda block: block["booster"].facts.seed)
    row_ids = {
        seed: np.concatenate([block["row_id"] for block in seed_blocks])
        for seed, seed_blocks in by_seed
    }
    margins = np.zeros((n_outputs, len(y)))
    for round_idx in range(settings.rounds):
        check_time()
        sample_features = cache(
            partial(_sample_features, settings.feature_share, round_idx)
        )
        feature_mask = np.concatenate(
            [
                sample_features(booster.slots.n_features, booster.facts.seed)
                for booster in boosters
            ]
        )
        rounds.append(
            current := _Round(
                settings, round_idx, len(batch) * n_outputs, feature_mask, cells.none
            )
        )
        gradient, hessian = quantize(np.reshape(derivatives(margins), (2, -1)))
        grad_hess = gradient + 1j * hessian
        split_params = (settings.min_rows, settings.min_weight, LEAF_PENALTY, MIN_GAIN)
        cells.start(
            np.concatenate(
                [uniform(ids, seed, round_idx) for seed, ids in row_ids.items()]
            )
            < settings.row_share
        )
        while len(current.open):
            current.grow(*cells.best_splits(grad_hess, feature_mask, *split_params))
            cells.descend(current.splits[-1], current.open)
        margins = margins + current.value.take(cells.node).reshape(margins.shape)
    splits, gains, values = _stack_rounds(rounds)
    for set_idx, (booster, start) in enumerate(zip(boosters, cells.starts)):

        def select_set(level: np.ndarray, set_idx: int = set_idx) -> np.ndarray:
            return level.reshape(len(rounds), len(batch), -1)[:, set_idx].ravel()

        set_splits = [
            np.minimum(select_set(level) - start, booster.slots.none)
            for level in splits
        ]
        yield booster.model(
            set_splits, list(map(select_set, gains)), select_set(values)
        )


def _fit_block(
    booster: "_Booster", block: Record, check_time: Callable[[], None]
) -> Iterator[Record]:
    block_state = _BlockState(booster, booster.binned(block))
    rounds = []
    for round_idx in range(booster.settings.rounds):
        check_time()
        rounds.append(current := booster.new_round(round_idx))
        block_state.start(round_idx)
        while len(current.open):
            current.grow(
                *booster.best_splits(current, *block_state.next_histograms(current))
            )
            block_state.descend(current.splits[-1])
        block_state.finish(current)
    yield booster.model(*_stack_rounds(rounds))


def _build_block_groups(
    blocks: Blocks, set_records: Sequence[Record], ledger: TaskTracker
) -> Iterator[tuple[Broadcast, DataFrame]]:
    """Yield each block group's broadcast boosters and binned blocks. Total tasks slightly exceed the core count."""
    sc = blocks.table.sparkSession.sparkContext
    n_groups = max(1, min(LANES, len(set_records) // MIN_SETS_PER_LANE))
    for start, end in pairwise(
        len(set_records) * group_idx // n_groups for group_idx in range(n_groups + 1)
    ):
        boosters_bc = sc.broadcast(
            {record["set_id"]: record["booster"] for record in set_records[start:end]}
        )
        bin_blocks = partial(
            map_records,
            kernel=ledger.charged(partial(_bin_block, boosters_bc)),
            ddl=_BINNED,
        )
        if n_groups == 1:
            yield boosters_bc, bin_blocks(blocks.table.coalesce(sc.defaultParallelism))
            continue
        first = set_records[start]["least_block"]
        last = set_records[end - 1]["last_block"]
        n_tasks = min(
            last + 1 - first, math.ceil(1.25 * sc.defaultParallelism / n_groups)
        )
        partition_id = F.expr(
            f"int((block - {first}) * {n_tasks} div {last + 1 - first})"
        )
        yield boosters_bc, bin_blocks(
            blocks.table.filter(F.col("block").between(first, last))
        ).repartitionById(n_tasks, partition_id)


def _fit_across_blocks(
    settings: BoostingParams,
    ledger: TaskTracker,
    check_time: Callable[[], None],
    shared: Broadcast,
    binned: DataFrame,
) -> list[Record]:
    boosters, checkpoints = shared.value, []
    state = binned.rdd.map(lambda row: pickle.loads(row.state))
    rounds = {set_id: [] for set_id in boosters}
    cached = []
    try:
        n_applied = 0
        for round_idx in range(settings.rounds):
            finished = {
                set_id: set_rounds[n_applied:] for set_id, set_rounds in rounds.items()
            }
            should_checkpoint = round_idx and round_idx % ROUNDS_PER_CHECKPOINT == 0
            if should_checkpoint or round_idx % ROUNDS_PER_UPDATE == 0:
                state = _map_blocks(
                    state, ledger, partial(_update_margins, shared, finished)
                )
                cached.append(state.persist(_CACHED))
                finished, n_applied = {}, round_idx
            if should_checkpoint:
                state.checkpoint()
                checkpoints.append(state)
            round_state = _map_blocks(
                state, ledger, partial(_start_round, shared, finished, round_idx)
            )
            cached.append(round_state.persist(_CACHED))
            for set_id, set_rounds in rounds.items():
                set_rounds.append(boosters[set_id].new_round(round_idx))
            _grow_round(
                round_state,
                shared,
                {set_id: set_rounds[-1] for set_id, set_rounds in rounds.items()},
                ledger,
                check_time,
            )
            for rdd in set(cached) - {state, round_state}:
                rdd.unpersist()
            cached = [state, round_state]
            while len(checkpoints) > 1 and checkpoints[-1].isCheckpointed():
                _drop_checkpoint(binned.sparkSession, checkpoints.pop(0))
    finally:
        for resource in (*cached, shared):
            resource.unpersist()
        for rdd in checkpoints:
            _drop_checkpoint(binned.sparkSession, rdd)
    return [
        boosters[set_id].model(*_stack_rounds(set_rounds))
        for set_id, set_rounds in rounds.items()
        if set_id not in ledger.errors
    ]


def _map_blocks(
    state: RDD, ledger: TaskTracker, kernel: Callable[[Record], Iterable]
) -> RDD:
    return state.mapPartitions(promptly).flatMap(ledger.charged(kernel))


def _drop_checkpoint(spark: SparkSession, state: RDD) -> None:
    """Delete the RDD's checkpoint files, if any were written."""
    if location := state.getCheckpointFile():
        fs, path = resolve_hadoop_path(spark, location)
        fs.delete(path, True)


def _grow_round(
    state: RDD,
    shared: Broadcast,
    current: Mapping[int, "_Round"],
    ledger: TaskTracker,
    check_time: Callable[[], None],
) -> None:
    """Grow the current round's trees for all sets, one level per pass."""
    n_tasks = state.getNumPartitions()
    parents = {}
    shuffle_by_node = False
    while growing := {
        set_id: round_
        for set_id, round_ in current.items()
        if len(round_.open) and set_id not in ledger.errors
    }:
        check_time()
        cell_counts = [len(round_.value) * round_.none for round_ in growing.values()]
        if shuffle_by_node := shuffle_by_node or sum(cell_counts) > LEVEL_CELLS:
            histograms = _map_blocks(
                state, ledger, partial(_open_node_histograms, shared, growing)
            )
            best_splits = sorted(
                histograms.reduceByKey(_merge_histograms, n_tasks)
                .map(partial(_find_best_split, shared, growing))
                .collect()
            )
            for set_id, round_ in growing.items():
                if set_splits := [row[1:] for row in best_splits if row[0] == set_id]:
                    round_.grow(*map(np.array, zip(*set_splits)))
                else:
                    round_.open = round_.open[:0]
            continue
        sums = _map_blocks(
            state, ledger, partial(_smaller_child_histograms, shared, growing)
        ).mapPartitions(_sum_histograms)
        if n_tasks > min(FEW_BLOCKS, 4 * LEVEL_CELLS / max(cell_counts)):
            sums = sums.reduceByKey(np.add, min(n_tasks, len(growing)))
        for set_id, child_sums in _sum_histograms(
            starmap(_unpack_histogram, sums.mapValues(_packed).collect())
        ):
            round_ = growing[set_id]
            parents[set_id] = round_.with_siblings(child_sums, parents.get(set_id))
            round_.grow(
                *shared.value[set_id].best_splits(
                    round_, *round_.open_cells(parents[set_id])
                )
            )


def _bin_block(shared: Broadcast, block: Record) -> Iterator[Record]:
    yield {
        "block": block["block"],
        "state": pickle.dumps(shared.value[block["set_id"]].binned(block)),
    }


def _update_margins(
    shared: Broadcast, finished: Mapping[int, list["_Round"]], state: Record
) -> Iterator[Record]:
    block_state = _BlockState(shared.value[state["set_id"]], state)
    block_state.replay(finished.get(state["set_id"], ()))
    yield state | {"margins": block_state.margins}


def _start_round(
    shared: Broadcast,
    finished: Mapping[int, list["_Round"]],
    number: int,
    state: Record,
) -> Iterator[Record]:
    """Apply the ``finished`` rounds to a block's margins and start a round, keeping only the fields its levels read."""
    settle_worker()
    block_state = _BlockState(shared.value[state["set_id"]], state)
    block_state.replay(finished.get(state["set_id"], ()))
    block_state.start(number)
    unused_fields = dict.fromkeys(("row_id", "margins", "derivatives"))
    yield state | unused_fields | {
        "pulls": narrowed(block_state.pulls),
        "drawn": block_state.drawn,
    }


def _smaller_child_histograms(
    shared: Broadcast, growing: Mapping[int, "_Round"], state: Record
) -> Iterator[tuple]:
    settle_worker()
    if current := growing.get(set_id := state["set_id"]):
        yield set_id, _BlockState(shared.value[set_id], state, current.splits).counted(
            current
        )


def _sum_histograms(
    parts: Iterable[tuple[int, np.ndarray]],
) -> Iterable[tuple[int, np.ndarray]]:
    totals = {}
    for set_id, sums in parts:
        totals[set_id] = (
            np.add(totals[set_id], sums, out=sums) if set_id in totals else sums
        )
    return totals.items()


def _packed(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode ``_SUMS`` as fixed-point int32, plus the indices and scaled values of the few entries that overflow."""
    scaled = sums * _STEPS
    fits_int32 = np.abs(scaled) < 2**31
    return (
        np.where(fits_int32, scaled, 0).astype(np.int32),
        np.flatnonzero(~fits_int32),
        scaled[~fits_int32],
    )


def _unpack_histogram(set_id: int, packed: tuple) -> tuple[int, np.ndarray]:
    scaled = packed[0].astype(float)
    scaled.put(*packed[1:])
    return set_id, np.divide(scaled, _STEPS, out=scaled)


def _open_node_histograms(
    shared: Broadcast, growing: Mapping[int, "_Round"], state: Record
) -> Iterator[tuple]:
    """Yield each open node's non-empty bins and their ``_SUMS``, keyed by set ID and node."""
    if current := growing.get(set_id := state["set_id"]):
        node, bin_ids, sums = _BlockState(
            shared.value[set_id], state, current.splits
        ).histograms(current)
        for start, end in pairwise(chain(KeyRuns(node).starts, [len(node)])):
            yield (set_id, int(node[start])), (bin_ids[start:end], sums[:, start:end])


def _merge_histograms(one: tuple, other: tuple) -> tuple[np.ndarray, np.ndarray]:
    bin_ids, values = map(np.hstack, zip(one, other))
    sums = np.array([np.bincount(bin_ids, weights) for weights in values])
    bin_ids = np.flatnonzero(sums[0])
    return bin_ids, sums.take(bin_ids, axis=1)


def _find_best_split(
    shared: Broadcast, current: Mapping[int, "_Round"], histogram: tuple
) -> tuple:
    """Return the set ID followed by the best split for one node's histogram."""
    (set_id, node), (bin_ids, sums) = histogram
    best_split = shared.value[set_id].best_splits(
        current[set_id], np.full(len(bin_ids), node), bin_ids, sums
    )
    return set_id, *(field[0] for field in best_split)


def _num_outputs(facts: SetMetadata) -> int:
    return facts.n_classes if facts.n_classes > 2 else 1


def _sample_features(
    share: float, number: int, n_features: int, seed: int
) -> np.ndarray:
    """Return a mask of the features a round may split on. The extra trailing entry is for unseen categories."""
    feature_mask = np.zeros(n_features + 1, bool)
    feature_order = (
        hash_ids(np.arange(n_features), seed, number).argsort()
        if share < 1
        else np.arange(n_features)
    )
    feature_mask[feature_order[: math.ceil(share * n_features)]] = True
    return feature_mask


def _stack_rounds(
    rounds: Sequence["_Round"],
) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Concatenate the rounds' per-level splits and gains and their leaf values, padding all trees to the same depth."""
    depth = max(len(round_.splits) for round_ in rounds)
    n_roots = len(rounds[0].value) >> len(rounds[0].splits)
    splits = [
        np.full((len(rounds), n_roots << level), rounds[0].none)
        for level in range(depth)
    ]
    gains = [np.zeros(level.shape) for level in splits]
    for round_idx, round_ in enumerate(rounds):
        for level, split_and_gain in enumerate(zip(round_.splits, round_.gains)):
            splits[level][round_idx], gains[level][round_idx] = split_and_gain
    values = np.concatenate(
        [round_.value.repeat(1 << depth - len(round_.splits)) for round_ in rounds]
    )
    return list(map(np.ravel, splits)), list(map(np.ravel, gains)), values


class _Round:
    """The trees of one boosting round, stored by level. Node ``n`` has children ``2n`` and ``2n + 1`` one level down.

    An unsplit node passes its rows and ``value`` to its left child. On the deepest level, ``open`` holds the nodes that
    can still be split, and ``smaller`` holds the child of each split with fewer rows. Histograms cover only the
    ``columns`` that contain an ``allowed`` feature.
    """

    def __init__(
        self,
        settings: BoostingParams,
        number: int,
        n_outputs: int,
        allowed: np.ndarray,
        none: int,
        columns: Sequence[int] = (),
    ):
        self.settings = settings
        self.number = number
        self.allowed = allowed
        self.none = none
        self.columns = columns
        self.splits = []
        self.gains = []
        self.value = np.zeros(n_outputs)
        self.open = self.smaller = np.arange(n_outputs)

    def grow(
        self,
        node: np.ndarray,
        split: np.ndarray,
        gain: np.ndarray,
        child_sums: np.ndarray,
    ) -> None:
        """Add a level. ``child_sums`` holds the ``_SUMS`` of each node's left and right child."""
        settings = self.settings
        self.splits.append(np.full(len(self.value), self.none))
        self.gains.append(np.zeros(len(self.value)))
        self.splits[-1][node], self.gains[-1][node] = split, gain
        n_rows, gradient, hessian = child_sums.reshape(-1, 3).T
        children = (2 * node[:, None] + (0, 1)).ravel()
        is_split = gain > 0
        self.value = self.value.repeat(2)
        self.value[children] = -settings.rate * gradient / (hessian + LEAF_PENALTY)
        can_split = (
            is_split.repeat(2)
            & (n_rows >= 2 * settings.min_rows)
            & (hessian >= 2 * settings.min_weight)
        )
        self.open = children[can_split & (len(self.splits) < settings.depth)]
        self.smaller = (2 * node + (n_rows[::2] >= n_rows[1::2]))[is_split]

    def with_siblings(
        self, child_sums: np.ndarray, parents: np.ndarray | None
    ) -> np.ndarray:
        """Return the deepest level's histograms, indexed by statistic, node and bin.

        ``child_sums`` covers the ``smaller`` nodes. Their siblings are derived by subtraction from ``parents``.
        """
        level_sums = np.zeros((len(_SUMS), len(self.value), self.none))
        level_sums[:, self.smaller] = child_sums
        if self.splits:
            level_sums[:, self.smaller ^ 1] = (
                parents.take(self.smaller // 2, axis=1) - child_sums
            )
        return level_sums

    def open_cells(
        self, level_sums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the node, bin and ``_SUMS`` of each non-empty cell of the open nodes, sorted by node and bin."""
        sums = level_sums.take(self.open, axis=1).reshape(len(_SUMS), -1)
        keys = np.flatnonzero(sums[0] > 0)
        open_idx = keys // self.none
        return (
            self.open.take(open_idx),
            keys - open_idx * self.none,
            sums.take(keys, axis=1),
        )


@dataclass(frozen=True)
class _Booster:
    """Immutable training context for one set. Regression targets are standardized as ``(y - centre) / scale``."""

    set_id: int
    facts: SetMetadata
    settings: BoostingParams
    slots: BinLayout
    centre: float
    scale: float

    @classmethod
    def of(
        cls,
        bins: Record,
        facts: SetMetadata,
        settings: BoostingParams,
        is_ranking: bool,
    ) -> Self:
        target_scaling = (
            (0.0, 1.0)
            if is_ranking or facts.n_classes
            else (bins["centre"], bins["scale"] or 1.0)
        )
        layout = BinLayout.of_bins(bins["bins"], facts, settings.edge_cuts)
        return cls(
            bins["set_id"],
            facts,
            settings,
            layout,
            *np.asarray_chkfinite(target_scaling),
        )

    def binned(self, block: Record) -> Record:
        """Bin a block's features and return the initial state record for its ``_BlockState``."""
        y = (block["y"] - self.centre) / self.scale
        columns, group_sizes = (
            list(
                map(
                    narrowed,
                    self.slots.places(get_feature_matrix(block))
                    - self.slots.starts[:-1, None],
                )
            ),
            None,
        )
        if "group" in block:
            groups = KeyRuns(block["group"])
            group_sizes = narrowed(groups.lengths)
            first_values = [column.take(groups.starts) for column in columns]
            columns = [
                (
                    per_group
                    if np.array_equal(groups.spread(per_group), per_row)
                    else per_row
                )
                for per_group, per_row in zip(first_values, columns)
            ]
        return {
            **{
                "set_id": self.set_id,
                "row_id": block["row_id"],
                "columns": columns,
                "group_sizes": group_sizes,
            },
            **{
                "n_rows": len(y),
                "margins": np.zeros((_num_outputs(self.facts), len(y))),
                "pulls": None,
                "drawn": None,
            },
            "derivatives": objectives.derivatives(
                y, self.facts.n_classes, block.get("group")
            ),
        }

    def new_round(self, number: int) -> _Round:
        feature_mask = _sample_features(
            self.settings.feature_share, number, self.slots.n_features, self.facts.seed
        )
        column_mask = np.logical_or.reduceat(
            feature_mask.take(self.slots.feature[:-1]), self.slots.starts[:-1]
        )
        columns = np.flatnonzero(column_mask).tolist() or [0]
        return _Round(
            self.settings,
            number,
            _num_outputs(self.facts),
            feature_mask,
            self.slots.none,
            columns,
        )

    def best_splits(
        self, current: _Round, node: np.ndarray, slot: np.ndarray, sums: np.ndarray
    ) -> tuple:
        """Return each node with its best split, gain and child sums, given ``_SUMS`` sorted by node and bin."""
        layout, settings = self.slots, self.settings
        feature = layout.feature.take(slot)
        node_runs = KeyRuns(node)
        total = np.add.reduceat(sums, node_runs.starts, axis=1) / len(current.columns)
        right = KeyRuns(node * (layout.n_features + 1) + feature).suffix_sums(sums)
        left = node_runs.spread(total) - right
        is_valid = current.allowed.take(feature) & (
            np.minimum(left[0], right[0]) >= settings.min_rows
        )
        scores = (_structure_score(left) + _structure_score(right)) * (
            is_valid & (np.minimum(left[2], right[2]) >= settings.min_weight)
        )
        best = node_runs.first_maxima(scores)
        gain = scores.take(best) - _structure_score(total)
        is_split = gain > MIN_GAIN
        best_bin = slot.take(best)
        # All bins after the previous non-empty one, up to the best bin, give the same split, so use the midpoint.
        midpoint = np.maximum(
            np.minimum((slot.take(best - 1) + best_bin) // 2 + 1, best_bin),
            layout.first.take(best_bin),
        )
        right = right.take(best, axis=1) * is_split
        child_sums = np.concatenate([total - right, right]).T
        return (
            node.take(best),
            np.where(is_split, midpoint, layout.none),
            gain * is_split,
            child_sums,
        )

    def model(
        self,
        splits: Sequence[np.ndarray],
        gains: Sequence[np.ndarray],
        values: np.ndarray,
    ) -> Record:
        """Convert the output of ``_stack_rounds`` into a single model shard whose tree outputs sum to the margins."""
        layout = self.slots
        n_outputs = _num_outputs(self.facts)
        depth = len(splits)
        values = values * self.scale
        values[: 1 << depth] += self.centre
        n_roots = len(values) >> depth
        reachable = np.arange(n_roots)
        levels = []
        n_nodes = 0
        for level in range(depth + 1):
            no_splits = np.full(len(reachable), layout.none), np.zeros(len(reachable))
            split, gain = (
                (splits[level][reachable], gains[level][reachable])
                if level < depth
                else no_splits
            )
            is_split = split != layout.none
            n_nodes = n_nodes + len(reachable)
            child = np.where(is_split, n_nodes + 2 * is_split.cumsum() - 2, trees.LEAF)
            levels.append(
                (
                    split,
                    gain,
                    child,
                    (reachable >> level) % n_outputs,
                    values[reachable << depth - level],
                )
            )
            reachable = (2 * reachable[is_split, None] + (0, 1)).ravel()
        split, gain, child, output, value = map(np.concatenate, zip(*levels))
        leaf = np.flatnonzero(child == trees.LEAF)
        return {
            **self.facts._asdict(),
            **{
                "set_id": self.set_id,
                "part": self.set_id,
                "tier": 0,
                "n_roots": n_roots,
                "onward": [],
            },
            **{
                "column": layout.column[split],
                "threshold": layout.threshold[split],
                "gain": gain,
                "child": child,
            },
            **{
                "leaf": leaf,
                "label": output[leaf] + (self.facts.n_classes == 2),
                "share": value[leaf],
            },
            "cuts": [layout.cuts(column) for column in range(layout.n_numbers)],
        }


def _structure_score(sums: np.ndarray) -> np.ndarray:
    return sums[1] * sums[1] / (sums[2] + LEAF_PENALTY)


class _BlockState:
    """Training state of one block: the rows' ``margins`` and current tree ``node``, both indexed by output and row.

    Each of the ``columns`` holds one bin index per row or per query group, relative to the column's first bin.
    """

    def __init__(
        self, booster: _Booster, state: Record, splits: Sequence[np.ndarray] = ()
    ):
        self.booster = booster
        self.row_id = state["row_id"]
        self.n_rows = state["n_rows"]
        self.columns = state["columns"]
        self.margins = state["margins"]
        self.derivatives = state["derivatives"]
        self.pulls = state["pulls"]
        self.drawn = state["drawn"]
        self.parents = None
        group_sizes = state["group_sizes"]
        self.group = (
            None
            if group_sizes is None
            else np.arange(len(group_sizes)).repeat(group_sizes)
        )
        self.expanded = {}
        output_ids = narrowed(np.arange(_num_outputs(booster.facts)))
        self.node = self.roots = output_ids[:, None] + np.zeros(self.n_rows, np.uint8)
        for split in splits:
            self.descend(split)

    def column(self, col_idx: int) -> np.ndarray:
        """Return a column with one bin index per row, expanding it if it is stored per query group."""
        if col_idx not in self.expanded:
            column = self.columns[col_idx]
            self.expanded[col_idx] = (
                column if len(column) == self.n_rows else column.take(self.group)
            )
        return self.expanded[col_idx]

    @cached_property
    def places(self) -> np.ndarray:
        layout = self.booster.slots
        return np.array(
            [
                start + self.column(col_idx)
                for col_idx, start in enumerate(layout.starts[:-1])
            ],
            layout.place_type,
        )

    def start(self, number: int) -> None:
        """Start a round: store the gradients and hessians in ``pulls``, sample rows and reset nodes to the roots."""
        self.pulls = quantize(np.reshape(self.derivatives(self.margins), (2, -1)))
        self.drawn = (
            uniform(self.row_id, self.booster.facts.seed, number)
            < self.booster.settings.row_share
        )
        self.node = self.roots

    def descend(self, split: np.ndarray) -> None:
        layout = self.booster.slots
        nodes_per_output = len(split) // len(self.node)
        if nodes_per_output * ROWS_PER_SCAN > self.n_rows:
            node = self.node.astype(int, copy=False)
            self.node = 2 * node + layout.go_right(
                self.places, split, node, np.arange(self.n_rows)
            )
            return
        goes_right = np.zeros(self.node.shape, bool)
        for node in np.flatnonzero(split != layout.none).tolist():
            bin_id = split[node]
            output = node // nodes_per_output
            column = self.column(layout.column[bin_id])
            local_bin = int(bin_id - layout.starts[layout.column[bin_id]])
            matches = (
                column == local_bin
                if layout.is_category[bin_id]
                else column >= local_bin
            )
            goes_right[output] |= matches & (self.node[output] == node)
        self.node = (
            2 * self.node.astype(np.min_scalar_type(2 * len(split))) + goes_right
        )

    def finish(self, current: _Round) -> None:
        self.margins = self.margins + current.value.take(self.node)

    def replay(self, finished: Iterable[_Round]) -> None:
        """Route the rows through the trees of rounds not yet applied, and add the leaf values to the margins."""
        for round_ in finished:
            self.node = self.roots
            for split in round_.splits:
                self.descend(split)
            self.finish(round_)

    def histograms(self, current: _Round) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse histograms of the open nodes' sampled rows as node, bin and ``_SUMS``, sorted by node and bin."""
        n_bins, (entry, offset) = current.none, self._entries(current, current.open)
        cells = self.places[current.columns].take(entry % self.n_rows, axis=1) + offset
        keys, sums = aggregate_by_key(
            cells, len(current.open) * n_bins, *self.pulls.take(entry, axis=1)
        )
        open_idx = keys // n_bins
        return current.open.take(open_idx), keys - open_idx * n_bins, sums

    def next_histograms(
        self, current: _Round
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute ``histograms`` using histogram subtraction where it is cheaper. Call exactly once per level.

        While a level has no more histogram cells than the block has data cells, only the smaller children are
        aggregated, and their siblings are derived by subtraction from ``parents``.
        """
        if len(current.value) * current.none > self.node.size * len(self.columns):
            return self.histograms(current)
        self.parents = current.with_siblings(self.counted(current), self.parents)
        return current.open_cells(self.parents)

    def counted(self, current: _Round) -> np.ndarray:
        """Return the ``_SUMS`` of the smaller children's sampled rows, by statistic, index in ``smaller`` and bin."""
        n_cells = len(current.smaller) * current.none
        sums = self._sums(
            current.columns, *self._entries(current, current.smaller), n_cells
        )
        return sums.reshape(len(_SUMS), -1, current.none)

    def _entries(
        self, current: _Round, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``pulls`` and the node's histogram offset for each sampled row in ``nodes``."""
        node_offsets = np.full(len(current.value), -1)
        node_offsets[nodes] = np.arange(0, len(nodes) * current.none, current.none)
        offset = node_offsets.take(self.node)
        (entry,) = ((offset >= 0) & self.drawn).ravel().nonzero()
        return entry, offset.take(entry)

    def _sums(
        self,
        columns: Sequence[int],
        entry: np.ndarray,
        offset: np.ndarray,
        n_cells: int,
    ) -> np.ndarray:
        """Accumulate each cell's row count, gradient and hessian with a single complex addition.

        The count is packed into the imaginary part: each row adds a ``count_unit`` larger than any cell's hessian sum.
        A cell belongs to one output, so it includes each row at most once, regardless of the number of classes.
        """
        gradient, hessian = self.pulls.take(entry, axis=1).astype(float, copy=False)
        max_rows = min(len(entry), self.n_rows)
        count_unit = (
            2.0
            ** math.frexp(min(hessian.sum(), max_rows * hessian.max(initial=0)) + 1)[1]
        )
        row = entry % self.n_rows if len(self.node) > 1 else entry
        grad_hess = np.empty(len(entry), complex)
        total = np.zeros(n_cells, complex)
        if count_unit * (max_rows + 1) * QUANTIZATION_SCALE > 2**53:
            cells = (self.places[columns].take(row, axis=1) + offset).ravel()
            values = np.tile([np.ones(len(entry)), gradient, hessian], len(columns))
            return np.array(
                [np.bincount(cells, weights, n_cells) for weights in values]
            )
        grad_hess.real, grad_hess.imag = gradient, hessian + count_unit
        by_row = by_group = row, offset, grad_hess
        if self.group is not None:
            group = self.group.take(row)
            starts = KeyRuns(group * n_cells + offset).starts
            by_group = (
                group.take(starts),
                offset.take(starts),
                np.add.reduceat(grad_hess, starts),
            )
        for col_idx in columns:
            start = self.booster.slots.starts[col_idx]
            column = self.columns[col_idx]
            index, offset, grad_hess = (
                by_row if len(column) == self.n_rows else by_group
            )
            np.add.at(total[start:], offset + column.take(index), grad_hess)
        n_rows = np.floor(total.imag / count_unit)
        return np.array([n_rows, total.real, total.imag - n_rows * count_unit])
