"""Distributed forests of any size and depth, in which every tree samples from the full training set.

Trees are grown in *tiers*, and rows are shuffled by *part*, the tree node they have reached:

- A small part is grown to full depth by a single task. For small training sets the roots are already small, so one
  task grows several trees at once.
- A large part is binned on the quantiles of its own rows, so bins get finer as the tree isolates a cluster. One
  histogram aggregation per level then grows its *top subtree*, whose leaves are the parts of the next tier.
- The roots of a large set share its blocks and bins, and each samples rows as it reads them. A row is therefore
  replicated for a tree only once it leaves the *root subtree* (the top subtree of tier 0), and then as a few bytes of
  a *piece*: a block's packed rows for one small part.

Each top subtree and each completed batch of subtrees is one shard of the node table. Scoring routes rows through the
same tiers, unless a forest is small enough to merge into one shard. Only root subtrees are collected to the driver.

A forest trained only to serve a ``ScoringRequest`` isn't stored. The scoring rows are shuffled with the training rows,
and the task that completes a part scores them immediately.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import accumulate, batched, count, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tabscout.learners.arrays import KeyRuns, hash_ids, quantize, aggregate_by_key
from tabscout.learners.cuts import find_bins, with_bins
from tabscout.learners.growth import (
    GrowthConfig,
    SmallNode,
    child_paths,
    leaf_votes,
    split_large_node,
)
from tabscout.learners.packing import pack, unpack
from tabscout.learners.sets import (
    Blocks,
    SetMetadata,
    TaskTracker,
    TrainingSets,
    get_feature_matrix,
    pack_rows,
)
from tabscout.learners.slots import BinLayout
from tabscout.learners.trees import LEAF, ONWARD, SHARDS, merge_shards, votes, walk
from tabscout.operators.records import (
    Kernel,
    Record,
    records_to_dataframe,
    map_cogroups,
    map_groups,
    map_partitions,
    map_records,
    salted_cogroup,
    records,
)
from tabscout.operators.skew import ROW_BYTES, broadcast_or_salted_join
from tabscout.runtime import (
    to_matrix,
    materialize,
    materialize_and_clean_shuffles,
    ship_package,
    get_parallelism,
)

# A part is considered small if it is within both limits.
NODE_ROWS = 2**16
NODE_CELLS = 2**22
LEVELS_PER_TIER = 12
# An entry is a (row, tree) pair. Target number of entries per shard, and maximum a task processes at a time.
SHARD_ENTRIES = 2**16
TASK_ENTRIES = 2**20
# Target number of entries per batch of trees sharing data passes, and maximum histogram cells a task pre-aggregates.
WAVE_ENTRIES = 2**26
TASK_CELLS = 2**22
# Forests with at most this many nodes are merged into one shard for scoring.
JOINED_NODES = 2**19

# Marks an open node: a node of a top subtree that has not been evaluated for a split yet.
_OPEN = -3
_ENTRIES = """set_id bigint, part bigint, path bigint, depth int, n_rows bigint, n_blocks bigint,
    row_id bigint, x array<double>, y double, weight double"""
_FIRST_TOPS = f"{SHARDS}, paths array<bigint>, depths array<int>, sizes array<bigint>"
_TOPS = f"""{_FIRST_TOPS}, centre double, scale double, least_block bigint, last_block bigint,
    bins array<struct<column int, exact boolean, values array<double>, low double, high double>>"""
_NODE_FIELDS = ("column", "threshold", "gain", "child", "paths", "depths", "sizes")
_VOTE_FIELDS = ("leaf", "label", "share")
_CELLS = "part bigint, node int, slot int, label int, n_rows double, weight double, total double"
_SUMS = ("n_rows", "weight", "total")
_HISTOGRAMS = "part bigint, cells binary, sums binary"
_BINNED = """set_id bigint, block bigint, row_id array<bigint>, y array<double>, weight array<double>,
    x binary, places binary"""
_PIECES = "set_id bigint, part bigint, path bigint, depth int, block bigint, n_rows int, layout binary, rows binary"
_BALLOTS = "set_id bigint, row_id bigint, part bigint, is_vote boolean, x array<double>"
_BLOCK_VOTES = "block bigint, part bigint, cells binary, sums binary"


class ScoringRequest(NamedTuple):
    """Encoded ``rows`` to score (no more per set than its training rows) and the ``ledger`` that tracks the scoring."""

    rows: DataFrame
    ledger: TaskTracker


def fit(
    sets: TrainingSets,
    ledger: TaskTracker,
    poll: ScoringRequest | None = None,
    *,
    trees: int = 1,
    depth: float = math.inf,
    random_cuts: bool = False,
    balanced: bool = False,
    plain: bool = False,
) -> Iterator[tuple[list[int], partial[DataFrame]]]:
    """Fit random forests or, with ``random_cuts``, extremely randomized trees.

    ``plain`` disables row and feature sampling. Without a ``depth`` limit, a tree grows until its leaves are pure or
    their rows are indistinguishable. Yields batches of set IDs, each with a callable that returns their shards or,
    if a scoring request is passed as ``poll``, the votes for ``average_votes``.
    """

    def build_config(facts: SetMetadata) -> GrowthConfig:
        max_features = math.ceil(
            math.sqrt(facts.n_features) if facts.n_classes else facts.n_features / 3
        )
        node_rows = max(1, min(NODE_ROWS, NODE_CELLS // facts.n_columns))
        bootstrap = not (plain or random_cuts)
        return GrowthConfig(
            facts,
            depth,
            facts.n_features if plain else max_features,
            random_cuts,
            bootstrap,
            node_rows,
        )

    ship_package(sets.spark)
    sets, rules = sets.weighted(balanced), {
        set_id: build_config(facts) for set_id, facts in sets.facts.items()
    }
    for grow, is_small in ((_grow_small_sets, True), (_grow_large_sets, False)):
        if configs := {
            key: config
            for key, config in rules.items()
            if (config.facts.n_rows <= config.node_rows) == is_small
        }:
            yield list(configs), partial(
                grow, sets.only(configs), configs, trees, ledger, poll
            )


def score(
    shards: DataFrame, rows: DataFrame, charged: Callable[[Kernel], Kernel]
) -> DataFrame:
    """Return each row's mean tree vote. Rows and shards are cogrouped by part, so no task holds a large forest."""
    roots, n_roots, last_tier = _find_root_parts(shards)
    if last_tier:
        shards = _merge_small_forests(shards)
        roots, n_roots, last_tier = _find_root_parts(shards)
    scoring_rows = broadcast_or_salted_join(
        rows,
        roots.filter("tier = 0").select("set_id", "part"),
        ["set_id"],
        n_roots * ROW_BYTES,
    )
    return average_votes(
        _compute_tier_votes(shards, scoring_rows, range(last_tier + 1), charged)
    )


def average_votes(votes_df: DataFrame) -> DataFrame:
    """Average each row's votes into ``scores``, summing in sorted order so identical rows get identical results."""
    grouped_votes = votes_df.groupBy("set_id", "row_id").agg(
        F.expr("sort_array(collect_list(x)) x")
    )
    sum_expr = "aggregate(slice(x, 2, size(x)), x[0], (total, own) -> zip_with(total, own, (one, other) -> one + other))"
    mean_expr = "transform(slice(total, 1, size(total) - 1), share -> share / element_at(total, -1)) AS scores"
    return grouped_votes.selectExpr(
        "*", f"explode(array({sum_expr})) AS total"
    ).selectExpr("set_id", "row_id", mean_expr)


def _compute_tier_votes(
    shards: DataFrame,
    scoring_rows: DataFrame,
    tiers: range,
    charged: Callable[[Kernel], Kernel],
) -> DataFrame:
    """Route ``scoring_rows`` through ``tiers`` and return their votes. Rows must start at parts of ``tiers[0]``."""
    tier_votes = []
    for tier in tiers:
        results = salted_cogroup(
            scoring_rows,
            shards.filter(F.col("tier") == tier),
            "part",
            charged(_vote),
            _BALLOTS,
        )
        results = materialize(results) if tier < tiers[-1] else results
        tier_votes.append(results.filter("is_vote"))
        scoring_rows = results.filter("NOT is_vote")
    return reduce(DataFrame.union, tier_votes)


def _find_root_parts(shards: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the tier 0 parts plus one row per deeper tier of each set, with the row count and the last tier."""
    roots = materialize(
        shards.selectExpr(
            "tier", "set_id", "if(tier = 0, part, NULL) AS part"
        ).distinct()
    )
    return roots, *roots.agg(F.count("*"), F.coalesce(F.max("tier"), F.lit(0))).first()


def _merge_small_forests(shards: DataFrame) -> DataFrame:
    """Merge each small forest into one shard, so a row is cogrouped once instead of once per tree and tier."""
    sizes = shards.groupBy("set_id").agg(
        F.sum(F.size("child")).alias("n_nodes"), F.max("tier").alias("last_tier")
    )
    small_set_ids = [
        row.set_id
        for row in sizes.filter(
            f"last_tier > 0 AND n_nodes <= {JOINED_NODES}"
        ).collect()
    ]
    if not small_set_ids:
        return shards
    ship_package(shards.sparkSession)
    is_small = F.col("set_id").isin(small_set_ids)
    merged = materialize(
        map_groups(
            shards.filter(is_small).groupBy("set_id"),
            lambda group: [merge_shards(group)],
            SHARDS,
        )
    )
    return shards.filter(~is_small).unionByName(merged)


def _grow_small_sets(
    sets: TrainingSets,
    rules: Mapping[int, GrowthConfig],
    n_trees: int,
    ledger: TaskTracker,
    poll: ScoringRequest | None,
) -> DataFrame:
    """Distribute each set's trees over enough parts to keep all tasks busy, replicating its rows to each part."""
    parallelism = get_parallelism(sets.spark)
    sets = (
        replace(sets, rows=_union_scoring_rows(sets.rows, poll.rows)) if poll else sets
    )
    entries = dict(
        sorted(
            ((key, facts.n_rows * n_trees) for key, facts in sets.facts.items()),
            key=lambda item: -item[1],
        )
    )
    entries_per_part = min(TASK_ENTRIES, sum(entries.values()) / parallelism)
    part_counts = [
        min(n_trees, math.ceil(n_entries / entries_per_part))
        for n_entries in entries.values()
    ]
    rows = sets.beside(
        "first_part bigint, n_parts int",
        dict(zip(entries, zip(accumulate(part_counts, initial=0), part_counts))),
    )
    n_tasks = min(sum(part_counts), 4 * parallelism)
    rows = rows.withColumn(
        "part", F.expr("explode(sequence(first_part, first_part + n_parts - 1))")
    )
    rows = rows.withColumn(
        "task", (F.col("part") % n_tasks).cast("int")
    ).repartitionById(n_tasks, "task")

    @ledger.charged
    def grow(part: Record) -> Iterator[Record]:
        config = rules[part["set_id"]]
        check_time = ledger.timer()
        root = SmallNode(config, get_feature_matrix(part), part["y"])
        tree_ids = range(part["part"] - part["first_part"], n_trees, part["n_parts"])
        for batch in batched(tree_ids, math.ceil(SHARD_ENTRIES / len(part["y"]))):
            check_time()
            weights = part["weight"] * config.samples(part["row_id"], batch)
            yield _build_shard(part, config, 0, len(batch)) | root.grow(
                weights, config.root_paths(np.array(batch)), 0
            )

    groups = rows.groupBy("task", "part")
    if poll:
        return materialize_and_clean_shuffles(
            map_groups(groups, partial(_grow_and_vote, grow, poll.ledger), _BALLOTS)
        )
    return materialize(map_groups(groups, partial(_grow_from_entries, grow), SHARDS))


def _grow_large_sets(
    sets: TrainingSets,
    rules: Mapping[int, GrowthConfig],
    n_trees: int,
    ledger: TaskTracker,
    poll: ScoringRequest | None,
) -> DataFrame:
    """Grow trees in batches to limit the histograms per pass, the pieces on disk and the subtrees on the driver."""
    results, check_time = [], ledger.timer(len(rules))
    for blocks in sets.in_blocks(lambda facts: facts.n_columns):
        bins = {
            record["set_id"]: record
            for record in records(find_bins(blocks, "set_id").toArrow())
        }
        binned = _materialize_binned_blocks(
            blocks, ledger.charged(partial(_bin_block, rules, bins))
        )
        if poll:
            (scoring_blocks,) = TrainingSets(poll.rows, blocks.facts).in_blocks(
                lambda facts: facts.n_columns
            )
            scoring_rows = _materialize_binned_blocks(
                scoring_blocks, _index_scoring_block
            )
        for batch in _plan_tree_batches(
            {set_id: blocks.facts[set_id] for set_id in sorted(bins)}, n_trees
        ):
            tops = [_init_root_subtree(rules, set_id, tree) for set_id, tree in batch]
            in_batch = F.col("set_id").between(batch[0][0], batch[-1][0])
            batch_blocks = binned.filter(in_batch)
            batch_results = []
            for _ in range(LEVELS_PER_TIER):
                check_time()
                tops = _grow_next_level(batch_blocks, rules, bins, tops, ledger)
            if poll:
                tiers = _score_root_subtrees(
                    batch_blocks,
                    rules,
                    tops,
                    ledger,
                    ScoringRequest(scoring_rows.filter(in_batch), poll.ledger),
                )
            else:
                tiers = _from_first_tops(batch_blocks, rules, tops, ledger)
            for tier in tiers:
                check_time()
                batch_results.append(tier)
            results.append(
                materialize_and_clean_shuffles(reduce(DataFrame.union, batch_results))
            )
    return reduce(DataFrame.union, results)


def _materialize_binned_blocks(blocks: Blocks, kernel: Kernel[Record]) -> DataFrame:
    """Materialize blocks as ``_BINNED``. A tree batch reads few sets, so each set is spread across all partitions."""
    binned = map_records(blocks.table, kernel, _BINNED)
    if len(blocks.facts) == 1:
        return materialize(binned)
    return materialize_and_clean_shuffles(
        binned.repartitionById(
            blocks.n_tasks, (F.col("block") % blocks.n_tasks).cast("int")
        )
    )


def _plan_tree_batches(
    facts: Mapping[int, SetMetadata], n_trees: int
) -> Iterator[list[tuple[int, int]]]:
    """Yield ordered batches of ``(set_id, tree)`` pairs with roughly equal entry counts."""
    tree_keys = [(set_id, tree) for set_id in facts for tree in range(n_trees)]
    *offsets, total = accumulate(
        (facts[set_id].n_rows for set_id, _ in tree_keys), initial=0
    )
    n_batches = math.ceil(total / WAVE_ENTRIES)
    for _, batch in groupby(
        zip(offsets, tree_keys), lambda item: item[0] * n_batches // total
    ):
        yield [tree_key for _, tree_key in batch]


def _grow_next_level(
    binned: DataFrame,
    rules: Mapping[int, GrowthConfig],
    bins: Mapping[int, Record],
    tops: list[Record],
    ledger: TaskTracker,
) -> list[Record]:
    """Split all open nodes of the root subtrees in one pass, dropping the subtrees of failed sets."""
    if not (open_tops := {top["part"]: top for top in tops if _OPEN in top["child"]}):
        return tops

    def split(histograms: pa.Table) -> list[Record]:
        top = open_tops[histograms["part"][0].as_py()]
        cells = _sum_histograms(
            histograms, top, _build_slots(rules, bins, top["set_id"])
        )
        return ledger.charged(partial(_split_open_nodes, rules, cells))(
            top | bins[top["set_id"]]
        )

    histograms = map_partitions(
        binned,
        partial(_build_partition_histograms, rules, bins, open_tops, ledger),
        _HISTOGRAMS,
    )
    groups = histograms.repartition(
        min(len(open_tops), binned.sparkSession.sparkContext.defaultParallelism), "part"
    )
    updated = {
        record["part"]: record
        for record in records(
            map_groups(groups.groupBy("part"), split, _FIRST_TOPS).toArrow()
        )
    }
    return [
        top | updated.get(top["part"], {})
        for top in tops
        if top["set_id"] not in ledger.errors
    ]


def _from_first_tops(
    binned: DataFrame,
    rules: Mapping[int, GrowthConfig],
    tops: Sequence[Record],
    ledger: TaskTracker,
) -> Iterator[DataFrame]:
    """Yield the shards of the root subtrees and of all subtrees grown below them."""
    tops = _close_open_nodes(tops)
    grow = ledger.charged(partial(_grow_subtree, rules, 1))
    yield records_to_dataframe(binned.sparkSession, tops, SHARDS).coalesce(1)
    pieces = map_records(binned, ledger.charged(partial(_pieces, rules, tops)), _PIECES)
    yield map_groups(
        _group_by_part(pieces, tops), lambda group: grow(_concat_pieces(group)), SHARDS
    )
    yield from _grow_large_parts(binned, rules, tops, ledger)


def _score_root_subtrees(
    binned: DataFrame,
    rules: Mapping[int, GrowthConfig],
    tops: Sequence[Record],
    ledger: TaskTracker,
    poll: ScoringRequest,
) -> Iterator[DataFrame]:
    """Finish growing the trees and yield their votes. ``poll.rows`` must be blocks from ``_index_scoring_block``."""
    tops, grow, charged = (
        _close_open_nodes(tops),
        ledger.charged(partial(_grow_subtree, rules, 1)),
        poll.ledger.charged,
    )
    scoring_configs = {
        set_id: config._replace(bootstrap=False) for set_id, config in rules.items()
    }

    def grow_and_score(pieces: pa.Table) -> Iterator[Record]:
        training, scoring = _split_training_and_scoring(pieces)
        for shard in grow(_concat_pieces(training)) if training else ():
            yield from (
                charged(partial(_vote_on_pieces, scoring))(shard) if scoring else ()
            )

    pieces = map_records(binned, ledger.charged(partial(_pieces, rules, tops)), _PIECES)
    pieces = _union_scoring_rows(
        pieces,
        map_records(
            poll.rows, charged(partial(_pieces, scoring_configs, tops)), _PIECES
        ),
    )
    block_votes = map_groups(_group_by_part(pieces, tops), grow_and_score, _BLOCK_VOTES)
    if tops_with_leaves := [top for top in tops if len(top["leaf"])]:
        block_votes = block_votes.union(
            map_records(
                poll.rows,
                charged(partial(_vote_on_block, tops_with_leaves)),
                _BLOCK_VOTES,
            )
        )
    sides = (poll.rows.select("block", "set_id", "row_id"), block_votes)
    groups = [
        side.repartition(get_parallelism(binned.sparkSession), "block").groupBy("block")
        for side in sides
    ]
    yield map_cogroups(*groups, partial(_aggregate_block_votes, rules), _BALLOTS)
    if deeper_shards := list(_grow_large_parts(binned, rules, tops, ledger)):
        shards = materialize_and_clean_shuffles(reduce(DataFrame.union, deeper_shards))
        (last_tier,) = shards.agg(F.coalesce(F.max("tier"), F.lit(1))).first()
        pending_rows = map_records(
            poll.rows,
            charged(partial(_large_node_entries, scoring_configs, tops)),
            _ENTRIES,
        )
        pending_rows = materialize(pending_rows.select("set_id", "row_id", "part", "x"))
        yield _compute_tier_votes(
            shards, pending_rows, range(1, last_tier + 1), charged
        )


def _close_open_nodes(tops: Sequence[Record]) -> list[Record]:
    return [
        top | {"child": np.where(top["child"] == _OPEN, ONWARD, top["child"])}
        for top in tops
    ]


def _group_by_part(pieces: DataFrame, tops: Sequence[Record]) -> GroupedData:
    n_entries = sum(top["sizes"][top["child"] == ONWARD].sum() for top in tops)
    n_tasks = max(
        2 * pieces.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_entries / TASK_ENTRIES),
    )
    return pieces.repartition(n_tasks, "part").groupBy("part")


def _grow_large_parts(
    binned: DataFrame,
    rules: Mapping[int, GrowthConfig],
    tops: Sequence[Record],
    ledger: TaskTracker,
) -> Iterator[DataFrame]:
    """Yield the shards below the root subtree leaves that are still too large for one task."""
    if any(
        (top["sizes"][top["child"] == ONWARD] > rules[top["set_id"]].node_rows).any()
        for top in tops
    ):
        check_time = ledger.timer(len(rules))
        entries = map_records(
            binned, ledger.charged(partial(_large_node_entries, rules, tops)), _ENTRIES
        )
        for shards in _grow_tiers(entries, rules, ledger):
            check_time()
            yield shards


def _grow_tiers(
    entries: DataFrame, rules: Mapping[int, GrowthConfig], ledger: TaskTracker
) -> Iterator[DataFrame]:
    spark = entries.sparkSession
    facts = {set_id: config.facts for set_id, config in rules.items()}
    for tier in count(1):
        entries = materialize(entries)
        small_parts = (
            entries.filter("n_blocks = 1")
            .repartition(4 * get_parallelism(spark), "part")
            .groupBy("part")
        )
        finished = map_groups(
            small_parts,
            partial(
                _grow_from_entries, ledger.charged(partial(_grow_subtree, rules, tier))
            ),
            SHARDS,
        )
        yield finished
        large_entries = entries.filter("n_blocks > 1").withColumn(
            "first_block", F.col("part")
        )
        parts = large_entries.select("part", "n_blocks").distinct()
        n_parts, n_blocks, max_blocks = parts.agg(
            F.count("*"), F.sum("n_blocks"), F.max("n_blocks")
        ).first()
        if not n_parts:
            return
        blocks = Blocks.pack(
            large_entries,
            facts,
            n_blocks,
            max_blocks,
            spark.sparkContext.defaultParallelism,
        )
        max_columns = max(metadata.n_columns for metadata in facts.values())
        join_to_blocks = partial(
            with_bins, blocks, key="part", n_columns=n_parts * max_columns
        )
        roots = blocks.table.select(
            "set_id", "part", "path", "depth", "n_rows"
        ).distinct()
        roots = roots.join(find_bins(blocks, "part").hint("merge"), "part")
        tops = materialize(
            map_records(roots, partial(_init_large_subtree, rules, tier), _TOPS)
        )
        for _ in range(LEVELS_PER_TIER):
            cells = map_records(
                join_to_blocks(tops),
                ledger.charged(partial(_build_block_histograms, rules)),
                _CELLS,
            )
            sums = (F.sum(name).alias(name) for name in ("n_rows", "weight", "total"))
            histograms = cells.groupBy("part", "node", "slot", "label").agg(*sums)
            sides = (
                side.repartition(min(4 * n_parts, get_parallelism(spark)), "part")
                for side in (tops, histograms)
            )
            groups = [side.groupBy("part") for side in sides]
            tops = materialize(
                map_cogroups(*groups, partial(_expand_subtree, rules, ledger), _TOPS)
            )
            if tops.filter(F.array_contains("child", _OPEN)).isEmpty():
                break
        closed = F.transform(
            "child", lambda child: F.when(child == _OPEN, ONWARD).otherwise(child)
        )
        yield tops.withColumn("child", closed).select(finished.columns)
        entries = map_records(
            join_to_blocks(tops),
            ledger.charged(partial(_route_to_next_tier, rules)),
            _ENTRIES,
        )


def _build_shard(part: Record, config: GrowthConfig, tier: int, n_roots: int) -> Record:
    return (
        part | config.facts._asdict() | {"tier": tier, "n_roots": n_roots, "onward": []}
    )


def _part_ids(set_id: int, paths: np.ndarray) -> np.ndarray:
    """Hash node paths to part IDs above the range used by small sets, leaving headroom for block ID offsets."""
    return (hash_ids(paths, set_id) >> 3).astype(int) + 2**61


def _entries(
    block: Record,
    config: GrowthConfig,
    row_idx: np.ndarray,
    path: np.ndarray,
    depth: np.ndarray,
    size: np.ndarray,
) -> Record:
    """Convert the selected rows of a block to ``_ENTRIES`` for the nodes with the given paths, depths and sizes."""
    row_fields = {name: block[name][row_idx] for name in ("row_id", "y", "weight")} | {
        "x": get_feature_matrix(block)[row_idx]
    }
    node_fields = {
        "path": path,
        "depth": depth,
        "n_rows": size,
        "n_blocks": -(-size // config.node_rows),
    }
    return (
        row_fields
        | node_fields
        | {"set_id": block["set_id"], "part": _part_ids(block["set_id"], path)}
    )


def _build_slots(
    rules: Mapping[int, GrowthConfig], bins: Mapping[int, Record], set_id: int
) -> BinLayout:
    return BinLayout.of_bins(bins[set_id]["bins"], rules[set_id].facts, edge_cuts=True)


def _bin_block(
    rules: Mapping[int, GrowthConfig], bins: Mapping[int, Record], block: Record
) -> Iterator[Record]:
    x = get_feature_matrix(block)
    yield block | {
        "x": x.tobytes(),
        "places": _build_slots(rules, bins, block["set_id"]).places(x).tobytes(),
    }


def _init_root_subtree(
    rules: Mapping[int, GrowthConfig], set_id: int, tree: int
) -> Record:
    path = rules[set_id].root_paths(np.array([tree]))
    root = {
        "set_id": set_id,
        "tree": tree,
        "part": int(_part_ids(set_id, path)[0]),
        "path": path[0],
        "depth": 0,
    }
    (top,) = _init_large_subtree(
        rules, 0, root | {"n_rows": rules[set_id].facts.n_rows}
    )
    return top | {name: np.array(top[name]) for name in _NODE_FIELDS}


def _sample_block_rows(
    config: GrowthConfig, top: Record, block: Record, node_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices, nodes and sample counts of the sampled rows that a root subtree routes to ``node_mask``."""
    sample_counts = config.copies(block["row_id"], top["tree"])
    row_idx = np.flatnonzero(sample_counts > 0)
    x = np.frombuffer(block["x"]).reshape(len(sample_counts), -1).take(row_idx, axis=0)
    node_idx = np.concatenate([row_idx[:0], *map(np.ravel, walk(top, x))])
    selected = np.flatnonzero(node_mask.take(node_idx))
    return (
        row_idx.take(selected),
        node_idx.take(selected),
        sample_counts.take(row_idx.take(selected)),
    )


def _histogram_shape(top: Record, bin_layout: BinLayout) -> tuple[int, int, int]:
    return (
        np.count_nonzero(top["child"] == _OPEN),
        bin_layout.none,
        max(top["n_classes"], 1),
    )


def _build_partition_histograms(
    rules: Mapping[int, GrowthConfig],
    bins: Mapping[int, Record],
    tops: Mapping[int, Record],
    ledger: TaskTracker,
    blocks: Iterator[Record],
) -> Iterator[Record]:
    """Yield ``_HISTOGRAMS`` for open root subtree nodes: per partition if within ``TASK_CELLS``, else per block."""
    bin_layouts, totals, free_cells = (
        {set_id: _build_slots(rules, bins, set_id) for set_id in bins},
        {},
        TASK_CELLS,
    )

    def encode_histogram(part: int, cells: np.ndarray, sums: np.ndarray) -> Record:
        return {
            "part": part,
            "cells": np.diff(cells, prepend=0).tobytes(),
            "sums": sums.tobytes(),
        }

    @ledger.charged
    def aggregate_block(block: Record) -> Iterator[Record]:
        nonlocal free_cells
        set_id, y = block["set_id"], block["y"]
        bin_idx = (
            np.frombuffer(block["places"], bin_layouts[set_id].place_type)
            .reshape(-1, len(y))
            .astype(int)
        )
        if n_classes := rules[set_id].facts.n_classes:
            bin_idx, target = bin_idx * n_classes + y.astype(int), np.zeros(len(y))
        else:
            target = quantize(
                (y - bins[set_id]["centre"]) / (bins[set_id]["scale"] or 1)
            )
        for part, top in (
            (part, top) for part, top in tops.items() if top["set_id"] == set_id
        ):
            is_open, shape = top["child"] == _OPEN, _histogram_shape(
                top, bin_layouts[set_id]
            )
            row_idx, node_idx, sample_counts = _sample_block_rows(
                rules[set_id], top, block, is_open
            )
            weight, size = block["weight"].take(row_idx) * sample_counts, math.prod(
                shape
            )
            offset = ((is_open.cumsum() - 1) * (size // shape[0])).take(node_idx)
            if part not in totals and size <= free_cells:
                totals[part], free_cells = (
                    np.zeros(size, complex),
                    np.zeros(size),
                ), free_cells - size
            # Pack each row's count and weight into a complex number to accumulate both in one operation.
            count_and_weight, total = 1 + 1j * weight, weight * target.take(row_idx)
            if part not in totals:
                yield encode_histogram(
                    part,
                    *aggregate_by_key(
                        bin_idx.take(row_idx, axis=1) + offset, size, weight, total
                    ),
                )
                continue
            for column in bin_idx:
                cells = column.take(row_idx) + offset
                np.add.at(totals[part][0], cells, count_and_weight)
                if not n_classes:
                    np.add.at(totals[part][1], cells, total)

    for block in blocks:
        yield from aggregate_block(block)
    for part, (count_and_weight, total) in totals.items():
        cells = np.flatnonzero(count_and_weight.real)
        yield encode_histogram(
            part,
            cells,
            np.array(
                [
                    count_and_weight.real[cells],
                    count_and_weight.imag[cells],
                    total[cells],
                ]
            ),
        )


def _sum_histograms(
    histograms: pa.Table, top: Record, bin_layout: BinLayout
) -> pa.Table:
    """Sum the partial ``_HISTOGRAMS`` of one subtree."""
    partials = list(records(histograms))
    shape = _histogram_shape(top, bin_layout)
    cells = np.concatenate(
        [np.frombuffer(histogram["cells"], int).cumsum() for histogram in partials]
    )
    sums = np.hstack(
        [
            np.frombuffer(histogram["sums"]).reshape(len(_SUMS), -1)
            for histogram in partials
        ]
    )
    cells, (_, *sums) = aggregate_by_key(cells[None], math.prod(shape), *sums)
    rank, slot, label = np.unravel_index(cells, shape)
    node_idx = np.flatnonzero(top["child"] == _OPEN)[rank]
    return pa.table(
        {"node": node_idx, "slot": slot, "label": label} | dict(zip(_SUMS, sums))
    )


def _pieces(
    rules: Mapping[int, GrowthConfig], tops: Sequence[Record], block: Record
) -> Iterator[Record]:
    """Split a binned block into ``_PIECES``. Each row packs its features, target, weight and a sample count byte."""
    config = rules[block["set_id"]]
    x = np.frombuffer(block["x"]).reshape(len(block["y"]), -1)
    layout, packed = pack(np.column_stack([x, block["y"], block["weight"]]))
    for top in (top for top in tops if top["set_id"] == block["set_id"]):
        row_idx, node_idx, sample_counts = _sample_block_rows(
            config,
            top,
            block,
            (top["child"] == ONWARD) & (top["sizes"] <= config.node_rows),
        )
        if len(row_idx):
            order = node_idx.astype(np.min_scalar_type(len(top["child"]))).argsort(
                kind="stable"
            )
            rows = np.column_stack(
                [
                    packed.take(row_idx.take(order), axis=0),
                    sample_counts.take(order).astype(np.uint8),
                ]
            )
            runs = KeyRuns(node_idx.take(order))
            unique_nodes = node_idx[order[runs.starts]]
            rows = np.array(
                [piece.tobytes() for piece in np.split(rows, runs.starts[1:])], object
            )
            node_fields = {
                "part": top["onward"][unique_nodes],
                "path": top["paths"][unique_nodes],
                "depth": top["depths"][unique_nodes],
            }
            yield block | node_fields | {
                "n_rows": runs.lengths,
                "layout": layout,
                "rows": rows,
            }


def _concat_pieces(pieces: pa.Table) -> Record:
    """Unpack and concatenate a small part's pieces in block order."""
    pieces, rows = pieces.sort_by("block"), []
    fields = zip(*(pieces[name].to_pylist() for name in ("layout", "n_rows", "rows")))
    for layout, group in groupby(fields, lambda piece: piece[0]):
        _, sizes, payloads = zip(*group)
        packed = np.frombuffer(b"".join(payloads), np.uint8).reshape(sum(sizes), -1)
        rows.append(unpack(layout, packed))
        rows[-1][:, -1] *= packed[:, -1]
    rows = np.vstack(rows)
    return next(records(pieces)) | {
        "x": rows[:, :-2],
        "y": rows[:, -2].copy(),
        "weight": rows[:, -1],
    }


def _large_node_entries(
    rules: Mapping[int, GrowthConfig], tops: Sequence[Record], block: Record
) -> Iterator[Record]:
    config = rules[block["set_id"]]
    for top in (top for top in tops if top["set_id"] == block["set_id"]):
        if (
            is_large := (top["child"] == ONWARD) & (top["sizes"] > config.node_rows)
        ).any():
            row_idx, node_idx, _ = _sample_block_rows(config, top, block, is_large)
            weight = block["weight"] * config.copies(block["row_id"], top["tree"])
            weighted_block = block | {"x": np.frombuffer(block["x"]), "weight": weight}
            yield _entries(
                weighted_block,
                config,
                row_idx,
                *(top[name][node_idx] for name in ("paths", "depths", "sizes")),
            )


def _grow_from_entries(grow: Kernel[Record], entries: pa.Table) -> Iterator[Record]:
    return grow(pack_rows(entries.sort_by("row_id")))


def _grow_subtree(
    rules: Mapping[int, GrowthConfig], tier: int, part: Record
) -> Iterator[Record]:
    config = rules[part["set_id"]]
    root = SmallNode(config, get_feature_matrix(part), part["y"])
    yield _build_shard(part, config, tier, 1) | root.grow(
        part["weight"][None], np.array([part["path"]]), part["depth"]
    )


def _init_large_subtree(
    rules: Mapping[int, GrowthConfig], tier: int, part: Record
) -> Iterator[Record]:
    root = zip(
        _NODE_FIELDS, (0, 0.0, 0.0, _OPEN, part["path"], part["depth"], part["n_rows"])
    )
    nodes = {name: [value] for name, value in root} | dict.fromkeys(_VOTE_FIELDS, ())
    yield _build_shard(part, rules[part["set_id"]], tier, 1) | nodes


def _visited_nodes(block: Record) -> np.ndarray:
    return np.vstack(list(walk(block, get_feature_matrix(block)))).ravel()


def _build_block_histograms(
    rules: Mapping[int, GrowthConfig], block: Record
) -> Iterator[Record]:
    """Build histograms for the open nodes of the block's top subtree."""
    facts = rules[block["set_id"]].facts
    node_idx = _visited_nodes(block)
    bin_layout = BinLayout.of_bins(block["bins"], facts, edge_cuts=True)
    n_outputs = max(facts.n_classes, 1)
    row_idx = np.flatnonzero(block["child"][node_idx] == _OPEN)
    y = block["y"][row_idx]
    weight = block["weight"][row_idx]
    scaled = quantize((y - block["centre"]) / (block["scale"] or 1))
    label, target = (y.astype(int), 0) if facts.n_classes else (0, scaled)
    cells = (
        bin_layout.places(get_feature_matrix(block)[row_idx])
        + node_idx[row_idx] * bin_layout.none
    ) * n_outputs + label
    keys, sums = aggregate_by_key(
        cells,
        len(block["child"]) * bin_layout.none * n_outputs,
        weight,
        weight * target,
    )
    coordinates = dict(
        zip(
            ("node", "slot", "label"),
            np.unravel_index(keys, (len(block["child"]), bin_layout.none, n_outputs)),
        )
    )
    yield {"part": block["part"]} | coordinates | dict(
        zip(("n_rows", "weight", "total"), sums)
    )


def _expand_subtree(
    rules: Mapping[int, GrowthConfig],
    ledger: TaskTracker,
    top: pa.Table,
    histograms: pa.Table,
) -> list[Record]:
    return ledger.charged(partial(_split_open_nodes, rules, histograms))(
        next(records(top))
    )


def _split_open_nodes(
    rules: Mapping[int, GrowthConfig], histograms: pa.Table, top: Record
) -> Iterator[Record]:
    """Split a top subtree's open nodes. Nodes that the current bins can't split are rebinned in the next tier."""
    config = rules[top["set_id"]]
    bin_layout = BinLayout.of_bins(top["bins"], config.facts, edge_cuts=True)
    n_classes = config.facts.n_classes
    nodes = [
        dict(zip(_NODE_FIELDS, fields)) for fields in zip(*map(top.get, _NODE_FIELDS))
    ]
    vote_rows = list(zip(*map(top.get, _VOTE_FIELDS)))
    histograms = histograms.sort_by([("slot", "ascending"), ("label", "ascending")])
    for node_idx in np.unique(histograms["node"]):
        histogram = histograms.filter(histograms["node"].to_numpy() == node_idx)
        cells, node = {
            name: histogram[name].to_numpy() for name in histogram.column_names
        }, nodes[node_idx]
        cells["y"] = (
            cells["label"]
            if n_classes
            else top["centre"] + top["scale"] * (cells["total"] / cells["weight"])
        )
        is_terminal = node["depths"] >= config.depth or (
            n_classes and np.ptp(cells["label"]) == 0
        )
        node |= {
            "child": LEAF if is_terminal or node_idx == 0 else ONWARD,
            "sizes": cells["n_rows"].sum() // bin_layout.n_columns,
        }
        splits = (
            ()
            if is_terminal
            else split_large_node(
                config,
                bin_layout,
                cells,
                top["paths"][[node_idx]],
                node_idx == 0 < top["scale"],
            )
        )
        for column, threshold, gain, n_right in splits:
            node |= {
                "column": column,
                "threshold": threshold,
                "gain": gain,
                "child": len(nodes),
            }
            for path, size in zip(
                child_paths(np.array([node["paths"]])),
                (node["sizes"] - n_right, n_right),
            ):
                state = _OPEN if size > config.node_rows else ONWARD
                nodes.append(
                    dict(
                        zip(
                            _NODE_FIELDS,
                            (0, 0.0, 0.0, state, path, node["depths"] + 1, size),
                        )
                    )
                )
            if (node := nodes[-2])["child"] != _OPEN:
                break
        if nodes[node_idx]["child"] == LEAF:
            vote_rows += zip(
                *leaf_votes(
                    np.full(len(histogram), node_idx, int),
                    cells["y"],
                    cells["weight"],
                    n_classes,
                ).values()
            )
    top |= {name: np.array([node[name] for node in nodes]) for name in _NODE_FIELDS}
    top |= dict(zip(_VOTE_FIELDS, map(np.array, zip(*sorted(vote_rows)))))
    yield top | {"onward": _part_ids(top["set_id"], top["paths"])}


def _route_to_next_tier(
    rules: Mapping[int, GrowthConfig], block: Record
) -> Iterator[Record]:
    node_idx = _visited_nodes(block)
    row_idx = np.flatnonzero(block["child"][node_idx] != LEAF)
    node_fields = (
        block[name][node_idx[row_idx]] for name in ("paths", "depths", "sizes")
    )
    yield _entries(block, rules[block["set_id"]], row_idx, *node_fields)


def _vote(meeting: Record) -> Iterator[Record]:
    """Yield the rows to route to the next tier, then each row's vote sums and vote count from this part."""
    row_id = meeting["rows"]["row_id"].to_numpy()
    x = to_matrix(meeting["rows"]["x"])
    total = 0
    for shard in records(meeting["parts"]):
        node_idx, sums, n_votes = map(np.concatenate, zip(*votes(shard, x)))
        total = total + np.column_stack([sums, n_votes])
        row_idx, root_idx = np.nonzero(shard["child"][node_idx] == ONWARD)
        next_parts = shard["onward"][node_idx[row_idx, root_idx]]
        yield meeting | {
            "row_id": row_id[row_idx],
            "part": next_parts,
            "is_vote": False,
            "x": x[row_idx],
        }
    has_votes = total[:, -1] > 0
    yield meeting | {
        "row_id": row_id[has_votes],
        "part": 0,
        "is_vote": True,
        "x": np.asarray_chkfinite(total[has_votes]),
    }


def _union_scoring_rows(training: DataFrame, scoring: DataFrame) -> DataFrame:
    flagged_training = training.withColumn("asks", F.lit(False))
    return flagged_training.unionByName(
        scoring.withColumn("asks", F.lit(True)), allowMissingColumns=True
    )


def _split_training_and_scoring(rows: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split a group from ``_union_scoring_rows`` back into training and scoring rows."""
    is_scoring = rows["asks"].to_numpy()
    return rows.filter(~is_scoring), rows.filter(is_scoring)


def _sum_votes(shards: Iterable[Record], x: np.ndarray) -> np.ndarray:
    """Sum each row's votes across shards. The last column holds the vote count."""
    shard_votes = (
        np.vstack([np.column_stack(batch[1:]) for batch in votes(shard, x)])
        for shard in shards
    )
    return np.asarray_chkfinite(sum(shard_votes), float)


def _grow_and_vote(
    grow: Kernel[Record], ledger: TaskTracker, rows: pa.Table
) -> Iterable[Record]:
    training, scoring = _split_training_and_scoring(rows)
    shards = list(_grow_from_entries(grow, training)) if training else []

    def score_rows(record: Record) -> Iterator[Record]:
        yield record | {
            "row_id": scoring["row_id"].to_numpy(),
            "x": _sum_votes(shards, to_matrix(scoring["x"])),
        }

    base_record = {"set_id": rows["set_id"][0].as_py(), "part": 0, "is_vote": True}
    return ledger.charged(score_rows)(base_record) if shards and scoring else ()


def _index_scoring_block(block: Record) -> Iterator[Record]:
    """Convert a scoring block to ``_BINNED``.

    Stores the row index in ``y`` and the block ID in ``weight`` so that votes can be mapped back to their rows.
    """
    row_idx = np.arange(len(block["row_id"]), dtype=float)
    yield block | {
        "x": block["x"].tobytes(),
        "places": b"",
        "y": row_idx,
        "weight": np.full_like(row_idx, block["block"]),
    }


def _pack_block_votes(
    block: int, part: int, block_row_idx: np.ndarray, sums: np.ndarray
) -> Record:
    row_idx, label = sums.nonzero()
    cells = np.diff(
        block_row_idx.astype(int).take(row_idx) * sums.shape[1] + label, prepend=0
    )
    return {
        "block": block,
        "part": part,
        "cells": cells.tobytes(),
        "sums": sums[row_idx, label].tobytes(),
    }


def _vote_on_pieces(pieces: pa.Table, shard: Record) -> Iterator[Record]:
    rows = _concat_pieces(pieces)
    sums = _sum_votes([shard], rows["x"])
    block_runs = KeyRuns(rows["weight"])
    for start, end in zip(block_runs.starts, block_runs.lasts + 1):
        yield _pack_block_votes(
            int(rows["weight"][start]),
            shard["part"],
            rows["y"][start:end],
            sums[start:end],
        )


def _vote_on_block(tops: Sequence[Record], block: Record) -> Iterator[Record]:
    x = np.frombuffer(block["x"]).reshape(len(block["y"]), -1)
    for top in (top for top in tops if top["set_id"] == block["set_id"]):
        yield _pack_block_votes(
            block["block"], top["part"], block["y"], _sum_votes([top], x)
        )


def _aggregate_block_votes(
    rules: Mapping[int, GrowthConfig], blocks: pa.Table, found: pa.Table
) -> Iterator[Record]:
    """Aggregate one block's ``_BLOCK_VOTES`` into per-row vote totals, summing in part order."""
    for block in records(blocks):
        total = np.zeros(
            (len(block["row_id"]), max(rules[block["set_id"]].facts.n_classes, 1) + 1)
        )
        for part_votes in records(found.sort_by("part")):
            total.ravel()[
                np.frombuffer(part_votes["cells"], int).cumsum()
            ] += np.frombuffer(part_votes["sums"])
        has_votes = total[:, -1] > 0
        yield block | {
            "row_id": block["row_id"][has_votes],
            "part": 0,
            "is_vote": True,
            "x": total[has_votes],
        }
