"""Forest split finding by Gini impurity or squared error, with features sampled by hashing each node's path.

The search operates on *entries*, which are weighted targets sorted by node and bin. A small node has an entry per row
and sampled column, while a large node uses the entries of its histogram.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np

from tabscout.learners.arrays import (
    KeyRuns,
    compact_keys,
    hash_ids,
    quantize,
    aggregate_by_key,
    uniform,
    uniform_rows,
)
from tabscout.learners.sets import SetMetadata
from tabscout.learners.slots import BinLayout
from tabscout.learners.trees import LEAF
from tabscout.operators.records import Record

# CDF of Poisson(1), which models how many times a row appears in a bootstrap sample.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])


class GrowthConfig(NamedTuple):
    """Tree growth settings. A node samples about ``tries`` features, quadrupling that whenever none yields a split.

    A node with at most ``node_rows`` rows counts as small, and a single task grows its entire subtree.
    """

    facts: SetMetadata
    depth: float
    tries: int
    random_cuts: bool
    bootstrap: bool
    node_rows: int

    def copies(self, row_id: np.ndarray, tree_id: int) -> np.ndarray:
        return self.samples(row_id, [tree_id])[0]

    def samples(self, row_id: np.ndarray, tree_ids: Sequence[int]) -> np.ndarray:
        """Return how many times each of the given trees samples each row."""
        if not self.bootstrap:
            return np.ones((len(tree_ids), len(row_id)), int)
        return _POISSON_CDF.searchsorted(
            uniform_rows(row_id, self.facts.seed, tree_ids)
        )

    def root_paths(self, tree_ids: np.ndarray) -> np.ndarray:
        return hash_ids(tree_ids, self.facts.seed).view(np.int64)

    def draws(
        self,
        salts: np.ndarray,
        paths: np.ndarray,
        max_features: np.ndarray,
        node: np.ndarray | int = 0,
    ) -> np.ndarray:
        """Return whether each feature, identified by its salt, is sampled at its ``node``, an index into ``paths``."""
        cutoff = (
            (np.minimum(max_features, self.facts.n_features) << 32) - 1
        ) // self.facts.n_features
        return salts * paths.astype(np.uint32).take(node) <= cutoff.astype(
            np.uint32
        ).take(node)


def child_paths(paths: np.ndarray) -> np.ndarray:
    return hash_ids((paths[:, None] ^ (0, 1)).ravel()).view(np.int64)


def leaf_votes(
    leaf: np.ndarray, y: np.ndarray, weight: np.ndarray, n_classes: int
) -> Record:
    """Return each leaf's class proportions, or its mean target for regression."""
    n_outputs = max(n_classes, 1)
    keys = leaf * n_outputs + (y.astype(int) if n_classes else 0)
    fraction = weight / np.bincount(leaf, weight)[leaf]
    keys, (_, sums) = aggregate_by_key(
        keys[None],
        keys.max(initial=0),
        fraction if n_classes else fraction * (y - y[:1]),
    )
    return {
        "leaf": keys // n_outputs,
        "label": keys % n_outputs,
        "share": sums if n_classes else sums + y[:1],
    }


class SmallNode:
    """Grows entire subtrees from rows that fit in one task, with a candidate split between all adjacent values."""

    def __init__(self, config: GrowthConfig, x: np.ndarray, y: np.ndarray):
        self.rule = config
        self.y = y
        self.slots = BinLayout.of_rows(x, config.facts)
        self.places = self.slots.places(x)
        self.salts = _feature_salts(self.slots).take(self.places)

    def grow(
        self, sample_weights: np.ndarray, paths: np.ndarray, root_depth: int
    ) -> Record:
        """Grow one subtree per row of ``sample_weights`` and return their nodes and leaf votes."""
        config, layout = self.rule, self.slots
        frontier_idx, row = sample_weights.nonzero()
        weight, n_nodes = sample_weights[frontier_idx, row], len(paths)
        frontier = np.arange(n_nodes)
        depths = np.full(n_nodes, root_depth)
        max_features = np.full(n_nodes, config.tries)
        splits, leaf_samples = [], []
        while len(frontier):
            targets = _Targets.of(
                frontier_idx,
                self.y.take(row),
                weight,
                len(frontier),
                config.facts.n_classes,
            )
            is_active = (targets.spread > 0) & (depths < config.depth)
            parent, best_bin, threshold, gain = self._best_splits(
                frontier_idx, row, targets, is_active, paths, max_features
            )
            children = np.arange(n_nodes, n_nodes + 2 * len(parent))
            splits.append(
                (
                    frontier[parent],
                    layout.column[best_bin],
                    threshold,
                    gain,
                    children[::2],
                )
            )
            is_active[parent] = False
            (retried,) = (is_active & (max_features < layout.n_features)).nonzero()

            successor = np.full(len(frontier), -1)
            split_bin = np.full(len(frontier), layout.none)
            successor[parent], split_bin[parent] = children[::2] - n_nodes, best_bin
            successor[retried] = len(children) + np.arange(len(retried))
            has_successor = successor.take(frontier_idx) >= 0
            (done,), (remaining,) = (~has_successor).nonzero(), has_successor.nonzero()
            leaf_samples.append(
                (
                    frontier.take(frontier_idx.take(done)),
                    self.y.take(row.take(done)),
                    weight.take(done),
                )
            )
            frontier_idx = frontier_idx.take(remaining)
            row = row.take(remaining)
            weight = weight.take(remaining)
            frontier_idx = successor.take(frontier_idx) + layout.go_right(
                self.places, split_bin, frontier_idx, row
            )
            frontier, n_nodes = np.concatenate(
                [children, frontier[retried]]
            ), n_nodes + len(children)
            paths = np.concatenate([child_paths(paths[parent]), paths[retried]])
            depths = np.concatenate([depths[parent].repeat(2) + 1, depths[retried]])
            max_features = np.concatenate(
                [np.full(len(children), config.tries), 4 * max_features[retried]]
            )

        parent, *fields = map(np.concatenate, zip(*splits))
        defaults = {"column": 0, "threshold": 0.0, "gain": 0.0, "child": LEAF}
        nodes = {name: np.full(n_nodes, default) for name, default in defaults.items()}
        for name, values in zip(nodes, fields):
            nodes[name][parent] = values
        return nodes | leaf_votes(
            *map(np.concatenate, zip(*leaf_samples)), config.facts.n_classes
        )

    def _best_splits(
        self,
        frontier_idx: np.ndarray,
        row: np.ndarray,
        targets: "_Targets",
        is_active: np.ndarray,
        paths: np.ndarray,
        max_features: np.ndarray,
    ) -> tuple:
        """Return the frontier indices of the splittable nodes, with the best bin, threshold and gain of each."""
        (active,) = is_active.take(frontier_idx).nonzero()
        node = frontier_idx.take(active)
        active_rows = row.take(active)
        (sampled,) = (
            self.rule.draws(
                self.salts.take(active_rows, axis=1), paths, max_features, node
            )
            .ravel()
            .nonzero()
        )
        column = sampled // max(len(active), 1)
        active_idx = sampled - column * len(active)
        bins = self.places.take(column * len(self.y) + active_rows.take(active_idx))
        # Sorting is much faster than argsort, so pack each entry's sample index into the low bits of its sort key.
        index_bits = len(frontier_idx).bit_length()
        sort_keys = np.sort(
            (bins.astype(int) << index_bits)
            + ((node * self.slots.none << index_bits) + active).take(active_idx)
        )
        sample_idx = sort_keys & (1 << index_bits) - 1
        node = frontier_idx.take(sample_idx)
        bins = (sort_keys >> index_bits) - node * self.slots.none
        candidates, gain = _compute_split_gains(
            self.rule, self.slots, node, bins, targets.at(sample_idx), paths
        )
        best = KeyRuns(node.take(candidates)).first_maxima(gain)
        candidates = candidates.take(best)
        return (
            node[candidates],
            bins[candidates],
            self.slots.between(bins[candidates - 1], bins[candidates]),
            gain[best],
        )


def split_large_node(
    config: GrowthConfig,
    layout: BinLayout,
    histogram: Record,
    path: np.ndarray,
    is_impure: bool,
) -> Iterator[tuple[int, float, float, int]]:
    """Yield the column, threshold, gain and right-child row count of a node's best split, given its ``histogram``.

    Categorical splits are one-vs-rest, so a deep tree may need thousands in sequence. Splitting off one category leaves
    the other categories' sums unchanged, so the splits of successive left children are also yielded as long as they use
    the same column. Other columns are compared using the gains computed at the first node.
    """
    bins = histogram["slot"]
    salts = _feature_salts(layout)[histogram["slot"]]
    gains = np.full(len(bins), -1.0)
    active = np.arange(len(bins))
    n_copies = layout.n_columns
    column = None
    while True:
        node = np.zeros(len(active), int)
        targets = _Targets.of(
            node,
            histogram["y"][active],
            histogram["weight"][active],
            1,
            config.facts.n_classes,
            n_copies,
        )
        if not (targets.spread[0] or is_impure):
            return
        candidates, gain = _compute_split_gains(
            config, layout, node, bins[active], targets, path
        )
        gains[active[candidates]] = gain
        if gains.max() < 0:
            return
        max_features = np.array([config.tries])
        while (
            sampled_gains := np.where(
                config.draws(salts, path, max_features), gains, -1
            )
        ).max() < 0:
            max_features *= 4
        best = sampled_gains.argmax()
        best_bin = bins[best]
        if column not in (None, layout.column[best_bin]):
            return
        column = layout.column[best_bin]
        goes_right = (best_bin <= bins) & (bins <= layout.last[best_bin])
        yield column, float(layout.between(bins[best - 1], best_bin)), gains[
            best
        ], histogram["n_rows"][goes_right].sum()
        if not layout.is_category[best_bin] or config.depth < math.inf:
            return
        in_column = layout.column[bins] == column
        active = active[(in_column & ~goes_right)[active]]
        n_copies = 1
        path = child_paths(path)[:1]
        is_impure = False
        gains[in_column] = -1


class _Targets(NamedTuple):
    """Per-entry ``label``, ``weight`` and ``pull``, and per-node ``size``, ``purity`` and ``spread`` (0 if pure).

    ``pull`` is the entry's weight times the total weight of its class in the node. For regression, it is the weighted
    deviation from the node mean, divided by ``spread``.
    """

    label: np.ndarray
    weight: np.ndarray
    pull: np.ndarray
    size: np.ndarray
    purity: np.ndarray | None
    spread: np.ndarray

    @classmethod
    def of(
        cls,
        node: np.ndarray,
        y: np.ndarray,
        weight: np.ndarray,
        n_nodes: int,
        n_classes: int,
        n_copies: int = 1,
    ) -> Self:
        """Compute target statistics from entries that count each row ``n_copies`` times."""
        node_weight = np.bincount(node, weight, n_nodes).clip(min=1e-300)
        if n_classes:
            label = y.astype(np.min_scalar_type(n_classes))
            _, key_idx = compact_keys(node * n_classes + label, n_nodes * n_classes)
            class_weight = np.bincount(key_idx, weight).take(key_idx)
            purity = (
                np.bincount(node, weight * class_weight, n_nodes)
                / node_weight
                / node_weight
            )
            spread = np.sign(
                np.bincount(node, class_weight < node_weight.take(node), n_nodes)
            )
            return cls(
                label,
                weight,
                weight * class_weight / n_copies,
                node_weight / n_copies,
                purity,
                spread,
            )
        # Shift each node by one of its own targets so that a constant node has exactly zero deviation.
        reference = np.zeros(n_nodes)
        reference[node] = y
        shifted = y - reference.take(node)
        residual = weight * (
            shifted
            - (np.bincount(node, weight * shifted, n_nodes) / node_weight).take(node)
        )
        spread = np.asarray_chkfinite(
            np.bincount(node, np.abs(residual), n_nodes) / node_weight
        )
        return cls(
            y,
            weight,
            quantize(residual / spread.clip(min=1e-300).take(node)),
            node_weight / n_copies,
            None,
            spread,
        )

    def at(self, indices: np.ndarray) -> Self:
        return self._replace(
            label=self.label.take(indices),
            weight=self.weight.take(indices),
            pull=self.pull.take(indices),
        )


def _feature_salts(layout: BinLayout) -> np.ndarray:
    return hash_ids(layout.feature).astype(np.uint32) | 1


def _compute_split_gains(
    config: GrowthConfig,
    layout: BinLayout,
    node: np.ndarray,
    bins: np.ndarray,
    targets: _Targets,
    paths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate splits, as indices of the right child's first entry, and the impurity decrease of each.

    With n rows in the node and r in the right child, the decrease is ``n / (r (n - r))`` times the squared distance
    between the right child's class weights (or target sum) and their expected value for r rows of the node.
    """
    feature = layout.feature.take(bins)
    group_key = node * (layout.n_features + 1) + feature
    groups = KeyRuns(group_key)
    right_weight = groups.suffix_sums(targets.weight)
    node_weight = targets.size.take(node)
    is_bin_start = groups.is_start.copy()
    is_bin_start[1:] |= bins[1:] != bins[:-1]
    (candidates,) = (
        is_bin_start & (right_weight < node_weight) & (feature >= 0)
    ).nonzero()
    if config.random_cuts:
        candidate_runs = KeyRuns(group_key.take(candidates))
        first = candidates.take(candidate_runs.starts)
        candidates = candidates.take(
            candidate_runs.starts
            + (
                uniform(paths[node[first]] + feature[first]) * candidate_runs.lengths
            ).astype(int)
        )
        group_idx = groups.spread(np.arange(len(groups.starts))).take(candidates)

    def sum_right(values: np.ndarray) -> np.ndarray:
        return (
            groups.suffix_sums_at(values, candidates, group_idx)
            if config.random_cuts
            else groups.suffix_sums(values).take(candidates)
        )

    split_node = node.take(candidates)
    right_weight = right_weight.take(candidates)
    node_weight = node_weight.take(candidates)
    right_sum = sum_right(targets.pull)
    if config.facts.n_classes:
        # An entry's contribution to the sum of squared class weights is the increase in its own class's square.
        order = targets.label.argsort(kind="stable")
        class_suffix_sums = np.empty(len(bins))
        class_runs = KeyRuns(
            (group_key * config.facts.n_classes + targets.label).take(order)
        )
        class_suffix_sums[order] = class_runs.suffix_sums(targets.weight.take(order))
        sum_squares = sum_right(
            targets.weight * (2 * class_suffix_sums - targets.weight)
        )
        squared_distance = (
            sum_squares
            + right_weight
            * (
                right_weight * targets.purity.take(split_node)
                - 2 * right_sum / node_weight
            )
        ).clip(min=0)
    else:
        squared_distance = (right_sum * targets.spread.take(split_node)) ** 2
    return candidates, squared_distance * node_weight / (
        right_weight * (node_weight - right_weight)
    )
