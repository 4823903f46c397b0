"""Batch scoring of shallow boosted trees using bitmask lookups instead of tree traversal (Lucchese et al., 2015).

Each leaf of a tree maps to one bit of a mask, from left to right. A split that sends a row right eliminates the leaves
of its left subtree, and the row's exit leaf is the first one that remains. The leaves eliminated by a column's splits
depend only on which threshold interval contains the row's value, so a single lookup covers all trees.
"""

from typing import NamedTuple, Self

import numpy as np

from tabscout.learners.trees import PATHS_PER_STEP
from tabscout.operators.records import Record

MAX_DEPTH = 6
MAX_MASKS = 2**22


class _ColumnMasks(NamedTuple):
    """One column's lookup table: ``masks[n]`` holds each tree's remaining leaves for bin ``n`` of ``cuts``."""

    no: int
    is_number: bool
    cuts: np.ndarray
    masks: np.ndarray

    def places(self, x: np.ndarray) -> np.ndarray:
        values = x[:, self.no]
        bins = self.cuts.searchsorted(values)
        return bins * (
            values <= (np.inf if self.is_number else self.cuts.take(bins - 1) + 1)
        )


class LeafMasks(NamedTuple):
    """Lookup tables for the ``columns`` a booster splits on, and its leaf ``values`` indexed by tree and bit."""

    columns: list[_ColumnMasks]
    values: np.ndarray

    @classmethod
    def of(cls, model: Record) -> Self | None:
        """Build the masks, or return ``None`` if the trees have no splits or exceed ``MAX_DEPTH`` or ``MAX_MASKS``."""
        child, n_trees = model["child"], model["n_roots"]
        tree = np.arange(len(child))
        first_bit = np.zeros(len(child), int)
        span = np.full(len(child), 1 << MAX_DEPTH)
        frontier, depth = np.arange(n_trees), 0
        while len(parent := frontier[child[frontier] >= 0]):
            if (depth := depth + 1) > MAX_DEPTH:
                return None
            frontier = child[parent] + np.array([[0], [1]])
            tree[frontier], span[frontier] = tree[parent], span[parent] // 2
            first_bit[frontier] = (
                first_bit[parent],
                first_bit[parent] + span[parent] // 2,
            )
        first_bit = first_bit >> MAX_DEPTH - depth
        span = span >> MAX_DEPTH - depth
        split_nodes = np.flatnonzero(child >= 0)
        dtype = np.min_scalar_type((1 << (1 << depth)) - 1)
        columns = []
        n_masks = 0
        for col_idx in np.unique(model["column"][split_nodes]):
            nodes = split_nodes[model["column"][split_nodes] == col_idx]
            is_numeric = col_idx < model["n_numbers"]
            thresholds, threshold_idx = np.unique(
                model["threshold"][nodes], return_inverse=True
            )
            if (n_masks := n_masks + (len(thresholds) + 1) * n_trees) > MAX_MASKS:
                return None
            eliminated = np.zeros((len(thresholds) + 1, n_trees), dtype)
            np.bitwise_or.at(
                eliminated,
                (threshold_idx + 1, tree[nodes]),
                (((1 << span[nodes] // 2) - 1) << first_bit[nodes]).astype(dtype),
            )
            columns.append(
                _ColumnMasks(
                    col_idx,
                    is_numeric,
                    thresholds,
                    ~(
                        np.bitwise_or.accumulate(eliminated)
                        if is_numeric
                        else eliminated
                    ),
                )
            )
        leaf_values = np.zeros((n_trees, 1 << depth))
        leaf_values[tree[model["leaf"]], first_bit[model["leaf"]]] = model["share"]
        return cls(columns, leaf_values) if columns else None

    def margins(self, x: np.ndarray, n_outputs: int) -> np.ndarray:
        """Sum each row's leaf values per output. Trees are assigned to outputs round-robin and summed in order."""
        (n_trees, n_bits), column_bins = self.values.shape, [
            column.places(x) for column in self.columns
        ]
        offsets = np.arange(n_trees) * n_bits - 1
        batch_size = max(1, PATHS_PER_STEP // n_trees)
        margins = np.zeros((len(x), n_outputs))
        for start in range(0, len(x), batch_size):
            masks = (
                column.masks.take(bins[start : start + batch_size], axis=0)
                for column, bins in zip(self.columns, column_bins)
            )
            remaining = next(masks)
            for mask in masks:
                remaining &= mask
            leaf_values = self.values.take(
                offsets + np.bitwise_count(remaining ^ (remaining - 1))
            )
            margins[start : start + batch_size] += leaf_values.reshape(
                len(remaining), -1, n_outputs
            ).cumsum(axis=1)[:, -1]
        return margins
