"""Batched gradient boosting split search over many small datasets.

A dataset of a hundred rows has about as many bins as values, so histograms save no work and NumPy call overhead
dominates. Bins are instead indexed globally across datasets, and one prefix sum covers every node of every dataset.
"""

from collections.abc import Sequence

import numpy as np

from tabscout.learners.arrays import KeyRuns
from tabscout.learners.slots import BinLayout


class SortedCells:
    """Presorted split finder. An *entry* is a (row, output) pair, and a *cell* is an entry's bin in one column.

    The cells of each open node are contiguous and sorted by bin. Dataset ``s`` has its root nodes starting at
    ``s * n_outputs`` and its bins starting at ``starts[s]``. The sentinel bin ``none`` sends every row left.
    """

    def __init__(
        self, layouts: Sequence[BinLayout], places: Sequence[np.ndarray], n_outputs: int
    ):
        sizes = [matrix.shape[1] for matrix in places]
        self.starts = np.cumsum([0, *(layout.none + 1 for layout in layouts)])
        self.none = int(self.starts[-1]) - 1
        bin_arrays = []
        cell_arrays = []
        n_rows = n_cells = n_features = 0
        for layout, matrix, size, start in zip(layouts, places, sizes, self.starts):
            feature = n_features + layout.feature % (layout.n_features + 1)
            origin = n_cells - n_rows + layout.column * size
            bin_arrays.append(
                (
                    start + layout.first,
                    start + layout.last,
                    feature,
                    origin,
                    np.full(layout.none + 1, layout.n_columns),
                )
            )
            bin_ids = start + matrix.ravel().astype(int)
            order = bin_ids.argsort(kind="stable")
            cell_arrays.append((bin_ids, bin_ids.take(order), n_rows + order % size))
            n_rows = n_rows + size
            n_cells = n_cells + matrix.size
            n_features = n_features + layout.n_features + 1
        self.first, self.last, self.feature, self.origin, self.n_columns = map(
            np.concatenate, zip(*bin_arrays)
        )
        self.origin[self.none] = 0
        self.places, sorted_bins, sorted_rows = map(np.concatenate, zip(*cell_arrays))
        output_idx = np.arange(n_outputs)[:, None]
        self.all_cells = (output_idx * n_rows + sorted_rows).ravel(), np.tile(
            sorted_bins, n_outputs
        )
        self.row = np.tile(np.arange(n_rows), n_outputs)
        self.node = self.roots = (
            np.arange(len(sizes)).repeat(sizes) * n_outputs + output_idx
        ).ravel()
        self.entry, self.slot = self.all_cells

    def start(self, sample_mask: np.ndarray) -> None:
        """Reset all rows to their root nodes, keeping cells only for the rows in ``sample_mask``."""
        (sampled_idx,) = sample_mask.take(self.row).take(self.all_cells[0]).nonzero()
        self.node, self.entry, self.slot = self.roots, *(
            array.take(sampled_idx) for array in self.all_cells
        )

    def best_splits(
        self,
        grad_hess: np.ndarray,
        feature_mask: np.ndarray,
        min_rows: int,
        min_weight: float,
        l2_penalty: float,
        min_gain: float,
    ) -> tuple:
        """Return each node's id, best split and gain, and the row count, gradient and hessian of both children.

        ``grad_hess`` packs each entry's gradient and hessian into one complex number. ``feature_mask`` marks the
        features of each dataset that are eligible for splitting.
        """

        def leaf_score(sums: np.ndarray) -> np.ndarray:
            return sums.real * sums.real / (sums.imag + l2_penalty)

        prefix_sums = np.zeros(len(self.entry) + 1, complex)
        node_keys = (self.node * self.none).take(self.entry)
        grad_hess.take(self.entry).cumsum(out=prefix_sums[1:])
        bins = KeyRuns(node_keys + self.slot)
        node_keys = node_keys.take(bins.starts)
        bin_ids = self.slot.take(bins.starts)
        nodes = KeyRuns(node_keys)
        features = KeyRuns(node_keys + self.first.take(bin_ids))
        node_starts = bins.starts.take(nodes.starts)
        feature_ends = features.spread(bins.lasts.take(features.lasts) + 1)
        n_rows = (
            bins.lasts.take(nodes.lasts) + 1 - node_starts
        ) // self.n_columns.take(self.slot.take(node_starts))
        total = prefix_sums.take(node_starts + n_rows) - prefix_sums.take(node_starts)
        n_right = feature_ends - bins.starts
        right = prefix_sums.take(feature_ends) - prefix_sums.take(bins.starts)
        left = nodes.spread(total) - right
        is_valid = feature_mask.take(self.feature.take(bin_ids)) & (
            np.minimum(left.imag, right.imag) >= min_weight
        )
        is_valid &= (n_right >= min_rows) & (n_right <= nodes.spread(n_rows - min_rows))
        scores = (leaf_score(left) + leaf_score(right)) * is_valid
        best = nodes.first_maxima(scores)
        gain = scores.take(best) - leaf_score(total)
        should_split = gain > min_gain
        best_bin = bin_ids.take(best)
        midpoint = np.maximum(
            np.minimum((bin_ids.take(best - 1) + best_bin) // 2 + 1, best_bin),
            self.first.take(best_bin),
        )
        n_right = n_right.take(best) * should_split
        right = right.take(best) * should_split
        left = total - right
        child_stats = np.column_stack(
            [n_rows - n_right, left.real, left.imag, n_right, right.real, right.imag]
        )
        return (
            node_keys.take(best) // self.none,
            np.where(should_split, midpoint, self.none),
            gain * should_split,
            child_stats,
        )

    def descend(self, split_bins: np.ndarray, open_nodes: np.ndarray) -> None:
        """Move every row to its child node, and stably partition the open nodes' cells into left and right."""
        threshold = split_bins.take(self.node)
        bin_ids = self.places.take(self.origin.take(threshold) + self.row)
        self.node = 2 * self.node + (
            (threshold <= bin_ids) & (bin_ids <= self.last.take(threshold))
        )
        if len(open_nodes):
            node_sides = np.full(2 * len(split_bins), -1, np.int8)
            node_sides[open_nodes] = open_nodes % 2
            cell_sides = node_sides.take(self.node).take(self.entry)
            order = np.concatenate(
                [np.flatnonzero(cell_sides == 0), np.flatnonzero(cell_sides == 1)]
            )
            self.entry, self.slot = self.entry.take(order), self.slot.take(order)
