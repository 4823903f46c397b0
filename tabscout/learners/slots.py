"""Feature bins and candidate splits for tree learners."""

from collections.abc import Mapping, Sequence
from typing import Self

import numpy as np

from tabscout.learners.sets import SetMetadata


class BinLayout:
    """The bins of all columns, numbered consecutively. Each row has one bin index per column.

    Each bin is also a candidate split, or *slot*. Slot ``s`` routes rows in bins ``s`` to ``last[s]`` to the right child:
    values above ``threshold[s]``, or a single category. The per-row cost is therefore independent of column cardinality.
    ``feature`` indexes numeric and one-hot features, with -1 for unseen categories. The slot ``none`` routes all rows left.
    """

    def __init__(
        self,
        lower_bounds: Sequence[np.ndarray],
        upper_bounds: Sequence[np.ndarray],
        facts: SetMetadata,
    ):
        """Build the layout from each column's bin bounds. For a categorical bin, both bounds are the category index."""
        self.n_numbers = facts.n_numbers
        self.n_columns = facts.n_columns
        self.n_features = facts.n_features
        self.starts = np.cumsum([0, *map(len, lower_bounds)])
        self.none = int(self.starts[-1])
        self.low = np.concatenate([*lower_bounds, [0.0]])
        self.high = np.concatenate([*upper_bounds, [0.0]])
        self.column = np.append(
            np.arange(self.n_columns).repeat(np.diff(self.starts)), 0
        )
        self.is_category, slot = self.column >= self.n_numbers, np.arange(self.none + 1)
        self.first = np.where(self.is_category, slot, self.starts[self.column])
        self.last = np.where(self.is_category, slot, self.starts[self.column + 1] - 1)
        self.threshold = self.between(slot - 1, slot)
        category_index = np.where(self.is_category, self.low, 0).astype(int)
        feature_offsets = np.cumsum([0, *[1] * self.n_numbers, *facts.categories])
        self.feature = np.where(
            category_index < 0, -1, feature_offsets[self.column] + category_index
        )

    @classmethod
    def of_bins(
        cls, bins: Sequence[Mapping] | None, facts: SetMetadata, edge_cuts: bool
    ) -> Self:
        """Build a layout from ``find_bins`` output. With ``edge_cuts``, the minimum and maximum get their own bins."""
        lower_bounds, upper_bounds = [], []
        for column in bins or []:
            values = np.array(column["values"])
            if edge_cuts and not column["exact"]:
                values = np.union1d(
                    values, [column["low"], np.nextafter(column["high"], -np.inf)]
                )
            lower_bounds.append(
                values if column["exact"] else np.append(column["low"], values)
            )
            upper_bounds.append(
                values if column["exact"] else np.append(values, column["high"])
            )
        category_indices = [
            np.arange(-1.0, cardinality) for cardinality in facts.categories
        ]
        return cls(
            lower_bounds + category_indices, upper_bounds + category_indices, facts
        )

    @classmethod
    def of_rows(cls, x: np.ndarray, facts: SetMetadata) -> Self:
        """Build a layout with one bin per distinct value in each column of ``x``."""
        values = [np.unique(column) for column in x.T]
        return cls(values, values, facts)

    def cuts(self, column: int) -> np.ndarray:
        return self.threshold[self.starts[column] + 1 : self.starts[column + 1]]

    def places(self, x: np.ndarray) -> np.ndarray:
        """Return the bin indices of ``x``, with shape ``(n_columns, n_rows)``."""
        bin_indices = [
            self.starts[i] + self.cuts(i).searchsorted(column)
            for i, column in enumerate(x.T)
        ]
        return np.array(bin_indices, self.place_type)

    @property
    def place_type(self) -> np.dtype:
        return np.min_scalar_type(self.none)

    def between(self, lower_slot: np.ndarray, slot: np.ndarray) -> np.ndarray:
        """Return thresholds midway between ``lower_slot`` and ``slot``. A category's threshold is just below its index."""
        lower = self.high[lower_slot]
        upper = self.low[slot]
        midpoint = lower / 2 + upper / 2
        return np.where(
            self.is_category[slot],
            upper - 0.5,
            np.where(midpoint < upper, midpoint, lower),
        )

    def go_right(
        self,
        bin_indices: np.ndarray,
        slot: np.ndarray,
        node: np.ndarray,
        row: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the rows that their node's split ``slot`` routes to the right child."""
        bin_index = bin_indices.take(
            (self.column.take(slot) * bin_indices.shape[1]).take(node) + row
        )
        return (slot.take(node) <= bin_index) & (
            bin_index <= self.last.take(slot).take(node)
        )
