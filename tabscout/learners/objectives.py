"""Boosting objectives: squared error, log loss, and LambdaMART for ranking."""

from collections.abc import Callable
from functools import partial

import numpy as np

from tabscout.learners.arrays import KeyRuns, narrowed, softmax

# Maps margins, indexed by output and row, to the gradient and hessian of the loss at each margin.
type Derivatives = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def derivatives(y: np.ndarray, n_classes: int, group: np.ndarray | None) -> Derivatives:
    if group is not None:
        return _RankingObjective(group, y).derivatives
    if n_classes:
        return partial(_log_loss, y.astype(np.min_scalar_type(n_classes)), n_classes)
    return partial(_squared_error, y)


def _squared_error(y: np.ndarray, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return margins - y, np.ones_like(margins)


def _log_loss(
    y: np.ndarray, n_classes: int, margins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    p = softmax(margins, axis=0) if n_classes > 2 else (1 + np.tanh(margins / 2)) / 2
    is_class = y == np.arange(n_classes)[-len(margins) :, None]
    return p - is_class, p * (1 - p) * min(len(margins), 2)


class _RankingObjective:
    """LambdaMART objective: weights each within-group pair of differing relevance by the NDCG change of a swap.

    A group holds the few learners evaluated on one dataset. Gains are relative to the group's lowest relevance, since
    only within-group differences matter. Groups are laid out as matrix columns, largest first, so pairs can be
    addressed as slices without being materialized.
    """

    def __init__(self, group: np.ndarray, relevance: np.ndarray):
        groups = KeyRuns(group)
        order = np.argsort(-groups.lengths, kind="stable")
        self.starts = narrowed(groups.starts[order])
        # counts[i] is the number of groups with more than i rows.
        self.counts = np.bincount(groups.lengths)[:0:-1].cumsum()[::-1]
        row_idx = self._rows(len(relevance))
        gain = np.append(
            relevance - groups.spread(np.minimum.reduceat(relevance, groups.starts)), 0
        ).take(row_idx)
        ideal_dcg = sum(gain * self._discounts(gain))
        self.gain = narrowed(gain)
        self.ideal = np.where(ideal_dcg > 0, ideal_dcg, 1)

    def derivatives(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return pairwise logistic gradients and hessians, weighted by the change in NDCG (Burges, 2010)."""
        row_idx = self._rows(margins.shape[1])
        gain = self.gain.astype(float)
        scores = margins[0].take(row_idx, mode="clip")
        discount, (gradient, hessian) = self._discounts(scores), np.zeros(
            (2, *row_idx.shape)
        )
        for earlier, current in self._pairs():
            gain_delta = (gain[earlier] - gain[current]) / self.ideal[current[1]]
            inversion_prob = (
                1
                - np.tanh(np.sign(gain_delta) * (scores[earlier] - scores[current]) / 2)
            ) / 2
            lambdas = (
                inversion_prob
                * gain_delta
                * np.abs(discount[earlier] - discount[current])
            )
            pair_hessian = 2 * np.abs(lambdas) * (1 - inversion_prob)
            gradient[earlier] -= lambdas
            hessian[earlier] += pair_hessian
            gradient[current], hessian[current] = lambdas.sum(axis=0), pair_hessian.sum(
                axis=0
            )
        row_derivatives = np.empty((2, margins.shape[1] + 1))
        row_derivatives[0][row_idx], row_derivatives[1][row_idx] = gradient, hessian
        return row_derivatives[0, :-1], row_derivatives[1, :-1]

    def _rows(self, n_rows: int) -> np.ndarray:
        """Return the row index at each position of each group, padding shorter groups with ``n_rows``."""
        in_group = np.arange(len(self.starts)) < self.counts[:, None]
        return np.where(
            in_group, self.starts + np.arange(len(self.counts))[:, None], n_rows
        )

    def _pairs(self) -> list[tuple]:
        """Return (earlier rows, current row) slices for each position after the first, over the groups that have it."""
        return [
            (np.s_[:position, :count], np.s_[position, :count])
            for position, count in enumerate(self.counts[1:], 1)
        ]

    def _discounts(self, scores: np.ndarray) -> np.ndarray:
        """Return ``1 / log2(1 + rank)`` for every row within its group. On ties, the earlier row ranks first."""
        ranks = np.zeros(scores.shape, np.min_scalar_type(len(scores)))
        for earlier, current in self._pairs():
            is_outranked = scores[earlier] < scores[current]
            ranks[earlier] += is_outranked
            ranks[current] = (~is_outranked).sum(axis=0, dtype=ranks.dtype)
        return (1 / np.log2(2.0 + np.arange(len(scores)))).take(ranks)
