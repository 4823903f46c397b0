"""NumPy helpers shared by the learner kernels."""

from collections.abc import Iterable

import numpy as np

# Values are rounded to this binary fixed-point scale so sums are exact regardless of the order tasks add them in.
QUANTIZATION_SCALE = 2.0**20


def quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values * QUANTIZATION_SCALE) / QUANTIZATION_SCALE


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast counts to the smallest dtype that fits, or floats to float32, if the cast is lossless."""
    downcast = values.astype(
        np.float32
        if values.dtype.kind == "f"
        else np.min_scalar_type(values.max(initial=0))
    )
    return downcast if np.array_equal(downcast, values) else values


def hash_ids(ids: np.ndarray, *seeds: int) -> np.ndarray:
    """Compute a deterministic 64-bit hash of each id and the seeds, using the SplitMix64 mixing function."""
    return _splitmix64(ids, np.uint64(hash(seeds) % 2**64))


def _splitmix64(ids: np.ndarray, offset: np.ndarray | np.uint64) -> np.ndarray:
    bits = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + offset
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits = (bits ^ (bits >> shift)) * np.uint64(multiplier)
    return bits ^ (bits >> 31)


def uniform(ids: np.ndarray, *seeds: int) -> np.ndarray:
    """Scale the output of ``hash_ids`` to uniform floats in [0, 1)."""
    return (hash_ids(ids, *seeds) >> 11) / 2.0**53


def uniform_rows(ids: np.ndarray, seed: int, row_seeds: Iterable[int]) -> np.ndarray:
    """Return a matrix with one row of ``uniform(ids, seed, row_seed)`` per row seed."""
    offsets = np.array(
        [hash((seed, row_seed)) % 2**64 for row_seed in row_seeds], np.uint64
    )
    return (_splitmix64(ids, offsets[:, None]) >> 11) / 2.0**53


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis, keepdims=True))
    return weights / weights.sum(axis, keepdims=True)


def compact_keys(
    keys: np.ndarray, upper_bound: int
) -> tuple[np.ndarray | None, np.ndarray]:
    """Convert keys below ``upper_bound`` to bin indices for counting.

    Return ``(unique_keys, inverse_indices)`` if the keys are sparse, and ``(None, keys)`` otherwise.
    """
    return (
        np.unique(keys, return_inverse=True)
        if upper_bound > 32 * len(keys)
        else (None, keys)
    )


def aggregate_by_key(
    keys: np.ndarray, upper_bound: int, *values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys of a matrix, with the count and the sum of each ``values`` array per key.

    Each array in ``values`` has one entry per column of ``keys``.
    """
    unique_keys, bin_indices = compact_keys(keys.ravel(), upper_bound)
    counts = np.bincount(bin_indices)
    (used_bins,) = (counts > 0).nonzero()
    sums = [
        counts,
        *(
            np.bincount(bin_indices, np.concatenate([weights] * len(keys)))
            for weights in values
        ),
    ]
    return used_bins if unique_keys is None else unique_keys, np.array(
        [row.take(used_bins) for row in sums], float
    )


class KeyRuns:
    """Runs of consecutive equal ``keys``. Value arrays align with ``keys`` along their last axis."""

    def __init__(self, keys: np.ndarray):
        is_boundary = np.empty(len(keys) + 1, bool)
        is_boundary[0] = is_boundary[-1] = True
        np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
        (boundaries,) = is_boundary.nonzero()
        self.is_start = is_boundary[:-1]
        self.starts = boundaries[:-1]
        self.lasts = boundaries[1:] - 1
        self.lengths = boundaries[1:] - self.starts

    def spread(self, run_values: np.ndarray) -> np.ndarray:
        return run_values.repeat(self.lengths, axis=-1)

    def suffix_sums(self, values: np.ndarray) -> np.ndarray:
        """Compute inclusive suffix sums within each run."""
        prefix_sums = values.cumsum(axis=-1)
        return self.spread(prefix_sums.take(self.lasts, axis=-1)) - prefix_sums + values

    def suffix_sums_at(
        self, values: np.ndarray, indices: np.ndarray, run_ids: np.ndarray
    ) -> np.ndarray:
        """Compute a vector's ``suffix_sums`` at ``indices`` only. ``run_ids`` gives the run containing each index."""
        prefix_sums = values.cumsum()
        return (
            prefix_sums.take(self.lasts).take(run_ids)
            - prefix_sums.take(indices)
            + values.take(indices)
        )

    def first_maxima(self, values: np.ndarray) -> np.ndarray:
        (max_indices,) = (
            values == self.spread(np.maximum.reduceat(values, self.starts))
        ).nonzero()
        return max_indices.take(max_indices.searchsorted(self.starts))
