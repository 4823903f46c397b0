"""Shingle sets, circulant MinHash (Li and Li, 2022) and exact Jaccard checks on one batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabscout.llm.batches import Words, lengths_to_offsets, concat_ranges, splitmix64

SKETCH_TYPE = pa.struct([("n_shingles", pa.int64()), ("buckets", pa.list_(pa.int64()))])
SHINGLES_TYPE = pa.list_(pa.int64())


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate detection using MinHash LSH over shingles of ``shingle_words`` words.

    Two texts are near-duplicates if the Jaccard similarity of their shingle sets is at least ``min_percent`` percent.
    Texts with similarity s share no LSH bucket with probability (1 - s ** band_rows) ** bands. With the defaults, this
    false negative rate is 5e-6 at s = 0.75, and below 5e-8 for s >= 0.8.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 32
    band_rows: int = 4
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after lower-casing ASCII letters.

        A text with fewer than ``shingle_words`` words yields a single shingle, and a text without words yields none.
        """
        words = Words.split(pc.ascii_lower(texts))
        word_counts = np.diff(words.offsets)
        padding = self.shingle_words - 1
        starts = lengths_to_offsets(word_counts + padding)
        padded = np.zeros(starts[-1] + padding, np.uint64)
        padded[concat_ranges(starts[:-1], word_counts)] = words.hashes()[words.codes]
        shingles = np.zeros(starts[-1], np.uint64)
        for offset in range(self.shingle_words):
            shingles = splitmix64(shingles + padded[offset : offset + len(shingles)])
        ends = starts[:-1] + np.maximum(word_counts - padding, word_counts > 0)
        return [
            _sorted_unique(shingles[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute one MinHash signature row per shingle set. All sets must be non-empty.

        Coordinate k is the minimum of pi(sigma(x) - k) over the set's elements x, modulo 2 ** 32. All coordinates share
        two permutations of the 32-bit integers: sigma breaks up any structure in the input, and pi is shifted
        circularly by one more position for each coordinate.
        """
        keys = splitmix64(np.arange(1, 5, dtype=np.uint64) + np.uint64(4 * self.seed))
        sigma, pi = keys.astype(np.uint32).reshape(2, 2)
        signatures = np.empty(
            (self.bands * self.band_rows, len(shingle_sets)), np.uint32
        )
        if shingle_sets:
            starts = lengths_to_offsets([len(shingles) for shingles in shingle_sets])[
                :-1
            ]
            permuted = _permute(np.concatenate(shingle_sets).astype(np.uint32), sigma)
            for shift, coordinate in enumerate(signatures):
                np.minimum.reduceat(
                    _permute(permuted - np.uint32(shift), pi), starts, out=coordinate
                )
        return signatures.T

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count and one LSH bucket per band. Texts without shingles get no buckets."""
        shingle_sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        signatures = self.signatures(
            [shingles for shingles in shingle_sets if len(shingles)]
        )
        buckets = np.arange(self.bands, dtype=np.uint64) << 32
        for row in range(self.band_rows):
            buckets = splitmix64(buckets + signatures[:, row :: self.band_rows])
        bucket_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(self.bands * (sizes > 0)), buckets.ravel().view(np.int64)
        )
        return pa.StructArray.from_arrays(
            [sizes, bucket_lists], fields=list(SKETCH_TYPE)
        )

    def shingle_lists(self, texts: pa.Array) -> pa.Array:
        shingle_sets = self.shingle_sets(texts)
        offsets = lengths_to_offsets([len(shingles) for shingles in shingle_sets])
        return pa.ListArray.from_arrays(
            offsets, np.concatenate(shingle_sets).view(np.int64)
        )

    def confirm(self, block: pa.Table) -> pa.Table:
        """Return ``(node, other)`` edges connecting the ``component`` values that contain similar non-empty texts.

        Jaccard similarity is computed exactly on the full shingle sets. There are fewer edges than input rows,
        regardless of how many pairs are similar.
        """
        old_labels = block["component"].to_numpy()
        shingle_sets = self.shingle_sets(block["text"].combine_chunks())
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        offsets = lengths_to_offsets(sizes)
        unique_shingles, codes = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        in_row = np.zeros(len(unique_shingles), bool)
        new_labels = old_labels.copy()
        for row in range(len(shingle_sets) - 1):
            later_rows = slice(row + 1, None)
            row_end = offsets[row + 1]
            if (new_labels[later_rows] == new_labels[row]).all():
                break
            row_codes = codes[offsets[row] : row_end]
            in_row[row_codes] = True
            n_shared = np.add.reduceat(
                in_row[codes[row_end:]], offsets[row + 1 : -1] - row_end, dtype=np.int64
            )
            in_row[row_codes] = False
            is_similar = 100 * n_shared >= self.min_percent * (
                sizes[row] + sizes[later_rows] - n_shared
            )
            if is_similar.any():
                labels_to_merge = np.append(
                    new_labels[later_rows][is_similar], new_labels[row]
                )
                new_labels[(new_labels[:, None] == labels_to_merge).any(axis=1)] = (
                    labels_to_merge.min()
                )
        edges = {
            old: new
            for old, new in zip(old_labels.tolist(), new_labels.tolist())
            if old != new
        }
        return pa.table(
            {
                "node": pa.array(edges.keys(), pa.int64()),
                "other": pa.array(edges.values(), pa.int64()),
            }
        )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def _permute(values: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Apply a keyed 32-bit permutation in place. Multiplication by an odd number and xorshift are both invertible."""
    values *= key[0] | 1
    values ^= values >> 16
    values *= key[1] | 1
    return values
