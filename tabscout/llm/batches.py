"""Helpers for the operators that work on Arrow batches of texts inside tasks."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tabscout.llm.documents import text_or_empty
from tabscout.runtime import ship_package

# Working arrays take some tens of bytes per byte of text, so kernels get about this much text at a time.
SLICE_BYTES = 1 << 20

type Kernel = Callable[[pa.Array], pa.Array]


def iter_slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive runs of whole texts or lists, each of at most ``size`` bytes or elements plus one value."""
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    run = lengths_to_offsets(length(values).fill_null(0).to_numpy() + 1)[:-1] // size
    starts = np.flatnonzero(np.diff(run, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]


def sliced_udf(
    kernel: Kernel, returns: pa.DataType, size: int = SLICE_BYTES
) -> Callable[[Column | str], Column]:
    """A column function that gives ``kernel`` one bounded slice of its argument at a time."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, iter_slices(batch, size))

    return F.arrow_udf(run, from_arrow_type(returns))


def map_texts(
    docs: DataFrame,
    name: str,
    kernel: Kernel,
    returns: pa.DataType,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the column ``name`` that ``kernel`` computes from slices of the texts. Only the texts leave the JVM.

    The kernel sees no nulls, and U+FFFD in place of bytes that aren't UTF-8.
    """
    ship_package(docs.sparkSession)
    return docs.withColumn(
        name, sliced_udf(kernel, returns, size)(F.make_valid_utf8(text_or_empty()))
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``start, start + 1, ..., start + length - 1`` of all the ranges, end to end."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and exclusive ends of the stretches in which ``mask`` is true."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def flatten_utf8(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of non-null strings end to end, and their offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit numbers one to one, with the constants of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class Words(NamedTuple):
    """The words of some texts: text ``i`` is ``distinct[codes[offsets[i] : offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Cut at ASCII white space."""
        pieces = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(pieces.values).to_numpy() > 0
        words = pieces.values.filter(is_word).dictionary_encode()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            lengths_to_offsets(is_word)[pieces.offsets.to_numpy()],
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word."""
        spellings = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )
