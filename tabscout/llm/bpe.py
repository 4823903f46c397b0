"""Byte-level BPE encoding and decoding, with merge rounds vectorized in NumPy.

The distinct words of a batch are stored in one flat symbol array. Each round merges the lowest-ranked pair in every
word, then looks up the ranks of the changed pairs by binary search over the sorted pair keys.
"""

import json
import os
import re
import sys
from collections.abc import Mapping, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tabscout.llm.batches import (
    flatten_utf8,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    sliced_udf,
)
from tabscout.llm.documents import isolate_inputs, unpack_columns
from tabscout.runtime import ship_package

TOKEN_IDS = pa.list_(pa.int32())
# Larger slices contain more duplicate words, and each distinct word is merged only once.
ENCODE_SLICE_BYTES = 2 << 20
DECODE_SLICE_TOKENS = 1 << 18
# Suffixes that form a separate pre-token together with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Letters and numbers added after Unicode 16, the version the tokenizers library uses to classify characters.
_AFTER_UNICODE_16 = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Sentinel ranks above all merge ranks, marking a pair with no merge rule and the last symbol of a word.
_NO_MERGE, _WORD_END = 2**31 - 2, 2**31 - 1


class ByteBPE:
    """A byte-level BPE tokenizer whose ids and decoded text match the tokenizers library given the same file."""

    def __init__(
        self,
        vocabulary: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        added_tokens: Mapping[str, int],
    ) -> None:
        merge_ranks = {left + right: rank for rank, (left, right) in enumerate(merges)}
        if any(
            merge_ranks.get(part, -1) >= rank
            for rank, pair in enumerate(merges)
            for part in pair
        ):
            raise ValueError("Every merge has to come after those that make its parts.")
        self.added = dict(added_tokens)
        self.byte_ids = np.array(
            [vocabulary[bytes([byte])] for byte in range(256)], np.int32
        )
        self.merged_ids = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )
        # Append a sentinel larger than any pair key so that binary search stays in bounds.
        keys = np.array(
            [
                *(vocabulary[left] << 32 | vocabulary[right] for left, right in merges),
                2**63 - 1,
            ]
        )
        self.pair_ranks = np.argsort(keys).astype(np.int32)
        self.pair_keys = keys[self.pair_ranks]
        id_to_token = {token_id: token for token, token_id in vocabulary.items()}
        id_to_token |= {
            token_id: token.encode() for token, token_id in added_tokens.items()
        }
        tokens = [
            id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 2)
        ]
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_offsets = lengths_to_offsets([len(token) for token in tokens])

    @classmethod
    def load(
        cls, filename: str = "byte_bpe_50k.json", folder: str | None = None
    ) -> "ByteBPE":
        """Load a tokenizers JSON file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        spec = json.loads(
            Path(folder or os.environ["TOKENIZER_DIR"], filename).read_text(
                encoding="utf-8"
            )
        )
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            spec["normalizer"]
            or (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
            != ("ByteLevel", False)
            or not pre_tokenizer.get("use_regex", True)
            or any(model.get(option) for option in unsupported_options)
            or any(
                token[option]
                for token in spec["added_tokens"]
                for option in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError(f"{filename} is not a plain byte-level BPE.")

        # The file format stores printable bytes as themselves and maps the rest to code points starting at 256.
        unprintable = [
            byte
            for byte in range(256)
            if not chr(byte).isprintable() or byte == ord(" ")
        ]
        as_bytes = dict(enumerate(unprintable, 256))

        def token_to_bytes(token: str) -> bytes:
            return token.translate(as_bytes).encode("latin-1")

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            {
                token_to_bytes(token): token_id
                for token, token_id in model["vocab"].items()
            },
            [(token_to_bytes(left), token_to_bytes(right)) for left, right in pairs],
            {token["content"]: token["id"] for token in spec["added_tokens"]},
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode non-null texts as lists of token ids."""
        data, text_offsets = flatten_utf8(texts)
        character_starts = np.flatnonzero((data & 0xC0) != 0x80)
        word_offsets = np.append(
            character_starts[self._word_starts(texts.to_pylist())], len(data)
        )
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        symbols, starts, lengths = self._merge(*self._symbols(words.dictionary))
        codes = words.indices.to_numpy()
        offsets = lengths_to_offsets(lengths[codes])[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return pa.ListArray.from_arrays(
            offsets, symbols[concat_ranges(starts[codes], lengths[codes])]
        )

    def decode(self, batch: pa.Array) -> pa.Array:
        """Decode lists of token ids to text. Unknown and null ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = batch.flatten().fill_null(-1).to_numpy()
        empty_token_id = len(self.token_offsets) - 2
        ids = np.where((ids < 0) | (ids > empty_token_id), empty_token_id, ids)
        starts = self.token_offsets[ids]
        lengths = self.token_offsets[ids + 1] - starts
        data = self.token_bytes[concat_ranges(starts, lengths)].tobytes()
        bounds = lengths_to_offsets(lengths)[
            lengths_to_offsets(pc.list_value_length(batch).fill_null(0).to_numpy())
        ].tolist()
        return pa.array(
            [
                data[start:end].decode(errors="replace")
                for start, end in pairwise(bounds)
            ],
            pa.string(),
        )

    def _word_starts(self, texts: Sequence[str]) -> np.ndarray:
        """Flag the code points that start a word in the joined texts. Added tokens are split out as single words."""
        pattern = re.compile(
            f"({'|'.join(map(re.escape, sorted(self.added, key=len, reverse=True))) or '(?!)'})"
        )
        segments = [segment for text in texts for segment in pattern.split(text)]
        offsets = lengths_to_offsets([len(segment) for segment in segments])
        is_start = _find_pretoken_starts(
            np.frombuffer("".join(segments).encode("utf-32-le"), np.uint32), offsets
        )
        for segment, start, end in zip(segments, offsets, offsets[1:]):
            if segment in self.added:
                is_start[start + 1 : end] = False
        return is_start

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated symbols of all words before merging, and the number of symbols per word."""
        data, offsets = flatten_utf8(words)
        symbols = self.byte_ids[data]
        lengths = np.diff(offsets)
        added_tokens = pa.array([token.encode() for token in self.added], words.type)
        added_idx = pc.index_in(words, added_tokens).fill_null(-1).to_numpy()
        matched = np.flatnonzero(added_idx >= 0)
        if len(matched):
            symbols[offsets[matched]], lengths[matched] = (
                np.array(list(self.added.values()))[added_idx[matched]],
                1,
            )
            symbols = symbols[concat_ranges(offsets[:-1], lengths)]
        return symbols, lengths

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        positions = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[positions] == keys,
            self.pair_ranks[positions],
            np.int32(_NO_MERGE),
        )

    def _merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply merges until none remain. Return the final symbols and each word's start offset and length."""
        output = np.empty_like(symbols)
        output_starts = np.empty_like(lengths)
        output_lengths = np.empty_like(lengths)
        word_ids = np.arange(len(lengths))
        write_offset = 0
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        ranks[lengths_to_offsets(lengths)[1:] - 1] = _WORD_END
        while len(word_ids):
            min_ranks = np.minimum.reduceat(ranks, lengths_to_offsets(lengths)[:-1])
            is_done = min_ranks >= _NO_MERGE
            target_ranks = np.repeat(min_ranks, lengths)
            keep_mask = target_ranks < _NO_MERGE
            offsets = write_offset + lengths_to_offsets(lengths[is_done])
            output[write_offset : offsets[-1]], write_offset = (
                symbols[~keep_mask],
                offsets[-1],
            )
            output_starts[word_ids[is_done]], output_lengths[word_ids[is_done]] = (
                offsets[:-1],
                lengths[is_done],
            )

            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero((ranks == target_ranks) & keep_mask)
            )
            symbols[merge_idx], ranks[merge_idx] = (
                self.merged_ids[ranks[merge_idx]],
                ranks[merge_idx + 1],
            )
            keep_mask[merge_idx + 1] = False
            is_new = np.zeros(len(symbols), bool)
            is_new[merge_idx] = True
            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            ranks = ranks[keep_idx]
            is_new = is_new[keep_idx]
            word_ids = word_ids[~is_done]
            is_end = ranks == _WORD_END
            lengths = np.diff(np.flatnonzero(is_end), prepend=-1)
            changed_idx = np.flatnonzero((is_new | np.roll(is_new, -1)) & ~is_end)
            ranks[changed_idx] = self._ranks(
                symbols[changed_idx], symbols[changed_idx + 1]
            )
        return output, output_starts, output_lengths


def encode_texts(docs_df: DataFrame, tokenizer: ByteBPE) -> DataFrame:
    """Add a ``token_ids`` column without a shuffle. Null or empty text produces an empty list.

    No special tokens are inserted and nothing is truncated. An added token such as ``<|endoftext|>`` that appears in
    the text maps to its own id. Duplicate rows get identical results, empty input produces empty output, and other
    columns are passed through unless they share the output column's name.
    """
    return map_texts(
        docs_df, "token_ids", tokenizer.encode, TOKEN_IDS, ENCODE_SLICE_BYTES
    )


def decode_tokens(encoded_df: DataFrame, tokenizer: ByteBPE) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded_text`` column. A null or empty list produces an empty string."""
    ship_package(encoded_df.sparkSession)
    decode_udf = sliced_udf(tokenizer.decode, pa.string(), DECODE_SLICE_TOKENS)
    return encoded_df.withColumn("decoded_text", decode_udf("token_ids"))


def encode_and_decode(
    docs_df: DataFrame, tokenizer: ByteBPE, as_bytes: bool = False
) -> DataFrame:
    """Fuse ``encode_texts`` and ``decode_tokens`` so that each task uses one Python worker instead of two.

    With ``as_bytes``, ``token_ids`` is binary (little-endian 32-bit ids), the format trainers read from their shards.
    """
    fields = pa.struct(
        [
            ("token_ids", pa.binary() if as_bytes else TOKEN_IDS),
            ("decoded_text", pa.string()),
        ]
    )

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        return pa.StructArray.from_arrays(
            [_token_ids_to_bytes(ids) if as_bytes else ids, tokenizer.decode(ids)],
            fields=fields,
        )

    result_df = map_texts(
        isolate_inputs(docs_df, "text"), "both", round_trip, fields, ENCODE_SLICE_BYTES
    )
    return unpack_columns(
        result_df.select("row", "both.*"), "token_ids", "decoded_text"
    )


def _token_ids_to_bytes(token_ids: pa.Array) -> pa.Array:
    buffers = map(
        pa.py_buffer,
        (4 * token_ids.offsets.to_numpy(), token_ids.values.to_numpy().astype("<u4")),
    )
    return pa.Array.from_buffers(pa.binary(), len(token_ids), [None, *buffers])


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of consecutive positions (as in "aaaa"), starting with the leftmost."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) & 1 == 0]


def _find_pretoken_starts(code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    r"""Flag where matches of the byte-level pre-tokenizer pattern start, within the segments delimited by ``offsets``.

    The pattern is ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
    """
    classes = _character_classes()[code_points]
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[offsets] = True
    is_start = is_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]

    # Split the last whitespace character before a word from its run, and attach it to the word if it is a plain space.
    last_spaces = np.flatnonzero(
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:-1]
    )
    is_start[last_spaces] = True
    is_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + step]]
            matches = matches[code_points[matches + step] == ord(letter)]
        is_start[matches + 1], is_start[matches + len(suffix) + 1] = False, True
    return is_start[:-1]


@cache
def _character_classes() -> np.ndarray:
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    all_chars = (
        np.arange(len(classes), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\p{White_Space}+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            classes[match.start() : match.end()] = char_class
    for first, _, last in (span.partition("-") for span in _AFTER_UNICODE_16.split()):
        classes[int(first, 16) : int(last or first, 16) + 1] = _OTHER
    return classes
