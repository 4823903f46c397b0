"""Secret scanning: regex patterns, plus sliding-window Shannon entropy for keys with no known format."""

import math
import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabscout.llm.batches import map_texts, lengths_to_offsets, runs

SECRETS = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int64()),
            ("end", pa.int64()),
            ("alphabet", pa.string()),
            ("entropy", pa.float64()),
        ]
    )
)
ENTROPY_KIND = "entropy"
MIN_KEY_CHARS = 16

_WINDOWS_PER_STEP = 1 << 18
_CONTEXT_CHARS = 32
# Entropies are summed in fixed point, as multiples of 1 / _UNIT, so rounding errors don't accumulate along a text.
_UNIT = 1 << 40
# Tolerance below the entropy threshold for windows that aren't word-like, as random strings have repeats by chance.
_CHANCE_BITS = 0.3
# Letter frequencies per 1,000 letters of English text.
_LETTER_COUNTS = (
    82,
    15,
    28,
    43,
    127,
    22,
    20,
    61,
    70,
    2,
    8,
    40,
    24,
    67,
    75,
    19,
    1,
    60,
    63,
    91,
    28,
    10,
    24,
    2,
    20,
    1,
)
# Bigrams that are far more common in English or German than their letter frequencies suggest.
_USUAL_PAIRS = "ch ck ht ke ng pf ph qu sc sh st th tz zu".split()
# The fraction of uppercase letters in ordinary or camel-case words, and in all-caps words.
_CAPITAL_SHARES = (0.1, 0.95)


class Pattern(NamedTuple):
    """A kind of secret with a known format. A match counts if its ``group`` has at least ``min_chars`` characters."""

    kind: str
    expression: bytes
    group: int
    min_chars: int


class Alphabet(NamedTuple):
    """A character class. A run of it is high-entropy if any ``window`` reaches ``min_bits`` per character."""

    name: str
    characters: str
    window: int
    min_bits: float


PATTERNS = (
    Pattern(
        "assign",
        rb"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Pattern("access", rb"AKIA[A-Z0-9]+", 0, 20),
    Pattern("hex", rb"[0-9a-f]{24,}", 0, 24),
)
# Ordered narrowest to widest. About 90% of random windows reach each threshold, as does nearly every longer run.
ALPHABETS = (
    Alphabet("hex", string.hexdigits, 24, 3.2),
    Alphabet("upper_alphanumeric", string.ascii_uppercase + string.digits, 20, 3.6),
    Alphabet("lower_alphanumeric", string.ascii_lowercase + string.digits, 24, 3.8),
    Alphabet("base64", string.ascii_letters + string.digits + "+/_-", 24, 4.05),
)


@dataclass(frozen=True)
class AllowList:
    """Known false positives: exact ``values``, strings ``containing`` a pattern, and strings right ``after`` a pattern.

    The defaults cover UUIDs, placeholders, sequential characters, and anything labeled as a checksum or inline data.
    Patterns are case-insensitive.
    """

    values: frozenset[str] = frozenset()
    containing: str = (
        r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|example|placeholder|abcdefgh|12345678|^sha\d+-"
    )
    after: str = r"(sha-?\d+|md5|checksum|commit|base64)\W{1,3}\Z"

    def allows(self, value: str, line_prefix: str) -> bool:
        return bool(
            value in self.values
            or re.search(self.containing, value, re.IGNORECASE)
            or re.search(self.after, line_prefix, re.IGNORECASE)
        )


@dataclass(frozen=True)
class SecretScanner:
    patterns: Sequence[Pattern] = PATTERNS
    alphabets: Sequence[Alphabet] = ALPHABETS
    allow_list: AllowList = AllowList()

    def scan(self, batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        # Encode each code point as one byte so that byte offsets equal character offsets.
        data = "\n".join(texts).encode("ascii", "replace")
        offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        spans = sorted(
            [*self._pattern_spans(data), *self._random_spans(data)],
            key=lambda span: span[1],
        )
        findings = [[] for _ in texts]
        text_indices = (
            np.searchsorted(offsets, [span[1] for span in spans], side="right") - 1
        )
        for (kind, start, end, *details), text_index in zip(spans, text_indices):
            findings[text_index].append(
                (kind, start - offsets[text_index], end - offsets[text_index], *details)
            )
        return pa.array(findings, SECRETS)

    def _pattern_spans(self, data: bytes) -> Iterator[tuple]:
        for kind, expression, group, min_chars in self.patterns:
            for match in re.finditer(expression, data):
                if len(match[group]) >= min_chars:
                    yield kind, *match.span(), None, None

    def _random_spans(self, data: bytes) -> Iterator[tuple]:
        """Yield the high-entropy runs that are neither contained in another run nor allow-listed."""
        candidates = [
            run
            for alphabet in self.alphabets
            for run in _find_high_entropy_runs(data, alphabet)
        ]
        if not candidates:
            return
        token_starts, token_ends = _find_char_runs(
            data, "".join(alphabet.characters for alphabet in self.alphabets)
        )
        last_end, is_allowed = 0, {}
        for start, end, alphabet_name, entropy in sorted(
            candidates, key=lambda run: (run[0], -run[1])
        ):
            token_index = np.searchsorted(token_starts, start, side="right") - 1
            if token_index not in is_allowed:
                token_start = token_starts[token_index]
                token_end = token_ends[token_index]
                prefix = data[
                    max(token_start - _CONTEXT_CHARS, 0) : token_start
                ].rpartition(b"\n")[2]
                is_allowed[token_index] = self.allow_list.allows(
                    data[token_start:token_end].decode(), prefix.decode()
                )
            if end > last_end and not is_allowed[token_index]:
                last_end = end
                yield ENTROPY_KIND, start, end, alphabet_name, entropy


def scan_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Add ``secrets``, the spans found in each text, sorted by ``start`` and then by kind in scan order. No shuffle.

    Each pattern reports its full, leftmost non-overlapping matches. The ``entropy`` kind reports every run of an
    alphabet with at least ``MIN_KEY_CHARS``, a letter and a high-entropy window, along with its ``alphabet`` and
    maximum ``entropy``, unless the enclosing token is allow-listed. The allow-list never suppresses a pattern match.

    A run shorter than its alphabet's window is treated as one window, with the threshold scaled to its length. Entropy
    alone can't separate such runs, or runs without a digit, from words and names, so they must also look random under
    a character bigram model.

    Offsets are in code points and ``end`` is exclusive. Spans of different kinds may overlap. The secret values are
    not copied into the result.

    Null and empty texts get an empty list, and long texts are not truncated. Duplicate rows get identical results, and
    empty input returns no rows. Other columns are preserved unless the output column has the same name.
    """
    return map_texts(docs, "secrets", scanner.scan, SECRETS)


def window_entropies(symbols: np.ndarray, window: int) -> np.ndarray:
    """Compute the Shannon entropy, in bits per symbol, of each run of ``window`` consecutive symbols.

    Entropy is log₂ w - Σ c log₂ c / w over the symbol counts c. Each step only changes the counts of the entering
    and leaving symbols, so the sum is updated incrementally. Sorting positions by symbol gives both for all steps.
    """
    positions = np.argsort(symbols, kind="stable")
    keys = symbols[positions].astype(np.int64) * (len(symbols) + window) + positions
    ranks = np.arange(len(symbols))
    counts = np.arange(window + 1)
    increment = np.diff(
        np.round(counts * np.log2(np.maximum(counts, 1)) * _UNIT).astype(np.int64),
        prepend=0,
    )
    deltas = np.zeros(len(symbols) + window, np.int64)
    deltas[positions] += increment[ranks - np.searchsorted(keys, keys - window + 1) + 1]
    deltas[positions + window] -= increment[
        np.searchsorted(keys, keys + window) - ranks
    ]
    return np.log2(window) - np.cumsum(deltas)[window - 1 : len(symbols)] / (
        window * _UNIT
    )


def _find_char_runs(data: bytes, characters: str) -> tuple[np.ndarray, np.ndarray]:
    return runs(
        np.frombuffer(
            data.translate(bytes(chr(byte) in characters for byte in range(256))), bool
        )
    )


def _find_high_entropy_runs(
    data: bytes, alphabet: Alphabet
) -> Iterator[tuple[int, int, str, float]]:
    starts, ends = _find_char_runs(data, alphabet.characters)
    is_long_enough = ends - starts >= min(MIN_KEY_CHARS, alphabet.window)
    spans_by_window = {}
    for start, end in zip(
        starts[is_long_enough].tolist(), ends[is_long_enough].tolist()
    ):
        if re.search(rb"[A-Za-z]", data[start:end]):
            spans_by_window.setdefault(min(end - start, alphabet.window), []).append(
                (start, end)
            )
    for window, spans in spans_by_window.items():
        threshold = alphabet.min_bits * (
            _expected_entropy(alphabet, window)
            / _expected_entropy(alphabet, alphabet.window)
        )
        symbols = np.frombuffer(
            b"".join(data[start:end] for start, end in spans), np.uint8
        )
        step, overlap = _WINDOWS_PER_STEP, window - 1
        chunks = [
            symbols[offset : offset + step + overlap]
            for offset in range(0, len(symbols) - overlap, step)
        ]
        entropies = np.concatenate(
            [window_entropies(chunk, window) for chunk in chunks]
        )
        is_random = np.concatenate(
            [_is_likely_random(chunk, window, alphabet) for chunk in chunks]
        )
        is_random &= entropies >= threshold - _CHANCE_BITS
        for (start, end), offset in zip(
            spans, lengths_to_offsets([end - start for start, end in spans])
        ):
            span_windows = slice(offset, offset + end - start - overlap)
            max_entropy = entropies[span_windows].max()
            entropy_suffices = window == alphabet.window and re.search(
                rb"[0-9]", data[start:end]
            )
            if (entropy_suffices and max_entropy >= threshold) or is_random[
                span_windows
            ].any():
                yield start, end, alphabet.name, max_entropy


@cache
def _expected_entropy(alphabet: Alphabet, length: int) -> float:
    """Compute the expected entropy of a random string, where each character's count is binomially distributed."""
    alphabet_size = len(alphabet.characters)
    probability = (1 - 1 / alphabet_size) ** length
    bits = 0.0
    for count in range(1, length + 1):
        probability *= (length - count + 1) / (count * (alphabet_size - 1))
        bits += probability * count / length * math.log2(length / count)
    return alphabet_size * bits


def _is_likely_random(
    symbols: np.ndarray, window: int, alphabet: Alphabet
) -> np.ndarray:
    """Flag each window that is more likely under uniform sampling from the alphabet than under the bigram model."""
    costs = [
        np.append(0, _bigram_costs(share)[symbols[:-1], symbols[1:]])
        for share in _CAPITAL_SHARES
    ]
    prefix_sums = np.cumsum(costs, axis=1)
    window_costs = (
        prefix_sums[:, window - 1 :] - prefix_sums[:, : len(symbols) - window + 1]
    ).min(axis=0) / _UNIT
    return window_costs > (window - 1) * math.log2(len(alphabet.characters))


@cache
def _bigram_costs(capital_share: float) -> np.ndarray:
    """Return the surprisal of each ASCII character (column) given the previous one (row), in bits times ``_UNIT``.

    Models words and names, where common letters dominate, vowels and consonants alternate, and digits cluster.
    """

    def build_mask(characters: str) -> np.ndarray:
        return np.isin(np.arange(128), list(characters.encode()))

    upper, lower, digit = map(
        build_mask, (string.ascii_uppercase, string.ascii_lowercase, string.digits)
    )
    letter = upper | lower
    vowel = build_mask("aeiouyAEIOUY")
    weights = np.full((128, 128), 0.1)
    weights[:, upper] = weights[:, lower] = _LETTER_COUNTS
    weights[np.ix_(letter, letter)] *= np.where(
        vowel[letter, None] == vowel[letter], 0.5, 1.5
    )
    for first, second in _USUAL_PAIRS:
        weights[
            np.ix_(
                build_mask(first + first.upper()), build_mask(second + second.upper())
            )
        ] += 300
    weights[:, upper] *= capital_share
    weights[:, lower] *= 1 - capital_share
    weights[:, digit] = np.where(digit, 150, 3)[:, None]
    weights[:, build_mask("/_-")] = np.where(digit, 200, 30)[:, None]
    return np.round(
        np.log2(weights.sum(axis=1, keepdims=True) / weights) * _UNIT
    ).astype(np.int64)
