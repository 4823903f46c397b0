"""License detection using winnowed fingerprints for candidate generation and banded alignment for scoring.

Texts and templates are normalized to lower-case letters and digits, so matching ignores case, punctuation, line breaks
and comment markers. Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the minimum hash in each window of k-grams,
which guarantees a shared fingerprint wherever ``KGRAM_SIZE + WINDOW_SIZE - 1`` consecutive characters match. An
inverted index maps fingerprints to template positions. Where enough hits fall near the same diagonal, the words are
aligned within a band around it.
"""

import re
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabscout.llm.batches import map_texts, lengths_to_offsets, concat_ranges, runs
from tabscout.llm.license_templates import TEMPLATES, LicenseTemplate, full_texts

KGRAM_SIZE = 8
WINDOW_SIZE = 4
# Minimum fraction of a template's fingerprints that a candidate must match. Changing every fifth word keeps about half.
MIN_FINGERPRINT_SHARE = 0.2
# Cap on how far an alignment may deviate from its diagonal, which is otherwise a fifth of the template's words plus two.
MAX_BAND = 32
MATCH_SCORE, EDIT_COST = 2, 1

MATCHES = pa.list_(
    pa.struct(
        [
            ("license", pa.string()),
            ("form", pa.string()),
            ("start", pa.int64()),
            ("end", pa.int64()),
            ("coverage", pa.float64()),
        ]
    )
)
_SPACE = ord(" ")
_PREFILTER_BITS = 20
# Separates the texts in a batch, so that a text's fingerprints don't depend on adjacent texts.
_PADDING = f" {'0' * (KGRAM_SIZE + WINDOW_SIZE)} "
_SPDX_TERM_PATTERN = r"[ \t(]*+[\w.:+-]++[ \t)]*+"
_SPDX_TAG_PATTERN = re.compile(
    rf"SPDX-License-Identifier:{_SPDX_TERM_PATTERN}((?:(?:AND|OR|WITH)\b{_SPDX_TERM_PATTERN})++)",
    re.IGNORECASE,
)
_IDENTIFIER_PATTERN = re.compile(r"\w++(?:[.:-]\w++)*+")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = (),
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add ``license_matches``: the ``license``, ``form``, ``start``, ``end`` and ``coverage`` of each match, in order.

    ``templates`` defaults to the built-in notices, tags, links and full texts. Each known license in an SPDX expression
    such as ``MIT OR Apache-2.0`` is a separate match.

    Coverage is the fraction of template words matched exactly in the alignment. Spans are end-exclusive code point
    offsets. Overlapping matches are resolved by alignment score, then coverage, then template order. The index is
    serialized with the tasks, so no shuffle is needed.

    Null or empty texts yield an empty list, and long texts are not truncated. Duplicate rows get identical results, and
    empty input gives empty output. Other columns are preserved, but an existing ``license_matches`` is overwritten.
    """
    return map_texts(
        docs, "license_matches", LicenseIndex(templates, min_coverage).scan, MATCHES
    )


class Alignment(NamedTuple):
    """A local alignment spanning word indices ``first`` to ``last``, inclusive.

    ``matched`` counts the exact word matches, and ``required`` counts how many of those are required words.
    """

    score: int
    matched: int
    required: int
    first: int
    last: int


def align(
    template: Sequence[str],
    required: set[int],
    words: Sequence[str],
    diagonal: int,
    band: int,
) -> Alignment:
    """Return the best Smith-Waterman alignment that puts template word i within ``band`` of word ``i + diagonal``."""
    best, prev_cells = (0, 0, 0, 0, -1), {}
    for row, expected in enumerate(template):
        cells = {}
        for column in range(
            max(row + diagonal - band, 0), min(row + diagonal + band + 1, len(words))
        ):
            score, n_matched, n_required, first = prev_cells.get(column - 1) or (
                0,
                0,
                0,
                column,
            )
            if words[column] == expected:
                cell = (
                    score + MATCH_SCORE,
                    n_matched + 1,
                    n_required + (row in required),
                    first,
                )
                best = max(best, (*cell, column))
            else:
                cell = (score - EDIT_COST, n_matched, n_required, first)
            for before_gap in (prev_cells.get(column), cells.get(column - 1)):
                if before_gap and before_gap[0] - EDIT_COST > cell[0]:
                    cell = (before_gap[0] - EDIT_COST, *before_gap[1:])
            if cell[0] > 0:
                cells[column] = cell
        prev_cells = cells
    return Alignment(*best)


def winnow(characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the k-grams that have the minimum hash in at least one sliding window."""
    n_grams = len(characters) - KGRAM_SIZE + 1
    n_windows = n_grams - WINDOW_SIZE + 1
    hashes = np.zeros(n_grams, np.uint32)
    for offset in range(KGRAM_SIZE):
        hashes += characters[offset : offset + n_grams]
        hashes *= np.uint32(0x9E3779B1)
    min_hashes = hashes[:n_windows].copy()
    for offset in range(1, WINDOW_SIZE):
        np.minimum(min_hashes, hashes[offset : offset + n_windows], out=min_hashes)
    is_selected = np.zeros(n_grams, bool)
    for offset in range(WINDOW_SIZE):
        is_selected[offset : offset + n_windows] |= (
            hashes[offset : offset + n_windows] == min_hashes
        )
    positions = np.flatnonzero(is_selected)
    return positions, hashes[positions]


class _NormalizedText:
    """Lower-cased text with non-alphanumeric characters replaced by spaces, preserving code point offsets."""

    def __init__(self, text: str) -> None:
        self.codes = _normalization_table().take(
            np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
        )
        in_word = self.codes != _SPACE
        self.starts, self.ends = runs(in_word)
        self.characters = self.codes[in_word]

    def words(self, start: int, end: int) -> list[str]:
        span = (
            self.codes[self.starts[start] : self.ends[end - 1]]
            if start < end
            else self.codes[:0]
        )
        return span.tobytes().decode("utf-16-le").split()

    def word_at(self, positions: np.ndarray) -> np.ndarray:
        """Map positions in ``characters`` to the indices of the words that contain them."""
        return (
            np.searchsorted(
                lengths_to_offsets(self.ends - self.starts), positions, side="right"
            )
            - 1
        )


def _join_padded(words: Sequence[str]) -> str:
    return " ".join(["", *words, ""])


@cache
def _normalization_table() -> np.ndarray:
    characters = map(chr, range(1 << 16))
    return np.array(
        [
            ord(character.lower()[0]) if character.isalnum() else _SPACE
            for character in characters
        ],
        "<u2",
    )


class LicenseIndex:
    """An inverted index of template fingerprints, used to scan batches of texts for licenses."""

    def __init__(
        self, templates: Sequence[LicenseTemplate] = (), min_coverage: float = 0.8
    ) -> None:
        self.templates = templates or (*TEMPLATES, *full_texts())
        self.min_coverage = min_coverage
        self.tagged = {
            entry.license.lower(): entry.license
            for entry in self.templates
            if entry.form == "tag"
        }
        self.words, self.required, self.phrases, postings = [], [], [], []
        for template_id, template in enumerate(self.templates):
            normalized = _NormalizedText(template.text)
            if len(normalized.characters) < KGRAM_SIZE + WINDOW_SIZE - 1:
                raise ValueError(
                    f"The template {template.text!r} is too short to have a fingerprint."
                )
            self.words.append(normalized.words(0, len(normalized.starts)))
            brace_depth = np.cumsum(
                [(character == "{") - (character == "}") for character in template.text]
            )
            self.required.append(
                set(np.flatnonzero(brace_depth[normalized.starts]).tolist())
            )
            required_phrases = map(
                _NormalizedText, re.findall(r"\{(.*?)\}", template.text, re.DOTALL)
            )
            self.phrases.append(
                [
                    _join_padded(phrase.words(0, len(phrase.starts)))
                    for phrase in required_phrases
                ]
            )
            positions, hashes = winnow(normalized.characters)
            postings.append(
                np.stack(
                    [
                        hashes,
                        np.full(len(positions), template_id),
                        normalized.word_at(positions),
                    ]
                )
            )
        self.bands = np.array(
            [min(len(words) // 5 + 2, MAX_BAND) for words in self.words]
        )
        self.min_hits = np.array(
            [
                MIN_FINGERPRINT_SHARE * template_postings.shape[1]
                for template_postings in postings
            ]
        )
        postings = np.concatenate(postings, axis=1)
        self.hashes, self.template_of, self.word_of = postings[
            :, np.argsort(postings[0], kind="stable")
        ]
        self.screen = np.zeros(1 << _PREFILTER_BITS, bool)
        self.screen[self.hashes >> (32 - _PREFILTER_BITS)] = True

    def scan(self, batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        normalized = _NormalizedText(_PADDING.join(["", *texts, ""]))
        offsets = lengths_to_offsets(
            [len(text) + len(_PADDING) for text in texts]
        ) + len(_PADDING)
        word_offsets = np.searchsorted(normalized.starts, offsets)
        matches = [list(self._further_terms(text)) for text in texts]
        is_matched = np.zeros(len(normalized.starts), bool)
        ranked = sorted(
            self._alignments(normalized, word_offsets),
            key=lambda item: (-item[0], -item[1], *item[2:]),
        )
        for _, coverage, template_id, text_id, first, last in ranked:
            if not is_matched[first : last + 1].any():
                is_matched[first : last + 1] = True
                span = int(normalized.starts[first] - offsets[text_id]), int(
                    normalized.ends[last] - offsets[text_id]
                )
                matches[text_id].append(
                    (*self.templates[template_id][:2], *span, coverage)
                )
        return pa.array(
            [
                sorted(text_matches, key=lambda match: match[2])
                for text_matches in matches
            ],
            MATCHES,
        )

    def _further_terms(self, text: str) -> Iterator[tuple]:
        """Yield a match for each known license after the first term of an SPDX expression."""
        for tag in _SPDX_TAG_PATTERN.finditer(text):
            for term in _IDENTIFIER_PATTERN.finditer(text, *tag.span(1)):
                if spdx_id := self.tagged.get(term[0].lower()):
                    yield spdx_id, "tag", *term.span(), 1.0

    def _alignments(
        self, normalized: _NormalizedText, word_offsets: np.ndarray
    ) -> Iterator[tuple]:
        """Yield ``(score, coverage, template_id, text_id, first_word, last_word)`` for each accepted candidate."""
        visited = set()
        best_scores = np.zeros(len(normalized.starts), int)
        for text_id, template_id, diagonal, word_idx in self._candidates(
            normalized, word_offsets
        ):
            template = self.words[template_id]
            required = self.required[template_id]
            band = int(self.bands[template_id])
            # Skip words already aligned to this template, or inside a match that exceeds its maximum possible score.
            if (template_id, word_idx) in visited or best_scores[
                word_idx
            ] > MATCH_SCORE * len(template):
                continue
            start = max(diagonal - band, int(word_offsets[text_id]))
            # Exclude the padding, which is the last word before the next text.
            words = normalized.words(
                start,
                min(
                    diagonal + len(template) + band, int(word_offsets[text_id + 1]) - 1
                ),
            )
            if not self._has_phrases(template_id, words):
                continue
            alignment = align(template, required, words, diagonal - start, band)
            visited.update(
                (template_id, start + offset)
                for offset in range(alignment.first, alignment.last + 1)
            )
            coverage = alignment.matched / len(template)
            aligned_words = words[alignment.first : alignment.last + 1]
            if (
                coverage >= self.min_coverage
                and alignment.required == len(required)
                and self._has_phrases(template_id, aligned_words)
            ):
                span_scores = best_scores[
                    start + alignment.first : start + alignment.last + 1
                ]
                np.maximum(span_scores, alignment.score, out=span_scores)
                yield alignment.score, coverage, template_id, text_id, start + alignment.first, start + alignment.last

    def _has_phrases(self, template_id: int, words: Sequence[str]) -> bool:
        padded_text = _join_padded(words)
        return all(phrase in padded_text for phrase in self.phrases[template_id])

    def _candidates(
        self, normalized: _NormalizedText, word_offsets: np.ndarray
    ) -> list[list[int]]:
        """Return ``[text_id, template_id, diagonal, word_idx]`` for each diagonal with enough hits in its band.

        ``word_idx`` locates one hit on the diagonal. Diagonals with the most hits come first.
        """
        positions, hashes = winnow(normalized.characters)
        passes_prefilter = self.screen[hashes >> (32 - _PREFILTER_BITS)]
        positions = positions[passes_prefilter]
        hashes = hashes[passes_prefilter]
        starts = np.searchsorted(self.hashes, hashes)
        counts = np.searchsorted(self.hashes, hashes, side="right") - starts
        postings = concat_ranges(starts, counts)
        word_indices = np.repeat(normalized.word_at(positions), counts)
        text_ids = np.clip(
            np.searchsorted(word_offsets, word_indices, side="right") - 1,
            0,
            len(word_offsets) - 2,
        )
        template_ids = self.template_of[postings]
        diagonals = word_indices - self.word_of[postings]

        # Pack the text and template into the key's high bits, so that a band never spans different texts or templates.
        keys = ((text_ids * len(self.templates) + template_ids) << 32) + diagonals
        unique_keys, first_indices, hit_counts = np.unique(
            keys, return_index=True, return_counts=True
        )
        bands = self.bands[template_ids[first_indices]]
        cumulative_hits = lengths_to_offsets(hit_counts)
        band_starts, band_ends = np.searchsorted(
            unique_keys, [unique_keys - bands, unique_keys + bands + 1]
        )
        band_hits = cumulative_hits[band_ends] - cumulative_hits[band_starts]
        candidates = np.flatnonzero(
            band_hits >= self.min_hits[template_ids[first_indices]]
        )
        ranked_indices = first_indices[
            candidates[np.argsort(-hit_counts[candidates], kind="stable")]
        ]
        return np.stack([text_ids, template_ids, diagonals, word_indices], axis=1)[
            ranked_indices
        ].tolist()
