"""Tests for license scanning, using synthetic text with embedded license notices."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tabscout.llm.license_scan import (
    KGRAM_SIZE,
    WINDOW_SIZE,
    LicenseIndex,
    align,
    scan_licenses,
    winnow,
)
from tabscout.llm.license_templates import TEMPLATES, LicenseTemplate, full_texts
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_and_check,
)

INDEX = LicenseIndex()
LICENSE_TEXTS = [
    re.sub("[{}]", "", template.text).rstrip("./") for template in TEMPLATES
]
MIT_TEXT = next(
    text
    for template, text in zip(TEMPLATES, LICENSE_TEXTS)
    if template[:2] == ("MIT", "text")
)


def scan(*texts: str) -> list[list[tuple]]:
    results = INDEX.scan(pa.array(texts)).to_pylist()
    return [
        [
            (match["license"], text[match["start"] : match["end"]], match["coverage"])
            for match in matches
        ]
        for text, matches in zip(texts, results)
    ]


def test_each_template_matches_once_with_full_coverage():
    results = scan(
        *(
            f"😀é {generate_text(i, 40)} {text}. {generate_text(-i, 9)}"
            for i, text in enumerate(LICENSE_TEXTS)
        )
    )
    assert results == [
        [(template.license, text, 1.0)]
        for template, text in zip(TEMPLATES, LICENSE_TEXTS)
    ]


def test_matching_tolerates_case_comment_markers_and_edits():
    words = re.findall(r"\w+", MIT_TEXT)
    edited_words = [
        *words[:20],
        "three",
        "more",
        "words",
        *words[20:60],
        *words[66:100],
        "other",
        *words[101:],
    ]
    text = "\n * ".join(edited_words).upper()
    assert scan(f"/* {text} */") == [[("MIT", text, pytest.approx(1 - 7 / len(words)))]]


def test_near_misses_fragments_and_notices_split_across_rows_do_not_match():
    texts = [
        "Released under the Acme License",
        MIT_TEXT[:400],
        "Licensed under CC BY-NC 9.9",
        "All rights",
        "reserved",
    ]
    assert scan(*texts, "", LONG_TEXT) == [[]] * 7


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "// SPDX-License-Identifier: GPL-2.0-or-later\n#include <stdio.h>",
            ["GPL-2.0-or-later"],
        ),
        ("# spdx-license-identifier: lgpl-2.1-only", ["LGPL-2.1-only"]),
        ("# SPDX-License-Identifier: MIT\nretries = 0", ["MIT"]),
        ("/* SPDX-License-Identifier: GPL-2.0\n * sooner or later */", ["GPL-2.0"]),
        ("# SPDX-License-Identifier: Acme-1.0", []),
        (
            "// SPDX-License-Identifier: Apache-2.0 AND GPL-3.0-only",
            ["Apache-2.0", "GPL-3.0-only"],
        ),
        (
            "SPDX-License-Identifier: ((GPL-2.0 WITH Linux-syscall-note) or MIT) AND Zlib.",
            ["GPL-2.0", "MIT", "Zlib"],
        ),
        ("SPDX-License-Identifier: Acme-1.0 OR ISC\nOR MIT", ["ISC"]),
        ("Unlike the GNU Affero General Public License, version 3, ours is short.", []),
        (
            '<a href="https://creativecommons.org/licenses/by-nc-sa/2.5/deed.de">',
            ["CC-BY-NC-SA-2.5"],
        ),
        ("See https://creativecommons.org/licenses/ for a list", []),
    ],
)
def test_spdx_tags_and_urls_resolve_to_exact_license(text, expected):
    assert [name for name, *_ in scan(text)[0]] == expected


@pytest.mark.parametrize(
    "template", full_texts(), ids=lambda template: template.license
)
def test_full_text_matches_only_its_own_license(template):
    commented = re.sub("[{}]", "", template.text).replace("\n", "\n# ")
    assert [
        (name, coverage)
        for name, _, coverage in scan(f"{generate_text(0, 50)} {commented}")[0]
    ] == [(template.license, 1)]


def test_fingerprint_recall_against_brute_force_alignment():
    rng = random.Random(0)
    index = LicenseIndex(TEMPLATES)
    expected_matches = []
    detected = []
    for original_words in rng.choices(index.words, k=150):
        words = [
            rng.choice(["", "other", f"{word} more"]) if rng.random() < 0.1 else word
            for word in original_words
        ]
        words = " ".join(["before", *words, "after"]).split()
        for template_id, (template, required) in enumerate(
            zip(index.words, index.required)
        ):
            alignment = index._has_phrases(template_id, words) and align(
                template, required, words, 0, len(words + template)
            )
            if (
                alignment
                and alignment.matched >= 0.8 * len(template)
                and alignment.required == len(required)
            ):
                expected_matches.append(template_id)
                detected.append(
                    bool(
                        LicenseIndex([TEMPLATES[template_id]])
                        .scan(pa.array([" ".join(words)]))[0]
                        .as_py()
                    )
                )
    assert len(expected_matches) > 80 and np.mean(detected) >= 0.98


def test_score_ties_resolve_to_first_template():
    templates = [
        LicenseTemplate(name, "notice", "Licensed under the {Twin} License")
        for name in ("B", "A")
    ]
    assert [
        match["license"]
        for match in LicenseIndex(templates)
        .scan(pa.array([templates[0].text]))[0]
        .as_py()
    ] == ["B"]


def test_reports_every_notice_in_a_document():
    (matches,) = scan(
        "All rights reserved. " * 50 + "Distributed under the MIT License."
    )
    assert matches == [
        ("LicenseRef-all-rights-reserved", "All rights reserved", 1.0)
    ] * 50 + [("MIT", "under the MIT License", 0.8)]


def test_winnowing_detects_every_substring_at_guarantee_threshold():
    characters = np.random.default_rng(0).integers(97, 123, 500).astype(np.uint16)
    fingerprints = set(zip(*winnow(characters)))
    for start in range(len(characters) - KGRAM_SIZE - WINDOW_SIZE + 2):
        positions, hashes = winnow(
            characters[start : start + KGRAM_SIZE + WINDOW_SIZE - 1]
        )
        assert len(positions) and set(zip(positions + start, hashes)) <= fingerprints
    assert len(fingerprints) < len(characters) / 2


def test_wide_band_alignment_matches_full_smith_waterman_score():
    rng = random.Random(0)
    for _ in range(200):
        template = rng.choices("abc", k=8)
        words = rng.choices("abcd", k=12)
        scores = {}
        for row, expected in enumerate(template):
            for column, word in enumerate(words):
                gap_scores = (
                    scores.get((row - 1, column), 0) - 1,
                    scores.get((row, column - 1), 0) - 1,
                )
                diagonal_score = scores.get((row - 1, column - 1), 0) + (
                    2 if word == expected else -1
                )
                scores[row, column] = max(0, *gap_scores, diagonal_score)
        assert align(template, set(), words, 0, 12).score == max(scores.values())


def test_rejects_template_too_short_to_fingerprint():
    with pytest.raises(ValueError, match="too short"):
        LicenseIndex([LicenseTemplate("MIT", "notice", "MIT")])


def test_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (1, f"{LONG_TEXT} All rights reserved")]
    results = collect_and_check(
        scan_licenses(documents(spark, rows, "license_matches")), rows
    )
    spans = [
        (row["doc_id"], match["start"], match["end"])
        for row in results
        for match in row["license_matches"]
    ]
    assert spans == [(1, len(LONG_TEXT) + 1, len(LONG_TEXT) + 20)]
