"""Tests for secret scanning. All credentials in this file are fake."""

import math
import random
import re
import string
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tabscout.llm import secret_scan
from tabscout.llm.secret_scan import (
    ALPHABETS,
    AllowList,
    SecretScanner,
    scan_secrets,
    window_entropies,
)
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, documents, collect_and_check

KEY = "".join(random.Random(1).choices(string.ascii_letters + string.digits, k=40))
HEX = random.Random(1).randbytes(20).hex()


def scan(text: str, scanner: SecretScanner = SecretScanner()) -> list[tuple[str, str]]:
    spans = scanner.scan(pa.array(["é sha256", text, "=abcdefgh"])).to_pylist()
    assert spans[0] == spans[2] == []
    return [(span["kind"], text[span["start"] : span["end"]]) for span in spans[1]]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("😀 my API_KEY' : 'abc.def' é", [("assign", "API_KEY' : 'abc.def")]),
        ("password=short token", []),
        ("token=token: swallowed", []),
        ("toKen=abcdefg secret\t=abcdefg", []),
        ("AKIA" + "A" * 15 + " xAKIA" + "A" * 16, [("access", "AKIA" + "A" * 16)]),
        ("a" * 23 + " g" + "0" * 24, [("hex", "0" * 24)]),
        (
            f'token = "{HEX}"',
            [("assign", f'token = "{HEX}'), ("hex", HEX), ("entropy", HEX)],
        ),
        (f"é {KEY}.", [("entropy", KEY)]),
        ("z" * 900 + KEY + "z" * 900, [("entropy", "z" * 900 + KEY + "z" * 900)]),
        (
            "internationalization_settings_v2 AbstractSingletonProxyFactoryBean 9807915762804490",
            [],
        ),
    ],
    ids=range(10),
)
def test_detects_expected_spans(text, expected):
    assert scan(text) == expected


def test_allow_list_suppresses_only_entropy_matches():
    assert scan(f"commit {HEX}") == [("hex", HEX)]
    assert (
        scan(
            f"data:image/png;base64,{KEY} {KEY}EXAMPLE {string.ascii_letters}{string.digits}"
        )
        == []
    )
    assert scan(KEY, SecretScanner(allow_list=AllowList(values=frozenset([KEY])))) == []


@pytest.mark.parametrize("alphabet", ALPHABETS, ids=lambda alphabet: alphabet.name)
def test_detects_random_keys_with_high_recall(alphabet, monkeypatch):
    monkeypatch.setattr(secret_scan, "_WINDOWS_PER_STEP", 101)
    keys = [
        "".join(random.Random(seed).choices(alphabet.characters, k=40))
        for seed in range(300)
    ]
    results = SecretScanner(patterns=()).scan(pa.array(keys)).to_pylist()
    assert (
        sum(
            [(span["start"], span["end"]) for span in spans] == [(0, 40)]
            for spans in results
        )
        >= 294
    )


@pytest.mark.parametrize("length", [16, 20, 24, 32])
@pytest.mark.parametrize(
    "characters", [string.ascii_letters + string.digits, string.ascii_letters], ids=len
)
def test_detects_short_keys_and_keys_without_digits(characters, length):
    keys = [
        "".join(random.Random(seed).choices(characters, k=length))
        for seed in range(1000)
    ]
    results = SecretScanner(patterns=()).scan(pa.array(keys)).to_pylist()
    assert (
        sum(
            [(span["start"], span["end"]) for span in spans] == [(0, length)]
            for spans in results
        )
        >= 980
    )


def test_long_words_and_identifiers_are_not_flagged():
    words = "incomprehensibility Geschwindigkeitsbegrenzung MISUNDERSTANDINGS counterproductive"
    assert (
        scan(
            f"{words} getElementsByTagName python3-requests docs/reference/index MAX_BROADCAST_BYTES"
        )
        == []
    )


@pytest.mark.parametrize("window", [1, 7, 24, 300])
def test_incremental_entropy_matches_full_recomputation(window):
    symbols = np.random.default_rng(window).zipf(1.5, 300).astype(np.uint8)
    window_counts = (
        Counter(symbols[start : start + window]).values()
        for start in range(len(symbols) - window + 1)
    )
    expected = [
        -sum(count / window * math.log2(count / window) for count in counts)
        for counts in window_counts
    ]
    assert window_entropies(symbols, window) == pytest.approx(expected, abs=1e-9)


def test_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (1, f"{LONG_TEXT} {KEY}")]
    results = collect_and_check(scan_secrets(documents(spark, rows, "secrets")), rows)
    spans = [
        (row["doc_id"], span["start"], span["alphabet"])
        for row in results
        for span in row["secrets"]
    ]
    assert spans == [(1, len(LONG_TEXT) + 1, "base64")]


def plain_spans(text: str) -> set[tuple]:
    """Compute expected spans with plain regexes, recomputing entropy for every window of each candidate run."""
    assignment_pattern = r"(?ai)(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)"
    rules = {
        "assign": (assignment_pattern, 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    spans, entropy_spans = set(), set()
    for kind, (pattern, group, min_length) in rules.items():
        spans |= {
            (kind, *match.span())
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        }
    for alphabet in ALPHABETS:
        for run in re.finditer(f"[{re.escape(alphabet.characters)}]{{16,}}", text):
            size = min(len(run[0]), alphabet.window)
            expected_bits, full_window_bits = (
                secret_scan._expected_entropy(alphabet, length)
                for length in (size, alphabet.window)
            )
            for window in (
                run[0][offset : offset + size]
                for offset in range(len(run[0]) - size + 1)
            ):
                bits = -sum(
                    count / size * math.log2(count / size)
                    for count in Counter(window).values()
                )
                cost_tables = [
                    secret_scan._bigram_costs(fraction) / 2**40
                    for fraction in (0.1, 0.95)
                ]
                bigram_cost = min(
                    sum(costs[pair] for pair in pairwise(window.encode()))
                    for costs in cost_tables
                )
                if bigram_cost > (size - 1) * math.log2(len(alphabet.characters)):
                    bits += 0.3
                elif size < alphabet.window or not re.search("[0-9]", run[0]):
                    continue
                if (
                    bits >= alphabet.min_bits * expected_bits / full_window_bits
                    and re.search("[A-Za-z]", run[0])
                ):
                    entropy_spans.add(run.span())
    outermost_spans = [
        span
        for span in entropy_spans
        if sum(start <= span[0] and span[1] <= end for start, end in entropy_spans) == 1
    ]
    return spans | {("entropy", *span) for span in outermost_spans}


def test_all_span_kinds_match_reference_implementation():
    rng = random.Random(0)
    prefixes = [
        " ",
        "é",
        "\n",
        "",
        "Token = '",
        'api_key":',
        "PASSWD=",
        "AKIA",
        " secret: ab ",
        "ordinaryCamelCaseName",
    ]
    alphabets = [
        "0123456789abcdef",
        "ab1",
        *(alphabet.characters for alphabet in ALPHABETS),
    ]

    def generate_fragment() -> str:
        return rng.choice(prefixes) + "".join(
            rng.choices(rng.choice(alphabets), k=rng.randint(0, 40))
        )

    texts = ["".join(generate_fragment() for _ in range(6)) for _ in range(150)]
    results = (
        SecretScanner(allow_list=AllowList(containing="(?!)", after="(?!)"))
        .scan(pa.array(texts))
        .to_pylist()
    )
    spans = [
        {(span["kind"], span["start"], span["end"]) for span in doc_spans}
        for doc_spans in results
    ]
    assert (
        spans == list(map(plain_spans, texts))
        and len({kind for doc_spans in spans for kind, *_ in doc_spans}) == 4
    )
