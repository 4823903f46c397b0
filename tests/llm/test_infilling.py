"""Test fill-in-the-middle against a string-slicing reference implementation on synthetic texts."""

import hashlib
import re
from collections import Counter

import pytest

from tabscout.llm import infilling, jobs
from tabscout.llm.infilling import InfillingConfig, fill_in_middle, restore_texts
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_and_check,
)
from tests.support import read_input

EDGE_CASE_TEXTS = [
    "a<P>b",
    "<S>",
    "x<M",
    "<<<>>>",
    "P><",
    "😀" * 40_000,
    "z" * 70_000,
    "é",
]
ROWS = [
    *EDGE_CASE_ROWS,
    *((i, f"{generate_text(i, i)} é😀") for i in range(60)),
    *enumerate(EDGE_CASE_TEXTS * 4, start=100),
]


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_infill(doc_id: int | None, text: str) -> tuple:
    """Return the expected unit count, form, prefix length, middle length and output for a text."""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    hash_values = [
        int(part, 16)
        for part in re.findall(
            ".{8}", sha256_hex(f"1:{'' if doc_id is None else doc_id}")
        )
    ]
    if not text or re.search("<[PSM]>", text) or hash_values[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    start, end = sorted(value % (len(units) + 1) for value in hash_values[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    if hash_values[3] % 100 < 20:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


def test_outputs_and_digests_match_reference(spark):
    actual = collect_and_check(
        fill_in_middle(
            documents(spark, ROWS, "form", "key", "position", "piece", "facts"),
            verify=True,
        )
    )
    columns = (
        "doc_id",
        "n_units",
        "form",
        "prefix_chars",
        "middle_chars",
        "text",
        "restored_sha256",
    )
    expected = [
        (doc_id, *reference_infill(doc_id, text or ""), sha256_hex(text or ""))
        for doc_id, text, *_ in ROWS
    ]
    assert Counter(tuple(row[name] for name in columns) for row in actual) == Counter(
        expected
    )
    assert all(row["output_sha256"] == sha256_hex(row["text"]) for row in actual)
    assert {row["form"] for row in actual} == {"plain", "psm", "spm"}


def test_restores_texts_with_custom_sentinels_and_duplicates_in_one_partition(spark):
    config = InfillingConfig(
        seed=7, suffix_first_percent=50, sentinels=("«pre»", "«mid»", "«suf»")
    )
    rows = [(doc_id, text or "") for doc_id, text, *_ in [*ROWS, (200, "a«mid»b")] * 2]
    transformed_df = fill_in_middle(documents(spark, rows).coalesce(1), config)
    collect_and_check(restore_texts(transformed_df, config), rows)


def test_piece_length_is_bounded_by_unit_limit():
    form, pieces, _ = InfillingConfig().cut(1, b"ab " * 100_000)
    assert (
        form != "plain"
        and max(map(len, pieces)) <= 3 * infilling.UNITS_PER_PIECE // 2 + 3
    )


@pytest.mark.parametrize(
    "sentinels",
    [("<P>", "<P>", "<S>"), ("ab", "bc", "x"), ("aa", "x", "y"), ("", "x", "y")],
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="overlap"):
        InfillingConfig(sentinels=sentinels)


def test_empty_input_returns_no_rows(spark):
    assert fill_in_middle(documents(spark, []), verify=True).collect() == []


def test_job_computes_digests_for_every_document(spark, small_dir):
    docs = read_input(small_dir, "documents")
    infilled = [
        (doc_id, text, *reference_infill(doc_id, text))
        for doc_id, text in zip(docs.doc_id, docs.text)
    ]
    expected = [
        (doc_id, *metadata, sha256_hex(output), sha256_hex(text))
        for doc_id, text, *metadata, output in infilled
    ]
    assert sorted(jobs.infilling_digests(spark, small_dir).collect()) == sorted(
        expected
    )
