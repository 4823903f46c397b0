"""Tests for quality rules against a pure Python reference implementation. All texts are synthetic."""

import math
import random
from collections import Counter
from dataclasses import replace

import pytest

from tabscout.llm import joins, quality_rules
from tabscout.llm.quality_rules import (
    LanguageReference,
    drop_low_quality,
    fit_references,
    evaluate_quality,
)
from tests.llm.support import (
    FUNCTION_WORDS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_and_check,
    words_of,
)

CLEAN_ROWS = [
    (i, generate_text(i, 150 + i, lang), lang, "web")
    for i in range(30)
    for lang in [("en", "de")[i % 2]]
]
LOW_QUALITY_ROWS = [
    (100, generate_text(100, 200).upper()),
    (101, generate_text(101, 200).replace(" ", "### ")),
    (102, " ".join(word for word in generate_text(102, 400).split() if len(word) > 4)),
    (103, " ".join(str(i * 7919) for i in range(200))),
]
BORDERLINE_ROWS = [
    (200, generate_text(200, 49)),
    (201, generate_text(201, 50)),
    (202, generate_text(202, 200, "de"), None, None),
    (203, generate_text(203, 200, "de"), "en", None),
    (204, LOW_QUALITY_ROWS[2][1], "xx", None),
]
SPAM_ROWS = [(300 + i, "buy now " * 100) for i in range(12)]
FUZZ_ROWS = [
    (400 + i, "".join(random.Random(i).choices(["a", "b", " ", " ", "\n", "#"], k=i)))
    for i in range(120)
]
ROWS = [
    *CLEAN_ROWS,
    *LOW_QUALITY_ROWS,
    *BORDERLINE_ROWS,
    *SPAM_ROWS,
    *FUZZ_ROWS,
    *EDGE_CASE_ROWS,
    (999, f"{LONG_TEXT}\n{LONG_TEXT}"),
]


@pytest.fixture(scope="module")
def references(spark):
    return fit_references(
        documents(spark, CLEAN_ROWS + LOW_QUALITY_ROWS + SPAM_ROWS + EDGE_CASE_ROWS)
    )


@pytest.fixture(scope="module")
def judged(spark, references):
    return collect_and_check(
        evaluate_quality(documents(spark, ROWS, "KEPT", "n_words"), references), ROWS
    )


def reference_base_metrics(text: str | None) -> dict:
    words = words_of(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def distance(left: list[float], right: list[float]) -> float:
    def entropy(probs) -> float:
        return -sum(prob * math.log2(prob) for prob in probs if prob)

    return math.sqrt(
        entropy((p + q) / 2 for p, q in zip(left, right))
        - (entropy(left) + entropy(right)) / 2
    )


def test_base_metrics_match_reference_implementation(judged):
    for row in judged:
        assert reference_base_metrics(row["text"]).items() <= row.items(), row["doc_id"]
        assert not (row["base_failed"] and row["kept"])


def test_references_include_function_words_and_exclude_spam(references):
    assert [reference.lang for reference in references] == ["de", "en"]
    for reference in references:
        assert (
            set(reference.words[:8]) == set(FUNCTION_WORDS[reference.lang])
            and "buy" not in reference.words
        )
        assert (
            sum(reference.class_shares) == pytest.approx(1)
            and 0.2 < sum(reference.word_shares) < 0.45
        )


def test_keeps_and_rejects_expected_documents(judged):
    by_id = {row["doc_id"]: row for row in judged}
    assert all(
        by_id[doc_id]["kept"] and by_id[doc_id]["nearest_lang"] == lang
        for doc_id, _, lang, _ in CLEAN_ROWS
    )
    assert not any(
        by_id[doc_id]["kept"] or by_id[doc_id]["base_failed"]
        for doc_id, _ in LOW_QUALITY_ROWS
    )
    assert [by_id[row[0]]["kept"] for row in BORDERLINE_ROWS] == [
        False,
        True,
        True,
        True,
        True,
    ]
    assert (
        by_id[201]["word_distance"]
        is by_id[204]["word_distance"]
        is by_id[900]["class_distance"]
        is None
    )
    assert [by_id[doc_id]["kept"] for doc_id in (900, 901, 905, 999)] == [
        False,
        False,
        True,
        False,
    ]


def test_distances_are_jensen_shannon(spark):
    reference = LanguageReference(
        "en", [0.2, 0.7, 0.05, 0.05, 0.0, 0.0], ["the", "of"], [0.1, 0.05]
    )
    (row,) = collect_and_check(
        evaluate_quality(documents(spark, [(1, "the Cat, 7 + " * 50)]), [reference])
    )
    class_distribution = [count / 13 for count in (4, 5, 1, 1, 1, 1)]
    assert row["class_distance"] == pytest.approx(
        distance(class_distribution, reference.class_shares)
    )
    assert row["word_distance"] == pytest.approx(
        distance([0.25, 0, 0.75], [0.1, 0.05, 0.85])
    )


def test_only_base_rules_apply_without_references(spark):
    docs = documents(spark, LOW_QUALITY_ROWS + SPAM_ROWS, "kept")
    filtered_df = drop_low_quality(docs, [])
    assert filtered_df.columns == docs.columns
    assert sorted(
        (row["doc_id"], row["kept"]) for row in collect_and_check(filtered_df)
    ) == [(doc_id, "mine") for doc_id, _ in LOW_QUALITY_ROWS]


def test_distance_ties_resolve_to_first_reference(spark):
    docs = documents(spark, CLEAN_ROWS[::2])
    tied_references = [
        replace(reference, lang=lang)
        for reference in fit_references(docs)
        for lang in ("zz", "aa")
    ]
    assert {
        row["nearest_lang"]
        for row in collect_and_check(evaluate_quality(docs, tied_references))
    } == {"zz"}


def generate_text_with_top_word(variant: int, top_word_id: int) -> str:
    """Generate a text whose most frequent word is unique to ``top_word_id``."""
    return " ".join(f"w{top_word_id} topical{i}{variant}" for i in range(60))


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, -1])
def test_rare_and_shared_languages_are_evaluated_consistently(
    spark, monkeypatch, broadcast_bytes
):
    rows = [
        (100 * lang + i, generate_text_with_top_word(i, lang), f"l{lang}", None)
        for lang in range(4)
        for i in range(12 + lang % 2)
    ]
    rows += [
        (900, generate_text_with_top_word(0, 7), "l2", None),
        (901, generate_text_with_top_word(0, 1), None, None),
        (902, None, "l2", None),
    ]
    docs = documents(spark, rows, "own", "task", "has_reference")
    expected = {
        row.doc_id: row.asDict()
        for row in evaluate_quality(docs, fit_references(docs)).collect()
    }
    # Document 900 is equidistant from all references, so the tie resolves to the first shared reference.
    assert expected[900]["nearest_lang"] == "l0"
    expected[900]["nearest_lang"] = "l1"
    monkeypatch.setattr(quality_rules, "SHARED_LANGUAGES", 1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    references = fit_references(docs)
    results = evaluate_quality(docs, references).collect()
    assert [reference.lang for reference in references] == ["l1"] and len(
        results
    ) == len(rows)
    assert {row.doc_id: row.asDict() for row in results} == expected
    assert {row.doc_id for row in results if not row.kept} == {900, 902}


def test_fits_references_for_high_cardinality_language_column(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "SHARED_LANGUAGES", 3)
    docs = documents(
        spark,
        [(i, generate_text_with_top_word(0, i), f"l{i}", None) for i in range(2_500)],
    )
    evaluated_df = evaluate_quality(docs, fit_references(docs, min_docs=1))
    assert (
        evaluated_df.filter(
            "kept AND nearest_lang = lang AND word_distance < 0.01"
        ).count()
        == 2_500
    )


def test_null_language_gets_reference_only_without_labeled_documents(spark):
    unlabeled_rows = [
        (100 + i, generate_text_with_top_word(i, 0), None, None) for i in range(40)
    ]
    for rows, languages in (
        (unlabeled_rows, [None]),
        (unlabeled_rows + CLEAN_ROWS, ["de", "en"]),
        ([], []),
    ):
        assert [
            reference.lang for reference in fit_references(documents(spark, rows))
        ] == languages
