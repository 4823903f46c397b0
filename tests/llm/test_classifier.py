"""Test the quality classifier on synthetic clean and corrupted text."""

from itertools import pairwise

import numpy as np
import pytest
import xxhash

from tabscout.llm import classifier
from tabscout.llm.batches import splitmix64
from tabscout.llm.classifier import (
    FeatureConfig,
    QualityModel,
    TrainingConfig,
    fit,
    score_quality,
    train_classifier,
)
from tabscout.runtime import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_and_check,
    words_of,
)

TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: f"{max(text.split(), key=len)} " * 60,
]


def example(no: int) -> tuple[int, str, int]:
    text = generate_text(no, 30 + no % 50)
    return (
        (no, TEXT_CORRUPTIONS[no % 6](text), 0)
        if no % 6 < len(TEXT_CORRUPTIONS)
        else (no, text, 1)
    )


def labelled(spark, labels):
    return create_local_dataframe(spark, labels, "doc_id bigint, label int")


def test_classifies_unseen_texts_and_scores_edge_cases(spark):
    examples = [example(doc_id) for doc_id in range(400)]
    rows = [(doc_id, text) for doc_id, text, _ in examples] + EDGE_CASE_ROWS
    docs = documents(spark, rows, "score", "label")
    labels = [
        *((doc_id, label) for doc_id, _, label in examples[:300]),
        (None, 1),
        (900, 1),
        (906, 1),
        (906, None),
        (5000, 0),
    ]
    model = train_classifier(docs, labelled(spark, labels))
    actual = collect_and_check(score_quality(docs, model), rows)

    scores = {row["doc_id"]: row["score"] for row in actual}
    assert (
        np.mean(
            [(scores[doc_id] >= 0.5) == label for doc_id, _, label in examples[300:]]
        )
        >= 0.97
    )
    assert scores[900] == scores[901] == scores[902]
    for row in actual:
        buckets, frequencies = classifier._bag_of_features(
            row["text"] or "", model.features
        )
        logits = (
            frequencies.astype(float) @ model.vectors[buckets] @ model.output
            + model.bias
        )
        assert row["score"] == pytest.approx(
            np.exp(logits[1]) / np.exp(logits).sum(), abs=1e-5
        )


def reference_bucket_frequencies(text: str, bits: int) -> np.ndarray:
    """Return the relative feature frequency per hash bucket, hashing one feature at a time."""
    counts = np.zeros(1 << bits)
    hashes = [xxhash.xxh3_64_intdigest(word.encode()) for word in words_of(text)]
    for word, word_hash in zip(words_of(text), hashes):
        counts[word_hash >> 64 - bits] += 1
        for ngram in (
            f" {word} "[start : start + size]
            for size in (2, 3, 4)
            for start in range(len(word) + 3 - size)
        ):
            state = 1
            for character in ngram:
                state = ((state ^ state >> 15) + ord(character)) * 0x9E3779B1 % 2**32
            counts[state >> 32 - bits] += 1
    for first, second in pairwise(hashes):
        counts[
            int(splitmix64(np.array([(second - first) % 2**64], np.uint64))[0])
            >> 64 - bits
        ] += 4
    return counts / max(counts.sum(), 1)


def test_features_and_training_match_dense_gradient_descent(spark):
    rows = [*map(example, range(12)), (12, "é😀 é😀", 0), (13, "", 1)]
    _, texts, labels = zip(*rows)
    frequencies = np.array([reference_bucket_frequencies(text, 10) for text in texts])
    rng = np.random.default_rng(0)
    vectors, output, bias = (
        np.zeros((1024, 8)),
        rng.normal(0, 8**-0.5, (8, 2)),
        np.zeros(2),
    )

    def predict_proba(features: np.ndarray) -> np.ndarray:
        exp_logits = np.exp(features @ vectors @ output + bias)
        return exp_logits / exp_logits.sum(axis=-1, keepdims=True)

    for step, i in enumerate(np.concatenate([rng.permutation(14) for _ in range(3)])):
        error = (predict_proba(frequencies[i]) - np.eye(2)[labels[i]]) * (1 - step / 42)
        gradients = np.outer(frequencies[i], output @ error), np.outer(
            frequencies[i] @ vectors, error
        )
        vectors, output, bias = (
            vectors - 30 * gradients[0],
            output - 0.1 * gradients[1],
            bias - 0.1 * error,
        )
    model = fit(
        texts, labels, FeatureConfig(bucket_bits=10), TrainingConfig(min_steps=1)
    )
    actual = sorted(
        score_quality(documents(spark, [row[:2] for row in rows]), model).collect()
    )
    assert [row.score for row in actual] == pytest.approx(
        predict_proba(frequencies)[:, 1], abs=1e-4
    )


def test_training_sample_is_bounded_untruncated_and_deterministic(spark, monkeypatch):
    monkeypatch.setattr(classifier, "fit", lambda texts, labels, *_: (texts, labels))
    docs = documents(spark, [(doc_id, f"{doc_id:010d}") for doc_id in range(50)] * 2)
    labels = labelled(
        spark, [(doc_id, label) for doc_id in range(500) for label in (0, 1, 7)]
    )
    texts, targets = train_classifier(
        docs, labels, training=TrainingConfig(max_docs=20)
    )
    assert len(set(texts)) == len(texts) == 20 and set(targets) == {0.5}
    assert (
        train_classifier(
            docs.coalesce(1), labels, training=TrainingConfig(max_docs=20, max_chars=75)
        )[0]
        == texts[:7]
    )


def test_model_save_load_round_trip(spark, tmp_path):
    _, texts, labels = zip(*map(example, range(6)))
    model = fit(
        texts,
        labels,
        FeatureConfig(bucket_bits=10, pair_weight=2.5),
        TrainingConfig(min_steps=20),
    )
    model.save(spark, str(tmp_path / "quality.npz"))
    np.testing.assert_equal(
        vars(QualityModel.load(spark, str(tmp_path / "quality.npz"))), vars(model)
    )


def test_scores_default_to_half_without_labels(spark):
    assert {
        row["score"]
        for row in collect_and_check(
            score_quality(documents(spark, EDGE_CASE_ROWS[:5]), fit([], []))
        )
    } == {0.5}
