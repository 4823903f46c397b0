"""A fastText-style quality classifier using supervised subword embeddings (Joulin et al., 2017).

Each text is represented by the mean embedding of its hashed words, character n-grams and word bigrams. A softmax layer
maps that embedding to probabilities for labels 0 and 1. The text is the only input.
"""

import io
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscout.llm.batches import Words, map_texts, concat_ranges, runs, splitmix64
from tabscout.llm.documents import text_or_empty
from tabscout.runtime import create_file, materialize

_SPACE = ord(" ")


@dataclass(frozen=True)
class FeatureConfig:
    """Settings for hashing features into ``2 ** bucket_bits`` buckets.

    Character n-grams include the space on either side of a word. A word produces about sixteen n-grams but starts only
    one bigram, so bigrams are weighted by ``pair_weight`` in the mean.
    """

    bucket_bits: int = 18
    min_gram: int = 2
    max_gram: int = 4
    pair_weight: float = 4.0


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training on a random sample of untruncated labelled texts, capped by ``max_docs`` and ``max_chars``.

    The sample's features use about ten bytes per character. SGD runs for ``epochs`` passes, or more if the sample is
    too small to reach ``min_steps``, with learning rates that decay linearly to 0. The embeddings use the higher rate
    because each one contributes very little to the mean.
    """

    max_docs: int = 4_000
    max_chars: int = 8_000_000
    dimensions: int = 8
    epochs: int = 3
    min_steps: int = 2_000
    vector_rate: float = 30.0
    output_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A fixed-size model with one embedding per hash bucket of ``features`` and a softmax layer over their mean."""

    features: FeatureConfig
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the model as a single new file on any storage Spark can access, for scoring other corpora."""
        buffer = io.BytesIO()
        np.savez_compressed(
            buffer,
            vectors=self.vectors,
            output=self.output,
            bias=self.bias,
            **asdict(self.features),
        )
        create_file(spark, location, buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Self:
        arrays = dict(
            np.load(
                io.BytesIO(
                    spark.read.format("binaryFile").load(location).first().content
                )
            )
        )
        return cls(
            FeatureConfig(
                **{name: arrays.pop(name).item() for name in asdict(FeatureConfig())}
            ),
            **arrays,
        )


def train_classifier(
    docs_df: DataFrame,
    labels: DataFrame,
    features: FeatureConfig = FeatureConfig(),
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a binary classifier on the texts in ``docs_df``, using the ``(doc_id, label)`` rows in ``labels``.

    Sampling is based on a hash of the ids, so the model doesn't depend on partitioning or row order. Null ids and
    labels other than 0 or 1 are ignored, conflicting labels are averaged, and rows are deduplicated. With no training
    examples, the model scores every text 0.5.
    """
    id_hash = F.xxhash64(F.lit(training.seed), F.col("doc_id").cast("long"))
    sampled_labels_df = (
        labels.select("doc_id", F.col("label").cast("double"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(docs_df.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(id_hash)
        .limit(training.max_docs)
    )
    df = docs_df.select("doc_id", "text").join(F.broadcast(sampled_labels_df), "doc_id")
    df = df.select(
        id_hash.alias("draw"), F.make_valid_utf8(text_or_empty()).alias("text"), "label"
    ).distinct()
    df = df.filter(F.length("text") <= training.max_chars).withColumn(
        "draw", F.xxhash64("draw", "text")
    )
    df = materialize(df)

    doc_sizes = (
        df.select("draw", F.length("text").alias("chars"))
        .orderBy("draw")
        .take(training.max_docs)
    )
    n_within_budget = sum(
        total <= training.max_chars
        for total in accumulate(row.chars for row in doc_sizes)
    )
    if not n_within_budget:
        return fit([], [], features, training)
    sample = (
        df.filter(F.col("draw") <= doc_sizes[n_within_budget - 1].draw)
        .toArrow()
        .sort_by("draw")
    )
    return fit(
        sample["text"].to_pylist(), sample["label"].to_pylist(), features, training
    )


def score_quality(docs_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, without a shuffle.

    Text that is null or has no words gets the model's prior, and long text is not truncated. Duplicate rows get
    identical results, empty input produces empty output, and other columns are passed through unless they share the
    output column's name.
    """
    # The output layer is linear, so apply it once per embedding rather than to each text's mean embedding.
    contrast = np.array([-1, 1], np.float32)
    margins = model.vectors @ (model.output @ contrast)
    prior = float(model.bias @ contrast)
    return map_texts(
        docs_df, "score", partial(_scores, model.features, margins, prior), pa.float64()
    )


def fit(
    texts: Sequence[str],
    labels: Sequence[float],
    features: FeatureConfig = FeatureConfig(),
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Minimise cross-entropy loss with stochastic gradient descent, using one text per step."""
    rng = np.random.default_rng(training.seed)
    vectors = np.zeros((1 << features.bucket_bits, training.dimensions), np.float32)
    output_weights = rng.normal(
        0, training.dimensions**-0.5, (training.dimensions, 2)
    ).astype(np.float32)
    bias = np.zeros(2, np.float32)
    feature_bags = [_bag_of_features(text, features) for text in texts]
    targets = np.array([(1 - label, label) for label in labels], np.float32)

    epochs = (
        max(training.epochs, -(-training.min_steps // len(feature_bags)))
        if feature_bags
        else 0
    )
    order = [
        example_idx
        for _ in range(epochs)
        for example_idx in rng.permutation(len(feature_bags))
    ]
    for step, example_idx in enumerate(order):
        buckets, frequencies = feature_bags[example_idx]
        bucket_vectors = vectors.take(buckets, axis=0)
        mean_vector = frequencies @ bucket_vectors
        logits = mean_vector @ output_weights + bias
        exp_logits = np.exp(logits - logits.max())
        error = (exp_logits / exp_logits.sum() - targets[example_idx]) * (
            1 - step / len(order)
        )
        vectors[buckets] = bucket_vectors - np.outer(
            frequencies, training.vector_rate * (output_weights @ error)
        )
        output_weights -= training.output_rate * np.outer(mean_vector, error)
        bias -= training.output_rate * error
    return QualityModel(features, vectors, output_weights, bias)


class _HashedFeatures(NamedTuple):
    """Hashed features for a batch of texts: ``subwords`` per distinct word, and word bigrams (``pairs``) per text."""

    words: Words
    text_of_word: np.ndarray
    subwords: np.ndarray
    word_of_subword: np.ndarray
    pairs: np.ndarray
    text_of_pair: np.ndarray


def _hash_features(texts: pa.Array, features: FeatureConfig) -> _HashedFeatures:
    words = Words.split(texts)
    hashes = words.hashes()
    word_ids = np.arange(len(words.distinct), dtype=np.int32)
    subwords = [(hashes >> (64 - features.bucket_bits)).astype(np.uint32)]
    parents = [word_ids]
    code_points = np.frombuffer(
        " ".join(["", *words.distinct.to_numpy(False), ""]).encode("utf-32-le"),
        np.uint32,
    )
    starts, ends = runs(code_points != _SPACE)
    ngram_hashes = np.ones(len(code_points), np.uint32)
    for size in range(1, features.max_gram + 1):
        last_chars = code_points[size - 1 :]
        ngram_hashes = ngram_hashes[: len(last_chars)]
        ngram_hashes = ((ngram_hashes ^ (ngram_hashes >> 15)) + last_chars) * np.uint32(
            0x9E3779B1
        )
        if size >= features.min_gram:
            counts = np.maximum(ends - starts + 3 - size, 0)
            subwords.append(
                ngram_hashes[concat_ranges(starts - 1, counts)]
                >> (32 - features.bucket_bits)
            )
            parents.append(np.repeat(word_ids, counts))

    text_of_word = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    is_pair = text_of_word[1:] == text_of_word[:-1]
    # Hashing the difference maps all bigrams of identical words to one bucket, so repetition is learned for any word.
    pairs = splitmix64(np.diff(hashes[words.codes])[is_pair]) >> (
        64 - features.bucket_bits
    )
    pairs = pairs.astype(np.uint32)
    text_of_pair = text_of_word[1:][is_pair]
    return _HashedFeatures(
        words,
        text_of_word,
        np.concatenate(subwords),
        np.concatenate(parents),
        pairs,
        text_of_pair,
    )


def _bag_of_features(
    text: str, features: FeatureConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct hash buckets and the weighted relative frequency of each."""
    hashed = _hash_features(pa.array([text], pa.string()), features)
    pair_weights = np.full(len(hashed.pairs), features.pair_weight)
    counts = np.concatenate(
        [np.bincount(hashed.words.codes)[hashed.word_of_subword], pair_weights]
    )
    buckets, inverse = np.unique(
        np.concatenate([hashed.subwords, hashed.pairs]), return_inverse=True
    )
    return buckets, (np.bincount(inverse, counts) / max(counts.sum(), 1)).astype(
        np.float32
    )


def _scores(
    features: FeatureConfig, margins: np.ndarray, prior: float, texts: pa.Array
) -> pa.Array:
    hashed = _hash_features(texts, features)

    def sum_by_text(
        subword_values: np.ndarray | None, pair_values: np.ndarray | None
    ) -> np.ndarray:
        word_sums = np.bincount(hashed.word_of_subword, subword_values)[
            hashed.words.codes
        ]
        text_sums = np.bincount(hashed.text_of_word, word_sums, len(texts))
        return text_sums + features.pair_weight * np.bincount(
            hashed.text_of_pair, pair_values, len(texts)
        )

    margin = (
        sum_by_text(margins[hashed.subwords], margins[hashed.pairs])
        / np.maximum(sum_by_text(None, None), 1)
        + prior
    )
    return pa.array(np.exp(-np.logaddexp(0, -margin)))
