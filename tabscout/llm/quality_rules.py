"""Quality rules: reject texts that are short, repetitive, or statistically unlike any known language.

A text's character class and common word histograms are compared with each language's reference using Jensen-Shannon
distance. Evaluation is a single pass of built-in expressions. References for the most common languages are embedded
in the query plan, so they need no shuffle. All other references are joined on ``lang``.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabscout.llm.documents import (
    WORD_PATTERN,
    bind,
    packed,
    isolate_inputs,
    text_or_empty,
    unpack_columns,
    with_fields,
)
from tabscout.llm.joins import Lookup
from tabscout.runtime import materialize

SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 3
# The classes after the plain space: lowercase or caseless letters, sentence punctuation and other whitespace, uppercase
# letters, and digits. Everything else falls into a sixth class.
CHARACTER_CLASSES = (
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+",
    r"""[.,;:!?'"()¡¿…。、，\s\p{Z}\p{Pd}\p{Pi}\p{Pf}]+""",
    r"[\p{Lu}\p{Lt}]+",
    r"\p{N}+",
)
# Every text is compared with this many of the most common languages, plus its own language, however rare.
SHARED_LANGUAGES = 2_000
# Distinct words divided by the square root of the word count (Guiraud's index). Prose scores 5 or more.
MIN_VARIETY = 3

# Total weight per text, split across its words. Integer weights keep sums independent of the order of addition.
_TEXT_WEIGHT = 1 << 24
_REFERENCES = "array<struct<lang string, class_shares array<double>, words array<string>, word_shares array<double>>>"
_FIELDS = ("lang", "class_shares", "words", "word_shares")


@dataclass(frozen=True)
class LanguageReference:
    """Typical relative frequencies of the character classes and most common words in one language."""

    lang: str | None
    class_shares: Sequence[float]
    words: Sequence[str]
    word_shares: Sequence[float]


@dataclass(frozen=True)
class LanguageReferences(Sequence[LanguageReference]):
    """A sequence of the ``shared`` references, plus a lookup of each ``rare`` language's reference (column ``own``)."""

    shared: Sequence[LanguageReference]
    rare: Lookup | None = None

    def __len__(self) -> int:
        return len(self.shared)

    def __getitem__(self, index: int) -> LanguageReference:
        return self.shared[index]

    def beside(self, rows: DataFrame) -> DataFrame:
        """Add ``own``, an array with the row's rare-language reference if any, and the ``has_reference`` flag."""
        empty_array = F.array().cast(_REFERENCES)
        if self.rare:
            rows = self.rare.attach(
                rows.withColumn("task", F.spark_partition_id()), "task", "left"
            )
        rows = rows.withColumn(
            "own", F.coalesce("own", empty_array) if self.rare else empty_array
        )
        is_shared = F.col("lang").isin([reference.lang for reference in self.shared])
        return rows.withColumn(
            "has_reference", F.col("lang").isNull() | is_shared | (F.size("own") > 0)
        )


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. Distances range from 0 (identical histograms) to 1 (no overlap).

    The histograms of a short text are mostly noise, so each distance check requires a minimum text length.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.25
    min_chars_for_classes: int = 200
    max_word_distance: float = 0.35
    min_words_for_common_words: int = 100


def fit_references(
    docs: DataFrame,
    *,
    common_words: int = 25,
    max_word_chars: int = 6,
    min_words: int = 50,
    min_docs: int = 10,
) -> LanguageReferences:
    """Fit a reference for each ``lang`` with at least ``min_docs`` usable texts, using all of those texts.

    Common words are the most frequent ones of up to ``max_word_chars``; longer words reflect topic, not language.
    The corpus can be unfiltered: class frequencies are medians, texts are weighted equally, and word statistics skip
    texts with fewer than ``min_words`` words or very few distinct ones. Word ties are broken lexicographically.
    Texts with a null ``lang`` form a reference only if no named language does. Empty input produces no references.

    Any number of languages is supported. The top ``SHARED_LANGUAGES`` by text count, with ties broken by name, are
    collected to the driver. The rest stay in a lookup table.
    """
    texts = docs.select("lang", text_or_empty().alias("text"))
    class_freqs = _median_char_class_frequencies(texts, min_docs).withColumnRenamed(
        "lang", "of_lang"
    )
    word_freqs = _most_frequent_words(
        texts, common_words, max_word_chars, min_words, min_docs
    )
    references = materialize(
        word_freqs.join(class_freqs, F.col("lang").eqNullSafe(F.col("of_lang")))
    )
    largest = (
        references.orderBy(F.isnull("lang"), F.desc("n_docs"), "lang")
        .select(*_FIELDS)
        .take(SHARED_LANGUAGES + 1)
    )
    candidates = [row for row in largest if row.lang is not None] or largest
    shared = [LanguageReference(*row) for row in sorted(candidates[:SHARED_LANGUAGES])]
    if len(candidates) == len(shared):
        return LanguageReferences(shared)
    rare = references.filter(
        ~F.col("lang").isin([reference.lang for reference in shared])
    )
    rare = rare.select("lang", F.array(F.struct(*_FIELDS)).alias("own"))
    return LanguageReferences(
        shared, Lookup(rare, ["lang"], extra_bytes=F.octet_length(F.to_json("own")))
    )


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag for each text.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters matching ``SYMBOLS``);
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: words inside any three-word window that occurs at least twice;
    - ``base_failed``: too few words, or too many repeated words. Null and empty texts fail this check;
    - ``nearest_lang``, ``class_distance`` and ``word_distance``: the best-matching reference, the first on a tie.

    A text is kept if it passes the base rules and some reference is within both distance thresholds. The candidates
    are the shared references, regardless of the text's ``lang``, followed by its own language's reference if rare.
    A distance that can't be evaluated is null and never rejects a text. This happens below its minimum length, when
    there are no references, and, for the word distance, when ``lang`` names a language without a reference.

    Long texts are not truncated, duplicate rows get identical results, and empty input returns no rows. Other columns
    are preserved unless an output column has the same name.
    """
    references = (
        references
        if isinstance(references, LanguageReferences)
        else LanguageReferences(references)
    )
    text = text_or_empty("row.text")

    def compute_metrics(words: Column) -> Column:
        nearest = _nearest_reference(text, words, references, rules)
        return F.struct(*_basic_text_metrics(text, words), nearest.alias("nearest"))

    metrics = with_fields(
        references.beside(packed(docs, lang=F.col("lang"))),
        bind(_tokenize(text), compute_metrics),
    )
    metrics = metrics.select("*", "nearest.*")

    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    passes_rules = ~base_failed & F.coalesce(F.col("excess") <= 1, F.lit(True))
    return unpack_columns(
        metrics.withColumns({"base_failed": base_failed, "kept": passes_rules}),
        *(
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("nearest_lang", "class_distance", "word_distance"),
    )


def drop_low_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns unchanged regardless of their names.

    Null and empty texts are dropped, long texts are not truncated, and duplicate rows are kept or dropped together.
    Empty input returns no rows.
    """
    return (
        evaluate_quality(isolate_inputs(docs, "text", "lang"), references, rules)
        .filter("kept")
        .select("row.*")
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the square root of the Jensen-Shannon divergence, in bits, between two arrays that each sum to 1."""

    def half_kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q)) / 2).otherwise(0.0)

    divergence = _array_sum(
        F.zip_with(left, right, lambda p, q: half_kl_term(p, q) + half_kl_term(q, p)),
        "double",
    )
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def _array_sum(numbers: Column, kind: str) -> Column:
    return F.aggregate(numbers, F.lit(0).cast(kind), lambda acc, x: acc + x)


def _tokenize(text: Column) -> Column:
    """Return the matches of ``WORD_PATTERN``. Splitting on one literal character is faster than matching each word."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _basic_text_metrics(text: Column, words: Column) -> list[Column]:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_dup_lines": bind(
            lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
        ),
        "n_repeat_words": _count_repeated_words(words),
    }
    return [count.cast("long").alias(name) for name, count in counts.items()]


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose key occurs more than once. Sorting the values must make equal keys adjacent."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            return (key(value) == key(F.get(sorted_values, i - 1))) | (
                key(value) == key(F.get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, is_duplicate)

    return bind(F.sort_array(values), keep_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams in O(n log n).

    N-grams are first sorted as integers, with a hash in the high bits and the start index in the low bits. Only the
    few with equal hashes are then compared as strings.
    """

    def get_next_words(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(1, REPEAT_WINDOW)]

    def encode_ngram(first_word: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(first_word, *get_next_words(start)), 32) + start

    def decode_ngram(code: Column) -> Column:
        start = code.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", words[start], *get_next_words(start)).alias("words"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return _array_sum(lengths, "long")

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    )
    candidates = _find_duplicates_by_key(
        F.transform(first_words, encode_ngram), lambda code: F.shiftright(code, 32)
    )
    repeated = _find_duplicates_by_key(
        F.transform(candidates, decode_ngram), lambda ngram: ngram.words
    )
    return bind(F.sort_array(repeated.start), count_covered_words)


def _char_class_frequencies(text: Column) -> Column:
    """Return the relative frequency of each character class in a non-empty text.

    Classes are removed one at a time, so most patterns only scan a short remainder.
    """

    def get_lengths(remaining: Column, classes: Sequence[str]) -> Column:
        if not classes:
            return F.array(F.length(remaining))

        def prepend_length(remaining: Column) -> Column:
            return F.concat(
                F.array(F.length(remaining)),
                get_lengths(F.regexp_replace(remaining, classes[0], ""), classes[1:]),
            )

        return bind(remaining, prepend_length)

    def to_frequencies(lengths: Column) -> Column:
        return F.transform(
            lengths,
            lambda length, i: (length - F.coalesce(F.get(lengths, i + 1), F.lit(0)))
            / lengths[0],
        )

    return bind(
        F.concat(
            F.array(F.length(text)),
            get_lengths(F.replace(text, F.lit(" ")), CHARACTER_CLASSES),
        ),
        to_frequencies,
    )


def _word_frequencies(words: Column, is_common: Callable[[Column], Column]) -> Column:
    """Map each common word in the text to its frequency relative to all words."""

    def to_frequencies(matches: Column) -> Column:
        def build_entry(word: Column) -> Column:
            return F.struct(
                word,
                (F.size(matches) - F.size(F.array_remove(matches, word)))
                / F.size(words),
            )

        return F.map_from_entries(F.transform(F.array_distinct(matches), build_entry))

    return bind(F.filter(words, is_common), to_frequencies)


def _append_other_bucket(freqs: Column) -> Column:
    return bind(
        freqs,
        lambda freqs: F.array_append(
            freqs, F.greatest(1 - _array_sum(freqs, "double"), F.lit(0.0))
        ),
    )


def _nearest_reference(
    text: Column, words: Column, references: LanguageReferences, rules: QualityRules
) -> Column:
    """Find the reference with the lowest ``excess``, the larger of its two distance-to-threshold ratios.

    Requires the columns added by ``LanguageReferences.beside``.
    """
    candidates = F.from_json(
        F.lit(json.dumps([asdict(reference) for reference in references])), _REFERENCES
    )
    candidates = F.concat(candidates, "own")
    vocabulary = sorted({word for reference in references for word in reference.words})

    def is_common(word: Column) -> Column:
        is_shared = word.isin(vocabulary)
        return (
            is_shared | F.array_contains(F.get("own", 0).words, word)
            if references.rare
            else is_shared
        )

    should_check_words = F.col("has_reference") & (
        F.size(words) >= max(rules.min_words_for_common_words, 1)
    )
    histograms = F.struct(
        F.when(
            F.length(text) >= max(rules.min_chars_for_classes, 1),
            _char_class_frequencies(text),
        ).alias("classes"),
        F.when(should_check_words, _word_frequencies(words, is_common)).alias("words"),
    )

    def get_distances(observed: Column, reference: Column) -> Column:
        freqs = F.transform(
            reference.words, lambda word: F.coalesce(observed.words[word], F.lit(0.0))
        )
        word_dist = jensen_shannon_distance(
            _append_other_bucket(freqs), _append_other_bucket(reference.word_shares)
        )
        class_dist = jensen_shannon_distance(observed.classes, reference.class_shares)
        return F.array(
            F.when(observed.classes.isNotNull(), class_dist),
            F.when(observed.words.isNotNull(), word_dist),
        )

    def score(distances: Column, reference: Column, position: Column) -> Column:
        max_ratio = F.greatest(
            distances[0] / rules.max_class_distance,
            distances[1] / rules.max_word_distance,
        )
        return F.struct(
            max_ratio.alias("excess"),
            position.alias("position"),
            F.when(max_ratio.isNotNull(), reference.lang).alias("nearest_lang"),
            distances[0].alias("class_distance"),
            distances[1].alias("word_distance"),
        )

    def score_candidates(observed: Column) -> Column:
        return F.transform(
            candidates,
            lambda ref, i: bind(
                get_distances(observed, ref), lambda dists: score(dists, ref, i)
            ),
        )

    return F.array_min(bind(histograms, score_candidates))


def _median_char_class_frequencies(texts: DataFrame, min_docs: int) -> DataFrame:
    freqs = with_fields(
        texts.filter(F.col("text") != ""),
        F.struct(_char_class_frequencies(F.col("text")).alias("shares")),
    )
    # An exact median keeps a count per distinct value, so round to limit that to 1,001 values.
    medians = [
        F.median(F.round(F.col("shares")[i], 3))
        for i in range(len(CHARACTER_CLASSES) + 2)
    ]
    languages = freqs.groupBy("lang").agg(
        F.array(medians).alias("medians"), F.count("*").alias("n_docs")
    )
    total = _array_sum(F.col("medians"), "double")
    normalized = F.transform(
        "medians", lambda median: F.when(total > 0, median / total).otherwise(0.0)
    )
    return languages.filter(F.col("n_docs") >= min_docs).select(
        "lang", "n_docs", normalized.alias("class_shares")
    )


def _most_frequent_words(
    texts: DataFrame, count: int, max_chars: int, min_words: int, min_docs: int
) -> DataFrame:
    words = F.col("words")
    is_usable = (F.size(words) >= min_words) & (
        F.size(F.array_distinct(words)) >= MIN_VARIETY * F.sqrt(F.size(words))
    )
    usable_texts = with_fields(
        texts, F.struct(_tokenize(F.col("text")).alias("words"))
    ).filter(is_usable)
    # Append a null sentinel with the text's full weight, so each language's total comes first in its ranking.
    tokens = usable_texts.withColumn("n_words", F.size(words)).select(
        "lang",
        "n_words",
        F.explode(F.array_append(words, F.lit(None).cast("string"))).alias("word"),
    )
    tokens = tokens.filter(F.col("word").isNull() | (F.length("word") <= max_chars))
    weight = F.when(F.col("word").isNull(), _TEXT_WEIGHT).otherwise(
        F.expr(f"{_TEXT_WEIGHT} div n_words")
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("weight"), F.asc_nulls_first("word"))
    )
    ranked = (
        tokens.groupBy("lang", "word")
        .agg(F.sum(weight).alias("weight"))
        .withColumn("place", rank)
    )
    total = F.max("weight").over(Window.partitionBy("lang"))
    top_words = ranked.filter(F.col("place") <= count + 1).withColumn("total", total)
    top_words = top_words.filter(
        F.col("word").isNotNull() & (F.col("total") >= min_docs * _TEXT_WEIGHT)
    )
    entry = F.struct("place", "word", (F.col("weight") / F.col("total")).alias("share"))
    languages = top_words.groupBy("lang").agg(
        F.sort_array(F.collect_list(entry)).alias("top")
    )
    return languages.selectExpr("lang", "top.word AS words", "top.share AS word_shares")
