"""Synthetic test documents and pure Python reference helpers for the operators."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscout.runtime import create_local_dataframe
from tests.support import records

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
FUNCTION_WORDS = {
    "en": "the of and to in a is that".split(),
    "de": "der die und zu den von mit das".split(),
}
# Names that collide with the operators' intermediate columns or need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "digest",
    "hash",
    "count",
    "node",
    "words",
    "draw",
    "hits",
    "_salt",
    "_key",
    "a.b",
)


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate sentences of random words, about a third of which are function words of ``lang``."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        random_word = "".join(rng.choices("abcdefghiklmnoprstuw", k=rng.randint(4, 9)))
        word = rng.choice(FUNCTION_WORDS[lang]) if rng.random() < 0.35 else random_word
        return {0: word.capitalize(), 11: f"{word}."}.get(position % 12, word)

    return " ".join(map(generate_word, range(n_words)))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(" "), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


LONG_TEXT = "\n".join(generate_text(1000 + i, 500) for i in range(80))
EDGE_CASE_ROWS = [
    (900, None, None, None),
    (901, "", "en", "web"),
    (902, " \t\r\n\x0b\x0c", "en", ""),
    (903, "one", None, "web"),
    (904, "Ünï cödé 😀 \x00   KK", "xx", "wéb"),
    (905, LONG_TEXT, "en", "web"),
    (906, generate_text(906, 60), "en", "web"),
    (906, generate_text(906, 60), "en", "web"),
    (906, generate_text(907, 60), "en", "web"),
    (None, generate_text(906, 60), "en", None),
    (None, generate_text(908, 60), "en", "web"),
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], *extra_columns: str
) -> DataFrame:
    """Build a 3-partition DataFrame from ``(doc_id, text[, lang, source])`` rows, plus conflicting and extra columns."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    df = create_local_dataframe(spark, full_rows, DOCUMENTS_SCHEMA).repartition(3)
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def collect_and_check(
    df: DataFrame, expected: Sequence[Sequence] | None = None
) -> list[dict]:
    """Collect ``df``, asserting that ``CONFLICTING_COLUMNS`` are preserved and the rows match ``expected``, if given."""
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    actual = records(df)
    assert all(row[name] == "mine" for row in actual for name in CONFLICTING_COLUMNS)
    assert expected is None or Counter(
        (row["doc_id"], row["text"]) for row in actual
    ) == Counter(row[:2] for row in expected)
    return actual


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def nulls_last(value: object) -> tuple:
    return value is None, value
