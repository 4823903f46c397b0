"""Convert raw documents into a tokenized training mix: filter, strip boilerplate, deduplicate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input columns and pass extra columns through
unchanged, regardless of their names. All columns are nullable, texts are never truncated, and empty input produces
empty output. Duplicate rows are processed identically until the third stage deduplicates them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscout.llm.bpe import ByteBPE, encode_and_decode
from tabscout.llm.documents import WORD_PATTERN, isolate_inputs, text_or_empty
from tabscout.llm.jobs import read_documents, training_mix
from tabscout.llm.line_dedup import drop_recurring_lines
from tabscout.llm.mixing import apply_mix
from tabscout.llm.near_dedup import drop_near_duplicates
from tabscout.llm.quality_rules import QualityRules, drop_low_quality, fit_references
from tabscout.runtime import new_shared_path

DUPLICATE_FRACTION = 0.75


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs, fit_references(docs))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines and update ``n_chars``, without reducing near-duplicates to fragments.

    Each line is kept in the first document that contains it; otherwise an article with many near-duplicates would be
    removed entirely. A document is dropped if it loses at least half its characters and is then too short for the
    quality rules. A longer document that would lose at least ``DUPLICATE_FRACTION`` of its characters is likely a
    near-duplicate, and is left intact so the next stage can detect it. Rows with no lines removed, including those
    with null or empty text, are unchanged.
    """
    cleaned_df = drop_recurring_lines(
        isolate_inputs(docs, "doc_id", "text"), keep_first=True
    )
    removed_fraction = F.when(
        F.size("dropped_lines") > 0, 1 - F.length("text") / F.length("row.text")
    ).otherwise(0)
    is_fragment = (removed_fraction >= 0.5) & (
        F.regexp_count("text", F.lit(WORD_PATTERN)) < QualityRules().min_words
    )
    stripped_row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text"))
    )
    row = F.when(
        (removed_fraction > 0) & (removed_fraction < DUPLICATE_FRACTION), stripped_row
    ).otherwise(F.col("row"))
    return cleaned_df.filter(~is_fragment).select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical or similar texts, keeping the lowest-id row per group. Rows with no words are kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size. Upsampling produces duplicate rows; null counts as its own source."""
    return apply_mix(docs, training_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of token ids per input row. ``round_trips`` flags whether they decode to the original text.

    Null or empty text produces no tokens.
    """
    return encode_and_decode(docs, ByteBPE.load()).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded_text") == text_or_empty()).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is written as Parquet to ``<output_dir>/<stage>``, which must not exist, and read back for the
    next stage. ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    base_dir = output_dir or new_shared_path(spark)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{base_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{base_dir}/{name}")
    return docs
