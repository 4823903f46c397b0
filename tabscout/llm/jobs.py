"""Jobs with the signature ``(spark, data_dir)``, each applying one operator to a full table in the input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscout.llm.bpe import ByteBPE, encode_and_decode
from tabscout.llm.classifier import score_quality, train_classifier
from tabscout.llm.exact_dedup import mark_exact_duplicates
from tabscout.llm.infilling import fill_in_middle
from tabscout.llm.license_scan import scan_licenses
from tabscout.llm.line_dedup import drop_recurring_lines
from tabscout.llm.mixing import Mix, mark_mix, plan_mixes, round_robin_weights
from tabscout.llm.near_dedup import mark_near_duplicates
from tabscout.llm.quality_rules import fit_references, evaluate_quality
from tabscout.llm.secret_scan import ENTROPY_KIND, PATTERNS, scan_secrets
from tabscout.llm.vector_search import VectorIndex
from tabscout.llm.warc import read_archives, write_archives
from tabscout.runtime import new_shared_path, spread
from tabscout.sources.tables import read_table

MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_PASSES = 2
HELD_OUT_ONE_IN = 5
MIN_QUALITY_SCORE = 0.3
QUERY_ONE_IN = 20
NEIGHBOURS = 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spread(read_table(spark, data_dir, "documents"))


def training_mix(docs: DataFrame) -> Mix:
    """Plan a mix of 1.5 times the corpus word count, with round-robin weights and at most two passes per source."""
    return plan_mixes(
        docs, round_robin_weights(*MIX_WEIGHTS), [MIX_BUDGET], max_passes=MIX_MAX_PASSES
    )[0]


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using language references fitted on the same corpus."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    return evaluate_quality(docs, fit_references(docs)).drop("text", "lang")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark exact duplicates, keeping the largest id in each group, and add the SHA-256 of each text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    return mark_exact_duplicates(docs, keep="largest").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "source")
    return mark_mix(docs, training_mix(docs)).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across the corpus, and report the lines dropped from each document."""
    cleaned = drop_recurring_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.withColumn("n_dropped", F.size("dropped_lines").cast("long"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return mark_near_duplicates(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).drop("text")


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``pages`` to WARC files with deduplicated payloads, then read them back and return the captures.

    The archives were just written, so a corrupt record raises an error instead of being skipped.
    """
    archive_dir = output_dir or new_shared_path(spark)
    write_archives(spread(read_table(spark, data_dir, "pages")), archive_dir)
    unprefixed_digest = F.substring_index("payload_digest", ":", -1).alias(
        "payload_digest"
    )
    captures = read_archives(spark, archive_dir, strict=True).captures()
    return captures.select(
        "page_id", "payload_bytes", unprefixed_digest, "record_type", "refers_to"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, with the span and coverage of every match."""
    matches = F.col("license_matches")
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        F.size(matches).cast("long").alias("n_matches"),
        F.sort_array(F.array_distinct(matches.license)).alias("licenses"),
        F.array_max(matches.coverage).alias("best_coverage"),
        matches,
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 of its token ids (32-bit little-endian) and decoded text."""
    tokenizer = ByteBPE.load(folder=tokenizer_dir)
    return encode_and_decode(
        read_documents(spark, data_dir), tokenizer, as_bytes=True
    ).select(
        "doc_id",
        F.expr("length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a SHA-256 of the pattern-based matches."""

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in PATTERNS),
        F.sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != ENTROPY_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that ``labels.quality`` is 1 per document, holding out a fifth of the ids for testing."""
    docs = read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_ONE_IN).eqNullSafe(0)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    scored = score_quality(docs, train_classifier(docs, labels))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's infilling form and split statistics, with the SHA-256 of its output and restored text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return fill_in_middle(docs, with_text=False, verify=True).withColumnRenamed(
        "n_units", "n"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every 20th ``vec_id`` in ``embeddings``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return VectorIndex.build(embeddings, NEIGHBOURS).search(
        embeddings.filter(F.col("vec_id") % QUERY_ONE_IN == 0)
    )
