"""Line deduplication with a log-template tree, using an order-independent variant of Drain (He et al., 2017).

1. Variable tokens (containing a digit, ``@`` or ``://``) are masked. The result is the line's *shape*.
2. A fixed-depth tree assigns each shape to a *leaf* by its token count and leading tokens.
3. Within a leaf, a token is *constant* if enough distinct shapes have it at the same position (one vote per shape).
   A shape with enough constants is generalised to a *template* containing only those tokens. Voting repeats on the
   remaining shapes until no new template is found.
4. A leaf may contain so many templates that none reaches the vote threshold. As a fallback, each remaining shape's
   most frequent tokens become a template if they co-occur often enough. Every other shape is its own template.
5. Lines whose template recurs across documents are dropped.

The tree is never built on a single node: a leaf is a grouping key, and all counts use map-side partial aggregation.
Shapes, leaves and templates are compared by 64-bit hashes.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabscout.llm.documents import (
    WORD_PATTERN,
    bind,
    text_digest,
    packed,
    text_or_empty,
    unpack_columns,
    with_fields,
)
from tabscout.llm.joins import Lookup
from tabscout.runtime import materialize, scratch_folder

WILDCARD = "<*>"
# Limit tokens to Latin, Greek and Cyrillic characters to avoid masking whole paragraphs in scripts without spaces.
_TOKEN_CHAR_CLASS = r"[!-\u052F]"
_VARIABLE_TOKEN_PATTERN = (
    rf"(?<!{_TOKEN_CHAR_CLASS}){_TOKEN_CHAR_CLASS}*?(?:[0-9@]|://){_TOKEN_CHAR_CLASS}*+"
)
_IRREGULAR_SPACE_PATTERN = r"\s{2,}|[\x09-\x0D]"
_BITMAP_WORDS = 1 << 19
# A field packs a hash of a token and its position into the high bits, and the token's length into the low bits.
_LENGTH_BITS = 16
_LENGTH_MASK = (1 << _LENGTH_BITS) - 1


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for generalising lines into templates.

    ``leading_tokens`` is the tree depth below the token-count level. A token is constant if it occurs in at least
    ``constant_share`` of its leaf's remaining shapes. A shape is generalised if at least ``similarity`` of its
    non-leading tokens are constant, which avoids merging sentences that only share a prefix. Masking and generalising
    must each retain at least ``coverage`` of a line's characters, so that a fixed label followed by a long token is not
    treated as boilerplate.
    """

    leading_tokens: int = 2
    constant_share: float = 0.2
    similarity: float = 0.5
    coverage: float = 0.3


def drop_recurring_lines(
    docs: DataFrame,
    min_docs: int = 5,
    config: TemplateTreeConfig = TemplateTreeConfig(),
    *,
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines from ``text`` whose template occurs in at least ``min_docs`` distinct texts.

    Adds ``n_lines`` and ``dropped_lines``, the zero-based indices of the removed lines. Lines are split on ``\\n``.
    With ``keep_first``, a template's lines are kept in the rows with the smallest id that contains it (nulls last).

    Duplicate texts count once, as do repeats within a text, so neither turns a line into boilerplate. Lines without
    words are always kept. A null text stays null, and a text with all its lines removed becomes empty. Long lines and
    texts are not truncated. Duplicate rows get identical results, and empty input gives empty output. Other columns
    are preserved unless their names collide with an output column.
    """
    lines = _parse_lines(docs, config)
    occurrences = materialize(lines.drop("tokens"))
    templates = _generalise_shapes(lines, occurrences, config, min_docs)
    occurrences = templates.attach(occurrences, "digest", "left")
    occurrences = occurrences.withColumn("template", F.coalesce("template", "shape"))

    template_stats = occurrences.groupBy("template").agg(
        F.count_distinct("digest").alias("n_texts"),
        F.count("*").alias("n_rows"),
        F.min("doc_id").alias("first_id"),
    )
    recurring = Lookup(
        template_stats.filter(F.col("n_texts") >= min_docs),
        ["template"],
        demand="n_rows",
    )
    hits = (
        recurring.attach(occurrences, "digest")
        .select("digest", "line_no", "first_id")
        .distinct()
    )
    hits = hits.groupBy("digest").agg(
        F.collect_list(F.struct("line_no", "first_id")).alias("hits")
    )
    hits = Lookup(hits, ["digest"], extra_bytes=32 * F.size("hits"))

    joined = hits.attach(
        packed(docs, digest=text_digest(text_or_empty())), "row.doc_id", "left"
    )
    hits_to_drop = F.filter(
        "hits",
        lambda hit: ~(F.lit(keep_first) & hit.first_id.eqNullSafe(F.col("row.doc_id"))),
    )
    joined = joined.withColumn(
        "dropped_lines", F.coalesce(F.sort_array(hits_to_drop.line_no), F.array())
    )
    text = F.col("row.text")
    dropped_lines = F.col("dropped_lines")
    n_lines = F.when(text != "", _pieces(text, "\n")).otherwise(0)
    cleaned = F.when(
        F.size(dropped_lines) > 0, _remove_lines(text, dropped_lines)
    ).otherwise(text)
    return unpack_columns(
        joined.withColumns({"text": cleaned, "n_lines": n_lines}),
        "text",
        "n_lines",
        "dropped_lines",
    )


def _pieces(text: Column, separator: str) -> Column:
    return (
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit(separator))) + 1
    ).cast("long")


def _mask_variables(line: Column, config: TemplateTreeConfig) -> Column:
    """Normalize whitespace, then mask variable tokens unless that would leave too few characters or no letters."""

    def mask(normalized: Column) -> Column:
        def apply_coverage_threshold(masked: Column) -> Column:
            meets_coverage = F.length(
                F.replace(masked, F.lit(WILDCARD))
            ) >= config.coverage * F.length(normalized)
            return F.when(meets_coverage & masked.rlike(r"\p{L}"), masked).otherwise(
                normalized
            )

        return bind(
            F.regexp_replace(normalized, _VARIABLE_TOKEN_PATTERN, WILDCARD),
            apply_coverage_threshold,
        )

    is_plain = ~line.rlike(r"[0-9@:\x09-\x0D]") & ~line.contains("  ")
    return F.when(is_plain, F.trim(line)).otherwise(
        bind(F.trim(F.regexp_replace(line, _IRREGULAR_SPACE_PATTERN, " ")), mask)
    )


def _parse_lines(docs: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    texts = docs.select("doc_id", "text", text_digest(text_or_empty()).alias("digest"))
    lines = texts.select(
        "doc_id", "digest", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = with_fields(
        lines.filter(F.col("line").rlike(WORD_PATTERN)),
        F.struct(_mask_variables(F.col("line"), config).alias("tokens")),
    )
    tokens = F.col("tokens")
    leaf = F.xxhash64(
        _pieces(tokens, " "), F.substring_index(tokens, " ", config.leading_tokens)
    )
    return lines.select(
        "doc_id",
        "digest",
        "line_no",
        tokens,
        leaf.alias("leaf"),
        F.xxhash64(tokens).alias("shape"),
    )


def _filter_candidate_lines(
    lines: DataFrame, occurrences: DataFrame, min_docs: int
) -> DataFrame:
    """Keep lines whose leaf has multiple shapes and enough lines to form a template.

    Broadcasting a fixed-size bitmap avoids shuffling the lines. False positives are possible, but yield no constants.
    """
    word_idx = F.pmod(F.shiftright("leaf", 6), F.lit(_BITMAP_WORDS))
    bit = F.expr("shiftleft(1L, int(leaf & 63))")
    is_candidate = (F.count("*") >= min_docs) & (F.min("shape") != F.max("shape"))
    candidate_leaves = (
        occurrences.groupBy("leaf")
        .agg(is_candidate.alias("is_mixed"))
        .filter("is_mixed")
    )
    bitmap = materialize(
        candidate_leaves.groupBy(word_idx.alias("word")).agg(
            F.bit_or(bit).alias("bits")
        )
    )
    return (
        lines.withColumn("word", word_idx)
        .join(F.broadcast(bitmap), "word")
        .filter(F.col("bits").bitwiseAND(bit) != 0)
    )


def _generalise_shapes(
    lines: DataFrame, occurrences: DataFrame, config: TemplateTreeConfig, min_docs: int
) -> Lookup:
    """Build a shape-to-template lookup for the shapes that can be generalised."""

    def encode_field(token: Column, position: Column) -> Column:
        return F.shiftleft(F.xxhash64(position, token), _LENGTH_BITS) + F.least(
            F.length(token), F.lit(_LENGTH_MASK)
        )

    tail = F.slice(
        F.split("tokens", " "), config.leading_tokens + 1, F.octet_length("tokens")
    )
    shapes = materialize(
        _filter_candidate_lines(lines, occurrences, min_docs)
        .groupBy("leaf", "shape", "tokens")
        .count()
        .select(
            "leaf",
            "shape",
            "count",
            F.length("tokens").alias("n_chars"),
            F.transform(tail, encode_field).alias("fields"),
        )
    )
    templates = _select_templates_by_vote(shapes, config, min_docs)
    # Voting can't miss a template where two votes are enough for a constant, so only larger leaves need the fallback.
    large_leaves = (
        shapes.groupBy("leaf")
        .agg(F.count("*").alias("voters"))
        .filter(config.constant_share * F.col("voters") > 2)
    )
    large_leaves = Lookup(large_leaves, ["leaf"], demand="voters")
    if large_leaves.is_empty:
        return templates
    unmatched = materialize(
        templates.attach(
            large_leaves.attach(shapes, "shape", "left_semi"), "shape", "left_anti"
        )
    )
    return Lookup(
        templates.table.union(_propose_templates(unmatched, config, min_docs)),
        ["shape"],
    )


def _select_templates_by_vote(
    shapes: DataFrame, config: TemplateTreeConfig, min_docs: int
) -> Lookup:
    """Repeat voting within each leaf until no more shapes can be generalised."""
    spark = shapes.sparkSession
    is_unmatched = F.col("template").isNull()
    with scratch_folder(spark) as scratch_dir:
        for iteration in count():
            # Unlike a checkpoint, a Parquet round trip resets the optimizer's size estimate, which each join multiplies.
            assignments = _vote(shapes, config, min_docs)
            assignments.write.parquet(f"{scratch_dir}/{iteration}")
            reader = spark.read.schema(assignments.schema).option(
                "recursiveFileLookup", True
            )
            assignments = reader.parquet(f"{scratch_dir}/{iteration}")
            leaf_stats = assignments.groupBy("leaf").agg(
                F.count_if(is_unmatched).alias("n_left"),
                F.count("template").alias("n_new"),
            )
            active_leaves = Lookup(
                leaf_stats.filter("n_left > 1 AND n_new > 0"), ["leaf"], demand="n_left"
            )
            if active_leaves.is_empty:
                return Lookup(
                    reader.parquet(scratch_dir)
                    .filter(~is_unmatched)
                    .select("shape", "template"),
                    ["shape"],
                )
            shapes = active_leaves.attach(
                assignments.filter(is_unmatched), "shape"
            ).select(shapes.columns)


def _vote(shapes: DataFrame, config: TemplateTreeConfig, min_docs: int) -> DataFrame:
    """Return the shapes whose leaf has constant tokens, adding a ``template`` that is null if a shape has too few."""
    leaf_sizes = Lookup(
        shapes.groupBy("leaf").agg(F.count("*").alias("voters")),
        ["leaf"],
        demand="voters",
    )
    constants = (
        leaf_sizes.attach(_count_field_support(shapes, min_docs), "field")
        .filter(F.col("votes") >= config.constant_share * F.col("voters"))
        .groupBy("leaf", "voters")
        .agg(F.collect_list("field").alias("constants"))
    )
    constants = Lookup(
        constants, ["leaf"], extra_bytes=8 * F.size("constants"), demand="voters"
    )

    def build_template_if_similar(constant_fields: Column) -> Column:
        is_similar = F.size(constant_fields) >= config.similarity * F.size("fields")
        return F.when(
            is_similar,
            _build_template(
                constant_fields, _total_field_length(F.col("fields")), config
            ),
        )

    template = bind(F.array_intersect("fields", "constants"), build_template_if_similar)
    return constants.attach(shapes, "shape").select(
        *shapes.columns, template.alias("template")
    )


def _count_field_support(shapes: DataFrame, min_docs: int) -> DataFrame:
    """Count the shapes that contain each field, per leaf.

    Fields found in only one shape or in fewer than ``min_docs`` lines can't be part of a template and are dropped.
    """
    return (
        shapes.select("leaf", "count", F.explode("fields").alias("field"))
        .groupBy("leaf", "field")
        .agg(F.count("*").alias("votes"), F.sum("count").alias("n_rows"))
        .filter((F.col("votes") > 1) & (F.col("n_rows") >= min_docs))
    )


def _propose_templates(
    shapes: DataFrame, config: TemplateTreeConfig, min_docs: int
) -> DataFrame:
    """Build fallback templates from each shape's most frequent fields, using at least two.

    A candidate is accepted if enough of the shapes containing its least frequent field produce the same template.
    """
    min_fields = (
        F.greatest(F.lit(2), F.ceil(config.similarity * F.size("fields")))
        .cast("int")
        .alias("needed")
    )
    shape_stats = shapes.select(
        "leaf",
        "shape",
        "n_chars",
        min_fields,
        _total_field_length(F.col("fields")).alias("in_fields"),
        "fields",
    )
    exploded = shape_stats.withColumn("field", F.explode("fields")).drop("fields")
    support = Lookup(
        _count_field_support(shapes, min_docs), ["leaf", "field"], demand="votes"
    ).attach(exploded, "shape")
    ranked_fields = F.sort_array(
        F.collect_list(F.struct("votes", "field")), asc=False
    ).alias("ranked")
    support = support.groupBy(exploded.drop("field").columns).agg(ranked_fields)
    min_support = F.get("ranked", F.col("needed") - 1).votes
    template = _build_template(
        F.filter("ranked", lambda entry: entry.votes >= min_support).field,
        F.col("in_fields"),
        config,
    )
    candidates = support.select(
        "shape", min_support.alias("least"), template.alias("template")
    ).dropna()
    candidates = materialize(candidates)
    accepted = (
        candidates.groupBy("template", "least")
        .count()
        .filter(F.col("count") >= config.similarity * F.col("least"))
    )
    return (
        Lookup(accepted, ["template"], demand="count")
        .attach(candidates, "shape")
        .select("shape", "template")
    )


def _build_template(
    constant_fields: Column, n_field_chars: Column, config: TemplateTreeConfig
) -> Column:
    """Hash the leaf and ``constant_fields`` into a template, or return null if character coverage is too low."""
    n_covered = F.col("n_chars") - n_field_chars + _total_field_length(constant_fields)
    return F.when(
        n_covered >= config.coverage * F.col("n_chars"),
        F.xxhash64("leaf", F.sort_array(constant_fields)),
    )


def _total_field_length(fields: Column) -> Column:
    return F.aggregate(
        fields,
        F.lit(0).cast("long"),
        lambda acc, field: acc + field.bitwiseAND(_LENGTH_MASK),
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_numbers),
            lambda i: lines[i],
        )

    return F.array_join(bind(F.split(text, "\n"), filter_lines), "\n")
