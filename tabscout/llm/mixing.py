"""Mix sources to target weights using hash-based sampling, without sorting the documents.

Each document gets a sampling hash (``draw``). A source's target is met by full passes over it plus the documents whose
hash is below a threshold. The threshold is found from a histogram of word counts by hash bucket, refining only the
boundary bucket. All budgets use the same hashes, so the mix for a smaller budget is a subset of that for a larger one.

Sizes, targets and thresholds stay in DataFrames and only totals are collected, which scales to one source per web host.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabscout.llm.documents import (
    WORD_PATTERN,
    packed,
    isolate_inputs,
    text_or_empty,
    unpack_columns,
    with_fields,
)
from tabscout.llm.joins import Lookup
from tabscout.operators.ordering import with_position
from tabscout.operators.skew import HotKeys
from tabscout.runtime import create_local_dataframe, materialize

DRAW_BITS = 60
BUCKET_BITS = 10

# Weights by source, or a function that adds a ``weight`` column to a DataFrame of ``source, source_size, n_docs``.
type Weights = Mapping[str | None, float] | Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Mix:
    """A sampling plan. ``quotas`` has one row per ``source`` with its ``source_size`` and ``target``.

    Each document is included ``passes`` times, plus once more if its hash is below the source's ``threshold``.
    """

    quotas: Lookup
    seed: int


def round_robin_weights(*weights: float) -> Weights:
    """Assign the weights round-robin to the sources, ordered by code point with null last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        single_group = materialize(
            sources.withColumn("everything", F.lit(0).cast("long"))
        )
        ranked = with_position(
            single_group, ["source_key"], HotKeys.find(single_group, "everything")
        )
        weight_index = (F.col("position") % len(weights)).cast("int")
        return ranked.select(
            *sources.columns,
            F.lit(list(map(float, weights)))[weight_index].alias("weight"),
        )

    return assign_weights


def plan_mixes(
    docs: DataFrame,
    weights: Weights,
    budgets: Sequence[float],
    *,
    max_passes: float = 2,
    seed: int = 0,
) -> list[Mix]:
    """Plan one mix per budget, given as a multiple of the total word count of ``docs``. The texts are read once.

    Each budget is split across sources by weight, capped at ``max_passes`` times each source's size. The excess is
    redistributed by weight, or left unused if all sources are capped. A source without a weight contributes nothing,
    and null is treated as a regular source. Empty input produces mixes without quotas.

    Documents are never split, so a source misses its target by at most half the document at the threshold. Rows with
    the same id and text have the same hash and count as one document of their combined size.
    """
    hashes = docs.select(
        F.col("source").cast("string"),
        _size(text_or_empty()).alias("size"),
        _draw(seed).alias("draw"),
    )
    hashes = materialize(hashes).withColumn("source_key", _source_key())
    sources = hashes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    sources = materialize(
        weights(sources)
        if callable(weights)
        else _join_source_weights(sources, weights)
    )
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    return [
        Mix(
            _compute_quotas(
                hashes, capped_targets(sources, budget * total, max_passes)
            ),
            seed,
        )
        for budget in budgets
    ]


def mark_mix(docs: DataFrame, mix: Mix) -> DataFrame:
    """Add ``size`` (word count), ``source_size``, ``target``, ``copies`` and ``taken`` (words sampled) to each row.

    Null and empty texts have size 0. Sources missing from the mix get null source statistics and zero copies.
    Long texts are not truncated, rows with a null id are hashed by text, and duplicate rows get identical results.
    Empty input returns no rows. Other columns are preserved unless an output column has the same name.
    """
    hashed = packed(docs, source_key=_source_key(), draw=_draw(mix.seed))
    sized = with_fields(
        hashed, F.struct(_size(text_or_empty("row.text")).alias("size"))
    )
    copies = F.coalesce(
        F.col("passes") + (F.col("draw") < F.col("threshold")).cast("int"), F.lit(0)
    )
    marked = mix.quotas.attach(sized, "draw", "left").withColumns(
        {"copies": copies, "taken": copies * F.col("size")}
    )
    return unpack_columns(marked, "size", "source_size", "target", "taken", "copies")


def apply_mix(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return the mixed corpus, with each row of ``docs`` repeated unchanged as many times as it is sampled."""
    marked = mark_mix(isolate_inputs(docs, "doc_id", "text", "source"), mix)
    return marked.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("row.*")


def capped_targets(sources: DataFrame, budget: float, max_passes: float) -> DataFrame:
    """Add ``target``, each source's share of ``budget`` by ``weight``, capped at ``max_passes`` times ``source_size``.

    Each iteration runs one aggregation and splits the remaining budget among uncapped sources, until no more hit a cap.
    """
    if budget < 0 or max_passes < 0:
        raise ValueError("Budgets and passes can't be negative.")
    weight = F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(max_passes)
    allocation, n_exhausted = F.lit(0.0), -1
    while True:
        is_exhausted = allocation >= cap
        totals = sources.agg(
            F.count_if(is_exhausted).alias("n_exhausted"),
            F.sum(F.when(is_exhausted, cap).otherwise(0.0)).alias("spent"),
            F.sum(F.when(~is_exhausted, weight)).alias("open_weight"),
            F.bool_or((weight < 0) | (weight >= float("inf"))).alias("is_invalid"),
        ).first()
        if totals.is_invalid:
            raise ValueError("Weights have to be finite and can't be negative.")
        if totals.n_exhausted <= n_exhausted or not totals.open_weight:
            return sources.withColumn("target", F.least(allocation, cap))
        allocation = weight * max(budget - totals.spent, 0.0) / totals.open_weight
        n_exhausted = totals.n_exhausted


def _size(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def _draw(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), text_or_empty()),
        64 - DRAW_BITS,
    )


def _source_key() -> Column:
    """Build a non-null join key that sorts in the same order as ``source``, with null last."""
    return F.coalesce(
        F.concat(F.lit("named "), F.col("source").cast("string")), F.lit("unnamed")
    )


def _build_source_lookup(
    table: DataFrame, *keys: str, demand: str | None = None
) -> Lookup:
    return Lookup(
        table,
        ["source_key", *keys],
        extra_bytes=2 * F.octet_length("source_key"),
        demand=demand,
    )


def _join_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float]
) -> DataFrame:
    weights_df = create_local_dataframe(
        sources.sparkSession, weights.items(), "source string, weight double"
    )
    return sources.join(
        weights_df.select(_source_key().alias("source_key"), "weight"),
        "source_key",
        "left",
    )


def _compute_quotas(hashes: DataFrame, targets: DataFrame) -> Lookup:
    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1))).cast("int")
    remainders = targets.select(
        "source_key", (F.col("target") - passes * F.col("source_size")).alias("missing")
    )
    quotas = targets.join(
        _find_thresholds(hashes, remainders.filter(F.col("missing") > 0)),
        "source_key",
        "left",
    ).select(
        *("source_key", "source", "source_size", "target", "n_docs"),
        passes.alias("passes"),
        F.coalesce("threshold", F.lit(0)).alias("threshold"),
    )
    return _build_source_lookup(quotas, demand="n_docs")


def _find_thresholds(hashes: DataFrame, remainders: DataFrame) -> DataFrame:
    """For each source in ``remainders``, find the hash threshold whose sampled word count is closest to ``missing``."""
    missing, words = F.col("missing"), F.col("words")
    running_window = (
        Window.partitionBy("source_key")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    hashes = hashes.filter(F.col("size") > 0)
    boundaries = _build_source_lookup(
        remainders.withColumn("prefix", F.lit(0).cast("long")), "prefix"
    )
    for shift in range(DRAW_BITS, 0, -BUCKET_BITS):
        histograms = (
            boundaries.attach(
                hashes.withColumn("prefix", F.shiftright("draw", shift)), "draw"
            )
            .groupBy(
                "source_key",
                "missing",
                F.shiftright("draw", max(shift - BUCKET_BITS, 0)).alias("bucket"),
            )
            .agg(
                F.sum("size").alias("words"),
                F.min("draw").alias("lowest"),
                F.max("draw").alias("highest"),
            )
            .withColumn(
                "missing", missing - (F.sum(words).over(running_window) - words)
            )
        )
        boundary_buckets = histograms.filter((missing > 0) & (missing <= words))
        boundaries = _build_source_lookup(
            boundary_buckets.withColumnRenamed("bucket", "prefix"), "prefix"
        )
        if boundaries.table.filter(F.col("lowest") != F.col("highest")).isEmpty():
            break
    threshold = F.col("lowest") + (2 * missing >= words).cast("int")
    return boundaries.table.select("source_key", threshold.alias("threshold"))
