"""Exact deduplication: group by a 128-bit hash of the text, then compare bytes within each group."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscout.llm.documents import packed, text_or_empty, unpack_columns
from tabscout.llm.joins import Lookup
from tabscout.runtime import materialize


def mark_exact_duplicates(
    docs: DataFrame, keep: Literal["smallest", "largest"] = "smallest"
) -> DataFrame:
    """Add ``keep_id`` (the id retained among rows with identical text), ``group_size`` and a ``kept`` flag.

    Hashes are counted first, and only texts with a repeated hash are compared byte for byte, so hash collisions never
    merge distinct texts. Groups are aggregated map-side before the shuffle, so the rows of a very large group are never
    collected in one task.

    Null and empty texts are treated as equal; no other normalisation is applied. A null id is retained only if its
    group has no other id. Rows that share both the text and the retained id are the same document: all are counted and
    marked as kept. Long texts are compared in full, and empty input returns no rows. Other columns are passed through
    unless a result column has the same name.
    """
    keep_agg = {"smallest": F.min, "largest": F.max}[keep]
    doc_id = F.col("row.doc_id")
    hashed = packed(docs, hash=F.unhex(F.md5(text_or_empty())))
    duplicate_hashes = Lookup(
        hashed.groupBy("hash").count().filter(F.col("count") > 1),
        ["hash"],
        demand="count",
    )

    unique_docs = duplicate_hashes.attach(hashed, "row.doc_id", "left_anti")
    unique_docs = unique_docs.select(
        "row", doc_id.alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )

    candidates = materialize(duplicate_hashes.attach(hashed, "row.doc_id", "left_semi"))
    candidates = candidates.withColumn(
        "bytes", text_or_empty("row.text").cast("binary")
    )
    groups = candidates.groupBy("hash", "bytes").agg(
        keep_agg(doc_id).alias("keep_id"), F.count("*").alias("group_size")
    )
    groups = Lookup(
        groups, ["hash", "bytes"], extra_bytes=F.length("bytes"), demand="group_size"
    )
    verified = groups.attach(candidates, "row.doc_id").select(unique_docs.columns)

    marked = unique_docs.union(verified).withColumn(
        "kept", doc_id.eqNullSafe(F.col("keep_id"))
    )
    return unpack_columns(marked, "keep_id", "group_size", "kept")
