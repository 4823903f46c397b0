"""Category indexing backed by a DataFrame, to support columns of any cardinality."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.ml.param import Param, Params
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscout.operators import skew
from tabscout.operators.ordering import with_position
from tabscout.operators.stored_stage import TableBackedStage
from tabscout.runtime import materialize


@dataclass(frozen=True)
class Vocabulary:
    """A lookup ``table`` of each ``value`` per column, with its ``n_rows`` and ``code`` (index in code point order).

    ``n_bytes`` is the table's estimated in-memory size, which determines the join strategy.
    """

    table: DataFrame
    n_bytes: int

    @classmethod
    def learn(cls, counts: DataFrame, key_cols: Sequence[str]) -> Self:
        """Index each ``value`` in ``counts`` per ``key_cols`` group. Large groups are range-partitioned for sorting."""
        counts = materialize(counts.withColumn("_column", F.xxhash64(*key_cols)))
        n_bytes = cls.of(counts).n_bytes
        is_small = n_bytes <= skew.ROW_BYTES * skew.MIN_ROWS_PER_SALT
        hot_keys = (
            skew.HotKeys("_column", {})
            if is_small
            else skew.HotKeys.find(counts, "_column")
        )
        indexed_df = with_position(counts, ["value"], hot_keys).withColumn(
            "code", F.col("position").cast("int")
        )
        return cls(
            materialize(indexed_df.select(*key_cols, "value", "code", "n_rows")),
            n_bytes,
        )

    @classmethod
    def of(cls, table: DataFrame) -> Self:
        return cls(
            table,
            table.agg(F.sum(F.octet_length("value") + skew.ROW_BYTES)).first()[0] or 0,
        )

    def without_first(self) -> Self:
        """Drop each column's first category, so it is treated as unseen and encodes as all zeros."""
        return replace(
            self,
            table=self.table.filter(F.col("code") > 0).withColumn(
                "code", F.col("code") - 1
            ),
        )

    def columns(self, key_cols: Sequence[str]) -> DataFrame:
        """Return each column's cardinality (``size``) and its mode's ``value`` and ``code`` (the smallest on ties)."""
        mode = F.min(F.struct(-F.col("n_rows"), "code", "value"))
        size = F.count("*").cast("int").alias("size")
        return self.table.groupBy(*key_cols).agg(
            size, mode.value.alias("value"), mode.code.alias("code")
        )

    def attach(
        self, df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        """Left-join ``df`` with ``lookup_df``, which may be any selection from the vocabulary table."""
        return skew.broadcast_or_salted_join(
            df, lookup_df, join_keys, self.n_bytes, "left"
        )


class VocabularyStage(TableBackedStage):
    """A pipeline stage backed by a vocabulary table."""

    n_bytes = Param(
        Params._dummy(), "n_bytes", "about the size of the vocabulary in memory"
    )

    def keep(self, vocabulary: Vocabulary | None) -> Self:
        self.table = vocabulary and vocabulary.table
        return self._set(n_bytes=vocabulary.n_bytes if vocabulary else 0)

    def vocabulary(self) -> Vocabulary:
        return Vocabulary(self.table, self.getOrDefault(self.n_bytes))
