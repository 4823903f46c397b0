"""Hot key detection and salted joins for skewed data."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabscout.runtime import create_local_dataframe, get_parallelism

SALT_COL = "_salt"
# Below this row count, the overhead of salting a key outweighs the benefit.
MIN_ROWS_PER_SALT = 20_000
MATRIX_ROWS_PER_SALT = 64
MAX_BROADCAST_BYTES = 2**24
# Estimated size of a broadcast table row with a few numeric columns.
ROW_BYTES = 64


@dataclass(frozen=True)
class HotKeys:
    """Values of ``key`` with more than half the average rows per task, and the number of salt buckets for each.

    This threshold allows fewer than two hot keys per task, so the list is safe to broadcast.
    ``total`` is the row count across all keys, if known.
    """

    key: str
    salts: Mapping[int, int]
    total: int | None = None

    @classmethod
    def find(cls, df: DataFrame, key: str, rows_per_salt: int | None = None) -> Self:
        """Detect hot keys by row count, reading only the key column. Set ``rows_per_salt`` for smaller salt buckets."""
        spark = df.sparkSession
        largest_keys = (
            df.rollup(key)
            .count()
            .orderBy(F.desc("count"))
            .take(2 * get_parallelism(spark) + 1)
        )
        row_counts = {value: count for value, count in largest_keys}
        total_rows = row_counts.pop(None, 0)
        return cls.of_sizes(spark, key, row_counts, total_rows, rows_per_salt)

    @classmethod
    def of_sizes(
        cls,
        spark: SparkSession,
        key: str,
        row_counts: Mapping[int, int],
        total_rows: int,
        rows_per_salt: int | None = None,
    ) -> Self:
        skew_threshold = max(
            MIN_ROWS_PER_SALT, total_rows / (2 * get_parallelism(spark))
        )
        rows_per_salt = rows_per_salt or skew_threshold
        salts = {
            value: math.ceil(count / rows_per_salt)
            for value, count in row_counts.items()
            if count > skew_threshold
        }
        return cls(key, salts, total_rows)

    def __bool__(self) -> bool:
        return bool(self.salts)

    def is_hot(self) -> Column:
        return F.col(self.key).isin(list(self.salts))

    def salted(self, df: DataFrame, salt_by: str) -> DataFrame:
        """Add ``SALT_COL``, hashing ``salt_by`` to distribute hot keys across their buckets. Other keys get salt 0."""
        salt = F.pmod(F.xxhash64(salt_by), F.col("_pieces")).cast("int")
        return self._with_pieces(df).withColumn(SALT_COL, salt).drop("_pieces")

    def replicated(self, lookup_df: DataFrame) -> DataFrame:
        """Add ``SALT_COL``, replicating each hot key's rows once per salt bucket."""
        all_salts = F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
        return (
            self._with_pieces(lookup_df).withColumn(SALT_COL, all_salts).drop("_pieces")
        )

    def join(
        self,
        large_df: DataFrame,
        lookup_df: DataFrame,
        on: Sequence[str],
        salt_by: str,
        how: str = "inner",
    ) -> DataFrame:
        """Perform a salted join, replicating lookup rows only for hot keys. ``on`` must include the key column."""
        if not self:
            return large_df.join(lookup_df, list(on), how)
        return (
            self.salted(large_df, salt_by)
            .join(self.replicated(lookup_df), [*on, SALT_COL], how)
            .drop(SALT_COL)
        )

    def _with_pieces(self, df: DataFrame) -> DataFrame:
        if not self:
            return df.withColumn("_pieces", F.lit(1))
        salt_counts = create_local_dataframe(
            df.sparkSession, self.salts.items(), f"{self.key} bigint, _pieces int"
        )
        return df.join(F.broadcast(salt_counts), self.key, "left").withColumn(
            "_pieces", F.coalesce("_pieces", F.lit(1))
        )


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    max_lookup_bytes: int,
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if ``max_lookup_bytes`` is within the broadcast limit, otherwise a salted shuffle join."""
    if max_lookup_bytes <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), list(on), how)
    df = df.withColumns({"_key": F.xxhash64(*on), "_spread": F.spark_partition_id()})
    lookup_df = lookup_df.withColumn("_key", F.xxhash64(*on))
    return (
        HotKeys.find(df, "_key")
        .join(df, lookup_df, ["_key", *on], "_spread", how)
        .drop("_key", "_spread")
    )


def matrix_cells(
    labels: DataFrame, group_cols: Sequence[str], row_label: str, column_label: str
) -> DataFrame:
    """Build each group's square matrix by self-joining its distinct ``row_label`` values. Large groups are salted."""
    n_salts = F.ceil(
        F.count("*").over(Window.partitionBy(*group_cols)) / MATRIX_ROWS_PER_SALT
    )
    labels = labels.select(*group_cols, row_label, n_salts.alias("_bands"))
    rows = labels.select(
        *group_cols,
        row_label,
        F.pmod(F.xxhash64(row_label), F.col("_bands")).alias(SALT_COL),
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_bands") - 1))
    columns = labels.select(
        *group_cols, F.col(row_label).alias(column_label), all_salts.alias(SALT_COL)
    )
    return (
        rows.repartition(get_parallelism(labels.sparkSession), *group_cols, SALT_COL)
        .join(columns, [*group_cols, SALT_COL])
        .drop(SALT_COL)
    )
