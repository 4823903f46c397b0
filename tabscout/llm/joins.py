"""Skew-aware lookup joins that attach per-group values to the rows of each group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabscout.operators.skew import HotKeys
from tabscout.runtime import materialize, get_parallelism

MAX_BROADCAST_BYTES = 32 << 20
# Estimated size of a broadcast table row holding a few numbers and digests.
ROW_BYTES = 64


def materialize_with_size(df: DataFrame, size: Column) -> tuple[DataFrame, int]:
    """Materialize ``df`` to the shared directory and sum ``size`` over its rows in the same pass."""
    observed = df.observe("size", F.sum(size))
    materialized = materialize(observed)
    # An ``Observation`` object would make the session unserializable, which breaks MLlib models that use it.
    return (
        materialized,
        observed._jdf.queryExecution().observedMetrics().apply("size").get(0) or 0,
    )


class Lookup:
    """A lookup table with one row per join key, materialized to the shared directory with a size estimate.

    Tables up to ``MAX_BROADCAST_BYTES`` are broadcast to avoid shuffling the probe side. Larger tables use a shuffle
    join, salting any key that has more than half of a task's share of the rows. Both strategies give the same result.

    ``extra_bytes`` is the size of a row's variable-length columns. ``demand`` names a column holding the probe-side row
    count for each key, which avoids a separate count. ``shuffled`` forces a shuffle join, for tables that are at least
    as large as the probe side.
    """

    def __init__(
        self,
        table: DataFrame,
        on: Sequence[str],
        *,
        extra_bytes: Column | int = 0,
        demand: str | None = None,
        shuffled: bool = False,
    ) -> None:
        self.table, self.bytes = materialize_with_size(
            table, F.lit(ROW_BYTES) + extra_bytes
        )
        self.on = list(on)
        self.demand = demand
        self.shuffled = shuffled or self.bytes > MAX_BROADCAST_BYTES

    @property
    def is_empty(self) -> bool:
        return self.bytes == 0

    def attach(self, rows: DataFrame, salt_col: str, how: str = "inner") -> DataFrame:
        """Join ``rows`` with the lookup table. ``salt_col`` is used to salt hot keys and should vary within a key."""
        if not self.shuffled:
            return rows.join(F.broadcast(self.table), self.on, how)
        key = F.xxhash64(*self.on)
        rows = rows.withColumns({"_key": key, "_spread": F.col(salt_col)})
        table = self.table.withColumn("_key", key)
        hot_keys = self._hot_keys(table) if self.demand else HotKeys.find(rows, "_key")
        return hot_keys.join(rows, table, ["_key", *self.on], "_spread", how).drop(
            "_key", "_spread"
        )

    def _hot_keys(self, table: DataFrame) -> HotKeys:
        spark = table.sparkSession
        top_keys = (
            table.select("_key", self.demand)
            .orderBy(F.desc(self.demand))
            .take(2 * get_parallelism(spark))
        )
        return HotKeys.of_sizes(
            spark, "_key", dict(top_keys), table.agg(F.sum(self.demand)).first()[0] or 0
        )
