"""Utilities for running NumPy kernels on DataFrames with array columns.

A kernel receives each row as a *record*, a dict with numeric lists as NumPy arrays, and yields records. An output
record can represent multiple rows: scalar columns accept vectors, list columns accept matrices, and scalars repeat.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabscout.operators.skew import SALT_COL, HotKeys
from tabscout.runtime import promptly, settle_worker, ship_package, get_parallelism

ROWS_PER_PIECE = 2**16
# Salting this many of the largest keys leaves no remaining key with more than 1/MAX_SHARED_KEYS of the rows.
MAX_SHARED_KEYS = 50_000

type Record = dict
type Kernel[T] = Callable[[T], Iterable[Record]]


def records(rows: pa.RecordBatch | pa.Table) -> Iterator[Record]:
    for i in range(len(rows)):
        yield {
            name: _as_value(column[i])
            for name, column in zip(rows.column_names, rows.columns)
        }


def records_to_dataframe(
    spark: SparkSession, found: Iterable[Record], ddl: str
) -> DataFrame:
    """Create a DataFrame from a small collection of records on the driver."""
    spark_schema, arrow_schema = _parse_schemas(ddl)
    return spark.createDataFrame(_as_table(found, arrow_schema), spark_schema)


def map_records(frame: DataFrame, kernel: Kernel[Record], ddl: str) -> DataFrame:
    return map_partitions(
        frame, lambda rows: (record for row in rows for record in kernel(row)), ddl
    )


def map_partitions(
    frame: DataFrame, kernel: Kernel[Iterator[Record]], ddl: str
) -> DataFrame:
    return map_batches(
        frame, lambda batches: kernel(chain.from_iterable(map(records, batches))), ddl
    )


def map_batches(
    frame: DataFrame, kernel: Kernel[Iterator[pa.RecordBatch]], ddl: str
) -> DataFrame:
    spark_schema, arrow_schema = _parse_schemas(ddl)
    return frame.mapInArrow(
        lambda batches: (
            _as_batch(record, arrow_schema) for record in _run_kernel(kernel, batches)
        ),
        spark_schema,
    )


def stream_groups(
    grouped: GroupedData, kernel: Kernel[Iterator[Record]], ddl: str
) -> DataFrame:
    """Stream each group's records through the kernel, so a group does not have to fit in memory."""
    spark_schema, arrow_schema = _parse_schemas(ddl)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in _run_kernel(kernel, chain.from_iterable(map(records, batches))):
            yield _as_batch(record, arrow_schema)

    return grouped.applyInArrow(apply_kernel, spark_schema)


def map_groups(grouped: GroupedData, kernel: Kernel[pa.Table], ddl: str) -> DataFrame:
    spark_schema, arrow_schema = _parse_schemas(ddl)

    def apply_kernel(rows: pa.Table) -> pa.Table:
        return _as_table(_run_kernel(kernel, rows), arrow_schema)

    return grouped.applyInArrow(apply_kernel, spark_schema)


def map_cogroups(
    left: GroupedData,
    right: GroupedData,
    kernel: Callable[[pa.Table, pa.Table], Iterable[Record]],
    ddl: str,
) -> DataFrame:
    spark_schema, arrow_schema = _parse_schemas(ddl)
    return left.cogroup(right).applyInArrow(
        lambda left_table, right_table: _as_table(
            _run_kernel(kernel, left_table, right_table), arrow_schema
        ),
        spark_schema,
    )


def salted_cogroup(
    rows: DataFrame, parts: DataFrame, key: str, kernel: Kernel[Record], ddl: str
) -> DataFrame:
    """Cogroup ``rows`` and ``parts`` by key and pass the matching tables to ``kernel``, with the rows' ``set_id``.

    ``parts`` must be bounded in size per key. Hot keys are salted, and their parts are replicated to each salt bucket.
    """
    ship_package(rows.sparkSession)
    n_partitions = get_parallelism(rows.sparkSession)
    hot_key_counts = (
        rows.groupBy(key)
        .count()
        .where(F.col("count") > ROWS_PER_PIECE)
        .orderBy(F.desc("count"))
    )
    largest_keys = hot_key_counts.take(max(MAX_SHARED_KEYS, 2 * n_partitions))
    hot_keys = HotKeys(
        key, {value: math.ceil(count / ROWS_PER_PIECE) for value, count in largest_keys}
    )

    def apply_kernel(rows_table: pa.Table, parts_table: pa.Table) -> Iterable[Record]:
        return (
            kernel(
                {
                    "set_id": rows_table["set_id"][0].as_py(),
                    "rows": rows_table,
                    "parts": parts_table,
                }
            )
            if rows_table and parts_table
            else ()
        )

    # This stage is compute-heavy for its input size, so fix the partition count to prevent AQE from coalescing it.
    salted_dfs = hot_keys.salted(
        rows.toDF(*rows.columns), "row_id"
    ), hot_keys.replicated(parts)
    grouped = [
        df.repartition(n_partitions, key, SALT_COL).groupBy(key, SALT_COL)
        for df in salted_dfs
    ]
    return map_cogroups(*grouped, apply_kernel, ddl)


def _run_kernel(
    kernel: Callable[..., Iterable[Record]], *inputs: object
) -> Iterable[Record]:
    settle_worker()
    return kernel(*promptly(inputs))


@cache
def _parse_schemas(ddl: str) -> tuple[StructType, pa.Schema]:
    spark_schema = StructType.fromDDL(ddl)
    return spark_schema, to_arrow_schema(spark_schema)


def _as_value(cell: pa.Scalar) -> object:
    is_vector = (
        cell.is_valid
        and pa.types.is_list(cell.type)
        and pa.types.is_primitive(cell.type.value_type)
    )
    return cell.values.to_numpy(zero_copy_only=False) if is_vector else cell.as_py()


def _as_table(found: Iterable[Record], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_batches(
        [_as_batch(record, schema) for record in found], schema
    )


def _as_batch(record: Record, schema: pa.Schema) -> pa.RecordBatch:
    columns = [_as_column(record[field.name], field.type) for field in schema]
    repeat_indices = np.zeros(
        next((len(column) for column in columns if len(column) != 1), 1), np.int32
    )
    return pa.record_batch(
        [
            (
                column
                if len(column) == len(repeat_indices)
                else column.take(repeat_indices)
            )
            for column in columns
        ],
        schema=schema,
    )


def _as_column(value: object, kind: pa.DataType) -> pa.Array:
    if not isinstance(value, np.ndarray):
        return pa.array([value], kind)
    if not pa.types.is_list(kind):
        return pa.array(value, kind)
    rows = np.atleast_2d(value)
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(
        offsets, pa.array(rows.ravel(), kind.value_type), kind
    )
