"""Helpers for building input tables and comparing results."""

import math
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabscout.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf


def at(minute: int) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(minutes=minute)


def write_table(
    data_dir: Path,
    name: str,
    rows: Iterable[Sequence | Mapping],
    part: str | None = None,
) -> None:
    """Write an input table as a single Parquet file or, if ``part`` is set, add a part file to its directory."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    path = (
        data_dir / f"{name}.parquet" / f"{part}.parquet"
        if part
        else data_dir / f"{name}.parquet"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def read_input(data_dir: Path | str, name: str) -> pd.DataFrame:
    """Read an input table into pandas, replacing null and infinite floats with NaN."""
    pdf = pd.read_parquet(Path(data_dir) / f"{name}.parquet")
    float_pdf = pdf.select_dtypes("float")
    return pdf.assign(**float_pdf.where(np.isfinite(float_pdf)))


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def run_and_count_jobs[T](
    spark: SparkSession, action: Callable[[], T]
) -> tuple[T, int]:
    """Run ``action`` and return its result and the number of Spark jobs it triggered."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        return action(), len(sc.statusTracker().getJobIdsForGroup(job_group_id))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: Sequence[Mapping], expected: Sequence[Mapping], tolerance: float = 1e-8
) -> None:
    """Assert that the rows match, ignoring order. Floats may differ by ``tolerance``, relative or absolute."""

    def sort_key(row: Mapping) -> list:
        non_float_values = [
            repr(row[name]) for name in sorted(row) if not isinstance(row[name], float)
        ]
        return [
            non_float_values,
            [
                f"{row[name] + 0:.5e}"
                for name in sorted(row)
                if isinstance(row[name], float)
            ],
        ]

    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        for name, value in actual_row.items():
            if isinstance(value, float) and expected_row[name] is not None:
                is_match = math.isclose(
                    value, expected_row[name], rel_tol=tolerance, abs_tol=tolerance
                )
                is_match = is_match or (
                    math.isnan(value) and math.isnan(expected_row[name])
                )
            else:
                is_match = value == expected_row[name]
            assert is_match, f"{name} differs: {actual_row} instead of {expected_row}"


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: Path | str) -> None:
    expected = run_sql(sql, data_dir)
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} instead of {expected.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} instead of {expected.schema.types}"
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def weighted_f1(actual: pd.Series, predicted: pd.Series) -> float:
    def f1(label: object) -> float:
        is_actual = actual == label
        is_predicted = predicted == label
        return (
            2
            * (is_actual & is_predicted).sum()
            / (is_actual.sum() + is_predicted.sum())
        )

    return sum(
        weight * f1(label)
        for label, weight in actual.value_counts(normalize=True).items()
    )


def r2(actual: pd.Series, predicted: pd.Series) -> float:
    return 1 - ((actual - predicted) ** 2).mean() / actual.var(ddof=0)
