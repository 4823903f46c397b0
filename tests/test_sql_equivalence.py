"""Check that every job with a reference SQL query returns the same result as that query in DuckDB."""

from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest
from pyspark.sql import SparkSession

from tabscout.cli import jobs
from tests.support import assert_matches_sql

JOBS = jobs()
STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if find_spec(f"{job.__module__}_sql")
    and (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}
SKEW_HANDLING_JOBS = [
    name
    for name, statement in STATEMENTS.items()
    if "dataset_rows" in statement
    or "fold_predictions" in statement
    or name.startswith("model_matrix")
]


def run_jobs(
    spark: SparkSession, job_names: Iterable[str], folder: str
) -> dict[str, Future]:
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda job=JOBS[name]: job(spark, folder).toArrow())
            for name in job_names
        }


@pytest.fixture(scope="module", params=["odd_dir", "small_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, folder):
    return run_jobs(spark, STATEMENTS, folder)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(name, folder, results):
    assert_matches_sql(results[name].result(), STATEMENTS[name], folder)
