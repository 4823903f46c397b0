"""Tests for the output store and Spark session helpers."""

import pytest
from pyspark.errors import PythonException

from tabscout.runtime import collect_bounded, format_failure_reason
from tabscout.sources import store as store_module
from tabscout.sources.store import Store


def test_rerun_overwrites_and_failed_write_keeps_previous_version(spark, tmp_path):
    store = Store(spark, tmp_path / "a [folder] 100%")
    with pytest.raises(FileNotFoundError):
        store.read("numbers")
    store.write("numbers", spark.range(3))
    store.write("numbers", spark.range(2))
    with pytest.raises(RuntimeError), store.new_version("numbers") as version_dir:
        spark.range(9).write.parquet(version_dir)
        raise RuntimeError("stopped before publishing")
    assert store.read("numbers").count() == 2
    assert store.write("numbers", spark.range(5)).count() == 5


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    values = [
        None,
        "",
        " padded ",
        'say "hi", \\',
        "one\ntwo",
        "one\r\ntwo",
        "lone\r",
        "#hash",
        "名前",
        "null",
        '"',
    ]
    rows = [(value, i / 3, value) for i, value in enumerate(values)]
    result_df = Store(spark, tmp_path).write(
        "texts", spark.createDataFrame(rows, "a string, x double, b string"), "csv"
    )
    assert sorted(result_df.collect(), key=lambda row: row.x) == rows


def test_upsert_keeps_latest_row_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_CHANGE_FOLDERS", 2)
    store = Store(spark, tmp_path)
    schema = "id bigint, step int"
    expected = {}
    assert store.read_upserted("table", ["id"], schema).isEmpty()
    for step in range(5):
        store.upsert(
            "table",
            spark.range(step, step + 2).selectExpr("id", f"{step} AS step"),
            ["id"],
        )
        expected |= {step: step, step + 1: step}
        assert sorted(store.read_upserted("table", ["id"], schema).collect()) == sorted(
            expected.items()
        )


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_bounded(spark.range(4), 3, "things")


def test_task_failure_reports_original_exception_message(spark):
    with pytest.raises(PythonException) as exc_info:
        spark.range(1).mapInArrow(
            lambda batches: (int("x") for _ in batches), "id bigint"
        ).collect()
    assert (
        format_failure_reason(exc_info.value)
        == "ValueError: invalid literal for int() with base 10: 'x'"
    )
