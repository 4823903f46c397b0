"""Tests for physical plan properties that affect performance on a large cluster."""

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tabscout.llm.bpe import ByteBPE, encode_and_decode
from tabscout.llm.classifier import fit, score_quality
from tabscout.llm.joins import ROW_BYTES, Lookup
from tabscout.llm.license_scan import scan_licenses
from tabscout.llm.quality_rules import drop_low_quality
from tabscout.llm.secret_scan import scan_secrets
from tabscout.sources.tables import read_table


@pytest.mark.parametrize(
    ("operator", "python_steps"),
    [
        (lambda docs: drop_low_quality(docs, []), 0),
        (lambda docs: encode_and_decode(docs, ByteBPE.load()), 1),
        (lambda docs: score_quality(docs, fit([], [])), 1),
        (scan_licenses, 1),
        (scan_secrets, 1),
    ],
)
def test_row_wise_operators_run_in_one_pass_without_shuffle(
    spark, small_dir, capsys, operator, python_steps
):
    operator(read_table(spark, small_dir, "documents")).drop("source").explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("EvalPython") == python_steps


def test_lookup_size_estimation_does_not_break_mllib(spark):
    df = spark.range(9).select(
        F.col("id").alias("label"), array_to_vector(F.array("id")).alias("features")
    )
    assert (
        Lookup(
            df.select("label").distinct(), ["label"], extra_bytes=F.col("label")
        ).bytes
        == 9 * ROW_BYTES + 36
    )
    assert Lookup(df.filter("label < 0").groupBy("label").count(), ["label"]).is_empty
    assert len(LinearRegression().fit(df).transform(df).collect()) == 9
