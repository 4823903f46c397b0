"""Tests for physical plan properties that affect performance on a large cluster."""

import pytest
from pyspark.sql import functions as F
from tabscout.operators.skew import HotKeys
from tabscout.plans import archive, cleaning, profiling, quality, scoring
from tabscout.runtime import session_setting, spread


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [
        archive.candidate_rows,
        scoring.confusion_matrix,
        quality.correlated_pairs,
        cleaning.holdout_split,
    ],
)
def test_no_cross_join_row_udf_or_single_partition(spark, odd_dir, capsys, job):
    plan = get_query_plan(job(spark, odd_dir), capsys)
    assert not any(
        keyword in plan
        for keyword in ("Cartesian", "NestedLoop", "BatchEvalPython", "SinglePartition")
    )


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        (profiling.meta_moments, "txt:"),
        (quality.approx_cardinality, "num:"),
        (cleaning.sample_cap, "cells"),
    ],
)
def test_scans_prune_unused_cell_fields(spark, odd_dir, capsys, job, unread):
    scans = [
        line
        for line in get_query_plan(job(spark, odd_dir), capsys).splitlines()
        if line.startswith("ReadSchema")
    ]
    assert scans and not any(unread in scan for scan in scans)


def test_label_encoding_does_not_reshuffle_features(spark, odd_dir, capsys):
    encoded_df = cleaning.label_encode(spark, odd_dir)
    assert (
        "cells" not in get_query_plan(encoded_df, capsys) and not encoded_df.isEmpty()
    )


def test_repartitions_only_scans_with_few_row_groups(spark, tmp_path, capsys):
    parallelism = spark.sparkContext.defaultParallelism
    for name, n_files in (("one", 1), ("many", parallelism)):
        spark.range(0, 5000, 1, n_files).write.parquet(str(tmp_path / name))
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "512"):
        single_file_df, multi_file_df = (
            spread(spark.read.parquet(str(tmp_path / name))) for name in ("one", "many")
        )
        assert (
            single_file_df.select(F.spark_partition_id()).distinct().count()
            == parallelism
        )
        assert (
            "Exchange" not in get_query_plan(multi_file_df, capsys)
            and single_file_df.count() == multi_file_df.count() == 5000
        )
