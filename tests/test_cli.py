"""Tests for the CLI, run in-process against the test Spark session."""

import json

import pytest

from tabscout.cli import main


@pytest.fixture
def csv_path(spark, tmp_path):
    lines = [
        f"{i % 17},{i * 7 % 11 or 'NA'},k{i % 3},{int(i % 17 > 8)}" for i in range(60)
    ]
    (tmp_path / "table.csv").write_text(
        "\n".join(['"size, net",a.b,`kind`,Prediction', *lines])
    )
    return str(tmp_path / "table.csv")


def test_analyze_runs_benchmark_without_recommender(csv_path, tmp_path, capsys):
    main(["analyze", csv_path, str(tmp_path / "output"), "--test-size", "0.25"])
    report = json.loads(capsys.readouterr().out)
    assert report["target_column"] == "Prediction" and "recommendation" not in report
    assert (
        report["benchmark"]["test_rows"] == 15 and report["benchmark"]["failures"] == []
    )
    assert report["benchmark"]["leaderboard"][0]["f1_score"] == 1


def test_run_writes_job_output(spark, odd_dir, tmp_path, capsys):
    main(["jobs"])
    assert "best_model" in capsys.readouterr().out
    main(["run", "best_model", odd_dir, str(tmp_path)])
    assert spark.read.parquet(capsys.readouterr().out.strip()).count() == 6
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", odd_dir, str(tmp_path)])
