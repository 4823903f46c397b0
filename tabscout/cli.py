"""Command-line interface. See ``python -m tabscout --help``."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tabscout.learners.recommender import Recommender
from tabscout.learners.trials import FIT_SECONDS
from tabscout.plans import (
    analysis,
    archive,
    benchmarks,
    cleaning,
    features,
    modelling,
    profiling,
    quality,
    recommending,
    scoring,
    training,
    upload_analysis,
    uploads,
)
from tabscout.runtime import build_session, materialize
from tabscout.settings import ACCURATE, MODES, SEED, TEST_SIZE
from tabscout.sources.csv_files import CsvFile
from tabscout.sources.store import Store
from tabscout.streaming import jobs as streams

_JOB_MODULES = (
    training,
    recommending,
    analysis,
    upload_analysis,
    uploads,
    profiling,
    quality,
    cleaning,
    features,
    scoring,
    archive,
    benchmarks,
    modelling,
    streams,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public ``(spark, data_dir, ...) -> DataFrame`` functions, excluding readers."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith(("_", "read_"))
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation is DataFrame
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.handler(options)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(1, f"error: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tabscout")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    train = add_command("train", _train, "data_dir", "output_dir")
    train.add_argument(
        "--limit", type=int, help="use only this many of the smallest usable datasets"
    )
    train.add_argument(
        "--max-rows", type=int, help="sample larger datasets down to this many rows"
    )
    train.add_argument(
        "--fit-seconds",
        type=float,
        default=FIT_SECONDS,
        help="skip a fit that takes longer",
    )

    recommend = add_command("recommend", _recommend, "table", "model_dir")
    recommend.add_argument("--mode", choices=MODES, default=ACCURATE)

    analyze = add_command("analyze", _analyze, "table", "output_dir")
    analyze.add_argument(
        "--model-dir",
        help="the saved recommender; without one there is no recommendation",
    )
    analyze.add_argument(
        "--analysis-mode", choices=analysis.ANALYSIS_MODES, default=analysis.HYBRID
    )
    analyze.add_argument("--test-size", type=float, default=TEST_SIZE)
    analyze.add_argument("--seed", type=int, default=SEED)

    for subparser in (recommend, analyze):
        subparser.add_argument("--target", help="the column to predict")
        subparser.add_argument(
            "--format", choices=("csv", "json", "parquet", "orc"), default="csv"
        )
        subparser.add_argument(
            "--multi-line",
            action="store_true",
            help="a JSON record may span several lines",
        )
        subparser.add_argument(
            "--archive",
            help="input folder to train a recommender from if none is saved",
        )

    add_command("metrics", _metrics, "model_dir")
    add_command("jobs", _list_jobs)
    add_command("run", _run, "job", "data_dir", "output_dir").add_argument(
        "--model-dir"
    )
    return parser


def _train(options: argparse.Namespace) -> None:
    """Benchmark the catalog's datasets and train a recommender on the results."""
    train_args = (
        options.data_dir,
        options.output_dir,
        options.limit,
        options.max_rows,
        options.fit_seconds,
    )
    training.train_from_catalog(_get_spark_session(), *train_args).show(truncate=False)


def _recommend(options: argparse.Namespace) -> None:
    """Print the three most promising learners for a table as JSON."""
    recommender = recommending.saved_recommender(
        _get_spark_session(), options.archive, options.model_dir
    )
    df, target = _read_input_table(options)
    _print_report(recommending.recommend_table(df, recommender, target, options.mode))


def _analyze(options: argparse.Namespace) -> None:
    """Audit a table, recommend learners, check them on a holdout split, and write and print the report."""
    spark = _get_spark_session()
    recommender = analysis.recommender_if_any(spark, options.archive, options.model_dir)
    df, target = _read_input_table(options)
    analysis_args = (
        target,
        options.analysis_mode,
        options.test_size,
        options.seed,
        options.table,
    )
    _print_report(
        analysis.analyze(
            df, Store(spark, options.output_dir), recommender, *analysis_args
        )
    )


def _metrics(options: argparse.Namespace) -> None:
    """Print the saved recommender's metrics as JSON."""
    print(
        json.dumps(
            Recommender.load(Store(_get_spark_session(), options.model_dir)).metrics,
            indent=2,
        )
    )


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs that 'run' knows."""
    for name, job in jobs().items():
        print(f"{name:34}{job.__doc__.splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run one job on the input folder and store its result under the job's name."""
    job = jobs().get(options.job)
    if job is None:
        raise ValueError(f"There is no job '{options.job}'.")
    store = Store(_get_spark_session(), options.output_dir)
    job_params = inspect.signature(job).parameters
    dir_kwargs = {
        name: getattr(options, name)
        for name in ("output_dir", "model_dir")
        if name in job_params
    }
    store.write(options.job, job(store.spark, options.data_dir, **dir_kwargs))
    print(store.latest(options.job))


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _read_input_table(options: argparse.Namespace) -> tuple[DataFrame, str | None]:
    """Return the input DataFrame and its resolved target column name.

    Text formats are parsed only once because the data is scanned many times.
    """
    if options.format == "csv":
        csv_file = CsvFile.read(_get_spark_session(), options.table)
        df = csv_file.table(options.target)
        return df, options.target and df.columns[csv_file.target_place(options.target)]
    if options.format == "json":
        df = materialize(
            _get_spark_session().read.json(
                options.table, multiLine=options.multi_line, mode="FAILFAST"
            )
        )
        return df, options.target
    return _get_spark_session().read.load(options.table, options.format), options.target


def _print_report(report_df: DataFrame) -> None:
    print(
        json.dumps(
            json.loads(report_df.selectExpr("to_json(struct(*))").first()[0]), indent=2
        )
    )
