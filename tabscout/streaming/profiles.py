"""Incrementally update model profiles from changed runs, without reprocessing unchanged ones.

Streaming state holds the latest runs. A newer run is emitted with sign 1 and the run it supersedes is retracted with
sign -1. Floating-point sums would retain rounding errors from retracted runs, so each value is split into an integer
mantissa and a base-2 exponent, and mantissas are summed per exponent. The totals are independent of arrival order.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tabscout.functions.values import finite, zero_if_null
from tabscout.operators import runs
from tabscout.runtime import ship_package

TOTALS_SCHEMA = "task_type string, model string, measure string, exponent bigint, mantissa decimal(38, 0)"

_PROFILE_KEYS = ["task_type", "model"]
_TIME_COLUMNS = ("training_time", "inference_time")
_RUN_COLUMNS = ["model", *runs.RUN_ORDER, "skipped", "score", *_TIME_COLUMNS]
_RUN_SCHEMA = """model string, finished_at bigint, run_id bigint, skipped boolean, score double,
    training_time double, inference_time double"""


def stream_run_changes(runs_df: DataFrame, tasks_df: DataFrame) -> DataFrame:
    """Convert a stream of runs into a changelog of the latest runs, with ``sign`` and ``task_type`` columns."""
    ship_package(runs_df.sparkSession)
    incoming_df = runs.with_clean_score(runs_df).withColumn(
        "finished_at", F.unix_micros("finished_at")
    )
    incoming_df = incoming_df.select("dataset_id", *_RUN_COLUMNS)
    incoming_df = incoming_df.mapInPandas(_keep_latest_runs, incoming_df.schema)
    grouped = incoming_df.join(tasks_df, "dataset_id").groupBy(
        "dataset_id", "task_type"
    )
    schemas = (
        f"task_type string, sign int, {_RUN_SCHEMA}",
        f"runs array<struct<{_RUN_SCHEMA}>>",
    )
    return grouped.applyInPandasWithState(
        _replace, *schemas, "update", GroupStateTimeout.NoTimeout
    )


def apply_changes(totals_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Merge changes into the totals (``TOTALS_SCHEMA``), keeping one row per task type, model, measure and exponent."""
    not_skipped = ~F.col("skipped")
    measures = {
        "n_runs": not_skipped,
        "n_skipped": ~not_skipped,
        "n_scored": F.col("score").isNotNull(),
        "score": F.col("score"),
    }
    measures |= {name: F.when(not_skipped, finite(name)) for name in _TIME_COLUMNS}
    values_df = changes_df.select(
        *_PROFILE_KEYS,
        "sign",
        *(value.cast("double").alias(name) for name, value in measures.items()),
    )
    values_df = values_df.unpivot(
        [*_PROFILE_KEYS, "sign"], None, "measure", "value"
    ).where(F.col("value") != 0)
    exponent = F.greatest(F.floor(F.log2(F.abs("value"))) - 53, F.lit(-1074))
    mantissa = F.col("sign") * (F.col("value") / F.pow(2.0, exponent)).cast("bigint")
    terms_df = totals_df.union(
        values_df.select(*_PROFILE_KEYS, "measure", exponent, mantissa)
    )
    return terms_df.groupBy(*_PROFILE_KEYS, "measure", "exponent").agg(
        F.sum("mantissa").alias("mantissa")
    )


def compute_profiles(totals_df: DataFrame) -> DataFrame:
    """Compute profiles from the totals (``TOTALS_SCHEMA``), matching ``runs.compute_model_profiles`` on latest runs."""

    def sum_measure(measure: str) -> Column:
        terms = F.sort_array(
            F.collect_list(
                F.when(F.col("measure") == measure, F.struct("exponent", "mantissa"))
            )
        )
        return F.aggregate(
            terms,
            F.lit(0.0),
            lambda acc, term: acc + term.mantissa * F.pow(2.0, term.exponent),
        )

    counts = (
        sum_measure(name).cast("bigint").alias(name) for name in ("n_runs", "n_skipped")
    )
    denominators = {"score": "n_scored"} | dict.fromkeys(_TIME_COLUMNS, "n_runs")
    means = (
        zero_if_null(F.try_divide(sum_measure(name), sum_measure(count))).alias(
            f"mean_{name}"
        )
        for name, count in denominators.items()
    )
    return totals_df.groupBy(_PROFILE_KEYS).agg(*counts, *means)


def _keep_latest_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Deduplicate each batch to the latest run per key, to limit skew from frequently rerun models."""
    for batch in batches:
        yield batch.sort_values(runs.RUN_ORDER).drop_duplicates(
            runs.RUN_KEY, keep="last"
        )


def _replace(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous = {run[0]: tuple(run) for run in state.get[0]} if state.exists else {}
    latest = dict(previous)
    order_fields = slice(1, 1 + len(runs.RUN_ORDER))
    for run in (
        run
        for batch in batches
        for run in zip(*(batch[name].tolist() for name in _RUN_COLUMNS))
    ):
        if run[0] not in latest or run[order_fields] > latest[run[0]][order_fields]:
            latest[run[0]] = run
    if changed_models := [
        model for model, run in latest.items() if run is not previous.get(model)
    ]:
        state.update((list(latest.values()),))
        changes = [
            (-1, previous[model]) for model in changed_models if model in previous
        ]
        changes += [(1, latest[model]) for model in changed_models]
        yield pd.DataFrame(
            [(key[1], sign, *run) for sign, run in changes],
            columns=["task_type", "sign", *_RUN_COLUMNS],
        )
