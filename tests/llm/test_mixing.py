from collections import Counter
from fractions import Fraction
from itertools import accumulate, cycle

import pytest
from pyspark.sql import functions as F

from tabscout.llm import mixing
from tabscout.llm.mixing import (
    capped_targets,
    mark_mix,
    plan_mixes,
    round_robin_weights,
    apply_mix,
)
from tabscout.runtime import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    nulls_last,
    collect_and_check,
    words_of,
)

SOURCES = ["hot"] * 5 + ["Zeta", "éta", "éta", None]
ROWS = [
    (i, "word " * (i * 37 % 400), "en", SOURCES[i % len(SOURCES)]) for i in range(450)
] + EDGE_CASE_ROWS
BUDGETS = (0.2, 0.7, 1.5, 5)


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, ROWS, "size", "copies").withColumn(
        "own_draw", mixing._draw(0)
    )


@pytest.fixture(scope="module")
def mixes(docs):
    with pytest.MonkeyPatch.context() as patch:
        # Use few buckets to force several rounds of threshold refinement.
        patch.setattr(mixing, "BUCKET_BITS", 3)
        return plan_mixes(docs, round_robin_weights(3, 1, 2), BUDGETS)


@pytest.fixture(scope="module")
def marked(docs, mixes):
    results = (collect_and_check(mark_mix(docs, mix), ROWS) for mix in mixes)
    return [
        sorted(rows, key=lambda row: (row["own_draw"], row["source"] or ""))
        for rows in results
    ]


def expected_quotas(sizes: dict) -> dict:
    """Compute each source's size and target for weights 3, 1, 2 and a budget of 1.5, using exact arithmetic."""
    weights = dict(zip(sorted(sizes, key=nulls_last), cycle([3, 1, 2])))
    budget = Fraction(3, 2) * sum(sizes.values())
    remaining_weight = sum(weights.values())
    quotas = {}
    for source in sorted(sizes, key=lambda source: sizes[source] / weights[source]):
        target = min(budget * weights[source] / remaining_weight, 2 * sizes[source])
        budget = budget - target
        remaining_weight = remaining_weight - weights[source]
        quotas[source] = sizes[source], float(target)
    return quotas


def collect_quotas(mix) -> dict:
    return {
        row["source"]: (row["source_size"], row["target"])
        for row in mix.quotas.table.toArrow().to_pylist()
    }


def test_excess_budget_is_redistributed_by_weight(spark):
    rows = [
        ("a", 10, 3),
        ("b", 200, 1),
        ("c", 50, 2),
        ("empty", 0, 3),
        ("unweighted", 40, None),
    ]
    sources_df = create_local_dataframe(
        spark, rows, "source string, source_size bigint, weight double"
    )

    def collect_targets(budget: int) -> dict:
        return dict(
            capped_targets(sources_df, budget, 2).select("source", "target").collect()
        )

    assert collect_targets(30) == {
        "a": 15,
        "b": 5,
        "c": 10,
        "empty": 0,
        "unweighted": 0,
    }
    assert collect_targets(200) == {
        "a": 20,
        "b": 80,
        "c": 100,
        "empty": 0,
        "unweighted": 0,
    }
    assert sum(collect_targets(9000).values()) == 520
    for weight in (-1.0, float("nan")):
        with pytest.raises(ValueError, match="negative"):
            capped_targets(sources_df.withColumn("weight", F.lit(weight)), 1, 2)


def test_weights_are_assigned_in_code_point_order_with_nulls_last(mixes):
    sizes = {
        source: sum(len(words_of(row[1])) for row in ROWS if row[3] == source)
        for source in {r[3] for r in ROWS}
    }
    assert collect_quotas(mixes[2]) == expected_quotas(sizes)


def test_only_weighted_sources_get_nonzero_targets(docs):
    quotas = collect_quotas(
        plan_mixes(docs, {"hot": 3, None: 1, "absent": 9}, [0.5])[0]
    )
    total = sum(size for size, _ in quotas.values())
    nonzero_targets = {
        source: target for source, (_, target) in quotas.items() if target
    }
    assert nonzero_targets == {"hot": 3 * total / 8, None: total / 8}


def test_quotas_above_broadcast_limit_use_shuffle_join(spark):
    source_expr = "if(id % 3 = 0, 'hot', concat('host-', id, '.example.org')) AS source"
    docs = spark.range(450_000).selectExpr(
        "id AS doc_id", "repeat('word ', int(id % 7)) AS text", source_expr
    )
    (mix,) = plan_mixes(docs, round_robin_weights(3, 1, 2), [1.5])
    sizes = Counter()
    for i in range(450_000):
        sizes[f"host-{i}.example.org" if i % 3 else "hot"] += i % 7
    assert mix.quotas.shuffled and collect_quotas(mix) == expected_quotas(sizes)
    within_tolerance = F.abs(F.sum("taken") - F.max("target")) <= F.max("size") / 2
    assert mark_mix(docs, mix).groupBy("source").agg(
        within_tolerance.alias("is_near")
    ).filter("is_near").count() == len(sizes)


@pytest.mark.usefixtures("without_broadcasts")
def test_salted_joins_produce_same_quotas(docs, mixes):
    (mix,) = plan_mixes(docs, round_robin_weights(3, 1, 2), [BUDGETS[2]])
    assert set(mix.quotas.table.collect()) == set(mixes[2].quotas.table.collect())


def test_thresholds_are_as_accurate_as_a_full_sort(marked):
    for rows in marked:
        for source in {row["source"] for row in rows}:
            source_rows = [row for row in rows if row["source"] == source]
            size_by_draw = Counter()
            for row in source_rows:
                size_by_draw[row["own_draw"]] += len(words_of(row["text"]))
            cumulative_sizes = accumulate(
                [0, *size_by_draw.values(), *size_by_draw.values()]
            )
            target = source_rows[0]["target"]
            assert abs(sum(row["taken"] for row in source_rows) - target) == min(
                abs(total - target) for total in cumulative_sizes
            )


def test_smaller_budget_samples_are_subsets_of_larger_ones(marked):
    for rows in zip(*marked):
        copies = [row["copies"] for row in rows]
        assert copies == sorted(copies) and rows[-1]["taken"] == 2 * rows[-1]["size"]


def test_apply_mix_replicates_rows_regardless_of_partitioning(docs, mixes, marked):
    sampled_df = apply_mix(docs.repartition(5, F.length("text")), mixes[2])
    assert sampled_df.columns == docs.columns
    expected = Counter(row["doc_id"] for row in marked[2] for _ in range(row["copies"]))
    assert (
        Counter(
            row["doc_id"]
            for row in collect_and_check(sampled_df)
            if row["size"] == "mine"
        )
        == expected
    )
