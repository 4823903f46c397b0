"""Tests for near-duplicate detection against an all-pairs baseline. All texts and edits are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tabscout.llm import near_dedup
from tabscout.llm.components import connected_components
from tabscout.llm.minhash import MinHash
from tabscout.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from tabscout.runtime import create_local_dataframe
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    collect_and_check,
    words_of,
)

WORDS = generate_text(1, 400).split()
TEXTS = [
    *(apply_random_edits(generate_text(2, 120), i, i % 6) for i in range(1, 70)),
    *(f"{generate_text(3, 80)} {generate_text(100 + i, i)}" for i in range(8, 48)),
    *(" ".join(WORDS[start : start + 100]) for start in range(0, 120, 12)),
    # Subsets of 30 and 29 out of 40 shingles give Jaccard similarities of exactly 0.75 and just below.
    *(" ".join(WORDS[250:end]) for end in (294, 284)),
    *(" ".join(WORDS[300:end]) for end in (344, 333)),
    *(
        "two words",
        "TWO\n words",
        "two words more",
        "É",
        "é",
        "",
        apply_random_edits(LONG_TEXT, 0, 900),
    ),
]
ROWS = [
    *zip(random.Random(0).sample(range(-50, 800), len(TEXTS)), TEXTS),
    *EDGE_CASE_ROWS,
]


@cache
def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = words_of(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def groups(nodes: Iterable, edges: Iterable[tuple]) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


@cache
def smallest_ids() -> dict[frozenset[str], int | None]:
    """Map each connected component to its minimum document ID, excluding texts without words."""
    texts = {row[1] for row in ROWS if shingles(row[1])}
    overlaps = (
        (pair, len(shingles(pair[0]) & shingles(pair[1])))
        for pair in combinations(texts, 2)
    )
    edges = [
        (a, b)
        for (a, b), overlap in overlaps
        if 4 * overlap >= 3 * (len(shingles(a)) + len(shingles(b)) - overlap)
    ]
    return {
        component: min(
            (row[0] for row in ROWS if row[1] in component and row[0] is not None),
            default=None,
        )
        for component in groups(texts, edges)
    }


def test_oversized_lsh_buckets_preserve_components(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 4)
    for row in collect_and_check(
        mark_near_duplicates(documents(spark, ROWS, "kept", "sketch")), ROWS
    ):
        component_id = next(
            (
                min_id
                for component, min_id in smallest_ids().items()
                if row["text"] in component
            ),
            row["doc_id"],
        )
        assert (row["n_shingles"], row["component_id"]) == (
            len(shingles(row["text"])),
            component_id,
        )
        assert row["kept"] == (row["doc_id"] == component_id)


def test_deduplication_keeps_one_row_per_component(spark):
    docs = documents(spark, ROWS, "kept")
    deduplicated_df = drop_near_duplicates(docs)
    empty_doc_ids = [row[0] for row in ROWS if not shingles(row[1])]
    assert deduplicated_df.columns == docs.columns
    assert Counter(
        row["doc_id"] for row in collect_and_check(deduplicated_df)
    ) == Counter([*smallest_ids().values(), *empty_doc_ids])


@pytest.mark.usefixtures("without_broadcasts")
def test_connected_components_of_path_star_and_pair_with_salted_joins(spark):
    edges = [
        *((i, i + 1) for i in range(24)),
        *((100, leaf) for leaf in range(101, 160)),
        (200, 201),
        (201, 200),
    ]
    results = connected_components(
        create_local_dataframe(spark, edges, "node bigint, other bigint")
    ).table.collect()
    nodes = {node for edge in edges for node in edge}
    assert groups(nodes, results) == groups(nodes, edges)
    assert len(results) == len(nodes) and len({row.component for row in results}) == 3


def test_minhash_collision_rate_matches_jaccard_similarity():
    elements = np.random.default_rng(0).integers(0, 2**63, (2000, 80)).astype(np.uint64)
    hash_matches = MinHash().signatures(list(elements[:, :70])) == MinHash().signatures(
        list(elements[:, 10:])
    )
    band_matches = hash_matches.reshape(len(hash_matches), -1, 4).all(axis=2)
    assert hash_matches.mean() == pytest.approx(
        0.75, abs=0.005
    ) and band_matches.mean() == pytest.approx(0.75**4, abs=0.01)
    assert band_matches.any(axis=1).all()


def test_sketch_is_independent_of_batching():
    batch_sketches = MinHash().sketch(pa.array(TEXTS[-12:])).to_pylist()
    assert batch_sketches == [
        MinHash().sketch(pa.array([text]))[0].as_py() for text in TEXTS[-12:]
    ]
