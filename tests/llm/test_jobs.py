"""Test the jobs and the corpus pipeline on the supplied test data and on empty tables."""

import hashlib
import os
import re
import struct
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tabscout.llm import jobs, jobs_sql
from tabscout.runtime import create_local_dataframe, materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    collect_and_check,
    words_of,
)
from tests.support import assert_matches_sql, read_input, records

JOBS = {
    job.__name__: job
    for job in (
        *(
            jobs.quality_verdicts,
            jobs.exact_duplicates,
            jobs.source_mix,
            jobs.boilerplate_lines,
            jobs.near_duplicates,
        ),
        *(
            jobs.archived_pages,
            jobs.document_licenses,
            jobs.token_digests,
            jobs.document_secrets,
            jobs.quality_scores,
        ),
    )
}


def run_jobs(spark, jobs_by_name: dict, data_dir) -> dict:
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda job=job: job(spark, str(data_dir)).toArrow())
            for name, job in jobs_by_name.items()
        }


@pytest.fixture(scope="module")
def outcomes(spark, small_dir):
    return run_jobs(spark, JOBS, small_dir)


@pytest.fixture(scope="module")
def beside_input(outcomes, small_dir):
    docs = read_input(small_dir, "documents").merge(
        read_input(small_dir, "labels"), how="left"
    )

    def join_with_input(name: str) -> pd.DataFrame:
        actual = outcomes[name].result().to_pandas()
        assert sorted(actual.doc_id) == sorted(docs.doc_id)
        return docs.merge(actual, on="doc_id", suffixes=("", "_after"))

    return join_with_input


@pytest.mark.parametrize("name", ["exact_duplicates", "near_duplicates"])
def test_job_matches_reference_sql(name, outcomes, small_dir):
    assert_matches_sql(
        outcomes[name].result(), getattr(jobs_sql, name.upper()), small_dir
    )


def test_quality_verdicts_agree_with_labels(beside_input):
    rows = (
        beside_input("quality_verdicts").query("n_words >= 50").dropna(subset="quality")
    )
    assert (rows.kept == rows.quality).mean() > 0.95


def test_source_mix_meets_targets_within_tolerance(beside_input):
    rows = beside_input("source_mix")
    assert rows.groupby("source").target.first().sum() == pytest.approx(
        1.5 * rows.text.map(words_of).map(len).sum()
    )
    for _, group in rows.groupby("source"):
        assert (
            abs(group.taken.sum() - group.target.max()) <= group["size"].max() / 2
            and (group.taken <= 2 * group["size"]).all()
        )


def test_boilerplate_removal_drops_frequent_lines(beside_input):
    def max_document_frequency(texts: pd.Series) -> int:
        return max(
            Counter(
                line for text in texts for line in set(text.split("\n")) if line
            ).values()
        )

    rows = beside_input("boilerplate_lines").drop_duplicates("text")
    assert (
        max_document_frequency(rows.text_after) < 5 <= max_document_frequency(rows.text)
    )
    assert rows.text_after.str.len().sum() > 0.97 * rows.text.str.len().sum()


def test_archived_pages_round_trip(outcomes, small_dir):
    rows = read_input(small_dir, "pages").merge(
        outcomes["archived_pages"].result().to_pandas(), how="outer"
    )
    assert (rows.payload_bytes == rows.html.str.encode("utf-8").map(len)).all()
    assert rows.payload_digest.str.fullmatch("[A-Z2-7]{32}").all()


def test_detects_license_mentions(beside_input):
    rows = beside_input("document_licenses")
    assert (
        rows.n_matches.any()
        and ((rows.n_matches > 0) == rows.text.str.contains("(?i)license|rights")).all()
    )


def test_token_digests_match_library(beside_input):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    for row in beside_input("token_digests").itertuples():
        ids = tokenizer.encode(row.text, add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert (
            row.ids_sha256
            == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        )
        assert row.decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()


def test_secret_digests_cover_regex_match_spans(beside_input):
    rows = beside_input("document_secrets")
    for row in rows.itertuples():
        base_spans = [
            span for span in row.spans.split(",") if not span.startswith("entropy")
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        expected = [
            f"hex:{match.start()}:{match.end()}"
            for match in re.finditer("[0-9a-f]{24,}", row.text)
        ]
        assert [
            span for span in base_spans if span.startswith("hex")
        ] == expected and row.n_hex == len(expected)
    assert rows.n_assign.sum() == rows.text.str.count('token = "').sum()


def test_quality_scores_are_accurate_on_held_out_labels(beside_input):
    rows = beside_input("quality_scores")
    assert (
        rows.held_out
        == rows.doc_id.map(lambda doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0)
    ).all()
    assert (rows.predicted == (rows.score >= 0.3)).all() and rows.score.between(
        0, 1
    ).all()
    held_out = rows[rows.held_out].dropna(subset="quality")
    assert (held_out.predicted == held_out.quality).mean() >= 0.9


def test_empty_tables_return_empty_results(spark, outcomes, tmp_path):
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "pages": "page_id bigint, url string, html string",
    }
    for name, schema in (schemas | {"labels": "doc_id bigint, quality int"}).items():
        create_local_dataframe(spark, [], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    for name, future in run_jobs(
        spark, {"pipeline": corpus_pipeline.run} | JOBS, tmp_path
    ).items():
        assert future.result().num_rows == 0
        assert (
            name == "pipeline"
            or future.result().schema.names == outcomes[name].result().schema.names
        )


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The pages, their footer and the low-quality text are synthetic.
    pages = [
        (i, f"{generate_text(i, 200)}\nPage {i} of our site", "en", "ab"[i % 2])
        for i in range(20)
    ]
    rows_to_drop = [
        (50, pages[0][1]),
        (51, apply_random_edits(generate_text(1, 200), 0, 2)),
        (52, generate_text(52, 200).upper()),
    ]
    docs = documents(
        spark,
        pages + rows_to_drop + EDGE_CASE_ROWS,
        "kept",
        "size",
        "n_lines",
        "token_ids",
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    encoded = (
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
        .toArrow()
        .to_pandas()
    )
    stage_path = partial(Path.joinpath, tmp_path / "out")
    filtered, line_deduped, near_deduped, mixed = (
        pd.read_parquet(stage_path(name)) for name, _ in corpus_pipeline.STAGES[:-1]
    )

    for stage in (filtered, line_deduped, near_deduped, mixed):
        assert list(stage.columns) == docs.columns and (
            stage.iloc[:, 5:] == "mine"
        ).all(axis=None)
    assert sorted(filtered.doc_id.fillna(-1)) == [
        -1,
        -1,
        *range(20),
        50,
        51,
        905,
        906,
        906,
        906,
    ]
    assert len(line_deduped) == len(filtered) and list(
        line_deduped.doc_id[line_deduped.text.str.contains("our site")]
    ) == [0]
    assert (line_deduped.n_chars == line_deduped.text.str.len()).all()
    assert sorted(near_deduped.doc_id.fillna(-1)) == [-1, *range(20), 905, 906, 906]
    assert set(mixed.text) <= set(near_deduped.text) and set(
        mixed.query("source == 'a'").doc_id.value_counts()
    ) == {2}
    assert (
        sorted(encoded.doc_id.fillna(-1)) == sorted(mixed.doc_id.fillna(-1))
        and encoded.round_trips.all()
    )


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS, "dropped_lines", "copies", "token_ids")
    stages = dict(corpus_pipeline.STAGES)
    collect_and_check(stages["line_dedup"](spark, docs, ""), EDGE_CASE_ROWS)
    mixed = Counter(
        (row["doc_id"], row["text"])
        for row in collect_and_check(stages["source_mix"](spark, docs, ""))
    )
    assert mixed and mixed <= Counter(row[:2] for row in EDGE_CASE_ROWS * 2)
    encoded = records(stages["bpe"](spark, docs, ""))
    assert len(encoded) == len(EDGE_CASE_ROWS) and all(
        row["round_trips"] for row in encoded
    )
    assert {row["doc_id"] for row in encoded if not row["n_tokens"]} == {900, 901}


@pytest.mark.parametrize("line_words", [20, 100])
def test_deduplicates_near_duplicates_to_one_intact_document(spark, line_words):
    lines = [generate_text(i, line_words) for i in range(800 // line_words)]
    copies = [
        "\n".join(
            f"Edited {line}" if line_index == i - 1 else line
            for line_index, line in enumerate(lines)
        )
        for i in range(8)
    ]
    stages = dict(corpus_pipeline.STAGES)
    line_deduped = materialize(
        stages["line_dedup"](spark, documents(spark, enumerate(copies)), "")
    )
    collect_and_check(stages["near_dedup"](spark, line_deduped, ""), [(0, copies[0])])
