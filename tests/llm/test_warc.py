"""Tests for WARC round trips and recovery from simulated corruption."""

import base64
import gzip
import hashlib
import io
import random
import tracemalloc
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tabscout.llm import jobs, warc_records
from tabscout.llm.warc import read_archives, write_archives
from tabscout.llm.warc_records import CorruptRange, Record, recover_records, serialize
from tabscout.runtime import create_local_dataframe
from tests.llm.support import LONG_TEXT, generate_text

BLOCKS = [
    b"",
    *(generate_text(i, 30 * i).encode() for i in range(1, 5)),
    b"WARC/1.1\r\n\r\n\x1f\x8b\x08 inside",
]
PAGES = [
    (7, "http://example.org/a", "<p>é</p>"),
    (3, "http://example.org/b c\r\nPage-ID: 0", "<p>é</p>"),
    (None, "http://example.org/no-id", "<p>é</p>"),
    (4, None, None),
    (5, "", ""),
    (6, "http://example.org/long", LONG_TEXT * 8),
    *[(8, "http://example.org/twice", "\r\n\r\nWARC/1.1\r\n")] * 2,
]


def record(index: int, compress: bool) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{index}>",
        "WARC-Date": "2024-01-01T00:00:00Z",
    }
    return serialize(headers, BLOCKS[index], compress)


def scan(data: bytes, **limits: int) -> tuple[list[bytes], list[CorruptRange]]:
    items = list(recover_records(io.BytesIO(data), **limits))
    blocks = []
    for item in items:
        if isinstance(item, Record):
            blocks.append(blocks.pop() + item.block if item.part else item.block)
    return blocks, [item for item in items if isinstance(item, CorruptRange)]


@pytest.fixture(params=[True, False], ids=["gzip", "plain"])
def members(request, monkeypatch):
    # Use a small read size to exercise chunk boundaries, including ones that split a search pattern.
    monkeypatch.setattr(warc_records, "_READ_BYTES", 37)
    return [record(i, request.param) for i in range(len(BLOCKS))]


def test_valid_archive_has_no_corrupt_ranges(members):
    assert scan(b"".join(members)) == (BLOCKS, []) and scan(b"") == ([], [])


def test_truncation_at_any_offset_drops_only_the_affected_record(members):
    start = len(b"".join(members[:2]))
    for length in range(1, len(members[2]) - 4):
        blocks, corrupt_ranges = scan(
            b"".join([*members[:2], members[2][:length], *members[3:]])
        )
        assert blocks == BLOCKS[:2] + BLOCKS[3:] and [
            span[:2] for span in corrupt_ranges
        ] == [(start, start + length)]


def test_bit_flips_random_bytes_and_truncated_tail_are_quarantined(members):
    flipped = bytearray(members[1])
    flipped[-30] ^= 1
    parts = [
        members[0],
        bytes(flipped),
        members[2],
        random.Random(0).randbytes(500),
        members[3],
        members[4][:-9],
    ]
    offsets = [0, *accumulate(map(len, parts))]
    blocks, corrupt_ranges = scan(b"".join(parts))
    assert blocks == [BLOCKS[0], BLOCKS[2], BLOCKS[3]]
    assert [span[:2] for span in corrupt_ranges] == [
        (offsets[i], offsets[i + 1]) for i in (1, 3, 5)
    ]


def test_oversized_record_is_read_in_chunks(members):
    data = b"".join(members)
    assert scan(data, max_record_bytes=300) == (BLOCKS, [])
    assert (
        max(len(item.block) for item in recover_records(io.BytesIO(data), 300))
        == 300
        < len(BLOCKS[4]) / 2
    )


def test_chunked_and_buffered_reads_recover_identically_from_corruption(members):
    large_record = members[4]
    for offset in range(1, len(large_record)):
        for corrupted in (
            large_record[:offset],
            large_record[:offset]
            + bytes([large_record[offset] ^ 1])
            + large_record[offset + 1 :],
        ):
            data = b"".join([members[1], corrupted, members[3]])
            (chunked_blocks, chunked_ranges), (buffered_blocks, buffered_ranges) = scan(
                data, max_record_bytes=300
            ), scan(data)
            assert chunked_blocks == buffered_blocks and [
                span[:2] for span in chunked_ranges
            ] == [span[:2] for span in buffered_ranges]


@pytest.mark.parametrize("compress", [True, False])
def test_large_record_is_read_with_bounded_memory(tmp_path, compress):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:test:large>",
        "WARC-Date": "2024-01-01T00:00:00Z",
    }
    (tmp_path / "large").write_bytes(serialize(headers, bytes(64 << 20), compress))
    tracemalloc.start()
    with open(tmp_path / "large", "rb") as file:
        size = sum(len(item.block) for item in recover_records(file, 1 << 20))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert size == 64 << 20 and peak < 12 << 20


def test_recovers_records_within_a_single_gzip_member():
    raw_records = [record(i, False) for i in range(4)]
    raw_records[1] = raw_records[1].replace(b"Content-Length: ", b"Content-Length: 9")
    data = gzip.compress(b"".join(raw_records))
    assert scan(data) == (
        [BLOCKS[0], *BLOCKS[2:4]],
        [CorruptRange(0, len(data), "wrong length")],
    )
    assert scan(data, max_record_bytes=300) == scan(data)


@pytest.mark.parametrize(
    ("min_revisit_bytes", "revisits"),
    [(0, {7: 3, None: 3, 5: 4}), (1, {7: 3, None: 3})],
)
def test_pages_round_trip(spark, tmp_path, min_revisit_bytes, revisits):
    archive_dir = str(tmp_path / "an archive%20")
    pages_df = create_local_dataframe(
        spark, PAGES, "page_id bigint, url string, html string"
    ).repartition(3)
    pages_df = pages_df.withColumns(
        dict.fromkeys(["page", "digest", "payload"], F.lit("mine"))
    )
    files = write_archives(
        pages_df,
        archive_dir,
        min_revisit_bytes=min_revisit_bytes,
        compress=not min_revisit_bytes,
    ).collect()
    assert sum(file.n_records for file in files) == len(PAGES)
    assert sum(file.n_bytes for file in files) == sum(
        path.stat().st_size for path in tmp_path.glob("*/*")
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, archive_dir)

    archives = read_archives(spark, archive_dir)
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in PAGES]
    stored = Counter(
        (row.page_id, bytes(row.payload), row.problem)
        for row in archives.items.collect()
    )
    assert stored == Counter(
        (page_id, b"" if page_id in revisits else payload, None)
        for page_id, payload in payloads
    )
    captures_df = archives.captures().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    assert Counter(map(tuple, captures_df.collect())) == Counter(
        (
            page_id,
            len(payload),
            f"sha1:{digest}",
            "revisit" if page_id in revisits else "response",
            revisits.get(page_id),
        )
        for page_id, payload in payloads
        for digest in [base64.b32encode(hashlib.sha1(payload).digest()).decode()]
    )


def test_chunked_page_produces_a_single_capture(spark, tmp_path):
    pages_df = create_local_dataframe(
        spark,
        [(page_id, None, LONG_TEXT) for page_id in (1, 2)],
        "page_id bigint, url string, html string",
    )
    write_archives(pages_df, str(tmp_path))
    archives = read_archives(spark, str(tmp_path), max_record_bytes=5000, strict=True)
    payload = LONG_TEXT.encode()
    parts = archives.records.filter("page_id = 1").orderBy("part").collect()
    assert len(parts) > 1 and b"".join(row.payload for row in parts) == payload
    captures_df = archives.captures().select("page_id", "payload_bytes", "refers_to")
    assert sorted(captures_df.collect()) == [
        (1, len(payload), None),
        (2, len(payload), 1),
    ]


def test_reader_reports_corrupt_ranges_per_file(spark, tmp_path):
    first_record = record(1, True)
    (tmp_path / "broken.warc.gz").write_bytes(
        first_record + record(2, True)[:50] + record(3, True)
    )
    (tmp_path / "sound.warc").write_bytes(record(4, False))
    (tmp_path / "notes.txt").write_text("not an archive")
    archives = read_archives(spark, str(tmp_path))
    assert sorted(bytes(row.payload) for row in archives.records.collect()) == sorted(
        [BLOCKS[1], *BLOCKS[3:5]]
    )
    (corrupt_range,) = archives.gaps.collect()
    assert corrupt_range.file.endswith("broken.warc.gz") and (
        corrupt_range.offset,
        corrupt_range.end,
    ) == (len(first_record), len(first_record) + 50)


@pytest.mark.parametrize("split_bytes", [450, 1700])
def test_split_reads_match_whole_file_reads(spark, tmp_path, split_bytes):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:test:outer>",
        "WARC-Date": "2024-01-01T00:00:00Z",
    }
    for name, compress in (("plain.warc", False), ("packed.warc.gz", True)):
        valid_records = [record(i, compress) for i in range(len(BLOCKS))]
        outer_record = serialize(
            headers, b"".join(valid_records[:3] * 2), compress=False
        )
        parts = [
            bytes(600),
            *valid_records[:3],
            outer_record,
            valid_records[3][:-40],
            valid_records[4],
            bytes(1000),
            valid_records[5],
            outer_record,
        ]
        (tmp_path / name).write_bytes(b"".join(parts))
    (tmp_path / "one-member.warc.gz").write_bytes(
        gzip.compress(b"".join(record(i, False) for i in range(5)))
    )
    (tmp_path / "noise.warc").write_bytes(random.Random(0).randbytes(2000))
    (tmp_path / "short.warc").write_bytes(record(0, False))

    expected = (
        read_archives(spark, str(tmp_path))
        .items.orderBy("file", "offset", "record_id")
        .collect()
    )
    split_df = read_archives(spark, str(tmp_path), split_bytes=split_bytes).items
    assert split_df.orderBy("file", "offset", "record_id").collect() == expected
    assert Counter(row.problem is None for row in expected) == {True: 20, False: 7}
    assert (
        split_df.filter(F.col("file").endswith("plain.warc"))
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def write_pages(spark, data_dir, rows: list[tuple]) -> None:
    create_local_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    ).write.parquet(f"{data_dir}/pages.parquet")


def test_captures_page_exceeding_default_max_record_size(spark, tmp_path):
    size = warc_records.MAX_RECORD_BYTES + 1
    write_pages(
        spark,
        tmp_path,
        [
            (1, "http://example.org/huge", "x" * size),
            (2, "http://example.org/a", "<p>"),
        ],
    )
    captures_df = jobs.archived_pages(spark, str(tmp_path))
    assert dict(captures_df.select("page_id", "payload_bytes").collect()) == {
        1: size,
        2: 3,
    }


def test_job_fails_if_newly_written_archive_is_corrupt(spark, tmp_path, monkeypatch):
    def write_and_truncate(pages_df, archive_dir: str) -> None:
        write_archives(pages_df, archive_dir)
        file = next(tmp_path.glob("archives/*.warc.gz"))
        file.write_bytes(file.read_bytes()[:-20])

    write_pages(spark, tmp_path, PAGES[:1])
    monkeypatch.setattr(jobs, "write_archives", write_and_truncate)
    with pytest.raises(Exception, match="unreadable: truncated gzip member"):
        jobs.archived_pages(spark, str(tmp_path), str(tmp_path / "archives")).collect()
