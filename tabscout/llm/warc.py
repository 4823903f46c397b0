"""WARC archive I/O: a writer that deduplicates payloads with revisit records, and a corruption-tolerant reader.

Tasks stream the files through PyArrow, so the folder must be on a shared mount, HDFS, S3 or GCS.
"""

import logging
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabscout.llm.documents import text_digest, text_or_empty
from tabscout.llm.joins import Lookup
from tabscout.llm.warc_records import (
    MAX_RECORD_BYTES,
    CorruptRange,
    Record,
    labelled_digest,
    find_split_boundary,
    recover_records,
    serialize,
)
from tabscout.runtime import resolve_hadoop_path, materialize, ship_package

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 4 << 20
# Crawlers usually roll files at about 1 GB. A higher threshold means those files aren't split and are read only once.
SPLIT_BYTES = 2 << 30

_MANIFEST_SCHEMA = pa.schema(
    [("file", pa.string()), ("n_records", pa.int64()), ("n_bytes", pa.int64())]
)
_ITEMS_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("end", pa.int64()),
        ("problem", pa.string()),
        ("record_type", pa.string()),
        ("record_id", pa.string()),
        ("refers_to_record", pa.string()),
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("date", pa.string()),
        ("payload_digest", pa.string()),
        ("http_headers", pa.string()),
        ("payload_bytes", pa.int64()),
        ("part", pa.int64()),
        ("payload", pa.binary()),
    ]
)
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Archives:
    """The contents of a folder of WARC files.

    ``items`` has one row per record or corrupt byte range. Every action on it rereads the files.
    """

    items: DataFrame

    @property
    def records(self) -> DataFrame:
        """The valid records. ``payload`` holds the bytes after any HTTP headers, exactly as captured.

        An oversized payload is split across several rows, ordered by ``part``. Part 0 holds the headers and the total
        ``payload_bytes`` of all parts.
        """
        return self.items.where(F.col("problem").isNull()).drop("end", "problem")

    @property
    def gaps(self) -> DataFrame:
        """The quarantine log: each corrupt byte range (``offset`` to ``end``) with its ``file`` and ``problem``."""
        return self.items.where(F.col("problem").isNotNull()).select(
            "file", "offset", "end", "problem"
        )

    def captures(self) -> DataFrame:
        """Return an index of the response and revisit records, with the full payload size of each.

        For a revisit, ``payload_bytes`` and the page id ``refers_to`` come from the referenced response, and are null
        if that response is missing.
        """
        records = materialize(
            self.records.where(
                F.col("record_type").isin("response", "revisit") & (F.col("part") == 0)
            )
            .withColumnRenamed("payload_bytes", "own_bytes")
            .drop("payload", "http_headers")
        )
        is_revisit = F.col("record_type") == "revisit"
        revisits = records.where(is_revisit)
        responses = records.where(~is_revisit)
        referenced = (
            revisits.groupBy(F.col("refers_to_record").alias("record_id"))
            .count()
            .join(responses, "record_id")
        )
        referenced = referenced.groupBy(
            F.col("record_id").alias("refers_to_record"), "count"
        ).agg(
            F.min("own_bytes").alias("payload_bytes"),
            F.min("page_id").alias("refers_to"),
        )
        referenced = Lookup(
            referenced,
            ["refers_to_record"],
            extra_bytes=F.octet_length("refers_to_record"),
            demand="count",
        )
        return (
            responses.withColumn("payload_bytes", F.col("own_bytes"))
            .unionByName(
                referenced.attach(revisits, "record_id", "left"),
                allowMissingColumns=True,
            )
            .select(
                "page_id",
                "url",
                "file",
                "offset",
                "record_type",
                "payload_bytes",
                "payload_digest",
                "refers_to",
            )
        )


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per ``page_id, url, html`` row to a new or empty folder and return a file manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the first page by id (nulls last), then URL, is written
    as a response and the rest as revisits. Exact duplicate rows produce duplicate records. Null html becomes an empty
    payload, a null URL becomes ``about:blank``, and other columns are ignored. Long pages are not truncated, and empty
    input produces an empty folder.

    Each non-empty partition is written to one temporary file and renamed on completion, so a retried task replaces it.
    """
    spark = pages.sparkSession
    filesystem, path = resolve_hadoop_path(spark, folder)
    if filesystem.exists(path) and len(filesystem.listStatus(path)):
        raise FileExistsError(f"{folder} is not empty.")
    filesystem.mkdirs(path)
    ship_package(spark)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    writer = _PartitionWriter(filesystem.makeQualified(path).toString(), date, compress)

    payload = text_or_empty("html").cast("binary")
    url = F.make_valid_utf8(F.coalesce("url", F.lit("about:blank")))
    pages = pages.select(
        _page_struct(F.col("page_id"), url).alias("page"), payload.alias("payload")
    )
    pages = pages.withColumn("digest", text_digest(F.col("payload")))
    originals = pages.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    originals = originals.agg(
        F.min("page").alias("original"), F.count("*").alias("count")
    ).where(F.col("count") > 1)
    originals = Lookup(
        originals,
        ["digest"],
        extra_bytes=F.octet_length("original.url"),
        demand="count",
    )
    records = originals.attach(pages, "page", "left").select(
        "page", "original", "payload"
    )
    return materialize(
        records.mapInArrow(writer.write, from_arrow_schema(_MANIFEST_SCHEMA))
    )


def read_archives(
    spark: SparkSession,
    folder: str,
    max_record_bytes: int = MAX_RECORD_BYTES,
    split_bytes: int = SPLIT_BYTES,
    *,
    strict: bool = False,
) -> Archives:
    """Recursively read all ``.warc`` and ``.warc.gz`` files in ``folder``, skipping and logging corrupt byte ranges.

    Each task streams its files, holding one record in memory at a time. Records larger than ``max_record_bytes`` are
    validated as a stream and returned in parts of that size. Missing fields are null, and an empty folder yields no
    rows. Set ``strict`` for archives that must be complete: any corrupt range then fails the job that reads it.

    Files larger than ``split_bytes`` are read by multiple tasks, in splits of about that size aligned to valid records.
    Finding the split boundaries takes one extra parallel pass over the file. A single gzip member is not splittable.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splits = (split for batch in batches for split in batch.to_pylist())
        return _to_record_batches(
            row
            for split in splits
            for row in _read_split(max_record_bytes, strict, **split)
        )

    ship_package(spark)
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = reader.load(folder).select(F.col("path").alias("location"), "length")
    is_large = F.col("length") > split_bytes
    splits = files.where(~is_large).selectExpr(
        "location", "0L AS start", "length AS stop"
    )
    if (
        n_ranges := files.where(is_large)
        .agg(F.sum(F.ceil(F.col("length") / split_bytes)))
        .first()[0]
    ):
        splits = splits.union(
            _plan_file_splits(
                files.where(is_large), n_ranges, split_bytes, max_record_bytes
            )
        )
    return Archives(splits.mapInArrow(read_partition, from_arrow_schema(_ITEMS_SCHEMA)))


def _plan_file_splits(
    files: DataFrame, n_ranges: int, split_bytes: int, max_record_bytes: int
) -> DataFrame:
    """Return ``location, start, stop`` splits covering the files. Each byte range proposes the next split boundary."""

    @F.udf(returnType="bigint", useArrow=False)
    def find_next_boundary(location: str, start: int) -> int | None:
        with _open_input_file(location) as file:
            return find_split_boundary(
                file, start, start + split_bytes, max_record_bytes
            )

    length, start = F.col("length"), F.col("start")
    starts = F.sequence(
        F.lit(0).cast("long"), length - 1, F.lit(split_bytes).cast("long")
    )
    ranges = (
        files.withColumn("start", F.explode(starts))
        .where(start + split_bytes < length)
        .repartition(n_ranges)
    )
    boundaries = ranges.select(
        "location", start, find_next_boundary("location", start).alias("cut")
    )
    boundaries = boundaries.union(files.select("location", length, length))
    # A range starting inside a long record may find a false boundary in an archive nested in the payload.
    # The running maximum overrides it with the boundary from the range in which the outer record starts.
    file_window = Window.partitionBy("location").orderBy(start)
    splits = boundaries.withColumn("stop", F.max("cut").over(file_window))
    splits = splits.select(
        "location",
        F.coalesce(F.lag("stop").over(file_window), F.lit(0)).alias("start"),
        "stop",
    )
    return materialize(splits.where(start < F.col("stop")).repartition(n_ranges))


def _page_struct(page_id: Column, url: Column) -> Column:
    return F.struct(
        page_id.isNull().alias("lacks_id"),
        page_id.cast("long").alias("id"),
        url.alias("url"),
    )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for a qualified Hadoop path, which is URI-like but not percent-encoded."""
    scheme, authority, path = re.fullmatch(
        r"([\w+.-]+):(?://([^/]*))?(.*)", location, re.DOTALL
    ).groups("")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"
    )


def _open_input_file(location: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


@dataclass(frozen=True)
class _PartitionWriter:
    folder: str
    date: str
    compress: bool

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            self._record(page.as_py(), original.as_py(), payload.as_py())
            for batch in batches
            for page, original, payload in zip(*batch.columns)
        )
        if (first_record := next(records, None)) is None:
            return
        filename = f"part-{TaskContext.get().partitionId():06d}.warc{'.gz' if self.compress else ''}"
        filesystem, folder = _resolve_filesystem(self.folder)
        # Spark's file listing skips names that start with an underscore, so a failed attempt's output is never read.
        temp_path = f"{folder}/_attempt-{uuid.uuid4().hex}"
        n_records = n_bytes = 0
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=BATCH_BYTES
        ) as stream:
            for record in chain([first_record], records):
                n_bytes += stream.write(record)
                n_records += 1
        filesystem.move(temp_path, f"{folder}/{filename}")
        yield pa.record_batch(
            [[f"{self.folder}/{filename}"], [n_records], [n_bytes]], _MANIFEST_SCHEMA
        )

    def _record(self, page: dict, original: dict | None, payload: bytes) -> bytes:
        digest = labelled_digest(payload)
        is_revisit = original not in (None, page)
        fields = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": _record_id(page, digest),
            "WARC-Date": self.date,
            "WARC-Target-URI": _escape_url(page["url"]),
            "WARC-Payload-Digest": digest,
            "Page-ID": page["id"],
            "Content-Type": "application/http; msgtype=response",
        }
        if is_revisit:
            fields["WARC-Profile"] = REVISIT_PROFILE
            fields["WARC-Refers-To"] = _record_id(original, digest)
            fields["WARC-Refers-To-Target-URI"] = _escape_url(original["url"])
            fields["WARC-Refers-To-Date"] = self.date
        http_headers = (
            b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
            % len(payload)
        )
        return serialize(
            fields,
            http_headers if is_revisit else http_headers + payload,
            self.compress,
        )


def _record_id(page: dict, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page['id']} {digest} {page['url']}').urn}>"


def _escape_url(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _read_split(
    max_record_bytes: int, strict: bool, location: str, start: int, stop: int
) -> Iterator[dict]:
    with _open_input_file(location) as file:
        for item in recover_records(file, max_record_bytes, start, stop):
            if isinstance(item, CorruptRange):
                if strict:
                    raise ValueError(
                        f"Bytes {item.offset} to {item.end} of {location} are unreadable: {item.problem}."
                    )
                _log.warning(
                    "Quarantined bytes %d to %d of %s: %s",
                    item.offset,
                    item.end,
                    location,
                    item.problem,
                )
            yield {"file": location} | (
                item._asdict()
                if isinstance(item, CorruptRange)
                else _record_to_row(item)
            )


def _record_to_row(record: Record) -> dict:
    fields = record.fields
    headers = None
    payload = record.block
    if record.part == 0 and fields.get("content-type", "").startswith(
        "application/http"
    ):
        raw_headers, _, payload = payload.partition(b"\r\n\r\n")
        headers = raw_headers.decode("latin-1")
    id_match = re.fullmatch(r"-?[0-9]{1,19}", fields.get("page-id", ""))
    return {
        "offset": record.offset,
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to_record": fields.get("warc-refers-to"),
        "page_id": (
            int(id_match[0])
            if id_match and -(2**63) <= int(id_match[0]) < 2**63
            else None
        ),
        "url": fields.get("warc-target-uri"),
        "date": fields["warc-date"],
        "payload_digest": fields.get("warc-payload-digest"),
        "http_headers": headers,
        "payload_bytes": (
            None
            if record.part
            else int(fields["content-length"]) - len(record.block) + len(payload)
        ),
        "part": record.part,
        "payload": payload,
    }


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 1024 + len(row.get("payload", b""))
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _ITEMS_SCHEMA)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _ITEMS_SCHEMA)
