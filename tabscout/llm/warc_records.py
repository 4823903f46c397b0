"""Serialization and parsing of WARC records (ISO 28500), including recovery of valid records from corrupt files."""

import base64
import gzip
import hashlib
import io
import math
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

MAX_RECORD_BYTES = 256 << 20

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_VERSION_BYTES = len(b"WARC/1.1\r\n")
_ANY_START = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 14


class Record(NamedTuple):
    """A validated record, with fields keyed by lowercase name and the file offset of the record or its gzip member.

    A block too large to hold in memory is split across several instances, numbered by ``part``.
    """

    offset: int
    fields: dict[str, str]
    block: bytes
    part: int = 0


class CorruptRange(NamedTuple):
    """A byte range of a file, from ``offset`` to ``end``, that contains invalid data."""

    offset: int
    end: int
    problem: str


def labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize(
    fields: Mapping[str, object], block: bytes, compress: bool = True
) -> bytes:
    """Serialize a record with its length and block digest, optionally as its own gzip member. Omit None fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    record = b"".join([b"WARC/1.1", header.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return gzip.compress(record, 6, mtime=0) if compress else record


def recover_records(
    file: BinaryIO,
    max_record_bytes: int = MAX_RECORD_BYTES,
    start: int = 0,
    stop: float = math.inf,
) -> Iterator[Record | CorruptRange]:
    """Yield the valid records and corrupt byte ranges of a plain or gzipped archive, buffering one record at a time.

    Validation covers the gzip checksum, version line, header syntax, required fields, length, trailer and block digest.
    After a failure, reading resumes at the next gzip member or version line that passes validation. Adjacent corrupt
    ranges are merged and report the first error. A corrupt range in a multi-record gzip member covers the whole member,
    but its valid records are still returned.

    A block larger than ``max_record_bytes`` is validated as a stream and then reread in parts of that size. Seeking
    backwards within a gzip member requires decompressing it from the start.

    ``start`` and ``stop`` restrict reading to one split of the file and should come from ``find_split_boundary``.
    """
    corrupt_range = None
    for item in _scan(file, max_record_bytes, start, stop):
        if isinstance(item, CorruptRange):
            corrupt_range = (
                corrupt_range._replace(end=item.end) if corrupt_range else item
            )
            continue
        if corrupt_range:
            yield corrupt_range
            corrupt_range = None
        yield item
    if corrupt_range:
        yield corrupt_range


def find_split_boundary(
    file: BinaryIO, start: int, stop: int, max_record_bytes: int = MAX_RECORD_BYTES
) -> int | None:
    """Return the first split boundary at or after ``stop``: the offset of a valid record, or the end of the file.

    Searching directly from ``stop`` could match an archive nested in a payload, so records are scanned sequentially
    from the first valid one at or after ``start``. Return None if no valid record starts before ``stop``.
    """

    def iter_offsets(start: int, stop: float) -> Iterator[int]:
        return (
            item.offset
            for item in _scan(file, max_record_bytes, start, stop)
            if isinstance(item, Record)
        )

    if (first_offset := next(iter_offsets(start, stop), None)) is None:
        return None
    size = file.seek(0, io.SEEK_END)
    return next(
        (offset for offset in iter_offsets(first_offset, size) if offset >= stop), size
    )


class _InvalidRecordError(Exception):
    pass


class _InvalidGzipMemberError(Exception):
    pass


class _Cursor:
    """A seekable cursor over a stream of byte chunks, with a lookahead buffer."""

    def __init__(
        self, read_chunks: Callable[[int], Iterator[bytes]], position: int = 0
    ) -> None:
        self.chunks_from = read_chunks
        self.seek(position)

    @classmethod
    def in_file(cls, file: BinaryIO, position: int) -> "_Cursor":
        size = file.seek(0, io.SEEK_END)

        def read_chunks(position: int) -> Iterator[bytes]:
            file.seek(min(position, size))
            return iter(lambda: file.read(_READ_BYTES), b"")

        return cls(read_chunks, position)

    @classmethod
    def in_member(cls, file_cursor: "_Cursor") -> "_Cursor":
        offset = file_cursor.position

        def read_chunks(position: int) -> Iterator[bytes]:
            if file_cursor.position != offset:
                file_cursor.seek(offset)
            for chunk in _inflate(file_cursor):
                yield chunk[position:]
                position = max(position - len(chunk), 0)

        return cls(read_chunks)

    def seek(self, position: int) -> None:
        self.chunks, self.position, self.ahead = (
            self.chunks_from(position),
            position,
            bytearray(),
        )

    def stream(self, start: int, end: int, chunk_size: int) -> Iterator[bytes]:
        """Yield the bytes from ``start`` to ``end`` in chunks of at most ``chunk_size``."""
        self.seek(start)
        while chunk := bytes(self.peek(min(end - self.position, chunk_size))):
            self.advance(len(chunk))
            yield chunk

    def has(self, size: int) -> bool:
        while len(self.ahead) < size and (chunk := next(self.chunks, None)) is not None:
            self.ahead += chunk
        return len(self.ahead) >= size

    def peek(self, size: int) -> bytearray:
        self.has(size)
        return self.ahead[:size]

    def advance(self, size: int) -> None:
        del self.ahead[:size]
        self.position += size

    def advance_to_next(self, start: re.Pattern, stop: float = math.inf) -> None:
        """Advance at least one byte, to the next match of ``start`` or to EOF. Stop searching once past ``stop``."""
        self.advance(len(self.peek(1)))
        while not (match := start.search(self.ahead)):
            self.advance(max(len(self.ahead) - _VERSION_BYTES, 0))
            if self.position >= stop or not self.has(len(self.ahead) + 1):
                break
        self.advance(match.start() if match else len(self.ahead))


def _scan(
    file: BinaryIO, limit: int, start: int, stop: float
) -> Iterator[Record | CorruptRange]:
    cursor = _Cursor.in_file(file, start)
    while cursor.position < stop and cursor.has(1):
        offset = cursor.position
        try:
            if cursor.peek(len(_GZIP_MAGIC)) == _GZIP_MAGIC:
                yield from _scan_member(cursor, limit)
            else:
                yield from _read_record(cursor, offset, limit)
        except (_InvalidRecordError, _InvalidGzipMemberError) as error:
            # Rewind, since reading a corrupt gzip member may have consumed the start of the next one.
            if cursor.position != offset:
                cursor.seek(offset)
            cursor.advance_to_next(_ANY_START, stop)
            yield CorruptRange(offset, cursor.position, str(error))


def _scan_member(file_cursor: _Cursor, limit: int) -> Iterator[Record | CorruptRange]:
    offset, first_error = file_cursor.position, None
    member_cursor = _Cursor.in_member(file_cursor)
    while member_cursor.has(1):
        try:
            yield from _read_record(member_cursor, offset, limit)
        except _InvalidRecordError as error:
            first_error = first_error or str(error)
            member_cursor.advance_to_next(_VERSION_LINE)
    if first_error:
        yield CorruptRange(offset, file_cursor.position, first_error)


def _inflate(cursor: _Cursor) -> Iterator[bytes]:
    inflater = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
    while not inflater.eof:
        compressed = cursor.peek(_INFLATE_BYTES)
        if not compressed:
            raise _InvalidGzipMemberError("truncated gzip member")
        try:
            decompressed = inflater.decompress(compressed, _READ_BYTES)
        except zlib.error as error:
            raise _InvalidGzipMemberError("corrupt gzip member") from error
        cursor.advance(
            len(compressed)
            - len(inflater.unused_data if inflater.eof else inflater.unconsumed_tail)
        )
        yield decompressed


def _read_record(cursor: _Cursor, offset: int, limit: int) -> Iterator[Record]:
    """Yield the parts of the record at the cursor, advancing past the record only if it is valid."""
    if not _VERSION_LINE.match(cursor.peek(_VERSION_BYTES)):
        raise _InvalidRecordError("no version line")
    while (header_end := cursor.ahead.find(_BLANK_LINE)) < 0:
        if len(cursor.ahead) > limit or not cursor.has(len(cursor.ahead) + 1):
            raise _InvalidRecordError("unterminated header")
    fields = _parse_fields(
        cursor.ahead[_VERSION_BYTES:header_end].decode(errors="replace")
    )

    start = header_end + len(_BLANK_LINE)
    end = start + int(fields["content-length"])
    if end - start > limit:
        blocks = _read_large_block(
            cursor, start, end, fields.get("warc-block-digest", ""), limit
        )
        yield from (
            Record(offset, fields, block, part) for part, block in enumerate(blocks)
        )
        return
    if not cursor.has(end + len(_BLANK_LINE)) or not cursor.ahead.startswith(
        _BLANK_LINE, end
    ):
        raise _InvalidRecordError("wrong length")
    block = bytes(cursor.ahead[start:end])
    if not _is_digest_valid(fields.get("warc-block-digest", ""), [block]):
        raise _InvalidRecordError("wrong block digest")
    cursor.advance(end + len(_BLANK_LINE))
    # Reading past a gzip member's last record verifies the checksum before that record is yielded.
    cursor.has(1)
    yield Record(offset, fields, block)


def _read_large_block(
    cursor: _Cursor, start: int, end: int, digest: str, limit: int
) -> Iterator[bytes]:
    """Validate the block from ``start`` to ``end``, relative to the cursor, and yield it in parts.

    The declared length may be corrupt, so the trailer is checked first.
    """
    position = cursor.position
    start, end = position + start, position + end
    try:
        cursor.seek(end)
        # Peek one byte past the trailer to trigger verification of the gzip member's checksum.
        if not cursor.peek(len(_BLANK_LINE) + 1).startswith(_BLANK_LINE):
            raise _InvalidRecordError("wrong length")
        if not _is_digest_valid(digest, cursor.stream(start, end, _READ_BYTES)):
            raise _InvalidRecordError("wrong block digest")
    except (_InvalidRecordError, _InvalidGzipMemberError) as error:
        cursor.seek(position)
        raise _InvalidRecordError(str(error)) from error
    yield from cursor.stream(start, end, limit)
    cursor.advance(len(cursor.peek(len(_BLANK_LINE))))


def _parse_fields(header: str) -> dict[str, str]:
    lines = [
        line.partition(":") for line in re.sub(r"\r\n[ \t]+", " ", header).split("\r\n")
    ]
    names = [name.lower() for name, _, _ in lines]
    # A truncated header that runs into the next record's header has duplicate required fields.
    if not all(colon for _, colon, _ in lines) or any(
        names.count(name) != 1 for name in _REQUIRED_FIELDS
    ):
        raise _InvalidRecordError("malformed header")
    fields = {name: value.strip(" \t") for name, (_, _, value) in zip(names, lines)}
    if not re.fullmatch(r"[0-9]{1,18}", fields["content-length"]):
        raise _InvalidRecordError("malformed header")
    return fields


def _is_digest_valid(digest_field: str, parts: Iterable[bytes]) -> bool:
    """Check a base32 or hex digest against the content. Missing digests and unknown algorithms are treated as valid."""
    algorithm, _, expected = digest_field.lower().partition(":")
    if algorithm not in ("sha1", "sha256", "md5"):
        return True
    hasher = hashlib.new(algorithm)
    for part in parts:
        hasher.update(part)
    digest = hasher.digest()
    return expected.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
