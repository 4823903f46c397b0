"""Fill-in-the-middle (Bavarian et al., 2022): move a text's middle to its end, so that a model learns to infill.

Texts are assembled with a secondary sort. Each is split into pieces of at most ``UNITS_PER_PIECE`` units, keyed by
document and output position. The pieces are partitioned by document, sorted within partitions (the DataFrame equivalent
of ``repartitionAndSortWithinPartitions``) and hashed incrementally. To restore a text, each piece is assigned a new
position based on the preceding sentinel and the pieces are sorted again, without a second shuffle.
"""

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from tabscout.llm.batches import iter_slices
from tabscout.llm.documents import packed, text_or_empty, unpack_columns
from tabscout.runtime import ship_package

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"
UNITS_PER_PIECE = 16_384

_PREFIX, _MIDDLE, _SUFFIX = range(3)
_OUTPUT_ORDER = {
    PREFIX_FIRST: (_PREFIX, _SUFFIX, _MIDDLE),
    SUFFIX_FIRST: (_SUFFIX, _PREFIX, _MIDDLE),
}
_SPLIT_STATS_TYPE = pa.struct(
    {"n_units": pa.int64(), "prefix_chars": pa.int64(), "middle_chars": pa.int64()}
)
# Positions are divided into ranges of this size: the output, then the restored prefix, middle and suffix.
_SECTION_STRIDE = 1 << 28
# Each document ends with a trailer piece that has no text and holds the input row.
_TRAILER_POSITION = 4 * _SECTION_STRIDE

type Batches = Iterator[pa.RecordBatch]
# A document's form, its ordered pieces, and its split statistics (see ``_SPLIT_STATS_TYPE``).
type Cut = tuple[str, list[bytes], tuple | None]


@dataclass(frozen=True)
class InfillingConfig:
    """Infilling settings: rearrange ``percent`` of the texts, with the suffix first in ``suffix_first_percent`` of those.

    The ``sentinels`` mark the start of the prefix, middle and suffix. Sampling is deterministic given ``seed`` and the
    document id.
    """

    seed: int = 1
    percent: int = 90
    suffix_first_percent: int = 20
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self) -> None:
        has_nested = any(
            inner in outer for inner, outer in permutations(self.sentinels, 2)
        )
        suffixes = tuple(
            sentinel[start:]
            for sentinel in self.sentinels
            for start in range(1, len(sentinel))
        )
        if has_nested or any(
            sentinel.startswith(suffixes) for sentinel in self.sentinels
        ):
            raise ValueError(
                "Sentinels must not contain or overlap each other, or texts couldn't be restored."
            )

    @property
    def marks(self) -> list[bytes]:
        return [sentinel.encode() for sentinel in self.sentinels]

    def cut(self, doc_id: int | None, text: bytes) -> Cut:
        """Split a text into pieces in output order. Every sentinel starts a new piece."""
        offsets = _unit_offsets(text)
        sentinels = self.marks
        n_units = len(offsets) - 1
        digest = hashlib.sha256(
            f"{self.seed}:{'' if doc_id is None else doc_id}".encode()
        ).digest()
        split_a, split_b, sample_hash, order_hash = (
            int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4)
        )

        def split_range(first: int, end: int) -> list[bytes]:
            bounds = [*offsets[first:end:UNITS_PER_PIECE], offsets[end]]
            return [text[start:stop] for start, stop in pairwise(bounds)] or [b""]

        if (
            not text
            or sample_hash % 100 >= self.percent
            or any(sentinel in text for sentinel in sentinels)
        ):
            return PLAIN, split_range(0, n_units), (n_units, None, None)
        form = (
            SUFFIX_FIRST
            if order_hash % 100 < self.suffix_first_percent
            else PREFIX_FIRST
        )
        split_points = sorted([split_a % (n_units + 1), split_b % (n_units + 1)])
        segments = [
            split_range(first, end)
            for first, end in pairwise([0, *split_points, n_units])
        ]
        lengths = [
            sum(len(piece.decode()) for piece in segments[i])
            for i in (_PREFIX, _MIDDLE)
        ]
        pieces = [
            piece
            for i in _OUTPUT_ORDER[form]
            for piece in (sentinels[i] + segments[i][0], *segments[i][1:])
        ]
        return form, pieces, (n_units, *lengths)

    def cut_output(self, form: str | None, output: bytes) -> Cut:
        """Split a stored infilling output into pieces. Every sentinel starts a new piece."""
        segments = re.split(b"(?=%s)" % b"|".join(map(re.escape, self.marks)), output)
        pieces = [
            part[i : i + UNITS_PER_PIECE]
            for part in segments
            for i in range(0, len(part), UNITS_PER_PIECE)
        ]
        return form or PLAIN, pieces, None


def fill_in_middle(
    docs: DataFrame,
    config: InfillingConfig = InfillingConfig(),
    *,
    with_text: bool = True,
    verify: bool = False,
) -> DataFrame:
    """Rearrange ``text``, and add ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output_sha256``.

    Texts are split at unit boundaries, where a unit is a run of ASCII letters or any other single character. If
    ``with_text`` is false, the ``text`` column is omitted and the full output is never assembled in memory. ``verify``
    reconstructs the original from the output and its form, and adds ``restored_sha256``.

    Texts that are null, empty or contain a sentinel stay 'plain' and have null lengths. If the two split points are
    equal, the middle is empty. A null id is hashed as an empty string for sampling. Duplicate rows get the same result,
    and empty input returns no rows. Other columns are passed through unless a result column has the same name.
    """
    pieces = _split_and_repartition(docs, "doc_id", config.cut)
    if verify:
        pieces = _restore_positions(pieces, config.marks, keep_output=True)
    result_cols = ["text"] * with_text + [
        "n_units",
        "form",
        "prefix_chars",
        "middle_chars",
        "output_sha256",
    ]
    assembled = _assemble_pieces(pieces, "output_sha256" if with_text else None)
    return unpack_columns(
        assembled.select("*", "facts.*"), *result_cols, *["restored_sha256"] * verify
    )


def restore_texts(
    rearranged: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Invert ``fill_in_middle`` using only ``text`` and ``form``, and add ``restored_sha256``.

    A null form is treated as 'plain' and a null text as empty. Rows and other columns are handled as in
    ``fill_in_middle``.
    """
    pieces = _split_and_repartition(rearranged, "form", config.cut_output)
    assembled = _assemble_pieces(
        _restore_positions(pieces, config.marks, keep_output=False), "restored_sha256"
    )
    return unpack_columns(assembled, "text", "restored_sha256")


def _unit_offsets(text: bytes) -> np.ndarray:
    """Return the starting byte offset of each unit, followed by the length of the text."""
    codes = np.frombuffer(text + b" ", np.uint8)
    is_letter = (codes | 0x20) - np.uint8(ord("a")) < 26
    is_start = codes & 0xC0 != 0x80
    is_start[1:] &= ~(is_letter[1:] & is_letter[:-1])
    return np.flatnonzero(is_start)


def _split_and_repartition(
    docs: DataFrame, metadata_col: str, split_fn: Callable[..., Cut]
) -> DataFrame:
    """Apply ``split_fn`` to each row's ``metadata_col`` and text, and repartition the resulting pieces by document.

    Ids may be duplicated, so the partition key is a content hash. It includes the input partition id so that
    duplicate documents do not cause skew.
    """
    ship_package(docs.sparkSession)
    text = F.make_valid_utf8(text_or_empty()).cast("binary")
    inputs = packed(docs, detail=F.col(metadata_col), text=text).withColumn(
        "row", F.col("row").dropFields("text")
    )

    def emit_pieces(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        for batch in _slice_batches(batches):
            rows = []
            for i, (metadata, content) in enumerate(
                zip(batch["detail"].to_pylist(), batch["text"].to_pylist())
            ):
                key = xxhash.xxh3_128_digest(
                    f"{partition_id}:{metadata}:".encode() + content
                )
                form, pieces, stats = split_fn(metadata, content)
                rows += [
                    (key, position, form, piece, None, None)
                    for position, piece in enumerate(pieces)
                ]
                rows.append((key, _TRAILER_POSITION, form, b"", stats, i))
            types = (
                pa.binary(),
                pa.int32(),
                pa.string(),
                pa.binary(),
                _SPLIT_STATS_TYPE,
                pa.int64(),
            )
            *columns, row_indices = map(pa.array, zip(*rows), types)
            yield pa.record_batch(
                [*columns, batch["row"].take(row_indices)], schema.names
            )

    schema = StructType.fromDDL("key binary, position int, form string, piece binary")
    schema = schema.add("facts", from_arrow_type(_SPLIT_STATS_TYPE)).add(
        "row", inputs.schema["row"].dataType.toNullable()
    )
    return inputs.mapInArrow(emit_pieces, schema).repartition("key")


def _slice_batches(batches: Batches) -> Batches:
    for batch in batches:
        for texts in iter_slices(batch["text"]):
            yield batch[: len(texts)]
            batch = batch[len(texts) :]


def _restore_positions(
    pieces: DataFrame, sentinels: list[bytes], keep_output: bool
) -> DataFrame:
    """Scan each output in order, strip its sentinels, and assign every piece its position in the original text."""
    piece = F.col("piece")
    position = F.col("position")
    sentinel_idx = F.coalesce(
        *(
            F.when(F.substring(piece, 1, len(s)) == s, i)
            for i, s in enumerate(sentinels)
        )
    )
    pieces = pieces.withColumn(
        "announced", F.when(F.col("form") != PLAIN, sentinel_idx)
    )
    window = (
        Window.partitionBy("key")
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    last_sentinel_idx = F.last("announced", ignorenulls=True).over(window)
    pieces = pieces.withColumn("segment", F.coalesce(last_sentinel_idx, F.lit(_PREFIX)))
    start = (
        F.coalesce(F.get(F.lit(list(map(len, sentinels))), "announced"), F.lit(0)) + 1
    )
    output = F.struct(position, piece)
    original = output.withField(
        "position", (1 + F.col("segment")) * _SECTION_STRIDE + position
    )
    original = original.withField("piece", F.substr(piece, start))
    entries = F.when(position == _TRAILER_POSITION, F.array(output)).otherwise(
        F.array(original, *[output] * keep_output)
    )
    return pieces.select("key", "form", "facts", "row", F.inline(entries))


def _assemble_pieces(pieces: DataFrame, text_digest_col: str | None) -> DataFrame:
    """Return one row per trailer, with its document's digests and the ``text`` hashed into ``text_digest_col``.

    Duplicate input rows produce duplicate pieces, which are processed only once.
    """
    result_cols = ("output_sha256", "restored_sha256", "text")

    def assemble(batches: Batches) -> Batches:
        current_key = None
        for batch in batches:
            results = []
            for key, position, piece in zip(
                *(batch[name].to_numpy(False) for name in ("key", "position", "piece"))
            ):
                if key != current_key:
                    current_key = key
                    last_position = None
                    text_pieces = []
                    digests = {name: hashlib.sha256() for name in result_cols[:2]}
                if position == _TRAILER_POSITION:
                    results.append(
                        (
                            *(digest.hexdigest() for digest in digests.values()),
                            b"".join(text_pieces),
                        )
                    )
                elif position != last_position:
                    name = result_cols[int(position >= _SECTION_STRIDE)]
                    digests[name].update(piece)
                    text_pieces += [piece] * (name == text_digest_col)
                last_position = position
            if results:
                trailers = batch.select(passthrough_cols).filter(
                    batch["position"].to_numpy() == _TRAILER_POSITION
                )
                columns = (pa.array(column, pa.string()) for column in zip(*results))
                yield pa.record_batch(
                    [*trailers.columns, *columns], [*passthrough_cols, *result_cols]
                )

    passthrough_cols = ["form", "facts", "row"]
    schema = pieces.select(
        *passthrough_cols,
        *(F.lit(None).cast("string").alias(name) for name in result_cols),
    ).schema
    return pieces.sortWithinPartitions("key", "position").mapInArrow(assemble, schema)
