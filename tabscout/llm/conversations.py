"""Detect structural faults in conversations and repair them with minimum-cost edits.

Conversations are processed in *segments* of at most ``SEGMENT_TURNS`` turns, and most fit in one. Longer conversations
are numbered in sorted ranges and split. Each segment computes its minimum-cost span between every pair of states, a
tree aggregation merges those spans, and the optimal route gives each segment the entry and exit states for its repair.
The result is the same as running a single derivation over the whole conversation.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabscout.llm import derivations
from tabscout.llm.derivations import (
    DELETE,
    END,
    INSERT,
    KEEP,
    START,
    EditCosts,
    Span,
    Step,
    min_cost_spans,
)
from tabscout.llm.documents import text_digest, text_or_empty
from tabscout.llm.joins import Lookup
from tabscout.operators.ordering import with_position
from tabscout.operators.skew import HotKeys
from tabscout.runtime import materialize, ship_package

SEGMENT_TURNS = 1024
SPANS_PER_JOIN = 32
BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")

_SPACE = " \t\n\v\f\r"
_ROWS_PER_BATCH = 256
_COUNTS = (*FAULTS, "illegal", "cost")
_TOTALS = ", ".join(f"{name} bigint" for name in _COUNTS) + ", audit string"
_SPANS = """key bigint, segment bigint,
    spans array<struct<entry string, exit string, cost bigint, audit string, route string, length int>>"""
_REPAIRED = f"""key bigint, conv_id bigint, segment bigint, numbers array<bigint>, first_initial string,
    last_initial string, {_TOTALS}, turns array<struct<turn bigint, role string, text string, edit string>>"""
_REPORT = f"conv_id bigint, gaps bigint, {_TOTALS}, repaired_sha256 string"

type Rows = Iterator[dict]


@dataclass(frozen=True)
class RepairPlan:
    """Segments of unsplit (``whole``) and split (``cut``) conversations, with their entry and exit states."""

    whole: DataFrame
    cut: DataFrame | None
    costs: EditCosts

    def turns(self) -> DataFrame:
        """Return the repaired conversations as ``conv_id, position, turn, role, text, edit``.

        ``position`` orders the rows within a conversation but may have gaps. ``turn`` is null for inserted rows.
        """
        segments = self.whole if self.cut is None else self.whole.unionByName(self.cut)
        rows = self._repaired(segments).select(
            "conv_id", "segment", F.posexplode("turns").alias("place", "row")
        )
        # At most two turns are inserted before each turn and before the end.
        position = F.col("segment") * (3 * SEGMENT_TURNS + 2) + F.col("place")
        return rows.select("conv_id", position.alias("position"), "row.*")

    def reports(self) -> DataFrame:
        """Return each conversation's fault counts, edit ``cost`` and ``audit``, and the digest of its repaired turns.

        ``gaps`` counts missing turn numbers between the first and last turn, and ``illegal`` counts invalid role
        transitions between adjacent turns. The digest is computed over ``role:text`` lines and updated one segment at
        a time for long conversations.
        """
        repair = partial(_repair_segment, self.costs)
        unsplit_reports = _map_rows(
            self.whole,
            lambda segments: _summarize_repairs(map(repair, segments)),
            _REPORT,
        )
        if self.cut is None:
            return unsplit_reports
        sorted_segments = (
            self._repaired(self.cut)
            .repartition("key")
            .sortWithinPartitions("key", "segment")
        )
        return unsplit_reports.union(
            _map_rows(sorted_segments, _summarize_repairs, _REPORT)
        )

    def _repaired(self, segments: DataFrame) -> DataFrame:
        return _map_rows(
            segments, partial(map, partial(_repair_segment, self.costs)), _REPAIRED
        )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts()
) -> RepairPlan:
    """Build a repair plan from rows with integer ``conv_id`` and ``turn`` columns, a ``role`` and a ``text``.

    Each turn is assigned the first fault that applies: *blank* if it is only whitespace, *duplicate* if its role and
    text occurred earlier, or *truncated* if it does not end in ``.``, ``!`` or ``?``. Blank and duplicate turns must be
    deleted. Roles are compared by their first character. Cost ties are broken by the lexicographically smallest audit
    string (the initials of Keep, Rerole, Delete and Insert).

    Rows are ordered by turn with nulls first, then by role and text. A null role or text is treated as empty, and rows
    with a null id form one conversation. Repeated rows count as duplicates. Texts and conversations may be any length,
    empty input produces empty results, and other columns are ignored.
    """
    if min(costs) < 0 or not costs.insert:
        raise ValueError(
            "No edit may have a negative cost, and inserting must cost something."
        )
    ship_package(turns.sparkSession)
    conv_id = F.col("conv_id").cast("bigint")
    # xxhash64 is collision-free on 64-bit integers and, unlike the id, is never null.
    rows = turns.select(
        F.xxhash64(conv_id).alias("key"),
        conv_id,
        F.col("turn").cast("bigint"),
        *(
            F.make_valid_utf8(text_or_empty(name)).alias(name)
            for name in ("role", "text")
        ),
    )
    long_convs = Lookup(
        rows.groupBy("key").count().where(F.col("count") > SEGMENT_TURNS),
        ["key"],
        demand="count",
    )
    split = None
    if not long_convs.is_empty:
        max_turns = long_convs.table.agg(F.max("count")).first()[0]
        split = _with_boundary_states(
            _split_long_conversations(long_convs.attach(rows, "text", "left_semi")),
            -(-max_turns // SEGMENT_TURNS),
            costs,
        )
        rows = long_convs.attach(rows, "text", "left_anti")
    unsplit = _collect_turns(
        rows.withColumn("segment", F.lit(0).cast("bigint")), F.lit(False)
    )
    return RepairPlan(
        unsplit.withColumns({"entry": F.lit(START), "exit": F.lit(END)}), split, costs
    )


def _collect_turns(rows: DataFrame, seen_before: Column, *facts: str) -> DataFrame:
    turn = F.struct("turn", "role", "text", seen_before.alias("seen_before"))
    return rows.groupBy("key", "conv_id", "segment", *facts).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )


def _split_long_conversations(rows: DataFrame) -> DataFrame:
    """Split long conversations into segments, flagging turns that also occur in an earlier segment."""
    segment = F.expr(f"position div {SEGMENT_TURNS}")
    segment_cols = {
        "segment": segment,
        "is_last": segment == F.expr(f"(total - 1) div {SEGMENT_TURNS}"),
        "digest": text_digest(F.concat_ws(":", F.length("role"), "role", "text")),
    }
    indexed = materialize(
        with_position(
            rows, ["turn", "role", "text"], HotKeys.find(rows, "key")
        ).withColumns(segment_cols)
    )
    digest_stats = indexed.groupBy("key", "digest").agg(
        F.min("segment").alias("first"),
        F.max("segment").alias("last"),
        F.count("*").alias("count"),
    )
    duplicates = Lookup(
        digest_stats.where(F.col("first") < F.col("last")),
        ["key", "digest"],
        demand="count",
    )
    seen_before = (F.col("first") < F.col("segment")).eqNullSafe(True)
    return materialize(
        _collect_turns(
            duplicates.attach(indexed, "position", "left"), seen_before, "is_last"
        )
    )


def _with_boundary_states(
    segments: DataFrame, max_segments: int, costs: EditCosts
) -> DataFrame:
    """Add each segment's entry and exit states from the minimum-cost derivation of the whole conversation."""
    spans = _map_rows(
        segments, partial(map, partial(_compute_segment_spans, costs)), _SPANS
    )
    while max_segments > 1:
        parts = F.sort_array(F.collect_list(F.struct("segment", "spans"))).spans.alias(
            "parts"
        )
        grouped = spans.groupBy(
            "key", F.expr(f"segment div {SPANS_PER_JOIN}").alias("stretch")
        ).agg(parts)
        spans = _map_rows(grouped, partial(map, _merge_spans), _SPANS)
        max_segments = -(-max_segments // SPANS_PER_JOIN)
    states = spans.select(
        "key",
        F.split(F.concat(F.col("spans")[0].route, F.lit(END)), "").alias("states"),
    )
    bounds = "transform(slice(states, 2, size(states)), (exit, no) -> struct(states[no] AS entry, exit AS exit))"
    bounds = states.select(
        "key", F.posexplode(F.expr(bounds)).alias("segment", "ends")
    ).select("key", "segment", "ends.*")
    return segments.join(bounds.hint("merge"), ["key", "segment"]).drop("is_last")


def _map_rows(df: DataFrame, transform: Callable[[Rows], Rows], ddl: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(
            transform(row for batch in batches for row in batch.to_pylist()),
            _ROWS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return df.mapInArrow(map_batches, ddl)


def _detect_faults(turns: list[dict]) -> list[str | None]:
    faults, seen = [], set()
    for turn in turns:
        dedup_key = (turn["role"], turn["text"])
        last_char = turn["text"].rstrip(_SPACE)[-1:]
        if not last_char:
            faults.append(BLANK)
        elif turn["seen_before"] or dedup_key in seen:
            faults.append(DUPLICATE)
        else:
            faults.append(None if last_char in ".!?" else TRUNCATED)
        seen.add(dedup_key)
    return faults


def _build_steps(
    turns: list[dict], faults: list[str | None], is_last: bool, costs: EditCosts
) -> list[Step]:
    steps = [
        derivations.turn_step(
            turn["role"][:1], fault in (BLANK, DUPLICATE), fault == TRUNCATED, costs
        )
        for turn, fault in zip(turns, faults)
    ]
    return steps + [derivations.closing_step(costs)] * is_last


def _all_spans(steps: list[Step], is_first: bool) -> list[Span]:
    return [
        span
        for entry in ([START] if is_first else derivations.STATES)
        for span in min_cost_spans(steps, entry)
    ]


def _compute_segment_spans(costs: EditCosts, segment: dict) -> dict:
    steps = _build_steps(
        segment["turns"], _detect_faults(segment["turns"]), segment["is_last"], costs
    )
    return segment | {
        "spans": [
            span._replace(route=span.entry)
            for span in _all_spans(steps, not segment["segment"])
        ]
    }


def _merge_spans(stretch: dict) -> dict:
    steps = [
        derivations.spans_to_step(Span(**span) for span in part)
        for part in stretch["parts"]
    ]
    return {
        "key": stretch["key"],
        "segment": stretch["stretch"],
        "spans": _all_spans(steps, not stretch["stretch"]),
    }


def _repair_segment(costs: EditCosts, segment: dict) -> dict:
    turns, state = segment["turns"], segment["entry"]
    faults = _detect_faults(turns)
    spans = min_cost_spans(
        _build_steps(turns, faults, segment["exit"] == END, costs), state
    )
    best_span = next(span for span in spans if span.exit == segment["exit"])
    remaining_turns, repaired = iter(turns), []
    for edit in best_span.audit:
        turn = {"turn": None, "text": ""} if edit == INSERT else next(remaining_turns)
        if edit != DELETE:
            role = turn["role"] if edit == KEEP else derivations.expected_role(state)
            repaired.append(turn | {"role": role, "edit": edit})
            state = role[0]
    initials = [turn["role"][:1] for turn in turns]
    return {
        **segment,
        **{fault: faults.count(fault) for fault in FAULTS},
        "numbers": [turn["turn"] for turn in turns if turn["turn"] is not None],
        "first_initial": initials[0],
        "last_initial": initials[-1],
        "illegal": sum(
            prev + curr not in derivations.VALID_ROLE_PAIRS
            for prev, curr in pairwise(initials)
        ),
        "cost": best_span.cost,
        "audit": best_span.audit,
        "turns": repaired,
    }


def _summarize_repairs(segments: Rows) -> Rows:
    """Aggregate repaired segments into reports. Input must be grouped by conversation and sorted by segment."""
    for conv_id, conv_segments in groupby(segments, itemgetter("conv_id")):
        totals = Counter()
        audits = []
        digest = hashlib.sha256()
        turn_numbers, prev_initial, separator = [], None, ""
        for segment in conv_segments:
            turn_numbers = turn_numbers[-1:] + segment["numbers"]
            totals.update({name: segment[name] for name in _COUNTS})
            totals["gaps"] += sum(
                curr - prev - 1 for prev, curr in pairwise(turn_numbers) if curr > prev
            )
            if prev_initial is not None:
                totals["illegal"] += (
                    prev_initial + segment["first_initial"]
                    not in derivations.VALID_ROLE_PAIRS
                )
            prev_initial = segment["last_initial"]
            audits.append(segment["audit"])
            for turn in segment["turns"]:
                digest.update(f"{separator}{turn['role']}:{turn['text']}".encode())
                separator = "\n"
        yield {
            "conv_id": conv_id,
            **totals,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
