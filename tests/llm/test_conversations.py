"""Test conversation repair against an exhaustive search. All chat turns are synthetic."""

import hashlib
import random
import re
from functools import cache
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from tabscout.llm import conversations
from tabscout.llm.conversations import repair_conversations
from tabscout.llm.derivations import (
    START,
    EditCosts,
    closing_step,
    min_cost_spans,
    turn_step,
)
from tabscout.runtime import create_local_dataframe

ROLES = ["user", "assistant"] * 4 + ["system", "tool", "", None]
TEXTS = ["Hello.", "Why?\n", "cut off", " \t", "", None, "é😀!", "x" * 50_000 + "."]


def reference_repair(rows: list[tuple]) -> tuple[tuple, list[str]]:
    """Return the report and repaired lines for ``(turn, role, text)`` rows, using a memoized minimum-cost search."""
    rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    )
    messages = [row[2:] for row in rows]
    turn_numbers = {turn for has_number, turn, *_ in rows if has_number}

    def find_defect(index: int) -> str | None:
        tail_chars = re.findall(r"[^\x20\x09-\x0D]", messages[index][1][-9:])
        checks = {
            "blank": not tail_chars,
            "duplicate": messages[index] in messages[:index],
            "cut": tail_chars and tail_chars[-1] not in ".!?",
        }
        return next((kind for kind, applies in checks.items() if applies), None)

    @cache
    def find_best_repair(index: int, state: str, n_inserted: int) -> tuple:
        """Find the cheapest repair from ``index`` on. ``state`` is a short equivalent of the role initials so far."""
        candidates = (
            [(0, "", ())]
            if index == len(rows) and re.fullmatch("(s?(ua)+)?", state)
            else []
        )
        edits = [
            ("I", 5, role, "", index)
            for role in ("user", "assistant")
            if n_inserted < 2
        ]
        if index < len(rows):
            cost, audit, lines = find_best_repair(index + 1, state, 0)
            candidates.append((cost + 2, "D" + audit, lines))
            if find_defect(index) in (None, "cut"):
                penalty, (original_role, text) = (
                    5 * (find_defect(index) == "cut"),
                    messages[index],
                )
                edits += [
                    ("K", penalty, original_role, text, index + 1),
                    *(("R", 1 + penalty, r, text, index + 1) for r in ROLES[:2]),
                ]
        for edit, edit_cost, role, text, next_index in edits:
            if role and re.fullmatch("s?(ua)*u?", state + role[0]):
                cost, audit, lines = find_best_repair(
                    next_index,
                    {"a": "ua"}.get(role[0], role[0]),
                    (n_inserted + 1) * (edit == "I"),
                )
                candidates.append(
                    (cost + edit_cost, edit + audit, (f"{role}:{text}", *lines))
                )
        return min(candidates, default=(10**9, "", ()))

    cost, audit, lines = find_best_repair(0, "", 0)
    defect_counts = [
        list(map(find_defect, range(len(rows)))).count(kind)
        for kind in ("blank", "duplicate", "cut")
    ]
    illegal_transitions = sum(
        prev_role[:1] + next_role[:1] not in ("su", "ua", "au")
        for (prev_role, _), (next_role, _) in pairwise(messages)
    )
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    return (
        gaps,
        *defect_counts,
        illegal_transitions,
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    ), list(lines)


def generate_conversation(seed: int, length: int) -> list[tuple]:
    rng = random.Random(seed)

    def generate_turn(index: int) -> tuple:
        role = rng.choice(ROLES) if rng.random() < 0.4 else ROLES[index % 2]
        text = rng.choice(TEXTS) if rng.random() < 0.3 else f"Turn {index}."
        return rng.choices([index, index + 2, None], [8, 1, 1])[0], role, text

    return list(map(generate_turn, range(length)))


CHATS = {
    conv_id: generate_conversation(conv_id, 1 + conv_id % 9) for conv_id in range(150)
}
CHATS |= {
    None: generate_conversation(-1, 14),
    900: generate_conversation(900, 120),
    901: [(3, "user", "Again.")] * 40,
}


def create_conversations_df(spark, chats: dict):
    rows = [(conv_id, *row) for conv_id, turns in chats.items() for row in turns]
    df = create_local_dataframe(
        spark, rows, "conv_id bigint, turn int, role string, text string"
    ).repartition(3)
    return df.withColumns(
        dict.fromkeys(["key", "segment", "position", "count", "cost"], F.lit("mine"))
    )


def assert_repair_matches_reference(spark) -> None:
    repairs = repair_conversations(create_conversations_df(spark, CHATS))
    expected = {conv_id: reference_repair(rows) for conv_id, rows in CHATS.items()}
    assert {row[0]: row[1:] for row in repairs.reports().collect()} == {
        conv_id: repair[0] for conv_id, repair in expected.items()
    }
    lines = {conv_id: [] for conv_id in CHATS}
    for row in sorted(repairs.turns().collect(), key=lambda row: row.position):
        lines[row.conv_id].append(f"{row.role}:{row.text}")
    assert lines == {conv_id: repair[1] for conv_id, repair in expected.items()}


def test_reports_and_turns_match_reference(spark):
    assert_repair_matches_reference(spark)


@pytest.mark.usefixtures("without_broadcasts")
def test_segmented_conversations_match_reference(spark, monkeypatch):
    monkeypatch.setattr(conversations, "SEGMENT_TURNS", 3)
    monkeypatch.setattr(conversations, "SPANS_PER_JOIN", 4)
    assert_repair_matches_reference(spark)


@pytest.mark.parametrize(
    ("initials", "expected"),
    [
        ("sua", (0, "KKK")),
        ("s", (2, "D")),
        ("uu", (1, "KR")),
        ("uua", (2, "DKK")),
        ("aua", (2, "DKK")),
        ("", (0, "")),
    ],
)
def test_known_repairs(initials, expected):
    steps = [
        *(turn_step(initial, False, False, EditCosts()) for initial in initials),
        closing_step(EditCosts()),
    ]
    assert next(min_cost_spans(steps, START))[2:4] == expected


def test_low_cost_insertions_match_brute_force():
    costs = EditCosts(rerole=3, delete=3, insert=1)
    cost_by_edit = {"K": 0, "R": 3, "D": 3, "I": 1}
    audits = [
        "".join(edits)
        for length in range(7)
        for edits in product("DIKR", repeat=length)
    ]

    def is_valid_repair(initials: str, audit: str) -> bool:
        remaining, result = list(initials), ""
        for edit in audit:
            role = "" if edit == "I" else remaining.pop(0)
            result += {"K": role, "D": ""}.get(
                edit, "a" if result.endswith("u") else "u"
            )
        return bool(re.fullmatch("(s?(ua)+)?", result))

    for initials in map("".join, product("sua", repeat=3)):
        valid_audits = [
            audit
            for audit in audits
            if len(audit.replace("I", "")) == 3 and is_valid_repair(initials, audit)
        ]
        steps = [
            *(turn_step(initial, False, False, costs) for initial in initials),
            closing_step(costs),
        ]
        assert next(min_cost_spans(steps, START))[2:4] == min(
            (sum(map(cost_by_edit.get, audit)), audit) for audit in valid_audits
        )


def test_inserted_turn_has_empty_text_and_null_turn_number(spark):
    repairs = repair_conversations(
        create_conversations_df(spark, {1: [(0, "user", "Hello?")]}),
        EditCosts(insert=1),
    )
    assert sorted(repairs.turns().collect()) == [
        (1, 0, 0, "user", "Hello?", "K"),
        (1, 1, None, "assistant", "", "I"),
    ]


def test_handles_empty_input_and_rejects_zero_insert_cost(spark):
    assert (
        repair_conversations(create_conversations_df(spark, {})).reports().collect()
        == []
    )
    with pytest.raises(ValueError, match="inserting"):
        repair_conversations(create_conversations_df(spark, {}), EditCosts(insert=0))
