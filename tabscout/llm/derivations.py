"""Find the minimum-cost edits that make a conversation's role order valid, using Knuth's lightest derivation (1977).

A valid conversation is either empty or has an optional system turn followed by user/assistant pairs. Its *state* after
a sequence of turns is the initial of the last role. The item ``(n, state)`` means the first n steps can be edited to
end in that state. Every deduction has two antecedents, an item and a *span* that extends it:

    (n, entry) with weight (c, a)      span from entry to exit with weight (d, b)
    -----------------------------------------------------------------------------
                  (n + span.length, exit) with weight (c + d, a b)

A span is either a single edit or a range of turns whose lightest derivation is already known. Weights are ordered by
cost, then by audit string. Combining weights is superior (the result is never less than the item's weight) and monotone
(of two equal-cost audits for an item, neither is a prefix of the other). An item is therefore final the first time it
is popped from the priority queue.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache
from heapq import heappop, heappush
from typing import NamedTuple

START, END = "^", "$"
STATES = (START, "s", "u", "a")
VALID_ROLE_PAIRS = frozenset({"su", "ua", "au"})
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"

_TRANSITIONS = VALID_ROLE_PAIRS | {f"{START}s", f"{START}u"}


class EditCosts(NamedTuple):
    """The cost of each edit type, plus a penalty for retaining a truncated turn. Keeping a turn is otherwise free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Span(NamedTuple):
    """An edit sequence between two states, covering ``length`` steps. ``route`` holds each segment's entry state."""

    entry: str
    exit: str
    cost: int
    audit: str
    route: str = ""
    length: int = 1


type Step = Mapping[str, Sequence[Span]]


def min_cost_spans(steps: Sequence[Step], entry: str) -> Iterator[Span]:
    """Yield the minimum-cost span over all steps to each reachable exit state, in the order they are finalized."""
    heap, visited = [(0, "", "", 0, entry)], set()
    while heap:
        cost, audit, route, step_idx, state = heappop(heap)
        if (step_idx, state) in visited:
            continue
        visited.add((step_idx, state))
        if step_idx == len(steps):
            yield Span(entry, state, cost, audit, route)
            continue
        for span in steps[step_idx].get(state, ()):
            if (step_idx + span.length, span.exit) not in visited:
                weight = cost + span.cost, audit + span.audit, route + span.route
                heappush(heap, (*weight, step_idx + span.length, span.exit))


def spans_to_step(spans: Iterable[Span]) -> Step:
    step = {}
    for span in spans:
        step.setdefault(span.entry, []).append(span)
    return step


def expected_role(state: str) -> str:
    """Return the only role allowed for a reassigned or inserted turn in this state."""
    return "assistant" if state == "u" else "user"


@cache
def turn_step(
    initial: str, must_go: bool, is_truncated: bool, costs: EditCosts
) -> Step:
    """Return the candidate edits for one turn, including insertions before it. ``must_go`` forces its deletion."""
    spans = [
        *_insertions(costs),
        *(Span(state, state, costs.delete, DELETE) for state in STATES),
    ]
    if not must_go:
        penalty = costs.truncated * is_truncated
        spans += [
            Span(state, initial, penalty, KEEP)
            for state in STATES
            if state + initial in _TRANSITIONS
        ]
        spans += [
            Span(state, expected_role(state)[0], costs.rerole + penalty, REROLE)
            for state in STATES
        ]
    return spans_to_step(spans)


@cache
def closing_step(costs: EditCosts) -> Step:
    """Return the step after the last turn: optional insertions, then a transition to ``END`` if no reply is pending."""
    return spans_to_step(
        [*_insertions(costs), Span(START, END, 0, ""), Span("a", END, 0, "")]
    )


def _insertions(costs: EditCosts) -> list[Span]:
    return [
        Span(state, expected_role(state)[0], costs.insert, INSERT, length=0)
        for state in STATES
    ]
