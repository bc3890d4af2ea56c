"""Shortest-path search for the minimum-cost edits that make a conversation's roles match `(s?(ua)+)?`.

The graph has one node per row and state of the pattern's automaton, and each path corresponds to an
audit string (the edit script). A path's weight is packed into one octal integer: the cost, then one
digit per audit letter, then zero padding to a fixed width. Digits follow the alphabetical order of the
letters, so the smallest weight is the cheapest path, with ties going to the lexicographically smallest
audit. No backtracking is needed because the weight encodes the path.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

# Automaton states: no turns yet, then after a system, user or assistant turn. END is the terminal state.
START, PROMPTED, ASKED, ANSWERED, END = range(5)
OPEN_STATES = (START, PROMPTED, ASKED, ANSWERED)

# Maps (current state, first letter of the role) to the next state.
TRANSITIONS = {
    (START, "s"): PROMPTED,
    (START, "u"): ASKED,
    (PROMPTED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}

_DIGIT_BITS = 3
_DELETE, _INSERT, _KEEP, _REROLE = "1234"
_DIGIT_TO_EDIT = str.maketrans("1234", "DIKR")

# A step emits at most two insertions plus one row edit.
_DIGITS_PER_STEP = 3


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a row is free; `truncated` is a penalty for not deleting a truncated row."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.truncated) < 0 or self.insert < 1:
            raise ValueError(
                f"No cost may be negative, and inserting may not be free: {self}"
            )


class Move(NamedTuple):
    """An edge or a full path, with its target state, cost and encoded edits (octal digits 1 to 7)."""

    target: int
    cost: int
    digits: str

    @property
    def audit(self) -> str:
        return self.digits.translate(_DIGIT_TO_EDIT)


# Outgoing moves for each state, from one layer of the graph to the next.
Step = Mapping[int, Iterable[Move]]

# The row attributes used by the search: the first letter of the role, and the fault or None.
RowKind = tuple[str, str | None]


def expected_role(state: int) -> str:
    """Return the role that an inserted or relabeled turn must have in `state`."""
    return "assistant" if state == ASKED else "user"


def _next_expected_state(state: int) -> int:
    return TRANSITIONS[state, expected_role(state)[0]]


def find_shortest_paths(steps: Sequence[Step], entry: int) -> dict[int, Move]:
    """Return the minimum-weight path from `entry` to each state reachable through `steps`."""
    width = _DIGITS_PER_STEP * len(steps)
    cost_shift = _DIGIT_BITS * width
    weights = {entry: 0}
    for step in steps:
        next_weights = {}
        for state, weight in weights.items():
            padding = (
                ((weight & -weight).bit_length() - 1) // _DIGIT_BITS
                if weight
                else width
            )
            for target, cost, digits in step[state]:
                edit_bits = int(digits or "0", 8) << _DIGIT_BITS * (
                    padding - len(digits)
                )
                total = weight + (cost << cost_shift) + edit_bits
                next_weights[target] = min(total, next_weights.get(target, total))
        weights = next_weights
    return {
        state: Move(
            state,
            weight >> cost_shift,
            f"{weight & (1 << cost_shift) - 1:o}".rstrip("0"),
        )
        for state, weight in weights.items()
    }


def _prepend_insertions(edits: Step, costs: EditCosts) -> Step:
    """Allow up to two inserted turns before each edit. A third would only revisit a state."""
    insertions = {
        state: [
            Move(target, count * costs.insert, count * _INSERT)
            for count, target in enumerate(
                (
                    state,
                    _next_expected_state(state),
                    _next_expected_state(_next_expected_state(state)),
                )
            )
        ]
        for state in OPEN_STATES
    }
    return {
        state: list(find_shortest_paths([insertions, edits], state).values())
        for state in OPEN_STATES
    }


@lru_cache(1024)
def _build_row_step(kind: RowKind, costs: EditCosts) -> Step:
    role_initial, fault = kind
    edits = {state: [Move(state, costs.delete, _DELETE)] for state in OPEN_STATES}
    if fault in (None, "truncated"):
        penalty = costs.truncated if fault else 0
        for state, moves in edits.items():
            moves.append(
                Move(_next_expected_state(state), costs.rerole + penalty, _REROLE)
            )
            if (state, role_initial) in TRANSITIONS:
                moves.append(Move(TRANSITIONS[state, role_initial], penalty, _KEEP))
    return _prepend_insertions(edits, costs)


@lru_cache(16)
def closing_step(costs: EditCosts) -> Step:
    """Return the moves from each state to END. States other than START and ANSWERED need insertions first."""
    final_moves = {
        state: [Move(END, 0, "")] if state in (START, ANSWERED) else []
        for state in OPEN_STATES
    }
    return _prepend_insertions(final_moves, costs)


def find_best_edit_paths(
    kinds: Sequence[RowKind], entry: int, costs: EditCosts
) -> dict[int, Move]:
    """Return the minimum-cost edit path through consecutive rows for each reachable end state."""
    return find_shortest_paths([_build_row_step(kind, costs) for kind in kinds], entry)


@lru_cache(1024)
def best_edits(
    kinds: tuple[RowKind, ...], entry: int, target: int, costs: EditCosts
) -> Move:
    """Return the minimum-cost edit path from `entry` to `target`.

    Results are cached because short conversations have few distinct sequences of row kinds.
    """
    steps = [_build_row_step(kind, costs) for kind in kinds]
    return find_shortest_paths(
        [*steps, closing_step(costs)] if target == END else steps, entry
    )[target]


def compress_paths(paths: Iterable[Move]) -> list[Move]:
    """Replace each path's digits with its single-digit lexicographic rank.

    The paths must share an entry state and cover the same rows. Each ends with the last row's edit, so
    none is a prefix of another and appending further edits cannot change their order.
    """
    sorted_paths = sorted(paths, key=lambda path: path.digits)
    return [
        path._replace(digits=str(rank)) for rank, path in enumerate(sorted_paths, 1)
    ]
