"""Reference implementation of conversation repair using uniform-cost search over edit sequences."""

import hashlib
import heapq
import re
from itertools import pairwise

from trendlake.llm.edit_paths import EditCosts

_SOUND = re.compile("(s?(ua)+)?")
_COULD_BECOME_SOUND = re.compile("s?(ua)*u?")


def _detect_fault(rows: list[tuple], index: int) -> str | None:
    non_space_chars = re.findall(r"[^ \t-\r]", rows[index][2])
    if not non_space_chars:
        return "blank"
    if rows[index][1:] in [row[1:] for row in rows[:index]]:
        return "duplicate"
    return None if non_space_chars[-1] in ".!?" else "truncated"


def _find_min_cost_repair(
    rows: list[tuple], faults: list[str | None], costs: EditCosts
) -> tuple[int, str, tuple]:
    heap = [(0, "", 0, ())]
    while True:
        cost, audit, index, turns = heapq.heappop(heap)
        role_initials = "".join(role[:1] or "?" for role, _ in turns)
        if not _COULD_BECOME_SOUND.fullmatch(role_initials):
            continue
        if index == len(rows) and _SOUND.fullmatch(role_initials):
            return cost, audit, turns
        edits = [(costs.insert, "I", [(role, "")]) for role in ("user", "assistant")]
        if index < len(rows):
            _, original_role, text = rows[index]
            edits.append((costs.delete, "D", []))
            if faults[index] in (None, "truncated"):
                penalty = costs.truncated if faults[index] else 0
                edits.append((penalty, "K", [(original_role, text)]))
                edits += [
                    (costs.rerole + penalty, "R", [(role, text)])
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit_code, new_turns in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + edit_code,
                    index + (edit_code != "I"),
                    (*turns, *new_turns),
                ),
            )


def reference_report(
    conv_id: object, rows: list[tuple], costs: EditCosts = EditCosts()
) -> dict:
    """Compute the expected repair report for one conversation of (turn, role, text) rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    faults = [_detect_fault(rows, index) for index in range(len(rows))]
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    cost, audit, turns = _find_min_cost_repair(rows, faults, costs)
    return {
        "conv_id": conv_id,
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(
            a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
        ),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256(
            "\n".join(map(":".join, turns)).encode()
        ).hexdigest(),
    }
