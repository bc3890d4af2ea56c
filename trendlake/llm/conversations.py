"""Repair the turn structure of chat conversations with minimum-cost edits.

A valid conversation has an optional system prompt followed by alternating user and assistant turns,
ending with the assistant. `edit_paths` computes the edits; this module partitions and sorts the rows.

A short conversation is shuffled once and repaired in one pass. A long one is split into segments. Each
segment is searched from every possible entry state, a second search over those summaries resolves the
boundary states, and each segment is then repaired independently. Both approaches give the same result.
"""

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import attrgetter, itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.columns import column
from trendlake.llm import edit_paths
from trendlake.llm.batches import get_ddl_type, map_rows, sanitize_text
from trendlake.llm.edit_paths import (
    END,
    TRANSITIONS,
    OPEN_STATES,
    START,
    EditCosts,
    Move,
    RowKind,
)
from trendlake.operators.segments import SEGMENT, split_large_groups
from trendlake.session import broadcast_if_small, materialize

FAULTS = ("blank", "duplicate", "truncated")

_WHITESPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}

_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_FINDINGS_SCHEMA = (
    ", ".join(f"{name} long" for name in _COUNT_COLUMNS) + ", audit string"
)
_SEGMENT_KEYS = ["conv_id", SEGMENT]
_SORT_COLUMNS = ["turn", "role", "text"]


class _TurnRow(NamedTuple):
    """A conversation turn. `entry` and `target` are the start and end states of its segment."""

    conv_id: object
    segment: int
    turn: int | None
    role: str
    text: str
    in_earlier_segment: bool
    entry: int
    target: int


def _partition_by_segment(df: DataFrame) -> DataFrame:
    return (
        df.repartition(*_SEGMENT_KEYS)
        .sortWithinPartitions(*_SEGMENT_KEYS, *_SORT_COLUMNS)
        .select(*_TurnRow._fields)
    )


def _iter_segments(rows: Iterator[tuple]) -> Iterator[list[_TurnRow]]:
    return (
        list(group)
        for _, group in groupby(map(_TurnRow._make, rows), attrgetter(*_SEGMENT_KEYS))
    )


def _classify_rows(rows: Sequence[_TurnRow]) -> tuple[RowKind, ...]:
    kinds, seen = [], set()
    for row in rows:
        trimmed = row.text.rstrip(_WHITESPACE)
        if not trimmed:
            fault = "blank"
        elif row.in_earlier_segment or (row.role, row.text) in seen:
            fault = "duplicate"
        else:
            fault = None if trimmed.endswith(_SENTENCE_ENDS) else "truncated"
        seen.add((row.role, row.text))
        kinds.append((row.role[:1], fault))
    return tuple(kinds)


def _count_sequence_violations(
    turn_roles: Sequence[tuple[int | None, str]],
) -> dict[str, int]:
    """Count missing turn numbers and invalid role transitions between consecutive (turn, role) pairs."""
    gaps = illegal = 0
    for (turn, role), (next_turn, next_role) in pairwise(turn_roles):
        gaps += 0 if turn is None else max(next_turn - turn - 1, 0)
        illegal += (role[:1], next_role[:1]) not in _VALID_ROLE_TRANSITIONS
    return {"gaps": gaps, "illegal": illegal}


def _apply_edits(rows: Sequence[_TurnRow], audit: str) -> Iterator[tuple]:
    state, row_iter = rows[0].entry, iter(rows)
    for edit in audit:
        row = None if edit == "I" else next(row_iter)
        if edit != "D":
            role = row.role if edit == "K" else edit_paths.expected_role(state)
            state = TRANSITIONS[state, role[0]]
            yield (row.turn, role, row.text, edit) if row else (None, role, "", edit)


def _repair_segments(df: DataFrame, costs: EditCosts) -> DataFrame:
    def repair(sorted_rows: Iterator[tuple]) -> Iterator[dict]:
        for rows in _iter_segments(sorted_rows):
            first_row, kinds, turn_roles = (
                rows[0],
                _classify_rows(rows),
                [(row.turn, row.role) for row in rows],
            )
            path = edit_paths.best_edits(
                kinds, first_row.entry, first_row.target, costs
            )
            faults = [fault for _, fault in kinds]
            yield {
                "conv_id": first_row.conv_id,
                SEGMENT: first_row.segment,
                **{fault: faults.count(fault) for fault in FAULTS},
                **_count_sequence_violations(turn_roles),
                "cost": path.cost,
                "audit": path.audit,
                "turns": list(_apply_edits(rows, path.audit)),
                "edges": [turn_roles[0], turn_roles[-1]],
            }

    schema = f"""conv_id {get_ddl_type(df, "conv_id")}, {SEGMENT} long, {_FINDINGS_SCHEMA},
        turns array<struct<turn long, role string, text string, edit string>>,
        edges array<struct<turn long, role string>>"""
    return map_rows(_partition_by_segment(df), repair, schema)


def _flag_cross_segment_duplicates(df: DataFrame) -> DataFrame:
    """Flag rows whose role and text already appear in an earlier segment of the same conversation."""
    df = df.withColumn(
        "content", F.sha2(F.to_json(F.struct("conv_id", "role", "text")), 256)
    )
    spans_df = df.groupBy("content").agg(
        F.min(SEGMENT).alias("first"), F.max(SEGMENT).alias("last")
    )
    duplicates_df = broadcast_if_small(
        materialize(spans_df.filter(F.col("first") < F.col("last")))
    )
    is_duplicate = F.coalesce(F.col(SEGMENT) > F.col("first"), F.lit(False))
    return df.join(duplicates_df, "content", "left").withColumn(
        "in_earlier_segment", is_duplicate
    )


def _with_boundary_states(df: DataFrame, costs: EditCosts) -> DataFrame:
    """Set each segment's `entry` and `target` states from its conversation's minimum-cost edit path."""

    def summarize_segments(sorted_rows: Iterator[tuple]) -> Iterator[dict]:
        for rows in _iter_segments(sorted_rows):
            kinds, moves = _classify_rows(rows), []
            for entry in OPEN_STATES:
                paths = edit_paths.find_best_edit_paths(kinds, entry, costs).values()
                moves += [(entry, *move) for move in edit_paths.compress_paths(paths)]
            yield {"conv_id": rows[0].conv_id, SEGMENT: rows[0].segment, "moves": moves}

    def resolve_states(summaries: Iterator[tuple]) -> Iterator[dict]:
        for conv_id, group in groupby(summaries, itemgetter(0)):
            steps = defaultdict(lambda: defaultdict(list))
            for _, segment, entry, *move in group:
                steps[segment][entry].append(Move(*move))
            best_path = edit_paths.find_shortest_paths(
                [*steps.values(), edit_paths.closing_step(costs)], START
            )[END]
            states = [START]
            for step, digit in zip(steps.values(), best_path.digits):
                states.append(
                    next(
                        move.target for move in step[states[-1]] if move.digits == digit
                    )
                )
            for segment, (entry, target) in zip(steps, pairwise([*states[:-1], END])):
                yield {"place": (conv_id, segment), "entry": entry, "target": target}

    key_ddl = f"conv_id {get_ddl_type(df, 'conv_id')}, {SEGMENT} long"
    moves_ddl = "moves array<struct<entry int, target int, cost long, digits string>>"
    summaries_df = map_rows(
        _partition_by_segment(df), summarize_segments, f"{key_ddl}, {moves_ddl}"
    ).repartition("conv_id")
    sorted_df = summaries_df.sortWithinPartitions(*_SEGMENT_KEYS).select(
        *_SEGMENT_KEYS, F.inline("moves")
    )
    states_df = materialize(
        map_rows(
            sorted_df, resolve_states, f"place struct<{key_ddl}>, entry int, target int"
        )
    )
    keyed_df = df.drop("entry", "target").withColumn("place", F.struct(*_SEGMENT_KEYS))
    return keyed_df.join(broadcast_if_small(states_df), "place")


def repair_conversations(
    df: DataFrame,
    costs: EditCosts = EditCosts(),
    *,
    segment_rows: int = 1024,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Repair conversations, returning one row per conversation or segment.

    A conversation with more than `segment_rows` rows yields one row per `segment`; any other yields a
    single row with `is_whole` set.

    `turns` holds the repaired turns and `audit` the edit script, one letter per edit: K (keep), R (change
    the role to user or assistant), D (delete) or I (insert an empty turn). Cost ties go to the
    lexicographically smallest audit. Roles are matched case-sensitively on their first character.

    Only the first fault that applies to a row is counted: `blank` if it has only ASCII whitespace,
    `duplicate` if its role and text appeared earlier, or `truncated` if it does not end in . ! or ?.
    Blank and duplicate rows are always deleted. `gaps` counts missing turn numbers and `illegal` counts
    invalid role transitions. `edges` holds the turn and role of the first and last input rows, so both
    can also be counted across segment boundaries.

    Rows are ordered by turn (nulls first), then role, then text, and a repeated row is a duplicate. A
    null role or text is treated as empty, and rows with a null ID form one conversation. Texts are never
    shortened. Other columns are ignored, and empty input produces empty output.
    """
    turns_df = df.select(
        column(id_column).alias("conv_id"),
        column(turn_column).cast("long").alias("turn"),
        sanitize_text(role_column).alias("role"),
        sanitize_text(text_column).alias("text"),
    )
    segment_defaults = {
        "in_earlier_segment": F.lit(False),
        "entry": F.lit(START),
        "target": F.lit(END),
    }
    short_df, long_df = split_large_groups(
        turns_df, "conv_id", _SORT_COLUMNS, segment_rows
    )
    repaired_df = _repair_segments(
        short_df.withColumns(segment_defaults), costs
    ).withColumn("is_whole", F.lit(True))
    if long_df is None:
        return repaired_df
    resolved_df = _with_boundary_states(
        _flag_cross_segment_duplicates(long_df.withColumns(segment_defaults)), costs
    )
    return repaired_df.unionByName(
        _repair_segments(resolved_df, costs).withColumn("is_whole", F.lit(False))
    )


def format_transcript(turns: Column) -> Column:
    """Format turns as newline-separated `role:text` lines."""
    return F.array_join(
        F.transform(turns, lambda turn: F.concat_ws(":", turn["role"], turn["text"])),
        "\n",
    )


def build_repair_reports(repaired_df: DataFrame) -> DataFrame:
    """Return each conversation's fault counts, `cost`, `audit` and the SHA-256 of its repaired transcript.

    The hash must be computed sequentially, so all segments of a long conversation stream through one task.
    """

    def merge_segments(segments: Iterator[tuple]) -> Iterator[dict]:
        for conv_id, group in groupby(segments, itemgetter(0)):
            totals, audits, hasher, separator, previous_edges = (
                Counter(),
                [],
                hashlib.sha256(),
                "",
                [],
            )
            for _, audit, text, (first, last), *counts in group:
                totals.update(dict(zip(_COUNT_COLUMNS, counts)))
                totals.update(
                    _count_sequence_violations(
                        [tuple(edge.values()) for edge in (*previous_edges, first)]
                    )
                )
                audits.append(audit)
                previous_edges = [last]
                if text:
                    hasher.update((separator + text).encode())
                    separator = "\n"
            yield dict(
                totals,
                conv_id=conv_id,
                audit="".join(audits),
                repaired_sha256=hasher.hexdigest(),
            )

    transcript = format_transcript(F.col("turns"))
    unsplit_df = repaired_df.filter("is_whole").select(
        "conv_id",
        *_COUNT_COLUMNS,
        "audit",
        F.sha2(transcript, 256).alias("repaired_sha256"),
    )
    sorted_df = (
        repaired_df.filter(~F.col("is_whole"))
        .repartition("conv_id")
        .sortWithinPartitions(*_SEGMENT_KEYS)
    )
    segments_df = sorted_df.select(
        "conv_id", "audit", transcript.alias("text"), "edges", *_COUNT_COLUMNS
    )
    return unsplit_df.unionByName(
        map_rows(segments_df, merge_segments, unsplit_df.schema.toNullable().toDDL())
    )
