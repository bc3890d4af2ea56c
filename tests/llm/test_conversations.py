"""Tests for conversation repair. All chat turns are synthetic."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.dialogues import reference_report
from trendlake.llm.conversations import repair_conversations, build_repair_reports
from trendlake.llm.edit_paths import EditCosts

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

ROLES = (
    ["user"] * 4
    + ["assistant"] * 4
    + ["system", "system", "agent", "User", "tool", "", None]
)
TEXTS = [
    "Hi.",
    "Why?",
    "So!\n",
    "é.\t ",
    "a.",
    "b.",
    "c.",
    "d?",
    "cut off",
    "odd.\xa0",
    "",
    " \r\n",
    None,
]


def make_random_conversations(
    n_conversations: int, max_turns: int, seed: int
) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            conv_id or None,
            rng.choice([turn] * 8 + [None, 0, 3 * turn]),
            rng.choice(ROLES),
            rng.choice(TEXTS),
        )
        for conv_id in range(n_conversations)
        for turn in range(rng.randint(1, max_turns))
    ]


@pytest.mark.parametrize(
    "costs, segment_rows",
    [
        (EditCosts(), 1024),
        (EditCosts(), 3),
        (EditCosts(rerole=2, delete=2, insert=1, truncated=1), 1024),
        (EditCosts(rerole=3, delete=3, insert=1, truncated=0), 2),
    ],
)
def test_repairs_match_exhaustive_search(spark, costs, segment_rows):
    rows = make_random_conversations(400, 7, seed=segment_rows)
    expected = [
        reference_report(conv_id, [row[1:] for row in conv_rows], costs)
        for conv_id, conv_rows in groupby(rows, lambda row: row[0])
    ]
    assert costs == EditCosts() or any("I" in report["audit"] for report in expected)
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).repartition(5)
    reports_df = build_repair_reports(
        repair_conversations(turns_df, costs, segment_rows=segment_rows)
    )
    assert_same_rows(collect_rows(reports_df), expected)


def test_repaired_turns_record_applied_edit(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Two and two?"),
        (1, 1, "user", "Two and two?"),
        (1, 2, "user", "Four."),
        (1, 5, "user", "And thr"),
    ]
    (repaired,) = collect_rows(
        repair_conversations(spark.createDataFrame(rows, TURNS_SCHEMA))
    )
    assert (
        repaired["audit"],
        repaired["cost"],
        repaired["gaps"],
        repaired["illegal"],
    ) == ("KKDRD", 5, 2, 3)
    assert [tuple(turn.values()) for turn in repaired["turns"]] == [
        (0, "system", "Be brief.", "K"),
        (1, "user", "Two and two?", "K"),
        (2, "assistant", "Four.", "R"),
    ]


def test_large_conversation_is_repaired_in_bounded_segments_with_same_result(spark):
    rng = random.Random(3)
    rows = [
        (7, turn // 2, rng.choice(ROLES), f"{rng.randrange(4_000)}.")
        for turn in range(4_000)
    ]
    rows += [(7, None, "user", "The same again.")] * 1_500
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).repartition(6)
    segmented_df = repair_conversations(turns_df, segment_rows=100)
    assert segmented_df.agg(F.max(F.length("audit"))).first()[0] == 100
    unsegmented_df = repair_conversations(turns_df, segment_rows=len(rows))
    assert collect_rows(build_repair_reports(segmented_df)) == collect_rows(
        build_repair_reports(unsegmented_df)
    )


def test_small_conversations_are_shuffled_once(spark):
    turns_df = spark.createDataFrame(
        make_random_conversations(5, 4, seed=1), TURNS_SCHEMA
    )
    reports_df = build_repair_reports(repair_conversations(turns_df))
    assert (
        reports_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == 1
    )


def test_handles_long_texts_custom_column_names_collisions_and_empty_input(spark):
    rows = [(0, "user", "word " * 1_000_000 + "?"), (1, "assistant", "Yes.")]
    schema = "`chat.id` string, n int, who string, said string"
    turns_df = spark.createDataFrame([("a", *row) for row in rows], schema)
    turns_df = turns_df.withColumns(
        dict.fromkeys(("conv_id", "segment", "entry", "text", "count"), F.lit("x"))
    )
    column_names = {
        "id_column": "chat.id",
        "turn_column": "n",
        "role_column": "who",
        "text_column": "said",
    }
    for segment_rows in (1, 10):
        repaired_df = repair_conversations(
            turns_df, segment_rows=segment_rows, **column_names
        )
        assert collect_rows(build_repair_reports(repaired_df)) == [
            reference_report("a", rows)
        ]
    assert (
        collect_rows(
            build_repair_reports(
                repair_conversations(turns_df.limit(0), **column_names)
            )
        )
        == []
    )


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError, match="may not be free"):
        EditCosts(insert=0)
