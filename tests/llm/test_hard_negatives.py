"""Tests for hard-negative mining against a brute-force dot product reference."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from trendlake.llm.bit_planes import (
    SubsetSumTables,
    pack_planes,
    stack_planes,
    unpack_planes,
)
from trendlake.llm.hard_negatives import MiningConfig, mine_hard_negatives

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label string"
TRIPLET_COLUMNS = (
    "anchor_id",
    "positive_id",
    "rank",
    "negative_id",
    "positive_score",
    "negative_score",
)


def reference_triplets(
    rows: list[tuple], every: int, config: MiningConfig
) -> list[dict]:
    quantized_rows = [
        (vec_id, [math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    triplets = []
    for anchor_index, (anchor_id, anchor, anchor_label) in enumerate(quantized_rows):
        if anchor_id % every:
            continue
        ranked = sorted(
            (-sum(a * b for a, b in zip(anchor, vector)), vec_id, label)
            for candidate_index, (vec_id, vector, label) in enumerate(quantized_rows)
            if candidate_index != anchor_index
        )
        positives = [
            (vec_id, -score) for score, vec_id, label in ranked if label == anchor_label
        ]
        for positive_id, positive_score in positives[: config.n_positives]:
            low, high = (
                config.min_percent * positive_score,
                config.max_percent * positive_score,
            )
            negatives = [
                (vec_id, -score)
                for score, vec_id, label in ranked
                if label != anchor_label
                and low <= -100 * score <= high
                and positive_score < 1 << 63
            ]
            for rank, (negative_id, score) in enumerate(
                negatives[: config.n_negatives], 1
            ):
                triplets.append(
                    (anchor_id, positive_id, rank, negative_id, positive_score, score)
                )
    return [dict(zip(TRIPLET_COLUMNS, triplet)) for triplet in triplets]


def assert_triplets_match_reference(
    spark, rows: list[tuple], every: int, config: MiningConfig = MiningConfig()
) -> None:
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA).repartition(3)
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(("id", "row", "planes", "score", "is_anchor"), F.lit("x"))
    )
    expected = reference_triplets(rows, every, config)
    assert expected
    assert_same_rows(
        collect_rows(
            mine_hard_negatives(vectors_df, F.col("vec_id") % every == 0, config)
        ),
        expected,
    )


def to_stacked_planes(vectors: np.ndarray) -> np.ndarray:
    packed = [pack_planes(vector[None]) for vector in vectors]
    n_groups = np.array([planes.shape[2] for planes in packed])
    return stack_planes(pa.array([planes.tobytes() for planes in packed]), n_groups)


@pytest.mark.parametrize("bound", [1, 2, 256, 5_000, 1 << 27])
@pytest.mark.parametrize("dimension", [1, 8, 61])
def test_lookup_tables_compute_exact_dot_products(bound, dimension):
    rng = np.random.default_rng(bound)
    anchors, candidates = (rng.integers(-bound, bound, (n, dimension)) for n in (9, 40))
    candidates[:3], anchors[0] = [[0], [-bound], [bound]], -bound
    scores = SubsetSumTables(unpack_planes(to_stacked_planes(anchors))).scores(
        to_stacked_planes(candidates)
    )
    assert (scores == candidates @ anchors.T).all()


@pytest.mark.parametrize(
    "bits", [(9, 50), (31, 31), (32, 33), (62, 9), (63, 64), (1_000, 200)]
)
def test_lookup_tables_stay_exact_beyond_64_bits(bits):
    rng = random.Random(0)
    anchors, candidates = (
        np.array(
            [
                [-(1 << n)] * 11,
                *([rng.randrange(-(1 << n), 1 << n) for _ in range(11)],) * 2,
            ],
            object,
        )
        for n in bits
    )
    scores = SubsetSumTables(unpack_planes(to_stacked_planes(anchors))).scores(
        to_stacked_planes(candidates)
    )
    assert scores.tolist() == (candidates @ anchors.T).tolist()


def test_large_magnitude_vectors_are_used_as_anchors_positives_and_negatives(spark):
    rng = random.Random(4)
    magnitudes = rng.choices([1, 1e5, 1e7, 1e12, 3e38], [20, 3, 3, 3, 1], k=200)
    rows = [
        (n, [magnitude * rng.gauss(0, 1) for _ in range(5)], "ab"[n % 2])
        for n, magnitude in enumerate(magnitudes)
    ]
    assert_triplets_match_reference(spark, rows, 3)


@pytest.mark.parametrize(
    "mining",
    [
        MiningConfig(),
        MiningConfig(block_bytes=20_000, shard_rows=70),
        MiningConfig(
            n_positives=2, n_negatives=9, min_percent=33, max_percent=95, scale=3
        ),
    ],
)
def test_triplets_match_brute_force_reference(spark, mining):
    rng = random.Random(1)
    rows = [
        (n, [rng.gauss(0, 0.4) for _ in range(19)], rng.choice("aaaabcd"))
        for n in range(600)
    ]
    assert_triplets_match_reference(spark, rows, 10, mining)


def test_ties_among_many_duplicates_are_broken_by_smallest_id(spark):
    rng = random.Random(2)
    vectors = [[0.5, -0.25, 1.0]] * 3 + [
        [rng.random() for _ in range(3)] for _ in range(4)
    ]
    rows = [
        (n, rng.choice(vectors), rng.choice("ab"))
        for n in rng.sample(range(20_000), 20_000)
    ]
    assert_triplets_match_reference(spark, rows, 2_000)


def test_edge_case_rows_match_reference(spark):
    rng = random.Random(3)
    edge_cases = [
        None,
        [],
        [0.0],
        [None, 1.0],
        [math.nan],
        [-math.inf],
        [1e300],
        [1e12],
        [-1.0] * 9,
        [3e5, 1.0],
    ]
    regular_vectors = [
        [rng.uniform(-0.2, 1) for _ in range(rng.choice([2, 8, 9, 300]))]
        for _ in range(30)
    ]
    rows = [
        (
            rng.choice([n] * 9 + [None, 6]),
            rng.choice(edge_cases + regular_vectors),
            rng.choice(["a", "b", "", None]),
        )
        for n in range(-20, 200)
    ]
    assert_triplets_match_reference(
        spark, [*rows, *rows[:30], (300, [1.0], "alone")], 3
    )


def test_empty_input_or_no_anchors_returns_no_triplets(spark):
    vectors_df = spark.createDataFrame(
        [(1, [1.0], "a"), (2, [1.0], "a"), (3, [1.0], "b")], VECTORS_SCHEMA
    )
    assert collect_rows(mine_hard_negatives(vectors_df.limit(0), F.lit(True))) == []
    assert (
        collect_rows(mine_hard_negatives(vectors_df, F.lit(None).cast("boolean"))) == []
    )
