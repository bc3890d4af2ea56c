"""Tests for near-duplicate document and vector detection against brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    reference_components,
    min_non_null_id,
    make_edge_case_rows,
    prose,
    tokenize_words,
)
from trendlake.llm import embeddings, tiles
from trendlake.llm.embeddings import plan_lsh_tables, find_similar_vectors
from trendlake.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
    shingle_sets,
    compute_signatures,
)
from trendlake.llm.tiles import (
    MIN_WEIGHT,
    label_components,
    assign_tiles,
    spanning_links,
)
from trendlake.session import session_setting

VECTORS_SCHEMA = (
    "vec_id long, embedding array<float>, label int, node string, content string"
)


def brute_force_deduplicate(rows, config):
    shingle_size = config.shingle_words
    tokenized_texts = [tokenize_words(text) for _, text in rows]
    doc_shingles = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized_texts
    ]
    pairs = combinations(enumerate(doc_shingles), 2)
    edges = (
        (a, b)
        for (a, x), (b, y) in pairs
        if x and 100 * len(x & y) >= config.min_percent * len(x | y)
    )
    component_ids = [
        min_non_null_id(rows[index][0] for index in component)
        for component in reference_components(len(rows), edges)
    ]
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": component_id,
            "kept": doc_id == component_id,
        }
        for (doc_id, _), shingles, component_id in zip(
            rows, doc_shingles, component_ids
        )
    ]


def make_near_duplicate_docs():
    """Build a revision chain, variants on both sides of the threshold, exact duplicates and texts sharing a passage."""
    rng = random.Random(3)

    def replace_random_words(text, n_edits):
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = f"w{rng.random()}"
        return " ".join(words)

    revisions = [prose(rng, 120)]
    original = prose(rng, 150)
    passage = prose(rng, 90)
    for _ in range(25):
        revisions.append(replace_random_words(revisions[-1], 2))
    texts = (
        revisions
        + [replace_random_words(original, rng.randint(1, 7)) for _ in range(70)]
        + [original.upper()] * 30
    )
    texts += [f"{passage} {prose(rng, rng.randint(5, 30))}" for _ in range(50)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "search", [MinHashConfig(), MinHashConfig(3, 85, block_bytes=12 * MIN_WEIGHT)]
)
def test_components_match_brute_force_regardless_of_tiling(spark, documents, search):
    rows = make_near_duplicate_docs()
    expected = brute_force_deduplicate(rows, search)
    assert 10 < sum(row["kept"] for row in expected) < 120
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "17"):
        assert_same_rows(
            collect_rows(find_near_duplicates(documents(rows), search)), expected
        )


def test_revision_chain_cost_scales_linearly(documents, monkeypatch):
    def gather_tiles_spy(tiled_df, *payload):
        shuffled_counts[-1] += tiled_df.filter(
            F.octet_length("payload") > config.n_hashes
        ).count()
        return original_gather_tiles(tiled_df, *payload)

    shuffled_counts = []
    original_gather_tiles = tiles.gather_tiles
    config = MinHashConfig(3, 85, block_bytes=40 * MIN_WEIGHT)
    monkeypatch.setattr(tiles, "gather_tiles", gather_tiles_spy)
    for n_texts in (400, 1_600):
        shuffled_counts.append(0)
        revisions = [
            " ".join(map(str, range(4 * index, 4 * index + 100)))
            for index in range(n_texts)
        ]
        assert find_near_duplicates(documents(revisions), config).select(
            "component_id"
        ).distinct().collect() == [(0,)]
    assert shuffled_counts[1] < 5 * shuffled_counts[0] < 5 * 400 * 8


def test_similarity_threshold_is_inclusive(documents):
    texts = [
        " ".join(f"{letter}{i}" for i in range(n))
        for letter, n in (("a", 100), ("a", 85), ("b", 100), ("b", 84))
    ]
    actual = collect_rows(
        find_near_duplicates(documents(texts), MinHashConfig(1, 85)).orderBy("doc_id")
    )
    assert [row["component_id"] for row in actual] == [0, 0, 2, 3]


def test_signature_agreement_approximates_jaccard_similarity():
    texts = pa.array(
        [" ".join(map(str, range(start, start + 900))) for start in (0, 100)]
    )
    a, b = compute_signatures(shingle_sets(texts, 1), MinHashConfig(bands=400))
    assert (a == b).mean() == pytest.approx(0.8, abs=0.03)


def test_returns_one_row_per_edge_case_document(odd_documents):
    assert_same_rows(
        collect_rows(find_near_duplicates(odd_documents)),
        brute_force_deduplicate(make_edge_case_rows(), MinHashConfig()),
    )


def test_keeps_one_row_per_component_and_preserves_columns(odd_documents):
    deduplicated_df = drop_near_duplicates(odd_documents)
    rows = make_edge_case_rows()
    assert deduplicated_df.columns == odd_documents.columns
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter([*rows[:-4], rows[-3], rows[-1]])


def test_empty_tables_have_no_duplicates(spark, documents):
    assert (
        collect_rows(find_near_duplicates(documents([])))
        == collect_rows(drop_near_duplicates(documents([])))
        == []
    )
    assert (
        collect_rows(
            find_similar_vectors(spark.createDataFrame([], VECTORS_SCHEMA), 0.9)
        )
        == []
    )


def test_large_group_is_split_without_pairing_resolved_members(spark):
    members_df = spark.range(20_000).select(
        F.lit(0).cast("long").alias("group"),
        F.col("id").alias("node"),
        F.lit(1).alias("weight"),
    )
    tile_sizes_df = (
        assign_tiles(members_df, 100, F.col("node") >= 50)
        .groupBy("low", "high")
        .count()
    )
    n_rows, max_tile_size = tile_sizes_df.agg(F.sum("count"), F.max("count")).first()
    assert n_rows < 2 * 20_000 and max_tile_size < 250


def test_star_shaped_component_avoids_all_pairs_comparison(spark):
    n_comparisons = spark.sparkContext.accumulator(0)

    def either_is_original(left, right):
        n_comparisons.add(len(left) * len(right))
        return np.logical_or.outer(
            *([payload == b"777" for payload in side] for side in (left, right))
        )

    members_df = spark.range(3_000).selectExpr(
        "0L AS group", "id AS node", "1 AS weight", "binary(string(id)) AS payload"
    )
    components_df = label_components(
        spanning_links(members_df, either_is_original, block_bytes=20)
    )
    assert components_df.groupBy("component").count().collect() == [(0, 3_000)]
    assert n_comparisons.value < 3_000 * 30


def test_replication_is_bounded_for_members_exceeding_block_size(spark):
    members_df = spark.range(2).selectExpr(
        "0L AS group", "id AS node", "1000000 AS weight"
    )
    assert assign_tiles(members_df, 100).count() == 4


def make_vector_rows():
    """Build clusters with cosine similarities on both sides of the threshold, exact duplicates and invalid vectors."""
    rng = np.random.default_rng(4)
    centroids = rng.standard_normal((4, 16))
    vectors = [
        (centroids[index % 4] + rng.uniform(0.05, 0.45) * rng.standard_normal(16))
        .astype(np.float32)
        .tolist()
        for index in range(240)
    ]
    rows = [
        (index, vector, index % 3 // 2)
        for index, vector in enumerate(vectors + vectors[:1] * 12)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows += [
        (300 + index, vector, 0) for index, vector in enumerate(invalid_vectors * 2)
    ]
    return rows + [
        (400, vectors[0], None),
        (401, vectors[0], None),
        rows[5],
        (None, vectors[1], 0),
        (402, [3e38, 3e38], 0),
        (403, [1e-40, 1e-40], 0),
    ]


@pytest.mark.parametrize(
    "block_bytes", [1 << 21, 20 << 10, 2 << 10], ids=["whole", "blocks", "coarse"]
)
def test_similar_vectors_match_brute_force(spark, block_bytes):
    rows = make_vector_rows()

    def is_similar(x, y):
        if (
            x[2] is None
            or x[2] != y[2]
            or not x[1]
            or not y[1]
            or len(x[1]) != len(y[1])
        ):
            return False
        a = np.array(x[1], float)
        b = np.array(y[1], float)
        with np.errstate(all="ignore"):
            return a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93

    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(rows), 2)
        if is_similar(x, y)
    ]
    degrees = Counter(index for edge in edges for index in edge)
    component_ids = [
        min_non_null_id(rows[index][0] for index in component)
        for component in reference_components(len(rows), edges)
    ]
    expected = [
        {
            "vec_id": row[0],
            "n_links": degrees[index],
            "component_id": component_id,
            "kept": row[0] == component_id,
        }
        for index, (row, component_id) in enumerate(zip(rows, component_ids))
    ]
    vectors_df = spark.createDataFrame(
        [(*row, "x", "y") for row in rows], VECTORS_SCHEMA
    )
    assert_same_rows(
        collect_rows(find_similar_vectors(vectors_df, 0.93, block_bytes=block_bytes)),
        expected,
    )


@pytest.mark.parametrize(
    ("spread", "n_copies"), [(9.0, 1), (0.001, 3)], ids=["scattered", "crowded"]
)
def test_vectors_are_shuffled_once_unless_densely_clustered(
    spark, monkeypatch, spread, n_copies
):
    def gather_tiles_spy(tiled_df, *payload):
        shuffled_counts.append(tiled_df.count())
        return tiles.gather_tiles(tiled_df, *payload)

    shuffled_counts = []
    vectors = 1 + spread * np.random.default_rng(1).standard_normal((900, 32))
    monkeypatch.setattr(embeddings, "gather_tiles", gather_tiles_spy)
    monkeypatch.setattr(embeddings, "_CROWD_SIZE", 320)
    vectors_df = spark.createDataFrame(
        [(n, row, 0, "", "") for n, row in enumerate(vectors.tolist())], VECTORS_SCHEMA
    )
    n_links = (
        find_similar_vectors(vectors_df, 0.93).select("n_links").distinct().collect()
    )
    assert (shuffled_counts, n_links) == (
        [900 * n_copies],
        [(899 if n_copies > 1 else 0,)],
    )


@pytest.mark.parametrize("n_vectors", [0, 10**4, 10**9])
def test_lsh_false_negative_rate_is_bounded_at_any_scale(n_vectors):
    bits, n_tables = plan_lsh_tables(n_vectors, 0.93, 1e-6)
    assert (1 - (1 - math.acos(0.93) / math.pi) ** bits) ** n_tables <= 1e-6
