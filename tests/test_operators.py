"""Test the schema-agnostic operators against brute-force results, including skewed keys and edge cases."""

import json
import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from trendlake.operators.chains import follow_chains
from trendlake.operators.choice import (
    infer_json_kinds,
    infer_text_kinds,
    resolve_json_choices,
    resolve_text_choices,
)
from trendlake.operators.components import connected_components
from trendlake.operators.flatten import (
    Leaf,
    discover_leaves,
    flatten,
    check_name_collisions,
)
from trendlake.operators.kmeans import fit_cluster_column
from trendlake.operators.mapping import apply_mapping
from trendlake.operators.null_fields import count_non_null_values, without_null_fields
from trendlake.operators.pairs import frequent_pairs
from trendlake.operators.ranking import exact_medians, deduplicate_by_max, with_rank
from trendlake.session import create_literal_df


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema and row tuples."""

    def create_df(ddl: str, rows):
        columns = (
            spark.range(0)
            .select(F.lit(None).cast(f"struct<{ddl}>").alias("r"))
            .select("r.*")
            .columns
        )
        return create_literal_df(
            spark, [dict(zip(columns, row)) for row in rows], ddl
        ).repartition(3)

    return create_df


@pytest.fixture
def objects(frame):
    """Return a factory that builds a DataFrame with an index `n` and a variant `object` per JSON value."""

    def create_df(*values):
        json_df = frame("n int, text string", enumerate(map(json.dumps, values)))
        return json_df.select("n", F.parse_json("text").alias("object"))

    return create_df


def collect_sorted(frame):
    return sorted(collect_rows(frame), key=lambda row: row["n"])


def test_apply_mapping_selects_renames_and_casts_columns(frame):
    df = frame(
        "`a.b` string, n bigint, unlisted int", [(" 7 ", 2**40, 1), ("7.5", 1, 1)]
    )
    mapped_df = apply_mapping(
        df,
        [
            ("a.b", "whole", "int"),
            ("a.b", "real", "double"),
            ("n", "small", "int"),
            ("x", "x", "date"),
        ],
    )
    assert mapped_df.dtypes == [
        ("whole", "int"),
        ("real", "double"),
        ("small", "int"),
        ("x", "date"),
    ]
    assert_same_rows(
        collect_rows(mapped_df),
        [
            {"whole": 7, "real": 7.0, "small": None, "x": None},
            {"whole": None, "real": 7.5, "small": 1, "x": None},
        ],
    )
    with pytest.raises(ValueError, match="Two mappings"):
        apply_mapping(df, [("n", "n", "int"), ("a.b", "n", "int")])


def test_mixed_type_text_becomes_struct_and_single_type_text_stays_scalar(frame):
    df = frame(
        "n int, mixed string, whole string, blank string",
        [(0, " 1 ", "1", ""), (1, " n/a", None, None), (2, "TRUE", " ", "\t")],
    )
    resolved_df = resolve_text_choices(
        df, infer_text_kinds(df, ["mixed", "whole", "blank"])
    )
    assert resolved_df.dtypes[1:] == [
        ("mixed", "struct<long:bigint,boolean:boolean,string:string>"),
        ("whole", "bigint"),
        ("blank", "string"),
    ]
    assert [list(row["mixed"].values()) for row in collect_sorted(resolved_df)] == [
        [1, None, None],
        [None, None, " n/a"],
        [None, True, None],
    ]


def test_json_values_are_resolved_by_json_type_without_coercion(objects):
    df = objects(
        {"v": 1, "V": True}, {"v": "1", "odd key": 2}, {"v": [1.5]}, {"v": None}
    )
    resolved_df = resolve_json_choices(df, "object", *infer_json_kinds(df, "object"))
    assert resolved_df.dtypes[1:] == [
        ("V", "boolean"),
        ("odd_key", "bigint"),
        ("v_2", "struct<long:bigint,string:string,array:string>"),
    ]
    assert [list(row["v_2"].values()) for row in collect_sorted(resolved_df)] == [
        [1, None, None],
        [None, "1", None],
        [None, None, "[1.5]"],
        [None, None, None],
    ]


def test_flatten_handles_deep_nesting_and_preserves_arrays(objects):
    nested = {"z": 1}
    for _ in range(10):
        nested = {"d": nested}
    df = objects(
        {"a": {"b": 1}, "t": [1, {"k": "v"}, None], "empty": {}, "never": None},
        {"a": "scalar", "t": "x", 'it\'s "odd"': {"": True}, **nested},
    )
    flattened_df = flatten(df, "object", discover_leaves(df, "object"))
    deepest_column = "d_" * 10 + "z"
    assert collect_sorted(flattened_df) == [
        {
            "n": 0,
            "a": None,
            "a_b": "1",
            deepest_column: None,
            "it_s__odd__": None,
            "t": None,
        }
        | {"t_2": ["1", '{"k":"v"}', None]},
        {
            "n": 1,
            "a": "scalar",
            "a_b": None,
            deepest_column: "1",
            "it_s__odd__": "true",
            "t": "x",
        }
        | {"t_2": None},
    ]


@pytest.mark.parametrize("other", [("a_b",), ("A", "b")])
def test_rejects_flattened_column_name_collisions(other):
    check_name_collisions([Leaf(("a", "b")), Leaf(("a", "b"), is_array=True)])
    with pytest.raises(ValueError, match="both flatten to 'a_b'"):
        check_name_collisions([Leaf(("a", "b")), Leaf(other)])


def test_drops_all_null_fields_at_every_depth_and_preserves_rows(frame):
    df = frame(
        "n int, none int, falsy boolean, s struct<a: int, b: int>, hollow struct<a: int>, "
        "list array<struct<a: int, b: int>>, by map<string, struct<a: int, b: int>>",
        [(0, None, False, {"a": 0}, {}, [{"b": 1}, None], {"k": {"a": 2}}), (1,)],
    ).withColumn("typeless", F.lit(None))
    assert without_null_fields(df).dtypes == df.drop("typeless").dtypes
    assert (
        without_null_fields(df, count_non_null_values(df.limit(0))).columns
        == df.columns[:-1]
    )
    assert collect_sorted(without_null_fields(df, count_non_null_values(df))) == [
        {
            "n": 0,
            "falsy": False,
            "s": {"a": 0},
            "list": [{"b": 1}, None],
            "by": [("k", {"a": 2})],
        },
        {"n": 1, "falsy": None, "s": None, "list": None, "by": None},
    ]


def test_deduplicate_by_max_keeps_entire_max_row_and_sorts_nulls_lowest(frame):
    df = frame(
        "k int, a int, b string",
        [(1, None, "z"), (1, 2, None), (None, 1, "é"), (None, 1, "z")],
    )
    assert_same_rows(
        collect_rows(deduplicate_by_max(df, ["k"], ["a"], F.count("*").alias("n"))),
        [{"k": 1, "a": 2, "b": None, "n": 2}, {"k": None, "a": 1, "b": "é", "n": 2}],
    )


def make_edge_case_numbers(count):
    rng = random.Random(2)
    pools = [
        [0],
        [None],
        [-(2**63), 2**63 - 1],
        range(-50, 50),
        range(10**12, 10**12 + 90),
    ]
    return [rng.choice(rng.choice(pools)) for _ in range(count)]


def test_rank_is_one_plus_count_of_greater_values(frame):
    values = make_edge_case_numbers(500)
    ranked_df = with_rank(frame("v bigint", zip(values)), "v", "place")
    non_null_values = [value for value in values if value is not None]
    assert_same_rows(
        collect_rows(ranked_df),
        [
            {
                "v": v,
                "place": None if v is None else 1 + sum(n > v for n in non_null_values),
            }
            for v in values
        ],
    )


def test_medians_are_exact(frame):
    rows = [
        (index % 23 or None, value)
        for index, value in enumerate(make_edge_case_numbers(300))
    ] + [(99, None)]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    expected = []
    for key, values in groups.items():
        non_null_values = [float(value) for value in values if value is not None]
        expected.append(
            {
                "k": key,
                "n_rows": len(values),
                "median": median(non_null_values) if non_null_values else None,
            }
        )
    assert_same_rows(
        collect_rows(exact_medians(frame("k int, v bigint", rows), ["k"], "v")),
        expected,
    )


def test_connected_components_handles_long_paths_hubs_and_cycles(frame):
    rng = random.Random(3)
    path = rng.sample(range(300), 300)
    edges = list(zip(path, path[1:])) + [(2000, n) for n in range(1000, 1200)]
    edges += [(rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(70)] + [
        (7000, 7000)
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    assert_same_rows(
        collect_rows(connected_components(frame("a int, b int", edges), "a", "b")),
        [
            {"node": n, "component": min(nodes)}
            for n, nodes in component_by_node.items()
            if n != min(nodes)
        ],
    )


@pytest.mark.parametrize("max_gathered", [0, 6, 1000])
def test_follow_chains_gives_same_result_when_collecting_or_pointer_doubling(
    frame, max_gathered
):
    rng = random.Random(4)
    chains = {
        chain: {
            token: rng.choice([None, "gone", *"abcdefg" * 2])
            for token in rng.sample([None, *"abcdefg"], rng.randrange(1, 9))
        }
        for chain in range(60)
    }
    chains[60] = {None: "0"} | {str(n): str(n + 1) for n in range(70)} | {"70": "33"}
    sizes = {
        (chain, token): rng.randrange(4) for chain in chains for token in chains[chain]
    }

    expected = []
    for chain, links in chains.items():
        token, visited, size_before = None, [], 0
        while token in links and token not in visited:
            visited.append(token)
            next_token, size = links[token], sizes[chain, token]
            end_reason = (
                "loop"
                if next_token in visited
                else None if next_token in links else "broken"
            )
            expected.append(
                {"chain": chain, "token": token, "next_token": next_token, "size": size}
                | {"step": len(visited), "size_before": size_before}
                | {"ending": "complete" if next_token is None else end_reason}
            )
            token, size_before = next_token, size_before + size

    df = frame(
        "chain int, token string, next_token string, size bigint",
        [
            (chain, token, chains[chain][token], size)
            for (chain, token), size in sizes.items()
        ],
    )
    assert_same_rows(collect_rows(follow_chains(df, ["chain"], max_gathered)), expected)


@pytest.mark.parametrize(
    ("min_baskets", "block_size"), [(3, 1000), (3, 4), (5, 1), (1, 4)]
)
def test_frequent_pairs_are_exact_for_any_block_size(frame, min_baskets, block_size):
    rng = random.Random(5)
    baskets = [
        rng.sample(range(30), rng.choice([1, 2, 3, 3, 6, 25])) for _ in range(45)
    ] + [[1, 2, 3]] * 4
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    basket_items_df = frame(
        "basket int, item int",
        [(n, item) for n, items in enumerate(baskets) for item in items],
    )
    assert_same_rows(
        collect_rows(frequent_pairs(basket_items_df, min_baskets, block_size)),
        [
            {
                "a": a,
                "b": b,
                "n_both": n,
                "n_a": item_counts[a],
                "n_b": item_counts[b],
                "n_baskets": len(baskets),
            }
            for (a, b), n in pair_counts.items()
            if n >= min_baskets
        ],
    )


def test_frequent_pairs_avoids_pair_explosion_for_basket_with_all_items(spark):
    # Every item is frequent, so enumerating the first basket's pairs would produce five billion rows.
    items_df = spark.range(100_000).select(F.col("id").alias("item"))
    basket_items_df = items_df.withColumn("basket", F.lit(-1)).unionByName(
        items_df.withColumn("basket", (F.col("item") / 2).cast("int"))
    )
    pairs_df = frequent_pairs(basket_items_df, 2)
    assert pairs_df.agg(F.count("*"), F.max(F.col("b") - F.col("a"))).first() == (
        50_000,
        1,
    )


def run_clustering(df, k=4):
    clustered_rows = collect_sorted(
        df.withColumn("cluster", fit_cluster_column(df, "n", ["x", "y"], k))
    )
    return np.array([[row["x"], row["y"]] for row in clustered_rows]), [
        row["cluster"] for row in clustered_rows
    ]


def test_kmeans_converges_on_random_data_and_is_independent_of_partitioning(frame):
    rng = random.Random(6)
    df = frame(
        "n int, x double, y double",
        [(n, rng.random(), rng.gauss(0, 1)) for n in range(6000)],
    )
    points, labels = run_clustering(df)
    centroids = np.array(
        [points[np.equal(labels, label)].mean(axis=0) for label in (1, 2, 3, 4)]
    )
    nearest_labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) + 1
    assert np.mean(nearest_labels == labels) >= 0.99
    assert [label for label, _ in Counter(labels).most_common()] == [1, 2, 3, 4]
    assert run_clustering(df.repartition(7))[1] == labels


@pytest.mark.parametrize(
    "rare", [[], [1.0], [1e-9, 2e-9, 5.0], [1.0, 2.0, 3.0, 4.0, 5.0]]
)
def test_kmeans_cluster_count_is_min_of_k_and_distinct_points(spark, rare):
    # Use enough duplicate points that the initialization sample misses the rare ones.
    x = F.coalesce(
        F.get(F.lit(rare).cast("array<double>"), F.col("id").cast("int")), F.lit(0.0)
    )
    df = spark.range(60_000).select(
        F.col("id").alias("n"), x.alias("x"), F.lit(-3.0).alias("y")
    )
    assert set(run_clustering(df)[1]) == set(range(1, min(len(rare) + 1, 4) + 1))
