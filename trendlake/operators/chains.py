"""Linked-list traversal, such as following next-page tokens in paginated responses.

Each link has a `token` (unique within its chain and null for the head), a `next_token` pointer and
a `size`. Links unreachable from the head are dropped, and traversal stops before revisiting a
link.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.operators.joins import join_lookup
from trendlake.session import Steps, materialize

# Chains with more links than this are not collected into a single row.
MAX_COLLECTED_LINKS = 256


def _chain_end_status(
    is_last: Column, next_token: Column, next_exists: Column
) -> Column:
    status = (
        F.when(next_token.isNull(), "complete")
        .when(next_exists, "loop")
        .otherwise("broken")
    )
    return F.when(is_last, status)


def _traverse_collected(links: DataFrame, chain_keys: Sequence[str]) -> DataFrame:
    """Traverse short chains by collecting each into one row, using a single shuffle."""
    other_cols = [name for name in links.columns if name not in (*chain_keys, "token")]
    # Sorting puts the head, whose token is null, first.
    collected_df = (
        links.groupBy(*chain_keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("token", *other_cols))).alias("links")
        )
        .filter(F.col("links")[0]["token"].isNull())
        .withColumn(
            "successors",
            F.transform(
                "links.next_token", lambda t: F.array_position("links.token", t) - 1
            ),
        )
    )

    def extend_path(path: Column, _: Column) -> Column:
        successor = F.get("successors", F.element_at(path, -1)).cast("int")
        is_unvisited = (successor >= 0) & ~F.array_contains(path, successor)
        return F.when(is_unvisited, F.concat(path, F.array(successor))).otherwise(path)

    steps_df = collected_df.withColumn(
        "path", F.aggregate("links", F.array(F.lit(0)), extend_path)
    ).select("*", F.posexplode_outer("path").alias("n_before", "index"))
    link = F.get("links", F.col("index"))
    size_before = F.aggregate(
        F.slice("path", 1, F.col("n_before")),
        F.lit(0).cast("bigint"),
        lambda acc, index: acc + F.get("links", index)["size"],
    )
    is_last = F.col("n_before") == F.size("path") - 1
    next_exists = F.get("successors", F.col("index")) >= 0
    return steps_df.select(
        *chain_keys,
        *(link[name].alias(name) for name in ["token", *other_cols]),
        (F.col("n_before") + 1).alias("step"),
        size_before.alias("size_before"),
        _chain_end_status(is_last, link["next_token"], next_exists).alias("ending"),
    )


def _traverse_by_pointer_jumping(
    links: DataFrame, chain_keys: Sequence[str]
) -> DataFrame:
    """Traverse chains of any length with joins, doubling the jump distance in each iteration."""
    jumps_df = links.filter(F.col("next_token").isNotNull()).select(
        *chain_keys,
        "token",
        F.col("next_token").alias("target"),
        F.col("size").alias("passed"),
    )
    reached_df = links.filter(F.col("token").isNull()).select(
        *chain_keys,
        "token",
        F.lit(1).alias("step"),
        F.lit(0).cast("bigint").alias("size_before"),
    )

    def join_on_token(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.withColumnsRenamed(
            {name: f"_{name}" for name in [*chain_keys, "token"]}
        )
        conditions = [
            F.col(name).eqNullSafe(F.col(f"_{name}")) for name in [*chain_keys, "token"]
        ]
        return left.join(right, conditions).drop(
            *(f"_{name}" for name in [*chain_keys, "token"])
        )

    # `reached_df` holds the tokens visited in the first `distance` steps, even those with no matching link.
    distance, n_reached = 1, reached_df.count()
    reached_steps, jump_steps = Steps(), Steps()
    while True:
        next_df = join_on_token(reached_df, jumps_df).select(
            *chain_keys,
            F.col("target").alias("token"),
            (F.col("step") + distance).alias("step"),
            (F.col("size_before") + F.col("passed")).alias("size_before"),
        )
        reached_df = reached_steps.advance(
            reached_df.unionByName(next_df)
            .groupBy(*chain_keys, "token")
            .agg(
                F.min("step").alias("step"),
                F.min_by("size_before", "step").alias("size_before"),
            )
        )
        n_previous = n_reached
        n_reached = reached_df.count()
        if n_reached == n_previous:
            break
        first_hop_df = jumps_df.select(
            *chain_keys,
            F.col("token").alias("origin"),
            F.col("target").alias("token"),
            F.col("passed").alias("passed_first"),
        )
        jumps_df = jump_steps.advance(
            join_on_token(first_hop_df, jumps_df).select(
                *chain_keys,
                F.col("origin").alias("token"),
                "target",
                (F.col("passed_first") + F.col("passed")).alias("passed"),
            )
        )
        distance *= 2

    # A chain is broken if its furthest token has no matching link, which puts it past the last link.
    furthest_step_df = reached_df.groupBy(*chain_keys).agg(
        F.max("step").alias("furthest")
    )
    visited_df = join_on_token(links, reached_df)
    last_step_df = visited_df.groupBy(*chain_keys).agg(F.max("step").alias("last"))
    end_status = _chain_end_status(
        F.col("step") == F.col("last"),
        F.col("next_token"),
        F.col("furthest") == F.col("last"),
    )
    return (
        join_lookup(
            visited_df,
            last_step_df.join(furthest_step_df, list(chain_keys)),
            chain_keys,
        )
        .withColumn("ending", end_status)
        .drop("last", "furthest")
    )


def follow_chains(
    links: DataFrame,
    chain_keys: Sequence[str],
    max_collected: int = MAX_COLLECTED_LINKS,
) -> DataFrame:
    """Return the links reachable from each chain's head, with a 1-based `step`, `size_before` and `ending`.

    `ending` is null except on a chain's last link: 'complete' if it has no next token, 'loop' if it
    points to a link already visited, and 'broken' if it points to a missing link. The
    `chain_keys` columns must not be null.
    """
    links = materialize(links)
    chain_keys = list(chain_keys)
    long_chains = (
        links.groupBy(*chain_keys)
        .count()
        .filter(F.col("count") > max_collected)
        .select(*chain_keys)
    )
    if long_chains.isEmpty():
        return _traverse_collected(links, chain_keys)
    long_chains = materialize(long_chains)
    short_df = _traverse_collected(
        links.join(long_chains, chain_keys, "anti"), chain_keys
    )
    long_df = _traverse_by_pointer_jumping(
        materialize(links.join(long_chains, chain_keys, "semi")), chain_keys
    )
    return short_df.unionByName(long_df)
