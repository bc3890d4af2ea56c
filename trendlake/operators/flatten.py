"""Flatten JSON objects with an unknown schema into wide rows.

This takes two passes: `discover_leaves` finds the paths, and `flatten` selects one column for each.
Scalars are stored as strings to avoid type conflicts between loads.
"""

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendlake.functions.columns import column, with_pushdown_barrier
from trendlake.functions.json import (
    json_elements,
    json_type_name,
    json_member,
    json_members,
    json_scalar,
    json_text,
)
from trendlake.operators.naming import (
    MAX_COLUMNS,
    OVERFLOW,
    columns_by_source,
    select_fields_within_limit,
    assign_column_names,
    rank_fields,
    alias_with_source,
)
from trendlake.session import create_literal_df

_INITIAL_DEPTH = 4


class Leaf(NamedTuple):
    """A path of object keys ending in a scalar or an array. Arrays are not traversed."""

    path: tuple[str, ...]
    is_array: bool = False

    @property
    def source(self) -> str:
        """The leaf as a JSON path, such as `$.snippet.title` or `$.tags[*]`."""
        segments = (
            f".{k}" if re.fullmatch(r"\w+", k) else f"[{json.dumps(k)}]"
            for k in self.path
        )
        return "$" + "".join(segments) + ("[*]" if self.is_array else "")


@dataclass(frozen=True)
class FlatLayout:
    """The leaves selected as columns, a `depth` that covers all leaves, and whether all were selected."""

    leaves: list[Leaf]
    depth: int
    is_complete: bool

    def __iter__(self) -> Iterator[Leaf]:
        return iter(self.leaves)

    def as_rows(self, df: DataFrame) -> DataFrame:
        records = [{**leaf._asdict(), "source": leaf.source} for leaf in self.leaves]
        return create_literal_df(
            df.sparkSession,
            records,
            "path array<string>, is_array boolean, source string",
        )


def _expand_objects(nodes_df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Explode each object into its members. Empty objects and other values pass through unchanged."""
    members_df = nodes_df.withColumn("members", json_members(F.col("node")))
    members_df = members_df.withColumn("width", F.greatest("width", F.size("members")))
    return members_df.select(
        "*", F.explode_outer("members").alias("key", "member")
    ).select(
        *id_cols,
        "width",
        F.when(F.col("key").isNull(), F.col("path"))
        .otherwise(F.concat("path", F.array("key")))
        .alias("path"),
        F.coalesce("member", "node").alias("node"),
    )


def explode_leaves(
    df: DataFrame, json_col: str, depth: int, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode each object into one row per leaf, with `id_cols`, `path`, `kind`, `is_array` and `node`.

    Nulls and empty objects are dropped. Objects at the depth limit are returned with kind 'object'.
    """
    root_cols = (
        F.lit(0).alias("width"),
        F.array().cast("array<string>").alias("path"),
        F.col(json_col).alias("node"),
    )
    nodes_df = df.select(*id_cols, *root_cols)
    for _ in range(depth):
        nodes_df = _expand_objects(nodes_df, id_cols)
    kinds_df = nodes_df.withColumn(
        "kind", with_pushdown_barrier(json_type_name(F.col("node")))
    )
    is_leaf = ~F.col("kind").isin("null", "object") | (
        F.size(json_members(F.col("node"))) > 0
    )
    return kinds_df.filter(is_leaf).withColumn("is_array", F.col("kind") == "array")


def discover_leaves(
    df: DataFrame,
    json_col: str,
    required_paths: Sequence[str] = (),
    existing: StructType | None = None,
) -> FlatLayout:
    """Discover the leaves at any depth in a column of JSON objects.

    If they exceed the column limit, priority goes to the dotted `required_paths`, the leaves in the
    `existing` schema and the most frequent others.
    """
    existing_cols = columns_by_source(existing)
    depth = _INITIAL_DEPTH
    is_required = F.array_join("path", ".").isin(list(required_paths))
    while True:
        paths_df = (
            explode_leaves(df, json_col, depth)
            .groupBy(
                "path",
                "is_array",
                (F.col("kind") == "object").alias("open"),
                is_required.alias("assured"),
            )
            .agg(F.count("*").alias("n"), F.min("width").alias("width"))
        )
        ranked = rank_fields(paths_df, F.desc("open"), F.desc("assured"))
        if not any(row.open for row in ranked):
            break
        depth *= 2

    def to_leaf(row: Row) -> Leaf:
        return Leaf(tuple(row.path), row.is_array)

    selected = select_fields_within_limit(
        ranked,
        lambda row: row.assured or to_leaf(row).source in existing_cols,
        len(existing_cols),
    )
    return FlatLayout(
        sorted(map(to_leaf, selected)),
        depth,
        len(selected) == len(ranked) <= MAX_COLUMNS,
    )


def overflow_leaves(
    df: DataFrame, json_col: str, layout: FlatLayout, id_cols: Sequence[str]
) -> DataFrame:
    """Return one row per value whose leaf has no column, with `id_cols`, `path`, `kind` and a string `value`."""
    leaves_df = explode_leaves(
        df.limit(0) if layout.is_complete else df, json_col, layout.depth, id_cols
    )
    overflow_df = leaves_df.join(layout.as_rows(df), ["path", "is_array"], "anti")
    return overflow_df.select(
        *id_cols, "path", "kind", json_text(F.col("node")).alias("value")
    )


def too_wide_records(overflow_df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Return the distinct `id_cols` of records with overflow values, with `problem` set to 'too_many_fields'."""
    return (
        overflow_df.select(*id_cols)
        .distinct()
        .withColumn("problem", F.lit("too_many_fields"))
    )


def flat_name(leaf: Leaf, lower_case: bool = False) -> str:
    """Return the leaf's keys joined with '_'."""
    name = "_".join(leaf.path)
    return name.lower() if lower_case else name


def check_name_collisions(leaves: Iterable[Leaf]) -> None:
    """Raise if two different paths flatten to the same name, ignoring case as Spark does."""
    leaves_by_name = {}
    for leaf in leaves:
        name = flat_name(leaf, lower_case=True)
        other = leaves_by_name.setdefault(name, leaf)
        if other.path != leaf.path:
            raise ValueError(
                f"{other.source} and {leaf.source} both flatten to {name!r}"
            )


def find_collision_candidates(
    df: DataFrame, json_col: str, layout: FlatLayout
) -> list[Leaf]:
    """Return a bounded list of leaves for `check_name_collisions`, including a colliding pair if one exists."""
    if layout.is_complete:
        return layout.leaves
    paths_by_name = explode_leaves(df, json_col, layout.depth).groupBy(
        F.lower(F.array_join("path", "_"))
    )
    min_max_df = paths_by_name.agg(
        F.min("path").alias("first"), F.max("path").alias("last")
    ).select("first", "last")
    return [
        Leaf(tuple(path))
        for path in min_max_df.filter(F.col("first") != F.col("last")).first() or ()
    ]


def flatten(
    df: DataFrame,
    json_col: str,
    layout: FlatLayout,
    *,
    lower_case: bool = False,
    existing: StructType | None = None,
    reserved: Iterable[str] = (),
) -> DataFrame:
    """Replace a column of JSON objects with one column per leaf. Arrays are not exploded.

    Pass the target table's schema as `existing` so that each leaf maps to its existing column.
    If some leaves have no column, `overflow` holds the full object for every row.
    """
    passthrough_cols = [name for name in df.columns if name != json_col]
    preferred_names = {leaf.source: flat_name(leaf, lower_case) for leaf in layout}
    column_names = assign_column_names(
        preferred_names, existing, [*passthrough_cols, *reserved, OVERFLOW]
    )

    def extract_value(leaf: Leaf) -> Column:
        value = json_member(F.col(json_col), leaf.path)
        if leaf.is_array:
            return F.transform(json_elements(value), json_text)
        return json_scalar(value)

    leaf_cols = (
        alias_with_source(extract_value(leaf), column_names[leaf.source], leaf.source)
        for leaf in layout
    )
    overflow_cols = (
        [] if layout.is_complete else [json_text(F.col(json_col)).alias(OVERFLOW)]
    )
    return df.select(*map(column, passthrough_cols), *leaf_cols, *overflow_cols)


def leaf_column(flat_df: DataFrame, path: str, is_array: bool = False) -> Column:
    """Return the flattened column for a dotted path, or a typed null if there is no such column."""
    name = columns_by_source(flat_df.schema).get(
        Leaf(tuple(path.split(".")), is_array).source
    )
    if name is None:
        return F.lit(None).cast("array<string>" if is_array else "string")
    return column(name)
