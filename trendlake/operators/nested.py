"""Infer a nested, typed schema for arbitrary JSON documents without coercing any value.

`infer_fields` finds the value kinds (JSON types) at every path in all documents, including inside arrays.
A path with one kind gets that type. A path with several becomes a struct with one field per kind, only one
of which is set. Schema width and depth are capped, so the rarest and deepest paths may be omitted. Their
values remain variants, in their object's `overflow` map or as the elements of their array.

Documents are plain variants, as returned by `parse_objects`.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from trendlake.functions.columns import with_pushdown_barrier
from trendlake.functions.json import (
    is_json_object,
    json_elements,
    json_member,
    json_members,
    variant_type_name,
)
from trendlake.operators.naming import OVERFLOW, assign_column_names
from trendlake.session import materialize

SCALAR_TYPES = {
    "long": "bigint",
    "double": "double",
    "boolean": "boolean",
    "string": "string",
}
KINDS = (*SCALAR_TYPES, "array", "object")

MAX_FIELDS = 1_000
MAX_DEPTH = 24
_INITIAL_DEPTH = 6

# A path is a list of steps, each a JSON Pointer token such as '/title' or this array element wildcard.
ANY_ELEMENT = "[]"
FIELDS_SCHEMA = "path array<string>, kinds array<string>"


def _key_pointer_token(key: Column) -> Column:
    escaped = F.replace(
        F.replace(key, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1")
    )
    return F.concat(F.lit("/"), escaped)


def _index_pointer_token(index: Column) -> Column:
    return F.concat(F.lit("/"), index.cast("string"))


def _decode_pointer_token(step: str) -> str:
    return step[1:].replace("~1", "/").replace("~0", "~")


@dataclass
class Shape:
    """A node of the inferred schema: the value kinds at one path, and its children keyed by step."""

    kinds: Sequence[str] = ("object",)
    below: dict[str, "Shape"] = field(default_factory=dict)

    @classmethod
    def of(cls, fields: Iterable[Row]) -> "Shape":
        """Build the root shape from the `path` and `kinds` of each inferred field."""
        shapes = {(): cls()}
        for path, kinds in sorted((tuple(row.path), row.kinds) for row in fields):
            shapes[path] = shapes[path[:-1]].below[path[-1]] = cls(
                [kind for kind in KINDS if kind in kinds]
            )
        return shapes[()]

    @cached_property
    def names(self) -> dict[str, str]:
        """The struct field name of each object member, keyed by step. Invalid names are sanitized."""
        keys = {
            step: _decode_pointer_token(step)
            for step in self.below
            if step != ANY_ELEMENT
        }
        return assign_column_names(keys, reserved=[OVERFLOW])


def _expand_children(nodes: DataFrame, with_indexes: bool) -> DataFrame:
    """Explode objects into their members, then arrays into their elements. Empty ones are kept."""

    def descend(parents: DataFrame, children: Column, step: Column) -> DataFrame:
        path = F.when(F.col("at").isNull(), F.col("path")).otherwise(
            F.concat("path", F.array(step))
        )
        exploded = parents.select("*", children.alias("at", "child"))
        return exploded.withColumns(
            {"path": path, "node": F.coalesce("child", "node")}
        ).drop("at", "child")

    node, key_or_index = F.col("node"), F.col("at")
    members = descend(
        nodes, F.explode_outer(json_members(node)), _key_pointer_token(key_or_index)
    )
    element_step = (
        _index_pointer_token(key_or_index) if with_indexes else F.lit(ANY_ELEMENT)
    )
    return descend(members, F.posexplode_outer(json_elements(node)), element_step)


def _has_children(node: Column) -> Column:
    sizes = F.array_size(F.map_keys(json_members(node))), F.array_size(
        json_elements(node)
    )
    return F.coalesce(*sizes, F.lit(0)) > 0


def _leaf_counts(documents: DataFrame, column_name: str, max_depth: int) -> DataFrame:
    """Count leaves as `n` per `path` and `kind`. Nodes left unexpanded by the depth limit count too."""
    nodes = documents.select(
        F.array().cast("array<string>").alias("path"), F.col(column_name).alias("node")
    )
    depth = 0
    while True:
        for _ in range(depth or _INITIAL_DEPTH):
            nodes = _expand_children(nodes, with_indexes=False)
            depth = depth + 1
        kind = variant_type_name(F.col("node"))
        has_children = _has_children(F.col("node"))
        grouped = nodes.groupBy(
            "path", kind.alias("kind"), has_children.alias("is_open")
        )
        counts = materialize(grouped.agg(F.count("*").alias("n")))
        if depth >= max_depth or counts.filter("is_open").isEmpty():
            return counts


def infer_fields(
    documents: DataFrame,
    column_name: str,
    max_fields: int = MAX_FIELDS,
    max_depth: int = MAX_DEPTH,
) -> list[Row]:
    """Infer the `path` and `kinds` of the fields in a document column, scanning all rows.

    If there are more than `max_fields`, those with the most values are kept. Fields tied on count and
    depth at the cutoff are all excluded, so a single very wide object cannot use up the limit.
    """
    path, position = F.col("path"), F.col("place")
    next_step = F.get(path, position + 1)
    kind = F.when(next_step.isNull(), F.col("kind")).when(
        next_step == ANY_ELEMENT, "array"
    )
    field_stats = (
        _leaf_counts(documents, column_name, max_depth)
        .select("*", F.posexplode(F.slice(path, 1, max_depth)).alias("place", "step"))
        .groupBy(F.slice(path, 1, position + 1).alias("path"))
        .agg(
            F.collect_set(kind.otherwise("object")).alias("kinds"),
            F.sum("n").alias("n"),
        )
    )
    ranked_fields = (
        field_stats.orderBy(F.desc("n"), F.size(path)).limit(max_fields + 1).collect()
    )
    excluded_ranks = [(row.n, len(row.path)) for row in ranked_fields[max_fields:]]
    return [
        row for row in ranked_fields if (row.n, len(row.path)) not in excluded_ranks
    ]


def _cast_if_kind(node: Column, shape: Shape, kind: str) -> Column:
    """Cast the variant if it is of the given kind; otherwise return null."""
    if kind == "array":
        element_shape = shape.below.get(ANY_ELEMENT)
        elements = json_elements(node)
        return (
            F.transform(elements, lambda element: cast_variant(element, element_shape))
            if element_shape
            else elements
        )
    if kind == "object":
        keys = list(map(_decode_pointer_token, shape.names))
        members = (
            cast_variant(
                json_member(node, [_decode_pointer_token(step)]), shape.below[step]
            ).alias(name)
            for step, name in shape.names.items()
        )
        overflow = F.map_filter(json_members(node), lambda key, _: ~key.isin(keys))
        return F.when(
            is_json_object(node), F.struct(*members, overflow.alias(OVERFLOW))
        )
    value = node.try_cast(SCALAR_TYPES[kind])
    return (
        F.when(variant_type_name(node) == kind, value)
        if len(shape.kinds) > 1
        else value
    )


def cast_variant(node: Column, shape: Shape) -> Column:
    """Cast a variant to the nested type of the shape inferred from it. A JSON null becomes SQL null."""
    choices = [_cast_if_kind(node, shape, kind).alias(kind) for kind in shape.kinds]
    if len(choices) > 1:
        return F.when(~F.is_variant_null(node) & node.isNotNull(), F.struct(*choices))
    return choices[0] if choices else F.lit(None).cast("string")


def _entry(path: Column, value: Column) -> Column:
    return F.struct(path.alias("pointer"), value.cast("variant").alias("node"))


def _pointer_entries(value: Column, shape: Shape, path: Column) -> Column:
    """Flatten a typed value into its scalars and variants, each with its JSON Pointer. Values may be null."""
    entry_arrays = []
    element_shape = shape.below.get(ANY_ELEMENT)

    def flatten_element(element: Column, index: Column) -> Column:
        element_path = F.concat(path, _index_pointer_token(index))
        return (
            _pointer_entries(element, element_shape, element_path)
            if element_shape
            else F.array(_entry(element_path, element))
        )

    def make_overflow_entry(member: Column) -> Column:
        return _entry(
            F.concat(path, _key_pointer_token(member["key"])), member["value"]
        )

    for kind in shape.kinds:
        typed_value = value[kind] if len(shape.kinds) > 1 else value
        if kind == "array":
            entry_arrays.append(F.flatten(F.transform(typed_value, flatten_element)))
        elif kind == "object":
            entry_arrays.append(
                F.transform(F.map_entries(typed_value[OVERFLOW]), make_overflow_entry)
            )
            for step, name in shape.names.items():
                entry_arrays.append(
                    _pointer_entries(
                        typed_value[name],
                        shape.below[step],
                        F.concat(path, F.lit(step)),
                    )
                )
        else:
            entry_arrays.append(F.array(_entry(path, typed_value)))
    empty_array = F.array().cast("array<struct<pointer: string, node: variant>>")
    return F.concat(
        empty_array, *(F.coalesce(entries, empty_array) for entries in entry_arrays)
    )


def explode_scalars(df: DataFrame, column_name: str, shape: Shape) -> DataFrame:
    """Explode a column of typed documents into one row per scalar, at any depth.

    `path` is the scalar's JSON Pointer and `value_type` its kind. Only the matching `value_<kind>` is set.
    """
    node = F.col("node")
    other_columns = [name for name in df.columns if name != column_name]
    entries = df.select(
        *other_columns,
        F.inline_outer(_pointer_entries(F.col(column_name), shape, F.lit(""))),
    )
    values = pending = entries.filter(node.isNotNull()).select(
        *other_columns, F.array("pointer").alias("path"), node
    )
    while not (pending := materialize(pending.filter(_has_children(node)))).isEmpty():
        for _ in range(_INITIAL_DEPTH):
            pending = _expand_children(pending, with_indexes=True)
        values = values.unionByName(pending)
    kind = F.col("value_type")
    values = values.withColumn(
        "value_type", with_pushdown_barrier(variant_type_name(node))
    )
    scalars = values.filter(kind.isin(*SCALAR_TYPES))
    value_columns = (
        F.when(kind == k, node.try_cast(SCALAR_TYPES[k])).alias(f"value_{k}")
        for k in SCALAR_TYPES
    )
    return scalars.select(
        *other_columns, F.array_join("path", "").alias("path"), kind, *value_columns
    )
