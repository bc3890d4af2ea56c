"""Resolve mixed-type (choice) columns into one field per type, avoiding lossy casts.

A column with several observed types becomes a struct with one field per type, at most one of which
is non-null. A column with a single observed type becomes a plain column of that type.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from trendlake.functions.casts import is_blank, to_bigint, to_boolean
from trendlake.functions.columns import column
from trendlake.functions.json import (
    json_type_name,
    json_member,
    json_members,
    json_text,
)
from trendlake.operators.naming import (
    OVERFLOW,
    select_fields_within_limit,
    assign_column_names,
    rank_fields,
    alias_with_source,
)

# Spark type for each value kind, in struct field order. Arrays and objects are stored as JSON
# strings.
KIND_TYPES = {
    "long": "bigint",
    "double": "double",
    "boolean": "boolean",
    "string": "string",
    "array": "string",
    "object": "string",
}

ObservedKinds = Mapping[str, Sequence[str]]


def _infer_text_kind(text: Column) -> Column:
    return (
        F.when(to_bigint(text).isNotNull(), "long")
        .when(to_boolean(text).isNotNull(), "boolean")
        .when(~is_blank(text), "string")
    )


def _aggregate_by_name(values_df: DataFrame) -> DataFrame:
    """Aggregate (`name`, `kind`, `width`) rows into one row per field name."""
    return values_df.groupBy("name").agg(
        F.collect_set("kind").alias("kinds"),
        F.count("*").alias("n"),
        F.min("width").alias("width"),
    )


def _sorted_kinds_by_field(fields: Iterable[Row]) -> dict[str, list[str]]:
    return {
        field.name: [kind for kind in KIND_TYPES if kind in field.kinds]
        for field in sorted(fields)
    }


def _build_choice_column(text: Column, kind: Column, kinds: Sequence[str]) -> Column:
    fields = [F.when(kind == k, text.try_cast(KIND_TYPES[k])).alias(k) for k in kinds]
    if len(fields) > 1:
        return F.struct(*fields)
    return fields[0] if fields else F.lit(None).cast("string")


def infer_text_kinds(df: DataFrame, columns: Sequence[str]) -> ObservedKinds:
    """Infer which of long, boolean and string occur in each text column, ignoring blank values."""
    values_df = df.unpivot([], [column(name) for name in columns], "name", "text")
    kinds_df = values_df.withColumns(
        {"kind": _infer_text_kind(F.col("text")), "width": F.lit(len(columns))}
    )
    return {name: [] for name in columns} | _sorted_kinds_by_field(
        _aggregate_by_name(kinds_df).collect()
    )


def resolve_text_choices(df: DataFrame, kinds: ObservedKinds) -> DataFrame:
    """Replace the text columns listed in `kinds` with typed values. Strings are not trimmed."""
    return df.withColumns(
        {
            name: _build_choice_column(
                column(name), _infer_text_kind(column(name)), kinds[name]
            )
            for name in kinds
        }
    )


def infer_json_kinds(
    df: DataFrame, json_col: str, required_keys: Sequence[str] = ()
) -> tuple[ObservedKinds, bool]:
    """Return the JSON types observed per key in a column of objects, and whether all keys are included.

    If the keys exceed the column limit, `required_keys` and the most frequent others are selected.
    """
    members_df = df.select(json_members(F.col(json_col)).alias("members")).withColumn(
        "width", F.size("members")
    )
    values_df = members_df.select("width", F.explode("members").alias("name", "value"))
    fields_df = _aggregate_by_name(
        values_df.withColumn("kind", json_type_name(F.col("value")))
    )
    ranked = rank_fields(fields_df, F.col("name").isin(list(required_keys)).desc())
    selected = select_fields_within_limit(
        ranked, lambda field: field.name in required_keys
    )
    return _sorted_kinds_by_field(selected), len(selected) == len(ranked)


def resolve_json_choices(
    df: DataFrame, json_col: str, kinds: ObservedKinds, is_complete: bool = True
) -> DataFrame:
    """Replace a column of JSON objects with one typed column per key.

    Values keep their JSON type regardless of content: 1 is a long and "1" a string. If `kinds` is
    incomplete, `overflow` holds the full object for rows with unlisted keys.
    """
    passthrough_cols = [name for name in df.columns if name != json_col]
    column_names = assign_column_names(
        {key: key for key in kinds}, reserved=[*passthrough_cols, OVERFLOW]
    )

    def resolve_key(key: str) -> Column:
        value = json_member(F.col(json_col), [key])
        return alias_with_source(
            _build_choice_column(json_text(value), json_type_name(value), kinds[key]),
            column_names[key],
            key,
        )

    has_extra_keys = F.exists(
        F.map_keys(json_members(F.col(json_col))), lambda key: ~key.isin(list(kinds))
    )
    overflow_cols = (
        []
        if is_complete
        else [F.when(has_extra_keys, json_text(F.col(json_col))).alias(OVERFLOW)]
    )
    return df.select(
        *map(column, passthrough_cols), *map(resolve_key, kinds), *overflow_cols
    )


def value_of_kind(choice: Column, kinds: Sequence[str], kind: str) -> Column:
    """Extract the value of one type from a resolved column, whether it is a struct or a plain column."""
    if kind not in kinds:
        return F.lit(None).cast(KIND_TYPES[kind])
    return choice[kind] if len(kinds) > 1 else choice
