"""Drop all-null fields at any nesting depth. Rows are never removed."""

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, NullType, StructType

from trendlake.functions.columns import column

# The field names leading to a nested field, with None for a step into array elements or map values.
# The empty path refers to the row itself.
FieldPath = tuple[str | None, ...]


def _iter_field_paths(data_type: DataType, path: FieldPath = ()) -> Iterator[FieldPath]:
    """Yield the path of every struct field nested in a type."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield (*path, field.name)
            yield from _iter_field_paths(field.dataType, (*path, field.name))
    elif isinstance(data_type, ArrayType):
        yield from _iter_field_paths(data_type.elementType, (*path, None))
    elif isinstance(data_type, MapType):
        yield from _iter_field_paths(data_type.valueType, (*path, None))


def _count_in_row(value: Column, data_type: DataType, path: FieldPath) -> Column:
    if not path:
        return value.isNotNull().cast("bigint")
    step, subpath = path[0], path[1:]
    if step is not None:
        return _count_in_row(value[step], data_type[step].dataType, subpath)
    if isinstance(data_type, MapType):
        elements, element_type = F.map_values(value), data_type.valueType
    else:
        elements, element_type = value, data_type.elementType
    zero = F.lit(0).cast("bigint")
    return F.coalesce(
        F.aggregate(
            elements, zero, lambda acc, x: acc + _count_in_row(x, element_type, subpath)
        ),
        zero,
    )


def count_non_null_values(df: DataFrame) -> dict[FieldPath, int]:
    """Count the non-null values of every field in one pass. The empty path holds the row count."""
    schema = df.schema
    paths = list(_iter_field_paths(schema))
    counts = (
        F.sum(_count_in_row(column(name), schema[name].dataType, tuple(subpath)))
        for name, *subpath in paths
    )
    totals = df.agg(F.count("*"), *counts).first()
    return {path: total or 0 for path, total in zip([(), *paths], totals)}


def _prune_empty_fields(
    value: Column,
    data_type: DataType,
    path: FieldPath,
    is_empty: Callable[[FieldPath], bool],
) -> Column | None:
    """Return the value without its empty fields, or None if the whole value is pruned."""
    if isinstance(data_type, NullType) or is_empty(path):
        return None
    if isinstance(data_type, StructType):
        fields = {
            field.name: _prune_empty_fields(
                value[field.name], field.dataType, (*path, field.name), is_empty
            )
            for field in data_type
        }
        retained_fields = [
            field.alias(name) for name, field in fields.items() if field is not None
        ]
        return (
            F.when(value.isNotNull(), F.struct(*retained_fields))
            if retained_fields
            else None
        )
    if not any(_iter_field_paths(data_type)):
        return value

    def prune_element(element: Column, element_type: DataType) -> Column:
        # Leave an element unchanged if it would lose every field, to avoid an empty struct.
        pruned = _prune_empty_fields(element, element_type, (*path, None), is_empty)
        return element if pruned is None else pruned

    if isinstance(data_type, MapType):
        return F.transform_values(
            value, lambda _, element: prune_element(element, data_type.valueType)
        )
    return F.transform(
        value, lambda element: prune_element(element, data_type.elementType)
    )


def without_null_fields(
    df: DataFrame, counts: Mapping[FieldPath, int] | None = None
) -> DataFrame:
    """Drop `NullType` fields and, given `counts` from `count_non_null_values`, all-null fields.

    Without counts, no data is read and the output schema is stable across runs, which suits
    streams and append-mode tables. An empty table keeps all typed fields.
    """

    def is_empty(path: FieldPath) -> bool:
        return bool(counts and counts[()]) and counts.get(path) == 0

    fields = {
        f.name: _prune_empty_fields(column(f.name), f.dataType, (f.name,), is_empty)
        for f in df.schema
    }
    return df.select(
        *(value.alias(name) for name, value in fields.items() if value is not None)
    )
