"""Select, rename and cast columns according to a list of mappings."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from trendlake.functions.casts import cast_text
from trendlake.functions.columns import column


class ColumnMapping(NamedTuple):
    """The source column, target name and Spark type of an output column."""

    source: str
    target: str
    data_type: str


def identity_mappings(types: Mapping[str, str]) -> list[ColumnMapping]:
    """Return mappings that cast columns without renaming them."""
    return [ColumnMapping(name, name, data_type) for name, data_type in types.items()]


def apply_mapping(df: DataFrame, mappings: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Return exactly the mapped columns, in order. Invalid values never fail the job.

    Values that cannot be cast become null, as do source columns missing from `df`.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    target_columns = {}
    for source, target, data_type in mappings:
        if target in target_columns:
            raise ValueError(f"Two mappings have the target {target!r}")
        if source not in source_types:
            value = F.lit(None).cast(data_type)
        elif isinstance(source_types[source], StringType):
            value = cast_text(column(source), data_type)
        else:
            value = column(source).try_cast(data_type)
        target_columns[target] = value.alias(target)
    return df.select(*target_columns.values())
