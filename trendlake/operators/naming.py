"""Assign safe, stable column names to fields inferred from the data.

An inferred column stores its source (a header name or a JSON path) in its column comment. Later
loads match columns by that comment, even if the name was sanitized or suffixed.
"""

import re
from collections.abc import Callable, Iterable, Mapping
from itertools import chain, count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Inferred fields become columns, so their number per table is capped. A load that exceeds the cap
# creates columns for its most frequent fields and keeps everything in one extra overflow column.
MAX_COLUMNS = 5_000
OVERFLOW = "overflow"


def rank_fields(fields: DataFrame, *leading_order: Column) -> list[Row]:
    """Return the top `MAX_COLUMNS` fields by priority, plus one more, if any, to detect overflow.

    `fields` has each field's value count `n` and the `width` of the narrowest record containing it.
    """
    return (
        fields.orderBy(*leading_order, F.desc("n"), "width")
        .limit(MAX_COLUMNS + 1)
        .collect()
    )


def select_fields_within_limit(
    ranked_fields: list[Row], is_required: Callable[[Row], bool], n_existing: int = 0
) -> list[Row]:
    """Return the ranked fields that get a column in a table that already has `n_existing` columns.

    Fields tied at the cutoff are all excluded, so a single very wide record cannot use up the limit.
    """
    new_fields = [field for field in ranked_fields if not is_required(field)]
    n_available = max(
        MAX_COLUMNS - max(n_existing, len(ranked_fields) - len(new_fields)), 0
    )
    if len(new_fields) > n_available:
        cutoff = (new_fields[n_available].n, new_fields[n_available].width)
        new_fields = [
            field
            for field in new_fields[:n_available]
            if (field.n, field.width) != cutoff
        ]
    return [*filter(is_required, ranked_fields), *new_fields]


def alias_with_source(value: Column, name: str, source: str) -> Column:
    """Alias a column and record its source in the column comment."""
    return value.alias(name, metadata={"comment": source})


def columns_by_source(schema: StructType | None) -> dict[str, str]:
    """Return the names of a schema's inferred columns, keyed by source."""
    return {
        field.metadata["comment"]: field.name
        for field in schema or ()
        if "comment" in field.metadata
    }


def assign_column_names(
    preferred_names: Mapping[str, str],
    existing_schema: StructType | None = None,
    reserved: Iterable[str] = (),
) -> dict[str, str]:
    """Assign a unique column name to each source, based on its preferred name.

    Sources in `existing_schema` keep their columns. For the others, characters that catalogs
    reject become '_', and names that collide (case-insensitively) get a numeric suffix.
    """
    existing_columns = columns_by_source(existing_schema)
    used_names = {
        name.lower()
        for name in chain(reserved, existing_schema.names if existing_schema else ())
    }
    names = {}
    for source, preferred_name in preferred_names.items():
        if source in existing_columns:
            names[source] = existing_columns[source]
            continue
        base = re.sub(r"\W", "_", preferred_name) or "_"
        candidates = chain([base], (f"{base}_{suffix}" for suffix in count(2)))
        names[source] = next(
            name for name in candidates if name.lower() not in used_names
        )
        used_names.add(names[source].lower())
    return names
