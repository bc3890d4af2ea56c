"""Split the full text of an RFC 4180 CSV file into records and fields.

Spark's CSV reader applies one header to all files and cannot detect unclosed quotes, so files of
unknown quality are parsed with these regexes instead. They use possessive quantifiers, so they run
in linear time and constant stack space on any input.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendlake.functions.columns import quote_name, quote_text

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_QUOTED_PART = rf'(?:"{_INSIDE_QUOTES}"?+)?+'
_FIELD = rf"{_QUOTED_PART}(?:[^,\r\n]++|\r(?!\n|\z))*+"
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_NEXT_FIELD = rf"\G(?!\z)({_QUOTED_PART}[^,]*+),?"
_LEADING_QUOTES = rf'^"({_INSIDE_QUOTES})"?'

# Appended to every record to detect unclosed quotes: an unclosed quoted field consumes the sentinel.
_SENTINEL_FIELD = "."


def split_csv_records(text: Column) -> Column:
    """Split a file into records, including the header and dropping line endings and blank lines.

    A quote only opens a quoted section at the start of a field. If it is never closed, the record
    extends to the end of the file.
    """
    return F.array_remove(F.regexp_extract_all(text, F.lit(_RECORD), 0), "")


def csv_first_record(text: Column) -> Column:
    """Return the first record of `split_csv_records` without splitting the rest, or null if there is none."""
    return F.nullif(F.regexp_extract(text, rf"^(?:\r?\n)*+({_RECORD})", 1), F.lit(""))


def split_csv_fields(record: Column) -> Column:
    """Split a record into still-quoted fields plus the sentinel, for `is_valid_record` and `csv_value`."""
    with_sentinel = F.concat(record, F.lit(f",{_SENTINEL_FIELD}"))
    quote_aware_fields = F.regexp_extract_all(with_sentinel, F.lit(_NEXT_FIELD), 1)
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(with_sentinel, ",")
    )


def is_valid_record(fields: Column, n_columns: Column) -> Column:
    """Return whether a record has no unclosed quotes and exactly `n_columns` fields."""
    return F.equal_null(F.get(fields, n_columns), F.lit(_SENTINEL_FIELD)) & (
        F.size(fields) == n_columns + 1
    )


def csv_value(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    unquoted = F.regexp_replace(field, _LEADING_QUOTES, "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_csv_header(record: Column) -> Column:
    """Parse a header record into column names. A null record yields an empty array."""
    fields = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_NEXT_FIELD), 1)
    return F.coalesce(F.transform(fields, csv_value), F.array().cast("array<string>"))


def build_valid_records_sql(
    files_sql: str,
    column_mapping: Mapping[str, str],
    passthrough_columns: Sequence[str],
    overflow_column: str | None = None,
) -> str:
    """Build a view query that selects the valid records of each `csv_text` in `files_sql`.

    The query applies the same parsing as the functions above. `column_mapping` maps header names to
    output string columns, which are null for files that lack the header name. `overflow_column`
    names an optional map column that holds all unmapped header names and their values.
    """

    def split_fields_sql(record: str, suffix: str) -> str:
        return f"regexp_extract_all(concat({record}, '{suffix}'), {quote_text(_NEXT_FIELD)}, 1)"

    def unquote_sql(field: str) -> str:
        unquoted = f"regexp_replace({field}, {quote_text(_LEADING_QUOTES)}, '$1')"
        return (
            f"""if(startswith({field}, '"'), replace({unquoted}, '""', '"'), {field})"""
        )

    def header_indexes_sql(names: str) -> str:
        return (
            f"transform({names}, name -> CAST(array_position(header, name) AS INT) - 1)"
        )

    mapped_names = (
        f"CAST(array({', '.join(map(quote_text, column_mapping))}) AS ARRAY<STRING>)"
    )
    unmapped_names = f"array_except(header, {mapped_names})"
    select_exprs = [
        f"{unquote_sql(f'get(fields, places[{index}])')} AS {quote_name(name)}"
        for index, name in enumerate(column_mapping.values())
    ]
    if overflow_column:
        overflow_values = (
            f"transform(other_places, place -> {unquote_sql('get(fields, place)')})"
        )
        select_exprs.append(
            f"map_from_arrays(other_names, {overflow_values}) AS {quote_name(overflow_column)}"
        )
    records = (
        f"array_remove(regexp_extract_all(csv_text, {quote_text(_RECORD)}, 0), '')"
    )
    header = f"transform({split_fields_sql('get(records, 0)', ',')}, name -> {unquote_sql('name')})"
    return f"""
        SELECT {", ".join([*select_exprs, *map(quote_name, passthrough_columns)])}
        FROM ({files_sql})
        LATERAL VIEW explode(array({records})) AS records
        LATERAL VIEW explode(array({header})) AS header
        LATERAL VIEW inline(array(struct({header_indexes_sql(mapped_names)}, size(header), {unmapped_names}, {header_indexes_sql(unmapped_names)})))
            AS places, width, other_names, other_places
        LATERAL VIEW OUTER explode(slice(records, 2, size(records))) AS record
        LATERAL VIEW explode(array({split_fields_sql("record", f",{_SENTINEL_FIELD}")})) AS fields
        WHERE size(fields) = width + 1 AND get(fields, width) = '{_SENTINEL_FIELD}'"""
