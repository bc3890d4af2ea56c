"""Strict casts for raw landing strings. Invalid values become null instead of raising an error.

Spark's built-in casts are too lenient for raw data: they parse 'y' and '1' as true and ignore
control characters around numbers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# In Java regexes, \s and \d match ASCII only, and \z matches the absolute end of the input.
INTEGER_PATTERN = r"[+-]?\d++"
DECIMAL_PATTERN = r"[+-]?\d++(?:\.\d++)?"
BOOLEAN_PATTERN = r"(?i:true|false)"


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the pattern."""
    return text.rlike(rf"^(?:{pattern})\z")


def is_blank(text: Column) -> Column:
    """Return whether the string is null, empty or only ASCII whitespace."""
    return text.isNull() | is_full_match(text, r"\s*+")


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(is_full_match(text, rf"\s*+{pattern}\s*+"), text.try_cast(data_type))


def to_bigint(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 64-bit integer, ignoring surrounding whitespace."""
    return _cast_if_matches(text, INTEGER_PATTERN, "bigint")


def to_boolean(text: Column) -> Column:
    """Parse 'true' or 'false' case-insensitively, ignoring surrounding whitespace."""
    return _cast_if_matches(text, BOOLEAN_PATTERN, "boolean")


def cast_text(text: Column, data_type: str) -> Column:
    """Cast a string to any Spark type, using strict parsing for integers and booleans."""
    data_type = data_type.strip().lower()
    if data_type in (
        "bigint",
        "long",
        "int",
        "integer",
        "smallint",
        "short",
        "tinyint",
        "byte",
    ):
        return _cast_if_matches(text, INTEGER_PATTERN, data_type)
    if data_type == "boolean":
        return to_boolean(text)
    return text.try_cast(data_type)
