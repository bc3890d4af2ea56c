"""Extract values from the JSON variants produced by `operators.documents.parse_documents`.

A variant preserves a number's value but not its literal form: 1.50 would be written as '1.5', and
1000.0 would look like an integer. Such numbers are therefore parsed as strings with a marker prefix,
which the functions here strip. A real string that starts with the marker is escaped with a second one.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendlake.functions.casts import to_bigint

# A Unicode noncharacter, reserved for internal use by applications.
_NUMBER_MARKER = "\ufdd0"

_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"'
_STRING = f'"{_REST_OF_STRING}'
_UNMARKED_OR_KEY = (
    rf'"(?!{_NUMBER_MARKER}|\\u(?i:fdd0)){_REST_OF_STRING}|{_STRING}(?=\s*+:)'
)
_NEXT_MARKED_STRING = rf'\G((?:[^"]++|{_UNMARKED_OR_KEY})*+)"({_REST_OF_STRING})'
_EXACT_INTEGER = r"(?!-0)-?\d{1,38}+(?![\d.eE])"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?"
_VALUE_END = r"(?=\s*+[,\]}])"
_MAYBE_LOSSY_NUMBER = rf"\d(?:[.eE][-+\deE]++|\d{{38,}}+|(?<=-0)){_VALUE_END}"
_NEXT_LOSSY_NUMBER = (
    rf'\G((?:[^"\d-]++|{_STRING}|{_EXACT_INTEGER})*+)({_NUMBER}){_VALUE_END}'
)

# JSON type names, keyed by the first three characters of the variant type name.
_JSON_TYPE_NAMES = {
    "VOI": "null",
    "BOO": "boolean",
    "BIG": "long",
    "DEC": "double",
    "DOU": "double",
    "STR": "string",
    "ARR": "array",
    "OBJ": "object",
}


def escape_number_markers(text: Column) -> Column:
    """Escape leading markers in JSON string values so they are not mistaken for marked numbers."""
    may_have_marker = (
        text.contains(_NUMBER_MARKER) | text.contains("\\uf") | text.contains("\\uF")
    )
    return F.when(
        may_have_marker,
        F.regexp_replace(text, _NEXT_MARKED_STRING, f'$1"{_NUMBER_MARKER}$2'),
    ).otherwise(text)


def _is_marked_number(text: Column) -> Column:
    return text.startswith(_NUMBER_MARKER) & ~text.startswith(_NUMBER_MARKER * 2)


def _strip_marker(text: Column) -> Column:
    return F.when(text.startswith(_NUMBER_MARKER), F.substr(text, F.lit(2))).otherwise(
        text
    )


def preserve_number_literals(text: Column) -> Column:
    """Rewrite JSON numbers as marked strings wherever parsing could change their literal form."""
    marked = F.regexp_replace(text, _NEXT_LOSSY_NUMBER, f'$1"{_NUMBER_MARKER}$2"')
    return F.when(text.rlike(_MAYBE_LOSSY_NUMBER), marked).otherwise(text)


def json_member(value: Column, path: Sequence[str]) -> Column:
    """Return the value at a path of object keys, or null if the path does not exist."""
    if all(re.fullmatch(r"\w+", key) for key in path):
        return F.try_variant_get(value, "$." + ".".join(path), "variant")
    for key in path:
        value = F.try_element_at(json_members(value), F.lit(key))
    return value


def json_members(value: Column) -> Column:
    """Cast a JSON object to a map of variants, or return null for any other type."""
    return value.try_cast("map<string, variant>")


def is_json_object(value: Column) -> Column:
    """Return whether the value is a JSON object, including an empty one."""
    return value.try_cast("struct<>").isNotNull()


def is_json_value(value: Column) -> Column:
    """Return whether the value is neither SQL null nor JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def json_elements(value: Column) -> Column:
    """Cast a JSON array to an array of variants, or return null for any other type."""
    return value.try_cast("array<variant>")


def variant_type_name(value: Column) -> Column:
    """Return the `json_type_name` of a plain variant that has no marked numbers."""
    type_names = F.create_map(
        *(F.lit(part) for entry in _JSON_TYPE_NAMES.items() for part in entry)
    )
    return F.try_element_at(type_names, F.substring(F.schema_of_variant(value), 1, 3))


def json_type_name(value: Column) -> Column:
    """Return 'null', 'boolean', 'long', 'double', 'string', 'array' or 'object', or null if missing.

    'long' is a 64-bit integer literal and 'double' is any other number.
    """
    text = value.try_cast("string")
    return F.when(
        _is_marked_number(text),
        F.when(text == f"{_NUMBER_MARKER}-0", "long").otherwise("double"),
    ).otherwise(variant_type_name(value))


def json_scalar(value: Column) -> Column:
    """Return a JSON string, number or boolean as a string, else null. Numbers keep their literal form."""
    is_nested = is_json_object(value) | json_elements(value).isNotNull()
    return F.when(is_nested, None).otherwise(_strip_marker(value.try_cast("string")))


def json_string(value: Column) -> Column:
    """Return the value if it is a JSON string, else null."""
    text = value.try_cast("string")
    return F.when(
        (F.schema_of_variant(value) == "STRING") & ~_is_marked_number(text),
        _strip_marker(text),
    )


def json_bigint(value: Column) -> Column:
    """Parse a JSON number or string as a 64-bit integer, or return null if invalid."""
    return to_bigint(json_scalar(value))


def json_text(value: Column) -> Column:
    """Convert the value like `json_scalar`, but serialize arrays and objects as JSON."""
    marked_value_pattern = rf'(?<=[\[:,])(?:"{_NUMBER_MARKER}([-\d][^"]*+)"|("){_NUMBER_MARKER}({_NUMBER_MARKER}{_REST_OF_STRING}))(?!:)'
    unmarked = F.regexp_replace(
        value.try_cast("string"), marked_value_pattern, "$1$2$3"
    )
    return F.coalesce(json_scalar(value), unmarked)
