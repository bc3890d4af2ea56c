"""Clean, quote and split free text."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed before writing landing files, the tag delimiter, and the placeholder for a
# video that has no tag list.
DELETED_CHARACTERS = ("\n", '"')
TAG_SEPARATOR = "|"
NO_TAGS = "[none]"


def clean_text(text: Column) -> Column:
    """Remove line feeds and double quotes without inserting spaces. Other characters are unchanged."""
    for character in DELETED_CHARACTERS:
        text = F.replace(text, F.lit(character))
    return text


def format_boolean(flag: Column) -> Column:
    """Format a boolean as 'True' or 'False', as used in landing files."""
    return F.when(flag, "True").when(~flag, "False")


def format_quoted_line(fields: Sequence[Column]) -> Column:
    """Clean and double-quote each field, then join with commas. Nulls become empty strings."""
    cleaned = (clean_text(F.coalesce(field, F.lit(""))) for field in fields)
    return F.concat(F.lit('"'), F.concat_ws('","', *cleaned), F.lit('"'))


def trim_whitespace(text: Column) -> Column:
    """Strip Unicode whitespace from both ends; Spark's `trim` strips only spaces."""
    return F.regexp_replace(text, r"^\p{IsWhite_Space}++|\p{IsWhite_Space}++\z", "")


def join_tags(tags: Column) -> Column:
    """Join a tag array for a landing file. A null array becomes '[none]' and an empty array ''."""
    return F.coalesce(F.array_join(tags, TAG_SEPARATOR), F.lit(NO_TAGS))


def split_tags(tags: Column) -> Column:
    """Split a delimited string into lowercase, space-trimmed tags, keeping duplicates."""
    separator = re.escape(TAG_SEPARATOR)
    is_padded = tags.contains(f" {TAG_SEPARATOR}") | tags.contains(f"{TAG_SEPARATOR} ")
    unpadded = F.when(
        is_padded, F.regexp_replace(tags, f" *{separator} *", TAG_SEPARATOR)
    )
    tokens = F.split(F.lower(F.trim(unpadded.otherwise(tags))), separator)
    return F.array_remove(F.array_remove(tokens, ""), NO_TAGS)
