"""Build and parse the object keys of landing files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendlake.functions.dates import format_run_stamp, parse_run_stamp

# Object key template. Placeholders: lowercase region, run timestamp, region code.
LANDING_KEY_FORMAT = "region=%s/%s_%s_videos.csv"


def build_landing_key(region_code: Column, run_at: Column) -> Column:
    """For example 'region=us/240105060708_US_videos.csv'."""
    run_stamp = format_run_stamp(run_at)
    return F.format_string(
        LANDING_KEY_FORMAT, F.lower(region_code), run_stamp, region_code
    )


def extract_key_region(key: Column, prefix: str = "") -> Column:
    """Extract CODE from a key that starts with '<prefix>region=CODE/', else return null."""
    return F.nullif(
        F.regexp_extract(key, rf"^\Q{prefix}\Eregion=([^/]+)/", 1), F.lit("")
    )


def key_run_time(key: Column) -> Column:
    """Parse the run timestamp at the start of the file name, or return null if there is none."""
    return parse_run_stamp(
        F.regexp_extract(F.substring_index(key, "/", -1), r"^(\d{12})_", 1)
    )


def decode_object_key(key: Column) -> Column:
    """URL-decode an object key from an event notification: '+' is a space and %XX are UTF-8 bytes.

    A '%' that does not start an escape sequence is preserved, and invalid bytes become U+FFFD.
    """
    escaped = F.regexp_replace(key, r"%(?!\p{XDigit}{2})", "%25")
    # Unicode recommends one U+FFFD per byte of an encoded surrogate; Java would emit only one in total.
    return F.url_decode(F.regexp_replace(escaped, r"(?i)%ED(?=%[AB])", "%FF"))


def relative_file_key(root: str) -> Column:
    """Return the path of each row's source file, relative to the fully qualified `root`.

    The key is derived from file metadata, so Spark prunes files that fail a filter on it without
    opening them.
    """
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return F.substr(F.regexp_replace(path, "^(\\w+):///", "$1:/"), F.lit(len(root) + 2))
