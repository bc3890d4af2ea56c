"""Join helpers that handle key skew and avoid shuffling wide rows unnecessarily."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions.columns import column, with_pushdown_barrier, quote_text
from trendlake.session import materialize

# Optional column holding the source file path of each scanned row.
INPUT_FILE = "input_file"


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table with one row per key.

    The planner broadcasts the lookup table if it is under the session's broadcast threshold. Otherwise,
    adaptive query execution splits skewed partitions, but only if both sides come directly from a
    shuffle. An aggregate is already partitioned by its keys and would skip that shuffle, so its
    partitioning is hidden from the planner here.
    """
    barrier_df = lookup_df.withColumn(
        join_keys[0], with_pushdown_barrier(column(join_keys[0]))
    )
    return df.join(barrier_df, list(join_keys), how)


def filter_by_files(df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Keep rows whose `input_file` is in `files_df`. All other files are pruned from the scan.

    The paths are collected to the driver, but they never exceed Spark's own file listing for the scan.
    """
    quoted_paths = ", ".join(
        quote_text(path) for (path,) in files_df.select(INPUT_FILE).distinct().collect()
    )
    return df.filter(F.expr(f"{INPUT_FILE} IN ({quoted_paths or 'NULL'})"))


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose key is in `keys_df`. Wide rows are not shuffled if the keys can be broadcast.

    If `df` has an `input_file` column, a key-only scan first finds the matching files, and the
    remaining columns are read only from those.
    """
    keys_df = materialize(keys_df)
    if INPUT_FILE in df.columns:
        matched_df = df.select(*keys_df.columns, INPUT_FILE).join(
            keys_df, keys_df.columns, "semi"
        )
        df = filter_by_files(df, matched_df).drop(INPUT_FILE)
    return df.join(keys_df, keys_df.columns, "semi")
