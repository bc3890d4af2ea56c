"""Find the rows of a large table that may match a batch of any size, without shuffling the table.

The batch's keys form a blocked Bloom filter: each sets three bits of one 64-bit word. The filter is a
table with one row per non-empty word, so its size is bounded and it can always be broadcast. More keys
only raise the false positive rate: about 0.1% at a million keys, and 6% at ten million.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.columns import column

# Maximum number of rows in a filter, each holding two longs. Must be a power of two.
FILTER_WORDS = 1 << 20

# The low bits of a key's hash give its bit positions, six bits each; the bits above give its word index.
_BITS_PER_KEY, _PLACE_DIGITS = 3, 6


def _bloom_word_and_mask(key: Sequence[Column]) -> tuple[Column, Column]:
    key_hash = F.xxhash64(*key)
    mask = F.lit(0).cast("long")
    for i in range(_BITS_PER_KEY):
        bit_position = (
            F.shiftright(key_hash, i * _PLACE_DIGITS).bitwiseAND(63).cast("int")
        )
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
        )
    return (
        F.shiftright(key_hash, _BITS_PER_KEY * _PLACE_DIGITS).bitwiseAND(
            FILTER_WORDS - 1
        ),
        mask,
    )


def split_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may be in `keys_df` and rows whose key definitely is not.

    The key consists of all columns of `keys_df`, and matching is null-safe. Each row is in exactly one result.
    """
    word_index, mask = _bloom_word_and_mask(
        [column(name).cast(df.schema[name].dataType) for name in keys_df.columns]
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.coalesce(F.bit_or(mask), F.lit(0)).alias("_bits")
    )
    word_index, mask = _bloom_word_and_mask([column(name) for name in keys_df.columns])
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_df), might_contain, "semi"), df.join(
        F.broadcast(bloom_df), might_contain, "anti"
    )
