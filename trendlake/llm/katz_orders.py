"""The orders of a Katz model beyond word pairs, in built-in functions only.

Each order multiplies the probability that the order below gives a token by at most two factors:

    P(w | u v) = P(w | v) * alpha(u v)      if the context u v was seen
                          * ratio(u v w)    if the whole n-gram was seen as well

where ratio(u v w) = c*(u v w) / total(u v) / (alpha(u v) * P(w | v)). The recursion of a token thus
unrolls into a sum of logarithms, and all orders share one table that is looked up with one join.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.columns import with_pushdown_barrier
from trendlake.llm.katz_math import MAX_DISCOUNTED_COUNT, good_turing_discounts
from trendlake.operators.joins import join_lookup
from trendlake.session import Steps, materialize

_WORD = r"[^\x20\x09-\x0D]+"


def _ngram_windows(texts: DataFrame, n: int) -> DataFrame:
    """One row per token, with the hashes of its `gram` of n words, its `context` and the `shorter` gram.

    The end of a text is the empty word, and n - 1 of these stand before its first word.
    """
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lowered, F.lit(_WORD), 0)
    end = F.lit("")
    tokens = F.concat(F.array_repeat(end, n - 1), words, F.array(end))
    padded = texts.withColumn("text", with_pushdown_barrier(tokens))
    names = [f"word_{place}" for place in range(n)]
    others = texts.drop("text").columns
    shifted = (
        F.slice("text", place + 1, F.size("text") - (n - 1)) for place in range(n)
    )
    return padded.select(
        *others, F.inline(F.arrays_zip(*shifted)).alias(*names)
    ).select(
        *others,
        F.xxhash64(F.lit("gram"), *names).alias("gram"),
        F.xxhash64(F.lit("context"), *names[:-1]).alias("context"),
        F.xxhash64(F.lit("gram"), *names[1:]).alias("shorter"),
    )


def _good_turing_discount(counts: DataFrame) -> Column:
    """What Good-Turing takes from each `count` of this table."""
    low = (
        counts.filter(F.col("count") <= MAX_DISCOUNTED_COUNT + 1)
        .groupBy("count")
        .agg(F.count("*"))
    )
    by_count = F.lit(good_turing_discounts(dict(low.collect())).tolist())
    return F.get(
        by_count, F.least("count", F.lit(MAX_DISCOUNTED_COUNT + 1)).cast("int")
    )


def _discounted_ngrams(texts: DataFrame, n: int, steps: Steps) -> DataFrame:
    """Each n-gram with its discounted `chance`, and the mass that its context has `left` for the unseen."""
    counts = steps.store(
        _ngram_windows(texts, n).groupBy("gram", "context", "shorter").count()
    )
    counts = counts.withColumn("freed", _good_turing_discount(counts))
    reserve = (F.sum("freed") == 0).cast("int")
    total = F.sum("count") + reserve
    contexts = counts.groupBy("context").agg(
        total.alias("total"), ((F.sum("freed") + reserve) / total).alias("left")
    )
    chance = (F.col("count") - F.col("freed")) / F.col("total")
    grams = join_lookup(counts, contexts, ["context"])
    return steps.store(
        grams.select("gram", "context", "shorter", "left", chance.alias("chance"))
    )


def _backoff_factors(grams: DataFrame, lower: DataFrame, steps: Steps) -> DataFrame:
    """The log10 of alpha for each context of one order, and of the ratio for each of its n-grams."""
    below = lower.select(
        F.col("gram").alias("shorter"), F.col("chance").alias("lower_chance")
    )
    grams = steps.store(join_lookup(grams, below, ["shorter"]))
    log_alpha = F.log10(F.max("left") / (1 - F.sum("lower_chance")))
    contexts = steps.store(grams.groupBy("context").agg(log_alpha.alias("log_alpha")))
    log_ratio = F.log10(F.col("chance") / F.col("lower_chance")) - F.col("log_alpha")
    ratios = join_lookup(grams, contexts, ["context"]).select("gram", log_ratio)
    return ratios.union(contexts).toDF("feature", "log_factor")


def train_backoff_factors(texts: DataFrame, order: int) -> DataFrame:
    """The stored `log_factor` of each `feature`, which is a context or an n-gram of 3 to `order` words."""
    with Steps() as steps:
        seen = [_discounted_ngrams(texts, n, steps) for n in range(2, order + 1)]
        factors = (
            _backoff_factors(grams, lower, steps)
            for lower, grams in zip(seen, seen[1:])
        )
        return materialize(reduce(DataFrame.union, factors))


def backoff_score_terms(texts: DataFrame, factors: DataFrame, order: int) -> DataFrame:
    """Rows of `key` and `score` that add up to what the orders beyond pairs change in each text's score."""
    windows = reduce(
        DataFrame.union, (_ngram_windows(texts, n) for n in range(3, order + 1))
    )
    features = windows.select(
        "key", F.explode(F.array("gram", "context")).alias("feature")
    )
    return join_lookup(features, factors, ["feature"]).select(
        "key", F.col("log_factor").alias("score")
    )
