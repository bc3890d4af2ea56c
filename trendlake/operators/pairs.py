"""Exact basket co-occurrence counts for frequent item pairs.

Three optimizations avoid enumerating every pair in every basket:

* Items below the support threshold are filtered out first.
* Identical baskets are deduplicated, paired once and weighted by their count.
* A pair that reaches the threshold k also occurs outside its items' k - 1 widest baskets, so those
  are only probed for pairs found elsewhere (prefix filtering, Chaudhuri et al., 2006). A wide
  basket that still has to be paired is split into blocks, which are combined in separate tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.operators.ranking import top_n_per_group
from trendlake.session import materialize, run_concurrently

# Target number of items collected into one row. Baskets with more items are considered wide.
BLOCK_SIZE = 256


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    weighted = blocks.groupBy("items").agg(F.count("*").alias("n"))
    exploded = weighted.select("*", F.posexplode("items").alias("position", "a"))
    subsequent_items = F.slice("items", F.col("position") + 2, F.size("items"))
    return exploded.select("a", F.explode(subsequent_items).alias("b"), "n")


def _collect_items(basket_items: DataFrame, *keys: str) -> DataFrame:
    return basket_items.groupBy(*keys).agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )


def _pairs_by_blocks(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Generate pairs for baskets of known `width`, without collecting a whole basket into one row."""
    n_blocks = F.ceil(F.col("width") / block_size)
    bucketed = basket_items.withColumn("block", F.pmod(F.xxhash64("item"), n_blocks))
    blocks = _collect_items(bucketed, "basket", "block")
    preceding_block = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("block") - 1))
    replicated_blocks = blocks.filter(F.col("block") > 0).select(
        "basket", preceding_block.alias("block"), F.col("items").alias("others")
    )
    cross_block_pairs = (
        blocks.join(replicated_blocks, ["basket", "block"])
        .select(F.explode("items").alias("item"), "others")
        .select("item", F.explode("others").alias("other"))
        .select(
            F.least("item", "other").alias("a"),
            F.greatest("item", "other").alias("b"),
            F.lit(1).alias("n"),
        )
    )
    return _pairs_within_blocks(blocks).unionByName(cross_block_pairs)


def _probe_deferred_baskets(
    candidates: DataFrame, deferred: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Find occurrences of candidate pairs in the baskets deferred for either of their items."""
    pair_orderings = F.array(
        F.struct(F.col("a").alias("item"), F.col("b").alias("other")),
        F.struct(F.col("b").alias("item"), F.col("a").alias("other")),
    )
    return (
        candidates.select("a", "b", F.inline(pair_orderings))
        .join(deferred, "item")
        .join(
            basket_items.select("basket", F.col("item").alias("other")),
            ["basket", "other"],
            "semi",
        )
        .select("a", "b", "basket")
        .distinct()
        .select("a", "b", F.lit(1).alias("n"))
    )


def _sum_pair_counts(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("a", "b").agg(F.sum("n").alias("n"))


def _count_with_wide_baskets(
    basket_items: DataFrame, wide_baskets: DataFrame, min_baskets: int, block_size: int
) -> DataFrame:
    narrow_df = basket_items.join(wide_baskets, "basket", "anti")
    wide_df = materialize(basket_items.join(wide_baskets, "basket"))
    widest_first = [F.desc("width"), F.asc("basket")]
    deferred = top_n_per_group(wide_df, ["item"], widest_first, min_baskets - 1).select(
        "item", "basket"
    )
    wide_pairs = _pairs_by_blocks(
        wide_df.join(deferred, ["item", "basket"], "anti"), block_size
    )
    candidates = materialize(
        _sum_pair_counts(
            _pairs_within_blocks(_collect_items(narrow_df, "basket")).unionByName(
                wide_pairs
            )
        )
    )
    return _sum_pair_counts(
        candidates.unionByName(_probe_deferred_baskets(candidates, deferred, wide_df))
    )


def frequent_pairs(
    basket_items: DataFrame, min_baskets: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return item pairs `a` < `b` that co-occur in at least `min_baskets` baskets.

    Includes basket counts for the pair (`n_both`), each item (`n_a`, `n_b`) and overall (`n_baskets`).
    `basket_items` has one row per `basket` and `item`. It is read several times, so materialize it first.
    """
    item_counts = (
        basket_items.groupBy("item").count().filter(F.col("count") >= min_baskets)
    )
    basket_widths = basket_items.groupBy("basket").agg(F.count("*").alias("width"))
    frequent_counts, (n_baskets, max_width) = run_concurrently(
        basket_items.sparkSession,
        lambda: materialize(item_counts),
        basket_widths.agg(F.count("*"), F.max("width")).first,
    )
    frequent_items = basket_items.join(frequent_counts, "item", "semi")
    if n_baskets and max_width > block_size:
        wide_baskets = materialize(basket_widths.filter(F.col("width") > block_size))
        pairs = _count_with_wide_baskets(
            frequent_items, wide_baskets, min_baskets, block_size
        )
    else:
        pairs = _sum_pair_counts(
            _pairs_within_blocks(_collect_items(frequent_items, "basket"))
        )
    return (
        pairs.filter(F.col("n") >= min_baskets)
        .join(frequent_counts.toDF("a", "n_a"), "a")
        .join(frequent_counts.toDF("b", "n_b"), "b")
        .select("a", "b", F.col("n").alias("n_both"), "n_a", "n_b")
        .withColumn("n_baskets", F.lit(n_baskets).cast("bigint"))
    )
