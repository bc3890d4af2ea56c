"""Predict a video's category from its text, for videos that the category join would drop."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.session import Steps, broadcast_if_small, materialize
from trendlake.sources.inputs import read_input

TEXT_COLUMNS = ("title", "tags", "description", "channel_title")

# Number of feature hashing buckets. Bounds a video's row size however many text versions it has.
N_FEATURES = 1 << 16

# Weights are fixed-point multiples of this unit, so their sums do not depend on row order.
_WEIGHT_UNIT = 1e-9


def _words() -> Column:
    """Tokenize all text columns and append the full channel name as an extra token."""
    text = F.lower(F.concat_ws(" ", *TEXT_COLUMNS))
    words = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]++"), 0)
    return F.concat(words, F.array(F.concat_ws(":", F.lit("channel"), "channel_title")))


def labelled_videos(statistics: DataFrame, test_from: str) -> DataFrame:
    """Return each video's most frequent category and its `data_split`."""
    per_category = (
        statistics.filter(F.col("video_id").isNotNull())
        .groupBy("video_id", "category_id")
        .agg(F.count("*").alias("n_rows"), F.min("loaded_at").alias("loaded_at"))
    )
    sort_key = F.when(
        F.col("category_id").isNotNull(), F.struct(-F.col("n_rows"), "category_id")
    )
    known_category = F.min(sort_key)["category_id"]
    split = (
        F.when(known_category.isNull(), "unlabeled")
        .when(F.min("loaded_at") < F.lit(test_from).cast("timestamp_ntz"), "train")
        .otherwise("test")
    )
    return per_category.groupBy("video_id").agg(
        known_category.alias("known_category"), split.alias("data_split")
    )


def extract_video_words(statistics: DataFrame) -> DataFrame:
    """Return each video's distinct hashed `words` across all versions of its text columns."""
    versions = (
        statistics.filter(F.col("video_id").isNotNull())
        .select("video_id", *TEXT_COLUMNS)
        .distinct()
    )
    words = versions.select(
        "video_id", F.explode(F.array_distinct(_words())).alias("word")
    )
    return words.groupBy("video_id").agg(
        F.collect_set(F.pmod(F.xxhash64("word"), F.lit(N_FEATURES))).alias("words")
    )


def _fixed_point_log(value: Column) -> Column:
    return F.round(F.log(value) / _WEIGHT_UNIT).cast("bigint")


def compute_category_weights(counts: DataFrame) -> DataFrame:
    """Compute model weights per (`word`, `category`) from the materialized video `count` of each pair.

    Each word in a video contributes the negative log of its smoothed frequency in all other
    categories. Dropping the term common to all categories leaves the category's `base`, plus a `gain`
    if the word occurs in that category. This keeps the table sparse, so it scales to many categories.
    """
    n_words = counts.agg(F.sum("count")).first()[0] or 0
    word_totals = counts.groupBy("word").agg(F.sum("count").alias("total"))
    base_weights = counts.groupBy("category").agg(
        _fixed_point_log(n_words - F.sum("count") + N_FEATURES).alias("base")
    )
    gain = _fixed_point_log(
        (F.col("total") + 1) / (F.col("total") - F.col("count") + 1)
    )
    joined = counts.join(word_totals, "word").join(base_weights, "category")
    return joined.select("word", "category", "base", gain.alias("gain"))


def predict_categories(statistics: DataFrame, test_from: str) -> DataFrame:
    """Train naive Bayes on videos first loaded before `test_from`, then predict for all videos.

    Complement naive Bayes (Rennie et al., 2003) keeps large categories from dominating small ones.
    Training only counts words, so the model is independent of partitioning. Ties are broken by the
    smallest category id.
    """
    videos = materialize(
        labelled_videos(statistics, test_from).join(
            extract_video_words(statistics), "video_id"
        )
    )
    words = videos.select(
        "*", F.size("words").alias("n_words"), F.explode("words").alias("word")
    )
    train_words = words.filter(F.col("data_split") == "train")
    with Steps() as steps:
        counts = steps.store(
            train_words.groupBy(
                "word", F.col("known_category").alias("category")
            ).count()
        )
        weights = materialize(compute_category_weights(counts))
    # Among categories sharing no words with a video, only the one with the highest base can rank first.
    sorted_by_base = weights.select("category", "base").orderBy(
        F.desc("base"), "category"
    )
    fallback_category, fallback_base = sorted_by_base.first() or (None, 0)
    scores = (
        words.join(broadcast_if_small(weights), "word")
        .groupBy("video_id", "category")
        .agg((F.sum("gain") + F.max(F.col("n_words") * F.col("base"))).alias("score"))
        .union(
            videos.select(
                "video_id",
                F.lit(fallback_category),
                F.size("words").cast("bigint") * fallback_base,
            )
        )
    )
    prediction = F.min(F.struct(-F.col("score"), "category"))["category"].alias(
        "predicted_category"
    )
    return videos.drop("words").join(
        scores.groupBy("video_id").agg(prediction), "video_id"
    )


def predict_missing_category(
    spark: SparkSession, data_dir: str, test_from: str = "2024-02-01"
) -> DataFrame:
    """Train a classifier on video text and predict a category for every video, labelled or not."""
    return predict_categories(
        read_input(spark, data_dir, "video_statistics"), test_from
    )
