"""Next-day view forecasts for trending videos.

Growth slows with a video's age and tends to track the previous day's growth. The model is a lookup
table of the median observed growth per cohort. Medians are robust to spikes and drops in view
counts, and computing them over integers makes them deterministic across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.functions.dates import parse_publish_time
from trendlake.session import materialize
from trendlake.snapshots import filter_video_snapshots
from trendlake.sources.inputs import read_input

# Cohort grouping columns, from the most informative level to the global fallback. A forecast uses
# the first level with enough training examples.
_COHORT_LEVELS = (("age", "pace"), ("age",), ("days_charted",), ())
_MIN_EXAMPLES = 20

# Video age is capped at this many days.
_MAX_AGE = 21

# Growth is the log ratio of view counts, quantized to steps of 1 / _GROWTH_STEPS. Pace is the most
# recent daily growth rate, bucketed on a log2 scale.
_GROWTH_STEPS = 1_000
_PACE_BUCKETS_PER_DOUBLING = 4


def daily_views(statistics: DataFrame) -> DataFrame:
    """Return views, next-day views and point-in-time cohort features per video and day."""
    daily_df = (
        filter_video_snapshots(statistics.filter(F.col("views") > 0))
        .groupBy("video_id", "snapshot_date")
        .agg(
            F.max("views").alias("views"),
            F.min(parse_publish_time(F.col("publish_time")))
            .cast("date")
            .alias("published_on"),
        )
    )
    by_date = Window.partitionBy("video_id").orderBy("snapshot_date")
    day = F.col("snapshot_date")
    views = F.col("views")
    age = F.datediff(day, F.min("published_on").over(by_date))
    last_growth = F.log(views / F.lag(views).over(by_date)) / F.datediff(
        day, F.lag(day).over(by_date)
    )
    has_next_day = F.datediff(F.lead(day).over(by_date), day) == 1
    return daily_df.select(
        "video_id",
        day,
        views,
        F.when(has_next_day, F.lead(views).over(by_date)).alias("actual_views"),
        F.when(age >= 0, F.least(age, F.lit(_MAX_AGE))).alias("age"),
        F.least(F.datediff(day, F.min(day).over(by_date)), F.lit(_MAX_AGE)).alias(
            "days_charted"
        ),
        F.floor(_PACE_BUCKETS_PER_DOUBLING * F.log2(last_growth)).alias("pace"),
    )


def _cohort_keys() -> list[Column]:
    """Build one key expression per cohort level, with values such as 'age=3,pace=unknown'."""

    def format_feature(name: str) -> Column:
        return F.concat(
            F.lit(f"{name}="), F.coalesce(F.col(name).cast("string"), F.lit("unknown"))
        )

    return [F.concat_ws(",", *map(format_feature, names)) for names in _COHORT_LEVELS]


def median_growth_by_cohort(train_df: DataFrame) -> DataFrame:
    """Return the median next-day `growth` for each cohort (`situation`) with enough examples."""
    growth_steps = F.round(
        F.log(F.col("actual_views") / F.col("views")) * _GROWTH_STEPS
    ).cast("int")
    return (
        train_df.select(
            F.explode(F.array(*_cohort_keys())).alias("situation"),
            growth_steps.alias("steps"),
        )
        .groupBy("situation", "steps")
        .count()
        .groupBy("situation")
        .agg(
            (F.percentile("steps", 0.5, F.col("count")) / _GROWTH_STEPS).alias(
                "growth"
            ),
            F.sum("count").alias("n_examples"),
        )
        .filter(F.col("n_examples") >= _MIN_EXAMPLES)
        .drop("n_examples")
    )


def forecast_views(statistics: DataFrame, forecast_from: str) -> DataFrame:
    """Forecast next-day views per video and day from `forecast_from` on, training only on earlier data."""
    daily_df = materialize(daily_views(statistics))
    start_date = F.lit(forecast_from).cast("date")
    train_df = daily_df.filter(
        F.col("actual_views").isNotNull()
        & (F.date_add("snapshot_date", 1) < start_date)
    )
    model_df = materialize(median_growth_by_cohort(train_df))
    *cohort_keys, global_key = _cohort_keys()
    forecast_df = daily_df.filter(F.col("snapshot_date") >= start_date)
    for level, key in enumerate(cohort_keys):
        lookup_df = model_df.toDF(f"situation_{level}", f"growth_{level}")
        forecast_df = forecast_df.join(
            lookup_df, key == F.col(f"situation_{level}"), "left"
        )
    global_growth = (
        model_df.filter(F.col("situation") == global_key).select("growth").scalar()
    )
    growth = F.coalesce(
        *(f"growth_{level}" for level in range(len(cohort_keys))),
        global_growth,
        F.lit(0.0),
    )
    return forecast_df.select(
        "video_id",
        "snapshot_date",
        "views",
        "actual_views",
        (F.col("views") * F.exp(growth)).alias("forecast_views"),
    )


def forecast_next_day_views(
    spark: SparkSession, data_dir: str, forecast_from: str = "2024-02-01"
) -> DataFrame:
    """Forecast each trending video's view count for the following day."""
    return forecast_views(
        read_input(spark, data_dir, "video_statistics"), forecast_from
    )
