"""Predict how long a video stays on a chart from its first-day metrics."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.functions.dates import parse_publish_time
from trendlake.session import materialize
from trendlake.snapshots import SNAPSHOT_KEY, filter_video_snapshots
from trendlake.sources.inputs import read_input

HORIZON_DAYS = 14

_ENGAGEMENT_COLUMNS = ("likes", "dislikes", "comment_count")
_COUNT_COLUMNS = ("views", *_ENGAGEMENT_COLUMNS)

# Keeps the fit well defined when a feature has zero variance.
_RIDGE_PENALTY = 1e-4

# Floating-point sums depend on row order, so round the weights well above that error for reproducibility.
_WEIGHT_DIGITS = 6


def get_chart_debuts(statistics: DataFrame) -> DataFrame:
    """Return the debut date, debut counts and age, and days on chart within the horizon per region and video."""
    published_on = F.min(parse_publish_time(F.col("publish_time"))).cast("date")
    daily_df = (
        filter_video_snapshots(statistics)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.datediff("snapshot_date", published_on).alias("age"),
            *(F.max(c).alias(c) for c in _COUNT_COLUMNS),
        )
    )
    first_date = F.min("snapshot_date").over(Window.partitionBy("region", "video_id"))
    days_since_debut = F.datediff("snapshot_date", "first_date")
    return (
        daily_df.withColumn("first_date", first_date)
        .groupBy("region", "video_id", "first_date")
        .agg(
            F.max("snapshot_date").alias("last_date"),
            F.count_if(days_since_debut < HORIZON_DAYS)
            .cast("int")
            .alias("actual_days"),
            *(
                F.max(F.when(days_since_debut == 0, F.col(name))).alias(name)
                for name in ("age", *_COUNT_COLUMNS)
            ),
        )
    )


def _build_features() -> dict[str, Column]:
    """Build first-day features: log views, log engagement rates and inverse age (`youth`).

    Missing values are imputed with 0 and flagged in an indicator column. Inverse age is included
    because the same view count is a stronger signal for a newer video.
    """

    def positive_or_null(name: str) -> Column:
        return F.when(F.col(name) > 0, F.col(name))

    raw_features = {
        "log_views": F.log(positive_or_null("views")),
        "youth": 1 / positive_or_null("age"),
        **{
            f"log_{name}_rate": F.log(
                positive_or_null(name) / positive_or_null("views")
            )
            for name in _ENGAGEMENT_COLUMNS
        },
    }
    features = {}
    for name, value in raw_features.items():
        features[name] = F.coalesce(value, F.lit(0.0))
        features[f"lacks_{name}"] = value.isNull().cast("double")
    return features


def _fit_log_days(train_df: DataFrame) -> Column:
    """Fit a regression on log days on chart, which targets the median rather than the mean."""
    features = _build_features()
    labeled_df = train_df.select(
        F.log("actual_days").alias("label"),
        *(value.alias(name) for name, value in features.items()),
    )
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(labeled_df)
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(assembled_df)
    intercept, *weights = (
        round(float(w), _WEIGHT_DIGITS) for w in [model.intercept, *model.coefficients]
    )
    return sum(
        (value * weight for value, weight in zip(features.values(), weights)),
        F.lit(intercept),
    )


def predict_stays(statistics: DataFrame, test_from: str) -> DataFrame:
    """Predict days on chart for debuts with a fully observed horizon, training on those before `test_from`."""
    debuts_df = materialize(get_chart_debuts(statistics))
    max_date = debuts_df.agg(F.max("last_date")).first()[0]
    is_train = F.col("first_date") < F.lit(test_from).cast("date")
    observed_df = debuts_df.filter(
        F.datediff(F.lit(max_date), "first_date") >= HORIZON_DAYS - 1
    )

    train_df = observed_df.filter(is_train)
    min_days, max_days = train_df.agg(
        F.min("actual_days"), F.max("actual_days")
    ).first()
    prediction = (
        F.lit(float(min_days or 1))
        if min_days == max_days
        else F.round(F.exp(_fit_log_days(train_df)))
    )
    return observed_df.select(
        "region",
        "video_id",
        "first_date",
        F.when(is_train, "train").otherwise("test").alias("data_split"),
        "actual_days",
        F.least(F.greatest(prediction, F.lit(1.0)), F.lit(float(HORIZON_DAYS))).alias(
            "predicted_days"
        ),
    )


def predict_days_on_chart(
    spark: SparkSession, data_dir: str, test_from: str = "2024-01-20"
) -> DataFrame:
    """Predict how many of its first fourteen days each video stays on a region's chart."""
    return predict_stays(read_input(spark, data_dir, "video_statistics"), test_from)
