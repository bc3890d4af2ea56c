"""Test that models beat naive baselines on held-out rows, are deterministic and have no data leakage."""

from collections import Counter
from datetime import date, timedelta
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import NOON, snapshot
from tests.comparing import assert_same_rows, query_duckdb_rows, collect_rows
from trendlake.definitions import load_sql_definitions
from trendlake.models.categories import predict_categories, predict_missing_category
from trendlake.models.forecast import forecast_next_day_views, forecast_views
from trendlake.models.longevity import predict_days_on_chart, predict_stays
from trendlake.models.segments import (
    SCORES,
    segment_videos,
    segment_videos_by_engagement,
)
from trendlake.snapshots import with_snapshot_date
from trendlake.sources.inputs import read_input

# Maps each model job to the reference SQL definition for its non-prediction columns.
FACTS = {
    predict_missing_category: "labelled_videos",
    predict_days_on_chart: "observed_stays",
    forecast_next_day_views: "next_day_views",
    segment_videos_by_engagement: "reaction_scores",
}


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, sample_data):
    return sample_data(request.param)


@pytest.fixture
def statistics(spark, sample_data):
    return with_snapshot_date(
        read_input(spark, sample_data("sf0.01"), "video_statistics")
    )


def run_and_verify_job(spark, job, data_dir) -> list[dict]:
    """Run the job, check all but its last column against the reference SQL, and return its rows."""
    result_df = job(spark, data_dir)
    rows = collect_rows(result_df)
    rows_without_prediction = [
        {name: row[name] for name in result_df.columns[:-1]} for row in rows
    ]
    assert_same_rows(
        rows_without_prediction,
        query_duckdb_rows(load_sql_definitions()[FACTS[job]], data_dir),
    )
    return rows


def split(rows, split_name):
    return [row for row in rows if row["data_split"] == split_name]


def test_category_model_beats_majority_class_baseline(spark, data_dir):
    rows = run_and_verify_job(spark, predict_missing_category, data_dir)
    train_label_counts = Counter(row["known_category"] for row in split(rows, "train"))
    test_rows = split(rows, "test")
    baseline_accuracy = mean(
        row["known_category"] == train_label_counts.most_common(1)[0][0]
        for row in test_rows
    )
    assert (
        mean(row["known_category"] == row["predicted_category"] for row in test_rows)
        >= baseline_accuracy + 0.3
    )
    assert {row["predicted_category"] for row in rows} <= set(train_label_counts)


def test_days_on_chart_model_beats_median_baseline(spark, data_dir):
    rows = run_and_verify_job(spark, predict_days_on_chart, data_dir)
    median_days = median(row["actual_days"] for row in split(rows, "train"))
    test_rows = split(rows, "test")
    baseline_mae = mean(abs(row["actual_days"] - median_days) for row in test_rows)
    assert (
        mean(abs(row["actual_days"] - row["predicted_days"]) for row in test_rows)
        <= 0.9 * baseline_mae
    )


def test_views_forecast_beats_persistence_baseline(spark, data_dir):
    labeled_rows = [
        row
        for row in run_and_verify_job(spark, forecast_next_day_views, data_dir)
        if row["actual_views"]
    ]

    def median_relative_error(column):
        return median(
            abs(row[column] / row["actual_views"] - 1) for row in labeled_rows
        )

    assert median_relative_error("forecast_views") <= 0.6 * median_relative_error(
        "views"
    )


def test_segments_are_compact_and_numbered_by_size(spark, data_dir):
    rows = run_and_verify_job(spark, segment_videos_by_engagement, data_dir)
    points = np.array([[row[score] for score in SCORES] for row in rows])
    segments = np.array([row["segment_no"] for row in rows])
    centroids = np.array(
        [points[segments == segment_no].mean(axis=0) for segment_no in (1, 2, 3, 4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert [segment_no for segment_no, _ in Counter(segments).most_common()] == [
        1,
        2,
        3,
        4,
    ]
    assert np.mean(squared_distances.argmin(axis=1) + 1 == segments) >= 0.99
    assert ((points - centroids[segments - 1]) ** 2).sum() <= 0.35 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize(
    ("job", "is_valid"),
    [
        (predict_missing_category, lambda row: row["predicted_category"] is not None),
        (predict_days_on_chart, lambda row: 1 <= row["predicted_days"] <= 14),
        (forecast_next_day_views, lambda row: row["forecast_views"] > 0),
        (segment_videos_by_engagement, lambda row: 1 <= row["segment_no"] <= 4),
    ],
)
def test_edge_case_rows_get_valid_predictions(spark, odd_data, job, is_valid):
    rows = run_and_verify_job(spark, job, odd_data)
    assert rows and all(map(is_valid, rows))


def test_models_handle_empty_training_set(spark, inputs):
    rows = [snapshot("a", "24.05.02", views=5), snapshot("b", "24.25.02")]
    inputs.add(video_statistics=rows)

    def collect_predictions(job):
        return [row[-1] for row in job(spark, inputs.path).collect()]

    assert collect_predictions(predict_missing_category) == [None, None]
    assert collect_predictions(predict_days_on_chart) == [1.0]
    assert collect_predictions(forecast_next_day_views) == [5.0]


@pytest.mark.parametrize(
    "model",
    [
        lambda df: predict_categories(df, "2024-02-01"),
        lambda df: predict_stays(df, "2024-01-20"),
        lambda df: forecast_views(df, "2024-02-01"),
        lambda df: segment_videos(df, 4),
    ],
    ids=["categories", "stays", "forecast", "segments"],
)
def test_predictions_do_not_depend_on_partitioning(statistics, model):
    original_df = model(statistics)
    repartitioned_df = model(statistics.repartition(5))
    assert sorted(map(tuple, original_df.collect()), key=repr) == sorted(
        map(tuple, repartitioned_df.collect()), key=repr
    )


def test_category_model_does_not_leak_test_labels(statistics):
    def collect_predictions(df):
        return collect_rows(
            predict_categories(df, "2024-02-01").select(
                "video_id", "predicted_category"
            )
        )

    first_load_df = statistics.groupBy("video_id").agg(
        F.min("loaded_at").alias("first_load")
    )
    is_test = F.col("first_load") >= F.lit("2024-02-01").cast("timestamp_ntz")
    relabeled_df = statistics.join(first_load_df, "video_id").withColumn(
        "category_id", F.when(is_test, 777).otherwise(F.col("category_id"))
    )
    assert_same_rows(collect_predictions(relabeled_df), collect_predictions(statistics))


@pytest.mark.parametrize(
    ("model", "day_column", "last_day"),
    [
        (
            lambda df: forecast_views(df, "2024-02-01").drop("actual_views"),
            "snapshot_date",
            date(2024, 2, 1),
        ),
        (lambda df: predict_stays(df, "2024-01-20"), "first_date", date(2024, 1, 25)),
    ],
    ids=["forecast", "stays"],
)
def test_predictions_do_not_leak_future_view_counts(
    statistics, model, day_column, last_day
):
    is_future = F.col("snapshot_date") > last_day
    perturbed_df = statistics.withColumn(
        "views", F.when(is_future, F.col("views") * 9).otherwise(F.col("views"))
    )
    within_cutoff = F.col(day_column) <= last_day
    assert_same_rows(
        collect_rows(model(perturbed_df).filter(within_cutoff)),
        collect_rows(model(statistics).filter(within_cutoff)),
    )


def test_category_prediction_uses_all_title_versions(spark, inputs):
    late_load_at = NOON + timedelta(days=60)
    train_rows = [
        snapshot(f"{word}{n}", title=f"zz {word}", category_id=category_id)
        for category_id, word in enumerate(["cat", "dog"])
        for n in range(5)
    ]
    title_versions = [
        snapshot(word, title=title, loaded_at=late_load_at)
        for word in ("cat", "dog")
        for title in (word, "zz")
    ]
    predictions_df = predict_missing_category(
        spark, inputs.add(video_statistics=train_rows + title_versions)
    )
    assert dict(
        predictions_df.filter("data_split = 'unlabeled'")
        .select("video_id", "predicted_category")
        .collect()
    ) == {"cat": 0, "dog": 1}
