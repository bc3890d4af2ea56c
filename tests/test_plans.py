"""Test the physical plan properties that determine whether a job scales to a large cluster."""

import re
from contextlib import ExitStack

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from trendlake.jobs import JOBS, JOB_GROUPS
from trendlake.operators.joins import join_lookup
from trendlake.plans.extraction import build_landing_rows
from trendlake.session import ensure_parallelism, session_setting
from trendlake.sources.inputs import read_input

ANALYSIS_JOBS = [
    job.__name__
    for group in ("Report", "Estimate and predict")
    for job in JOB_GROUPS[group]
]


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final adaptive (AQE) plan, without subquery copies."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("+- == Initial Plan ==")[0]
    )


@pytest.fixture
def plan_of(spark, sample_data):
    with session_setting(spark, "spark.sql.maxMetadataStringLength", "2000"):
        yield lambda job_name: get_final_plan(
            JOBS[job_name](spark, sample_data("sf0.001"))
        )


@pytest.mark.parametrize("name", ANALYSIS_JOBS)
def test_analysis_jobs_avoid_cartesian_joins_and_python_udfs(plan_of, name):
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas", plan_of(name))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("trend_report", {"region", "trending_date", "views"}),
        ("chart_turnover", {"region", "trending_date", "video_id"}),
        ("region_overlap", {"region", "trending_date", "video_id"}),
        ("publish_time_heatmap", {"region", "video_id", "publish_time", "views"}),
        ("tag_report", {"region", "video_id", "channel_title", "tags", "views"}),
    ],
)
def test_reports_scan_history_once_with_column_pruning(plan_of, name, columns):
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan_of(name))
    assert {field.split(":")[0] for field in schema.split(",")} == columns


def test_category_report_pushes_down_region_filter_and_parses_each_page_once(plan_of):
    plan = plan_of("category_report_from_pages")
    assert "In(region_code, [CA,GB,US])" in plan
    assert plan.count("parseJson") == 1
    assert "BroadcastHashJoin" in plan


def test_extraction_needs_no_shuffle(spark, sample_data):
    pages_df = read_input(spark, sample_data("sf0.001"), "chart_pages")
    assert "Exchange" not in get_final_plan(build_landing_rows(pages_df))


def test_ensure_parallelism_repartitions_only_when_cores_would_be_idle(spark):
    cores = spark.sparkContext.defaultParallelism
    assert "Exchange" not in get_final_plan(
        ensure_parallelism(spark.range(0, 100, 1, cores))
    )
    assert ensure_parallelism(spark.range(0, 100, 1, 1)).rdd.getNumPartitions() == cores


def test_top_videos_applies_partial_limit_before_region_shuffle(plan_of):
    limit_below_shuffle = (
        r"Exchange hashpartitioning\(region#\d+, \d+\).*\n.*WindowGroupLimit.*Partial"
    )
    assert re.search(limit_below_shuffle, plan_of("top_videos_report"))


def test_join_lookup_uses_skew_join_when_aggregate_is_too_large_to_broadcast(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    skewed_key = F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id"))
    df = spark.range(0, 60_000, 1, 8).withColumn("key", skewed_key)
    counts_df = df.groupBy("key").count()
    with ExitStack() as stack:
        for setting in settings.items():
            stack.enter_context(session_setting(spark, *setting))
        assert "skew=true" not in get_final_plan(df.join(counts_df, "key"))
        assert "skew=true" in get_final_plan(join_lookup(df, counts_df, ["key"]))


@pytest.mark.parametrize(
    ("job", "wide_column"),
    [("normalize_dimension_documents", "body"), ("upsert_statistics", "description")],
)
def test_load_scans_wide_input_once_across_writes(
    spark, odd_data, monkeypatch, job, wide_column
):
    scans = []

    def record_scans(write):
        def wrapper(writer, *args, **kwargs):
            plan = writer._df._jdf.queryExecution().executedPlan().toString()
            scans.extend(
                re.findall(rf"FileScan parquet \[[^\]]*\b{wide_column}#.*", plan)
            )
            return write(writer, *args, **kwargs)

        return wrapper

    for method_name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter,
            method_name,
            record_scans(getattr(DataFrameWriter, method_name)),
        )
    with session_setting(spark, "spark.sql.maxMetadataStringLength", "2000"):
        JOBS[job](spark, odd_data)
    assert (
        sum("dimension_docs" in scan or "raw_statistics" in scan for scan in scans) == 1
    )
