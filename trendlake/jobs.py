"""Registry of all jobs that can be run by name.

A job takes a SparkSession and a directory of input tables and returns a DataFrame. Jobs that persist
output also take a `Lake`; if none is given, they write to a new lake in the shared directory.
"""

from trendlake.models import categories as category_model
from trendlake.models import forecast, longevity, segments
from trendlake.plans import (
    archive,
    arrivals,
    cataloguing,
    chart_items,
    cleansing,
    column_statistics,
    control_totals,
    dimensions,
    extraction,
    fetching,
    history,
    imports,
    in_place,
    landing,
    normalizing,
    paging,
    publishing,
    quality,
    releasing,
    repairs,
    retention,
    run_files,
    schedule,
    star,
    warehouse,
)
from trendlake.reports import (
    adhoc,
    categories,
    channels,
    drill_downs,
    estimates,
    regions,
    tags,
    videos,
)
from trendlake.streaming import ingest, monitors, polling, serving

JOB_GROUPS = {
    "Extract": (
        fetching.fetch_and_land_charts,
        extraction.extract_chart_pages,
        run_files.land_run_files,
        extraction.landing_object_keys,
        paging.follow_page_tokens,
        paging.chart_positions,
        paging.scan_listed_regions,
        paging.resume_failed_extracts,
        chart_items.flatten_chart_items,
        chart_items.resolve_choice_json,
    ),
    "Land and catalogue": (
        cataloguing.crawl_landing_files,
        in_place.query_landing_in_place,
        column_statistics.profile_landed_columns,
        cataloguing.register_landing_partitions,
        landing.audit_landing_files,
        landing.landing_csv_to_parquet,
        imports.import_history_dump,
        imports.import_response_log,
        arrivals.parse_arrival_events,
        arrivals.reconcile_arrivals,
    ),
    "Dimensions": (
        dimensions.prepare_dimension_documents,
        dimensions.upsert_category_dimension,
        normalizing.normalize_dimension_documents,
        normalizing.evolve_dimension_schema,
        archive.archive_nested_documents,
    ),
    "Cleanse and check": (
        cleansing.cleanse_raw_statistics,
        cleansing.cleanse_table,
        cleansing.apply_column_mapping,
        cleansing.resolve_choice_text,
        cleansing.drop_null_fields,
        cleansing.parse_snapshot_dates,
        cleansing.union_history_and_landing,
        quality.validate_raw_statistics,
        quality.profile_cast_failures,
        quality.snapshot_coverage,
    ),
    "Load and maintain": (
        warehouse.pages_to_warehouse,
        schedule.scheduled_warehouse_loads,
        warehouse.trace_item_losses,
        warehouse.load_warehouse,
        star.load_star_warehouse,
        control_totals.load_with_control_totals,
        warehouse.join_categories_by_region,
        history.dedupe_snapshots,
        history.upsert_statistics,
        history.refresh_daily_summary,
        repairs.backfill_missing_days,
        repairs.mark_removed_videos,
        releasing.publish_checked_release,
        releasing.restore_release,
        publishing.write_with_modes,
        publishing.write_manifest,
        publishing.compact_table,
        retention.list_superseded,
        extraction.export_quoted_lines,
    ),
    "Stream": (
        polling.stream_chart_pages,
        ingest.stream_extract_pages,
        ingest.cleanse_incremental,
        ingest.normalize_on_arrival,
        serving.stream_warehouse_load,
        serving.stream_daily_totals,
        serving.stream_latest_video_state,
        monitors.stream_fetch_error_alerts,
        monitors.stream_notification_lag,
    ),
    "Report": (
        adhoc.adhoc_sql,
        adhoc.sql_video_search,
        drill_downs.serve_drill_downs,
        categories.category_report,
        categories.category_report_from_pages,
        categories.engagement_report,
        categories.category_share_by_week,
        categories.time_to_trend,
        categories.dashboard_cube,
        regions.trend_report,
        regions.chart_turnover,
        regions.publish_time_heatmap,
        regions.region_overlap,
        videos.top_videos_report,
        videos.daily_view_gains,
        videos.trending_streaks,
        videos.video_lifecycle,
        videos.video_metadata_history,
        channels.channel_leaderboard,
        channels.link_renamed_channels,
        tags.tag_report,
        tags.tag_pairs,
        tags.rising_tags,
    ),
    "Estimate and predict": (
        estimates.approx_distinct_videos,
        estimates.approx_rolling_reach,
        estimates.approx_view_quantiles,
        estimates.approx_frequent_tags,
        category_model.predict_missing_category,
        longevity.predict_days_on_chart,
        forecast.forecast_next_day_views,
        segments.segment_videos_by_engagement,
    ),
}

JOBS = {job.__name__: job for group in JOB_GROUPS.values() for job in group}
