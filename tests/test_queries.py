"""Compare each built-in query that is expressible in SQL with its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from oreflow.queries import (
    gold,
    inventory,
    jobs,
    monitoring,
    sales,
    silver,
    snapshots,
    uploads,
)
from tests.support import assert_matches_sql, collect_rows, run_duckdb

REFERENCE_SQL = {
    jobs.archive_raw_table: jobs.STAGED_ORDER_TEXTS_SQL,
    jobs.archive_raw_query: jobs.ACTIVE_ORDER_TEXTS_SQL,
    silver.silver_orders: silver.SILVER_ORDERS_SQL,
    silver.silver_from_staging: silver.SILVER_FROM_STAGING_SQL,
    silver.cleaning_loss_report: silver.CLEANING_LOSS_REPORT_SQL,
    silver.load_serving_silver: silver.SERVED_SILVER_SQL,
    silver.normalize_phones: silver.PLAIN_PHONES_SQL,
    silver.enrich_region_names: silver.REGION_NAMES_SQL,
    silver.check_required_fields: silver.REQUIRED_FIELD_GAPS_SQL,
    gold.gold_daily: gold.GOLD_DAILY_SQL,
    gold.gold_weekly: gold.GOLD_WEEKLY_SQL,
    gold.gold_monthly: gold.GOLD_MONTHLY_SQL,
    gold.gold_yearly: gold.GOLD_YEARLY_SQL,
    gold.gold_by_region: gold.GOLD_BY_REGION_SQL,
    gold.gold_by_category: gold.GOLD_BY_CATEGORY_SQL,
    gold.check_gold_summaries: gold.SUMMARY_RECONCILIATION_SQL,
    sales.sales_kpis: sales.SALES_KPIS_SQL,
    sales.revenue_by_category: sales.REVENUE_BY_CATEGORY_SQL,
    sales.revenue_by_region: sales.REVENUE_BY_REGION_SQL,
    sales.orders_by_region: sales.ORDERS_BY_REGION_SQL,
    sales.top_categories: sales.TOP_CATEGORIES_SQL,
    sales.daily_revenue_trend: sales.DAILY_REVENUE_TREND_SQL,
    sales.daily_sales_table: sales.DAILY_SALES_TABLE_SQL,
    sales.revenue_last_7_days: sales.REVENUE_LAST_7_DAYS_SQL,
    sales.weekly_revenue: sales.WEEKLY_REVENUE_SQL,
    sales.monthly_revenue: sales.MONTHLY_REVENUE_SQL,
    sales.yearly_revenue: sales.YEARLY_REVENUE_SQL,
    sales.order_status_mix: sales.ORDER_STATUS_MIX_SQL,
    sales.region_value_stats: sales.REGION_VALUE_STATS_SQL,
    sales.metric_query: sales.QUARTERLY_REGION_SALES_SQL,
    snapshots.read_latest_snapshot: snapshots.LATEST_SNAPSHOT_SQL,
    snapshots.read_snapshot_on_date: snapshots.SNAPSHOTS_ON_DATES_SQL,
    snapshots.read_snapshot_by_run: snapshots.SNAPSHOT_BY_RUN_SQL,
    snapshots.union_runs_of_date: snapshots.RUNS_OF_DATE_SQL,
    snapshots.snapshot_new_rows: snapshots.SNAPSHOT_NEW_ROWS_SQL,
    snapshots.snapshot_changed_rows: snapshots.SNAPSHOT_CHANGED_ROWS_SQL,
    snapshots.snapshot_row_delta: snapshots.SNAPSHOT_ROW_DELTA_SQL,
    snapshots.audit_rows_by_source: snapshots.ROWS_BY_SOURCE_SQL,
    snapshots.merge_snapshots: snapshots.CURRENT_STATE_SQL,
    snapshots.upsert_gold_daily: snapshots.RESTATED_DAYS_SQL,
    snapshots.backfill_snapshots: snapshots.BACKFILL_LOG_SQL,
    snapshots.read_gold_bundle: snapshots.NEWEST_RUN_SUMMARIES_SQL,
    inventory.list_partitions: inventory.PARTITIONS_SQL,
    inventory.latest_snapshot_objects: inventory.LATEST_SNAPSHOT_OBJECTS_SQL,
    inventory.expired_snapshot_objects: inventory.EXPIRED_SNAPSHOTS_SQL,
    inventory.resolve_gold_bundle: inventory.GOLD_BUNDLES_SQL,
    inventory.audit_lake_layers: inventory.LAYER_AUDIT_SQL,
    inventory.audit_run_lineage: inventory.RUN_LINEAGE_SQL,
    inventory.catalog_lake_objects: inventory.OBJECT_CATALOG_SQL,
    uploads.discover_csv_files: uploads.CSV_FILES_SQL,
    uploads.pending_upload_queue: uploads.PENDING_UPLOAD_QUEUE_SQL,
    monitoring.system_pulse: monitoring.SYSTEM_PULSE_SQL,
    monitoring.run_throughput: monitoring.RUN_THROUGHPUT_SQL,
    monitoring.recent_runs: monitoring.RECENT_RUNS_SQL,
    monitoring.recent_failed_runs: monitoring.RECENT_FAILED_RUNS_SQL,
    monitoring.run_success_rate: monitoring.RUN_SUCCESS_RATE_SQL,
    monitoring.time_since_last_success: monitoring.TIME_SINCE_LAST_SUCCESS_SQL,
    monitoring.run_status_mix: monitoring.RUN_STATUS_MIX_SQL,
    monitoring.csv_quality_over_time: monitoring.CSV_QUALITY_OVER_TIME_SQL,
    monitoring.csv_quality_summary: monitoring.CSV_QUALITY_SUMMARY_SQL,
    monitoring.csv_status_mix: monitoring.CSV_STATUS_MIX_SQL,
    monitoring.recent_upload_events: monitoring.RECENT_UPLOAD_EVENTS_SQL,
    monitoring.failed_uploads: monitoring.FAILED_UPLOADS_SQL,
    monitoring.stuck_uploads: monitoring.STUCK_UPLOADS_SQL,
    monitoring.detect_slow_runs: monitoring.SLOW_RUNS_SQL,
    monitoring.audit_upload_logs: monitoring.UPLOAD_LOG_AUDIT_SQL,
}
# These queries run the full table job, which rejects an empty source.
TABLE_JOB_REFERENCE_SQL = {
    jobs.medallion_run: jobs.ORDER_SUMMARIES_SQL,
    jobs.table_job_log: jobs.TABLE_JOB_LOG_SQL,
    jobs.medallion_run_unit_price: jobs.UNIT_PRICE_SUMMARIES_SQL,
    jobs.medallion_run_custom_steps: jobs.CUSTOM_ORDER_SUMMARIES_SQL,
    jobs.run_user_block: jobs.CARRIER_REPORT_SQL,
    jobs.ad_hoc_serving_sql: jobs.SALES_AND_RUNS_BY_MONTH_SQL,
}


def name_of(query):
    return query.__name__


@pytest.fixture(scope="module")
def comparisons(request, spark, folders):
    """Return futures for the selected comparisons, run concurrently because one small query leaves most cores idle."""

    def compare(query, tables):
        assert_matches_sql(
            query(spark, folders[tables]), REFERENCE_SQL[query], folders[tables]
        )

    cases = (
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    with ThreadPoolExecutor(4) as pool:
        return {
            (case["query"], case["tables"]): pool.submit(compare, **case)
            for case in cases
        }


@pytest.mark.parametrize("tables", ["usual", "odd", "empty"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=name_of)
def test_query_matches_reference_sql(comparisons, query, tables):
    comparisons[query, tables].result()


@pytest.mark.parametrize("query", TABLE_JOB_REFERENCE_SQL, ids=name_of)
def test_table_job_matches_reference_sql(spark, folders, query):
    assert_matches_sql(
        query(spark, folders["odd"]), TABLE_JOB_REFERENCE_SQL[query], folders["odd"]
    )


@pytest.mark.parametrize("tables", ["usual", "odd", "empty"])
def test_reprocess_snapshot_assigns_single_new_run_id(spark, folders, tables):
    result_df = snapshots.reprocess_snapshot(spark, folders[tables])
    assert_matches_sql(
        result_df.drop("_pipeline_run_id"),
        snapshots.REPROCESSED_ROWS_SQL,
        folders[tables],
    )
    new_ids = {
        run_id for (run_id,) in collect_rows(result_df.select("_pipeline_run_id"))
    }
    old_ids = run_duckdb(
        "SELECT DISTINCT _pipeline_run_id FROM bronze_orders", folders[tables]
    )[0].to_pylist()
    assert len(new_ids - {"", None, *old_ids}) == len(new_ids) == (tables != "empty")


@pytest.mark.parametrize(
    ("query", "column", "newest_first"),
    [
        (monitoring.run_throughput, "started_at", False),
        (monitoring.csv_quality_over_time, "processed_at", False),
        (monitoring.failed_uploads, "processed_at", True),
    ],
)
def test_time_series_are_sorted_by_timestamp(
    spark, folders, query, column, newest_first
):
    timestamps = query(spark, folders["usual"]).toArrow()[column].to_pylist()
    assert timestamps == sorted(timestamps, reverse=newest_first)
