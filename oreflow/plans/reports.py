"""Registry of named reports and audits over the data stored in a lake."""

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from oreflow.operators import (
    checks,
    estimates,
    history,
    inventory,
    lineage,
    monitoring,
    sales_reports,
    upload_rows,
)
from oreflow.operators.upload_queue import Scope, assign_queue_order, find_pending_files
from oreflow.plans import analysis
from oreflow.sources.inbox import FolderInbox
from oreflow.storage.contents import LakeInventory
from oreflow.storage.run_log import RunLog
from oreflow.storage.serving import Serving
from oreflow.storage.snapshots import Lake
from oreflow.storage.uploads import UploadStore


@dataclass(frozen=True)
class Stored:
    """Report context: a lake and the reference time ``now``. Per-source reports need ``dataset``; a few need ``inbox``."""

    lake: Lake
    now: dt.datetime
    dataset: str | None = None
    inbox: str | None = None

    @property
    def serving(self) -> Serving:
        return Serving(self.lake, _require_value(self.dataset, "a dataset"))

    @property
    def last_week(self) -> monitoring.TimeRange:
        return monitoring.TimeRange.last_days(7, until=self.now)

    @cached_property
    def contents(self) -> LakeInventory:
        return LakeInventory(self.lake)

    def served(self, table: str) -> DataFrame:
        return self.serving.current(table)

    def uploads(self, table: str) -> DataFrame:
        return UploadStore(self.lake).read(table)

    def uploaded_rows(self) -> DataFrame:
        return UploadStore(self.lake).silver.all()

    def inbox_files(self) -> DataFrame:
        return FolderInbox(
            self.lake.spark, _require_value(self.inbox, "an inbox")
        ).versions(Scope(), self.uploads("ledger"))

    def runs(self) -> DataFrame:
        return RunLog(self.lake).read()

    def recent(self, log_name: str) -> DataFrame:
        """Read the ``runs``, ``quality`` or ``ledger`` log from a week ago onwards, pruning older monthly partitions."""
        since = self.last_week.start
        return (
            RunLog(self.lake).read(since)
            if log_name == "runs"
            else UploadStore(self.lake).read(log_name, since=since)
        )

    def loading_runs(self) -> DataFrame:
        """Read the run log, excluding publish and rebuild jobs, which only populate serving tables."""
        return self.runs().filter("NOT pipeline_name RLIKE '^(publish|rebuild)_'")

    def extracts(self, days_ago: int | None = None) -> DataFrame:
        """Read all bronze snapshots, or only the latest one from the day given by ``days_ago``."""
        bronze = self.lake.bronze(_require_value(self.dataset, "a dataset"))
        if days_ago is None:
            return bronze.read(*bronze.snapshots())
        snapshot = bronze.latest(self.now.date() - dt.timedelta(days=days_ago))
        return (
            bronze.read(snapshot) if snapshot else bronze.read(bronze.latest()).limit(0)
        )


def _require_value(value: str | None, description: str) -> str:
    if value is None:
        raise ValueError(f"This report needs {description}")
    return value


REPORTS: dict[str, Callable[[Stored], DataFrame]] = {
    # Sales
    "dashboard": lambda ctx: analysis.build_sales_dashboard(ctx.serving),
    "sales_kpis": lambda ctx: sales_reports.headline_figures(ctx.served("daily")),
    "revenue_by_category": lambda ctx: sales_reports.category_chart(
        ctx.served("by_category")
    ),
    "revenue_by_region": lambda ctx: sales_reports.region_chart(
        ctx.served("by_region")
    ),
    "orders_by_region": lambda ctx: sales_reports.top_regions_by_orders(
        ctx.served("by_region")
    ),
    "top_categories": lambda ctx: sales_reports.category_ranking(
        ctx.served("by_category")
    ),
    "daily_revenue_trend": lambda ctx: sales_reports.revenue_trend(ctx.served("daily")),
    "daily_sales_table": lambda ctx: sales_reports.sales_table(ctx.served("daily")),
    "revenue_last_7_days": lambda ctx: sales_reports.recent_daily_sales(
        ctx.served("daily"), ctx.now.date()
    ),
    "weekly_revenue": lambda ctx: sales_reports.recent_weekly_sales(
        ctx.served("weekly")
    ),
    "monthly_revenue": lambda ctx: sales_reports.monthly_sales(ctx.served("monthly")),
    "yearly_revenue": lambda ctx: sales_reports.yearly_sales(ctx.served("yearly")),
    "order_status_mix": lambda ctx: sales_reports.order_counts_by_status(
        ctx.served("silver")
    ),
    "region_value_stats": lambda ctx: sales_reports.value_statistics(
        ctx.served("silver")
    ),
    "approx_unique_customers": lambda ctx: estimates.estimate_distinct_customers(
        ctx.served("silver")
    ),
    "approx_order_value_percentiles": lambda ctx: estimates.estimate_value_percentiles(
        ctx.served("silver")
    ),
    "forecast_daily_revenue": lambda ctx: estimates.forecast_revenue(
        ctx.served("daily"), ctx.now.date()
    ),
    "uploaded_orders_monthly": lambda ctx: upload_rows.aggregate_monthly_sales(
        ctx.uploaded_rows()
    ),
    # Monitoring
    "upload_layouts": lambda ctx: upload_rows.summarize_upload_schemas(
        ctx.uploaded_rows()
    ),
    "system_pulse": lambda ctx: monitoring.pipeline_health_summary(
        ctx.runs(), ctx.uploads("quality"), ctx.uploads("ledger")
    ),
    "run_throughput": lambda ctx: monitoring.throughput(
        ctx.recent("runs"), ctx.last_week
    ),
    "recent_runs": lambda ctx: monitoring.latest_runs(ctx.runs(), ctx.now),
    "recent_failed_runs": lambda ctx: monitoring.latest_failures(ctx.runs()),
    "run_success_rate": lambda ctx: monitoring.success_rates(
        ctx.recent("runs"), ctx.now
    ),
    "time_since_last_success": lambda ctx: monitoring.last_successes(
        ctx.runs(), ctx.now
    ),
    "run_status_mix": lambda ctx: monitoring.run_statuses(ctx.runs()),
    "detect_slow_runs": lambda ctx: monitoring.run_duration_report(ctx.runs()),
    "csv_quality_over_time": lambda ctx: monitoring.quality_over_time(
        ctx.recent("quality"), ctx.last_week
    ),
    "csv_quality_summary": lambda ctx: monitoring.latest_quality(
        ctx.uploads("quality")
    ),
    "csv_status_mix": lambda ctx: monitoring.upload_statuses(
        ctx.recent("ledger"), ctx.last_week
    ),
    "recent_upload_events": lambda ctx: monitoring.latest_uploads(
        ctx.uploads("ledger")
    ),
    "failed_uploads": lambda ctx: monitoring.upload_failures(ctx.uploads("ledger")),
    "pending_upload_queue": lambda ctx: assign_queue_order(
        find_pending_files(ctx.inbox_files(), ctx.uploads("ledger"))
    ),
    "stuck_uploads": lambda ctx: monitoring.find_stuck_versions(
        ctx.uploads("ledger"), ctx.inbox_files()
    ),
    # Audits
    "audit_upload_logs": lambda ctx: monitoring.reconcile_uploads(
        ctx.uploads("ledger"), ctx.uploads("quality"), ctx.runs()
    ),
    "audit_serving_tables": lambda ctx: ctx.serving.audit(),
    "reporting_months": lambda ctx: analysis.summarize_monthly_partitions(
        ctx.lake, ctx.now
    ),
    "served_totals": lambda ctx: analysis.summarize_serving_tables(ctx.serving),
    "audit_rows_by_source": lambda ctx: lineage.summarise_by_source(ctx.extracts()),
    "check_required_fields": lambda ctx: checks.required_field_report(ctx.extracts()),
    "snapshot_row_delta": lambda ctx: history.row_count_changes(ctx.extracts()),
    "snapshot_new_rows": lambda ctx: history.find_new_rows(
        ctx.extracts(0), ctx.extracts(1)
    ),
    "snapshot_changed_rows": lambda ctx: history.find_changed_rows(
        ctx.extracts(0), ctx.extracts(1)
    ),
    "audit_lake_layers": lambda ctx: inventory.audit_layers(ctx.contents.snapshots()),
    "audit_run_lineage": lambda ctx: inventory.run_lineage_audit(
        ctx.contents.snapshots(), ctx.loading_runs()
    ),
    "latest_snapshot_objects": lambda ctx: inventory.get_latest_snapshots(
        ctx.contents.snapshots()
    ),
    "resolve_gold_bundle": lambda ctx: inventory.get_latest_gold_bundles(
        ctx.contents.snapshots()
    ),
    "expired_snapshots": lambda ctx: inventory.expired_snapshots(
        ctx.contents.snapshots(), ctx.now.date()
    ),
    "list_partitions": lambda ctx: inventory.partitions(ctx.contents.listing()),
    "catalog_lake_objects": lambda ctx: inventory.build_catalog_entries(
        ctx.contents.listing()
    ),
    "unused_folders": lambda ctx: ctx.contents.unused_folders(),
}
