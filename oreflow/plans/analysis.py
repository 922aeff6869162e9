"""Analytics entry points: the sales dashboard and ad hoc SQL over the serving tables and logs."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from oreflow.functions.numbers import money_sum
from oreflow.functions.sql import literal, sql_literals
from oreflow.operators.frames import aggregate, union_all
from oreflow.operators.lineage import build_runs_table
from oreflow.operators.sales_reports import dashboard_charts
from oreflow.plans.table_job import run_table_job
from oreflow.runs import RUN_ID, Clock, utc_now
from oreflow.sources.source import Source
from oreflow.storage.monthly import MONTH_PARTITION_COLUMN
from oreflow.storage.run_log import RunLog
from oreflow.storage.serving import LAYOUTS, Serving
from oreflow.storage.snapshots import Lake
from oreflow.storage.uploads import UploadStore

UPLOAD_VIEWS = {
    "csv_clean_rows": "row_store",
    "csv_quality_metrics": "quality",
    "csv_upload_events": "ledger",
}


def build_sales_dashboard(serving: Serving) -> DataFrame:
    """Build the data for the eight dashboard charts from the current run in the serving tables."""
    return dashboard_charts(
        *map(serving.current, ("daily", "by_region", "by_category"))
    )


def refresh_dashboard(
    spark: SparkSession,
    source: Source,
    lake_root: str,
    run_id: str | None = None,
    clock: Clock = utc_now,
) -> DataFrame:
    """Run the table job, then return the sales dashboard."""
    run_table_job(spark, source, lake_root, run_id, clock)
    return build_sales_dashboard(Serving(Lake(spark, lake_root), source.dataset))


def summarize_serving_tables(serving: Serving) -> DataFrame:
    """Return the row count and revenue for each serving table and published run, flagging the current run."""
    runs = serving.runs()
    table_name_expr = f"explode(array({sql_literals(LAYOUTS)})) AS serving_table"
    dfs = [build_runs_table(serving.spark, runs).selectExpr("run_id", table_name_expr)]
    for table in LAYOUTS:
        revenue_expr = "coalesce(value, 0)" if table == "silver" else "total_revenue"
        columns = (
            f"{RUN_ID} AS run_id",
            f"'{table}' AS serving_table",
            f"{revenue_expr} AS revenue",
        )
        dfs.append(serving.history(table).selectExpr(*columns))
    return aggregate(
        union_all(dfs),
        ["run_id", "serving_table"],
        "count(revenue) AS row_count",
        f"coalesce({money_sum('revenue')}, 0) AS total_revenue",
        f"run_id = {literal(runs[-1].run_id if runs else None)} AS is_current",
    )


def summarize_monthly_partitions(
    lake: Lake, now: dt.datetime, recent_days: int = 7
) -> DataFrame:
    """Count rows, distinct runs or files, and recent rows in each monthly partition of the four reporting tables."""
    upload_tables = UploadStore(lake).tables
    tables = {
        "run_log": (RunLog(lake).table, "run_id"),
        "ledger": (upload_tables["ledger"], "source_key"),
        "quality_log": (upload_tables["quality"], "source_key"),
        "row_store": (upload_tables["row_store"], "source_key"),
    }
    combined_df = union_all(
        table.read().selectExpr(
            f"'{name}' AS log_table",
            MONTH_PARTITION_COLUMN,
            f"{key} AS key",
            f"{table.layout.time} AS logged_at",
        )
        for name, (table, key) in tables.items()
    )
    is_recent = f"logged_at BETWEEN {literal(now - dt.timedelta(days=recent_days))} AND {literal(now)}"
    return aggregate(
        combined_df,
        ["log_table", MONTH_PARTITION_COLUMN],
        "count(*) AS row_count",
        "count(DISTINCT key) AS key_count",
        "min(logged_at) AS first_at",
        "max(logged_at) AS last_at",
        f"count_if({is_recent}) AS recent_rows",
    )


def register_views(lake: Lake, dataset: str) -> None:
    """Register temporary views for ``spark.sql``, pinned to the currently published runs.

    ``silver`` and ``gold_<summary>`` show the current run, and their ``_history`` variants show all runs. The logs are
    exposed as ``pipeline_runs`` and the ``UPLOAD_VIEWS``, where filtering on ``partition_month`` prunes partitions.
    ``csv_silver`` contains the rows of all uploads, e.g. ``SELECT record:order_id::bigint FROM csv_silver``.
    """
    serving = Serving(lake, dataset)
    upload_store = UploadStore(lake)
    for table in LAYOUTS:
        view = table if table == "silver" else f"gold_{table}"
        serving.current(table).createOrReplaceTempView(view)
        serving.history(table).createOrReplaceTempView(f"{view}_history")
    RunLog(lake).table.read().createOrReplaceTempView("pipeline_runs")
    for view, table in UPLOAD_VIEWS.items():
        upload_store.tables[table].read().createOrReplaceTempView(view)
    upload_store.silver.all().createOrReplaceTempView("csv_silver")


def run_sql(lake: Lake, dataset: str, statement: str) -> DataFrame:
    """Run an ad hoc SQL statement against the views created by ``register_views``."""
    register_views(lake, dataset)
    return lake.spark.sql(statement)
