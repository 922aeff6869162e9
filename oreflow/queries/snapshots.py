"""Queries on order table snapshots: versioned reads, diffs, merges and backfills."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from oreflow.operators import history
from oreflow.operators.gold import SUMMARIES, build_summary, stack_summaries
from oreflow.operators.lineage import summarise_by_source, filter_by_runs
from oreflow.operators.silver import build_silver
from oreflow.plans import incremental, recovery
from oreflow.plans.stages import import_extracts
from oreflow.queries import sql_parts as sql
from oreflow.queries.tables import (
    AS_OF,
    ORDER_COLUMNS,
    TABLES,
    read_table,
    report_clock,
)
from oreflow.runs import RUN_ID, SOURCE_TABLE, Run
from oreflow.session import new_scratch_path
from oreflow.storage.snapshots import Dataset, Lake

DATASET = "branch_orders"
YESTERDAY = AS_OF.date() - dt.timedelta(days=1)


def create_lake_from_extracts(
    spark: SparkSession, data_dir: str
) -> tuple[Lake, list[Run]]:
    """Create a lake with one bronze snapshot of ``DATASET`` per run in bronze_orders. Return the lake and the runs."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    return lake, import_extracts(
        lake.bronze(DATASET), read_table(spark, data_dir, "bronze_orders")
    )


def _create_bronze_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    lake, _ = create_lake_from_extracts(spark, data_dir)
    return lake.bronze(DATASET, TABLES["bronze_orders"])


def _snapshot_rows_sql(condition: str) -> str:
    return f"SELECT bronze_orders.*, dt FROM bronze_orders JOIN {sql.RUNS} USING (_pipeline_run_id) WHERE {condition}"


def read_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest snapshot, including its snapshot date."""
    bronze = _create_bronze_dataset(spark, data_dir)
    return bronze.read_dated(bronze.latest())


LATEST_SNAPSHOT_SQL = _snapshot_rows_sql("recency = 1")


def read_snapshot_on_date(
    spark: SparkSession,
    data_dir: str,
    days: tuple[dt.date, ...] = (dt.date(2025, 6, 27), dt.date(2025, 6, 28)),
) -> DataFrame:
    """Read the latest snapshot for each given date. Dates without a run return no rows."""
    bronze = _create_bronze_dataset(spark, data_dir)
    return bronze.read_dated(*map(bronze.latest, days))


SNAPSHOTS_ON_DATES_SQL = _snapshot_rows_sql(
    "recency_on_date = 1 AND dt IN ('2025-06-27', '2025-06-28')"
)


def read_snapshot_by_run(
    spark: SparkSession, data_dir: str, run_ids: tuple[str, ...] | None = None
) -> DataFrame:
    """Read snapshots by run id, defaulting to the smallest id. Blank and unknown ids return no rows."""
    bronze = _create_bronze_dataset(spark, data_dir)
    if run_ids is None:
        min_run_id = min(
            filter(None, (snapshot.run.run_id for snapshot in bronze.snapshots())),
            default="",
        )
        run_ids = (min_run_id, "", "no-such-run")
    return bronze.read_dated(*map(bronze.find, dict.fromkeys(run_ids)))


SNAPSHOT_BY_RUN_SQL = _snapshot_rows_sql(
    "_pipeline_run_id IN ((SELECT min(nullif(_pipeline_run_id, '')) FROM bronze_orders), 'no-such-run')"
)


def union_runs_of_date(
    spark: SparkSession, data_dir: str, day: dt.date = YESTERDAY
) -> DataFrame:
    """Union all snapshots for a date without deduplicating."""
    bronze = _create_bronze_dataset(spark, data_dir)
    return bronze.read_dated(*bronze.snapshots(day))


RUNS_OF_DATE_SQL = _snapshot_rows_sql("dt = '2025-06-29'")


def _read_today_and_yesterday(
    spark: SparkSession, data_dir: str, today: dt.date
) -> tuple[DataFrame, DataFrame]:
    """Read the latest extracts for today and yesterday. A date without a run yields an empty DataFrame."""
    extracts_df = read_table(spark, data_dir, "bronze_orders")
    runs = history.list_runs(extracts_df)

    def get_latest_extract(day: dt.date) -> DataFrame:
        return filter_by_runs(
            extracts_df, [run for run in runs if run.date == day][-1:]
        ).selectExpr(*ORDER_COLUMNS)

    return get_latest_extract(today), get_latest_extract(today - dt.timedelta(days=1))


_TODAY_SQL = _snapshot_rows_sql("recency_on_date = 1 AND dt = '2025-06-30'")
_YESTERDAY_SQL = _snapshot_rows_sql("recency_on_date = 1 AND dt = '2025-06-29'")


def snapshot_new_rows(
    spark: SparkSession, data_dir: str, today: dt.date = AS_OF.date()
) -> DataFrame:
    """Return rows in today's latest extract whose id is not in yesterday's latest extract."""
    return history.find_new_rows(*_read_today_and_yesterday(spark, data_dir, today))


SNAPSHOT_NEW_ROWS_SQL = f"SELECT {sql.ORDER_COLUMN_LIST} FROM ({_TODAY_SQL}) ANTI JOIN ({_YESTERDAY_SQL}) USING (id)"


def snapshot_changed_rows(
    spark: SparkSession, data_dir: str, today: dt.date = AS_OF.date()
) -> DataFrame:
    """Return rows inserted, deleted or updated between yesterday's and today's latest extracts."""
    return history.find_changed_rows(*_read_today_and_yesterday(spark, data_dir, today))


SNAPSHOT_CHANGED_ROWS_SQL = f"""
    SELECT {sql.ORDER_COLUMN_LIST}, count(*) FILTER (dt = '2025-06-29') AS old_copies,
        count(*) FILTER (dt = '2025-06-30') AS new_copies
    FROM ({_TODAY_SQL} UNION ALL {_YESTERDAY_SQL}) GROUP BY ALL HAVING old_copies != new_copies
"""


def snapshot_row_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the row count of each date's latest extract with that of the previous run date."""
    return history.row_count_changes(read_table(spark, data_dir, "bronze_orders"))


SNAPSHOT_ROW_DELTA_SQL = f"""
    SELECT dt, _pipeline_run_id AS run_id, run_rows AS row_count, lag(dt) OVER dates AS previous_dt,
        lag(run_rows) OVER dates AS previous_row_count, run_rows - lag(run_rows) OVER dates AS row_delta
    FROM {sql.RUNS} WHERE recency_on_date = 1 WINDOW dates AS (ORDER BY dt)
"""


def audit_rows_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize bronze row counts and run lineage by source table."""
    return summarise_by_source(read_table(spark, data_dir, "bronze_orders"))


ROWS_BY_SOURCE_SQL = """
    SELECT _source_table AS source_table, count(*) AS row_count, count(DISTINCT _pipeline_run_id) AS run_count,
        array_to_string(list_sort(list(DISTINCT _pipeline_run_id))[:5], ',') AS first_run_ids,
        min(_extracted_at) AS first_extracted_at, max(_extracted_at) AS last_extracted_at
    FROM bronze_orders GROUP BY _source_table
"""


def merge_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all extracts into a current-state table with the latest record per order id and a soft-delete flag."""
    state = incremental.CurrentState(spark, new_scratch_path(spark, "state"))
    state.merge_extracts(read_table(spark, data_dir, "bronze_orders"))
    return state.read()


CURRENT_STATE_SQL = f"""
    SELECT id, created_at, status, value, order_date, arg_max(_pipeline_run_id, recency) OVER same_id AS first_run_id,
        _pipeline_run_id AS last_run_id, count(DISTINCT recency) OVER same_id AS run_count, recency > 1 AS is_deleted
    FROM bronze_orders JOIN {sql.RUNS} USING (_pipeline_run_id) WHERE id IS NOT NULL
    WINDOW same_id AS (PARTITION BY id)
    QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY recency, created_at DESC NULLS LAST,
        status DESC NULLS LAST, value DESC NULLS LAST, order_date DESC NULLS LAST)
"""


def upsert_gold_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest extract into a daily summary built from the previous one and return the changes per day."""
    extracts_df = read_table(spark, data_dir, "bronze_orders")
    table_root = new_scratch_path(spark, "daily")
    for run in history.list_runs(extracts_df)[-2:] or [Run.start(clock=report_clock)]:
        daily_df = build_summary(
            build_silver(filter_by_runs(extracts_df, [run]), [run]), "daily", [run]
        )
        changes_df = incremental.update_daily_table(daily_df, table_root)
    return changes_df


def _daily_metrics_sql(recency: int) -> str:
    return f"""(
        SELECT order_date, count(*) AS order_count, {sql.BASE_METRICS}
        FROM {sql.build_silver_runs_query(f"recency = {recency}")} WHERE order_date IS NOT NULL GROUP BY order_date
    )"""


RESTATED_DAYS_SQL = f"""
    SELECT order_date,
        CASE WHEN stored.order_date IS NULL THEN 'inserted' WHEN fresh.order_date IS NULL THEN 'deleted'
            WHEN fresh = stored THEN 'unchanged' ELSE 'updated' END AS change_type,
        fresh.order_count, fresh.total_revenue, fresh.total_quantity, stored.total_revenue AS previous_revenue
    FROM {_daily_metrics_sql(1)} fresh FULL JOIN {_daily_metrics_sql(2)} stored USING (order_date)
"""


def reprocess_snapshot(
    spark: SparkSession, data_dir: str, day: dt.date | None = None
) -> DataFrame:
    """Reprocess a date's bronze snapshot (default: yesterday) under a new run id, filling null amounts with 0."""
    lake, _ = create_lake_from_extracts(spark, data_dir)
    columns = ORDER_COLUMNS | {
        "value": "double",
        "quantity": "bigint",
        SOURCE_TABLE: "string",
        RUN_ID: "string",
    }
    snapshot = recovery.reprocess(lake, DATASET, day, clock=report_clock)
    return lake.silver(DATASET, columns).read(snapshot).selectExpr(*columns)


# The new run id is random, so this query omits it.
REPROCESSED_ROWS_SQL = f"""
    SELECT * REPLACE (coalesce(value, 0)::DOUBLE AS value) FROM (
        SELECT {sql.ORDER_COLUMN_LIST}, _source_table
        FROM {sql.build_silver_runs_query("recency_on_date = 1 AND dt = '2025-06-29'")}
    )
"""


def backfill_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill silver and gold for every stored bronze run and return the run log."""
    lake, _ = create_lake_from_extracts(spark, data_dir)
    recovery.backfill(lake, DATASET)
    return recovery.build_backfill_report(lake, DATASET)


BACKFILL_LOG_SQL = f"""
    SELECT _pipeline_run_id AS run_id, dt, 'success' AS status, run_rows AS rows_extracted, count(*) AS rows_silver,
        count(DISTINCT order_date) AS rows_gold_daily, count(DISTINCT region) AS rows_gold_region,
        count(DISTINCT category) AS rows_gold_category,
        coalesce(sum(value) FILTER (order_date IS NOT NULL), 0)::DOUBLE AS dated_revenue
    FROM {sql.build_silver_runs_query()} GROUP BY _pipeline_run_id, dt, run_rows
"""


def read_gold_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every stored extract, then read all six gold snapshots from the latest complete run."""
    lake, _ = create_lake_from_extracts(spark, data_dir)
    recovery.backfill(lake, DATASET)
    latest_run = lake.latest_whole_run(DATASET)
    bundle = lake.read_bundle(DATASET, [latest_run] if latest_run else [])
    return stack_summaries({name: bundle[name] for name in SUMMARIES})


NEWEST_RUN_SUMMARIES_SQL = f"""
    SELECT *, (SELECT _pipeline_run_id FROM {sql.RUNS} WHERE recency = 1) AS run_id
    FROM ({sql.build_summaries_query(sql.build_silver_runs_query("recency = 1"))})
"""
