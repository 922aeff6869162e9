"""Queries that run the table job or the raw archive job and return the stored output."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from oreflow.functions.numbers import money_sum
from oreflow.operators import enrichment
from oreflow.operators.frames import aggregate
from oreflow.operators.gold import SUMMARIES, stack_summaries
from oreflow.plans.analysis import run_sql
from oreflow.plans.archive_job import run_archive_job
from oreflow.plans.steps import Steps
from oreflow.plans.table_job import run_table_job
from oreflow.queries import sql_parts as sql
from oreflow.queries.tables import order_source, read_table, report_clock
from oreflow.runs import Run
from oreflow.session import new_scratch_path
from oreflow.sources.source import Source
from oreflow.storage.files import new_attempt_id
from oreflow.storage.run_log import RunLog
from oreflow.storage.serving import Serving
from oreflow.storage.snapshots import Lake
from oreflow.storage.tables import AppendTable


def _run_job_in_new_lake(
    spark: SparkSession, source: Source, steps: Steps = Steps()
) -> Lake:
    lake_root = new_scratch_path(spark, "lake")
    run_table_job(spark, source, lake_root, clock=report_clock, steps=steps)
    return Lake(spark, lake_root)


def _run_job_and_read_gold(
    spark: SparkSession, source: Source, steps: Steps = Steps()
) -> DataFrame:
    serving = Serving(_run_job_in_new_lake(spark, source, steps), source.dataset)
    return stack_summaries({name: serving.current(name) for name in SUMMARIES}).drop(
        "run_id"
    )


def medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the table job on the orders and return the summaries from the serving layer."""
    return _run_job_and_read_gold(spark, order_source(spark, data_dir, "source_orders"))


ORDER_SUMMARIES_SQL = sql.build_summaries_query(sql.SILVER)


def table_job_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the table job and return its run log entry: status, timestamps and five row counts."""
    return (
        RunLog(
            _run_job_in_new_lake(spark, order_source(spark, data_dir, "source_orders"))
        )
        .read()
        .drop("run_id")
    )


TABLE_JOB_LOG_SQL = f"""
    SELECT 'sync_source_orders' AS pipeline_name, 'success' AS status, {sql.NOW} AS started_at, {sql.NOW} AS ended_at,
        count(*) AS rows_extracted, count(*) AS rows_silver, count(DISTINCT order_date) AS rows_gold_daily,
        count(DISTINCT region) AS rows_gold_region, count(DISTINCT category) AS rows_gold_category,
        NULL::VARCHAR AS error_message, {sql.NOW} AS _created_at
    FROM {sql.SILVER}
"""


def medallion_run_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the table job on unit-priced orders, deriving revenue. Customer counts are zero as there are no emails."""
    return _run_job_and_read_gold(spark, order_source(spark, data_dir, "sales_orders"))


UNIT_PRICE_SUMMARIES_SQL = sql.build_summaries_query(f"""(
    SELECT id, order_date, {sql.title_case("region")} AS region, {sql.title_case("category")} AS category,
        NULL::VARCHAR AS customer_email, unit_price * greatest(quantity, 0) AS value, greatest(quantity, 0) AS quantity
    FROM sales_orders
)""")


def medallion_run_custom_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the table job on custom orders, with user-defined transforms that parse the amount and look up the region."""
    region_lookup = read_table(spark, data_dir, "region_codes")
    transforms = [
        partial(enrichment.with_value, amount_column="order_amount"),
        partial(
            enrichment.with_names,
            names=region_lookup,
            code="region_code",
            name="region_name",
            into="region",
        ),
    ]
    return _run_job_and_read_gold(
        spark, order_source(spark, data_dir, "custom_orders"), Steps(transforms)
    )


_CUSTOM_AMOUNT = f"try_cast({sql.null_unless_matches('order_amount', sql.DECIMAL_PATTERN)} AS DOUBLE)"
_CUSTOM_VALUE = f"CASE WHEN {_CUSTOM_AMOUNT} >= 0 AND isfinite({_CUSTOM_AMOUNT}) THEN {_CUSTOM_AMOUNT} END"
CUSTOM_ORDER_SUMMARIES_SQL = sql.build_summaries_query(f"""(
    SELECT id, timezone('UTC', created_at)::DATE AS order_date, region_name AS region, NULL::VARCHAR AS category,
        NULL::VARCHAR AS customer_email, {_CUSTOM_VALUE} AS value, 0 AS quantity
    FROM custom_orders LEFT JOIN region_codes USING (region_code)
)""")


def run_user_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-carrier shipping report using user-defined transforms, a check and a sink in the table job."""
    report_table = AppendTable(spark, new_scratch_path(spark, "carriers"))

    def ids_are_unique(silver: DataFrame) -> DataFrame:
        return silver.groupBy("id").count().filter("count > 1")

    def write_carrier_report(silver: DataFrame, run: Run) -> None:
        carrier_metrics = aggregate(
            silver,
            ["shipping.carrier AS carrier"],
            "count(*) AS order_count",
            "count_if(phone_number != '') AS orders_with_phone",
            f"coalesce({money_sum('value')}, 0) AS total_revenue",
            "coalesce(sum(shipping.weight_grams), 0) AS weight_grams",
        )
        report_table.append(carrier_metrics, run.run_id)

    steps = Steps(
        transforms=[
            enrichment.with_plain_phones,
            partial(enrichment.with_value, amount_column="order_amount"),
        ],
        checks=[ids_are_unique],
        sinks=[write_carrier_report],
    )
    _run_job_in_new_lake(spark, order_source(spark, data_dir, "custom_orders"), steps)
    return report_table.read()


CARRIER_REPORT_SQL = rf"""
    SELECT shipping.carrier AS carrier, count(*) AS order_count,
        count(*) FILTER (regexp_matches(phone_number, '[\p{{Nd}}+]')) AS orders_with_phone,
        coalesce(sum({_CUSTOM_VALUE}), 0) AS total_revenue,
        coalesce(sum(shipping.weight_grams), 0)::BIGINT AS weight_grams
    FROM custom_orders GROUP BY shipping.carrier
"""

SALES_AND_RUNS_BY_MONTH_SPARK_SQL = """
    WITH cancellations AS (
        SELECT trunc(order_date, 'month') AS month_start, count_if(status = 'cancelled') AS cancelled_orders
        FROM silver GROUP BY ALL
    ), runs AS (
        SELECT trunc(date_from_unix_date(int(floor(unix_seconds(started_at) / 86400))), 'month') AS month_start,
            count_if(status = 'failed') AS failed_runs
        FROM pipeline_runs GROUP BY ALL
    )
    SELECT year_month, order_count, total_revenue, cancelled_orders, coalesce(failed_runs, 0) AS failed_runs
    FROM gold_monthly JOIN cancellations USING (month_start) LEFT JOIN runs USING (month_start)
"""


def ad_hoc_serving_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = SALES_AND_RUNS_BY_MONTH_SPARK_SQL,
) -> DataFrame:
    """Run ad hoc SQL against the order serving tables and the run log. Defaults to sales and failed runs by month."""
    source = order_source(spark, data_dir, "source_orders")
    lake = _run_job_in_new_lake(spark, source)
    RunLog(lake).load_history(read_table(spark, data_dir, "job_runs"), "earlier-runs")
    return run_sql(lake, source.dataset, statement)


SALES_AND_RUNS_BY_MONTH_SQL = f"""
    SELECT *, (
        SELECT count(*) FROM job_runs
        WHERE status = 'failed' AND strftime(timezone('UTC', started_at), '%Y-%m') = year_month
    ) AS failed_runs
    FROM (
        SELECT strftime(order_date, '%Y-%m') AS year_month, count(*) AS order_count, {sql.REVENUE} AS total_revenue,
            count(*) FILTER (status = 'cancelled') AS cancelled_orders
        FROM {sql.SILVER} WHERE order_date IS NOT NULL GROUP BY ALL
    )
"""


@contextmanager
def _temp_view(spark: SparkSession, data_dir: str, table: str) -> Iterator[str]:
    """Yield the name of a temp view of the table, dropped on exit. A unique name avoids shadowing existing views."""
    view_name = f"{table}_{new_attempt_id()}"
    read_table(spark, data_dir, table).createTempView(view_name)
    try:
        yield view_name
    finally:
        spark.catalog.dropTempView(view_name)


def _iso_time_sql(timestamp_expr: str) -> str:
    return f"replace(strftime(timezone('UTC', {timestamp_expr}), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')"


def archive_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw orders as CSV with a manifest, and return the string-typed staging table."""
    with _temp_view(spark, data_dir, "source_orders") as table:
        archive = run_archive_job(
            spark,
            new_scratch_path(spark, "lake"),
            "orders",
            table=table,
            clock=report_clock,
        )
    return archive.staging.read()


STAGED_ORDER_TEXTS_SQL = f"""
    SELECT * REPLACE (
        id::VARCHAR AS id, value::VARCHAR AS value, quantity::VARCHAR AS quantity, order_date::VARCHAR AS order_date,
        {_iso_time_sql("created_at")} AS created_at
    ), {sql.NOW} AS ingested_at
    FROM source_orders
"""


def archive_raw_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive a custom query result with unsanitised column names and nested values, and return the CSV records."""
    with _temp_view(spark, data_dir, "custom_orders") as table:
        query = f"""
            SELECT id AS `Order ID`, order_amount AS `1st Amount`, phone_number AS `Tel - Home`, is_gift AS `Gift?`,
                tags AS `Extra`, shipping AS `EXTRA!`, created_at AS `Created At`
            FROM {table} WHERE status = 'active'
        """
        archive = run_archive_job(
            spark,
            new_scratch_path(spark, "lake"),
            "active_orders",
            table=table,
            query=query,
        )
    return archive.records()


ACTIVE_ORDER_TEXTS_SQL = f"""
    SELECT coalesce(COLUMNS(*), '') FROM (
        SELECT id::VARCHAR AS order_id, order_amount AS _1st_amount, phone_number AS tel___home,
            CASE WHEN is_gift THEN 'True' WHEN NOT is_gift THEN 'False' END AS gift, to_json(tags)::VARCHAR AS extra,
            to_json(shipping)::VARCHAR AS extra_2, {_iso_time_sql("created_at")} AS created_at
        FROM custom_orders WHERE status = 'active'
    )
"""
