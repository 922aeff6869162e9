"""Queries that build and validate the gold order summaries."""

from pyspark.sql import DataFrame, SparkSession

from oreflow.operators.checks import reconcile_summaries
from oreflow.operators.gold import LINEAGE_COLUMNS, build_gold, build_summary
from oreflow.queries import sql_parts as sql
from oreflow.queries.silver import read_as_silver
from oreflow.queries.tables import REPORT_RUN


def _build_order_summary(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return build_summary(read_as_silver(spark, data_dir), name, [REPORT_RUN]).drop(
        *LINEAGE_COLUMNS
    )


def _period_sql(group_keys: str) -> str:
    return f"""
        SELECT {group_keys}, count(*) AS order_count, {sql.BASE_METRICS}, {sql.DISTINCT_COUNT_METRICS}
        FROM {sql.SILVER} WHERE order_date IS NOT NULL GROUP BY ALL
    """


def _label_sql(dimension: str) -> str:
    return f"""
        SELECT {dimension}, count(*) AS order_count, {sql.BASE_METRICS}, DATE '2025-06-30' AS report_date
        FROM {sql.SILVER} WHERE {dimension} IS NOT NULL GROUP BY {dimension}
    """


def gold_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count, revenue, quantity and distinct customer, region and category counts by day."""
    return _build_order_summary(spark, data_dir, "daily")


GOLD_DAILY_SQL = _period_sql("order_date")


def gold_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the same metrics as ``gold_daily`` by ISO week."""
    return _build_order_summary(spark, data_dir, "weekly")


GOLD_WEEKLY_SQL = _period_sql(
    "strftime(order_date, '%G-W%V') AS year_week, date_trunc('week', order_date)::DATE AS week_start"
)


def gold_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the same metrics as ``gold_daily`` by calendar month."""
    return _build_order_summary(spark, data_dir, "monthly")


GOLD_MONTHLY_SQL = _period_sql(
    "strftime(order_date, '%Y-%m') AS year_month, date_trunc('month', order_date)::DATE AS month_start"
)


def gold_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the same metrics as ``gold_daily`` by calendar year."""
    return _build_order_summary(spark, data_dir, "yearly")


GOLD_YEARLY_SQL = _period_sql("year(order_date)::INTEGER AS year")


def gold_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count, revenue and quantity by region, including orders with a null date."""
    return _build_order_summary(spark, data_dir, "by_region")


GOLD_BY_REGION_SQL = _label_sql("region")


def gold_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count, revenue and quantity by category, including orders with a null date."""
    return _build_order_summary(spark, data_dir, "by_category")


GOLD_BY_CATEGORY_SQL = _label_sql("category")


def check_gold_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the table job's pre-publish check: validate each summary's keys and reconcile its totals against silver."""
    silver = read_as_silver(spark, data_dir)
    return reconcile_summaries(silver, build_gold(silver, [REPORT_RUN]), [REPORT_RUN])


SUMMARY_RECONCILIATION_SQL = f"WITH clean_orders AS {sql.SILVER} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS summary, count(DISTINCT {key}) AS group_count, count({key}) AS order_count,
        coalesce(sum(value) FILTER ({key} IS NOT NULL), 0)::DOUBLE AS total_revenue,
        count(*) - count({key}) AS excluded_orders,
        coalesce(sum(value) FILTER ({key} IS NULL), 0)::DOUBLE AS excluded_revenue,
        0::BIGINT AS bad_keys, true AS passed
    FROM clean_orders"""
    for name, key in sql.GROUP_KEYS.items()
)
