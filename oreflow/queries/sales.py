"""Sales reports, approximate aggregations and a revenue forecast, computed directly from the orders."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from oreflow.operators import estimates, sales_reports
from oreflow.operators.metrics import Measure, MetricRequest, compute_metrics
from oreflow.queries import gold
from oreflow.queries import sql_parts as sql
from oreflow.queries.silver import read_as_silver
from oreflow.queries.tables import AS_OF

_BY_REVENUE = "round(total_revenue, 2) DESC"


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue, order count and average order value, excluding orders with a null date."""
    return sales_reports.headline_figures(gold.gold_daily(spark, data_dir))


SALES_KPIS_SQL = f"""
    SELECT coalesce(sum(total_revenue::DECIMAL(38, 2)), 0)::DOUBLE AS total_revenue,
        coalesce(sum(order_count), 0)::BIGINT AS total_orders, avg(avg_order_value) AS avg_order_value,
        sum(total_revenue::DECIMAL(38, 2))::DOUBLE / sum(order_count) AS weighted_avg_order_value
    FROM ({gold.GOLD_DAILY_SQL})
"""


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 categories by revenue."""
    return sales_reports.category_chart(gold.gold_by_category(spark, data_dir))


REVENUE_BY_CATEGORY_SQL = sql.ranked(
    "report_date, category, total_revenue AS revenue",
    f"({gold.GOLD_BY_CATEGORY_SQL})",
    f"{_BY_REVENUE}, category",
    50,
)


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 regions by revenue."""
    return sales_reports.region_chart(gold.gold_by_region(spark, data_dir))


REVENUE_BY_REGION_SQL = sql.ranked(
    "report_date, region, total_revenue AS revenue",
    f"({gold.GOLD_BY_REGION_SQL})",
    f"{_BY_REVENUE}, region",
    20,
)


def orders_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 regions by order count."""
    return sales_reports.top_regions_by_orders(gold.gold_by_region(spark, data_dir))


ORDERS_BY_REGION_SQL = sql.ranked(
    "region, order_count",
    f"({gold.GOLD_BY_REGION_SQL})",
    "order_count DESC, region",
    20,
)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories by revenue."""
    return sales_reports.category_ranking(gold.gold_by_category(spark, data_dir))


TOP_CATEGORIES_SQL = sql.ranked(
    "category, total_revenue AS revenue",
    f"({gold.GOLD_BY_CATEGORY_SQL})",
    f"{_BY_REVENUE}, category",
)


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue for the latest 500 order dates."""
    return sales_reports.revenue_trend(gold.gold_daily(spark, data_dir))


DAILY_REVENUE_TREND_SQL = f"""
    SELECT order_date, total_revenue AS revenue FROM ({gold.GOLD_DAILY_SQL}) ORDER BY order_date DESC LIMIT 500
"""


def daily_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales metrics for the latest 100 order dates."""
    return sales_reports.sales_table(gold.gold_daily(spark, data_dir))


DAILY_SALES_TABLE_SQL = sql.ranked(
    "* EXCLUDE (unique_categories)", f"({gold.GOLD_DAILY_SQL})", "order_date DESC", 100
)


def revenue_last_7_days(
    spark: SparkSession, data_dir: str, today: dt.date = AS_OF.date()
) -> DataFrame:
    """Return daily revenue and order counts starting seven days before ``today``."""
    return sales_reports.recent_daily_sales(gold.gold_daily(spark, data_dir), today)


REVENUE_LAST_7_DAYS_SQL = sql.ranked(
    "order_date, total_revenue, order_count",
    f"({gold.GOLD_DAILY_SQL}) WHERE order_date >= '2025-06-23'",
    "order_date",
)


def weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order counts for the latest twelve ISO weeks."""
    return sales_reports.recent_weekly_sales(gold.gold_weekly(spark, data_dir))


WEEKLY_REVENUE_SQL = sql.ranked(
    "year_week, week_start, total_revenue, order_count",
    f"({gold.GOLD_WEEKLY_SQL})",
    "week_start DESC",
    12,
)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order count by month, newest first."""
    return sales_reports.monthly_sales(gold.gold_monthly(spark, data_dir))


MONTHLY_REVENUE_SQL = sql.ranked(
    "year_month, month_start, total_revenue, order_count",
    f"({gold.GOLD_MONTHLY_SQL})",
    "month_start DESC",
)


def yearly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count and average order value by year, newest first."""
    return sales_reports.yearly_sales(gold.gold_yearly(spark, data_dir))


YEARLY_REVENUE_SQL = sql.ranked(
    "year, total_revenue, order_count, avg_order_value",
    f"({gold.GOLD_YEARLY_SQL})",
    "year DESC",
)


def order_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by normalised status."""
    return sales_reports.order_counts_by_status(read_as_silver(spark, data_dir))


ORDER_STATUS_MIX_SQL = (
    f"SELECT status, count(*) AS order_count FROM {sql.SILVER} GROUP BY status"
)


def region_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and the sum, mean, minimum and maximum order value by region."""
    return sales_reports.value_statistics(read_as_silver(spark, data_dir))


REGION_VALUE_STATS_SQL = f"""
    SELECT region, count(*) AS order_count, {sql.REVENUE} AS value_sum, sum(value)::DOUBLE / count(value) AS value_mean,
        min(value)::DOUBLE AS value_min, max(value)::DOUBLE AS value_max
    FROM {sql.SILVER} WHERE region IS NOT NULL GROUP BY region
"""

QUARTERLY_REGION_SALES = MetricRequest(
    measures=[
        Measure("order_count", "count"),
        Measure("revenue", "money_sum", "value"),
        Measure("avg_value", "avg", "value"),
        Measure("customers", "count_distinct", "customer_email"),
    ],
    group_by=["region"],
    grain="quarter",
    start=dt.date(2023, 1, 1),
    end=dt.date(2025, 7, 1),
    filters=["status NOT IN ('cancelled', 'refunded')"],
    rank_by="revenue",
    limit=100,
)


def metric_query(
    spark: SparkSession, data_dir: str, request: MetricRequest = QUARTERLY_REGION_SALES
) -> DataFrame:
    """Evaluate a metric request on the cleaned orders. Defaults to the top 100 (quarter, region) pairs by revenue."""
    return compute_metrics(read_as_silver(spark, data_dir), request)


QUARTERLY_REGION_SALES_SQL = sql.ranked(
    "*",
    f"""(
        SELECT date_trunc('quarter', order_date)::DATE AS quarter_start, region, count(*) AS order_count,
            sum(value)::DOUBLE AS revenue, avg(value) AS avg_value, count(DISTINCT customer_email) AS customers
        FROM {sql.SILVER}
        WHERE order_date >= '2023-01-01' AND order_date < '2025-07-01' AND status NOT IN ('cancelled', 'refunded')
        GROUP BY ALL
    )""",
    "revenue DESC NULLS LAST, quarter_start, region NULLS LAST",
    100,
)


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct customer counts by day, week, month and year."""
    return estimates.estimate_distinct_customers(read_as_silver(spark, data_dir))


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value by region, which the gold averages do not capture."""
    return estimates.estimate_value_percentiles(read_as_silver(spark, data_dir))


def forecast_daily_revenue(
    spark: SparkSession, data_dir: str, today: dt.date = AS_OF.date()
) -> DataFrame:
    """Backtest the forecast against actual revenue for the 28 days before ``today``, training only on earlier data."""
    return estimates.forecast_revenue(
        gold.gold_daily(spark, data_dir), today - dt.timedelta(days=28), days=28
    )
