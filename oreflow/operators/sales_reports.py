"""Sales reports. Each takes the gold summary or silver rows of a single run, as returned by ``Serving.current``."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from oreflow.functions.numbers import money_sum
from oreflow.functions.sql import literal
from oreflow.operators.frames import aggregate, union_all
from oreflow.operators.ranking import add_row_numbers, rank_small_table, top_rows


def _revenue_sort_order(label_column: str) -> list[Column | str]:
    """Return a sort order of descending revenue, rounded to the cent, with ties broken by ``label_column``."""
    return [desc(F.round("revenue", 2)), label_column]


def headline_figures(daily: DataFrame) -> DataFrame:
    """Compute total revenue, total orders and average order value (both mean of daily means and order-weighted)."""
    revenue_expr = money_sum("total_revenue")
    return daily.selectExpr(
        f"coalesce({revenue_expr}, 0) AS total_revenue",
        "coalesce(sum(order_count), 0) AS total_orders",
        "avg(avg_order_value) AS avg_order_value",
        f"try_divide({revenue_expr}, sum(order_count)) AS weighted_avg_order_value",
    )


def _top_by_revenue(summary: DataFrame, label_column: str, limit: int) -> DataFrame:
    revenues = summary.selectExpr(
        "report_date", label_column, "total_revenue AS revenue"
    )
    return top_rows(revenues, _revenue_sort_order(label_column), limit)


def category_chart(by_category: DataFrame, limit: int = 50) -> DataFrame:
    """Return the top categories by revenue."""
    return _top_by_revenue(by_category, "category", limit)


def region_chart(by_region: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top regions by revenue."""
    return _top_by_revenue(by_region, "region", limit)


def top_regions_by_orders(by_region: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top regions by order count."""
    return top_rows(
        by_region.select("region", "order_count"),
        [desc("order_count"), "region"],
        limit,
    )


def category_ranking(by_category: DataFrame) -> DataFrame:
    """Rank all categories by revenue."""
    revenues = by_category.selectExpr("category", "total_revenue AS revenue")
    return add_row_numbers(revenues, _revenue_sort_order("category"), "row_rank", "int")


def revenue_trend(daily: DataFrame, days: int = 500) -> DataFrame:
    """Return daily revenue for the latest days with orders, oldest first."""
    latest = (
        daily.selectExpr("order_date", "total_revenue AS revenue")
        .orderBy(desc("order_date"))
        .limit(days)
    )
    return latest.orderBy("order_date")


def sales_table(daily: DataFrame, days: int = 100) -> DataFrame:
    """Return daily sales metrics for the latest days with orders, newest first."""
    metric_columns = [
        "order_count",
        "total_revenue",
        "avg_order_value",
        "total_quantity",
    ]
    report = daily.select(
        "order_date", *metric_columns, "unique_customers", "unique_regions"
    )
    return top_rows(report, [desc("order_date")], days)


def recent_daily_sales(daily: DataFrame, today: dt.date, days: int = 7) -> DataFrame:
    """Return daily revenue and order counts from ``days`` ago onwards, oldest first. Future dates are included."""
    recent = daily.filter(f"order_date >= {literal(today - dt.timedelta(days=days))}")
    return rank_small_table(
        recent.select("order_date", "total_revenue", "order_count"), ["order_date"]
    )


def recent_weekly_sales(weekly: DataFrame, weeks: int = 12) -> DataFrame:
    """Return revenue and order counts for the latest ISO weeks with orders, newest first."""
    report = weekly.select("year_week", "week_start", "total_revenue", "order_count")
    return top_rows(report, [desc("week_start")], weeks)


def monthly_sales(monthly: DataFrame) -> DataFrame:
    """Return revenue and order counts per month, newest first."""
    report = monthly.select("year_month", "month_start", "total_revenue", "order_count")
    return rank_small_table(report, [desc("month_start")])


def yearly_sales(yearly: DataFrame) -> DataFrame:
    """Return revenue, order counts and average order value per year, newest first."""
    return rank_small_table(
        yearly.select("year", "total_revenue", "order_count", "avg_order_value"),
        [desc("year")],
    )


def order_counts_by_status(silver: DataFrame) -> DataFrame:
    """Count orders by status. Null statuses form their own group."""
    return aggregate(silver, ["status"], "count(*) AS order_count")


def value_statistics(silver: DataFrame) -> DataFrame:
    """Compute order count and sum, mean, min and max order value per region. Unlike gold, this skips null values."""
    region_stats = aggregate(
        silver,
        ["region"],
        "count(region) AS order_count",
        f"coalesce({money_sum('value')}, 0) AS value_sum",
        f"try_divide({money_sum('value')}, count(value)) AS value_mean",
        "min(value) AS value_min",
        "max(value) AS value_max",
    )
    return region_stats.filter("order_count > 0")


def dashboard_charts(
    daily: DataFrame, by_region: DataFrame, by_category: DataFrame
) -> DataFrame:
    """Union the sales dashboard's eight charts into one DataFrame with columns ``chart``, ``label`` and ``amount``."""

    def to_chart_rows(
        name: str, df: DataFrame, label_column: str, amount_column: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{name}' AS chart",
            f"string({label_column}) AS label",
            f"double({amount_column}) AS amount",
        )

    kpi_structs = ", ".join(
        f"struct('{name}' AS chart, 'all' AS label, double({name}) AS amount)"
        for name in ("total_revenue", "total_orders", "avg_order_value")
    )
    return union_all(
        [
            headline_figures(daily).selectExpr(f"inline(array({kpi_structs}))"),
            to_chart_rows(
                "daily_revenue", revenue_trend(daily), "order_date", "revenue"
            ),
            to_chart_rows(
                "daily_sales", sales_table(daily), "order_date", "order_count"
            ),
            to_chart_rows(
                "revenue_by_category",
                category_chart(by_category),
                "category",
                "revenue",
            ),
            to_chart_rows(
                "revenue_by_region", region_chart(by_region), "region", "revenue"
            ),
            to_chart_rows(
                "orders_by_region",
                top_regions_by_orders(by_region),
                "region",
                "order_count",
            ),
        ]
    )
