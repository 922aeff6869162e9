"""Approximate aggregations over silver, and a revenue forecast based on the daily summary."""

import datetime as dt

from pyspark.sql import DataFrame

from oreflow.functions.sql import literal
from oreflow.operators.frames import aggregate

# A HyperLogLog sketch with 2 ** 15 buckets takes about 16 KB and has a standard error near 0.6%.
SKETCH_BITS = 15
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

RECENT_WEEKS = 4
WEEKS_PER_YEAR = 52


def estimate_distinct_customers(silver_df: DataFrame) -> DataFrame:
    """Return exact order counts and approximate distinct customer counts per day, week, month and year.

    Emails are never shuffled: a HyperLogLog sketch is built per day, and daily sketches are merged for longer periods.
    """
    daily_sketches_df = aggregate(
        silver_df.filter("order_date IS NOT NULL"),
        ["order_date"],
        "count(*) AS order_count",
        f"hll_sketch_agg(customer_email, {SKETCH_BITS}) AS customers",
    )
    grain_entries = ", ".join(
        f"'{grain}', trunc(order_date, '{grain}')"
        for grain in ("week", "month", "year")
    )
    periods_df = daily_sketches_df.selectExpr(
        "*",
        f"explode(map('day', order_date, {grain_entries})) AS (grain, period_start)",
    )
    return aggregate(
        periods_df,
        ["grain", "period_start"],
        "sum(order_count) AS order_count",
        "hll_sketch_estimate(hll_union_agg(customers)) AS approx_customers",
    )


def estimate_value_percentiles(silver_df: DataFrame) -> DataFrame:
    """Return the approximate 50th, 90th and 99th percentiles of order value per region. Nulls are ignored."""
    percentiles_df = aggregate(
        silver_df.filter("value IS NOT NULL"),
        ["region"],
        "count(region) AS value_count",
        f"percentile_approx(value, array(0.5, 0.9, 0.99), {PERCENTILE_ACCURACY}) AS found",
    )
    return percentiles_df.filter("value_count > 0").selectExpr(
        "region", "value_count", "found[0] AS p50", "found[1] AS p90", "found[2] AS p99"
    )


def forecast_revenue(
    daily_df: DataFrame,
    start_date: dt.date,
    days: int = 28,
    max_seasonal_factor: float = 2.0,
) -> DataFrame:
    """Forecast daily revenue for ``days`` days from ``start_date``, and return it alongside the actuals.

    The model is fit on all earlier days. In low-volume years noise can look like seasonality, so the seasonal adjustment
    is capped at ``max_seasonal_factor`` in either direction. The baseline is the mean of the preceding 28 days.
    """
    start_expr = literal(start_date)
    history_df = daily_df.filter(f"order_date < {start_expr}")
    model_df = _fit_weekly_model(
        history_df.selectExpr("*", f"datediff(order_date, {start_expr}) AS offset"),
        max_seasonal_factor,
    )
    predictions_df = model_df.selectExpr(
        "*", f"explode(sequence(0, {literal(days - 1)}, 1)) AS offset"
    ).selectExpr(
        f"date_add({start_expr}, offset) AS order_date",
        "baseline_revenue",
        "greatest(weekly_orders * season * order_value * shares[offset % 7], 0) AS predicted_revenue",
    )
    actuals_df = daily_df.filter(
        f"order_date >= {start_expr} AND order_date < date_add({start_expr}, {literal(days)})"
    )
    return predictions_df.join(actuals_df, "order_date", "left").selectExpr(
        "order_date",
        "coalesce(total_revenue, 0) AS actual_revenue",
        "baseline_revenue",
        "predicted_revenue",
    )


def _fit_weekly_model(history_df: DataFrame, max_seasonal_factor: float) -> DataFrame:
    """Return one row of forecast factors, fit on days with a negative ``offset``. Without history, the medians are null.

    The factors are recent weekly order volume, seasonality from the same period in prior years, typical order value,
    and each weekday's share of weekly revenue. Counts and medians make them robust to outlier orders.
    """
    weekly_df = aggregate(
        history_df,
        ["(-offset - 1) DIV 7 AS age"],
        "sum(order_count) AS orders",
        "sum(total_revenue) AS revenue",
        *(
            f"sum(IF(pmod(offset, 7) = {day}, total_revenue, 0)) AS day_{day}"
            for day in range(7)
        ),
    )
    recent_filter = f"FILTER (WHERE age < {RECENT_WEEKS})"
    prior_lookback_filter = f"FILTER (WHERE age >= {WEEKS_PER_YEAR} AND age % {WEEKS_PER_YEAR} < {RECENT_WEEKS})"
    prior_lookahead_filter = (
        f"FILTER (WHERE age % {WEEKS_PER_YEAR} >= {WEEKS_PER_YEAR - RECENT_WEEKS})"
    )
    seasonality_expr = f"exp(avg(ln(orders)) {prior_lookahead_filter} - avg(ln(orders)) {prior_lookback_filter})"
    return weekly_df.selectExpr(
        f"coalesce(sum(revenue) {recent_filter}, 0) / {7 * RECENT_WEEKS} AS baseline_revenue",
        f"median(orders) {recent_filter} AS weekly_orders",
        f"least(greatest(coalesce({seasonality_expr}, 1), {1 / max_seasonal_factor}), double('{max_seasonal_factor}')) AS season",
        f"median(try_divide(revenue, orders)) FILTER (WHERE age < {WEEKS_PER_YEAR}) AS order_value",
        f"array({', '.join(f'median(try_divide(day_{day}, revenue))' for day in range(7))}) AS shares",
    )
