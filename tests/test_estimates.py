"""Tests comparing approximate aggregates with exact results and the forecast with held-out days."""

import datetime as dt
import math

import pytest

from oreflow.operators import estimates
from oreflow.queries import sales
from oreflow.queries.gold import GOLD_DAILY_SQL
from oreflow.queries.sql_parts import SILVER
from tests.support import (
    assert_rows_equal,
    data_dir,
    day,
    make_df,
    collect_rows,
    run_duckdb,
)


@pytest.mark.parametrize("tables", ["large", "odd", "empty"])
def test_customer_estimates_are_within_five_percent(spark, folders, tables):
    input_dir = folders.get(tables) or data_dir("sf0.1")
    query = f"""
        SELECT grain, date_trunc(grain, order_date)::DATE AS start, count(*) AS orders,
            count(DISTINCT customer_email) AS customers
        FROM (SELECT *, unnest(['day', 'week', 'month', 'year']) AS grain FROM {SILVER})
        WHERE order_date IS NOT NULL GROUP BY ALL
    """
    exact_counts = {
        (row["grain"], row["start"]): row
        for row in run_duckdb(query, input_dir).to_pylist()
    }
    actual_rows = collect_rows(sales.approx_unique_customers(spark, input_dir))
    assert len(actual_rows) == len(exact_counts)
    for grain, period_start, order_count, estimate in actual_rows:
        customer_count = exact_counts[grain, period_start]["customers"]
        assert order_count == exact_counts[grain, period_start]["orders"]
        assert abs(estimate - customer_count) <= max(0.05 * customer_count, 2)


def test_period_with_only_null_emails_has_zero_customers(spark):
    silver_df = make_df(
        spark, "order_date date, customer_email string", [(day("2025-01-01"), None)]
    )
    assert [
        row[2:]
        for row in collect_rows(estimates.estimate_distinct_customers(silver_df))
    ] == [(1, 0)] * 4


@pytest.mark.parametrize("tables", ["large", "odd", "empty"])
def test_percentiles_are_observed_values_within_rank_tolerance(spark, folders, tables):
    input_dir = folders.get(tables) or data_dir("sf0.1")
    query = f"""
        SELECT region, list(value::DOUBLE) AS amounts FROM {SILVER}
        WHERE region IS NOT NULL AND value IS NOT NULL GROUP BY region
    """
    values_by_region = {
        row["region"]: row["amounts"]
        for row in run_duckdb(query, input_dir).to_pylist()
    }
    actual_rows = collect_rows(sales.approx_order_value_percentiles(spark, input_dir))
    assert len(actual_rows) == len(values_by_region)
    for region, count, *percentiles in actual_rows:
        values = values_by_region[region]
        assert count == len(values) and percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert estimate in values
            assert (
                sum(value < estimate for value in values) <= (quantile + 0.005) * count
            )
            assert (
                sum(value <= estimate for value in values) >= (quantile - 0.005) * count
            )


def test_forecast_beats_baseline_on_held_out_days(spark):
    input_dir = data_dir("sf0.1")
    revenue_by_date = {
        row["order_date"]: row["total_revenue"]
        for row in run_duckdb(GOLD_DAILY_SQL, input_dir).to_pylist()
    }
    dates = [day("2025-06-02") + dt.timedelta(days=offset) for offset in range(-28, 28)]
    rows = sorted(collect_rows(sales.forecast_daily_revenue(spark, input_dir)))
    expected_baseline = pytest.approx(
        sum(revenue_by_date.get(date, 0) for date in dates[:28]) / 28
    )
    assert [row[:3] for row in rows] == [
        (date, revenue_by_date.get(date, 0), expected_baseline) for date in dates[28:]
    ]
    baseline_error = sum(abs(actual - baseline) for _, actual, baseline, _ in rows)
    assert (
        sum(abs(actual - predicted) for _, actual, _, predicted in rows)
        <= 0.85 * baseline_error
    )


def test_forecast_learns_weekly_seasonality_and_ignores_outliers_and_future_data(spark):
    forecast_start = day("2025-06-04")
    revenue_by_weekday = [10.0, 10.0, 20.0, 0.0, 30.0, 80.0, 50.0]
    dates = [forecast_start + dt.timedelta(days=offset) for offset in range(-70, 14)]
    revenue_by_date = {
        date: revenue_by_weekday[date.weekday()] if date < forecast_start else 1e6
        for date in dates
    } | {dates[65]: 1e9}
    rows = ((date, 5, amount) for date, amount in revenue_by_date.items() if amount)
    daily_df = make_df(
        spark, "order_date date, order_count bigint, total_revenue double", rows
    )
    predicted = {
        row[0]: row[3]
        for row in collect_rows(
            estimates.forecast_revenue(daily_df, forecast_start, days=14)
        )
    }
    assert predicted == pytest.approx(
        {date: revenue_by_weekday[date.weekday()] for date in dates[70:]}
    )


def test_forecast_learns_yearly_seasonality_from_all_prior_years(spark):
    forecast_start = day("2025-06-02")
    five_year_offset = -5 * 52 * 7
    order_counts = dict.fromkeys(
        [*range(-28, 0), *range(five_year_offset - 28, five_year_offset)], 10
    )
    order_counts |= dict.fromkeys(range(five_year_offset, five_year_offset + 28), 30)
    rows = (
        (forecast_start + dt.timedelta(days=offset), count, float(count))
        for offset, count in order_counts.items()
    )
    daily_df = make_df(
        spark, "order_date date, order_count bigint, total_revenue double", rows
    )
    for max_seasonal_factor, expected in ((4, 30.0), (2, 20.0)):
        assert_rows_equal(
            estimates.forecast_revenue(
                daily_df, forecast_start, 1, max_seasonal_factor
            ).select("predicted_revenue"),
            [(expected,)],
        )


@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_forecast_is_finite_with_little_or_no_history(spark, folders, tables):
    rows = collect_rows(sales.forecast_daily_revenue(spark, folders[tables]))
    assert len(rows) == 28 and all(
        math.isfinite(value) and value >= 0 for row in rows for value in row[1:]
    )
