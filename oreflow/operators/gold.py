"""Aggregate silver into gold sales summaries by day, ISO week, month, year, region and category.

Orders of every status are included. A null amount or quantity counts as 0, including in averages. An order with a null
grouping key is excluded from that summary only, so totals can differ between summaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from oreflow.functions.casts import to_date, to_double, to_long, to_timestamp
from oreflow.functions.dates import iso_week, utc_date, year_month
from oreflow.functions.numbers import to_money, money_subtotal, money_total
from oreflow.functions.sql import literal, sql_literals
from oreflow.operators.conform import convert_column
from oreflow.operators.frames import aggregate, checkpoint, union_all
from oreflow.operators.lineage import value_by_run
from oreflow.runs import GOLD_PROCESSED_AT, RUN_ID, Run

BASE_MEASURES = {
    "order_count": "bigint",
    "total_revenue": "double",
    "avg_order_value": "double",
    "total_quantity": "bigint",
}
# The period summaries also count the distinct values of these columns.
DISTINCT_MEASURES = {
    "unique_customers": "customer_email",
    "unique_regions": "region",
    "unique_categories": "category",
}
LINEAGE_COLUMNS = {RUN_ID: "string", GOLD_PROCESSED_AT: "timestamp"}


@dataclass(frozen=True)
class SummarySpec:
    """Grouping specification for one summary.

    The ``key`` column is ``bucket`` applied to the ``source`` column. Weeks and months also have a ``label`` column,
    formatted from the key by ``spell``. ``counted`` names the sales fact column that is summed into ``order_count``.
    """

    source: str
    key: str
    key_type: str
    bucket: str = "{}"
    label: str | None = None
    spell: Callable[[str], str] = "string({})".format
    counted: str = "orders"

    @property
    def is_period(self) -> bool:
        return self.source == "order_date"

    @property
    def columns(self) -> dict[str, str]:
        """The names and SQL types of the summary's columns."""
        label_columns = {self.label: "string"} if self.label else {}
        extra_columns = (
            dict.fromkeys(DISTINCT_MEASURES, "bigint")
            if self.is_period
            else {"report_date": "date"}
        )
        return (
            label_columns
            | {self.key: self.key_type}
            | BASE_MEASURES
            | extra_columns
            | LINEAGE_COLUMNS
        )


SUMMARIES = {
    "daily": SummarySpec("order_date", "order_date", "date"),
    "weekly": SummarySpec(
        "order_date", "week_start", "date", "trunc({}, 'week')", "year_week", iso_week
    ),
    "monthly": SummarySpec(
        "order_date",
        "month_start",
        "date",
        "trunc({}, 'month')",
        "year_month",
        year_month,
    ),
    "yearly": SummarySpec("order_date", "year", "int", "year({})"),
    "by_region": SummarySpec("region", "region", "string"),
    "by_category": SummarySpec(
        "category", "category", "string", counted="identified_orders"
    ),
}


def build_sales_facts(silver_df: DataFrame, runs: Sequence[Run]) -> DataFrame:
    """Project the columns that gold needs from a silver table with any schema. ``run_index`` indexes into ``runs``.

    Fallbacks depend on which columns exist, never on a row's nulls. Revenue is ``value``, else ``unit_price`` times
    ``quantity`` (if present), else 0. The date is ``order_date``, else the UTC date of ``created_at``, else the run date.
    """
    input_columns = set(silver_df.columns)
    quantity_expr = f"coalesce({convert_column(silver_df, 'quantity', to_long)}, 0)"
    price_column = "value" if "value" in input_columns else "unit_price"
    revenue_expr = to_money(
        "price",
        (
            "quantity"
            if price_column == "unit_price" and "quantity" in input_columns
            else "1"
        ),
    )

    if "order_date" in input_columns:
        order_date_expr = convert_column(silver_df, "order_date", to_date)
    elif "created_at" in input_columns:
        order_date_expr = utc_date(
            convert_column(silver_df, "created_at", to_timestamp)
        )
    else:
        order_date_expr = value_by_run(runs, (run.date for run in runs))

    facts_df = silver_df.selectExpr(
        f"{value_by_run(runs, range(len(runs)))} AS run_index",
        f"{order_date_expr} AS order_date",
        *(
            f"string({name if name in input_columns else 'NULL'}) AS {name}"
            for name in DISTINCT_MEASURES.values()
        ),
        "1 AS orders",
        f"{'int(id IS NOT NULL)' if 'id' in input_columns else '1'} AS identified_orders",
        f"coalesce({convert_column(silver_df, price_column, to_double)}, 0) AS price",
        f"{quantity_expr} AS quantity",
    )
    return facts_df.selectExpr("* EXCEPT (price)", f"{revenue_expr} AS revenue")


def build_summary(silver_df: DataFrame, name: str, runs: Sequence[Run]) -> DataFrame:
    """Build the named summary in a single pass over silver."""
    facts_df = build_sales_facts(silver_df, runs)
    spec = SUMMARIES[name]
    filtered_df = (
        facts_df.filter("order_date IS NOT NULL") if spec.is_period else facts_df
    )
    return _aggregate_summary(filtered_df, spec, runs, "count(DISTINCT customer_email)")


def build_gold(silver_df: DataFrame, runs: Sequence[Run]) -> dict[str, DataFrame]:
    """Build all six summaries. Orders are pre-aggregated once, and each summary rolls up that shared result."""
    facts_df = build_sales_facts(silver_df, runs)
    preaggregated_df = checkpoint(
        union_all([_compute_subtotals(facts_df), _count_new_customers(facts_df)])
    )
    period_facts_df = union_all([preaggregated_df, _labels_by_day(preaggregated_df)])

    def roll_up(name: str, spec: SummarySpec) -> DataFrame:
        filtered_df = (period_facts_df if spec.is_period else preaggregated_df).filter(
            f"{spec.source} IS NOT NULL"
        )
        return _aggregate_summary(
            filtered_df, spec, runs, f"coalesce(sum(first_visits_{name}), 0)"
        )

    return {name: roll_up(name, spec) for name, spec in SUMMARIES.items()}


def _compute_subtotals(facts_df: DataFrame) -> DataFrame:
    """Compute each run's subtotals by day, by month and region, and by month and category. Unused keys are null.

    Grouping by day and both dimensions would barely reduce the data before the shuffle. Period summaries still need
    distinct dimension counts, so ``sold_on`` flags the days of the month on which the group had an order.
    """
    grouping_sets = (["order_date"], ["month", "region"], ["month", "category"])
    sold_on_exprs = (f"bool_or(day = {day})" for day in range(1, 32))
    measures = (
        *(
            f"sum({name}) AS {name}"
            for name in ("orders", "identified_orders", "quantity")
        ),
        f"{money_subtotal('revenue')} AS revenue",
        f"array({', '.join(sold_on_exprs)}) AS sold_on",
    )
    date_parts_df = facts_df.selectExpr(
        "*", "trunc(order_date, 'month') AS month", "dayofmonth(order_date) AS day"
    )
    keys = ("run_index", "order_date", "month", "region", "category")
    return date_parts_df.groupingSets(
        [["run_index", *group] for group in grouping_sets], *keys
    ).agg(*map(expr, measures))


def _labels_by_day(subtotals_df: DataFrame) -> DataFrame:
    """Return a row for each day on which a region or category had an order. These rows carry no measures."""
    days_df = subtotals_df.filter("month IS NOT NULL").selectExpr(
        "*", "posexplode(sold_on) AS (place, sold)"
    )
    return days_df.filter("sold").selectExpr(
        "run_index", "date_add(month, place) AS order_date", "region", "category"
    )


def _count_new_customers(facts_df: DataFrame) -> DataFrame:
    """Count, per day, the customers who placed their first order of that day, week, month and year.

    Unlike distinct counts, these counts are additive across days. Each window partition holds one row per day for a
    customer, regardless of how many orders the customer placed.
    """
    customer_days_df = (
        facts_df.select("run_index", "customer_email", "order_date").dropna().distinct()
    )
    previous_date_expr = "lag(order_date) OVER (PARTITION BY run_index, customer_email ORDER BY order_date) AS visit_before"
    count_exprs = (
        f"count_if({spec.bucket.format('visit_before')} IS DISTINCT FROM {spec.bucket.format('order_date')})"
        f" AS first_visits_{name}"
        for name, spec in SUMMARIES.items()
        if spec.is_period
    )
    return aggregate(
        customer_days_df.selectExpr("*", previous_date_expr),
        ["run_index", "order_date"],
        *count_exprs,
    )


def _aggregate_summary(
    facts_df: DataFrame,
    spec: SummarySpec,
    runs: Sequence[Run],
    customer_count_expr: str,
) -> DataFrame:
    """Aggregate order-level or pre-aggregated sales facts. ``customer_count_expr`` counts a period's distinct customers."""
    measures = {
        "order_count": f"sum({spec.counted})",
        "total_revenue": money_total("revenue"),
        "avg_order_value": f"{money_total('revenue')} / sum(orders)",
        "total_quantity": "sum(quantity)",
        # A filter on the key itself would be pushed down below the cleaning step and clean every value a second time.
        "has_key": f"bool_or({spec.source} IS NOT NULL)",
    }
    if spec.is_period:
        measures |= {
            name: f"count(DISTINCT {column})"
            for name, column in DISTINCT_MEASURES.items()
        }
        measures["unique_customers"] = customer_count_expr
    aggregated_df = aggregate(
        facts_df,
        ["run_index", f"{spec.bucket.format(spec.source)} AS {spec.key}"],
        *(f"{measure} AS {name}" for name, measure in measures.items()),
    )
    derived_exprs = {
        spec.label: spec.spell(spec.key),
        "report_date": f"array({sql_literals(run.date for run in runs)})[run_index]",
        RUN_ID: f"array({sql_literals(run.run_id for run in runs)})[run_index]",
        GOLD_PROCESSED_AT: f"array({sql_literals(run.time for run in runs)})[run_index]",
    }
    return aggregated_df.filter("has_key").selectExpr(
        *(f"{derived_exprs.get(name, name)} AS {name}" for name in spec.columns)
    )


def stack_summaries(summaries: Mapping[str, DataFrame]) -> DataFrame:
    """Union summaries into one long-format table, with a row per ``summary``, ``group_key`` and ``run_id``."""

    def to_long_format(name: str, summary_df: DataFrame) -> DataFrame:
        spec = SUMMARIES[name]
        return summary_df.selectExpr(
            f"{literal(name)} AS summary",
            f"string({spec.label or spec.key}) AS group_key",
            *BASE_MEASURES,
            *(
                measure if spec.is_period else f"bigint(NULL) AS {measure}"
                for measure in DISTINCT_MEASURES
            ),
            f"{RUN_ID} AS run_id",
        )

    return union_all(
        to_long_format(name, summary_df) for name, summary_df in summaries.items()
    )
