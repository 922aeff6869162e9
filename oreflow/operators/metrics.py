"""Metric queries for charts: aggregate measures by time grain and dimensions, with filters and a row limit."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from oreflow.functions.casts import to_date
from oreflow.functions.numbers import money_sum
from oreflow.functions.sql import literal, quoted
from oreflow.operators.conform import convert_column
from oreflow.operators.frames import aggregate
from oreflow.operators.ranking import add_row_numbers, top_rows

AGGREGATES = {
    "count": "count({})".format,
    "count_distinct": "count(DISTINCT {})".format,
    "sum": "sum({})".format,
    "money_sum": money_sum,
    "avg": "avg({})".format,
    "min": "min({})".format,
    "max": "max({})".format,
}
GRAINS = ("day", "week", "month", "quarter", "year")

# Largest row limit for which the top N rows are ranked in a single task.
SINGLE_TASK_ROWS = 10_000


@dataclass(frozen=True)
class Measure:
    """One of the ``AGGREGATES`` applied to a column and aliased as ``label``. A count without a column counts rows."""

    label: str
    aggregate: str
    column: str | None = None

    def __post_init__(self) -> None:
        if self.aggregate not in AGGREGATES:
            raise ValueError(
                f"Unknown aggregate {self.aggregate!r}; choose from {', '.join(AGGREGATES)}"
            )
        if self.column is None and self.aggregate != "count":
            raise ValueError(f"The measure {self.label!r} needs a column")

    @property
    def expression(self) -> str:
        argument = "*" if self.column is None else quoted(self.column)
        return f"{AGGREGATES[self.aggregate](argument)} AS {quoted(self.label)}"


@dataclass(frozen=True)
class MetricRequest:
    """Query specification for a chart.

    The date range includes ``start`` and excludes ``end``. A ``grain`` adds the grouping column ``<grain>_start``.
    Groups are ranked by the numeric measure ``rank_by`` (descending, rounded to two decimals) and then by their
    grouping keys, with nulls last.
    """

    measures: Sequence[Measure]
    group_by: Sequence[str] = ()
    time_column: str = "order_date"
    grain: str | None = None
    start: dt.date | None = None
    end: dt.date | None = None
    filters: Sequence[Column | str] = ()
    rank_by: str | None = None
    limit: int | None = None

    def __post_init__(self) -> None:
        if not self.measures:
            raise ValueError("A request needs at least one measure")
        if self.grain not in (None, *GRAINS):
            raise ValueError(
                f"Unknown grain {self.grain!r}; choose from {', '.join(GRAINS)}"
            )
        if self.rank_by not in (None, *(measure.label for measure in self.measures)):
            raise ValueError(
                f"rank_by must be the label of a measure, not {self.rank_by!r}"
            )


def compute_metrics(df: DataFrame, request: MetricRequest) -> DataFrame:
    """Compute the requested measures per group, with a 1-based ``row_rank``. Null keys form their own group."""
    if (
        request.grain or request.start or request.end
    ) and request.time_column not in df.columns:
        raise ValueError(f"The table has no time column {request.time_column!r}")
    date_expr = convert_column(df, request.time_column, to_date)
    date_filters = [
        f"{date_expr} {op} {literal(bound)}"
        for op, bound in ((">=", request.start), ("<", request.end))
        if bound
    ]
    for condition in (*date_filters, *request.filters):
        df = df.filter(condition)

    group_keys = {quoted(name): quoted(name) for name in request.group_by}
    if request.grain:
        group_keys = {
            f"{request.grain}_start": (
                date_expr
                if request.grain == "day"
                else f"trunc({date_expr}, '{request.grain}')"
            )
        } | group_keys
    aggregated = aggregate(
        df,
        [f"{expr} AS {name}" for name, expr in group_keys.items()],
        *(measure.expression for measure in request.measures),
    )
    if not group_keys:
        return aggregated.selectExpr("1 AS row_rank", "*")

    sort_order = [asc_nulls_last(name) for name in group_keys]
    if request.rank_by:
        sort_order.insert(0, desc_nulls_last(F.round(quoted(request.rank_by), 2)))
    if request.limit is not None and request.limit <= SINGLE_TASK_ROWS:
        return top_rows(aggregated, sort_order, request.limit)
    ranked = add_row_numbers(aggregated, sort_order, "row_rank", "int")
    return (
        ranked
        if request.limit is None
        else ranked.filter(f"row_rank <= {literal(request.limit)}")
    )
