"""Data quality checks that run between pipeline stages."""

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from oreflow.functions.identity import row_key_exprs
from oreflow.functions.numbers import to_money, money_total
from oreflow.functions.sql import literal, quoted
from oreflow.operators.frames import (
    aggregate,
    checkpoint_and_measure,
    column_types,
    union_all,
    with_columns,
)
from oreflow.operators.gold import SUMMARIES, SummarySpec, build_sales_facts
from oreflow.operators.silver import (
    NON_NEGATIVE_COLUMNS,
    drop_duplicate_rows,
    nullify_negatives,
    normalize_columns,
)
from oreflow.runs import RUN_ID, Run

logger = logging.getLogger(__name__)

REQUIRED_FIELDS = ("id", "name", "value")


class CheckFailed(Exception):
    """Raised when a stage's output fails validation and must not be published."""


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise ``CheckFailed`` if ``df`` is missing any of ``columns``. ``dataset_name`` is used in the error message."""
    if missing := [name for name in columns if name not in df.columns]:
        raise CheckFailed(f"{dataset_name} lacks the columns {', '.join(missing)}")


def null_count(df: DataFrame, name: str) -> str:
    """Return a SQL aggregate expression that counts a column's nulls. A missing column is treated as all null."""
    return f"count_if({quoted(name)} IS NULL)" if name in df.columns else "count(*)"


def warn_about_nulls(null_counts: Mapping[str, int | None], dataset_name: str) -> None:
    """Log a warning for each required field that has nulls."""
    for name, count in null_counts.items():
        if count:
            logger.warning(
                "%s: the required field %s is null in %d rows",
                dataset_name,
                name,
                count,
            )


def required_field_report(
    bronze_df: DataFrame, fields: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Report silver null counts per run and required field, including how many were originally negative values.

    Nulls are logged as warnings and do not fail the job. Rows are deduplicated on a key computed before cleaning, and
    only that key and a few flags are shuffled.
    """
    data_column_types = {
        name: data_type
        for name, data_type in column_types(bronze_df).items()
        if name != RUN_ID
    }
    key_exprs = {
        f"_identity_{index}": expr
        for index, expr in enumerate(row_key_exprs(data_column_types))
    }
    normalized_df = normalize_columns(with_columns(bronze_df, key_exprs))
    negative_flags = {
        name: f"_negative_{name}"
        for name in NON_NEGATIVE_COLUMNS
        if name in bronze_df.columns
    }
    silver_df = nullify_negatives(
        with_columns(
            normalized_df,
            {flag: f"{name} < 0" for name, flag in negative_flags.items()},
        )
    )
    not_null_flags = {name: f"_filled_{index}" for index, name in enumerate(fields)}
    flag_exprs = (
        f"IF({quoted(name)} IS NULL, NULL, true) AS {not_null_flags[name]}"
        for name in not_null_flags
        if name in bronze_df.columns
    )
    flags_df = drop_duplicate_rows(
        silver_df.selectExpr(RUN_ID, *key_exprs, *flag_exprs, *negative_flags.values())
    )
    metric_exprs = (f"""struct(
            {literal(name)} AS field_name,
            count(*) AS row_count,
            {null_count(flags_df, not_null_flags[name])} AS null_count,
            count_if({negative_flags.get(name, "false")}) AS negative_count,
            {null_count(flags_df, not_null_flags[name])} = 0 AS passed
        )""" for name in fields)
    run_metrics_df = aggregate(
        flags_df,
        [f"{RUN_ID} AS run_id"],
        f"array({', '.join(metric_exprs)}) AS findings",
    )
    report_df, null_counts = checkpoint_and_measure(
        run_metrics_df.selectExpr("run_id", "inline(findings)"),
        {
            name: f"sum(IF(field_name = {literal(name)}, null_count, 0))"
            for name in fields
        },
    )
    warn_about_nulls(null_counts, "silver")
    return report_df


def reconcile_summaries(
    silver_df: DataFrame, summaries: Mapping[str, DataFrame], runs: Sequence[Run]
) -> DataFrame:
    """Return one row per summary with its totals, the totals excluded due to null keys, and its invalid key count.

    ``passed`` is true if all keys are valid and the included and excluded orders add up to the silver order count.
    Raises ``CheckFailed`` if a summary is missing a column.
    """
    dfs = [_expected_totals(build_sales_facts(silver_df, runs), summaries)]
    for name, summary_df in summaries.items():
        require_columns(summary_df, SUMMARIES[name].columns, f"The {name} summary")
        dfs.append(
            summary_df.selectExpr(
                f"{literal(name)} AS summary",
                "order_count",
                f"{to_money('total_revenue')} AS revenue",
                f"NOT ({_has_valid_key(SUMMARIES[name])}) AS is_bad",
            )
        )
    return aggregate(
        union_all(dfs),
        ["summary"],
        "count(is_bad) AS group_count",
        "coalesce(sum(order_count), 0) AS order_count",
        f"coalesce({money_total('revenue')}, 0) AS total_revenue",
        "sum(excluded_orders) AS excluded_orders",
        "sum(excluded_revenue) AS excluded_revenue",
        "count_if(is_bad) AS bad_keys",
        "count_if(is_bad) = 0 AND coalesce(sum(order_count), 0) + sum(excluded_orders) = sum(all_orders) AS passed",
    )


def validate_summaries(
    silver_df: DataFrame, summaries: Mapping[str, DataFrame], runs: Sequence[Run]
) -> None:
    """Raise ``CheckFailed`` unless every summary passes ``reconcile_summaries``."""
    if (
        failures := reconcile_summaries(silver_df, summaries, runs)
        .filter("NOT passed")
        .collect()
    ):
        reasons = (
            (
                f"{row.summary} has {row.bad_keys} wrong keys"
                if row.bad_keys
                else f"{row.summary} doesn't match silver"
            )
            for row in failures
        )
        raise CheckFailed("Unsound summaries: " + "; ".join(sorted(reasons)))


def _expected_totals(facts_df: DataFrame, names: Iterable[str]) -> DataFrame:
    def build_totals_expr(name: str) -> str:
        spec = SUMMARIES[name]
        null_key_filter = f"FILTER (WHERE {spec.source} IS NULL)"
        excluded_revenue = money_total(f"IF({spec.source} IS NULL, revenue, NULL)")
        return f"""struct(
            {literal(name)} AS summary,
            coalesce(sum({spec.counted}), 0) AS all_orders,
            coalesce(sum({spec.counted}) {null_key_filter}, 0) AS excluded_orders,
            coalesce({excluded_revenue}, 0) AS excluded_revenue
        )"""

    return facts_df.selectExpr(
        f"array({', '.join(map(build_totals_expr, names))}) AS totals"
    ).selectExpr("inline(totals)")


def _has_valid_key(spec: SummarySpec) -> str:
    """Return a SQL predicate that validates a summary's key.

    Keys must be non-null. A weekly or monthly key must be the first day of its period and have a matching label.
    """
    conditions = [f"{spec.key} IS NOT NULL"]
    if spec.label:
        conditions.append(f"{spec.key} <=> {spec.bucket.format(spec.key)}")
        conditions.append(f"{spec.label} <=> {spec.spell(spec.key)}")
    return " AND ".join(conditions)
