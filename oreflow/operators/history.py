"""Compare and merge successive full extracts of a source table."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from oreflow.functions.dates import utc_date
from oreflow.functions.sql import literal, quoted
from oreflow.operators.frames import aggregate
from oreflow.operators.lineage import filter_by_runs, value_by_run
from oreflow.operators.lookup import join_lookup
from oreflow.runs import EXTRACTED_AT, RUN_ID, MAX_RUNS_PER_BATCH, Run

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.UTC)

DAILY_METRIC_COLUMNS = {
    "order_date": "date",
    "order_count": "bigint",
    "total_revenue": "double",
    "total_quantity": "bigint",
}


def count_rows_per_run(extracts_df: DataFrame) -> DataFrame:
    """Count rows per run in extracts with lineage columns. A run's time and UTC date come from its last extracted row."""
    return aggregate(
        extracts_df,
        [f"{RUN_ID} AS run_id"],
        f"max({EXTRACTED_AT}) AS run_time",
        f"{utc_date(f'max({EXTRACTED_AT})')} AS dt",
        "count(*) AS row_count",
    )


def list_runs(extracts_df: DataFrame) -> list[Run]:
    """Collect the extracts' runs to the driver, oldest first. The result grows with the schedule, not the data volume."""
    run_rows = (
        count_rows_per_run(extracts_df)
        .selectExpr("unix_micros(run_time)", "run_id", "dt")
        .collect()
    )
    return sorted(
        Run(_EPOCH + dt.timedelta(microseconds=micros), run_id, run_date)
        for micros, run_id, run_date in run_rows
    )


def row_count_changes(extracts_df: DataFrame) -> DataFrame:
    """Compare the row count of each date's latest run with the previous date's. The window has only one row per date."""
    latest_runs_df = aggregate(
        count_rows_per_run(extracts_df),
        ["dt"],
        "max(struct(run_time, run_id, row_count)) AS run",
    )
    return latest_runs_df.selectExpr(
        "dt",
        "run.run_id",
        "run.row_count",
        "lag(dt) OVER (ORDER BY dt) AS previous_dt",
        "lag(run.row_count) OVER (ORDER BY dt) AS previous_row_count",
    ).selectExpr("*", "row_count - previous_row_count AS row_delta")


def find_new_rows(new_df: DataFrame, old_df: DataFrame, key: str = "id") -> DataFrame:
    """Return rows of ``new_df`` whose key is not in ``old_df``. Null keys always count as new; duplicates are preserved."""
    existing_keys_df = old_df.select(quoted(key)).distinct()
    return join_lookup(new_df, existing_keys_df, [key], "left_anti").select(
        *map(quoted, new_df.columns)
    )


def find_changed_rows(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Return each distinct row whose occurrence count differs between the two tables, with both counts.

    An updated order appears as two rows, its old and new versions. This needs no key and only one shuffle.
    """
    columns = [quoted(name) for name in new_df.columns]
    combined_df = new_df.selectExpr(*columns, "true AS _is_new").unionByName(
        old_df.selectExpr(*columns, "false AS _is_new")
    )
    counts_df = aggregate(
        combined_df,
        columns,
        "count_if(NOT _is_new) AS old_copies",
        "count_if(_is_new) AS new_copies",
    )
    return counts_df.filter("old_copies != new_copies")


def merge_runs(
    state_df: DataFrame | None,
    extracts_df: DataFrame,
    runs: Sequence[Run],
    latest_run: Run,
    key: str,
    columns: Sequence[str],
) -> DataFrame:
    """Upsert ``runs`` into a state table with one row per non-null key. They must not already be in ``state_df``.

    Each key takes its ``columns`` from the last run containing it, breaking ties by greatest row, and is flagged
    ``is_deleted`` unless that run is ``latest_run``, the most recent overall. Runs can be merged in any order.
    """
    if len(runs) > MAX_RUNS_PER_BATCH:
        raise ValueError(f"At most {MAX_RUNS_PER_BATCH} runs can be merged at once")
    key, value_columns = quoted(key), [quoted(name) for name in columns]

    def to_merge_input(
        df: DataFrame,
        first_seen: tuple[str, str],
        last_seen: tuple[str, str],
        bit: str,
        prior_count: str,
    ) -> DataFrame:
        return df.selectExpr(
            key,
            f"struct({first_seen[0]} AS _time, {first_seen[1]} AS _run) AS first_seen",
            f"struct({last_seen[0]} AS _time, {last_seen[1]} AS _run, {', '.join(value_columns)}) AS last_seen",
            f"bigint({bit}) AS run_bit",
            f"bigint({prior_count}) AS earlier_runs",
        )

    run_exprs = (value_by_run(runs, (run.time for run in runs)), RUN_ID)
    # A bitmask with one bit per run counts each key's distinct runs without an extra shuffle.
    run_bit_expr = value_by_run(runs, (1 << index for index in range(len(runs))))
    input_df = to_merge_input(
        filter_by_runs(extracts_df, runs).filter(f"{key} IS NOT NULL"),
        run_exprs,
        run_exprs,
        run_bit_expr,
        "0",
    )
    if state_df is not None:
        first_seen = ("_first_run_at", "first_run_id")
        last_seen = ("_last_run_at", "last_run_id")
        input_df = input_df.unionByName(
            to_merge_input(state_df, first_seen, last_seen, "0", "run_count")
        )
    merged_df = aggregate(
        input_df,
        [key],
        "min(first_seen) AS first_seen",
        "max(last_seen) AS last_seen",
        "bit_count(bit_or(run_bit)) + sum(earlier_runs) AS run_count",
    )
    return merged_df.selectExpr(
        key,
        *(f"last_seen.{column}" for column in value_columns),
        "first_seen._run AS first_run_id",
        "last_seen._run AS last_run_id",
        "run_count",
        f"last_seen._run != {literal(latest_run.run_id)} AS is_deleted",
        "first_seen._time AS _first_run_at",
        "last_seen._time AS _last_run_at",
    )


def diff_daily_summaries(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Classify each date in either daily summary as inserted, updated, deleted or unchanged in ``new_df``."""
    previous_df = old_df.selectExpr(
        "order_date",
        "order_count AS previous_count",
        "total_revenue AS previous_revenue",
        "total_quantity AS previous_quantity",
    )
    change_type_expr = """CASE
        WHEN previous_count IS NULL THEN 'inserted'
        WHEN order_count IS NULL THEN 'deleted'
        WHEN order_count = previous_count AND total_quantity = previous_quantity
            AND round(total_revenue, 2) = round(previous_revenue, 2) THEN 'unchanged'
        ELSE 'updated'
    END AS change_type"""
    return new_df.join(previous_df, "order_date", "full").selectExpr(
        "order_date",
        change_type_expr,
        "order_count",
        "total_revenue",
        "total_quantity",
        "previous_revenue",
    )
