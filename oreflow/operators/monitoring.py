"""Monitoring reports on the run log, the upload ledger and the upload quality log.

The logs are append-only, so duplicate rows are counted unless a report states otherwise. Every "latest N" report
breaks ties on its other output columns to keep the result deterministic.
"""

import datetime as dt
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from oreflow.functions.dates import seconds_between
from oreflow.functions.numbers import percentage
from oreflow.functions.sql import literal
from oreflow.operators.frames import aggregate, union_all
from oreflow.operators.lookup import join_lookup, sort_merge_join
from oreflow.operators.ranking import sort_with_skew_handling, top_rows
from oreflow.runs import utc_now


@dataclass(frozen=True)
class TimeRange:
    """A time range from ``start`` to ``end``, both inclusive."""

    start: dt.datetime
    end: dt.datetime

    @classmethod
    def last_days(cls, days: int = 7, until: dt.datetime | None = None) -> Self:
        end = until or utc_now()
        return cls(end - dt.timedelta(days=days), end)


def filter_by_time_range(
    df: DataFrame, time_column: str, time_range: TimeRange | None = None
) -> DataFrame:
    """Keep rows whose ``time_column`` is within ``time_range``, which defaults to the last seven days."""
    time_range = time_range or TimeRange.last_days()
    return df.filter(
        f"{time_column} >= {literal(time_range.start)} AND {time_column} <= {literal(time_range.end)}"
    )


def pipeline_health_summary(
    runs: DataFrame, quality_log: DataFrame, events: DataFrame
) -> DataFrame:
    """Return one row of all-time pipeline health metrics. Empty logs yield zero counts and null latest values."""
    # min() over a struct led by the negated timestamp selects the latest row. Ties break on the other fields, ascending.
    run_metrics = runs.selectExpr(
        "count(*) AS total_runs",
        "min(struct(-unix_micros(started_at), run_id, status)) AS last_run",
    )
    file_metrics = quality_log.selectExpr(
        "min(struct(-unix_micros(processed_at), source_key, raw_rows, cleaned_rows)) AS last_file"
    )
    attempt_counts = events.selectExpr(
        "count_if(status = 'success') AS successes",
        "count_if(status = 'failed') AS failures",
    )
    score_expr = "IF(last_file.raw_rows = 0, 0, 100D * last_file.cleaned_rows / last_file.raw_rows)"
    return union_all([run_metrics, file_metrics, attempt_counts]).selectExpr(
        "max(total_runs) AS total_runs",
        "max(last_run.status) AS last_run_status",
        "max(last_file.raw_rows) AS last_csv_raw_rows",
        f"max({score_expr}) AS last_csv_quality_score",
        "max(successes) AS files_processed",
        "max(failures) AS failed_files",
    )


def throughput(runs: DataFrame, time_range: TimeRange | None = None) -> DataFrame:
    """Return extracted and cleaned row counts for each run started in the time range, oldest first."""
    report = filter_by_time_range(runs, "started_at", time_range).select(
        "run_id", "started_at", "rows_extracted", "rows_silver"
    )
    return sort_with_skew_handling(report, ["started_at", "run_id"])


def latest_runs(runs: DataFrame, now: dt.datetime, limit: int = 30) -> DataFrame:
    """Return the latest runs with their durations.

    For unfinished runs, ``duration_sec`` is measured up to ``now`` and ``finished_duration_sec`` is null.
    """
    detail_columns = [
        "rows_extracted",
        "rows_silver",
        "rows_gold_daily",
        "error_message",
    ]
    report = runs.selectExpr(
        "run_id",
        "pipeline_name",
        "status",
        "started_at",
        "ended_at",
        f"{seconds_between('started_at', f'coalesce(ended_at, {literal(now)})')} AS duration_sec",
        f"{seconds_between('started_at', 'ended_at')} AS finished_duration_sec",
        *detail_columns,
    )
    return top_rows(
        report,
        [
            desc("started_at"),
            "run_id",
            "pipeline_name",
            "status",
            "ended_at",
            *detail_columns,
        ],
        limit,
    )


def latest_failures(runs: DataFrame, limit: int = 5) -> DataFrame:
    """Return the start time and error of the latest failed runs, including those followed by a success."""
    failures = runs.filter("status = 'failed'").select(
        "run_id", "started_at", "error_message"
    )
    return top_rows(failures, [desc("started_at"), "run_id", "error_message"], limit)


def success_rates(runs: DataFrame, now: dt.datetime, days: int = 7) -> DataFrame:
    """Compute each job's success rate over its recent runs. In-progress runs are included in the denominator."""
    success_count_expr = "count_if(status = 'success')"
    return aggregate(
        runs.filter(f"started_at >= {literal(now - dt.timedelta(days=days))}"),
        ["pipeline_name"],
        "count(*) AS total_runs",
        f"{success_count_expr} AS success",
        "count_if(status = 'failed') AS failed",
        f"{percentage(success_count_expr, 'count(*)')} AS success_rate",
    )


def last_successes(runs: DataFrame, now: dt.datetime) -> DataFrame:
    """Return each job's last success time and its age in seconds. The row with a null job name covers all jobs."""
    last_success_expr = (
        "max(ended_at) FILTER (WHERE status = 'success') AS last_success_at"
    )
    jobs = union_all(
        [
            aggregate(runs, ["pipeline_name"], last_success_expr),
            runs.selectExpr(last_success_expr),
        ]
    )
    return jobs.selectExpr(
        "*", f"{seconds_between('last_success_at', literal(now))} AS age_sec"
    )


def run_statuses(runs: DataFrame) -> DataFrame:
    """Count logged runs by status, across all time and all jobs."""
    return aggregate(runs, ["status"], "count(*) AS run_count")


def run_duration_report(runs: DataFrame, tolerance: float = 1.5) -> DataFrame:
    """Compare each successful run's duration with its expected duration and flag slow runs.

    The expected duration comes from a per-job linear regression of duration on row count. Log rows are deduplicated.
    """
    run_columns = [
        "run_id",
        "pipeline_name",
        "started_at",
        "ended_at",
        "rows_extracted",
    ]
    successful_runs = (
        runs.filter("status = 'success' AND ended_at >= started_at")
        .select(*run_columns)
        .distinct()
    )
    durations = successful_runs.selectExpr(
        "*", "(unix_micros(ended_at) - unix_micros(started_at)) / 1e6 AS duration_sec"
    )
    regression_params = aggregate(
        durations,
        ["pipeline_name"],
        "avg(rows_extracted) AS mean_rows",
        "avg(duration_sec) AS mean_sec",
        "IF(min(rows_extracted) = max(rows_extracted), 0, regr_slope(duration_sec, rows_extracted)) AS slope",
    )
    predictions = join_lookup(
        durations, regression_params, ["pipeline_name"]
    ).selectExpr(
        *run_columns,
        "duration_sec",
        "mean_sec + slope * (rows_extracted - mean_rows) AS expected_sec",
    )
    # The 1e-9 epsilon prevents floating-point error from flagging a run that is exactly on the threshold.
    return predictions.selectExpr(
        "*", f"duration_sec > {float(tolerance)}D * expected_sec + 1e-9 AS is_slow"
    )


def quality_over_time(
    quality_log: DataFrame, time_range: TimeRange | None = None
) -> DataFrame:
    """Return raw, cleaned and dropped row counts for each file processed in the time range, oldest first."""
    columns = ["source_key", "processed_at", "raw_rows", "cleaned_rows", "dropped_rows"]
    return sort_with_skew_handling(
        filter_by_time_range(quality_log, "processed_at", time_range).select(*columns),
        ["processed_at", "source_key"],
    )


def latest_quality(quality_log: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest processed files with their percentage of clean rows."""
    quality_pct_expr = f"{percentage('cleaned_rows', 'raw_rows')} AS quality_pct"
    sort_order = [
        desc("processed_at"),
        "source_key",
        "raw_rows",
        "cleaned_rows",
        "duplicate_rows",
    ]
    return top_rows(quality_log, sort_order, limit).selectExpr(
        "row_rank",
        "source_key",
        "raw_rows",
        "cleaned_rows",
        quality_pct_expr,
        "duplicate_rows",
        "processed_at",
    )


def upload_statuses(
    events: DataFrame, time_range: TimeRange | None = None
) -> DataFrame:
    """Count upload attempts by status within the time range."""
    return aggregate(
        filter_by_time_range(events, "processed_at", time_range),
        ["status"],
        "count(*) AS event_count",
    )


def latest_uploads(events: DataFrame, limit: int = 30) -> DataFrame:
    """Return the latest upload attempts of any status, with their row counts and errors."""
    outcome_columns = [
        "source_key",
        "status",
        "row_count",
        "duplicate_rows",
        "dropped_rows",
    ]
    detail_columns = ["pipeline_run_id", "error_message"]
    report = events.select(*outcome_columns, "processed_at", *detail_columns)
    return top_rows(
        report, [desc("processed_at"), *outcome_columns, *detail_columns], limit
    )


def upload_failures(events: DataFrame) -> DataFrame:
    """Return all failed upload attempts, newest first, including those for files that later loaded successfully."""
    failures = events.filter("status = 'failed'").select(
        "source_key", "status", "error_message", "processed_at"
    )
    return sort_with_skew_handling(failures, [desc("processed_at"), "source_key"])


def find_stuck_versions(events: DataFrame, inbox_files: DataFrame) -> DataFrame:
    """Find file versions that failed and never loaded, and flag those still available in the inbox for a retry."""
    version_keys = ["source_key", "etag"]
    attempts = aggregate(
        events.filter("status IN ('success', 'failed')"),
        [*version_keys, "pipeline_run_id", "processed_at"],
        "bool_or(status = 'success') AS loaded",
        "max(error_message) AS error_message",
    )
    versions = aggregate(
        attempts,
        version_keys,
        "count(*) AS failed_attempts",
        "min(processed_at) AS first_failed_at",
        "max(processed_at) AS last_failed_at",
        "max(struct(processed_at, error_message)).error_message AS last_error",
        "bool_or(loaded) AS loaded",
    )
    stuck_versions = sort_merge_join(
        versions.filter("NOT loaded"),
        inbox_files.selectExpr(*version_keys, "true AS listed"),
        version_keys,
    )
    return stuck_versions.selectExpr(
        "* EXCEPT (loaded, listed)", "listed IS NOT NULL AS still_stored"
    )


def reconcile_uploads(
    events: DataFrame, quality_log: DataFrame, runs: DataFrame
) -> DataFrame:
    """Count each successful upload's entries in all three logs, and check that its row counts match and balance."""
    upload_keys = ["pipeline_run_id", "source_key", "etag"]
    success_stats = aggregate(
        events.filter("status = 'success'"),
        upload_keys,
        "count(*) AS event_rows",
        "min(row_count) AS fewest_stored",
        "max(row_count) AS most_stored",
    )
    quality_stats = aggregate(
        quality_log.withColumnRenamed("source_etag", "etag"),
        upload_keys,
        "count(*) AS quality_rows",
        "min(cleaned_rows) AS fewest_cleaned",
        "max(cleaned_rows) AS most_cleaned",
        "bool_and(raw_rows <=> try_add(try_add(cleaned_rows, dropped_rows), duplicate_rows)) AS balanced",
    )
    run_log_counts = aggregate(
        runs, ["run_id AS pipeline_run_id"], "count(*) AS run_rows"
    )
    return join_lookup(
        success_stats.join(quality_stats, upload_keys, "left"),
        run_log_counts,
        ["pipeline_run_id"],
    ).selectExpr(
        *upload_keys,
        "event_rows",
        "coalesce(quality_rows, 0) AS quality_rows",
        "coalesce(run_rows, 0) AS run_rows",
        # Both conditions hold only if all four min/max values are equal, which means every row count matches.
        "fewest_stored = most_cleaned AND most_stored = fewest_cleaned AS counts_agree",
        "balanced",
    )


def upload_outcomes(
    events: DataFrame, quality_log: DataFrame, row_store: DataFrame
) -> DataFrame:
    """Report whether each file version ever loaded, its logged raw row and null counts, and its stored row count."""
    version_exprs = ["source_key", "source_etag AS etag"]
    dfs = [
        events.select("source_key", "etag", "status"),
        quality_log.selectExpr(*version_exprs, "raw_rows", "null_cells"),
        row_store.selectExpr(*version_exprs, "true AS is_stored"),
    ]
    return aggregate(
        union_all(dfs),
        ["source_key", "etag"],
        "IF(bool_or(status = 'success'), 'success', 'failed') AS status",
        "coalesce(sum(raw_rows), 0) AS raw_rows",
        "count(is_stored) AS stored_rows",
        "coalesce(sum(null_cells), 0) AS null_cells",
    )
