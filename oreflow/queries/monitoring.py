"""Monitoring queries over the run log, the upload ledger and the upload quality log."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from oreflow.operators import monitoring
from oreflow.operators.monitoring import TimeRange
from oreflow.queries import sql_parts as sql
from oreflow.queries.tables import AS_OF, read_table
from oreflow.sources.inbox import TableInbox

# The dashboard shows the last seven complete days.
LAST_WEEK = TimeRange.last_days(7, until=AS_OF.replace(hour=0))
_IN_LAST_WEEK = "BETWEEN TIMESTAMPTZ '2025-06-23 00:00:00+00' AND TIMESTAMPTZ '2025-06-30 00:00:00+00'"


def _percentage_sql(numerator: str, denominator: str) -> str:
    return f"round_even(1000 * {numerator} / nullif({denominator}, 0), 0) / 10"


def system_pulse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six run and upload health metrics for the monitoring dashboard."""
    logs = (
        read_table(spark, data_dir, name)
        for name in ("job_runs", "upload_quality", "upload_events")
    )
    return monitoring.pipeline_health_summary(*logs)


SYSTEM_PULSE_SQL = """
    WITH last_file AS (FROM upload_quality ORDER BY processed_at DESC, source_key, raw_rows, cleaned_rows LIMIT 1)
    SELECT (SELECT count(*) FROM job_runs) AS total_runs,
        (SELECT status FROM job_runs ORDER BY started_at DESC, run_id, status LIMIT 1) AS last_run_status,
        (SELECT raw_rows FROM last_file) AS last_csv_raw_rows,
        (SELECT if(raw_rows = 0, 0, 100 * cleaned_rows / raw_rows) FROM last_file) AS last_csv_quality_score,
        count(*) FILTER (status = 'success') AS files_processed, count(*) FILTER (status = 'failed') AS failed_files
    FROM upload_events
"""


def run_throughput(
    spark: SparkSession, data_dir: str, period: TimeRange = LAST_WEEK
) -> DataFrame:
    """Return extracted and cleaned row counts for each run in the period, oldest first."""
    return monitoring.throughput(read_table(spark, data_dir, "job_runs"), period)


RUN_THROUGHPUT_SQL = f"""
    SELECT run_id, started_at, rows_extracted, rows_silver FROM job_runs WHERE started_at {_IN_LAST_WEEK}
"""


def recent_runs(
    spark: SparkSession, data_dir: str, now: dt.datetime = AS_OF
) -> DataFrame:
    """Return the latest 30 runs with durations and row counts. The first ten form the short run history."""
    return monitoring.latest_runs(read_table(spark, data_dir, "job_runs"), now)


RECENT_RUNS_SQL = sql.ranked(
    f"""run_id, pipeline_name, status, started_at, ended_at,
        {sql.epoch_seconds(f"coalesce(ended_at, {sql.NOW})")} - {sql.epoch_seconds("started_at")} AS duration_sec,
        {sql.epoch_seconds("ended_at")} - {sql.epoch_seconds("started_at")} AS finished_duration_sec,
        rows_extracted, rows_silver, rows_gold_daily, error_message""",
    "job_runs",
    """started_at DESC, run_id, pipeline_name, status, ended_at NULLS FIRST, rows_extracted, rows_silver,
        rows_gold_daily, error_message NULLS FIRST""",
    30,
)


def recent_failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error message and start time of the five most recent failed runs."""
    return monitoring.latest_failures(read_table(spark, data_dir, "job_runs"))


RECENT_FAILED_RUNS_SQL = sql.ranked(
    "run_id, started_at, error_message",
    "job_runs WHERE status = 'failed'",
    "started_at DESC, run_id, error_message NULLS FIRST",
    5,
)


def run_success_rate(
    spark: SparkSession, data_dir: str, now: dt.datetime = AS_OF
) -> DataFrame:
    """Return the success count, failure count and success rate per job over the last seven days."""
    return monitoring.success_rates(read_table(spark, data_dir, "job_runs"), now)


RUN_SUCCESS_RATE_SQL = f"""
    SELECT *, {_percentage_sql("success", "total_runs")} AS success_rate FROM (
        SELECT pipeline_name, count(*) AS total_runs, count(*) FILTER (status = 'success') AS success,
            count(*) FILTER (status = 'failed') AS failed
        FROM job_runs WHERE started_at >= {sql.NOW} - INTERVAL 168 HOUR GROUP BY pipeline_name
    )
"""


def time_since_last_success(
    spark: SparkSession, data_dir: str, now: dt.datetime = AS_OF
) -> DataFrame:
    """Return the time since the last successful run, per job and across all jobs."""
    return monitoring.last_successes(read_table(spark, data_dir, "job_runs"), now)


TIME_SINCE_LAST_SUCCESS_SQL = f"""
    SELECT *, {sql.epoch_seconds(sql.NOW)} - {sql.epoch_seconds("last_success_at")} AS age_sec FROM (
        SELECT pipeline_name, max(ended_at) FILTER (status = 'success') AS last_success_at
        FROM job_runs GROUP BY ROLLUP (pipeline_name)
    )
"""


def run_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged runs by status."""
    return monitoring.run_statuses(read_table(spark, data_dir, "job_runs"))


RUN_STATUS_MIX_SQL = (
    "SELECT status, count(*) AS run_count FROM job_runs GROUP BY status"
)


def detect_slow_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful runs, flagging those that took over 50% longer than expected for their job and row count."""
    return monitoring.run_duration_report(read_table(spark, data_dir, "job_runs"))


SLOW_RUNS_SQL = """
    WITH timed AS (
        SELECT DISTINCT run_id, pipeline_name, started_at, ended_at, rows_extracted,
            (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_sec
        FROM job_runs WHERE status = 'success' AND ended_at >= started_at
    )
    SELECT *, duration_sec > 1.5 * expected_sec + 1e-9 AS is_slow FROM (
        SELECT *, CASE WHEN min(rows_extracted) OVER job = max(rows_extracted) OVER job THEN avg(duration_sec) OVER job
            ELSE regr_intercept(duration_sec, rows_extracted) OVER job
                + rows_extracted * regr_slope(duration_sec, rows_extracted) OVER job END AS expected_sec
        FROM timed WINDOW job AS (PARTITION BY pipeline_name)
    )
"""


def csv_quality_over_time(
    spark: SparkSession, data_dir: str, period: TimeRange = LAST_WEEK
) -> DataFrame:
    """Return raw, cleaned and dropped row counts for each file processed in the period, oldest first."""
    return monitoring.quality_over_time(
        read_table(spark, data_dir, "upload_quality"), period
    )


CSV_QUALITY_OVER_TIME_SQL = f"""
    SELECT source_key, processed_at, raw_rows, cleaned_rows, dropped_rows
    FROM upload_quality WHERE processed_at {_IN_LAST_WEEK}
"""


def csv_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently processed files with their percentage of clean rows."""
    return monitoring.latest_quality(read_table(spark, data_dir, "upload_quality"))


CSV_QUALITY_SUMMARY_SQL = sql.ranked(
    f"""source_key, raw_rows, cleaned_rows, {_percentage_sql("cleaned_rows", "raw_rows")} AS quality_pct,
        duplicate_rows, processed_at""",
    "upload_quality",
    "processed_at DESC, source_key, raw_rows, cleaned_rows, duplicate_rows",
    20,
)


def csv_status_mix(
    spark: SparkSession, data_dir: str, period: TimeRange = LAST_WEEK
) -> DataFrame:
    """Count upload attempts in the period by status."""
    return monitoring.upload_statuses(
        read_table(spark, data_dir, "upload_events"), period
    )


CSV_STATUS_MIX_SQL = f"""
    SELECT status, count(*) AS event_count FROM upload_events WHERE processed_at {_IN_LAST_WEEK} GROUP BY status
"""


def recent_upload_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 30 upload attempts with their row counts and error messages."""
    return monitoring.latest_uploads(read_table(spark, data_dir, "upload_events"))


RECENT_UPLOAD_EVENTS_SQL = sql.ranked(
    "source_key, status, row_count, duplicate_rows, dropped_rows, processed_at, pipeline_run_id, error_message",
    "upload_events",
    """processed_at DESC, source_key, status, row_count, duplicate_rows, dropped_rows, pipeline_run_id,
        error_message NULLS FIRST""",
    30,
)


def failed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all failed upload attempts with their error messages, newest first."""
    return monitoring.upload_failures(read_table(spark, data_dir, "upload_events"))


FAILED_UPLOADS_SQL = "SELECT source_key, status, error_message, processed_at FROM upload_events WHERE status = 'failed'"


def stuck_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed file versions that never loaded successfully, flagging those still in the inbox."""
    inbox = TableInbox(read_table(spark, data_dir, "upload_objects"))
    return monitoring.find_stuck_versions(
        read_table(spark, data_dir, "upload_events"), inbox.files()
    )


STUCK_UPLOADS_SQL = """
    SELECT source_key, etag, count(DISTINCT (pipeline_run_id, processed_at)) AS failed_attempts,
        min(processed_at) AS first_failed_at, max(processed_at) AS last_failed_at,
        first(error_message ORDER BY processed_at DESC, error_message DESC NULLS LAST) AS last_error,
        count(listed) > 0 AS still_stored
    FROM upload_events
    ANTI JOIN (FROM upload_events WHERE status = 'success') USING (source_key, etag)
    LEFT JOIN (SELECT source_key, trim(etag, '"') AS etag, 1 AS listed FROM upload_objects) USING (source_key, etag)
    WHERE status = 'failed' GROUP BY source_key, etag
"""


def audit_upload_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile successful uploads against the quality log and the run log to find missing or inconsistent entries."""
    logs = (
        read_table(spark, data_dir, name)
        for name in ("upload_events", "upload_quality", "job_runs")
    )
    return monitoring.reconcile_uploads(*logs)


UPLOAD_LOG_AUDIT_SQL = """
    WITH loaded AS (
        SELECT pipeline_run_id, source_key, etag, count(*) AS event_rows, list(row_count) AS stored
        FROM upload_events WHERE status = 'success' GROUP BY ALL
    ), measured AS (
        SELECT pipeline_run_id, source_key, source_etag AS etag, list(cleaned_rows) AS cleaned,
            bool_and(raw_rows = cleaned_rows + dropped_rows + duplicate_rows) AS balanced
        FROM upload_quality GROUP BY ALL
    )
    SELECT pipeline_run_id, source_key, etag, event_rows, coalesce(len(cleaned), 0) AS quality_rows,
        (SELECT count(*) FROM job_runs WHERE run_id = loaded.pipeline_run_id) AS run_rows,
        CASE WHEN cleaned IS NOT NULL THEN list_unique(stored || cleaned) = 1 END AS counts_agree, balanced
    FROM loaded LEFT JOIN measured USING (pipeline_run_id, source_key, etag)
"""
