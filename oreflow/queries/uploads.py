"""Queries that read, clean and load the uploaded CSV files."""

import datetime as dt
import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from oreflow.functions.csv import CsvFormat
from oreflow.operators import (
    csv_cleaning,
    csv_reading,
    upload_queue,
    upload_rows,
    upload_steps,
)
from oreflow.operators.frames import checkpoint, union_all, with_columns
from oreflow.operators.lookup import join_lookup
from oreflow.operators.upload_queue import Scope
from oreflow.plans import analysis
from oreflow.plans.steps import Steps
from oreflow.plans.upload_job import UploadJob
from oreflow.queries.tables import AS_OF, REPORT_RUN, read_table
from oreflow.runs import RUN_ID
from oreflow.session import new_scratch_path
from oreflow.sources.inbox import TableInbox
from oreflow.storage.run_log import RunLog
from oreflow.storage.snapshots import Lake
from oreflow.storage.uploads import UploadStore

UPLOADED_ORDER_COLUMNS = {
    "order_id": "bigint",
    "customer_name": "string",
    "category": "string",
    "value": "double",
    "quantity": "bigint",
    "order_date": "string",
    "region": "string",
}
# Four upload job runs, as run id -> (start time, predicate for the files available to that run).
_RUN_SCHEDULE = {
    "morning": (
        "2025-06-28T06:00Z",
        "source_last_modified < TIMESTAMP_LTZ'2025-06-01 00:00:00Z'",
    ),
    "evening": (
        "2025-06-28T18:00Z",
        "source_last_modified < TIMESTAMP_LTZ'2025-06-16 00:00:00Z'",
    ),
    "catchup": ("2025-06-29T06:00Z", "true"),
    "retry": ("2025-06-30T06:00Z", "true"),
}


def _create_inbox(spark: SparkSession, data_dir: str) -> TableInbox:
    return TableInbox(read_table(spark, data_dir, "upload_objects"))


def _read_cleaned_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_cleaning.clean_chunks(_create_inbox(spark, data_dir).chunks())


def _create_job_with_ledger(
    spark: SparkSession, data_dir: str, steps: Steps = Steps()
) -> UploadJob:
    ledger_df = read_table(spark, data_dir, "upload_events")
    return UploadJob(
        spark, new_scratch_path(spark, "lake"), steps=steps, earlier_events=ledger_df
    )


def discover_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all CSV file versions in the inbox, loaded or not, and flag those under the upload prefix."""
    return upload_queue.discover_files(_create_inbox(spark, data_dir).files())


CSV_FILES_SQL = """
    SELECT source_key, trim(etag, '"') AS etag, source_size, source_last_modified,
        starts_with(source_key, 'csv_upload/') AS in_prefix
    FROM upload_objects WHERE source_key ILIKE '%.csv' AND trim(etag, '"') != ''
"""


def pending_upload_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending CSV files, numbered in processing order."""
    discovered_df = discover_csv_files(spark, data_dir)
    pending_df = upload_queue.find_pending_files(
        discovered_df, read_table(spark, data_dir, "upload_events")
    )
    return upload_queue.assign_queue_order(pending_df).selectExpr(
        *csv_reading.FILE_COLUMNS, "in_prefix", "queue_no"
    )


PENDING_UPLOAD_QUEUE_SQL = f"""
    SELECT *, row_number() OVER (ORDER BY in_prefix DESC, source_last_modified, source_key) AS queue_no
    FROM ({CSV_FILES_SQL}) ANTI JOIN (FROM upload_events WHERE status = 'success') USING (source_key, etag)
"""


def csv_read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the records of every readable upload in file order, converting null tokens to null."""
    return csv_reading.read_records(_create_inbox(spark, data_dir).chunks()).drop(
        "etag"
    )


def csv_column_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each readable upload's schema, with normalized, unique column names."""
    return csv_reading.infer_column_schemas(
        _create_inbox(spark, data_dir).chunks()
    ).drop("etag")


def csv_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rows of every upload, numbered and serialized as JSON."""
    silver_df = upload_rows.add_run_lineage(
        csv_cleaning.clean_rows(_read_cleaned_uploads(spark, data_dir)), REPORT_RUN
    )
    return upload_rows.with_row_json(silver_df).select(
        "source_key", "row_number", "cells", "row_json"
    )


def csv_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each readable upload's row, duplicate and null counts, and the percentage of rows kept by cleaning."""
    readable_df = csv_cleaning.file_outcomes(
        _read_cleaned_uploads(spark, data_dir)
    ).filter("error IS NULL")
    count_columns = [
        "raw_rows",
        "cleaned_rows",
        "dropped_rows",
        "duplicate_rows",
        "null_cells",
    ]
    return readable_df.selectExpr(
        "source_key", *count_columns, "100D * cleaned_rows / raw_rows AS quality_score"
    )


def unreadable_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unreadable CSV files, each with an error message for the uploader."""
    return csv_reading.find_unreadable_files(
        _create_inbox(spark, data_dir).chunks()
    ).select("source_key", "source_size", "error")


def upload_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uploaded files and cleaned rows for each distinct set of columns."""
    return upload_rows.summarize_upload_schemas(
        csv_cleaning.clean_rows(_read_cleaned_uploads(spark, data_dir))
    )


def uploaded_orders_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales from order uploads, regardless of header spelling and column order."""
    return upload_rows.aggregate_monthly_sales(
        csv_cleaning.clean_rows(_read_cleaned_uploads(spark, data_dir))
    )


def ingest_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the upload job and return the new ledger events, one per file version not previously loaded."""
    job = _create_job_with_ledger(spark, data_dir)
    job.run(_create_inbox(spark, data_dir))
    return job.store.read("ledger").drop(
        "source_last_modified", "processed_at", "pipeline_run_id"
    )


def ingest_csv_legacy_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest only the legacy folder (semicolon-delimited, ISO-8859-1) and return the stored cells."""
    scope = Scope("legacy_upload/", anywhere=False)
    csv_format = CsvFormat(";", "ISO-8859-1")
    job = UploadJob(spark, new_scratch_path(spark, "lake"), scope=scope, csv=csv_format)
    job.run(_create_inbox(spark, data_dir))
    cells_expr = "inline(arrays_zip(column_names, cells)) AS (column_name, cell)"
    return job.store.silver.all().selectExpr("source_key", "row_number", cells_expr)


def drain_upload_backlog(
    spark: SparkSession, data_dir: str, num_runs: int = 4
) -> DataFrame:
    """Process the backlog in up to ``num_runs`` runs and return each file's outcome and run number."""
    job = _create_job_with_ledger(spark, data_dir)
    inbox = _create_inbox(spark, data_dir)
    job.drain(
        inbox, file_limit=max(math.ceil(job.pending(inbox).count() / num_runs), 1)
    )
    run_number_expr = "int(substring_index(pipeline_run_id, '-', -1)) AS round_no"
    return job.store.read("ledger").selectExpr(
        "source_key", run_number_expr, "status", "row_count"
    )


def ingest_csv_custom_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploads, dropping negative values and adding region codes. Return the stored rows with ledger counts."""
    add_codes = partial(
        upload_steps.with_region_code,
        region_codes=read_table(spark, data_dir, "region_codes"),
    )
    job = _create_job_with_ledger(
        spark, data_dir, Steps([upload_steps.without_negative_values, add_codes])
    )
    job.run(_create_inbox(spark, data_dir))
    ledger_counts_df = job.store.read("ledger").selectExpr(
        "source_key",
        "etag AS source_etag",
        "row_count AS logged_rows",
        "dropped_rows AS logged_dropped",
    )
    region_code_expr = "get_json_object(row_json, '$.region_code') AS region_code"
    joined_df = join_lookup(
        job.store.read("row_store"), ledger_counts_df, ["source_key", "source_etag"]
    )
    return joined_df.selectExpr(
        "source_key",
        "row_number",
        region_code_expr,
        "row_json",
        "logged_rows",
        "logged_dropped",
    )


def read_upload_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay four runs over three days, then read typed cells from the latest snapshot, by date and by run id."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    objects_df = read_table(spark, data_dir, "upload_objects")
    for run_id, (started_at, arrival_filter) in _RUN_SCHEDULE.items():
        job = UploadJob(
            spark, lake.files.root, clock=partial(dt.datetime.fromisoformat, started_at)
        )
        job.run(TableInbox(objects_df.filter(arrival_filter)), run_id)
    silver = UploadStore(lake).silver
    snapshots = {
        "latest": silver.latest(),
        "date": silver.latest(dt.date(2025, 6, 28)),
        "run": silver.of_run("morning"),
    }
    snapshots_df = union_all(
        df.selectExpr(f"'{name}' AS request", "*") for name, df in snapshots.items()
    )
    cells_df = upload_rows.explode_typed_cells(snapshots_df)
    value_columns = [
        "inferred_type",
        "integer_value",
        "number_value",
        "boolean_value",
        "text_value",
    ]
    return cells_df.selectExpr(
        "request",
        "source_key",
        "row_number",
        "column_name",
        "dt",
        f"{RUN_ID} AS run_id",
        *value_columns,
    )


def read_upload_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploads and read those with an order id as one typed table, regardless of header spelling and order."""
    job = UploadJob(spark, new_scratch_path(spark, "lake"))
    job.run(_create_inbox(spark, data_dir))
    orders_df = upload_rows.select_columns(
        job.store.silver.all(), UPLOADED_ORDER_COLUMNS, required=["order_id"]
    )
    lineage_exprs = [
        "_source_file_key AS source_key",
        "_row_number AS row_number",
        "_source_file_etag AS source_etag",
    ]
    return orders_df.selectExpr(*lineage_exprs, *UPLOADED_ORDER_COLUMNS)


def load_reporting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a legacy system's logs and uploads into the reporting tables and summarize each monthly partition.

    Uploaded rows use their source file's modification time as ``processed_at``.
    """
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    silver_df = upload_rows.add_run_lineage(
        csv_cleaning.clean_rows(checkpoint(_read_cleaned_uploads(spark, data_dir))),
        REPORT_RUN,
    )
    history = {
        "ledger": read_table(spark, data_dir, "upload_events"),
        "quality": read_table(spark, data_dir, "upload_quality"),
        "row_store": with_columns(
            upload_rows.row_store_rows(silver_df),
            {"processed_at": "source_last_modified"},
        ),
    }
    UploadStore(lake).load_history(history, REPORT_RUN)
    RunLog(lake).load_history(
        read_table(spark, data_dir, "job_runs"), REPORT_RUN.run_id
    )
    return analysis.summarize_monthly_partitions(lake, AS_OF)
