"""Streaming jobs that maintain monitoring tables from the run log and the upload ledger."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from oreflow.functions.dates import seconds_between, utc_hour
from oreflow.operators.frames import aggregate
from oreflow.storage.tables import KeyedTable
from oreflow.streaming.batches import for_each_batch, make_idempotent_handler

RUN_HEALTH_KEY = ["pipeline_name", "hour_start"]
UPLOAD_STATE_KEY = ["source_key", "etag"]


def maintain_run_health(
    runs: DataFrame, table: KeyedTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert run metrics per pipeline and UTC start hour into a table keyed by ``RUN_HEALTH_KEY``."""
    hourly_metrics_df = aggregate(
        runs,
        ["pipeline_name", f"{utc_hour('started_at')} AS hour_start"],
        "count(*) AS run_count",
        "count_if(status = 'success') AS success",
        "count_if(status = 'failed') AS failed",
        "sum(rows_extracted) AS rows_extracted",
        "sum(rows_silver) AS rows_silver",
        f"max({seconds_between('started_at', 'ended_at')}) AS max_duration_sec",
    )
    return for_each_batch(
        hourly_metrics_df,
        make_idempotent_handler(table, table.upsert),
        checkpoint,
        every,
        "update",
    )


def maintain_upload_state(
    events_df: DataFrame, table: KeyedTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each file version's state by ``UPLOAD_STATE_KEY``. A later failure doesn't override an earlier success."""
    upload_state_df = aggregate(
        events_df,
        UPLOAD_STATE_KEY,
        "count(*) AS event_count",
        "count_if(status = 'failed') AS failed_count",
        "count_if(status = 'success') > 0 AS is_loaded",
        "min(IF(status = 'success', processed_at, NULL)) AS first_success_at",
        "max(processed_at) AS last_event_at",
    )
    return for_each_batch(
        upload_state_df,
        make_idempotent_handler(table, table.upsert),
        checkpoint,
        every,
        "update",
    )
