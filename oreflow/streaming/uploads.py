"""Streaming ingestion of uploads. Each micro-batch is one run of the upload job, and batches never overlap.

A file version reaches a terminal state once it is loaded or its content is found to be invalid. Files that could not
be opened, or that changed while being read, are retried in the next batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from oreflow.plans.upload_job import UploadJob
from oreflow.sources.inbox import CONTENT_WAS_READ, Inbox, TableInbox, as_inbox
from oreflow.streaming.batches import for_each_batch


def ingest_object_stream(
    job: UploadJob, objects_df: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Ingest files from a stream of rows that contain their binary content and match the ``TableInbox`` schema."""

    def ingest_batch(batch_df: DataFrame, batch_key: str) -> None:
        job.run(
            TableInbox(batch_df, may_repeat=True),
            batch_key,
            settled_by=CONTENT_WAS_READ,
        )

    return for_each_batch(objects_df, ingest_batch, checkpoint, every)


def watch_folder(
    job: UploadJob, folder: Inbox | str, checkpoint: str, every: str = "5 minutes"
) -> StreamingQuery:
    """Poll an inbox folder and ingest new file versions until the query is stopped.

    Spark's file source tracks files by path and would miss new content under an existing key. Instead, a rate source
    acts only as a trigger, and each batch compares the folder listing with the ledger.
    """
    inbox = as_inbox(job.spark, folder)
    rate_df = (
        job.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return for_each_batch(
        rate_df,
        lambda _, key: job.run(inbox, key, settled_by=CONTENT_WAS_READ),
        checkpoint,
        every,
    )
