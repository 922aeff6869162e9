"""File stream sources and helpers for exactly-once micro-batch writes to stored tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from oreflow.functions.sql import to_ddl
from oreflow.storage.tables import AppendTable, KeyedTable

BatchHandler = Callable[[DataFrame, str], object]


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    columns: Mapping[str, str],
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream Parquet files recursively from a folder, using an explicit schema."""
    # By default, Spark ignores files modified more than a week before the newest file.
    reader = spark.readStream.schema(to_ddl(columns)).option("maxFileAge", "36500d")
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(folder)


def for_each_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch in order and an idempotency key that is stable across restarts."""

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with each new checkpoint, so prefix them with the query ID, which is tied to the checkpoint.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{query_id}-{batch_id}")

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(run_batch)
        .option("checkpointLocation", checkpoint)
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def make_idempotent_handler(
    table: AppendTable | KeyedTable, write_batch: BatchHandler
) -> BatchHandler:
    """Wrap ``write_batch`` to skip replayed batches that are already committed and to fail on a lost checkpoint."""

    def handle_batch(batch_df: DataFrame, batch_key: str) -> None:
        if table.has(batch_key):
            # The batch must still be evaluated, or the state store would miss its updates.
            batch_df.write.format("noop").mode("append").save()
        elif batch_key.endswith("-0") and table.exists():
            raise ValueError(
                "A new stream would double the table's rows. Use its checkpoint, or a new table."
            )
        else:
            write_batch(batch_df, batch_key)

    return handle_batch
