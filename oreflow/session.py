"""Spark session configuration, the shared checkpoint directory and concurrent execution of independent actions."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A table job generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile methods above this size, so keep generated methods below it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Row counts observed during a write are delivered through this queue, which drops events when full.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Use RocksDB because the streaming queries never drop late rows, so their state would outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

MAX_CONCURRENT_ACTIONS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which affect performance but not results."""
    builder = SparkSession.builder.appName("oreflow").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which outlives any executor.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="oreflow-")
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``action`` for each item in a thread pool so that small Spark jobs execute concurrently."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
