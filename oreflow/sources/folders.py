"""Distributed file listing and reading for any file system supported by PyArrow."""

import os
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from oreflow.operators.frames import checkpoint
from oreflow.sources import folder_tasks

# Pickle the task module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(folder_tasks)

_ENTRY_COLUMNS = "source_key string, etag string, source_size bigint, source_last_modified timestamp, is_folder boolean"


def list_folder(spark: SparkSession, root: str, spread_levels: int = 2) -> DataFrame:
    """Eagerly list every file under ``root`` with its relative ``source_key``, ``etag``, size and modification time.

    Subfolders in the first ``spread_levels`` levels are distributed across tasks, which then list them recursively.
    """
    entries_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS source_key", "true AS is_folder"
    )
    for _ in range(spread_levels):
        entries_df = entries_df.mapInArrow(
            partial(folder_tasks.expand_folders, _to_absolute_path(root), False),
            _ENTRY_COLUMNS,
        )
        entries_df = entries_df.repartition(
            spark.sparkContext.defaultParallelism, "source_key"
        )
    files_df = entries_df.mapInArrow(
        partial(folder_tasks.expand_folders, _to_absolute_path(root), True),
        _ENTRY_COLUMNS,
    )
    return checkpoint(files_df.drop("is_folder"))


def split_into_byte_ranges(files_df: DataFrame, chunk_size: int) -> DataFrame:
    """Split listed files into ranges of ``chunk_size`` bytes, numbered by ``chunk_no``. An empty file has one range."""
    offsets_expr = f"posexplode(sequence(0L, greatest(source_size - 1, 0), {chunk_size}L)) AS (chunk_no, first_byte)"
    return files_df.selectExpr("*", offsets_expr).selectExpr(
        "*", f"first_byte + {chunk_size} AS end_byte"
    )


def read_ranges(
    ranges_df: DataFrame,
    root: str,
    reader: folder_tasks.RangeReader = folder_tasks.whole_lines,
) -> DataFrame:
    """Apply ``reader`` to each file range from ``first_byte`` to ``end_byte`` and add the result as ``content``.

    Files deleted or modified since they were listed get an ``error`` instead.
    """
    schema = ranges_df.selectExpr(
        "*", "binary(NULL) AS content", "string(NULL) AS error"
    ).schema
    return ranges_df.mapInArrow(
        partial(folder_tasks.read_blocks, _to_absolute_path(root), reader), schema
    )


def _to_absolute_path(root: str) -> str:
    return root if ":/" in root else os.path.abspath(root)
