"""Helpers for running NumPy kernels over a DataFrame's text column on Spark executors."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from functools import cache
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oreflow.llm.corpus import Corpus
from oreflow.session import get_checkpoint_dir
from oreflow.storage.files import FileStore, new_attempt_id

# Approximate input size per kernel call. Bounds the size of the kernel's arrays so they fit in the CPU cache.
CHUNK_BYTES = 2 * 2**20

Kernel = Callable[[pa.StringArray], Mapping[str, Any]]


@cache
def ship_package(spark: SparkSession) -> None:
    """Distribute this package's source files to the executors so it does not have to be installed on them."""
    package_dir = Path(__file__).resolve().parents[1]
    if (
        not package_dir.is_dir()
    ):  # Imported from an archive that spark-submit has already distributed.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source_path in package_dir.rglob("*.py"):
            archive.write(source_path, source_path.relative_to(package_dir.parent))
    store = FileStore(spark, get_checkpoint_dir(spark))
    archive_name = f"{package_dir.name}-{new_attempt_id()}.zip"
    store.create(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile(store.write_uri(archive_name))


def map_texts(df: DataFrame, kernel: Kernel, schema_ddl: str) -> DataFrame:
    """Apply ``kernel`` to the ``text`` column and append the output columns declared in ``schema_ddl``.

    The kernel receives non-null, valid UTF-8 texts and returns one value per text for each column. It is broadcast, so
    workers reuse it and its caches across tasks. It may hold a model but must not hold corpus data.
    """
    ship_package(df.sparkSession)
    broadcast_kernel = df.sparkSession.sparkContext.broadcast(kernel)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf(schema)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_chunks(batch, pc.binary_length(batch).to_numpy()):
                computed = broadcast_kernel.value(texts.cast(pa.string()))
                yield pa.RecordBatch.from_pydict(
                    computed, arrow_schema
                ).to_struct_array()

    text = coalesce(make_valid_utf8("text"), lit(""))
    return df.select("*", apply_kernel(text).alias("computed")).select(
        *df.columns, "computed.*"
    )


def annotate_documents(docs: DataFrame, kernel: Kernel, schema_ddl: str) -> DataFrame:
    """Apply ``map_texts`` to a caller-supplied DataFrame whose other columns may have arbitrary names."""
    corpus = Corpus.of(docs)
    annotated_df = map_texts(corpus.rows, kernel, schema_ddl)
    return corpus.result(annotated_df, *annotated_df.columns[len(docs.columns) :])


def iter_chunks(values: pa.Array, byte_sizes: np.ndarray) -> Iterator[pa.Array]:
    """Yield slices of roughly ``CHUNK_BYTES`` without splitting individual values."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(byte_sizes) // CHUNK_BYTES, prepend=-1)
    ).tolist()
    for start, stop in pairwise([*starts, len(values)]):
        yield values[start:stop]
