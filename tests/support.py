"""Helpers for comparing results and building small test inputs."""

import datetime as dt
import hashlib
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oreflow.functions.sql import to_ddl
from oreflow.queries.tables import TABLES
from oreflow.runs import Run
from oreflow.storage.files import FileStore


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def utc(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def make_run(run_id: str, started_at: str) -> Run:
    return Run.start(run_id, lambda: utc(started_at))


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_table_df(
    spark: SparkSession, name: str, records: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame with the named table's schema, filling missing columns with null."""
    return make_df(
        spark,
        to_ddl(TABLES[name]),
        ([record.get(column) for column in TABLES[name]] for record in records),
    )


def write_parquet(df: DataFrame, path: Path | str) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(df.toArrow(), path)


def make_inbox_df(spark: SparkSession, files: Mapping[str, bytes]) -> DataFrame:
    """Build an inbox DataFrame from the given files, with modification times increasing by one minute."""
    records = (
        {
            "source_key": key,
            "etag": f'"{hashlib.md5(content).hexdigest()}"',
            "source_size": len(content),
            "source_last_modified": utc("2025-01-01") + dt.timedelta(minutes=i),
            "content": content,
        }
        for i, (key, content) in enumerate(files.items())
    )
    return make_table_df(spark, "upload_objects", records)


def write_files(output_dir: Path, files: Mapping[str, bytes]) -> str:
    for key, content in files.items():
        (output_dir / key).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / key).write_bytes(content)
    return str(output_dir)


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def plan_of(df: DataFrame) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, object]) -> Iterator[None]:
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in overrides:
            spark.conf.unset(name)


class Stopped(Exception):
    """Raised to simulate a crash."""


@contextmanager
def stopping_at_commit(path_substring: str, after: bool = False) -> Iterator[None]:
    """Simulate a crash before any commit whose path contains ``path_substring``, or after it if ``after`` is set."""
    original_create_json = FileStore.create_json

    def create_json_or_fail(files: FileStore, path: str, record: object) -> None:
        if after or path_substring not in path:
            original_create_json(files, path, record)
        if path_substring in path:
            raise Stopped(path)

    with mock.patch.object(FileStore, "create_json", create_json_or_fail):
        yield


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving order. Timestamps are timezone-aware regardless of the system time zone."""
    return _to_tuples(df.toArrow())


def _sort_key(row: Sequence) -> tuple:
    normalized = (
        value.astimezone(dt.UTC) if isinstance(value, dt.datetime) else value
        for value in row
    )
    floats = [value for value in row if isinstance(value, float)]
    return [repr(value) for value in normalized if not isinstance(value, float)], floats


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(
    result: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = sorted(
        collect_rows(result) if isinstance(result, DataFrame) else result, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_duckdb(query: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            if path.stem in query:
                parquet_path = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{parquet_path}')"
                )
        return pa.table(connection.sql(query))


def _normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def assert_matches_sql(df: DataFrame, query: str, input_dir: str) -> None:
    """Assert that the schema and rows match the DuckDB result of ``query`` over the tables in ``input_dir``."""
    actual = df.toArrow()
    expected = run_duckdb(query, input_dir)
    assert _normalize_schema(actual) == _normalize_schema(
        expected
    ), f"{_normalize_schema(actual)} is not {_normalize_schema(expected)}"
    assert_rows_equal(_to_tuples(actual), _to_tuples(expected))
