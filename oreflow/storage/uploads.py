"""Storage for the upload job's four tables. Each run is committed atomically across all of them."""

import datetime as dt
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import islice

from pyspark.sql import DataFrame

from oreflow.functions.sql import to_ddl, literal
from oreflow.runs import EXTRACTED_AT, RUN_ID, SILVER_PROCESSED_AT, SOURCE_TABLE, Run
from oreflow.session import run_in_parallel
from oreflow.storage.monthly import MONTH_PARTITION_COLUMN, MonthlyLayout, MonthlyTable
from oreflow.storage.run_log import RowCounts
from oreflow.storage.snapshots import Lake
from oreflow.storage.tables import TableGroup

SILVER_COLUMNS = {
    "source_key": "string",
    "etag": "string",
    "source_last_modified": "timestamp",
    "row_number": "bigint",
    "record": "variant",
    "column_names": "array<string>",
    "column_types": "array<string>",
    "cells": "array<string>",
    RUN_ID: "string",
    SOURCE_TABLE: "string",
    EXTRACTED_AT: "timestamp",
    SILVER_PROCESSED_AT: "timestamp",
}
ROW_STORE_COLUMNS = {
    "pipeline_run_id": "string",
    "source_key": "string",
    "source_etag": "string",
    "source_last_modified": "timestamp",
    "row_number": "bigint",
    "row_json": "string",
    "processed_at": "timestamp",
}
QUALITY_COLUMNS = {
    "pipeline_run_id": "string",
    "source_key": "string",
    "source_etag": "string",
    "raw_rows": "bigint",
    "cleaned_rows": "bigint",
    "dropped_rows": "bigint",
    "duplicate_rows": "bigint",
    "null_cells": "bigint",
    "processed_at": "timestamp",
}
LEDGER_COLUMNS = {
    "source_key": "string",
    "etag": "string",
    "source_size": "bigint",
    "source_last_modified": "timestamp",
    "status": "string",
    "row_count": "bigint",
    "duplicate_rows": "bigint",
    "dropped_rows": "bigint",
    "processed_at": "timestamp",
    "pipeline_run_id": "string",
    "error_message": "string",
}

SILVER_PATH = "silver/csv_upload"
LAYOUTS = {
    "row_store": MonthlyLayout(
        "uploads/csv_clean_rows",
        ROW_STORE_COLUMNS,
        "processed_at",
        ["processed_at", "source_key", "row_number"],
    ),
    "quality": MonthlyLayout(
        "uploads/csv_quality_metrics",
        QUALITY_COLUMNS,
        "processed_at",
        ["processed_at", "source_key"],
    ),
    "ledger": MonthlyLayout(
        "uploads/csv_upload_events",
        LEDGER_COLUMNS,
        "processed_at",
        ["source_key", "etag", "processed_at"],
    ),
}


class UploadSilver:
    """Cleaned upload rows, stored as one snapshot per non-empty run and partitioned by run date.

    Reads return ``SILVER_COLUMNS`` plus the run date as ``dt``. They skip uncommitted snapshots and return an empty
    DataFrame if no snapshot matches.
    """

    def __init__(self, group: TableGroup) -> None:
        self._group = group

    def dates(self) -> list[dt.date]:
        """Return the dates that have a committed snapshot, newest first."""
        return [date for date in self._folder_dates() if any(self._snapshots([date]))]

    def latest(self, date: dt.date | None = None) -> DataFrame:
        """Read the latest snapshot, optionally restricted to an exact date."""
        return self._read(
            islice(self._snapshots([date] if date else self._folder_dates()), 1)
        )

    def of_run(self, run_id: str) -> DataFrame:
        """Read the snapshot for a run ID, regardless of date."""
        if (load := self._group.find(run_id)) is None:
            return self._read([])
        return self._read(
            self._group.files.find(
                f"{SILVER_PATH}/dt={self._group.details(load)['date']}/load={load}"
            )
        )

    def of_loads(self, loads: Iterable[str]) -> DataFrame:
        requested_loads = set(loads)
        folders = self._group.files.find(f"{SILVER_PATH}/dt=*/load=*")
        return self._read(
            folder for folder in folders if _load(folder) in requested_loads
        )

    def all(self) -> DataFrame:
        """Read all snapshots. Each loaded file version appears exactly once."""
        return self.of_loads(self._group.loads())

    def _folder_dates(self) -> list[dt.date]:
        folders = self._group.files.find(f"{SILVER_PATH}/dt=????-??-??")
        return [
            dt.date.fromisoformat(folder.rpartition("=")[2])
            for folder in reversed(folders)
        ]

    def _snapshots(self, dates: Iterable[dt.date]) -> Iterator[str]:
        for date in dates:
            folders = reversed(
                self._group.files.find(f"{SILVER_PATH}/dt={date}/load=*")
            )
            yield from (
                folder for folder in folders if self._group.is_committed(_load(folder))
            )

    def _read(self, folders: Iterable[str]) -> DataFrame:
        reader = self._group.spark.read.schema(to_ddl(SILVER_COLUMNS | {"dt": "date"}))
        if uris := [self._group.files.read_uri(folder) for folder in folders]:
            reader = reader.option("basePath", self._group.files.write_uri(SILVER_PATH))
        return reader.parquet(*uris).drop("load")


def _load(folder: str) -> str:
    return folder.rpartition("/load=")[2]


class UploadStore:
    """A lake's upload storage: ``silver`` plus the row_store (cleaned rows as JSON), quality and ledger ``tables``."""

    def __init__(self, lake: Lake) -> None:
        self._group = TableGroup(lake.spark, lake.files, "uploads/_commits")
        self.silver = UploadSilver(self._group)
        self.tables = {
            name: MonthlyTable(self._group, layout) for name, layout in LAYOUTS.items()
        }

    def read(
        self, table: str, run_id: str | None = None, since: dt.datetime | None = None
    ) -> DataFrame:
        """Read one of the ``tables``, optionally filtered to one run or to rows processed ``since`` a timestamp."""
        df = self.tables[table].read(since).drop(MONTH_PARTITION_COLUMN)
        return (
            df if run_id is None else df.filter(f"pipeline_run_id = {literal(run_id)}")
        )

    def find_run(self, run_id: str) -> tuple[Run, RowCounts] | None:
        """Return a committed run and the row counts for its run log entry, or ``None`` if not found."""
        if (load := self._group.find(run_id)) is None:
            return None
        metadata = self._group.details(load)
        return Run.from_record(metadata), metadata["row_counts"]

    def begin(self, run: Run) -> str:
        """Generate a run's load ID. Call this before reading the ledger so that concurrent runs are detected."""
        return self._group.begin(run.run_id)

    def add_run(
        self,
        load: str,
        run: Run,
        tables: Mapping[str, DataFrame],
        row_counts: RowCounts,
        in_ranges: bool = False,
    ) -> None:
        """Write a run's rows to ``silver`` (if non-empty) and the other ``tables``, then commit them atomically."""

        def write(name: str) -> int:
            if name == "silver":
                return self._group.write(
                    load,
                    f"{SILVER_PATH}/dt={run.date}",
                    tables[name].select(*SILVER_COLUMNS),
                )
            return self.tables[name].write(load, tables[name], in_ranges)

        run_in_parallel(
            self._group.spark,
            write,
            [name for name in tables if name != "silver" or row_counts["silver"]],
        )
        self._group.commit(load, {**run.to_record(), "row_counts": row_counts})
        for table_name in ("quality", "ledger"):
            self.tables[table_name].pack_after(load)

    def load_history(self, tables: Mapping[str, DataFrame], run: Run) -> None:
        """Backfill the given ``tables`` with rows from a legacy system, unless this run ID is already committed."""
        if self.find_run(run.run_id) is None:
            self.add_run(self.begin(run), run, tables, {}, in_ranges=True)

    def replace_row_store(self, transform: Callable[[DataFrame], DataFrame]) -> int:
        """Rebuild the row store by applying ``transform`` to all silver rows. Returns the row count."""
        loads = self._group.loads()
        return self.tables["row_store"].replace(
            loads, transform(self.silver.of_loads(loads))
        )
