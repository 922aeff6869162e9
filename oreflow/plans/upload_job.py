"""Upload job: discover pending file versions, clean and store their rows, and record each file's outcome."""

import itertools
from dataclasses import KW_ONLY, dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from oreflow.functions.csv import CsvFormat
from oreflow.functions.sql import literal
from oreflow.operators import csv_cleaning, upload_rows
from oreflow.operators.csv_reading import VERSION_KEYS
from oreflow.operators.frames import aggregate, checkpoint_and_measure, with_columns
from oreflow.operators.lookup import sort_merge_join
from oreflow.operators.upload_queue import (
    LOADED_CONDITION,
    Scope,
    assign_queue_order,
    find_pending_files,
)
from oreflow.plans.steps import Steps
from oreflow.runs import UPLOAD_JOB, Clock, Run, new_run_id, utc_now
from oreflow.sources.inbox import Inbox, as_inbox
from oreflow.storage.run_log import RowCounts, RunLog
from oreflow.storage.snapshots import Lake
from oreflow.storage.uploads import UploadStore


@dataclass(frozen=True)
class UploadJob:
    """Ingests CSV files into the lake at ``lake_root``. Methods accept an ``Inbox`` or an inbox directory path.

    A file that is unreadable or has no valid rows is logged as failed without blocking other files. ``earlier_events``
    are historical ledger rows that predate this lake and are treated as part of its ledger.

    ``steps`` receive silver rows and access cells by name through ``record`` or ``upload_rows.cell_expr``. Columns
    added by a transform are added to every file. Rows filtered out by a transform are logged as dropped.
    """

    spark: SparkSession
    lake_root: str
    _: KW_ONLY
    scope: Scope = Scope()
    csv: CsvFormat = CsvFormat()
    steps: Steps = Steps()
    earlier_events: DataFrame | None = None
    clock: Clock = utc_now

    @cached_property
    def lake(self) -> Lake:
        return Lake(self.spark, self.lake_root)

    @cached_property
    def store(self) -> UploadStore:
        return UploadStore(self.lake)

    def pending(
        self, inbox: Inbox | str, settled_by: str = LOADED_CONDITION
    ) -> DataFrame:
        """Return the in-scope file versions with no ledger event matching the ``settled_by`` predicate."""
        ledger = self.store.read("ledger")
        if self.earlier_events is not None:
            ledger = ledger.unionByName(self.earlier_events, allowMissingColumns=True)
        return find_pending_files(
            as_inbox(self.spark, inbox).versions(self.scope, ledger), ledger, settled_by
        )

    def run(
        self,
        inbox: Inbox | str,
        run_id: str | None = None,
        file_limit: int | None = None,
        settled_by: str = LOADED_CONDITION,
    ) -> Run | None:
        """Load the ``pending`` files, up to ``file_limit`` if set, prioritising new files over retries.

        If no files are pending, write nothing and return ``None``. An interrupted run leaves its files pending, and
        rerunning a completed run with the same ID does not reload its data.
        """
        if file_limit is not None and file_limit < 1:
            raise ValueError("The file limit must be at least 1")
        inbox = as_inbox(self.spark, inbox)
        completed_run = self.store.find_run(run_id) if run_id else None
        run, row_counts = completed_run or (Run.start(run_id, self.clock), None)
        with RunLog(self.lake).recording(
            UPLOAD_JOB, [run.run_id], self.clock
        ) as counts_by_run:
            if row_counts is None:
                load = self.store.begin(run)
                if (
                    files := _select_next_files(
                        self.pending(inbox, settled_by), file_limit
                    )
                ) is None:
                    counts_by_run.clear()
                    return None
                tables, row_counts = self._build_tables(inbox, files, run)
                self.store.add_run(load, run, tables, row_counts)
            counts_by_run[run.run_id] |= row_counts
            if self.steps.sinks:
                self.steps.deliver(self.store.silver.of_run(run.run_id), run)
        return run

    def drain(
        self, inbox: Inbox | str, file_limit: int, drain_id: str | None = None
    ) -> list[Run]:
        """Run batches of up to ``file_limit`` files, attempting each pending file once. Return the runs in order.

        Run IDs are ``<drain_id>-1``, ``-2`` and so on, so reusing a ``drain_id`` resumes an interrupted drain.
        """
        inbox, prefix = as_inbox(self.spark, inbox), f"{drain_id or new_run_id()}-"
        skip_condition = (
            f"{LOADED_CONDITION} OR startswith(pipeline_run_id, {literal(prefix)})"
        )
        runs = (
            self.run(inbox, f"{prefix}{batch_no}", file_limit, skip_condition)
            for batch_no in itertools.count(1)
        )
        return list(itertools.takewhile(bool, runs))

    def _build_tables(
        self, inbox: Inbox, files: DataFrame, run: Run
    ) -> tuple[dict[str, DataFrame], RowCounts]:
        """Read and clean the files once, then build the four output tables and the row counts for the run log."""
        cleaned, row_counts = checkpoint_and_measure(
            csv_cleaning.clean_chunks(inbox.chunks(self.csv, files)),
            {"bronze": "sum(raw_rows)", "silver": "sum(size(records))"},
        )
        silver = upload_rows.with_record(
            upload_rows.add_run_lineage(csv_cleaning.clean_rows(cleaned), run)
        )
        outcomes = csv_cleaning.file_outcomes(cleaned)
        if self.steps.transforms:
            silver, stored_counts = checkpoint_and_measure(
                self._transform(silver), {"silver": "count(*)"}
            )
            outcomes = _update_stored_row_counts(outcomes, silver)
            row_counts = row_counts | stored_counts
        self.steps.check(silver)

        audit_columns = {
            "pipeline_run_id": literal(run.run_id),
            "processed_at": literal(run.time),
            "source_etag": "etag",
        }
        outcomes = with_columns(outcomes, audit_columns)
        ledger_columns = {
            "status": "IF(cleaned_rows > 0, 'success', 'failed')",
            "row_count": "cleaned_rows",
            "dropped_rows": "IF(cleaned_rows > 0, dropped_rows, 0)",
            "duplicate_rows": "IF(cleaned_rows > 0, duplicate_rows, 0)",
            "error_message": "IF(cleaned_rows > 0, NULL, coalesce(error, 'No clean row is left'))",
        }
        tables = {
            "silver": silver,
            "row_store": upload_rows.row_store_rows(silver),
            "quality": outcomes.filter("cleaned_rows > 0"),
            "ledger": with_columns(outcomes, ledger_columns),
        }
        return tables, row_counts

    def _transform(self, silver: DataFrame) -> DataFrame:
        for step in self.steps.transforms:
            transformed = silver.transform(step)
            added_columns = [
                name for name in transformed.columns if name not in silver.columns
            ]
            silver = upload_rows.with_record(
                upload_rows.move_into_cells(transformed, added_columns)
            )
        return silver


def _update_stored_row_counts(outcomes: DataFrame, silver: DataFrame) -> DataFrame:
    """Recompute per-file row and null counts after user-defined transforms."""
    file_stats = aggregate(
        silver,
        VERSION_KEYS,
        "count(*) AS stored_rows",
        f"sum({upload_rows.NULL_CELL_COUNT_EXPR}) AS stored_nulls",
    )
    count_columns = {
        "cleaned_rows": "coalesce(stored_rows, 0)",
        "dropped_rows": "dropped_rows + cleaned_rows - coalesce(stored_rows, 0)",
        "null_cells": "coalesce(stored_nulls, 0)",
    }
    return with_columns(
        sort_merge_join(outcomes, file_stats, VERSION_KEYS), count_columns
    )


def _select_next_files(pending: DataFrame, file_limit: int | None) -> DataFrame | None:
    """Return the next batch of files, or ``None`` if empty. Checkpointing ensures all outputs see the same files."""
    files, queue_stats = checkpoint_and_measure(pending, {"length": "count(*)"})
    if queue_stats["length"] == 0:
        return None
    if file_limit is None or queue_stats["length"] <= file_limit:
        return files
    return assign_queue_order(files, retries_last=True).filter(
        f"queue_no <= {literal(file_limit)}"
    )
