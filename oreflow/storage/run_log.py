"""Run log with one row per outcome of the table, upload and recovery jobs."""

import datetime as dt
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame

from oreflow.functions.sql import literal
from oreflow.runs import Clock
from oreflow.storage.files import new_attempt_id
from oreflow.storage.monthly import MONTH_PARTITION_COLUMN, MonthlyLayout, MonthlyTable
from oreflow.storage.snapshots import Lake
from oreflow.storage.tables import TableGroup

# Maps each tracked table to its row count column in the log.
COUNT_COLUMNS = {
    "bronze": "rows_extracted",
    "silver": "rows_silver",
    "daily": "rows_gold_daily",
    "by_region": "rows_gold_region",
    "by_category": "rows_gold_category",
}
RUN_LOG_COLUMNS = {
    "run_id": "string",
    "pipeline_name": "string",
    "status": "string",
    "started_at": "timestamp",
    "ended_at": "timestamp",
    **dict.fromkeys(COUNT_COLUMNS.values(), "bigint"),
    "error_message": "string",
    "_created_at": "timestamp",
}

RowCounts = dict[str, int]

_LAYOUT = MonthlyLayout(
    "logs/pipeline_runs", RUN_LOG_COLUMNS, "started_at", ["started_at"]
)


class RunLog:
    """A lake's run log, with the ``RUN_LOG_COLUMNS`` schema. Supports concurrent writers."""

    def __init__(self, lake: Lake) -> None:
        self._group = TableGroup(
            lake.spark, lake.files, f"{_LAYOUT.path}/_commits", shared=True
        )
        self.table = MonthlyTable(self._group, _LAYOUT)

    def read(self, since: dt.datetime | None = None) -> DataFrame:
        """Read the log entries, optionally limited to runs that started at or after ``since``."""
        return self.table.read(since).drop(MONTH_PARTITION_COLUMN)

    def load_history(self, entries: DataFrame, idempotency_key: str) -> None:
        """Backfill entries from a legacy system, unless ``idempotency_key`` has already been committed."""
        self._append(entries, idempotency_key, in_ranges=True)

    @contextmanager
    def recording(
        self, job: str, run_ids: Iterable[str], clock: Clock
    ) -> Iterator[dict[str, RowCounts]]:
        """Log the outcome of the ``with`` block. The caller fills the yielded dict with row counts by run ID and table.

        Every failure is logged and re-raised. Success is logged only once, even if the same runs are repeated.
        If there is nothing to process, clear the dict to skip the log entry.
        """
        started_at = clock()
        counts_by_run = {run_id: {} for run_id in run_ids}
        try:
            yield counts_by_run
        except BaseException as error:
            try:
                message = f"{type(error).__name__}: {error}"
                self._append(
                    self._entries(job, counts_by_run, started_at, clock(), message),
                    f"{job}-failed-{new_attempt_id()}",
                )
            except Exception as logging_error:
                error.add_note(f"The failure could not be logged: {logging_error}")
            raise
        if counts_by_run:
            self._append(
                self._entries(job, counts_by_run, started_at, clock(), None),
                "-".join([job, *counts_by_run]),
            )

    def _append(
        self, entries: DataFrame, idempotency_key: str, in_ranges: bool = False
    ) -> None:
        if self._group.find(idempotency_key) is None:
            load_id = self._group.begin(idempotency_key)
            self.table.write(load_id, entries, in_ranges)
            self._group.commit(load_id)
            self.table.pack_after(load_id)

    def _entries(
        self,
        job: str,
        counts_by_run: Mapping[str, RowCounts],
        start: dt.datetime,
        end: dt.datetime,
        error: str | None,
    ) -> DataFrame:
        status = "success" if error is None else "failed"
        row_exprs = []
        for run_id, row_counts in counts_by_run.items():
            logged_counts = (row_counts.get(table, 0) for table in COUNT_COLUMNS)
            values = [run_id, job, status, start, end, *logged_counts, error, end]
            fields = (
                f"CAST({literal(value)} AS {sql_type}) AS {name}"
                for value, (name, sql_type) in zip(
                    values, RUN_LOG_COLUMNS.items(), strict=True
                )
            )
            row_exprs.append(f"struct({', '.join(fields)})")
        return self._group.spark.range(1, numPartitions=1).selectExpr(
            f"inline(array({', '.join(row_exprs)}))"
        )
