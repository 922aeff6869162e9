"""Job run metadata and the lineage columns that record it on each row."""

import datetime as dt
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self, TypeVar
from zoneinfo import ZoneInfo

RUN_ID = "_pipeline_run_id"
SOURCE_TABLE = "_source_table"
EXTRACTED_AT = "_extracted_at"
SILVER_PROCESSED_AT = "_silver_processed_at"
GOLD_PROCESSED_AT = "_gold_processed_at"

# The upload job's name in the run log. Table jobs are named after their dataset.
UPLOAD_JOB = "csv_intake"

# Maximum number of runs processed in a single pass over the data.
MAX_RUNS_PER_BATCH = 32

Clock = Callable[[], dt.datetime]
Item = TypeVar("Item")


def split_into_batches(items: Sequence[Item], batch_size: int) -> list[Sequence[Item]]:
    return [
        items[start : start + batch_size] for start in range(0, len(items), batch_size)
    ]


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.UTC)


def new_run_id() -> str:
    return str(uuid.uuid4())


def as_utc(timestamp: dt.datetime) -> dt.datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return (
        timestamp.replace(tzinfo=dt.UTC)
        if timestamp.tzinfo is None
        else timestamp.astimezone(dt.UTC)
    )


@dataclass(frozen=True, order=True)
class Run:
    """A job execution, whose id, time and processing date tag all its output. Runs sort by time, then id."""

    time: dt.datetime
    run_id: str
    date: dt.date

    @classmethod
    def start(
        cls, run_id: str | None = None, clock: Clock = utc_now, zone: str = "UTC"
    ) -> Self:
        """Create a run starting now, with its processing date in the reporting ``zone`` and a random id by default."""
        started_at = as_utc(clock())
        return cls(
            started_at,
            new_run_id() if run_id is None else run_id,
            started_at.astimezone(ZoneInfo(zone)).date(),
        )

    @classmethod
    def from_record(cls, record: Mapping[str, str]) -> Self:
        return cls(
            dt.datetime.fromisoformat(record["time"]),
            record["run_id"],
            dt.date.fromisoformat(record["date"]),
        )

    def to_record(self) -> dict[str, str]:
        return {
            "run_id": self.run_id,
            "time": self.time.isoformat(),
            "date": self.date.isoformat(),
        }
